"""Chat formatting: from rows of turns to training text with a loss mask, by built-in expressions alone.

The state machine of a :class:`wakeline.llm.chat_templates.ChatTemplate` runs as a window: a turn's state is the role
of the row before it. Texts are shuffled once. A very long conversation is cut into parts that different tasks format,
each from the state in which the part before it ends. That state comes from a pass that reads no text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    isnotnull,
    lag,
    length,
    lit,
    max_by,
    min_by,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wakeline.llm.chat_templates import INSTRUCT, ChatTemplate
from wakeline.llm.conversations import TurnColumns
from wakeline.llm.tables import materialise
from wakeline.operators.joins import broadcast_if_small

MAX_TURNS_PER_PART = 4096

_PART_KEYS = ["conv_id", "part", "n_parts"]
_NULL_TURN_BUCKET = -(2**63)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    columns: TurnColumns = TurnColumns(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """One row per conversation, or per part of one that has more than ``part_turns`` turns.

    * ``conv_id``, ``part`` (from 0), ``n_parts`` and ``n_turns``.
    * ``segments``: each marker and escaped text in order, with its ``loss`` flag, and ``text``: all of them joined.
    * ``violation``: the first step that the template does not allow, such as 'user after user'; null if there is none.
    * ``is_complete``: whether the last turn has a final role.

    Every turn is formatted whole, also in a conversation with violations. A null role or text is empty. Turns go by
    their number, null first, and then by role and text; a repeated row is a further turn. A row without an id belongs
    to no conversation, other columns are ignored, and an empty table gives an empty one.
    """
    if part_turns < 1:
        raise ValueError("A part must hold at least one turn")
    in_part = Window.partitionBy(*_PART_KEYS).orderBy("turn", "role", "text")
    stepped = _assign_parts(columns.of(turns), part_turns).withColumns(
        {
            "place": row_number().over(in_part),
            "state": coalesce(lag("role").over(in_part), "first_state"),
        }
    )
    state, role = col("state"), col("role")
    emitted = struct(
        "place", template.segments(state, role, col("text")).alias("segments")
    )
    step = concat(
        _role_label(role),
        coalesce(concat(lit(" after "), _role_label(state)), lit(" first")),
    )
    chats = stepped.groupBy(*_PART_KEYS).agg(
        count("*").alias("n_turns"),
        flatten(sort_array(collect_list(emitted))["segments"]).alias("segments"),
        min_by(step, when(~template.allows(state, role), col("place"))).alias(
            "violation"
        ),
        max_by(role.isin(*template.final_roles), "place").alias("is_complete"),
    )
    return _with_text(chats)


def merge_parts(chats: DataFrame) -> DataFrame:
    """The rows of :func:`format_chats` with each conversation as one part, which then has to fit into one row."""
    joined = (
        chats.where(col("n_parts") > 1)
        .groupBy("conv_id")
        .agg(
            lit(0).alias("part"),
            lit(1).alias("n_parts"),
            F.sum("n_turns").alias("n_turns"),
            flatten(
                sort_array(collect_list(struct("part", "segments")))["segments"]
            ).alias("segments"),
            min_by("violation", when(isnotnull("violation"), col("part"))).alias(
                "violation"
            ),
            max_by("is_complete", "part").alias("is_complete"),
        )
    )
    return chats.where(col("n_parts") == 1).unionByName(_with_text(joined))


def audit_chats(chats: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Read formatted rows back, into sizes and digests that show whether any turn was lost, changed or unmasked.

    ``turns_sha256`` covers each turn's role and text, a line end after each, as parsed from ``text``. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask.
    """
    turns = template.turns(col("text"))
    learned = template.loss_text(col("segments"))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return chats.withColumns({"turns": turns, "learned": learned}).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "violation",
        "is_complete",
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``, ``n_parts`` and the part's ``first_state``. A part is a band of ``part_turns`` turn numbers."""
    band = coalesce(floor(col("turn") / part_turns), lit(_NULL_TURN_BUCKET))
    turns = turns.withColumn("band", band)
    whole = Window.partitionBy("conv_id")
    bands = turns.groupBy("conv_id", "band").agg(
        F.sum(count("*")).over(whole).alias("n_turns"),
        (row_number().over(whole.orderBy("band")) - 1).alias("part"),
        count("*").over(whole).cast("int").alias("n_parts"),
        lag(F.max(struct("turn", "role"))["role"])
        .over(whole.orderBy("band"))
        .alias("first_state"),
    )
    parts = materialise(bands.where(col("n_turns") > part_turns).drop("n_turns"))
    return turns.join(broadcast_if_small(parts), ["conv_id", "band"], "left").fillna(
        {"part": 0, "n_parts": 1}
    )


def _role_label(role: Column) -> Column:
    return when(role == "", "no role").otherwise(role)


def _with_text(chats: DataFrame) -> DataFrame:
    return chats.withColumn("text", array_join("segments.text", ""))
