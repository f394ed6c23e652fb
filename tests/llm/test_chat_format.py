"""Test chat formatting against a reference state machine and by round-tripping. All turns are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import table, with_clashing_columns
from tests.support import get_executed_plan
from wakeline.llm.chat_format import audit_chats, format_chats, merge_parts
from wakeline.llm.chat_templates import (
    CHATML,
    INSTRUCT,
    START_STATE,
    ChatTemplate,
    FallbackFormat,
    Transition,
)
from wakeline.llm.conversations import TurnColumns
from wakeline.settings import BROADCAST_BYTES

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (role, text) pairs by conversation, ordered by turn (nulls first), then role and text."""
    filled = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in filled if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_audit(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def reference_markers(
    turns: list[tuple[str, str]], template: ChatTemplate
) -> tuple[list, bool]:
    """Return the (prefix, suffix) of each turn and whether all state transitions are valid."""
    markers = {
        (state, step.role): (step.prefix, step.suffix)
        for step in template.transitions
        for state in step.after
    }
    steps = list(
        zip([START_STATE, *[role for role, _ in turns]], [role for role, _ in turns])
    )
    opening, separator, closing = template.stray
    return [
        markers.get(step, (opening + step[1] + separator, closing)) for step in steps
    ], set(steps) <= set(markers)


def make_adversarial_rows(template: ChatTemplate, n_conversations: int) -> list[tuple]:
    """Generate arbitrarily ordered turns with text built from whole and partial control strings, backslashes and markers."""
    rng, rows = random.Random(1), []
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        " ",
        "\n",
        "é",
        "🙂",
        "$1",
        "user",
        *template.transitions[0][2:],
    ]
    fragments += [
        half
        for control in template.controls
        for cut in (1, 2, -1)
        for half in (control[:cut], control[cut:])
    ]
    for conv_id in range(n_conversations):
        for turn in range(rng.randint(1, 9)):
            role = ("user", "assistant")[turn % 2]
            if conv_id % 2 and rng.random() < 0.4:
                role = rng.choice(
                    ["system", "user", "assistant", "tool", "user\nx", None]
                )
            text = (
                "".join(rng.choices(fragments, k=rng.randint(0, 12)))
                if rng.random() < 0.95
                else None
            )
            rows.append((conv_id, rng.choice([turn] * 12 + [0, None]), role, text))
    return rows + rows[:3] + [(None, 0, "user", "of no conversation")]


def test_formats_conversation_with_template(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "2 + 2?"),
        ("assistant", "4</s>"),
        ("user", r"a\b"),
        ("assistant", None),
    ]
    chat = format_chats(
        table(
            spark,
            [(7, index, *turn) for index, turn in enumerate(turns)][::-1],
            TURNS_SCHEMA,
        )
    ).first()
    assert chat.text == (
        "<s>[INST] <<SYS>>\nBe brief.\n<</SYS>>\n\n2 + 2? [/INST] 4<\\/s> </s><s>[INST] a\\b [/INST]  </s>"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "4<\\/s>",
        "",
    ]
    assert (
        chat.part,
        chat.n_parts,
        chat.n_turns,
        chat.violation,
        chat.is_complete,
    ) == (0, 1, 5, None, True)


def test_reports_first_invalid_transition(spark):
    role_sequences = [
        ["assistant"],
        ["user", "user", "system"],
        ["user", None],
        ["user", "assistant", "system"],
        ["user"],
    ]
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    chats = sorted(format_chats(table(spark, rows, TURNS_SCHEMA)).collect())
    violations = [
        "assistant first",
        "user after user",
        "no role after user",
        "system after assistant",
        None,
    ]
    assert [(chat.violation, chat.is_complete) for chat in chats] == list(
        zip(violations, [True, *[False] * 4])
    )


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_adversarial_turns_round_trip(spark, template):
    rows = make_adversarial_rows(template, 300)
    expected = group_conversations(rows)
    chats = format_chats(table(spark, rows, TURNS_SCHEMA), template)
    loss_text = template.loss_text(col("segments")).alias("learned")
    chats = chats.select(
        "*", template.turns(col("text")).alias("turns"), loss_text
    ).collect()
    assert {chat.conv_id: list(map(tuple, chat.turns)) for chat in chats} == expected
    for chat in chats:
        turns, texts = expected[chat.conv_id], [
            segment.text for segment in chat.segments
        ]
        markers, is_valid = reference_markers(turns, template)
        assert (
            list(zip(texts[::3], texts[2::3])) == markers
            and (chat.violation is None) == is_valid
        )
        for control in template.controls:
            assert chat.text.count(control) == sum(
                marker.count(control) for pair in markers for marker in pair
            )
        loss_suffixes = [suffix * template.loss_on_suffix for _, suffix in markers]
        assert chat.learned == "".join(
            text + suffix
            for (role, text), suffix in zip(turns, loss_suffixes)
            if role == "assistant"
        )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_merged_parts_match_unsplit_conversations(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES.name, broadcast_bytes)
    long_conversation = [
        (-5, turn, ("user", "assistant")[turn % 2], str(turn))
        for turn in range(-10, 90)
    ]
    turns = table(
        spark, make_adversarial_rows(INSTRUCT, 40) + long_conversation, TURNS_SCHEMA
    )
    split_chats = format_chats(turns, part_turns=3)
    parts = split_chats.where("conv_id = -5").collect()
    assert sorted(part.part for part in parts) == list(range(34))
    assert all(
        part.n_turns <= 3 and part.n_parts == 34 and part.violation is None
        for part in parts
    )
    assert sorted(merge_parts(split_chats).collect()) == sorted(
        format_chats(turns).collect()
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, 0, "user", "[INST] " * 100_000),
        (1, 1, "assistant", "\\" * 500_000),
        (2, None, None, None),
    ]
    rows += [(3, 0, "[/ROLE]", "x")] * 2
    columns = TurnColumns("a.id", "place", "state", "segments")
    turns = with_clashing_columns(
        table(spark, rows, TURNS_SCHEMA).toDF(*vars(columns).values()),
        "band",
        "part",
        "text",
    )
    audited = audit_chats(format_chats(turns, columns=columns)).collect()
    expected = {
        conv_id: reference_audit(turns)
        for conv_id, turns in group_conversations(rows).items()
    }
    assert {row.conv_id: row[1:5] for row in audited} == expected
    assert (
        audit_chats(merge_parts(format_chats(table(spark, [], TURNS_SCHEMA)))).collect()
        == []
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        audit_chats(
            format_chats(table(spark, make_adversarial_rows(INSTRUCT, 5), TURNS_SCHEMA))
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow")
    )


@pytest.mark.parametrize(
    "change",
    [
        {
            "transitions": (
                *INSTRUCT.transitions,
                Transition(("user",), "assistant", "<s>", " </s>"),
            )
        },
        {
            "transitions": (
                *INSTRUCT.transitions,
                Transition(("user",), "tool", "Tool: ", "\n"),
            )
        },
        {
            "transitions": (
                *INSTRUCT.transitions,
                Transition(("user",), "tool", " tool: ", " </s>"),
            )
        },
        {"controls": (*INSTRUCT.controls, "#")},
        {"controls": (*INSTRUCT.controls, "] [")},
        {"stray": FallbackFormat("[ROLE]", "[/TURN]", "[/TURN]")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
