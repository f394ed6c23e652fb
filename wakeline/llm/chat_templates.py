"""Declarative chat templates and the column expressions they compile to.

A template is a finite-state machine. The state is the role of the previous turn, and each transition defines the
prefix and suffix of the next turn. A turn with no matching transition is rendered in a fallback format (``stray``)
that includes its role, so formatting never drops a turn and is always reversible.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

# The state before a conversation's first turn.
START_STATE = None

_BACKSLASHES = r"\\*+"


class Transition(NamedTuple):
    """Allows a ``role`` turn from any state in ``after`` and wraps its text in ``prefix`` and ``suffix``."""

    after: tuple[str | None, ...]
    role: str
    prefix: str
    suffix: str

    def applies(self, state: Column, role: Column) -> Column:
        in_state = greatest(
            lit(False), *[state.eqNullSafe(allowed) for allowed in self.after]
        )
        return in_state & (role == self.role)


class FallbackFormat(NamedTuple):
    """Format for a turn with no matching transition: ``opening``, role, ``separator``, text, ``closing``."""

    opening: str
    separator: str
    closing: str


def _escape_regex(text: str) -> str:
    """Return a regular expression that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)


def _case_when(cases: Iterable[tuple[Column, Column]], otherwise: Column) -> Column:
    return coalesce(*[when(condition, value) for condition, value in cases], otherwise)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _strip_affixes(text: Column, prefix: str, suffix: str) -> Column:
    return text.substr(lit(len(prefix) + 1), length(text) - len(prefix) - len(suffix))


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the allowed role order, the turn delimiters and the loss mask of a chat format.

    A conversation is complete if it ends with one of ``final_roles``. The loss mask covers the text of ``loss_roles``
    turns, and also their suffixes if ``loss_on_suffix`` is set. ``controls`` are the control tokens reserved for
    delimiters. Raises ValueError if the template's output would be ambiguous to parse.
    """

    transitions: tuple[Transition, ...]
    stray: FallbackFormat
    controls: tuple[str, ...]
    final_roles: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_suffix: bool = False

    def __post_init__(self):
        state_role_pairs = [
            (state, transition.role)
            for transition in self.transitions
            for state in transition.after
        ]
        if len(set(state_role_pairs)) < len(state_role_pairs):
            raise ValueError("Two transitions apply to the same state and role")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        self._check_markers()
        self._check_frames()

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether a transition exists for this state and role."""
        return greatest(
            lit(False),
            *[transition.applies(state, role) for transition in self.transitions],
        )

    def segments(self, state: Column, role: Column, text: Column) -> Column:
        """Render one turn as an array of (``text``, ``loss``) structs: prefix, escaped text and suffix."""
        cases = [
            (transition.applies(state, role), transition)
            for transition in self.transitions
        ]
        fallback_prefix = concat(
            lit(self.stray.opening), self.escape(role), lit(self.stray.separator)
        )
        prefix = _case_when(
            [(applies, lit(transition.prefix)) for applies, transition in cases],
            fallback_prefix,
        )
        fallback_suffix = lit(self.stray.closing)
        suffix = _case_when(
            [(applies, lit(transition.suffix)) for applies, transition in cases],
            fallback_suffix,
        )
        has_loss = role.isin(*self.loss_roles)
        parts = (
            (prefix, lit(False)),
            (self.escape(text), has_loss),
            (suffix, has_loss & self.loss_on_suffix),
        )
        return array(
            *[struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def escape(self, text: Column) -> Column:
        r"""Escape each control token by inserting a backslash after its first character: ``</s>`` becomes ``<\/s>``.

        Tokens that already contain backslashes get one more, which keeps escaping reversible. Other text is unchanged.
        """
        may_match = greatest(
            lit(False),
            *map(text.contains, sorted({control[0] for control in self.controls})),
        )
        return when(
            may_match, regexp_replace(text, self._control_start, r"$1\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        return when(
            text.contains("\\"), regexp_replace(text, self._control_start + r"\\", "$1")
        ).otherwise(text)

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into the ``role`` and original ``text`` of each turn, using only the delimiters."""
        end_pattern = "|".join(map(_escape_regex, self._ends))
        escaped = transform(
            regexp_extract_all(formatted, lit(f"(?s).*?(?:{end_pattern})"), 0),
            self._read_turn,
        )
        return transform(
            escaped,
            lambda turn: _turn_struct(
                self.unescape(turn["role"]), self.unescape(turn["text"])
            ),
        )

    def loss_text(self, segments: Column) -> Column:
        """Concatenate the unescaped text of the segments covered by the loss mask."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return array_join(
            transform(loss_segments, lambda segment: self.unescape(segment["text"])), ""
        )

    def _read_turn(self, raw_turn: Column) -> Column:
        opening, separator, closing = self.stray
        role, text = (
            substring_index(_strip_affixes(raw_turn, opening, closing), separator, side)
            for side in (1, -1)
        )
        cases = [(raw_turn.contains(separator), _turn_struct(role, text))]
        for _, role_name, prefix, suffix in sorted(
            self.transitions, key=lambda transition: -len(transition.prefix)
        ):
            matches = raw_turn.startswith(prefix) & raw_turn.endswith(suffix)
            cases.append(
                (
                    matches,
                    _turn_struct(
                        lit(role_name), _strip_affixes(raw_turn, prefix, suffix)
                    ),
                )
            )
        return _case_when(cases, lit(None))

    @property
    def _control_start(self) -> str:
        """Regex that captures the first character of a control token, ignoring backslashes between its characters."""
        tails = (
            "".join(_BACKSLASHES + _escape_regex(char) for char in control[1:])
            for control in self.controls
        )
        return (
            "("
            + "|".join(
                f"{_escape_regex(control[0])}(?={tail})"
                for control, tail in zip(self.controls, tails)
            )
            + ")"
        )

    @property
    def _ends(self) -> list[str]:
        return sorted(
            {transition.suffix for transition in self.transitions}
            | {self.stray.closing}
        )

    def _holds_control(self, marker: str) -> bool:
        return any(control in marker for control in self.controls)

    def _check_markers(self) -> None:
        terminators = [*self._ends, self.stray.separator]
        prefixes = [
            transition.prefix for transition in self.transitions if transition.prefix
        ] + [self.stray.opening]
        if not all(map(self._holds_control, terminators)):
            raise ValueError(
                "Every suffix, and the separator of stray turns, must hold a control string"
            )
        if any(
            end in marker
            for end, marker in permutations(terminators + prefixes, 2)
            if end in terminators
        ):
            raise ValueError(
                "No marker may contain a suffix or the separator of stray turns"
            )
        for control in self.controls:
            for head, tail in (
                (control[:i], control[i:]) for i in range(1, len(control))
            ):
                overlaps_head = any(
                    marker.endswith(head) or head.endswith(marker)
                    for marker in terminators + prefixes
                )
                if overlaps_head or any(
                    marker.startswith(tail) or tail.startswith(marker)
                    for marker in terminators
                ):
                    raise ValueError(
                        f"A text and the marker beside it could spell {control!r}"
                    )

    def _check_frames(self) -> None:
        for short, long in permutations(self.transitions, 2):
            may_collide = (
                short.suffix == long.suffix
                and long.prefix.startswith(short.prefix)
                and short[1:] != long[1:]
            )
            if may_collide and not self._holds_control(
                long.prefix.removeprefix(short.prefix)
            ):
                raise ValueError(
                    f"A turn of {short.role!r} could be mistaken for one of {long.role!r}"
                )


# [INST] instruction format, with an optional system message inside the first instruction.
INSTRUCT = ChatTemplate(
    transitions=(
        Transition((START_STATE,), "system", "<s>[INST] <<SYS>>\n", "\n<</SYS>>\n\n"),
        Transition(("system",), "user", "", " [/INST]"),
        Transition((START_STATE, "assistant"), "user", "<s>[INST] ", " [/INST]"),
        Transition(("user",), "assistant", " ", " </s>"),
    ),
    stray=FallbackFormat("[ROLE]", "[/ROLE]", "[/TURN]"),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
)

# ChatML format. Tool turns may follow the assistant, and the loss mask includes the assistant's end-of-turn token.
CHATML = ChatTemplate(
    transitions=(
        Transition((START_STATE,), "system", "<|im_start|>system\n", "<|im_end|>\n"),
        Transition(
            (START_STATE, "system", "assistant"),
            "user",
            "<|im_start|>user\n",
            "<|im_end|>\n",
        ),
        Transition(
            ("user", "tool"), "assistant", "<|im_start|>assistant\n", "<|im_end|>\n"
        ),
        Transition(("assistant", "tool"), "tool", "<|im_start|>tool\n", "<|im_end|>\n"),
    ),
    stray=FallbackFormat("<|im_start|>", "<|im_sep|>", "<|im_end|>\n"),
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>"),
    loss_on_suffix=True,
)
