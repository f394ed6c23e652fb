"""Detect and mask secrets in text.

A single Aho-Corasick pass finds the keywords of all detectors. Each detector's regex runs only at its own hits,
anchored at that offset, and any embedded checksum must be valid. This takes one scan and no shuffle.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from wakeline.llm import checksums
from wakeline.llm.tables import (
    BatchTransform,
    column,
    sanitise_text,
    unwrap_rows,
    with_batch_results,
    wrap_rows,
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of secret. Non-ASCII characters are replaced with ``?`` before ``pattern`` is applied.

    A match starts at one of the lower-case ``keywords``, which are matched case-insensitively. A detector without
    keywords sets ``alphabet`` instead, and matches start at a run of at least ``min_length`` of those characters.
    The secret is the pattern's ``value`` group if it has one, otherwise the full match. It must be at least
    ``min_length`` characters long and pass ``check``.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    check: Callable[[str], bool] = bool


ASSIGNMENT = Detector(
    "assign",
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    keywords=("password", "passwd", "secret", "token", "api_key", "apikey"),
    min_length=6,
)
ACCESS_KEY = Detector("access", "AKIA[A-Z0-9]+", keywords=("akia",), min_length=20)
HEX_RUN = Detector("hex", "[0-9a-f]+", alphabet="0123456789abcdef", min_length=24)

# Secrets detected by pattern alone, with no checksum validation.
BASE_DETECTORS = (ASSIGNMENT, ACCESS_KEY, HEX_RUN)

# Publicly documented formats that include a checksum.
CHECKSUM_DETECTORS = (
    Detector(
        "github_token",
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        check=checksums.has_crc32,
    ),
    Detector(
        "npm_token",
        r"\bnpm_[A-Za-z0-9]{36}\b",
        keywords=("npm_",),
        check=checksums.has_crc32,
    ),
    Detector(
        "age_key",
        rf"\bAGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}\b",
        keywords=("age-secret-key-1",),
        check=checksums.has_bech32_check,
    ),
    Detector(
        "wallet_key",
        rf"\b[xyz]prv[{checksums.BASE58}]{{107}}\b",
        keywords=("xprv", "yprv", "zprv"),
        check=checksums.has_base58_check,
    ),
    Detector(
        "payment_card",
        r"(?i:card|visa|amex)[^0-9\n]{0,24}(?P<value>[0-9](?:[ -]?[0-9]){14,15})(?![0-9])",
        keywords=("card", "visa", "amex"),
        check=checksums.has_luhn_digit,
    ),
    Detector(
        "bank_account",
        r"(?i:iban)[ :=]{0,4}(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?)\b",
        keywords=("iban",),
        check=checksums.has_iban_digits,
    ),
)
DETECTORS = BASE_DETECTORS + CHECKSUM_DETECTORS


class _Scanner:
    def __init__(self, detectors: Sequence[Detector]):
        self.detectors = detectors
        self.patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self.automaton = ahocorasick.Automaton()
        for keyword in {
            keyword for detector in detectors for keyword in detector.keywords
        }:
            detector_indices = [
                index
                for index, detector in enumerate(detectors)
                if keyword in detector.keywords
            ]
            self.automaton.add_word(keyword, (len(keyword), detector_indices))
        self.automaton.make_automaton()
        self.runs = [
            (
                index,
                bytes(chr(byte) in detector.alphabet for byte in range(256)),
                b"\1" * detector.min_length,
            )
            for index, detector in enumerate(detectors)
            if detector.alphabet
        ]

    def spans(self, text: str) -> list[Span]:
        # Map each code point to one ASCII character so that case folding does not shift offsets.
        text = text.encode("ascii", "replace").decode()
        spans = []
        resume_offsets = [0] * len(self.detectors)
        for start, index in sorted(self._hits(text)):
            if start >= resume_offsets[index] and (
                match := self.patterns[index].match(text, start)
            ):
                detector = self.detectors[index]
                value = match.groupdict().get("value", match[0])
                resume_offsets[index] = match.end()
                if len(value) >= detector.min_length and detector.check(value):
                    spans.append((detector.kind, start, match.end()))
        return spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and detector index of each candidate match."""
        if len(self.automaton):
            for last_offset, (length, detector_indices) in self.automaton.iter(
                text.lower()
            ):
                yield from (
                    (last_offset + 1 - length, index) for index in detector_indices
                )
        for index, alphabet_table, min_run in self.runs:
            flags = text.encode().translate(alphabet_table) + b"\0"
            end = 0
            while (start := flags.find(min_run, end)) >= 0:
                yield start, index
                end = flags.find(b"\0", start)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each full match, sorted by start, then detector order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Matches of the same kind are leftmost and
    non-overlapping; a match that fails length or checksum validation is dropped but still consumes its text. Matches
    of different kinds may overlap. Null or empty text produces an empty array.
    """

    def make_transform() -> BatchTransform:
        scanner = _Scanner(detectors)
        return lambda texts: [[scanner.spans(text) for text in texts.to_pylist()]]

    result_schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return with_batch_results(
        docs, sanitise_text(text_column), make_transform, result_schema
    )


def mask_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in the text with ``mask``, merging overlapping matches into one. Null text stays null."""

    def make_transform() -> BatchTransform:
        scanner = _Scanner(detectors)

        def mask_batch(texts: pa.Array) -> list[list[str]]:
            return [
                [
                    mask.join(_iter_text_outside_spans(text, scanner.spans(text)))
                    for text in texts.to_pylist()
                ]
            ]

        return mask_batch

    masked = with_batch_results(
        wrap_rows(docs, text=column(text_column)),
        sanitise_text("text"),
        make_transform,
        "masked string",
    )
    return unwrap_rows(masked, **{text_column: when(isnotnull("text"), col("masked"))})


def _iter_text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    offset = 0
    for _, start, end in spans:
        if start >= offset:
            yield text[offset:start]
        offset = max(offset, end)
    yield text[offset:]
