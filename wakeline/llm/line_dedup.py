"""Corpus-wide deduplication of runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

1. A *window* is a minimal run of lines that meets the length threshold. Each window's minimum line hash is selected
   as a fingerprint. Two copies of a qualifying run share a window, so they are guaranteed to share a fingerprint.
2. Each occurrence of a fingerprint is joined only to its earliest occurrence, which avoids an all-pairs join.
3. The match is extended line by line in both directions. If it covers a window, its lines are duplicates.
4. A common line, such as a menu entry, usually has different neighbours at its earliest occurrence. Windows that the
   extension did not cover are therefore joined again, keyed on all their lines, so no duplicate is missed.

Each occurrence stores the hashes of the surrounding lines up to one window away, and the next fingerprint covers the
lines beyond that, so matching never needs to shuffle full documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wakeline.llm import arrays
from wakeline.llm.tables import (
    document_key,
    join_by_document_key,
    materialise,
    sanitise_text,
    unwrap_rows,
    with_struct_fields,
    with_batch_results,
)
from wakeline.operators.joins import salted_join
from wakeline.settings import SLICE_ROWS

_WHITE_SPACE = " \t\n\v\f\r"
_FINGERPRINT_FIELDS = {
    "fingerprint": "long",
    "line": "long",
    "before": "array<long>",
    "after": "array<long>",
    "windows": "array<struct<back: long, ahead: long>>",
}


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length of a run to delete: ``lines`` lines or ``words`` words, so one long paragraph also qualifies."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if min(self.lines, self.words) < 1:
            raise ValueError("A run needs at least one line and one word")


def delete_repeated_runs(
    docs: DataFrame,
    min_run: MinRunLength = MinRunLength(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Delete duplicate runs of lines from the text and add ``removed_lines``, their original zero-based line numbers.

    A line is deleted if and only if it is part of a run that meets ``min_run`` and also starts at an earlier position,
    in the same document or an earlier one. The first occurrence of every line is therefore kept. Lines are split on
    U+000A and compared with surrounding ASCII whitespace trimmed. Blank lines are ignored when matching, and are kept
    or deleted along with the preceding line.

    A text with all its lines deleted becomes empty. A text with no deletions is unchanged, even if null. Rows with the
    same id and text are treated as one document, so they are not deduplicated against each other.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("document"), sanitise_text(text_column).alias("text"))
    matches = materialise(
        _extend_matches(materialise(_extract_fingerprints(texts, min_run)))
    )
    matches = matches.unionByName(_extend_matches(_find_uncovered_windows(matches)))

    line = col("position.line")
    run = struct(
        (line - col("back")).alias("first"), (line + col("ahead")).alias("last")
    )
    duplicates = matches.where(exists("windows", _is_covered))
    runs = materialise(
        duplicates.groupBy(col("position.document").alias("document")).agg(
            collect_set(run).alias("runs")
        )
    )

    docs_with_runs = join_by_document_key(docs, key, runs).withColumn(
        "text", col("row")[text_column]
    )
    edit = when(isnotnull("runs"), struct(sanitise_text("text").alias("text"), "runs"))
    edited = with_batch_results(
        docs_with_runs,
        edit,
        lambda: _apply_edits,
        "rest string, removed_lines array<int>",
    )
    return unwrap_rows(
        edited,
        **{text_column: coalesce("rest", "text")},
        removed_lines=col("removed_lines"),
    )


def _find_minimal_windows(
    word_counts: np.ndarray, line_counts: np.ndarray, min_run: MinRunLength
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last line indexes of the shortest qualifying runs that start or end at each line."""
    line = np.arange(len(word_counts))
    word_offsets = arrays.segment_offsets(word_counts)
    text_start = line - arrays.segment_positions(line_counts)
    last = (
        np.minimum(
            line + min_run.lines,
            np.searchsorted(word_offsets, word_offsets[:-1] + min_run.words),
        )
        - 1
    )
    first = np.searchsorted(word_offsets, word_offsets[1:] - min_run.words, "right") - 1
    first = np.maximum(line + 1 - min_run.lines, first)
    is_start = last < text_start + np.repeat(line_counts, line_counts)
    is_end = (first >= text_start) & (last.take(first, mode="clip") != line)
    return np.concatenate((line[is_start], first[is_end])), np.concatenate(
        (last[is_start], line[is_end])
    )


def _winnow(texts: pa.Array, min_run: MinRunLength) -> pa.Array:
    """Return each text's fingerprints, their context hashes (nearest first) and the windows that selected them."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim(lines_by_text.flatten(), _WHITE_SPACE)
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_blank)
    line_counts = arrays.count_by_segment(
        is_non_blank, lines_by_text.value_lengths().to_numpy()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lines.cast(pa.binary()).to_pylist()), np.uint64
    ).view(np.int64)

    first, last = _find_minimal_windows(
        pc.ascii_split_whitespace(lines).value_lengths().to_numpy(),
        line_counts,
        min_run,
    )
    min_index = first
    for step in range(1, int((last - first).max(initial=0)) + 1):
        candidate = np.minimum(first + step, last)
        min_index = np.where(
            hashes[candidate] <= hashes[min_index], candidate, min_index
        )
    order = np.argsort(min_index)
    windows = pa.StructArray.from_arrays(
        [(min_index - first)[order], (last - min_index)[order]], ["back", "ahead"]
    )
    selected, n_windows = np.unique(min_index, return_counts=True)
    text_index = arrays.segment_ids(line_counts)[selected]
    line_index = arrays.segment_positions(line_counts)[selected]

    def get_context_hashes(direction: int, n_available: np.ndarray) -> pa.Array:
        n_context = np.minimum(n_available, min(min_run.lines, min_run.words) - 1)
        return arrays.to_list_array(
            hashes[
                np.repeat(selected, n_context)
                + direction * (arrays.segment_positions(n_context) + 1)
            ],
            n_context,
        )

    before = get_context_hashes(-1, line_index)
    after = get_context_hashes(1, line_counts[text_index] - line_index - 1)
    fields = [
        hashes[selected],
        line_index,
        before,
        after,
        arrays.to_list_array(windows, n_windows),
    ]
    fingerprints = pa.StructArray.from_arrays(fields, list(_FINGERPRINT_FIELDS))
    return arrays.to_list_array(
        fingerprints, np.bincount(text_index, minlength=len(texts))
    )


def _extract_fingerprints(texts: DataFrame, min_run: MinRunLength) -> DataFrame:
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _FINGERPRINT_FIELDS.items()
    )
    winnowed = with_batch_results(
        texts,
        col("text"),
        lambda: lambda chunk: [_winnow(chunk, min_run)],
        f"selected array<struct<{fields}>>",
    )
    position = struct("document", "line", "before", "after").alias("position")
    return winnowed.select("document", inline("selected")).select(
        "fingerprint", position, "windows"
    )


def _extend_matches(fingerprints: DataFrame) -> DataFrame:
    """Return each fingerprint's later occurrences, with how many lines ``back`` and ``ahead`` match the earliest."""

    def common_prefix_length(side: str) -> Column:
        is_equal = zip_with(
            f"position.{side}",
            f"earliest.{side}",
            lambda a, b: coalesce(a == b, lit(False)),
        )
        return array_position(array_append(is_equal, False), False) - 1

    earliest = fingerprints.groupBy("fingerprint").agg(
        F.min("position").alias("earliest"), count("*").alias("n")
    )
    repeated = earliest.where(col("n") > 1).drop("n")
    joined = salted_join(
        fingerprints,
        repeated,
        ["fingerprint"],
        "inner",
        SLICE_ROWS.of(fingerprints.sparkSession),
    )
    extent = struct(
        common_prefix_length("before").alias("back"),
        common_prefix_length("after").alias("ahead"),
    )
    later_occurrences = joined.where(col("position") > col("earliest"))
    return with_struct_fields(later_occurrences, extent, ["back", "ahead"]).drop(
        "earliest"
    )


def _is_covered(window: Column) -> Column:
    return (window["back"] <= col("back")) & (window["ahead"] <= col("ahead"))


def _find_uncovered_windows(matches: DataFrame) -> DataFrame:
    """Return one row per window not covered by its match, with a new fingerprint that hashes all the window's lines."""
    uncovered = explode(F.filter("windows", lambda window: ~_is_covered(window))).alias(
        "window"
    )
    before = F.slice("position.before", 1, col("window.back").cast("int"))
    after = F.slice("position.after", 1, col("window.ahead").cast("int"))
    fingerprint = xxhash64("window", before, "fingerprint", after).alias("fingerprint")
    windows = matches.select("fingerprint", "position", uncovered)
    return windows.select(fingerprint, "position", array("window").alias("windows"))


def _apply_edits(edits: pa.Array) -> zip:
    return zip(
        *[_remove_runs(**edit) if edit else (None, []) for edit in edits.to_pylist()]
    )


def _remove_runs(text: str, runs: list[dict[str, int]]) -> tuple[str, list[int]]:
    """Return the remaining text and the deleted line numbers. Indexes in ``runs`` count only non-blank lines."""
    duplicate_indexes = {
        line for run in runs for line in range(run["first"], run["last"] + 1)
    }
    kept_lines = []
    removed_line_numbers = []
    n_non_blank = 0
    for line_number, line in enumerate(text.split("\n")):
        n_non_blank += bool(line.strip(_WHITE_SPACE))
        if n_non_blank - 1 in duplicate_indexes:
            removed_line_numbers.append(line_number)
        else:
            kept_lines.append(line)
    return "\n".join(kept_lines), removed_line_numbers
