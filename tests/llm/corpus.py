"""Test corpus builders and reference implementations of logic shared by several operators. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.frames import create_local_df

DOCS_SCHEMA = "doc_id long, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "node",
    "digest",
    "runs",
    "rest",
    "id",
    "key",
    "words",
    "statistics",
    "a.b",
    "c`d e",
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ko ki ra ri ru shi ma no te".split(),
    "bb": "sch ber ung lich ein ver ach tz en ö".split(),
    "cc": "да не то ли ско про ва мы ен ст".split(),
}


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return create_local_df(spark, rows, schema)


def with_clashing_columns(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(
        "*", *[lit(f"own {name}").alias(name) for name in (*CONFLICTING_COLUMNS, *more)]
    )


def preserves_conflicting_columns(rows: list, *more: str) -> bool:
    return all(
        row[name] == f"own {name}"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *more)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles_of(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
