"""Predefined queries over a directory of the standard tables (see :mod:`wakeline.sources.tables`).

Each query is a function of ``(spark, data_dir)`` that composes operators using the project's default
settings. Where the result can be expressed in plain SQL, a constant next to the query holds the DuckDB equivalent,
which the tests use as the reference implementation.
"""

TOPICS = (
    "catalog",
    "legacy",
    "lines",
    "positions",
    "tracks",
    "simplification",
    "movement",
    "learning",
)
