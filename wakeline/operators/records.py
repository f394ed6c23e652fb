"""Parse CSV lines into records and typed positions, using the header of each line's source file.

The input is *data lines*: rows with ``line_text`` and the ``layout`` of their header. Because each row carries its own
layout, files with different headers are parsed together in one narrow stage.

A line is *blank* if it contains only whitespace, and *malformed* if it has more fields than its header or an improperly
closed quote. Any other line is a *record*; a record with an integer MMSI and a parseable timestamp is a *position*.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    size,
    split,
    transform,
    unix_seconds,
    when,
)

from wakeline.frames import with_columns_no_pushdown
from wakeline.functions import text
from wakeline.functions.geometry import is_on_earth
from wakeline.functions.times import time_text
from wakeline.operators.tracks import filter_reports
from wakeline.schema import HEADER_NAMES, NUMBER_COLUMNS, POSITION_COLUMNS, TEXT_COLUMNS

TIME_FORMATS = ("text", "epoch")

_PARSERS = {
    "mmsi": text.to_whole_number,
    "base_date_time": text.to_time,
    **dict.fromkeys(NUMBER_COLUMNS, text.to_number),
}


def header_layout(
    header: Column, header_overrides: Mapping[str, str] | None = None
) -> Column:
    """Return the field index of each position column (-1 if absent), followed by the header's field count.

    ``header_overrides`` maps columns to non-standard header names, such as ``{"lon": "X", "lat": "Y"}``.
    """
    expected_names = lit(list((HEADER_NAMES | dict(header_overrides or {})).values()))
    actual_names = coalesce(
        transform(text.split_fields(header), text.unquote), split(header, ",")
    )
    indexes = transform(
        expected_names,
        lambda name: (array_position(actual_names, name) - 1).cast("int"),
    )
    return array_append(indexes, size(actual_names))


def has_columns(*columns: str) -> Column:
    """Check whether the row's ``layout`` contains all the given position columns."""
    return (
        least(
            lit(0),
            *[col("layout")[POSITION_COLUMNS.index(column)] for column in columns],
        )
        == 0
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and add the ``is_blank`` and ``is_malformed`` flags."""
    line = col("line_text")
    header_field_count = col("layout")[len(POSITION_COLUMNS)]
    split_df = with_columns_no_pushdown(
        lines_df, fields=text.split_fields(line), is_blank=text.is_blank(line)
    )
    return split_df.withColumn(
        "is_malformed", isnull("fields") | (size("fields") > header_field_count)
    )


def is_well_formed() -> Column:
    return ~col("is_blank") & ~col("is_malformed")


def with_text_columns(
    split_df: DataFrame, columns: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Add position columns to split lines as raw strings; fields missing from the line or its header are empty."""
    fields = {
        column: expr(
            f"coalesce(get(fields, layout[{POSITION_COLUMNS.index(column)}]), '')"
        )
        for column in columns
    }
    return split_df.withColumns(fields).withColumns(
        {column: text.unquote(col(column)) for column in columns}
    )


def with_typed_columns(
    split_df: DataFrame, columns: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Add typed position columns to split lines; values that do not parse are null."""
    parsed_columns = {
        column: _PARSERS[column](col(column))
        for column in columns
        if column in _PARSERS
    }
    return with_columns_no_pushdown(
        with_text_columns(split_df, columns), **parsed_columns
    )


def extract_text_fields(
    lines_df: DataFrame, lineage_columns: Sequence[str]
) -> DataFrame:
    """Return each non-blank line with ``is_malformed`` and the 17 columns as raw strings (null if malformed)."""
    fields = [
        when(~col("is_malformed"), col(column)).alias(column)
        for column in POSITION_COLUMNS
    ]
    return with_text_columns(split_lines(lines_df).where(~col("is_blank"))).select(
        *lineage_columns, "is_malformed", *fields
    )


def positions(lines_df: DataFrame, lineage_columns: Sequence[str]) -> DataFrame:
    """Parse lines into positions, returning ``lineage_columns`` and the 17 typed columns."""
    return filter_reports(
        with_typed_columns(split_lines(lines_df).where(is_well_formed()))
    ).select(*lineage_columns, *POSITION_COLUMNS)


def validate(lines_df: DataFrame) -> DataFrame:
    """Add the typed columns and each line's first rejection ``reason``, which is null for a valid fix."""
    reason = (
        when(col("is_blank"), "blank")
        .when(col("is_malformed"), "malformed")
        .when(~has_columns("mmsi", "base_date_time", "lat", "lon"), "missing_columns")
        .when(isnull("base_date_time"), "bad_time")
        .when(isnull("mmsi"), "bad_mmsi")
        .when(isnull("lat") | isnull("lon"), "bad_coordinates")
        .when(~is_on_earth(col("lon"), col("lat")), "out_of_range")
    )
    return with_typed_columns(split_lines(lines_df)).withColumn("reason", reason)


def format_position_line(time_format: str = "text") -> Column:
    """Format the 17 typed columns as a CSV line in standard header order, with ``text`` or ``epoch``-second times."""
    if time_format not in TIME_FORMATS:
        raise ValueError(
            f"Unknown time format {time_format!r}; choose one of {', '.join(TIME_FORMATS)}"
        )
    fields = {column: col(column) for column in POSITION_COLUMNS}
    fields |= {column: text.quote(col(column)) for column in TEXT_COLUMNS}
    fields["base_date_time"] = (time_text if time_format == "text" else unix_seconds)(
        "base_date_time"
    )
    return text.join_fields(fields.values())
