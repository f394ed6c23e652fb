"""Expressions for parsing and formatting lines and fields in the CSV dialect of position files.

They run on every input line, so they avoid higher-order functions, which disable whole-stage code generation.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from wakeline.functions.geometry import is_finite

# Unicode whitespace and the separators U+001C to U+001F; the highest such code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A field is quoted (with "" as an escaped quote), or runs to the next comma, or is empty.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_PADDING_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING_PATTERN}\z"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?+[0-9]++{_PADDING_PATTERN}\z"
# Fast path: nearly all numbers have this form, which needs no stripping and is always finite.
_SIMPLE_NUMBER_PATTERN = r"\A-?+[0-9]{1,99}+\.?+[0-9]{0,99}+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]\z"
)


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return text.rlike(rf"\A{_PADDING_PATTERN}\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Returns null if a quoted field is malformed."""
    is_well_formed = line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+(?:{_FIELD_PATTERN})\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Unquote a field returned by :func:`split_fields`, without trimming it."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def quote(text: Column) -> Column:
    """Format single-line text as a CSV field, quoting it only if it contains a comma or a quote."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains(",") | text.contains('"'), quoted).otherwise(text)


def join_fields(fields: Iterable[Column]) -> Column:
    """Join numbers and fields escaped by :func:`quote` into a CSV line. Nulls become empty fields."""
    return array_join(array(*[field.cast("string") for field in fields]), ",", "")


def to_number(text: Column) -> Column:
    """Parse a finite decimal as a double, else null. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    direct_cast = text.try_cast("double")
    stripped_cast = strip(text).try_cast("double")
    return when(text.rlike(_SIMPLE_NUMBER_PATTERN), direct_cast).when(
        text.rlike(_NUMBER_PATTERN) & is_finite(stripped_cast), stripped_cast
    )


def to_whole_number(text: Column) -> Column:
    direct_cast = text.try_cast("bigint")
    stripped_cast = strip(text).try_cast("bigint")
    return when(text.rlike(_SIMPLE_NUMBER_PATTERN), direct_cast).when(
        text.rlike(_INTEGER_PATTERN), stripped_cast
    )


def to_time(text: Column) -> Column:
    """Parse a date and time separated by ``T`` or a space as a UTC timestamp.

    Returns null if the value has fractional seconds, a time zone or no time component.
    """
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
