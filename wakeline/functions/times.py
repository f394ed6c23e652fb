"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    month,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    return timestamp_seconds(floor(unix_seconds(time) / seconds) * seconds)


def utc_day(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def in_date_range(time: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows predicate pushdown."""
    start, end = (
        (day - date(1970, 1, 1)).days * SECONDS_PER_DAY
        for day in (start_date, end_date)
    )
    return (time >= timestamp_seconds(lit(start))) & (
        time < timestamp_seconds(lit(end + SECONDS_PER_DAY))
    )


def utc_month(time: Column | str) -> Column:
    """Return the UTC year and month as a ``yyyymm`` string."""
    day = utc_day(time)
    return lpad((year(day) * 100 + month(day)).cast("string"), 6, "0")


def time_text(time: Column | str) -> Column:
    """Format a timestamp as in position files, such as ``2024-01-31T23:59:00``."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(time), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return translate(timestamp_ntz.cast("string"), " ", "T")
