"""Expressions for parsing the file names of downloaded archives."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
)

CSV_SUFFIX = ".csv"
ZIP_SUFFIX = ".zip"
ZSTD_SUFFIX = ".csv.zst"
GEODATABASE_SUFFIX = ".gdb.zip"
ARCHIVE_SUFFIXES = (ZIP_SUFFIX, ZSTD_SUFFIX)

# Published file name patterns; the group captures the date. Downloaded files are prefixed with their index year.
_DAILY_NAME_PATTERNS = (
    r"ais_(\d{4}-\d\d-\d\d)\.csv\.zst",
    r"AIS_(\d{4}_\d\d_\d\d)\.zip",
)
_MONTHLY_NAME_PATTERNS = (
    r"Zone\d+_(\d{4}_\d\d)\.gdb\.zip",
    r"Zone\d+_(\d{4}_\d\d)\.zip",
)


def has_suffix(name: Column, suffixes: Sequence[str] = ARCHIVE_SUFFIXES) -> Column:
    return greatest(lit(False), *[name.endswith(suffix) for suffix in suffixes])


def _extract_date_digits(name: Column, patterns: Sequence[str]) -> Column:
    dates = [regexp_extract(name, rf"\A\d{{4}}_{pattern}\z", 1) for pattern in patterns]
    return nullif(translate(concat(*dates), "_-", ""), lit(""))


def archive_month(name: Column) -> Column:
    """Extract ``yyyymm`` from an archive name without validating it, or null if no pattern matches."""
    return substring(
        _extract_date_digits(name, _DAILY_NAME_PATTERNS + _MONTHLY_NAME_PATTERNS), 1, 6
    )


def parse_archive_date(name: Column) -> Column:
    """Parse the date from a daily archive name. Returns null for other names and invalid dates."""
    return regexp_replace(
        _extract_date_digits(name, _DAILY_NAME_PATTERNS),
        r"\A(?!0000)(....)(..)(..)",
        "$1-$2-$3",
    ).try_cast("date")


def parse_geodatabase_month(name: Column) -> Column:
    """Parse ``yyyymm`` from a geodatabase name ending in ``_YYYY_MM``. Returns null for other names."""
    return nullif(
        translate(regexp_extract(name, r"_(\d{4}_\d\d)\z", 1), "_", ""), lit("")
    )


def add_filename_prefix(path: Column, prefix: str) -> Column:
    """Add a prefix to the last component of a relative path."""
    name = substring_index(path, "/", -1)
    return concat(left(path, length(path) - length(name)), lit(prefix), name)
