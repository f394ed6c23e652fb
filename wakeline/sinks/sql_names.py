"""Validation for values that are interpolated into SQL statements."""

import re


def validate_table_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", name):
        raise ValueError(f"Not a plain table name: {name!r}")
    return name


def validate_month(yyyymm: str) -> str:
    if not re.fullmatch("[0-9]{6}", yyyymm):
        raise ValueError(f"A month is six digits, got {yyyymm!r}")
    return yyyymm
