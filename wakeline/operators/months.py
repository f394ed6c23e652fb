"""Select months by year/month grid or by contiguous range. Months are six-digit ``yyyymm`` strings."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

_MONTH_PATTERN = "[0-9]{6}"


def is_month(text: Column) -> Column:
    return text.rlike(rf"\A{_MONTH_PATTERN}\z")


def month_grid(
    first_year: int, last_year: int, first_month: int = 1, last_month: int = 12
) -> list[str]:
    """List the same months for each year: 2023 to 2024 with months 1 to 2 gives four; months 11 to 2 gives none."""
    if not (1 <= first_month <= 12 and 1 <= last_month <= 12):
        raise ValueError(f"Months run from 1 to 12, got {first_month} and {last_month}")
    candidates = range(first_year * 100, last_year * 100 + 13)
    return [
        f"{yyyymm:06d}"
        for yyyymm in candidates
        if first_month <= yyyymm % 100 <= last_month
    ]


@dataclass(frozen=True)
class MonthRange:
    """A contiguous, inclusive range of months. Either bound may be ``None`` for an open-ended range."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self) -> None:
        for bound in (self.first, self.last):
            if bound is not None and not re.fullmatch(_MONTH_PATTERN, bound):
                raise ValueError(f"A month is six digits, got {bound!r}")

    def __contains__(self, text: str) -> bool:
        return bool(re.fullmatch(_MONTH_PATTERN, text)) and (
            self.first or text
        ) <= text <= (self.last or text)

    def holds(self, column: str) -> Column:
        """Return the membership test as a filter, which enables partition pruning on tables partitioned by month."""
        month = col(column)
        return is_month(month) & month.between(
            self.first or "000000", self.last or "999999"
        )
