"""Logging and error reporting helpers that let jobs report results and bad input without aborting."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("wakeline")

_MAX_LOGGED_ROWS = 20


class JobFailed(RuntimeError):
    """Raised at the end of a job that could not process some of its input. ``report`` covers all input."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def format_error(error: BaseException) -> str:
    """Format an exception as a single line for a report."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


def log_report(report_df: DataFrame, title: str) -> None:
    """Log the first few rows of a report if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        rows = report_df.orderBy(report_df.columns[0]).take(_MAX_LOGGED_ROWS + 1)
        for row in rows[:_MAX_LOGGED_ROWS]:
            log.info("%s: %s", title, row.asDict())
        if len(rows) > _MAX_LOGGED_ROWS:
            log.info("%s: there are more, see the report", title)


def log_problems(problems_df: DataFrame, title: str) -> bool:
    """Log the first few problem rows as warnings and return whether there are any."""
    rows = problems_df.orderBy(*problems_df.columns).take(_MAX_LOGGED_ROWS + 1)
    for row in rows[:_MAX_LOGGED_ROWS]:
        log.warning("%s: %s", title, ": ".join(map(str, row)))
    if len(rows) > _MAX_LOGGED_ROWS:
        log.warning("%s: there are more, see the report", title)
    return bool(rows)
