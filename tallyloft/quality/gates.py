"""Quality gates: checks that a new table version must pass before it is published.

Each check takes the written rows and returns an error message, or ``None`` if they pass. Messages
are logged, so they may include counts but never row values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.dates import midnight
from tallyloft.functions.text import named
from tallyloft.quality import checks

QualityCheck = Callable[[DataFrame], str | None]


def not_empty(rows: DataFrame) -> str | None:
    """Check that there is at least one row."""
    return "the result is empty" if rows.isEmpty() else None


def no_duplicate_rows(rows: DataFrame) -> str | None:
    """Check that there are no exact duplicate rows."""
    report = checks.count_duplicate_rows(rows).first()
    return None if report.passed else f"{report.surplus_rows} rows are repeats"


def require_unique_key(*key: str) -> QualityCheck:
    """Return a check that ``key`` is unique."""

    def check(rows: DataFrame) -> str | None:
        report = checks.key_uniqueness(rows, key).select("repeated_keys").first()
        if report and report.repeated_keys:
            return f"{report.repeated_keys} values of the key ({', '.join(key)}) repeat"
        return None

    return check


def require_max_lengths(limits: Mapping[str, int]) -> QualityCheck:
    """Return a check that no string exceeds its column's length limit."""

    def check(rows: DataFrame) -> str | None:
        failure = checks.text_lengths(rows, limits).filter(~F.col("passed")).first()
        return (
            failure
            and f"{failure.too_long_rows} values of {failure.column_name} are too long"
        )

    return check


def require_fresh_since(time_column: str, cutoff_date: date) -> QualityCheck:
    """Return a check that at least one row is dated on or after ``cutoff_date``."""

    def check(rows: DataFrame) -> str | None:
        is_stale = rows.filter(named(time_column) >= midnight(cutoff_date)).isEmpty()
        return f"no {time_column} is from {cutoff_date} or later" if is_stale else None

    return check
