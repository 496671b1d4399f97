"""KPI measures: exact distinct counts and money sums as decimal(38,2)."""

from pyspark.sql import Column, functions as F


def money_sum(value: Column | str) -> Column:
    """Sum of an exact money expression, as decimal(38,2); NULL over only NULLs."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value).cast("decimal(38,2)")


def distinct_count(value: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(F.col(value))
