"""Preview the rows with the latest days."""

from pyspark.sql import DataFrame, functions as F


def latest_days_topk(df: DataFrame, n: int = 10, day: str = "day") -> DataFrame:
    """``n`` rows with the latest ``day``, returned by day descending.

    Remaining columns break ties so the choice is repeatable; Spark plans this
    as ``TakeOrderedAndProject`` (a per-task top-n, then a merge of at most
    ``n`` rows per task), never a full sort.
    """
    others = [F.col(c).asc_nulls_first() for c in df.columns if c != day]
    return df.orderBy(F.col(day).desc_nulls_last(), *others).limit(n)
