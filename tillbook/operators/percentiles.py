"""Exact percentiles that never gather a group's rows in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Row counts and percentiles of ``value`` per group.

    Returns the keys, ``rows`` (all rows), ``valued`` (those with a value) and
    one column per entry of ``percents``: the smallest value that at least so
    many percent of the values do not exceed, NULL without any. Rows are first
    counted per distinct value, so only those counts are ordered.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__rows"), F.count(value).alias("__n"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("__upto", F.sum("__n").over(so_far)).withColumn("__all", F.sum("__n").over(group))
    return ranked.groupBy(*keys).agg(
        F.sum("__rows").alias("rows"),
        F.sum("__n").alias("valued"),
        *[F.min(F.when(F.col("__upto") * 100 >= F.col("__all") * percent, F.col(value))).alias(name)
          for name, percent in percents.items()],
    )
