"""Lookup tables whose size the code fixes."""

from pyspark.sql import DataFrame, SparkSession, functions as F


def literal_lookup(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small lookup table from literal rows; its size is fixed by the code."""
    return F.broadcast(spark.createDataFrame(rows, schema))
