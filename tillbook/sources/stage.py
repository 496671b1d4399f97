"""Listing of staged feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillbook.sources.feeds import qualified_root, relative_name


def list_stage(spark: SparkSession, stage_root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``stage_root`` (recursively) with size and modification time.

    The binary-file source is read without its ``content`` column, so Spark
    lists the files and never opens them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    root = qualified_root(spark, stage_root)
    return reader.load(stage_root).select(
        relative_name(F.col("path"), root).alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )
