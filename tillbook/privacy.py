"""Erase customers from the stored sales transactions and the tables curated from them.

The raw table is rewritten load by load, and only the loads that name one of the
persons. Their cleaned rows are first written beside the table as a whole, and
then put in place. If the job stops between the two, or half-way through, its
next run finishes from that copy, so no row is lost. The curated tables are
published anew, and every older copy of them is emptied.

Files that the rows came from, and backups, lie outside these tables and need a
rule of their own.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillbook.plans import curated
from tillbook.sources.incremental import path_exists, write_batch_partition
from tillbook.sources.versions import publish, stage_table, table_folders


def same_email(email: Column) -> Column:
    """An email as it is compared: without surrounding blanks and the case of A to Z."""
    return F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)


def persons_marked(sales: DataFrame, customer_ids: list[int]) -> DataFrame:
    """``sales`` with listed (the row's customer is one of ``customer_ids``) and theirs (its email is one of their emails)."""
    listed = F.coalesce(F.col("customer_id").isin(customer_ids), F.lit(False))
    emails = sales.where(listed & F.col("email").isNotNull()).select(same_email(F.col("email")).alias("__email")).distinct()
    marked = sales.withColumn("listed", listed).join(emails, same_email(F.col("email")) == F.col("__email"), "left")
    return marked.withColumn("theirs", F.col("__email").isNotNull()).drop("__email")


def _finish_rewrite(spark: SparkSession, raw_table: str, copy: str) -> None:
    """Put the cleaned loads of a complete copy in place, then empty the copy."""
    if not path_exists(spark, f"{copy}/_rewrite=0"):
        return
    rows = spark.read.parquet(copy).drop("_rewrite")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_load_batch").parquet(raw_table)
    _empty(spark, copy, rows)


def _empty(spark: SparkSession, path: str, like: DataFrame) -> None:
    spark.createDataFrame([], like.schema).write.mode("overwrite").parquet(path)


def rewrite_raw_sales(spark: SparkSession, raw_table: str, customer_ids: list[int]) -> None:
    """Set the persons' ids and emails to NULL in the raw sales table, which ``append_new_files`` keeps.

    An email is erased wherever it occurs, also on rows of other customers or
    of none. All other values and rows stay. Don't load new files meanwhile.
    """
    copy = f"{raw_table.rstrip('/')}_rewrite"
    _finish_rewrite(spark, raw_table, copy)
    sales = spark.read.parquet(raw_table)
    marked = persons_marked(sales, customer_ids)
    loads = [r[0] for r in marked.where("listed OR theirs").select("_load_batch").distinct().collect()]
    if not loads:
        return
    cleaned = (
        marked.where(F.col("_load_batch").isin(loads))
        .withColumn("customer_id", F.when(~F.col("listed"), F.col("customer_id")))
        .withColumn("email", F.when(~(F.col("listed") | F.col("theirs")), F.col("email")))
        .select(*sales.columns)
    )
    # The copy's only partition appears by one rename, once all of it is written.
    write_batch_partition(cleaned, copy, "_rewrite", 0)
    _finish_rewrite(spark, raw_table, copy)


def erase_customers(spark: SparkSession, raw_table: str, tables_root: str, customer_ids: list[int]) -> None:
    """Erase the customers' ids and emails from the raw sales table, curated sales and customers.

    The curated tables under ``tables_root`` are rebuilt and published. Earlier
    versions keep all other tables, but find these two empty. KPIs that use the
    customers' regions follow with the next run of the warehouse. A second run
    with the same ids changes nothing.
    """
    rewrite_raw_sales(spark, raw_table, customer_ids)
    raw = spark.read.parquet(raw_table).drop("_load_batch")
    staged = {"sales_tx": stage_table(curated.ref_sales_tx(raw, F.broadcast(curated.country_region_map(spark))), tables_root, "sales_tx")}
    staged["customers"] = stage_table(curated.ref_customers(spark.read.parquet(staged["sales_tx"])), tables_root, "customers")
    publish(spark, tables_root, staged)
    for name, current in staged.items():
        for path in table_folders(spark, tables_root, name):
            if path != current:
                _empty(spark, path, spark.read.parquet(current))
