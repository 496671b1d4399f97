"""Analyses over the raw feeds and the curated history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillbook.functions import json_fields, strict_decimal
from tillbook.operators import exact_percentiles, money_sum, passes_all
from tillbook.plans.curated import hist_sales_rules, hist_sales_typed, partner_order_fields


def sales_load_latency_distribution(sales_tx_raw: DataFrame) -> DataFrame:
    """Percentiles of the days between order and load, per load day."""
    load_day = F.col("_loaded_at").cast("date")
    delays = sales_tx_raw.select(
        load_day.alias("load_day"), F.datediff(load_day, F.col("order_ts").cast("date")).cast("bigint").alias("delay")
    )
    spread = exact_percentiles(delays, ["load_day"], "delay", {"p50": 50, "p90": 90, "p95": 95, "p99": 99})
    return spread.drop("rows").withColumnRenamed("valued", "rows_timed")


def hist_sales_duplicate_lines(lines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per export file: lines that repeat an earlier one, and what the curated table counts again for them.

    Lines are first counted per text and file, so a text repeated any number of
    times is one row from there on; equal texts parse alike, so each is parsed once.
    """
    texts = (
        lines.where(F.col("line_no") > 1)
        .groupBy("line", "file_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no"))
    )
    first_file = F.row_number().over(Window.partitionBy("line").orderBy("file_name")) == 1
    texts = texts.withColumn("again", F.col("n") - first_file.cast("bigint"))
    kept = (
        hist_sales_typed(texts.where(F.col("again") > 0))
        .where(passes_all(hist_sales_rules(as_of)))
        .select("file_name", "line_no", "revenue")
    )
    return (
        texts.drop("line").join(kept, ["file_name", "line_no"], "left")
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("data_lines"),
            F.sum("again").alias("repeats"),
            F.sum(F.col("n") - 1).alias("repeats_in_file"),
            F.sum(F.when(F.col("revenue").isNotNull(), F.col("again")).otherwise(0)).alias("kept_repeats"),
            F.coalesce(money_sum(F.col("revenue") * F.col("again")), F.lit(0)).cast("decimal(38,2)").alias("kept_revenue"),
        )
    )


def _whole_seconds(ts: Column) -> Column:
    """Seconds since 1970 on the timestamp's own clock, without the fraction."""
    return F.unix_date(ts.cast("date")).cast("bigint") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def partner_order_status_changes(partner_orders_raw: DataFrame) -> DataFrame:
    """How often, and how fast, each partner's orders move from one status to another."""
    versions = partner_order_fields(partner_orders_raw, lenient_measures=True).where(
        F.col("partner_order_id").isNotNull() & F.col("status").isNotNull()
    )
    before = Window.partitionBy("partner_order_id").orderBy("_loaded_at", "_file_row", "_file_name")
    steps = versions.select(
        "partner",
        F.lag(F.upper("status")).over(before).alias("from_status"),
        F.upper("status").alias("to_status"),
        (_whole_seconds(F.col("event_ts")) - F.lag(_whole_seconds(F.col("event_ts"))).over(before)).alias("seconds"),
    ).where(F.col("from_status") != F.col("to_status"))
    spread = exact_percentiles(steps, ["partner", "from_status", "to_status"], "seconds", {"median_seconds": 50})
    return spread.withColumnsRenamed({"rows": "changes", "valued": "timed_changes"})


def products_bought_together(hist_sales: DataFrame) -> DataFrame:
    """Pairs of products in one order, with lift: how much more often than by chance.

    Orders are cut to their distinct products before they meet themselves, so
    repeated lines cost nothing.
    """
    orders = hist_sales.agg(F.count_distinct("order_id")).scalar()
    items = hist_sales.where(F.col("product_id") != "").select("order_id", "product_id").distinct()
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (
        items.withColumnRenamed("product_id", "product_a")
        .join(items.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"))
    )


def daily_sales_vs_catalog_price(product_kpi: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Daily product revenue next to its value at the catalog price in force that day.

    Catalog versions, one per product and load day, and KPI rows are ordered
    together by day; each KPI row takes the version last seen before it. A
    product has at most two such rows a day, however often it sells.
    """
    lineage = ["_loaded_at", "_file_row", "_file_name"]
    versions = (
        json_fields(products_raw, ["sku", "price"], lineage)
        .where(F.col("sku").isNotNull())
        .select(F.col("sku").alias("product_id"), F.col("_loaded_at").cast("date").alias("day"),
                F.struct(strict_decimal(F.col("price"), 10, 2).alias("price")).alias("version"), F.struct(*lineage).alias("age"))
        .groupBy("product_id", "day")
        .agg(F.max_by("version", "age").alias("version"))
    )
    sales = product_kpi.select("product_id", "day", "units", "revenue", F.lit(True).alias("sold"))
    so_far = Window.partitionBy("product_id").orderBy("day", F.col("sold").asc_nulls_first())
    priced = sales.unionByName(versions, allowMissingColumns=True).withColumn(
        "catalog_price", F.last("version", ignorenulls=True).over(so_far)["price"]
    )
    value = (F.col("units") * F.col("catalog_price")).cast("decimal(38,2)")
    return priced.where("sold").select(
        "day", "product_id", "units", "revenue", "catalog_price",
        value.alias("catalog_value"), (F.col("revenue") - value).cast("decimal(38,2)").alias("price_gap"),
    )


def customer_retention_cohorts(sales_tx: DataFrame) -> DataFrame:
    """Per month of a customer's first order: who buys again in later months, how often and for how much.

    Orders are first summed per customer and month, so a customer with very
    many orders is a few rows when the first month is looked up.
    """
    month = F.trunc(F.col("order_ts").cast("date"), "month")
    monthly = (
        sales_tx.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy("customer_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue"))
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        monthly.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue"))
    )
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "orders", "revenue")


def partner_sales_restatements(partner_orders_raw: DataFrame, ages: list[int]) -> DataFrame:
    """Each partner's daily sales as reported 0, 1, ... days later, next to what they are now.

    A version of an order stands in a report if it was loaded by then and the
    order's next version was not. So each version is compared with the next one
    only, and all ages are summed in one pass.
    """
    lineage = ["_loaded_at", "_file_row", "_file_name"]
    following = F.lead("_loaded_at").over(Window.partitionBy("partner_order_id").orderBy(*lineage))
    versions = (
        partner_order_fields(partner_orders_raw, lenient_measures=True)
        .where(F.col("partner_order_id").isNotNull())
        .select(F.col("event_ts").cast("date").alias("day"), "partner", (F.col("quantity") * F.col("unit_price")).alias("value"),
                F.col("_loaded_at").cast("date").alias("loaded"), following.cast("date").alias("following"))
        .where(F.col("day").isNotNull())
    )
    final = F.col("following").isNull()
    reports = {age: (F.col("loaded") <= F.date_add("day", age)) & (final | (F.col("following") > F.date_add("day", age))) for age in ages}
    total = lambda stands: F.coalesce(money_sum(F.when(stands, F.col("value"))), F.lit(0)).cast("decimal(38,2)")
    sums = versions.groupBy("day", "partner").agg(
        F.count_if(final).alias("final_orders"), total(final).alias("final_revenue"),
        F.array(*[F.struct(F.lit(age).alias("age_days"), F.count_if(stands).alias("orders"), total(stands).alias("revenue"))
                  for age, stands in reports.items()]).alias("reports"),
    )
    reported = (F.col("final_orders") > 0) | F.exists("reports", lambda report: report["orders"] > 0)
    return sums.where(reported).select("day", "partner", F.inline("reports"), "final_orders", "final_revenue")
