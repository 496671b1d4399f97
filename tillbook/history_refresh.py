"""Daily history KPIs that a delivery brings up to date by computing only its days.

A delivery holds new history lines, new sales transactions or both. New lines
touch their own days. A transaction can give a customer another region, and that
touches all earlier days on which the customer bought. The KPI rows of touched
days are computed anew from the stored lines of just these days.

Everything a delivery writes goes to partitions of its own: ``lines`` (sorted by
day, so that a scan skips other days), ``orders`` (the order versions that won),
``regions`` (per customer and region, how many orders came or went) and the KPI
rows of the touched days. A customer's region follows from sums over
``regions``, so no earlier transaction is read again. A record in ``done``, with
the touched days, publishes all of it at once: readers take a day from the
newest complete delivery that touched it. A delivery reads only complete ones
before it, so one that stopped anywhere is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillbook.operators import latest_per_key
from tillbook.plans import curated, reporting
from tillbook.sources.incremental import path_exists, write_batch_partition
from tillbook.sources.tables import stored

REGION_KPI = "kpi_daily_region_sales"
#: KPI tables and how each is computed from the daily sales fact.
KPIS = {
    REGION_KPI: reporting.kpi_daily_region_sales,
    "kpi_daily_product_sales": reporting.kpi_daily_product_sales,
    "kpi_daily_category_sales": reporting.kpi_daily_category_sales,
    "kpi_daily_country_sales": reporting.kpi_daily_country_sales,
}
DELIVERY = "_delivery"
VERSION = ["_loaded_at", "_file_row", "_file_name"]
_DONE = "days array<date>, own array<date>, whole boolean"


def _earlier(spark: SparkSession, path: str, delivery: int, like: DataFrame) -> DataFrame:
    """What the deliveries before this one added to a log; nothing before the first."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(f"{_ddl(like)}, {DELIVERY} bigint").parquet(path).where(F.col(DELIVERY) < delivery).drop(DELIVERY)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _region(counts: str = "n") -> Column:
    """Smallest region with at least one current order, from summed order counts."""
    return F.min(F.when(F.col(counts) > 0, F.col("region")))


def _add_transactions(spark: SparkSession, root: str, delivery: int, sales: DataFrame) -> DataFrame:
    """Record the delivery's transactions; returns the ids of customers whose region they change."""
    regions = F.broadcast(curated.country_region_map(spark).withColumnRenamed("country", "__country"))
    rows = latest_per_key(sales, ["order_id"]).join(regions, F.col("country") == F.col("__country"), "left")
    rows = rows.select("order_id", F.col("customer_id").cast("string").alias("customer_id"), "region", *VERSION)
    version = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in VERSION])
    earlier = _earlier(spark, f"{root}/orders", delivery, rows)
    same = lambda a, b: F.col(f"{a}.order_id").eqNullSafe(F.col(f"{b}.order_id"))
    # All orders without an id count as one, as in the curated table.
    known = latest_per_key(earlier.alias("old").join(rows.select("order_id").alias("new"), same("old", "new"), "left_semi"), ["order_id"])
    joined = rows.alias("new").join(known.alias("old"), same("new", "old"), "left")
    won = joined.where(F.col("old._file_name").isNull() | (version("new") > version("old")))
    won = stored(won.select("new.*", F.col("old.customer_id").alias("old_customer"), F.col("old.region").alias("old_region")), "won-orders")

    came = won.select("customer_id", "region", F.lit(1).alias("n"))
    went = won.select(F.col("old_customer").alias("customer_id"), F.col("old_region").alias("region"), F.lit(-1).alias("n"))
    counts = came.unionByName(went).where("customer_id IS NOT NULL AND region IS NOT NULL").groupBy("customer_id", "region").agg(F.sum("n").alias("n")).where("n <> 0")
    change = stored(counts, "region-changes")
    before = _earlier(spark, f"{root}/regions", delivery, change).join(change.select("customer_id").distinct(), "customer_id", "left_semi")
    both = before.withColumn("before", F.col("n")).unionByName(change.withColumn("before", F.lit(0).cast("bigint")))
    summed = both.groupBy("customer_id", "region").agg(F.sum("before").alias("before"), F.sum("n").alias("n"))
    moved = summed.groupBy("customer_id").agg(_region("before").alias("old"), _region().alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    moved = stored(moved.select("customer_id"), "moved-customers")
    write_batch_partition(won.select(*rows.columns), f"{root}/orders", DELIVERY, delivery)
    write_batch_partition(change, f"{root}/regions", DELIVERY, delivery)
    return moved


def _changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per day, the regions whose KPI row is new, gone or different."""
    measures = [c for c in new.columns if c not in ("day", "region")]
    both = old.withColumn("side", F.lit(0)).unionByName(new.withColumn("side", F.lit(1)))
    # Equal rows of both sides fall into one group with two members.
    single = both.groupBy("day", "region", *measures).agg(F.count(F.lit(1)).alias("sides")).where("sides = 1")
    return single.select("day", "region").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("changed_rows"))


def _done(spark: SparkSession, root: str, before: int | None) -> DataFrame:
    records = spark.read.schema(f"{_DONE}, {DELIVERY} bigint").parquet(f"{root}/done")
    return records if before is None else records.where(F.col(DELIVERY) < before)


def read_kpi(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame:
    """A KPI table as the last complete delivery left it, or the last one before a given delivery."""
    done = _done(spark, root, before)
    days = done.select(DELIVERY, F.explode("days" if name == REGION_KPI else "own").alias("day"))
    newest = days.groupBy("day").agg(F.max(DELIVERY).alias(DELIVERY))
    whole = done.where("whole").agg(F.max(DELIVERY)).first()[0] or 0
    rows = spark.read.parquet(f"{root}/{name}").where(F.col(DELIVERY) >= whole)
    return rows.join(newest, ["day", DELIVERY], "left_semi").select(*[c for c in rows.columns if c != DELIVERY])


def changed_days(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery and day: delivery, day and how many regions' KPI rows it changed."""
    changes = spark.read.parquet(f"{root}/changes").join(_done(spark, root, None).select(DELIVERY), DELIVERY, "left_semi")
    return changes.select(F.col(DELIVERY).cast("bigint").alias("delivery"), "day", "changed_rows")


def refresh_history_kpis(spark: SparkSession, root: str, delivery: int, hist_sales: DataFrame, sales_tx_raw: DataFrame, whole_every: int = 100) -> None:
    """Bring the daily history KPIs under ``root`` up to date after a delivery.

    ``delivery`` is its number, from 0; deliveries come one at a time in
    ascending order, and one that is complete changes nothing if it comes again.
    ``hist_sales`` holds its curated history lines and ``sales_tx_raw`` its
    transactions; either may be empty. Each delivery whose number ``whole_every``
    divides writes the KPI tables as a whole, so that readers open no older one.
    """
    root = root.rstrip("/")
    if path_exists(spark, f"{root}/done/{DELIVERY}={delivery}"):
        return
    moved = _add_transactions(spark, root, delivery, sales_tx_raw)
    lines = reporting.hist_sales_lines(hist_sales)
    by_day = lines.repartitionByRange("day", "order_id").sortWithinPartitions("day")
    write_batch_partition(by_day, f"{root}/lines", DELIVERY, delivery)

    history = spark.read.schema(f"{_ddl(lines)}, {DELIVERY} bigint").parquet(f"{root}/lines").where(F.col(DELIVERY) <= delivery)
    # One row per calendar day at most passes through the driver.
    own = {r.day for r in history.where(F.col(DELIVERY) == delivery).select("day").distinct().collect()}
    touched = own | {r.day for r in history.join(moved, "customer_id", "left_semi").select("day").distinct().collect()}
    of_days = lambda df, days: df.where(F.col("day").isin(sorted(days)))
    first, whole = not path_exists(spark, f"{root}/done"), delivery % whole_every == 0

    regions = _earlier(spark, f"{root}/regions", delivery + 1, spark.createDataFrame([], "customer_id string, region string, n bigint"))
    summed = regions.groupBy("customer_id", "region").agg(F.sum("n").alias("n"))
    # Stored, so that a customer with very many lines can be split over tasks.
    profiles = stored(summed.groupBy("customer_id").agg(_region().alias("region")), "customer-regions")
    for name, kpi in KPIS.items():
        days = touched if name == REGION_KPI else own
        fact = of_days(history, days)
        new = kpi(fact.join(profiles, "customer_id", "left") if name == REGION_KPI else fact)
        old = read_kpi(spark, root, name, delivery) if not first and (whole or name == REGION_KPI) else None
        if name == REGION_KPI:
            new = stored(new, "region-kpi")
            changes = _changed_rows(new.limit(0) if first else of_days(old, days), new)
            write_batch_partition(changes, f"{root}/changes", DELIVERY, delivery)
        if whole and not first:
            new = new.unionByName(old.where(~F.col("day").isin(sorted(days))))
        write_batch_partition(new.coalesce(1) if len(days) < 32 else new, f"{root}/{name}", DELIVERY, delivery)

    every = {r.day for r in history.select("day").distinct().collect()} if whole else set()
    record = (sorted(touched | every), sorted(own | every), whole)
    write_batch_partition(spark.createDataFrame([record], _DONE), f"{root}/done", DELIVERY, delivery)
