"""Exact counts of active customers over any span of days, from a summary that deliveries extend.

The summary holds the days on which each customer bought, without the sales
lines themselves, in one partition per delivery. A delivery adds its own days
and reads no earlier lines.

A customer who buys on a day is active for as many days as the span is long, or
until the next purchase, which then counts instead. Each purchase day thus adds
one customer on one date and takes one away on another. Running totals of these
changes are exact distinct counts for every day, at the cost of one row per
purchase day however long the span is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillbook.sources.incremental import last_partition, write_batch_partition

_DELIVERY = "_delivery"
_SUMMARY = "customer_id string, day date"


def purchase_days(spark: SparkSession, root: str, whole_every: int = 50) -> DataFrame:
    """Every customer's purchase days, each once, from the deliveries so far."""
    newest = last_partition(spark, root, _DELIVERY, -1)
    first = max(newest, 0) // whole_every * whole_every
    paths = [f"{root}/{_DELIVERY}={n}" for n in range(first, newest + 1)]
    days = spark.read.schema(_SUMMARY).parquet(*paths) if paths else spark.createDataFrame([], _SUMMARY)
    # A customer has few rows here, so one shuffle by customer serves this step and the next purchase.
    return days.where("customer_id IS NOT NULL AND day IS NOT NULL").repartition("customer_id").distinct()


def add_purchase_days(spark: SparkSession, root: str, delivery: int, sales_day: DataFrame, whole_every: int = 50) -> None:
    """Extend the summary under ``root`` by the lines of one delivery (columns customer_id and day).

    Deliveries are numbered from 0 without gaps. One that is complete changes
    nothing if it comes again; one that stopped is run again. Days may come in
    any order and more than once. Each delivery whose number ``whole_every``
    divides gathers the summary into one partition, so that readers open no
    older one; use the same number in all calls.
    """
    newest = last_partition(spark, root, _DELIVERY, -1)
    if delivery <= newest:
        return
    if delivery > newest + 1:
        raise ValueError(f"delivery {newest + 1} is missing before {delivery}")
    days = sales_day.select("customer_id", "day").where("customer_id IS NOT NULL AND day IS NOT NULL").distinct()
    if delivery and delivery % whole_every == 0:
        days = days.unionByName(purchase_days(spark, root, whole_every)).distinct()
    # The row without values gives an empty delivery a partition too.
    write_batch_partition(days.unionByName(spark.createDataFrame([(None, None)], _SUMMARY)), root, _DELIVERY, delivery)


def active_customers(days: DataFrame, customers: DataFrame, spans: list[int], as_of: dt.date | str | None = None) -> DataFrame:
    """Customers per day and region who bought in the last days, for each span: day, region, active_<span>d.

    ``days`` is what ``purchase_days`` returns and ``customers`` has one row per
    id with its region; others count under a NULL region. Every calendar day up
    to ``as_of`` (today when None) has a row while the longest span has a customer.
    """
    names = [f"active_{span}d" for span in spans]
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    visits = days.withColumn("following", following).join(customers.select("customer_id", "region"), "customer_id", "left")

    change = lambda date, values: F.struct(date.alias("day"), *[F.lit(v).alias(n) for n, v in zip(names, values)])
    comes = change(F.col("day"), [1] * len(spans))
    goes = [change(F.least(F.date_add("day", span), "following"), [-(other == span) for other in spans]) for span in spans]
    changes = visits.select("region", F.inline(F.array(comes, *goes))).groupBy("region", "day").agg(*[F.sum(n).alias(n) for n in names])

    so_far = Window.partitionBy("region").orderBy("day")
    totals = changes.select("region", "day", F.lead("day").over(so_far).alias("until"), *[F.sum(n).over(so_far).alias(n) for n in names])
    last = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    held = totals.where((F.col(f"active_{max(spans)}d") > 0) & (F.col("day") <= last))
    return held.select(F.explode(F.sequence("day", F.least(F.date_sub("until", 1), last))).alias("day"), "region", *names)
