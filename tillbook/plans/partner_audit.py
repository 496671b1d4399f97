"""Per-load audit of the incremental partner refresh, computed in batch.

The streaming refresh (``tillbook.streaming.partner_refresh``) consumes the
raw partner feed in micro-batches. When every load is its own batch, what each
batch receives and which days it must recompute follows from the feed alone:
the state an order has before load ``L`` is its newest version from the most
recent earlier load holding it. These functions derive that with one shuffle
by order id and window functions, for every load at once, so the audit scales
with the feed instead of replaying thousands of loads one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillbook.functions import day_of
from tillbook.plans.curated import partner_order_fields


def _feed_rows(partner_orders_raw: DataFrame) -> DataFrame:
    return partner_order_fields(partner_orders_raw, lenient_measures=True).where(
        F.col("partner_order_id").isNotNull()
    )


def affected_days_per_load(partner_orders_raw: DataFrame) -> DataFrame:
    """(batch_loaded_at, day): days a per-load refresh batch must recompute.

    A day is affected when a row of the load has an event on it, or when the
    load replaces an order whose current version has an event on it (the day
    the order leaves).
    """
    rows = _feed_rows(partner_orders_raw)
    incoming = rows.where(F.col("event_ts").isNotNull()).select(
        F.col("_loaded_at").alias("batch_loaded_at"), day_of(F.col("event_ts")).alias("day")
    )
    # Newest version of each order within each load; all rows of a load share
    # _loaded_at, so the tie-breakers are the file row and file name.
    per_load = rows.groupBy("partner_order_id", "_loaded_at").agg(
        F.max_by("event_ts", F.struct("_file_row", "_file_name")).alias("__event_ts")
    )
    previous = F.lag("__event_ts").over(Window.partitionBy("partner_order_id").orderBy("_loaded_at"))
    leaving = (
        per_load.select(F.col("_loaded_at").alias("batch_loaded_at"), previous.alias("__prev_ts"),
                        F.row_number().over(Window.partitionBy("partner_order_id").orderBy("_loaded_at")).alias("__n"))
        .where((F.col("__n") > 1) & F.col("__prev_ts").isNotNull())
        .select("batch_loaded_at", day_of(F.col("__prev_ts")).alias("day"))
    )
    return incoming.unionByName(leaving).distinct()


def refresh_status_per_load(partner_orders_raw: DataFrame) -> DataFrame:
    """One status record per load, as the refresh reports it.

    ``stream_rows`` counts rows with a typed id (repeats included, before
    deduplication); ``affected_days`` counts the days to recompute.
    """
    loads = partner_orders_raw.select(F.col("_loaded_at").alias("batch_loaded_at")).distinct()
    received = _feed_rows(partner_orders_raw).groupBy(F.col("_loaded_at").alias("batch_loaded_at")).agg(
        F.count(F.lit(1)).alias("stream_rows")
    )
    days = affected_days_per_load(partner_orders_raw).groupBy("batch_loaded_at").agg(
        F.count(F.lit(1)).alias("affected_days")
    )
    out = loads.join(received, "batch_loaded_at", "left").join(days, "batch_loaded_at", "left")
    rows_n = F.coalesce(F.col("stream_rows"), F.lit(0)).cast("bigint")
    days_n = F.coalesce(F.col("affected_days"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_loaded_at",
        rows_n.alias("stream_rows"),
        days_n.alias("affected_days"),
        F.when(rows_n == 0, F.lit("NOOP - stream rows = 0"))
        .otherwise(F.format_string("OK - stream_rows=%d affected_days=%d", rows_n, days_n))
        .alias("status"),
    )
