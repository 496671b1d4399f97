"""History KPIs kept by touched days, against KPIs computed from everything at once."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tillbook import history_refresh
from tillbook.history_refresh import KPIS, changed_days, read_kpi, refresh_history_kpis
from tillbook.plans import curated, reporting
from tillbook.schemas import SALES_TX_RAW

LINES = ("order_id bigint, order_date date, customer_id string, product_id string, category string, subcategory string, "
         "quantity bigint, country string, revenue decimal(12,2), cogs decimal(12,2)")


def _lines(spark, days, seed):
    """Made-up history lines of the given days of 2024."""
    draw = random.Random(seed)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(draw.choice(days))
    return spark.createDataFrame(
        [(draw.randrange(90), day(), draw.choice(["1", "2", "3", "4", "", None]), draw.choice("PQ"), "c", None, draw.randrange(1, 5),
          draw.choice(["FR", "US", None]), Decimal(draw.randrange(99)), Decimal(1)) for _ in range(60)], LINES)


def _sales(spark, load, orders):
    """Made-up transactions: (order id, customer, country)."""
    when = dt.datetime(2024, 1, load)
    return spark.createDataFrame(
        [(o, when, c, None, country, Decimal(1), "EUR", "card", when, f"f{load}", k) for k, (o, c, country) in enumerate(orders)], SALES_TX_RAW)


def _deliveries(spark):
    return [
        (_lines(spark, range(9), 1), _sales(spark, 1, [(1, 1, "US"), (2, 2, "FR"), (None, 3, "FR"), (7, 4, "XX")])),
        # Order 1 moves to another country, and the order without an id to another customer.
        (_lines(spark, [20], 2), _sales(spark, 2, [(1, 1, "FR"), (None, 4, "AU"), (8, 2, "US"), (8, 2, "US")])),
        (_lines(spark, [20, 21], 3).limit(0), _sales(spark, 3, [(2, 2, "CA")])),
        (_lines(spark, [3], 4), _sales(spark, 4, []) ),
    ]


def _rebuilt(spark, deliveries):
    hist, sales = deliveries[0]
    for more_hist, more_sales in deliveries[1:]:
        hist, sales = hist.unionByName(more_hist), sales.unionByName(more_sales)
    customers = curated.ref_customers(curated.ref_sales_tx(sales, curated.country_region_map(spark)))
    fact = reporting.hist_sales_day(hist, customers)
    return {name: spark_rows(kpi(fact)) for name, kpi in KPIS.items()}


def test_every_delivery_equals_a_full_rebuild(spark, scratch, monkeypatch):
    deliveries, region, before = _deliveries(spark), "kpi_daily_region_sales", {}
    for number, (hist, sales) in enumerate(deliveries):
        if number == 1:
            # A stop in the middle of the KPI writes; readers keep the last complete delivery, and this one is run again.
            write = history_refresh.write_batch_partition

            def stopping(df, path, *more):
                if path.endswith("category_sales"):
                    raise RuntimeError("stopped")
                write(df, path, *more)

            monkeypatch.setattr(history_refresh, "write_batch_partition", stopping)
            with pytest.raises(RuntimeError):
                refresh_history_kpis(spark, scratch, number, hist, sales, whole_every=2)
            monkeypatch.setattr(history_refresh, "write_batch_partition", write)
            assert {r[:2]: r for r in spark_rows(read_kpi(spark, scratch, region))} == before
        for _ in range(2):
            refresh_history_kpis(spark, scratch, number, hist, sales, whole_every=2)
        rebuilt = _rebuilt(spark, deliveries[: number + 1])
        assert {name: spark_rows(read_kpi(spark, scratch, name)) for name in KPIS} == rebuilt

        # The record of changes names exactly the rows that differ.
        now = {r[:2]: r for r in rebuilt[region]}
        changed = {}
        for key in now.keys() | before.keys():
            if now.get(key) != before.get(key):
                changed[key[0]] = changed.get(key[0], 0) + 1
        found = changed_days(spark, scratch).where(F.col("delivery") == number).collect()
        assert {r.day.isoformat(): r.changed_rows for r in found} == changed
        before = now
    # The last delivery is of one day, and writes only that one.
    written = spark.read.parquet(f"{scratch}/{region}/_delivery=3").select("day").distinct().collect()
    assert [r.day for r in written] == [dt.date(2024, 1, 4)]
