"""Datasets whose exact rows are open, checked against brute-force versions."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillbook import jobs
from tests.compare import spark_rows

AS_OF = "2024-12-31"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_region_kpi_is_close_to_exact(spark, tables):
    approx = jobs.kpi_daily_region_sales_approx(spark, tables, AS_OF)
    exact = jobs.kpi_daily_region_sales(spark, tables, AS_OF)
    a = {(r.day, r.region): r for r in approx.collect()}
    e = {(r.day, r.region): r for r in exact.collect()}
    assert a.keys() == e.keys() and len(a) == approx.count()
    close = 0
    for key, want in e.items():
        got = a[key]
        assert (got.units, got.revenue, got.cogs, got.gross_margin) == (want.units, want.revenue, want.cogs, want.gross_margin)
        ok = True
        for c in ("orders", "customers"):
            est, true = got[c], want[c]
            if true > 0:
                assert est >= 1
            ok &= abs(est - true) <= 0.05 * true
        close += ok
    assert close >= 0.95 * len(e)


@pytest.mark.parametrize("name,source", [
    ("latest_days_topk", "kpi_daily_product_sales"),
    ("latest_category_days_topk", "kpi_daily_category_sales"),
    ("latest_partner_days_topk", "kpi_daily_partner_sales"),
])
def test_latest_days_preview(spark, tables, name, source):
    kwargs = {"as_of": AS_OF} if "as_of" in getattr(jobs, name).__code__.co_varnames else {}
    top = [tuple(r) for r in getattr(jobs, name)(spark, tables, **kwargs).collect()]
    full = [tuple(r) for r in getattr(jobs, source)(spark, tables, **kwargs).collect()]
    assert len(top) == min(10, len(full))
    assert not Counter(top) - Counter(full)
    days = [t[0] for t in top]
    assert days == sorted(days, reverse=True)
    left_out = Counter(full) - Counter(top)
    assert all(t[0] <= days[-1] for t in left_out.elements())


def test_preview_rows_come_from_the_fact(spark, tables):
    preview = Counter(tuple(r) for r in jobs.preview_fact_rows(spark, tables, AS_OF).collect())
    fact = Counter(tuple(r) for r in jobs.v_hist_sales_day(spark, tables, AS_OF).collect())
    assert sum(preview.values()) == min(10, sum(fact.values()))
    assert not preview - fact


def test_one_category_per_product(spark, tables):
    one = jobs.kpi_daily_product_sales_one_category(spark, tables, AS_OF)
    kpi = jobs.kpi_daily_product_sales(spark, tables, AS_OF)
    assert spark_rows(one.drop("product_name", "category", "brand")) == spark_rows(kpi)
    per_product = one.groupBy("product_id").agg(F.count_distinct(F.coalesce("category", F.lit("\u0000"))).alias("n"))
    assert per_product.where("n > 1").count() == 0
    products = jobs.ref_products(spark, tables).select(F.col("sku").alias("product_id"), F.col("category").alias("cat"))
    hist = jobs.ref_hist_sales(spark, tables, AS_OF).select("product_id", F.col("category").alias("hcat")).distinct()
    chosen = one.select("product_id", "category").distinct().join(products, "product_id", "left")
    fallback = chosen.where(F.col("cat").isNull()).join(hist, "product_id", "left")
    bad = fallback.groupBy("product_id", "category").agg(
        F.max(F.col("hcat").eqNullSafe(F.col("category")).cast("int")).alias("found")).where("found = 0")
    assert bad.count() == 0
    assert chosen.where(F.col("cat").isNotNull() & (F.col("cat") != F.col("category"))).count() == 0


def test_rejects_and_curated_split_the_lines(spark, tables):
    typed = jobs.hist_sales_file_load(spark, tables).select("file_name", "line_no")
    rejects = jobs.hist_sales_rejects(spark, tables, AS_OF).select("file_name", "line_no")
    kept = jobs.ref_hist_sales(spark, tables, AS_OF).count()
    assert rejects.count() + kept == typed.count()
    assert rejects.join(typed, ["file_name", "line_no"], "left_anti").count() == 0


def test_monthly_rollup_of_daily_sketches(spark, tables):
    from tillbook.plans import reporting

    fact = jobs.v_hist_sales_day(spark, tables, AS_OF)
    daily = reporting.region_sales_sketches(fact)
    monthly = reporting.sketch_estimates(
        reporting.rollup_sketches(daily, [F.trunc("day", "MONTH").alias("month"), "region"]), ["month", "region"])
    exact = fact.groupBy(F.trunc("day", "MONTH").alias("month"), "region").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"))
    got = {(r.month, r.region): r for r in monthly.collect()}
    want = {(r.month, r.region): r for r in exact.collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert g.units == w.units
        assert abs(g.orders - w.orders) <= 0.05 * w.orders + 1
        assert abs(g.customers - w.customers) <= 0.05 * w.customers + 1
