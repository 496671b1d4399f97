import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.plans import curated, reporting, access, partner_audit
from tillbook.schemas import SALES_TX_RAW, PAYLOAD_RAW, HIST_SALES_LINES, REGION_ACCESS
from tests import fixtures as fx

AS_OF = "2024-12-31"


@pytest.fixture(scope="module")
def sales(spark):
    raw = spark.createDataFrame(fx.sales_raw_rows(), SALES_TX_RAW)
    return curated.ref_sales_tx(raw, curated.country_region_map(spark))


@pytest.fixture(scope="module")
def customers(sales):
    return curated.ref_customers(sales)


@pytest.fixture(scope="module")
def hist(spark):
    lines = spark.createDataFrame(fx.hist_line_rows(), HIST_SALES_LINES)
    return curated.ref_hist_sales(curated.hist_sales_typed(lines), AS_OF)


@pytest.fixture(scope="module")
def products(spark):
    return curated.ref_products(spark.createDataFrame(fx.products_raw_rows(), PAYLOAD_RAW))


@pytest.fixture(scope="module")
def fact(hist, customers):
    return reporting.hist_sales_day(hist, customers)


def test_ref_sales_keeps_newest_version_and_maps_regions(sales):
    got = sorted(((r.order_id, r.amount, r.region) for r in sales.collect()), key=lambda t: (t[0] is None, t[0] or 0))
    assert got == [(1, Decimal("11.00"), "EU"), (2, Decimal("21.00"), "AMER"), (3, Decimal("30.00"), None),
                   (None, Decimal("6.00"), "EU")]


def test_ref_customers_takes_independent_minima(customers):
    got = {r.customer_id: tuple(r)[1:] for r in customers.collect()}
    assert got == {
        "10": ("a@example.com", "FR", "AMER", fx.LOAD1, fx.LOAD2),
        "11": ("c@example.com", "BR", None, fx.LOAD1, fx.LOAD1),
    }


def test_ref_products_case_sensitive_keys_and_rounding(products):
    got = {r.sku: (r.product_name, r.category, r.price) for r in products.collect()}
    assert got == {"P1": ("Mug XL", "Home", Decimal("20.00")), "P2": ("Pen", None, Decimal("2.00"))}


def test_hist_rules_keep_first_four_lines_and_decode_cp1252(spark, hist):
    assert sorted(r.order_id for r in hist.collect()) == [100, 100, 101, 102]
    lines = spark.createDataFrame(fx.hist_line_rows(), HIST_SALES_LINES)
    cities = {r.city for r in curated.hist_sales_typed(lines).collect()}
    assert "Cœuilly" in cities and "Zürich" in cities


def test_hist_rejects_name_failed_rules(spark):
    lines = spark.createDataFrame(fx.hist_line_rows(), HIST_SALES_LINES)
    rejects = curated.hist_sales_rejects(curated.hist_sales_typed(lines), AS_OF)
    got = {r.line_no: r.failed_rules for r in rejects.collect()}
    assert got == {6: ["order_date_after_as_of"], 7: ["quantity_not_positive"], 8: ["cogs_out_of_range"]}


def test_region_kpi(fact):
    got = sorted((tuple(r) for r in reporting.kpi_daily_region_sales(fact).collect()), key=str)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    expected = [
        (d1, "AMER", 1, 1, 3, Decimal("22.00"), Decimal("14.00"), Decimal("8.00")),
        (d1, None, 1, 1, 3, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
        (d2, None, 1, 1, 1, Decimal("4.50"), Decimal("3.00"), Decimal("1.50")),
    ]
    assert got == sorted(expected, key=str)


def test_top_products_and_enrichment(fact, products, hist):
    top = [r.product_id for r in reporting.kpi_top_products(fact).collect()]
    assert top == ["P1", "P3", "P2"]
    product_kpi = reporting.kpi_daily_product_sales(fact)
    assert product_kpi.count() == 3
    enriched = reporting.kpi_daily_product_sales_enriched(product_kpi, products, hist)
    assert enriched.count() == 4
    assert {r.category for r in enriched.where(F.col("product_id") == "P2").collect()} == {"Office", "Gifts"}
    one = reporting.kpi_daily_product_sales_one_category(product_kpi, products, hist)
    assert one.count() == 3


def test_revenue_totals_reconcile(fact):
    totals = reporting.revenue_reconciliation({
        "region": reporting.kpi_daily_region_sales(fact),
        "product": reporting.kpi_daily_product_sales(fact),
        "category": reporting.kpi_daily_category_sales(fact),
        "top": reporting.kpi_top_products(fact),
        "country": reporting.kpi_daily_country_sales(fact),
    }).collect()
    assert len({(r.units, r.revenue, r.gross_margin) for r in totals}) == 1


def test_row_access_deny_by_default(spark, fact):
    ent = spark.createDataFrame(fx.REGION_ACCESS, REGION_ACCESS)
    country_kpi = reporting.kpi_daily_country_sales(fact)
    eu = access.country_sales_for_role(country_kpi, ent, "analyst_eu").collect()
    assert [(r.day, r.country) for r in eu] == [(dt.date(2024, 1, 1), "FR")]
    us = access.country_sales_for_role(country_kpi, ent, "partner_us").collect()
    assert [(r.day, r.country) for r in us] == [(dt.date(2024, 1, 2), "US")]
    assert access.country_sales_for_role(country_kpi, ent, "Analyst_EU").count() == 0
    empty = spark.createDataFrame([], REGION_ACCESS)
    assert access.fact_rows_for_role(fact, empty, "analyst_eu").count() == 0


def test_role_summary(spark, fact):
    ent = spark.createDataFrame(fx.REGION_ACCESS + [("auditor", "XX")], REGION_ACCESS)
    got = {r.role_name: (r.countries, r.fact_rows, r.revenue) for r in access.role_visibility_summary(fact, ent).collect()}
    assert got == {"analyst_eu": (2, 3, Decimal("22.00")), "partner_us": (1, 1, Decimal("4.50")),
                   "auditor": (1, 0, Decimal("0.00"))}


def test_batch_partner_kpi_and_strict_quantity(spark):
    two_loads = spark.createDataFrame(fx.partner_raw_rows((fx.LOAD1, fx.LOAD2)), PAYLOAD_RAW)
    kpi = reporting.kpi_daily_partner_sales(curated.ref_partner_orders(two_loads))
    got = sorted(tuple(r) for r in kpi.collect())
    assert got == [(dt.date(2024, 1, 2), "A", 1, 3, Decimal("15.00")), (dt.date(2024, 1, 3), "A", 1, 2, Decimal("39.98"))]
    all_loads = spark.createDataFrame(fx.partner_raw_rows(), PAYLOAD_RAW)
    with pytest.raises(Exception):
        curated.ref_partner_orders(all_loads).collect()


def test_refresh_audit_per_load(spark):
    raw = spark.createDataFrame(fx.partner_raw_rows(), PAYLOAD_RAW)
    got = sorted((r.batch_loaded_at, r.stream_rows, r.affected_days, r.status)
                 for r in partner_audit.refresh_status_per_load(raw).collect())
    assert got == [
        (fx.LOAD1, 4, 2, "OK - stream_rows=4 affected_days=2"),
        (fx.LOAD2, 1, 2, "OK - stream_rows=1 affected_days=2"),
        (fx.LOAD3, 1, 1, "OK - stream_rows=1 affected_days=1"),
    ]
    days = sorted((r.batch_loaded_at, r.day) for r in partner_audit.affected_days_per_load(raw).collect())
    assert (fx.LOAD2, dt.date(2024, 1, 1)) in days and (fx.LOAD2, dt.date(2024, 1, 3)) in days


def test_strict_history_load_fails_on_a_bad_value(spark):
    good = spark.createDataFrame(fx.hist_line_rows()[:3], HIST_SALES_LINES)
    assert curated.hist_sales_typed(good, strict=True).count() == 2
    # A made-up line whose quantity is not a number.
    bad_line = '"106,2024-01-02,10,P1,Home,Kitchen,N/A,10.00,0.0000,10.00,6.00,4.00,Lyon,EU,FR,web,EUR"'
    bad = spark.createDataFrame(fx.hist_line_rows()[:1] + [("hist.csv", 2, bytearray(bad_line.encode("cp1252")))],
                                HIST_SALES_LINES)
    with pytest.raises(Exception, match="bad quantity"):
        curated.hist_sales_typed(bad, strict=True).collect()
