"""Warehouse jobs over a folder of raw tables.

Every function here takes a ``SparkSession`` and ``tables_dir``, the folder
holding the raw tables as ``<name>.parquet`` (``sales_tx_raw``,
``products_raw``, ``partner_orders_raw``, ``hist_sales_lines``,
``region_access``), and returns the lazily planned DataFrame of one warehouse
dataset. Intermediate layers are composed lazily, so Catalyst prunes columns
and pushes filters down to the Parquet scans of the raw tables. Customer
regions and catalog attributes are stored on the shared checkpoint folder
before a join, as adaptive execution can't split a hot key otherwise; so is
parsed history that one report reads several times.

``as_of`` bounds historical order dates (today when None). ``role`` names the
role whose entitlements filter the role-restricted views; ``SAMPLE_ROLE`` is
the analyst role of the sample entitlement table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillbook.sources.tables import read_table, stored
from tillbook.plans import analysis, curated, identities, reporting, quality, access, partner_audit

SAMPLE_ROLE = "analyst_000"


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Curated layer -------------------------------------------------------------

def ref_sales_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated sales: newest version per order with the region of its country."""
    return curated.ref_sales_tx(_raw(spark, tables_dir, "sales_tx_raw"), curated.country_region_map(spark))


def ref_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated catalog: typed payload fields, newest version per sku."""
    return curated.ref_products(_raw(spark, tables_dir, "products_raw"))


def ref_partner_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated partner orders: typed fields, lenient event time, newest version per id."""
    return curated.ref_partner_orders(_raw(spark, tables_dir, "partner_orders_raw"))


def hist_sales_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historical export parsed leniently into seventeen typed columns."""
    return curated.hist_sales_typed(_raw(spark, tables_dir, "hist_sales_lines"))


def hist_sales_cast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines a strict typed load would reject, naming the bad fields."""
    return curated.hist_sales_cast_errors(_raw(spark, tables_dir, "hist_sales_lines"))


def ref_hist_sales(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Historical lines passing the seven quality rules."""
    return curated.ref_hist_sales(hist_sales_file_load(spark, tables_dir), as_of)


def hist_sales_rejects(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Historical lines the quality rules drop, with the rules they fail."""
    return curated.hist_sales_rejects(hist_sales_file_load(spark, tables_dir), as_of)


def ref_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer profile per customer id of the curated sales."""
    return curated.ref_customers(ref_sales_tx(spark, tables_dir))


# Reporting layer -----------------------------------------------------------

def v_hist_sales_day(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The daily sales fact: curated lines with the customer's region and margin.

    The profiles are stored first, so that a customer with very many lines can
    be split over several tasks.
    """
    regions = ref_customers(spark, tables_dir).select("customer_id", "region")
    return reporting.hist_sales_day(ref_hist_sales(spark, tables_dir, as_of), stored(regions, "customers"))


def _sales_day(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None) -> DataFrame:
    """The fact for reports without the customer's region."""
    return reporting.hist_sales_lines(ref_hist_sales(spark, tables_dir, as_of))


def kpi_daily_region_sales(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily KPIs per customer region."""
    return reporting.kpi_daily_region_sales(v_hist_sales_day(spark, tables_dir, as_of))


def kpi_daily_region_sales_approx(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily KPIs per customer region with sketch-based distinct counts."""
    return reporting.kpi_daily_region_sales_approx(v_hist_sales_day(spark, tables_dir, as_of))


def kpi_daily_product_sales(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily KPIs per product."""
    return reporting.kpi_daily_product_sales(_sales_day(spark, tables_dir, as_of))


def kpi_daily_category_sales(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily KPIs per historical category and subcategory."""
    return reporting.kpi_daily_category_sales(_sales_day(spark, tables_dir, as_of))


def kpi_daily_country_sales(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily KPIs per country of sale."""
    return reporting.kpi_daily_country_sales(_sales_day(spark, tables_dir, as_of))


def kpi_top_products(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Every product ranked by total revenue over all days."""
    return reporting.kpi_top_products(_sales_day(spark, tables_dir, as_of))


def kpi_daily_product_sales_enriched(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily product KPIs with catalog attributes, falling back to historical categories."""
    history = stored(ref_hist_sales(spark, tables_dir, as_of), "history")
    product_kpi = reporting.kpi_daily_product_sales(reporting.hist_sales_lines(history))
    return reporting.kpi_daily_product_sales_enriched(product_kpi, ref_products(spark, tables_dir), history)


def kpi_daily_product_sales_one_category(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily product KPIs with catalog attributes and one category per product."""
    return reporting.kpi_daily_product_sales_one_category(
        kpi_daily_product_sales(spark, tables_dir, as_of),
        ref_products(spark, tables_dir),
        ref_hist_sales(spark, tables_dir, as_of),
    )


def kpi_daily_partner_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily partner KPIs from the curated partner orders."""
    return reporting.kpi_daily_partner_sales(ref_partner_orders(spark, tables_dir))


def kpi_daily_partner_sales_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily partner KPIs per catalog category and brand."""
    catalog = ref_products(spark, tables_dir).select("sku", "category", "brand")
    return reporting.kpi_daily_partner_sales_enriched(ref_partner_orders(spark, tables_dir), stored(catalog, "products"))


def revenue_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Units, revenue and margin totals of the five historical KPI tables."""
    fact = stored(v_hist_sales_day(spark, tables_dir, as_of), "sales-day")
    return reporting.revenue_reconciliation({
        "kpi_daily_region_sales": reporting.kpi_daily_region_sales(fact),
        "kpi_daily_product_sales": reporting.kpi_daily_product_sales(fact),
        "kpi_daily_category_sales": reporting.kpi_daily_category_sales(fact),
        "kpi_top_products": reporting.kpi_top_products(fact),
        "kpi_daily_country_sales": reporting.kpi_daily_country_sales(fact),
    })


def preview_fact_rows(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Any ten rows of the daily sales fact."""
    return reporting.preview_rows(v_hist_sales_day(spark, tables_dir, as_of))


def latest_days_topk(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Ten daily product KPI rows with the latest days."""
    return reporting.latest_days_preview(kpi_daily_product_sales(spark, tables_dir, as_of))


def latest_category_days_topk(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Ten daily category KPI rows with the latest days."""
    return reporting.latest_days_preview(kpi_daily_category_sales(spark, tables_dir, as_of))


def latest_partner_days_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten daily partner KPI rows with the latest days."""
    return reporting.latest_days_preview(kpi_daily_partner_sales(spark, tables_dir))


# Data quality --------------------------------------------------------------

def dq_raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four raw tables (history counted in data lines)."""
    return quality.raw_row_counts({
        "sales_tx_raw": _raw(spark, tables_dir, "sales_tx_raw"),
        "products_raw": _raw(spark, tables_dir, "products_raw"),
        "partner_orders_raw": _raw(spark, tables_dir, "partner_orders_raw"),
        "hist_sales_raw": _raw(spark, tables_dir, "hist_sales_lines").where(F.col("line_no") > 1),
    })


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen more than once in the curated tables (empty when dedup works)."""
    return quality.duplicate_keys({
        "order_id": ref_sales_tx(spark, tables_dir).select("order_id"),
        "sku": ref_products(spark, tables_dir).select("sku"),
        "partner_order_id": ref_partner_orders(spark, tables_dir).select("partner_order_id"),
    })


def dq_duplicate_keys_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen more than once in the raw feeds, before deduplication."""
    return quality.duplicate_keys({
        "order_id": _raw(spark, tables_dir, "sales_tx_raw").select("order_id"),
        "sku": quality.raw_sku(_raw(spark, tables_dir, "products_raw")),
        "partner_order_id": quality.raw_partner_order_id(_raw(spark, tables_dir, "partner_orders_raw")),
    })


def dq_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL keys left in the curated tables (0 or 1 each)."""
    return quality.null_key_counts({
        "null_order_id": ("order_id", ref_sales_tx(spark, tables_dir)),
        "null_sku": ("sku", ref_products(spark, tables_dir)),
        "null_partner_order_id": ("partner_order_id", ref_partner_orders(spark, tables_dir)),
    })


def dq_null_keys_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a NULL or missing key in each raw feed."""
    return quality.null_key_counts({
        "null_order_id": ("order_id", _raw(spark, tables_dir, "sales_tx_raw")),
        "null_sku": ("sku", quality.raw_sku(_raw(spark, tables_dir, "products_raw"))),
        "null_partner_order_id": ("partner_order_id",
                                  quality.raw_partner_order_id(_raw(spark, tables_dir, "partner_orders_raw"))),
        "null_hist_order_id": ("order_id", hist_sales_file_load(spark, tables_dir)),
    })


def dq_month_region_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Curated history volume per month and file region label (groups above one row)."""
    return quality.month_region_counts(ref_hist_sales(spark, tables_dir, as_of))


def dq_negative_revenue(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily product KPI rows with negative revenue (0 when the rules hold)."""
    return quality.negative_revenue(kpi_daily_product_sales(spark, tables_dir, as_of))


# Row access ----------------------------------------------------------------

def row_access_country_sales(spark: SparkSession, tables_dir: str, role: str = SAMPLE_ROLE,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Daily country KPI rows the role is entitled to."""
    return access.country_sales_for_role(
        kpi_daily_country_sales(spark, tables_dir, as_of), _raw(spark, tables_dir, "region_access"), role
    )


def row_access_fact_rows(spark: SparkSession, tables_dir: str, role: str = SAMPLE_ROLE,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Daily sales fact rows of the countries the role is entitled to."""
    return access.fact_rows_for_role(
        v_hist_sales_day(spark, tables_dir, as_of), _raw(spark, tables_dir, "region_access"), role
    )


def row_access_region_sales(spark: SparkSession, tables_dir: str, role: str = SAMPLE_ROLE,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Daily region KPIs from the role's entitled fact rows only."""
    return access.region_sales_for_role(
        v_hist_sales_day(spark, tables_dir, as_of), _raw(spark, tables_dir, "region_access"), role
    )


def role_visibility_summary(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per role: entitled countries, visible fact rows and revenue."""
    return access.role_visibility_summary(v_hist_sales_day(spark, tables_dir, as_of), _raw(spark, tables_dir, "region_access"))


# Incremental partner refresh audit -----------------------------------------

def partner_refresh_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status record of each per-load partner refresh batch."""
    return partner_audit.refresh_status_per_load(_raw(spark, tables_dir, "partner_orders_raw"))


def partner_affected_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each per-load partner refresh batch recomputes."""
    return partner_audit.affected_days_per_load(_raw(spark, tables_dir, "partner_orders_raw"))


def sales_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows received, rows loaded more than a day late, largest delay."""
    return quality.sales_load_latency(_raw(spark, tables_dir, "sales_tx_raw"))


# Analyses ------------------------------------------------------------------

def sales_load_latency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: percentiles of the delay between order day and load day."""
    return analysis.sales_load_latency_distribution(_raw(spark, tables_dir, "sales_tx_raw"))


def hist_sales_duplicate_lines(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per export file: repeated lines, and the rows and revenue counted again because of them."""
    return analysis.hist_sales_duplicate_lines(_raw(spark, tables_dir, "hist_sales_lines"), as_of)


def partner_order_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of partner orders with their number and median time."""
    return analysis.partner_order_status_changes(_raw(spark, tables_dir, "partner_orders_raw"))


def products_bought_together(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Products bought in the same order, how often, and how much more often than by chance."""
    return analysis.products_bought_together(ref_hist_sales(spark, tables_dir, as_of))


def daily_sales_vs_catalog_price(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily product revenue against its value at the catalog price in force that day."""
    return analysis.daily_sales_vs_catalog_price(
        kpi_daily_product_sales(spark, tables_dir, as_of), _raw(spark, tables_dir, "products_raw")
    )


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first order: customers who buy again in later months, their orders and revenue."""
    return analysis.customer_retention_cohorts(ref_sales_tx(spark, tables_dir))


def partner_sales_restatements(spark: SparkSession, tables_dir: str, ages: tuple[int, ...] = (0, 1, 7, 30)) -> DataFrame:
    """Each partner's daily sales as reported some days later, next to what they are now."""
    return analysis.partner_sales_restatements(_raw(spark, tables_dir, "partner_orders_raw"), list(ages))


def customer_identities(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer ids and emails of all sales feeds, grouped by the person they belong to."""
    return identities.customer_identities(_raw(spark, tables_dir, "sales_tx_raw"), ref_hist_sales(spark, tables_dir, as_of))
