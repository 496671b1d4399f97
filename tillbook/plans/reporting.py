"""Reporting layer: the daily sales fact and the KPI tables built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillbook.functions import day_of
from tillbook.operators import money_sum, distinct_count, latest_days_topk

FACT_COLUMNS = [
    "day", "order_id", "customer_id", "region", "product_id", "category", "subcategory",
    "country", "quantity", "revenue", "cogs", "gross_margin",
]


def hist_sales_lines(hist_sales: DataFrame) -> DataFrame:
    """The daily sales fact without the customer's region, from the history alone."""
    return hist_sales.select(
        F.col("order_date").alias("day"), *[c for c in FACT_COLUMNS if c not in ("day", "region", "gross_margin")],
        (F.col("revenue") - F.col("cogs")).alias("gross_margin"),
    )


def hist_sales_day(hist_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily sales fact: curated lines with the customer profile's region.

    Ids match as text exactly (``C010`` never matches ``10``); the line's own
    region label is not used. Customers hold one row per id, so the left join
    never repeats a line. Adaptive execution picks broadcast or sort-merge from
    the measured size of the profile table and splits skewed customer keys.
    """
    profiles = customers.select(F.col("customer_id").alias("__cid"), "region")
    joined = hist_sales_lines(hist_sales).join(profiles, F.col("customer_id") == F.col("__cid"), "left")
    return joined.select(*FACT_COLUMNS)


def _sales_measures(with_customers: bool, with_cogs: bool = True):
    out = [distinct_count("order_id").alias("orders")]
    if with_customers:
        out.append(distinct_count("customer_id").alias("customers"))
    out += [F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue")]
    if with_cogs:
        out.append(money_sum("cogs").alias("cogs"))
    out.append(money_sum("gross_margin").alias("gross_margin"))
    return out


def kpi_daily_region_sales(fact: DataFrame) -> DataFrame:
    """Orders, customers, units, revenue, cogs and margin per day and customer region."""
    return fact.groupBy("day", "region").agg(*_sales_measures(with_customers=True))


def region_sales_sketches(fact: DataFrame, lg_k: int = 12) -> DataFrame:
    """Daily region sums plus mergeable HyperLogLog sketches of orders and customers.

    A sketch has a fixed size (2^lg_k registers at most; exact below a few
    hundred values), aggregates with map-side combining, and can be merged
    later: storing these rows lets coarser or refreshed counts be built from
    the sketches instead of rescanning the fact. NULL ids are not counted.
    """
    return fact.groupBy("day", "region").agg(
        F.hll_sketch_agg("order_id", lg_k).alias("order_sketch"),
        # The sketch library skips empty strings, but '' is a customer id of its
        # own: a one-character prefix keeps it (NULL stays NULL and uncounted).
        F.hll_sketch_agg(F.concat(F.lit("#"), F.col("customer_id")), lg_k).alias("customer_sketch"),
        F.sum("quantity").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum("cogs").alias("cogs"),
        money_sum("gross_margin").alias("gross_margin"),
    )


def _estimate(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.col(sketch)).cast("bigint")


def sketch_estimates(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """KPI rows from sketch rows: distinct-count estimates next to the exact sums."""
    return sketches.select(
        *keys, _estimate("order_sketch").alias("orders"), _estimate("customer_sketch").alias("customers"),
        "units", "revenue", "cogs", "gross_margin",
    )


def rollup_sketches(sketches: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Merge sketch rows to coarser keys (for example month and region)."""
    return sketches.groupBy(*keys).agg(
        F.hll_union_agg("order_sketch").alias("order_sketch"),
        F.hll_union_agg("customer_sketch").alias("customer_sketch"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum("cogs").alias("cogs"),
        money_sum("gross_margin").alias("gross_margin"),
    )


def kpi_daily_region_sales_approx(fact: DataFrame, lg_k: int = 12) -> DataFrame:
    """As ``kpi_daily_region_sales`` with sketch-estimated distinct counts.

    Sums stay exact. The sketch keeps a fixed-size buffer per group, so the
    aggregation is a single object-hash aggregate with map-side combining
    instead of the ``Expand`` and extra shuffle that two exact distinct counts
    need (relative standard error about 1.6% at ``lg_k`` 12).
    """
    return sketch_estimates(region_sales_sketches(fact, lg_k), ["day", "region"])


def kpi_daily_product_sales(fact: DataFrame) -> DataFrame:
    """Orders, units, revenue, cogs and margin per day and product."""
    return fact.groupBy("day", "product_id").agg(*_sales_measures(with_customers=False))


def kpi_daily_category_sales(fact: DataFrame) -> DataFrame:
    """Orders, units, revenue, cogs and margin per day, category and subcategory."""
    return fact.groupBy("day", "category", "subcategory").agg(*_sales_measures(with_customers=False))


def kpi_daily_country_sales(fact: DataFrame) -> DataFrame:
    """Orders, customers, units, revenue, cogs and margin per day and country of sale."""
    return fact.groupBy("day", "country").agg(*_sales_measures(with_customers=True))


def kpi_top_products(fact: DataFrame) -> DataFrame:
    """Every product over all days, by revenue descending (no limit, no rank)."""
    return (
        fact.groupBy("product_id")
        .agg(*_sales_measures(with_customers=False, with_cogs=False))
        .orderBy(F.col("revenue").desc_nulls_first(), F.col("product_id").asc_nulls_first())
    )


def kpi_daily_product_sales_enriched(product_kpi: DataFrame, products: DataFrame, hist_sales: DataFrame) -> DataFrame:
    """Daily product KPIs with catalog name, category and brand.

    The category falls back to the product's historical categories; a product
    with several of them repeats its KPI row once per category, even when the
    catalog supplies one. The distinct (product, category) pairs are small next
    to the lines they come from and are combined map-side before the shuffle.
    """
    catalog = products.select(
        F.col("sku").alias("__sku"), "product_name", F.col("category").alias("__cat_category"), "brand"
    )
    history = hist_sales.select(F.col("product_id").alias("__pid"), F.col("category").alias("__hist_category")).distinct()
    joined = (
        product_kpi.join(catalog, F.col("product_id") == F.col("__sku"), "left")
        .join(history, F.col("product_id") == F.col("__pid"), "left")
    )
    return joined.select(
        "day", "product_id", "product_name",
        F.coalesce("__cat_category", "__hist_category").alias("category"),
        "brand", "orders", "units", "revenue", "cogs", "gross_margin",
    )


def kpi_daily_product_sales_one_category(product_kpi: DataFrame, products: DataFrame, hist_sales: DataFrame) -> DataFrame:
    """Daily product KPIs with catalog attributes and exactly one category per product.

    The fallback category is the smallest historical category of the product,
    the same on every day, so rows never repeat and totals match the product KPI.
    """
    catalog = products.select(
        F.col("sku").alias("__sku"), "product_name", F.col("category").alias("__cat_category"), "brand"
    )
    history = hist_sales.groupBy(F.col("product_id").alias("__pid")).agg(F.min("category").alias("__hist_category"))
    joined = (
        product_kpi.join(catalog, F.col("product_id") == F.col("__sku"), "left")
        .join(history, F.col("product_id") == F.col("__pid"), "left")
    )
    return joined.select(
        "day", "product_id", "product_name",
        F.coalesce("__cat_category", "__hist_category").alias("category"),
        "brand", "orders", "units", "revenue", "cogs", "gross_margin",
    )


def _partner_measures():
    return [
        distinct_count("partner_order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    ]


def kpi_daily_partner_sales(partner_orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per event day and partner; rows without event time skipped.

    Status and currency are ignored, so cancelled orders count.
    """
    return (
        partner_orders.where(F.col("event_ts").isNotNull())
        .groupBy(day_of(F.col("event_ts")).alias("day"), "partner")
        .agg(*_partner_measures())
    )


def kpi_daily_partner_sales_enriched(partner_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Partner KPIs per day, partner and the catalog category and brand of the sku.

    The catalog holds one row per sku, so the join never repeats an order;
    unknown or NULL skus group under NULL category and brand.
    """
    catalog = products.select(F.col("sku").alias("__sku"), "category", "brand")
    return (
        partner_orders.where(F.col("event_ts").isNotNull())
        .join(catalog, F.col("sku") == F.col("__sku"), "left")
        .groupBy(day_of(F.col("event_ts")).alias("day"), "partner", "category", "brand")
        .agg(*_partner_measures())
    )


def revenue_reconciliation(tables: dict[str, DataFrame]) -> DataFrame:
    """Units, revenue and margin totals of each KPI table, one row per table."""
    rows = [
        df.agg(
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
            money_sum("gross_margin").alias("gross_margin"),
        ).select(F.lit(name).alias("table_name"), "units", "revenue", "gross_margin")
        for name, df in tables.items()
    ]
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return out


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unordered; Spark stops reading once it has them."""
    return df.limit(n)


def latest_days_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the latest days, by day descending."""
    return latest_days_topk(df, n)
