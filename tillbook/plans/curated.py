"""Curated layer: typed, deduplicated and quality-checked tables.

Each function takes raw DataFrames and returns the curated DataFrame; writing
is left to the caller (see ``tillbook.sources.tables``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillbook.functions import (
    cp1252_decode, strip_quotes, split_fields, field_at,
    strict_integer, strict_decimal, lenient_integer, lenient_decimal,
    lenient_text_integer, lenient_text_decimal, lenient_text_date, lenient_iso_timestamp,
    json_fields,
)
from tillbook.operators import latest_per_key, literal_lookup, passes_all, failed_rules
from tillbook.schemas import HIST_SALES_FIELDS, PARTNER_ORDER_FIELDS

# Country code -> sales region lookup used to curate sales transactions.
# Countries not listed (for example BR and JP) have no region.
COUNTRY_REGIONS = [
    ("FR", "EU"), ("ES", "EU"), ("DE", "EU"), ("IT", "EU"), ("NL", "EU"), ("BE", "EU"), ("GB", "EU"),
    ("US", "AMER"), ("CA", "AMER"),
    ("AU", "APAC"),
]

PRODUCT_KEYS = ["sku", "product_name", "category", "brand", "price", "currency"]


def country_region_map(spark: SparkSession) -> DataFrame:
    """The ten-row country -> region lookup (broadcast; its size is fixed)."""
    return literal_lookup(spark, COUNTRY_REGIONS, "country string, region string")


def ref_sales_tx(sales_tx_raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Newest version per order id with the region of the sale's country.

    The country matches the lookup exactly as stored (case and blanks count).
    ``customer_id`` becomes its decimal text; ``_file_row`` is dropped.
    """
    newest = latest_per_key(sales_tx_raw, ["order_id"])
    joined = newest.join(regions.withColumnRenamed("country", "__country"),
                         F.col("country") == F.col("__country"), "left")
    return joined.select(
        "order_id", "order_ts",
        F.col("customer_id").cast("string").alias("customer_id"),
        "email", "country", "region", "amount", "currency", "payment_type",
        "_loaded_at", "_file_name",
    )


def ref_products(products_raw: DataFrame) -> DataFrame:
    """Typed catalog fields from the JSON payload; newest version per sku.

    ``price`` is strict: a value that is not a number fails the job.
    """
    fields = json_fields(products_raw, PRODUCT_KEYS, ["_loaded_at", "_file_name", "_file_row"])
    typed = fields.select(
        "sku", "product_name", "category", "brand",
        strict_decimal(F.col("price"), 10, 2).alias("price"),
        "currency", "_loaded_at", "_file_name", "_file_row",
    )
    return latest_per_key(typed, ["sku"]).drop("_file_row")


def partner_order_fields(partner_orders_raw: DataFrame, lenient_measures: bool) -> DataFrame:
    """Typed partner order fields plus lineage, one row per raw row.

    The id is always strict; ``event_ts`` is always lenient ISO 8601. With
    ``lenient_measures`` an unreadable quantity or unit price gives NULL
    (streaming path); otherwise it fails the job (batch path).
    """
    fields = json_fields(partner_orders_raw, PARTNER_ORDER_FIELDS, ["_loaded_at", "_file_name", "_file_row"])
    if lenient_measures:
        quantity = lenient_integer(F.col("quantity"))
        unit_price = lenient_decimal(F.col("unit_price"), 10, 2)
    else:
        quantity = strict_integer(F.col("quantity"))
        unit_price = strict_decimal(F.col("unit_price"), 10, 2)
    return fields.select(
        strict_integer(F.col("partner_order_id")).alias("partner_order_id"),
        lenient_iso_timestamp(F.col("event_ts")).alias("event_ts"),
        "partner", "sku",
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        "status", "_loaded_at", "_file_name", "_file_row",
    )


def ref_partner_orders(partner_orders_raw: DataFrame) -> DataFrame:
    """Newest version per partner order id (NULL ids form one group)."""
    typed = partner_order_fields(partner_orders_raw, lenient_measures=False)
    return latest_per_key(typed, ["partner_order_id"]).drop("_file_row")


def _hist_pieces(lines: DataFrame) -> DataFrame:
    """Data lines of the export decoded and split into their raw text pieces.

    The pieces leave through a one-row ``inline``: Catalyst pushes filters
    through projections by substituting the projected expressions, which
    would re-decode and re-split a line once for every rule operand
    downstream; it does not push them through a generator, so each line is
    decoded and split exactly once.
    """
    text = strip_quotes(cp1252_decode(F.col("line")))
    split = lines.where(F.col("line_no") > 1).select("file_name", "line_no", split_fields(text).alias("__pieces"))
    record = F.struct(
        "file_name", "line_no",
        *[field_at(F.col("__pieces"), i + 1).alias(name) for i, (name, _) in enumerate(HIST_SALES_FIELDS)],
    )
    return split.select(F.inline(F.array(record)))


def _lenient_value(name: str, dtype) -> Column:
    piece = F.col(name)
    kind = dtype.typeName()
    if kind == "long":
        return lenient_text_integer(piece)
    if kind == "date":
        return lenient_text_date(piece)
    if kind == "decimal":
        return lenient_text_decimal(piece, dtype.precision, dtype.scale)
    return piece


def _strict_value(name: str, dtype) -> Column:
    value = _lenient_value(name, dtype)
    if dtype.typeName() == "string":
        return value
    message = F.format_string(f"bad {name} %s at %s:%d", F.col(name), F.col("file_name"), F.col("line_no"))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def hist_sales_typed(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the quote-wrapped Windows-1252 export into seventeen typed columns.

    Line 1 of every file is the header and is skipped. Pieces are bound by
    position; text pieces are kept exactly ('' stays ''). By default a piece
    that is empty or not a valid value gives NULL for that column only; with
    ``strict`` such a piece fails the load, naming the field and the line
    (``hist_sales_cast_errors`` lists every such line up front).
    """
    pieces = _hist_pieces(lines)
    typed = _strict_value if strict else _lenient_value
    return pieces.select(
        "file_name", "line_no",
        *[typed(name, dtype).alias(name) for name, dtype in HIST_SALES_FIELDS],
    )


def hist_sales_cast_errors(lines: DataFrame) -> DataFrame:
    """Lines a strict typed load would reject, with the offending fields in file order."""
    pieces = _hist_pieces(lines)
    typed = [(name, dtype) for name, dtype in HIST_SALES_FIELDS if dtype.typeName() != "string"]
    bad = F.filter(
        F.array(*[F.when(_lenient_value(name, dtype).isNull(), F.lit(name)) for name, dtype in typed]),
        lambda x: x.isNotNull(),
    )
    return (
        pieces.select("file_name", "line_no", bad.alias("bad_fields"))
        .where(F.size("bad_fields") > 0)
    )


def _as_of_column(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def hist_sales_rules(as_of: dt.date | str | None) -> list[tuple[str, Column]]:
    """The seven quality rules of a historical sales line, as (name, must-hold)."""
    c = F.col
    return [
        ("order_id_null", c("order_id").isNotNull()),
        ("order_date_after_as_of", c("order_date") <= _as_of_column(as_of)),
        ("quantity_not_positive", c("quantity") > 0),
        ("unit_price_negative", c("unit_price") >= 0),
        ("discount_out_of_range", c("discount_pct").between(0, 1)),
        ("revenue_negative", c("revenue") >= 0),
        ("cogs_out_of_range", (c("cogs") >= 0) & (c("cogs") <= c("revenue"))),
    ]


HIST_SALES_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_id", "category", "subcategory",
    "quantity", "country", "region", "unit_price", "discount_pct", "revenue", "cogs",
]


def ref_hist_sales(hist_typed: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Lines passing all seven quality rules; no deduplication.

    ``as_of`` bounds the order date (today when None). The filter is a plain
    conjunction, so Catalyst pushes its simple comparisons down to the scan of
    a stored typed table.
    """
    return hist_typed.where(passes_all(hist_sales_rules(as_of))).select(*HIST_SALES_COLUMNS)


def hist_sales_rejects(hist_typed: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Lines failing at least one quality rule, with every failed rule in rule order."""
    return (
        hist_typed.select("file_name", "line_no", failed_rules(hist_sales_rules(as_of)).alias("failed_rules"))
        .where(F.size("failed_rules") > 0)
    )


def ref_customers(sales_tx: DataFrame) -> DataFrame:
    """One profile per non-NULL customer id from the curated sales.

    Email, country and region are independent minima by binary string order;
    first and last seen are the smallest and largest load times.
    """
    return (
        sales_tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("email").alias("email"),
            F.min("country").alias("country"),
            F.min("region").alias("region"),
            F.min("_loaded_at").alias("first_seen_at"),
            F.max("_loaded_at").alias("last_seen_at"),
        )
    )
