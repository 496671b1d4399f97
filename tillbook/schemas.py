"""Spark schemas of the raw feeds and of the tables the warehouse writes."""

from pyspark.sql import types as T

TS = T.TimestampNTZType()

LINEAGE_FIELDS = [
    T.StructField("_loaded_at", TS),
    T.StructField("_file_name", T.StringType()),
    T.StructField("_file_row", T.LongType()),
]

# Data columns of the sales transaction CSV, bound by position.
SALES_TX_CSV = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_ts", TS),
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("payment_type", T.StringType()),
])

SALES_TX_RAW = T.StructType(SALES_TX_CSV.fields + LINEAGE_FIELDS)

# Raw JSON feeds keep the whole line in ``payload``.
PAYLOAD_RAW = T.StructType([T.StructField("payload", T.StringType())] + LINEAGE_FIELDS)

HIST_SALES_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

# The seventeen fields of a historical sales export line, in file order,
# with the Spark type each is parsed to.
HIST_SALES_FIELDS = [
    ("order_id", T.LongType()),
    ("order_date", T.DateType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("quantity", T.LongType()),
    ("unit_price", T.DecimalType(12, 2)),
    ("discount_pct", T.DecimalType(10, 4)),
    ("revenue", T.DecimalType(12, 2)),
    ("cogs", T.DecimalType(12, 2)),
    ("profit", T.DecimalType(12, 2)),
    ("city", T.StringType()),
    ("region", T.StringType()),
    ("country", T.StringType()),
    ("channel", T.StringType()),
    ("currency", T.StringType()),
]

PARTNER_ORDER_FIELDS = [
    "partner_order_id", "event_ts", "partner", "sku", "quantity", "unit_price", "status",
]

PARTNER_ORDERS_CUR = T.StructType([
    T.StructField("partner_order_id", T.LongType()),
    T.StructField("event_ts", TS),
    T.StructField("partner", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
] + LINEAGE_FIELDS)

PARTNER_KPI = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("partner", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
])

REGION_ACCESS = T.StructType([
    T.StructField("role_name", T.StringType()),
    T.StructField("country", T.StringType()),
])

MONEY = T.DecimalType(38, 2)
