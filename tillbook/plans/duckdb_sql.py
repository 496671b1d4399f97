"""The warehouse datasets stated as DuckDB SQL, for cross-checking the Spark plans.

Each constant is one query over the raw tables registered as views under
their own names (``sales_tx_raw``, ``products_raw``, ``partner_orders_raw``,
``hist_sales_lines``, ``region_access``). The historical-sales date bound is
2024-12-31, the role is ``analyst_000`` and the partner refresh start is
2024-07-01 00:00:00, the parameters the checks run with. Results are cast to
the Spark column types so both sides compare value for value.
"""

from tillbook.functions.text import CP1252_FROM, CP1252_TO

AS_OF = "DATE '2024-12-31'"
ROLE = "'analyst_000'"
START_AT = "TIMESTAMP '2024-07-01 00:00:00'"

_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _int(p: str) -> str:
    return f"CASE WHEN regexp_full_match({p}, '[+-]?[0-9]+') THEN TRY_CAST({p} AS BIGINT) END"


def _dec(p: str, prec: int, scale: int) -> str:
    return f"CASE WHEN regexp_full_match({p}, '{_DECIMAL_RE}') THEN TRY_CAST({p} AS DECIMAL({prec},{scale})) END"


def _date(p: str) -> str:
    return f"CASE WHEN regexp_full_match({p}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({p} AS DATE) END"


def _piece(n: int) -> str:
    return f"coalesce(p[{n}], '')"


# Data lines of the history export, decoded from Windows-1252 byte by byte
# (each byte as its ISO-8859-1 character, then the 0x80-0x9F differences
# translated), stripped of outer quotes and split at every comma.
_HIST_PIECES = f"""
hist_text AS (
  SELECT file_name, line_no,
    trim(translate(array_to_string(list_transform(range(octet_length(line)),
           lambda i: chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), ''),
         '{CP1252_FROM}', '{CP1252_TO}'), '"') AS s
  FROM hist_sales_lines WHERE line_no > 1
),
hist_pieces AS (SELECT file_name, line_no, string_split(s, ',') AS p FROM hist_text)"""

_HIST_TYPED = _HIST_PIECES + f""",
hist_typed AS (
  SELECT file_name, line_no,
    {_int(_piece(1))} AS order_id, {_date(_piece(2))} AS order_date,
    {_piece(3)} AS customer_id, {_piece(4)} AS product_id, {_piece(5)} AS category, {_piece(6)} AS subcategory,
    {_int(_piece(7))} AS quantity, {_dec(_piece(8), 12, 2)} AS unit_price, {_dec(_piece(9), 10, 4)} AS discount_pct,
    {_dec(_piece(10), 12, 2)} AS revenue, {_dec(_piece(11), 12, 2)} AS cogs, {_dec(_piece(12), 12, 2)} AS profit,
    {_piece(13)} AS city, {_piece(14)} AS region, {_piece(15)} AS country, {_piece(16)} AS channel,
    {_piece(17)} AS currency
  FROM hist_pieces
)"""

_HIST_RULES = [
    ("order_id_null", "order_id IS NOT NULL"),
    ("order_date_after_as_of", f"order_date <= {AS_OF}"),
    ("quantity_not_positive", "quantity > 0"),
    ("unit_price_negative", "unit_price >= 0"),
    ("discount_out_of_range", "discount_pct BETWEEN 0 AND 1"),
    ("revenue_negative", "revenue >= 0"),
    ("cogs_out_of_range", "cogs BETWEEN 0 AND revenue"),
]

_REF_HIST = _HIST_TYPED + """,
ref_hist AS (
  SELECT order_id, order_date, customer_id, product_id, category, subcategory, quantity, country, region,
         unit_price, discount_pct, revenue, cogs
  FROM hist_typed WHERE """ + " AND ".join(f"coalesce({r}, false)" for _, r in _HIST_RULES) + """
)"""

_REF_SALES = """
region_map(country, region) AS (VALUES ('FR','EU'), ('ES','EU'), ('DE','EU'), ('IT','EU'), ('NL','EU'),
  ('BE','EU'), ('GB','EU'), ('US','AMER'), ('CA','AMER'), ('AU','APAC')),
ref_sales AS (
  SELECT r.order_id, r.order_ts, CAST(r.customer_id AS VARCHAR) AS customer_id, r.email, r.country, m.region,
         r.amount, r.currency, r.payment_type, r._loaded_at, r._file_name
  FROM sales_tx_raw r LEFT JOIN region_map m ON r.country = m.country
  QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY r._loaded_at DESC, r._file_row DESC, r._file_name DESC) = 1
),
customers AS (
  SELECT customer_id, min(email) AS email, min(country) AS country, min(region) AS region,
         min(_loaded_at) AS first_seen_at, max(_loaded_at) AS last_seen_at
  FROM ref_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

_FACT = "WITH " + _REF_SALES + "," + _REF_HIST + """,
fact AS (
  SELECT h.order_date AS day, h.order_id, h.customer_id, c.region, h.product_id, h.category, h.subcategory,
         h.country, h.quantity, h.revenue, h.cogs, CAST(h.revenue - h.cogs AS DECIMAL(13,2)) AS gross_margin
  FROM ref_hist h LEFT JOIN customers c ON h.customer_id = c.customer_id
)"""

_PRODUCTS = """
ref_products AS (
  SELECT json_extract_string(payload, '$.sku') AS sku,
         json_extract_string(payload, '$.product_name') AS product_name,
         json_extract_string(payload, '$.category') AS category,
         json_extract_string(payload, '$.brand') AS brand,
         CAST(json_extract_string(payload, '$.price') AS DECIMAL(10,2)) AS price,
         json_extract_string(payload, '$.currency') AS currency,
         _loaded_at, _file_name
  FROM products_raw
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.sku')
                             ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC) = 1
)"""

_ISO_RE = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"
           r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?")


def _partner_fields(lenient: bool) -> str:
    ts = "json_extract_string(payload, '$.event_ts')"
    iso = (f"CASE WHEN regexp_full_match({ts}, '{_ISO_RE}') THEN TRY_CAST("
           f"regexp_extract({ts}, '^{_ISO_RE}$', 1) || ' ' || "
           f"coalesce(nullif(regexp_extract({ts}, '^{_ISO_RE}$', 2), ''), '00:00:00') || "
           f"substr(regexp_extract({ts}, '^{_ISO_RE}$', 3), 1, 7) AS TIMESTAMP) END")
    q = "json_extract_string(payload, '$.quantity')"
    u = "json_extract_string(payload, '$.unit_price')"
    if lenient:
        qty = f"TRY_CAST(TRY_CAST({q} AS DECIMAL(38,0)) AS BIGINT)"
        price = f"TRY_CAST({u} AS DECIMAL(10,2))"
    else:
        qty = f"CAST(CAST({q} AS DECIMAL(38,0)) AS BIGINT)"
        price = f"CAST({u} AS DECIMAL(10,2))"
    return f"""
    CAST(CAST(json_extract_string(payload, '$.partner_order_id') AS DECIMAL(38,0)) AS BIGINT) AS partner_order_id,
    {iso} AS event_ts,
    json_extract_string(payload, '$.partner') AS partner,
    json_extract_string(payload, '$.sku') AS sku,
    {qty} AS quantity, {price} AS unit_price,
    json_extract_string(payload, '$.status') AS status,
    _loaded_at, _file_name, _file_row"""


_PARTNER = f"""
partner_typed AS (SELECT {_partner_fields(False)} FROM partner_orders_raw),
ref_partner AS (
  SELECT * EXCLUDE (_file_row) FROM partner_typed
  QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC) = 1
)"""

_PARTNER_FEED = f"""
feed AS (SELECT {_partner_fields(True)} FROM partner_orders_raw),
feed_rows AS (SELECT * FROM feed WHERE partner_order_id IS NOT NULL)"""

_PARTNER_CURRENT = _PARTNER_FEED + """,
current_state AS (
  SELECT * FROM feed_rows
  QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC) = 1
)"""

_PARTNER_KPI_SELECT = """
  SELECT CAST(event_ts AS DATE) AS day, partner, CAST(count(DISTINCT partner_order_id) AS BIGINT) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue"""

_SALES_MEASURES = """CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {customers}
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
  {cogs} CAST(sum(gross_margin) AS DECIMAL(38,2)) AS gross_margin"""


def _measures(customers: bool, cogs: bool = True) -> str:
    return _SALES_MEASURES.format(
        customers="CAST(count(DISTINCT customer_id) AS BIGINT) AS customers," if customers else "",
        cogs="CAST(sum(cogs) AS DECIMAL(38,2)) AS cogs," if cogs else "",
    )


_ENTITLED = f"entitled AS (SELECT DISTINCT country FROM region_access WHERE role_name = {ROLE} AND country IS NOT NULL)"

REF_SALES_TX_SQL = "WITH " + _REF_SALES + " SELECT * FROM ref_sales"
REF_CUSTOMERS_SQL = "WITH " + _REF_SALES + " SELECT * FROM customers"
REF_PRODUCTS_SQL = "WITH " + _PRODUCTS + " SELECT * FROM ref_products"
REF_PARTNER_ORDERS_SQL = "WITH " + _PARTNER + " SELECT * FROM ref_partner"
HIST_SALES_FILE_LOAD_SQL = "WITH " + _HIST_TYPED + " SELECT * FROM hist_typed"
REF_HIST_SALES_SQL = "WITH " + _REF_HIST + " SELECT * FROM ref_hist"

HIST_SALES_CAST_ERRORS_SQL = "WITH " + _HIST_PIECES + f"""
SELECT file_name, line_no, bad_fields FROM (
  SELECT file_name, line_no, list_filter([
    CASE WHEN ({_int(_piece(1))}) IS NULL THEN 'order_id' END,
    CASE WHEN ({_date(_piece(2))}) IS NULL THEN 'order_date' END,
    CASE WHEN ({_int(_piece(7))}) IS NULL THEN 'quantity' END,
    CASE WHEN ({_dec(_piece(8), 12, 2)}) IS NULL THEN 'unit_price' END,
    CASE WHEN ({_dec(_piece(9), 10, 4)}) IS NULL THEN 'discount_pct' END,
    CASE WHEN ({_dec(_piece(10), 12, 2)}) IS NULL THEN 'revenue' END,
    CASE WHEN ({_dec(_piece(11), 12, 2)}) IS NULL THEN 'cogs' END,
    CASE WHEN ({_dec(_piece(12), 12, 2)}) IS NULL THEN 'profit' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM hist_pieces) WHERE len(bad_fields) > 0"""

HIST_SALES_REJECTS_SQL = "WITH " + _HIST_TYPED + """
SELECT file_name, line_no, failed_rules FROM (
  SELECT file_name, line_no, list_filter([""" + ",\n    ".join(
    f"CASE WHEN NOT coalesce({rule}, false) THEN '{name}' END" for name, rule in _HIST_RULES
) + """], lambda x: x IS NOT NULL) AS failed_rules FROM hist_typed) WHERE len(failed_rules) > 0"""

V_HIST_SALES_DAY_SQL = _FACT + " SELECT * FROM fact"
KPI_DAILY_REGION_SALES_SQL = _FACT + f" SELECT day, region, {_measures(True)} FROM fact GROUP BY day, region"
KPI_DAILY_PRODUCT_SALES_SQL = _FACT + f" SELECT day, product_id, {_measures(False)} FROM fact GROUP BY day, product_id"
KPI_DAILY_CATEGORY_SALES_SQL = _FACT + (
    f" SELECT day, category, subcategory, {_measures(False)} FROM fact GROUP BY day, category, subcategory")
KPI_DAILY_COUNTRY_SALES_SQL = _FACT + f" SELECT day, country, {_measures(True)} FROM fact GROUP BY day, country"
KPI_TOP_PRODUCTS_SQL = _FACT + f" SELECT product_id, {_measures(False, cogs=False)} FROM fact GROUP BY product_id"

KPI_DAILY_PRODUCT_SALES_ENRICHED_SQL = _FACT + "," + _PRODUCTS + f""",
k AS (SELECT day, product_id, {_measures(False)} FROM fact GROUP BY day, product_id),
h AS (SELECT DISTINCT product_id, category FROM ref_hist)
SELECT k.day, k.product_id, p.product_name, coalesce(p.category, h.category) AS category, p.brand,
       k.orders, k.units, k.revenue, k.cogs, k.gross_margin
FROM k LEFT JOIN ref_products p ON k.product_id = p.sku LEFT JOIN h ON k.product_id = h.product_id"""

REVENUE_RECONCILIATION_SQL = _FACT + """,
totals AS (SELECT CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
                  CAST(sum(gross_margin) AS DECIMAL(38,2)) AS gross_margin FROM fact)
SELECT t.table_name, totals.units, totals.revenue, totals.gross_margin
FROM (VALUES ('kpi_daily_region_sales'), ('kpi_daily_product_sales'), ('kpi_daily_category_sales'),
             ('kpi_top_products'), ('kpi_daily_country_sales')) t(table_name), totals"""

KPI_DAILY_PARTNER_SALES_SQL = "WITH " + _PARTNER + _PARTNER_KPI_SELECT + """
  FROM ref_partner WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

KPI_DAILY_PARTNER_SALES_ENRICHED_SQL = "WITH " + _PARTNER + "," + _PRODUCTS + """
SELECT CAST(o.event_ts AS DATE) AS day, o.partner, p.category, p.brand,
       CAST(count(DISTINCT o.partner_order_id) AS BIGINT) AS orders, CAST(sum(o.quantity) AS BIGINT) AS units,
       CAST(sum(o.quantity * o.unit_price) AS DECIMAL(38,2)) AS revenue
FROM ref_partner o LEFT JOIN ref_products p ON o.sku = p.sku
WHERE o.event_ts IS NOT NULL GROUP BY 1, 2, 3, 4"""

DQ_RAW_ROW_COUNTS_SQL = """
SELECT 'sales_tx_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_tx_raw
UNION ALL SELECT 'products_raw', count(*) FROM products_raw
UNION ALL SELECT 'partner_orders_raw', count(*) FROM partner_orders_raw
UNION ALL SELECT 'hist_sales_raw', count(*) FROM hist_sales_lines WHERE line_no > 1"""

DQ_DUPLICATE_KEYS_SQL = "WITH " + _REF_SALES + "," + _PRODUCTS + "," + _PARTNER + """
SELECT 'order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS c
FROM ref_sales GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sku', sku, count(*) FROM ref_products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'partner_order_id', CAST(partner_order_id AS VARCHAR), count(*) FROM ref_partner
GROUP BY 2 HAVING count(*) > 1"""

DQ_DUPLICATE_KEYS_RAW_SQL = """
SELECT 'order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS c
FROM sales_tx_raw GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sku', json_extract_string(payload, '$.sku'), count(*) FROM products_raw GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'partner_order_id',
  CAST(CAST(CAST(json_extract_string(payload, '$.partner_order_id') AS DECIMAL(38,0)) AS BIGINT) AS VARCHAR), count(*)
FROM partner_orders_raw GROUP BY 2 HAVING count(*) > 1"""

DQ_NULL_KEYS_SQL = "WITH " + _REF_SALES + "," + _PRODUCTS + "," + _PARTNER + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ref_sales WHERE order_id IS NULL) AS null_order_id,
       (SELECT CAST(count(*) AS BIGINT) FROM ref_products WHERE sku IS NULL) AS null_sku,
       (SELECT CAST(count(*) AS BIGINT) FROM ref_partner WHERE partner_order_id IS NULL) AS null_partner_order_id"""

DQ_NULL_KEYS_RAW_SQL = "WITH " + _HIST_TYPED + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM sales_tx_raw WHERE order_id IS NULL) AS null_order_id,
       (SELECT CAST(count(*) AS BIGINT) FROM products_raw WHERE json_extract_string(payload, '$.sku') IS NULL) AS null_sku,
       (SELECT CAST(count(*) AS BIGINT) FROM partner_orders_raw
         WHERE json_extract_string(payload, '$.partner_order_id') IS NULL) AS null_partner_order_id,
       (SELECT CAST(count(*) AS BIGINT) FROM hist_typed WHERE order_id IS NULL) AS null_hist_order_id"""

DQ_MONTH_REGION_COUNTS_SQL = "WITH " + _REF_HIST + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, CAST(count(*) AS BIGINT) AS c
FROM ref_hist GROUP BY 1, 2 HAVING count(*) > 1"""

DQ_NEGATIVE_REVENUE_SQL = _FACT + """,
k AS (SELECT day, product_id, sum(revenue) AS revenue FROM fact GROUP BY day, product_id)
SELECT CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) AS invalid_final_revenue FROM k"""

ROW_ACCESS_COUNTRY_SALES_SQL = _FACT + f""", {_ENTITLED}
SELECT day, country, {_measures(True)} FROM fact WHERE country IN (SELECT country FROM entitled)
GROUP BY day, country"""

ROW_ACCESS_FACT_ROWS_SQL = _FACT + f""", {_ENTITLED}
SELECT * FROM fact WHERE country IN (SELECT country FROM entitled)"""

ROW_ACCESS_REGION_SALES_SQL = _FACT + f""", {_ENTITLED}
SELECT day, region, {_measures(True)} FROM fact WHERE country IN (SELECT country FROM entitled)
GROUP BY day, region"""

ROLE_VISIBILITY_SUMMARY_SQL = _FACT + """,
pairs AS (SELECT DISTINCT role_name, country FROM region_access WHERE role_name IS NOT NULL)
SELECT p.role_name, CAST(count(DISTINCT p.country) AS BIGINT) AS countries,
       CAST(count(f.country) AS BIGINT) AS fact_rows,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM pairs p LEFT JOIN fact f ON f.country = p.country
GROUP BY p.role_name"""

PARTNER_ORDERS_CURRENT_SQL = "WITH " + _PARTNER_CURRENT + " SELECT * FROM current_state"

KPI_DAILY_PARTNER_SALES_INC_SQL = "WITH " + _PARTNER_CURRENT + _PARTNER_KPI_SELECT + """
  FROM current_state WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

PARTNER_REFRESH_FROM_NOW_SQL = f"""WITH feed AS (SELECT {_partner_fields(True)} FROM partner_orders_raw
                  WHERE _loaded_at > {START_AT}),
current_state AS (
  SELECT * FROM feed WHERE partner_order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC) = 1
)""" + _PARTNER_KPI_SELECT + """
  FROM current_state WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

PARTNER_KPI_RECONCILE_SQL = "WITH " + _PARTNER + "," + _PARTNER_CURRENT + """,
b AS (""" + _PARTNER_KPI_SELECT + """ FROM ref_partner WHERE event_ts IS NOT NULL GROUP BY 1, 2),
i AS (""" + _PARTNER_KPI_SELECT + """ FROM current_state WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.day, i.day) AS day, coalesce(b.partner, i.partner) AS partner,
       b.orders AS batch_orders, b.units AS batch_units, b.revenue AS batch_revenue,
       i.orders AS inc_orders, i.units AS inc_units, i.revenue AS inc_revenue
FROM b FULL OUTER JOIN i ON b.day = i.day AND b.partner IS NOT DISTINCT FROM i.partner
WHERE b.orders IS DISTINCT FROM i.orders OR b.units IS DISTINCT FROM i.units OR b.revenue IS DISTINCT FROM i.revenue
   OR b.day IS NULL OR i.day IS NULL"""

_BATCH_DAYS = _PARTNER_FEED + """,
per_load AS (
  SELECT partner_order_id, _loaded_at, arg_max(event_ts, (_file_row, _file_name)) AS ts
  FROM feed_rows GROUP BY 1, 2
),
leaving AS (
  SELECT _loaded_at AS batch_loaded_at,
         lag(ts) OVER (PARTITION BY partner_order_id ORDER BY _loaded_at) AS prev_ts FROM per_load
),
batch_days AS (
  SELECT DISTINCT batch_loaded_at, day FROM (
    SELECT _loaded_at AS batch_loaded_at, CAST(event_ts AS DATE) AS day FROM feed_rows WHERE event_ts IS NOT NULL
    UNION ALL
    SELECT batch_loaded_at, CAST(prev_ts AS DATE) FROM leaving WHERE prev_ts IS NOT NULL)
)"""

PARTNER_AFFECTED_DAYS_SQL = "WITH " + _BATCH_DAYS + " SELECT batch_loaded_at, day FROM batch_days"

PARTNER_REFRESH_STATUS_SQL = "WITH " + _BATCH_DAYS + """,
loads AS (SELECT DISTINCT _loaded_at AS batch_loaded_at FROM partner_orders_raw),
received AS (SELECT _loaded_at AS batch_loaded_at, count(*) AS n FROM feed_rows GROUP BY 1),
days AS (SELECT batch_loaded_at, count(*) AS d FROM batch_days GROUP BY 1)
SELECT l.batch_loaded_at, CAST(coalesce(r.n, 0) AS BIGINT) AS stream_rows,
       CAST(coalesce(d.d, 0) AS BIGINT) AS affected_days,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'NOOP - stream rows = 0'
            ELSE 'OK - stream_rows=' || coalesce(r.n, 0) || ' affected_days=' || coalesce(d.d, 0) END AS status
FROM loads l LEFT JOIN received r USING (batch_loaded_at) LEFT JOIN days d USING (batch_loaded_at)"""

# Written back as files, exact copies become separate lines, so line numbers
# are the rows' positions within each file in file-row order.
SALES_TX_FILE_LOAD_SQL = """
SELECT * EXCLUDE (_file_row), CAST(row_number() OVER (PARTITION BY _file_name ORDER BY _file_row) AS BIGINT) AS _file_row
FROM sales_tx_raw"""

SALES_LOAD_LATENCY_SQL = """
SELECT CAST(_loaded_at AS DATE) AS load_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(order_ts) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(order_ts AS DATE), CAST(_loaded_at AS DATE)) > 1) AS BIGINT)
         AS late_rows,
       CAST(max(date_diff('day', CAST(order_ts AS DATE), CAST(_loaded_at AS DATE))) AS BIGINT) AS max_delay_days
FROM sales_tx_raw GROUP BY 1"""

SALES_LOAD_LATENCY_DISTRIBUTION_SQL = """
WITH delays AS (
  SELECT CAST(_loaded_at AS DATE) AS load_day, date_diff('day', CAST(order_ts AS DATE), CAST(_loaded_at AS DATE)) AS delay
  FROM sales_tx_raw
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY load_day ORDER BY delay NULLS LAST) AS k, count(delay) OVER (PARTITION BY load_day) AS n
  FROM delays
)
SELECT load_day, count(delay) AS rows_timed, """ + ", ".join(
    f"min(delay) FILTER (WHERE 100 * k >= {p} * n) AS p{p}" for p in (50, 90, 95, 99)) + """
FROM ranked GROUP BY load_day"""

HIST_SALES_DUPLICATE_LINES_SQL = "WITH " + _HIST_TYPED + """,
ranked AS (
  SELECT file_name, line_no, row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) > 1 AS again,
         row_number() OVER (PARTITION BY line, file_name ORDER BY line_no) > 1 AS again_in_file
  FROM hist_sales_lines WHERE line_no > 1
)
SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE again) AS repeats,
       count(*) FILTER (WHERE again_in_file) AS repeats_in_file, count(*) FILTER (WHERE again AND kept) AS kept_repeats,
       CAST(coalesce(sum(revenue) FILTER (WHERE again AND kept), 0) AS DECIMAL(38,2)) AS kept_revenue
FROM ranked JOIN (SELECT file_name, line_no, revenue, """ + " AND ".join(f"coalesce({r}, false)" for _, r in _HIST_RULES) + """ AS kept
                  FROM hist_typed) USING (file_name, line_no)
GROUP BY file_name"""

PARTNER_ORDER_STATUS_CHANGES_SQL = "WITH " + _PARTNER_FEED + """,
steps AS (
  SELECT partner, upper(status) AS to_status, lag(upper(status)) OVER w AS from_status,
         date_diff('second', date_trunc('second', lag(event_ts) OVER w), date_trunc('second', event_ts)) AS seconds
  FROM feed WHERE partner_order_id IS NOT NULL AND status IS NOT NULL
  WINDOW w AS (PARTITION BY partner_order_id ORDER BY _loaded_at, _file_row, _file_name)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY partner, from_status, to_status ORDER BY seconds NULLS LAST) AS k,
         count(seconds) OVER (PARTITION BY partner, from_status, to_status) AS n
  FROM steps WHERE from_status <> to_status
)
SELECT partner, from_status, to_status, count(*) AS changes, count(seconds) AS timed_changes,
       min(seconds) FILTER (WHERE 2 * k >= n) AS median_seconds
FROM ranked GROUP BY partner, from_status, to_status"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + _REF_HIST + """,
items AS (SELECT DISTINCT order_id, product_id FROM ref_hist WHERE product_id <> ''),
sold AS (SELECT product_id, count(*) AS orders FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM ref_hist) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b"""

DAILY_SALES_VS_CATALOG_PRICE_SQL = "WITH " + _REF_HIST + """,
kpi AS (
  SELECT order_date AS day, product_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM ref_hist GROUP BY 1, 2
), versions AS (
  SELECT json_extract_string(payload, '$.sku') AS sku, CAST(json_extract_string(payload, '$.price') AS DECIMAL(10,2)) AS price,
         _loaded_at, _file_row, _file_name
  FROM products_raw
), priced AS (
  SELECT k.*, v.price AS catalog_price
  FROM kpi k LEFT JOIN versions v ON v.sku = k.product_id AND CAST(v._loaded_at AS DATE) <= k.day
  QUALIFY row_number() OVER (PARTITION BY k.day, k.product_id ORDER BY v._loaded_at DESC, v._file_row DESC, v._file_name DESC) = 1
)
SELECT *, CAST(units * catalog_price AS DECIMAL(38,2)) AS catalog_value,
       CAST(revenue - units * catalog_price AS DECIMAL(38,2)) AS price_gap
FROM priced"""

CUSTOMER_RETENTION_COHORTS_SQL = "WITH " + _REF_SALES + """,
bought AS (
  SELECT customer_id, date_trunc('month', order_ts) AS month, amount FROM ref_sales WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
), won AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM won GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, date_diff('month', cohort_month, month) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM bought JOIN won USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

# Every report is built on its own, from the rows loaded in time for it.
PARTNER_SALES_RESTATEMENTS_SQL = "WITH " + _PARTNER_FEED + """,
event_days AS (SELECT DISTINCT CAST(event_ts AS DATE) AS day FROM feed_rows WHERE event_ts IS NOT NULL),
ages(age_days) AS (VALUES (0), (1), (7), (30), (NULL)),
seen AS (
  SELECT e.day AS report_day, age_days, f.* FROM event_days e CROSS JOIN ages
  JOIN (SELECT * FROM feed_rows WHERE partner_order_id IN (SELECT partner_order_id FROM feed_rows WHERE event_ts IS NOT NULL)) f
    ON (age_days IS NULL OR f._loaded_at < e.day + to_days(age_days + 1))
   AND EXISTS (SELECT 1 FROM feed_rows o WHERE o.partner_order_id = f.partner_order_id AND CAST(o.event_ts AS DATE) = e.day)
  QUALIFY row_number() OVER (PARTITION BY e.day, age_days, partner_order_id ORDER BY _loaded_at DESC, _file_row DESC, _file_name DESC) = 1
), reports AS (
  SELECT report_day AS day, partner, age_days, count(*) AS orders, coalesce(sum(quantity * unit_price), 0) AS revenue
  FROM seen WHERE CAST(event_ts AS DATE) = report_day GROUP BY ALL
)
SELECT k.day, k.partner, a.age_days, coalesce(r.orders, 0) AS orders, CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       coalesce(f.orders, 0) AS final_orders, CAST(coalesce(f.revenue, 0) AS DECIMAL(38,2)) AS final_revenue
FROM (SELECT DISTINCT day, partner FROM reports) k JOIN ages a ON a.age_days IS NOT NULL
LEFT JOIN reports r ON r.day = k.day AND r.partner IS NOT DISTINCT FROM k.partner AND r.age_days = a.age_days
LEFT JOIN reports f ON f.day = k.day AND f.partner IS NOT DISTINCT FROM k.partner AND f.age_days IS NULL"""

# Every day's span is gathered and counted on its own.
ACTIVE_CUSTOMERS_ROLLING_SQL = _FACT + f""",
bought AS (SELECT DISTINCT day, region, customer_id FROM fact WHERE customer_id IS NOT NULL AND day IS NOT NULL),
spans AS (SELECT CAST(day + to_days(CAST(ago AS INTEGER)) AS DATE) AS day, region, customer_id, ago FROM bought, range(365) r(ago))
SELECT day, region, count(DISTINCT customer_id) FILTER (ago < 7) AS active_7d, count(DISTINCT customer_id) FILTER (ago < 30) AS active_30d,
       count(DISTINCT customer_id) AS active_365d
FROM spans WHERE day <= {AS_OF} GROUP BY day, region"""

_ALL_RULES = " AND ".join(f"coalesce({r}, false)" for _, r in _HIST_RULES)
DELIVERY_QUALITY_GATE_SQL = "WITH " + _HIST_TYPED + f""",
judged AS (
  SELECT 'sales_tx_raw' AS feed, _file_name AS file_name, 1 AS n, order_id IS NULL AS bad FROM sales_tx_raw
  UNION ALL SELECT 'products_raw', _file_name, 1, json_extract_string(payload, '$.sku') IS NULL FROM products_raw
  UNION ALL SELECT 'partner_orders_raw', _file_name, 1, json_extract_string(payload, '$.partner_order_id') IS NULL FROM partner_orders_raw
  UNION ALL SELECT 'hist_sales_lines', file_name, 1, NOT ({_ALL_RULES}) FROM hist_typed
  UNION ALL SELECT DISTINCT 'hist_sales_lines', file_name, 0, false FROM hist_sales_lines
)
SELECT feed, file_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) FILTER (WHERE bad) AS bad_rows,
       20 * count(*) FILTER (WHERE bad) > sum(n) AS held
FROM judged GROUP BY feed, file_name"""

# Every identifier collects all that it reaches.
CUSTOMER_IDENTITIES_SQL = "WITH RECURSIVE " + _REF_HIST + r""",
sales AS (
  SELECT CAST(customer_id AS VARCHAR) AS id, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email
  FROM sales_tx_raw
), found AS (
  SELECT 'id' AS kind, id AS identifier FROM sales WHERE id IS NOT NULL
  UNION SELECT 'id', customer_id FROM ref_hist WHERE customer_id <> ''
  UNION SELECT 'email', email FROM sales WHERE email IS NOT NULL
), numbered AS (
  SELECT 'id:' || identifier AS node, regexp_replace(identifier, '^C?0*', '') AS number
  FROM found WHERE kind = 'id' AND regexp_full_match(identifier, 'C?[0-9]+')
), pairs AS (
  SELECT 'id:' || id AS a, 'email:' || email AS b FROM sales WHERE id IS NOT NULL AND email IS NOT NULL
  UNION SELECT x.node, y.node FROM numbered x JOIN numbered y USING (number) WHERE x.node <> y.node
), links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reached AS (
  SELECT kind || ':' || identifier AS node, kind || ':' || identifier AS other FROM found
  UNION SELECT r.node, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT kind, identifier, coalesce(min(other[4:]) FILTER (WHERE other[:3] = 'id:'), min(other[7:])) AS person_id, count(*) AS identifiers
FROM found JOIN reached ON node = kind || ':' || identifier GROUP BY kind, identifier"""
