"""Build the whole warehouse as stored Parquet tables, layer by layer.

Each curated table is written once and read back before the next layer is
planned, so the expensive parsing (JSON payloads, the Windows-1252 export)
happens once and every KPI scans typed, column-pruned Parquet. All tables of a
run are published together, as a new version that readers switch to at once.

``run_warehouse`` is the job to schedule: it loads the files that arrived since
its last run, brings the incremental partner KPIs up to date, rebuilds the
other tables and points the SQL views to them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from tillbook.operators.access import FOLDER, by_country, entitled_folders
from tillbook.plans import curated, reporting, quality
from tillbook.schemas import HIST_SALES_LINES, LINEAGE_FIELDS, REGION_ACCESS, SALES_TX_RAW
from tillbook.sources.feeds import read_hist_files, read_ndjson, read_sales_csv
from tillbook.sources.incremental import append_new_files
from tillbook.sources.tables import ensure_table, read_table, shared_scratch, table_path
from tillbook.sources.versions import latest_version, publish, published_folders, read_published, stage_table
from tillbook.streaming.partner_refresh import compact_refresh_logs, current_kpi, current_orders, start_partner_refresh

CURATED = ["sales_tx", "products", "partner_orders", "hist_sales_typed", "hist_sales", "hist_sales_rejects", "customers"]
KPIS = [
    "kpi_daily_region_sales", "kpi_daily_product_sales", "kpi_daily_category_sales", "kpi_daily_country_sales",
    "kpi_top_products", "kpi_daily_product_sales_enriched", "kpi_daily_partner_sales",
    "kpi_daily_partner_sales_enriched",
]


#: Key of each curated table whose missing keys are counted while it is written.
KEYS = {"sales_tx": "order_id", "products": "sku", "partner_orders": "partner_order_id", "hist_sales_typed": "order_id"}


def build_warehouse(spark: SparkSession, tables_dir: str, out_root: str, as_of: dt.date | str | None = None,
                    max_bad_share: float | None = None) -> int:
    """Build the curated and KPI tables from the raw ones in ``tables_dir``; see ``build_tables``."""
    return build_tables(spark, {name: read_table(spark, tables_dir, name) for name in FEEDS}, out_root, as_of, max_bad_share)


def build_tables(spark: SparkSession, raw: dict[str, DataFrame], out_root: str, as_of: dt.date | str | None = None,
                 max_bad_share: float | None = None) -> int:
    """Write the curated and KPI tables under ``out_root`` and publish them together.

    ``raw`` holds the four raw tables by name. Returns the number of the new
    version. Until it is complete, readers see the one before.

    With ``max_bad_share``, files with a greater share of bad rows are held back
    as a whole: table ``delivered_files`` names them, ``<raw table>_held`` has
    their rows, and all other tables are built without them. An older version of
    a key then stays current. Table ``written_rows`` gives the rows of every
    table and those without a key, counted while they were written.
    """
    paths: dict[str, str] = {}
    counts: dict[str, Observation] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        counts[name] = Observation()
        no_key = F.count_if(F.col(KEYS[name]).isNull()) if name in KEYS else F.lit(None).cast("bigint")
        observed = df.observe(counts[name], F.count(F.lit(1)).alias("row_count"), no_key.alias("null_keys"))
        paths[name] = stage_table(observed, out_root, name, FOLDER if FOLDER in df.columns else None)
        return spark.read.parquet(paths[name])

    def put_all(tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Write tables that don't need one another side by side, so that one takes the cores another leaves idle."""
        with ThreadPoolExecutor(len(tables)) as pool:
            writes = [pool.submit(inheritable_thread_target(spark)(put), name, df) for name, df in tables.items()]
        return [write.result() for write in writes]

    typed = put("hist_sales_typed", curated.hist_sales_typed(raw["hist_sales_lines"]))
    if max_bad_share is not None:
        files = put("delivered_files", quality.delivered_files(raw, max_bad_share, as_of, typed))
        put_all({f"{name}_held": quality.rows_of_files(rows, name, files, held=True) for name, rows in raw.items()})
        raw = {name: quality.rows_of_files(rows, name, files, held=False) for name, rows in raw.items()}
        # The lines are parsed already; the table is written again only if one of their files is held.
        if not files.where((F.col("feed") == "hist_sales_lines") & F.col("held")).isEmpty():
            typed = put("hist_sales_typed", quality.rows_of_files(typed, "hist_sales_lines", files, held=False))

    regions = put("country_region_map", curated.country_region_map(spark))
    ensure_table(spark, out_root, "region_access", REGION_ACCESS.simpleString())
    sales, products, partner, hist, _ = put_all({
        "sales_tx": curated.ref_sales_tx(raw["sales_tx_raw"], F.broadcast(regions)),
        "products": curated.ref_products(raw["products_raw"]),
        "partner_orders": curated.ref_partner_orders(raw["partner_orders_raw"]),
        "hist_sales": curated.ref_hist_sales(typed, as_of),
        "hist_sales_rejects": curated.hist_sales_rejects(typed, as_of),
    })
    customers = put("customers", curated.ref_customers(sales))

    # Only the region report and the roles' view of the fact need the customers.
    lines = reporting.hist_sales_lines(hist)
    fact, product_kpi, *_ = put_all({
        "sales_day_by_country": by_country(reporting.hist_sales_day(hist, customers)),
        "kpi_daily_product_sales": reporting.kpi_daily_product_sales(lines),
        "kpi_daily_category_sales": reporting.kpi_daily_category_sales(lines),
        "kpi_daily_country_sales": reporting.kpi_daily_country_sales(lines),
        "kpi_top_products": reporting.kpi_top_products(lines),
        "kpi_daily_partner_sales": reporting.kpi_daily_partner_sales(partner),
        "kpi_daily_partner_sales_enriched": reporting.kpi_daily_partner_sales_enriched(partner, products),
    })
    put_all({
        "kpi_daily_region_sales": reporting.kpi_daily_region_sales(fact),
        "kpi_daily_product_sales_enriched": reporting.kpi_daily_product_sales_enriched(product_kpi, products, hist),
        "dq_negative_revenue": quality.negative_revenue(product_kpi),
    })
    written = [(name, seen.get["row_count"], seen.get["null_keys"]) for name, seen in counts.items()]
    paths["written_rows"] = stage_table(spark.createDataFrame(written, "table_name string, row_count bigint, null_keys bigint"), out_root, "written_rows")
    return publish(spark, out_root, paths)


def register_views(spark: SparkSession, out_root: str, names: list[str] | None = None, version: int | None = None) -> None:
    """Expose published warehouse tables to SQL users as temporary views of the same names.

    All views show one version, by default the newest; call it again to move on.
    """
    folders = published_folders(spark, out_root, version)
    for name in names or CURATED + KPIS:
        spark.read.parquet(folders[name]).createOrReplaceTempView(name)
    if names is None:
        _sales_day(spark, folders).createOrReplaceTempView("v_hist_sales_day")


def _sales_day(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    return reporting.hist_sales_day(spark.read.parquet(folders["hist_sales"]), spark.read.parquet(folders["customers"]))


def sales_day_for_role(spark: SparkSession, out_root: str, role: str) -> DataFrame:
    """The published daily sales fact as a role may see it, by the entitlements in ``region_access``.

    Only the files of entitled countries are read; a role without any sees no row.
    """
    return entitled_folders(read_published(spark, out_root, "sales_day_by_country"), read_table(spark, out_root, "region_access"), role)


def version_totals(spark: SparkSession, out_root: str, names: list[str] = KPIS) -> DataFrame:
    """Rows, units and revenue of the named tables in every published version."""
    folders = {v: published_folders(spark, out_root, v) for v in range(1, latest_version(spark, out_root) + 1)}
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(paths[name])
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
        .select(F.lit(version).cast("bigint").alias("version"), F.lit(name).alias("table_name"), "row_count", "units", "revenue")
        for version, paths in folders.items() for name in names
    ])


_PARSED = T.StructType([T.StructField("payload", T.VariantType()), *LINEAGE_FIELDS])
#: Reader of each raw table's files, and the table's columns.
FEEDS = {
    "sales_tx_raw": (read_sales_csv, SALES_TX_RAW),
    "products_raw": (read_ndjson, _PARSED),
    "partner_orders_raw": (read_ndjson, _PARSED),
    "hist_sales_lines": (read_hist_files, HIST_SALES_LINES),
}


def run_warehouse(spark: SparkSession, stages: dict[str, str], root: str, as_of: dt.date | str | None = None,
                  loaded_at: dict[str, DataFrame] | None = None, max_bad_share: float | None = None) -> None:
    """Load new files of all feeds and bring every table under ``root`` up to date.

    ``stages`` names the folder where each raw table's files arrive, and
    ``loaded_at`` the load times of its files where they are not the time of
    this run. Raw tables lie in ``root``/raw, derived ones in ``root``/tables
    and the partner refresh in ``root``/partner_refresh. After a stop, the next
    run continues where this one was; without new files it changes nothing. A
    feed that has delivered nothing yet is an empty table. ``max_bad_share``
    holds back bad files from the curated tables and the KPIs built from them
    (see ``build_tables``); the partner refresh takes every file.
    """
    raw, once = f"{root.rstrip('/')}/raw", {"availableNow": True}
    for name, (reader, columns) in FEEDS.items():
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{table_path(raw, name)}/_load_batch=-1")
        load = append_new_files(spark, stages[name], table_path(raw, name), f"{root}/checkpoints/{name}",
                                partial(reader, spark, stages[name]), loaded_at=(loaded_at or {}).get(name), trigger=once)
        load.awaitTermination()
    partner_orders = table_path(raw, "partner_orders_raw")
    start_partner_refresh(spark, partner_orders, f"{root}/partner_refresh", f"{root}/checkpoints/partner_refresh", once).awaitTermination()
    # Later runs then open one snapshot and their own batches, however old the job is.
    compact_refresh_logs(spark, f"{root}/partner_refresh")
    build_warehouse(spark, raw, f"{root}/tables", as_of, max_bad_share)
    register_views(spark, f"{root}/tables")


def warehouse_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue of every table that ``run_warehouse`` keeps: layer, table_name, row_count, revenue."""
    raw, refresh, folders = f"{root}/raw", f"{root}/partner_refresh", published_folders(spark, f"{root}/tables")
    table = lambda name: spark.read.parquet(folders[name])
    layers = {
        "raw": {name: read_table(spark, raw, name) for name in ("sales_tx_raw", "products_raw", "partner_orders_raw")}
        | {"hist_sales_raw": table("hist_sales_typed")},
        "ref": {"country_region_map": table("country_region_map"), "partner_orders_current": current_orders(spark, refresh)}
        | {f"ref_{name}": table(name) for name in ("sales_tx", "products", "partner_orders", "hist_sales", "customers")},
        "final": {name: table(name) for name in KPIS}
        | {"v_hist_sales_day": _sales_day(spark, folders), "kpi_daily_partner_sales_inc": current_kpi(spark, refresh)},
    }
    totals = [
        df.agg(F.count(F.lit(1)).alias("row_count"), (F.sum("revenue") if "revenue" in df.columns else F.lit(None)).cast("decimal(38,2)").alias("revenue"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "revenue")
        for layer, named in layers.items() for name, df in named.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def delivery_quality_gate(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, max_bad_share: float = 0.05) -> DataFrame:
    """Build the warehouse from the files that pass, in a fresh folder; returns the verdict on every file."""
    root = shared_scratch(spark, "gated-warehouse")
    build_warehouse(spark, tables_dir, root, as_of, max_bad_share)
    return read_published(spark, root, "delivered_files")
