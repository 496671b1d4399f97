"""Physical plans stay JVM-side, avoid cartesian products and push filters to the scans."""

import os

import pytest

from tillbook import jobs

JOB_NAMES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == "tillbook.jobs"
    and n not in ("read_table",)
)


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_udf_and_no_cartesian_product(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_raw_scans_read_only_needed_columns(spark, tables):
    plan = _plan(jobs.ref_customers(spark, tables).select("customer_id", "region"))
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,country:string,_loaded_at:timestamp_ntz" in plan
    assert "email" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_header_filter_reaches_the_scan(spark, tables):
    plan = _plan(jobs.ref_hist_sales(spark, tables, as_of="2024-12-31"))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan
    # The line is decoded and split once, above the quality filter.
    assert plan.count("StringDecode.decode") <= 3


def test_dedup_limits_before_the_shuffle(spark, tables):
    plan = _plan(jobs.ref_sales_tx(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_preview_is_not_a_full_sort(spark, tables):
    plan = _plan(jobs.latest_days_topk(spark, tables, as_of="2024-12-31"))
    assert "TakeOrderedAndProject" in plan


def test_role_filter_broadcasts_entitlements(spark, tables):
    plan = _plan(jobs.row_access_fact_rows(spark, tables, as_of="2024-12-31"))
    assert "LeftSemi" in plan and "Broadcast" in plan


@pytest.mark.parametrize("job, tables", [
    ("v_hist_sales_day", ["hist_sales_lines", "sales_tx_raw"]),
    ("kpi_daily_partner_sales_enriched", ["partner_orders_raw", "products_raw"]),
])
def test_hot_keys_are_split(spark, data_dir, scratch, job, tables):
    for name in tables:
        spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet").repartition(8).write.parquet(f"{scratch}/{name}.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = getattr(jobs, job)(spark, scratch)
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
