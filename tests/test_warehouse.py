import os

from tillbook import jobs
from tillbook.sources.tables import append_rows, ensure_table, read_table
from tillbook.warehouse import build_warehouse, register_views, sales_day_for_role
from tests.compare import spark_rows


def test_stored_layers_equal_the_lazy_jobs(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    build_warehouse(spark, tables, scratch, as_of="2024-12-31")
    register_views(spark, scratch)
    for name in ("v_hist_sales_day", "kpi_daily_region_sales", "kpi_daily_product_sales_enriched", "kpi_daily_partner_sales"):
        lazy = getattr(jobs, name)
        kwargs = {"as_of": "2024-12-31"} if "as_of" in lazy.__code__.co_varnames else {}
        assert spark_rows(spark.table(name)) == spark_rows(lazy(spark, tables, **kwargs))

    # Nobody sees the fact until entitlements are granted.
    assert sales_day_for_role(spark, scratch, jobs.SAMPLE_ROLE).count() == 0
    append_rows(read_table(spark, tables, "region_access"), scratch, "region_access", ["role_name", "country"])
    visible = sales_day_for_role(spark, scratch, jobs.SAMPLE_ROLE)
    assert spark_rows(visible) == spark_rows(jobs.row_access_fact_rows(spark, tables, as_of="2024-12-31"))


def test_ensure_table_creates_an_empty_typed_table_once(spark, scratch):
    ensure_table(spark, scratch, "region_access", "role_name string, country string")
    assert read_table(spark, scratch, "region_access").count() == 0
    rows = spark.createDataFrame([("FR", "analyst_eu")], "country string, role_name string")
    append_rows(rows, scratch, "region_access", ["role_name", "country"])
    ensure_table(spark, scratch, "region_access", "role_name string, country string")
    assert [tuple(r) for r in read_table(spark, scratch, "region_access").collect()] == [("analyst_eu", "FR")]
