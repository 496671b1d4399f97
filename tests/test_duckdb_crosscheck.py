"""Every batch job equals its DuckDB statement, on the smallest sample and on the odd tables."""

import os

import pytest

from tillbook import jobs
from tillbook.plans import duckdb_sql
from tests.compare import duckdb_over, spark_rows, duckdb_rows, diff

NAMES = sorted(
    n[:-4].lower() for n in dir(duckdb_sql)
    if n.endswith("_SQL") and hasattr(jobs, n[:-4].lower())
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables, name):
    path, con = tables
    fn = getattr(jobs, name)
    kwargs = {"as_of": "2024-12-31"} if "as_of" in fn.__code__.co_varnames else {}
    got = spark_rows(fn(spark, path, **kwargs))
    want = duckdb_rows(con, getattr(duckdb_sql, name.upper() + "_SQL"))
    assert got == want, diff(got, want)
