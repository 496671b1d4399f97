"""Erasing customers: whole results after stops at the worst moments."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tillbook import privacy
from tillbook.schemas import SALES_TX_RAW

# All customers and emails here are made up.
SALES = [
    (1, 10, "ann@x.org"), (2, 10, " Ann@Second.org"), (3, None, "ann@second.ORG "), (4, 11, "ANN@X.org"),
    (5, 11, "bob@x.org"), (5, 11, "bob@x.org"), (6, None, None), (None, 12, "É@x.org"), (7, 13, "é@x.org"), (8, 12, None),
]
#: What stays of customer_id and email once customers 10 and 12 are erased.
ERASED = [(1, None, None), (2, None, None), (3, None, None), (4, 11, None), *SALES[4:7], (None, None, None), SALES[8], (8, None, None)]


def _rows(spark, sales):
    when = dt.datetime(2024, 5, 1)
    rows = [(order, when, who, email, "FR", Decimal("1.50"), "EUR", "card", when, f"f{k % 3}", k) for k, (order, who, email) in enumerate(sales)]
    return spark.createDataFrame(rows, SALES_TX_RAW)


@pytest.fixture()
def raw_table(spark, scratch):
    path = f"{scratch}/sales_tx_raw.parquet"
    _rows(spark, SALES).withColumn("_load_batch", F.col("_file_row") % 4).write.partitionBy("_load_batch").parquet(path)
    return path


def test_a_stop_loses_no_row(spark, scratch, raw_table, monkeypatch):
    finish, calls = privacy._finish_rewrite, []

    def stop_before_the_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        finish(*args)

    monkeypatch.setattr(privacy, "_finish_rewrite", stop_before_the_second)
    with pytest.raises(RuntimeError):
        privacy.rewrite_raw_sales(spark, raw_table, [10, 12])
    # As if it had stopped while one load was being exchanged: the load is gone from the table.
    shutil.rmtree(os.path.join(raw_table, "_load_batch=0"))
    monkeypatch.setattr(privacy, "_finish_rewrite", finish)
    privacy.rewrite_raw_sales(spark, raw_table, [10, 12])
    assert spark_rows(spark.read.parquet(raw_table).drop("_load_batch")) == spark_rows(_rows(spark, ERASED))


def test_loads_without_the_persons_are_not_written(spark, raw_table):
    before = {p: os.listdir(os.path.join(raw_table, p)) for p in os.listdir(raw_table) if p.startswith("_load")}
    privacy.rewrite_raw_sales(spark, raw_table, [13])
    changed = {p for p, files in before.items() if os.listdir(os.path.join(raw_table, p)) != files}
    assert changed == {"_load_batch=0"}
