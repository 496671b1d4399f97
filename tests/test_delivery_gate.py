"""Files with too many bad rows stay out of the curated tables."""

import datetime as dt
import threading
from decimal import Decimal
from tests.fixtures import HIST_HEADER
from tillbook import warehouse
from tillbook.schemas import HIST_SALES_LINES, SALES_TX_RAW
from tillbook.warehouse import build_tables


def _feeds(spark):
    """Made-up deliveries: the second sales file has half of its keys missing, the third is an exact tie."""
    rows = [(ids, name, day) for day, (name, ids) in enumerate({"good": [1, 2], "bad": [1, None], "tie": [5, 6, 7, None]}.items(), 1)]
    sales = [(i, dt.datetime(2024, 1, 1), 9, None, "FR", Decimal(day), "EUR", "card", dt.datetime(2024, 1, day), name, k)
             for ids, name, day in rows for k, i in enumerate(ids, 1)]
    payloads = spark.createDataFrame([], "payload string, _loaded_at timestamp_ntz, _file_name string, _file_row bigint")
    header = spark.createDataFrame([("empty.csv", 1, bytearray(HIST_HEADER.encode()))], HIST_SALES_LINES)
    return {"sales_tx_raw": spark.createDataFrame(sales, SALES_TX_RAW), "products_raw": payloads, "partner_orders_raw": payloads, "hist_sales_lines": header}


def test_independent_tables_are_written_side_by_side(spark, scratch, monkeypatch):
    together, write = threading.Barrier(2), warehouse.stage_table

    def meeting(df, root, name, *more):
        if name in ("kpi_daily_category_sales", "kpi_daily_country_sales"):
            together.wait(timeout=60)
        return write(df, root, name, *more)

    monkeypatch.setattr(warehouse, "stage_table", meeting)
    assert build_tables(spark, _feeds(spark), scratch, "2024-12-31") == 1
