"""File loads read real files written to a fresh folder."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from tillbook.sources.stage import list_stage

HEADER = "order_id,order_ts,customer_id,email,country,amount,currency,payment_type\n"


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_stage_listing(spark, scratch):
    _write(f"{scratch}/landing/a/x.csv", "abc")
    _write(f"{scratch}/landing/b/c/y.json", "{}\n")
    got = sorted((r.file_name, r.size) for r in list_stage(spark, scratch).collect())
    assert got == [("landing/a/x.csv", 3), ("landing/b/c/y.json", 3)]
