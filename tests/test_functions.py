import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from tillbook.functions import (
    cp1252_decode, strip_quotes, split_fields, field_at, lenient_iso_timestamp, lenient_text_integer,
    lenient_text_decimal, lenient_text_date, strict_decimal, strict_integer, lenient_integer, lenient_decimal,
)


def test_cp1252_decode_maps_c1_bytes(spark):
    raw = "Cœuilly Šibenik Zürich €5 “q”".encode("cp1252")
    row = spark.createDataFrame([(bytearray(raw),)], "b binary").select(cp1252_decode(F.col("b")).alias("s")).first()
    assert row.s == "Cœuilly Šibenik Zürich €5 “q”"


def test_cp1252_undefined_bytes_keep_latin1_meaning(spark):
    row = spark.createDataFrame([(bytearray(b"\x81\x8d"),)], "b binary").select(cp1252_decode(F.col("b")).alias("s")).first()
    assert row.s == "\x81\x8d"


def test_strip_and_split(spark):
    df = spark.createDataFrame([('""a,b,,c""',)], "s string")
    pieces = df.select(split_fields(strip_quotes(F.col("s"))).alias("p"))
    row = pieces.select(*[field_at(F.col("p"), i).alias(f"f{i}") for i in (1, 2, 3, 4, 5)]).first()
    assert tuple(row) == ("a", "b", "", "c", "")


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T10:00:00", dt.datetime(2024, 1, 1, 10)),
    ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10)),
    ("2024-01-03T23:30:00-05:00", dt.datetime(2024, 1, 3, 23, 30)),
    ("2024-01-03T23:30:00+0130", dt.datetime(2024, 1, 3, 23, 30)),
    ("2024-01-03T23:30:00Z", dt.datetime(2024, 1, 3, 23, 30)),
    ("2024-01-03T23:30:00.123456", dt.datetime(2024, 1, 3, 23, 30, 0, 123456)),
    ("2024-01-03", dt.datetime(2024, 1, 3)),
    ("2024-02-30", None),
    ("1700000000", None),
    ("05/12/2023 10:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
])
def test_lenient_iso_timestamp(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(lenient_iso_timestamp(F.col("s")).alias("t")).first()
    assert row.t == expected


def test_lenient_text_values(spark):
    df = spark.createDataFrame([("12", "1.005", "2024-01-02"), ("N/A", "", "02/01/2024"), ("2.5", "abc", "2999-01-01"),
                                ("-3", "-0.005", "2024-13-01")], "i string, d string, t string")
    rows = df.select(lenient_text_integer(F.col("i")).alias("i"), lenient_text_decimal(F.col("d"), 12, 2).alias("d"),
                     lenient_text_date(F.col("t")).alias("t")).collect()
    assert [tuple(r) for r in rows] == [
        (12, Decimal("1.01"), dt.date(2024, 1, 2)),
        (None, None, None),
        (None, None, dt.date(2999, 1, 1)),
        (-3, Decimal("-0.01"), None),
    ]


def test_decimal_overflow_is_null_when_lenient(spark):
    row = spark.createDataFrame([("99999999999.99",)], "s string").select(
        lenient_text_decimal(F.col("s"), 12, 2).alias("d")).first()
    assert row.d is None


def test_strict_parsers_round_half_away_and_raise(spark):
    df = spark.createDataFrame([("19.995", "2.5")], "p string, q string")
    row = df.select(strict_decimal(F.col("p"), 10, 2).alias("p"), strict_integer(F.col("q")).alias("q")).first()
    assert row.p == Decimal("20.00") and row.q == 3
    bad = spark.createDataFrame([("many",)], "q string").select(strict_integer(F.col("q")))
    with pytest.raises((NumberFormatException, ArithmeticException, Exception)):
        bad.collect()


def test_lenient_json_numbers(spark):
    df = spark.createDataFrame([("many", "1.005"), ("7", "x")], "q string, u string")
    rows = df.select(lenient_integer(F.col("q")).alias("q"), lenient_decimal(F.col("u"), 10, 2).alias("u")).collect()
    assert [tuple(r) for r in rows] == [(None, Decimal("1.01")), (7, None)]
