"""Customer ids and emails grouped by person, on made-up rows."""

from tests.compare import spark_rows
from tillbook.plans.identities import customer_identities


def test_chains_spellings_and_strangers(spark):
    sales = spark.createDataFrame(
        [(12, " Ann@x.example "), (12, "ann@y.example"), (7, "ANN@Y.example"), (7, None), (None, "guest@x.example"), (3, " "), (None, None), (12, " Ann@x.example ")],
        "customer_id int, email string")
    history = spark.createDataFrame([("C0012",), ("012",), ("c12",), ("12\n",), ("",), (None,), ("C",), ("000",), ("0",), ("012",)], "customer_id string")
    ann = {("id", "12"), ("id", "7"), ("id", "C0012"), ("id", "012"), ("email", "ann@x.example"), ("email", "ann@y.example")}
    alone = {("email", "guest@x.example"), ("id", "3"), ("id", "c12"), ("id", "12\n"), ("id", "C")}
    expected = {(*who, "012", 6) for who in ann} | {(*who, who[1], 1) for who in alone} | {("id", "000", "0", 2), ("id", "0", "0", 2)}
    found = spark_rows(customer_identities(sales, history))
    assert len(found) == len(expected) and set(found) == expected


def test_no_rows_give_no_identities(spark):
    empty = spark.createDataFrame([], "customer_id string, email string")
    assert customer_identities(empty, empty).count() == 0
