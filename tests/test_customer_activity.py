"""Active customers from the summary of purchase days, against counting each span on its own."""

import datetime as dt
import random

import pytest

from tests.compare import spark_rows
from tillbook import customer_activity
from tillbook.customer_activity import active_customers, add_purchase_days, purchase_days

REGIONS = {"1": "EU", "2": "EU", "3": "APAC", "": None}
START, AS_OF = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def _expected(bought, spans):
    rows = []
    for day in (START + dt.timedelta(n) for n in range((AS_OF - START).days + 1)):
        for region in {"EU", "APAC", None}:
            mine = [(c, (day - d).days) for c, d in bought if c is not None and REGIONS.get(c) == region]
            counts = [len({c for c, ago in mine if 0 <= ago < span}) for span in spans]
            if counts[-1]:
                rows.append((day.isoformat(), region, *counts))
    return sorted(rows, key=str)


def test_counts_are_exact_after_every_delivery(spark, scratch, monkeypatch):
    draw, bought, spans = random.Random(5), [], [1, 3, 20]
    customers = spark.createDataFrame(list(REGIONS.items()), "customer_id string, region string")
    for number in range(5):
        # Made-up purchases, late days and repeats included; the third delivery is empty.
        rows = [(draw.choice(["1", "2", "3", "4", "", None]), START + dt.timedelta(draw.randrange(10 * number + 5))) for _ in range(0 if number == 2 else 8)]
        lines = spark.createDataFrame(rows, "customer_id string, day date")
        if number == 3:
            with monkeypatch.context() as stop:
                stop.setattr(customer_activity, "write_batch_partition", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    add_purchase_days(spark, scratch, number, lines, whole_every=2)
        for _ in range(2):
            add_purchase_days(spark, scratch, number, lines, whole_every=2)
        bought += rows
        found = active_customers(purchase_days(spark, scratch, whole_every=2), customers, spans, AS_OF)
        assert sorted(spark_rows(found), key=str) == _expected(bought, spans)
    # The fifth delivery gathered all before it.
    opened = purchase_days(spark, scratch, whole_every=2).inputFiles()
    assert all("_delivery=4" in path for path in opened)


def test_a_missing_delivery_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        add_purchase_days(spark, scratch, 1, spark.createDataFrame([], "customer_id string, day date"))
    assert purchase_days(spark, scratch).count() == 0
