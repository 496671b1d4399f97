"""Small hand-written feeds with worked-out expected results.

All rows here are made up for the tests: a few orders, products and partner
events chosen to hit corrections, exact repeats, NULL keys, unmapped
countries, bad values and Windows-1252 text.
"""

import datetime as dt
from decimal import Decimal

LOAD1 = dt.datetime(2024, 2, 1)
LOAD2 = dt.datetime(2024, 2, 2)
LOAD3 = dt.datetime(2024, 2, 3)

SALES_LOAD1 = [
    (1, dt.datetime(2024, 1, 1, 10), 10, "b@example.com", "FR", Decimal("10.00"), "EUR", "card"),
    (1, dt.datetime(2024, 1, 1, 10), 10, "b@example.com", "FR", Decimal("11.00"), "EUR", "card"),
    (2, dt.datetime(2024, 1, 2, 9), 10, "a@example.com", "US", Decimal("20.00"), "USD", "card, gift"),
    (3, dt.datetime(2024, 1, 2, 11), 11, "c@example.com", "BR", Decimal("30.00"), "BRL", "cash"),
    (None, dt.datetime(2024, 1, 3, 8), None, None, "DE", Decimal("5.00"), "EUR", "cash"),
    (None, dt.datetime(2024, 1, 3, 9), None, None, "DE", Decimal("6.00"), "EUR", "cash"),
]
SALES_LOAD2 = [
    (2, dt.datetime(2024, 1, 2, 9), 10, "a@example.com", "US", Decimal("21.00"), "USD", "card"),
]


def sales_raw_rows():
    rows = [r + (LOAD1, "sales_1.csv", i + 1) for i, r in enumerate(SALES_LOAD1)]
    rows += [r + (LOAD2, "sales_2.csv", i + 1) for i, r in enumerate(SALES_LOAD2)]
    return rows


PRODUCT_LINES = [
    '{"sku":"P1","product_name":"Mug","category":"Home","brand":"Acme","price":9.5,"currency":"EUR"}',
    '{"sku":"P1","product_name":"Mug XL","category":"Home","brand":"Acme","price":"19.995","currency":"EUR"}',
    '{"sku":"P2","product_name":"Pen","Category":"Office","brand":"Bolt","price":2,"currency":"EUR"}',
]


def products_raw_rows():
    return [(line, LOAD1, "products.json", i + 1) for i, line in enumerate(PRODUCT_LINES)]


HIST_HEADER = ('"order_id,order_date,customer_id,product_id,category,subcategory,quantity,unit_price,'
               'discount_pct,revenue,cogs,profit,city,region,country,channel,currency"')
HIST_LINES = [
    '"100,2024-01-01,10,P1,Home,Kitchen,2,10.00,0.0000,20.00,12.00,8.00,Zürich,EU,FR,web,EUR"',
    '"100,2024-01-01,10,P2,Office,Pens,1,2.00,0.0000,2.00,2.00,0.00,Zürich,EU,FR,web,EUR"',
    '"101,2024-01-01,99,P2,Gifts,Pens,3,2.00,1.0000,0.00,0.00,0.00,Cœuilly,EU,FR,store,EUR"',
    '"102,2024-01-02,11,P3,Toys,Cars,1,5.00,0.1000,4.50,3.00,1.50,Austin,AMER,US,web,USD"',
    '"103,2999-01-01,10,P1,Home,Kitchen,1,10.00,0.0000,10.00,6.00,4.00,Lyon,EU,FR,web,EUR"',
    '"104,2024-01-02,10,P1,Home,Kitchen,0,10.00,0.0000,0.00,0.00,0.00,Lyon,EU,FR,web,EUR"',
    '"105,2024-01-02,10,P1,Home,Kitchen,1,10.00,0.0000,10.00,10.01,-0.01,Lyon,EU,FR,web,EUR"',
]


def hist_line_rows(file_name="hist.csv"):
    lines = [HIST_HEADER] + HIST_LINES
    return [(file_name, i + 1, bytearray(line.encode("cp1252"))) for i, line in enumerate(lines)]


REGION_ACCESS = [("analyst_eu", "FR"), ("analyst_eu", "FR"), ("analyst_eu", "DE"), ("partner_us", "US")]

PARTNER_LINES = [
    (LOAD1, '{"partner_order_id":1,"event_ts":"2024-01-01T10:00:00","partner":"A","sku":"P1","quantity":2,"unit_price":19.99,"status":"NEW"}'),
    (LOAD1, '{"partner_order_id":2,"event_ts":"2024-01-02T10:00:00","partner":"A","sku":"P2","quantity":1,"unit_price":5,"status":"NEW"}'),
    (LOAD1, '{"partner_order_id":2,"event_ts":"2024-01-02T11:00:00","partner":"A","sku":"P2","quantity":3,"unit_price":5,"status":"CANCELLED"}'),
    (LOAD1, '{"partner_order_id":3,"event_ts":"n/a","partner":"B","sku":"P1","quantity":1,"unit_price":7,"status":"NEW"}'),
    (LOAD2, '{"partner_order_id":1,"event_ts":"2024-01-03T23:30:00-05:00","partner":"A","sku":"P1","quantity":2,"unit_price":19.99,"status":"SHIPPED"}'),
    (LOAD3, '{"partner_order_id":null,"event_ts":"2024-01-04T08:00:00","partner":"A","sku":"P1","quantity":1,"unit_price":1,"status":"NEW"}'),
    (LOAD3, '{"partner_order_id":4,"event_ts":"2024-01-02T12:00:00","partner":"A","sku":"P9","quantity":"many","unit_price":1,"status":"NEW"}'),
]


def partner_raw_rows(loads=(LOAD1, LOAD2, LOAD3)):
    rows, counters = [], {}
    for loaded_at, payload in PARTNER_LINES:
        if loaded_at not in loads:
            continue
        counters[loaded_at] = counters.get(loaded_at, 0) + 1
        rows.append((payload, loaded_at, f"partner_{loaded_at:%d}.json", counters[loaded_at]))
    return rows
