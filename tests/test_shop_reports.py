"""Shop reports on a few invented orders; the expected rows were worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from tabula.plans import shop_reports

JAN, FEB, APR = dt.datetime(2023, 1, 5), dt.datetime(2023, 2, 6), dt.datetime(2023, 4, 7)
ORDERS = [
    (1, 1, JAN, "paid", Decimal("10.00")),
    (2, 2, JAN, " PAID", None),
    (3, 1, FEB, "OPEN", Decimal("5.00")),
    (4, 3, FEB, None, Decimal("7.00")),
    (5, 1, APR, "OPEN", Decimal("1.00")),
    (5, 1, APR, "OPEN", Decimal("1.00")),
    (6, None, APR, "OPEN", Decimal("99.00")),
    (7, 3, None, "OPEN", Decimal("99.00")),
]
ITEMS = [
    (1, 1, 10, 2, Decimal("3.00")),
    (2, 1, 10, 1, Decimal("3.00")),
    (3, 3, 11, 1, Decimal("9.00")),
    (3, 3, 11, 1, Decimal("9.00")),
    (4, 4, 12, 1, None),
    (5, 99, None, 1, Decimal("4.00")),
]
PRODUCTS = [(10, "Cup", "Home ", None, 5), (11, "Pan", "home", None, 0), (12, "Hat", None, None, 1), (13, "Mat", "HOME", None, 2)]


@pytest.fixture
def orders(spark):
    return spark.createDataFrame(
        ORDERS, "order_id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)")


@pytest.fixture
def items(spark):
    return spark.createDataFrame(
        ITEMS, "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)")


@pytest.fixture
def products(spark):
    return spark.createDataFrame(PRODUCTS, "product_id long, product_name string, category string, price decimal(10,2), stock int")


def test_cohort_retention(orders):
    assert sorted(map(tuple, shop_reports.cohort_retention(orders).collect())) == [
        ("2023-01", 0, 2, 2, 100.0), ("2023-01", 1, 2, 1, 50.0), ("2023-01", 2, 2, 0, 0.0), ("2023-01", 3, 2, 1, 50.0),
        ("2023-02", 0, 1, 1, 100.0), ("2023-02", 1, 1, 0, 0.0), ("2023-02", 2, 1, 0, 0.0)]


def test_cohorts_of_no_orders(orders):
    assert shop_reports.cohort_retention(orders.limit(0)).isEmpty()


def test_customer_segments(spark, orders):
    customers = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "customer_id long")
    assert sorted(map(tuple, shop_reports.customer_segments(customers, orders).collect())) == [
        (1, APR, 3, Decimal("16.00"), 3, 3, 3), (2, JAN, 1, Decimal("0.00"), 1, 1, 1), (3, FEB, 1, Decimal("7.00"), 2, 2, 2)]


def test_product_performance(products, items):
    assert sorted(map(tuple, shop_reports.product_performance(products, items).collect())) == [
        (10, "Cup", "home", 5, 1, 3, Decimal("9.00"), 1, 50.0), (11, "Pan", "home", 0, 1, 1, Decimal("9.00"), 1, 50.0),
        (12, "Hat", None, 1, 1, 1, Decimal("0.00"), 1, None), (13, "Mat", "home", 2, 0, 0, Decimal("0.00"), 3, 0.0)]


def test_sales_cube(orders, items, products):
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in shop_reports.sales_cube(orders, items, products).collect()}
    assert rows["", None, None, None] == (5, 4, 6, Decimal("22.00"))
    assert rows["category", None, "home", None] == (3, 2, 4, Decimal("18.00"))
    assert rows["category", None, None, None] == (2, 2, 2, Decimal("4.00"))
    assert rows["month,status", "2023-01", None, "PAID"] == (2, 1, 3, Decimal("9.00"))
    assert rows["month,category,status", "2023-02", None, None] == (1, 1, 1, Decimal("0.00"))
    for grouped_by in {key[0] for key in rows}:
        assert sum(value[0] for key, value in rows.items() if key[0] == grouped_by) == 5
    assert len({key[0] for key in rows}) == 8


def test_sales_cube_counts_orders_of_several_categories_once(spark, orders):
    products = spark.createDataFrame([(1, " Toys"), (2, "toys "), (3, "Home"), (4, None)], "product_id long, category string")
    lines = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4), (5, 1, None), (6, 2, 3), (7, 999, 3), (8, None, 1), (9, None, 3), (9, None, 3)]
    items = spark.createDataFrame([(*line, 1, None) for line in lines],
                                  "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)")
    cube = shop_reports.sales_cube(orders, items, products)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\w+, category#", plan)) == 1  # the lines are added up once for all subtotals
    counts = {(r["grouped_by"], r["category"]): (r["line_count"], r["order_count"]) for r in cube.collect() if r["grouped_by"] in ("", "category")}
    assert counts == {("", None): (9, 4), ("category", "toys"): (3, 2), ("category", "home"): (4, 4), ("category", None): (2, 1)}
    assert shop_reports.sales_cube(orders, items.limit(0), products).collect() == []
