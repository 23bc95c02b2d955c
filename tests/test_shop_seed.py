"""Shop analyses on a small hand-worked seed, plus odd rows (ties, NULLs, unknown customers)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tabula.plans import shop

# Invented customers and orders; expected results were worked out by hand.
CUSTOMERS = [(i, f"Customer {i}", f"c{i}@mail.test", dt.datetime(2022, 1, i)) for i in range(1, 6)]
ORDERS = [
    (1, 1, dt.datetime(2023, 1, 5), "DELIVERED", Decimal("1350.00")),
    (2, 2, dt.datetime(2023, 1, 20), "DELIVERED", Decimal("2000.00")),
    (3, 3, dt.datetime(2023, 2, 12), "SHIPPED", Decimal("800.00")),
    (4, 4, dt.datetime(2023, 3, 1), "PENDING", Decimal("150.00")),
    (5, 5, dt.datetime(2023, 3, 15), "DELIVERED", Decimal("350.00")),
    (6, 1, dt.datetime(2023, 4, 5), "DELIVERED", Decimal("300.00")),
    (7, 2, dt.datetime(2023, 4, 12), "CANCELLED", Decimal("950.00")),
]
C_SCHEMA = "customer_id long, full_name string, email string, created_at timestamp_ntz"
O_SCHEMA = "order_id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)"


@pytest.fixture
def seed(spark):
    return spark.createDataFrame(CUSTOMERS, C_SCHEMA), spark.createDataFrame(ORDERS, O_SCHEMA)


def test_top_customers(seed):
    rows = shop.top_customers(*seed).collect()
    assert sorted((r.customer_id, float(r.total_spent), r.rank_num) for r in rows) == [
        (1, 1650.0, 2), (2, 2950.0, 1), (3, 800.0, 3), (4, 150.0, 5), (5, 350.0, 4)]


def test_top_customers_keeps_ties_at_the_cut(spark, seed):
    customers, orders = seed
    extra_c = spark.createDataFrame([(6, "Tied", None, None)], C_SCHEMA)
    extra_o = spark.createDataFrame([(8, 6, dt.datetime(2023, 5, 1), None, Decimal("150.00")),
                                     (9, 99, dt.datetime(2023, 5, 2), None, Decimal("9999.00")),
                                     (10, None, dt.datetime(2023, 5, 3), None, Decimal("9999.00"))], O_SCHEMA)
    rows = shop.top_customers(customers.union(extra_c), orders.union(extra_o).union(orders)).collect()
    assert sorted((r.customer_id, r.rank_num) for r in rows) == [(1, 2), (2, 1), (3, 3), (4, 5), (5, 4), (6, 5)]


def test_above_own_average(seed):
    rows = shop.above_own_average(seed[1]).collect()
    assert sorted((r.order_id, r.avg_order_value) for r in rows) == [(1, 825.0), (2, 1475.0)]


def test_purchase_gaps(seed):
    rows = {r.order_id: r.days_between for r in shop.purchase_gaps(*seed).collect()}
    assert rows == {1: None, 2: None, 3: None, 4: None, 5: None, 6: 90, 7: 82}


def test_above_average_customers(seed):
    assert sorted(r.customer_id for r in shop.above_average_customers(*seed).collect()) == [1, 2]


def test_customer_lifetime(seed):
    rows = {r.customer_id: (r.first_order_date.date(), r.last_order_date.date())
            for r in shop.customer_lifetime(*seed).collect()}
    assert rows[1] == (dt.date(2023, 1, 5), dt.date(2023, 4, 5))
    assert rows[2] == (dt.date(2023, 1, 20), dt.date(2023, 4, 12))
    assert rows[3][0] == rows[3][1]


def test_monthly_cumulative_and_growth(seed):
    cum = sorted((r.month, float(r.monthly_total), float(r.running_cumulative))
                 for r in shop.monthly_cumulative(seed[1]).collect())
    assert cum == [("2023-01", 3350.0, 3350.0), ("2023-02", 800.0, 4150.0), ("2023-03", 500.0, 4650.0),
                   ("2023-04", 1250.0, 5900.0)]
    growth = sorted((r.month, r.growth_percentage) for r in shop.monthly_growth(seed[1]).collect())
    assert growth == [("2023-01", None), ("2023-02", -76.12), ("2023-03", -37.5), ("2023-04", 150.0)]


def test_growth_rounds_half_away_from_zero(spark):
    orders = spark.createDataFrame([
        (1, 1, dt.datetime(2023, 1, 1), None, Decimal("3.00")),
        (2, 1, dt.datetime(2023, 2, 1), None, Decimal("3.00")),
        (3, 1, dt.datetime(2023, 3, 1), None, Decimal("0.00")),
        (4, 1, dt.datetime(2023, 4, 1), None, Decimal("8.00")),
        (5, 1, dt.datetime(2023, 6, 1), None, Decimal("8.0001")),
    ], O_SCHEMA)
    # 3 -> 3: 0%; 3 -> 0: -100%; 0 -> 8: undefined; a gap month is skipped; 8 -> 8.00 (two places) 0%.
    growth = sorted((r.month, r.growth_percentage) for r in shop.monthly_growth(orders).collect())
    assert growth == [("2023-01", None), ("2023-02", 0.0), ("2023-03", -100.0), ("2023-04", None), ("2023-06", 0.0)]


def test_order_quartiles(seed):
    rows = {r.order_id: r.order_value_quartile for r in shop.order_quartiles(seed[1]).collect()}
    assert rows == {2: 1, 1: 1, 7: 2, 3: 2, 5: 3, 6: 3, 4: 4}


def test_largest_order_per_month(seed):
    assert sorted(r.order_id for r in shop.largest_order_per_month(*seed).collect()) == [2, 3, 5, 7]


def test_order_vs_month(seed):
    rows = {r.order_id: r.diff_from_avg for r in shop.order_vs_month(*seed).collect()}
    assert rows == {1: -325.0, 2: 325.0, 3: 0.0, 4: -100.0, 5: 100.0, 6: -325.0, 7: 325.0}


def test_serial_customers_nulls_first(spark):
    customers = spark.createDataFrame(
        [(5, "a", None, dt.datetime(2022, 1, 1)), (3, "b", None, None), (9, "c", None, dt.datetime(2021, 1, 1)),
         (3, "b", None, None), (1, "d", None, dt.datetime(2022, 1, 1))], C_SCHEMA)
    rows = sorted((r.serial, r.customer_id) for r in shop.serial_customers(customers).collect())
    assert rows == [(1, 3), (2, 9), (3, 1), (4, 5)]


def test_approx_distinct_buyers_close_to_exact(spark):
    from pyspark.sql import functions as F

    orders = spark.range(200000).select(
        F.col("id").alias("order_id"),
        (F.col("id") % 37000).alias("customer_id"),
        F.expr("timestamp_ntz'2023-01-01 00:00:00' + make_interval(0, 0, 0, cast(id % 90 as int))").alias("order_date"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("decimal(10,2)").alias("total_amount"),
    )
    approx = {r.month: r.buyers for r in shop.approx_distinct_buyers(orders).collect()}
    exact = {r.month: r.n for r in orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_retail_insights_on_small_table(spark):
    import datetime as _dt

    from tabula.plans import retail

    # Invented sales: regions, products and the first two days all tie at 200; ties go to the smallest label.
    rows = [(_dt.date(2023, 1, 1), "North", "Shoes", 10, 20), (_dt.date(2023, 1, 2), "South", "Pants", 10, 10),
            (_dt.date(2023, 1, 2), "South", "Pants", 10, 10), (_dt.date(2023, 1, 3), None, None, 5, 2),
            (_dt.date(2023, 1, 3), "East", "Shirts", None, 9)]
    sales = spark.createDataFrame(rows, "date date, region string, product string, units_sold long, unit_price long")
    r = retail.insights(sales).first()
    assert (r.top_region, r.top_region_revenue) == ("North", 200)
    assert (r.top_product, r.top_product_revenue) == ("Pants", 200)  # Pants and Shoes tie; Pants < Shoes
    assert (r.peak_date, r.peak_revenue) == (_dt.date(2023, 1, 1), 200)
    assert r.avg_order_value == (200 + 100 + 100 + 10) / 4
    assert "North" in r.summary and "Pants" in r.summary
