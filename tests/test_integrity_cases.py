"""Constraint checks with planted violations on small hand-built shop tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tabula.plans import shop_integrity as S

T = dt.datetime(2023, 1, 1)


@pytest.fixture
def tables(spark):
    # Invented rows with one planted violation of each kind.
    long_name = "N" * 101
    customers = [(1, "Ann", "ann@mail.test", T), (2, long_name, "shared@mail.test", T), (3, "Cy", "shared@mail.test", T),
                 (3, "Cy", "shared@mail.test", T), (4, None, None, None), (5, "Eve", "Shared@mail.test", T)]
    products = [(10, "Pen", "Office", Decimal("1.00"), 5), (11, "Ink", None, None, -1)]
    orders = [(100, 1, T, "PENDING", Decimal("5.00")), (101, 99, T, "CANCELLED", None), (102, None, T, "CANCELLED ", None),
              (103, 1, T, "cancelled", Decimal("2.00")), (103, 1, T, "cancelled", Decimal("2.00")),
              (104, 2, T, "x" * 21, Decimal("1.00")), (104, 2, T, "other", Decimal("1.00"))]
    items = [(1000, 100, 10, 1, Decimal("5.00")), (1001, 101, 10, 0, Decimal("1.00")), (1002, 101, 12, 2, None),
             (1003, 555, None, 1, Decimal("1.00")), (1004, 102, 10, 1, Decimal("1.00"))]
    payments = [(1, 100, T, Decimal("5.00"), "card", "SUCCESS"), (2, 103, T, None, "card", None), (3, 777, T, Decimal("1.00"), "c", "FAILED")]
    return {
        "shop_customers": spark.createDataFrame(customers, S.SHOP_TABLES["shop_customers"][2]),
        "shop_products": spark.createDataFrame(products, S.SHOP_TABLES["shop_products"][2]),
        "shop_orders": spark.createDataFrame(orders, S.SHOP_TABLES["shop_orders"][2]),
        "shop_order_items": spark.createDataFrame(items, S.SHOP_TABLES["shop_order_items"][2]),
        "shop_payments": spark.createDataFrame(payments, S.SHOP_TABLES["shop_payments"][2]),
    }


def test_check_unique(tables):
    got = {(r.table_name, r.key_column, r.key_value): r.row_count for r in S.check_unique(tables).collect()}
    assert got == {("shop_customers", "customer_id", "3"): 2, ("shop_orders", "order_id", "103"): 2,
                   ("shop_orders", "order_id", "104"): 2, ("shop_customers", "email", "shared@mail.test"): 2}


def test_check_rows(tables):
    got = {(r.table_name, r.row_id, r.column_name, r.rule) for r in S.check_rows(tables).collect()}
    assert got == {
        ("shop_customers", 2, "full_name", "max_length"), ("shop_customers", 4, "full_name", "not_null"),
        ("shop_customers", 4, "email", "not_null"), ("shop_products", 11, "price", "not_null"),
        ("shop_products", 11, "stock", "check"), ("shop_orders", 101, "total_amount", "not_null"),
        ("shop_orders", 102, "total_amount", "not_null"), ("shop_orders", 104, "status", "max_length"),
        ("shop_order_items", 1001, "quantity", "check"), ("shop_order_items", 1002, "unit_price", "not_null"),
        ("shop_order_items", 1003, "product_id", "not_null"), ("shop_payments", 2, "amount", "not_null"),
    }


def test_check_foreign_keys(tables):
    got = {tuple(r) for r in S.check_foreign_keys(tables).collect()}
    assert got == {("shop_orders", 101, "customer_id", 99), ("shop_order_items", 1002, "product_id", 12),
                   ("shop_order_items", 1003, "order_id", 555), ("shop_payments", 3, "order_id", 777)}


def test_cascade_delete(tables):
    outcome, orders, items = S.cascade_delete(tables)
    got = {r.order_id: (r.outcome, r.items_removed) for r in outcome.collect()}
    assert got == {101: ("deleted", 2), 102: ("deleted", 1), 103: ("blocked", 0)}
    assert sorted(r.order_id for r in orders.collect()) == [100, 103, 104, 104]
    assert sorted(r.order_item_id for r in items.collect()) == [1000, 1003]


def test_violations_and_clean_tables(spark, tables, tmp_path):
    found = S.load_validated(spark, tables, str(tmp_path))
    rules = {(r.table_name, r.row_id, r.rule) for r in found.collect()}
    first_count = len(rules)
    assert ("shop_orders", 104, "duplicate_key") in rules and ("shop_orders", 103, "duplicate_key") not in rules
    assert ("shop_customers", 2, "duplicate_email") in rules and ("shop_customers", 5, "duplicate_email") not in rules
    assert ("shop_order_items", 1003, "missing_required") in rules and ("shop_orders", 101, "missing_parent") in rules
    clean_orders = S.clean_table(spark, str(tmp_path), "orders")
    assert sorted(r.order_id for r in clean_orders.collect()) == [100, 103]
    held = {r.order_id: r.rules for r in S.quarantined_rows(spark, str(tmp_path), "orders").collect()}
    assert held[101] == ["missing_parent", "missing_required"]
    # A rerun replaces the earlier output with the same content.
    again = S.load_validated(spark, tables, str(tmp_path))
    assert again.count() == first_count


def test_declare_tables_rerun(spark, tables):
    first = {r.table_name: r.row_count for r in S.declare_tables(spark, tables, "shop_test").collect()}
    second = {r.table_name: r.row_count for r in S.declare_tables(spark, tables, "shop_test").collect()}
    assert first == second == {"customers": 6, "products": 2, "orders": 7, "order_items": 5, "payments": 3}
    assert sorted(t.name for t in spark.catalog.listTables("shop_test")) == [
        "customers", "order_items", "orders", "payments", "products"]
    spark.sql("INSERT INTO shop_test.orders (order_id, customer_id, total_amount) VALUES (900, 1, 1.00)")
    row = spark.table("shop_test.orders").where("order_id = 900").first()
    assert row.status == "PENDING" and row.order_date is not None
    explicit = spark.table("shop_test.payments").where("payment_id = 2").first()
    assert explicit.status is None


def test_amount_mismatch_and_payment_status(tables):
    mismatch = {r.order_id: (r.items_total, r.item_lines) for r in
                S.amount_mismatch(tables["shop_orders"], tables["shop_order_items"]).collect()}
    # 100 matches its single line; 101 and 102 have no total; 103 and 104 have no lines.
    assert set(mismatch) == {101, 102, 103, 104}
    assert mismatch[101] == (Decimal("0.00"), 2) and mismatch[103] == (None, 0)  # quantity 0, price NULL
    status = {r.order_id: r.payment_status for r in
              S.payment_reconciliation(tables["shop_orders"], tables["shop_payments"]).collect()}
    assert status == {100: "paid", 101: "unknown", 102: "unknown", 103: "unpaid", 104: "unpaid"}
