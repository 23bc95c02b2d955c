"""Raw order audit, cleaning and reports on ten deliberately dirty rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabula.plans import raw_orders as R

# Invented order rows with typical typing errors: mixed case, bad emails,
# several date formats, invalid amounts and country spellings.
RAW = [
    (1001, "John Doe", "john.doe@example.com", "2023-07-10", "100.50", "USA"),
    (1002, "jane smith", "jane.smith@Example.Com", "07/11/2023", "85.00", "usa"),
    (1003, "Mike O'Conner", "", "2023/07/12", "42", "United States"),
    (1004, "Ana-María López", "ana.lopez@@example.com", "2023-13-07", "", "México"),
    (1005, "Robert", "robert@example", "2023-07-14", "-25.00", "Canada"),
    (1006, "Emily Zhang", "emily.zhang@example.com", "14-07-2023", "67.89", "CANADA"),
    (1007, "John Doe", "john.doe@example.com", "2023-07-10", "100.50", "USA"),
    (1008, "Sarah Parker", "sarah.parker@example.com", "2023-07-15", "one hundred", "US"),
    (1009, "", "no.email@example.com", "2023-07-16", "55.5", "U.S.A."),
    (1010, "Alex Murphy", "alex.murphy@example.com", "2023-07-17", "75.25", "United States"),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(RAW, R.RAW_ORDERS_DDL)


def test_audit_counts(raw):
    assert R.order_count(raw).first().total_orders == 10
    assert R.duplicate_ids(raw).count() == 0
    assert R.unique_customers(raw).first().unique_customers == 9
    assert {r.amount_status: r["count"] for r in R.amount_status(raw).collect()} == {"Valid": 7, "Missing": 1, "Invalid": 2}
    assert sorted(r.order_id for r in R.unparsed_dates(raw).collect()) == [1002, 1003, 1004, 1006]


def test_country_counts_merge_case_and_accents(raw, spark):
    counts = {r.country: r["count"] for r in R.country_counts(raw).collect()}
    assert counts == {"USA": 3, "United States": 2, "CANADA": 2, "México": 1, "US": 1, "U.S.A.": 1}
    assert len(R.country_counts(raw, exact=True).collect()) == 8
    more = spark.createDataFrame([(1, None, None, None, None, "MEXICO"), (2, None, None, None, None, None),
                                  (3, None, None, None, None, " Germany"), (4, None, None, None, None, "germany")],
                                 R.RAW_ORDERS_DDL)
    counts = {r.country: r["count"] for r in R.country_counts(raw.union(more)).collect()}
    assert counts["MEXICO"] == 2 and counts[None] == 1 and counts[" Germany"] == 1 and counts["germany"] == 1


def test_clean_orders(raw):
    rows = {r.order_id: r for r in R.clean_orders(raw).collect()}
    assert len(rows) == 10
    assert rows[1002].customer_name == "Jane smith" and rows[1002].email == "jane.smith@example.com"
    assert rows[1003].email is None and rows[1003].order_date is None and float(rows[1003].amount) == 42.0
    assert rows[1004].customer_name == "Ana-maría lópez" and rows[1004].country == "Mexico" and rows[1004].amount is None
    assert rows[1005].amount is None and rows[1005].email is None
    assert rows[1009].customer_name == "" and float(rows[1009].amount) == 55.5
    assert {r.country for r in rows.values()} == {"United States", "Mexico", "Canada"}


def test_cleaning_is_idempotent(raw):
    once = R.clean_orders(raw)
    as_text = once.select("order_id", "customer_name", "email", F.col("order_date").cast("string").alias("order_date"),
                          F.col("amount").cast("string").alias("amount"), "country")
    twice = R.clean_orders(as_text)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_reports(raw):
    cleaned = R.clean_orders(raw)
    assert float(R.total_revenue(cleaned).first().total_revenue) == 526.64
    by_country = {r.country: (r.total_orders, None if r.total_sales is None else float(r.total_sales))
                  for r in R.sales_by_country(cleaned).collect()}
    assert by_country == {"United States": (7, 458.75), "Canada": (2, 67.89), "Mexico": (1, None)}
    top = [(r.customer_name, float(r.total_spent)) for r in R.top_customers(cleaned).collect()]
    assert top == [("John doe", 201.0), ("Jane smith", 85.0), ("Alex murphy", 75.25), ("Emily zhang", 67.89), ("", 55.5)]
    daily = {r.order_date: (r.num_orders, float(r.total_sales)) for r in R.daily_sales(cleaned).collect()}
    assert daily == {None: (3, 194.89), dt.date(2023, 7, 10): (2, 201.0), dt.date(2023, 7, 16): (1, 55.5),
                     dt.date(2023, 7, 17): (1, 75.25)}
    assert sorted(r.order_id for r in R.rows_to_review(cleaned).collect()) == [1002, 1003, 1004, 1005, 1006, 1008]


def test_repair_dates_with_formats_and_overrides(raw, spark):
    repaired = {r.order_id: r.order_date for r in R.repair_dates(raw).collect()}
    assert repaired[1002] == dt.date(2023, 7, 11) and repaired[1003] == dt.date(2023, 7, 12)
    assert repaired[1004] is None and repaired[1006] == dt.date(2023, 7, 14)
    overrides = spark.createDataFrame([(1004, dt.date(2023, 7, 13))], "order_id long, order_date date")
    fixed = {r.order_id: r.order_date for r in R.repair_dates(raw, ["yyyy-M-d"], overrides).collect()}
    assert fixed[1004] == dt.date(2023, 7, 13) and fixed[1002] is None and fixed[1001] == dt.date(2023, 7, 10)
    cleaned = R.clean_orders_repaired(raw)
    assert sorted(r.order_id for r in R.rows_to_review(cleaned).collect()) == [1003, 1004, 1005, 1008]


def test_audit_table(raw):
    got = {(r.metric, r.label): r.value for r in R.audit(raw).collect()}
    assert got == {("total_orders", None): 10, ("duplicate_ids", None): 0, ("unique_customers", None): 9,
                   ("unparsed_dates", None): 4, ("amount_status", "Valid"): 7, ("amount_status", "Missing"): 1,
                   ("amount_status", "Invalid"): 2}


def test_approx_unique_customers(raw):
    got = {r.country: r.unique_customers for r in R.approx_unique_customers(raw).collect()}
    assert got == {"United States": 6, "Canada": 2, "Mexico": 1}
