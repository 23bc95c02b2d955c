"""Running the shop: money still owed, stock to reorder and customers registered more than once.

Rows with the same id are copies and count once. Statuses are compared
without regard to case and outer spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.dates import days_between
from tabula.operators.cleaning import drop_copies, join_totals
from tabula.session import output_path, source_key
from tabula.sources.tables import read_table, write_table

_MONEY = "decimal(20,2)"

# Columns of the aging report with the first and last day of each age.
AGES = {"due_0_30": (0, 30), "due_31_60": (31, 60), "due_61_90": (61, 90), "due_over_90": (91, None)}


def _status_is(*names: str) -> Column:
    return F.coalesce(F.upper(F.trim("status")).isin(*names), F.lit(False))


def receivables_aging(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each customer still owes, by the age of the orders on the day of the latest order.

    An order's successful payments count whatever their date. An overpaid
    order does not lower what others owe. Cancelled and returned orders and
    orders without an amount or a date are left out; orders without a
    customer are reported together under NULL.
    """
    paid = drop_copies(payments.where(_status_is("SUCCESS")), ["payment_id"]).groupBy("order_id").agg(F.sum("amount").alias("paid"))
    latest = orders.agg(F.max("order_date")).scalar()
    counted = drop_copies(orders, ["order_id"]).where(
        ~_status_is("CANCELLED", "RETURNED") & F.col("total_amount").isNotNull() & F.col("order_date").isNotNull())
    due = F.col("total_amount") - F.coalesce("paid", F.lit(0))
    owed = counted.join(paid, "order_id", "left").select(
        "customer_id", due.alias("due"), days_between("order_date", latest).alias("age")).where("due > 0")
    in_age = {name: F.col("age") >= first if last is None else F.col("age").between(first, last) for name, (first, last) in AGES.items()}
    return owed.groupBy("customer_id").agg(
        *[F.sum(F.when(inside, F.col("due")).otherwise(0)).cast(_MONEY).alias(name) for name, inside in in_age.items()],
        F.sum("due").cast(_MONEY).alias("total_due"))


def restock_plan(products: DataFrame, orders: DataFrame, items: DataFrame, window: int = 90, cover: int = 30) -> DataFrame:
    """How many days each product's stock lasts at its recent sales, and the units to reorder for the next ``cover`` days.

    Recent are the ``window`` days up to that of the latest order. Cancelled
    orders don't count. Unsold products have no ``days_left`` and need no units
    unless their stock is negative; without a known stock both are NULL.
    """
    latest = orders.agg(F.max("order_date")).scalar()
    recent = orders.where(~_status_is("CANCELLED") & (days_between("order_date", latest) < window))
    lines = drop_copies(items.where("quantity > 0 AND product_id IS NOT NULL"), ["order_item_id"])
    # Adding up per order first leaves little of a bestseller to the join.
    per_order = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    sold = per_order.join(recent.select("order_id"), "order_id", "left_semi").groupBy("product_id").agg(F.sum("units").alias("units_sold"))
    stocked = drop_copies(products, ["product_id"]).select("product_id", "product_name", "stock").join(sold, "product_id", "left")
    stocked = stocked.withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
    # Whole numbers only: units_sold * cover / window less the stock, times window.
    lacking = F.col("units_sold") * cover - F.col("stock").cast("long") * window
    return stocked.withColumns({
        "days_left": F.try_divide(F.col("stock").cast("double") * window, F.col("units_sold").cast("double")),
        "reorder_units": F.when(lacking > 0, F.call_function("div", lacking + (window - 1), F.lit(window))).when(lacking <= 0, F.lit(0)).cast("long"),
    })


def kept_customers(customers: DataFrame) -> DataFrame:
    """Each ``customer_id`` with the ``kept_id`` of the customer who stays for its email address.

    Addresses are equal without outer spaces and case. The customer
    registered first stays, at equal times the one with the smallest id.
    Customers without an address stay as they are.
    """
    address = F.lower(F.trim("email"))
    once = drop_copies(customers, ["customer_id"]).select("customer_id", "created_at", F.when(address != "", address).alias("address"))
    first = once.where("address IS NOT NULL").groupBy("address").agg(
        F.min(F.struct(F.col("created_at").isNull(), "created_at", "customer_id"))["customer_id"].alias("first_id"))
    return join_totals(once, first, ["address"], "left").select("customer_id", F.coalesce("first_id", "customer_id").alias("kept_id"))


def merge_customers(customers: DataFrame, orders: DataFrame, folder: str) -> DataFrame:
    """Make email addresses unique: write the ``customers`` kept and all ``orders`` under their ids to ``folder``.

    Earlier output is replaced. Orders of unknown customers stay unchanged.
    Returns each customer's ``kept_id`` and how many orders moved to it.
    Merging the written tables again changes nothing.
    """
    kept = write_table(kept_customers(customers), f"{folder}/kept_customers")
    moved = kept.where("customer_id <> kept_id")
    write_table(drop_copies(customers, ["customer_id"]).join(moved, "customer_id", "left_anti").select(*customers.columns), f"{folder}/customers")
    placed = join_totals(drop_copies(orders, ["order_id"]), moved, ["customer_id"], "left")
    write_table(placed.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*orders.columns), f"{folder}/orders")
    counts = placed.where("kept_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    return write_table(kept.join(counts, "customer_id", "left").fillna(0, ["orders_moved"]), f"{folder}/merged")


# ---------------------------------------------------------------- jobs


def receivables_aging_job(spark: SparkSession, root: str) -> DataFrame:
    return receivables_aging(read_table(spark, root, "shop_orders"), read_table(spark, root, "shop_payments"))


def restock_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return restock_plan(*(read_table(spark, root, name) for name in ("shop_products", "shop_orders", "shop_order_items")))


def merge_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_customers(read_table(spark, root, "shop_customers"), read_table(spark, root, "shop_orders"),
                           output_path(spark, "merged_customers", source_key(root)))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

RECEIVABLES_AGING_SQL = """
WITH p AS (SELECT order_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM shop_payments)
           WHERE UPPER(TRIM(status)) = 'SUCCESS' GROUP BY order_id),
d AS (SELECT customer_id, total_amount - COALESCE(paid, 0) AS due,
             date_diff('day', order_date, (SELECT MAX(order_date) FROM shop_orders)) AS age
      FROM (SELECT DISTINCT * FROM shop_orders) LEFT JOIN p USING (order_id)
      WHERE COALESCE(UPPER(TRIM(status)), '') NOT IN ('CANCELLED', 'RETURNED') AND order_date IS NOT NULL)
SELECT customer_id, COALESCE(SUM(due) FILTER (age <= 30), 0) AS due_0_30,
       COALESCE(SUM(due) FILTER (age BETWEEN 31 AND 60), 0) AS due_31_60,
       COALESCE(SUM(due) FILTER (age BETWEEN 61 AND 90), 0) AS due_61_90,
       COALESCE(SUM(due) FILTER (age > 90), 0) AS due_over_90, SUM(due) AS total_due
FROM d WHERE due > 0 GROUP BY customer_id
"""

RESTOCK_PLAN_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE COALESCE(UPPER(TRIM(status)), '') <> 'CANCELLED'
           AND CAST(order_date AS DATE) > (SELECT CAST(MAX(order_date) AS DATE) - 90 FROM shop_orders)),
s AS (SELECT product_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM shop_order_items) JOIN o USING (order_id)
      WHERE quantity > 0 GROUP BY product_id)
SELECT product_id, product_name, stock, COALESCE(units, 0) AS units_sold, stock * 90.0 / NULLIF(units, 0) AS days_left,
       CASE WHEN stock IS NOT NULL THEN GREATEST(0, CEIL(CAST(COALESCE(units, 0) * 30 - stock * 90 AS DECIMAL(18,4)) / 90)) END AS reorder_units
FROM (SELECT DISTINCT * FROM shop_products) LEFT JOIN s USING (product_id)
"""

MERGE_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, created_at, NULLIF(LOWER(TRIM(email)), '') AS address FROM shop_customers),
k AS (SELECT customer_id, CASE WHEN address IS NULL THEN customer_id ELSE FIRST_VALUE(customer_id) OVER (
             PARTITION BY address ORDER BY created_at NULLS LAST, customer_id) END AS kept_id FROM c),
n AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders FROM shop_orders GROUP BY customer_id)
SELECT customer_id, kept_id, CASE WHEN customer_id <> kept_id THEN COALESCE(orders, 0) ELSE 0 END AS orders_moved
FROM k LEFT JOIN n USING (customer_id)
"""
