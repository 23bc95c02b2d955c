"""Customer and sales analyses over the five shop tables.

Inputs: ``shop_customers``, ``shop_orders`` (and, for integrity work,
``shop_products``, ``shop_order_items``, ``shop_payments``). Repeated rows
are removed first (rows with the same id are copies, so one row per id is
kept and only the columns a query uses are read); a row is an order, and
customers are joined on ``customer_id`` so that unknown or NULL customers
drop out.

Scale notes: per-customer figures are aggregated before joining (map-side
partial aggregation absorbs the hot customer); global orders use the range
shuffle of ``global_row_number`` instead of an unpartitioned window; per-month
winners use a struct ``max`` aggregate instead of a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.dates import days_between, format_month
from tabula.operators.cleaning import drop_copies, join_totals
from tabula.operators.numbering import global_row_number, ntile_from_position, previous_in_order
from tabula.session import ensure_checkpoint_dir
from tabula.sources.tables import read_table


def _orders(orders: DataFrame) -> DataFrame:
    # Orders with the same id are copies, so one row per id removes the repeats.
    return drop_copies(orders, ["order_id"])


def _customers(customers: DataFrame) -> DataFrame:
    # Customers with the same id are copies. Grouping by the name as well leaves a join on the id its own
    # shuffle, in which Spark can split a customer with very many orders.
    return drop_copies(customers.select("customer_id", "full_name"), ["customer_id", "full_name"])


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``customer_id, full_name, total_spent`` for customers with at least one order."""
    spent = (
        _orders(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("total_spent"))
    )
    return spent.join(_customers(customers), "customer_id").select("customer_id", "full_name", "total_spent")


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """Customers ranked by total spend (ties share a rank), keeping ranks up to ``k``."""
    ranked = customer_spend(customers, orders).withColumn(
        "rank_num", F.rank().over(Window.orderBy(F.col("total_spent").desc_nulls_last()))
    )
    return ranked.where(F.col("rank_num") <= k)


def above_own_average(orders: DataFrame) -> DataFrame:
    """Orders whose amount is strictly above the mean amount of the same customer.

    The test ``amount * count > sum`` is exact decimal arithmetic, so a
    rounded mean can never decide it.
    """
    o = _orders(orders).where(F.col("customer_id").isNotNull())
    stats = o.groupBy("customer_id").agg(
        F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n")
    )
    j = join_totals(o, stats, ["customer_id"])
    return j.where(F.col("total_amount") * F.col("_n") > F.col("_sum")).select(
        "order_id",
        "customer_id",
        "total_amount",
        F.try_divide(F.col("_sum").cast("double"), F.col("_n")).alias("avg_order_value"),
    )


def purchase_gaps(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order of a known customer with the previous order's time and the days since it."""
    o = _orders(orders).where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    j = o.join(_customers(customers), "customer_id")
    with_prev = previous_in_order(
        j,
        "order_date",
        by=["customer_id"],
        order=["order_date", "order_id"],
        bucket=F.to_date("order_date"),
        name="prev_order_date",
    )
    return with_prev.select(
        "customer_id",
        "full_name",
        "order_id",
        "order_date",
        "prev_order_date",
        days_between("prev_order_date", "order_date").alias("days_between"),
    )


def above_average_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose total spend is strictly above the mean spend of customers with orders.

    The per-customer totals are materialised once (a checkpoint in the shared
    folder), so the mean and the filter both read that small table instead of
    recomputing it from the orders.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    spend = customer_spend(customers, orders).checkpoint(eager=True)
    stats = spend.agg(F.struct(F.sum("total_spent").alias("s"), F.count("total_spent").alias("n")).alias("t")).scalar()
    return spend.where(F.col("total_spent") * stats["n"] > stats["s"])


def customer_lifetime(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """First and last order time of each known customer with orders."""
    spans = (
        _orders(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    )
    return spans.join(_customers(customers), "customer_id").select(
        "customer_id", "full_name", "first_order_date", "last_order_date"
    )


def monthly_totals(orders: DataFrame) -> DataFrame:
    """``month, monthly_total`` for each ``yyyy-MM`` month with orders (all statuses)."""
    return (
        _orders(orders)
        .where(F.col("order_date").isNotNull())
        .groupBy(format_month("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("monthly_total"))
    )


def monthly_cumulative(orders: DataFrame) -> DataFrame:
    """Monthly sales with the running total over months.

    The window runs over one row per month, so its single partition is small.
    """
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_totals(orders).withColumn("running_cumulative", F.sum("monthly_total").over(w))


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Monthly sales with the percent change from the previous month that had orders.

    The percentage is rounded half away from zero from the exact quotient,
    using integer arithmetic on cents.
    """
    m = monthly_totals(orders).withColumn(
        "prev_month_total", F.lag("monthly_total").over(Window.orderBy("month"))
    )
    growth = F.expr(
        """
        CASE WHEN prev_month_total IS NULL OR monthly_total IS NULL OR prev_month_total = 0 THEN NULL
        ELSE sign(monthly_total - prev_month_total) * sign(prev_month_total)
             * ((2 * abs(CAST((monthly_total - prev_month_total) * 1000000 AS DECIMAL(38, 0)))
                 + abs(CAST(prev_month_total * 100 AS DECIMAL(38, 0))))
                div (2 * abs(CAST(prev_month_total * 100 AS DECIMAL(38, 0)))))
             / 100.0D
        END
        """
    )
    return m.select("month", "monthly_total", "prev_month_total", growth.cast("double").alias("growth_percentage"))


def order_quartiles(orders: DataFrame) -> DataFrame:
    """Four near-equal buckets of all orders by amount, bucket 1 holding the largest."""
    numbered = global_row_number(
        _orders(orders),
        [F.col("total_amount").desc_nulls_last(), F.col("order_id").asc()],
        name="_pos",
        total_name="_n",
    )
    return numbered.select(
        "order_id",
        "customer_id",
        "total_amount",
        "order_date",
        ntile_from_position("_pos", "_n", 4).alias("order_value_quartile"),
    )


def largest_order_per_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The largest order of each calendar month (NULL amounts lowest, ties to the smallest id)."""
    j = _orders(orders).where(F.col("order_date").isNotNull()).join(_customers(customers), "customer_id")
    best = j.groupBy(format_month("order_date").alias("_month")).agg(
        F.max(
            F.struct(
                F.col("total_amount").isNotNull().alias("_has"),
                F.col("total_amount").alias("_amount"),
                (-F.col("order_id")).alias("_neg_id"),
                "order_id",
                "customer_id",
                F.col("full_name").alias("customer_name"),
                "total_amount",
                "order_date",
            )
        ).alias("b")
    )
    return best.select("b.order_id", "b.customer_id", "b.customer_name", "b.total_amount", "b.order_date")


def order_vs_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's amount against the mean order amount of its month (all orders of the month)."""
    o = _orders(orders).where(F.col("order_date").isNotNull()).withColumn("_month", format_month("order_date"))
    monthly = o.groupBy("_month").agg(
        F.try_divide(F.sum("total_amount").cast("double"), F.count("total_amount")).alias("monthly_avg")
    )
    j = o.join(_customers(customers), "customer_id").join(F.broadcast(monthly), "_month")  # one row for each month
    return j.select(
        "order_id",
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "order_date",
        "total_amount",
        "monthly_avg",
        (F.col("total_amount").cast("double") - F.col("monthly_avg")).alias("diff_from_avg"),
    )


def serial_customers(customers: DataFrame) -> DataFrame:
    """Consecutive numbers from 1 in creation order (NULL first), ties by id."""
    distinct_ids = drop_copies(customers, ["customer_id"]).select("customer_id", "created_at")
    numbered = global_row_number(
        distinct_ids, [F.col("created_at").asc_nulls_first(), F.col("customer_id").asc()], name="serial"
    )
    return numbered.select("customer_id", "serial")


def approx_distinct_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, relative standard deviation ``rsd``)."""
    o = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return o.groupBy(format_month("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers")
    )


# ---------------------------------------------------------------- jobs


def _load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(*_load(spark, root, "shop_customers", "shop_orders"))


def above_own_average_job(spark: SparkSession, root: str) -> DataFrame:
    return above_own_average(*_load(spark, root, "shop_orders"))


def purchase_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_gaps(*_load(spark, root, "shop_customers", "shop_orders"))


def above_average_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return above_average_customers(*_load(spark, root, "shop_customers", "shop_orders"))


def customer_lifetime_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_lifetime(*_load(spark, root, "shop_customers", "shop_orders"))


def monthly_cumulative_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cumulative(*_load(spark, root, "shop_orders"))


def monthly_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_growth(*_load(spark, root, "shop_orders"))


def order_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return order_quartiles(*_load(spark, root, "shop_orders"))


def largest_order_per_month_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_order_per_month(*_load(spark, root, "shop_customers", "shop_orders"))


def order_vs_month_job(spark: SparkSession, root: str) -> DataFrame:
    return order_vs_month(*_load(spark, root, "shop_customers", "shop_orders"))


def serial_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return serial_customers(*_load(spark, root, "shop_customers"))


def approx_distinct_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers(*_load(spark, root, "shop_orders"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_DEDUP = """
o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT DISTINCT customer_id, full_name FROM shop_customers)"""

_SPEND = _DEDUP + """,
s AS (SELECT c.customer_id, c.full_name, CAST(SUM(o.total_amount) AS DECIMAL(20, 2)) AS total_spent
      FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.full_name)"""

TOP_CUSTOMERS_SQL = "WITH" + _SPEND + """
SELECT customer_id, full_name, total_spent,
       CAST(RANK() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS rank_num
FROM s QUALIFY rank_num <= 5
"""

ABOVE_OWN_AVERAGE_SQL = "WITH" + _DEDUP + """,
st AS (SELECT customer_id, SUM(total_amount) AS s, COUNT(total_amount) AS n FROM o
       WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT o.order_id, o.customer_id, o.total_amount, CAST(st.s AS DOUBLE) / NULLIF(st.n, 0) AS avg_order_value
FROM o JOIN st ON o.customer_id = st.customer_id
WHERE o.total_amount * st.n > st.s
"""

PURCHASE_GAPS_SQL = "WITH" + _DEDUP + """,
j AS (SELECT o.customer_id, c.full_name, o.order_id, o.order_date FROM o JOIN c ON o.customer_id = c.customer_id
      WHERE o.order_date IS NOT NULL)
SELECT customer_id, full_name, order_id, order_date, prev_order_date,
       CAST(date_diff('day', CAST(prev_order_date AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS days_between
FROM (SELECT *, LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date FROM j)
"""

ABOVE_AVERAGE_CUSTOMERS_SQL = "WITH" + _SPEND + """
SELECT customer_id, full_name, total_spent FROM s
WHERE total_spent * (SELECT COUNT(total_spent) FROM s) > (SELECT SUM(total_spent) FROM s)
"""

CUSTOMER_LIFETIME_SQL = "WITH" + _DEDUP + """
SELECT c.customer_id, c.full_name, MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date
FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.full_name
"""

_MONTHLY = """
m AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(SUM(total_amount) AS DECIMAL(20, 2)) AS monthly_total
      FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL GROUP BY 1)"""

MONTHLY_CUMULATIVE_SQL = "WITH" + _MONTHLY + """
SELECT month, monthly_total,
       CAST(SUM(monthly_total) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(30, 2)) AS running_cumulative
FROM m
"""

MONTHLY_GROWTH_SQL = "WITH" + _MONTHLY + """,
g AS (SELECT month, monthly_total, LAG(monthly_total) OVER (ORDER BY month) AS prev_month_total FROM m)
SELECT month, monthly_total, prev_month_total,
  CASE WHEN prev_month_total IS NULL OR monthly_total IS NULL OR prev_month_total = 0 THEN NULL
  ELSE sign(CAST((monthly_total - prev_month_total) * 100 AS HUGEINT)) * sign(CAST(prev_month_total * 100 AS HUGEINT))
       * ((2 * abs(CAST((monthly_total - prev_month_total) * 100 AS HUGEINT) * 10000)
           + abs(CAST(prev_month_total * 100 AS HUGEINT)))
          // (2 * abs(CAST(prev_month_total * 100 AS HUGEINT)))) / 100.0
  END::DOUBLE AS growth_percentage
FROM g
"""

ORDER_QUARTILES_SQL = """
SELECT order_id, customer_id, total_amount, order_date,
       CAST(NTILE(4) OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS INTEGER) AS order_value_quartile
FROM (SELECT DISTINCT * FROM shop_orders)
"""

LARGEST_ORDER_PER_MONTH_SQL = "WITH" + _DEDUP + """
SELECT order_id, customer_id, customer_name, total_amount, order_date FROM (
  SELECT o.order_id, o.customer_id, c.full_name AS customer_name, o.total_amount, o.order_date,
         ROW_NUMBER() OVER (PARTITION BY strftime(o.order_date, '%Y-%m')
                            ORDER BY o.total_amount DESC NULLS LAST, o.order_id) AS rn
  FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_date IS NOT NULL)
WHERE rn = 1
"""

ORDER_VS_MONTH_SQL = "WITH" + _DEDUP + """,
od AS (SELECT *, strftime(order_date, '%Y-%m') AS month FROM o WHERE order_date IS NOT NULL),
ma AS (SELECT month, CAST(SUM(total_amount) AS DOUBLE) / NULLIF(COUNT(total_amount), 0) AS monthly_avg
       FROM od GROUP BY month)
SELECT od.order_id, od.customer_id, c.full_name AS customer_name, od.order_date, od.total_amount, ma.monthly_avg,
       CAST(od.total_amount AS DOUBLE) - ma.monthly_avg AS diff_from_avg
FROM od JOIN c ON od.customer_id = c.customer_id JOIN ma ON od.month = ma.month
"""

SERIAL_CUSTOMERS_SQL = """
SELECT customer_id, ROW_NUMBER() OVER (ORDER BY created_at NULLS FIRST, customer_id) AS serial
FROM (SELECT DISTINCT customer_id, created_at FROM shop_customers)
"""
