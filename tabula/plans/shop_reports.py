"""Sales reports over the shop tables: customer retention, customer segments, product sales and a cube for dashboards.

Repeated rows count once; rows with the same id are copies. Every report adds
up per order, customer or product before it groups further, so a frequent
value is reduced on the map side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.dates import format_month
from tabula.operators.cleaning import drop_copies, join_totals
from tabula.operators.numbering import global_row_number, ntile_from_position
from tabula.session import ensure_checkpoint_dir
from tabula.sources.tables import read_table

_REVENUE = "decimal(30,2)"


def _total(amount: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(_REVENUE)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For each month of first orders, how many of its customers order again in each later month.

    Months are counted on from the cohort's own (0) up to the latest month
    with an order; months without buyers are included.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    known = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    # A customer has at most one entry for each month, however many orders.
    active = known.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    buyers = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month")).groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("buyers"))
    ensure_checkpoint_dir(orders.sparkSession)
    buyers = buyers.checkpoint(eager=True)
    latest = buyers.agg(F.max("month").alias("m")).scalar()
    cohorts = buyers.where("first = month").select("first", F.col("buyers").alias("cohort_size"), latest.alias("latest"))
    grid = cohorts.select("first", "cohort_size", F.explode(F.sequence("first", "latest")).alias("month"))
    found = F.coalesce("buyers", F.lit(0))
    return grid.join(buyers, ["first", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"),
        "cohort_size",
        found.alias("buyers"),
        (found / F.col("cohort_size") * 100).alias("retention_pct"),
    )


def customer_segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers scored 1 to 5 by how recently, how often and for how much they have ordered (5 is best)."""
    dated = drop_copies(orders, ["order_id"]).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    scored = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
    ).join(customers.select("customer_id"), "customer_id", "left_semi")
    measures = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "total_spent"}
    for score, measure in measures.items():
        numbered = global_row_number(scored, [measure, "customer_id"], name="_place", total_name="_n")
        scored = numbered.withColumn(score, ntile_from_position("_place", "_n", 5)).drop("_place", "_n")
    return scored


def product_performance(products: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue of every product, with its rank and share within its category."""
    lines = drop_copies(items, ["order_item_id"]).where(F.col("product_id").isNotNull())
    # Adding up per order first counts distinct orders and splits the lines of a bestseller.
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"))
    sold = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("units").alias("units_sold"), _total("amount").alias("revenue"))
    catalogue = drop_copies(products, ["product_id"]).select(
        "product_id", "product_name", F.lower(F.trim("category")).alias("category"), "stock")
    rows = catalogue.join(sold, "product_id", "left").select(
        "product_id", "product_name", "category", "stock",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
        F.coalesce("revenue", F.lit(0)).cast(_REVENUE).alias("revenue"),
    )
    # Products are numbered over all categories, so a category with very many products is spread over tasks.
    placed = global_row_number(rows, [F.col("category").asc_nulls_first(), F.desc("revenue"), "product_id"], name="_place")
    placed = placed.withColumn("_category", F.struct("category"))  # equal also where the category is NULL
    ties = placed.groupBy("_category", "revenue").agg(F.min("_place").alias("_tie"))
    totals = ties.groupBy("_category").agg(F.min("_tie").alias("_start"))
    totals = totals.join(placed.groupBy("_category").agg(F.sum("revenue").alias("_sum")), "_category")
    ranked = join_totals(join_totals(placed, ties, ["_category", "revenue"]), totals, ["_category"])
    return ranked.select(*rows.columns, (F.col("_tie") - F.col("_start") + 1).cast("int").alias("category_rank"), (
        F.try_divide(F.col("revenue").cast("double"), F.col("_sum").cast("double")) * 100).alias("category_share_pct"))


def bought_together(items: DataFrame) -> DataFrame:
    """How often each pair of products is in one order, against what chance would give (``lift``).

    A product counts once per order. The pairs of an order are counted where
    they arise, so a bestseller's pairs reach the next task as counts. A
    very large order is split between tasks by the join.
    """
    ensure_checkpoint_dir(items.sparkSession)
    baskets = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    baskets = baskets.checkpoint(eager=True)
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    counted = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    lift = (F.col("orders_both") * orders).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue for every combination of month, category and status, and all subtotals.

    ``grouped_by`` names the columns a row is grouped by; the others are NULL in it.
    """
    placed = drop_copies(orders, ["order_id"]).select(
        "order_id", format_month("order_date").alias("month"), F.upper(F.trim("status")).alias("status"))
    kinds = drop_copies(products, ["product_id"]).select("product_id", F.lower(F.trim("category")).alias("category"))
    lines = drop_copies(items, ["order_item_id"]).select(
        "order_id", "product_id", "quantity", (F.col("quantity") * F.col("unit_price")).alias("amount"))
    by_category = lines.join(kinds, "product_id", "left").groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("amount").alias("amount"))
    # An order has at most one row for each category. Counting only the first of them counts orders where categories are added up.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    sales = by_category.withColumn("first", first.cast("int")).join(placed, "order_id", "left")
    columns = ["month", "category", "status"]
    # Subtotals are made of the finest totals, so the orders are added up once and not once for every subtotal.
    finest = sales.groupBy(*columns).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("in_category"), F.sum("first").alias("orders"),
        F.sum("units").alias("units"), F.sum("amount").alias("amount"))
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]
    return finest.cube(*columns).agg(
        F.concat_ws(",", *names).alias("grouped_by"), F.sum("lines").alias("line_count"),
        F.when(F.grouping("category") == 0, F.sum("in_category")).otherwise(F.sum("orders")).alias("order_count"),
        F.sum("units").alias("units"), _total("amount").alias("revenue"),
    ).select("grouped_by", *columns, "line_count", "order_count", "units", "revenue")


# ---------------------------------------------------------------- jobs


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_table(spark, root, "shop_orders"))


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(read_table(spark, root, "shop_customers"), read_table(spark, root, "shop_orders"))


def product_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return product_performance(read_table(spark, root, "shop_products"), read_table(spark, root, "shop_order_items"))


def bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(read_table(spark, root, "shop_order_items"))


def sales_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_cube(*(read_table(spark, root, name) for name in ("shop_orders", "shop_order_items", "shop_products")))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY ALL),
b AS (SELECT c, m, count(*) AS buyers FROM o JOIN f USING (customer_id) GROUP BY ALL),
g AS (SELECT c, count(*) AS n, unnest(range((SELECT max(m) FROM o) - c + 1)) AS k FROM f GROUP BY c)
SELECT printf('%04d-%02d', g.c // 12, g.c % 12 + 1) AS cohort, CAST(k AS INTEGER) AS months_since, n AS cohort_size,
       coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / n * 100 AS retention_pct
FROM g LEFT JOIN b ON b.c = g.c AND b.m = g.c + g.k
"""

CUSTOMER_SEGMENTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL),
m AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_spent
      FROM o WHERE customer_id IN (SELECT customer_id FROM shop_customers) GROUP BY customer_id)
SELECT *, ntile(5) OVER (ORDER BY last_order_date, customer_id) AS recency_score,
       ntile(5) OVER (ORDER BY order_count, customer_id) AS frequency_score,
       ntile(5) OVER (ORDER BY total_spent, customer_id) AS monetary_score
FROM m
"""

PRODUCT_PERFORMANCE_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
s AS (SELECT product_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS units_sold, sum(quantity * unit_price) AS revenue
      FROM i GROUP BY product_id),
p AS (SELECT p.product_id, product_name, lower(trim(category)) AS category, stock, coalesce(order_count, 0) AS order_count,
             coalesce(units_sold, 0) AS units_sold, coalesce(revenue, 0) AS revenue
      FROM (SELECT DISTINCT * FROM shop_products) p LEFT JOIN s USING (product_id))
SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS category_rank,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE), 0) * 100 AS category_share_pct
FROM p
"""

SALES_CUBE_SQL = """
WITH j AS (
  SELECT strftime(order_date, '%Y-%m') AS month, lower(trim(category)) AS category, upper(trim(status)) AS status,
         i.order_id, quantity, quantity * unit_price AS amount
  FROM (SELECT DISTINCT * FROM shop_order_items) i LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT * FROM shop_products) p ON p.product_id = i.product_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(status) = 0 THEN 'status' END) AS grouped_by,
       month, category, status, count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(quantity) AS units,
       coalesce(sum(amount), 0) AS revenue
FROM j GROUP BY CUBE (month, category, status)
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL),
s AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS orders_both, sa.n AS orders_a, sb.n AS orders_b,
       CAST(p.n * (SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE) / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
"""
