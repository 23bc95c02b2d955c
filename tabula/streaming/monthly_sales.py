"""Monthly sales totals over orders arriving as a stream.

Late orders fall into their own month whenever they arrive; re-sent rows
(same ``order_id``) are dropped by streaming deduplication, whose state of
seen ids lives in the checkpoint (use the RocksDB state store for large
volumes). Each micro-batch emits the updated month totals; the current
total of a month is the one from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.dates import format_month
from tabula.streaming.common import batch_writer, read_stream, job_folders, run_until_caught_up, table_source

ORDERS_SCHEMA = (
    "order_id BIGINT, customer_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, total_amount DECIMAL(10,2)"
)


def monthly_updates(orders: DataFrame) -> DataFrame:
    """Streaming month totals over distinct orders with a date."""
    distinct_orders = orders.where(F.col("order_date").isNotNull()).dropDuplicates(["order_id"])
    return distinct_orders.groupBy(format_month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("monthly_total")
    )


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest emitted total of each month."""
    updates = spark.read.parquet(out)
    latest = updates.groupBy("month").agg(
        F.max_by(F.struct("order_count", "monthly_total"), "batch_id").alias("t")
    )
    return latest.select("month", "t.order_count", "t.monthly_total")


def run(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all orders available under ``source`` and return the current month totals."""
    orders = read_stream(spark, source, ORDERS_SCHEMA, glob, max_files_per_trigger)
    writer = (
        monthly_updates(orders)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(out))
    )
    run_until_caught_up(writer)
    return current_totals(spark, out)


def job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``shop_orders.parquet`` from the folder ``root``; resumes from its checkpoint when run again."""
    out, checkpoint = job_folders(spark, "monthly_sales", f"{root.rstrip('/')}/shop_orders.parquet")
    source, glob = table_source(spark, root, "shop_orders")
    return run(spark, source, out, checkpoint, glob=glob)


MONTHLY_SALES_STREAM_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS order_count,
       CAST(SUM(total_amount) AS DECIMAL(20, 2)) AS monthly_total
FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_date IS NOT NULL ORDER BY order_id)
GROUP BY 1
"""
