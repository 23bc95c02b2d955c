"""Streaming intake of raw text orders into the typed table.

New raw rows are cleaned with the same expressions as the batch job and
appended by the file sink, whose commit log together with the checkpoint
makes every row land exactly once, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula.plans.raw_orders import RAW_ORDERS_DDL, clean_orders
from tabula.streaming.common import read_stream, job_folders, run_until_caught_up, table_source


def run(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean everything available under ``source`` into ``out`` and return the typed table."""
    raw = read_stream(spark, source, RAW_ORDERS_DDL, glob, max_files_per_trigger)
    writer = (
        clean_orders(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)
    return spark.read.parquet(out)


def job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``raw_orders.parquet`` from the folder ``root``; resumes from its checkpoint when run again."""
    out, checkpoint = job_folders(spark, "order_intake", f"{root.rstrip('/')}/raw_orders.parquet")
    source, glob = table_source(spark, root, "raw_orders")
    return run(spark, source, out, checkpoint, glob=glob)
