"""Streaming cumulative vaccine doses per location.

The stream keeps the latest report of each location and day in Spark's state
store: a late report belongs to its own day, and a later report replaces an
earlier one. Each micro-batch writes only the days whose report changed.
Running totals are computed when they are read, so a report for an early
day never rewrites the days after it, and no task holds a whole location. The
checkpoint holds the state and the stream position, so a restart resumes exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.text import whole_number
from tabula.operators.numbering import running_sum
from tabula.plans.epidemic import VACCINATIONS_SCHEMA, latest_reports
from tabula.streaming.common import batch_writer, job_folders, read_stream, run_until_caught_up, table_source


def current(spark: SparkSession, out: str) -> DataFrame:
    """Doses and running total of each location and day, from the reports written so far."""
    latest = spark.read.parquet(out).groupBy("location", "date").agg(F.max_by("new_vaccinations", "batch_id").alias("doses"))
    days = latest.select("location", "date", whole_number("doses").alias("new_vaccinations"))
    totals = running_sum(days, "new_vaccinations", ["location"], ["date"], F.date_trunc("month", "date"), "rolling_vaccinations")
    return totals.select("location", "date", "new_vaccinations", "rolling_vaccinations")


def run(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all reports available under ``source`` and return the current running totals."""
    reports = read_stream(spark, source, VACCINATIONS_SCHEMA, glob, max_files_per_trigger)
    writer = (
        latest_reports(reports)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(out))
    )
    run_until_caught_up(writer)
    return current(spark, out)


def job(spark: SparkSession, root: str) -> DataFrame:
    """Stream ``epi_vaccinations.parquet`` from the folder ``root``; resumes from its checkpoint when run again."""
    out, checkpoint = job_folders(spark, "vaccinations", f"{root.rstrip('/')}/epi_vaccinations.parquet")
    source, glob = table_source(spark, root, "epi_vaccinations")
    return run(spark, source, out, checkpoint, glob=glob)


ROLLING_VACCINATIONS_STREAM_SQL = """
WITH v AS (SELECT location, date,
             CASE WHEN regexp_full_match(new_vaccinations, '-?[0-9]+(\\.0)?')
                  THEN TRY_CAST(regexp_replace(new_vaccinations, '\\.0$', '') AS BIGINT) END AS new_vaccinations
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY location, date
                                              ORDER BY reported_at DESC, new_vaccinations DESC NULLS LAST) AS rn
                 FROM (SELECT DISTINCT * FROM epi_vaccinations)) WHERE rn = 1)
SELECT location, date, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_vaccinations
FROM v
"""
