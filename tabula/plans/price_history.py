"""Clean daily asset prices, and the falls from record highs found in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.dates import parse_timestamp_formats
from tabula.functions.text import nan_to_null
from tabula.operators.numbering import running_sum
from tabula.plans.prices import MEASURES
from tabula.session import ensure_checkpoint_dir, output_path, source_key
from tabula.sources.tables import read_table, write_table


def judged_prices(prices: DataFrame) -> DataFrame:
    """Each distinct row with its ``day``, missing values as NULL, and the ``reason`` to reject it, if any.

    A row is rejected when its date can't be read or its prices contradict
    each other; a missing price contradicts nothing.
    """
    rows = prices.distinct().withColumns({m: nan_to_null(m) for m in MEASURES}).withColumn("day", parse_timestamp_formats("date"))

    def outside(price: str) -> Column:
        return (F.col(price) < F.col("low")) | (F.col(price) > F.col("high"))

    reason = (
        F.when(F.col("day").isNull(), "unreadable date")
        .when(F.col("low") > F.col("high"), "low above high")
        .when(outside("open"), "open outside low and high")
        .when(outside("close"), "close outside low and high")
    )
    return rows.withColumn("reason", reason)


def daily_prices(judged: DataFrame) -> DataFrame:
    """One row per symbol and day from the accepted rows: the mean of each measure's present values."""
    return judged.where("reason IS NULL").groupBy("symbol", F.col("day").alias("date")).agg(*[F.avg(m).alias(m) for m in MEASURES])


def clean_prices(prices: DataFrame, folder: str) -> DataFrame:
    """Write the ``rejected`` rows with their reason and the clean ``prices`` under ``folder``, replacing earlier ones."""
    judged = judged_prices(prices)
    write_table(judged.where("reason IS NOT NULL").select(*prices.columns, "reason"), f"{folder}/rejected")
    return write_table(daily_prices(judged), f"{folder}/prices")


def drawdowns(daily: DataFrame) -> DataFrame:
    """Every fall of a symbol's close below its record so far, with its depth, length and recovery.

    ``daily`` has one row per ``symbol`` and ``date``. An equal close is a
    record too. A fall lasts until the next record, whatever days are absent; without
    one yet, ``recovery_date`` is NULL. The days of a symbol are compared
    within years, and each year's highest close is carried on.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    rows = daily.where("close IS NOT NULL").select("symbol", "date", "close", F.year("date").alias("year")).checkpoint(eager=True)
    earlier_years = Window.partitionBy("symbol").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    highs = rows.groupBy("symbol", "year").agg(F.max("close").alias("high")).select(
        "symbol", "year", F.max("high").over(earlier_years).alias("high_before"))
    so_far = Window.partitionBy("symbol", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    high = F.greatest(F.max("close").over(so_far), "high_before")
    marked = rows.join(highs, ["symbol", "year"]).withColumn("record", (F.col("close") >= high).cast("int"))
    runs = running_sum(marked.select("symbol", "date", "close", "record"), "record", ["symbol"], ["date"], F.year("date"), "run")
    fallen = F.col("record") == 0
    found = runs.groupBy("symbol", "run").agg(
        F.min("date").alias("peak_date"), F.max("close").alias("peak_close"),
        F.min(F.when(fallen, F.struct("close", "date"))).alias("trough"), F.count_if(fallen).alias("days"))
    recovered = found.select("symbol", (F.col("run") - 1).alias("run"), F.col("peak_date").alias("recovery_date"))
    return found.where("days > 0").join(recovered, ["symbol", "run"], "left").select(
        "symbol", "peak_date", "peak_close", F.col("trough.date").alias("trough_date"), F.col("trough.close").alias("trough_close"),
        (F.try_divide(F.col("trough.close") - F.col("peak_close"), F.col("peak_close")) * 100).alias("depth_pct"),
        "recovery_date", "days")


# ---------------------------------------------------------------- jobs


def clean_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_prices(read_table(spark, root, "asset_prices"), output_path(spark, "prices", "clean", source_key(root)))


def drawdowns_job(spark: SparkSession, root: str) -> DataFrame:
    return drawdowns(daily_prices(judged_prices(read_table(spark, root, "asset_prices"))))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_PRESENT = ", ".join(f"CASE WHEN NOT isnan({m}) THEN {m} END AS {m}" for m in MEASURES)
_MEANS = ", ".join(f"AVG({m}) AS {m}" for m in MEASURES)

CLEAN_PRICES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM asset_prices),
p AS (SELECT symbol, CASE
        WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_STRPTIME(date, '%Y-%m-%d')
        WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9:]{{8}}') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9:]{{8}}Z') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ')
        WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_STRPTIME(date, '%-m/%-d/%Y') END AS date,
        {_PRESENT} FROM d)
SELECT symbol, date, {_MEANS} FROM p
WHERE date IS NOT NULL AND NOT COALESCE(low > high, FALSE)
  AND NOT COALESCE(open < low, FALSE) AND NOT COALESCE(open > high, FALSE)
  AND NOT COALESCE(close < low, FALSE) AND NOT COALESCE(close > high, FALSE)
GROUP BY symbol, date
"""

DRAWDOWNS_SQL = f"""
WITH t AS (SELECT symbol, date, close FROM ({CLEAN_PRICES_SQL}) WHERE close IS NOT NULL),
r AS (SELECT *, close >= MAX(close) OVER (PARTITION BY symbol ORDER BY date) AS record FROM t),
g AS (SELECT *, COUNT(*) FILTER (record) OVER (PARTITION BY symbol ORDER BY date) AS run FROM r),
f AS (SELECT symbol, run, MIN(date) AS peak_date, MAX(close) AS peak_close, COUNT(*) - 1 AS days, MIN(close) AS trough_close,
             ARG_MIN(date, (close, date)) AS trough_date FROM g GROUP BY symbol, run)
SELECT symbol, peak_date, peak_close, trough_date, trough_close,
       (trough_close - peak_close) / NULLIF(peak_close, 0) * 100 AS depth_pct, recovery_date, days
FROM (SELECT *, LEAD(peak_date) OVER (PARTITION BY symbol ORDER BY run) AS recovery_date FROM f) WHERE days > 0
"""
