"""Exploration of a daily asset-price table.

Input ``asset_prices``: ``symbol``, ``date`` as text, and six double
measures. NaN counts as missing everywhere. Each statistic handles all
measures in one job (see ``tabula.operators.profiling``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.dates import parse_timestamp_formats
from tabula.functions.text import nan_to_null
from tabula.operators import profiling as P
from tabula.operators.cleaning import join_totals
from tabula.operators.numbering import previous_in_order, running_sum
from tabula.session import ensure_checkpoint_dir, output_path, source_key
from tabula.sources.tables import csv_scan, read_table, write_table

MEASURES = ["open", "high", "low", "close", "volume", "market_cap"]
PRICE_SCHEMA = (
    "symbol STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, market_cap DOUBLE"
)


def scatter_points(prices: DataFrame, x: str = "close", y: str = "volume", fraction: float = 1.0) -> DataFrame:
    """Rows whose two measures are both present, for a scatter view.

    ``fraction`` below 1 thins the points for display, keeping a row when a
    hash of its values falls in the first ``fraction`` of the hash range,
    so the same rows are kept on every run.
    """
    ok = F.col(x).isNotNull() & ~F.isnan(x) & F.col(y).isNotNull() & ~F.isnan(y)
    points = prices.where(ok).select("symbol", "date", x, y)
    if fraction < 1.0:
        buckets = 1_000_000
        points = points.where(F.pmod(F.xxhash64("symbol", "date", x, y), F.lit(buckets)) < int(fraction * buckets))
    return points


def trend(prices: DataFrame) -> DataFrame:
    """Mean close and volume per symbol and parsed date, after removing repeated rows.

    Rows whose date text matches none of the accepted formats are dropped.
    """
    parsed = prices.distinct().select(
        "symbol", parse_timestamp_formats("date").alias("date"), nan_to_null("close").alias("close"),
        nan_to_null("volume").alias("volume"),
    )
    return (
        parsed.where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.avg("close").alias("close"), F.avg("volume").alias("volume"))
    )


def market_answers(prices: DataFrame) -> DataFrame:
    """Per symbol: how the close moved from first to last, its trend per day, and whether volume moves with it.

    One pass over the daily means; a symbol of any length is added up in parts.
    """
    day_part = F.hour("date") * 3600 + F.minute("date") * 60 + F.second("date")
    days = F.unix_date(F.col("date").cast("date")) + day_part / 86400
    both = F.col("close").isNotNull() & F.col("volume").isNotNull()
    closed = F.when(F.col("close").isNotNull(), F.col("date"))
    pair_close, pair_volume = F.when(both, F.col("close")), F.when(both, F.col("volume"))
    found = trend(prices).groupBy("symbol").agg(
        F.min(closed).alias("first_date"), F.max(closed).alias("last_date"),
        F.min_by("close", closed).alias("first_close"), F.max_by("close", closed).alias("last_close"),
        F.regr_slope("close", days).alias("slope"), F.try_divide(
            F.regr_sxy("close", "volume"), F.sqrt(F.regr_sxx("close", "volume") * F.regr_syy("close", "volume"))).alias("corr"),
        ((F.min(pair_close) < F.max(pair_close)) & (F.min(pair_volume) < F.max(pair_volume))).alias("varies"),
    ).where(F.col("first_date").isNotNull())
    return found.select(
        "symbol", "first_date", "last_date", "first_close", "last_close",
        (F.try_divide(F.col("last_close") - F.col("first_close"), F.col("first_close")) * 100).alias("change_pct"),
        F.when(F.col("first_date") < F.col("last_date"), F.col("slope")).alias("trend_per_day"),
        F.when(F.col("varies"), F.col("corr")).alias("volume_corr"),
    )


def unusual_volume_periods(prices: DataFrame) -> DataFrame:
    """Runs of days on which a symbol's volume lay beyond its box-plot whiskers, all high or all low.

    Missing days do not end a run, a normal day does. The days of a symbol
    are compared within years, and runs that cross a year's end are joined.
    """
    ensure_checkpoint_dir(prices.sparkSession)
    days = trend(prices).where(F.col("volume").isNotNull()).select("symbol", "date", "volume").checkpoint(eager=True)
    quarters = P.group_quantiles(days, ["symbol"], "volume", {"q1": 0.25, "q3": 0.75})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    kind = F.when(F.col("volume") > F.col("q3") + reach, "high").when(F.col("volume") < F.col("q1") - reach, "low").otherwise("normal")
    rows = join_totals(days, quarters, ["symbol"]).select("symbol", "date", "volume", kind.alias("kind"))
    year = F.year("date")
    rows = previous_in_order(rows, "kind", ["symbol"], ["date"], year, "before")
    rows = rows.withColumn("starts", F.when(F.col("kind").eqNullSafe(F.col("before")), 0).otherwise(1))
    runs = running_sum(rows, "starts", ["symbol"], ["date"], year, "run").where("kind <> 'normal'")
    return runs.groupBy("symbol", "run", "kind").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), F.avg("volume").alias("mean_volume"),
    ).select("symbol", "start_date", "end_date", "kind", "days", "mean_volume")


def approx_quartiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each measure (each an actual value of the column)."""
    q = P.approx_quantiles(P.to_long(prices, MEASURES), "column_name", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, accuracy)
    names = prices.sparkSession.createDataFrame([(c,) for c in MEASURES], "column_name string")
    return names.join(q, "column_name", "left")


def _section(df: DataFrame, section: str, column: str, stats: list[str]) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col(column).alias("column"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])),
    )


def profile(prices: DataFrame) -> DataFrame:
    """Missing values, duplicates, automatic histograms with density, box statistics and
    correlations, stacked as ``section, column, statistic, value``."""
    nulls = _section(P.null_counts(prices), "missing", "column_name", ["missing"])
    dups = _section(P.duplicate_count(prices).withColumn("_all", F.lit("*")), "duplicates", "_all",
                    ["rows", "duplicate_rows", "rows_after"])
    quarts = P.quartiles(prices, MEASURES)
    hist = P.histogram_auto(prices, MEASURES, quarts).select(
        F.lit("histogram").alias("section"), F.col("column_name").alias("column"),
        F.inline(F.array(
            F.struct(F.format_string("bin_%d_lower", "bin").alias("statistic"), F.col("lower").alias("value")),
            F.struct(F.format_string("bin_%d_count", "bin").alias("statistic"), F.col("count").cast("double").alias("value")),
        )),
    )
    dens = P.density_curve(prices, MEASURES).select(
        F.lit("density").alias("section"), F.col("column_name").alias("column"),
        F.format_string("x_%d", "point").alias("statistic"), F.col("density").alias("value"),
    )
    box = _section(P.box_stats(prices, MEASURES, quarts), "box", "column_name",
                   ["q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker"])
    corr = P.correlation(prices, MEASURES).select(
        F.lit("correlation").alias("section"), F.col("col_x").alias("column"),
        F.col("col_y").alias("statistic"), F.col("corr").alias("value"),
    )
    return P.stack_profile(nulls, dups, hist, dens, box, corr)


def load_csv(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Read a price CSV with a header using the declared schema (no inference pass), write it as Parquet."""
    return write_table(csv_scan(spark, csv_path, PRICE_SCHEMA, multi_line=False), out)


# ---------------------------------------------------------------- jobs


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_prices")


def schema_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count, and Spark type and count of present values of each price column."""
    return P.schema_profile(_prices(spark, root))


def describe_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each measure."""
    return P.describe(_prices(spark, root), MEASURES)


def null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, and NaN in measures) per price column."""
    return P.null_counts(_prices(spark, root))


def duplicate_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows repeating an earlier row, and rows left without them."""
    return P.duplicate_count(_prices(spark, root))


def correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures on rows where both are present."""
    return P.correlation(_prices(spark, root), MEASURES)


def histogram_auto_job(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of each measure with the bin count chosen from n, range and IQR."""
    return P.histogram_auto(_prices(spark, root), MEASURES)


def density_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of each measure on 200 evenly spaced points."""
    return P.density_curve(_prices(spark, root), MEASURES)


def box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, IQR and whiskers of each measure."""
    return P.box_stats(_prices(spark, root), MEASURES)


def iqr_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Measure values beyond the box-plot whiskers, with the row's symbol and date text."""
    return P.iqr_outliers(_prices(spark, root), MEASURES, keep=["symbol", "date"]).select(
        "column_name", "symbol", "date", "value"
    )


def scatter_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete (close, volume) pairs for a scatter view."""
    return scatter_points(_prices(spark, root))


def market_answers_job(spark: SparkSession, root: str) -> DataFrame:
    return market_answers(read_table(spark, root, "asset_prices"))


def unusual_volume_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return unusual_volume_periods(read_table(spark, root, "asset_prices"))


def trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean close and volume per symbol and parsed date, after removing repeated rows."""
    return trend(_prices(spark, root))


def approx_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each measure for tables too large to sort."""
    return approx_quartiles(_prices(spark, root))


def profile_job(spark: SparkSession, root: str) -> DataFrame:
    """The stacked price profile."""
    return profile(_prices(spark, root))


def load_csv_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a price CSV folder with the declared schema into a Parquet table."""
    return load_csv(spark, csv_path, output_path(spark, "prices", "asset_prices_from_csv", source_key(csv_path)))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM asset_prices" for c in MEASURES
)
_CLEAN = f"clean AS (SELECT * FROM ({_LONG}) WHERE value IS NOT NULL AND NOT isnan(value))"
_NUMBERED = """numbered AS (SELECT column_name, value,
    ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS k,
    COUNT(*) OVER (PARTITION BY column_name) AS n FROM clean)"""
_NAMES = "names AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}')" for c in MEASURES) + ") t(column_name))"


def _quantile_sql(p: float, alias: str) -> str:
    h = f"({p} * (n - 1))"
    lo = f"MAX(CASE WHEN k = FLOOR({h}) THEN value END)"
    hi = f"MAX(CASE WHEN k = CEIL({h}) THEN value END)"
    return f"{lo} + ({h} - FLOOR({h})) * ({hi} - {lo}) AS {alias}"


def _quantiles_cte(probs: dict[str, float]) -> str:
    cols = ", ".join(_quantile_sql(p, a) for a, p in probs.items())
    return f"q AS (SELECT column_name, {cols} FROM numbered GROUP BY column_name, n)"


DESCRIBE_SQL = f"""
WITH {_CLEAN}, {_NUMBERED}, {_NAMES}, {_quantiles_cte({'q25': 0.25, 'q50': 0.5, 'q75': 0.75})},
s AS (SELECT column_name, COUNT(*) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
             MIN(value) AS min, MAX(value) AS max FROM clean GROUP BY column_name)
SELECT names.column_name, COALESCE(s.count, 0) AS count, s.mean, CASE WHEN s.count >= 2 THEN s.std END AS std,
       s.min, q.q25, q.q50, q.q75, s.max
FROM names LEFT JOIN s USING (column_name) LEFT JOIN q USING (column_name)
"""

BOX_STATS_SQL = f"""
WITH {_CLEAN}, {_NUMBERED}, {_NAMES}, {_quantiles_cte({'q1': 0.25, 'median': 0.5, 'q3': 0.75})},
w AS (SELECT clean.column_name,
             MIN(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
             MAX(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker
      FROM clean JOIN q USING (column_name) GROUP BY clean.column_name)
SELECT names.column_name, q1, median, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker
FROM names LEFT JOIN q USING (column_name) LEFT JOIN w USING (column_name)
"""

IQR_OUTLIERS_SQL = f"""
WITH {_CLEAN}, {_NUMBERED}, {_quantiles_cte({'q1': 0.25, 'q3': 0.75})},
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, symbol, date, {c} AS value FROM asset_prices" for c in MEASURES
) + """)
SELECT long.column_name, symbol, date, value FROM long JOIN q USING (column_name)
WHERE value IS NOT NULL AND NOT isnan(value)
  AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in MEASURES else "")
    + ") AS missing FROM asset_prices"
    for c in ["symbol", "date", *MEASURES]
)

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'double' if c in MEASURES else 'string'}' AS data_type, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in MEASURES else "")
    + ") AS non_null_count, COUNT(*) AS row_count FROM asset_prices"
    for c in ["symbol", "date", *MEASURES]
)

DUPLICATE_COUNT_SQL = """
SELECT COUNT(*) AS rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM asset_prices)) AS duplicate_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM asset_prices)) AS rows_after
FROM asset_prices
"""

SCATTER_POINTS_SQL = """
SELECT symbol, date, close, volume FROM asset_prices
WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND NOT isnan(volume)
"""

TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM asset_prices),
p AS (SELECT symbol,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d')
             WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
               THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ')
             WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_STRPTIME(date, '%-m/%-d/%Y')
        END AS date,
        CASE WHEN NOT isnan(close) THEN close END AS close,
        CASE WHEN NOT isnan(volume) THEN volume END AS volume
      FROM d)
SELECT symbol, date, AVG(close) AS close, AVG(volume) AS volume FROM p WHERE date IS NOT NULL GROUP BY symbol, date
"""

MARKET_ANSWERS_SQL = f"""
WITH t AS ({TREND_SQL}), b AS (SELECT * FROM t WHERE close IS NOT NULL AND volume IS NOT NULL),
v AS (SELECT symbol, CASE WHEN MIN(close) < MAX(close) AND MIN(volume) < MAX(volume) THEN CORR(close, volume) END AS volume_corr
      FROM b GROUP BY symbol),
c AS (SELECT symbol, MIN(date) AS first_date, MAX(date) AS last_date, ARG_MIN(close, date) AS first_close,
             ARG_MAX(close, date) AS last_close, REGR_SLOPE(close, epoch(date) / 86400) AS slope
      FROM t WHERE close IS NOT NULL GROUP BY symbol)
SELECT symbol, first_date, last_date, first_close, last_close,
       (last_close - first_close) / NULLIF(first_close, 0) * 100 AS change_pct,
       CASE WHEN first_date < last_date THEN slope END AS trend_per_day, volume_corr
FROM c LEFT JOIN v USING (symbol)
"""

UNUSUAL_VOLUME_PERIODS_SQL = f"""
WITH t AS ({TREND_SQL}), v AS (SELECT * FROM t WHERE volume IS NOT NULL),
q AS (SELECT symbol, QUANTILE_CONT(volume, 0.25) AS q1, QUANTILE_CONT(volume, 0.75) AS q3 FROM v GROUP BY symbol),
k AS (SELECT symbol, date, volume, CASE WHEN volume > q3 + 1.5 * (q3 - q1) THEN 'high'
             WHEN volume < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'normal' END AS kind FROM v JOIN q USING (symbol)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date)
                - ROW_NUMBER() OVER (PARTITION BY symbol, kind ORDER BY date) AS run FROM k)
SELECT symbol, MIN(date) AS start_date, MAX(date) AS end_date, kind, COUNT(*) AS days, AVG(volume) AS mean_volume
FROM r WHERE kind <> 'normal' GROUP BY symbol, kind, run
"""

CORRELATION_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS col_x, '{y}' AS col_y,
    CASE WHEN REGR_COUNT(y, x) >= 2 THEN {"CASE WHEN REGR_SXX(y, x) > 0 THEN 1.0 END" if x == y else
    "REGR_SXY(y, x) / NULLIF(SQRT(REGR_SXX(y, x) * REGR_SYY(y, x)), 0)"} END AS corr
    FROM (SELECT CASE WHEN NOT isnan({x}) THEN {x} END AS x, CASE WHEN NOT isnan({y}) THEN {y} END AS y FROM asset_prices)"""
    for x in MEASURES
    for y in MEASURES
)

_SUMMARY = f"""summary AS (SELECT column_name, COUNT(*) AS n, MIN(value) AS min, MAX(value) AS max,
                  STDDEV_SAMP(value) AS std FROM clean GROUP BY column_name)"""

HISTOGRAM_AUTO_SQL = f"""
WITH {_CLEAN}, {_NUMBERED}, {_quantiles_cte({'q1': 0.25, 'q3': 0.75})}, {_SUMMARY},
w AS (SELECT s.*, q.q1, q.q3, max - min AS r,
             LEAST((max - min) / (LOG2(n) + 1),
                   GREATEST(2 * (q3 - q1) * POW(n, -1.0 / 3), (max - min) / (2 * SQRT(n)))) AS h
      FROM summary s JOIN q USING (column_name)),
spec AS (SELECT column_name,
                CASE WHEN r = 0 THEN min - 0.5 ELSE min END AS low,
                CAST(CASE WHEN r = 0 THEN 1 WHEN h > 0 THEN GREATEST(CEIL(r / h), 1) ELSE 1 END AS INTEGER) AS bins,
                r FROM w),
spec2 AS (SELECT column_name, low, bins, CASE WHEN r = 0 THEN 1.0 ELSE r / bins END AS width FROM spec),
guess AS (SELECT c.column_name, c.value, s.low, s.width, s.bins,
                 CAST(FLOOR((c.value - s.low) / s.width) AS INTEGER) + 1 AS g
          FROM clean c JOIN spec2 s USING (column_name)),
binned AS (SELECT column_name, LEAST(GREATEST(
             CASE WHEN value < low + (g - 1) * width THEN g - 1 WHEN value >= low + g * width THEN g + 1 ELSE g END,
             1), bins) AS bin FROM guess),
counts AS (SELECT column_name, bin, COUNT(*) AS count FROM binned GROUP BY ALL),
all_bins AS (SELECT column_name, low, width, UNNEST(generate_series(1, bins)) AS bin FROM spec2)
SELECT a.column_name, CAST(a.bin AS INTEGER) AS bin, low + (a.bin - 1) * width AS lower, low + a.bin * width AS upper,
       COALESCE(count, 0) AS count
FROM all_bins a LEFT JOIN counts c ON a.column_name = c.column_name AND a.bin = c.bin
"""

DENSITY_CURVE_SQL = f"""
WITH {_CLEAN}, {_SUMMARY},
grid AS (SELECT column_name, n, std * POW(n, -0.2) AS b, p AS point, min + p * (max - min) / 199 AS x
         FROM summary, generate_series(0, 199) g(p) WHERE n >= 2 AND std > 0)
SELECT g.column_name, CAST(g.point AS INTEGER) AS point, g.x,
       SUM(EXP(-0.5 * POW((g.x - c.value) / g.b, 2))) / (g.n * g.b * SQRT(2 * PI())) AS density
FROM grid g JOIN clean c USING (column_name) GROUP BY g.column_name, g.point, g.x, g.n, g.b
"""
