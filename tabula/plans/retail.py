"""Retail sales: revenue totals, trends, headline figures and a profile.

Input ``retail_sales``: ``date, region, product, units_sold, unit_price``;
one row is one order and every row counts (repeats included). Row revenue
is ``units_sold * unit_price``. Group labels are compared exactly and NULL
labels are dropped from per-label totals; an all-NULL sum is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators import profiling as P
from tabula.session import ensure_checkpoint_dir
from tabula.sources.tables import read_table

NUMERIC = ["units_sold", "unit_price", "revenue"]


def revenue() -> Column:
    return F.col("units_sold") * F.col("unit_price")


def with_revenue(sales: DataFrame) -> DataFrame:
    return sales.withColumn("revenue", revenue())


def revenue_by(sales: DataFrame, label: str) -> DataFrame:
    """Total revenue per non-NULL ``label``, largest first."""
    totals = (
        sales.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.coalesce(F.sum(revenue()), F.lit(0)).alias("revenue"))
    )
    return totals.orderBy(F.col("revenue").desc(), F.col(label))


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Total revenue per product (exact labels, NULL dropped), largest first."""
    return revenue_by(sales, "product")


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Total revenue per region (exact labels, NULL dropped), largest first."""
    return revenue_by(sales, "region")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per date present."""
    return sales.groupBy("date").agg(F.coalesce(F.sum(revenue()), F.lit(0)).alias("revenue"))


def region_trend(sales: DataFrame) -> DataFrame:
    """Revenue per (date, region) pair present; absent pairs are not filled."""
    return (
        sales.where(F.col("region").isNotNull())
        .groupBy("date", "region")
        .agg(F.coalesce(F.sum(revenue()), F.lit(0)).alias("revenue"))
    )


def revenue_forecast(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Each region's expected revenue on the ``horizon`` days after the latest date of the whole table.

    A region's daily revenue is a straight line over time plus an effect of
    the weekday, fitted by least squares. Taking each weekday's own means off
    leaves the slope as a ratio of sums, so exact sums per region and weekday
    are all that is needed. A region needs all seven weekdays, one of them
    twice; others give no rows.
    """
    day, exact = F.unix_date("date"), "decimal(38,0)"
    x, y = day.cast("decimal(10,0)"), F.col("revenue").cast("decimal(20,0)")
    sums = region_trend(sales).groupBy("region", F.pmod(day, F.lit(7)).alias("weekday")).agg(
        F.count(F.lit(1)).cast(exact).alias("n"), F.sum(x).cast(exact).alias("x"), F.sum(y).cast(exact).alias("y"),
        F.sum(x * x).cast(exact).alias("xx"), F.sum(x * y).cast(exact).alias("xy"))
    weekdays = sums.select("region", F.struct(
        "weekday", (F.col("x") / F.col("n")).cast("double").alias("x"), (F.col("y") / F.col("n")).cast("double").alias("y"),
        ((F.col("n") * F.col("xy") - F.col("x") * F.col("y")).cast("double") / F.col("n").cast("double")).alias("xy"),
        ((F.col("n") * F.col("xx") - F.col("x") * F.col("x")).cast("double") / F.col("n").cast("double")).alias("xx"),
    ).alias("w"))
    # Seven entries at most, added up in one order so that the result never varies.
    fitted = weekdays.groupBy("region").agg(F.array_sort(F.collect_list("w")).alias("w")).where(F.size("w") == 7)

    def total(field: str) -> Column:
        return F.aggregate("w", F.lit(0.0), lambda sofar, w: sofar + w[field])

    latest = sales.agg(F.max("date")).scalar()
    ahead = fitted.where(total("xx") > 0).select(
        "region", "w", (total("xy") / total("xx")).alias("slope"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"),
    ).select("region", "w", "slope", F.date_add(latest, F.col("ahead")).alias("date"))
    own = F.element_at("w", F.pmod(day, F.lit(7)).cast("int") + 1)
    return ahead.select("region", "date", (own["y"] + F.col("slope") * (day - own["x"])).alias("forecast"))


def date_summary(sales: DataFrame) -> DataFrame:
    """Count, mean, extremes and quartiles of the sales dates, one row.

    Parts of a day become a time of day, cut to the whole second.
    """
    days = sales.where(F.col("date").isNotNull()).select(F.lit(1).alias("all"), F.unix_date("date").cast("long").alias("day"))
    stats = days.agg(F.count("day").alias("count"), F.sum("day").alias("sum"), F.min("day").alias("min"), F.max("day").alias("max"))
    quarters = P.group_quantiles(days, ["all"], "day", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    quarters = quarters.select(F.struct("q25", "q50", "q75")).scalar()

    def moment(seconds: Column) -> Column:
        whole = F.floor(seconds).cast("long")
        return F.expr("timestamp_ntz'1970-01-01'") + F.make_dt_interval(days=F.floor(whole / 86400).cast("int"), secs=F.pmod(whole, F.lit(86400)))

    mean = F.floor(F.try_divide((F.col("sum") * 86400).cast("decimal(38,0)"), F.col("count")))
    return stats.select(
        "count", moment(mean).alias("mean"), moment(F.col("min") * 86400).alias("min"),
        *[moment(quarters[q] * 86400).alias(q) for q in ("q25", "q50", "q75")], moment(F.col("max") * 86400).alias("max"))


def _mean(c: Column) -> Column:
    """Mean as an exact integer sum divided once, independent of summation order."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def kpis(sales: DataFrame) -> DataFrame:
    """Total and mean revenue, total units, unweighted mean unit price and order count."""
    return sales.agg(
        F.sum(revenue()).alias("total_revenue"),
        _mean(revenue()).alias("avg_revenue"),
        F.sum("units_sold").alias("total_units"),
        _mean(F.col("unit_price")).alias("avg_unit_price"),
        F.count(F.lit(1)).alias("orders"),
    )


def insights(sales: DataFrame) -> DataFrame:
    """One row: top region and product, mean order value, peak day and a summary sentence.

    One scan computes the totals per region, per product, per day and
    overall (grouping sets); the small result is materialised and the
    winners are read from it (largest total; ties to the smallest label or
    earliest day).
    """
    ensure_checkpoint_dir(sales.sparkSession)
    rev = revenue()
    totals = (
        sales.withColumn("_rev", rev)
        .groupingSets([["region"], ["product"], ["date"], []], "region", "product", "date")
        .agg(F.grouping_id().alias("_set"), F.coalesce(F.sum("_rev"), F.lit(0)).alias("revenue"),
             F.sum("_rev").alias("_sum"), F.count("_rev").alias("_n"))
        .checkpoint(eager=True)
    )
    # grouping_id bits follow (region, product, date); a set's own column is the 0 bit.
    by_region = totals.where((F.col("_set") == 3) & F.col("region").isNotNull())
    by_product = totals.where((F.col("_set") == 5) & F.col("product").isNotNull())
    by_day = totals.where(F.col("_set") == 6)
    region = P.arg_max(by_region, "region", "revenue").select(F.struct(F.col("region").alias("label"), "revenue")).scalar()
    product = P.arg_max(by_product, "product", "revenue").select(F.struct(F.col("product").alias("label"), "revenue")).scalar()
    peak = P.arg_max(by_day, "date", "revenue").select(F.struct(F.col("date").alias("label"), "revenue")).scalar()
    overall = totals.where(F.col("_set") == 7)
    out = overall.select(
        region["label"].alias("top_region"),
        region["revenue"].alias("top_region_revenue"),
        product["label"].alias("top_product"),
        product["revenue"].alias("top_product_revenue"),
        F.try_divide(F.col("_sum").cast("double"), F.col("_n")).alias("avg_order_value"),
        peak["label"].alias("peak_date"),
        peak["revenue"].alias("peak_revenue"),
    )
    summary = F.format_string(
        "%s leads regions with revenue of %s; %s is the best-selling product with %s. "
        "The average order brings %s, and the busiest day was %s with %s.",
        "top_region",
        F.format_number("top_region_revenue", 0),
        "top_product",
        F.format_number("top_product_revenue", 0),
        F.format_number("avg_order_value", 2),
        F.col("peak_date").cast("string"),
        F.format_number("peak_revenue", 0),
    )
    return out.withColumn("summary", summary)


def revenue_histogram(sales: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width revenue bins from min to max (last closed, empty kept) with counts and a
    Gaussian kernel density at each midpoint scaled by ``n * width`` to overlay the counts."""
    long = P.to_long(with_revenue(sales), ["revenue"])
    summary = P.value_summary(long)
    spec = summary.select(
        "column_name",
        F.when(F.col("max") > F.col("min"), F.col("min")).otherwise(F.col("min") - 0.5).alias("low"),
        F.lit(bins).alias("bins"),
        F.when(F.col("max") > F.col("min"), (F.col("max") - F.col("min")) / bins).otherwise(F.lit(1.0 / bins)).alias("width"),
        (F.col("max") == F.col("min")).alias("first_bin_only"),
    )
    hist = P.histogram(long, spec)
    points = hist.join(summary, "column_name").select(
        "column_name",
        F.col("bin").alias("point"),
        ((F.col("lower") + F.col("upper")) / 2).alias("x"),
        "n",
        F.when(F.col("std") > 0, F.col("std") * F.pow(F.col("n").cast("double"), -0.2)).alias("bandwidth"),
    )
    dens = P.kernel_density(long, points.where(F.col("bandwidth").isNotNull()))
    out = hist.join(dens.withColumnRenamed("point", "bin"), ["column_name", "bin"], "left").join(summary, "column_name")
    return out.select(
        "bin",
        "lower",
        "upper",
        "count",
        (F.col("density") * F.col("n") * (F.col("upper") - F.col("lower"))).alias("density"),
    )


def approx_revenue_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate revenue quartiles per region (each an actual revenue value)."""
    long = with_revenue(sales).where(F.col("region").isNotNull() & F.col("revenue").isNotNull())
    long = long.select("region", F.col("revenue").alias("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("region").agg(q.alias("_q")).select(
        "region", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    )


def profile(sales: DataFrame) -> DataFrame:
    """Shape, summary statistics, missing values, revenue histogram with density and
    correlations, stacked as ``section, column, statistic, value``."""
    df = with_revenue(sales)
    shape = df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("shape").alias("section"), F.lit("*").alias("column"),
        F.inline(F.array(
            F.struct(F.lit("rows").alias("statistic"), F.col("rows").cast("double").alias("value")),
            F.struct(F.lit("columns").alias("statistic"), F.lit(float(len(df.columns))).alias("value")),
        )),
    )
    schema = P.schema_profile(df).select(
        F.lit("schema").alias("section"), F.col("column_name").alias("column"),
        F.concat(F.lit("non_null:"), "data_type").alias("statistic"), F.col("non_null_count").cast("double").alias("value"),
    )
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    summary = P.describe(df, NUMERIC).select(
        F.lit("summary").alias("section"), F.col("column_name").alias("column"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])),
    )
    nulls = P.null_counts(df).select(
        F.lit("missing").alias("section"), F.col("column_name").alias("column"),
        F.lit("missing").alias("statistic"), F.col("missing").cast("double").alias("value"),
    )
    hist = revenue_histogram(sales).select(
        F.lit("histogram").alias("section"), F.lit("revenue").alias("column"),
        F.inline(F.array(
            F.struct(F.format_string("bin_%02d_lower", "bin").alias("statistic"), F.col("lower").alias("value")),
            F.struct(F.format_string("bin_%02d_count", "bin").alias("statistic"), F.col("count").cast("double").alias("value")),
            F.struct(F.format_string("bin_%02d_density", "bin").alias("statistic"), F.col("density").alias("value")),
        )),
    )
    corr = P.correlation(df, NUMERIC).select(
        F.lit("correlation").alias("section"), F.col("col_x").alias("column"),
        F.col("col_y").alias("statistic"), F.col("corr").alias("value"),
    )
    return P.stack_profile(shape, schema, summary, nulls, hist, corr)


# ---------------------------------------------------------------- jobs


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_sales")


def revenue_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_product(_sales(spark, root))


def revenue_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_region(_sales(spark, root))


def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue(_sales(spark, root))


def region_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return region_trend(_sales(spark, root))


def revenue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_forecast(_sales(spark, root))


def date_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return date_summary(_sales(spark, root))


def kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return kpis(_sales(spark, root))


def insights_job(spark: SparkSession, root: str) -> DataFrame:
    return insights(_sales(spark, root))


def revenue_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_histogram(_sales(spark, root))


def approx_revenue_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_revenue_quantiles(_sales(spark, root))


def profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profile(_sales(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_REV = "units_sold * unit_price"

REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, CAST(COALESCE(SUM({_REV}), 0) AS BIGINT) AS revenue FROM retail_sales
WHERE product IS NOT NULL GROUP BY product ORDER BY revenue DESC, product
"""

REVENUE_BY_REGION_SQL = f"""
SELECT region, CAST(COALESCE(SUM({_REV}), 0) AS BIGINT) AS revenue FROM retail_sales
WHERE region IS NOT NULL GROUP BY region ORDER BY revenue DESC, region
"""

DAILY_REVENUE_SQL = f"""
SELECT date, CAST(COALESCE(SUM({_REV}), 0) AS BIGINT) AS revenue FROM retail_sales GROUP BY date
"""

REGION_TREND_SQL = f"""
SELECT date, region, CAST(COALESCE(SUM({_REV}), 0) AS BIGINT) AS revenue FROM retail_sales
WHERE region IS NOT NULL GROUP BY date, region
"""

KPIS_SQL = f"""
SELECT CAST(SUM({_REV}) AS BIGINT) AS total_revenue,
       CAST(SUM({_REV}) AS DOUBLE) / NULLIF(COUNT({_REV}), 0) AS avg_revenue,
       CAST(SUM(units_sold) AS BIGINT) AS total_units,
       CAST(SUM(unit_price) AS DOUBLE) / NULLIF(COUNT(unit_price), 0) AS avg_unit_price,
       COUNT(*) AS orders
FROM retail_sales
"""

REVENUE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST({_REV} AS DOUBLE) AS value FROM retail_sales WHERE {_REV} IS NOT NULL),
s AS (SELECT COUNT(*) AS n, MIN(value) AS min, MAX(value) AS max, STDDEV_SAMP(value) AS std FROM v),
spec AS (SELECT n, std, CASE WHEN max > min THEN min ELSE min - 0.5 END AS low,
                CASE WHEN max > min THEN (max - min) / 30 ELSE 1.0 / 30 END AS width, max = min AS same FROM s),
guess AS (SELECT value, low, width, same, CAST(FLOOR((value - low) / width) AS INTEGER) + 1 AS g FROM v, spec),
binned AS (SELECT CASE WHEN same THEN 1 ELSE LEAST(GREATEST(
             CASE WHEN value < low + (g - 1) * width THEN g - 1 WHEN value >= low + g * width THEN g + 1 ELSE g END,
             1), 30) END AS bin FROM guess),
counts AS (SELECT bin, COUNT(*) AS count FROM binned GROUP BY bin),
bins AS (SELECT CAST(b AS INTEGER) AS bin, low + (b - 1) * width AS lower, low + b * width AS upper, n, std, width
         FROM spec, generate_series(1, 30) g(b)),
dens AS (SELECT bins.bin,
                SUM(EXP(-0.5 * POW(((lower + upper) / 2 - value) / (std * POW(n, -0.2)), 2)))
                  / (n * std * POW(n, -0.2) * SQRT(2 * PI())) AS d
         FROM bins, v WHERE std > 0 GROUP BY bins.bin, n, std)
SELECT bins.bin, lower, upper, COALESCE(count, 0) AS count, d * n * (upper - lower) AS density
FROM bins LEFT JOIN counts USING (bin) LEFT JOIN dens USING (bin)
"""

INSIGHTS_SQL = f"""
WITH r AS (SELECT region AS label, SUM({_REV}) AS revenue FROM retail_sales WHERE region IS NOT NULL GROUP BY 1),
p AS (SELECT product AS label, SUM({_REV}) AS revenue FROM retail_sales WHERE product IS NOT NULL GROUP BY 1),
d AS (SELECT date AS label, COALESCE(SUM({_REV}), 0) AS revenue FROM retail_sales GROUP BY 1),
tr AS (SELECT label, COALESCE(revenue, 0) AS revenue FROM r ORDER BY COALESCE(revenue, 0) DESC, label LIMIT 1),
tp AS (SELECT label, COALESCE(revenue, 0) AS revenue FROM p ORDER BY COALESCE(revenue, 0) DESC, label LIMIT 1),
td AS (SELECT label, revenue FROM d ORDER BY revenue DESC, label LIMIT 1)
SELECT tr.label AS top_region, CAST(tr.revenue AS BIGINT) AS top_region_revenue,
       tp.label AS top_product, CAST(tp.revenue AS BIGINT) AS top_product_revenue,
       (SELECT CAST(SUM({_REV}) AS DOUBLE) / NULLIF(COUNT({_REV}), 0) FROM retail_sales) AS avg_order_value,
       td.label AS peak_date, CAST(td.revenue AS BIGINT) AS peak_revenue
FROM tr, tp, td
"""

REVENUE_FORECAST_SQL = f"""
WITH t AS ({REGION_TREND_SQL}),
w AS (SELECT region, dayofweek(date) AS weekday, AVG(date - DATE '2000-01-01') AS x, AVG(revenue) AS y,
             REGR_SXY(revenue, date - DATE '2000-01-01') AS sxy, REGR_SXX(revenue, date - DATE '2000-01-01') AS sxx
      FROM t GROUP BY ALL),
r AS (SELECT region, SUM(sxy) / SUM(sxx) AS slope FROM w GROUP BY region HAVING COUNT(*) = 7 AND SUM(sxx) > 0),
d AS (SELECT CAST((SELECT MAX(date) FROM retail_sales) + CAST(i AS INTEGER) AS DATE) AS date FROM generate_series(1, 28) g(i))
SELECT region, date, y + slope * ((date - DATE '2000-01-01') - x) AS forecast
FROM r JOIN w USING (region) JOIN d ON dayofweek(d.date) = weekday
"""

DATE_SUMMARY_SQL = """
WITH s AS (SELECT epoch(date) AS s FROM retail_sales)
SELECT COUNT(s) AS count, make_timestamp(CAST(FLOOR(AVG(s)) AS BIGINT) * 1000000) AS mean,
       make_timestamp(CAST(MIN(s) AS BIGINT) * 1000000) AS min,
       make_timestamp(CAST(FLOOR(QUANTILE_CONT(s, 0.25)) AS BIGINT) * 1000000) AS q25,
       make_timestamp(CAST(FLOOR(QUANTILE_CONT(s, 0.5)) AS BIGINT) * 1000000) AS q50,
       make_timestamp(CAST(FLOOR(QUANTILE_CONT(s, 0.75)) AS BIGINT) * 1000000) AS q75,
       make_timestamp(CAST(MAX(s) AS BIGINT) * 1000000) AS max
FROM s
"""
