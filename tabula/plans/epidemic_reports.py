"""Reports that draw the epidemic panel together: weekly incidence and a summary of every country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.text import whole_number
from tabula.operators.cleaning import drop_copies
from tabula.plans.epidemic import (
    _pct,
    _whole,
    countries,
    deaths_by_rollup,
    global_daily,
    peak_infection,
    vaccinations_joined,
)
from tabula.session import output_path, source_key
from tabula.sources.tables import read_table, write_table


def weekly_incidence(cases: DataFrame) -> DataFrame:
    """New cases of the last seven days per 100,000 people for each country and day, with the change from the week before.

    Absent days add nothing. The days of a country are handled by month, each
    with the 13 days before it, so a long history is spread over tasks.
    """
    once = drop_copies(countries(cases), ["location", "date"]).select("location", "date", "population", "new_cases")
    month = F.trunc(F.col("date").cast("date"), "month")
    rows = once.withColumns({"day": F.unix_date(F.col("date").cast("date")), "month": month})
    later = F.trunc(F.date_add(F.col("date").cast("date"), 13), "month")
    rows = rows.withColumn("part", F.explode(F.array_distinct(F.array("month", later))))
    days = Window.partitionBy("location", "part").orderBy("day")
    rows = rows.withColumns({
        "cases_7d": F.sum("new_cases").over(days.rangeBetween(-6, 0)),
        "previous": F.sum("new_cases").over(days.rangeBetween(-13, -7)),
    }).where("part = month")
    change = F.when(F.col("previous") > 0, (F.col("cases_7d") - F.col("previous")) / F.col("previous") * 100)
    return rows.select(
        "location", "date", "cases_7d", (F.try_divide("cases_7d", "population") * 100_000).alias("incidence"), change.alias("change_pct"))


def country_summary(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country with its latest population, peaks, doses and the shares that follow, most deaths first."""
    rows = countries(cases)
    known = F.when(F.col("population").isNotNull(), F.col("date"))
    peaks = rows.groupBy("location").agg(
        F.max_by("continent", "date").alias("continent"), F.max("date").alias("last_date"),
        F.max_by("population", known).alias("population"), F.max("total_cases").alias("peak_cases"),
        F.max(whole_number("total_deaths")).alias("total_death_count"))
    # The running total on a country's last day is the sum of all its days.
    doses = vaccinations_joined(cases, vaccinations).groupBy("location").agg(F.sum("new_vaccinations").alias("doses"))
    return peaks.join(doses, "location", "left").select(
        "location", "continent", "last_date", "population", "peak_cases", "total_death_count",
        _pct(F.col("total_death_count"), F.col("peak_cases")).alias("death_pct"),
        _pct(F.col("peak_cases"), F.col("population")).alias("infected_pct"),
        "doses", _pct(F.col("doses"), F.col("population")).alias("vaccinated_pct"),
    ).orderBy(F.col("total_death_count").desc_nulls_last(), "location")


def country_report(cases: DataFrame, vaccinations: DataFrame, folder: str) -> DataFrame:
    """Write the panel's reports in reading order under ``folder``, in place of earlier ones, and return the country summary.

    Written are ``country_rows`` (all columns, by location and date),
    ``peak_infection`` (largest share of deaths first), ``rollup_deaths``
    (most deaths first) and ``global_daily`` (by date).
    """
    by_day = drop_copies(countries(cases), ["location", "date"]).orderBy("location", "date")
    write_table(by_day, f"{folder}/country_rows")
    write_table(peak_infection(cases).orderBy(F.col("deaths_pct").desc_nulls_last(), "location", "population"), f"{folder}/peak_infection")
    write_table(deaths_by_rollup(cases).orderBy(F.col("total_death_count").desc_nulls_last(), "location"), f"{folder}/rollup_deaths")
    write_table(global_daily(cases).orderBy("date"), f"{folder}/global_daily")
    return country_summary(cases, vaccinations)


# ---------------------------------------------------------------- jobs


def weekly_incidence_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_incidence(read_table(spark, root, "epi_cases"))


def country_report_job(spark: SparkSession, root: str) -> DataFrame:
    return country_report(read_table(spark, root, "epi_cases"), read_table(spark, root, "epi_vaccinations"),
                          output_path(spark, "epidemic", "country_report", source_key(root)))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

WEEKLY_INCIDENCE_SQL = """
WITH c AS (SELECT DISTINCT * FROM epi_cases WHERE continent IS NOT NULL),
s AS (SELECT location, date, population,
             SUM(new_cases) OVER (w RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS cases_7d,
             SUM(new_cases) OVER (w RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS previous
      FROM c WINDOW w AS (PARTITION BY location ORDER BY date))
SELECT location, date, cases_7d, cases_7d / NULLIF(population, 0) * 100000 AS incidence,
       CASE WHEN previous > 0 THEN (cases_7d - previous) / previous * 100 END AS change_pct
FROM s
"""

COUNTRY_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM epi_cases WHERE continent IS NOT NULL),
r AS (SELECT location, date, ARG_MAX(new_vaccinations, reported_at) AS n FROM epi_vaccinations GROUP BY ALL),
d AS (SELECT location, CAST(SUM({_whole('n')}) AS BIGINT) AS doses FROM r SEMI JOIN c USING (location, date) GROUP BY location),
s AS (SELECT location, ARG_MAX(continent, date) AS continent, MAX(date) AS last_date,
             ARG_MAX(population, date) FILTER (population IS NOT NULL) AS population,
             MAX(total_cases) AS peak_cases, MAX({_whole('total_deaths')}) AS total_death_count FROM c GROUP BY location)
SELECT location, continent, last_date, population, peak_cases, total_death_count,
       total_death_count / NULLIF(peak_cases, 0) * 100 AS death_pct, peak_cases / NULLIF(population, 0) * 100 AS infected_pct,
       doses, doses / NULLIF(population, 0) * 100 AS vaccinated_pct
FROM s LEFT JOIN d USING (location) ORDER BY total_death_count DESC NULLS LAST, location
"""
