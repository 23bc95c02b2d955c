"""Rates, peaks and running totals on a location-by-day epidemic panel.

Inputs: ``epi_cases`` (location, continent, date, population, case
measures as doubles, death measures as text) and ``epi_vaccinations``
(location, date, doses as text, reported_at). Country rows have a
non-NULL continent; roll-up rows (World, continents, income groups) have
NULL. Text measures are read with ``whole_number``.

Running totals use ``running_sum`` bucketed by month, so one location with
many days never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.text import whole_number
from tabula.operators.cleaning import drop_copies
from tabula.operators.numbering import running_sum
from tabula.session import ensure_checkpoint_dir, output_path, source_key
from tabula.sources.tables import create_view, read_table, write_table
from tabula.sources.versioned import commit, read_current

CASES_SCHEMA = (
    "location STRING, continent STRING, date TIMESTAMP_NTZ, population DOUBLE, total_cases DOUBLE, "
    "new_cases DOUBLE, total_deaths STRING, new_deaths STRING"
)
VACCINATIONS_SCHEMA = "location STRING, date TIMESTAMP_NTZ, new_vaccinations STRING, reported_at TIMESTAMP_NTZ"


def _cases_once(cases: DataFrame) -> DataFrame:
    """Case rows without repeats (rows with the same location and date are copies)."""
    return drop_copies(cases, ["location", "date"])


def _pct(num, den):
    return F.try_divide(num.cast("double"), den.cast("double")) * 100


def countries(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("continent").isNotNull())


def country_rows(cases: DataFrame) -> DataFrame:
    """Country rows with the main measures, in location and date order."""
    return (
        _cases_once(countries(cases))
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def case_fatality(cases: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Deaths per hundred cases for locations matching ``pattern`` (``%`` wildcard, any case)."""
    rows = _cases_once(cases.where(F.col("location").ilike(pattern)))
    deaths = whole_number("total_deaths")
    return rows.select(
        "location",
        "date",
        "total_cases",
        deaths.alias("total_deaths"),
        _pct(deaths, F.col("total_cases")).alias("death_pct"),
    )


def population_share(cases: DataFrame) -> DataFrame:
    """Deaths and cases as a percentage of population on every row."""
    return _cases_once(cases).select(
        "location",
        "date",
        "population",
        "total_cases",
        _pct(whole_number("total_deaths"), F.col("population")).alias("deaths_pct"),
        _pct(F.col("total_cases"), F.col("population")).alias("infected_pct"),
    )


def peak_infection(cases: DataFrame) -> DataFrame:
    """Independent maxima per (location, population): cases, death share and case share."""
    return cases.groupBy("location", "population").agg(
        F.max("total_cases").alias("peak_cases"),
        F.max(_pct(whole_number("total_deaths"), F.col("population"))).alias("deaths_pct"),
        F.max(_pct(F.col("total_cases"), F.col("population"))).alias("infected_pct"),
    )


def deaths_by_location(rows: DataFrame) -> DataFrame:
    """Numeric maximum of cumulative deaths per location."""
    return rows.groupBy("location").agg(F.max(whole_number("total_deaths")).alias("total_death_count"))


def deaths_by_country(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per country (continent present), compared as numbers."""
    return deaths_by_location(countries(cases))


def deaths_by_rollup(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per roll-up location (World, continents, income groups)."""
    return deaths_by_location(cases.where(F.col("continent").isNull()))


def global_daily(cases: DataFrame) -> DataFrame:
    """Per date: sums of new cases and new deaths over countries, and deaths per hundred cases."""
    daily = (
        _cases_once(countries(cases))
        .groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum(whole_number("new_deaths")).alias("total_deaths"))
    )
    return daily.withColumn("death_pct", _pct(F.col("total_deaths"), F.col("total_cases")))


def global_totals(cases: DataFrame, per_day: bool = False) -> DataFrame:
    """Grand totals of new cases and deaths over countries and days (``per_day`` keeps the dates)."""
    if per_day:
        return global_daily(cases).drop("date")
    totals = (
        _cases_once(countries(cases))
        .agg(F.sum("new_cases").alias("total_cases"), F.sum(whole_number("new_deaths")).alias("total_deaths"))
    )
    return totals.withColumn("death_pct", _pct(F.col("total_deaths"), F.col("total_cases")))


def latest_reports(vaccinations: DataFrame) -> DataFrame:
    """One row per (location, date): the report with the latest ``reported_at``.

    A grouped ``max_by`` with partial aggregation, so a location with many
    reports is reduced before the shuffle. Order-independent and idempotent.
    """
    best = vaccinations.groupBy("location", "date").agg(
        F.max(F.struct("reported_at", "new_vaccinations")).alias("r")
    )
    return best.select("location", "date", "r.new_vaccinations", "r.reported_at")


def upsert_reports(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new reports into the current table by (location, date); later reports win."""
    merged = incoming if current is None else current.unionByName(incoming)
    return latest_reports(merged)


def vaccinations_joined(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country days present in both tables, with doses read as whole numbers."""
    v = latest_reports(vaccinations).select("location", "date", whole_number("new_vaccinations").alias("new_vaccinations"))
    c = _cases_once(countries(cases)).select("continent", "location", "date", "population")
    return c.join(v, ["location", "date"])


def rolling_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cumulative doses per country over days present in both tables (64-bit)."""
    joined = vaccinations_joined(cases, vaccinations)
    rolled = running_sum(
        joined, "new_vaccinations", by=["location"], order=["date"], bucket=F.date_trunc("month", "date"),
        name="rolling_vaccinations",
    )
    return rolled.select("continent", "location", "date", "population", "new_vaccinations", "rolling_vaccinations")


def percent_vaccinated(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cumulative doses per hundred people (doses, not people; not capped at 100)."""
    r = rolling_vaccinations(cases, vaccinations)
    return r.withColumn("vaccinated_pct", _pct(F.col("rolling_vaccinations"), F.col("population")))


def percent_vaccinated_staged(spark: SparkSession, cases: DataFrame, vaccinations: DataFrame,
                              view_name: str = "percent_population_vaccinated") -> DataFrame:
    """The vaccinated share through a staged table with whole-number decimal measures.

    The staged table (population rounded half up, doses as ``decimal(18,0)``,
    date as a timestamp) is checkpointed into the shared folder and
    published as a session view, then summed.
    """
    joined = vaccinations_joined(cases, vaccinations)
    staged = joined.select(
        "continent",
        "location",
        F.col("date").cast("timestamp_ntz").alias("date"),
        F.round("population").cast("decimal(18,0)").alias("population"),
        F.col("new_vaccinations").cast("decimal(18,0)").alias("new_vaccinations"),
    )
    ensure_checkpoint_dir(spark)
    staged = staged.checkpoint(eager=True)
    create_view(staged, view_name)
    rolled = running_sum(
        spark.table(view_name), "new_vaccinations", by=["location"], order=["date"],
        bucket=F.date_trunc("month", "date"), name="rolling_vaccinations",
    )
    return rolled.select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        F.col("rolling_vaccinations").cast("decimal(28,0)").alias("rolling_vaccinations"),
        _pct(F.col("rolling_vaccinations"), F.col("population")).alias("vaccinated_pct"),
    )


def panel(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every distinct case row, typed, with the day's current vaccination report (if any)."""
    v = latest_reports(vaccinations).select("location", "date", whole_number("new_vaccinations").alias("new_vaccinations"))
    c = _cases_once(cases)
    return c.join(v, ["location", "date"], "left").select(
        "location",
        "continent",
        "date",
        "population",
        "total_cases",
        "new_cases",
        whole_number("total_deaths").alias("total_deaths"),
        whole_number("new_deaths").alias("new_deaths"),
        "new_vaccinations",
    )


def unmatched_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Current vaccination reports whose (location, date) has no case row."""
    keys = cases.select("location", "date")
    return latest_reports(vaccinations).join(keys, ["location", "date"], "left_anti")


# ---------------------------------------------------------------- jobs


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "epi_cases")


def _vacc(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "epi_vaccinations")


def country_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return country_rows(_cases(spark, root))


def case_fatality_job(spark: SparkSession, root: str, pattern: str = "%republic%") -> DataFrame:
    return case_fatality(_cases(spark, root), pattern)


def population_share_job(spark: SparkSession, root: str) -> DataFrame:
    return population_share(_cases(spark, root))


def peak_infection_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_infection(_cases(spark, root))


def deaths_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return deaths_by_country(_cases(spark, root))


def deaths_by_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return deaths_by_rollup(_cases(spark, root))


def global_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return global_daily(_cases(spark, root))


def global_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return global_totals(_cases(spark, root))


def upsert_vaccinations(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Upsert reports into the current vaccinations table kept under ``root``.

    The current version (if any) and the incoming reports are merged by
    (location, date), latest report winning, and committed as a new
    version. Reapplying the same reports, or applying them in another
    order, yields the same table.
    """
    merged = upsert_reports(read_current(spark, root), incoming.select(*latest_reports(incoming).columns))
    return commit(merged, root)


def vaccinations_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the reports of ``root`` into the current table kept for that source."""
    current = output_path(spark, "epidemic", "vaccinations_current", source_key(root))
    return upsert_vaccinations(spark, _vacc(spark, root), current)


def rolling_vaccinations_job(spark: SparkSession, root: str) -> DataFrame:
    """Running dose totals, published as the view ``rolling_people_vaccinated`` with the tables as they are now."""
    result = rolling_vaccinations(_cases(spark, root), _vacc(spark, root))
    return create_view(result, "rolling_people_vaccinated")


def percent_vaccinated_job(spark: SparkSession, root: str) -> DataFrame:
    return percent_vaccinated(_cases(spark, root), _vacc(spark, root))


def percent_vaccinated_staged_job(spark: SparkSession, root: str) -> DataFrame:
    return percent_vaccinated_staged(spark, _cases(spark, root), _vacc(spark, root))


def panel_load(spark: SparkSession, cases_path: str, vaccinations_path: str, out: str) -> DataFrame:
    """Read both tables with declared types, write rejects and the typed panel, return the panel."""
    cases = spark.read.schema(CASES_SCHEMA).parquet(cases_path)
    vaccinations = spark.read.schema(VACCINATIONS_SCHEMA).parquet(vaccinations_path)
    write_table(unmatched_vaccinations(cases, vaccinations), f"{out}/rejected_vaccinations")
    return write_table(panel(cases, vaccinations), f"{out}/panel")


def panel_load_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_load(
        spark,
        f"{root.rstrip('/')}/epi_cases.parquet",
        f"{root.rstrip('/')}/epi_vaccinations.parquet",
        output_path(spark, "epidemic", "panel_load", source_key(root)),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _whole(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.0)?') THEN TRY_CAST(regexp_replace({col}, '\\.0$', '') AS BIGINT) END"


def _dpct(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100"


COUNTRY_ROWS_SQL = """
SELECT DISTINCT location, date, total_cases, new_cases, total_deaths, population
FROM (SELECT DISTINCT * FROM epi_cases) WHERE continent IS NOT NULL ORDER BY location, date
"""

CASE_FATALITY_SQL = f"""
SELECT location, date, total_cases, {_whole('total_deaths')} AS total_deaths,
       {_dpct(_whole('total_deaths'), 'total_cases')} AS death_pct
FROM (SELECT DISTINCT * FROM epi_cases) WHERE location ILIKE '%republic%'
"""

POPULATION_SHARE_SQL = f"""
SELECT location, date, population, total_cases,
       {_dpct(_whole('total_deaths'), 'population')} AS deaths_pct,
       {_dpct('total_cases', 'population')} AS infected_pct
FROM (SELECT DISTINCT * FROM epi_cases)
"""

PEAK_INFECTION_SQL = f"""
SELECT location, population, MAX(total_cases) AS peak_cases,
       MAX({_dpct(_whole('total_deaths'), 'population')}) AS deaths_pct,
       MAX({_dpct('total_cases', 'population')}) AS infected_pct
FROM epi_cases GROUP BY location, population
"""

DEATHS_BY_COUNTRY_SQL = f"""
SELECT location, MAX({_whole('total_deaths')}) AS total_death_count FROM epi_cases
WHERE continent IS NOT NULL GROUP BY location
"""

DEATHS_BY_ROLLUP_SQL = f"""
SELECT location, MAX({_whole('total_deaths')}) AS total_death_count FROM epi_cases
WHERE continent IS NULL GROUP BY location
"""

GLOBAL_DAILY_SQL = f"""
SELECT date, SUM(new_cases) AS total_cases, CAST(SUM({_whole('new_deaths')}) AS BIGINT) AS total_deaths,
       {_dpct(f"SUM({_whole('new_deaths')})", 'SUM(new_cases)')} AS death_pct
FROM (SELECT DISTINCT * FROM epi_cases) WHERE continent IS NOT NULL GROUP BY date
"""

GLOBAL_TOTALS_SQL = f"""
SELECT SUM(new_cases) AS total_cases, CAST(SUM({_whole('new_deaths')}) AS BIGINT) AS total_deaths,
       {_dpct(f"SUM({_whole('new_deaths')})", 'SUM(new_cases)')} AS death_pct
FROM (SELECT DISTINCT * FROM epi_cases) WHERE continent IS NOT NULL
"""

VACCINATIONS_LATEST_SQL = """
SELECT location, date, new_vaccinations, reported_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location, date ORDER BY reported_at DESC, new_vaccinations DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM epi_vaccinations)) WHERE rn = 1
"""

_JOINED = f"""
v AS (SELECT location, date, {_whole('new_vaccinations')} AS new_vaccinations FROM ({VACCINATIONS_LATEST_SQL})),
c AS (SELECT DISTINCT continent, location, date, population FROM epi_cases WHERE continent IS NOT NULL),
j AS (SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
      FROM c JOIN v ON c.location = v.location AND c.date = v.date)"""

ROLLING_VACCINATIONS_SQL = "WITH" + _JOINED + """
SELECT continent, location, date, population, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS rolling_vaccinations
FROM j
"""

PERCENT_VACCINATED_SQL = f"""
SELECT *, {_dpct('rolling_vaccinations', 'population')} AS vaccinated_pct FROM ({ROLLING_VACCINATIONS_SQL})
"""

PERCENT_VACCINATED_STAGED_SQL = "WITH" + _JOINED + """,
s AS (SELECT continent, location, CAST(date AS TIMESTAMP) AS date, CAST(ROUND(population) AS DECIMAL(18, 0)) AS population,
             CAST(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations FROM j),
r AS (SELECT *, CAST(SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS DECIMAL(28, 0))
                AS rolling_vaccinations FROM s)
SELECT continent, location, date, population, new_vaccinations, rolling_vaccinations,
       CAST(rolling_vaccinations AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS vaccinated_pct
FROM r
"""

PANEL_LOAD_SQL = f"""
WITH v AS (SELECT location, date, {_whole('new_vaccinations')} AS new_vaccinations FROM ({VACCINATIONS_LATEST_SQL}))
SELECT c.location, c.continent, c.date, c.population, c.total_cases, c.new_cases,
       {_whole('c.total_deaths')} AS total_deaths, {_whole('c.new_deaths')} AS new_deaths, v.new_vaccinations
FROM (SELECT DISTINCT * FROM epi_cases) c LEFT JOIN v ON c.location = v.location AND c.date = v.date
"""
