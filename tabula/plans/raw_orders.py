"""Audit, cleaning and reports for order rows typed in as text.

Input ``raw_orders``: ``order_id bigint`` and text columns ``customer_name,
email, order_date, amount, country``. Cleaning never drops a row: a value
that cannot be read becomes NULL and is reported by ``rows_to_review``.
Every step is a projection or a grouped aggregate, so a job is one or two
scans with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.dates import ORDER_DATE_FORMATS, parse_date_formats, parse_date_strict
from tabula.functions.text import clean_amount, clean_country, clean_email, clean_name, is_valid_amount
from tabula.operators.cleaning import join_totals
from tabula.session import output_path, run_id, source_key
from tabula.sources.tables import create_database, create_table, insert_rows, read_table, write_table

RAW_ORDERS_DDL = (
    "order_id BIGINT, customer_name STRING, email STRING, order_date STRING, amount STRING, country STRING"
)
CLEAN_ORDERS_DDL = (
    "order_id BIGINT, customer_name STRING, email STRING, order_date DATE, amount DECIMAL(10,2), country STRING"
)


def customer_key(raw: DataFrame) -> DataFrame:
    """``lower(trim(name)) | lower(trim(email))`` per row; NULL when either part is NULL."""
    return raw.select(
        "*",
        F.concat(F.lower(F.trim("customer_name")), F.lit("|"), F.lower(F.trim("email"))).alias("customer_key"),
    )


def order_count(raw: DataFrame) -> DataFrame:
    """``total_orders``: all rows, repeats included."""
    return raw.agg(F.count(F.lit(1)).alias("total_orders"))


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Order ids held by two or more rows, with the number of rows."""
    return raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= 2)


def unique_customers(raw: DataFrame) -> DataFrame:
    """Number of distinct normalised ``name|email`` customers."""
    return customer_key(raw).agg(F.count_distinct("customer_key").alias("unique_customers"))


def country_counts(raw: DataFrame, exact: bool = False) -> DataFrame:
    """Frequency of country spellings, merging values that differ only in case or accents.

    Grouping uses the ``UNICODE_CI_AI`` collation; each group is labelled
    with its smallest spelling in code-point order. ``exact=True`` keeps
    every spelling apart.
    """
    key = F.col("country") if exact else F.collate("country", "UNICODE_CI_AI")
    return raw.groupBy(key.alias("_key")).agg(
        F.min("country").alias("country"), F.count(F.lit(1)).alias("count")
    ).drop("_key")


def amount_status_label(amount: str = "amount"):
    """``Missing`` (NULL or empty), ``Valid`` (see ``is_valid_amount``) or ``Invalid``."""
    c = F.col(amount)
    return F.when(c.isNull() | (c == ""), "Missing").when(is_valid_amount(c), "Valid").otherwise("Invalid")


def amount_status(raw: DataFrame) -> DataFrame:
    """Count of valid, missing and invalid amounts."""
    return raw.groupBy(amount_status_label().alias("amount_status")).agg(F.count(F.lit(1)).alias("count"))


def unparsed_dates(raw: DataFrame) -> DataFrame:
    """Rows whose date text is not a strict ``yyyy-M-d`` calendar date."""
    return raw.where(parse_date_strict("order_date").isNull()).select("order_id", "order_date")


def audit(raw: DataFrame) -> DataFrame:
    """All audit figures in one long table ``metric, label, value``, from one grouped scan."""
    flagged = customer_key(raw).select(
        "order_id",
        "customer_key",
        amount_status_label().alias("_status"),
        parse_date_strict("order_date").isNull().alias("_unparsed"),
    )
    per_status = flagged.groupBy("_status").agg(F.count(F.lit(1)).alias("value"))
    ids = flagged.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.count_if("_unparsed").alias("unparsed_dates"),
    )
    dup = ids.agg(F.count_if(F.col("_rows") >= 2).alias("duplicate_ids"))
    scalar_rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("total_orders").alias("metric"), F.col("total_orders").alias("value")),
                F.struct(F.lit("unique_customers").alias("metric"), F.col("unique_customers").alias("value")),
                F.struct(F.lit("unparsed_dates").alias("metric"), F.col("unparsed_dates").alias("value")),
            )
        )
    ).select("metric", F.lit(None).cast("string").alias("label"), "value")
    dup_rows = dup.select(F.lit("duplicate_ids").alias("metric"), F.lit(None).cast("string").alias("label"),
                          F.col("duplicate_ids").alias("value"))
    status_rows = per_status.select(F.lit("amount_status").alias("metric"), F.col("_status").alias("label"), "value")
    return scalar_rows.unionByName(dup_rows).unionByName(status_rows)


def column_rules(date_formats: list[str] | None = None) -> dict[str, Callable[[str], Column]]:
    """How the text of each order column is cleaned and typed, in column order."""
    return {
        "customer_name": clean_name,
        "email": clean_email,
        "order_date": parse_date_strict if date_formats is None else lambda c: parse_date_formats(c, date_formats),
        "amount": clean_amount,
        "country": clean_country,
    }


def clean_orders(raw: DataFrame, date_formats: list[str] | None = None) -> DataFrame:
    """Typed, cleaned orders; one row per raw row.

    Name: trimmed, first letter upper case, rest lower case. Email: lower
    case when valid. Amount: exact decimal when valid. Date: strict
    ``yyyy-M-d``, or the first matching of ``date_formats`` when given.
    Country: known spellings mapped, the rest title-cased.
    """
    return raw.select("order_id", *[rule(c).alias(c) for c, rule in column_rules(date_formats).items()])


def repair_dates(
    raw: DataFrame,
    formats: list[str] | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Recover dates from several formats (first whole-text match wins), then apply overrides.

    ``overrides`` has ``order_id, order_date`` and replaces the parsed date
    of every row with that id. It is joined, not broadcast blindly, so a
    long correction list still works.
    """
    out = raw.select(
        "order_id",
        F.col("order_date").alias("order_date_raw"),
        parse_date_formats("order_date", formats or ORDER_DATE_FORMATS).alias("order_date"),
    )
    if overrides is not None:
        fixes = overrides.select("order_id", F.col("order_date").cast("date").alias("_fixed")).dropDuplicates(
            ["order_id"]
        )
        out = out.join(fixes, "order_id", "left").select(
            "order_id", "order_date_raw", F.coalesce("_fixed", "order_date").alias("order_date")
        )
    return out


def clean_orders_repaired(raw: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """``clean_orders`` with the order date taken from the fallback formats."""
    return clean_orders(raw, formats or ORDER_DATE_FORMATS)


def total_revenue(cleaned: DataFrame) -> DataFrame:
    """Sum of positive amounts."""
    return cleaned.where(F.col("amount") > 0).agg(F.sum("amount").alias("total_revenue"))


def sales_by_country(cleaned: DataFrame) -> DataFrame:
    """Orders (NULL amounts included) and sales (to 2 places) per country."""
    return cleaned.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_orders"), F.round(F.sum("amount"), 2).cast("decimal(20,2)").alias("total_sales")
    )


def top_customers(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (name, email) groups with the largest spend; NULL totals last.

    Equal totals are ordered by name and email so the result is stable.
    A sort with a limit runs as a distributed top-k.
    """
    spent = cleaned.groupBy("customer_name", "email").agg(F.sum("amount").alias("total_spent"))
    return spent.orderBy(
        F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc_nulls_first(), F.col("email").asc_nulls_first()
    ).limit(k)


def daily_sales(cleaned: DataFrame) -> DataFrame:
    """Orders and sales per order date over rows with an amount; NULL dates form one group."""
    return (
        cleaned.where(F.col("amount").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("amount").alias("total_sales"))
    )


def rows_to_review(cleaned: DataFrame) -> DataFrame:
    """Rows still missing an amount, email, date or name (an empty name is not missing)."""
    missing = F.col("amount").isNull() | F.col("email").isNull() | F.col("order_date").isNull() | F.col(
        "customer_name"
    ).isNull()
    return cleaned.where(missing)


def repeated_orders(cleaned: DataFrame) -> DataFrame:
    """Orders entered again under a new id: the id, the smallest id of an equal order, and the amount counted twice.

    Orders are equal when all other columns are, NULL included.
    """
    values = [c for c in cleaned.columns if c != "order_id"]
    rows = cleaned.select("order_id", F.struct(*values).alias("order"))
    first = rows.groupBy("order").agg(F.min("order_id").alias("first_order_id"), F.max("order_id").alias("_last"))
    again = first.where("first_order_id < _last").drop("_last")
    return join_totals(rows, again, ["order"]).where("order_id > first_order_id").select(
        "order_id", "first_order_id", "order.amount").distinct()


def approx_unique_customers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per cleaned country (HyperLogLog++)."""
    keyed = customer_key(raw).select(clean_country("country").alias("country"), "customer_key")
    return (
        keyed.where(F.col("customer_key").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("customer_key", rsd).alias("unique_customers"))
    )


REPORTS = {
    "total_revenue": total_revenue,
    "sales_by_country": sales_by_country,
    "top_customers": top_customers,
    "daily_sales": daily_sales,
    "rows_to_review": rows_to_review,
}


# ---------------------------------------------------------------- jobs


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_orders")


def order_count_job(spark: SparkSession, root: str) -> DataFrame:
    return order_count(_raw(spark, root))


def duplicate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_ids(_raw(spark, root))


def unique_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_customers(_raw(spark, root))


def country_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return country_counts(_raw(spark, root))


def amount_status_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_status(_raw(spark, root))


def unparsed_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return unparsed_dates(_raw(spark, root))


def audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audit(_raw(spark, root))


def repair_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return repair_dates(_raw(spark, root))


def clean_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw orders and write the typed table, replacing any earlier one."""
    path = output_path(spark, "raw_orders", "orders_clean", source_key(root))
    return write_table(clean_orders(_raw(spark, root)), path)


def total_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return total_revenue(clean_orders(_raw(spark, root)))


def sales_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_country(clean_orders(_raw(spark, root)))


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(clean_orders(_raw(spark, root)))


def daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(clean_orders(_raw(spark, root)))


def rows_to_review_job(spark: SparkSession, root: str) -> DataFrame:
    return rows_to_review(clean_orders(_raw(spark, root)))


def repeated_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_orders(clean_orders_repaired(_raw(spark, root)))


def approx_unique_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_unique_customers(_raw(spark, root))


def intake(spark: SparkSession, raw: DataFrame, database: str = "order_intake") -> DataFrame:
    """The whole intake: declare tables, load raw text, audit, clean and repair, report.

    The database is recreated at a fresh location in the shared folder on
    every run, so a rerun leaves the same tables. Returns the typed table.
    """
    location = output_path(spark, "catalog", f"{database}-{run_id()}")
    create_database(spark, database, location)
    create_table(spark, f"{database}.raw_orders", RAW_ORDERS_DDL)
    create_table(spark, f"{database}.orders", CLEAN_ORDERS_DDL)
    insert_rows(raw.select(*[c.split()[0] for c in RAW_ORDERS_DDL.split(", ")]), f"{database}.raw_orders")
    stored_raw = spark.table(f"{database}.raw_orders")
    audit(stored_raw).write.mode("overwrite").saveAsTable(f"{database}.audit")
    insert_rows(clean_orders_repaired(stored_raw), f"{database}.orders")
    typed = spark.table(f"{database}.orders")
    for name, report in REPORTS.items():
        report(typed).write.mode("overwrite").saveAsTable(f"{database}.report_{name}")
    return typed


def intake_job(spark: SparkSession, root: str) -> DataFrame:
    return intake(spark, _raw(spark, root), f"order_intake_{source_key(root)}")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _duck_date(col: str, fmt: str) -> str:
    """DuckDB text for a strict whole-text date parse in one of the order date formats."""
    sep = "-" if "-" in fmt else "/"
    parts = fmt.split(sep)
    shape = sep.join("[0-9]{4}" if p == "yyyy" else "[0-9]{1,2}" for p in parts)
    pos = {p[0]: i + 1 for i, p in enumerate(parts)}
    y, m, d = (f"split_part({col}, '{sep}', {pos[k]})" for k in ("y", "M", "d"))
    return (
        f"CASE WHEN regexp_full_match({col}, '{shape}') THEN TRY_CAST(printf('%s-%02d-%02d', {y}, "
        f"CAST({m} AS INTEGER), CAST({d} AS INTEGER)) AS DATE) END"
    )


_STRICT_DATE = _duck_date("order_date", "yyyy-M-d")
_ALL_DATES = "COALESCE(" + ", ".join(_duck_date("order_date", f) for f in ORDER_DATE_FORMATS) + ")"

def _cleaned_sql(date_expr: str) -> str:
    """DuckDB CTE ``cleaned`` with the given order date expression."""
    return f"""
cleaned AS (
  SELECT order_id,
    upper(substr(trim(customer_name, ' '), 1, 1)) || lower(substr(trim(customer_name, ' '), 2)) AS customer_name,
    CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
         THEN lower(trim(email, ' ')) END AS email,
    {date_expr} AS order_date,
    CASE WHEN regexp_full_match(amount, '[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST(amount AS DECIMAL(10, 2)) END AS amount,
    CASE WHEN lower(country) IN ('usa', 'us', 'u.s.a.', 'united states') THEN 'United States'
         WHEN lower(country) = 'canada' THEN 'Canada'
         WHEN lower(country) IN ('mexico', 'méxico') THEN 'Mexico'
         ELSE array_to_string(list_transform(string_split(lower(trim(country, ' ')), ' '),
                                             lambda w: upper(w[1]) || w[2:]), ' ')
    END AS country
  FROM raw_orders)"""


_CLEANED = _cleaned_sql(_STRICT_DATE)

ORDER_COUNT_SQL = "SELECT COUNT(*) AS total_orders FROM raw_orders"

DUPLICATE_IDS_SQL = "SELECT order_id, COUNT(*) AS count FROM raw_orders GROUP BY order_id HAVING COUNT(*) >= 2"

UNIQUE_CUSTOMERS_SQL = """
SELECT COUNT(DISTINCT lower(trim(customer_name, ' ')) || '|' || lower(trim(email, ' '))) AS unique_customers
FROM raw_orders
"""

COUNTRY_COUNTS_SQL = """
SELECT MIN(country) AS country, COUNT(*) AS count FROM raw_orders GROUP BY lower(strip_accents(country))
"""

_STATUS = """CASE WHEN amount IS NULL OR amount = '' THEN 'Missing'
     WHEN regexp_full_match(amount, '[0-9]+(\\.[0-9]{1,2})?') THEN 'Valid' ELSE 'Invalid' END"""

AMOUNT_STATUS_SQL = f"SELECT {_STATUS} AS amount_status, COUNT(*) AS count FROM raw_orders GROUP BY 1"

UNPARSED_DATES_SQL = f"SELECT order_id, order_date FROM raw_orders WHERE ({_STRICT_DATE}) IS NULL"

AUDIT_SQL = f"""
SELECT 'total_orders' AS metric, CAST(NULL AS VARCHAR) AS label, COUNT(*) AS value FROM raw_orders
UNION ALL SELECT 'duplicate_ids', NULL, COUNT(*) FROM ({DUPLICATE_IDS_SQL})
UNION ALL SELECT 'unique_customers', NULL, unique_customers FROM ({UNIQUE_CUSTOMERS_SQL})
UNION ALL SELECT 'amount_status', amount_status, count FROM ({AMOUNT_STATUS_SQL})
UNION ALL SELECT 'unparsed_dates', NULL, COUNT(*) FROM ({UNPARSED_DATES_SQL})
"""

CLEAN_ORDERS_SQL = "WITH" + _CLEANED + "\nSELECT * FROM cleaned"

REPAIR_DATES_SQL = f"SELECT order_id, order_date AS order_date_raw, {_ALL_DATES} AS order_date FROM raw_orders"

INTAKE_SQL = "WITH" + _cleaned_sql(_ALL_DATES) + "\nSELECT * FROM cleaned"

TOTAL_REVENUE_SQL = "WITH" + _CLEANED + """
SELECT CAST(SUM(amount) AS DECIMAL(20, 2)) AS total_revenue FROM cleaned WHERE amount > 0
"""

SALES_BY_COUNTRY_SQL = "WITH" + _CLEANED + """
SELECT country, COUNT(*) AS total_orders, CAST(ROUND(SUM(amount), 2) AS DECIMAL(20, 2)) AS total_sales
FROM cleaned GROUP BY country
"""

TOP_CUSTOMERS_SQL = "WITH" + _CLEANED + """
SELECT customer_name, email, CAST(SUM(amount) AS DECIMAL(20, 2)) AS total_spent
FROM cleaned GROUP BY customer_name, email
ORDER BY total_spent DESC NULLS LAST, customer_name NULLS FIRST, email NULLS FIRST LIMIT 5
"""

DAILY_SALES_SQL = "WITH" + _CLEANED + """
SELECT order_date, COUNT(*) AS num_orders, CAST(SUM(amount) AS DECIMAL(20, 2)) AS total_sales
FROM cleaned WHERE amount IS NOT NULL GROUP BY order_date
"""

ROWS_TO_REVIEW_SQL = "WITH" + _CLEANED + """
SELECT * FROM cleaned WHERE amount IS NULL OR email IS NULL OR order_date IS NULL OR customer_name IS NULL
"""

REPEATED_ORDERS_SQL = f"""
WITH c AS ({INTAKE_SQL}),
g AS (SELECT *, MIN(order_id) OVER (PARTITION BY customer_name, email, order_date, amount, country) AS first_order_id FROM c)
SELECT DISTINCT order_id, first_order_id, amount FROM g WHERE order_id > first_order_id
"""
