"""Corrections that reviewers logged for cleaned orders, and the tables that follow from them.

A correction names an order, one of its columns and the new text, which is
cleaned by the same rules as the column itself. The latest usable correction of
a column wins on every row with that order id, so neither the order in which
corrections arrive nor repeated ones change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.cleaning import join_totals
from tabula.plans.raw_orders import ORDER_DATE_FORMATS, clean_orders_repaired, column_rules, daily_sales, rows_to_review, sales_by_country
from tabula.session import output_path, source_key
from tabula.sources.tables import read_table, write_table


def judged_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each correction once, with its cleaned value under the column it names (``new_...``) and its ``problem``.

    ``problem`` is ``unknown field``, ``unknown order`` or ``unusable value``,
    and NULL for a correction that can be used.
    """
    rules = column_rules(ORDER_DATE_FORMATS)
    judged = corrections.dropDuplicates(["correction_id"]).withColumns(
        {f"new_{field}": F.when(F.col("field") == field, rule("value")) for field, rule in rules.items()})
    orders = raw.groupBy("order_id").agg(F.lit(True).alias("_known"))
    usable = F.coalesce(*[F.col(f"new_{field}").cast("string") for field in rules], F.lit("")) != ""
    problem = (
        F.when(~F.coalesce(F.col("field").isin(*rules), F.lit(False)), "unknown field")
        .when(F.col("_known").isNull(), "unknown order")
        .when(~usable, "unusable value")
    )
    return join_totals(judged, orders, ["order_id"], "left").withColumn("problem", problem).drop("_known")


def corrected_orders(raw: DataFrame, judged: DataFrame) -> DataFrame:
    """The cleaned orders with the latest usable correction of each column; no row is added or dropped."""
    fields = [*column_rules()]
    latest = judged.where(F.col("problem").isNull()).groupBy("order_id").agg(*[
        F.max(F.when(F.col("field") == field, F.struct("corrected_at", "correction_id", f"new_{field}")))[f"new_{field}"].alias(f"new_{field}")
        for field in fields])
    joined = join_totals(clean_orders_repaired(raw), latest, ["order_id"], "left")
    return joined.select("order_id", *[F.coalesce(f"new_{field}", field).alias(field) for field in fields])


def review(raw: DataFrame, corrections: DataFrame, folder: str) -> DataFrame:
    """Apply the corrections, write the results under ``folder`` in place of earlier ones and return the corrected orders.

    Written are ``rejected_corrections``, ``orders``, and from these
    ``sales_by_country`` (largest total first), ``daily_sales`` (by date) and
    ``rows_to_review``.
    """
    judged = write_table(judged_corrections(raw, corrections), f"{folder}/judged_corrections")
    write_table(judged.where(F.col("problem").isNotNull()).select(*corrections.columns, "problem"), f"{folder}/rejected_corrections")
    orders = write_table(corrected_orders(raw, judged), f"{folder}/orders")
    by_total = [F.col("total_sales").desc_nulls_last(), F.col("country").asc_nulls_first()]
    write_table(sales_by_country(orders).orderBy(*by_total), f"{folder}/sales_by_country")
    write_table(daily_sales(orders).orderBy("order_date"), f"{folder}/daily_sales")
    write_table(rows_to_review(orders), f"{folder}/rows_to_review")
    return orders


def review_job(spark: SparkSession, root: str) -> DataFrame:
    return review(read_table(spark, root, "raw_orders"), read_table(spark, root, "order_corrections"),
                  output_path(spark, "order_review", source_key(root)))
