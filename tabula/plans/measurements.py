"""Weight bands of the body measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabula.operators.banding import classify_bmi, score_bmi
from tabula.sources.tables import read_table


def classify_job(spark: SparkSession, root: str) -> DataFrame:
    """Body mass index, weight band and message of every measurement."""
    people = read_table(spark, root, "body_measurements")
    return classify_bmi(score_bmi(people)).select("measurement_id", "bmi", "band", "message")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CLASSIFY_SQL = """
WITH s AS (SELECT *, CAST(703 AS DOUBLE) * weight_lb / NULLIF(CAST(height_in AS DOUBLE) * height_in, 0) AS bmi
           FROM body_measurements),
b AS (SELECT *, CASE WHEN bmi IS NULL OR bmi <= 0 THEN 'invalid' WHEN bmi < 18.5 THEN 'underweight'
                     WHEN bmi <= 24.9 THEN 'normal weight' WHEN bmi < 29.9 THEN 'overweight'
                     WHEN bmi < 34.9 THEN 'obese' WHEN bmi < 39.9 THEN 'severely obese'
                     ELSE 'morbidly obese' END AS band FROM s)
SELECT measurement_id, bmi, band,
       CASE WHEN band = 'invalid' THEN 'Enter valid input' ELSE name || ', you are ' || band || '.' END AS message
FROM b
"""
