"""Tables that are replaced by writing a new version, never overwritten in place.

Layout under ``root``: ``data/v=<n>/`` holds version ``n`` and
``commits/`` records each finished version. A version becomes visible only
after its commit record is written, so readers never see a half-written
table, and an upsert can read the current version while writing the next.
Single writer per table; earlier versions are kept for rollback.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/commits")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the latest committed version, or None for a new table (one small read)."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    row = commits.agg(F.max("v").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version, or None when nothing has been committed."""
    version = current_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{root}/data/v={version}")


def commit(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version, record the commit and return the new version."""
    spark = df.sparkSession
    version = (current_version(spark, root) or 0) + 1
    path = f"{root}/data/v={version}"
    df.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version,)], "v long").write.mode("append").parquet(f"{root}/commits")
    return spark.read.parquet(path)
