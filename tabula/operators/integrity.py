"""Integrity checks that report offending rows instead of rejecting writes.

Each check is one scan plus, where needed, one grouped aggregate or one
anti-join; results are small DataFrames of violations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """A per-row rule: ``violated`` is true on rows that break it (NULL means the row passes)."""

    column: str
    rule: str
    violated: Column


def not_null(column: str, rule: str = "not_null") -> RowRule:
    return RowRule(column, rule, F.col(column).isNull())


def max_length(column: str, limit: int, rule: str = "max_length") -> RowRule:
    """Length in characters (code points, spaces included) above ``limit``; NULL passes."""
    return RowRule(column, rule, F.length(column) > limit)


def check(column: str, violated: Column, rule: str = "check") -> RowRule:
    return RowRule(column, rule, violated)


def check_rows(df: DataFrame, table_name: str, row_id: str, rules: Sequence[RowRule]) -> DataFrame:
    """``table_name, row_id, column_name, rule`` for every rule a row breaks, in one scan."""
    hits = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(r.violated, F.lit(False)), F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule")))
                for r in rules
            ]
        )
    )
    return (
        df.select(F.col(row_id).alias("row_id"), F.explode(hits).alias("_h"))
        .select(F.lit(table_name).alias("table_name"), "row_id", "_h.column_name", "_h.rule")
    )


def check_unique(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by two or more rows (repeats counted), and the NULL key if present."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where((F.col("row_count") >= 2) | F.col(key).isNull())
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
    )


def check_unique_across(df: DataFrame, table_name: str, column: str, owner: str) -> DataFrame:
    """Non-NULL values of ``column`` held by two or more distinct ``owner`` values.

    Two grouped passes (distinct pairs, then a count), so a value shared by
    very many owners is counted with partial aggregation.
    """
    pairs = df.where(F.col(column).isNotNull()).select(column, owner).distinct()
    counts = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("key_column"),
        F.col(column).cast("string").alias("key_value"),
        "row_count",
    )


def holders_of_shared_values(df: DataFrame, column: str, owner: str) -> DataFrame:
    """Distinct ``owner`` values whose ``column`` value is also held by another owner."""
    pairs = df.where(F.col(column).isNotNull()).select(column, owner).distinct()
    shared = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("_owners")).where(F.col("_owners") >= 2)
    return pairs.join(shared.select(column), column, "left_semi").select(owner).distinct()


def check_foreign_key(
    child: DataFrame, child_table: str, child_id: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` value has no parent row (NULL references pass)."""
    # Left as it is read, repeated keys included: Spark can then split a frequent key over tasks.
    keys = parent.select(F.col(parent_key).alias(column))
    dangling = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return dangling.select(
        F.lit(child_table).alias("child_table"),
        F.col(child_id).alias("child_id"),
        F.lit(column).alias("column_name"),
        F.col(column).alias("missing_value"),
    )


def cascade_delete(
    parents: DataFrame,
    children: DataFrame,
    blockers: DataFrame,
    requested: DataFrame,
    key: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete requested parent keys with their children unless a blocker row references the key.

    Returns ``(outcome, surviving_parents, surviving_children)``; outcome
    has ``key, outcome ('deleted' or 'blocked'), items_removed``.
    """
    req = requested.select(key).distinct()
    blocked = req.join(blockers.select(key), key, "left_semi")
    deleted = req.join(blocked, key, "left_anti")
    removed = children.join(deleted, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("items_removed"))
    outcome = (
        req.join(blocked.withColumn("_blocked", F.lit(True)), key, "left")
        .join(removed, key, "left")
        .select(
            key,
            F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome"),
            F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce("items_removed", F.lit(0))).cast("bigint").alias("items_removed"),
        )
    )
    return outcome, parents.join(deleted, key, "left_anti"), children.join(deleted, key, "left_anti")
