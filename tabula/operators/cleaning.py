"""Table rewrites: conditional updates, updates from another table, defaults and fills.

Each rewrite returns a new DataFrame with the same rows; nothing is
changed in place. Updates from another table first reduce it to one row
per key, so a rewrite never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_totals(rows: DataFrame, totals: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table grouped by ``on``, so that a key with very many rows can still be split.

    Spark splits a skewed join only where both sides are shuffled for it. A
    grouped table already lies by its key and would be joined as it lies;
    passing the keys through an expression gives it a shuffle of its own.
    """
    return rows.join(totals.withColumns({key: F.element_at(F.array(key), 1) for key in on}), list(on), how)


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """Set columns to new values on all rows or on rows where ``cond`` is true; types are kept."""
    types = dict(df.dtypes)
    updates = {
        name: (value if cond is None else F.when(cond, value).otherwise(F.col(name))).cast(types[name])
        for name, value in assignments.items()
    }
    return df.withColumns(updates)


def update_from(
    df: DataFrame, source: DataFrame, on: Sequence[str], assignments: Mapping[str, str], only_nulls: bool = False
) -> DataFrame:
    """Set ``df`` columns from ``source`` columns of the row with the same key.

    ``source`` is reduced to its smallest value per key and column first, so
    the row count of ``df`` never changes; rows without a match keep their
    value. ``only_nulls`` fills missing values only.
    """
    reduced = source.groupBy(*on).agg(*[F.min(src).alias(f"_new_{dst}") for dst, src in assignments.items()])
    joined = join_totals(df, reduced, on, "left")
    types = dict(df.dtypes)
    updates = {}
    for dst in assignments:
        new = F.col(f"_new_{dst}").cast(types[dst])
        updates[dst] = F.coalesce(F.col(dst), new) if only_nulls else F.coalesce(new, F.col(dst))
    return joined.withColumns(updates).select(*df.columns)


def fill_from_group(df: DataFrame, column: str, group: str) -> DataFrame:
    """Fill NULLs of ``column`` with the smallest non-NULL value of the same (non-NULL) ``group``."""
    donors = df.where(F.col(group).isNotNull() & F.col(column).isNotNull())
    return update_from(df, donors, [group], {column: column}, only_nulls=True)


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add columns that are absent with their default; columns present (even NULL) are kept."""
    return df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove repeated rows of a table whose rows with equal ``keys`` are copies of each other.

    For such tables this equals ``distinct()``, but Spark plans it as a
    grouped ``first`` per key, so only the columns a query uses are read
    and shuffled. Tables without that property need ``drop_duplicate_rows``.
    """
    return df.dropDuplicates(list(keys))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove full-row repeats (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()
