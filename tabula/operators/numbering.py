"""Order-dependent operators that stay distributed and skew-safe.

Spark evaluates a window without ``partitionBy`` in a single task, and a
window partitioned by a hot key puts that key's rows in one task. The
operators here give the same results while spreading the work:

* ``global_row_number`` numbers rows in a total order using a range
  shuffle (sampled on the full sort key, so a value held by a third of the
  rows is still split), a per-partition position, and a small table of
  per-partition offsets.
* ``ntile_from_position`` turns a position into an ``ntile`` bucket.
* ``running_sum`` and ``previous_in_order`` split each group into ordered
  buckets, work inside the buckets, and carry values across buckets through
  a summary or the first and last row of each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    num_partitions: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic. With ``total_name`` the row count is added
    as well. The offsets table has one row per range partition, so it is
    broadcast with a proven size bound.
    """
    spark = df.sparkSession
    order_cols = _cols(order)
    # Without an explicit count the range shuffle uses spark.sql.shuffle.partitions and adaptive
    # execution may merge small neighbouring ranges; merged ranges stay in order, so the numbering
    # below holds either way.
    ranged_input = df.repartitionByRange(num_partitions, *order_cols) if num_partitions else df.repartitionByRange(*order_cols)
    ranged = (
        ranged_input
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1))
    )
    # The range bounds come from a sample whose rows depend on shuffle arrival
    # order, so the numbered partitions are written once (reliable checkpoint
    # in the shared folder) and both the counts and the rows read that copy.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_count").over(before), F.lit(0)))
    if total_name:
        offsets = offsets.withColumn(total_name, F.sum("_count").over(Window.partitionBy()))
    offsets = offsets.drop("_count")
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local") + 1)
    return out.drop("_part", "_local", "_offset")


def running_total(df: DataFrame, order: Sequence[Column | str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to and with each one in ``order`` (a total order).

    As in ``global_row_number``, each range of rows is added up by itself and
    moved on by the sums of the ranges before it.
    """
    order_cols = _cols(order)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn(name, F.sum(amount).over(within)).join(F.broadcast(offsets), "_part")
    return summed.withColumn(name, F.col(name) + F.col("_offset")).drop("_part", "_offset")


def ntile_from_position(position: Column | str, total: Column | str, k: int) -> Column:
    """Bucket 1..k of a 1-based position among ``total`` rows, as ``ntile(k)`` assigns it.

    The first ``total mod k`` buckets hold one row more than the rest.
    """
    p = (F.col(position) if isinstance(position, str) else position) - 1
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    bucket = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(r + F.floor((p - big) / q) + 1)
    return bucket.cast("int")


def _materialised(df: DataFrame) -> DataFrame:
    """Write ``df`` once (reliable checkpoint) so that the row branch and the bucket-summary branch
    of a bucketed window read it instead of each recomputing its joins and shuffles."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def running_sum(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Cumulative sum of ``value`` per ``by`` group in ``order`` (unique within a group).

    ``bucket`` must be non-decreasing along ``order`` (for example the month
    of a date). The result is NULL until the group's first non-NULL value,
    as with an unframed SQL ``SUM() OVER (ORDER BY ...)``.
    """
    by = list(by)
    b = _materialised(df.withColumn("_bucket", bucket))
    within = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_local", F.sum(value).over(within))
    totals = b.groupBy(*by, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_prior", F.sum("_bucket_total").over(earlier)).drop("_bucket_total")
    out = b.join(totals, [*by, "_bucket"], "left")
    combined = F.when(
        F.col("_local").isNull() & F.col("_prior").isNull(), F.lit(None)
    ).otherwise(F.coalesce("_local", F.lit(0)) + F.coalesce("_prior", F.lit(0)))
    return out.withColumn(name, combined).drop("_bucket", "_local", "_prior")


def previous_in_order(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    name: str,
) -> DataFrame:
    """``lag(value)`` over ``by`` groups in ``order`` (a total order within a group).

    ``bucket`` must be non-decreasing along ``order``; groups are split into
    buckets so no single group lands in one task. The first row of a bucket
    takes the last value of the nearest earlier bucket of the same group,
    where no key of the group is NULL.
    """
    by = list(by)
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    b = _materialised(df.withColumn("_bucket", bucket).withColumns({
        "_prev": F.lag(value).over(within),
        "_first": F.row_number().over(within) == 1,
        "_last": F.lead(F.lit(True)).over(within).isNull(),
    }))
    # Only the ends of the buckets are compared across buckets: the row before a first one is the last of an earlier bucket.
    before = F.lag(value).over(Window.partitionBy(*by).orderBy("_bucket", *order))
    keyed = reduce(Column.__and__, [F.col(key).isNotNull() for key in by])
    firsts = b.where("_first OR _last").withColumn("_prev", F.when(keyed, before)).where("_first")
    out = b.where("NOT _first").unionByName(firsts)
    return out.withColumn(name, F.col("_prev")).drop("_bucket", "_prev", "_first", "_last")
