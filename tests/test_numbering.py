"""Distributed numbering and bucketed window operators against Spark's built-in windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabula.operators.numbering import global_row_number, ntile_from_position, previous_in_order, running_sum


def _random_rows(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        value = None if rnd.random() < 0.1 else rnd.choice([1, 1, 1, 2, 3, 5, 8, 13, 21])
        group = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)  # group 1 is a hot key
        rows.append((i, group, value, rnd.randint(0, 40)))
    return rows


def test_global_row_number_matches_row_number(spark):
    df = spark.createDataFrame(_random_rows(3000), "id long, g int, v int, d int")
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    got = global_row_number(df, order, name="pos", num_partitions=7, total_name="n").select("id", "pos", "n")
    expected = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"), F.lit(3000).alias("n"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_ntile_from_position_equals_builtin(spark):
    for n in [0, 1, 3, 4, 5, 7, 13, 101]:
        df = spark.range(n).withColumnRenamed("id", "k")
        numbered = global_row_number(df, [F.col("k")], name="pos", total_name="total", num_partitions=3)
        got = numbered.select("k", ntile_from_position("pos", "total", 4).alias("b"))
        expected = df.select("k", F.ntile(4).over(Window.orderBy("k")).alias("b"))
        assert sorted(got.collect()) == sorted(expected.collect())


def test_running_sum_matches_unframed_window(spark):
    df = spark.createDataFrame(_random_rows(2000), "id long, g int, v int, d int").dropDuplicates(["g", "d"])
    got = running_sum(df, "v", by=["g"], order=["d"], bucket=F.floor(F.col("d") / 10), name="r").select("g", "d", "r")
    expected = df.select("g", "d", F.sum("v").over(Window.partitionBy("g").orderBy("d")).alias("r"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_previous_in_order_matches_lag(spark):
    df = spark.createDataFrame(_random_rows(2000), "id long, g int, v int, d int")
    got = previous_in_order(df, "id", by=["g"], order=["d", "id"], bucket=F.floor(F.col("d") / 7), name="p")
    expected = df.select("id", F.lag("id").over(Window.partitionBy("g").orderBy("d", "id")).alias("p"))
    assert sorted(got.select("id", "p").collect()) == sorted(expected.collect())


def test_previous_in_order_with_missing_keys_and_values(spark):
    rows = [(1, "a", 1), (1, None, 2), (1, "c", 9), (1, "d", 30), (1, "e", None), (None, "f", 1), (None, "g", 2), (None, "h", 9), (2, "i", 3)]
    df = spark.createDataFrame(rows, "g int, v string, d int")
    got = previous_in_order(df, "v", by=["g"], order=["d"], bucket=F.floor(F.col("d") / 7), name="p")
    assert got.columns == ["g", "v", "d", "p"]
    expected = [(1, "a", 1, "e"), (1, None, 2, "a"), (1, "c", 9, None), (1, "d", 30, "c"), (1, "e", None, None),
                (None, "f", 1, None), (None, "g", 2, "f"), (None, "h", 9, None), (2, "i", 3, None)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    # Buckets are linked by their first and last rows; the rows themselves are not shuffled again for a join.
    plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
