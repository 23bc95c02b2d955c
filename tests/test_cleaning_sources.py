"""Table rewrites, defaults, generated sales, manifests and CSV round trips on small tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabula.operators.cleaning import apply_defaults, drop_duplicate_rows, fill_from_group, update_from, update_where
from tabula.operators.profiling import line_series
from tabula.sources.tables import csv_scan, csv_sink, date_range, file_manifest, generate_sales


def test_update_where_keeps_type_and_rows(spark):
    df = spark.createDataFrame([(1, "Y"), (2, "n "), (3, None)], "id long, flag string")
    out = update_where(df, {"flag": F.lit("Yes")}, F.upper(F.rtrim("flag")) == "Y")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "Yes"), (2, "n "), (3, None)]
    assert out.dtypes == df.dtypes


def test_update_from_never_multiplies_rows(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, "keep")], "id long, k string, v string")
    src = spark.createDataFrame([("a", "x2"), ("a", "x1"), ("c", "z")], "k string, v string")
    out = update_from(df, src, ["k"], {"v": "v"})
    assert {r.id: (r.k, r.v) for r in out.collect()} == {1: ("a", "x1"), 2: ("b", None), 3: (None, "keep")}


def test_fill_from_group(spark):
    df = spark.createDataFrame([(1, "p", None), (2, "p", "B"), (3, "p", "A"), (4, None, None), (5, "q", None)],
                               "id long, g string, v string")
    got = {r.id: r.v for r in fill_from_group(df, "v", "g").collect()}
    assert got == {1: "A", 2: "B", 3: "A", 4: None, 5: None}


def test_defaults_and_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, float("nan")), (2, float("nan"))], "id long, x double")
    out = apply_defaults(df, {"x": F.lit(0.0), "status": F.lit("PENDING")})
    assert out.where(F.col("x").isNull()).count() == 2 and {r.status for r in out.collect()} == {"PENDING"}
    assert drop_duplicate_rows(df).count() == 2


def test_generate_sales_is_seeded_and_partition_independent(spark):
    a = generate_sales(spark, 5000, seed=42).collect()
    b = generate_sales(spark, 5000, seed=42).repartition(7).collect()
    c = generate_sales(spark, 5000, seed=7).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    df = generate_sales(spark, 5000)
    stats = df.agg(F.min("units_sold"), F.max("units_sold"), F.min("unit_price"), F.max("unit_price")).first()
    assert tuple(stats) == (10, 99, 20, 149)
    assert {r.region for r in df.select("region").distinct().collect()} == {"North", "South", "East", "West"}


def test_date_range_and_line_series(spark):
    days = date_range(spark, "2023-01-30", 3).collect()
    assert [str(r.date) for r in days] == ["2023-01-30", "2023-01-31", "2023-02-01"]
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 4.0), (1, "b", 1.0), (None, "a", 9.0)], "x int, h string, y double")
    assert sorted(tuple(r) for r in line_series(df, "x", "y", "h").collect()) == [(1, "a", 3.0), (1, "b", 1.0)]


def test_csv_round_trip_with_index(spark, tmp_path):
    # Made-up rows with a comma, a quote and an empty string.
    df = spark.createDataFrame([("b", 'say "hi", ok'), ("a", ""), ("c", None)], "k string, v string")
    csv_sink(df, str(tmp_path / "out"), index_name="index", order=["k"])
    back = csv_scan(spark, str(tmp_path / "out"), "index long, k string, v string").collect()
    assert sorted((r["index"], r.k, r.v) for r in back) == [(0, "a", None), (1, "b", 'say "hi", ok'), (2, "c", None)]


def test_file_manifest(spark, tmp_path):
    for name in ["a.pdf", "b.docx", "_hidden.txt"]:
        (tmp_path / name).write_text("x")
    rows = sorted((os.path.basename(r.path), r.name) for r in file_manifest(spark, str(tmp_path)).collect())
    assert rows == [("a.pdf", "a.pdf"), ("b.docx", "b.docx")]
