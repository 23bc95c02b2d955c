"""Tables stored as folders of part files, outputs of several sources, and text that CSV must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabula.operators import profiling, routing
from tabula.plans import housing, raw_orders
from tabula.sources.tables import csv_scan, csv_sink
from tabula.streaming import monthly_sales, order_intake, vaccinations
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(("job", "table"), [
    (monthly_sales.job, "shop_orders"), (order_intake.job, "raw_orders"), (vaccinations.job, "epi_vaccinations")])
def test_streams_read_folders_of_parts(spark, data_dir, tmp_path, job, table):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    expected = job(spark, source).collect()
    assert expected
    assert_same_rows(job(spark, str(tmp_path)).collect(), expected)
    assert_same_rows(job(spark, str(tmp_path)).collect(), expected)  # resumes


@pytest.mark.parametrize(("job", "table"), [
    (raw_orders.clean_orders_job, "raw_orders"), (raw_orders.intake_job, "raw_orders"), (housing.clean_job, "property_sales")])
def test_results_outlive_a_run_for_another_source(spark, data_dir, tmp_path, job, table):
    few = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").limit(20)
    few.write.parquet(f"{tmp_path}/{table}.parquet")
    first = job(spark, str(tmp_path))
    job(spark, f"{data_dir}/sf0.001")
    assert first.select(F.count(F.lit(1)), F.max(first.columns[0])).first()[0] == 20


def test_csv_keeps_text(spark, tmp_path):
    texts = [" outer spaces ", "line\nbreak", 'a "quoted" word', "comma, too", "é"]
    csv_sink(spark.createDataFrame(list(enumerate(texts)), "n int, title string"), f"{tmp_path}/csv")
    assert [r["title"] for r in csv_scan(spark, f"{tmp_path}/csv", "n int, title string").orderBy("n").collect()] == texts


def test_quantiles_of_a_half_constant_column(spark):
    import numpy as np

    values = [5.0] * 500 + [float(i) for i in range(500)]
    frame = spark.createDataFrame([("v", v) for v in values], "column_name string, value double")
    for partitions in (1, 7):
        got = profiling.exact_quantiles(frame.repartition(partitions), [0.25, 0.5, 0.75]).collect()
        assert {r["prob"]: r["value"] for r in got} == {p: np.quantile(values, p) for p in (0.25, 0.5, 0.75)}


def test_files_without_a_folder_stay(spark):
    files = spark.createDataFrame([("1", None, "a.pdf"), ("2", "d", "a.pdf"), ("3", "d", "a.none")], "path string, dir string, name string")
    found = routing.route_files(files, spark.createDataFrame([], "path string")).orderBy("path").collect()
    assert [(r["action"], r["target"] is None) for r in found] == [("stay", True), ("move", False), ("stay", True)]
