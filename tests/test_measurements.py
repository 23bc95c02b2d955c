"""Weight bands of measurements, on made-up people and against the reference SQL."""

from __future__ import annotations

from tabula.plans import measurements
from tests.helpers import assert_matches_sql


def test_bands_and_messages(spark, tmp_path):
    rows = [(1, "Ann", 150, 65), (2, None, 150, 65), (3, "Bo", 0, 60), (4, None, 90, 0), (5, "Cy", None, 70), (6, "", 400, 60)]
    spark.createDataFrame(rows, "measurement_id long, name string, weight_lb int, height_in int").write.parquet(f"{tmp_path}/body_measurements.parquet")
    got = {r["measurement_id"]: (r["band"], r["message"]) for r in measurements.classify_job(spark, str(tmp_path)).collect()}
    invalid = ("invalid", "Enter valid input")
    assert got == {1: ("overweight", "Ann, you are overweight."), 2: ("overweight", None), 3: invalid, 4: invalid, 5: invalid,
                   6: ("morbidly obese", ", you are morbidly obese.")}


def test_whole_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_matches_sql(measurements.classify_job(spark, root), root, ["body_measurements"], measurements.CLASSIFY_SQL)
