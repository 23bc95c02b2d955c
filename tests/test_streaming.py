"""Streaming jobs: files arrive in several drops, with re-sent and late rows, and the job is
stopped and restarted between drops; the final tables equal the batch results."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tabula.plans import epidemic, raw_orders
from tabula.streaming import monthly_sales, order_intake, vaccinations
from tests.helpers import assert_same_rows


def _drop(df, folder, n):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/drop={n}")


def test_monthly_sales_stream_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-orders-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    schema = monthly_sales.ORDERS_SCHEMA
    first = [(1, 1, dt.datetime(2023, 1, 5), "DELIVERED", Decimal("10.00")),
             (2, 1, dt.datetime(2023, 2, 5), "PENDING", None),
             (3, 2, None, "PENDING", Decimal("5.00"))]
    second = [(1, 1, dt.datetime(2023, 1, 5), "DELIVERED", Decimal("10.00")),  # re-sent
              (4, 3, dt.datetime(2023, 1, 30), "SHIPPED", Decimal("7.50")),  # late, earlier month
              (5, 3, dt.datetime(2023, 3, 1), "SHIPPED", Decimal("1.25"))]
    _drop(spark.createDataFrame(first, schema), src, 1)
    monthly_sales.run(spark, src, out, ck, glob="*.parquet")
    _drop(spark.createDataFrame(second, schema), src, 2)
    result = monthly_sales.run(spark, src, out, ck, glob="*.parquet")
    got = sorted((r.month, r.order_count, None if r.monthly_total is None else float(r.monthly_total))
                 for r in result.collect())
    assert got == [("2023-01", 2, 17.5), ("2023-02", 1, None), ("2023-03", 1, 1.25)]
    again = monthly_sales.run(spark, src, out, ck, glob="*.parquet")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.collect()))


def test_order_intake_stream_appends_each_row_once(spark, data_dir):
    base = tempfile.mkdtemp(prefix="stream-intake-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_orders.parquet")
    parts = raw.withColumn("_p", F.pmod(F.col("order_id"), F.lit(3)))
    for n in range(3):
        _drop(parts.where(F.col("_p") == n).drop("_p"), src, n)
        order_intake.run(spark, src, out, ck, glob="*.parquet", max_files_per_trigger=1)
    result = order_intake.run(spark, src, out, ck, glob="*.parquet")
    assert_same_rows(result.collect(), raw_orders.clean_orders(raw).collect())


def test_vaccination_stream_applies_late_and_revised_reports(spark):
    base = tempfile.mkdtemp(prefix="stream-vacc-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    schema = epidemic.VACCINATIONS_SCHEMA

    def day(d):
        return dt.datetime(2021, 1, d)

    first = [("A", day(1), "10", day(2)), ("A", day(3), "5.0", day(4)), ("B", day(1), "", day(2))]
    second = [("A", day(2), "7", day(30)),  # late report for an earlier day
              ("A", day(3), "6", day(31)),  # revision of day 3
              ("B", day(2), "4", day(3))]
    _drop(spark.createDataFrame(first, schema), src, 1)
    vaccinations.run(spark, src, out, ck, glob="*.parquet")
    _drop(spark.createDataFrame(second, schema), src, 2)
    result = vaccinations.run(spark, src, out, ck, glob="*.parquet")
    got = sorted((r.location, r.date.day, r.new_vaccinations, r.rolling_vaccinations) for r in result.collect())
    assert got == [("A", 1, 10, 10), ("A", 2, 7, 17), ("A", 3, 6, 23), ("B", 1, None, None), ("B", 2, 4, 4)]
    # An outdated report changes nothing, and an unreadable revision empties its day.
    third = [("A", day(1), "99", day(1)), ("B", day(2), "none", day(9))]
    _drop(spark.createDataFrame(third, schema), src, 3)
    result = vaccinations.run(spark, src, out, ck, glob="*.parquet")
    assert_same_rows(result.collect(), [("A", day(1), 10, 10), ("A", day(2), 7, 17), ("A", day(3), 6, 23),
                                        ("B", day(1), None, None), ("B", day(2), None, None)])


def test_vaccination_stream_over_drops_equals_batch(spark, data_dir):
    from pyspark.sql import Window

    from tabula.functions.text import whole_number
    from tabula.operators.numbering import running_sum

    base = tempfile.mkdtemp(prefix="stream-vacc-drops-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    reports = spark.read.parquet(f"{data_dir}/sf0.001/epi_vaccinations.parquet")
    ranked = reports.withColumn("_q", F.ntile(4).over(Window.orderBy("reported_at", "location", "date")))
    for q in range(1, 5):
        _drop(ranked.where(F.col("_q") == q).drop("_q"), src, q)
        result = vaccinations.run(spark, src, out, ck, glob="*.parquet")
    days = epidemic.latest_reports(reports).select(
        "location", "date", whole_number("new_vaccinations").alias("new_vaccinations"))
    expected = running_sum(days, "new_vaccinations", ["location"], ["date"], F.date_trunc("month", "date"),
                           "rolling_vaccinations")
    assert_same_rows(result.collect(), expected.select(*result.columns).collect())
