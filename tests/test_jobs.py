"""Job steps: upserts in any order, the intake database, panel rejects and typed CSV loading."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tabula.plans import epidemic, prices, raw_orders
from tabula.sources.versioned import current_version, read_current
from tests.helpers import assert_same_rows


def test_upsert_is_order_independent_and_idempotent(spark, data_dir):
    reports = spark.read.parquet(f"{data_dir}/sf0.001/epi_vaccinations.parquet")
    first = reports.where(F.pmod(F.hash("location", "date", "reported_at"), F.lit(2)) == 0)
    second = reports.where(F.pmod(F.hash("location", "date", "reported_at"), F.lit(2)) == 1)
    a, b = tempfile.mkdtemp(prefix="upsert-a-"), tempfile.mkdtemp(prefix="upsert-b-")
    epidemic.upsert_vaccinations(spark, first, a)
    epidemic.upsert_vaccinations(spark, second, a)
    epidemic.upsert_vaccinations(spark, second, b)
    epidemic.upsert_vaccinations(spark, first, b)
    epidemic.upsert_vaccinations(spark, first, b)
    assert current_version(spark, a) == 2 and current_version(spark, b) == 3
    expected = epidemic.latest_reports(reports).collect()
    assert_same_rows(read_current(spark, a).collect(), expected)
    assert_same_rows(read_current(spark, b).collect(), expected)


def test_intake_declares_tables_and_writes_reports(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_orders.parquet")
    typed = raw_orders.intake(spark, raw, database="intake_test")
    tables = sorted(t.name for t in spark.catalog.listTables("intake_test"))
    assert tables == ["audit", "orders", "raw_orders", "report_daily_sales", "report_rows_to_review",
                      "report_sales_by_country", "report_top_customers", "report_total_revenue"]
    assert typed.count() == raw.count() == spark.table("intake_test.raw_orders").count()
    assert_same_rows(typed.collect(), raw_orders.clean_orders_repaired(raw).collect())
    again = raw_orders.intake(spark, raw, database="intake_test")
    assert again.count() == raw.count()


def test_panel_load_writes_rejects(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    panel = epidemic.panel_load(spark, f"{root}/epi_cases.parquet", f"{root}/epi_vaccinations.parquet", str(tmp_path))
    cases = spark.read.parquet(f"{root}/epi_cases.parquet")
    assert panel.count() == cases.select("location", "date").distinct().count()
    rejects = spark.read.parquet(f"{tmp_path}/rejected_vaccinations")
    keys = cases.select("location", "date")
    assert rejects.join(keys, ["location", "date"], "left_semi").count() == 0
    vacc_days = epidemic.latest_reports(spark.read.parquet(f"{root}/epi_vaccinations.parquet"))
    matched = panel.join(vacc_days.select("location", "date"), ["location", "date"], "left_semi").count()
    assert matched + rejects.count() == vacc_days.count()


def test_price_csv_round_trip(spark, data_dir, tmp_path):
    # Text with a comma and a quote is made up for the test, to check quoting.
    prices_df = spark.read.parquet(f"{data_dir}/sf0.001/asset_prices.parquet").unionByName(
        spark.createDataFrame([('X,"Y"', "2020-01-01", 1.0, float("nan"), None, 2.0, 3.0, 4.0)], prices.PRICE_SCHEMA))
    csv_dir = str(tmp_path / "csv")
    (prices_df.withColumnRenamed("market_cap", "market cap").write.option("header", True).option("escape", '"')
     .option("emptyValue", "").csv(csv_dir))
    loaded = prices.load_csv(spark, csv_dir, str(tmp_path / "typed"))
    expected = prices_df.withColumn("date", F.when(F.col("date") != "", F.col("date")))
    assert loaded.columns == prices_df.columns
    assert_same_rows(loaded.collect(), expected.collect())


def test_country_rows_come_in_order(spark, data_dir):
    rows = [(r["location"], r["date"]) for r in epidemic.country_rows_job(spark, f"{data_dir}/sf0.01").collect()]
    assert len(rows) > 100 and rows == sorted(rows)
