"""Baskets, forecasts, price answers, volume periods, city prices and reviewed orders against pandas, NumPy or plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabula.operators import cleaning, profiling
from tabula.plans import housing, order_review, prices, retail, shop, shop_reports
from tests.helpers import assert_same_rows


def test_bought_together_equals_counting_pairs(spark):
    rng = random.Random(1)
    lines = [(i, o, 17 if rng.random() < 0.3 else rng.randrange(12) or None) for i, o in enumerate(rng.choices(range(150), k=700))]
    lines += lines[:20] + [(9000 + p, 999, p) for p in range(100, 160)]  # repeated rows, and one very large order
    baskets = {}
    for _, order, product in lines:
        if product is not None:
            baskets.setdefault(order, set()).add(product)
    single = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    expected = [(a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in both.items()]
    items = spark.createDataFrame(lines, "order_item_id long, order_id long, product_id long")
    assert_same_rows(shop_reports.bought_together(items).collect(), expected)
    assert shop_reports.bought_together(items.where("false")).isEmpty()


def test_forecast_equals_least_squares(spark):
    rng = np.random.default_rng(2)
    start = dt.date(2023, 1, 4)
    rows = []
    for region, days in {"all": range(0, 90), "gaps": [*range(0, 20, 2), *range(31, 60, 3)], "week": range(7), "no Friday": None, None: range(30)}.items():
        days = days if days is not None else [d for d in range(60) if (start + dt.timedelta(d)).weekday() != 4]
        rows += [(start + dt.timedelta(d), region, int(rng.integers(10, 99)), int(rng.integers(20, 149)) if d else None) for d in days for _ in range(2)]
    rows.append((start + dt.timedelta(100), None, 1, 1))  # the latest date counts, whatever its region
    sales = spark.createDataFrame(rows, "date date, region string, units_sold long, unit_price long")
    expected = []
    for region in ("all", "gaps"):
        revenue = {}
        for day, name, units, price in rows:
            if name == region:
                revenue[day] = revenue.get(day, 0) + units * (price or 0)
        design = lambda days: np.array([[(d - start).days, *(d.weekday() == w for w in range(7))] for d in days], float)
        fitted = np.linalg.lstsq(design(revenue), np.array([*revenue.values()], float), rcond=None)[0]
        ahead = [start + dt.timedelta(101 + i) for i in range(28)]
        expected += [(region, d, float(f)) for d, f in zip(ahead, design(ahead) @ fitted)]
    found = retail.revenue_forecast(sales).collect()
    key = lambda r: (r[0], r[1])
    assert [key(r) for r in sorted(found, key=key)] == [key(r) for r in expected]
    assert np.allclose([r[2] for r in sorted(found, key=key)], [r[2] for r in expected], rtol=1e-8)
    assert retail.revenue_forecast(sales.where("false")).isEmpty()


@pytest.mark.parametrize("days", [[], [5], [0, 1], [0, 3, 3, 3, 10, 11, None], [-3, -1, 0, 0]])
def test_date_summary_equals_pandas(spark, days):
    dates = [None if d is None else dt.date(1970, 1, 5) + dt.timedelta(d) for d in days]
    row = retail.date_summary(spark.createDataFrame([(d,) for d in dates], "date date")).first()
    present = pd.Series([pd.Timestamp(d) for d in dates if d], dtype="datetime64[ns]")
    expected = [present.mean(), present.min(), *present.quantile([0.25, 0.5, 0.75]), present.max()] if len(present) else [None] * 6
    assert row["count"] == len(present)
    assert list(row)[1:] == [e if e is None else e.floor("s").to_pydatetime() for e in expected]


def _days(symbol, closes, volumes, start="2022-12-20"):
    first = dt.datetime.fromisoformat(start)
    return [(symbol, str(first + dt.timedelta(i)), None, None, None, c, v, None) for i, (c, v) in enumerate(zip(closes, volumes))]


def test_market_answers_equal_numpy(spark):
    rng = np.random.default_rng(3)
    closes, volumes = rng.normal(100, 5, 40).tolist(), rng.normal(1000, 90, 40).tolist()
    closes[0], closes[7], volumes[3] = None, float("nan"), None
    rows = _days("A", closes, volumes) + _days("still", [5.0] * 4, [1.0, 2.0, 3.0, 4.0]) + _days("one", [7.0], [1.0])
    rows += _days("none", [None, None], [1.0, 2.0]) + _days("zero", [0.0, 2.0], [3.0, 3.0])
    found = {r["symbol"]: r for r in prices.market_answers(spark.createDataFrame(rows, prices.PRICE_SCHEMA)).collect()}
    assert found.keys() == {"A", "still", "one", "zero"}
    frame = pd.DataFrame({"x": range(40), "c": closes, "v": volumes}).astype(float)
    closed, both = frame.dropna(subset="c"), frame.dropna()
    a = found["A"]
    assert np.isclose(a["trend_per_day"], np.polyfit(closed.x, closed.c, 1)[0])
    assert np.isclose(a["volume_corr"], np.corrcoef(both.c, both.v)[0, 1])
    assert (a["first_close"], a["last_close"]) == (closed.c.iloc[0], closed.c.iloc[-1])
    assert (a["first_date"], a["last_date"]) == (dt.datetime(2022, 12, 21), dt.datetime(2023, 1, 28))
    assert np.isclose(a["change_pct"], (closed.c.iloc[-1] / closed.c.iloc[0] - 1) * 100)
    assert (found["still"]["trend_per_day"], found["still"]["volume_corr"], found["still"]["change_pct"]) == (0, None, 0)
    assert (found["one"]["trend_per_day"], found["one"]["volume_corr"]) == (None, None)
    assert (found["zero"]["change_pct"], found["zero"]["trend_per_day"], found["zero"]["volume_corr"]) == (None, 2, None)


def test_unusual_volume_periods_cross_the_year(spark):
    volumes = [10.0, 11.0] * 4 + [None, 99.0, 98.0, 99.0, None, 97.0, 96.0, 10.0, 95.0, -50.0, -60.0] + [11.0, 10.0] * 12
    rows = _days("A", [1.0] * len(volumes), volumes) + _days("flat", [1.0] * 9, [5.0] * 8 + [6.0])
    found = prices.unusual_volume_periods(spark.createDataFrame(rows, prices.PRICE_SCHEMA)).collect()
    day = lambda i: dt.datetime(2022, 12, 20) + dt.timedelta(i)
    assert_same_rows(found, [("A", day(9), day(14), "high", 5, 97.8), ("A", day(16), day(16), "high", 1, 95.0),
                             ("A", day(17), day(18), "low", 2, -55.0), ("flat", day(8), day(8), "high", 1, 6.0)])


def test_group_quantiles_equal_pandas_with_a_large_group_and_a_frequent_value(spark):
    rng = np.random.default_rng(4)
    frame = pd.DataFrame({"g": rng.choice(["big", *map(str, range(40))], 4000, p=[0.4, *[0.015] * 40]), "v": rng.normal(size=4000).round(2)})
    frame.loc[rng.random(4000) < 0.5, "v"] = 0.25
    table = spark.createDataFrame(frame).unionByName(spark.createDataFrame([("one", 3.0), ("big", None), ("big", float("nan")), (None, 1.0)], "g string, v double"))
    found = profiling.group_quantiles(table, ["g"], "v", {"q1": 0.25, "mid": 0.5, "top": 1.0}).collect()
    expected = [(g, len(v), v.quantile(0.25), v.median(), v.max()) for g, v in frame.groupby("g")["v"]] + [("one", 1, 3.0, 3.0, 3.0)]
    assert_same_rows(found, expected)


def test_city_prices_equal_pandas(spark, data_dir):
    sales = spark.read.parquet(f"{data_dir}/sf0.01/property_sales.parquet")
    sales = sales.selectExpr("* except (property_address)", "CASE WHEN unique_id % 3 = 0 THEN '1 A ST,  OAKTOWN ' ELSE property_address END property_address")
    cleaned = housing.clean(sales, dedupe=True).toPandas()
    cleaned["city"] = cleaned["property_city"].str.strip(" ")
    cleaned = cleaned[cleaned["city"].notna() & (cleaned["city"] != "") & cleaned["sale_price"].notna()]
    cleaned["year"] = pd.to_datetime(cleaned["sale_date_converted"]).dt.year
    grouped = cleaned.assign(p=cleaned["sale_price"].astype(float)).groupby(["city", "year"])["p"].agg(["size", "median"]).reset_index()
    before = grouped.groupby("city")["median"].shift()
    change = (grouped["median"] - before) / before.where(before != 0) * 100
    expected = [(c, y, n, m, None if np.isnan(d) else d) for c, y, n, m, d in zip(*grouped.T.values, change)]
    assert_same_rows(housing.city_prices(sales).collect(), expected)


def test_latest_usable_corrections_win_in_any_order(spark, tmp_path):
    # Names and addresses are made up for the test.
    orders = [(1, "ann lee", "ann@mail.test", "2023-01-02", "5", "usa"), (1, "Bo", None, "x", "7.5", None), (2, None, None, None, None, None)]
    raw = spark.createDataFrame(orders, "order_id long, customer_name string, email string, order_date string, amount string, country string")
    day = lambda n: dt.datetime(2024, 1, n)
    log = [(1, 1, "amount", "10", day(1)), (2, 1, "amount", "11", day(3)), (3, 1, "amount", "12", day(3)), (4, 1, "amount", "$13", day(4)),
           (5, 1, "order_date", "3/4/2023", day(1)), (6, 2, "email", "NEW@mail.test", day(1)), (7, 2, "phone", "1", day(1)), (8, 9, "amount", "1", day(1)),
           (9, 2, "country", "U.S.A.", day(2)), (10, 2, "customer_name", "  ", day(2)), (11, 2, "Amount", "3", day(2)), (12, 2, "amount", None, day(2))]
    expected = [(1, "Ann lee", "ann@mail.test", dt.date(2023, 3, 4), Decimal("12.00")), (1, "Bo", None, dt.date(2023, 3, 4), Decimal("12.00")),
                (2, None, "new@mail.test", None, None)]
    for turn, entries in enumerate((log, log[::-1] + log[:5])):
        corrections = spark.createDataFrame(entries, "correction_id long, order_id long, field string, value string, corrected_at timestamp_ntz")
        found = order_review.review(raw, corrections, f"{tmp_path}/{turn}")
        assert_same_rows(found.drop("country").collect(), expected)
        assert found.where("order_id = 2").first()["country"] == "United States"
        rejected = spark.read.parquet(f"{tmp_path}/{turn}/rejected_corrections").collect()
        assert {r["correction_id"]: r["problem"] for r in rejected} == {
            4: "unusable value", 7: "unknown field", 8: "unknown order", 10: "unusable value", 11: "unknown field", 12: "unusable value"}
        assert len(rejected) == 6
    totals = [r["total_sales"] for r in spark.read.parquet(f"{tmp_path}/0/sales_by_country").collect()]
    assert totals == sorted(totals, key=lambda t: (t is None, -(t or 0)))
    assert spark.read.parquet(f"{tmp_path}/0/rows_to_review").count() == 2


def test_hot_keys_are_split_in_joins_with_totals(spark):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(60_000, numPartitions=8).selectExpr(
            "id order_id", "CASE WHEN id % 3 = 0 THEN id ELSE 1 END customer_id", "CAST(id % 90 AS decimal(10,2)) total_amount")
        lacking = rows.selectExpr("order_id id", "customer_id k", "CAST(NULL AS string) v")
        source = rows.selectExpr("customer_id k", "'x' v")
        for frame in (shop.above_own_average(rows), cleaning.update_from(lacking, source, ["k"], {"v": "v"})):
            frame.collect()
            assert "skew=true" in frame._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
