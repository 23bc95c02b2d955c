"""Shop operations, the marketing funnel, price histories, indexes and epidemic reports on hand-built and random rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tabula.plans import catalog, epidemic_reports, housing, marketing, price_history, raw_orders, shop_operations
from tests.helpers import assert_same_rows

ORDERS = "order_id long, customer_id long, order_date timestamp, status string, total_amount decimal(10,2)"
PAYMENTS = "payment_id long, order_id long, amount decimal(10,2), status string"


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(n)


def test_receivables_by_age(spark):
    D = Decimal
    orders = [
        (1, 7, day(100, 23), "Placed", D(50)), (2, 7, day(70, 23), None, D(20)), (3, 7, day(69, 1), " shipped", D(5)),
        (4, 7, day(9), "PLACED", D(1)), (5, 7, day(100), " cancelled ", D(99)), (6, 7, None, "PLACED", D(99)),
        (7, 8, day(100), "PLACED", D(10)), (8, 8, day(100), "PLACED", D(10)), (9, None, day(10), "PLACED", D(3)),
        (10, 9, day(50), "PLACED", None), (1, 7, day(100, 23), "Placed", D(50))]
    payments = [(1, 1, D(20), " success"), (1, 1, D(20), " success"), (2, 1, D(5), "FAILED"), (3, 1, None, "SUCCESS"),
                (4, 7, D(15), "SUCCESS"), (5, 404, D(5), "SUCCESS")]
    got = shop_operations.receivables_aging(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(payments, PAYMENTS))
    # Order 7 is overpaid by 5, which does not lower what order 8 owes.
    assert_same_rows(got.collect(), [(7, 50, 5, 0, 1, 56), (8, 10, 0, 0, 0, 10), (None, 0, 0, 3, 0, 3)])


def test_restock_rounds_up_exactly(spark):
    products = spark.createDataFrame(
        [(1, "a", 3), (2, "b", 2), (3, "c", None), (4, "d", -2), (5, "e", 0), (5, "e", 0)], "product_id long, product_name string, stock int")
    orders = spark.createDataFrame(
        [(1, 1, day(200), "PLACED", None), (2, 1, day(111), None, None), (3, 1, day(110, 23), "PLACED", None), (4, 1, day(200), "Cancelled", None)], ORDERS)
    items = spark.createDataFrame(
        [(1, 1, 1, 4), (2, 2, 1, 5), (3, 3, 1, 100), (4, 4, 1, 100), (5, 1, 2, 7), (6, 1, 3, 7), (7, 1, 2, -9), (1, 1, 1, 4), (8, 1, None, 5)],
        "order_item_id long, order_id long, product_id long, quantity int")
    got = shop_operations.restock_plan(products, orders, items)
    assert_same_rows(got.collect(), [
        (1, "a", 3, 9, 30.0, 0), (2, "b", 2, 7, 2 * 90 / 7, 1), (3, "c", None, 7, None, None), (4, "d", -2, 0, None, 2), (5, "e", 0, 0, None, 0)])


def test_merging_customers_twice_changes_nothing(spark, tmp_path):
    # Made-up addresses.
    customers = spark.createDataFrame(
        [(1, "A", " Ann@x.org", day(3)), (2, "B", "ann@x.org ", day(1)), (3, "C", "ANN@X.ORG", None), (4, "D", "", day(1)), (5, "E", "  ", day(1)),
         (6, "F", None, None), (7, "G", "änn@x.org", day(0)), (8, "H", "bo", day(1)), (9, "I", "BO", day(1)), (1, "A", " Ann@x.org", day(3))],
        "customer_id long, full_name string, email string, created_at timestamp")
    orders = spark.createDataFrame(
        [(1, 1, day(1), "x", None), (2, 1, day(2), "x", None), (2, 1, day(2), "x", None), (3, 3, day(1), "x", None), (4, 9, None, None, None),
         (5, 404, day(1), "x", None), (6, None, day(1), "x", None), (7, 2, day(1), "x", None)], ORDERS)
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    for _ in range(2):  # a rerun replaces the output
        got = shop_operations.merge_customers(customers, orders, first)
    assert_same_rows(got.collect(), [(1, 2, 2), (2, 2, 0), (3, 2, 1), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 7, 0), (8, 8, 0), (9, 8, 1)])
    kept, placed = spark.read.parquet(f"{first}/customers"), spark.read.parquet(f"{first}/orders")
    assert {(r.order_id, r.customer_id) for r in placed.collect()} == {(1, 2), (2, 2), (3, 2), (4, 8), (5, 404), (6, None), (7, 2)}
    assert placed.count() == 7 and kept.columns == customers.columns
    shop_operations.merge_customers(kept, placed, second)
    for name, before in (("customers", kept), ("orders", placed)):
        assert_same_rows(spark.read.parquet(f"{second}/{name}").collect(), before.collect())


def test_funnel_equals_trying_every_start(spark):
    rng = random.Random(3)
    kinds = [*marketing.STAGES, "error", "View", None]
    events = [(rng.randrange(60) or None, rng.choice(kinds), rng.randrange(0, 24 * 6) if rng.random() < 0.98 else None) for _ in range(700)]
    events += events[:30] + [(99, s, 24 * i // 3) for i, s in enumerate(marketing.STAGES)]  # exactly one day from first to last
    reached = [set() for _ in marketing.STAGES]
    for user in {u for u, *_ in events} - {None}:
        mine = [(at, kind) for u, kind, at in events if u == user and at is not None]
        for start in (at for at, kind in mine if kind == "view"):
            now = start
            for i, stage in enumerate(marketing.STAGES):
                later = [at for at, kind in mine if kind == stage and now <= at <= start + 24]
                if not later:
                    break
                now = min(later) if i else start
                reached[i].add(user)
    users = [len(r) for r in reached]
    rows = [(u, kind, None if at is None else day(0) + dt.timedelta(hours=at)) for u, kind, at in events]
    table = spark.createDataFrame(rows, "user_id long, event_type string, ts timestamp")
    expected = [(s, i + 1, n, n / users[i - 1] * 100 if i else None, n / users[0] * 100) for i, (s, n) in enumerate(zip(marketing.STAGES, users))]
    assert 99 in reached[3] and users[3] < users[2] < users[1] < users[0]
    assert_same_rows(marketing.funnel(table).collect(), expected)
    assert [tuple(r)[1:] for r in marketing.funnel(table.where("false")).collect()] == [(i, 0, None, None) for i in (1, 2, 3, 4)]


def test_drawdowns_equal_a_plain_walk(spark):
    rng = random.Random(4)
    rows, expected = [], []
    series = {"long": [rng.randrange(80, 120) + n // 60 for n in range(900)], "up": [1, 1, 2, 3], "down": [0, -1, -2], "one": [5], "back": [3, 1, 1, 3]}
    for symbol, closes in series.items():
        dates = [day(n * 2) for n in range(len(closes))]
        rows += [(symbol, d, float(c)) for d, c in zip(dates, closes)]
        peak = fall = None
        for d, c in zip(dates, closes):
            if peak is None or c >= peak[1]:
                if fall:
                    expected.append((symbol, *peak, *fall[:2][::-1], fall, d))
                peak, fall = (d, c), None
            else:
                fall = (c, d, 1) if fall is None else (*min(fall[:2], (c, d)), fall[2] + 1)
        if fall:
            expected.append((symbol, *peak, *fall[:2][::-1], fall, None))
    expected = [(s, pd, pc, td, tc, (tc - pc) / pc * 100 if pc else None, end, fall[2]) for s, pd, pc, td, tc, fall, end in expected]
    table = spark.createDataFrame(rows + [("up", day(99), None)], "symbol string, date timestamp_ntz, close double")
    assert_same_rows(price_history.drawdowns(table).collect(), expected)


def test_price_cleaning_writes_rejects_with_reasons(spark, tmp_path):
    nan = math.nan
    rows = [("A", "2024-01-02", 2.0, 4.0, 1.0, 3.0, 10.0, None), ("A", "1/2/2024", nan, 4.0, 1.0, 5.0 - 1.0, nan, nan),
            ("A", "2024-01-02", 2.0, 4.0, 1.0, 3.0, 10.0, None), ("A", "soon", 2.0, 4.0, 1.0, 3.0, 1.0, 1.0), ("A", None, *[1.0] * 6),
            ("A", "2024-01-03", None, 1.0, 2.0, None, 1.0, 1.0), ("A", "2024-01-04", 9.0, 4.0, nan, 3.0, 1.0, 1.0),
            ("a", "2024-01-02", None, 4.0, 2.0, 1.0, 1.0, 1.0), ("B", "2024-01-02", *[nan] * 6)]
    prices = spark.createDataFrame(rows, "symbol string, date string, open double, high double, low double, close double, volume double, market_cap double")
    got = price_history.clean_prices(prices, str(tmp_path))
    assert_same_rows(got.collect(), [("A", day(1), 2, 4, 1, 3.5, 10, None), ("B", day(1), *[None] * 6)])
    reasons = sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/rejected").collect())
    assert reasons == ["close outside low and high", "low above high", "open outside low and high", "unreadable date", "unreadable date"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_index_equals_least_squares_over_all_pairs(spark, data_dir, scale):
    sales = spark.read.parquet(f"{data_dir}/{scale}/property_sales.parquet")
    sold = housing.clean(sales, dedupe=True).where("parcel_id IS NOT NULL AND sale_price > 0").collect()
    parcels = {}
    for r in sorted(sold, key=lambda r: (r.sale_date_converted, r.unique_id)):
        parcels.setdefault(r.parcel_id, []).append((r.sale_date_converted.year, math.log(r.sale_price)))
    pairs = [(a, b) for p in parcels.values() for a, b in zip(p, p[1:]) if a[0] != b[0]]
    years = sorted({y for pair in pairs for y, _ in pair})
    design = np.array([[(b[0] == y) - (a[0] == y) for y in years[1:]] for a, b in pairs], float)
    assert np.linalg.matrix_rank(design) == len(years) - 1  # all years are linked
    fitted = [0.0, *np.linalg.lstsq(design, np.array([b[1] - a[1] for a, b in pairs]), rcond=None)[0]]
    expected = [(y, 100 * math.exp(f), sum(y in (a[0], b[0]) for a, b in pairs)) for y, f in zip(years, fitted)]
    assert_same_rows(housing.price_index(sales).collect(), expected)
    assert housing.price_index(sales.where("false")).isEmpty()


def test_price_comparison_keeps_currencies_and_sites_apart(spark):
    def page(*cards):
        return "<ol>" + "".join(
            f'<li><article class="product_pod"><img alt="{t}"><p class="star-rating One"></p><p class="price_color">{p}</p></article></li>'
            for t, p in cards) + "</ol>"

    pages = [(1, "https://B.example/x//y", page(("T", "£4.00"), ("U", "£1.00"), ("T", "$1.00"), ("Z", "£0"))), (2, "https://a.example", page(("T", "£4.00"), ("t", "£1.00"))),
             (3, "http://b.example/z", page(("T", "£5.00"), ("U", "£2.00"))), (4, "no-site", page(("U", "£1.00"))), (5, "https://c.example/", page(("Z", "£0"), ("T", "free")))]
    got = catalog.price_comparison(spark.createDataFrame(pages + pages[:1], "page_id long, url string, html string"))
    assert_same_rows(got.collect(), [("T", "£", 2, 3, 4, 5, "a.example", 20), ("Z", "£", 2, 2, 0, 0, "b.example", None)])


def test_weekly_incidence_over_gaps_and_month_ends(spark):
    rng = random.Random(5)
    rows = [(place, "X", day(n), rng.choice([None, 0.0, 1000.0]), rng.choice([None, -3.0, 0.0, 5.0, 8.0]))
            for place in ("p", "q") for n in range(120) if rng.random() < 0.7]
    expected = []
    for place, _, at, population, _ in rows:
        def total(first, last):
            found = [r[4] for r in rows if r[0] == place and r[4] is not None and first <= (at - r[2]).days <= last]
            return sum(found) if found else None
        now, before = total(0, 6), total(7, 13)
        expected.append((place, at, now, now / population * 1e5 if now is not None and population else None,
                         (now - before) / before * 100 if now is not None and before is not None and before > 0 else None))
    cases = spark.createDataFrame(rows + rows[:5] + [("World", None, day(1), 1.0, 1.0)],
                                  "location string, continent string, date timestamp_ntz, population double, new_cases double")
    assert_same_rows(epidemic_reports.weekly_incidence(cases).collect(), expected)


def test_country_report_is_written_in_order(spark, data_dir, tmp_path):
    cases, reports = (spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("epi_cases", "epi_vaccinations"))
    summary = epidemic_reports.country_report(cases, reports, str(tmp_path)).collect()
    deaths = [-1 if r.total_death_count is None else r.total_death_count for r in summary]
    assert deaths == sorted(deaths, reverse=True) and len({r.location for r in summary}) == len(summary)

    def column(name, *keys):
        return [tuple(r[k] for k in keys) for r in spark.read.parquet(f"{tmp_path}/{name}").collect()]

    assert spark.read.parquet(f"{tmp_path}/country_rows").columns == cases.columns
    for name, keys in {"country_rows": ("location", "date"), "global_daily": ("date",)}.items():
        assert column(name, *keys) == sorted(column(name, *keys))
    for name, key in {"peak_infection": "deaths_pct", "rollup_deaths": "total_death_count"}.items():
        values = [-1 if v is None else v for v, in column(name, key)]
        assert values == sorted(values, reverse=True)


def test_repeated_orders_with_missing_values_and_reused_ids(spark):
    rows = [(1, "ann ", None, "2024-01-05", "5", "usa"), (3, " Ann", None, "1/5/2024", "5.00", "USA"), (3, " Ann", None, "1/5/2024", "5.00", "USA"),
            (2, "bo", None, None, None, None), (3, "Bo", "no address", "?", "x", None), (4, "cy", None, None, "1", None), (4, "cy", None, None, "1", None)]
    raw = spark.createDataFrame(rows, raw_orders.RAW_ORDERS_DDL)
    got = raw_orders.repeated_orders(raw_orders.clean_orders_repaired(raw))
    assert_same_rows(got.collect(), [(3, 1, 5), (3, 2, None)])
