"""Profiling statistics against NumPy and pandas on small tables with NaN, NULL and constant columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabula.operators import profiling as P
from tabula.plans import prices, retail

COLS = ["a", "b", "c"]


@pytest.fixture
def table(spark):
    rnd = np.random.default_rng(3)
    n = 500
    a = rnd.normal(10, 3, n).round(2)
    b = rnd.exponential(2, n).round(3)
    c = np.full(n, 4.0)
    a[::17] = np.nan
    b[::23] = np.nan
    rows = [(None if i % 31 == 0 else float(a[i]), float(b[i]), float(c[i])) for i in range(n)]
    rows += [rows[0], rows[1]]  # exact repeats
    return spark.createDataFrame(rows, "a double, b double, c double")


def _pdf(table):
    return pd.DataFrame(table.collect(), columns=COLS).astype(float)


def test_describe_matches_pandas(table):
    pdf = _pdf(table)
    got = {r.column_name: r for r in P.describe(table, COLS).collect()}
    for c in COLS:
        s = pdf[c].dropna()
        assert got[c]["count"] == len(s)
        assert math.isclose(got[c].mean, s.mean(), rel_tol=1e-12)
        assert math.isclose(got[c].std, s.std(), rel_tol=1e-9, abs_tol=1e-12)
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            assert math.isclose(got[c][name], float(np.percentile(s, p * 100)), rel_tol=1e-12)


def test_describe_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    row = P.describe(df, ["x"]).first()
    assert row["count"] == 0 and row.mean is None and row.q50 is None


def test_null_counts_and_schema(table):
    pdf = _pdf(table)
    got = {r.column_name: r.missing for r in P.null_counts(table).collect()}
    assert got == {c: int(pdf[c].isna().sum()) for c in COLS}
    schema = {r.column_name: (r.data_type, r.non_null_count, r.row_count) for r in P.schema_profile(table).collect()}
    assert schema["a"] == ("double", int(pdf["a"].notna().sum()), len(pdf))


def test_duplicate_count(table):
    # NULL equals NULL and NaN equals NaN, but NULL differs from NaN.
    def token(v):
        return "null" if v is None else ("nan" if math.isnan(v) else v)

    keys = [tuple(token(v) for v in r) for r in table.collect()]
    dups = len(keys) - len(set(keys))
    row = P.duplicate_count(table).first()
    assert dups >= 2
    assert (row.rows, row.duplicate_rows, row.rows_after) == (502, dups, 502 - dups)


def test_correlation_matches_numpy(table):
    pdf = _pdf(table)
    got = {(r.col_x, r.col_y): r.corr for r in P.correlation(table, COLS).collect()}
    assert len(got) == 9
    both = pdf[["a", "b"]].dropna()
    assert math.isclose(got[("a", "b")], float(np.corrcoef(both["a"], both["b"])[0, 1]), rel_tol=1e-9)
    assert got[("a", "b")] == got[("b", "a")] and got[("a", "a")] == 1.0
    assert got[("c", "a")] is None and got[("c", "c")] is None


def test_histogram_counts_add_up(table):
    pdf = _pdf(table)
    rows = P.histogram_auto(table, COLS).collect()
    for c in COLS:
        bins = sorted((r.bin, r.lower, r.upper, r["count"]) for r in rows if r.column_name == c)
        assert sum(b[3] for b in bins) == int(pdf[c].notna().sum())
        assert [b[0] for b in bins] == list(range(1, len(bins) + 1))
    const = [r for r in rows if r.column_name == "c"]
    assert len(const) == 1 and (const[0].lower, const[0].upper) == (3.5, 4.5)


def test_histogram_bin_count_rule(table):
    s = _pdf(table)["b"].dropna().to_numpy()
    n, r = len(s), s.max() - s.min()
    iqr = np.percentile(s, 75) - np.percentile(s, 25)
    h = min(r / (math.log2(n) + 1), max(2 * iqr * n ** (-1 / 3), r / (2 * math.sqrt(n))))
    rows = [r for r in P.histogram_auto(table, ["b"]).collect()]
    assert len(rows) == max(math.ceil(r / h), 1)


def test_density_matches_direct_sum(table):
    s = _pdf(table)["a"].dropna().to_numpy()
    n, sd = len(s), s.std(ddof=1)
    b = sd * n ** -0.2
    rows = sorted((r.point, r.x, r.density) for r in P.density_curve(table, COLS).collect() if r.column_name == "a")
    assert len(rows) == 200
    for point, x, d in rows[::37]:
        expected = np.exp(-0.5 * ((x - s) / b) ** 2).sum() / (n * b * math.sqrt(2 * math.pi))
        assert math.isclose(d, expected, rel_tol=1e-9)
    assert not [r for r in P.density_curve(table, COLS).collect() if r.column_name == "c"]


def test_box_stats_and_outliers(spark):
    values = [1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 4.0, 100.0, -50.0, float("nan"), None]
    df = spark.createDataFrame([(v, "s", str(i)) for i, v in enumerate(values)], "x double, symbol string, date string")
    box = P.box_stats(df, ["x"]).first()
    s = np.array([v for v in values if v is not None and not math.isnan(v)])
    q1, q3 = np.percentile(s, 25), np.percentile(s, 75)
    assert (box.q1, box.median, box.q3) == (q1, np.percentile(s, 50), q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box.lower_whisker == s[s >= lo].min() and box.upper_whisker == s[s <= hi].max()
    out = sorted(r.value for r in P.iqr_outliers(df, ["x"], keep=["symbol", "date"]).collect())
    assert out == sorted(v for v in s if v < lo or v > hi) == [-50.0, 100.0]


def test_approx_quartiles_within_rank_error(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/asset_prices.parquet")
    approx = {r.column_name: r for r in prices.approx_quartiles(df).collect()}
    pdf = df.toPandas()
    for c in prices.MEASURES:
        s = np.sort(pdf[c].dropna().to_numpy())
        n = len(s)
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            v = approx[c][name]
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            assert v in s and (lo - 0.01 * n) <= p * n <= (hi + 0.01 * n)


def test_retail_approx_quantiles_within_rank_error(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/retail_sales.parquet")
    got = {r.region: r for r in retail.approx_revenue_quantiles(df).collect()}
    pdf = df.toPandas().dropna(subset=["region", "units_sold", "unit_price"])
    pdf["rev"] = pdf.units_sold * pdf.unit_price
    for region, g in pdf.groupby("region"):
        s = np.sort(g.rev.to_numpy())
        n = len(s)
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            v = got[region][name]
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            assert (lo - 0.01 * n) <= p * n <= (hi + 0.01 * n)


def test_profiles_stack_their_sections(spark, data_dir):
    p = prices.profile(spark.read.parquet(f"{data_dir}/sf0.01/asset_prices.parquet"))
    assert p.columns == ["section", "column", "statistic", "value"]
    assert {r.section for r in p.select("section").distinct().collect()} == {
        "missing", "duplicates", "histogram", "density", "box", "correlation"}
    r = retail.profile(spark.read.parquet(f"{data_dir}/sf0.01/retail_sales.parquet"))
    sections = {row.section for row in r.select("section").distinct().collect()}
    assert sections == {"shape", "schema", "summary", "missing", "histogram", "correlation"}
    rows = r.where(F.col("section") == "shape").collect()
    assert {x.statistic: x.value for x in rows}["columns"] == 6.0


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_exact_quantiles_both_paths_match_numpy(spark, accuracy):
    rnd = np.random.default_rng(11)
    values = np.concatenate([rnd.integers(0, 50, 3000).astype(float), np.full(2000, 7.0), rnd.normal(0, 1e6, 500)])
    df = spark.createDataFrame([("x", float(v)) for v in values] + [("y", 1.0)], "column_name string, value double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    for result in (P.exact_quantiles(df, probs, accuracy), P._quantiles_by_sort(df, probs)):
        got = {(r.column_name, r.prob): r.value for r in result.collect()}
        for p in probs:
            assert math.isclose(got[("x", p)], float(np.percentile(values, p * 100)), rel_tol=1e-12, abs_tol=1e-12)
            assert got[("y", p)] == 1.0


def test_revenue_histogram_with_equal_values(spark):
    sales = spark.createDataFrame([("2023-01-01", "North", "Shoes", 10, 20)] * 4 + [("2023-01-02", None, None, None, 5)],
                                  "date string, region string, product string, units_sold long, unit_price long")
    rows = sorted(retail.revenue_histogram(sales).collect())
    assert len(rows) == 30 and rows[0]["count"] == 4 and sum(r["count"] for r in rows) == 4
    assert (rows[0].lower, rows[0].upper) == (199.5, 199.5 + 1 / 30)
    assert rows[0].density is None


def test_revenue_histogram_counts_and_density(spark):
    rnd = np.random.default_rng(5)
    units, price = rnd.integers(10, 100, 400), rnd.integers(20, 150, 400)
    sales = spark.createDataFrame([("2023-01-01", "North", "Shoes", int(u), int(p)) for u, p in zip(units, price)],
                                  "date string, region string, product string, units_sold long, unit_price long")
    rev = (units * price).astype(float)
    rows = sorted(retail.revenue_histogram(sales).collect())
    edges = np.linspace(rev.min(), rev.max(), 31)
    counts, _ = np.histogram(rev, bins=edges)
    assert [r["count"] for r in rows] == list(counts)
    n, s = len(rev), rev.std(ddof=1)
    b = s * n ** -0.2
    w = (rev.max() - rev.min()) / 30
    mid = (rows[3].lower + rows[3].upper) / 2
    expected = np.exp(-0.5 * ((mid - rev) / b) ** 2).sum() / (n * b * math.sqrt(2 * math.pi)) * n * w
    assert math.isclose(rows[3].density, expected, rel_tol=1e-9)


def test_arg_max_ties_to_smallest_label(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 3), (None, 9), ("d", None)], "k string, v long")
    row = P.arg_max(df.where(F.col("k").isNotNull()), "k", "v").first()
    assert (row.k, row.v) == ("a", 5)


def test_scatter_thinning_is_stable(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/asset_prices.parquet")
    full = prices.scatter_points(df).count()
    half = prices.scatter_points(df, fraction=0.5)
    assert 0.4 * full < half.count() < 0.6 * full
    again = prices.scatter_points(df, fraction=0.5)
    assert sorted(map(repr, half.collect())) == sorted(map(repr, again.collect()))


def test_histogram_bins_agree_with_reported_edges(spark):
    # Values on and next to every edge of ten bins over [0, 1], where tenths are not exact in binary.
    values = [i / 10 for i in range(11)] + [i / 10 - 1e-12 for i in range(1, 11)]
    long = spark.createDataFrame([("x", v) for v in values], "column_name string, value double")
    spec = spark.createDataFrame([("x", 0.0, 0.1, 10)], "column_name string, low double, width double, bins int")
    rows = sorted(P.histogram(long, spec).collect())
    for r in rows:
        inside = [v for v in values if r.lower <= v < r.upper or (r.bin == 10 and v == 1.0)]
        assert r["count"] == len(inside)
    assert sum(r["count"] for r in rows) == len(values)


def test_density_equals_the_direct_sum(spark):
    rng = np.random.default_rng(9)
    values = {"a": np.concatenate([rng.normal(50, 3, 3000), [50.0] * 500, [80.0]]), "b": rng.integers(0, 4, 200).astype(float) * 1e6}
    rows = [(column, float(v)) for column, found in values.items() for v in found]
    wide = [(c, i, float(x), len(v), float(v.std(ddof=1) * len(v) ** -0.2)) for c, v in values.items()
            for i, x in enumerate(np.linspace(v.min(), v.max(), 50))]
    points = spark.createDataFrame(wide, "column_name string, point int, x double, n long, bandwidth double")
    found = {(r["column_name"], r["point"]): r["density"] for r in
             P.kernel_density(spark.createDataFrame(rows, "column_name string, value double"), points).collect()}
    for column, i, x, n, b in wide:
        direct = np.exp(-0.5 * ((x - values[column]) / b) ** 2).sum() / (n * b * np.sqrt(2 * np.pi))
        assert np.isclose(found[column, i], direct, rtol=1e-10, atol=1e-14 / b), (column, i)
