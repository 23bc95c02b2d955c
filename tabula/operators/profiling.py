"""Profiling statistics computed for many columns in one pass each.

Columns are unpivoted into a long ``(column_name, value)`` table so one
aggregate handles every column. Exact quantiles are found by counting equal
values, adding the counts up in order (a range shuffle) and picking the needed
order statistics, so neither a column nor a frequent value fills one task. Histograms and kernel
densities join each value to a small table derived from per-column
statistics; the densities first gather values into narrow cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabula.operators.cleaning import join_totals
from tabula.operators.numbering import running_total

_SQRT_2PI = math.sqrt(2 * math.pi)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, column_name, value)`` for the non-missing values of ``cols`` as doubles."""
    long = df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_kv"),
    ).select(*keep, "_kv.column_name", "_kv.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, count of values that are neither NULL nor NaN, and table rows."""
    aggs = [F.count_if(~missing(df, c)).alias(c) for c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"`{f.name}`").alias("non_null_count"),
            )
            for f in df.schema.fields
        ]
    )
    return counts.select(F.inline(rows), F.col("_rows").alias("row_count"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, and NaN in floating-point columns) per column."""
    counts = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns]))
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, rows repeating an earlier equal row (NULL = NULL, NaN = NaN), and rows left."""
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("rows_after")).scalar()
    return total.select(
        "rows", (F.col("rows") - distinct_rows).alias("duplicate_rows"), distinct_rows.alias("rows_after")
    )


def group_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` for each group, as ``*by, n`` and one column per name in ``probs``.

    Values are interpolated linearly at position ``p * (n - 1)``. Equal values
    are counted first, and the counts are added up over ranges of values, so
    neither a frequent value nor a large group fills one task. Missing values,
    and rows with a NULL in ``by``, are left out.
    """
    present = df.select(*by, F.col(value).cast("double").alias("_value")).where(F.col("_value").isNotNull() & ~F.isnan("_value"))
    counts = present.groupBy(*by, "_value").agg(F.count(F.lit(1)).alias("_count"))
    placed = running_total(counts, [*by, "_value"], "_count", "_end")
    groups = placed.groupBy(*by).agg(F.sum("_count").alias("n"), F.min(F.col("_end") - F.col("_count")).alias("_before"))
    ranked = join_totals(placed, groups, by)

    def at(rank: Column) -> Column:
        end = F.col("_end") - F.col("_before")
        return F.max(F.when((rank >= end - F.col("_count")) & (rank < end), F.col("_value")))

    found, wanted = [F.first("n").alias("n")], []
    for name, p in probs.items():
        place = F.lit(float(p)) * (F.col("n") - 1)
        found += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}")]
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        wanted.append((low + (place - F.floor(place)) * (high - low)).alias(name))
    return ranked.groupBy(*by).agg(*found).select(*by, "n", *wanted)


def _quantiles_by_sort(long: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles over the counts of all values."""
    names = {f"q{i}": p for i, p in enumerate(probs)}
    pairs = [F.struct(F.lit(float(p)).alias("prob"), F.col(name).alias("value")) for name, p in names.items()]
    return group_quantiles(long, ["column_name"], "value", names).select("column_name", F.inline(F.array(*pairs)))


def _interpolate(picked: DataFrame) -> DataFrame:
    """From the order statistics at ranks floor(h) and ceil(h), the linearly interpolated value."""
    return picked.groupBy("column_name", "prob").agg(
        F.min_by("value", "_k").alias("_lo"), F.max_by("value", "_k").alias("_hi"), F.first("_h").alias("_h")
    ).select(
        "column_name",
        "prob",
        (F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))).alias("value"),
    )


def exact_quantiles(long: DataFrame, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``column_name, prob, value``: linearly interpolated quantiles at position ``p * (n - 1)``.

    ``long`` holds ``column_name, value`` with no missing values. A sketch
    (``percentile_approx``, rank error at most ``n / accuracy``) brackets each
    needed order statistic by two values; one pass counts the values below
    and inside each bracket, and only the values inside are counted and put in
    order to read the exact order statistics. The per-column, per-quantile counts
    (a few rows) are checked on the driver; a bracket that misses its rank
    falls back to ordering the whole column, so the result is always exact.
    """
    spark = long.sparkSession
    probs = [float(p) for p in probs]
    margin = 10.0 / accuracy
    fracs = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-margin, margin)})
    sketch = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("value", fracs, accuracy).alias("_a")
    )
    brackets = sketch.select(
        "column_name",
        "_n",
        F.inline(F.array(*[
            F.struct(
                F.lit(p).alias("prob"),
                F.col("_a")[fracs.index(min(max(p - margin, 0.0), 1.0))].alias("_lo"),
                F.col("_a")[fracs.index(min(max(p + margin, 0.0), 1.0))].alias("_hi"),
            )
            for p in probs
        ])),
    )
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    counts = long.join(F.broadcast(brackets), "column_name").groupBy("column_name", "prob").agg(
        F.first("_n").alias("_n"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.count_if(F.col("value") < F.col("_lo")).alias("_below"), F.count_if(inside).alias("_inside"),
    ).collect()

    def ranks(r):
        h = r["prob"] * (r["_n"] - 1)
        return float(h), sorted({math.floor(h), math.ceil(h)})

    fallback_columns = {
        r["column_name"] for r in counts
        if not all(r["_below"] <= k < r["_below"] + r["_inside"] for k in ranks(r)[1])
    }
    good, start = [], 0
    for r in sorted(counts, key=lambda r: (r["column_name"], r["prob"])):
        if r["column_name"] in fallback_columns:
            continue
        h, ks = ranks(r)
        for k in ks:
            good.append((r["column_name"], r["prob"], h, k, start + (k - r["_below"]) + 1))
        start += r["_inside"]
    parts = []
    if good:
        targets = spark.createDataFrame(good, "column_name string, prob double, _h double, _k long, _pos long")
        # The collected bounds: a sketch worked out again could differ from the one that was counted by.
        kept = [(r["column_name"], r["prob"], float(r["_lo"]), float(r["_hi"])) for r in counts
                if r["column_name"] not in fallback_columns]
        bands = spark.createDataFrame(kept, "column_name string, prob double, _lo double, _hi double")
        in_band = long.join(F.broadcast(bands), "column_name").where(inside).groupBy("column_name", "prob", "value").agg(
            F.count(F.lit(1)).alias("_count"))
        placed = running_total(in_band, ["column_name", "prob", "value"], "_count", "_end")
        covered = (F.col("_pos") <= F.col("_end")) & (F.col("_pos") > F.col("_end") - F.col("_count"))
        picked = placed.join(F.broadcast(targets), ["column_name", "prob"]).where(covered)
        parts.append(_interpolate(picked.select("column_name", "prob", "_h", "_k", "value")))
    if fallback_columns:
        rest = long.where(F.col("column_name").isin(sorted(fallback_columns)))
        parts.append(_quantiles_by_sort(rest, probs))
    if not parts:
        return spark.createDataFrame([], "column_name string, prob double, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _wide_quantiles(long: DataFrame, probs: dict[str, float]) -> DataFrame:
    q = exact_quantiles(long, list(probs.values()))
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(name) for name, p in probs.items()]
    )


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column (NaN is missing)."""
    long = to_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = _wide_quantiles(long, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left").join(q, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, on rows where both values are present.

    NULL when fewer than two such rows or either column is constant over
    them; 1 on the diagonal when defined. One aggregate for all pairs.
    """
    clean = df.select(*[F.when(~F.isnan(c), F.col(c).cast("double")).alias(c) for c in cols])
    aggs = []
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    for x, y in pairs:
        sxy = F.regr_sxy(F.col(y), F.col(x))
        sxx = F.regr_sxx(F.col(y), F.col(x))
        syy = F.regr_syy(F.col(y), F.col(x))
        if x == y:
            r = F.when(F.regr_sxx(F.col(x), F.col(x)) > 0, F.lit(1.0))
        else:
            r = F.try_divide(sxy, F.sqrt(sxx * syy))
        aggs.append(F.when(F.regr_count(F.col(y), F.col(x)) >= 2, r).alias(f"{x}\u0001{y}"))
    wide = clean.agg(*aggs)
    entries = []
    for x, y in pairs:
        value = F.col(f"`{x}\u0001{y}`")
        entries.append(F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), value.alias("corr")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("col_x"), F.lit(x).alias("col_y"), value.alias("corr")))
    return wide.select(F.inline(F.array(*entries)))


def _bin_of(value: Column, low: Column, width: Column, bins: Column) -> Column:
    """Bin ``b`` with ``low + (b-1) * width <= value < low + b * width`` (last bin closed).

    The quotient gives the bin up to floating-point rounding; one comparison
    with the computed edges on each side makes the bin agree with the edges
    that are reported.
    """
    guess = F.floor((value - low) / width).cast("int") + 1
    fixed = (
        F.when(value < low + (guess - 1) * width, guess - 1)
        .when(value >= low + guess * width, guess + 1)
        .otherwise(guess)
    )
    return F.least(F.greatest(fixed, F.lit(1)), bins.cast("int"))


def histogram(long: DataFrame, spec: DataFrame) -> DataFrame:
    """Counts per bin, empty bins kept.

    ``spec`` has ``column_name, low, width, bins`` and optionally
    ``first_bin_only`` (every value goes to bin 1, for a column whose values
    are all equal); bin ``b`` spans ``[low + (b-1) * width, low + b * width)``
    and the last bin is closed.
    """
    if "first_bin_only" not in spec.columns:
        spec = spec.withColumn("first_bin_only", F.lit(False))
    bin_of = F.when(F.col("first_bin_only"), F.lit(1)).otherwise(
        _bin_of(F.col("value"), F.col("low"), F.col("width"), F.col("bins"))
    )
    binned = long.join(F.broadcast(spec), "column_name").select("column_name", bin_of.alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spec.select(
        "column_name", "low", "width", F.explode(F.sequence(F.lit(1), F.col("bins").cast("int"))).alias("bin")
    )
    return all_bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        (F.col("low") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("low") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


MAX_DENSITY_POINTS = 1_000_000


# Values are gathered into cells of a bandwidth's 128th part, each with the first powers of its values' distances.
_CELLS = 128
_POWERS = 6


def _cells(long: DataFrame, points: DataFrame) -> DataFrame:
    """``column_name, centre, bandwidth`` and the weighted sums ``m0..m5`` of each cell that holds values."""
    columns = points.groupBy("column_name").agg(F.first("bandwidth").alias("bandwidth"), F.min("x").alias("_start"))
    cell = F.round((F.col("value") - F.col("_start")) / F.col("bandwidth") * _CELLS)
    placed = long.join(F.broadcast(columns), "column_name").withColumn("_cell", cell).withColumn(
        "centre", F.col("_start") + F.col("_cell") * F.col("bandwidth") / _CELLS)
    d = (F.col("value") - F.col("centre")) / F.col("bandwidth")
    sums, power = [], F.exp(-0.5 * d * d)
    for k in range(_POWERS):
        sums.append(F.sum(power).alias(f"m{k}"))
        power = power * d / (k + 1)
    return placed.groupBy("column_name", "centre").agg(*sums)


def kernel_density(long: DataFrame, points: DataFrame) -> DataFrame:
    """Gaussian kernel density ``(1 / (n b)) * sum phi((x - v) / b)`` at given points.

    ``points`` has ``column_name, point, x, n, bandwidth``. Values are added
    up in narrow cells where they are read, so what is shuffled does not grow
    with their number. The kernel of a whole cell follows from a series in the
    distances to its centre; within eight bandwidths of a value it differs from
    the direct sum by less than one part in 10**11. The evaluation grid is
    small by construction (points per column times columns, checked against
    ``MAX_DENSITY_POINTS``) and is sent to the tasks.
    """
    grid_rows = points.select("column_name", "point", "x", "n", "bandwidth").collect()
    if len(grid_rows) > MAX_DENSITY_POINTS:
        raise ValueError(f"density grid has {len(grid_rows)} points; at most {MAX_DENSITY_POINTS} are supported")
    grids: dict[str, tuple[list[int], list[float], float]] = {}
    for r in sorted(grid_rows, key=lambda r: (r["column_name"], r["point"])):
        pts, xs, _ = grids.setdefault(r["column_name"], ([], [], r["bandwidth"]))
        pts.append(r["point"])
        xs.append(r["x"])
    sums = [f"m{k}" for k in range(_POWERS)]

    def partial_sums(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            parts = []
            for column, g in pdf.groupby("column_name", sort=False):
                pts, xs, b = grids[column]
                xs = np.asarray(xs, dtype="float64")
                centres, moments = g["centre"].to_numpy("float64"), g[sums].to_numpy("float64")
                total = np.zeros(len(xs))
                for lo in range(0, len(centres), 4096):
                    z = (xs[None, :] - centres[lo:lo + 4096, None]) / b
                    series = np.zeros_like(z)
                    for m in moments[lo:lo + 4096].T[::-1]:
                        series = series * z + m[:, None]
                    total += (np.exp(-0.5 * z * z) * series).sum(axis=0)
                parts.append(pd.DataFrame({"column_name": column, "point": np.asarray(pts, dtype="int32"), "_k": total}))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    partials = _cells(long, points).mapInPandas(partial_sums, "column_name string, point int, _k double")
    sums_by_point = partials.groupBy("column_name", "point").agg(F.sum("_k").alias("_k"))
    return points.join(sums_by_point, ["column_name", "point"], "left").select(
        "column_name",
        "point",
        "x",
        (F.col("_k") / (F.col("n") * F.col("bandwidth") * F.lit(_SQRT_2PI))).alias("density"),
    )


def value_summary(long: DataFrame) -> DataFrame:
    """n, min, max, sample std per column of a long table."""
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("std"),
    )


def quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, q1, median, q3`` (interpolated) per column, for reuse across statistics."""
    return _wide_quantiles(to_long(df, cols), {"q1": 0.25, "median": 0.5, "q3": 0.75})


def histogram_auto(df: DataFrame, cols: Sequence[str], quarts: DataFrame | None = None) -> DataFrame:
    """Histogram per column with the bin count chosen from n, range and IQR.

    Width ``h = min(r / (log2 n + 1), max(2 IQR n^(-1/3), r / (2 sqrt n)))``;
    ``bins = ceil(r / h)`` (at least 1); a zero range gives one unit bin
    centred on the value. ``quarts`` (from ``quartiles``) avoids recomputing them.
    """
    long = to_long(df, cols)
    q = quarts if quarts is not None else _wide_quantiles(long, {"q1": 0.25, "q3": 0.75})
    summary = value_summary(long).join(q.select("column_name", "q1", "q3"), "column_name")
    r = F.col("max") - F.col("min")
    n = F.col("n").cast("double")
    h = F.least(r / (F.log2(n) + 1), F.greatest(2 * (F.col("q3") - F.col("q1")) * F.pow(n, -1.0 / 3), r / (2 * F.sqrt(n))))
    bins = F.when(r == 0, F.lit(1)).when(h > 0, F.greatest(F.ceil(r / h), F.lit(1))).otherwise(F.lit(1))
    spec = summary.select(
        "column_name",
        F.when(r == 0, F.col("min") - 0.5).otherwise(F.col("min")).alias("low"),
        bins.cast("int").alias("bins"),
        r.alias("_r"),
    ).select(
        "column_name", "low", "bins", F.when(F.col("_r") == 0, F.lit(1.0)).otherwise(F.col("_r") / F.col("bins")).alias("width")
    )
    return histogram(long, spec)


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian KDE on ``points`` evenly spaced values from min to max; bandwidth ``s n^(-1/5)``.

    Columns with fewer than two values or zero deviation give no rows.
    """
    long = to_long(df, cols)
    summary = value_summary(long).where((F.col("n") >= 2) & (F.col("std") > 0))
    grid = summary.select(
        "column_name",
        "n",
        (F.col("std") * F.pow(F.col("n").cast("double"), -0.2)).alias("bandwidth"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "min",
        "max",
    ).withColumn("x", F.col("min") + F.col("point") * (F.col("max") - F.col("min")) / (points - 1))
    return kernel_density(long, grid.select("column_name", "point", "x", "n", "bandwidth"))


def box_stats(df: DataFrame, cols: Sequence[str], quarts: DataFrame | None = None) -> DataFrame:
    """Quartiles, IQR and whiskers (furthest values within 1.5 IQR of the box) per column.

    ``quarts`` (from ``quartiles``) avoids recomputing the quartiles.
    """
    long = to_long(df, cols)
    q = quarts if quarts is not None else _wide_quantiles(long, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fenced = long.join(F.broadcast(q.select("column_name", "q1", "q3", "iqr")), "column_name")
    whiskers = fenced.groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * F.col("iqr"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * F.col("iqr"), F.col("value"))).alias("upper_whisker"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(q, "column_name", "left").join(whiskers, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker"
    )


def iqr_outliers(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Values strictly outside ``[q1 - 1.5 IQR, q3 + 1.5 IQR]``, with the ``keep`` columns of their row."""
    long = to_long(df, cols, keep)
    q = _wide_quantiles(long.select("column_name", "value"), {"q1": 0.25, "q3": 0.75})
    fences = q.select(
        "column_name",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    out = long.join(F.broadcast(fences), "column_name")
    return out.where((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).select(
        "column_name", *keep, "value"
    )


def approx_quantiles(long: DataFrame, group: str, probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna sketches, rank error about 1/accuracy)."""
    q = F.percentile_approx("value", list(probs.values()), accuracy)
    agg = long.groupBy(group).agg(q.alias("_q"))
    return agg.select(group, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def line_series(df: DataFrame, x: str, y: str, hue: str | None = None, agg: str = "mean") -> DataFrame:
    """One value of ``y`` per ``x`` (and ``hue`` series): the points behind a line chart.

    ``agg`` is ``mean`` (the usual estimator), ``sum``, ``min``, ``max`` or ``count``.
    """
    funcs = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}
    keys = [x] if hue is None else [x, hue]
    return df.where(F.col(x).isNotNull()).groupBy(*keys).agg(funcs[agg](y).alias(y))


def arg_max(df: DataFrame, label: str, value: str) -> DataFrame:
    """One row ``label, value`` of the largest non-NULL value; ties go to the smallest label.

    A single aggregate (partial per task), so it scales with the input.
    """
    present = df.where(F.col(value).isNotNull())
    best = present.agg(F.min(F.struct((-F.col(value)).alias("_neg"), F.col(label).alias("_label"), F.col(value).alias("_value"))).alias("_b"))
    return best.select(F.col("_b._label").alias(label), F.col("_b._value").alias(value))


def stack_profile(*parts: DataFrame) -> DataFrame:
    """Stack ``section, column, statistic, value`` tables into one long profile."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
