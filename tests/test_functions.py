"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

from tabula.functions import (
    clean_amount,
    clean_country,
    clean_email,
    clean_name,
    days_between,
    parse_date_formats,
    parse_date_strict,
    parse_price,
    parse_timestamp_formats,
    part_from_right,
    token_at,
    whole_number,
)


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_clean_name(spark):
    df = _one_col(spark, ["  jOHN doe ", "", None, "ana-MARÍA", "x"])
    got = [r[0] for r in df.select(clean_name("v")).collect()]
    assert got == ["John doe", "", None, "Ana-maría", "X"]


def test_clean_email_rejects_malformed(spark):
    # Addresses are made up for the test.
    values = ["A.B@Example.COM", " a@b.com", "a@@b.com", "a@b", "", None, "a@b.co\n", "a at b.com"]
    got = [r[0] for r in _one_col(spark, values).select(clean_email("v")).collect()]
    assert got == ["a.b@example.com", None, None, None, None, None, None, None]


def test_clean_amount_strict(spark):
    values = ["100.50", "42", "55.5", "1.234", "-25.00", "$5", " 5", "1,200", "5\n", "", None, "one"]
    got = [r[0] for r in _one_col(spark, values).select(clean_amount("v")).collect()]
    assert [None if g is None else float(g) for g in got] == [100.5, 42.0, 55.5] + [None] * 9


def test_clean_country(spark):
    values = ["USA", "usa", "U.S.A.", "united states", "united states ", "México", "MEXICO", "CANADA",
              " germany", "new  zealand", None, ""]
    got = [r[0] for r in _one_col(spark, values).select(clean_country("v")).collect()]
    assert got == ["United States", "United States", "United States", "United States", "United States",
                   "Mexico", "Mexico", "Canada", "Germany", "New  Zealand", None, ""]


def test_strict_and_fallback_dates(spark):
    values = ["2023-7-1", "2023-07-01", "07/11/2023", "2023/07/12", "14-07-2023", "2023-13-07", "2023-02-30",
              "2023-007-01", "2023-07-01 00:00", "N/A", "", None]
    df = _one_col(spark, values)
    strict = [r[0] for r in df.select(parse_date_strict("v")).collect()]
    assert strict == [dt.date(2023, 7, 1), dt.date(2023, 7, 1)] + [None] * 10
    fallback = [r[0] for r in df.select(parse_date_formats("v")).collect()]
    assert fallback[:5] == [dt.date(2023, 7, 1), dt.date(2023, 7, 1), dt.date(2023, 7, 11), dt.date(2023, 7, 12),
                            dt.date(2023, 7, 14)]
    assert fallback[5:] == [None] * 7


def test_timestamp_formats(spark):
    values = ["2023-01-05", "2023-01-05 10:11:12", "2023-01-05T10:11:12Z", "1/5/2023", "2023-1-5", "", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_timestamp_formats("v")).collect()]
    assert got[:4] == [dt.datetime(2023, 1, 5), dt.datetime(2023, 1, 5, 10, 11, 12), dt.datetime(2023, 1, 5, 10, 11, 12),
                       dt.datetime(2023, 1, 5)]
    assert got[4:] == [None, None, None]


def test_whole_number(spark):
    values = ["10", "9", "12.0", "-3", "1.5", "", None, "abc", "7.00"]
    got = [r[0] for r in _one_col(spark, values).select(whole_number("v")).collect()]
    assert got == [10, 9, 12, -3, None, None, None, None, None]


def test_part_from_right(spark):
    values = ["a.b.c", "a.b", "a..c", "a.b.c.d.e", None]
    df = _one_col(spark, values)
    got = [tuple(r) for r in df.select(part_from_right("v", 1), part_from_right("v", 2), part_from_right("v", 3)).collect()]
    assert got == [("c", "b", "a"), ("b", "a", None), ("c", None, "a"), (None, None, None), (None, None, None)]


def test_price_and_token(spark):
    df = spark.createDataFrame([("£12.50", "star-rating Four"), ("€3", "  a  b c"), ("£", "one"), (None, None)],
                               "p string, c string")
    got = [tuple(r) for r in df.select(parse_price("p"), token_at("c", 2)).collect()]
    assert got == [(12.5, "Four"), (3.0, "b"), (None, None), (None, None)]


def test_days_between_counts_midnights(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 23, 59), dt.datetime(2023, 1, 2, 0, 1)), (dt.datetime(2023, 1, 5), dt.datetime(2023, 4, 5))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(days_between("a", "b")).collect()] == [1, 90]
