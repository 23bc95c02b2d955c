"""Property tests: column expressions against plain-Python versions on generated text, and the
distributed numbering against Spark's built-in ntile for random sizes and partition counts."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabula.functions import clean_amount, clean_email, parse_date_strict, whole_number
from tabula.operators.numbering import global_row_number, ntile_from_position

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
AMOUNT_CHARS = st.sampled_from(list("0123456789.,-$ \n") + ["12", "3.45", "10.5"])
EMAIL_CHARS = st.sampled_from(list("abZ09._%+-@. \n") + ["x@y.com", "é", ".co"])
DATE_CHARS = st.sampled_from(list("0123456789-/ ") + ["2023", "-02-", "-13-", "29", "30", "31"])


def _texts(chars):
    return st.lists(st.lists(chars, max_size=8).map("".join), min_size=1, max_size=60)


def _py_amount(s):
    if s is None or not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", s):
        return None
    value = Decimal(s)
    return value if value < Decimal("100000000") else None


def _py_email(s):
    ok = s is not None and re.fullmatch(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", s)
    return s.strip(" ").lower() if ok else None


def _py_date(s):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _py_whole(s):
    m = re.fullmatch(r"-?[0-9]+(\.0)?", s or "")
    if not m:
        return None
    value = int(s[:-2] if s.endswith(".0") else s)
    return value if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(_texts(AMOUNT_CHARS), _texts(EMAIL_CHARS), _texts(DATE_CHARS))
def test_text_expressions_match_python(spark, amounts, emails, dates):
    n = max(len(amounts), len(emails), len(dates))

    def pad(xs):
        return xs + [None] * (n - len(xs))

    rows = list(zip(pad(amounts), pad(emails), pad(dates)))
    df = spark.createDataFrame(rows, "a string, e string, d string")
    got = df.select(clean_amount("a"), clean_email("e"), parse_date_strict("d"), whole_number("a")).collect()
    for (a, e, d), r in zip(rows, got):
        assert r[0] == _py_amount(a)
        assert r[1] == _py_email(e)
        assert r[2] == _py_date(d)
        assert r[3] == _py_whole(a)


@SETTINGS
@given(st.integers(min_value=0, max_value=400), st.integers(min_value=1, max_value=9), st.integers(1, 6))
def test_distributed_ntile_matches_builtin(spark, n, parts, k):
    df = spark.range(n).select((F.col("id") % 7).alias("v"), F.col("id").alias("k"))
    order = [F.col("v").desc(), F.col("k")]
    numbered = global_row_number(df, order, name="pos", total_name="total", num_partitions=parts)
    got = numbered.select("k", ntile_from_position("pos", "total", k).alias("b"))
    expected = df.select("k", F.ntile(k).over(Window.orderBy(*order)).alias("b"))
    assert sorted(got.collect()) == sorted(expected.collect())
