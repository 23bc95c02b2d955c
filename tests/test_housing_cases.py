"""Property cleaning steps on hand-built sales with the awkward cases."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.plans import housing as H

SCHEMA = ("unique_id long, parcel_id string, land_use string, property_address string, sale_date timestamp_ntz, "
          "sale_price decimal(12,2), legal_reference string, sold_as_vacant string, owner_name string, "
          "owner_address string, acreage double, tax_district string")

# Invented sales: parcels with zero, one and two donors, a NULL parcel, odd addresses and flags.
D = dt.datetime(2015, 3, 1, 10, 30)
ROWS = [
    (1, "P1", "SF", None, D, Decimal("100"), "L1", "Y", None, "1 MAIN ST, TOWN, TN", None, None),
    (2, "P1", "SF", "1  MAIN ST, TOWN", D, Decimal("100"), "L1", "N", None, "1 MAIN ST, TOWN, TN", None, None),
    (3, "P2", "SF", None, D, Decimal("50"), "L2", "Yes", None, "A.B, C, D, E, F", None, None),
    (4, "P3", "SF", None, D, Decimal("60"), "L3", " y", None, "NO COMMA", None, None),
    (5, "P3", "SF", "9 ELM, CITY", D, Decimal("61"), "L4", "n ", None, None, None, None),
    (6, "P3", "SF", "2 ASH, CITY", D, Decimal("62"), "L5", None, None, "ST. JAMES, CITY, TN", None, None),
    (7, None, "SF", None, D, Decimal("70"), "L6", "No", None, "X, Y", None, None),
    (8, "P1", "SF", None, dt.datetime(2015, 3, 1, 18, 0), Decimal("100"), "L1", "yes", None, None, None, None),
    (9, "P4", "SF", "NOCOMMA STREET", D, None, "L7", "N", None, ",,", None, None),
]


@pytest.fixture
def sales(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_fill_address(sales):
    filled = {r.unique_id: r.property_address for r in H.fill_address(sales).collect()}
    assert filled[1] == "1  MAIN ST, TOWN" and filled[8] == "1  MAIN ST, TOWN"
    assert filled[3] is None and filled[7] is None
    assert filled[4] == "2 ASH, CITY"
    again = {r.unique_id: r.property_address for r in H.fill_address(H.fill_address(sales)).collect()}
    assert again == filled


def test_address_candidates(sales):
    pairs = sorted((r.a_unique_id, r.b_unique_id, r.proposed_address) for r in H.address_candidates(sales).collect())
    assert pairs == [(1, 2, "1  MAIN ST, TOWN"), (1, 8, None), (4, 5, "9 ELM, CITY"), (4, 6, "2 ASH, CITY"),
                     (8, 1, None), (8, 2, "1  MAIN ST, TOWN")]


def test_split_property_address(sales):
    got = {r.unique_id: (r.property_street, r.property_city) for r in H.split_property_address(sales).collect()}
    assert got[2] == ("1  MAIN ST", " TOWN") and got[9] == ("NOCOMMA STREET", None) and got[1] == (None, None)


def test_split_owner_address(sales):
    got = {r.unique_id: (r.owner_street, r.owner_city, r.owner_state) for r in H.split_owner_address(sales).collect()}
    assert got[1] == ("1 MAIN ST", " TOWN", " TN")
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, "NO COMMA")
    assert got[6] == (" JAMES", " CITY", " TN")
    assert got[7] == (None, "X", " Y")
    assert got[9] == (None, None, None)


def test_vacant_flags(sales):
    counts = {r.sold_as_vacant: r["count"] for r in H.vacant_counts(sales).collect()}
    assert counts[None] == 0 and counts["Y"] == 1
    got = {r.unique_id: r.sold_as_vacant for r in H.normalize_vacant(sales).collect()}
    assert [got[i] for i in range(1, 10)] == ["Yes", "No", "Yes", " y", "No", None, "No", "yes", "No"]


def test_duplicates_before_and_after_fill(sales):
    # Sales 1 and 8 repeat each other with NULL addresses (NULLs compare equal); after the fill,
    # sale 2 joins their group.
    assert {r.unique_id: r.row_num for r in H.find_duplicates(sales).collect()} == {8: 2}
    filled = H.fill_address(sales)
    dups = {r.unique_id: r.row_num for r in H.find_duplicates(filled).collect()}
    assert dups == {2: 2, 8: 3}
    kept = sorted(r.unique_id for r in H.remove_duplicates(filled).collect())
    assert kept == [1, 3, 4, 5, 6, 7, 9]


def test_dedupe_keeps_the_smallest_row_whole_and_shuffles_only_what_is_used(spark, sales):
    first = sales.where("unique_id = 1")
    again = [first.withColumns({"unique_id": F.lit(i).cast("long"), "land_use": F.lit(use), "sale_date": F.lit(at).cast("timestamp_ntz")})
             for i, use, at in ((5, "B", "2015-03-01 10:00:00"), (5, "A", "2015-03-01 12:00:00"), (5, "A", "2015-03-01 11:00:00"), (None, "C", "2015-03-01"))]
    for rows, kept in ((again[:3], (5, "A", 11)), (again[:3] * 2, (5, "A", 11)), (again, (None, "C", 0))):
        table = reduce(DataFrame.unionAll, rows)
        for given in (table, H.standardize_date(table)):
            result = H.remove_duplicates(given)
            assert result.columns == given.columns
            assert [(r.unique_id, r.land_use, r.sale_date.hour) for r in result.collect()] == [kept]
            assert {*result.collect()} <= {*given.collect()}
    priced = H.clean(sales, dedupe=True).select("parcel_id", "unique_id", "sale_date_converted", "sale_price")
    assert "owner_name" not in re.sub(r"Scan [^\n]*", "", priced._jdf.queryExecution().executedPlan().toString())


def test_clean_job_columns_and_dedupe(sales):
    out = H.clean(sales)
    assert out.columns == H.CLEAN_COLUMNS and out.count() == 9
    deduped = {r.unique_id: r for r in H.clean(sales, dedupe=True).collect()}
    assert sorted(deduped) == [1, 3, 4, 5, 6, 7, 9]
    assert deduped[1].property_street == "1  MAIN ST" and deduped[1].sale_date_converted == dt.date(2015, 3, 1)
