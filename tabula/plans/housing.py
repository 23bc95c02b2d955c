"""Cleaning of property sales records.

Input ``property_sales`` (one row per sale, ``unique_id`` unique). Each
step returns a new DataFrame; ``clean`` chains them in the required order
(fill before split and before dedupe) and writes the result once.

Scale notes: the address fill joins a per-parcel ``min`` to the sales that
lack an address (no self-join); duplicate removal is a grouped ``min`` of a struct; the
numbering of repeated sales uses ``global_row_number`` over only the rows
of repeated groups, so one huge group never lands in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.operators.cleaning import update_from
from tabula.operators.numbering import global_row_number, previous_in_order
from tabula.operators.profiling import group_quantiles
from tabula.session import output_path, source_key
from tabula.sources.tables import read_table, write_table

DUPLICATE_KEYS = ["parcel_id", "property_address", "sale_price", "_sale_day", "legal_reference"]
CLEAN_COLUMNS = [
    "unique_id", "parcel_id", "land_use", "sale_price", "legal_reference", "sold_as_vacant", "owner_name",
    "acreage", "sale_date_converted", "property_street", "property_city", "owner_street", "owner_city",
    "owner_state",
]


def standardize_date(sales: DataFrame) -> DataFrame:
    """Adds ``sale_date_converted``: the calendar date of ``sale_date`` (no zone shift)."""
    return sales.withColumn("sale_date_converted", F.to_date("sale_date"))


def address_candidates(sales: DataFrame) -> DataFrame:
    """Each sale lacking an address paired with every other sale of its parcel, and the fill it proposes."""
    a = sales.where(F.col("property_address").isNull() & F.col("parcel_id").isNotNull()).select(
        F.col("unique_id").alias("a_unique_id"), "parcel_id"
    )
    b = sales.where(F.col("parcel_id").isNotNull()).select(
        F.col("unique_id").alias("b_unique_id"), "parcel_id", F.col("property_address").alias("b_property_address")
    )
    pairs = a.join(b, "parcel_id").where(F.col("a_unique_id") != F.col("b_unique_id"))
    return pairs.select(
        "a_unique_id", "parcel_id", "b_unique_id", "b_property_address",
        F.col("b_property_address").alias("proposed_address"),
    )


def fill_address(sales: DataFrame) -> DataFrame:
    """A NULL address takes the smallest address of another sale of the same parcel.

    Only sales that have a parcel and lack an address are joined; all others pass unshuffled.
    """
    has_parcel, has_address = F.col("parcel_id").isNotNull(), F.col("property_address").isNotNull()
    filled = update_from(sales.where(has_parcel & ~has_address), sales.where(has_parcel & has_address), ["parcel_id"],
                         {"property_address": "property_address"})
    return sales.where(~has_parcel | has_address).unionByName(filled)


def split_property_address(sales: DataFrame, column: str = "property_address", trim: bool = False) -> DataFrame:
    """Adds ``property_street`` (before the first comma) and ``property_city`` (after it)."""
    parts = F.split(F.col(column), ",", 2)
    street, city = parts.getItem(0), F.try_element_at(parts, F.lit(2))
    if trim:
        street, city = F.trim(street), F.trim(city)
    return sales.withColumn("property_street", street).withColumn("property_city", city)


def split_owner_address(sales: DataFrame, comma_only: bool = False) -> DataFrame:
    """Adds ``owner_street, owner_city, owner_state``, counted from the right.

    Commas become dots and the text is split at dots (so a dot in the
    street shifts the parts); more than four parts gives NULLs, and a
    missing or empty part is NULL. ``comma_only=True`` splits at commas.
    """
    text = F.col("owner_address") if comma_only else F.regexp_replace("owner_address", ",", ".")
    parts = F.split(text, "," if comma_only else r"\.")
    ok = F.size(parts) <= 4

    def part(n: int):
        return F.when(ok, F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit("")))

    return (
        sales.withColumn("owner_street", part(3))
        .withColumn("owner_city", part(2))
        .withColumn("owner_state", part(1))
    )


def vacant_counts(sales: DataFrame) -> DataFrame:
    """Each stored flag value (NULL a group) with its count of non-NULL values."""
    return sales.groupBy("sold_as_vacant").agg(F.count("sold_as_vacant").alias("count"))


def normalize_vacant(sales: DataFrame) -> DataFrame:
    """``Y`` to ``Yes`` and ``N`` to ``No`` (trailing spaces and case ignored); others unchanged."""
    flag = F.upper(F.rtrim("sold_as_vacant"))
    return sales.withColumn(
        "sold_as_vacant",
        F.when(flag == "Y", "Yes").when(flag == "N", "No").otherwise(F.col("sold_as_vacant")),
    )


def _with_day(sales: DataFrame) -> DataFrame:
    known = "sale_date_converted" in sales.columns
    return sales.withColumn("_sale_day", F.col("sale_date_converted") if known else F.to_date("sale_date"))


def find_duplicates(sales: DataFrame) -> DataFrame:
    """Sales repeating an earlier sale on parcel, address, price, day and legal reference.

    ``row_num`` numbers a group's sales by ``unique_id`` (NULLs equal);
    only rows with ``row_num > 1`` are returned.
    """
    s = _with_day(sales)
    sizes = s.groupBy(*DUPLICATE_KEYS).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1)
    members = s.alias("s").join(
        sizes.alias("g"), [F.col(f"s.{k}").eqNullSafe(F.col(f"g.{k}")) for k in DUPLICATE_KEYS]
    ).select("s.unique_id", *[F.col(f"s.{k}").alias(k) for k in DUPLICATE_KEYS])
    order = [F.col(k).asc_nulls_first() for k in DUPLICATE_KEYS] + [F.col("unique_id")]
    numbered = global_row_number(members, order, name="_pos")
    starts = numbered.groupBy(*DUPLICATE_KEYS).agg(F.min("_pos").alias("_start"))
    ranked = numbered.alias("n").join(
        starts.alias("t"), [F.col(f"n.{k}").eqNullSafe(F.col(f"t.{k}")) for k in DUPLICATE_KEYS]
    ).select("n.unique_id", (F.col("n._pos") - F.col("t._start") + 1).cast("int").alias("row_num"))
    return ranked.where(F.col("row_num") > 1)


def remove_duplicates(sales: DataFrame) -> DataFrame:
    """Keep the lowest-id sale of each duplicate group, all columns unchanged."""
    # What all sales of a group share is taken from the grouping, and the id on its own. Only a query that uses
    # other columns has to shuffle them.
    shared = {c: F.col(c) for c in DUPLICATE_KEYS} | {"sale_date_converted": F.col("_sale_day"), "unique_id": F.col("_first.unique_id")}
    others = [c for c in sales.columns if c not in shared]
    keep = _with_day(sales).groupBy(*DUPLICATE_KEYS).agg(
        F.min(F.struct("unique_id")).alias("_first"), F.min(F.struct("unique_id", *others)).alias("_row"))
    return keep.select(*[shared.get(c, F.col(f"_row.{c}")).alias(c) for c in sales.columns])


def clean(sales: DataFrame, dedupe: bool = False) -> DataFrame:
    """Date, address fill and splits, flag normalisation, optional dedupe, column drops."""
    filled = standardize_date(fill_address(sales))
    if dedupe:
        filled = remove_duplicates(filled)
    out = normalize_vacant(split_owner_address(split_property_address(filled)))
    return out.select(*CLEAN_COLUMNS)


def city_prices(sales: DataFrame) -> DataFrame:
    """Median price per city and year of the cleaned, deduplicated sales, with the change from the year before.

    The year before is the closest earlier one with sales in the city.
    """
    sold = clean(sales, dedupe=True).select(
        F.trim("property_city").alias("city"), F.year("sale_date_converted").alias("year"), "sale_price"
    ).where("city <> '' AND sale_price IS NOT NULL")
    medians = group_quantiles(sold, ["city", "year"], "sale_price", {"median_price": 0.5})
    before = F.lag("median_price").over(Window.partitionBy("city").orderBy("year"))  # one row for each year
    return medians.select(
        "city", "year", F.col("n").alias("sales"), "median_price",
        (F.try_divide(F.col("median_price") - before, before) * 100).alias("change_pct"))


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Neighbouring sales of one parcel in different years, added up by pair of years: their number and log price changes."""
    sold = clean(sales, dedupe=True).where("parcel_id IS NOT NULL AND sale_price > 0").select(
        "parcel_id", "unique_id", "sale_date_converted",
        F.struct(F.year("sale_date_converted").alias("year"), F.ln(F.col("sale_price").cast("double")).alias("price")).alias("sale"))
    pairs = previous_in_order(
        sold, "sale", ["parcel_id"], ["sale_date_converted", "unique_id"], F.year("sale_date_converted"), "before")
    return pairs.where("before.year < sale.year").groupBy(F.col("before.year").alias("earlier"), F.col("sale.year").alias("later")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("sale.price") - F.col("before.price")).alias("change"))


def price_index(sales: DataFrame) -> DataFrame:
    """Yearly price level, 100 in the earliest year, fitted to the price changes of parcels sold more than once.

    Least squares over the logarithms of all pairs of sales. Only the sums
    by pair of years are collected, so the fit is small however many sales
    there are. Years that no chain of pairs links to the earliest are left out.
    """
    sums = [(row.earlier, row.later, row.pairs, row.change) for row in repeat_sales(sales).collect()]
    linked = {min(earlier for earlier, *_ in sums)} if sums else set()
    while grown := {year for pair in sums for year in pair[:2] if linked & set(pair[:2])} - linked:
        linked |= grown
    years = sorted(linked)
    place = {year: i for i, year in enumerate(years)}
    weights, changes = np.zeros((len(years), len(years))), np.zeros(len(years))
    for earlier, later, pairs, change in sums:
        if earlier in linked:
            a, b = place[earlier], place[later]
            weights[[a, b], [a, b]] += pairs
            weights[[a, b], [b, a]] -= pairs
            changes[b] += change
            changes[a] -= change
    level = np.zeros(len(years))
    if years:
        level[1:] = np.linalg.solve(weights[1:, 1:], changes[1:])
    rows = [(year, float(100 * np.exp(level[i])), int(weights[i, i])) for year, i in place.items()]
    return sales.sparkSession.createDataFrame(rows, "year int, price_index double, pairs long")


# ---------------------------------------------------------------- jobs


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "property_sales")


def standardize_date_job(spark: SparkSession, root: str) -> DataFrame:
    return standardize_date(_sales(spark, root)).select("unique_id", "sale_date_converted")


def address_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return address_candidates(_sales(spark, root))


def fill_address_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_address(_sales(spark, root)).select("unique_id", "property_address")


def split_property_address_job(spark: SparkSession, root: str) -> DataFrame:
    return split_property_address(_sales(spark, root)).select("unique_id", "property_street", "property_city")


def split_owner_address_job(spark: SparkSession, root: str) -> DataFrame:
    return split_owner_address(_sales(spark, root)).select("unique_id", "owner_street", "owner_city", "owner_state")


def vacant_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return vacant_counts(_sales(spark, root))


def normalize_vacant_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize_vacant(_sales(spark, root)).select("unique_id", "sold_as_vacant")


def price_index_job(spark: SparkSession, root: str) -> DataFrame:
    return price_index(_sales(spark, root))


def city_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return city_prices(_sales(spark, root))


def find_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return find_duplicates(_sales(spark, root))


def remove_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return remove_duplicates(_sales(spark, root))


def clean_job(spark: SparkSession, root: str, dedupe: bool = False) -> DataFrame:
    """Run the cleaning and write the result once as a new table, replacing any earlier one."""
    path = output_path(spark, "housing", "property_sales_clean", source_key(root))
    return write_table(clean(_sales(spark, root), dedupe=dedupe), path)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

STANDARDIZE_DATE_SQL = "SELECT unique_id, CAST(sale_date AS DATE) AS sale_date_converted FROM property_sales"

ADDRESS_CANDIDATES_SQL = """
SELECT a.unique_id AS a_unique_id, a.parcel_id, b.unique_id AS b_unique_id, b.property_address AS b_property_address,
       COALESCE(a.property_address, b.property_address) AS proposed_address
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""

_FILLED = """
filled AS (SELECT s.* REPLACE (COALESCE(s.property_address,
             (SELECT MIN(d.property_address) FROM property_sales d
              WHERE d.parcel_id = s.parcel_id AND d.unique_id <> s.unique_id)) AS property_address)
           FROM property_sales s)"""

FILL_ADDRESS_SQL = "WITH" + _FILLED + "\nSELECT unique_id, property_address FROM filled"

_STREET = "CASE WHEN strpos({a}, ',') > 0 THEN substr({a}, 1, strpos({a}, ',') - 1) ELSE {a} END"
_CITY = "CASE WHEN strpos({a}, ',') > 0 THEN substr({a}, strpos({a}, ',') + 1) END"
_OWNER_PARTS = "string_split(replace(owner_address, ',', '.'), '.')"


def _owner(n: int) -> str:
    return f"CASE WHEN len({_OWNER_PARTS}) <= 4 THEN NULLIF({_OWNER_PARTS}[-{n}], '') END"


SPLIT_PROPERTY_ADDRESS_SQL = f"""
SELECT unique_id, {_STREET.format(a='property_address')} AS property_street,
       {_CITY.format(a='property_address')} AS property_city FROM property_sales
"""

SPLIT_OWNER_ADDRESS_SQL = f"""
SELECT unique_id, {_owner(3)} AS owner_street, {_owner(2)} AS owner_city, {_owner(1)} AS owner_state
FROM property_sales
"""

VACANT_COUNTS_SQL = "SELECT sold_as_vacant, COUNT(sold_as_vacant) AS count FROM property_sales GROUP BY sold_as_vacant"

_VACANT = """CASE WHEN upper(rtrim(sold_as_vacant, ' ')) = 'Y' THEN 'Yes'
     WHEN upper(rtrim(sold_as_vacant, ' ')) = 'N' THEN 'No' ELSE sold_as_vacant END"""

NORMALIZE_VACANT_SQL = f"SELECT unique_id, {_VACANT} AS sold_as_vacant FROM property_sales"

_NUMBERED = """
numbered AS (SELECT *, CAST(ROW_NUMBER() OVER (
    PARTITION BY parcel_id, property_address, sale_price, CAST(sale_date AS DATE), legal_reference
    ORDER BY unique_id) AS INTEGER) AS row_num FROM {src})"""

FIND_DUPLICATES_SQL = "WITH" + _NUMBERED.format(src="property_sales") + """
SELECT unique_id, row_num FROM numbered WHERE row_num > 1
"""

REMOVE_DUPLICATES_SQL = "WITH" + _NUMBERED.format(src="property_sales") + """
SELECT * EXCLUDE (row_num) FROM numbered WHERE row_num = 1
"""

CLEAN_SQL = "WITH" + _FILLED + f"""
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference, {_VACANT} AS sold_as_vacant, owner_name, acreage,
       CAST(sale_date AS DATE) AS sale_date_converted,
       {_STREET.format(a='property_address')} AS property_street, {_CITY.format(a='property_address')} AS property_city,
       {_owner(3)} AS owner_street, {_owner(2)} AS owner_city, {_owner(1)} AS owner_state
FROM filled
"""
