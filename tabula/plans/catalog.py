"""Product catalogue extraction from stored web pages (``catalog_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.text import parse_price
from tabula.operators.extraction import extract_cards, extract_products
from tabula.operators.numbering import global_row_number
from tabula.sources.tables import csv_sink, read_table


def extract_products_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_products(read_table(spark, root, "catalog_pages"))


def price_comparison(pages: DataFrame) -> DataFrame:
    """For each title that at least two sites offer in one currency: the cheapest site and the range of prices.

    The site is the host name in the page's address; at equal prices the
    first in binary order is the cheapest. Offers are added up per site first, so
    a title on very many pages is reduced before it is grouped.
    """
    site = F.lower(F.regexp_extract("url", "//([^/]*)", 1))
    sites = pages.select("page_id", site.alias("site")).where("site <> ''").dropDuplicates(["page_id"])
    offers = extract_cards(pages).select(
        "page_id", "title", F.substring("price_text", 1, 1).alias("currency"), parse_price("price_text").alias("price"),
    ).where("title IS NOT NULL AND price IS NOT NULL")
    per_site = offers.join(sites, "page_id").groupBy("title", "currency", "site").agg(
        F.count(F.lit(1)).alias("offers"), F.min("price").alias("low"), F.max("price").alias("high"))
    return per_site.groupBy("title", "currency").agg(
        F.count(F.lit(1)).alias("site_count"), F.sum("offers").alias("offers"), F.min("low").alias("min_price"),
        F.max("high").alias("max_price"), F.min(F.struct("low", "site"))["site"].alias("cheapest_site"),
    ).where("site_count >= 2").withColumn(
        "saving_pct", F.try_divide(F.col("max_price") - F.col("min_price"), "max_price") * 100)


def price_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return price_comparison(read_table(spark, root, "catalog_pages"))


def export_catalog(products: DataFrame, path: str) -> None:
    """Write all records in page and position order as CSV with a 0-based index and the
    columns ``Title, Price, Star Rating``, replacing any earlier file set."""
    renamed = products.select(
        "page_id", "position", F.col("title").alias("Title"), F.col("price").alias("Price"),
        F.col("star_rating").alias("Star Rating"),
    )
    numbered = global_row_number(renamed, ["page_id", "position"], name="_row")
    out = numbered.select((F.col("_row") - 1).alias("index"), "Title", "Price", "Star Rating").orderBy("index")
    csv_sink(out, path)


EXPORT_SCHEMA = "index long, Title string, Price double, `Star Rating` string"


def export_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract the products of ``root``'s stored pages, export them as CSV and return the file read back."""
    from tabula.session import output_path, source_key
    from tabula.sources.tables import csv_scan

    path = output_path(spark, "catalog", "export", source_key(root))
    export_catalog(extract_products_job(spark, root), path)
    return csv_scan(spark, path, EXPORT_SCHEMA)
