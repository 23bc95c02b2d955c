"""Reading, writing and declaring tables.

Jobs read Parquet tables by path (``read_table``), write results once with
``write_table`` and return a DataFrame read back from what they wrote, so
callers never recompute a job's lineage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``root``.

    With ``schema`` the declared types are applied (missing columns read as
    NULL); without it the file's own schema is used.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Iterable[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Text comes back as it was written: doubled quotes, line breaks and outer spaces included.
_CSV_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header. A declared schema avoids the extra inference pass.

    Quotes inside quoted fields are doubled (RFC 4180), as ``csv_sink`` writes them.
    Without ``multi_line`` no field may hold a line break, and large files are split between tasks.
    """
    reader = spark.read.options(header=True, multiLine=multi_line, **_CSV_TEXT)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, index_name: str | None = None, order: list[str] | None = None) -> None:
    """Overwrite ``path`` with CSV parts with a header.

    With ``index_name``, a 0-based row index in ``order`` (default: all
    columns) is added as the first column, numbered without gaps.
    """
    if index_name:
        from tabula.operators.numbering import global_row_number

        numbered = global_row_number(df, order or df.columns, name=index_name)
        df = numbered.select((F.col(index_name) - 1).alias(index_name), *df.columns).orderBy(index_name)
    df.write.mode("overwrite").options(header=True, **_CSV_TEXT).csv(path)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Drop ``name`` with its tables if the catalog has it, then create it at ``location``."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")


def create_table(spark: SparkSession, qualified_name: str, ddl: str) -> None:
    """Declare a Parquet table from column DDL (defaults allowed); safe to rerun."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(f"CREATE TABLE {qualified_name} ({ddl}) USING parquet")


def insert_rows(df: DataFrame, qualified_name: str, columns: list[str] | None = None) -> None:
    """Append rows to a declared table; named columns let omitted ones take their defaults."""
    spark = df.sparkSession
    import uuid

    view = f"_insert_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    cols = columns or df.columns
    col_list = ", ".join(f"`{c}`" for c in cols)
    spark.sql(f"INSERT INTO {qualified_name} ({col_list}) SELECT {col_list} FROM {view}")
    spark.catalog.dropTempView(view)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view. Parts of ``df`` that are checkpointed stay as they are; the rest is evaluated on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def date_range(spark: SparkSession, start: str, periods: int, name: str = "date") -> DataFrame:
    """One row per consecutive day from ``start``."""
    return spark.range(periods).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias(name))


def file_manifest(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """A table of ``(path, dir, name)`` for the files under ``root``, without reading contents.

    The binary-file source skips empty files and names starting with ``_`` or ``.``.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(root)
        .select("path")
    )
    return listing.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("dir"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("name"),
    )


# Labels and value ranges of generated retail sales.
SALES_REGIONS = ["North", "South", "East", "West"]
SALES_PRODUCTS = ["Shoes", "Shirts", "Pants"]


def generate_sales(spark: SparkSession, n: int, seed: int = 42, start: str = "2023-01-01") -> DataFrame:
    """A seeded retail sales table of ``n`` rows generated in parallel.

    Row ``i`` falls on day ``start + i`` and draws region, product, units
    (10-99) and unit price (20-149) from hashes of ``(seed, i)``, so the
    table is the same however it is partitioned. Revenue is units times price.
    """
    def draw(k: int, size: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(k)), F.lit(size))

    regions = F.array(*[F.lit(r) for r in SALES_REGIONS])
    products = F.array(*[F.lit(p) for p in SALES_PRODUCTS])
    rows = spark.range(n).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date"),
        F.element_at(regions, (draw(1, len(SALES_REGIONS)) + 1).cast("int")).alias("region"),
        F.element_at(products, (draw(2, len(SALES_PRODUCTS)) + 1).cast("int")).alias("product"),
        (draw(3, 90) + 10).alias("units_sold"),
        (draw(4, 130) + 20).alias("unit_price"),
    )
    return rows.withColumn("revenue", F.col("units_sold") * F.col("unit_price"))
