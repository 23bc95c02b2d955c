"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)`` and works on everything that the
stage before it kept; its result is written and read again before the next one.
All stages take tables without rows, NULL or repeated ids, repeated rows, NULL
and empty texts, and further columns of any name, which they pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm import near_duplicates, packing, secret_scan, toxicity
from tabula.session import output_path, run_id
from tabula.sources.tables import read_table, write_table

# Removed documents up to which their keys are sent to every task.
MOST_BROADCAST = 500_000


def _plainly_named(docs: DataFrame) -> DataFrame:
    """The same table with columns that no operator's own can clash with."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"given_{i}" for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity score rejects. The model learns from the documents it is given.

    Each row is judged by its text alone; one without text stays.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_documents(_plainly_named(docs), model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).drop("score").toDF(*docs.columns)


def _with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row as ``row_key``: the id, or the place where ids repeat or are missing."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    # Written, so that every later reading sees the same numbers.
    return write_table(docs.withColumn("row_key", F.monotonically_increasing_id()), output_path(spark, "pipeline", run_id(), "numbered"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Where ids repeat or are missing, the first row of a group stays, whatever
    its id. Documents without words are no duplicates of each other; all stay.
    """
    keyed = _with_row_key(spark, _plainly_named(docs))
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    folder = output_path(spark, "pipeline", run_id(), "removed")
    removed = write_table(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key")), folder)
    few = removed.count() <= MOST_BROADCAST
    return keyed.join(F.broadcast(removed) if few else removed, "row_key", "left_anti").drop("row_key").toDF(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and the length of changed texts brought up to date.

    NULL and empty texts stay as they are.
    """
    named = _plainly_named(docs).withColumn("text_before", F.col("text"))
    masked = secret_scan.mask_secrets(secret_scan.scan_secrets(named, secret_scan.train_models(docs)))
    length = f"given_{docs.columns.index('n_chars')}"
    new = F.when(F.col("text") != F.col("text_before"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col(length))
    return masked.withColumn(length, new).drop("text_before").toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences.

    A document without text is one piece of one token; repeated rows are packed as often as they occur.
    """
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = output_path(spark, "pipeline", run_id())
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
