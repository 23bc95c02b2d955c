"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A change inserts a document's count, deletes it or revises it. Each batch is
reduced to signed sums per key and stored under its own name; totals are the
sum over all batches. A batch that was committed before is not applied again,
so a job can safely be repeated after a failure.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.byte_bpe import encode_column
from tabula.llm.tokenizing import tokenizer_folder, tokenizer_from_file
from tabula.session import output_path, run_id, source_key
from tabula.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
# For estimates before the exact count is known.
BYTES_A_TOKEN = 4


def signed_changes(changes: DataFrame) -> DataFrame:
    """Sums per key of ``changes`` (the keys, ``op``, ``n_tokens`` and ``old_tokens``).

    ``insert`` adds a document with ``n_tokens``, ``delete`` takes one with
    ``old_tokens`` away and ``revise`` replaces ``old_tokens`` by ``n_tokens``.
    NULL counts are 0, and NULL keys form groups of their own. Another ``op``
    fails the batch.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("op", F.lit("NULL"))))
    documents = F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).when(F.col("op") == "revise", 0)
    tokens = F.when(F.col("op") == "insert", new).when(F.col("op") == "delete", -old).when(F.col("op") == "revise", new - old)
    return changes.groupBy(*KEYS).agg(
        F.sum(documents.otherwise(unknown.cast("int"))).alias("documents"),
        F.sum(tokens.otherwise(0)).alias("tokens"),
    )


def _commits(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema("batch string").parquet(f"{ledger}/commits")
    except AnalysisException:  # nothing has been committed yet
        return spark.createDataFrame([], "batch string")


def apply_batch(changes: DataFrame, ledger: str, batch: str) -> bool:
    """Commit ``changes`` as ``batch``; False if that batch was committed before and nothing was done.

    A batch counts once its name is in the list of commits, which is written
    last. What a failed attempt left is overwritten. One writer at a time.
    """
    spark = changes.sparkSession
    if not _commits(spark, ledger).where(F.col("batch") == batch).isEmpty():
        return False
    sums = signed_changes(changes).withColumn("batch", F.lit(batch))
    sums.write.mode("overwrite").parquet(f"{ledger}/changes/{source_key(batch)}")
    spark.createDataFrame([(batch,)], "batch string").write.mode("append").parquet(f"{ledger}/commits")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens per key over all committed batches; keys that came down to nothing are left out."""
    changes = spark.read.parquet(f"{ledger}/changes/*").join(_commits(spark, ledger).distinct(), "batch", "left_semi")
    summed = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where((F.col("documents") != 0) | (F.col("tokens") != 0))


def token_totals_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Documents and tokens per key over every document, also those without tokens.

    Estimates from the length are loaded first, then one batch brings them to
    the exact counts: estimates are revised, and a document without tokens is
    deleted and entered anew with a count of 0.
    """
    version = "byte_bpe_50k"
    model = tokenizer_from_file(f"{tokenizer_folder(folder)}/{version}.json")
    base = output_path(spark, "token_counts", run_id())
    estimate = F.coalesce(F.ceil(F.octet_length("text") / BYTES_A_TOKEN), F.lit(0)).cast("long")
    documents = read_table(spark, root, "documents").withColumn("old_tokens", estimate)
    counts = encode_column(documents, model, keep=["doc_id", "source", "lang", "old_tokens"]).drop("ids").withColumn("tokenizer", F.lit(version))
    counts.write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    load = counts.withColumns({"op": F.lit("insert"), "n_tokens": F.col("old_tokens")})
    apply_batch(load, f"{base}/ledger", "estimates")
    ops = F.when(F.col("n_tokens") > 0, F.array(F.lit("revise"))).otherwise(F.array(F.lit("delete"), F.lit("insert")))
    apply_batch(counts.withColumn("op", F.explode(ops)), f"{base}/ledger", "exact")
    return totals(spark, f"{base}/ledger")
