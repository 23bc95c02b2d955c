"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_stream(
    spark: SparkSession,
    directory: str,
    schema: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``directory`` (optionally only names matching ``glob``) in arrival order."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def table_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern to stream the table ``name`` of the folder ``root`` from.

    A table of part files is a folder of its own; a single file is picked
    from ``root`` by its name.
    """
    root, file = root.rstrip("/"), f"{name}.parquet"
    single = all(path.endswith(f"/{file}") for path in spark.read.parquet(f"{root}/{file}").inputFiles())
    return (root, file) if single else (f"{root}/{file}", None)


def run_until_caught_up(writer) -> StreamingQuery:
    """Start a query that processes everything available now, then stops; wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_writer(out: str):
    """A ``foreachBatch`` function writing each micro-batch to ``out/batch_id=N``.

    Replaying a batch after a failure overwrites the same folder, so every
    batch is stored exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def job_folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Output and checkpoint folders of a streaming job over ``source`` in the shared folder.

    The folders depend only on the job and the source, so running the job
    again resumes from its checkpoint instead of starting over.
    """
    from tabula.session import output_path, source_key

    key = source_key(source)
    return output_path(spark, "streams", job, key, "out"), output_path(spark, "streams", job, key, "checkpoint")
