"""Token-id files: documents in id order, compressed by the range coder, read back per document.

A file row ("segment") holds whole documents: their ids and lengths, and the
coded blocks with their sizes and checksums. Segments are stored as Parquet, so
any store that Spark writes can hold them and a lost task leaves no half file.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow, pieces, texts_of
from tabula.llm.range_coder import decode_blocks, encode_blocks
from tabula.llm.tokenizing import encoder, tokenizer_folder, tokenizer_from_file
from tabula.session import output_path, run_id
from tabula.sources.tables import read_table, write_table

SEGMENT_IDS = 8 << 20
_SEGMENT = ("shard int, segment int, n_ids bigint, doc_ids array<bigint>, doc_tokens array<int>, "
            "payload binary, block_words binary, block_crc32 binary")


def _segment(shard: int, number: int, doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    columns = {
        "shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()),
        "n_ids": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_tokens": pa.array([[len(e) // 4 for e in encoded]], pa.list_(pa.int32())),
    }
    for name, value in zip(("payload", "block_words", "block_crc32"), encode_blocks(ids)):
        columns[name] = pa.array([value], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _write(batches, model: str, end_id: int):
    shard, number, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
    doc_ids: list = []
    encoded: list[bytes] = []
    size = 0
    for batch in pieces(batches, "text"):
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(model).encode(texts_of(batch, "text"))):
            if encoded and size + len(ids) // 4 >= SEGMENT_IDS:
                yield _segment(shard, number, doc_ids, encoded)
                doc_ids, encoded, size, number = [], [], 0, number + 1
            doc_ids.append(doc_id)
            encoded.append(ids + end)
            size += len(ids) // 4 + 1
    if encoded:
        yield _segment(shard, number, doc_ids, encoded)


def _read(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            raw = decode_blocks(one["payload"], one["block_words"], one["block_crc32"], one["n_ids"]).tobytes()
            lengths = np.array(one["doc_tokens"], np.int64)
            starts = np.cumsum(lengths) - lengths
            sums = [zlib.crc32(raw[4 * s:4 * (s + n)]) for s, n in zip(starts.tolist(), lengths.tolist())]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([one["shard"]] * n, pa.int32()), pa.array([one["segment"]] * n, pa.int32()),
                 pa.array(one["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(sums, pa.int64())],
                names=["shard", "segment", "doc_id", "inner", "n_tokens", "ids_crc32"],
            )


def write_token_files(documents: DataFrame, path: str, model: str, end_id: int) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order.

    NULL texts count as empty; documents without an id come first. Returns the segments read back.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_table(map_arrow(ordered, _write, _SEGMENT, model, end_id), path)


def read_token_files(segments: DataFrame) -> DataFrame:
    """Each document's place among all ids, its token count and the CRC-32 of its ids, decoded from the files."""
    documents = map_arrow(segments, _read, "shard int, segment int, doc_id bigint, inner bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per segment of millions of ids, so a single ordered window is small.
    before = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    places = segments.select("shard", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("outer"))
    return documents.join(places, ["shard", "segment"]).select(
        "doc_id", (F.col("outer") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all documents' ids under the 49k word vocabulary to compressed files and report what they hold."""
    model = tokenizer_from_file(f"{tokenizer_folder(folder)}/word_bpe_49k.json")
    path = output_path(spark, "token_files", run_id())
    return read_token_files(write_token_files(read_table(spark, root, "documents"), path, model, end_id=1))
