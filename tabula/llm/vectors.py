"""Vector tables in blocks: which vectors count, and packing them into matrices by a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow

BLOCK_ROWS = 4096
QUERY_ROWS = 512


def usable_vectors(df: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    NULL and empty vectors, and those holding NULL or non-finite components,
    take no part; with ``nonzero`` neither do all-zero ones. Where lengths
    differ, the most frequent length counts.
    """
    vectors = df.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where((F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
    if nonzero:
        vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    common = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (common["n"] if common else 0))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _pack(batches, rows: int):
    """One row per run of equal keys and at most ``rows`` vectors."""
    key, ids, parts, held = None, [], [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([key], pa.int64()), pa.array([np.concatenate(ids).tobytes()], pa.binary()),
             pa.array([np.concatenate(parts).tobytes()], pa.binary())], names=["key", "ids", "data"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        vec_ids, data = batch.column("vec_id").to_numpy(), matrix_of(batch.column("vector"))
        for run in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
            start, stop = int(run[0]), int(run[-1]) + 1
            while start < stop:
                if held and (keys[start] != key or held == rows):
                    yield packed()
                    ids, parts, held = [], [], 0
                key, take = int(keys[start]), min(stop - start, rows - held)
                ids.append(vec_ids[start:start + take])
                parts.append(data[start:start + take])
                held, start = held + take, start + take
    if held:
        yield packed()


def pack_blocks(vectors: DataFrame, rows: int, parts: str | None = None) -> DataFrame:
    """``vectors`` (key, vec_id, vector) as rows (key, ids, data) of at most ``rows`` vectors each.

    The column named ``parts`` says over how many tasks a key's rows are dealt,
    so that a frequent key does not fill one.
    """
    salt = F.pmod(F.xxhash64("vec_id"), F.col(parts)) if parts else F.lit(0)
    runs = vectors.select("key", "vec_id", "vector", salt.alias("salt")).repartition("key", "salt").sortWithinPartitions("key", "salt")
    return map_arrow(runs.drop("salt"), _pack, "key bigint, ids binary, data binary", rows)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of small batches of large values, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def block(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of a packed row."""
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(data, np.float64).reshape(len(found), -1)


def meet_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of packed blocks joined by ``key``, by sorting.

    Blocks are far larger than the sizes that Spark measures after compression,
    so neither side is ever sent whole to every task.
    """
    return left.hint("merge").join(right.hint("merge"), "key")


class Best:
    """The ``k`` highest scores, and their ids, of each of ``n`` queries; ties go to the smaller id (score -inf: fewer)."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), -np.inf)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a matrix of scores, with a row for each query in ``who`` and a column for each id; -inf is left out."""
        k, floor = self.scores.shape[1], self.scores[who, -1]
        new = np.flatnonzero(floor == -np.inf)
        if len(new) and scores.shape[1] > k:
            floor[new] = np.partition(scores[new], -k, axis=1)[:, -k]
        row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        self.add_pairs(who[row], scores[row, column], ids[column])

    def add_pairs(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in single scores, each with its query and id."""
        k, last, last_id = self.scores.shape[1], self.scores[who, -1], self.ids[who, -1]
        better = (scores > last) | ((scores == last) & (ids < last_id))
        who, scores, ids = who[better], scores[better], ids[better]
        touched = np.unique(who)
        who = np.concatenate([np.repeat(touched, k), who])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, who))
        who, scores, ids = who[order], scores[order], ids[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        first = place < k
        self.scores[who[first], place[first]] = scores[first]
        self.ids[who[first], place[first]] = ids[first]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, id and score of all that was found."""
        who, place = np.nonzero(self.scores > -np.inf)
        return who, self.ids[who, place], self.scores[who, place]


def best_per_query(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """The ``k`` best rows of each query in (query_id, vec_id, score), ranked from 1, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
