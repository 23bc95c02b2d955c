"""Exact top-k search by inner product, block by block.

Vectors are cut into segments, and each segment into blocks of neighbouring
rows with the largest and smallest value per term. Per query, small panels of
blocks are taken in order of the highest score that their terms allow, and scoring
stops as soon as no remaining panel can reach the query's k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow
from tabula.llm.vectors import BLOCK_ROWS, QUERY_ROWS, Best, best_per_query, block, meet_blocks, pack_blocks, rows_of, usable_vectors
from tabula.sources.tables import read_table

RANGE_ROWS = 64
PANEL_RANGES = 8  # neighbouring ranges that are scored together


def _index(batches, rows: int):
    """Order a segment so that like vectors are neighbours, and add each range's extreme terms."""
    for row in rows_of(batches):
        ids, data = block(row["ids"], row["data"])
        pivots = data[:: max(1, len(data) // 32)]
        nearest = np.argmax(data @ pivots.T - (pivots ** 2).sum(axis=1) / 2, axis=1)
        order = np.lexsort((ids, nearest))
        ids, data = ids[order], data[order]
        starts = np.arange(0, len(ids), rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["key"]], pa.int64()),
             *(pa.array([a.tobytes()], pa.binary()) for a in
               (ids, data, np.maximum.reduceat(data, starts), np.minimum.reduceat(data, starts)))],
            names=["key", "ids", "data", "high", "low"])


def search_segment(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, data: np.ndarray,
                   high: np.ndarray, low: np.ndarray, k: int, rows: int) -> Best:
    """The ``k`` best ids and scores per query within one segment."""
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds = np.maximum.reduceat(bounds, np.arange(0, bounds.shape[1], PANEL_RANGES), axis=1)
    order = np.argsort(-bounds, axis=1)
    best, everyone = Best(len(queries), k), np.arange(len(queries))
    for turn in range(bounds.shape[1]):
        panels = order[:, turn]
        going = bounds[everyone, panels] >= best.scores[:, -1]
        if not going.any():
            break
        for p in np.unique(panels[going]):
            who = np.flatnonzero(going & (panels == p))
            some = slice(p * PANEL_RANGES * rows, (p + 1) * PANEL_RANGES * rows)
            scores = queries[who] @ data[some].T
            scores[query_ids[who][:, None] == ids[some][None, :]] = -np.inf
            best.add(who, scores, ids[some])
    return best


def _search(batches, k: int, rows: int):
    for row in rows_of(batches):
        query_ids, queries = block(row["query_ids"], row["query_data"])
        ids, data = block(row["ids"], row["data"])
        high, low = (np.frombuffer(row[n], np.float64).reshape(-1, data.shape[1]) for n in ("high", "low"))
        who, found, scores = search_segment(queries, query_ids, ids, data, high, low, k, rows).found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[who]), pa.array(found), pa.array(scores.astype(np.int64))], names=["query_id", "vec_id", "score"])


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products over all ``vectors`` but its own id, ties to the smaller id.

    Both tables hold ``vec_id`` and ``vector``, whole numbers as doubles: scores
    are exact while they stay below 2**53. The queries are a stated set; each
    block of them visits every segment once.
    """
    segments = max(1, -(-vectors.count() // BLOCK_ROWS))
    place = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(segments))
    packed = pack_blocks(vectors.withColumn("key", place), 2 * BLOCK_ROWS)
    indexed = map_arrow(packed, _index, "key bigint, ids binary, data binary, high binary, low binary", RANGE_ROWS)
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    asked = pack_blocks(queries.withColumn("key", F.pmod(F.xxhash64("vec_id"), F.lit(groups))), 2 * QUERY_ROWS)
    visits = asked.select(F.col("ids").alias("query_ids"), F.col("data").alias("query_data"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))).alias("key"))
    found = map_arrow(meet_blocks(visits, indexed), _search, "query_id bigint, vec_id bigint, score bigint", k, RANGE_ROWS)
    return best_per_query(found, k, largest=True)


def top_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-scoring vectors for every fiftieth vector, with components in whole 1/256 steps."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"))
    steps = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return top_k_inner_product(steps, steps.where("vec_id % 50 = 0"), k=5)
