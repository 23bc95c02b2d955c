"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under a leaf.
A query walks the tree best bin first: a priority queue gives the nearest node
not yet opened, until enough leaves are visited. How many are enough is measured
on sample queries whose true neighbours are known, by widening the visits until
the wanted recall is reached.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow
from tabula.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best_per_query, block, matrix_of, meet_blocks, pack_blocks, rows_of, usable_vectors
from tabula.session import output_path, run_id
from tabula.sources.tables import read_table, write_table

SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 200
BRANCHES = 8
LEAF_SAMPLE = 100
RECALL = 0.96


class Tree:
    """Centres of all nodes, each node's children, and the leaf number of nodes without."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_size: int = LEAF_SAMPLE, seed: int = 7):
        self.centres: list[np.ndarray] = [sample.mean(axis=0)]
        self.children: list[list[int]] = [[]]
        random = np.random.default_rng(seed)
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= leaf_size:
                continue
            centres, member = self._split(rows, branches, random)
            if len(centres) < 2:
                continue
            for c, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), rows[member == c]))
                self.centres.append(centre)
                self.children.append([])
        self.table = np.array(self.centres)
        self.leaf = np.cumsum([not c for c in self.children]) - 1
        self.leaves = int(self.leaf[-1]) + 1

    @staticmethod
    def _split(rows: np.ndarray, branches: int, random, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        different = np.unique(rows, axis=0)
        centres = different[random.choice(len(different), min(branches, len(different)), replace=False)]
        for _ in range(rounds):
            member = np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
            used = np.unique(member)
            centres = np.array([rows[member == c].mean(axis=0) for c in used])
        member = np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        used, member = np.unique(member, return_inverse=True)
        return centres[used], member

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, going down to the nearest child."""
        at = np.zeros(len(rows), np.int64)
        found = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, who = waiting.pop()
            children = self.children[node]
            if not children:
                found[who] = self.leaf[node]
                continue
            centres = self.table[children]
            at = np.argmin((centres ** 2).sum(axis=1) - 2 * rows[who] @ centres.T, axis=1)
            waiting += [(child, who[at == c]) for c, child in enumerate(children) if (at == c).any()]
        return found

    def walk(self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves, always opening the nearest waiting node.

        More follow until they hold ``least`` vectors, by the ``sizes`` of the leaves.
        """
        distance = ((self.table - query) ** 2).sum(axis=1).tolist()
        queue, found, held = [(distance[0], 0)], [], 0
        while queue and (len(found) < visits or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(int(self.leaf[node]))
                held += (sizes or {}).get(found[-1], 0)
            for child in self.children[node]:
                heapq.heappush(queue, (distance[child], child))
        return found


def _file(batches, tree: Tree):
    for batch in batches:
        if batch.num_rows:
            leaves = tree.file(matrix_of(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([pa.array(leaves), *batch.columns], names=["key", *batch.schema.names])


def _visit(batches, tree: Tree, visits: int, sizes: dict[int, int], least: int):
    for batch in batches:
        if batch.num_rows:
            walks = [tree.walk(q, visits, sizes, least) for q in matrix_of(batch.column("vector"))]
            rows = batch.take(pa.array(np.repeat(np.arange(len(walks)), [len(w) for w in walks])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(walks)), *rows.columns], names=["key", *batch.schema.names])


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int) -> list[tuple]:
    """(query, id, distance) of each query's ``k`` nearest rows but itself, ties to the smaller id."""
    found = []
    rough = (data ** 2).sum(axis=1) - 2 * queries @ data.T
    scale = (data ** 2).sum(axis=1).max(initial=0) + (queries ** 2).sum(axis=1)
    rough[query_ids[:, None] == ids[None, :]] = np.inf
    for i, row in enumerate(rough):
        edge = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
        # Whatever rounding could bring among the nearest is measured exactly.
        near = np.flatnonzero((row <= edge + 1e-9 * scale[i]) & (row < np.inf))
        exact = np.sqrt(((data[near] - queries[i]) ** 2).sum(axis=1))
        first = np.lexsort((ids[near], exact))[:k]
        found += zip([int(query_ids[i])] * len(first), ids[near][first].tolist(), exact[first].tolist())
    return found


def _compare(batches, k: int):
    for row in rows_of(batches):
        found = nearest(*block(row["query_ids"], row["query_data"]), *block(row["ids"], row["data"]), k)
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                         names=["query_id", "vec_id", "score"])


def _compare_all(batches, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Sample queries against every filed row, keeping the neighbours' leaves."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("vec_id").to_numpy()
        leaf_of = dict(zip(ids.tolist(), batch.column("key").to_pylist()))
        found = nearest(query_ids, queries, ids, matrix_of(batch.column("vector")), k)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
             pa.array([f[2] for f in found], pa.float64()), pa.array([leaf_of[f[1]] for f in found], pa.int64())],
            names=["query_id", "vec_id", "score", "key"])


def fit_tree(vectors: DataFrame, limit: int = SAMPLE_ROWS) -> Tree | None:
    """A tree over at most ``limit`` vectors, those with the smallest hash of their id; None for an empty table."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(limit).collect()
    return Tree(np.array([r["vector"] for r in rows])) if rows else None


def visits_for_recall(filed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float = RECALL,
                      limit: int = SAMPLE_QUERIES) -> int:
    """How many leaves to visit so that sample queries find ``recall`` of their true ``k`` nearest in all rows."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(limit).collect()
    if not sample:
        return 1
    asked = {r["vec_id"]: np.array(r["vector"]) for r in sample}
    found = map_arrow(filed, _compare_all, "query_id bigint, vec_id bigint, score double, key bigint",
                      np.array([*asked]), np.array([*asked.values()]), k)
    leaves = found.select("query_id", "vec_id", F.struct("vec_id", "key").alias("v"), "score")
    best = best_per_query(leaves.select("query_id", F.col("v").alias("vec_id"), "score"), k, largest=False)
    place = {q: {leaf: i for i, leaf in enumerate(tree.walk(v, tree.leaves))} for q, v in asked.items()}
    depth = np.sort([place[r["query_id"]][r["vec_id"]["key"]] for r in best.collect()])
    return int(depth[min(len(depth) - 1, int(np.ceil(recall * len(depth))))]) + 1 if len(depth) else 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest vectors found (Euclidean), its own id left out, ties to the smaller id.

    Both tables hold ``vec_id`` and ``vector``. Distances are exact; some
    neighbours may be missed, as many as the calibrated recall allows.
    """
    tree = fit_tree(vectors)
    if tree is None:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    schema = "key bigint, vec_id bigint, vector array<double>"
    filed = write_table(map_arrow(vectors, _file, schema, tree), output_path(vectors.sparkSession, "vector_tree", run_id()))
    visits = visits_for_recall(filed, queries, tree, k)
    held = {r["key"]: r["count"] for r in filed.groupBy("key").count().collect()}
    # One more than k, as a query may meet itself.
    asked = map_arrow(queries, _visit, schema, tree, visits, held, k + 1)
    # A large leaf, and the queries that visit it, are dealt over a task for each block; there are few leaves.
    sizes = F.broadcast(filed.groupBy("key").agg(F.ceil(F.count("vec_id") / BLOCK_ROWS).alias("parts")))
    blocks = pack_blocks(asked.join(sizes, "key"), QUERY_ROWS, "parts")
    blocks = blocks.select("key", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    leaves = pack_blocks(filed.join(sizes, "key"), BLOCK_ROWS, "parts")
    found = map_arrow(meet_blocks(blocks, leaves), _compare, "query_id bigint, vec_id bigint, score double", k)
    return best_per_query(found, k, largest=False)


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"), nonzero=True)
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)
