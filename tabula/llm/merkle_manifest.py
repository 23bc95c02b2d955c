"""A Merkle manifest of a dataset, with a proof of inclusion for every row.

Each row is a leaf, each group of rows a tree over its leaves in key order, and
the groups' roots are the leaves of one more tree. A node joins up to 16 nodes of
the level below. Only every second level is stored. A proof needs the levels in
between as well: they are worked out again for one aligned subtree of 256 nodes
at a time, give the siblings of its nodes, and are dropped.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow
from tabula.llm.vectors import rows_of
from tabula.operators.numbering import global_row_number
from tabula.session import output_path, run_id
from tabula.sources.tables import read_table, write_table

FAN = 16
STORED_EVERY = 2
SUBTREE = FAN ** STORED_EVERY
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATHS = "tree bigint, position bigint, path array<string>, subroot string, root string"
_PROOFS = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value's UTF-8 length, a colon and the value; ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*nodes: str) -> str:
    """The lowercase hex SHA-256 of digests written one after another."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_of(nodes: list[str], size: int) -> list[list[str]]:
    """The levels above ``nodes``, an aligned subtree of a tree with ``size`` nodes on their level.

    There are as many as lie between two stored levels, fewer where the tree ends.
    """
    found = [nodes]
    while size > 1 and len(found) <= STORED_EVERY:
        below = found[-1]
        found.append([digest(*below[i:i + FAN]) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return found


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """What stands before and after a node in its run, then the same for the node above it, and so on."""
    path = []
    for nodes in levels[:-1]:
        run = place - place % FAN
        path += ["".join(nodes[run:place]), "".join(nodes[place + 1:run + FAN])]
        place //= FAN
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        leaf = digest(before, leaf, after)
    return leaf


def _tops(batches):
    """The one node that each subtree leaves on the next stored level."""
    for row in rows_of(batches):
        levels, size = levels_of([n["node"] for n in row["nodes"]], row["size"]), row["size"]
        for _ in levels[1:]:
            size = -(-size // FAN)
        yield pa.RecordBatch.from_pylist([{"tree": row["tree"], "position": row["block"], "size": size, "node": levels[-1][0]}])


def _paths(batches):
    """The siblings of every node of a subtree, followed by those above the subtree."""
    schema = pa.schema([("tree", pa.int64()), ("position", pa.int64()), ("path", pa.list_(pa.string())),
                        ("subroot", pa.string()), ("root", pa.string())])
    for row in rows_of(batches):
        levels = levels_of([n["node"] for n in row["nodes"]], row["size"])
        yield pa.RecordBatch.from_pylist([
            {"tree": row["tree"], "position": n["position"], "path": siblings(levels, i) + row["path"],
             "subroot": row["subroot"], "root": row["root"]} for i, n in enumerate(row["nodes"])], schema)


def _proofs(batches):
    """Each leaf's proof in digest form, and the root that its claimed digest leads to."""
    schema = pa.schema([("doc_id", pa.int64()), *((n, pa.string()) for n in
                        ("leaf", "subroot", "root", "proof_sha256", "folded_root"))])
    for row in rows_of(batches):
        levels = levels_of([n["node"] for n in row["nodes"]], row["size"])
        above = "".join(row["path"])
        found = []
        for i, n in enumerate(row["nodes"]):
            own = siblings(levels, i)
            found.append({"doc_id": n["doc_id"], "leaf": n["node"], "subroot": row["subroot"], "root": row["root"],
                          "proof_sha256": digest(*own, above),
                          "folded_root": fold(n["claimed"] or n["node"], own + row["path"])})
        yield pa.RecordBatch.from_pylist(found, schema)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, position, size, node, ...) gathered into aligned subtrees of at most 256."""
    kept = [c for c in nodes.columns if c not in ("tree", "size")]
    return nodes.groupBy("tree", F.floor(F.col("position") / SUBTREE).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct(*kept))).alias("nodes"))


def _stored_levels(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Every second level of the trees over ``nodes``, as written subtrees; the last holds the trees' roots alone."""
    levels = []
    while True:
        levels.append(write_table(_subtrees(nodes), f"{folder}/{len(levels)}"))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return levels
        nodes = map_arrow(levels[-1], _tops, "tree bigint, position bigint, size bigint, node string")


def _roots(levels: list[DataFrame]) -> DataFrame:
    return levels[-1].select("tree", F.col("nodes")[0]["node"].alias("node"))


def _under(level: DataFrame, paths: DataFrame) -> DataFrame:
    """Stored subtrees with the path above each."""
    return level.join(paths.withColumnRenamed("position", "block"), ["tree", "block"])


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """A proof for every leaf of a manifest, checked against the digest that is claimed for the row.

    ``leaves`` holds ``source`` (the group), ``doc_id``, ``leaf`` and ``claimed``
    (NULL: the leaf itself). Groups come in the order of their names, NULL first;
    leaves in the order of ``doc_id``, NULL first, and of their digests where
    ids repeat, so that repeated rows are leaves of their own. ``proof_sha256``
    is the digest of all siblings from the leaf to the root; ``folded_root`` is
    the root that follows from the claimed digest. An empty table gives no rows.
    """
    folder = output_path(leaves.sparkSession, "merkle", run_id())
    # Written first: a range shuffle reads its input twice, and the texts should be hashed once.
    leaves = write_table(leaves.select("source", "doc_id", "leaf", "claimed"), f"{folder}/leaves")
    placed = global_row_number(leaves, ["source", "doc_id", "leaf", "claimed"], name="place")
    groups = placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = write_table(global_row_number(groups, ["source"], name="tree", total_name="groups"), f"{folder}/groups")
    nodes = placed.join(groups.withColumnRenamed("source", "group"), F.col("source").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("place") - F.col("first")).alias("position"), "size", F.col("leaf").alias("node"), "doc_id", "claimed")
    levels = _stored_levels(nodes, f"{folder}/rows")

    tops = _roots(levels).join(groups.select("tree", "groups"), "tree").select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"), F.col("groups").alias("size"), "node")
    top_levels = _stored_levels(tops, f"{folder}/groups_above")
    paths = _roots(top_levels).select("tree", F.lit(0).cast("long").alias("position"), F.array().cast("array<string>").alias("path"),
                                      F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for level in reversed(top_levels):
        paths = map_arrow(_under(level, paths), _paths, _PATHS)
    paths = paths.select((F.col("position") + 1).alias("tree"), "path", "root").join(_roots(levels), "tree").select(
        "tree", F.lit(0).cast("long").alias("position"), "path", F.col("node").alias("subroot"), "root")
    for level in reversed(levels[1:]):
        paths = map_arrow(_under(level, paths), _paths, _PATHS)
    return map_arrow(_under(levels[0], paths), _proofs, _PROOFS)


def folded_text(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it was."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def document_proofs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the manifest; a fifth of the texts is changed in case to show that it is noticed."""
    documents = read_table(spark, root, "documents")
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    leaf = leaf_digest(*map(F.col, FIELDS))
    claimed = F.when(changed, leaf_digest(*map(F.col, FIELDS[:-1]), folded_text(F.col("text"))))
    proofs = inclusion_proofs(documents.select("source", "doc_id", leaf.alias("leaf"), claimed.alias("claimed")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
