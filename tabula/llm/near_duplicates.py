"""N-gram Jaccard join: documents whose five-word shingles overlap by three quarters, in groups.

Two such documents share a shingle among the first quarter of each one's
shingles in any common order (the prefix). Documents with equal prefixes and
sizes form one group, and only groups are joined. The order puts shingles that
many documents contain last, so that common passages bring few candidates.

Candidates are checked on whole texts in two steps. First every group is
compared with its neighbours in each shared shingle's list, which joins up
large families of copies in a number of checks that grows with their size, not its
square. Then documents that still share a rare shingle with another family are
compared, and those that share a frequent one are joined once more, in the order
of how many of them hold a shingle.
What a family has in common then comes last, so two documents meet only over
what sets them apart from it, and no link between different families is lost.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import KEPT, map_arrow, pieces
from tabula.llm.components import connected_components
from tabula.llm.shingles import shingle_set
from tabula.session import output_path, run_id
from tabula.sources.tables import read_table, write_table

# Shingles in more documents than this go last in the order, at most so many of them (the most frequent).
COMMON = 6
MOST_COMMON = 1_000_000
# Documents with a shingle up to which all of them are compared without a second look at their texts.
FEW = 8
# Documents up to which their ids are sent to every task.
MOST_BROADCAST = 500_000
_PIECE = 2 << 20
# Shingles are counted by their upper bits, which makes smaller shuffles.
_UNCOUNTED_BITS = np.uint64(24)


def prefix_length(n: int) -> int:
    """How many of ``n`` shingles two documents must share one of to reach a similarity of 0.75."""
    return n - -(-3 * n // 4) + 1 if n else 0


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _hash(values: np.ndarray) -> int:
    """One hash for a sorted set."""
    weights = np.arange(1, 2 * len(values) + 1, 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return int(_signed(np.array([np.sum((values ^ (values >> np.uint64(29))) * weights)], np.uint64))[0])


def _counted(batches, whole: bool):
    """Shingles with their number of texts in each batch: all, or half as many again as a prefix holds."""
    for batch in pieces(batches, "text", _PIECE):
        found = [s if whole else s[: prefix_length(len(s)) * 3 // 2] for s in map(shingle_set, batch.column("text").to_pylist())]
        values, counts = np.unique(np.concatenate(found) >> _UNCOUNTED_BITS, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(_signed(values)), pa.array(counts)], names=["shingle", "n"])


def common_shingles(documents: DataFrame, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the corpus in ascending order, at most ``MOST_COMMON``, and their counts.

    Which they are affects speed, not results. Unless ``whole``, only shingles
    likely to come into a prefix are counted.
    """
    counted = map_arrow(documents.select("text"), _counted, "shingle bigint, n bigint", whole)
    common = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > COMMON)
    rows = common.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow()
    shingles = rows.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column("n").to_numpy().astype(np.int64)[order]


def prefix(values: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The prefix of a sorted set: rare shingles first, then common ones from the least frequent on, equals by hash."""
    length = prefix_length(len(values))
    shingles, counts = common
    if len(shingles) and len(values):
        counted = values >> _UNCOUNTED_BITS
        place = np.minimum(np.searchsorted(shingles, counted), len(shingles) - 1)
        values = values[np.argsort(np.where(shingles[place] == counted, counts[place], 0), kind="stable")]
    return values[:length]


def _summary(batches, common: tuple[np.ndarray, np.ndarray]):
    for batch in pieces(batches, "text", _PIECE):
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_hash(s) for s in sets], pa.int64()),
             pa.array([_hash(np.sort(prefix(s, common))) for s in sets], pa.int64())],
            names=["doc_id", "n_shingles", "content", "prefix"])


def _postings(batches, common: tuple[np.ndarray, np.ndarray]):
    for batch in pieces(batches, "text", _PIECE):
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        found = [prefix(s, common) for s in sets]
        lengths = [len(f) for f in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(_signed(np.concatenate(found))), batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sets)), lengths))),
             pa.array(np.repeat([len(s) for s in sets], lengths).astype(np.int32)),
             pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))], names=["shingle", "doc_id", "n", "place"])


def _shared(batches):
    """Of rows sorted by shingle, those whose shingle occurs more than once."""
    held, repeated = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = batch.column("shingle").to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.append(same, False) | np.insert(same, 0, repeated)
        # Whether the last row is repeated shows in the next batch.
        held, repeated = batch.slice(len(keys) - 1), bool(keep[-1])
        yield batch.slice(0, len(keys) - 1).filter(pa.array(keep[:-1]))
    if repeated:
        yield held


def _alike(n: Column, place: Column, m: Column, other: Column) -> Column:
    """Whether sets of sizes ``n`` and ``m`` can overlap enough if their first common shingle has these places.

    What comes before it in one set is not in the other, so at most the rest is common.
    """
    return 7 * F.least(n - place, m - other) >= 3 * (n + m)


def _neighbours(batches):
    """Of rows sorted by shingle and place: each with the first and with the previous one of its shingle.

    The first has the fewest shingles of its own, as the original of a family of copies does.
    """
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("shingle", "doc_id", "n", "place")])
        if last is not None:
            rows = np.vstack([first, last, rows])
        starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
        head = np.repeat(starts, np.diff(np.append(starts, len(rows))))
        first, last = rows[head[-1]], rows[-1]
        pairs = np.vstack([np.column_stack([rows[head], rows]), np.column_stack([rows[:-1], rows[1:]])])
        rest = np.minimum(pairs[:, 2] - pairs[:, 3], pairs[:, 6] - pairs[:, 7])
        pairs = pairs[(pairs[:, 0] == pairs[:, 4]) & (pairs[:, 1] != pairs[:, 5]) & (7 * rest >= 3 * (pairs[:, 2] + pairs[:, 6]))]
        found = np.unique(np.sort(pairs[:, [1, 5]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


@lru_cache(maxsize=64)
def _cached_set(text: str) -> np.ndarray:
    return shingle_set(text)


KEPT.append(_cached_set.cache_clear)


def _verify(batches):
    for batch in pieces(batches, "text_b", _PIECE):
        right = []
        for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True):
            x, y = _cached_set(a), _cached_set(b)
            both = np.concatenate([x, y])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            right.append(100 * shared >= 75 * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(right, pa.bool_()))


def texts_of_ids(documents: DataFrame, ids: DataFrame, folder: str) -> DataFrame:
    """The texts of the documents in ``ids`` (doc_id, distinct), written to ``folder``."""
    # Few ids can go to every task, which spares shuffling all texts; many are joined as usual.
    ids = write_table(ids, f"{folder}_ids")
    ids = F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids
    return write_table(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi"), folder)


def verified(pairs: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """The ``pairs`` (a, b) whose whole texts are similar enough, written under ``folder``."""
    pairs = write_table(pairs, f"{folder}/pairs")
    texts = texts_of_ids(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{folder}/texts")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    checked = map_arrow(with_b.select("a", "b", "text_a", "text_b"), _verify, "a bigint, b bigint")
    return write_table(checked, f"{folder}/links")


def shared_postings(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(shingle, doc_id, n, place) of the prefix shingles that more than one text has in its prefix."""
    schema = "shingle bigint, doc_id bigint, n int, place int"
    postings = map_arrow(documents, _postings, schema, common)
    return map_arrow(postings.repartition("shingle").sortWithinPartitions("shingle"), _shared, schema)


def _across(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (a, b) of different families that share a shingle early enough in both prefixes."""
    l, r = left.alias("l"), right.alias("r")
    return l.join(r, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.family") != F.col("r.family"))
                  & _alike(F.col("l.n"), F.col("l.place"), F.col("r.n"), F.col("r.place"))).select(
        F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))


def pairs_between(families: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """Possible links (a, b) between ``documents`` of different ``families`` (doc_id, family)."""
    lists = shared_postings(documents, common_shingles(documents, whole=True)).join(families, "doc_id")
    lists = write_table(lists, f"{folder}/lists")
    # A shingle's largest family is not compared with itself: one side of each pair is of another one.
    sizes = lists.groupBy("shingle", "family").agg(F.count("doc_id").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("size", "family")).alias("main"), F.count("family").alias("families"))
    main = main.where("families > 1").select("shingle", F.col("main.family").alias("main"))
    return _across(lists.join(main, "shingle").where("family <> main"), lists)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``n_shingles`` is the number of distinct five-word shingles (fewer words
    make one; none without text), and ``component_id`` the smallest id that
    links of similarity 0.75 or more lead to. Rows without an id are left out;
    a repeated id counts as one document with several texts.
    """
    spark = documents.sparkSession
    folder = output_path(spark, "near_duplicates", run_id())
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    common = common_shingles(documents)
    rows = write_table(map_arrow(documents, _summary, "doc_id bigint, n_shingles bigint, content bigint, prefix bigint", common),
                       f"{folder}/documents")
    with_text = rows.where("n_shingles > 0")

    # Equal sets are linked without a check. Different sets with one prefix and size are a group.
    texts = with_text.groupBy("content", "n_shingles", "prefix").agg(F.min("doc_id").alias("member"))
    groups = texts.groupBy("prefix", "n_shingles").agg(F.min("member").alias("leader"))
    members = write_table(texts.join(groups, ["prefix", "n_shingles"]).select("leader", "member", F.col("n_shingles").alias("n")),
                          f"{folder}/members")

    leaders = members.where("leader = member").select(F.col("leader").alias("doc_id"))
    lists = write_table(shared_postings(documents, common).join(leaders, "doc_id", "left_semi"), f"{folder}/lists")

    ordered = lists.repartition("shingle").sortWithinPartitions("shingle", "place", "doc_id")
    near = map_arrow(ordered, _neighbours, "a bigint, b bigint")
    inside = members.where("leader <> member").select(F.col("leader").alias("a"), F.col("member").alias("b"))
    links = verified(near.unionByName(inside).distinct(), documents, f"{folder}/neighbours")
    known = connected_components(links)

    # A shingle in different families may stand for links that are not found yet. Where few documents have it,
    # they are compared at once; those with a more frequent one are joined anew by what sets them apart.
    families = members.join(known.withColumnRenamed("node", "member"), "member", "left").select(
        "leader", F.col("member").alias("doc_id"), F.coalesce("component", "member").alias("family"))
    spread = families.groupBy(F.col("leader").alias("doc_id")).agg(
        F.min("family").alias("low"), F.max("family").alias("high"), F.count("family").alias("size"))
    mixed = lists.join(spread, "doc_id").groupBy("shingle").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("size").alias("size")).where("low <> high")
    mixed = write_table(lists.join(mixed.select("shingle", "size"), "shingle").withColumnRenamed("doc_id", "leader"), f"{folder}/mixed")
    few = mixed.where(F.col("size") <= FEW).join(families, "leader")
    crowded = families.join(mixed.where(F.col("size") > FEW).select("leader").distinct(), "leader", "left_semi")
    crowded_texts = texts_of_ids(documents, crowded.select("doc_id").distinct(), f"{folder}/crowded")
    rest = _across(few, few).unionByName(
        pairs_between(families.select("doc_id", "family").distinct(), crowded_texts, f"{folder}/crowded_shingles"))
    more = verified(rest.distinct(), documents, f"{folder}/rest")
    final = connected_components(links.unionByName(more)) if not more.isEmpty() else known

    copies = with_text.join(texts, ["content", "n_shingles", "prefix"]).select("doc_id", "member")
    placed = copies.join(final.withColumnRenamed("node", "member"), "member", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "member")).alias("component_id"))
    return rows.select("doc_id", "n_shingles").join(placed, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
