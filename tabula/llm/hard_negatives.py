"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Every vector's angles to a few reference directions are known. By the triangle
inequality they bound its angle to an anchor, and with the two norms its score.
Vectors are kept in ranges of like angles. A few neighbouring ranges at a time are
scored, for anchors for which the bounds of one overlap a window that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow
from tabula.llm.vectors import BLOCK_ROWS, Best, best_per_query, block, meet_blocks, pack_blocks, rows_of, usable_vectors
from tabula.session import output_path, run_id
from tabula.sources.tables import read_table, write_table

DIRECTIONS = 16
RANGE_ROWS = 32
PANEL_RANGES = 16  # neighbouring ranges that are scored together
ANCHOR_ROWS = 256
_ANGLE_ERROR = 1e-6  # more than what rounding does to an angle taken from a cosine


def angles(rows: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's norm and its angles to the unit vectors ``directions`` (a zero row: right angles)."""
    norms = np.sqrt((rows ** 2).sum(axis=1))
    cosines = rows @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(norms: np.ndarray, turned: np.ndarray, near: np.ndarray, far: np.ndarray,
                 short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest whole score that each anchor can have within each range.

    Anchors are given by norm and angles; ranges by the smallest and largest
    angle to each direction and by the smallest and largest norm.
    """
    turned = turned[:, None]
    least = np.maximum(near - turned, turned - far).max(axis=2) - _ANGLE_ERROR
    most = np.where(turned + far <= np.pi, turned + far, np.where(turned + near >= np.pi, 2 * np.pi - turned - near, np.pi))
    most = most.min(axis=2) + _ANGLE_ERROR
    high, low = np.cos(np.clip(least, 0, np.pi)), np.cos(np.clip(most, 0, np.pi))
    norms = norms[:, None] * (1 + 1e-9)
    return (np.floor(norms * np.where(low > 0, short, long * (1 + 1e-9)) * low) - 1,
            np.ceil(norms * np.where(high > 0, long * (1 + 1e-9), short) * high) + 1)


def _index(batches, directions: np.ndarray):
    """Order a segment by label and nearest direction, and add what is known of each range of rows."""
    for row in rows_of(batches):
        ids, data = block(row["ids"], row["data"])
        norms, turned = angles(data[:, 1:], directions)
        nearest = turned.argmin(axis=1)
        order = np.lexsort((ids, turned[np.arange(len(ids)), nearest], nearest, data[:, 0]))
        starts = np.arange(0, len(ids), RANGE_ROWS)
        norms, turned, labels = norms[order], turned[order], data[order, 0]
        known = np.hstack([reduce.reduceat(part.reshape(len(ids), -1), starts, axis=0)
                           for part in (labels, norms, turned) for reduce in (np.minimum, np.maximum)])
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["key"]], pa.int64()), *(pa.array([a.tobytes()], pa.binary()) for a in (ids[order], data[order], known))],
            names=["key", "ids", "data", "known"])


class Segment:
    """One segment's rows, and the anchors that visit it."""

    def __init__(self, row: dict, directions: np.ndarray, windows: int):
        self.anchor_ids, asked = block(row["anchor_ids"], row["anchor_data"])
        self.labels, self.windows, self.anchors = asked[:, 0], asked[:, 1:1 + windows], asked[:, 1 + windows:]
        self.ids, data = block(row["ids"], row["data"])
        self.row_labels, self.rows = data[:, 0], data[:, 1:]
        known, n = np.frombuffer(row["known"], np.float64).reshape(-1, 4 + 2 * len(directions)), len(directions)
        self.first_label, self.last_label, short, long = known[:, :4].T
        norms, turned = angles(self.anchors, directions)
        self.low, self.high = score_bounds(norms, turned, known[:, 4:4 + n], known[:, 4 + n:], short, long)

    def panels(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Anchors, rows and their inner products, for each few neighbouring ranges that are ``wanted`` for an anchor."""
        for start in range(0, wanted.shape[1], PANEL_RANGES):
            who = np.flatnonzero(wanted[:, start:start + PANEL_RANGES].any(axis=1))
            if len(who):
                some = slice(start * RANGE_ROWS, (start + PANEL_RANGES) * RANGE_ROWS)
                yield who, some, self.anchors[who] @ self.rows[some].T


def _positives(batches, directions: np.ndarray, k: int):
    for row in rows_of(batches):
        s = Segment(row, directions, 0)
        label = s.labels[:, None]
        # Where one range alone holds k other rows of the label, no range that stays below its lowest score counts.
        alone = (s.first_label == label) & (s.last_label == label) & (np.arange(len(s.first_label)) < len(s.ids) // RANGE_ROWS)
        floor = np.where(alone, s.low, -np.inf).max(axis=1, keepdims=True) if k < RANGE_ROWS else -np.inf
        best = Best(len(s.anchors), k)
        for who, some, scores in s.panels((s.first_label <= label) & (label <= s.last_label) & (s.high >= floor)):
            scores[(s.row_labels[some] != label[who]) | (s.ids[some] == s.anchor_ids[who, None])] = -np.inf
            best.add(who, scores, s.ids[some])
        who, found, scores = best.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(s.anchor_ids[who]), pa.array(found), pa.array(scores.astype(np.int64))],
            names=["query_id", "vec_id", "score"])


def _negatives(batches, directions: np.ndarray, k: int, count: int, lowest: int, highest: int):
    for row in rows_of(batches):
        s = Segment(row, directions, count)
        low, high = lowest * s.windows, highest * s.windows  # NaN where an anchor has fewer positives
        label = s.labels[:, None]
        overlap = np.any((100 * s.high[:, :, None] >= low[:, None]) & (100 * s.low[:, :, None] <= high[:, None]), axis=2)
        top = np.fmax.reduce(high, axis=1)
        best = Best(len(s.anchors) * count, k)  # a place for each anchor and positive
        for who, some, scores in s.panels(overlap & ~((s.first_label == label) & (s.last_label == label))):
            least = np.fmin.reduce(np.maximum(low, 100 * best.scores[:, -1].reshape(low.shape)), axis=1)
            inside = (100 * scores >= least[who, None]) & (100 * scores <= top[who, None])
            row, column = np.nonzero(inside & (s.row_labels[some] != label[who]))
            anchor, scores, ids = who[row], scores[row, column], s.ids[some][column]
            for p in range(count):
                fit = (100 * scores >= low[anchor, p]) & (100 * scores <= high[anchor, p])
                best.add_pairs(anchor[fit] * count + p, scores[fit], ids[fit])
        place, found, scores = best.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(s.anchor_ids[place // count]), pa.array((place % count + 1).astype(np.int32)), pa.array(found),
             pa.array(scores.astype(np.int64))], names=["anchor_id", "positive", "negative_id", "negative_score"])


def _visits(anchors: DataFrame, indexed: DataFrame, segments: int) -> DataFrame:
    """Every block of anchors beside every segment."""
    groups = max(1, -(-anchors.count() // ANCHOR_ROWS))
    asked = pack_blocks(anchors.withColumn("key", F.pmod(F.xxhash64("vec_id"), F.lit(groups))), 2 * ANCHOR_ROWS)
    keys = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))).alias("key")
    return meet_blocks(asked.select(F.col("ids").alias("anchor_ids"), F.col("data").alias("anchor_data"), keys), indexed)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """The best ``negatives`` of each anchor and positive that score ``lowest`` to ``highest`` percent of the positive.

    Both tables hold a unique ``vec_id`` and ``vector``: the label first, then
    components in whole numbers, so that scores (inner products) are exact below
    2**53. An anchor's positives are its ``positives`` best other rows of its
    label. Ties go to the smaller id. The anchors are a stated set; each
    block of them visits every segment of the vectors once.
    """
    first = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).select("vector").collect()
    sample = np.array([row["vector"][1:] for row in first], dtype=float)
    sample = sample[(sample != 0).any(axis=1)] if len(sample) else np.ones((1, 1))
    directions = sample / np.sqrt((sample ** 2).sum(axis=1, keepdims=True)) if len(sample) else np.eye(len(first[0]["vector"]) - 1)[:1]
    segments = max(1, -(-vectors.count() // BLOCK_ROWS))
    packed = pack_blocks(vectors.withColumn("key", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(segments))), 2 * BLOCK_ROWS)
    indexed = map_arrow(packed, _index, "key bigint, ids binary, data binary, known binary", directions)
    schema = "query_id bigint, vec_id bigint, score bigint"
    best = best_per_query(map_arrow(_visits(anchors, indexed, segments), _positives, schema, directions, positives), positives, largest=True)
    # Written, since both the windows and the result read it.
    best = write_table(best.selectExpr("query_id anchor_id", "rank positive", "vec_id positive_id", "score positive_score"),
                       output_path(vectors.sparkSession, "hard_negatives", run_id()))

    windows = best.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("positive", "positive_score"))).alias("scores"))
    scores = F.array(*[F.coalesce(F.col("scores")[i].cast("double"), F.lit(float("nan"))) for i in range(1, positives + 1)])
    asked = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", F.concat(F.slice("vector", 1, 1), scores, F.slice("vector", 2, F.size("vector"))).alias("vector"))
    found = map_arrow(_visits(asked, indexed, segments), _negatives, "anchor_id bigint, positive int, negative_id bigint, negative_score bigint",
                      directions, negatives, positives, lowest, highest)
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.join(best, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def labelled_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: the label, then the components in whole 1/256 steps.

    Rows without a label, without a vector, or with a NULL or non-finite component
    are left out. Of rows that share an id, the smallest by label and vector counts.
    """
    whole = embeddings.select("vec_id", F.concat(F.array(F.col("label").cast("double")), F.col("embedding").cast("array<double>")).alias("embedding"))
    steps = F.transform("vector", lambda x, i: F.when(i == 0, x).otherwise(F.floor(x * 256).cast("double")))
    return usable_vectors(whole).where(F.size("vector") > 1).groupBy("vec_id").agg(F.min("vector").alias("vector")).select(
        "vec_id", steps.alias("vector"))


def mined_negatives_job(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with every seventh label moved on by one to test against wrong labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = labelled_vectors(read_table(spark, root, "embeddings").withColumn("label", label))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
