"""Toxicity scores by weak supervision.

Words and word beginnings that mark toxic texts become voters. A generative
model estimates how reliable each voter is and how strongly voters repeat one
another, and gives every training text a probability of being toxic. A linear
classifier learned from these probabilities scores the whole corpus.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import KEPT, map_arrow, pieces, texts_of, with_columns
from tabula.sources.tables import read_table

# Labelled texts that the voters and the model are fitted on, at most.
TRAINING_TEXTS = 20_000
MOST_VOTERS = 400
PREFIXES = (4, 5, 6)
LEAST_TOXIC_TEXTS = 4
LEAST_PRECISION = 0.9
THRESHOLD = 0.7
_WORD = re.compile(r"[^\W\d_]+")
_KNOWN_WORDS = 400_000


def signs(word: str) -> list[str]:
    """What a word can vote by: itself, and its first letters followed by ``*``."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _signs_of(batches):
    for batch in pieces(batches, "text"):
        words = [{*_WORD.findall(t.lower())} for t in texts_of(batch, "text")]
        # Near copies mostly share the long words with the smallest hashes, by which they are counted once.
        hashes = [sorted(word_hash(w) for w in found if len(w) > 6)[:4] for found in words]
        family = [word_hash(str(found)) if found else None for found in hashes]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic").cast(pa.int32()), pa.array(family, pa.int64()),
             pa.array([list({s for w in found for s in signs(w)}) for found in words], pa.list_(pa.string()))],
            names=["toxic", "family", "signs"])


def word_hash(word: str) -> int:
    """A stable 63-bit hash of a word."""
    value = 1469598103934665603
    for byte in word.encode():
        value = (value ^ byte) * 1099511628211 & 0x7FFFFFFFFFFFFFFF
    return value ^ value >> 29


class Voters:
    """Finds the voters that speak up in a text; words seen before are looked up."""

    def __init__(self, names: tuple[str, ...]):
        self.place = {name: i for i, name in enumerate(names)}
        self.known: dict[str, tuple[int, ...]] = {}

    def votes(self, text: str) -> set[int]:
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        known, found = self.known, set()
        for chunk in {*text.lower().split()}:
            places = known.get(chunk)
            if places is None:
                places = known[chunk] = tuple(self.place[s] for w in _WORD.findall(chunk) for s in signs(w) if s in self.place)
            if places:
                found.update(places)
        return found


@lru_cache(maxsize=2)
def _voters(names: tuple[str, ...]) -> Voters:
    return Voters(names)


KEPT.append(_voters.cache_clear)


def _vote(batches, names: tuple[str, ...]):
    for batch in pieces(batches, "text"):
        votes = [sorted(_voters(names).votes(t)) for t in texts_of(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(votes, pa.list_(pa.int32()))],
                                         names=["toxic", "votes"])


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from which voters spoke up (rows of 0 and 1).

    Expectation maximisation over each voter's rates in toxic and clean texts,
    started from the labels. A voter counts less the more its votes correlate
    with others' within a class, so that a word and its beginning are one voice.
    A voter that stays silent says nothing, but the silence of all is a vote too.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0])
    belief = np.clip(toxic.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 0.01, 0.99)
        in_toxic = (belief @ votes + 0.5) / (belief.sum() + 1)
        in_clean = ((1 - belief) @ votes + 0.05) / ((1 - belief).sum() + 1)
        centred = (votes - belief[:, None] * in_toxic - (1 - belief)[:, None] * in_clean)
        spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
        voice = 1 / np.maximum(1, (np.clip((centred.T @ centred) / np.outer(spread, spread), 0, 1) ** 2).sum(axis=0))
        said = np.log(in_toxic / in_clean) * voice
        odds = np.log(share / (1 - share)) + votes @ said
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            return new
        belief = new
    return belief


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic regression weights, the last one constant, for probabilities as targets (Newton's method)."""
    x = np.column_stack([votes, np.ones(len(votes))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[tuple[str, ...], list[float]]:
    """Voters and their weights (a constant last), from at most ``limit`` labelled texts outside the held-out third.

    Without toxic and clean labels there are no voters and every score is 0.
    """
    picked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # Bounded by ``limit``.
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    texts = map_arrow(sample, _signs_of, "toxic int, family bigint, signs array<string>")
    one_each = F.coalesce("family", F.monotonically_increasing_id())
    counted = (texts.select("toxic", one_each.alias("family"), F.explode("signs").alias("sign"))
               .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("texts"),
                                    F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("family"))).alias("families")))
    chosen = (counted.where((F.col("families") >= LEAST_TOXIC_TEXTS) & (F.col("toxic") >= LEAST_PRECISION * F.col("texts")))
              .orderBy(F.desc("families"), "sign").limit(MOST_VOTERS).collect())
    names = tuple(r["sign"] for r in chosen)
    if not names:
        return (), [-30.0]
    rows = map_arrow(sample, _vote, "toxic int, votes array<int>", names).collect()
    votes = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        votes[i, row["votes"]] = 1
    belief = label_model(votes, np.array([r["toxic"] for r in rows]))
    return names, fit_linear(votes, belief).tolist()


def _score(batches, names: tuple[str, ...], weights: list[float], keep: list[str]):
    array = np.array(weights)
    for batch in pieces(batches, "text"):
        odds = [array[-1] + array[[*_voters(names).votes(t)]].sum() if names else array[-1] for t in texts_of(batch, "text")]
        yield with_columns(batch, keep, score=pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64()))


def score_documents(documents: DataFrame, model: tuple[tuple[str, ...], list[float]]) -> DataFrame:
    """``documents`` with ``score``, 0 to 1, higher for texts likelier to be toxic (a column of that name is replaced).

    A NULL text scores like an empty one.
    """
    documents = documents.drop("score")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_arrow(documents, _score, f"{kinds}, score double", *model, documents.columns)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score and decision for every document, learned from the labels outside the held-out third."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, root, "labels"))
    return score_documents(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
