"""Mined negatives against brute force, and score bounds against true scores."""

from __future__ import annotations

import numpy as np

from tabula.llm import hard_negatives


def _expected(ids, labels, data, anchors, positives=5, negatives=3):
    found = []
    for a in anchors:
        scores = data @ data[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            inside = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[a], ids[p], r, ids[i], scores[p], scores[i]) for r, i in enumerate(inside[:negatives], start=1)]
    return sorted(found)


def _table(spark, ids, labels, data):
    rows = [(int(i), None if x is None else [float(v) for v in x], label) for i, label, x in zip(ids, labels, data)]
    return hard_negatives.labelled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))


def test_mined_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    labels = rng.choice(5, 900, p=[0.6, 0.1, 0.1, 0.1, 0.1])
    data = rng.normal(size=(5, 6))[rng.integers(0, 5, 900)] + 0.5 * rng.normal(size=(900, 6))
    data[100:140] = data[100]  # ties
    data[200] = 0
    labels[300] = 9  # a label of its own: no positives
    ids = rng.permutation(5000)[:900]
    odd = [(6001, None, 1), (6002, [], 1), (6003, [np.nan] * 6, 1), (6004, [np.inf] * 6, 2), (6005, [1.0] * 6, None), (6006, [1.0], 1)]
    table = _table(spark, [*ids, *(o[0] for o in odd)], [*map(int, labels), *(o[2] for o in odd)], [*data, *(o[1] for o in odd)])
    anchors = [i for i in range(900) if i % 9 == 0 or i in (100, 200, 300)]
    found = hard_negatives.hard_negatives(table, table.where(f"vec_id in ({','.join(str(ids[i]) for i in anchors)})"))
    whole = np.floor(256 * data).astype(int)
    assert sorted(map(tuple, found.collect())) == _expected(ids, labels, whole, anchors)


def test_segments_are_never_sent_whole_to_every_task(spark):
    rng = np.random.default_rng(7)
    table = _table(spark, np.arange(60), (np.arange(60) % 3).tolist(), rng.normal(size=(60, 4)))
    found = hard_negatives.hard_negatives(table, table.where("vec_id < 9"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_few_rows_and_none(spark):
    ids, labels, data = np.arange(5), np.array([1, 1, 2, 2, 3]), np.array([[1.0, 0], [1, 0], [0.7, 0.1], [0.6, 3], [-1, 0]])
    table = _table(spark, ids, labels.tolist(), data)
    assert sorted(map(tuple, hard_negatives.hard_negatives(table, table).collect())) == _expected(
        ids, labels, np.floor(256 * data).astype(int), range(5))
    none = table.where("false")
    assert hard_negatives.hard_negatives(none, none).isEmpty()
    zeros = _table(spark, ids, labels.tolist(), 0 * data)
    assert hard_negatives.hard_negatives(zeros, zeros).count() == len(_expected(ids, labels, 0 * data, range(5)))


def test_bounds_hold_for_every_score():
    rng = np.random.default_rng(6)
    directions = rng.normal(size=(8, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    anchors = np.round(100 * np.vstack([rng.normal(size=(60, 4)), directions, -directions, np.zeros((1, 4))]))
    for spread in (0, 0.01, 1):
        rows = np.round(100 * (rng.normal(size=(1, 4)) + spread * rng.normal(size=(30, 4))))
        norms, turned = hard_negatives.angles(rows, directions)
        low, high = hard_negatives.score_bounds(*hard_negatives.angles(anchors, directions), turned.min(axis=0)[None],
                                                turned.max(axis=0)[None], norms.min()[None], norms.max()[None])
        scores = anchors @ rows.T
        assert (low <= scores).all() and (scores <= high).all()
        assert spread or (high - low).mean() < np.ptp(scores)
