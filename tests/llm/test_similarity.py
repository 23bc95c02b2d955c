"""Near duplicates and vector searches against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from tabula.llm import block_search, components, near_duplicates, vector_tree, vectors


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(sets):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                high, low = sorted((root(i), root(j)), reverse=True)
                parent[high] = low
    return [root(i) for i in range(len(sets))]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "x y z a b", "x y z a b"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 90]))]
        for _ in range(rng.choice([1, 4, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join([word() for _ in range(70)] + passage))
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = near_duplicates.near_duplicate_groups(documents).orderBy("doc_id").collect()
    sets = [_shingles(t) for t in texts]
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert [r["component_id"] for r in rows] == _groups(sets)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def _vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)) + rng.integers(0, 3, (600, 1)))]
    rows += [(600 + i, rows[5][1]) for i in range(30)]  # ties
    odd = [(700, None), (701, []), (702, [float("nan")] * 8), (703, [None] * 8), (704, [float("inf")] * 8), (705, [1.0])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_exact_search_equals_brute_force(spark):
    rows, table = _vectors(spark)
    usable = vectors.usable_vectors(table).selectExpr("vec_id", "transform(vector, x -> cast(floor(256 * x) as double)) vector")
    found = block_search.top_k_inner_product(usable, usable.where("vec_id % 50 = 0"), k=5).collect()
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in range(0, len(rows), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        expected += [(q, r, i, scores[i]) for r, i in enumerate(best, start=1)]
    assert sorted(map(tuple, found)) == expected


def test_exact_search_never_sends_all_blocks_to_every_task(spark):
    _, table = _vectors(spark)
    usable = vectors.usable_vectors(table)
    found = block_search.top_k_inner_product(usable, usable.where("vec_id % 50 = 0"), k=5)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan


def test_tree_search_recall(spark):
    rows, table = _vectors(spark)
    usable = vectors.usable_vectors(table, nonzero=True)
    found = vector_tree.nearest_neighbours(usable, usable.where("vec_id % 10 = 0"), k=10).collect()
    data = np.array([v for _, v in rows])
    hits = 0
    for q in range(0, len(rows), 10):
        distance = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(len(rows)), distance)) if i != q][:10]
        mine = {r["vec_id"]: r["score"] for r in found if r["query_id"] == q}
        assert len(mine) == 10 and all(np.isclose(distance[i], s, rtol=1e-12) for i, s in mine.items())
        hits += len(mine.keys() & {*best})
    assert hits / len(found) >= 0.9


def test_tree_walk_goes_on_until_its_leaves_hold_enough():
    rows = np.random.default_rng(8).normal(size=(400, 4))
    tree = vector_tree.Tree(rows, leaf_size=5)
    leaves, counts = np.unique(tree.file(rows), return_counts=True)
    sizes = dict(zip(leaves.tolist(), counts.tolist()))
    for query in rows[:50]:
        assert sum(sizes[leaf] for leaf in tree.walk(query, 1, sizes, 11)) >= 11
    assert len(tree.walk(rows[0], 1)) == 1 and len(tree.walk(rows[0], 1, sizes, 401)) == tree.leaves


def test_empty_inputs(spark):
    none = vectors.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert vector_tree.nearest_neighbours(none, none, 3).isEmpty()
    assert block_search.top_k_inner_product(none, none, 3).isEmpty()
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(documents).isEmpty()
