"""Inclusion proofs against a plain tree built in Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabula.llm import merkle_manifest


def _h(*nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _tree(nodes):
    """The root of a list of digests, and each one's siblings as (before, after) per level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % 16:place - place % 16 + 16]
            paths[i].append((run[:place % 16], run[place % 16 + 1:]))
        at = [place // 16 for place in at]
        nodes = [_h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _expected(rows):
    """doc_id -> (subroot, root, proof digest, folded root), for rows (source, doc_id, leaf, claimed)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [_tree([r[2] for r in members]) for members in groups.values()]
    root, above = _tree([subroot for subroot, _ in trees])
    found = []
    for members, (subroot, paths), top in zip(groups.values(), trees, above):
        for (_, doc_id, leaf, claimed), path in zip(members, paths):
            folded = claimed or leaf
            for before, after in path + top:
                folded = _h(*before, folded, *after)
            proof = _h(*[n for before, after in path + top for n in before + after])
            found.append((doc_id, leaf, subroot, root, proof, folded))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 16, "a": 17, "ä": 2, "Z": 600}, {f"s{i:03}": 1 + i % 3 for i in range(300)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(3)
    rows = [(source, i * 1000 + rng.randrange(1000), _h(f"{source}{i}")) for source, n in sizes.items() for i in range(n)]
    rows = [(*row, _h("changed") if rng.random() < 0.2 else None) for row in rows]
    rng.shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, claimed string")
    found = merkle_manifest.inclusion_proofs(leaves).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows))
    assert all((r["folded_root"] == r["root"]) == (r["leaf"] not in {x[2] for x in rows if x[3]}) for r in found)


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [("a", None, _h("x"), None), ("a", None, _h("x"), None), ("a", 5, _h("z"), None), ("a", 5, _h("y"), None), (None, 5, _h("y"), None)]
    found = merkle_manifest.inclusion_proofs(spark.createDataFrame(rows, "source string, doc_id long, leaf string, claimed string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, _expected(rows)))
    none = merkle_manifest.inclusion_proofs(spark.createDataFrame([], "source string, doc_id long, leaf string, claimed string"))
    assert none.isEmpty()


def test_leaf_digest_tells_missing_from_empty(spark):
    rows = [(1, "é", None), (None, "", "-"), (-3, "x" * 100_000, "0:")]
    found = spark.createDataFrame(rows, "a long, b string, c string").select(
        merkle_manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in found] == [_h("1:1", "2:é", "-"), _h("-", "0:", "1:-"), _h("2:-3", "100000:" + "x" * 100_000, "2:0:")]


def test_documents_with_changed_case_do_not_verify(spark, tmp_path):
    # The texts are made up; ids 2 and 8 are among those whose text is changed.
    rows = [(i, "web", text, "en", len(text or ""), "x") for i, text in enumerate([None, "", "ABC", "É", "abc", "One", "Two", "Six", "éÉ"])]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, lang string, n_chars int, leaf string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["verified"] for r in merkle_manifest.document_proofs_job(spark, str(tmp_path)).collect()}
    import zlib

    changed = {i for i, r in enumerate(rows) if zlib.crc32(str(i).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in r[2] or "")}
    assert {i for i, ok in found.items() if not ok} == changed and len(found) == len(rows)
