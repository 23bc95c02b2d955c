"""The stages from raw documents to packed sequences. Insults and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, secrets string, row_key string, text_before string"


def _row(doc_id, text):
    return doc_id, text, "en", "web", len(text or ""), "a", "b", "c", "d"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(7)
    made = [a + b + c for a in ("mor", "lan", "tiv", "sep", "gud") for b in ("ado", "eni", "ulo") for c in ("ra", "ne", "sti", "qu")]
    return lambda n=40: " ".join(rng.choices(made, k=n))


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_toxic_documents_go_and_others_stay(spark, tmp_path, words):
    toxic = {i: i % 4 == 0 for i in range(400)}
    rows = [_row(i, words() + (" grumpkin snorbag" if bad else "")) for i, bad in toxic.items()]
    rows += [_row(None, None), _row(None, ""), _row(1, rows[1][1]), _row(4, words())]
    spark.createDataFrame([(i, int(bad)) for i, bad in toxic.items()], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, _table(spark, rows), str(tmp_path))
    assert kept.columns == _table(spark, rows).columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, _table(spark, [r for r in rows if "snorbag" not in (r[1] or "")]).collect()))


def test_one_of_each_group_stays_and_no_other_text_is_lost(spark, words):
    first, second, third = words(), words(), words()
    unique = [_row(1, first), _row(2, second), _row(3, first + " end"), _row(4, None), _row(5, ""), _row(6, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, _table(spark, unique), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 4, 5, 6} and kept.columns == _table(spark, unique).columns
    # One id on different texts, exact repeats under one id, and copies without an id.
    odd = [_row(1, first), _row(2, first + " end"), _row(2, second), _row(3, third), _row(3, third), _row(None, third), _row(None, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, _table(spark, odd).coalesce(1), "").collect()
    assert sorted((r["text"] or "")[:60] for r in kept) == sorted(["", first[:60], second[:60], third[:60]])


def test_secrets_are_masked_and_lengths_follow(spark, words):
    rows = [_row(1, "token = abcdef1234"), _row(1, words(5)), _row(None, None), _row(3, ""), _row(4, "x" * 200_000 + " password=hunter22 é")]
    found = corpus_pipeline.mask_secrets(spark, _table(spark, rows), "").collect()
    texts = ["[SECRET]", rows[1][1], None, "", "x" * 200_000 + " [SECRET] é"]
    assert sorted(map(str, found)) == sorted(map(str, _table(spark, [_row(r[0], t) for r, t in zip(rows, texts)]).collect()))


def test_all_stages_on_whole_and_on_empty_tables(spark, data_dir, tmp_path):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() > 100
    _table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
