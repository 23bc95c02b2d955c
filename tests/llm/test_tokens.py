"""Encoding, decoding, packing, token files and token totals on small and odd texts."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tabula.llm import byte_bpe, packing, range_coder, token_counts, token_files, tokenizing

TEXTS = [None, "", " ", "a", "Hello  world,\n it's 42!", "naïve 日本語 🙂 text", "tab\tand \x1c odd　space ", "x" * 5000,
         "same text", "same text", "<|endoftext|> is text", " \n\n  b", "é ΑΣ İ"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "fr", f"s{i % 2}", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string")


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _plain(folder, name):
    tokenizer = Tokenizer.from_file(f"{folder}/{name}")
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_byte_bpe_equals_tiktoken_and_round_trips(spark, documents, folder):
    ranks = tokenizing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    model = tokenizing.tokenizer_from_ranks(ranks)
    plain = tiktoken.Encoding("own", pat_str=tokenizing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_column(documents, model, offsets=True)
    for row in byte_bpe.decode_column(encoded, model).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert bytes(row["decoded"]) == text.encode()
        starts = [len(plain.decode_bytes(ids[:i]).decode(errors="ignore")) for i in range(len(ids))]
        assert row["starts"] == starts


def test_split_characters_appear_once_complete():
    assert byte_bpe.token_texts([b"a\xf0\x9f", b"\x99\x82", b"b\xff"]) == ["a", "🙂", "b�"]


def test_packing_keeps_every_id_once_without_padding(documents, folder):
    model = tokenizing.tokenizer_from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack_documents(documents, model, capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]][p["start"]] = bytes(p["ids"])
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0  # so few tokens allow no padding
    for doc_id, ids in enumerate(_plain(folder, "byte_bpe_50k.json")):
        joined = b"".join(part for _, part in sorted(texts[doc_id].items()))
        assert np.frombuffer(joined, "<u4").tolist() == [*ids, 0]


@pytest.mark.parametrize("lengths", [[1] * 5000, [700] * 300, [5000] * 40, [], [1024], "mixed", "short"])
def test_packing_keeps_documents_whole_and_pads_little(lengths):
    rng = np.random.default_rng(2)
    lengths = {"mixed": rng.lognormal(6, 1, 5000), "short": rng.integers(1, 1025, 5000)}.get(str(lengths), lengths)
    packer, rows = packing.Packer(), []
    documents = [np.arange(n, dtype="<u4").tobytes() for n in map(int, lengths)]
    for i, ids in enumerate(documents):
        rows += packer.add(i, ids)
    rows += packer.finish()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for doc_id, start, length, total, sequence, offset, ids in rows:
        assert 4 * length == len(ids) and 4 * total == len(documents[doc_id])
        texts[doc_id][start] = ids
        sequences[sequence].append((offset, length))
    assert [b"".join(part for _, part in sorted(texts[i].items())) for i in range(len(documents))] == documents
    padding = 0
    for members in sequences.values():
        members.sort()
        assert [offset for offset, _ in members] == [0, *np.cumsum([n for _, n in members])[:-1]]
        size = sum(n for _, n in members)
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding <= sum(map(len, documents)) / 4 / 100
    fitting = [i for i, ids in enumerate(documents) if len(ids) <= 4096]
    assert sum(len(texts[i]) == 1 for i in fitting) >= (0.6 if len(set(lengths)) == 1 else 0.9) * len(fitting)


@pytest.mark.parametrize("ids", [[], [7], [3] * 5000, list(range(4097)), [65535, 0] * 900])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, "<u4")
    coded = range_coder.encode_blocks(ids)
    assert (range_coder.decode_blocks(*coded, len(ids)) == ids).all()


def test_range_coder_comes_near_the_entropy_of_independent_ids():
    ids = (np.random.default_rng(5).geometric(0.005, 200000) * 29 % 40000).astype("<u4")
    coded = range_coder.encode_blocks(ids)
    assert (range_coder.decode_blocks(*coded, len(ids)) == ids).all()
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * sum(map(len, coded)) / len(ids) < 1.08 * -(shares * np.log2(shares)).sum()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_words_equals_the_library(folder, name):
    parts = ["The", "the,", "THE.", "İstanbul", "ΟΔΟΣ", "e\u0301te\u0301", "\u0301", "it's", "I'M", "'s", "Ⱥb", "Straße!", "ǅ", "ª", "a1b22", ",", ".,", "|", "",
             "x\x1cy", "\x1f", "\xa0", "a\u2003b", "\r", "日本語", "<|endoftext|>", "\0", "ſ", "ŉ", "ab?!", "word" * 80]
    rng = np.random.default_rng(3)
    texts = ["".join(parts[i] + " \n"[int(rng.random() < 0.2)] for i in rng.integers(0, len(parts), 12)) for _ in range(400)]
    encoder = tokenizing.Encoder(tokenizing.tokenizer_from_file(f"{folder}/{name}"))
    whole = encoder.encode_whole(texts)
    assert encoder.encode(texts[:200]) + encoder.encode(texts[200:]) == whole


def test_plain_words_in_lower_case_vocabularies_go_straight_to_the_merges(folder):
    encoder = tokenizing.Encoder(tokenizing.tokenizer_from_file(f"{folder}/word_bpe_49k.json"))
    text = "The naïve Fox ran,\nthen it slept.  On"
    whole, sent = encoder.encode_whole([text]), []
    library = encoder.encode_whole
    encoder.encode_whole = lambda texts: sent.extend(texts) or library(texts)
    assert encoder.encode([text]) == whole
    assert not "".join(sent).strip()


def test_range_coder_notices_damage():
    ids = np.arange(3000, dtype="<u4") * 7 % 1000
    payload, sizes, checks = range_coder.encode_blocks(ids)
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode_blocks(bytes([payload[0] ^ 64]) + payload[1:], sizes, checks, len(ids))


def test_token_files_give_every_document_back(documents, folder, tmp_path):
    model = tokenizing.tokenizer_from_file(f"{folder}/word_bpe_49k.json")
    segments = token_files.write_token_files(documents, f"{tmp_path}/files", model, end_id=1)
    start = 0
    for row, ids in zip(token_files.read_token_files(segments).orderBy("doc_id").collect(), _plain(folder, "word_bpe_49k.json"), strict=True):
        raw = np.array([*ids, 1], "<u4").tobytes()
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) + 1, zlib.crc32(raw))
        start += len(ids) + 1


def test_token_totals_follow_changes_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, op string, n_tokens long, old_tokens long"
    ledger = f"{tmp_path}/ledger"
    first = spark.createDataFrame([("a", "en", "v", "insert", 5, None), ("a", "en", "v", "insert", 7, None), (None, "en", "v", "insert", None, None)], schema)
    second = spark.createDataFrame([("a", "en", "v", "delete", None, 5), ("a", "en", "v", "revise", 9, 7)], schema)
    assert token_counts.apply_batch(first, ledger, "1") and token_counts.apply_batch(second, ledger, "01")
    assert not token_counts.apply_batch(second, ledger, "01")
    got = {r["source"]: (r["documents"], r["tokens"]) for r in token_counts.totals(spark, ledger).collect()}
    assert got == {"a": (1, 9), None: (1, 0)}


def test_token_totals_keep_documents_without_tokens(spark, folder, tmp_path):
    rows = [(0, "two words", "en", "a"), (1, "", "en", "a"), (2, None, "en", "a"), (3, None, "fr", "b"), (4, "", "fr", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["source"]: (r["documents"], r["tokens"]) for r in token_counts.token_totals_job(spark, str(tmp_path), folder).collect()}
    exact = len(Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode("two words", add_special_tokens=False).ids)
    assert got == {"a": (3, exact), "b": (2, 0)}


def test_empty_tables(spark, documents, folder):
    model = tokenizing.tokenizer_from_file(f"{folder}/byte_bpe_50k.json")
    none = documents.limit(0)
    assert byte_bpe.encode_column(none, model).isEmpty()
    assert packing.pack_documents(none, model).isEmpty()


def test_job_digests(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = byte_bpe.encoded_documents_job(spark, str(tmp_path)).collect()
    assert {r["decoded_sha256"] for r in rows if r["doc_id"] < 2} == {hashlib.sha256(b"").hexdigest()}
