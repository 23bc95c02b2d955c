"""Byte-level BPE encoding and decoding of whole tables.

Ids are kept as binary columns of little-endian unsigned 32-bit integers. The
encoder can add the character at which each token starts; the decoder turns
ids back into the exact bytes, or into one text per token when characters are
split over tokens.
"""

from __future__ import annotations

import codecs
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import KEPT, map_arrow, pieces, texts_of, with_columns
from tabula.llm.tokenizing import byte_characters, encoder, read_ranks, tokenizer_folder, tokenizer_from_ranks
from tabula.sources.tables import read_table


def character_starts(text: str, token_bytes: list[bytes]) -> list[int]:
    """The character of ``text`` in which each token's first byte lies."""
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    starts = np.cumsum([0, *map(len, token_bytes)])[:-1]
    return character[starts].tolist()


def token_texts(token_bytes: list[bytes]) -> list[str]:
    """One text per token; a character split over tokens appears at the token that completes it.

    Bytes that never form a character give U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    last = len(token_bytes) - 1
    return [decoder.decode(token, final=i == last) for i, token in enumerate(token_bytes)]


def _encode(batches, model: str, text: str, offsets: bool, decoded: bool, keep: list[str]):
    for batch in pieces(batches, text):
        texts = texts_of(batch, text)
        ids = encoder(model).encode(texts)
        new = {"n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
        if offsets:
            table = byte_table(model)
            new["starts"] = pa.array(
                [character_starts(t, [table[i] for i in np.frombuffer(x, "<u4").tolist()]) for t, x in zip(texts, ids)],
                pa.list_(pa.int32()),
            )
        if decoded:
            new["decoded"] = pa.array(decode_ids(ids, byte_table(model)), pa.binary())
        yield with_columns(batch, keep, **new)


@lru_cache(maxsize=2)
def byte_table(model: str) -> list[bytes]:
    """Each id's bytes, from the vocabulary's characters back through the byte table."""
    byte_of = {character: value for value, character in enumerate(byte_characters())}
    parts = json.loads(model)
    vocabulary = parts["model"]["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        known = all(c in byte_of for c in token)
        table[i] = bytes(map(byte_of.__getitem__, token)) if known else token.encode()
    return table


KEPT.append(byte_table.cache_clear)


def decode_ids(encoded: list[bytes | None], table: list[bytes]) -> list[bytes]:
    """The bytes that each text's ids stand for."""
    return [b"".join(map(table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in encoded]


def _decode(batches, model: str, keep: list[str]):
    for batch in pieces(batches, "ids"):
        yield with_columns(batch, keep, decoded=pa.array(decode_ids(batch.column("ids").to_pylist(), byte_table(model)), pa.binary()))


def _kept(df: DataFrame, keep: list[str]) -> str:
    return "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in keep)


def encode_column(df: DataFrame, model: str, text: str = "text", keep: list[str] | None = None,
                  offsets: bool = False, decoded: bool = False) -> DataFrame:
    """``keep`` columns plus ``n_tokens`` and ``ids`` of each row's text, and ``starts`` with ``offsets``.

    With ``decoded`` the bytes that the ids stand for are added in the same step, to check the way back.

    A NULL or empty text has no tokens. ``model`` is a tokenizers-library
    model as JSON. Columns not in ``keep`` are dropped.
    """
    keep = ["doc_id"] if keep is None else keep
    schema = _kept(df, keep) + "n_tokens bigint, ids binary" + (", starts array<int>" if offsets else "") + (", decoded binary" if decoded else "")
    return map_arrow(df.select(*dict.fromkeys([*keep, text])), _encode, schema, model, text, offsets, decoded, keep)


def decode_column(df: DataFrame, model: str, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``decoded``, the bytes that the ``ids`` stand for (NULL ids: none)."""
    keep = [c for c in df.columns if c != "decoded"] if keep is None else keep
    return map_arrow(df, _decode, _kept(df, keep) + "decoded binary", model, keep)


def encoded_documents_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    model = tokenizer_from_ranks(read_ranks(f"{tokenizer_folder(folder)}/byte_bpe_50k.tiktoken"))
    return encode_column(read_table(spark, root, "documents"), model, decoded=True).select(
        "doc_id", "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
