"""Harmonic packing of documents into fixed-length training sequences.

What a document needs beyond whole sequences falls into a reciprocal-capacity
class: more than a half of a sequence, more than a third, a quarter and so on. A
class's sequences always start with the same number of documents: one, two, three
and so on. The room that is left takes shorter documents whole, and then slices
of a few others, so that most documents stay in one piece and little is padded.
Each worker fills its own sequences, so packing needs no shuffle and no shared state.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow, pieces, texts_of
from tabula.llm.tokenizing import encoder, tokenizer_folder, tokenizer_from_file
from tabula.sources.tables import read_table

CAPACITY = 1024
_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint, ids binary")


# Sequences that wait for documents to fill their room, and the room that is rather padded than filled.
MOST_WAITING = 256
PADDED_SHARE = 1 / 128


class Packer:
    """Fills sequences class by class; ``sequence_id`` counts up from ``first``.

    A piece is (doc_id, start, length, doc_tokens, ids).
    """

    def __init__(self, first: int = 0, capacity: int = CAPACITY):
        self.next, self.capacity, self.padded = first, capacity, int(capacity * PADDED_SHARE)
        self.open: dict[int, list[tuple]] = {}
        self.waiting: list[tuple[int, int, list[tuple]]] = []  # room, a number to tell them apart, pieces
        self.count = 0

    def _close(self, members: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, length, total, ids in members:
            yield doc_id, start, length, total, self.next, offset, ids
            offset += length
        self.next += 1

    def _keep(self, members: list[tuple], room: int) -> Iterator[tuple]:
        """Close a sequence, or let it wait for what fits its room."""
        if room <= self.padded:
            yield from self._close(members)
        else:
            self.count += 1
            insort(self.waiting, (room, self.count, members))

    def _fit(self, piece: tuple) -> Iterator[tuple] | None:
        """Put a piece into the waiting sequence that it fills best; None if it fits nowhere."""
        at = bisect_left(self.waiting, (piece[2],))
        if at == len(self.waiting):
            return None
        room, _, members = self.waiting.pop(at)
        return self._keep([*members, piece], room - piece[2])

    def _pour(self, piece: tuple) -> Iterator[tuple]:
        """Cut a piece over the waiting sequences, those with most room first, or start a sequence with it."""
        doc_id, start, length, total, ids = piece
        while length and self.waiting:
            room, _, members = self.waiting.pop()
            take = min(room, length)
            yield from self._keep([*members, (doc_id, start, take, total, ids[:4 * take])], room - take)
            start, length, ids = start + take, length - take, ids[4 * take:]
        if length:
            yield from self._keep([(doc_id, start, length, total, ids)], self.capacity - length)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Place one document and give the pieces of every sequence that it completes."""
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            yield from self._close([(doc_id, start, self.capacity, total, ids[4 * start:4 * (start + self.capacity)])])
            start += self.capacity
        length = total - start
        if not length:
            return
        piece = (doc_id, start, length, total, ids[4 * start:])
        placed = self._fit(piece)
        if placed is not None:
            yield from placed
        elif len(self.waiting) >= MOST_WAITING:
            yield from self._pour(piece)
        else:
            fixed = self.capacity // length
            members = self.open.setdefault(fixed, [])
            members.append(piece)
            if len(members) == fixed:
                del self.open[fixed]
                yield from self._keep(members, self.capacity - sum(m[2] for m in members))

    def finish(self) -> Iterator[tuple]:
        """Give all that still waits: the emptiest sequences fill the others, and what is left ends at powers of two."""
        left = sorted((piece for members in self.open.values() for piece in members), key=lambda p: -p[2])
        self.open = {}
        for piece in left:
            placed = self._fit(piece)
            yield from self._keep([piece], self.capacity - piece[2]) if placed is None else placed
        while len(self.waiting) > 1:
            _, _, members = self.waiting.pop()
            for piece in members:
                placed = self._fit(piece)
                yield from self._pour(piece) if placed is None else placed
        rest = self.waiting.pop()[2] if self.waiting else []
        part = sum(piece[2] for piece in rest)
        while part:
            room = 1 << (part.bit_length() - 1)
            part -= room
            members = []
            while room:
                doc_id, start, length, total, ids = rest.pop(0)
                take = min(room, length)
                members.append((doc_id, start, take, total, ids[:4 * take]))
                if take < length:
                    rest.insert(0, (doc_id, start + take, length - take, total, ids[4 * take:]))
                room -= take
            yield from self._close(members)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    columns = zip(*found) if found else [[]] * 7
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _pack(batches, model: str, end_id: int, capacity: int):
    packer = Packer(TaskContext.get().partitionId() << 36, capacity)
    end = struct.pack("<I", end_id)
    for batch in pieces(batches, "text"):
        found = []
        encoded = encoder(model).encode(texts_of(batch, "text"))
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
            found += packer.add(doc_id, ids + end)
        yield _rows(found)
    yield _rows([*packer.finish()])


def pack_documents(documents: DataFrame, model: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document, placed in a sequence of at most ``capacity`` tokens.

    ``capacity`` is a power of two. Sequences are full, short of it by less than a hundredth, or, the
    last few of a task, as long as a power of two. Every document ends with ``end_id``, so a
    NULL or empty text is one piece of one token. Repeated rows are packed as
    often as they occur. ``sequence_id`` is unique, not dense.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    return map_arrow(documents.select("doc_id", "text"), _pack, _SCHEMA, model, end_id, capacity)


def packed_documents_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    return packed(read_table(spark, root, "documents"), folder)


def packed(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Pieces of ``documents`` under the 50k byte-level vocabulary, ids given by their checksum."""
    model = tokenizer_from_file(f"{tokenizer_folder(folder)}/byte_bpe_50k.json")
    return pack_documents(documents, model).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
