"""Adaptive context-mixing range coder for token ids.

A first pass over the ids learns which id mostly follows each id (order 1) and
each pair of ids (order 2), how surely, and how frequent every id is (order 0).
These tables are stored once, before the ids. The ids are then cut into blocks
that are coded independently, so a damaged block costs only its own ids. Each
block learns as it goes how far to trust the two orders, and mixes them into the
probability that the predicted id comes; otherwise the id is coded by its
frequency. All blocks advance together, one id a step, as lanes of NumPy arrays.
Intervals become bits by the range variant of asymmetric numeral systems, which
writes backwards and reads forwards without dividing. Arithmetic is in whole
numbers, so every machine decodes the same ids.
"""

from __future__ import annotations

import math
import zlib

import numpy as np

BLOCK_IDS = 2048
MAX_ID = (1 << 16) - 1
_PAIR_SLOTS = 1 << 15
_FLAG_BITS = 12
_ONE = 1 << _FLAG_BITS
_ID_BITS = 18
_ALL = 1 << _ID_BITS
# A prediction that comes true less often costs more in the tables than it saves.
_LEAST_HITS = 8
# A lane's state stays between this and 2 ** 63; it grows and shrinks by words of 32 bits.
_LOW = 1 << 31
_TABLES = np.dtype([("next_1", "<u2", MAX_ID + 1), ("odds_1", "i1", MAX_ID + 1), ("next_2", "<u2", _PAIR_SLOTS),
                    ("odds_2", "i1", _PAIR_SLOTS), ("size", "<u4", MAX_ID + 1)])

# Log-odds of a probability in 1/4096, in 1/16, and back from 1/256.
_STRETCH = np.array([max(-127, min(127, round(16 * math.log((p + 0.5) / (_ONE - p - 0.5))))) for p in range(_ONE)], np.int8)
_SQUASH = np.array([min(_ONE - 32, max(32, round(_ONE / (1 + math.exp(-x / 256))))) for x in range(-2047, 2048)], np.int64)


def _pair_slot(last: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (last * 40503 + second * 30011 >> 5) & _PAIR_SLOTS - 1


def _followers(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts, the id that follows each most often, and its log-odds; a key is a context and the id behind it."""
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(first, append=len(keys))
    pairs = keys[first].astype(np.int64)
    contexts = pairs >> 16
    start = np.flatnonzero(np.diff(contexts, prepend=-1))
    best = np.maximum.reduceat(counts << 16 | pairs & MAX_ID, start)
    chance = (best >> 16) * _ONE // (np.add.reduceat(counts, start) + 2)
    pays = best >> 16 >= _LEAST_HITS
    return contexts[start][pays], best[pays] & MAX_ID, _STRETCH[chance[pays]]


def _learn(steps: np.ndarray) -> np.ndarray:
    """The tables for ids given as one row a step and one column a block."""
    tables = np.zeros((), _TABLES)
    tables["odds_1"], tables["odds_2"] = -127, -127
    keys = np.empty(steps.shape, np.uint32)
    for order in (1, 2):
        last = second = np.zeros(steps.shape[1], np.int64)
        for step, ids in enumerate(steps):
            keys[step] = (last if order == 1 else _pair_slot(last, second)) << 16 | ids
            last, second = ids.astype(np.int64), last
        contexts, tables[f"next_{order}"][contexts], tables[f"odds_{order}"][contexts] = _followers(keys.ravel())
    counts = np.bincount(steps.ravel(), minlength=MAX_ID + 1)
    size = (counts > 0) + counts * (_ALL - np.count_nonzero(counts)) // steps.size
    size[counts.argmax()] += _ALL - size.sum()
    tables["size"] = size
    return tables


class _Mixer:
    """Predicts the next id of every lane, and learns how far to trust each order."""

    def __init__(self, tables: np.ndarray, lanes: int):
        self.next = [tables[f"next_{order}"].astype(np.int64) for order in (1, 2)]
        self.odds = [tables[f"odds_{order}"].astype(np.int64) << 4 for order in (1, 2)]
        self.weight = [np.full(lanes, 1 << 15, np.int64) for _ in range(2)]
        self.last = self.second = np.zeros(lanes, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest ids and their probabilities in 1/4096."""
        pair = _pair_slot(self.last, self.second)
        self.seen = self.odds[0].take(self.last), self.odds[1].take(pair)
        guess = np.where(self.seen[1] > self.seen[0], self.next[1].take(pair), self.next[0].take(self.last))
        mixed = (self.weight[0] * self.seen[0] + self.weight[1] * self.seen[1] >> 16) + 2047
        self.chance = _SQUASH.take(mixed, mode="clip")
        return guess, self.chance

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        error = ((hit * _ONE) - self.chance) * 6
        for weight, odds in zip(self.weight, self.seen):
            weight += error * odds >> 14
        self.last, self.second = ids, self.last


def _write(steps: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all lanes, one after another, and the number of each lane's words."""
    n, lanes = steps.shape
    mixer, flags = _Mixer(tables, lanes), np.empty((n, lanes), np.int16)
    for step in range(n):
        ids = steps[step].astype(np.int64)
        guess, chance = mixer.predict()
        hit = guess == ids
        # Above 0 the prediction came, below 0 it did not.
        flags[step] = np.where(hit, chance, -chance)
        mixer.learn(ids, hit)
    sizes = tables["size"].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    room = n + 2
    out, ends = np.zeros(lanes * room, "<u4"), np.arange(1, lanes + 1) * room
    at, state = ends - 1, np.full(lanes, _LOW, np.int64)
    for step in range(n - 1, -1, -1):
        flag = flags[step].astype(np.int64)
        hit = flag > 0
        size, start = np.where(hit, _ALL, sizes.take(steps[step])), np.where(hit, 0, starts.take(steps[step]))
        part, below = np.where(hit, flag, _ONE + flag), np.where(hit, 0, -flag)
        full = state >= size * part << 63 - _FLAG_BITS - _ID_BITS
        out[at] = state & 0xFFFFFFFF
        at -= full
        state >>= full * 32
        for width, bits, base in ((size, _ID_BITS, start), (part, _FLAG_BITS, below)):
            times = state // width
            state += (times << bits) - times * width + base
    out[at], out[at - 1] = state & 0xFFFFFFFF, state >> 32
    used = ends - at + 1
    return out.reshape(lanes, room)[np.arange(room) >= room - used[:, None]], used


def _read(words: np.ndarray, used: np.ndarray, tables: np.ndarray, n: int) -> np.ndarray:
    """The ids of all lanes, one row a step."""
    mixer, steps = _Mixer(tables, len(used)), np.empty((n, len(used)), np.uint16)
    sizes = tables["size"].astype(np.int64)
    id_at = np.repeat(np.arange(MAX_ID + 1, dtype=np.uint16), sizes)
    starts = np.cumsum(sizes) - sizes
    words = np.append(words, np.zeros(2, "<u4")).astype(np.int64)
    at = np.cumsum(used) - used
    state = words[at] << 32 | words[at + 1]
    at += 2
    for step in range(n):
        guess, chance = mixer.predict()
        place = state & _ONE - 1
        hit = place < chance
        state = np.where(hit, chance, _ONE - chance) * (state >> _FLAG_BITS) + place - np.where(hit, 0, chance)
        place = state & _ALL - 1
        ids = id_at.take(place).astype(np.int64)
        state = np.where(hit, state, sizes.take(ids) * (state >> _ID_BITS) + place - starts.take(ids))
        ids = np.where(hit, guess, ids)
        short = state < _LOW
        state = np.where(short, state << 32 | words.take(at, mode="clip"), state)
        at += short
        steps[step] = ids
        mixer.learn(ids, hit)
    return steps


def encode_blocks(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Payload, and 32-bit words and CRC-32 of the tables and then of each block of ``ids`` (each at most ``MAX_ID``)."""
    if not len(ids):
        return b"", b"", b""
    if ids.max() > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} do not fit this format")
    lanes = np.zeros((-(-len(ids) // BLOCK_IDS), min(BLOCK_IDS, len(ids))), np.uint16)
    lanes.ravel()[:len(ids)] = ids
    steps = np.ascontiguousarray(lanes.T)
    tables = _learn(steps)
    words, used = _write(steps, tables)
    packed = zlib.compress(tables.tobytes(), 6)
    packed += bytes(-len(packed) % 4)
    plain = ids.astype("<u4")
    checks = [zlib.crc32(packed), *(zlib.crc32(plain[i:i + BLOCK_IDS].tobytes()) for i in range(0, len(ids), BLOCK_IDS))]
    return packed + words.tobytes(), np.array([len(packed) // 4, *used], "<u4").tobytes(), np.array(checks, "<u4").tobytes()


def decode_blocks(payload: bytes, sizes: bytes, checks: bytes, n: int) -> np.ndarray:
    """The ``n`` ids back; tables or a block whose checksum differs raise ValueError."""
    if not n:
        return np.zeros(0, "<u4")
    first, *used = np.frombuffer(sizes, "<u4").tolist()
    check, *block_checks = np.frombuffer(checks, "<u4").tolist()
    packed = payload[:4 * first]
    if zlib.crc32(packed) != check:
        raise ValueError("the tables are damaged")
    tables = np.frombuffer(zlib.decompressobj().decompress(packed), _TABLES)[0]
    steps = _read(np.frombuffer(payload, "<u4", offset=4 * first), np.array(used), tables, min(BLOCK_IDS, n))
    ids = steps.T.ravel()[:n].astype("<u4")
    for block, check in enumerate(block_checks):
        if zlib.crc32(ids[block * BLOCK_IDS:(block + 1) * BLOCK_IDS].tobytes()) != check:
            raise ValueError(f"block {block} is damaged")
    return ids
