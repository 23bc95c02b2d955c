"""Hashed word shingles of texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_CHUNK = 1 << 21
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_LONGEST = 1 << 10


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# What each byte adds to its word's hash; white space adds nothing.
_IN_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = np.where(_IN_WORD, _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)), np.uint64(0))
_POWER = np.array([pow(_BASE, i, 1 << 64) for i in range(_LONGEST)], np.uint64)


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of each run of bytes other than white space, capitals A-Z as small letters."""
    raw = raw.lower()
    found, start = [], 0
    while start < len(raw):
        stop = len(raw)
        if stop - start > _CHUNK:  # cut before a word, to keep the arrays small
            cut = max(raw.rfind(b" ", start, start + _CHUNK), raw.rfind(b"\n", start, start + _CHUNK))
            if cut > start:
                stop = cut
        text = np.frombuffer(raw, np.uint8, stop - start, start)
        start = stop
        in_word = _IN_WORD.take(text)
        first = np.flatnonzero(in_word & ~np.concatenate([[False], in_word[:-1]]))
        if not len(first):
            continue
        lengths = np.diff(first, append=len(text))
        within = np.arange(first[0], len(text)) - np.repeat(first, lengths)
        if lengths.max() <= _LONGEST:
            power = _POWER.take(within)
        else:
            power = _POWER[within % _LONGEST] + (within // _LONGEST).astype(np.uint64)
        found.append(np.add.reduceat(_BYTE.take(text[first[0]:]) * power, first - first[0]))
    return _mix(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; one for shorter texts, none without words."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    total = np.full(count, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        total = total * np.uint64(_BASE) + words[i:i + count]
    total = _mix(total)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]
