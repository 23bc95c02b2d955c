"""Encoding texts with public tokenizers, fast enough for whole corpora.

Byte-pair encoding never merges across the start of a word, so a text is cut
at its spaces and line ends, and each distinct word goes through the tokenizers
library only once per worker; equal words then cost a dictionary lookup. Texts
with runs of white space, where a space can belong to either side, are encoded whole.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tabula.llm.arrow import KEPT

# How the rank files' vocabulary splits a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 150
# Longer stretches without a space, such as Chinese lines, hardly ever recur.
_LONG_WORD = 200
# Stands for the space before a word that begins a line.
_LINE_START = "\0\n"
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")
_AMBIGUOUS_SPACE = re.compile(r"\s (?:\s|$)")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with the tokenizer files: the argument, or the ``TOKENIZER_DIR`` environment variable."""
    return folder or os.environ["TOKENIZER_DIR"]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A tokenizers-library model (as JSON) that encodes by the given ranks.

    Every way to join two tokens into a third is a merge with the rank of its result.
    """
    characters = byte_characters()

    def shown(token: bytes) -> str:
        return "".join(map(characters.__getitem__, token))

    merges = [
        (shown(token[:cut]), shown(token[cut:]))
        for token in sorted(ranks, key=ranks.get)
        for cut in sorted(range(1, len(token)), key=lambda c: (ranks.get(token[:c], 0), ranks.get(token[c:], 0)))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({shown(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer.to_str()


def tokenizer_from_file(path: str) -> str:
    """The JSON of a tokenizers-library file, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts to token ids, each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.used = 0
        # A mark that always becomes one token of its own: a line end, or a zero byte where white space is dropped.
        marks = [(mark, self.tokenizer.encode(mark, add_special_tokens=False).ids) for mark in ("\n", " \0")]
        self.mark, self.mark_id = next(((mark, ids[0]) for mark, ids in marks if len(ids) == 1), (None, None))
        # Where letters stay together and marks apart, single words can go straight to the merges.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(" abC, é\nab") if self.tokenizer.pre_tokenizer else []
        self.direct = self.tokenizer.normalizer is None and [t for t, _ in split] == ["ĠabC", ",", "ĠÃ©", "Ċ", "ab"]
        # Some vocabularies do the same with lower-case letters and drop white space, so a word is the same everywhere.
        self.bare = [t for t, _ in split] == ["abC", ",", "Ã©", "ab"] and self.tokenizer.normalizer.normalize_str("abC, É") == "abc, é"
        self.merge = self.tokenizer.model.tokenize
        self.shown = dict(enumerate(byte_characters()))
        self.stops = {mark: self._merged(mark) for mark in ".,;:!?\n"} if self.direct or self.bare else {}

    def _merged(self, text: str) -> bytes:
        """The ids of a text that is not cut before merging."""
        return array("I", [t.id for t in self.merge(text.encode().decode("latin-1").translate(self.shown))]).tobytes()

    def _word(self, word: str) -> bytes | None:
        """The ids of a plain word of Latin letters with at most one mark behind it; None for all others."""
        before, start = b"", " "
        if self.bare:
            word, start = word.lower(), ""
        elif word.startswith(_LINE_START):
            before, start, word = self.stops["\n"], "", word[2:]
        letters = word
        after = self.stops.get(letters[-1:], b"")
        if after:
            letters = letters[:-1]
        if letters.isalpha() and max(letters) < "\u0250":
            if after and not before and letters in self.known:
                return self.known[letters] + after
            return before + self._merged(start + letters) + after
        return None

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, straight from the library."""
        found = []
        for start in range(0, len(texts), 64):
            for encoding in self.tokenizer.encode_batch_fast(texts[start:start + 64], add_special_tokens=False):
                found.append(np.array(encoding.ids, "<u4").tobytes())
        return found

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that follow a space, many words to a call with marks between them."""
        found = {}
        if self.direct or self.bare:
            found = {word: ids for word in words if (ids := self._word(word)) is not None}
            words = [word for word in words if word not in found]
        plain = [w for w in words if len(w) <= _LONG_WORD and w.split() == [w] and "\0" not in w] if self.mark else []
        odd = list({*words}.difference(plain))
        whole = [word[1:] if self.direct and word.startswith(_LINE_START) else " " + word for word in odd]
        found.update(zip(odd, self.encode_whole(whole), strict=True))
        for start in range(0, len(plain), 8192):
            some = plain[start:start + 8192]
            joined = " " + f"{self.mark} ".join(some)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            marks = np.flatnonzero(ids == self.mark_id)
            starts, stops = [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            found.update((word, raw[i:j]) for word, i, j in zip(some, starts, stops, strict=True))
        return found

    def _cut(self, text: str) -> list[str]:
        if self.bare:
            return f" {text}".replace("\n", " ").split(" ")
        if _AMBIGUOUS_SPACE.search(text) or (self.direct and "\0" in text):
            return [text]
        if self.direct and "\n" in text:
            text = _LINE_END.sub(" " + _LINE_START, text)
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, equal to ``encode_whole``, with each distinct word encoded once.

        Words met first stay known until they take ``CACHE_BYTES``; later ones
        are known for the call only.
        """
        cut = [*map(self._cut, texts)]
        heads = self.encode_whole([words[0] for words in cut])
        known = self.known
        new = self._encode_words(list(set().union(*(words[1:] for words in cut)) - known.keys()))
        known.update(new)
        found = [head + b"".join(map(known.__getitem__, words[1:])) for head, words in zip(heads, cut, strict=True)]
        for word, ids in new.items():
            if self.used < CACHE_BYTES:
                self.used += _ENTRY_BYTES + len(word) + len(ids)
            else:
                del known[word]
        return found


@lru_cache(maxsize=2)
def encoder(model: str) -> Encoder:
    """The worker's encoder for a model, kept between batches and tasks."""
    return Encoder(model)


KEPT.append(encoder.cache_clear)
