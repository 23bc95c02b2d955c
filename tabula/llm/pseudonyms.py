"""Format-preserving pseudonyms for personal data in texts.

Card numbers (with a valid check digit), telephone numbers, social security
numbers, bank account numbers, network addresses, dates and e-mail names are
replaced by other valid values of the same format. A keyed Feistel permutation
maps each value to exactly one other, so equal values stay linked over all
documents, and only the key can lead back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.arrow import map_arrow, pieces
from tabula.sources.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.tabula.pseudonym.key"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

SHORTEST_IBAN = 15

# One alternative per kind; digits are not part of longer numbers or words.
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9_%+-])?(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<date>(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w-]|\.\d))"
    r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w))"
)
# What a card number beside other numbers looks like: chance satisfies one check digit in ten, so short groups do not count.
_CARD_GROUPS = re.compile(r"\d{4,}(?:[ -]\d{4,})*")
_HINT = re.compile(r"\d{2}|@|\d\.\d")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """The place of ``value`` in a keyed permutation of 0 .. ``size`` - 1.

    A Feistel network over two digits of about the root of ``size``; a result
    outside the range is permuted again until it falls inside.
    """
    if size < 2:
        return value
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def mask(part: int, number: int) -> int:
        digest = hashlib.blake2b(f"{tweak}|{size}|{number}|{part}".encode(), key=key[:64], digest_size=32).digest()
        return int.from_bytes(digest)

    while True:
        left, right = divmod(value, right_size)
        for number in range(0, ROUNDS, 2):
            left = (left + mask(right, number)) % left_size
            right = (right + mask(left, number + 1)) % right_size
        value = left * right_size + right
        if value < size:
            return value


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _fill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _number(value: str, key: bytes, tweak: str, fixed: int = 0) -> str:
    """Permute the digits after the first ``fixed`` ones among numbers of their length."""
    digits = _digits(value)
    free = digits[fixed:]
    return _fill(value, digits[:fixed] + str(permute(int(free), 10 ** len(free), key, tweak)).zfill(len(free)))


def _card(value: str, key: bytes) -> str | None:
    digits = _digits(value)
    if _luhn(digits[:-1]) != int(digits[-1]) or len({*digits}) == 1:
        return None
    body = _number(digits[:-1], key, "card", fixed=1)
    return _fill(value, body + str(_luhn(body)))


def _date(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in re.split(r"\D", value)]
    mark = re.search(r"\D", value)[0]
    orders = {"-": [(0, 1, 2)], "/": [(2, 0, 1), (2, 1, 0)], ".": [(2, 1, 0)]}[mark]
    for year, month, day in orders:
        try:
            number = datetime.date(parts[year], parts[month], parts[day]).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= number <= LAST_DAY:
            return None
        new = datetime.date.fromordinal(FIRST_DAY + permute(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
        shown = {year: f"{new.year:04}", month: f"{new.month:02}", day: f"{new.day:02}"}
        return mark.join(shown[i] for i in range(3))
    return None


def _address(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address")
    return ".".join(map(str, new.to_bytes(4)))


def _ssn(value: str, key: bytes) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    place = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(place, len(areas) * 99 * 9999, key, "ssn"), 9999)
    return f"{areas[rest // 99]:03}-{rest % 99 + 1:02}-{serial + 1:04}"


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _iban(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if len(plain) > 34 or int(check) != _iban_check(country, account):
        return None
    body = _characters(account, key, "iban")
    new = iter(f"{country}{_iban_check(country, body):02}{body}")
    return "".join(c if c == " " else next(new) for c in value)


def _characters(value: str, key: bytes, tweak: str) -> str:
    """Permute among all values with digits, small and capital letters in the same places."""
    bases = [(ord("0"), 10) if c.isdigit() else (ord("a"), 26) if c.islower() else (ord("A"), 26) if c.isupper() else (ord(c), 1)
             for c in value]
    place, size = 0, 1
    for c, (first, base) in zip(value, bases):
        place, size = place * base + ord(c) - first, size * base
    place = permute(place, size, key, f"{tweak}|{''.join(chr(f) for f, _ in bases)}")
    found = []
    for first, base in reversed(bases):
        place, digit = divmod(place, base)
        found.append(chr(first + digit))
    return "".join(reversed(found))


_REPLACE = {
    "email": lambda v, k: _characters(v, k, "email"),
    "iban": _iban,
    "date": _date,
    "address": _address,
    "ssn": _ssn,
    "card": _card,
    "phone": lambda v, k: _number(v, k, "phone", fixed=len(_digits(v.split(" ")[0])) if v[0] == "+" and " " in v else 0),
}


@lru_cache(maxsize=100_000)
def _pseudonym(kind: str, value: str, key: bytes) -> str | None:
    return _REPLACE[kind](value, key)


def _shorter(kind: str, value: str) -> Iterator[tuple[int, int]]:
    """Where a valid value may lie in ``value``, which took in its neighbours: first starts first, then longest."""
    if kind == "iban":
        ends = [m.start() for m in re.finditer(" ", value)]
        yield from ((0, stop) for stop in reversed(ends) if len(value[:stop].replace(" ", "")) >= SHORTEST_IBAN)
    elif kind == "card":
        marks = [m.start() for m in re.finditer("[ -]", value)]
        for start in [0, *(m + 1 for m in marks)]:
            for stop in [len(value), *reversed(marks)]:
                if len(_digits(value[start:stop])) >= 13 and _CARD_GROUPS.fullmatch(value, start, stop):
                    yield start, stop


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were."""
    if not _HINT.search(text):
        return text, 0
    parts, count, at = [], 0, 0
    while match := PATTERN.search(text, at):
        kind, value = match.lastgroup, match[0]
        start, stop, new = 0, len(value), _pseudonym(kind, value, key)
        if new is None:
            for start, stop in _shorter(kind, value):
                new = _pseudonym(kind, value[start:stop], key)
                if new is not None:
                    break
            else:
                # Another value may start after the first blank.
                start = stop = value.find(" ") + 1 or len(value)
        before, found = pseudonymised(value[:start], key) if new is not None and start else (value[:start], 0)
        parts += [text[at:match.start()], before, new or ""]
        count += found + (new is not None)
        at = match.start() + stop
    return "".join(parts) + text[at:], count


def _pseudonymise(batches, column: str, key: bytes):
    for batch in pieces(batches, column):
        found = [(None, 0) if t is None else pseudonymised(t, key) for t in batch.column(column).to_pylist()]
        at = batch.schema.get_field_index(column)
        arrays = [pa.array([t for t, _ in found], pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array([n for _, n in found], pa.int64())],
                                         names=[*batch.schema.names, "n_replaced"])


def pseudonymise(df: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """``df`` with personal data in ``column`` replaced, and ``n_replaced`` (a column of that name is replaced).

    A NULL text stays NULL and an empty one empty. The same value becomes the
    same pseudonym wherever it occurs under one key.
    """
    if not key:
        raise ValueError("a key is needed")
    df = df.drop("n_replaced")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return map_arrow(df, _pseudonymise, f"{kinds}, n_replaced bigint", column, key)


def pseudonymised_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from the ``spark.tabula.pseudonym.key`` setting. Without it
    each call takes a fresh random key: links hold within the result only.
    """
    key = spark.conf.get(KEY_SETTING, None)
    documents = read_table(spark, root, "documents").select("doc_id", F.col("text"))
    return pseudonymise(documents, key.encode() if key else secrets.token_bytes(32))
