"""Secrets in texts: known forms, and random-looking strings found by character Markov models.

Three patterns find assigned passwords and keys, access keys and long
hexadecimal numbers. Their values also serve as labelled samples of random
strings, and the other long character runs of the corpus as ordinary
identifiers. Two models of which character follows which are trained on them; a
run is reported when the random model explains it clearly better. Everything
runs inside Spark's own expressions.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.sources.tables import read_table

# The look at the first letter fails fast, as it must at most places of a text.
ASSIGN = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
SHORTEST_VALUE = 6
# Runs that the models judge, and those they learn ordinary text from. They hold every access key and hexadecimal number.
# The characters are listed one by one because Java looks these up in a table, but compares ranges in turn.
RUN_CHARACTER = f"[{string.ascii_letters}{string.digits}+/_=-]"
RUN = RUN_CHARACTER + "{20,}"
IDENTIFIER = RUN_CHARACTER + "{12,}"
# A random stretch beside names starts with a letter or digit, and ends with one or with padding.
STRETCH = r"[A-Za-z0-9][A-Za-z0-9+/_=-]{18,}(?:=|(?<![+/_=-]))"
# Summed log-likelihood ratio below which a part between separators is a name.
NAME = -3.0
TRAINING_STRINGS = 20_000
TRAINING_LENGTH = 64
# Mean log-likelihood ratio per character pair from which a run counts as random.
MARGIN = 0.4
# Weight of a character's overall frequency, in observed pairs.
PRIOR_PAIRS = 20
# Part of the random model that expects every character alike: known secrets are mostly hexadecimal, others are not.
UNIFORM_SHARE = 0.5
MASK = "[SECRET]"

_SPAN = "struct<start:int,stop:int,kind:int>"
_FIRST, _LAST = ord("+"), ord("z")
_WIDTH = _LAST - _FIRST + 1


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _whole(kind: str, wanted):
    """For ``_spans``: all of each match that passes ``wanted``."""
    return lambda value: F.when(wanted(value), F.array(F.struct(
        F.lit(0).alias("start"), F.length(value).alias("stop"), F.lit(KINDS.index(kind)).alias("kind")))).otherwise(_none())


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _spans(text: Column, pattern: str, within, found: Column | None = None) -> Column:
    """The spans that ``within`` finds in the matches of ``pattern``, by their places in ``text`` in code points.

    ``found`` holds the matches if they are known already.
    """
    found = _matches(text, pattern) if found is None else found
    # The texts between the matches give the places, which the regular-expression functions do not.
    steps = F.zip_with(found, F.split(text, pattern), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    places = F.aggregate(
        F.filter(steps, lambda s: s["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), _none().alias("spans")),
        lambda done, s: F.struct(
            (done["at"] + F.length(s["gap"]) + F.length(s["value"])).alias("at"),
            F.concat(done["spans"], F.transform(within(s["value"]), lambda w: F.struct(
                (done["at"] + F.length(s["gap"]) + w["start"]).alias("start"),
                (done["at"] + F.length(s["gap"]) + w["stop"]).alias("stop"),
                w["kind"].alias("kind"),
            ))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.exists(found, lambda value: F.size(within(value)) > 0), places).otherwise(_none())


def _by_start(spans: Column) -> Column:
    return F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))


def base_spans(text: Column, runs: Column) -> Column:
    """Spans of assigned values, access keys and hexadecimal numbers, by start and kind; ``runs`` are the matches of ``RUN``."""
    long_enough = lambda value: F.length(F.regexp_extract(value, ASSIGN, 2)) >= SHORTEST_VALUE
    anything = lambda value: F.length(value) > 0
    keys = lambda run: F.concat(_spans(run, ACCESS, _whole("access", anything)), _spans(run, HEX, _whole("hex", anything)))
    return _by_start(F.concat(_spans(text, ASSIGN, _whole("assign", long_enough)), _spans(text, RUN, keys, runs)))


def training_strings(documents: DataFrame, limit: int) -> DataFrame:
    """Labelled strings of all texts: values of known secrets (``random``) and other runs, at most ``limit`` distinct ones of each."""
    runs = lambda text: F.array_join(_matches(text, IDENTIFIER), " ")
    # Access keys and hexadecimal numbers lie within long runs, so the whole text is read for assigned values and runs only.
    text = F.coalesce("text", F.lit(""))
    read = documents.select("text", _matches(text, ASSIGN, 2).alias("assigned"), runs(text).alias("runs"))
    values = F.concat(F.filter("assigned", lambda v: F.length(v) >= 12), _matches(F.col("runs"), ACCESS), _matches(F.col("runs"), HEX))
    unassigned = F.when(F.size("assigned") > 0, runs(F.regexp_replace("text", ASSIGN, " "))).otherwise(F.col("runs"))
    rest = F.regexp_replace(F.regexp_replace(unassigned, ACCESS, " "), HEX, " ")
    label = lambda random: lambda v: F.struct(F.lit(random).alias("random"), F.substring(v, 1, TRAINING_LENGTH).alias("value"))
    samples = F.concat(F.transform(values, label(True)), F.transform(_matches(rest, IDENTIFIER), label(False)))
    strings = read.select(F.explode(samples).alias("s")).select("s.*").groupBy("random", F.xxhash64("value").alias("h")).agg(
        F.max("random").alias("label"), F.min("value").alias("value"))
    # A filter on the grouping column would move below the shuffle, and the texts would be read once for each label.
    picked = [strings.where(label).orderBy("h").limit(limit) for label in (F.col("label"), ~F.col("label"))]
    return picked[0].unionAll(picked[1]).select(F.col("label").alias("random"), "value")


def train_models(documents: DataFrame, limit: int = TRAINING_STRINGS) -> list[float] | None:
    """Log-likelihood ratio of every character pair, random against ordinary; None without samples of both.

    Learns from at most ``limit`` distinct strings of each label, of up to
    ``TRAINING_LENGTH`` characters: those with the smallest hash.
    """
    picked = training_strings(documents, limit)
    pairs = picked.select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    if {random for random, _ in counts} != {True, False}:
        return None
    characters = [chr(c) for c in range(_FIRST, _LAST + 1)]

    def chances(random: bool) -> list[float]:
        """Log chance of each second character after each first; rare pairs lean on how common the second is."""
        seen = {a: [counts.get((random, a + b), 0) for b in characters] for a in characters}
        alone = [sum(column) + 0.5 for column in zip(*seen.values())]
        share = [n / sum(alone) for n in alone]
        learned = [(n + PRIOR_PAIRS * s) / (sum(seen[a]) + PRIOR_PAIRS) for a in characters for n, s in zip(seen[a], share)]
        if random:
            even = [bool(re.fullmatch(RUN_CHARACTER, b)) for b in characters]
            learned = [(1 - UNIFORM_SHARE) * p + UNIFORM_SHARE * e / sum(even) for p, e in zip(learned, even * len(characters))]
        return [math.log(p) for p in learned]

    return [round(r - o, 4) for r, o in zip(chances(True), chances(False))]


def _evidence(value: Column, ratios: list[float]) -> Column:
    """Summed log-likelihood ratio over the character pairs of ``value``."""
    table = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
    pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.length(value)), lambda a, b: a * _WIDTH + b + 1)
    return F.aggregate(pairs, F.lit(0.0), lambda done, i: done + F.coalesce(F.try_element_at(table, i.cast("int")), F.lit(0.0)))


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of ``value``."""
    return _evidence(value, ratios) / F.greatest(F.length(value) - 1, F.lit(1))


def _random_within(ratios: list[float]):
    """For ``_spans``: the random stretches of a run without the names around them, or all of it if only the whole is random."""
    judged = _whole("random", lambda value: randomness(value, ratios) > MARGIN)

    def within(run: Column) -> Column:
        parts = F.split(run, r"(?<=[+/_=-])|(?=[+/_=-])")
        unnamed = F.array_join(F.transform(parts, lambda p: F.when(
            _evidence(p, ratios) < NAME, F.repeat(F.lit(" "), F.length(p))).otherwise(p)), "")
        # One-element arrays keep what is used twice from being worked out twice.
        stretches = F.flatten(F.transform(F.array(unnamed), lambda u: _spans(u, STRETCH, judged)))
        return F.flatten(F.transform(F.array(stretches), lambda s: F.when(F.size(s) > 0, s).otherwise(judged(run))))

    return within


def _without(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of ``spans``, which are in order of their start; all else keeps its place."""
    blanked = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["stop"]).alias("at"),
            F.concat(done["parts"], F.array(
                F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))),
                F.repeat(F.lit(" "), F.greatest(s["stop"] - F.greatest(done["at"], s["start"]), F.lit(0))),
            )).alias("parts"),
        ),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, blanked).otherwise(text)



def scan_secrets(documents: DataFrame, ratios: list[float] | None) -> DataFrame:
    """``documents`` with ``secrets``: an array of (start, stop, kind) by start, ends exclusive, kind an index of ``KINDS``.

    A NULL or empty text has none. Random strings are looked for in what the
    known secrets leave uncovered. A column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    # The runs are searched for once; they pass from step to step in ``secrets``, so that no other column is touched.
    found = documents.withColumn("secrets", _matches(text, RUN))
    found = found.withColumn("secrets", F.struct(F.col("secrets").alias("runs"), base_spans(text, F.col("secrets")).alias("known")))
    runs, known = F.col("secrets.runs"), F.col("secrets.known")
    if ratios is None:
        return found.withColumn("secrets", known)
    uncovered = lambda rest: F.when(F.size(known) > 0, _matches(rest, RUN)).otherwise(runs)
    rest = F.flatten(F.transform(
        F.array(_without(text, known)), lambda r: _spans(r, RUN, _random_within(ratios), uncovered(r))))
    return found.withColumn("secrets", _by_start(F.concat(known, rest)))


def mask_secrets(scanned: DataFrame) -> DataFrame:
    """Replace the text of every span in ``secrets`` by ``MASK`` and drop that column."""
    text = F.col("text")
    cut = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.when(s["start"] >= done["at"], F.struct(
            s["stop"].alias("at"),
            F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(MASK))).alias("parts"),
        )).otherwise(F.struct(F.greatest(done["at"], s["stop"]).alias("at"), done["parts"].alias("parts"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(text)).drop("secrets")


def secret_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts per known form, a digest of the known spans and the list of all spans, for every document."""
    documents = read_table(spark, root, "documents")
    scanned = scan_secrets(documents.select("doc_id", "text"), train_models(documents)).select("doc_id", "secrets")
    names = F.array(*map(F.lit, KINDS))
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return scanned.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"),
    )
