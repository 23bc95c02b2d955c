"""Secret scan, toxicity scores and pseudonyms. All credentials, insults and personal data are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tabula.llm import pseudonyms, secret_scan, toxicity

KEY = b"test key"


def test_known_secrets_are_found_and_masked(spark):
    texts = [None, "", "é token = 'abcdef12' x", "password=abc; AKIA" + "B2" * 8 + " 🙂 " + "0f" * 12, "password=token: abcdefgh"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan_secrets(documents, None).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["secrets"]] for r in found] == [[], [], [(2, 19, 0)], [(14, 34, 1), (37, 61, 2)], []]
    masked = secret_scan.mask_secrets(secret_scan.scan_secrets(documents, None)).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == [None, "", "é [SECRET]' x", "password=abc; [SECRET] 🙂 [SECRET]", texts[4]]


def test_random_strings_stand_out_from_identifiers(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    value = lambda n: "".join(rng.choices(letters, k=n))
    words = ["configuration", "manager", "repository", "connection", "handler", "transaction", "listener"]
    name = lambda: "_".join(rng.choices(words, k=3))
    rows = [(i, f"{name()} then token={value(40)} and {name()}") for i in range(300)]
    ratios = secret_scan.train_models(spark.createDataFrame(rows, "doc_id long, text string"))
    fresh = spark.createDataFrame([(i, value(32), name()) for i in range(200)], "i long, random string, plain string")
    rate = lambda c: fresh.select(F.avg((secret_scan.randomness(F.col(c), ratios) > secret_scan.MARGIN).cast("int"))).first()[0]
    assert rate("random") > 0.95 and rate("plain") < 0.02


def test_random_strings_of_all_letters_are_found_after_many_hexadecimal_secrets(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    words = ["configuration", "manager", "repository", "connection", "handler", "transaction", "listener"]
    name = lambda: "_".join(rng.choices(words, k=3))
    rows = [(i, f"{name()} {rng.getrandbits(160):040x} {name()}") for i in range(20_000)]
    ratios = secret_scan.train_models(spark.createDataFrame(rows, "doc_id long, text string"))
    fresh = spark.createDataFrame([(i, "".join(rng.choices(letters, k=40)), name()) for i in range(200)], "i long, random string, plain string")
    rate = lambda c: fresh.select(F.avg((secret_scan.randomness(F.col(c), ratios) > secret_scan.MARGIN).cast("int"))).first()[0]
    assert rate("random") > 0.95 and rate("plain") < 0.02


def test_random_strings_are_found_beside_names_and_known_secrets(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    words = ["configuration", "manager", "repository", "connection", "client", "credentials", "listener"]
    name = lambda: "_".join(rng.choices(words, k=3))
    rows = [(i, f"{name()} {rng.getrandbits(160):040x} {name()}={name()}/{name()}") for i in range(1000)]
    ratios = secret_scan.train_models(spark.createDataFrame(rows, "doc_id long, text string"))
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(100)]
    access = "AKIA" + "B2" * 8
    texts = [(f"é client_credentials={k} x", f"{access}/{k}", f"{name()}/{k[:20]}/{k[20:]}/{name()}", f"{k}/{name()}/{k}") for k in keys]
    flat = spark.createDataFrame([(i * 4 + j, t) for i, row in enumerate(texts) for j, t in enumerate(row)], "doc_id long, text string")
    masked = [r["text"] for r in secret_scan.mask_secrets(secret_scan.scan_secrets(flat, ratios)).orderBy("doc_id").collect()]
    assert np.mean([m == "é client_credentials=[SECRET] x" for m in masked[::4]]) > 0.95
    assert np.mean([m == "[SECRET]/[SECRET]" for m in masked[1::4]]) > 0.95
    assert np.mean([k[:20] not in m and k[20:] not in m and m.count("[SECRET]") == 1 for m, k in zip(masked[2::4], keys)]) > 0.95
    assert np.mean([k not in m and m.count("[SECRET]") == 2 for m, k in zip(masked[3::4], keys)]) > 0.95


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("mor", "lan", "tiv", "sep") for b in ("ado", "eni", "ulo") for c in ("ra", "ne", "sti", "qu")]
    insults = ["grumpkin", "snorbag", "blortface"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        text = " ".join(rng.choices(words, k=30) + (rng.choices(insults, k=2) if toxic else []))
        rows.append((i, text, "clash"))
        labels.append((i, int(toxic)))
    rows += [(900, None, ""), (901, "", "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_documents(documents, model).collect()}
    assert np.mean([(scored[i] >= toxicity.THRESHOLD) == bool(t) for i, t in labels if zlib_fold(i) == 1]) > 0.98
    assert scored[900] == scored[901] < 0.5
    none = toxicity.train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(documents, none).agg(F.max("score")).first()[0] < 0.01


def zlib_fold(doc_id: int) -> int:
    import zlib

    return zlib.crc32(str(doc_id).encode()) % 3


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(v, size, KEY, "t") for v in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_links():
    text = "Card 4111 1111 1111 1111, born 1980-02-29, mail ann.lee7@example.com, ip 10.0.0.1, ssn 123-45-6789."
    new, count = pseudonyms.pseudonymised(text, KEY)
    assert count == 5 and re.sub(r"\d", "0", new).startswith("Card 0000 0000 0000 0000, born 0000-00-00, mail ")
    card = re.search(r"\d[\d ]{18}", new)[0].replace(" ", "")
    assert pseudonyms._luhn(card[:-1]) == int(card[-1]) and card != "4111111111111111"
    assert "@example.com" in new and "ann.lee7" not in new
    assert pseudonyms.pseudonymised("again 1980-02-29", KEY)[0][6:] == re.search(r"\d{4}-\d\d-\d\d", new)[0]
    for clean in ("version 1.2.3.4567", "4111 1111 1111 1112", "2023-13-01", "999.1.1.1", "000-12-3456", ""):
        assert pseudonyms.pseudonymised(clean, KEY) == (clean, 0)


def test_values_beside_other_numbers_and_words_are_replaced():
    card, account = "4111 1111 1111 1111", "BE68539007547034"
    new_card, new_account = (pseudonyms.pseudonymised(v, KEY)[0] for v in (card, account))
    assert new_card != card and new_account != account
    for shape in ("{} 12/26", "{} 123", "{} 12/26 123", "123 {}", "12345 {}", "12-{}", "no. 7 {} 9"):
        assert pseudonyms.pseudonymised(shape.format(card), KEY) == (shape.format(new_card), 1), shape
    for shape in ("{} EUR", "{} PAYMENT", "AB13 {} EUR", "{} EUR 12"):
        assert pseudonyms.pseudonymised(shape.format(account), KEY) == (shape.format(new_account), 1), shape
    assert pseudonyms.pseudonymised(f"{account} {card} 123", KEY) == (f"{new_account} {new_card} 123", 2)
    assert pseudonyms.pseudonymised("4111 1111 1111 1112 123", KEY) == ("4111 1111 1111 1112 123", 0)
    assert pseudonyms.pseudonymised("12345 1980-02-29", KEY)[1] == 1


def test_base_spans_equal_those_of_regular_expressions(spark):
    rng = random.Random(8)
    parts = ["password", "API_key", "token", "Secret", "apikey", "AKIA", "akia", '"', "'", " ", "  ", "\t", ":", "=", ": ", " = ", "é", "🙂", "\n", "-", "0f", "A1",
             "deadbeef" * 3, "0123456789abcdef01234567", "ZZ99" * 5, "abcde", "abcdef", "x/y+z=", "_", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500)] + [None, "", "f" * 100_000, "word " * 20_000 + "token=abcdef"]
    assign = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for text in texts:
        text = text or ""
        spans = [(*m.span(), 0) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected.append(sorted(spans, key=lambda s: (s[0], s[2])))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan_secrets(documents, None).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["secrets"]] for r in found] == expected


def test_training_strings_equal_those_of_regular_expressions_and_texts_are_read_once(spark):
    rng = random.Random(12)
    # Made-up secrets, names and odd pieces in any order; repeated, empty and missing texts.
    parts = ["password", "my_Token", "apikey=", "AKIA", ": ", "=", " ", " ", "é", "\n", "-", ".", "0f" * 15, "A1B2" * 5, "x/y+z=", "connection_handler", "abcdef"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(800)]
    texts += texts[:50] + [None, "", "f" * 5000, "a" * 11, "a" * 12]
    expected = set()
    for text in filter(None, texts):
        values = [m[2] for m in re.finditer(secret_scan.ASSIGN, text, re.ASCII) if len(m[2]) >= 12]
        rest = re.sub(secret_scan.ASSIGN, " ", text, flags=re.ASCII)
        for pattern in ("AKIA[A-Z0-9]{16,}", "[0-9a-f]{24,}"):
            values += re.findall(pattern, text)
            rest = re.sub(pattern, " ", rest)
        expected |= {(True, v[:64]) for v in values} | {(False, v[:64]) for v in re.findall("[A-Za-z0-9+/_=-]{12,}", rest)}
    strings = secret_scan.training_strings(spark.createDataFrame([(t,) for t in texts], "text string"), 100_000)
    found = [tuple(r) for r in strings.collect()]
    assert len(found) == len(expected) and set(found) == expected
    final = strings._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Generate explode") == 1 and "ReusedExchange" in final


def test_toxicity_scores_equal_a_plain_sum(spark):
    names, weights = ("bad", "grump*", "ugly"), [2.0, 1.5, 0.5, -1.0]
    texts = [None, "", "a good day", "BAD, bad... bad!", "grumpy-ugly grumpkin", "grum", "word " * 50_000 + "ugly"]

    def plain(text):
        words = {*re.findall(r"[^\W\d_]+", (text or "").lower())}
        said = [n in words or (n[-1] == "*" and any(len(w) >= len(n) - 1 and w.startswith(n[:-1]) for w in words)) for n in names]
        return 1 / (1 + np.exp(-(weights[-1] + np.dot(weights[:-1], said))))

    scored = toxicity.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), (names, weights))
    assert np.allclose([r["score"] for r in scored.orderBy("doc_id").collect()], [*map(plain, texts)], rtol=1e-12)


def test_pseudonyms_in_texts_equal_replacing_each_value(spark):
    rng = random.Random(9)
    values = ["4111 1111 1111 1111", "1980-02-29", "ann.lee7@example.com", "10.0.0.1", "123-45-6789", "BE68539007547034", "5500-0055-5555-5559"]
    new = {v: pseudonyms.pseudonymised(v, KEY)[0] for v in values}
    assert all(a != b for a, b in new.items()) and len({*new.values()}) == len(values)
    rows, expected = [(0, None, "x"), (1, "", "x")], [(0, None, 0), (1, "", 0)]
    for i in range(2, 200):
        found = rng.choices(values, k=rng.randint(0, 6) if i > 2 else 5000)
        shape = "".join(rng.choice(["so ", "é, ", "Then (", "🙂 "]) + "{}" + rng.choice([" and", ",", ") or"]) + " " for _ in found)
        rows.append((i, shape.format(*found), "x"))
        expected.append((i, shape.format(*map(new.get, found)), len(found)))
    table = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    result = pseudonyms.pseudonymise(table, KEY).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"], r["n_replaced"]) for r in result] == expected
