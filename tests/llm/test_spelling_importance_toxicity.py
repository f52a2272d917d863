"""Spelling variants and importance samples against plain-Python versions; toxicity by clauses and on held-out documents."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus_rows import documents, odd_texts, prose

from creditlake.llm import importance, queries, spelling, toxicity


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> list[str]:
    """Words over few letters, so that grams repeat and many words are one letter apart."""
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(250)} | {"aaaa", "aaaaa", "aaaaaa", "bbbb", "abab", "ababab"}
    return sorted(words)


def test_all_words_one_letter_apart_are_found(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(3)
    found = [(r["word"], r["near"], r["near_n"]) for r in spelling.words_one_apart(table).collect()]
    expected = {(a, b, j) for (i, a), (j, b) in itertools.permutations(enumerate(words), 2) if one_apart(a, b)}
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_cheapest_grams_that_share_no_letter():
    rng = random.Random(2)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 7)))
        costs = [rng.randint(0, 9) for _ in places]
        best = min(costs[i] + costs[j] for i, j in itertools.combinations(range(len(places)), 2) if places[j] - places[i] >= 2)
        a, b = spelling.cheapest_apart(places, costs)
        assert b - a >= 2 and costs[places.index(a)] + costs[places.index(b)] == best


def test_forms_lead_to_the_most_frequent_word(spark):
    texts = ["orchard " * 300 + "orchrd " * 50 + "orchd " * 6 + "orchyrd; Orchyrd_orchyrd\norchyrd " * 2, "ORCHRD " * 5, None, "", "ÉTOILE étoile " * 5, "étoile2étoile"]
    rows = {r["word"]: r.asDict() for r in spelling.spelling_variants(documents(spark, texts, extra=True), least_letters=5).collect()}
    assert rows["orchd"] == {"word": "orchd", "form": "orchrd", "root": "orchard", "n": 6, "n_near": 1, "form_n": 55}
    assert rows["orchrd"]["root"] == "orchard" and rows["orchyrd"]["form"] == "orchard" and rows["orchyrd"]["n"] == 8
    assert rows["orchard"] == {"word": "orchard", "form": None, "root": "orchard", "n": 300, "n_near": 2, "form_n": None}
    assert rows["étoile"]["n"] == 7 and rows["Étoile"]["n"] == 5  # only A-Z are lower-cased
    assert spelling.spelling_variants(documents(spark, texts).limit(0)).count() == 0


def features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in itertools.pairwise(words)]


def plain_resample(texts: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    held = {i: Counter(map(bucket, features(t))) for i, t in texts.items()}
    s, t = sum(held.values(), Counter()), Counter(bucket(f) for x in target for f in features(x))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for i, counts in held.items():
        weight = sum(n * gain(b) for b, n in counts.items()) // counts.total() if counts else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in texts if len(features(texts[i])) >= 39), key=lambda i: (-out[i][2], i))
    place = {i: n + 1 for n, i in enumerate(able[:len(able) * 25 // 100])}
    return {i: (*row, place.get(i)) for i, row in out.items()}


def test_importance_sample_equals_the_plain_one(spark):
    texts = odd_texts() + [prose(i % 50, 15 + i % 17) for i in range(120)]
    target = [prose(900 + i, 80) for i in range(5)] + [None, ""]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    rows = importance.resample(documents(spark, texts, extra=True), benchmark).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == plain_resample(dict(enumerate(texts)), target)
    assert len(rows) == len(texts)
    assert importance.resample(documents(spark, texts).limit(0), benchmark).count() == 0
    doubled = documents(spark, texts[:40]).unionByName(documents(spark, texts[:40]).selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars"))
    drawn = [r["rank"] for r in importance.resample(doubled, benchmark.limit(0)).collect()]
    assert len(drawn) == 80 and sorted(filter(None, drawn)) == list(range(1, len(list(filter(None, drawn))) + 1))


def test_bit_planes_sum_exactly():
    rng = np.random.default_rng(3)
    gains = rng.integers(-9_000, 12_000, importance.BUCKETS)
    counts = rng.integers(0, 3, (4, importance.BUCKETS)) * rng.integers(0, 100_000, (4, importance.BUCKETS))
    assert importance.SlicedGains(gains).total(counts).tolist() == (counts @ gains).tolist()
    assert importance.SlicedGains(np.zeros(importance.BUCKETS, "i8")).total(counts).tolist() == [0] * 4


@pytest.mark.parametrize(("text", "clauses"), [  # made-up remarks that show the grammar at work
    ("The committee met. You are an idiot.", {"aimed insult": 1}),
    ("idiot", {"insult": 1}),
    ("Such a moron, a stupid, stupid moron!", {"insults": 1}),
    ("You are not an idiot.", {"denied": 1}),
    ("She said the mayor was an idiot. You moron!", {"reported": 1, "aimed insult": 1}),
    ("I will hurt you", {"aimed threat": 1}),
    ("Bugs kill the process.", {"threat": 1}),
    ("idiot " + "word " * 12 + "they left", {"insult": 1}),
    ("You aren't well. Nobody came.", {}),
    ("", {}),
])
def test_clauses_are_named_by_what_they_do(text, clauses):
    found = toxicity.Grammar()(text)
    assert {name: n for name, n in zip(toxicity.CLAUSES, found.tolist(), strict=True) if n} == clauses


def test_toxicity_of_held_out_documents(spark):
    corpus = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    rows = queries.toxic_documents(spark, corpus).join(labels, "doc_id").filter("held_out and toxic is not null").collect()
    hits = sum(r["predicted"] == 1 and r["toxic"] == 1 for r in rows)
    assert hits >= 0.8 * sum(r["toxic"] == 1 for r in rows) and hits >= 0.95 * sum(r["predicted"] for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_odd_texts_have_a_toxicity(spark):
    texts = odd_texts()
    labels = spark.createDataFrame([(i, [0, 1, None, 7][i % 4]) for i in range(len(texts))], "doc_id long, toxic int")
    for rated in (labels, labels.filter("toxic = 1"), labels.limit(0)):
        rows = toxicity.document_toxicity(documents(spark, texts, extra=True), rated).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(len(texts))) and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.document_toxicity(documents(spark, texts).limit(0), labels).count() == 0
