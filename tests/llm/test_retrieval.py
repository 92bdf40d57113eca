"""Ranked search and hard negatives against brute force, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from retailflow.llm import negatives, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranking(docs, queries, k=10):
    counts = {i: Counter(terms_of(t)) for i, t in docs.items()}
    n = sum(map(bool, counts.values()))
    total = sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    out = set()
    for item, text in queries.items():
        scores = Counter()
        for word, times in Counter(terms_of(text)).items():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1)))
            for i, c in counts.items():
                if tf := c[word]:
                    scores[i] += times * weight * (10**9 * tf // (1000 * tf + 8 * (25 + 75 * c.total() * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


def test_ranking_equals_brute_force(spark):
    rng = random.Random(4)
    words = ["Éclair", "straße", "x1", *(f"w{i}" for i in range(60))]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([5, 30, 63])]) for _ in range(n))
    docs = {i: text(rng.randint(1, 40)) for i in range(400)}
    # Many copies tie for the best places; odd texts; one very long one.
    docs |= {500 + i: "w7 w8, W9;w7" for i in range(60)} | {700: None, 701: "", 702: "-- !", 703: text(30_000)}
    queries = {1: "w7 w8 w9 w7", 2: text(40), 3: "unknown", 4: None, 5: "STRAßE éclair Éclair", 6: docs[3], 7: ""}
    table = spark.createDataFrame([*docs.items(), (3, docs[3]), (None, "w7")], "doc_id long, text string").withColumn("n", F.lit(1)).withColumn("rank", F.lit(1))
    asked = spark.createDataFrame([*queries.items(), (1, queries[1])], "item_id long, text string")
    found = search.ranked_documents(table, asked)
    assert {tuple(r) for r in found.collect()} == brute_ranking(docs, queries)
    assert search.ranked_documents(table.limit(0), asked).count() == 0
    assert search.ranked_documents(table, asked.limit(0)).count() == 0


def test_search_opens_few_intervals():
    """One document stands out, so the search ends long before it has seen all."""
    rng = np.random.default_rng(2)
    docs = 20_000
    term, doc = np.repeat([0, 1], docs), np.tile(np.arange(docs), 2)
    impact = rng.integers(1, 50, 2 * docs)
    impact[[77, docs + 77]] = 1000
    index = search.Postings(term, doc, impact)
    looked_at = []
    maxima = index.maxima
    index.maxima = lambda start, end: (looked_at.append(len(start)), maxima(start, end))[1]
    best, scores = index.search(np.array([0, 1]), np.array([1, 2]), 1)
    assert best.tolist() == [77] and scores.tolist() == [3000] and sum(looked_at) < 10


def test_exact_scores_of_any_size():
    rng = np.random.default_rng(3)
    for high, size in ((4, 1), (300, 64), (10_000, 200), (1 << 24, 70)):
        a, b = rng.integers(-high, high, (30, size)), rng.integers(-high, high, (40, size))
        primes = negatives.enough_primes(a, b)
        assert (negatives.exact_scores(negatives.residues(a, primes), negatives.residues(b, primes), primes) == a @ b.T).all()


def brute_negatives(rows, anchors):
    out = set()
    for i in anchors:
        label, x = rows[i]
        score = {j: int(x @ y) for j, (_, y) in rows.items() if j != i}
        order = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in order if rows[j][0] == label][:5]:
            fits = [j for j in order if rows[j][0] != label and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(i, p, rank, j, score[p], score[j]) for rank, j in enumerate(fits[:10], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=(6, 8)) + 0.6
    vectors = {i: (int(rng.integers(0, 4)), (centre[i % 6] + 0.3 * rng.normal(size=8)).tolist()) for i in range(600)}
    for i in range(600, 680):  # copies tie
        vectors[i] = (i % 3, vectors[5][1])
    odd = [
        (900, None, [1.0] * 8),
        (901, 1, None),
        (902, 1, [1.0, None] * 4),
        (903, 1, [float("nan")] + [1.0] * 7),
        (904, 2, [float("inf")] + [1.0] * 7),
        (905, 1, [1e300] * 8),
        (None, 1, [1.0] * 8),
        (3, *vectors[3]),
    ]
    table = spark.createDataFrame([*((i, *v) for i, v in vectors.items()), *odd], "vec_id long, label int, embedding array<double>")
    table = table.withColumn("id", F.lit(1)).withColumn("rank", F.lit("x"))
    rows = {i: (label, np.floor(256 * np.array(x)).astype(np.int64)) for i, (label, x) in vectors.items()}
    got = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in got.collect()} == brute_negatives(rows, range(0, 680, 20))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
