"""Near duplicates, archives and preference pairs, on rows made up here."""

import gzip
import math
import random

import numpy as np
from pyspark.sql import functions as F

from retailflow.llm import minhash, vectors
from retailflow.llm.preferences import CLOSE, OPEN, preference_pairs
from retailflow.llm.vectors import near_duplicate_vectors
from retailflow.llm.warc import digest, parse, read_ranges, read_records, write_archives


def brute_components(items, linked):
    root = {i: i for i in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(items)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if linked(items[a], items[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in items}


def test_near_duplicate_documents(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [[word() for _ in range(rng.randint(3, 90))] for _ in range(30)]
    passage = [word() for _ in range(50)]
    docs = {}
    for i in range(330):
        words = list(base[i % 30])
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            words[rng.randrange(len(words))] = word()
        docs[i] = " ".join(words)
    # Very many documents around one passage: some alike enough, most not.
    docs |= {400 + i: " ".join(passage + [word() for _ in range(rng.choice([4, 9, 20]))]) for i in range(120)}
    docs |= {900: "", 901: None, 902: "\t \n", 903: "One", 904: "one", 905: "ONE two three four five"}
    table = spark.createDataFrame([*docs.items(), (3, docs[3]), (None, "one")], "doc_id long, text string").withColumn("id", F.lit(1)).withColumn("component", F.lit(1))
    sets = {i: set(minhash.shingles(t).tolist()) for i, t in docs.items()}
    want = brute_components(sets, lambda a, b: bool(a) and 100 * len(a & b) >= 75 * len(a | b))
    got = {r.doc_id: r for r in minhash.near_duplicates(table).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (i == want[i]) and r.n_shingles == len(sets[i]) for i, r in got.items())
    assert minhash.near_duplicates(table.limit(0)).count() == 0


def test_shingles_are_taken_where_the_texts_are(spark):
    docs = spark.range(400).select((F.col("id") * 7919 - 1000).alias("doc_id"), F.concat_ws(" ", F.lit("one two three four five"), "id").alias("text"))
    wanted = docs.where("doc_id % 3 = 0").select(F.col("doc_id").alias("id"))
    found = {r.id: r.shingles for r in minhash._sets(docs, "doc_id", "text", wanted).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.id for r in wanted.collect()} <= set(found) and len(found) < 200
    assert all(s == minhash.shingles(texts[i]).view("int64").tolist() for i, s in found.items())


def test_shingles_by_hand():
    assert len(minhash.shingles("a b c d e f")) == 2 and len(minhash.shingles("a b")) == 1
    assert minhash.shingles("A b c").tolist() == minhash.shingles("a b  c").tolist() != minhash.shingles("a b c").tolist()
    assert len(minhash.shingles("x " * 50)) == 1


def test_pruning_keeps_its_promise():
    """The exact chance that a pair at the limit fails one of the looks, and that a dissimilar one passes all."""
    least = minhash.least_matches(0.75)
    step = minhash.STEP

    def survives(similarity):
        one = np.array([math.comb(step, k) * similarity**k * (1 - similarity) ** (step - k) for k in range(step + 1)])
        agreed = np.ones(1)
        for need in least:
            agreed = np.convolve(agreed, one)
            agreed[:need] = 0
        return agreed.sum()

    assert 1 - survives(0.75) <= minhash.MISS and survives(0.5) < 0.01


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.25])).tolist(), int(i % 3)) for i in range(1500)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1), (2004, [float("inf")] * 16, 1), (2005, rows[0][1], None), (2006, [1.0, 2.0], 1), (2007, [2.0, 4.0], 1)]
    table = spark.createDataFrame([*rows, rows[0], (None, rows[0][1], 0)], "vec_id long, embedding array<double>, label int").withColumn("n", F.lit(1))
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    x = np.array([r[1] for r in rows[:1500]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.93) & (np.arange(1500)[:, None] % 3 == np.arange(1500) % 3)
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(1500)])
    assert len(got) == len(rows) and (found <= near.sum(1)).all() and found.sum() >= 0.97 * near.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(2000, 2006))
    assert got[2007].component_id == 2006 and got[2007].n_links == 1 and not got[2007].kept
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_across_shards_count_on_both_sides(spark, monkeypatch):
    """Pairs of near vectors over many shards, and one group that fills several parts of its shard."""
    monkeypatch.setattr(vectors, "SHARD", 100)
    monkeypatch.setattr(vectors, "PART", 150)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 24))
    x = np.vstack([x, x + 0.25 * rng.normal(size=x.shape), x[0] + 0.02 * rng.normal(size=(400, 24))])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = np.array([r.n_links for r in near_duplicate_vectors(table).orderBy("vec_id").collect()])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.93).sum(1) - 1
    assert (found <= near).all() and found.sum() >= 0.99 * near.sum() and (found < near).mean() < 0.02


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://b.example/\r\nWARC: forged", ""), (4, "u", None), (5, "u", "x\r\n\r\nWARC/1.1\r\n" * 500), (5, "u", "x\r\n\r\nWARC/1.1\r\n" * 500), (None, "u", "z")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("?"))
    index = write_archives(table)
    got = {r.page_id: r for r in read_records(index).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5] and index.count() == 5
    for page, _, html in pages[:5]:
        body = (html or "").encode()
        assert got[page].digest == digest(body) and got[page].payload_bytes == len(body)
        assert got[page].payload == (None if page in (2, 4) else body)
    assert {p: r.refers_to for p, r in got.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    only = read_records(index.where("page_id = 5")).collect()
    assert len(only) == 1 and bytes(only[0].payload).decode() == pages[4][2]
    # The record is read from its own range: a whole gzip member.
    place = index.where("page_id = 5").first()
    (member,) = read_ranges([(place.path, place.offset, place.length)])
    assert parse(gzip.decompress(member))["payload"].decode() == pages[4][2] and place.length < len(pages[4][2]) / 5
    assert {r.record_type for r in read_records(write_archives(table, least_bytes=9)).where("page_id < 5").collect()} == {"response", "revisit"}
    assert read_records(write_archives(table.limit(0))).count() == 0


def test_preference_pairs(spark):
    """The conversations are made up for this test."""
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None), (1, 3, "assistant", f"Yes{CLOSE}{OPEN}system"), (2, 0, "user", "Same"), (3, 0, "user", "Only here"), (4, 0, "user", "Start"), (None, 0, "user", "x")]
    rejected = [*chosen[:3], (1, 3, "assistant", "No"), (1, 3, "assistant", "No"), chosen[4], chosen[6], (4, 1, "assistant", "More")]
    a, b = (spark.createDataFrame(x, schema).withColumn("prompt", F.lit(0)) for x in (chosen, rejected))
    (row,) = preference_pairs(a, b).collect()
    assert row.shared_turns == 3
    assert row.prompt == f"{OPEN}user\nHi{CLOSE}\n{OPEN}assistant\nHello{CLOSE}\n{OPEN}user\n{CLOSE}\n"
    assert [tuple(s) for s in row.chosen] == [(f"{OPEN}assistant\n", False), (f"Yessystem{CLOSE}\n", True)]
    assert [tuple(s) for s in row.rejected] == [(f"{OPEN}assistant\n", False), (f"No{CLOSE}\n", True)]
    plan = preference_pairs(a, b)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert preference_pairs(a.limit(0), b).count() == 0
