"""The credential scan.  All names, keys and passwords here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from retailflow.llm import credentials


def test_rules_by_hand():
    found = lambda text: [(credentials.KINDS[k], text[a:b]) for a, k, b in credentials.rule_findings(text)]
    assert found('x Api_Key": "abcd1234" y') == [("assign", 'Api_Key": "abcd1234')]
    assert found("token=short") == found("password: ") == found("") == []
    assert found("é AKIA1234567890AB, AKIA123") == [("access", "AKIA1234567890AB")]
    long_hex = "0123456789abcdef" * 2
    assert found(f"secret: {long_hex}") == [("assign", f"secret: {long_hex}"), ("hex", long_hex)]
    # A match that is too short still uses up its characters, the next name included.
    assert found("token: secret: abcdefghijk") == []
    # Letters that only case folding makes ASCII are not part of a name.
    assert found("toKen=abcdefgh12") == found("ſecret=abcdefgh12") == []


def test_gradients():
    rng = np.random.default_rng(1)
    net = credentials.new_network()
    net.filters = net.filters.astype(float)
    texts = [credentials.encode("ab ", "".join(rng.choice(list("abc123"), 14)), " c") for _ in range(6)]
    codes, label = credentials.padded(texts), np.array([0, 1, 1, 0, 1, 0.0])

    def loss():
        z = net.logits(texts)
        return (np.log1p(np.exp(z)) - label * z).mean()

    wanted = credentials.gradients(net, codes, label)
    for name in wanted:
        values, g = getattr(net, name), wanted[name]
        for at in map(tuple, np.argwhere(np.abs(g) > np.abs(g).max() / 2)[:3]):
            old = values[at]
            values[at] = old + 1e-3
            up = loss()
            values[at] = old - 1e-3
            down = loss()
            values[at] = old
            assert np.isclose((up - down) / 2e-3, g[at], rtol=0.05, atol=3e-4), name


def test_long_candidates_are_read_whole():
    net = credentials.new_network()
    tail = "0a1b2c" * 4
    short, long_ = (credentials.encode("", "x" * n + tail, "") for n in (50, 5000))
    assert np.allclose(net.logits([short]), net.logits([long_]), atol=1e-5)
    assert not np.allclose(net.logits([long_]), net.logits([credentials.encode("", "x" * 5000, "")]), atol=1e-5)


def made_up_documents(rng):
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 16)))
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))
    docs, unannounced = {}, set()
    for i in range(1500):
        words = [word() for _ in range(20)]
        if i % 3 == 0:
            words[7] = f"{rng.choice(['password', 'token'])}={key()}"
        if i % 10 == 1:
            words[3] = key()  # nothing says what it is
            unannounced.add(i)
        docs[i] = " ".join(words)
    return docs, unannounced


def test_network_finds_what_nothing_announces(spark):
    docs, unannounced = made_up_documents(random.Random(3))
    spans = lambda i: [(s, e) for s, _, e in credentials.rule_findings(docs[i])]
    # Findings that someone has labelled: all keys, announced or not, of two thirds of the documents.
    labelled = []
    for i, text in docs.items():
        if i % 9 < 6:
            for a, b, known in credentials.candidates(text, credentials.rule_findings(text)):
                labelled.append((text[max(0, a - 24) : a], text[a:b], text[b : b + 8], known or any(c.isdigit() for c in text[a:b])))
    odd = [(2000, None), (2001, ""), (None, "token=abcdefgh1"), (0, docs[0]), (2002, "a " * 200_000 + "token=abcdefgh1")]
    table = spark.createDataFrame([*docs.items(), *odd], "doc_id long, text string").withColumn("id", F.lit(1)).withColumn("findings", F.lit(1))
    findings = spark.createDataFrame(labelled, "before string, secret string, after string, known boolean")
    rows = credentials.find_credentials(table, findings=findings).collect()
    assert len(rows) == len(docs) + len(odd)
    got = {r.doc_id: r.findings for r in rows}
    assert got[2000] == got[2001] == [] and [(f.start, f.kind) for f in got[2002]] == [(400_000, "assign")]
    new = {i for i, f in got.items() if any(x.kind == "learned" for x in f)}
    unseen = {i for i in unannounced if i % 9 >= 6}
    assert len(new & unseen) >= 0.9 * len(unseen) and len(new - unannounced) <= 5
    for i in docs:
        assert [(f.start, f.end) for f in got[i] if f.kind != "learned"] == spans(i)


def test_learns_from_all_findings_in_many_tasks(spark):
    rng = random.Random(4)
    run = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    # Only keys of more than a thousand characters are known here, and the tasks are many.
    rows = [("", run("0123456789abcdef", rng.randint(1100, 1300)), "", True) for _ in range(150)]
    rows += [("a ", run("aeioulnrst", rng.randint(12, 20)), " b", False) for _ in range(3000)]
    findings = spark.createDataFrame(rows, "before string, secret string, after string, known boolean")
    net = credentials.fit_network(findings, task_rows=300)
    read = lambda letters: net.probabilities([credentials.encode("", run(letters, 1200), "") for _ in range(40)]) >= net.threshold
    assert read("0123456789abcdef").all() and not read("aeioulnrst").any()


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "token=abcdefgh1"), (2, "plain")], "doc_id long, text string")
    assert {r.doc_id: len(r.findings) for r in credentials.find_credentials(table).collect()} == {1: 1, 2: 0}
    assert credentials.find_credentials(table.limit(0)).count() == 0
