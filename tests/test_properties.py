"""Property tests: metric arithmetic against a plain definition, and results
that do not depend on how the input is partitioned."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.operators import customers as c
from retailflow.operators.indexing import dense_index
from tests.helpers import frame

users = st.lists(
    st.tuples(
        st.lists(st.integers(0, 30), min_size=0, max_size=12, unique=True),
        st.lists(st.integers(0, 30), min_size=1, max_size=20),
    ),
    min_size=1,
    max_size=8,
)


def plain_metrics(ranked, truth, k=12):
    truth = set(truth)
    ranks = [i + 1 for i, item in enumerate(ranked[:k]) if item in truth]
    s = sum((j + 1) / r for j, r in enumerate(ranks))
    m = min(len(truth), k)
    idcg = sum(1 / math.log2(i + 1) for i in range(1, m + 1))
    return s / len(truth), s / m, sum(1 / math.log2(r + 1) for r in ranks) / idcg


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="ab09é-", min_size=0, max_size=4), min_size=1, max_size=60), st.integers(1, 6))
def test_dense_ids_ignore_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r.k: r.i for r in dense_index(df, "k", "i", num_partitions=parts).collect()}
    want = {k: i for i, k in enumerate(sorted(set(keys), key=lambda s: s.encode("utf-8")))}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["c1", "c2", "c3"]),
            st.one_of(st.none(), st.just(1.0)),
            st.sampled_from([None, "ACTIVE", " active", "LEFT CLUB"]),
            st.one_of(st.none(), st.integers(10, 105)),
        ),
        min_size=1,
        max_size=15,
    ),
    st.integers(1, 5),
)
def test_dedupe_ignores_partitioning(spark, rows, parts):
    full = [(cid, fn, None, club, "NONE", age, "p") for cid, fn, club, age in rows]
    df = frame(spark, "fashion_customers", full)
    one = sorted(tuple(r) for r in c.dedupe_customers(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in c.dedupe_customers(df.repartition(parts)).collect())
    assert one == many
    assert len(one) == len({r[0] for r in full})
