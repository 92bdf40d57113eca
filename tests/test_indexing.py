import random

from retailflow.operators.indexing import dense_index


def test_dense_index_is_sorted_and_gapless(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choice("0123456789abcdefé") for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k string").repartition(7)
    got = {r.k: r.idx for r in dense_index(df, "k", "idx", num_partitions=5).collect()}
    want = {k: i for i, k in enumerate(sorted(set(keys), key=lambda s: s.encode("utf-8")))}
    assert got == want
