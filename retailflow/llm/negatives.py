"""Hard negatives by exact scores from a residue number system.

Vectors become integers.  Their inner products are computed modulo several
small primes, as matrix products in single precision that stay exact, and the
Chinese remainder theorem gives the signed scores back.  The rows most similar
to an anchor within its label are its positives.  A hard negative of another
label scores within a window relative to a positive: hard, but not so near that
its label is in doubt.

Anchors and vectors are dealt out to blocks and every pair of blocks is one
task's work, so that neither has to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.common import one_row_each, ready, stored

#: Residues of these primes lie within 510 of 0, so products of SLICE of them add up to less than 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
SLICE = 64
#: Anchors and vectors that a task compares at most, and vectors that it scores at once.
ANCHORS, VECTORS, STEP = 4096, 65_536, 1024
#: Bound on the length of an integer vector; all products of scores and percentages then fit 64 bits.
LENGTH = 1 << 28


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, within about half of it around 0; exact below 2**24."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def residues(x: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The rows of an integer matrix modulo each prime."""
    return [((x + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def enough_primes(a: np.ndarray, b: np.ndarray) -> tuple[int, ...]:
    """Two primes or more, whose product leaves room for every inner product of rows of ``a`` and ``b``."""
    longest = [float(np.linalg.norm(x.astype(float), axis=1).max(initial=0)) for x in (a, b)]
    n, product = 2, PRIMES[0] * PRIMES[1]
    while product < 4 * longest[0] * longest[1] + 4:
        product *= PRIMES[n]
        n += 1
    return PRIMES[:n]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of two matrices given by their residues."""
    digits: list[np.ndarray] = []
    for x, y, p in zip(a, b, primes):
        rest = np.zeros((len(x), len(y)), np.float32)
        for k in range(0, x.shape[1], SLICE):
            rest = _centred(rest + _centred(x[:, k : k + SLICE] @ y[:, k : k + SLICE].T, p), p)
        # Mixed-radix digits: the score is d0 + p0 (d1 + p1 (d2 + ...)).
        for q, digit in zip(primes, digits):
            inverse = pow(q, -1, p)
            rest = _centred((rest - digit) * np.float32(inverse - p if inverse > p // 2 else inverse), p)
        digits.append(rest)
    score = digits[-1].astype(np.int64)
    for p, digit in zip(primes[-2::-1], digits[-2::-1]):
        score *= p
        score += digit.astype(np.int64)
    return score


class _Best:
    """The ``k`` highest scores of each slot, smaller ids first among equal ones."""

    def __init__(self, slots: int, k: int):
        self.k, self.rows = k, tuple(np.zeros(0, np.int64) for _ in range(3))
        #: A score below this can't be among the best of its slot.
        self.least = np.full(slots, np.iinfo(np.int64).min)

    def add(self, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        slot, ids, score = (np.concatenate(x) for x in zip(self.rows, (slot, ids, score)))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        first = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else np.zeros(0, int)
        place = np.arange(len(slot)) - np.repeat(first, np.diff(np.r_[first, len(slot)]))
        keep = place < self.k
        self.rows = slot[keep], ids[order][keep], score[order][keep]
        full = place == self.k - 1
        self.least[slot[full]] = score[order][full]


def _steps(n: int):
    """Slices of ``n`` rows. The first is small; later ones meet scores to beat."""
    edges = [0, *range(STEP // 8, n, STEP), n]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if a < b]


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows).astype(np.int64)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component ``x`` becomes ``floor(scale * x)``; a score is the inner product
    of two such vectors.  Each anchor has its ``positives`` highest-scoring rows
    of the same label, and for each of them the ``negatives`` highest-scoring
    rows of other labels with a score from ``low`` to ``high`` percent of the
    positive's.  Equal scores come by ascending id.

    Rows without an id, label or vector take no part, nor do vectors with null
    or non-finite components or an integer length of ``LENGTH`` or more.  Only
    vectors of as many components are compared.  Of rows that share an id, the
    one with the greatest label and vector counts.
    """
    spark = vectors.sparkSession
    ready(spark)
    x = F.col(vector_col).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v * scale) < LENGTH))
    rows = vectors.where(F.coalesce(F.col(label_col).isNotNull() & sound, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.transform(x, lambda v: F.floor(v * scale)).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    square = F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    rows = stored(one_row_each(rows.where(square < float(LENGTH) ** 2), "id", "label", "x", "anchor"), "integer-vectors")
    total = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    shares = max(-(-total[0] // VECTORS), spark.sparkContext.defaultParallelism)
    blocks = max(1, -(-total[1] // ANCHORS))
    number = lambda name, n: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["size", "block", "share"]
    data = rows.select("id", "label", "x", F.size("x").alias("size"), number("share", shares).alias("share"), every(blocks).alias("block"))
    anchors = rows.where("anchor").select("id", "label", "x", F.size("x").alias("size"), number("block", blocks).alias("block"), every(shares).alias("share"))

    def nearest(anchors: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        """The best rows of the same label in this share."""
        found = []
        for label, part in anchors.groupby("label"):
            same = data[data["label"] == label]
            if not len(same):
                continue
            a, b, ids, mine = _matrix(part["x"]), _matrix(same["x"]), same["id"].to_numpy(), part["id"].to_numpy()
            primes = enough_primes(a, b)
            left, best = residues(a, primes), _Best(len(a), positives)
            for at in _steps(len(b)):
                score = exact_scores(left, residues(b[at], primes), primes)
                who, what = np.nonzero((score >= best.least[:, None]) & (mine[:, None] != ids[at]))
                best.add(who, ids[at][what], score[who, what])
            slot, other, score = best.rows
            found.append(pd.DataFrame({"anchor_id": mine[slot], "positive_id": other, "positive_score": score}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")

    def ranked(df: DataFrame, of: list[str], score: str, other: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), other))
        return df.withColumn("rank", rank).where(F.col("rank") <= k)

    near = anchors.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(nearest, "anchor_id long, positive_id long, positive_score long")
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = stored(
        near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p")),
        "positives",
    )
    anchors = anchors.join(near, "id").select(*key, "id", "label", "x", "p.positive_id", "p.positive_score")
    anchors = anchors.toDF(*anchors.columns)  # columns of its own, as both sides come from the same rows
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"

    def windowed(anchors: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        """The best rows of other labels in this share within the window of each positive."""
        if not len(anchors) or not len(data):
            return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")], dtype="int64")
        a, b, ids = _matrix(anchors["x"]), _matrix(data["x"]), data["id"].to_numpy()
        kinds, label = np.unique(np.r_[anchors["label"].to_numpy(), data["label"].to_numpy()], return_inverse=True)
        mine, theirs = label[: len(a)], label[len(a) :]
        given = np.zeros((2, len(a), positives), np.int64)
        most = np.full((len(a), positives), np.iinfo(np.int64).min)
        best = _Best(len(a) * positives, negatives)
        for i, (other, score) in enumerate(zip(anchors["positive_id"], anchors["positive_score"])):
            n, score = len(other), np.asarray(score)
            given[:, i, :n] = other, score
            most[i, :n] = high * score // 100
            best.least[i * positives : i * positives + n] = -(-low * score // 100)
        primes = enough_primes(a, b)
        left = residues(a, primes)
        for at in _steps(len(b)):
            score = exact_scores(left, residues(b[at], primes), primes)
            differs = mine[:, None] != theirs[at]
            for j in range(positives):
                fits = differs & (score >= best.least[j::positives, None]) & (score <= most[:, j, None])
                who, what = np.nonzero(fits)
                if len(who):
                    best.add(who * positives + j, ids[at][what], score[who, what])
        slot, other, score = best.rows
        who, j = slot // positives, slot % positives
        columns = anchors["id"].to_numpy()[who], given[0, who, j], given[1, who, j], other, score
        return pd.DataFrame(dict(zip([c.split()[0] for c in schema.split(", ")], columns)))

    found = anchors.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(windowed, schema)
    found = ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
