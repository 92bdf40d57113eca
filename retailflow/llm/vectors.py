"""Near-duplicate vectors by range search over robustly pruned graphs.

Vectors of a label are assigned to the nearest of its pivots and to all others
that are nearly as near, so that shards overlap.  Each shard builds a flat
graph in which a vector links to near ones that no chosen neighbour already
covers.  Adjacency lists of a vector are united over its shards.  Every vector
is then searched in all of its shards: greedily from their medoids, and on
through all that lies in range.  Each shard audits its search against brute
force on a few queries and searches longer if too much was missed.  Links are
confirmed in double precision.

Two near vectors meet if either is in the home shard of the other, and then
each counts the other once.  A label that fits into one shard needs no pivots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready, stored
from retailflow.llm.components import connected_components

#: Vectors that a shard should have, and the most that one task searches at once.
SHARD, PART = 800, 4000
#: Bound on the pivots, and how much further than the nearest pivot a shard still takes a vector in.
PIVOTS, MARGIN = 8192, 0.08
DEGREE, NEAREST, SLACK = 16, 40, 1.2
ENTRIES, STEPS = 16, 24
AUDIT, RECALL = 12, 0.98


def build_graph(x: np.ndarray, degree: int = DEGREE, nearest: int = NEAREST, slack: float = SLACK) -> list[np.ndarray]:
    """Adjacency lists of unit vectors: of the ``nearest`` ones to a vector and
    a few far ones, each that no neighbour chosen before is ``slack`` times
    nearer to; and the same links backwards."""
    n = len(x)
    if n < 2:
        return [np.zeros(0, np.int64)] * n
    near = min(nearest, n - 1)
    candidates = np.empty((n, near + 8), np.int64)
    candidates[:, near:] = np.random.default_rng(n).integers(0, n, (n, 8))
    for a in range(0, n, 512):
        sims = x[a : a + 512] @ x.T
        sims[np.arange(len(sims)), np.arange(a, a + len(sims))] = -2
        candidates[a : a + 512, :near] = np.argpartition(-sims, near - 1, axis=1)[:, :near]
    chosen = []
    for a in range(0, n, 256):
        rows = np.arange(a, min(a + 256, n))
        c = candidates[rows]
        to = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ikj->ik", x[rows], x[c]), 0))
        order = np.argsort(to, axis=1, kind="stable")
        c, to = np.take_along_axis(c, order, 1), np.take_along_axis(to, order, 1)
        alive = c != rows[:, None]
        for _ in range(degree):
            first = alive.argmax(1)
            some = np.flatnonzero(alive[np.arange(len(rows)), first])
            if not len(some):
                break
            pick = c[some, first[some]]
            chosen.append(np.stack([rows[some], pick], 1))
            between = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ikj->ik", x[pick], x[c[some]]), 0))
            alive[some] &= slack * between > to[some]
            alive[some, first[some]] = False
    edges = np.concatenate(chosen)
    edges = np.unique(np.concatenate([edges, edges[:, ::-1]]), axis=0)
    return np.split(edges[:, 1], np.cumsum(np.bincount(edges[:, 0], minlength=n))[:-1])


def range_search(x: np.ndarray, lists: list[np.ndarray], queries: np.ndarray, least: float, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """``(query, vector)`` positions with similarity ``least`` or more that the graph leads to."""
    n = len(x)
    start = np.r_[0, np.cumsum([len(a) for a in lists])]
    flat = np.concatenate(lists) if start[-1] else np.zeros(0, np.int64)
    entries = np.unique(np.r_[np.argmax(x @ x.mean(0)), np.linspace(0, n - 1, min(n, ENTRIES)).astype(int)])
    found = []
    for a in range(0, len(queries), 256):
        q = queries[a : a + 256]
        sims = np.full((len(q), n), -3.0, np.float32)
        sims[:, entries] = q @ x[entries].T
        open_ = sims.copy()  # as sims, but -3 for those whose neighbours have been seen

        def visit(who: np.ndarray, nodes: np.ndarray) -> None:
            open_[who, nodes] = -3
            count = start[nodes + 1] - start[nodes]
            who = np.repeat(who, count)
            at = flat[np.repeat(start[nodes] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())]
            new = sims[who, at] == -3
            who, at = who[new], at[new]
            for b in range(0, len(who), 1 << 17):
                i, j = who[b : b + (1 << 17)], at[b : b + (1 << 17)]
                sims[i, j] = open_[i, j] = np.einsum("ij,ij->i", q[i], x[j])

        for _ in range(steps):
            best = open_.argmax(1)
            who = np.flatnonzero(open_[np.arange(len(q)), best] > -3)
            if not len(who):
                break
            visit(who, best[who])
        while len((more := np.nonzero(open_ >= least))[0]):
            visit(*more)
        hit = np.nonzero(sims >= least)
        found.append((hit[0] + a, hit[1]))
    return tuple(np.concatenate(z) for z in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _unit(rows: pd.Series) -> np.ndarray:
    x = np.stack(rows).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _usable(vector: str, label: str):
    """Whether a vector can be compared: a label, and finite components that are not all zero."""
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & sound & F.exists(x, lambda v: v != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93
) -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` for every vector.

    Only vectors of equal label and length are compared.  Null and zero
    vectors, and those with null or non-finite components, have no links.  Rows
    without an id are left out; of rows that share an id one counts.
    """
    spark = vectors.sparkSession
    ready(spark)
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("x")
    )
    rows = stored(rows.dropDuplicates(["id"]), "vectors")
    usable = rows.where(_usable("x", "label")).withColumn("of", F.struct("label", F.size("x").alias("size")))
    # Equal vectors are linked with each other and share all other links.
    distinct = stored(usable.groupBy("of", "x").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    copies = usable.join(distinct.where("copies > 1").select("of", "x", F.col("id").alias("first")), ["of", "x"]).where("id != first").select("id", "first")

    sizes = stored(distinct.groupBy("of").agg(F.count(F.lit(1)).alias("n"), F.min_by("x", "id").alias("x")), "label-sizes")
    shard = max(SHARD, (sizes.agg(F.sum("n")).first()[0] or 0) / PIVOTS)
    large = sizes.where(F.col("n") > shard)  # so there are fewer of them than PIVOTS
    chance = F.pmod(F.xxhash64(F.lit("pivot"), "id"), F.lit(1 << 40)) < int((1 << 40) / shard)
    # One pivot for each large label at least, so every vector has a shard.
    sampled = distinct.where(chance).join(large.select("of"), "of", "left_semi").select("of", "x").unionByName(large.select("of", "x"))
    pivots: dict[tuple, list] = {}
    for r in sampled.orderBy("of", "x").toLocalIterator():
        pivots.setdefault((r["of"].label, r["of"].size), []).append(r.x)
    first, at = {}, 0
    for key in pivots:
        first[key], at = at, at + len(pivots[key])
    held = spark.sparkContext.broadcast({k: _unit(pd.Series(v)) for k, v in pivots.items()})

    def assign(batches):
        for batch in batches:
            shards = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            keys = pd.Series(list(zip(batch["label"], batch["size"])), index=batch.index)
            for key, at in keys.groupby(keys).groups.items():
                sims = _unit(batch.loc[at, "x"]) @ held.value[key].T
                order = np.argsort(-sims, axis=1)
                near = (sims >= sims.max(1, keepdims=True) - MARGIN).sum(1)
                for i, o, n in zip(at, order, near):
                    shards[i] = (o[:n] + first[key]).tolist()
            yield batch[["id", "copies", "x"]].assign(shards=shards)

    schema = "id long, copies long, x array<double>, shards array<long>"
    of_large = distinct.join(large.select("of"), "of", "left_semi").select("id", "copies", "x", "of.label", "of.size").mapInPandas(assign, schema)
    of_small = distinct.join(large.select("of"), "of", "left_anti").select("id", "copies", "x", F.array(F.xxhash64("of")).alias("shards"))
    assigned = stored(of_large.unionByName(of_small), "assigned-vectors")
    placed = assigned.select("id", "copies", "x", "shards", F.explode("shards").alias("shard"))
    # Crowded shards are dealt out to several tasks, vectors and queries alike, and each part of the one meets each of the other.
    counts = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).select("shard", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    placed = placed.join(stored(counts, "shard-parts"), "shard").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        ids = part["id"].to_numpy()
        return pd.DataFrame({"id": ids, "near": [ids[a] for a in build_graph(_unit(part["x"]).astype(np.float32))]})

    graph = (
        placed.select("shard", "part", "id", "x")
        .groupBy("shard", "part")
        .applyInPandas(build, "id long, near array<long>")
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    )
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    data = placed.withColumn("asked", every).join(stored(graph, "vector-graph"), "id").drop("parts")
    queries = placed.withColumnRenamed("part", "asked").withColumn("part", every).drop("parts")
    queries = queries.withColumn("copies", F.lit(0).cast("long")).withColumn("near", F.lit(None).cast("array<long>"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        data, queries = rows[rows["copies"] > 0], rows[rows["copies"] == 0]
        if not len(data) or not len(queries):
            return pd.DataFrame({"id": [], "n": [], "root": []}, dtype="int64")
        ids, asked = data["id"].to_numpy(), queries["id"].to_numpy()
        exact, wanted = _unit(data["x"]), _unit(queries["x"])
        x, q = exact.astype(np.float32), wanted.astype(np.float32)
        lists = []
        for near in data["near"]:
            i = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            lists.append(i[ids[i] == near])
        slack = np.float32(least - 1e-5)
        sample = np.linspace(0, len(q) - 1, min(len(q), AUDIT)).astype(int)
        truth = int((q[sample] @ x.T >= slack).sum())
        steps = STEPS
        while steps < len(ids) and len(range_search(x, lists, q[sample], slack, steps)[0]) < RECALL * truth:
            steps *= 2
        who, what = range_search(x, lists, q, slack, steps)
        sure = np.zeros(len(who), bool)
        for a in range(0, len(who), 1 << 17):
            sure[a : a + (1 << 17)] = np.einsum("ij,ij->i", wanted[who[a : a + (1 << 17)]], exact[what[a : a + (1 << 17)]]) >= least
        sure &= asked[who] != ids[what]
        who, what = who[sure], what[sure]
        # A link counts in the found vector's home, or else in that of the query.
        here = rows["shard"].iloc[0]
        home = np.array([s[0] for s in data["shards"]])
        width = queries["shards"].map(len).max()
        visits = np.array([[*s, *[s[0]] * (width - len(s))] for s in queries["shards"]])
        counted = (home[what] == here) | ((visits[who, 0] == here) & (visits[who] != home[what, None]).all(1))
        n = np.bincount(who[counted], data["copies"].to_numpy()[what[counted]], len(asked)).astype(np.int64)
        # The links of this part as one star for each of its components.
        nodes, place = np.unique(np.r_[asked, ids], return_inverse=True)
        a, b = place[who], place[len(asked) + what]
        root = np.arange(len(nodes))
        while True:
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
            if (root == before).all():
                break
        others = np.flatnonzero(root != np.arange(len(nodes)))
        return pd.DataFrame({"id": np.r_[asked, nodes[others]], "n": np.r_[n, np.zeros(len(others), np.int64)], "root": np.r_[asked, nodes[root[others]]]})

    both = data.unionByName(queries)
    found = stored(both.groupBy("shard", "part", "asked").applyInPandas(search, "id long, n long, root long"), "vector-links")
    components = connected_components(found.where("id != root"), "id", "root").toDF("first", "component")
    links = found.groupBy("id").agg(F.sum("n").alias("n")).join(distinct.select("id", "copies"), "id")
    links = links.select(F.col("id").alias("first"), (F.col("n") + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "first")
    return (
        rows.select("id")
        .join(copies, "id", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(links, "first", "left")
        .join(components, "first", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )
