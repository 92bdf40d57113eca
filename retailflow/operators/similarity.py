"""Exact nearest neighbours by cosine similarity, without comparing all pairs.

Rows are dealt to cells around pivots, and cells are cut into blocks of limited
size.  A search in a row's own block gives an angle within which its ``k`` nearest
rows must lie.  By the triangle inequality most other blocks lie farther away than
that; the row visits only the rest.  Nothing is lost, however rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.sources.sinks import checkpointed, ship_package

#: Rows of one block at about the most, and visitors that meet a block at a time.
BLOCK_ROWS = 4096
VISITORS = 50_000
#: Pivots at most, whatever the number of rows.
MAX_PIVOTS = 1024
#: Angles are compared with this much room for rounding.
_ROOM = 1e-6

_NEAR = "array<struct<distance: double, id: string>>"


def _matrix(features: pd.Series) -> np.ndarray:
    """Feature lists as rows of length 1."""
    rows = np.array(features.tolist(), dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> list[list[dict]]:
    """The ``k`` nearest of ``rows`` for each query, itself left out; ties by id."""
    rows = rows.sort_values("id")
    ids, matrix = rows["id"].to_numpy(), _matrix(rows["features"])
    own, found = queries["id"].to_numpy(), []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        # Rounded, so that equal rows tie wherever they stand.
        distance = -np.round(np.clip(_matrix(queries["features"].iloc[part]) @ matrix.T, -1.0, 1.0), 12)
        best = np.argsort(distance, axis=1, kind="stable")[:, : k + 1]
        for query, line, places in zip(own[part], distance, best):
            found.append([{"distance": line[i], "id": ids[i]} for i in places if ids[i] != query][:k])
    return found


def most_similar(vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id, features, similar`` for each row of ``id`` (unique text) and ``features``.

    ``similar`` holds the ``k`` other rows of highest cosine similarity as structs
    of ``id`` and ``similarity``, best first, ties by id.  Rows whose features are
    null or all 0 get an empty list and stand in no other.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = checkpointed(vectors.select(F.col("id").cast("string").alias("id"), F.col("features").cast("array<float>").alias("features")))
    usable = vectors.where(F.exists("features", lambda x: x != 0))
    n_rows = usable.count()
    n_pivots = min(MAX_PIVOTS, int(n_rows**0.5) + 1)
    # The smallest hashes are a repeatable random choice of limited size.
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(n_pivots).toPandas()
    pivots = _matrix(chosen["features"]) if len(chosen) else np.zeros((0, 1))

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                angles = _angles(_matrix(batch["features"]), pivots)
                yield batch.assign(cell=angles.argmin(axis=1), angle=angles.min(axis=1))

    dealt = checkpointed(usable.mapInPandas(to_cells, "id string, features array<float>, cell int, angle double"))
    sizes = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("_parts"))
    part = F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int")
    blocks = dealt.join(F.broadcast(sizes), "cell").select("id", "features", "cell", part.alias("part"), "angle")
    # One row for each cell: at most MAX_PIVOTS.
    rings = blocks.groupBy("cell").agg(F.min("angle").alias("low"), F.max("angle").alias("high"), (F.max("part") + 1).alias("parts")).toPandas()

    def search_own(block: pd.DataFrame) -> pd.DataFrame:
        near = _nearest(block, block, k)
        reach = [np.arccos(np.clip(-x[-1]["distance"], -1.0, 1.0)) if len(x) == k else np.pi for x in near]
        return block[["id", "features", "cell", "part"]].assign(near=near, reach=reach)

    own = checkpointed(
        blocks.groupBy("cell", "part").applyInPandas(
            search_own, f"id string, features array<float>, cell int, part int, near {_NEAR}, reach double"
        )
    )

    def to_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            away = _angles(_matrix(batch["features"]), pivots[rings["cell"]])
            nearest = np.maximum(away - rings["high"].to_numpy(), rings["low"].to_numpy() - away)
            rows, places = np.nonzero(nearest <= batch["reach"].to_numpy()[:, None] + _ROOM)
            visits = batch[["id", "features", "cell", "part"]].iloc[rows].reset_index(drop=True)
            yield visits.assign(cells=rings["cell"].to_numpy()[places], parts=rings["parts"].to_numpy()[places])

    slices = -(-n_rows // VISITORS) or 1
    visits = (
        own.select("id", "features", "cell", "part", "reach")
        .mapInPandas(to_visits, "id string, features array<float>, cell int, part int, cells int, parts int")
        .withColumn("to_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("cells != cell OR to_part != part")
        .select("id", "features", F.col("cells").alias("cell"), F.col("to_part").alias("part"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(slices)).cast("int").alias("slice"))
    )
    hosts = blocks.select("id", "features", "cell", "part", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))

    def search_other(visitors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(visitors) or not len(block):
            return pd.DataFrame({"id": [], "near": []}, dtype=object)
        return visitors[["id"]].assign(near=_nearest(visitors, block, k))

    keys = ["cell", "part", "slice"]
    others = visits.groupBy(*keys).cogroup(hosts.groupBy(*keys)).applyInPandas(search_other, f"id string, near {_NEAR}")
    best = (
        own.select("id", "near")
        .unionByName(others)
        .groupBy("id")
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("_near"))
    )
    # Adding 0 turns a similarity of -0 into 0.
    similar = F.transform("_near", lambda x: F.struct(x["id"].alias("id"), (F.lit(0.0) - x["distance"]).alias("similarity")))
    nobody = F.array().cast("array<struct<id: string, similarity: double>>")
    return vectors.join(best, "id", "left").select("id", "features", F.coalesce(similar, nobody).alias("similar"))
