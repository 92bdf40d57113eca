"""Dense integer ids in key order, built without a single-partition step.

ALS needs 32-bit ids.  A global ``row_number`` would run in one task and a
label indexer keeps every label on the driver, so instead the distinct keys
are range-partitioned and sorted, each partition numbers its own rows, and a
running total of the per-partition counts (one row per partition) gives each
partition its offset.  Range bounds are sampled, so the numbered keys are
checkpointed before the counts are taken: both uses read the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.sources.sinks import checkpointed

#: Id tables of up to this many keys are sent to every task.
SENT_IDS = 2_000_000


def dense_index(keys: DataFrame, key: str, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """``key, id_col``: 0-based positions of the distinct non-null ``key`` values
    sorted ascending (strings by code point), without gaps."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    n = num_partitions or distinct.sparkSession.sparkContext.defaultParallelism
    numbered = checkpointed(
        distinct.repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .select(
            F.col(key),
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    # The row position inside a partition is the low 33 bits of the generated id.
    numbered = numbered.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        F.col(key), (F.col("_offset") + F.col("_pos")).cast("int").alias(id_col)
    )


def join_ids(rows: DataFrame, ids: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` with the ids of their ``key``.  An id table of moderate length
    goes to the rows, so that a large table with hot keys stays where it is."""
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, key, how)


def group_by_short(rows: DataFrame, keys: Sequence[str], *results: Column) -> DataFrame:
    """``rows`` grouped by ``keys``, with the aggregates ``results``.  Text keys that
    are hexadecimal numbers are shuffled as bytes, in half the space."""
    texts = [k for k in keys if rows.schema[k].dataType == T.StringType()]
    short = {f"_hex_{k}": F.when(F.lower(F.hex(F.unhex(k))) == F.col(k), F.unhex(k)) for k in texts}
    rest = {k: F.when(F.col(f"_hex_{k}").isNull(), F.col(k)) for k in texts}
    back = [F.coalesce(F.lower(F.hex(f"_hex_{k}")), F.col(k)).alias(k) if k in texts else F.col(k) for k in keys]
    grouped = rows.withColumns(short).withColumns(rest).groupBy(*short, *keys).agg(*results)
    return grouped.select(*back, *[c for c in grouped.columns if c not in (*short, *keys)])
