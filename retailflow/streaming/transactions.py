"""Streaming transaction jobs.

* Clean rows go to a Parquet file sink, whose commit log in the checkpoint
  gives exactly-once appends across restarts.
* Baskets and daily article sales are stateful aggregations with a 31-day
  watermark on the purchase day, so rows arriving up to 30 days late still
  update their group and older state is dropped.  Each micro-batch appends
  the changed groups, with the batch id, to an upsert log; the current table
  is the latest row per key (:func:`current_rows`).  A replayed batch writes
  identical rows, so replays cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.transactions import normalize_transactions
from retailflow.sources.tables import SCHEMAS

LATENESS = "31 days"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless
    the session already names a state store; the in-memory default holds all
    groups inside the watermark on the executor heap.  Must run before a
    query first starts on a checkpoint."""
    if not spark.conf.get(_STATE_PROVIDER, None):
        spark.conf.set(_STATE_PROVIDER, ROCKSDB_PROVIDER)


def transaction_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw transactions arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["fashion_transactions"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_clean_transactions(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Normalise arriving rows and append them to the clean table."""
    writer = (
        normalize_transactions(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start(table)


def _upsert_log(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    return write


def current_rows(spark: SparkSession, log_table: str, keys: list[str]) -> DataFrame:
    """The latest row of every key in an upsert log (highest batch id).

    ``max_by`` is a partial aggregate, so a key updated in many batches is
    combined inside each task.
    """
    log = spark.read.parquet(log_table)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def changed_baskets(stream: DataFrame) -> DataFrame:
    """Customer-day baskets (two or more rows) that arriving rows add or change."""
    clean = normalize_transactions(stream).withColumn("_event", F.col("t_dat_date").cast("timestamp"))
    return (
        clean.withWatermark("_event", LATENESS)
        .groupBy("customer_id", "_event")
        .agg(F.array_sort(F.collect_list("article_id")).alias("items"))
        .where(F.size("items") >= 2)
        .select("customer_id", F.col("_event").cast("date").alias("t_dat_date"), "items")
    )


def start_customer_day_baskets(
    stream: DataFrame, log_table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep customer-day baskets (two or more rows) current as rows arrive."""
    writer = (
        changed_baskets(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_log(log_table))
    )
    return _trigger(writer, available_now, interval).start()


def changed_article_sales(stream: DataFrame) -> DataFrame:
    """Daily units and revenue of the articles and days that arriving rows touch."""
    clean = (
        normalize_transactions(stream)
        .where(F.col("t_dat_date").isNotNull())
        .withColumn("_event", F.col("t_dat_date").cast("timestamp"))
    )
    return (
        clean.withWatermark("_event", LATENESS)
        .groupBy("_event", "article_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
        .select(
            F.col("_event").cast("date").alias("day"),
            "article_id",
            "units",
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )


def start_daily_article_sales(
    stream: DataFrame, log_table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keep daily units and revenue per article current as rows arrive."""
    writer = (
        changed_article_sales(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_log(log_table))
    )
    return _trigger(writer, available_now, interval).start()


def publish_current(spark: SparkSession, log_table: str, keys: list[str], out: str) -> DataFrame:
    """Write the current rows of an upsert log to ``out`` as a compact table
    (one row per key) and return it.  The log itself is left as it is, so a
    running stream keeps appending to it; publish again to refresh."""
    current_rows(spark, log_table, keys).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
