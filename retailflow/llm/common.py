"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.sources import sinks
from retailflow.sources.sinks import ship_package


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; null without an id."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(col.cast("string").cast("binary")) % folds


def in_fold(id_col: str | Column, folds: int, held: int) -> Column:
    """Whether a row is held out; rows without an id are not."""
    return F.coalesce(fold(id_col, folds) == held, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither recompute it nor depend on one executor's disk."""
    return sinks.stored(df, f"llm-{name}")


def one_row_each(df: DataFrame, id_col: str, *by: str) -> DataFrame:
    """``df`` without rows that lack an id; of rows that share one, that with
    the greatest values of ``by``.  Rows move only if an id occurs twice."""
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    return df.groupBy(id_col).agg(F.max(F.struct(*by)).alias("_row")).select(id_col, *[F.col("_row")[c].alias(c) for c in by])


def bounded_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of the id, so the
    choice depends neither on partitioning nor on row order."""
    total = df.count()
    if total <= rows:
        return df
    buckets = 1 << 52
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(buckets)) < int(buckets * rows / total))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int
) -> DataFrame:
    """``id, text, label`` of about ``rows`` labelled documents at most.

    The sampled labels are at most ``rows`` small rows, so they are broadcast
    and the document texts are not shuffled.  Of repeated labels of a document
    the largest counts; labels other than 0 and 1 are left out.
    """
    known = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    chosen = bounded_sample(known, "id", rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def ready(spark: SparkSession) -> None:
    """Make the package importable in the Python workers."""
    ship_package(spark)
