"""Article image jobs: scan, pack, validity report and
the joins of images with articles and sales.

The jobs read an image listing shaped like Spark's ``binaryFile`` output; in
a deployment that is :func:`retailflow.operators.images.read_image_tree` over
the image folder, here the ``article_images`` table.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import images as im
from retailflow.operators import transactions as t
from retailflow.plans.common import tables
from retailflow.sources.sinks import job_dir, ship_package, write_parquet

# Image rows carry whole files, so Arrow batches are kept small.
IMAGE_BATCH_ROWS = 64


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    (files,) = tables(spark, tables_dir, "article_images")
    return files


def _require_images(files: DataFrame) -> DataFrame:
    """Fail when the listing holds no ``.jpg`` file; stops at the first match."""
    if im.image_files(files).limit(1).count() == 0:
        raise FileNotFoundError("no .jpg image found in the image listing")
    return files


SCAN_IMAGE_TREE_SQL = """
WITH named AS (
  SELECT regexp_extract(path, '[^/]*$') AS name, path, length FROM article_images
),
images AS (
  SELECT regexp_replace(name, '\\.jpg$', '') AS article_id, path, length FROM named
  WHERE regexp_matches(name, '\\.jpg$')
)
SELECT article_id, min(path) AS path, arg_min(length, path) AS length FROM images GROUP BY article_id
"""


def scan_image_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article images of the listing (``<article_id>.jpg``, smallest path per
    id); fails when there is none."""
    return im.scan_images(_require_images(_listing(spark, tables_dir)))


PACK_ARTICLE_IMAGES_SQL = """
SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\\.jpg$', '') AS article_id, content
FROM article_images
"""


def pack_article_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Packing job: every file as ``article_id, content`` in one Parquet table."""
    out = out_dir or job_dir(spark, "pack_article_images")
    write_parquet(im.pack_images(_listing(spark, tables_dir)), out)
    return spark.read.parquet(out)


@contextmanager
def small_arrow_batches(spark: SparkSession, rows: int = IMAGE_BATCH_ROWS):
    """Within the block, Python tasks receive at most ``rows`` rows per Arrow
    batch, so batches of whole files stay small."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_decode_check(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Write ``article_id, path, length, error`` for every scanned image
    (``error`` null when the bytes decode) and return the written table."""
    checked = im.scanned_with_content(files).select(
        "article_id", "path", "length", im.decode_error("content").alias("error")
    )
    with small_arrow_batches(spark):
        write_parquet(checked, out)
    return spark.read.parquet(out)


def image_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned images whose bytes are empty or not a decodable image."""
    checked = write_decode_check(spark, _listing(spark, tables_dir), job_dir(spark, "image_decode_failures"))
    return checked.where(F.col("error").isNotNull()).select("article_id", "path", "length")


def image_job_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: images found, those that are valid and those that are not."""
    files = _require_images(_listing(spark, tables_dir))
    checked = write_decode_check(spark, files, job_dir(spark, "image_job_summary"))
    return checked.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("error").isNull()).alias("succeeded"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )


def articles_missing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold articles without a usable image, with units sold and the reason
    (``no_file`` or ``undecodable``)."""
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    units = (
        t.normalize_transactions(raw)
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    checked = write_decode_check(spark, _listing(spark, tables_dir), job_dir(spark, "articles_missing_images"))
    checked = checked.select("article_id", F.col("error").alias("_error"), F.lit(True).alias("_scanned"))
    joined = units.join(checked, "article_id", "left")
    return joined.where(F.col("_scanned").isNull() | F.col("_error").isNotNull()).select(
        "article_id",
        "units",
        F.when(F.col("_scanned").isNull(), F.lit("no_file")).otherwise(F.lit("undecodable")).alias("reason"),
    )


def article_image_coverage_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sold articles with a usable image per product group, by count
    and weighted by units sold, to direct photography where it sells most.

    ``product_group_name, n_articles, n_with_image, units, units_with_image,
    unit_share``.  Sold articles and units are those of all transaction rows
    (padded ids); the group is the smallest non-null group among the article
    records of the id, else ``Unknown``; an image is usable when a scanned
    file for the id decodes.
    """
    raw, articles = tables(spark, tables_dir, "fashion_transactions", "fashion_articles")
    units = t.normalize_transactions(raw).groupBy("article_id").agg(F.count(F.lit(1)).alias("units"))
    groups = t.first_attribute_per_article(articles, "product_group_name")
    checked = write_decode_check(spark, _listing(spark, tables_dir), job_dir(spark, "article_image_coverage"))
    usable = checked.where(F.col("error").isNull()).select("article_id", F.lit(True).alias("_usable"))
    per_article = (
        units.join(groups, "article_id", "left")
        .join(usable, "article_id", "left")
        .select(
            F.coalesce(F.col("product_group_name"), F.lit("Unknown")).alias("product_group_name"),
            "units",
            F.col("_usable").isNotNull().alias("_usable"),
        )
    )
    return (
        per_article.groupBy("product_group_name")
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.count_if("_usable").alias("n_with_image"),
            F.sum("units").alias("units"),
            F.coalesce(F.sum(F.when(F.col("_usable"), F.col("units"))), F.lit(0)).alias("units_with_image"),
        )
        .withColumn("unit_share", F.col("units_with_image") / F.col("units"))
    )
