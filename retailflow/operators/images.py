"""Article image operators: scan, pack and validity check.

File listings look like Spark's ``binaryFile`` reader output (``path,
modificationTime, length, content``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.columns import file_name, strip_jpg
from retailflow.functions.imaging import image_error

def read_image_tree(spark: SparkSession, root: str, glob: str = "*.jpg") -> DataFrame:
    """List an image folder tree with Spark's binary file reader (recursive)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )


def image_files(files: DataFrame) -> DataFrame:
    """Files whose name ends in a lower-case ``.jpg``."""
    return files.where(file_name("path").rlike(r"\.jpg\z"))


def scan_images(files: DataFrame) -> DataFrame:
    """``article_id, path, length`` of files named ``<article_id>.jpg``
    (lower case); when several files give one id the smallest path wins.

    The winner is a partial ``min(struct(path, length))`` aggregate.
    """
    images = image_files(files).select(strip_jpg(file_name("path")).alias("article_id"), "path", "length")
    return (
        images.groupBy("article_id")
        .agg(F.min(F.struct("path", "length")).alias("_f"))
        .select("article_id", F.col("_f.path").alias("path"), F.col("_f.length").alias("length"))
    )


def scanned_with_content(files: DataFrame) -> DataFrame:
    """Scanned images with their bytes, joined back by unique path."""
    return scan_images(files).join(files.select("path", "content"), "path", "inner")


def pack_images(files: DataFrame) -> DataFrame:
    """``article_id, content`` for every file: the file name without one
    trailing lower-case ``.jpg``, and the bytes unchanged."""
    return files.select(strip_jpg(file_name("path")).alias("article_id"), F.col("content"))


@F.pandas_udf(T.StringType())
def decode_error(content: pd.Series) -> pd.Series:
    """Null when the bytes are an image, else why they are not."""
    return content.map(image_error, na_action=None).astype(object)


def decode_failures(scanned: DataFrame) -> DataFrame:
    """``article_id, path, length`` of scanned images that do not decode."""
    return (
        scanned.withColumn("_error", decode_error("content"))
        .where(F.col("_error").isNotNull())
        .select("article_id", "path", "length")
    )
