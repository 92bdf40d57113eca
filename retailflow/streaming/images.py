"""Incremental image packing: new image files are packed into the keyed
image table as they land.  The Parquet file sink and the source's file log
in the checkpoint make every file packed exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators.images import pack_images
from retailflow.sources.tables import SCHEMAS


def image_file_stream(
    spark: SparkSession, root: str, glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files under an image folder tree, read as binary files."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root)


def image_listing_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet listings of image files (``binaryFile`` layout) in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["article_images"]).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_image_pack(
    files: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append ``article_id, content`` for every newly seen file.  A path that a
    later listing names again is not packed again; the state holds paths only."""
    writer = (
        pack_images(files.dropDuplicates(["path"]))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval or "1 minute")
    return writer.start(table)
