"""Writers and the shared output folder.

Jobs write their outputs under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  A session
without that setting gets a private temporary folder only when it runs in
local mode; on a cluster the setting is required.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    temporary folder is made and installed as the checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="retailflow-"))
    return context.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, without its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/retailflow/{job}/{uuid.uuid4().hex[:16]}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as a Parquet dataset, replacing earlier output by default.
    Zstandard takes about half the space of the default codec for ids in text."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of ``job`` and read back.  Compressed
    columns take a fraction of a checkpoint's space, which counts for large tables."""
    path = job_dir(df.sparkSession, job)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parts(df: DataFrame, path: str, column: str, values: list[str]) -> None:
    """Write ``df`` in one pass as the parts ``column=value`` of one table.  A
    value without rows gets an empty part, so every part can be read."""
    from retailflow.sources.tables import path_exists

    spark = df.sparkSession
    write_parquet(df, path, partition_by=[column])
    empty = spark.createDataFrame([], df.drop(column).schema)
    for value in values:
        part = f"{path}/{column}={value}"
        if not path_exists(spark, part):
            write_parquet(empty, part)


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write a header CSV folder with doubled quotes and empty cells for nulls.

    Text keeps its leading and trailing spaces.  ``single_file=True`` moves
    the finished rows into one partition so that exactly one part file is
    written; the work before it stays parallel, only the final write is one
    task, so keep it for exports that one machine can hold.
    """
    if single_file:
        df = df.repartition(1)
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


# Stands in for a quoted empty field while reading, so that it is not taken
# for the empty cell that marks a null.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with ``schema``.

    Empty cells are nulls and quoted empty fields (``""``) are empty text, so
    text round-trips exactly.
    """
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python inside tasks (image decoding) need it there.  The
    package is zipped in memory once per session, written to the shared
    folder through Hadoop's file system (any scheme) and added with
    ``addPyFile``; on a cluster whose executors already have it installed this
    is harmless.
    """
    import retailflow

    flag = "spark.retailflow.pythonShipped"
    if spark.conf.get(flag, "") == spark.sparkContext.applicationId:
        return
    package_dir = os.path.dirname(os.path.abspath(retailflow.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{shared_dir(spark)}/retailflow-python/{uuid.uuid4().hex[:12]}/retailflow.zip"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, spark.sparkContext.applicationId)
