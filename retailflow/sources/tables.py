"""Declared schemas of the raw retail tables and a reader that applies them.

Raw inputs are read with a fixed, declared schema rather than by inference:
inference costs an extra pass over the data and turns zero-padded article ids
into integers.  Parquet inputs are read by column name; CSV inputs bind the
declared columns by position, as the header is not trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "grocery_orders": _schema(
        ("order_id", _L),
        ("user_id", _L),
        ("eval_set", _S),
        ("order_number", _I),
        ("order_dow", _I),
        ("order_hour_of_day", _I),
        ("days_since_prior_order", _D),
    ),
    "order_lines_prior": _schema(
        ("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I), ("reordered", _I)
    ),
    "order_lines_train": _schema(
        ("order_id", _L), ("product_id", _L), ("add_to_cart_order", _I), ("reordered", _I)
    ),
    "grocery_products": _schema(
        ("product_id", _L), ("product_name", _S), ("aisle_id", _L), ("department_id", _L)
    ),
    "aisles": _schema(("aisle_id", _L), ("aisle", _S)),
    "departments": _schema(("department_id", _L), ("department", _S)),
    "fashion_transactions": _schema(
        ("t_dat", _S),
        ("customer_id", _S),
        ("article_id", _S),
        ("price", _D),
        ("sales_channel_id", _I),
    ),
    "fashion_customers": _schema(
        ("customer_id", _S),
        ("FN", _D),
        ("Active", _D),
        ("club_member_status", _S),
        ("fashion_news_frequency", _S),
        ("age", _I),
        ("postal_code", _S),
    ),
    "fashion_articles": _schema(
        ("article_id", _S),
        ("product_code", _L),
        ("prod_name", _S),
        ("product_type_name", _S),
        ("product_group_name", _S),
        ("colour_group_name", _S),
        ("department_name", _S),
        ("detail_desc", _S),
    ),
    "article_images": _schema(
        ("path", _S),
        ("modificationTime", T.TimestampType()),
        ("length", _L),
        ("content", T.BinaryType()),
    ),
}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a finished job wrote the folder ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any Hadoop file system."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a finished job wrote, sorted."""
    fs, hpath = _hadoop_path(spark, f"{path}/*/_SUCCESS")
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(hpath) or [])


def require_path(spark: SparkSession, path: str, what: str = "input") -> str:
    """Raise ``FileNotFoundError`` when a job input is missing, instead of
    printing a message and carrying on."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")
    return path


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema.

    ``fmt`` is ``parquet`` (columns bound by name) or ``csv`` (header row,
    columns bound by position, RFC 4180 doubled quotes, bad cells null).
    A missing table raises ``FileNotFoundError``.
    """
    schema = schema or SCHEMAS[name]
    path = require_path(spark, table_path(tables_dir, name, fmt), f"table {name}")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read a header CSV file or folder as raw input.

    With ``schema`` the declared columns bind by position and bad or missing
    cells become null; with ``infer=True`` Spark infers types (an extra pass,
    and zero-padded ids turn into numbers); otherwise every column is text,
    which keeps leading zeros.  Quotes inside fields are doubled.
    """
    require_path(spark, path, "CSV input")
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = False) -> DataFrame:
    """One row per file: ``path, modificationTime, length, content``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(require_path(spark, path, "file folder"))
