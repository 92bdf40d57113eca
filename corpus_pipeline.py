"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` with the documents that the one
before kept, and returns those it keeps with the same columns; the last returns
the pieces of the sequences.  Every stage's result is written to the shared
folder and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.common import stored
from retailflow.llm.decontaminate import without_contamination
from retailflow.llm.jobs import DECISION, tokenizer_content
from retailflow.llm.language import UNKNOWN, fit_language, language
from retailflow.llm.minhash import near_duplicates
from retailflow.llm.packing import pack_documents
from retailflow.llm.quality import fit_quality, quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject; null text counts as empty."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality(F.col("text"), model) >= DECISION)


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without a letter go."""
    found = language(F.col("text"), fit_language(docs))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= DECISION))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of rows that share an id, one.
    Documents without an id stay."""
    copies = stored(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "near-duplicates")
    named = docs.where(F.col("doc_id").isNotNull())
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = named.dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull()))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, not even with other numbers or names."""
    return without_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    return pack_documents(docs, tokenizer_content())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
