"""The corpus operators applied to whole tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.common import fold, in_fold
from retailflow.llm.credentials import KINDS, find_credentials
from retailflow.llm.decontaminate import find_contamination
from retailflow.llm.language import fit_language, identify_language
from retailflow.llm.minhash import near_duplicates
from retailflow.llm.packing import pack_documents
from retailflow.llm.quality import fit_quality, score_quality
from retailflow.llm.recurrent import score_documents
from retailflow.llm.search import ranked_documents
from retailflow.llm.toxicity import fit_toxicity, score_toxicity
from retailflow.llm.vectors import near_duplicate_vectors
from retailflow.llm.warc import read_records, write_archives

#: Documents at or above this probability get label 1.
DECISION = 0.3


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probability of being toxic, the decision and
    the passages that led to it; one fold in four takes no part in learning."""
    docs = _read(spark, tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        in_fold("doc_id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
        "passages",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probability of good quality and the decision;
    one fold in five takes no part in learning."""
    docs = _read(spark, tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its predicted language; one fold in three takes no
    part in learning."""
    docs = _read(spark, tables_dir, "documents")
    model = fit_language(docs.where(fold("doc_id", 3) != 1))
    return identify_language(docs, model).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def tokenizer_content(path: str | None = None) -> str:
    """A tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens at most."""
    return pack_documents(_read(spark, tables_dir, "documents"), tokenizer_content())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back by way of the index.

    A revisit has its size and digest from its own record, whose payload is
    that of the page it refers to.
    """
    index = write_archives(_read(spark, tables_dir, "pages"))
    return read_records(index).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "url"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark questions, with which and where."""
    return find_contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.93 and its component."""
    return near_duplicate_vectors(_read(spark, tables_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return near_duplicates(_read(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its log10 probability by the language model; one
    fold in seven takes no part in learning."""
    docs = _read(spark, tables_dir, "documents")
    scored = score_documents(docs, docs.where(fold("doc_id", 7) != 2))
    return scored.withColumn("held_out", in_fold("doc_id", 7, 2)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_with_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of credentials that each rule finds, a
    digest of their places, and the places of all, those of the network included."""
    found = find_credentials(_read(spark, tables_dir, "documents"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    of = lambda kind: F.filter("findings", lambda s: s.kind == kind)
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("findings", lambda s: s.kind != KINDS[3])), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
