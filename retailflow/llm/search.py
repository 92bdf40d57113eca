"""Ranked lexical search by range maxima over posting lists.

Documents are dealt out to shards.  A shard keeps, for each term, the list of
documents that hold it with what the term adds to their score, and a sparse
table that gives the document of greatest impact in any range of the list.  A
search starts with the interval of all documents.  The sum of the range maxima
of its terms bounds every score inside an interval, so the most promising ones
are opened first: each is split at its document of greatest impact, which is
scored.  The search ends when no interval can hold a better document.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.common import one_row_each, ready, stored

#: Documents in a shard, queries searched with one copy of the postings, and intervals opened at once.
SHARD, QUERIES, OPENED = 16_384, 1_000, 64
#: Texts whose terms a task holds at once.
READ = 256
#: ASCII letters in lower case and digits make terms, as do all bytes beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_counts(rows: DataFrame) -> DataFrame:
    """``id, n, terms, counts`` for ``id, text`` rows: all terms, the distinct ones and how often each occurs."""

    def count(batches):
        for part in (batch.slice(a, READ) for batch in batches for a in range(0, len(batch), READ)):
            counts = [Counter(terms(text.as_py())) for text in part.column("text")]
            ends = np.r_[0, np.cumsum([len(c) for c in counts])].astype(np.int32)
            words = pa.array([w for c in counts for w in c], pa.binary())
            times = pa.array([x for c in counts for x in c.values()], pa.int64())
            lists = [pa.ListArray.from_arrays(pa.array(ends), x) for x in (words, times)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([c.total() for c in counts], pa.int64()), *lists], ["id", "n", "terms", "counts"])

    return rows.mapInArrow(count, "id long, n long, terms array<binary>, counts array<long>")


class Postings:
    """The posting lists of one shard with a sparse table of range maxima."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        """``doc`` are positions in the order of preference among equal scores."""
        order = np.lexsort((doc, term))
        self.names, number = np.unique(term, return_inverse=True)
        number, self.doc, self.impact = number[order], doc[order].astype(np.int64), impact[order]
        self.docs = int(doc.max(initial=-1)) + 1
        self.key = number * self.docs + self.doc
        self.starts = np.searchsorted(number, np.arange(len(self.names) + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        #: The place of the greatest impact among the next 1, 2, 4, ... places; the first of equal ones.
        self.greatest = [np.arange(len(order), dtype=np.int32)]
        size = 1
        while 2 * size <= longest:
            left = self.greatest[-1]
            both = left.copy()
            both[:-size] = np.where(self.impact[left[size:]] > self.impact[left[:-size]], left[size:], left[:-size])
            self.greatest.append(both)
            size *= 2
        self.greatest = np.stack(self.greatest)
        self.log = np.zeros(longest + 1, np.int64)
        self.log[1:] = np.frexp(np.arange(1, longest + 1))[1] - 1

    def maxima(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest impact in each range of places, 0 in an empty one, and its place."""
        some = end > start
        level = self.log[end - start]
        last = len(self.impact) - 1
        left = self.greatest[level, np.minimum(start, last)]
        right = self.greatest[level, np.clip(end - (1 << level), 0, last)]
        a, b = self.impact[left], self.impact[right]
        return np.where(some, np.maximum(a, b), 0), np.where(b > a, right, left)

    def search(self, wanted: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores above 0 of the ``k`` best documents, earlier positions first among equal scores."""
        at = np.minimum(np.searchsorted(self.names, wanted), max(len(self.names) - 1, 0))
        known = self.names[at] == wanted if len(self.names) else np.zeros(len(wanted), bool)
        term, times = at[known], times[known]
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(term):
            return best, scores

        def bounded(first, start, end):
            most, place = self.maxima(start, end)
            most = most * times
            return first, start, end, most.sum(1), self.doc[place[np.arange(len(place)), most.argmax(1)]]

        # Of each interval: its first document, the range of places of each term, its bound and where to split it.
        open_ = bounded(np.zeros(1, np.int64), self.starts[term][None], self.starts[term + 1][None])
        while True:
            first, bound = open_[0], open_[3]
            if len(best) == k:
                promising = (bound > scores[-1]) | ((bound == scores[-1]) & (first < best[-1]))
            else:
                promising = bound > 0
            open_ = [x[promising] for x in open_]
            if not len(open_[0]):
                return best, scores
            order = np.argpartition(-open_[3], OPENED) if len(open_[3]) > OPENED else np.arange(len(open_[3]))
            first, start, end, _, split = (x[order[:OPENED]] for x in open_)
            key = term * self.docs + split[:, None]
            middle = np.searchsorted(self.key, key)
            place = np.minimum(middle, len(self.key) - 1)
            holds = self.key[place] == key
            score = (self.impact[place] * holds * times).sum(1)
            best, scores = np.r_[best, split], np.r_[scores, score]
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            parts = bounded(np.r_[first, split + 1], np.vstack([start, middle + holds]), np.vstack([middle, end]))
            open_ = [np.concatenate([x[order[OPENED:]], y]) for x, y in zip(open_, parts)]


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    k: int = 10,
) -> DataFrame:
    """``<query_col>, rank, <id_col>, score``: the ``k`` best documents of each query.

    A term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, with ``N`` the
    documents that have a term.  A document of ``n`` terms that holds it ``tf``
    times gets ``w * (10^9 tf div (1000 tf + 8 m))``, with ``m = 25 + 75 n N div L``
    and ``L`` the terms of all documents.  Repeated query terms count each time.

    Only scores above 0 are listed, equal ones by ascending id.  Null and empty
    texts match nothing.  Rows without an id are left out; of rows that share
    an id, the one with the greatest text counts.
    """
    spark = docs.sparkSession
    ready(spark)
    texts = lambda df, i, t: one_row_each(df.select(F.col(i).cast("long").alias("id"), F.col(t).alias("text")), "id", "text")
    asked = stored(term_counts(texts(queries, query_col, query_text_col)), "query-terms")
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.where("n > 0").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = asked.select("block", "id", F.expr("inline(arrays_zip(terms, counts))")).toDF("block", "id", "term", "times")
    # Numbered once and written, so that every later step sees the same numbers.
    words = stored(asked.select("block", "term").distinct().withColumn("number", F.monotonically_increasing_id()), "query-words")

    held = stored(term_counts(texts(docs, id_col, text_col)), "document-terms")
    total = held.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total.docs, total.terms or 1
    found = stored(
        held.select("id", "n", F.expr("inline(arrays_zip(terms, counts))"))
        .toDF("id", "n", "term", "tf")
        .join(words, "term")
        .select("id", "block", "number", "tf", F.expr(f"25 + (75 * n * {n_docs}L) div {n_terms}L").alias("m")),
        "postings",
    )
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = found.groupBy("number").agg(F.count(F.lit(1)).alias("df")).select("number", weight.alias("w")).where("w > 0")
    shards = max(-(-n_docs // SHARD), 2 * spark.sparkContext.defaultParallelism)
    postings = found.join(weights, "number").select(
        "block",
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
        "id",
        "number",
        F.expr("w * ((1000000000L * tf) div (1000 * tf + 8 * m))").alias("impact"),
    )
    wanted = (
        asked.join(words, ["block", "term"])
        .groupBy("block", "id")
        .agg(F.collect_list(F.struct("number", "times")).alias("terms"))
        .select("block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "id", "terms.number", "terms.times")
    )

    def search(postings: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        ids, doc = np.unique(postings["id"].to_numpy(), return_inverse=True)
        index = Postings(postings["number"].to_numpy(), doc, postings["impact"].to_numpy())
        found = []
        for query, numbers, times in zip(wanted["id"], wanted["number"], wanted["times"]):
            best, scores = index.search(np.asarray(numbers), np.asarray(times), k)
            found.append(pd.DataFrame({"query": query, "id": ids[best], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []}, dtype="int64")

    best = postings.groupBy("block", "shard").cogroup(wanted.groupBy("block", "shard")).applyInPandas(search, "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
