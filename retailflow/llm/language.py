"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character 1- to 3-grams.  Training deals
a bounded sample of each language out to several tasks; each follows the regularised leader
(per-coordinate steps, elastic-net penalty) over its share, and their weights
are averaged.  A share that none of them saw sets the temperature of the
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready, stored

BITS = 15
SIZE = 1 << BITS
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter; built once per worker."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed character 1- to 3-grams of a whole text, lower-cased,
    with everything but letters as space; None if it has no letter."""
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return None
    points = np.where(is_letter, points, 32).astype(np.uint32)
    blank = points == 32
    points = points[~(blank & np.r_[False, blank[:-1]])]  # one space for each gap
    mix = np.uint32(2654435761)
    key = points * mix
    counts = np.bincount(key >> np.uint32(32 - BITS), minlength=SIZE)
    for n in (2, 3):
        if len(points) >= n:
            key = (key[:-1] ^ (key[:-1] >> np.uint32(15))) * np.uint32(2246822519) + points[n - 1 :] * mix
            counts += np.bincount((key * mix) >> np.uint32(32 - BITS), minlength=SIZE)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str | None) -> np.ndarray | None:
        found = tf_idf(text, self.idf)
        return None if found is None else found[1] @ self.weights[found[0]] + self.bias


def tf_idf(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Features and values of a text, of length 1."""
    counts = gram_counts(text)
    if counts is None:
        return None
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return at, x / max(np.linalg.norm(x), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    passes: int = 2,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias after follow-the-regularised-leader steps over
    ``(features, values, class)``; the last feature row is the bias."""
    z, n = np.zeros((SIZE + 1, classes)), np.zeros((SIZE + 1, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for at, x, label in examples:
            at, x = np.r_[at, SIZE], np.r_[x, 1.0]
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    w = weights(np.arange(SIZE + 1))
    return w[:-1], w[-1]


def fit_language(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 3_000,
    task_rows: int = 2_000,
) -> LanguageModel:
    """Learn from about ``sample_rows`` documents of each language at most, and
    from all of a language with fewer.  Without any the model knows no language.

    The sample is dealt out to at least six tasks of about ``task_rows``
    documents each, so more languages make more tasks, not larger ones."""
    ready(docs.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sizes = stored(known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")), "language-sizes")
    sampled = sizes.agg(F.sum(F.least("rows", F.lit(sample_rows)))).first()[0] or 0
    shares = max(6, -(-sampled // task_rows))
    place = F.pmod(F.xxhash64(F.lit("sample"), "id", "text"), F.lit(1 << 52)) / (1 << 52)
    sample = stored(
        known.join(F.broadcast(sizes), "lang")
        .where(place * F.col("rows") < sample_rows)
        .drop("rows")
        .withColumn("share", F.pmod(F.xxhash64(F.lit("share"), "id", "text"), F.lit(shares + 1)).cast("int"))
        .repartition(shares + 1, "share"),
        "language-sample",
    )
    languages = sorted(r[0] for r in sample.select("lang").distinct().collect())
    empty = LanguageModel(languages, np.ones(SIZE), np.zeros((SIZE, len(languages))), np.zeros(len(languages)))
    if not languages:
        return empty
    number = {x: i for i, x in enumerate(languages)}

    def documents_with(batches):
        total, n = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                if (counts := gram_counts(text)) is not None:
                    total += counts > 0
                    n += 1
        yield pd.DataFrame({"n": [n], "total": [total.tobytes()]})

    parts = sample.select("text").mapInPandas(documents_with, "n long, total binary").collect()
    n = sum(r.n for r in parts)
    idf = np.log((1 + n) / (1 + sum(np.frombuffer(r.total, np.int64) for r in parts))) + 1

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "id"])
        examples = [(*found, number[lang]) for text, lang in zip(rows["text"], rows["lang"]) if (found := tf_idf(text, idf))]
        if not examples:
            return pd.DataFrame({"n": [], "weights": []}).astype({"n": "int64", "weights": object})
        w, bias = follow_leader(examples, len(languages))
        return pd.DataFrame({"n": [len(examples)], "weights": [np.vstack([w, bias]).astype(np.float32).tobytes()]})

    trained = (
        sample.where(F.col("share") < shares)
        .withColumn("order", F.xxhash64(F.lit("order"), "id"))
        .groupBy("share")
        .applyInPandas(train, "n long, weights binary")
        .collect()
    )
    if not trained:
        return empty
    total = sum(r.n for r in trained)
    mean = sum(np.frombuffer(r.weights, np.float32).reshape(SIZE + 1, -1).astype(float) * (r.n / total) for r in sorted(trained, key=lambda r: bytes(r.weights)))
    model = LanguageModel(languages, idf, mean[:-1], mean[-1])

    def margins(batches):
        for batch in batches:
            rows = [(number[lang], z.tolist()) for text, lang in zip(batch["text"], batch["lang"]) if (z := model.logits(text)) is not None]
            yield pd.DataFrame(rows, columns=["label", "z"])

    unseen = sample.where(F.col("share") == shares).select("text", "lang").mapInPandas(margins, "label int, z array<double>").toPandas()
    if len(unseen):
        z, label = np.stack(unseen["z"]), unseen["label"].to_numpy()
        tries = np.geomspace(0.02, 20, 120)
        loss = [-np.log(np.maximum(_softmax(z / t)[np.arange(len(z)), label], 1e-12)).mean() for t in tries]
        model.temperature = float(tries[int(np.argmin(loss))])
    return model


def language(text: Column | str, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>``: the likeliest language and its probability.
    Null texts and texts without a letter are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            z = model.logits(text) if model.languages else None
            if z is None:
                rows.append((UNKNOWN, 0.0))
            else:
                p = _softmax(z / model.temperature)
                rows.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score`` for every row: one scan, no shuffle."""
    ready(docs.sparkSession)
    return docs.select(F.col(id_col), language(F.col(text_col), model).alias("_l")).select(id_col, "_l.lang_pred", "_l.score")
