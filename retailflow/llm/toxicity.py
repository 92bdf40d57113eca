"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens get log-odds of appearing in toxic rather than clean documents, with a
Dirichlet prior in proportion to their overall frequency, lowered to the
bottom of their credible interval.  All others get a small negative score.
One scan over a document then finds every maximal segment, and an
extreme-value distribution says how likely such a segment is by chance in a
text of that length.  A logistic curve turns the sum of that evidence into
the probability of a toxic label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import labelled_sample, ready, stored

TOKEN = re.compile(r"[^\W\d_]+")
SCORED = "score double, passages array<struct<start: int, end: int, log_odds: double, evidence: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    #: Score of every token without a weight.
    background: float
    #: Rate and size of the extreme-value distribution of chance segments.
    rate: float
    size: float
    #: Logistic curve over the evidence of a document.
    intercept: float
    slope: float


def maximal_segments(scores: list[tuple[int, float]], background: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)`` in one pass.

    ``scores`` has the position and score of each token with a positive score,
    in order; all tokens between them score ``background``, which is negative.
    A kept segment has no better extension and overlaps no other.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum at its end
    total, after = 0.0, 0
    for at, score in scores:
        total += background * (at - after)
        first, left = at, total
        total += score
        after = at + 1
        right = total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j -= 1
            if j < 0 or found[j][3] >= right:
                found.append((first, at, left, right))
                break
            first, left = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, right - left) for first, last, left, right in found]


def _hits(text: str, weights: dict[str, float]) -> tuple[list[str], list[tuple[int, float]]]:
    tokens = TOKEN.findall(text.lower())
    if weights.keys().isdisjoint(tokens):
        return tokens, []
    return tokens, [(i, weights[t]) for i, t in enumerate(tokens) if t in weights]


def _evidence(segment: float, n_tokens: int, model: ToxicityModel) -> float:
    """-log of the expected number of chance segments as good in such a text; 0 if one is expected."""
    return max(0.0, model.rate * segment - math.log(max(model.size * n_tokens, 1e-300)))


def score_text(text: str | None, model: ToxicityModel) -> tuple[float, list[dict]]:
    """Probability of a toxic label, and the significant passages with character offsets."""
    text = text or ""
    tokens, hits = _hits(text, model.weights)
    passages = []
    if hits:
        spans = [m.span() for m in TOKEN.finditer(text)]
        # Lower-casing may change how a few letters split; offsets are then those of the nearest token.
        at = lambda i: spans[min(i, len(spans) - 1)] if spans else (0, len(text))
        for first, last, score in maximal_segments(hits, model.background):
            evidence = _evidence(score, len(tokens), model)
            if evidence > 0:
                passages.append({"start": at(first)[0], "end": at(last)[1], "log_odds": score, "evidence": evidence})
    z = model.intercept + model.slope * sum(p["evidence"] for p in passages)
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, z)))), passages


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """``struct<score, passages>`` for a text column; null counts as empty text."""

    @F.pandas_udf(SCORED)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score_text(t, model) for t in texts], columns=["score", "passages"])

    return score(text)


def _token_counts(examples: DataFrame) -> DataFrame:
    """``token, context, toxic, clean``: documents of either label that hold
    a token, and the pairs of neighbours it has in toxic ones as rows of their own."""

    def count(batches):
        for batch in batches:
            toxic: Counter = Counter()
            clean: Counter = Counter()
            contexts = set()
            for text, label in zip(batch["text"], batch["label"]):
                tokens = TOKEN.findall(text.lower())
                (toxic if label else clean).update(set(tokens))
                if label:
                    contexts.update((t, f"{a} {b}") for a, t, b in zip(["", *tokens[:-1]], tokens, [*tokens[1:], ""]))
            rows = [(t, None, n, 0) for t, n in toxic.items()] + [(t, None, 0, n) for t, n in clean.items()] + [(*k, 0, 0) for k in contexts]
            yield pd.DataFrame(rows, columns=["token", "context", "toxic", "clean"])

    return (
        examples.select("text", "label")
        .mapInPandas(count, "token string, context string, toxic long, clean long")
        .groupBy("token", "context")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _strong_tokens(counts: DataFrame, prior_share: float, z: float, least_weight: float) -> tuple[pd.DataFrame, float]:
    """``token, clean, weight`` of the tokens that speak for a toxic text, and the clean total.

    A token counts once for each pair of neighbours at most, so copies of a
    passage don't pass for separate evidence.
    """
    tokens = counts.groupBy("token").agg(
        F.least(F.sum("toxic"), F.count_distinct("context")).cast("double").alias("toxic"), F.sum("clean").cast("double").alias("clean")
    )
    n_toxic, n_clean = (float(x or 0) for x in tokens.agg(F.sum("toxic"), F.sum("clean")).first())
    prior = (F.col("toxic") + F.col("clean")) * prior_share
    prior_tokens = (n_toxic + n_clean) * prior_share
    odds = lambda n, total: F.log((n + prior) / F.greatest(F.lit(total + prior_tokens) - n - prior, F.lit(1.0)))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    low = odds(F.col("toxic"), n_toxic) - odds(F.col("clean"), n_clean) - z * spread
    strong = tokens.select("token", "clean", low.alias("weight")).where((F.col("weight") >= least_weight) & F.lit(n_toxic > 0 and n_clean > 0))
    return strong.toPandas().sort_values("token"), n_clean


def _chance_rate(weights: np.ndarray, chance: np.ndarray, background: float) -> float:
    """The positive root of ``sum(chance * exp(rate * score)) = 1``."""
    rest = 1 - chance.sum()
    low, high = 0.0, 50.0
    for _ in range(80):
        rate = (low + high) / 2
        total = (chance * np.exp(np.minimum(rate * weights, 600))).sum() + rest * math.exp(rate * background)
        low, high = (rate, high) if total < 1 else (low, rate)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray, prior: float = 1.0) -> tuple[float, float]:
    """Intercept and slope (at least 0) by Newton steps, held near 0 by ``prior``."""
    beta = np.zeros(2)
    X = np.stack([np.ones_like(x), x], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(X @ beta, -30, 30)))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]) + prior * np.diag([0.1, 1e-2]), X.T @ (y - p) - prior * np.array([0.1, 1e-2]) * beta)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 40_000,
    prior_share: float = 0.05,
    background: float = -0.5,
    z: float = 2.5,
    least_weight: float = 0.7,
) -> ToxicityModel:
    """Learn from about ``sample_rows`` labelled documents at most, which also
    bounds the words of the model.

    ``prior_share`` is the weight of the Dirichlet prior against the counts, and
    ``z`` how many standard deviations of its log-odds a token must stand above
    zero; both keep rare words out that only chance made toxic.  Tokens with a
    weight below ``least_weight`` say too little to count.  Without labels of
    both kinds every document scores the share of toxic labels, or 0.
    """
    ready(docs.sparkSession)
    examples = stored(labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows), "toxic-examples")
    strong, n_clean = _strong_tokens(stored(_token_counts(examples), "toxic-tokens"), prior_share, z, least_weight)
    weights = dict(zip(strong["token"], strong["weight"].astype(float)))
    chance = (strong["clean"].to_numpy(float) + 0.5) / max(n_clean, 1.0) / 2
    rate = _chance_rate(strong["weight"].to_numpy(float), chance, background) if weights else 1.0

    def segments(batches):
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"]):
                tokens, hits = _hits(text, weights)
                rows.append((label, len(tokens), [s for _, _, s in maximal_segments(hits, background)]))
            yield pd.DataFrame(rows, columns=["label", "n_tokens", "segments"])

    seen = examples.select("text", "label").mapInPandas(segments, "label int, n_tokens int, segments array<double>").toPandas()
    clean = seen[seen["label"] == 0]
    # Chance segments in clean texts give the size of the distribution.
    least = min(weights.values(), default=1.0)
    size = (sum(map(len, clean["segments"])) + 1) / max(float(clean["n_tokens"].sum()), 1.0) * math.exp(min(rate * least, 500))
    model = ToxicityModel(weights, background, rate, size, 0.0, 0.0)
    evidence = np.array([sum(_evidence(s, n, model) for s in found) for n, found in zip(seen["n_tokens"], seen["segments"])], float)
    if not len(seen):
        return ToxicityModel(weights, background, rate, size, -50.0, 0.0)
    intercept, slope = _logistic(np.minimum(evidence, 50.0), seen["label"].to_numpy(float))
    return ToxicityModel(weights, background, rate, size, intercept, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score, passages`` for every row: one scan, no shuffle.
    Null and empty texts have no passage; repeated rows are scored alike."""
    ready(docs.sparkSession)
    return docs.select(F.col(id_col), toxicity(F.col(text_col), model).alias("_s")).select(id_col, "_s.score", "_s.passages")
