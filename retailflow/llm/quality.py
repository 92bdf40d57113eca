"""Document quality by a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table over its bins, and a few pairs of
features have one over the pairs of their coarse bins.  The tables are sums of
many small trees, grown for one feature after the other in turn, so that no
feature takes the credit of another.  Scoring adds up table entries.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import labelled_sample, ready

FEATURES = (
    "log_words",
    "mean_word_bytes",
    "upper_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "stop_share",
    "line_share",
    "space_share",
    "wide_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_next_share",
    "repeated_line_share",
)
# Byte classes: 0 lower case, 1 upper case, 2 digit, 3 other symbol, 4 ! and ?, 5 . and ,
# 6 line end, 7 other white space, 8 part of a non-ASCII letter.
_CLASS = np.full(256, 3)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 8
_CLASS[[33, 63]], _CLASS[[44, 46]], _CLASS[[10, 13]], _CLASS[[9, 11, 12, 32]] = 4, 5, 6, 7


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all 0 if it is null or empty."""
    if not text:
        return [0.0] * len(FEATURES)
    raw = text.encode("utf-8", "replace")
    share = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=9) / len(raw)
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * 7 + [share[6], share[7]] + [0.0] * 5
    counts = Counter(words)
    lines = [x for x in raw.split(b"\n") if x]
    return [
        np.log1p(n),
        sum(map(len, words)) / n,
        share[1],
        share[2],
        share[3],
        share[4],
        share[5],
        share[6],
        share[7],
        share[8],
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
    ]


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    #: (feature, feature, table over their coarse bins)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    coarse: int = 4

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)], 1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        out = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            out += table[b[:, j]]
        for i, j, table in self.pairs:
            out += table[b[:, i] // self.coarse, b[:, j] // self.coarse]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -40, 40)))


def _tree(g: np.ndarray, h: np.ndarray, leaves: int, penalty: float, least: float) -> np.ndarray:
    """Values per bin of a tree over ordered bins, split greedily into at most ``leaves`` ranges."""
    cuts = [0, len(g)]
    G, H = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    gain = lambda a, b: (G[b] - G[a]) ** 2 / (H[b] - H[a] + penalty)
    while len(cuts) <= leaves:
        best = (1e-9, 0)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            ok = at[(H[at] - H[a] >= least) & (H[b] - H[at] >= least)]
            if len(ok):
                gains = gain(a, ok) + gain(ok, b) - gain(a, b)
                k = int(gains.argmax())
                best = max(best, (float(gains[k]), int(ok[k])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(g))
    if len(cuts) > 2:
        for a, b in zip(cuts, cuts[1:]):
            out[a:b] = (G[b] - G[a]) / (H[b] - H[a] + penalty)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """The best cut of a pair's table into four quadrants: its gain and their values."""
    G, H = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))
    parts = []
    for S in (G, H):
        a, top, left, total = S[1:-1, 1:-1], S[1:-1, -1:], S[-1:, 1:-1], S[-1, -1]
        parts.append(np.stack([a, top - a, left - a, total - top - left + a]))
    gains = (parts[0] ** 2 / (parts[1] + penalty)).sum(0) - G[-1, -1] ** 2 / (H[-1, -1] + penalty)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    v = parts[0][:, i, j] / (parts[1][:, i, j] + penalty)
    out = np.empty_like(g, dtype=float)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = v
    return float(gains[i, j]), out


def fit_additive(
    x: np.ndarray,
    y: np.ndarray,
    bins: int = 32,
    rounds: int = 120,
    rate: float = 0.15,
    leaves: int = 3,
    n_pairs: int = 5,
    pair_rounds: int = 40,
    penalty: float = 2.0,
) -> AdditiveModel:
    """Boost shallow trees in cycles over the features, then over the pairs that help most."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    width = x.shape[1] if x.ndim == 2 else len(FEATURES)
    model = AdditiveModel(float(np.log(share / (1 - share))), [np.zeros(0)] * width, [np.zeros(1)] * width)
    if len(y) == 0 or y.min() == y.max():
        return model
    model.edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    b = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    out = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-out))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, n in enumerate(sizes):
            g, h = slopes()
            step = rate * _tree(np.bincount(b[:, j], g, n), np.bincount(b[:, j], h, n), leaves, penalty, 1.0)
            model.tables[j] += step
            out += step[b[:, j]]
    c = b // model.coarse
    side = [(n - 1) // model.coarse + 1 for n in sizes]

    def histograms(i: int, j: int) -> list[np.ndarray]:
        at = c[:, i] * side[j] + c[:, j]
        return [np.bincount(at, v, side[i] * side[j]).reshape(side[i], side[j]) for v in slopes()]

    able = [(i, j) for i, j in combinations(range(width), 2) if side[i] > 1 and side[j] > 1]
    best = sorted(able, key=lambda p: -_quadrants(*histograms(*p), penalty)[0])[:n_pairs]
    tables = {p: np.zeros((side[p[0]], side[p[1]])) for p in best}
    for _ in range(pair_rounds):
        for (i, j), table in tables.items():
            step = rate * _quadrants(*histograms(i, j), penalty)[1]
            table += step
            out += step[c[:, i], c[:, j]]
    model.pairs = [(i, j, t) for (i, j), t in tables.items()]
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 20_000,
) -> AdditiveModel:
    """Learn from about ``sample_rows`` labelled documents at most.

    Features are computed in Spark tasks; only those numbers, of a bounded
    sample, come to the driver.  Without labels every document scores 0.5.
    """
    ready(docs.sparkSession)

    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [np.asarray(text_features(t), np.float32) for t in batch["text"]]})

    rows = (
        labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows)
        .select("id", "text", "label")
        .mapInPandas(lambda it: (f.assign(id=b["id"]) for b in it for f in features([b])), "id long, label int, x array<float>")
        .toPandas()
        .sort_values(["id", "label"])  # the same sums whatever the order of the tasks
    )
    x = np.stack(rows["x"]).astype(float) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_additive(x, rows["label"].to_numpy(float))


def quality(text: Column | str, model: AdditiveModel) -> Column:
    """Probability of a good-quality label for a text column; null counts as empty text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.probability(np.array([text_features(t) for t in texts], float).astype(np.float32).astype(float)))

    return score(text)


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` for every row: one scan, no shuffle."""
    ready(docs.sparkSession)
    return docs.select(F.col(id_col), quality(F.col(text_col), model).alias("score"))
