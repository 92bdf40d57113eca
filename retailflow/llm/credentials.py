"""Find credentials in text with rules and a character network.

Three rules find what is a credential by its form: an assignment to a telling
name, an access key and a long hexadecimal number.  Every other long run of
characters that credentials are made of is a candidate.  A small convolutional
network reads each candidate with the text around it and finds those that look
like known findings.  It learns from labelled findings, by default those of the
rules, often without the text before them, so that it can tell a credential
that nothing announces.  All findings take part: tasks learn from most of them
and average what they learned; on the others the probabilities are calibrated
and the threshold is set so that the network misses few.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready, stored
from retailflow.llm.recurrent import SUMS, mean_change

#: Names of findings in their order; the last are those of the network alone.
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
ASSIGNED, ACCESS_LENGTH = 8, 16
#: Characters around a candidate that the network reads.
BEFORE, AFTER = 24, 8
#: Convolution width, filters and hidden units; longer texts are read in overlapping pieces.
WIDTH, FILTERS, HIDDEN, PIECE = 5, 32, 16, 1024
#: 0 pads; then each ASCII character and one for all others, once for the surroundings and once for the candidate.
CODES = 1 + 2 * 129
#: Findings that a task learns from in a round, and how many it goes through at least, repeats included.
TASK_ROWS, LEARNED_ROWS = 50_000, 100_000
#: Rounds after which the networks of all tasks are averaged.
ROUNDS = 4
#: Steps in which outputs are counted for the threshold, to a unit.
STEPS = 256
#: What the network learns.
WEIGHTS = ("filters", "filter_bias", "hidden", "hidden_bias", "out", "out_bias")

Span = tuple[int, int, int]


def rule_findings(text: str) -> list[Span]:
    """``(start, kind, end)`` of all that the rules find, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[Span]) -> list[tuple[int, int, bool]]:
    """``(start, end, known)`` of all runs of credential characters; known ones overlap a finding."""
    return [(m.start(), m.end(), any(a < m.end() and m.start() < b for a, _, b in known)) for m in _RUN.finditer(text)]


def encode(before: str, candidate: str, after: str) -> np.ndarray:
    """Codes of a candidate with its surroundings, padded for the convolution."""
    points = lambda s: np.minimum(np.frombuffer(s.encode("utf-32-le", "replace"), np.uint32), 128).astype(np.int16)
    pad = np.zeros(WIDTH - 1, np.int16)
    return np.concatenate([pad, points(before) + 1, points(candidate) + 130, points(after) + 1, pad])


@dataclass
class Network:
    """One convolution over characters, the maximum over all places, and two dense layers."""

    filters: np.ndarray  # width, code, filter
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    #: Calibration of the output, and the least probability that counts as a finding.
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def responses(self, codes: np.ndarray) -> np.ndarray:
        """Filter responses at each place of a padded matrix of codes; none of padding alone."""
        n = codes.shape[1] - WIDTH + 1
        x = self.filter_bias + sum(self.filters[k][codes[:, k : k + n]] for k in range(WIDTH))
        real = (codes > 0).cumsum(1)
        seen = real[:, WIDTH - 1 :] - np.pad(real, ((0, 0), (1, 0)))[:, :n]
        return np.maximum(x, 0, out=x) * (seen > 0)[:, :, None]

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """The output for each encoded candidate of any length."""
        if not texts:
            return np.zeros(0)
        pieces, owner = [], []
        for i, codes in enumerate(texts):
            for a in range(0, max(len(codes) - WIDTH + 1, 1), PIECE - WIDTH + 1):
                pieces.append(codes[a : a + PIECE])
                owner.append(i)
        pooled = np.zeros((len(texts), FILTERS), np.float32)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        for a in range(0, len(order), 256):
            part = order[a : a + 256]
            np.maximum.at(pooled, [owner[i] for i in part], self.responses(padded([pieces[i] for i in part])).max(1))
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return hidden @ self.out + self.out_bias

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(texts) + self.shift, -50, 50)))


def padded(texts: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(texts), max(map(len, texts))), np.int64)
    for row, codes in zip(out, texts):
        row[: len(codes)] = codes
    return out


def strongest(net: Network, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each filter to each text, and the codes that it read there."""
    lengths = np.array([len(x) for x in texts])
    best = np.zeros((len(texts), FILTERS), net.filters.dtype)
    codes_there = np.zeros((WIDTH, len(texts), FILTERS), np.int64)
    for a in range(0, max(int(lengths.max()) - WIDTH + 1, 1), PIECE - WIDTH + 1):
        at = np.flatnonzero(lengths >= a + WIDTH)
        codes = padded([texts[i][a : a + PIECE] for i in at])
        response = net.responses(codes)
        place = response.argmax(1)
        value = np.take_along_axis(response, place[:, None], 1)[:, 0]
        better = value > best[at]
        best[at] = np.where(better, value, best[at])
        for k in range(WIDTH):
            codes_there[k, at] = np.where(better, np.take_along_axis(codes, place + k, 1), codes_there[k, at])
    return best, codes_there


def gradients(net: Network, texts: Sequence[np.ndarray], label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy of a batch of encoded candidates."""
    pooled, codes = strongest(net, texts)
    hidden = np.maximum(pooled @ net.hidden + net.hidden_bias, 0)
    z = hidden @ net.out + net.out_bias
    dz = ((1 / (1 + np.exp(-np.clip(z, -50, 50))) - label) / len(label)).astype(np.float32)
    dh = dz[:, None] * net.out * (hidden > 0)
    dp = (dh @ net.hidden.T) * (pooled > 0)
    place = (np.arange(WIDTH)[:, None, None] * CODES + codes) * FILTERS + np.arange(FILTERS)
    filters = np.bincount(place.ravel(), np.broadcast_to(dp, place.shape).ravel(), net.filters.size)
    return {
        "filters": filters.reshape(net.filters.shape).astype(np.float32),
        "filter_bias": dp.sum(0),
        "hidden": pooled.T @ dh,
        "hidden_bias": dh.sum(0),
        "out": hidden.T @ dz,
        "out_bias": dz.sum(keepdims=True),
    }


def new_network(seed: int = 5) -> Network:
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: (rng.normal(size=shape) * scale).astype(np.float32)
    zeros = lambda n: np.zeros(n, np.float32)
    return Network(normal(0.2, WIDTH, CODES, FILTERS), zeros(FILTERS), normal(0.25, FILTERS, HIDDEN), zeros(HIDDEN), normal(0.25, HIDDEN), zeros(1))


def train_network(net: Network, texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.01, batch: int = 64) -> Network:
    """Learn from every text by Adam steps; in half of the batches without the
    text around the candidates.  Few texts are gone through several times, and
    known findings are repeated until they are a fifth of all."""
    net, rng = replace(net), np.random.default_rng(11)
    known, others = np.flatnonzero(labels > 0), np.flatnonzero(labels == 0)
    rows = np.r_[others, np.tile(known, max(1, len(others) // (4 * max(len(known), 1))))]
    lengths = np.array([len(x) for x in texts])
    passes = min(max(LEARNED_ROWS // len(rows), 1), 6)
    mean, square, step = {}, {}, 0
    for _ in range(passes):
        order = rng.permutation(rows)
        # Texts of like length share a batch, which is padded to the longest.
        order = np.concatenate([part[np.argsort(lengths[part], kind="stable")] for part in np.split(order, range(32 * batch, len(order), 32 * batch))])
        starts = rng.permutation(np.arange(0, len(order), batch))
        for a in starts:
            part = order[a : a + batch]
            found = [texts[i] for i in part]
            if step % 2:
                found = [np.where(x < 130, 0, x) for x in found]
            step += 1
            now = rate * (1 - 0.9 * step / (passes * len(starts)))
            for name, g in gradients(net, found, labels[part]).items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                square[name] = 0.99 * square.get(name, 0) + 0.01 * g * g
                change = now * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                setattr(net, name, (getattr(net, name) - change).astype(np.float32))
    return net


def calibrate(net: Network, z: np.ndarray, labels: np.ndarray, n: np.ndarray, recall: float) -> None:
    """Fit slope and shift on the outputs ``z`` for unseen findings, each of which
    occurs ``n`` times.  The threshold finds at least the share ``recall`` of them
    with as few false alarms as that allows, and lies halfway between the
    findings and the other candidates that it parts."""
    beta, x = np.array([1.0, 0.0]), np.stack([z, np.ones_like(z)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        # A prior around (1, 0) keeps the curve finite where the labels are fully apart.
        slope = x.T @ (n * (p - labels)) + (beta - [1, 0])
        beta -= np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + np.eye(2), slope)
    net.slope, net.shift = max(float(beta[0]), 1e-3), float(beta[1])
    z = net.slope * z + net.shift
    order = np.argsort(z)
    order = order[labels[order] > 0]
    if len(order):
        passed = np.cumsum(n[order])
        lowest = z[order[np.searchsorted(passed, int((1 - recall) * passed[-1]), "right")]]
        middle = (lowest + z[(labels == 0) & (z < lowest)].max(initial=lowest - 20)) / 2
        net.threshold = float(1 / (1 + np.exp(-np.clip(middle, -50, 50))))


def read_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, rules, candidates`` for every row: what the rules find, and all
    candidates with the text around them.  Null texts count as empty."""
    spark = docs.sparkSession
    ready(spark)
    kind = docs.schema[id_col].dataType.simpleString()

    def read(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                known = rule_findings(text)
                found = [
                    {"start": a, "end": b, "known": k, "before": text[max(0, a - BEFORE) : a], "secret": text[a:b], "after": text[b : b + AFTER]}
                    for a, b, k in candidates(text, known)
                ]
                rows.append(([{"start": a, "kind": k, "end": b} for a, k, b in known], found))
            yield pd.DataFrame(rows, columns=["rules", "candidates"]).assign(id=batch["id"].astype(object).where(batch["id"].notna(), None).to_numpy())

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        read,
        f"id {kind}, rules array<struct<start: int, kind: int, end: int>>, "
        "candidates array<struct<start: int, end: int, known: boolean, before: string, secret: string, after: string>>",
    )


def fit_network(findings: DataFrame, recall: float = 0.99, task_rows: int = TASK_ROWS) -> Network:
    """Learn from all ``before, secret, after, known`` rows.

    Equal rows are learned from once.  A quarter of the different ones sets the
    threshold, in which each counts as often as it occurs.  The others are dealt
    out to tasks of about ``task_rows`` rows, whose networks are averaged after each
    of up to ``ROUNDS`` rounds.  Without rows of both kinds the network finds nothing.
    """
    ready(findings.sparkSession)
    row = ["before", "secret", "after"]
    place = lambda name: F.pmod(F.xxhash64(F.lit(name), *row), F.lit(1 << 40)) / (1 << 40)
    # Findings with the same text around them fall into the same part.
    different = findings.groupBy(*row, "known").agg(F.count(F.lit(1)).alias("n")).withColumn("held", place("part") < 0.25)
    different = stored(different, "credential-findings")
    sizes = {r.known: r.n for r in different.where(~F.col("held")).groupBy("known").agg(F.count(F.lit(1)).alias("n")).collect()}
    net = new_network()
    if not (sizes.get(True) and sizes.get(False)):
        return net
    shares = -(-sum(sizes.values()) // task_rows)
    rounds = min(shares, ROUNDS)
    encoded = lambda batch: [encode(*x) for x in zip(batch["before"], batch["secret"], batch["after"])]
    schema = "n long, change binary"

    def add(batches):
        n, mean = mean_change(part for batch in batches for part in zip(batch["n"], batch["change"]))
        if n:
            yield pd.DataFrame({"n": [n], "change": [mean]})

    for i in range(rounds):
        now = net

        def learn(batches):
            texts, labels = [], []
            for batch in batches:
                texts += encoded(batch)
                labels += batch["known"].tolist()
            if texts:
                trained = train_network(now, texts, np.array(labels, np.float32))
                change = np.concatenate([(getattr(trained, k) - getattr(now, k)).ravel() for k in WEIGHTS]).astype(np.float16)
                yield pd.DataFrame({"n": [len(texts)], "change": [change.tobytes()]})

        learned = (
            different.where(~F.col("held") & (F.floor(place("round") * rounds) == i))
            .select(*row, "known")
            .repartition(-(-shares // rounds), *row)
            .sortWithinPartitions(*row, "known")
            .mapInPandas(learn, schema)
            .repartition(SUMS)
            .mapInPandas(add, schema)
        )
        n, mean = mean_change((r.n, r.change) for r in learned.collect())
        if n:
            old = [getattr(now, k) for k in WEIGHTS]
            parts = np.split(np.frombuffer(mean, np.float16), np.cumsum([v.size for v in old])[:-1])
            net = replace(now, **{k: v + part.reshape(v.shape) for k, v, part in zip(WEIGHTS, old, parts)})

    def judge(batches):
        for batch in batches:
            steps = np.round(np.clip(net.logits(encoded(batch)), -50, 50) * STEPS)
            yield pd.DataFrame({"z": steps.astype(int), "known": batch["known"], "n": batch["n"]})

    # How many findings have each output takes little space, however many there are.
    unseen = different.where("held").select(*row, "known", "n").mapInPandas(judge, "z int, known boolean, n long")
    unseen = unseen.groupBy("z", "known").agg(F.sum("n").alias("n")).toPandas().sort_values(["z", "known"])
    calibrate(net, unseen["z"].to_numpy(float) / STEPS, unseen["known"].to_numpy(float), unseen["n"].to_numpy(float), recall)
    return net


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", findings: DataFrame | None = None) -> DataFrame:
    """``<id_col>, findings`` for every row: an array of ``start, kind, end, score``
    in order, in characters, the end exclusive.

    ``findings`` are labelled ones to learn from (see :func:`fit_network`); by
    default those of the rules in these documents.  The findings of the rules
    always stay, with score 1.  Null and empty texts have none; repeated rows
    are read alike.
    """
    read = stored(read_candidates(docs, id_col, text_col), "credential-candidates")
    net = fit_network(findings if findings is not None else read.select(F.explode("candidates").alias("c")).select("c.*"))
    names = ["start", "kind", "end", "score"]

    @F.pandas_udf("array<struct<start: int, kind: string, end: int, score: double>>")
    def judge(rules: pd.Series, others: pd.Series) -> pd.Series:
        open_ = [[c for c in row if not c["known"]] for row in others]
        scores = iter(net.probabilities([encode(c["before"], c["secret"], c["after"]) for row in open_ for c in row]))
        out = []
        for known, row in zip(rules, open_):
            found = [(r["start"], r["kind"], r["end"], 1.0) for r in known]
            found += [(c["start"], 3, c["end"], p) for c, p in zip(row, scores) if p >= net.threshold]
            out.append([dict(zip(names, (a, KINDS[k], b, float(p)))) for a, k, b, p in sorted(found)])
        return pd.Series(out, dtype=object)

    return read.select(F.col("id").alias(id_col), judge("rules", "candidates").alias("findings"))
