"""Score documents with a gated recurrent language model.

The most frequent words have outputs of their own, found in two steps: their
class, then the word within it.  All other words fall into classes by their
ending; within those they have the share that their count gives them.  Both the
counts and the network learn from every training document.  The documents are
dealt out to tasks, more of them for more text, whose weights are averaged
after each round.  Scoring carries the hidden state from window to window, so a
document is scored as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready, stored

HIDDEN = 32
#: Words with an output of their own: WORD_CLASSES classes of CLASS_WORDS; and classes of the others.
WORD_CLASSES, CLASS_WORDS, TAIL_CLASSES = 64, 32, 64
WORDS = WORD_CLASSES * CLASS_WORDS
#: Words whose counts go to every task; those of the others are joined.
FREQUENT = 100_000
WINDOW = 32
#: Tokens that a task learns from in a round, and the rows they are laid out in.
TASK_TOKENS, WIDTH = 1_000_000, 128
#: Tokens whose class outputs are worked out at a time, so that they stay in the cache.
BLOCK = 512
#: Steps whose slopes are worked out at a time, for the same reason.
STEPS = 4
#: Tasks that add up the weights of all others, so few reach the driver.
SUMS = 16
#: The token after the last word. It holds a space, so no word equals it.
END = b" "


def split(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def tail_class(word: bytes) -> int:
    """The class of a word without an output of its own, from its last bytes."""
    return (int.from_bytes(word[-3:], "little") * 2654435761 >> 20) % TAIL_CLASSES


def _bounded(weights: np.ndarray, bias: np.ndarray) -> bool:
    """Whether no output can leave the range of exponentials, as states lie between -1 and 1."""
    return bool((np.abs(weights).sum(-2) + np.abs(bias)).max() < 80)


def _exponentials(x: np.ndarray, at: np.ndarray, bounded: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The log softmax of one entry in each row, and the sums of the
    exponentials that ``x`` turns into.  Outputs known to be ``bounded`` need no look."""
    if not bounded and not -80 < x.min(initial=0) <= x.max(initial=0) < 80:  # else no exponential overflows or vanishes
        x -= x.max(1)[:, None]
    chosen = x[np.arange(len(x)), at]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    return chosen - np.log(total), total


def tail_classes(words: list[bytes]) -> np.ndarray:
    """:func:`tail_class` of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"\0\0" + b"".join(words), np.uint8)
    last = np.cumsum(lengths) + 1
    endings = letters[last - 2] | letters[last - 1].astype(np.int64) << 8 | letters[last].astype(np.int64) << 16
    # A word of one or two bytes has no part in those before it.
    endings >>= 8 * np.maximum(3 - lengths, 0)
    return (endings * 2654435761 >> 20) % TAIL_CLASSES


class _Numbers(dict):
    """The number of every word: its own, or that of its class."""

    def of(self, words: list[bytes]) -> np.ndarray:
        numbers = np.fromiter(map(self.get, words, repeat(-1)), np.int16, len(words))
        other = np.flatnonzero(numbers < 0)
        numbers[other] = WORDS + tail_classes([words[i] for i in other.tolist()])
        return numbers


def keep_memory() -> None:
    """Freeing one large array makes the C library keep what is freed later.
    It would else return the arrays of each step and fault in new ones."""
    np.empty(1 << 24, np.uint8)


def new_weights(word_share: np.ndarray, tail_share: np.ndarray) -> dict[str, np.ndarray]:
    """Weights whose outputs are the shares of the words before any training."""
    rng = np.random.default_rng(7)
    normal = lambda *shape: (rng.normal(size=shape) * 0.08).astype(np.float32)
    # The weights of both sigmoids give their negative input, whose exponential is what they need.
    by_gate = lambda x: x.reshape(len(x), 3, HIDDEN).swapaxes(0, 1) * np.array([-1, -1, 1], np.float32)[:, None, None]
    words = np.maximum(word_share, 1e-9).reshape(WORD_CLASSES, CLASS_WORDS)
    classes = np.r_[words.sum(1), np.maximum(tail_share, 1e-9)]
    return {
        "input": by_gate(normal(WORDS + TAIL_CLASSES + 1, 3 * HIDDEN)),
        "hidden": by_gate(normal(HIDDEN, 3 * HIDDEN) * 2),
        "class": normal(HIDDEN, WORD_CLASSES + TAIL_CLASSES) * 0.1,
        "class_bias": np.log(classes / classes.sum()).astype(np.float32),
        "word": normal(WORD_CLASSES, HIDDEN, CLASS_WORDS) * 0.1,
        "word_bias": np.log(words / words.sum(1, keepdims=True)).astype(np.float32),
    }


def _forward(w: dict, ids: np.ndarray, h: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Hidden states (time, text, unit) after each of the input ``ids`` (time,
    text), and with ``keep`` the gates and what the way back needs of each step.

    Gates are (gate, time, text, unit), so that each is one piece of memory.
    """
    gates = np.take(w["input"], ids.ravel(), 1).reshape(3, *ids.shape, HIDDEN)
    states = np.empty((len(ids), *h.shape), h.dtype)
    from_h = np.empty((len(ids) if keep else 1, 3, *h.shape), h.dtype)
    for t in range(len(ids)):
        b = np.matmul(h, w["hidden"], out=from_h[t if keep else 0])
        both, new = gates[:2, t], gates[2, t]
        both += b[:2]
        np.exp(both, out=both)
        both += 1
        np.reciprocal(both, out=both)
        now = np.multiply(both[1], b[2], out=states[t])
        new += now
        np.tanh(new, out=new)
        np.subtract(h, new, out=now)
        now *= both[0]
        now += new
        h = now
    return states, (gates, from_h[:, 2])


def gradients(w: dict, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray, real: np.ndarray, g: dict | None = None) -> tuple[float, dict, np.ndarray]:
    """Loss per token, its gradients through one window, and the last state.

    ``inputs`` and ``targets`` are (time, text); targets below ``WORDS`` are
    words, above them classes of other words.  ``real`` marks tokens that count.
    The gradients are written to ``g`` if given.
    """
    k = HIDDEN
    states, (gates, from_h) = _forward(w, inputs, h, keep=True)
    flat, y, m = states.reshape(-1, k), targets.ravel(), real.ravel().astype(h.dtype)
    total = max(float(m.sum()), 1.0)
    g = g or {name: np.empty_like(v) for name, v in w.items()}
    for v in g.values():
        v.fill(0)
    classes = np.where(y < WORDS, y // CLASS_WORDS, y - WORDS + WORD_CLASSES)
    loss, back = 0.0, np.empty_like(flat)
    bounded = _bounded(w["class"], w["class_bias"])
    to_state = np.ascontiguousarray(w["class"].T)
    for a in range(0, len(y), BLOCK):
        part = slice(a, a + BLOCK)
        d = flat[part] @ w["class"]
        d += w["class_bias"]
        logp, sums = _exponentials(d, classes[part], bounded)
        loss -= logp @ m[part]
        # Each row of the slopes is ``d`` times its share, which goes to the narrower factors.
        d[np.arange(len(d)), classes[part]] -= sums
        share = m[part] / (total * sums)
        g["class"] += (flat[part] * share[:, None]).T @ d
        g["class_bias"] += share @ d
        np.matmul(d, to_state, out=back[part])
        back[part] *= share[:, None]
    at, parts = _by_class(classes, (y < WORDS) & (m > 0))
    if len(at):
        states_at = flat[at]
        d = _word_outputs(w, states_at, parts)
        word = y[at] % CLASS_WORDS
        logp, sums = _exponentials(d, word, _bounded(w["word"], w["word_bias"]))
        loss -= logp.sum()
        d /= (total * sums)[:, None]
        d[np.arange(len(at)), word] -= 1 / total
        back_at = np.empty_like(states_at)
        g["word_bias"][[c for c, _ in parts]] = np.add.reduceat(d, [part.start for _, part in parts])
        for c, part in parts:
            np.matmul(states_at[part].T, d[part], out=g["word"][c])
            np.matmul(d[part], w["word"][c].T, out=back_at[part])
        back[at] += back_at
    back = back.reshape(states.shape)

    # What a change of the state does to each gate's input, for a few steps at a time, which stay in the cache.
    before = np.concatenate([h[None], states[:-1]])
    slopes, to_new = np.empty_like(gates), np.empty_like(states)
    for a in range(0, len(inputs), STEPS):
        part = slice(a, a + STEPS)
        (z, r, new), (to_z, to_r, by_r), change = gates[:, part], slopes[:, part], to_new[part]
        left = 1 - z
        np.multiply(new, new, out=change)
        np.subtract(1, change, out=change)
        change *= left
        np.subtract(new, before[part], out=to_z)
        left *= z
        to_z *= left
        np.multiply(change, r, out=by_r)
        np.subtract(r, 1, out=to_r)
        to_r *= by_r
        to_r *= from_h[part]
    dh, by_gate = np.zeros_like(h), np.empty((3, *h.shape), h.dtype)
    to_h = np.ascontiguousarray(w["hidden"].swapaxes(1, 2))
    for t in range(len(inputs) - 1, -1, -1):
        dh += back[t]
        slopes[:, t] *= dh
        back[t] = dh
        dh *= gates[0, t]
        for x in np.matmul(slopes[:, t], to_h, out=by_gate):
            dh += x
    np.matmul(before.reshape(-1, k).T, slopes.reshape(3, -1, k), out=g["hidden"])
    np.multiply(back, to_new, out=slopes[2])
    _add_rows(g["input"], inputs.ravel(), slopes.reshape(3, -1, k))
    return float(loss) / total, g, states[-1]


def _add_rows(out: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Add each gate's rows to those of their ids."""
    order = np.argsort(ids.astype(np.int16), kind="stable")
    rows = np.take(rows, order, 1)
    counts = np.bincount(ids, minlength=out.shape[1])
    starts = np.cumsum(counts) - counts
    found = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    often = np.count_nonzero(counts > 16)
    for i in found[:often].tolist():
        out[:, i] += rows[:, starts[i] : starts[i] + counts[i]].sum(1)
    # The others take one row each at a time; those with more rows come first.
    found = found[often:]
    sums = np.take(rows, starts[found], 1)
    for nth in range(1, 16):
        more = starts[found[: np.count_nonzero(counts[found] > nth)]]
        sums[:, : len(more)] += np.take(rows, more + nth, 1)
    out[:, found] += sums


def _by_class(classes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Positions of the wanted tokens in the order of their classes, and the part of each class."""
    at = np.flatnonzero(wanted)
    at = at[np.argsort(classes[at].astype(np.int16), kind="stable")]
    ends = np.cumsum(np.bincount(classes[at], minlength=WORD_CLASSES)).tolist()
    return at, [(c, slice(a, b)) for c, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]


def _word_outputs(w: dict, states: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    """The outputs of the words of each state's class."""
    out = np.empty((len(states), CLASS_WORDS), states.dtype)
    for c, part in parts:
        np.matmul(states[part], w["word"][c], out=out[part])
    out += np.repeat(w["word_bias"][[c for c, _ in parts]], [part.stop - part.start for _, part in parts], 0)
    return out


def train(w: dict, texts: list[np.ndarray], rate: float = 0.01, width: int = WIDTH) -> dict:
    """One pass of truncated backpropagation over texts laid end to end in
    ``width`` rows, or down to 8 where a short text would make fewer than 64 steps."""
    # All weights lie in one array, and so do their gradients and both means.
    now, g, mean, square, spare = np.zeros((5, sum(v.size for v in w.values())), np.float32)
    np.concatenate([v.ravel() for v in w.values()], out=now)
    w, by_name = _named(now, w), _named(g, w)
    line = np.concatenate(texts)
    width = min(width, max(8, len(line) // (64 * WINDOW)))
    steps = -(-len(line) // width)
    line = np.resize(line, steps * width).reshape(width, steps).T
    inputs = np.vstack([np.full((1, width), WORDS + TAIL_CLASSES, line.dtype), line[:-1]])
    h = np.zeros((width, HIDDEN), np.float32)
    for i, a in enumerate(range(0, steps, WINDOW), 1):
        part = slice(a, a + WINDOW)
        _, _, h = gradients(w, inputs[part], line[part], h, np.ones_like(line[part], bool), by_name)
        g *= min(1.0, 1.0 / max(float(g @ g) ** 0.5, 1e-9))
        mean *= 0.9
        mean += np.multiply(g, 0.1, out=spare)
        g *= g
        g *= 0.01
        square *= 0.99
        square += g
        # The step is that of Adam, with its corrections taken out of the arrays.
        late = (1 - 0.99**i) ** 0.5
        np.sqrt(square, out=spare)
        spare += 1e-7 * late
        np.divide(mean, spare, out=spare)
        spare *= rate * min(1.0, i / 20) * (1 - 0.9 * a / steps) * late / (1 - 0.9**i)
        now -= spare
    return w


def _named(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Views of the parts of ``flat`` with the names and shapes of ``like``."""
    parts = np.split(flat, np.cumsum([v.size for v in like.values()])[:-1])
    return {k: part.reshape(v.shape) for (k, v), part in zip(like.items(), parts)}


def mean_change(parts: Iterable[tuple[int, bytes]]) -> tuple[int, bytes]:
    """All tokens and the mean change of ``(tokens, change)``, each counting by its tokens."""
    total, mean = 0, np.zeros(1)
    for n, change in parts:
        total += n
        mean = mean + (np.frombuffer(change, np.float16) - mean) * (n / total)
    return total, mean.astype(np.float16).tobytes()


def log_likelihoods(w: dict, texts: list[np.ndarray], width: int = 256) -> np.ndarray:
    """Natural log probability of each text's targets, all of a text's windows in a row."""
    out = np.zeros(len(texts))
    bounded = _bounded(w["class"], w["class_bias"]) and _bounded(w["word"], w["word_bias"])
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    for a in range(0, len(order), width):
        group = order[a : a + width]
        lengths = np.array([len(texts[i]) for i in group])
        h = np.zeros((len(group), HIDDEN), np.float32)
        last = np.full(len(group), WORDS + TAIL_CLASSES)
        for start in range(0, int(lengths.max(initial=0)), WINDOW):
            n = int((lengths > start).sum())  # the longest come first
            span = min(WINDOW, int(lengths[0]) - start)
            y = np.zeros((n, span), np.int64)
            for row, i in zip(y, group):
                part = texts[i][start : start + span]
                row[: len(part)] = part
            y = y.T
            states, _ = _forward(w, np.vstack([last[None, :n], y[:-1]]), h[:n])
            h, last = states[-1], y[-1]
            real = np.flatnonzero(np.arange(span)[:, None] + start < lengths[:n])
            flat, y = states.reshape(-1, HIDDEN)[real], y.ravel()[real]
            classes = np.where(y < WORDS, y // CLASS_WORDS, y - WORDS + WORD_CLASSES)
            logp = np.empty(len(y))
            for b in range(0, len(y), BLOCK):
                part = slice(b, b + BLOCK)
                outputs = flat[part] @ w["class"]
                outputs += w["class_bias"]
                logp[part] = _exponentials(outputs, classes[part], bounded)[0]
            at, parts = _by_class(classes, y < WORDS)
            if len(at):
                logp[at] += _exponentials(_word_outputs(w, flat[at], parts), y[at] % CLASS_WORDS, bounded)[0]
            out[group[:n]] += np.bincount(real % n, logp, n)
    return out


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, tail, c``: how often each token occurs in all documents."""

    def count(batches):
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(split(text))
            yield pd.DataFrame({"word": list(counts), "tail": tail_classes(list(counts)), "c": list(counts.values())})

    return (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(count, "word binary, tail int, c long")
        .groupBy("word", "tail")
        .agg(F.sum("c").alias("c"))
    )


def learn_weights(weights: dict, texts: DataFrame, number: dict[bytes, int], tasks: int, rounds: int) -> dict:
    """The weights after every row of ``id, text`` was learned from once: each
    round deals its share of the rows out to ``tasks`` and averages what they learned."""
    row = [F.col("id"), F.col("text")]
    schema = "n long, change binary"

    def add(batches):
        n, mean = mean_change(part for batch in batches for part in zip(batch["n"], batch["change"]))
        if n:
            yield pd.DataFrame({"n": [n], "change": [mean]})

    for i in range(rounds):
        now = weights

        def learn(batches):
            keep_memory()
            numbers = _Numbers(number)
            lines = [numbers.of(split(text)) for batch in batches for text in batch["text"]]
            if lines:
                trained = train(now, lines)
                # Changes are small, so half precision is enough for them.
                change = np.concatenate([(trained[k] - v).ravel() for k, v in now.items()]).astype(np.float16)
                yield pd.DataFrame({"n": [sum(map(len, lines))], "change": [change.tobytes()]})

        learned = (
            texts.where(F.pmod(F.xxhash64(F.lit("round"), *row), F.lit(rounds)) == i)
            .repartition(tasks, *row)
            .sortWithinPartitions(F.xxhash64(F.lit("order"), *row), "id")
            .mapInPandas(learn, schema)
            .repartition(SUMS)
            .mapInPandas(add, schema)
        )
        n, mean = mean_change((r.n, r.change) for r in learned.collect())
        if n:
            ends = np.cumsum([v.size for v in now.values()])[:-1]
            weights = {k: v + part.reshape(v.shape) for (k, v), part in zip(now.items(), np.split(np.frombuffer(mean, np.float16), ends))}
    return weights


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    task_tokens: int = TASK_TOKENS,
    rounds: int = 2,
) -> DataFrame:
    """``<id_col>, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``base_score`` is the log10 probability by counts alone with one added to
    each, ``score`` that of the recurrent model.  Null texts count as empty and
    have the end as their only token.  Without training texts both scores are 0.
    """
    spark = docs.sparkSession
    ready(spark)
    counts = stored(word_counts(training, text_col), "word-counts")
    # How many words have each count says from which count on words are frequent.
    steps = counts.groupBy("c").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("c")).limit(FREQUENT).collect()
    least, n = 1 << 62, 0
    for r in steps:
        if n + r.n > FREQUENT:
            break
        least, n = r.c, n + r.n
    frequent = counts.where(F.col("c") >= least).toPandas().sort_values(["c", "word"], ascending=[False, True])
    own = frequent["word"][:WORDS].tolist()
    totals = counts.agg(F.sum("c"), F.count(F.lit(1))).first()
    tokens, distinct = int(totals[0] or 0), int(totals[1])
    tails = np.zeros((TAIL_CLASSES, 2))
    for r in counts.groupBy("tail").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("n")).collect():
        tails[r.tail] = r.c, r.n
    for word, tail, c in zip(own, frequent["tail"], frequent["c"]):
        tails[tail] -= c, 1
    share = np.zeros(WORDS)
    share[: len(own)] = frequent["c"][:WORDS]
    weights = new_weights(share / max(tokens, 1), tails[:, 0] / max(tokens, 1))
    number = {w: i for i, w in enumerate(own)}

    if tokens:
        texts = training.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        weights = learn_weights(weights, texts, number, -(-tokens // (task_tokens * rounds)), rounds)

    known = spark.sparkContext.broadcast((frequent["word"].tolist(), frequent["tail"].to_numpy(np.int16), np.log10(frequent["c"].to_numpy() + 1.0)))
    log_tail = np.log10(tails.sum(1) + 1)
    state: dict[str, dict] = {}

    def score(batches):
        keep_memory()
        words, tail, log_c = known.value
        place = state.get("place") or state.setdefault("place", {w: i for i, w in enumerate(words)})
        target = np.r_[np.arange(min(len(words), WORDS)), tail[WORDS:] + WORDS].astype(np.int64)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for a in range(0, len(batch), 2048):
                part = batch[a : a + 2048]
                texts, rows = [], []
                for doc, text in zip(part["id"].astype(object), part["text"]):
                    found = split(text)
                    at = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                    new = np.flatnonzero(at < 0)
                    rare = [found[i] for i in new.tolist()]
                    y = target[at] if len(target) else np.zeros(len(at), np.int64)
                    y[new] = WORDS + tail_classes(rare)
                    texts.append(y)
                    own_c = log_c[at[at >= 0]].sum()
                    other = y[y >= WORDS] - WORDS
                    # Other words have their class from the network and their share of it from their count.
                    rows.append([row, None if pd.isna(doc) else doc, len(found), len(found) - len(rare), own_c, log_c[at[at >= WORDS]].sum() - log_tail[other].sum(), rare])
                    row += 1
                for r, z in zip(rows, log_likelihoods(weights, texts) / np.log(10)):
                    r[5] += z
                out = pd.DataFrame(rows, columns=["row", id_col, "n_tokens", "n_known", "counted", "model", "rare"])
                yield out.astype({id_col: object})

    kind = docs.schema[id_col].dataType.simpleString()
    first = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
            score, f"row long, `{id_col}` {kind}, n_tokens long, n_known long, counted double, model double, rare array<binary>"
        ),
        "document-scores",
    )
    rest = (
        first.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("c") < least), "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("c") + 1.0)).alias("log_c"))
    )
    log_c = F.coalesce("log_c", F.lit(0.0))
    return first.drop("rare").join(rest, "row", "left").select(
        id_col,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + log_c - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("model") + log_c if tokens else F.lit(0.0)).alias("score"),
    )
