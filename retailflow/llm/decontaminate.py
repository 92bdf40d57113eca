"""Find benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, names and units turn into typed
placeholders.  A second template keeps names as words in lower case, so that
copies in another letter case are found too.  The hashed windows of documents
are joined with those of the questions, and where a text shares a window its
match with the question is measured.  Placeholders must be filled consistently:
one value of the question always becomes the same value in the document.  Where
they are not, the longest parts that are count.  Questions without a window
that means something are searched for word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready, stored

#: Template tokens in a window; at least LITERAL of them must be plain words.
WINDOW, LITERAL = 8, 3
#: Windows of documents that no question can have are dropped by a table of 2**FILTER_BITS bits.
FILTER_BITS = 24
#: Questions that a document is compared with in one task.
QUESTIONS = 1_000
#: A match is a leak from so many tokens on, or from this share of the question.
LEAST_TOKENS, LEAST_SHARE = 13, 0.5
#: Tokens whose hashes a worker remembers from text to text.
CACHE = 500_000
#: Tokens of documents that are looked up at a time, and what stands between two texts.
TOKENS, GAP = 8_192, "\n"

TOKEN = re.compile(r"\d[\d.,:/]*|[^\W\d_]+")
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t oz lb lbs gram grams ton tons ml l litre litres liter liters "
    "gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros pound pounds percent degree degrees mph kmh watt watts volt volts".split()
)
NUMBER, NAME, UNIT = (np.uint64(xxhash.xxh3_64_intdigest(x)) for x in (b"<number>", b"<name>", b"<unit>"))
_MIX = np.uint64(0x9E3779B97F4A7C15)


#: Rows of hashes: with names as placeholders, with names as words, and every token by its value.
NAMELESS, FOLDED, EXACT = range(3)


class _Hashes(dict):
    """The place of each token in a table of its hashes; case counts only where it marks a name."""

    rows = np.zeros((3, 1024), np.uint64)

    def __missing__(self, token: str) -> int:
        at = len(self)
        if at == self.rows.shape[1]:
            self.rows = np.hstack([self.rows, np.zeros_like(self.rows)])
        value = np.uint64(xxhash.xxh3_64_intdigest(token.lower().encode()))
        folded = NUMBER if token[0].isdigit() else value
        self.rows[:, at] = NAME if token[0].isupper() else folded, folded, value
        self[token] = at
        return at

    def of(self, tokens: list[str]) -> np.ndarray:
        if len(self) > CACHE:
            self.clear()
        at = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        return self.rows[:, at]


_HASHES = _Hashes()
_UNIT_HASHES = np.array(sorted(xxhash.xxh3_64_intdigest(u.encode()) for u in UNITS), np.uint64)


def templates(tokens: list[str]) -> np.ndarray:
    """Hashes of each token in all three forms; a word for a unit counts as one after a number."""
    found = _HASHES.of(tokens)
    for kinds in found[:EXACT]:
        after = np.flatnonzero(kinds[:-1] == NUMBER) + 1
        kinds[after[np.isin(kinds[after], _UNIT_HASHES)]] = UNIT
    return found


def window_hashes(kinds: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Hashes of all windows."""
    n = max(0, len(kinds) - size + 1)
    value = np.zeros(n, np.uint64)
    spare = np.empty_like(value)
    for k in range(size):
        value ^= np.right_shift(value, np.uint64(29), out=spare)
        value *= _MIX
        value += kinds[k : k + n]
    return value


def windows(kinds: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows, and which of them hold enough plain words to mean something."""
    value = window_hashes(kinds, size)
    n = len(value)
    if not n:
        return value, np.zeros(0, bool)
    plain = np.r_[0, np.cumsum((kinds != NUMBER) & (kinds != NAME) & (kinds != UNIT))]
    return value, plain[size:] - plain[:n] >= min(LITERAL, size)


def question_windows(found: np.ndarray) -> tuple[np.ndarray, int]:
    """The hashes under which a question is looked up.  Without a window that
    means something that is its first exact one, whose size comes second."""
    hashes = [value[plain] for value, plain in (windows(kinds) for kinds in found[:EXACT])]
    size = min(WINDOW, found.shape[1])
    if size and not any(map(len, hashes)):
        return windows(found[EXACT], size)[0][:1], size
    return np.unique(np.concatenate(hashes)), 0


def consistent_parts(question: list[str], document: list[str], kinds: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the longest parts in which each placeholder value maps to one value throughout."""
    parts, start = [], 0
    last: dict[str, tuple[str, int, int]] = {}  # its value in the document, where last, and where last another
    for i in np.flatnonzero((kinds == NUMBER) | (kinds == NAME) | (kinds == UNIT)).tolist():
        value, at, other = last.get(question[i], (document[i], -1, -1))
        if value != document[i]:
            other = at
        last[question[i]] = document[i], i, other
        if other >= start:
            parts.append((start, i))
            start = other + 1
    return [*parts, (start, len(question))]


def known_windows(texts: Iterable[str], table: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """The distinct window hashes of each text that ``table`` has: those of
    both templates, and of exact tokens in windows of ``sizes``.

    Texts are laid end to end, as most are too short to be worked on alone.
    """
    out, tokens, ends = [], [], []
    mask = np.uint64(len(table) - 1)

    def look_up():
        found = templates(tokens)
        hits = []
        for kinds, size in [*((x, WINDOW) for x in found[:EXACT]), *((found[EXACT], n) for n in sizes)]:
            hashes = window_hashes(kinds, size)
            at = np.flatnonzero(table[hashes & mask])
            owner = np.searchsorted(ends, at, "right")
            whole = at + size <= np.array(ends)[owner] - 1  # the last token of each is the gap to the next text
            hits.append((owner[whole], hashes[at[whole]]))
        owner, hashes = (np.concatenate(x) for x in zip(*hits))
        order = np.argsort(owner, kind="stable")
        out.extend(map(np.unique, np.split(hashes[order], np.cumsum(np.bincount(owner, minlength=len(ends)))[:-1])))
        tokens.clear()
        ends.clear()

    for text in texts:
        tokens += TOKEN.findall(text)
        tokens.append(GAP)
        ends.append(len(tokens))
        if len(tokens) > TOKENS:
            look_up()
    if tokens:
        look_up()
    return out


class Question:
    """A question ready to be compared with documents."""

    def __init__(self, text: str):
        tokens = TOKEN.findall(text)
        self.tokens = [t.lower() for t in tokens]
        self.found = templates(tokens)
        _, self.exact = question_windows(self.found)

    def best_match(self, tokens: list[str], found: np.ndarray, least_tokens: int, least_share: float) -> tuple | None:
        """``(tokens, share, changed, place)`` of the longest match in a document, or None.
        ``tokens`` are in lower case, ``found`` their hashes."""
        if self.exact:
            return next(self._copies(tokens, found), None)
        parts = [x for form in (NAMELESS, FOLDED) for x in self._parts(tokens, found[form], self.found[form], least_tokens, least_share)]
        return max(parts, key=lambda x: (x[0], -x[2], -x[3]), default=None)

    def _copies(self, tokens: list[str], found: np.ndarray):
        hashes, _ = windows(found[EXACT], self.exact)
        first, _ = windows(self.found[EXACT], self.exact)
        for j in np.flatnonzero(hashes == first[0]).tolist():
            if tokens[j : j + len(self.tokens)] == self.tokens:
                yield len(self.tokens), 1.0, 0, j

    def _parts(self, tokens: list[str], kinds: np.ndarray, of: np.ndarray, least_tokens: int, least_share: float):
        """All consistent matches in one form that are long enough."""
        (here_hash, _), (hashes, plain) = windows(kinds), windows(of)
        places = np.flatnonzero(plain)
        places = places[np.argsort(hashes[places], kind="stable")]
        low, high = (np.searchsorted(hashes[places], here_hash, side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        if not len(at):
            return
        n = (high - low)[at]
        here = np.repeat(at, n)
        there = places[np.repeat(low[at] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())]
        # Windows at the same shift follow each other.
        order = np.lexsort((here, here - there))
        here, there = here[order], there[order]
        starts = np.flatnonzero(np.r_[True, (np.diff(here - there) != 0) | (np.diff(here) > WINDOW)])
        ends = np.r_[starts[1:], len(here)] - 1
        question = self.tokens
        for a, b in zip(starts.tolist(), ends.tolist()):
            i, j, length = int(there[a]), int(here[a]), int(here[b] - here[a]) + WINDOW
            while i and j and of[i - 1] == kinds[j - 1]:  # windows of placeholders only are not looked up
                i, j, length = i - 1, j - 1, length + 1
            while i + length < len(question) and j + length < len(tokens) and of[i + length] == kinds[j + length]:
                length += 1
            if length < least_tokens and length / len(question) < least_share:
                continue
            for start, end in consistent_parts(question[i : i + length], tokens[j : j + length], kinds[j : j + length]):
                n, q, d = end - start, i + start, j + start
                # A part needs a plain window of its own.
                first = a + int(np.searchsorted(here[a : b + 1], d))
                if first > b or here[first] + WINDOW > d + n or (n < least_tokens and n / len(question) < least_share):
                    continue
                yield n, n / len(question), sum(x != y for x, y in zip(question[q : q + n], tokens[d : d + n])), d


def _questions(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item, text, hashes, exact`` for each distinct question with an id and a text."""

    def run(batches):
        for batch in batches:
            found = [question_windows(templates(TOKEN.findall(text))) for text in batch["text"]]
            yield batch.assign(hashes=[x.view(np.int64) for x, _ in found], exact=[size for _, size in found])

    rows = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).dropna().distinct()
    return stored(rows.mapInPandas(run, "item long, text string, hashes array<long>, exact int"), "questions")


def _matches(texts: DataFrame, benchmark: DataFrame, item_col: str, text_col: str, least_tokens: int, least_share: float) -> DataFrame:
    """``digest, item_id, matched_tokens, matched_share, changed_slots, start, end``
    for a ``text`` column; ``digest`` is the MD5 of the text."""
    questions = _questions(benchmark, item_col, text_col)
    sizes = sorted(r.exact for r in questions.where("exact > 0").select("exact").distinct().collect())
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def fill(batches):
        table = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            for hashes in batch["hashes"]:
                table[np.asarray(hashes, np.int64).view(np.uint64) & mask] = True
        yield pd.DataFrame({"bits": [np.packbits(table).tobytes()]})

    # A few tables of fixed size, whatever the size of the benchmark.
    parts = [np.frombuffer(r.bits, np.uint8) for r in questions.select("hashes").coalesce(8).mapInPandas(fill, "bits binary").collect()]
    held = texts.sparkSession.sparkContext.broadcast(np.bitwise_or.reduce(parts) if parts else np.zeros((1 << FILTER_BITS) // 8, np.uint8))

    def look_up(batches):
        table = np.unpackbits(held.value).astype(bool)
        for batch in batches:
            kept = [x.view(np.int64) for x in known_windows(batch["text"], table, sizes)]
            batch["hashes"] = kept
            yield batch[[len(x) > 0 for x in kept]]

    open_ = stored(texts.select("text").dropna().mapInPandas(look_up, "text string, hashes array<long>").select(F.md5("text").alias("digest"), "text", "hashes"), "open-texts")
    # Equal texts are compared once.
    open_ = open_.groupBy("digest").agg(F.min(F.struct("text", "hashes")).alias("t")).select("digest", "t.*")
    blocks = max(1, -(-questions.count() // QUESTIONS))
    block = F.pmod(F.xxhash64("item", "question"), F.lit(blocks)).alias("block")
    asked = questions.withColumnRenamed("text", "question").select("item", "question", F.explode("hashes").alias("hash"))
    shared = (
        open_.select("digest", F.explode("hashes").alias("hash"))
        .join(asked, "hash")
        .select("digest", "item", "question")
        .distinct()
        .groupBy("digest", block)
        .agg(F.collect_list(F.struct("item", "question")).alias("questions"))
    )
    names = ["digest", "item_id", "matched_tokens", "matched_share", "changed_slots", "start", "end"]

    def compare(batches):
        ready_made: dict[str, Question] = {}
        for batch in batches:
            rows = []
            for digest, text, questions in zip(batch["digest"], batch["text"], batch["questions"]):
                tokens = TOKEN.findall(text)
                found, lower = templates(tokens), [t.lower() for t in tokens]
                spans = None
                for item, question in ((q["item"], q["question"]) for q in questions):
                    if len(ready_made) > QUESTIONS:
                        ready_made.clear()
                    known = ready_made.get(question) or ready_made.setdefault(question, Question(question))
                    if best := known.best_match(lower, found, least_tokens, least_share):
                        spans = spans or [m.span() for m in TOKEN.finditer(text)]
                        rows.append((digest, item, *best[:3], spans[best[3]][0], spans[best[3] + best[0] - 1][1]))
            yield pd.DataFrame(rows, columns=names)

    schema = "digest string, item_id long, matched_tokens int, matched_share double, changed_slots int, start int, end int"
    found = open_.select("digest", "text").join(shared, "digest").select("digest", "text", "questions").mapInPandas(compare, schema)
    # An item with several texts counts by its best match.
    best = F.max_by(F.struct(*names[2:]), F.struct("matched_tokens", "matched_share", -F.col("start")))
    return stored(found.groupBy("digest", "item_id").agg(best.alias("m")).select("digest", "item_id", "m.*"), "contaminated-texts")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least_tokens: int = LEAST_TOKENS,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """``<id_col>, item_id, matched_tokens, matched_share, changed_slots, start, end``:
    each document with each question it holds at least ``least_share`` or
    ``least_tokens`` tokens of, and where.

    The windows of documents and questions are joined by hash, whatever the size
    of either table.  Letter case doesn't matter.  Null texts match nothing.
    Questions of fewer than ``WINDOW`` tokens, or of hardly any plain words,
    match only where all their tokens are equal.
    """
    ready(docs.sparkSession)
    found = _matches(docs.select(F.col(text_col).alias("text")), benchmark, item_col, item_text_col, least_tokens, least_share)
    return docs.select(id_col, F.md5(text_col).alias("digest")).join(found, "digest").drop("digest")


def without_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    least_tokens: int = LEAST_TOKENS,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """The rows of ``docs`` whose text holds no question, with all their columns."""
    ready(docs.sparkSession)
    found = _matches(docs.select(F.col(text_col).alias("text")), benchmark, item_col, item_text_col, least_tokens, least_share)
    leaks = found.select(F.col("digest").alias("_leak")).distinct()
    return docs.join(leaks, F.md5(text_col) == F.col("_leak"), "left_anti")
