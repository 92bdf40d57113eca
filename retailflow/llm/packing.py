"""Pack documents, in order, into training sequences of bounded length.

Documents of a task are laid end to end.  Dynamic programming then chooses
where to cut that line into sequences: at document ends for free, at sentence
ends and, where neither is near, inside a sentence for a penalty.  The cost of
a sequence is its padding.  Because padding falls linearly with length, the
best previous cut within reach is the front of a monotone queue.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import deque

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready

#: What a cut costs, in tokens of padding.
SENTENCE_CUT = 6
WORD_CUT = 40
#: A sequence costs this much in itself, so that many tiny ones don't pay.
SEQUENCE = 4
#: Tokens laid out before cuts are chosen; bounds the memory of a task.
BLOCK = 1 << 17
#: Words whose ids a worker remembers.
CACHE = 600_000

_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Line breaks that a byte-level vocabulary may join into one token.
_JOINED = ("\n\n\n", "\n\n ")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: visible Latin-1 characters
    stand for themselves, the others follow from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _OtherSpace(Exception):
    """A word bound that is not a single space or line break."""


class WordEncoder:
    """Token ids of texts by a tokenizer file's content, equal to its own.

    With a byte-level vocabulary that splits texts at word bounds, the ids of a
    word don't depend on its neighbours, so they are remembered.  Texts with
    unusual white space or special tokens, and other tokenizers, go through the
    tokenizer as they are.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = byte_letters()
        self.letters = {b: c for b, c in letters.items()}
        self.by_word = self.tokenizer.encode("\na b\nc.", add_special_tokens=False).tokens == [letters[10], "a", letters[32] + "b", letters[10], "c", "."]
        self.line = self.tokenizer.token_to_id(letters[10])
        # Ids as bytes: they take a third of the memory of numbers, and join faster.
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.sentence_end, self.word_start = self._bounds()

    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Which ids end in a sentence mark, and which begin with white space."""
        back = {c: b for b, c in self.letters.items()}
        ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        starts = ends.copy()
        for token, i in self.tokenizer.get_vocab().items():
            text = bytes(back.get(c, 0) for c in token) if self.by_word else token.encode()
            ends[i] = text.endswith((b".", b"!", b"?", b"\n", b".\"", b"\xe3\x80\x82"))
            starts[i] = text[:1].isspace()
        return ends, starts

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            if len(self.known) >= CACHE:
                self.known.clear()
            found = self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, piece.encode())))
            ids = self.known[piece] = array("I", [t.id for t in found]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if not word or len(f".{word[word[0] == '\n' :]}.".split()) > 1:
            raise _OtherSpace
        if len(self.words) >= CACHE:
            self.words.clear()
        found = _PIECE.findall(word if word[:1] == "\n" else " " + word)
        ids = self.words[word] = b"".join(map(self._piece, found))
        return ids

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        lined = "\n" + text
        if self.by_word and not lined.endswith("\n\n") and not any(s in lined for s in (*_JOINED, *self.specials)):
            get, new = self.words.get, self._word
            # Every line begins a word of its own; the first one's line break goes again.
            try:
                words = [get(w) or new(w) for w in lined.replace("\n", " \n")[1:].split(" ")]
                return np.frombuffer(b"".join(words), np.uint32)[1:]
            except _OtherSpace:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, limit: int) -> list[int]:
    """Indexes into ``positions`` of the cheapest cuts, the first and the last included.

    ``positions`` rise from 0 by at most ``limit`` at a time; ``penalties``
    says what a cut at each costs.  A sequence costs ``SEQUENCE`` and its
    padding up to ``limit``; one whose length is a power of two needs none.
    """
    n = len(positions)
    p = positions.tolist()
    fine = penalties.tolist()
    # For each position, those that lie a power of two before it.
    exact: dict[int, list[int]] = {}
    power = 1
    while power <= limit:
        at = np.searchsorted(positions, positions - power)
        for j in np.flatnonzero((positions >= power) & (positions[np.minimum(at, n - 1)] == positions - power)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
        power *= 2
    best, back = [0.0] * n, [0] * n
    queue: deque[int] = deque()  # rising positions, falling out when best + position is beaten
    for j in range(1, n):
        value = best[j - 1] + p[j - 1]
        while queue and best[queue[-1]] + p[queue[-1]] >= value:
            queue.pop()
        queue.append(j - 1)
        while p[queue[0]] < p[j] - limit:
            queue.popleft()
        i = queue[0]
        cost = best[i] + p[i] + limit - p[j]
        for k in exact.get(j, ()):
            if best[k] < cost:
                cost, i = best[k], k
        best[j], back[j] = cost + SEQUENCE + fine[j], i
    cuts = [n - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def _cut_points(pieces: list, encoder: WordEncoder, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the line of pieces may be cut, and the penalty of each place."""
    ids = np.concatenate([x[2] for x in pieces])
    cost = np.full(len(ids) + 1, -1)
    cost[1:-1][encoder.sentence_end[np.minimum(ids[:-1], len(encoder.sentence_end) - 1)] & encoder.word_start[np.minimum(ids[1:], len(encoder.word_start) - 1)]] = SENTENCE_CUT
    cost[np.cumsum([0, *(len(x[2]) for x in pieces)])] = 0
    at = np.flatnonzero(cost >= 0)
    # Long stretches without a bound may be cut inside, at even steps.
    step = max(1, limit // 16)
    for a, b in zip(at[:-1][np.diff(at) > step], at[1:][np.diff(at) > step]):
        cost[np.arange(a + step, b, step)] = WORD_CUT
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def pack(documents, encoder: WordEncoder, limit: int, end_id: int, first_sequence: int = 0):
    """Rows ``(id, start, length, crc32, doc_tokens, sequence, offset)`` for
    ``(id, text)`` pairs, in blocks; each id of each document is in exactly one."""
    sequence = first_sequence
    line: list[tuple] = []  # id, start, token ids, tokens of its document
    held = 0

    def cut(last: bool):
        nonlocal sequence, line, held
        at, penalties = _cut_points(line, encoder, limit)
        bounds = at[choose_cuts(at, penalties, limit)].tolist()
        # The last sequence stays open for the documents that follow.
        done = bounds if last or len(bounds) < 3 else bounds[:-1]
        rows, rest, pos = [], [], 0
        k = 1
        for doc, start, ids, total in line:
            a, end = pos, pos + len(ids)
            pos = end
            while a < end:
                while k < len(done) and done[k] <= a:
                    k += 1
                if k >= len(done):
                    rest.append((doc, start + a - (end - len(ids)), ids[a - (end - len(ids)) :], total))
                    break
                b = min(end, done[k])
                part = ids[a - (end - len(ids)) : b - (end - len(ids))]
                rows.append((doc, start + a - (end - len(ids)), b - a, zlib.crc32(part.astype("<u4").tobytes()), total, sequence + k - 1, a - done[k - 1]))
                a = b
        sequence += len(done) - 1
        line, held = rest, sum(len(x[2]) for x in rest)
        return rows

    for doc, text in documents:
        ids = np.append(encoder.encode(text or ""), np.uint32(end_id))
        for a in range(0, len(ids), BLOCK):
            line.append((doc, a, ids[a : a + BLOCK], len(ids)))
            held += len(line[-1][2])
            if held >= BLOCK:
                yield cut(False)
    if line:
        yield cut(True)


_ENCODERS: dict[int, WordEncoder] = {}


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``tokenizer`` is the content of a tokenizer file; it travels with the job.
    ``<id_col>, start, length, ids_crc32, doc_tokens, sequence_id, offset``:
    the piece holds ``length`` ids from ``start`` on and lies at ``offset`` in
    its sequence.  Every document ends with ``end_id``; null text counts as
    empty, and repeated rows are packed again.  Each task packs its own rows in
    their order, with no shuffle, holding one block of tokens and one document.
    """
    ready(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches):
        key = zlib.crc32(content.value.encode())
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, WordEncoder(content.value))
        first = TaskContext.get().partitionId() << 36
        rows = (r for b in batches for r in zip(b["id"].astype(object), b["text"]))
        for block in pack(rows, encoder, limit, end_id, first):
            out = pd.DataFrame(block, columns=names)
            out[id_col] = pd.array([None if pd.isna(x) else x for x in out[id_col]], dtype=object)
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
