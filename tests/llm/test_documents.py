"""Scoring, packing and decontamination of documents, on rows made up here."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import decontaminate, recurrent
from retailflow.llm.components import connected_components
from retailflow.llm.decontaminate import NAME, consistent_parts, find_contamination, without_contamination
from retailflow.llm.jobs import tokenizer_content
from retailflow.llm.language import fit_language, gram_counts, identify_language
from retailflow.llm.packing import WordEncoder, choose_cuts, pack_documents
from retailflow.llm.quality import FEATURES, fit_additive, fit_quality, score_quality, text_features
from retailflow.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity

DOCS = "doc_id long, text string, lang string, score double, id long, label int"
LABELS = "doc_id long, quality int, toxic int"


def prose(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented prose in two 'languages'; every fifth document insults, every seventh is junk.
    Odd rows: null and empty text, a null id, a repeated row, a very long text.
    Columns named like those the operators make must not disturb them."""
    rng = random.Random(5)
    words = {"xx": ["the", "river", "stone", "walks", "under", "bright", "morning", "hills"], "yy": ["das", "über", "schön", "wald", "nicht", "zeit", "möglich", "straße"]}
    docs, labels = [], []
    for i in range(240):
        lang = "xx" if i % 2 else "yy"
        text = prose(rng, words[lang])
        if i % 5 == 0:
            text = text.replace(" ", f" {rng.choice(['blockhead', 'nitwit'])} ", 2)
        if i % 7 == 0:
            text = "%%% " * 60 + text
        docs.append((i, text, lang, 0.5, i, 1))
        labels.append((i, int(i % 7 != 0), int(i % 5 == 0)))
    docs += [(900, None, "xx", None, 1, 1), (901, "", "yy", None, 1, 1), (None, "the river", None, None, 1, 1), docs[3], (902, "1234 !!", None, None, 1, 1)]
    docs.append((903, "the river walks under hills. " * 40_000, "xx", None, 1, 1))
    return spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame([*labels, labels[0], (5000, 1, 0), (4, None, None)], LABELS)


def test_maximal_segments_match_brute_force():
    """Each found segment is the best of what lies between those before and after it."""
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-0.5, -0.5, -0.5, 1.0, 2.0]) for _ in range(14)]
        found = maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], -0.5)

        def brute(a, b):
            best = max(((sum(scores[i:j]), -(j - i), -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            return [] if best[0] <= 0 else brute(a, best[3]) + [(best[3], best[4] - 1, best[0])] + brute(best[4], b)

        assert [round(s, 6) for _, _, s in found] == [round(s, 6) for _, _, s in brute(0, 14)]


def test_toxicity(spark, corpus):
    docs, labels = corpus
    learned = labels.where(F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True)))
    got = score_toxicity(docs, fit_toxicity(docs, learned)).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None and r.doc_id < 240:
            assert (r.score >= 0.3) == (r.doc_id % 5 == 0)
        else:
            assert r.score < 0.3 and r.passages == []
    text = docs.where("doc_id = 5").first().text
    spans = next(r for r in got if r.doc_id == 5).passages
    assert spans and any(w in text[spans[0].start : spans[-1].end] for w in ("blockhead", "nitwit"))


def test_toxicity_without_rows(spark, corpus):
    docs, labels = corpus
    model = fit_toxicity(docs.limit(0), labels)
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert all(r.score < 0.3 for r in score_toxicity(docs, model).collect())


def test_quality(spark, corpus):
    docs, labels = corpus
    got = score_quality(docs, fit_quality(docs, labels.where(F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))))).collect()
    assert len(got) == docs.count()
    assert all((r.score >= 0.3) == (r.doc_id % 7 != 0) for r in got if r.doc_id is not None and r.doc_id < 240)
    assert all(0 <= r.score <= 1 for r in got)
    empty = fit_quality(docs.limit(0), labels)
    assert {r.score for r in score_quality(docs, empty).collect()} == {0.5}


def test_additive_model_finds_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert text_features(None) == text_features("") == [0.0] * len(FEATURES)


def test_language(spark, corpus):
    docs, _ = corpus
    got = identify_language(docs, fit_language(docs.where("doc_id % 3 != 1"))).collect()
    known = {r.doc_id: r.lang for r in docs.where("doc_id < 240").collect()}
    assert all(r.lang_pred == known[r.doc_id] and r.score > 0.5 for r in got if r.doc_id in known)
    assert {r.lang_pred for r in got if r.doc_id in (900, 901, 902)} == {"und"}
    nothing = fit_language(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}


def test_every_letter_counts():
    assert all(gram_counts(text) is not None for text in ("a", "\u0905", "\U00020000", "\U000323af"))
    assert gram_counts("12 \U0001f600 !") is None


def test_rare_language_is_learned_in_full(spark):
    """A dozen documents among thousands; the words are made up."""
    rng = random.Random(6)
    words = {"xx": ["the", "river", "stone", "walks"], "yy": ["das", "über", "schön", "wald"], "zz": ["kivo", "żmuq", "qopaj", "ikko"]}
    rows = [(i, prose(rng, words[lang], 12), lang) for i in range(4000) for lang in ["zz" if i % 333 == 0 else "xx" if i % 2 else "yy"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language(docs, sample_rows=60)
    assert model.languages == ["xx", "yy", "zz"]
    assert {r.lang_pred for r in identify_language(docs.where("lang = 'zz'"), model).collect()} == {"zz"}


def test_word_encoder_equals_tokenizer():
    from tokenizers import Tokenizer

    content = tokenizer_content()
    encoder, plain = WordEncoder(content), Tokenizer.from_str(content)
    rng = random.Random(3)
    parts = ["a", " ", " ", "\n", "\n", "\t", "don't", "Über", "12", ".", "!!", " ", "<|endoftext|>", "_x", "日本", "\r\n", "é"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        steps = [rng.randint(1, 6) for _ in range(9)]
        at = np.cumsum([0, *steps])
        penalties = np.array([0, *(rng.choice([0, 3]) for _ in steps)])
        cost = lambda cuts: sum((0 if (n := at[b] - at[a]) & (n - 1) == 0 else 16 - n) + 4 + penalties[b] for a, b in zip(cuts, cuts[1:]))

        def every(i):
            if i == len(at) - 1:
                return [[i]]
            return [[i, *rest] for j in range(i + 1, len(at)) if at[j] - at[i] <= 16 for rest in every(j)]

        assert cost(choose_cuts(at, penalties, 16)) == min(map(cost, every(0)))


def test_packing_keeps_every_token(spark, corpus):
    docs, _ = corpus
    encoder = WordEncoder(tokenizer_content())
    packed = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_content(), limit=512)
    rows = packed.orderBy("doc_id", "start").collect()
    encoded = {r.doc_id: np.append(encoder.encode(r.text or ""), np.uint32(1)) for r in docs.collect()}
    sequences, next_start = {}, {}
    for r in rows:
        ids = encoded[r.doc_id]
        assert r.start == next_start.get(r.doc_id, 0) and r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].astype("<u4").tobytes())
        next_start[r.doc_id] = r.start + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(next_start[d] == len(ids) for d, ids in encoded.items() if d is not None)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    assert pack_documents(docs.limit(0), tokenizer_content()).count() == 0


def test_decontamination(spark):
    filler = "plain words that say nothing of note at all and go on for a while "
    question = "Alice buys 12 apples and sells 5 apples to her friend near the old market. How many apples does Alice keep?"
    again = question.replace("Alice", "Bruno").replace("12", "40").replace("5", "7")
    mixed = question.replace("Alice buys", "Bruno buys")  # one Alice becomes Bruno, the other doesn't
    rows = [(1, filler + question + " " + filler), (2, filler + again), (3, filler * 3), (4, None), (5, ""), (None, question), (6, mixed), (7, question), (7, question)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(3))
    benchmark = spark.createDataFrame([(10, question), (10, question), (11, None), (12, "too short"), (None, filler)], "item_id long, text string")
    found = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    assert {1, 2, 7, None} <= found.keys() and not found.keys() & {3, 4, 5}
    assert found[1].changed_slots == 0 and found[2].changed_slots == 4
    assert rows[0][1][found[1].start : found[1].end] == question[:-1]
    assert found.get(6) is None or found[6].matched_share < 1
    kept = without_contamination(docs, benchmark)
    assert kept.columns == docs.columns and {3, 4, 5} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (1, 2, 7) or doc_id is null").count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == find_contamination(docs.limit(0), benchmark).count() == 0


def test_partly_copied_question(spark):
    """The first sentence is copied; what follows it starts with another capitalised word."""
    first = "The old miller carries some heavy sacks of grain up to the village every single morning."
    question = f"{first} The baker pays him for each sack that arrives dry and in good order, but not for any wet ones. How much does he earn?"
    docs = spark.createDataFrame([(1, f"{first} Our family liked to watch."), (2, "The dog sleeps. Our family liked to watch.")], "doc_id long, text string")
    (row,) = find_contamination(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert row.doc_id == 1 and row.matched_tokens >= 15 and row.changed_slots <= 1


def test_consistent_parts_match_brute_force():
    rng = random.Random(9)
    for _ in range(300):
        a, b = ([rng.choice("ABC") for _ in range(9)] for _ in range(2))
        fits = lambda i, j: all(b[x] == b[y] for x in range(i, j) for y in range(i, j) if a[x] == a[y])
        every = [(i, j) for i in range(9) for j in range(i + 1, 10) if fits(i, j)]
        longest = [(i, j) for i, j in every if not any(x <= i and j <= y and (x, y) != (i, j) for x, y in every)]
        assert consistent_parts(a, b, np.full(9, NAME)) == longest


def test_copies_in_any_letter_case(spark):
    question = "Alice buys 12 apples and sells 5 apples to her friend near the old market. How many apples does Alice keep?"
    clean = "Bruno Sells Fresh Bread Near The Station And Nobody Asks How Many Loaves He Keeps For Himself At Night."
    texts = [question.upper(), question.lower(), question.title(), question.lower().replace("12", "40"), clean, clean.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, question), (2, "WHAT IS 17 TIMES 23?")], "item_id long, text string")
    found = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    assert found.keys() == {0, 1, 2, 3} and all(r.matched_share == 1 for r in found.values())
    assert [found[i].changed_slots for i in range(4)] == [0, 0, 0, 1]
    assert {r.doc_id for r in without_contamination(docs, benchmark).collect()} == {4, 5}


def test_short_and_numeric_questions(spark):
    """Copies are found, the same pattern with other values is not."""
    questions = [(1, "What is 17 times 23?"), (2, "12 4 88 Anna 7 19 Bruno 5 61 20"), (3, "minutes in a day")]
    texts = ["So, What is 17 times 23? Nobody knew.", "What is 18 times 23?", "Row 12 4 88 Anna 7 19 Bruno 5 61 20 end", "Row 12 4 88 Anna 7 19 Bruno 5 61 21 end", "All 1440 minutes in a day", "17"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(questions, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (2, 2), (4, 3)}
    assert all(r.matched_share == 1 and r.changed_slots == 0 for r in found)


def test_windows_of_texts_laid_end_to_end():
    rng = np.random.default_rng(5)
    words = ["one", "Two", "3", "km", "five", "six", "Seven", "8.5"]
    texts = [" ".join(rng.choice(words, n)) for n in (0, 3, 7, 8, 9, 40, 0, decontaminate.TOKENS, 30, 8, 1)]
    table = rng.random(1 << 10) < 0.3
    got = decontaminate.known_windows(texts, table, [2, 5])
    assert len(got) == len(texts) and len(got[1]) and len(got[5])
    for text, hashes in zip(texts, got):
        found = decontaminate.templates(decontaminate.TOKEN.findall(text))
        alone = [decontaminate.windows(x)[0] for x in found[:2]] + [decontaminate.windows(found[2], n)[0] for n in (2, 5)]
        alone = np.unique(np.concatenate(alone))
        assert hashes.tolist() == alone[table[alone & np.uint64(len(table) - 1)]].tolist()


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(220)] + [(i, i + 1) for i in range(500, 560)] + [(600, i) for i in range(601, 700)]
    root = {i: i for link in links for i in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    table = spark.createDataFrame([*links, (None, 3), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(table).collect()}
    assert got == {i: find(i) for i in root if any(i in link and link[0] != link[1] for link in links)}


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    w = {k: v.astype(np.float64) for k, v in recurrent.new_weights(np.full(recurrent.WORDS, 1e-4), np.full(recurrent.TAIL_CLASSES, 1e-3)).items()}
    y = rng.integers(0, recurrent.WORDS + recurrent.TAIL_CLASSES, (5, 3))
    args = (np.vstack([y[:1], y[:-1]]), y, np.zeros((3, recurrent.HIDDEN)), np.ones(y.shape, bool))
    _, g, _ = recurrent.gradients(w, *args)
    for name in w:
        at = np.unravel_index(np.abs(g[name]).argmax(), g[name].shape)
        w[name][at] += 1e-2
        up = recurrent.gradients(w, *args)[0]
        w[name][at] -= 2e-2
        down = recurrent.gradients(w, *args)[0]
        w[name][at] += 1e-2
        assert abs((up - down) / 2e-2 - g[name][at]) < 0.05 * abs(g[name][at]) + 1e-4


def test_likelihoods(spark, corpus):
    docs, _ = corpus
    docs = docs.where("doc_id is null or doc_id <> 903")
    training = docs.where("doc_id % 7 <> 2")
    got = recurrent.score_documents(docs, training, task_tokens=2000).collect()
    assert len(got) == docs.count()
    counts, texts = {}, {r.doc_id: r.text for r in docs.collect()}
    for r in training.collect():
        for t in recurrent.split(r.text):
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for r in got:
        tokens = recurrent.split(texts[r.doc_id])
        base = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert abs(base - r.base_score) < 1e-6 and r.n_tokens == len(tokens) and r.train_tokens == total
        assert r.n_known == sum(t in counts for t in tokens)
    held = [r for r in got if r.doc_id is not None and r.doc_id % 7 == 2 and r.doc_id < 240]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.score for r in recurrent.score_documents(docs, docs.limit(0)).collect()} == {0.0}


def test_every_document_is_learned_from(spark):
    """The word order of one document in thousands changes the scores, but not the counts."""
    rng = random.Random(8)
    rows = [(i, prose(rng, ["the", "river", "stone", "walks", "under"], 8)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    backwards = F.when(F.col("doc_id") == 30, F.array_join(F.reverse(F.split("text", " ")), " ")).otherwise(F.col("text"))
    few = docs.where("doc_id < 5")
    a, b = (recurrent.score_documents(few, x).orderBy("doc_id").collect() for x in (docs, docs.withColumn("text", backwards)))
    assert [r.base_score for r in a] == [r.base_score for r in b]
    assert [r.score for r in a] != [r.score for r in b]


def test_mean_change_counts_by_tokens():
    parts = [(n, np.full(3, v, np.float16).tobytes()) for n, v in ((1, 4.0), (3, 8.0))]
    n, mean = recurrent.mean_change(parts)
    assert n == 4 and np.frombuffer(mean, np.float16).tolist() == [7.0] * 3


def test_outputs_far_from_zero():
    """Exponentials of such outputs would overflow or vanish."""
    x = np.array([[200, 199, -300], [-200, -201, -250], [1, 2, 3]], np.float32)
    at = np.array([1, 0, 2])
    want = [x[i, k] - np.logaddexp.reduce(x[i].astype(float)) for i, k in enumerate(at)]
    assert np.allclose(recurrent._exponentials(x.copy(), at)[0], want, atol=1e-5)


def test_numbers_of_words():
    """Words without a number have that of their class, remembered or not."""
    numbers = recurrent._Numbers({b"the": 0})
    words = [b"the", b"walking", b"talking", b"the", b"walking"]
    want = [0 if w == b"the" else recurrent.WORDS + recurrent.tail_class(w) for w in words]
    assert numbers.of(words).tolist() == numbers.of(words).tolist() == want


def test_classes_of_many_words():
    """Only a word's own bytes count, not the end of the one before it."""
    words = [b"walking", b"a", b"of", b"the", "é".encode(), b"\x00", b"x\x00", b"a", recurrent.END, b"river"]
    assert recurrent.tail_classes(words).tolist() == [recurrent.tail_class(w) for w in words]
    assert recurrent.tail_classes([]).tolist() == []


def test_windows_carry_the_state():
    w = recurrent.new_weights(np.full(recurrent.WORDS, 1e-4), np.full(recurrent.TAIL_CLASSES, 1e-3))
    w["hidden"] *= 5
    y = np.random.default_rng(2).integers(0, recurrent.WORDS, 3 * recurrent.WINDOW + 5)
    whole = recurrent.gradients(w, np.r_[recurrent.WORDS + recurrent.TAIL_CLASSES, y[:-1]][:, None], y[:, None], np.zeros((1, recurrent.HIDDEN), np.float32), np.ones((len(y), 1), bool))[0]
    got = recurrent.log_likelihoods(w, [y[:7], y, y[:0]])
    assert abs(got[1] + whole * len(y)) < 1e-2 and got[2] == 0
