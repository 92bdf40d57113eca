"""Near-duplicate documents by MinHash with Bayesian verification.

Documents are sets of hashed word shingles.  Equal sets are merged first.
Banded MinHash signatures propose candidates; their signatures are compared in
batches, and a pair is dropped as soon as the posterior chance that it is
similar enough falls below a chosen one.  Survivors are confirmed on their
full sets.

Within a bucket documents are compared with a few pivots at first.  What those
links join needs no further comparison, so a large group of near copies costs a
few comparisons for each member.  Between documents that share a bucket but
still lie in different components, every pair that shares a rare shingle is
compared at the end.  So a link is lost only where its signatures mislead, which
a pair at the limit does with a chance of at most ``MISS``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.common import ready, stored
from retailflow.llm.components import connected_components

WORDS = 5
PERMUTATIONS, BANDS = 128, 32
#: Signature values compared before each look at the posterior.
STEP = 16
#: Chance that a pair just similar enough is dropped, over all looks together.
MISS = 1e-3
PIVOTS = 2
#: Entries of the table that says how common shingles are.
ORDER_SLOTS = 1 << 16
#: Bits of the map that says which texts are needed again.
ID_BITS = 1 << 26
#: From how many members on a shingle's documents are compared in blocks, and the size of those.
CROWD, CROWD_BLOCK = 40, 500
_SEEDS = np.random.default_rng(1).integers(0, 1 << 63, (2, PERMUTATIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, or of the whole
    text if it has fewer.  Words end at ASCII white space; A-Z count as a-z."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    n = len(found) - size + 1
    value = np.full(n, size, np.uint64)
    for k in range(size):
        value = (value ^ (value >> np.uint64(31))) * _MIX + hashes[k : k + n]
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(value ^ (value >> np.uint64(27)))


def signature(values: np.ndarray) -> np.ndarray:
    """The least value of a set under each permutation, as 32 bits."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(values), 2048):
        part = values[a : a + 2048, None] * _SEEDS[0]
        part += _SEEDS[1]
        np.minimum(least, part.min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float, miss: float = MISS, step: int = STEP) -> np.ndarray:
    """How many of the first ``step, 2 * step, ...`` signature values must agree
    for the posterior chance of ``threshold`` similarity to be high enough, with
    all similarities equally likely beforehand.  Each look has an equal part of ``miss``."""
    miss *= step / PERMUTATIONS
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(step, PERMUTATIONS + 1, step):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            weight = np.exp(log - log.max())
            if weight[s >= threshold].sum() >= miss * weight.sum():
                break
        out.append(m)
    return np.array(out)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, n_shingles, set_hash, bands, signature`` for every document."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                values = shingles(text)
                if len(values):
                    sig = signature(values)
                    keys = [xxhash.xxh3_64_intdigest(b.tobytes(), i) for i, b in enumerate(sig.reshape(BANDS, -1))]
                    rows.append((doc, len(values), xxhash.xxh3_128_digest(values.tobytes()), np.array(keys, np.uint64).view(np.int64), (sig & 0xFFFF).astype(np.uint16).tobytes()))
                else:
                    rows.append((doc, 0, None, None, None))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_hash", "bands", "signature"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "id long, n_shingles long, set_hash binary, bands array<long>, signature binary"
    )


def _plausible(threshold: float):
    """Whether two signatures leave a similarity of ``threshold`` possible."""
    least = least_matches(threshold)

    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=bool)
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (left, right))
        alive, agreed = np.arange(len(a)), np.zeros(len(a), int)
        for k, need in enumerate(least):
            at = slice(k * STEP, (k + 1) * STEP)
            agreed[alive] += (a[alive, at] == b[alive, at]).sum(1)
            alive = alive[agreed[alive] >= need]
        out = np.zeros(len(a), bool)
        out[alive] = True
        return pd.Series(out)

    return check


def _pivot_pairs(members: DataFrame, pivot: int) -> DataFrame:
    """``a, b``: members of each bucket with its pivot of that number, if they
    lie in different components.  The first pivot is the member that meets most
    others in all its buckets: copies are closer to their original than to each
    other."""
    order = F.struct((F.xxhash64(F.lit(pivot), "id") if pivot else -F.col("company")).alias("rank"), "id", "component")
    pivots = members.groupBy("key").agg(F.min(order).alias("p")).select("key", F.col("p.id").alias("a"), F.col("p.component").alias("a_in"))
    both = members.select("key", F.col("id").alias("b"), F.col("component").alias("b_in")).join(pivots, "key").where(F.col("a_in") != F.col("b_in"))
    return both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _prefix_pairs(
    members: DataFrame, sets: DataFrame, signatures: DataFrame, similar: int, of: int
) -> tuple[DataFrame, DataFrame]:
    """All plausible pairs in different components, and links already confirmed; both ``a, b``.

    Put all shingles in one order, rare ones first.  Two sets that share
    ``similar / of`` of their union then share one of the first few of each.
    Documents that merely hold the same common passage share none of those, so
    they make no pairs.  How common a shingle is comes from a table of fixed
    size; any order would give the same links.
    """
    inside = stored(sets.join(members.select("id", "component").distinct(), "id"), "open-shingles")
    slot = lambda h: F.pmod(h, F.lit(ORDER_SLOTS)).cast("int")
    counted = inside.select(F.explode("shingles").alias("h")).groupBy(slot(F.col("h")).alias("slot")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    table = np.zeros(ORDER_SLOTS, np.int64)
    table[counted["slot"]] = counted["n"]
    common = members.sparkSession.sparkContext.broadcast(table)

    def first_ones(batches):
        for batch in batches:
            rows = []
            for doc, component, found in zip(batch["id"], batch["component"], batch["shingles"]):
                found, n = np.asarray(found, np.int64), len(found)
                few = n + (-n * similar) // of + 1
                fewest = n + (-n * 2 * similar) // (similar + of) + 1
                order = np.lexsort((found, common.value[found % ORDER_SLOTS]))[:few]
                rows.append((doc, component, n, found[order], fewest))
            yield pd.DataFrame(rows, columns=["id", "component", "n", "keys", "fewest"])

    rare = inside.mapInPandas(first_ones, "id long, component long, n long, keys array<long>, fewest int")
    rare = stored(rare.select("id", "component", "n", "fewest", F.posexplode("keys").alias("at", "key")), "rare-shingles")
    wanted = rare.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"))
    every = stored(rare.join(wanted.where("low < high").select("key", "members"), "key"), "met-shingles")
    met = every.where(F.col("members") <= CROWD)
    # Of the smaller set even fewer do, since as much of it as of the larger one is shared.
    smaller = met.where("at < fewest").select("key", F.col("id").alias("a"), F.col("component").alias("a_in"), F.col("n").alias("a_n"))
    larger = met.select("key", F.col("id").alias("b"), F.col("component").alias("b_in"), F.col("n").alias("b_n"))
    pairs = smaller.join(larger, "key").where(
        (F.col("a_in") != F.col("b_in"))
        & (F.struct("a_n", "a") < F.struct(F.col("b_n").alias("a_n"), F.col("b").alias("a")))
        & (F.col("a_n") * of >= F.col("b_n") * similar)
    )
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    likely = pairs.join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
    likely = likely.where(_plausible(similar / of)("left", "right")).select("a", "b")
    crowded = every.where(F.col("members") > CROWD)
    return likely, _crowded_links(crowded, sets, signatures, similar, of)


def _crowded_links(members: DataFrame, sets: DataFrame, signatures: DataFrame, similar: int, of: int) -> DataFrame:
    """Links between documents that share a shingle with very many others.

    The members of a shingle are dealt out to blocks.  A task compares two
    blocks by signature, confirms what is left on the full sets, and returns
    only links between what it hasn't joined yet.  So pairs are never written
    out, and no task holds more than two blocks.
    """
    least = least_matches(similar / of)
    blocks = F.ceil(F.col("members") / CROWD_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        members.select("key", "id", "component", "n", (F.col("at") < F.col("fewest")).alias("smaller"), blocks.alias("blocks"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "id", "component", "n", "smaller", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(signatures, "id")
        .join(sets, "id")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n", "id"])
        ids, n, own = (rows[c].to_numpy() for c in ("id", "n", "own"))
        root = rows["component"].to_numpy().copy()
        sets = [np.sort(x) for x in rows["shingles"]]
        sig = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(len(rows), -1)
        across = rows["i"].iloc[0] != rows["j"].iloc[0]
        found = []
        for k in np.flatnonzero(rows["smaller"].to_numpy()).tolist():
            later = np.arange(k + 1, int(np.searchsorted(n, n[k] * of // similar, "right")))
            later = later[root[later] != root[k]]
            if across:
                later = later[own[later] != own[k]]
            agreed = np.zeros(len(later), int)
            for step, need in enumerate(least):
                at = slice(step * STEP, (step + 1) * STEP)
                agreed += (sig[later, at] == sig[k, at]).sum(1)
                later, agreed = later[agreed >= need], agreed[agreed >= need]
            if len(later):
                others = np.concatenate([sets[m] for m in later])
                same = sets[k][np.minimum(np.searchsorted(sets[k], others), n[k] - 1)] == others
                shared = np.add.reduceat(same, np.r_[0, np.cumsum(n[later])[:-1]], dtype=np.int64)
                for m in later[shared * of >= (n[k] + n[later] - shared) * similar].tolist():
                    if root[m] != root[k]:
                        found.append((ids[k], ids[m]))
                        root[root == root[m]] = root[k]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: int = 75, of: int = 100
) -> DataFrame:
    """``<id_col>, n_shingles, component_id, kept`` for every document.

    Documents are linked if they share ``similar`` of ``of`` parts of the union
    of their shingles; a component has all that links join, and its smallest id
    is kept.  Null and empty texts are linked with nothing.  Rows without an id
    are left out.  Repeated rows count once; of rows that share an id but not
    the text, that with the most shingles.
    """
    ready(docs.sparkSession)
    docs = docs.where(F.col(id_col).isNotNull())
    sketch = stored(sketches(docs, id_col, text_col), "sketches")
    if not sketch.groupBy("id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates([id_col, text_col])
        sketch = stored(sketch.groupBy("id").agg(F.max_by(F.struct("n_shingles", "set_hash", "bands", "signature"), F.struct("n_shingles", "set_hash")).alias("s")).select("id", "s.*"), "sketches")

    # Of documents with equal sets one stands for all from here on.
    equal = sketch.where("n_shingles > 0").groupBy("set_hash").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    equal = stored(equal, "equal-sets")
    copies = sketch.select("id", "set_hash").join(equal.where("copies > 1"), "set_hash").where("id != first").select("id", "first")
    copies = stored(copies, "copies")
    single = sketch.where("n_shingles > 0").join(copies, "id", "left_anti")

    banded = single.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(banded.join(shared, "key"), "buckets")
    company = buckets.groupBy("id").agg(F.sum("n").alias("company"))
    buckets = stored(buckets.select("key", "id").join(company, "id"), "buckets")
    signatures = single.select("id", "signature")
    plausible = _plausible(similar / of)

    found = not buckets.isEmpty()
    sets: DataFrame | None = None
    links: DataFrame | None = None
    members = buckets.withColumn("component", F.col("id"))
    for pivot in (*range(PIVOTS), None) if found else ():
        if pivot is None:
            if members.isEmpty():
                break
            likely, confirmed = _prefix_pairs(members, sets, signatures, similar, of)
            likely, confirmed = stored(likely, "likely"), stored(confirmed, "links")
            links = confirmed if links is None else links.union(confirmed)
        else:
            pairs = _pivot_pairs(members, pivot).join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
            likely = stored(pairs.where(plausible("left", "right")).select("a", "b"), "likely")
        if sets is None:  # once for all rounds, so that the texts move only once
            sets = _sets(docs, id_col, text_col, buckets.select("id").distinct())
        if pivot is not None and likely.isEmpty():
            continue
        joined = likely.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        shared_n = F.size(F.array_intersect("left", "right"))
        sure = joined.where(shared_n * of >= (F.size("left") + F.size("right") - shared_n) * similar).select("a", "b")
        sure = stored(sure, "links")
        links = sure if links is None else links.union(sure)
        components = stored(connected_components(links), "components")
        if pivot is None:
            break
        now = buckets.join(components, "id", "left").select("key", "id", "company", F.coalesce("component", "id").alias("component"))
        # Buckets that lie in one component are done.
        open_keys = now.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        members = stored(now.join(open_keys, "key"), "open-buckets")

    result = sketch.select("id", "n_shingles").join(copies, "id", "left").withColumn("first", F.coalesce("first", "id"))
    if links is not None:
        result = result.join(components.toDF("first", "component"), "first", "left")
    else:
        result = result.withColumn("component", F.lit(None).cast("long"))
    component = F.coalesce("component", "first")
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _sets(docs: DataFrame, id_col: str, text_col: str, wanted: DataFrame) -> DataFrame:
    """``id, shingles`` of the wanted documents, and of a few others.

    Texts stay where they are: each task looks the hash of an id up in a bit map
    of fixed size.  Others whose hash is there too are in no pair and do no harm.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_BITS))
    marked = wanted.select(slot(F.col("id")).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    marked = marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toPandas()
    # A part holds 2^15 slots; numbers start at 1, except that slot 0 is in a part of its own.
    table = np.zeros((ID_BITS // (1 << 15) + 1, 1 << 12), np.uint8)
    for part, bits in zip(marked["part"], marked["bits"]):
        table[part] = np.frombuffer(bits, np.uint8)
    bits = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        for batch in batches:
            part, at = batch["part"].to_numpy(), batch["at"].to_numpy()
            found = batch[(bits.value[part, at >> 3] >> (at & 7) & 1).astype(bool)]
            yield pd.DataFrame({"id": found["id"], "shingles": [shingles(t).view(np.int64) for t in found["text"]]})

    own = F.col(id_col).cast("long")
    texts = docs.select(
        own.alias("id"), F.col(text_col).alias("text"), F.bitmap_bucket_number(slot(own)).alias("part"), F.bitmap_bit_position(slot(own)).alias("at")
    )
    return stored(texts.mapInPandas(run, "id long, shingles array<long>"), "shingles")
