"""Basket mining: frequent itemsets, association rules, rule-based
suggestions and co-purchase edges.

Item sets and rules come from Spark ML's parallel FP-Growth.  It never enumerates the item
pairs of a basket: each basket is cut into at most one conditional prefix
per item group, and frequent sets are grown from compressed FP-trees, so a
huge basket costs a prefix, not a quadratic number of pairs.  The frequent
single items it collects are bounded by ``average basket size / min_support``.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, FPGrowthModel, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.indexing import dense_index, join_ids
from retailflow.sources.sinks import checkpointed, stored

#: Item pairs that one task counts, so that its table of counts fits in memory.
PAIRS_PER_TASK = 2_000_000


def fit_fpgrowth(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float = 0.8,
    items_col: str = "items",
    num_partitions: int | None = None,
) -> FPGrowthModel:
    """Fit FP-Growth on ``items_col`` with repeated items removed first.

    A set is frequent when its basket count is at least
    ``min_support * number of baskets``.  The conditional FP-trees are grown
    in ``num_partitions`` groups; by default one per partition of the basket
    table, which adaptive execution sizes to the data.  Items that are too rare
    for any set go first, as the fit keeps all baskets as objects; a basket
    left without items still counts.
    """
    distinct = baskets.select(F.array_distinct(items_col).alias("items"))
    least = math.ceil(min_support * distinct.where(F.col("items").isNotNull()).count())
    counts = distinct.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    frequent = [r["item"] for r in counts.where(F.col("n") >= least).collect()]
    distinct = distinct.select(F.filter("items", lambda x: x.isin(frequent)).alias("items"))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(distinct)


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``items, freq`` with the items of each set sorted ascending."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """``antecedent, consequent, confidence, lift, support``.

    Single-consequent rules of every frequent set of two or more items, with
    ``confidence >= min_confidence``; antecedents sorted ascending.
    """
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent"),
        F.col("confidence"),
        F.col("lift"),
        F.col("support"),
    )


def recommend_from_rules(baskets: DataFrame, rules: DataFrame, keys=("customer_id", "t_dat_date")) -> DataFrame:
    """Each basket with ``prediction``: the distinct consequents of the rules
    whose whole antecedent is in the basket, minus the basket's own items.

    Only the items that some antecedent holds decide which rules match, and they
    are as few as the frequent items that rules come from.  So the rules are
    matched once for each different set of them, and the baskets stay in place.
    A rule matches when every antecedent item joins one of the set's items, i.e.
    when the number of joined items equals the antecedent size.
    """
    rules = checkpointed(rules.select("antecedent", "consequent"))
    deciding = [r["item"] for r in rules.select(F.explode("antecedent").alias("item")).distinct().collect()]
    known = baskets.withColumn("_set", F.array_sort(F.filter(F.array_distinct("items"), lambda x: x.isin(deciding))))
    rule_items = rules.select(
        F.col("antecedent").alias("_rule"),
        F.size("antecedent").alias("_need"),
        F.element_at("consequent", 1).alias("_suggest"),
        F.explode("antecedent").alias("_item"),
    )
    suggestions = (
        known.select("_set").distinct()
        .select("_set", F.explode("_set").alias("_item"))
        .join(rule_items, "_item", "inner")
        .groupBy("_set", "_rule", "_need", "_suggest")
        .agg(F.count(F.lit(1)).alias("_hit"))
        .where(F.col("_hit") == F.col("_need"))
        .groupBy("_set")
        .agg(F.collect_set("_suggest").alias("_suggested"))
    )
    fresh = F.array_sort(F.array_except("_suggested", "items"))
    return join_ids(known, stored(suggestions, "rule_suggestions"), "_set", "left").select(
        *keys, "items", F.coalesce(fresh, F.array().cast("array<string>")).alias("prediction")
    )


def purchase_sequences(sales: DataFrame, one_in: int = 10) -> DataFrame:
    """``items, n_customers, support, confidence``: sequences of two or more
    articles that at least one in ``one_in`` customers buys on later and later days.

    ``sales`` has ``customer_id, day, article_id``.  Confidence compares with
    the customers who follow the sequence without its last article.  Articles
    that too few customers buy are in no such sequence and go first, those with
    too few rows before anything is shuffled, so what is gathered of a customer
    is the days with one of the few popular articles.
    """
    n = sales.select("customer_id").distinct().count()
    rows = sales.groupBy("article_id").agg(F.count(F.lit(1)).alias("_n"))
    often = [r["article_id"] for r in rows.where(F.col("_n") * one_in >= n).collect()]
    bought = stored(sales.where(F.col("article_id").isin(often)).select("customer_id", "day", "article_id").distinct(), "popular_purchases")
    popular = bought.select("customer_id", "article_id").distinct().groupBy("article_id").agg(F.count(F.lit(1)).alias("_n"))
    days = checkpointed(
        bought.join(popular.where(F.col("_n") * one_in >= n).select("article_id"), "article_id", "left_semi")
        .groupBy("customer_id", "day")
        .agg(F.collect_set("article_id").alias("_items"))
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("day", "_items"))).alias("_days"))
        .select(F.col("_days._items").alias("sequence"))
    )
    # The share that PrefixSpan tests is of customers with a popular article, so the exact test follows.
    shown = max(days.count(), 1)
    span = PrefixSpan(minSupport=max((n / one_in - 0.5) / shown, 0.0), maxPatternLength=1_000)
    found = span.findFrequentSequentialPatterns(days).where(F.forall("sequence", lambda s: F.size(s) == 1) & (F.col("freq") * one_in >= n))
    found = checkpointed(found.select(F.flatten("sequence").alias("items"), "freq"))
    shorter = found.select(F.col("items").alias("_start"), F.col("freq").alias("_before"))
    return (
        found.where(F.size("items") > 1)
        .join(shorter, F.slice("items", F.lit(1), F.size("items") - 1) == F.col("_start"))
        .select("items", F.col("freq").alias("n_customers"), (F.col("freq") / F.lit(max(n, 1))).alias("support"), (F.col("freq") / F.col("_before")).alias("confidence"))
    )


def co_purchase_edges(bought: DataFrame, min_count: int = 10, block: int = 1000) -> DataFrame:
    """``item_a, item_b, n_baskets, lift`` for item pairs in at least
    ``min_count`` baskets; ``item_a < item_b``.

    ``bought`` has ``basket, item`` rows, of which repeats count once; lift is
    ``n_ab * N / (n_a * n_b)``.  Items in fewer than ``min_count`` rows are in no
    such pair and go first.  The others are numbered from the most frequent on.
    Each item of a basket then travels with the more frequent ones beside it, at
    most ``block`` at a time, to the task that counts all pairs of that item.  So
    pairs are never shuffled themselves, and no item gathers too many of them.
    """
    spark = bought.sparkSession
    sold = bought.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    numbered = dense_index(sold.select(F.struct(-F.col("_n"), "item").alias("_key")), "_key", "_id")
    ids = stored(numbered.select(F.col("_key.item").alias("item"), "_id"), "co_purchase_items")
    found = join_ids(bought.select("basket", "item"), ids, "item", "left").groupBy("basket").agg(F.array_sort(F.collect_set("_id")).alias("_ids"))
    baskets = stored(found.select("_ids"), "co_purchase_baskets")
    size = F.size("_ids").cast("long")
    n_baskets, n_pairs = baskets.agg(F.count(F.lit(1)), F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0.0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, int(n_pairs / PAIRS_PER_TASK))
    start = F.col("_block") * block
    pairs = (
        baskets.select("_ids", F.posexplode("_ids").alias("_pos", "_b"))
        .where(F.col("_pos") > 0)
        .select("_ids", "_pos", "_b", F.explode(F.sequence(F.lit(0), F.floor((F.col("_pos") - 1) / block).cast("int"))).alias("_block"))
        .select("_b", F.slice("_ids", start + 1, F.least(F.lit(block), F.col("_pos") - start)).alias("_before"))
        .repartition(tasks, "_b")
        .select("_b", F.explode("_before").alias("_a"))
        .groupBy("_b", "_a")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .where(F.col("n_baskets") >= min_count)
    )
    counts = stored(baskets.select(F.explode("_ids").alias("_id")).groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).join(ids, "_id"), "co_purchase_counts")
    a, b = (counts.select(F.col("_id").alias(f"_{x}"), F.col("item").alias(f"_item_{x}"), F.col("_n").alias(f"_n_{x}")) for x in "ab")
    return join_ids(join_ids(pairs, a, "_a"), b, "_b").select(
        F.least("_item_a", "_item_b").alias("item_a"),
        F.greatest("_item_a", "_item_b").alias("item_b"),
        "n_baskets",
        (F.col("n_baskets") * F.lit(float(n_baskets)) / (F.col("_n_a") * F.col("_n_b"))).alias("lift"),
    )
