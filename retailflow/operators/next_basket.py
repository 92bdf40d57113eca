"""What a grocery shopper will buy again: purchase history, repurchase gaps
and a model of the next order.

History and gaps are aggregates per shopper and product, so a product that
everybody buys is spread over all tasks.  The model scores only products that a
shopper has bought before; there are as many of those as history rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Orders of one shopper that are numbered in one task.
CALENDAR_BLOCK = 1_000
FEATURES = ["often", "share", "since_last", "since_share", "cart", "shopper_orders", "product_share", "product_repeats", "day_gap"]


def distinct_orders(orders: DataFrame) -> DataFrame:
    """``orders`` with each repeated row once."""
    return orders.dropDuplicates(["order_id"])


def shopper_product_history(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """``user_id, product_id, n_orders, first_order_number, last_order_number,
    orders_since_last, order_share, avg_cart_position`` over prior orders.

    Repeated lines of an order add nothing; its cart position of a product is
    the smallest known one.  ``order_share`` counts orders without lines too.
    """
    prior = distinct_orders(orders.where(F.col("eval_set") == "prior")).select("order_id", "user_id", "order_number")
    shoppers = prior.groupBy("user_id").agg(F.count(F.lit(1)).alias("_orders"), F.max("order_number").alias("_latest"))
    return (
        prior_lines.groupBy("order_id", "product_id")
        .agg(F.min("add_to_cart_order").alias("_cart"))
        .join(prior, "order_id")
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("last_order_number"),
            F.avg("_cart").alias("avg_cart_position"),
        )
        .join(shoppers, "user_id")
        .select(
            "user_id",
            "product_id",
            "n_orders",
            "first_order_number",
            "last_order_number",
            (F.col("_latest") - F.col("last_order_number")).alias("orders_since_last"),
            (F.col("n_orders") / F.col("_orders")).alias("order_share"),
            "avg_cart_position",
        )
    )


def order_days(orders: DataFrame, block: int = CALENDAR_BLOCK) -> DataFrame:
    """``user_id, order_id, order_number, day``: the running total of the day
    gaps of each shopper's orders; unknown gaps count as 0.

    Totals are taken within blocks of order numbers first, so that a shopper
    with very many orders is spread over tasks.
    """
    gap = F.coalesce(F.nanvl("days_since_prior_order", F.lit(0.0)), F.lit(0.0))
    rows = distinct_orders(orders).select(
        "user_id", "order_id", "order_number", gap.alias("_gap"), F.floor(F.col("order_number") / block).alias("_block")
    )
    earlier = Window.partitionBy("user_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("user_id", "_block").agg(F.sum("_gap").alias("_sum"))
    starts = starts.select("user_id", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_start"))
    within = Window.partitionBy("user_id", "_block").orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_day", F.sum("_gap").over(within))
        .join(starts, ["user_id", "_block"])
        .select("user_id", "order_id", "order_number", (F.col("_start") + F.col("_day")).alias("day"))
    )


def replenishment_cycles(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, product_name, n_shoppers, n_repurchases, avg_days,
    median_days`` of all products that someone bought again.

    A gap runs from a shopper's order with the product to their next one.  The
    median is the smallest gap with at least half of all gaps at or below it,
    found from counts, as a popular product has very many gaps but few
    different ones.
    """
    bought = lines.select("order_id", "product_id").distinct().join(order_days(orders), "order_id")
    before = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    gaps = bought.select("user_id", "product_id", (F.col("day") - F.lag("day").over(before)).alias("gap")).where(F.col("gap").isNotNull())
    counts = gaps.groupBy("product_id", "gap").agg(F.count(F.lit(1)).alias("n"))
    of = Window.partitionBy("product_id")
    reached = F.sum("n").over(of.orderBy("gap"))
    figures = (
        counts.select("product_id", "gap", "n", reached.alias("reached"), F.sum("n").over(of).alias("total"))
        .groupBy("product_id")
        .agg(
            F.sum("n").alias("n_repurchases"),
            (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("avg_days"),
            F.min(F.when(2 * F.col("reached") >= F.col("total"), F.col("gap"))).alias("median_days"),
        )
    )
    shoppers = gaps.select("product_id", "user_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("n_shoppers"))
    return (
        figures.join(shoppers, "product_id")
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select("product_id", "product_name", "n_shoppers", "n_repurchases", "avg_days", "median_days")
    )


def candidates(history: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, user_id, product_id`` and the model's features: each order
    with all products that its shopper has bought before.

    Features come from the history and from what is known when an order starts,
    never from its own lines.
    """
    wanted = distinct_orders(orders).select("order_id", "user_id", "days_since_prior_order")
    products = history.groupBy("product_id").agg(
        F.avg("order_share").alias("product_share"), F.avg((F.col("n_orders") > 1).cast("double")).alias("product_repeats")
    )
    shopper_orders = F.round(F.col("n_orders") / F.col("order_share"))
    bought_since = F.col("orders_since_last") + 1
    log = lambda c: F.log1p(c.cast("double"))
    return (
        history.join(wanted, "user_id")
        .join(products, "product_id")
        .select(
            "order_id",
            "user_id",
            "product_id",
            "order_share",
            log(F.col("n_orders")).alias("often"),
            F.col("order_share").alias("share"),
            log(F.col("orders_since_last")).alias("since_last"),
            (bought_since * F.col("order_share")).alias("since_share"),
            log(F.coalesce("avg_cart_position", F.lit(10.0))).alias("cart"),
            log(shopper_orders).alias("shopper_orders"),
            "product_share",
            "product_repeats",
            (F.coalesce(F.nanvl("days_since_prior_order", F.lit(10.0)), F.lit(10.0)) / 30).alias("day_gap"),
        )
    )


def fit_next_order(examples: DataFrame, orders_lines: DataFrame) -> PipelineModel | None:
    """Logistic regression on which of the ``candidates`` are in their order's
    lines; None without examples."""
    held = orders_lines.select("order_id", "product_id").distinct().withColumn("_in", F.lit(1.0))
    labelled = examples.join(held, ["order_id", "product_id"], "left").withColumn("label", F.coalesce("_in", F.lit(0.0)))
    if labelled.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="_features"), LogisticRegression(featuresCol="_features", maxIter=50, regParam=1e-4)]
    return Pipeline(stages=stages).fit(labelled)


def score_next_order(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``order_id, user_id, product_id, probability, product_rank``; without a
    model the share of past orders with the product stands in."""
    if model is None:
        scored = rows.withColumn("_p", F.col("order_share"))
    else:
        scored = model.transform(rows).withColumn("_p", vector_to_array("probability")[1]).drop("probability")
    best = Window.partitionBy("order_id").orderBy(F.desc("_p"), "product_id")
    return scored.select("order_id", "user_id", "product_id", F.col("_p").alias("probability"), F.row_number().over(best).alias("product_rank"))


def likely_products(scored: DataFrame) -> DataFrame:
    """``order_id, product_id``: of each order as many of the best products as
    promise the highest F1 score.

    The first k products promise about ``2 * (p_1 + ... + p_k) / (k + sum of all p)``.
    None at all is right with the chance that the order has none of them.
    """
    of = Window.partitionBy("order_id")
    sure = F.least("probability", F.lit(1 - 1e-9))
    promised = 2 * F.sum("probability").over(of.orderBy("product_rank")) / (F.col("product_rank") + F.sum("probability").over(of))
    none = F.exp(F.sum(F.log1p(-sure)).over(of))
    rows = scored.select("order_id", "product_id", "product_rank", promised.alias("_f1"), none.alias("_none"))
    best = F.max(F.struct("_f1", -F.col("product_rank"))).over(of)
    rows = rows.withColumn("_best", best)
    return rows.where((F.col("product_rank") <= -F.col("_best")["col2"]) & (F.col("_best")["_f1"] >= F.col("_none"))).select("order_id", "product_id")


def last_order_products(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """``user_id, product_id``: the distinct products of each shopper's latest prior order."""
    latest = (
        orders.where(F.col("eval_set") == "prior")
        .groupBy("user_id")
        .agg(F.max(F.struct("order_number", "order_id")).alias("_last"))
        .select("user_id", F.col("_last.order_id").alias("order_id"))
    )
    return prior_lines.select("order_id", "product_id").distinct().join(latest, "order_id").select("user_id", "product_id")


def order_f1(orders: DataFrame, predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """``order_id, f1`` for every order; both other tables hold distinct
    ``order_id, product_id`` rows.  An order without either scores 1."""
    size = lambda df, name: df.groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
    hits = size(predicted.join(truth, ["order_id", "product_id"]), "_hits")
    rows = orders.select("order_id").join(size(predicted, "_n"), "order_id", "left").join(size(truth, "_m"), "order_id", "left").join(hits, "order_id", "left").fillna(0)
    total = F.col("_n") + F.col("_m")
    return rows.select("order_id", F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.col("_hits") / F.greatest(total, F.lit(1))).alias("f1"))
