"""Basket mining jobs: grocery and fashion frequent itemsets, association
rules, rule-based suggestions, purchase sequences and co-purchase edges.

Jobs given the same ``out_dir`` share baskets and the mined model: jobs that
report sets or rules mine and save it, suggestions use it if it is there.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowthModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import grocery as g
from retailflow.operators import mining as m
from retailflow.operators import transactions as t
from retailflow.plans.common import tables
from retailflow.plans.fashion import write_transaction_outputs
from retailflow.sources.sinks import job_dir
from retailflow.sources.tables import is_complete

GROCERY_MIN_SUPPORT = 0.01
GROCERY_MIN_CONFIDENCE = 0.2
BASKET_MIN_SUPPORT = 0.005
BASKET_MIN_CONFIDENCE = 0.1
CO_PURCHASE_MIN_COUNT = 10
#: One in so many customers must follow a purchase sequence.
SEQUENCE_SHARE = 10


def _grocery_model(spark: SparkSession, tables_dir: str, out: str) -> FPGrowthModel:
    prior, train = tables(spark, tables_dir, "order_lines_prior", "order_lines_train")
    baskets = g.order_baskets(g.union_order_lines(prior, train))
    model = m.fit_fpgrowth(baskets, GROCERY_MIN_SUPPORT, GROCERY_MIN_CONFIDENCE)
    model.write().overwrite().save(out)
    return FPGrowthModel.load(out)


def grocery_frequent_itemsets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product sets in at least one percent of grocery order baskets."""
    model = _grocery_model(spark, tables_dir, f"{out_dir or job_dir(spark, 'grocery_frequent_itemsets')}/model")
    return m.frequent_itemsets(model)


def grocery_association_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Single-consequent rules between grocery products (confidence >= 0.2)."""
    model = _grocery_model(spark, tables_dir, f"{out_dir or job_dir(spark, 'grocery_association_rules')}/model")
    return m.association_rules(model)


def _written_baskets(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The basket table of the transaction job in ``out``, which runs if it hasn't yet."""
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    if not is_complete(spark, f"{out}/baskets"):
        write_transaction_outputs(spark, raw, out)
    return spark.read.parquet(f"{out}/baskets")


def _basket_model(spark: SparkSession, baskets: DataFrame, out: str) -> FPGrowthModel:
    model = m.fit_fpgrowth(baskets, BASKET_MIN_SUPPORT, BASKET_MIN_CONFIDENCE)
    model.write().overwrite().save(out)
    return FPGrowthModel.load(out)


def basket_frequent_itemsets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article sets in at least half a percent of customer-day baskets, mined
    from the basket table the transaction job writes."""
    out = out_dir or job_dir(spark, "basket_frequent_itemsets")
    model = _basket_model(spark, _written_baskets(spark, tables_dir, out), f"{out}/model")
    return m.frequent_itemsets(model)


def basket_association_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Co-purchase rules between articles (confidence >= 0.1); the mined model
    is saved for reuse."""
    out = out_dir or job_dir(spark, "basket_association_rules")
    model = _basket_model(spark, _written_baskets(spark, tables_dir, out), f"{out}/model")
    return m.association_rules(model)


def recommend_from_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer-day basket with the articles its matching rules suggest."""
    out = out_dir or job_dir(spark, "recommend_from_rules")
    baskets = _written_baskets(spark, tables_dir, out)
    saved = is_complete(spark, f"{out}/model/data")
    model = FPGrowthModel.load(f"{out}/model") if saved else _basket_model(spark, baskets, f"{out}/model")
    return m.recommend_from_rules(baskets, m.association_rules(model))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that at least a tenth of all customers buy one after another on
    different days, to time follow-up offers."""
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    return m.purchase_sequences(t.dated_sales(raw), SEQUENCE_SHARE)


def co_purchase_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article pairs bought by one customer on one day in at least ten baskets,
    with lift."""
    (raw,) = tables(spark, tables_dir, "fashion_transactions")
    bought = t.dated_sales(raw).select(F.struct("customer_id", "day").alias("basket"), F.col("article_id").alias("item"))
    return m.co_purchase_edges(bought, CO_PURCHASE_MIN_COUNT)


CO_PURCHASE_EDGES_SQL = """
WITH sales AS (
  SELECT CASE WHEN regexp_full_match(t_dat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_dat AS DATE) END AS day,
         customer_id, lpad(article_id, 10, '0') AS article_id
  FROM fashion_transactions
),
b AS (SELECT DISTINCT customer_id, day, article_id FROM sales WHERE day IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, day FROM b)),
item AS (SELECT article_id, count(*) AS c FROM b GROUP BY article_id),
pairs AS (
  SELECT x.article_id AS item_a, y.article_id AS item_b, count(*) AS n_baskets
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.article_id < y.article_id
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT item_a, item_b, n_baskets, n_baskets * (SELECT n FROM n)::DOUBLE / (ia.c * ib.c) AS lift
FROM pairs JOIN item ia ON ia.article_id = item_a JOIN item ib ON ib.article_id = item_b
"""
