"""Grocery shoppers' next orders: history, repurchase cycles, predictions for
open orders and their evaluation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import grocery as g
from retailflow.operators import next_basket as nb
from retailflow.plans.common import report, tables
from retailflow.sources.sinks import job_dir, write_parquet

#: Every so many shoppers serve to evaluate the model and not to learn.
EVALUATED = 5

_PRIOR_SQL = """
prior AS (SELECT DISTINCT order_id, user_id, order_number FROM grocery_orders WHERE eval_set = 'prior'),
held AS (
  SELECT p.user_id, l.product_id, p.order_number, min(l.add_to_cart_order) AS cart
  FROM order_lines_prior l JOIN prior p ON l.order_id = p.order_id
  GROUP BY p.order_id, p.user_id, p.order_number, l.product_id
),
shoppers AS (SELECT user_id, count(*) AS n, max(order_number) AS latest FROM prior GROUP BY user_id)"""

SHOPPER_PRODUCT_HISTORY_SQL = f"""
WITH {_PRIOR_SQL}
SELECT h.user_id, h.product_id, count(*) AS n_orders, min(h.order_number) AS first_order_number,
       max(h.order_number) AS last_order_number, any_value(s.latest) - max(h.order_number) AS orders_since_last,
       count(*)::DOUBLE / any_value(s.n) AS order_share, avg(h.cart) AS avg_cart_position
FROM held h JOIN shoppers s ON h.user_id = s.user_id
GROUP BY h.user_id, h.product_id
"""


def shopper_product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each shopper has bought before, how often and how recently."""
    return nb.shopper_product_history(*tables(spark, tables_dir, "grocery_orders", "order_lines_prior"))


PRODUCT_REPLENISHMENT_CYCLES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order FROM grocery_orders),
calendar AS (
  SELECT order_id, user_id, order_number,
         sum(CASE WHEN isnan(days_since_prior_order) THEN 0 ELSE coalesce(days_since_prior_order, 0) END)
           OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day
  FROM o
),
bought AS (
  SELECT DISTINCT c.*, l.product_id
  FROM (SELECT order_id, product_id FROM order_lines_prior UNION ALL SELECT order_id, product_id FROM order_lines_train) l
  JOIN calendar c ON l.order_id = c.order_id
),
gaps AS (
  SELECT product_id, user_id, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS gap
  FROM bought
)
SELECT g.product_id, any_value(p.product_name) AS product_name, count(DISTINCT g.user_id) AS n_shoppers,
       count(*) AS n_repurchases, avg(g.gap) AS avg_days, quantile_disc(g.gap, 0.5) AS median_days
FROM gaps g LEFT JOIN grocery_products p ON g.product_id = p.product_id
WHERE g.gap IS NOT NULL GROUP BY g.product_id
"""


def product_replenishment_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until shoppers buy the same product again, for timing reminders and offers."""
    orders, prior, train, products = tables(spark, tables_dir, "grocery_orders", "order_lines_prior", "order_lines_train", "grocery_products")
    return nb.replenishment_cycles(orders, g.union_order_lines(prior, train), products)


def _written_candidates(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Orders, both line tables, and the candidates of all train and test
    orders with ``eval_set``, written once under ``out``."""
    orders, prior, train = tables(spark, tables_dir, "grocery_orders", "order_lines_prior", "order_lines_train")
    write_parquet(nb.shopper_product_history(orders, prior), f"{out}/history")
    wanted = orders.where(F.col("eval_set").isin("train", "test"))
    rows = nb.candidates(spark.read.parquet(f"{out}/history"), wanted)
    sets = nb.distinct_orders(wanted).select("order_id", "eval_set")
    write_parquet(rows.join(sets, "order_id"), f"{out}/candidates")
    return orders, prior, train, spark.read.parquet(f"{out}/candidates")


def predict_next_grocery_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction job: learn from the latest known orders which products come
    back, and score those products for every open order.

    The model is saved as ``model`` and the predictions as ``predictions`` in
    ``out_dir``, by default a new folder; both replace earlier ones.
    """
    out = out_dir or job_dir(spark, "predict_next_grocery_orders")
    _, _, train, rows = _written_candidates(spark, tables_dir, out)
    model = nb.fit_next_order(rows.where(F.col("eval_set") == "train"), train)
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
        model = PipelineModel.load(f"{out}/model")
    write_parquet(nb.score_next_order(model, rows.where(F.col("eval_set") == "test")), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    report("predict_next_grocery_orders", "scored products", predictions.count())
    return predictions


REPEAT_LAST_ORDER_F1_SQL = f"""
WITH {_PRIOR_SQL},
evaluated AS (SELECT DISTINCT order_id, user_id FROM grocery_orders WHERE eval_set = 'train' AND user_id % {EVALUATED} = 0),
truth AS (
  SELECT DISTINCT e.order_id, l.product_id
  FROM evaluated e JOIN order_lines_train l ON l.order_id = e.order_id
  JOIN held h ON h.user_id = e.user_id AND h.product_id = l.product_id
),
latest AS (SELECT user_id, order_id FROM prior QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1),
guess AS (
  SELECT DISTINCT e.order_id, l.product_id
  FROM evaluated e JOIN latest p ON p.user_id = e.user_id JOIN order_lines_prior l ON l.order_id = p.order_id
),
n AS (
  SELECT e.order_id,
    (SELECT count(*) FROM truth t WHERE t.order_id = e.order_id) AS t,
    (SELECT count(*) FROM guess g WHERE g.order_id = e.order_id) AS g,
    (SELECT count(*) FROM guess g JOIN truth t ON g.order_id = t.order_id AND g.product_id = t.product_id
     WHERE g.order_id = e.order_id) AS hits
  FROM evaluated e
)
SELECT count(*) AS n_orders, avg(CASE WHEN t + g = 0 THEN 1.0 ELSE 2.0 * hits / (t + g) END) AS repeat_f1 FROM n
"""


def evaluate_next_order_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluation job: F1 of the predictions for shoppers the model has not
    seen, against repeating their last order."""
    out = out_dir or job_dir(spark, "evaluate_next_order_predictions")
    orders, prior, train, rows = _written_candidates(spark, tables_dir, out)
    rows = rows.where(F.col("eval_set") == "train")
    unseen = F.col("user_id") % EVALUATED == 0
    model = nb.fit_next_order(rows.where(~unseen), train)
    evaluated = nb.distinct_orders(orders.where((F.col("eval_set") == "train") & unseen)).select("order_id", "user_id")
    known = rows.where(unseen)
    truth = train.select("order_id", "product_id").distinct().join(known, ["order_id", "product_id"], "left_semi")
    predicted = nb.likely_products(nb.score_next_order(model, known))
    repeated = evaluated.join(nb.last_order_products(orders, prior), "user_id").select("order_id", "product_id")
    scores = nb.order_f1(evaluated, predicted, truth).withColumnRenamed("f1", "_model")
    scores = scores.join(nb.order_f1(evaluated, repeated, truth), "order_id")
    return scores.agg(F.count(F.lit(1)).alias("n_orders"), F.avg("_model").alias("model_f1"), F.avg("f1").alias("repeat_f1"))
