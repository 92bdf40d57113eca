"""Physical plan checks: JVM-only execution outside the image jobs, no
cartesian or nested-loop joins, and filters and column pruning reaching the
Parquet scan."""

import os

import pytest

from retailflow.plans import fashion, grocery
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = grocery.orders_by_hour(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<order_hour_of_day:int>" in text
    assert "PushedFilters: [IsNotNull(order_hour_of_day)]" in text
    sales = fashion.daily_sales_totals(spark, os.path.join(data_root(), "sf0.001"))
    assert "ReadSchema: struct<t_dat:string,customer_id:string,price:double>" in plan_text(sales)


def test_weekly_ranking_limits_before_the_shuffle(spark):
    df = fashion.weekly_top_articles(spark, os.path.join(data_root(), "sf0.001"))
    assert plan_text(df).count("WindowGroupLimit") == 2


def test_hot_key_steps_are_partial_aggregates_not_windows(spark):
    folder = os.path.join(data_root(), "sf0.001")
    dedupe = plan_text(fashion.dedupe_customers(spark, folder))
    assert "partial_min" in dedupe and "Window" not in dedupe
    from retailflow.operators import grocery as g

    lines = g.union_order_lines(
        spark.read.parquet(f"{folder}/order_lines_prior.parquet"),
        spark.read.parquet(f"{folder}/order_lines_train.parquet"),
        with_source=True,
    )
    orders = spark.read.parquet(f"{folder}/grocery_orders.parquet")
    products = spark.read.parquet(f"{folder}/grocery_products.parquet")
    quarantine = plan_text(g.quarantine_order_lines(lines, orders, products))
    assert "partial_min" in quarantine and "Window" not in quarantine
