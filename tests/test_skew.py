"""Hot keys: one group holding a large share of the rows still gives exact results."""

import itertools

from pyspark.sql import functions as F

from retailflow.operators import customers as c
from retailflow.operators import grocery as g
from retailflow.operators import mining as m
from retailflow.operators import transactions as t
from tests.helpers import basket_rows, frame

HOT = 3000


def test_quarantine_flags_all_but_one_copy_of_a_hot_line(spark):
    prior = frame(spark, "order_lines_prior", [(1, 10, 1, 0)] * HOT + [(2, 10, 1, 0), (2, 11, 2, 1)])
    train = frame(spark, "order_lines_train", [(3, 10, 1, 0)])
    orders = frame(spark, "grocery_orders", [(o, 1, "prior", o, 1, 1, None) for o in (1, 2, 3)])
    products = frame(spark, "grocery_products", [(10, "a", 1, 1), (11, "b", 1, 1)])
    bad = g.quarantine_order_lines(g.union_order_lines(prior.repartition(7), train, True), orders, products)
    assert bad.count() == HOT - 1
    assert bad.where(F.array_contains("reasons", "repeated")).count() == HOT - 1


def test_dedupe_of_a_hot_customer(spark):
    rows = [("hot", None, None, "ACTIVE", "NONE", 20 + i % 50, f"p{i % 7}") for i in range(HOT)]
    rows += [("cold", 1.0, None, None, None, 30, "q")]
    kept = {r.customer_id: r for r in c.dedupe_customers(frame(spark, "fashion_customers", rows).repartition(5)).collect()}
    assert kept["hot"].age == 20 and kept["hot"].postal_code == "p0"
    assert len(kept) == 2


def test_hot_customer_day_basket(spark):
    rows = [("2021-03-01", "hot", f"{i % 40:010d}", 0.01, 1) for i in range(HOT)]
    rows += [("2021-03-01", "cold", "0000000001", 0.01, 1)]
    raw = frame(spark, "fashion_transactions", rows).repartition(6)
    sizes = {r.basket_size: r.n_baskets for r in t.basket_size_distribution(raw).collect()}
    assert sizes == {HOT: 1, 1: 1}
    baskets = t.build_baskets(t.normalize_transactions(raw)).collect()
    assert len(baskets) == 1 and len(baskets[0]["items"]) == HOT


def test_co_purchase_with_a_huge_basket(spark):
    big = [f"a{i:03d}" for i in range(150)]
    small = [["a000", "a001"], ["a000", "a001", "a002"], ["a001", "a002"], ["a000", "a002"], ["b1", "b2"], ["b1", "b2"]]
    baskets = [big] + small
    sets = spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(3)
    got = {(r.item_a, r.item_b): r.n_baskets for r in m.co_purchase_edges(basket_rows(sets), 3).collect()}
    counts = {}
    for b in baskets:
        for pair in itertools.combinations(sorted(set(b)), 2):
            counts[pair] = counts.get(pair, 0) + 1
    assert got == {k: v for k, v in counts.items() if v >= 3}
