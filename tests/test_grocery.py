"""Grocery operators on small made-up tables with known answers."""

import os

import pytest
from pyspark.sql import functions as F

from retailflow.operators import grocery as g
from retailflow.plans import grocery as jobs
from tests.helpers import frame, write_tables

ORDERS = [
    (1, 10, "prior", 1, 0, 8, None),
    (2, 10, "prior", 2, 3, 8, 7.0),
    (3, 10, "train", 3, 3, 17, 30.0),
    (4, 20, "prior", 1, 6, 23, None),
    (5, 20, "test", 2, 0, 8, 0.0),
]
PRODUCTS = [
    (100, "Banana", 1, 1),
    (101, "Milk", 2, 2),
    (102, 'Bread, 12" loaf', 3, 3),
    (103, "Apple", 1, 1),
]
PRIOR = [(1, 100, 1, 0), (1, 101, 2, 0), (2, 100, 1, 1), (4, 102, 1, 0), (4, 999, 2, 0)]
TRAIN = [(3, 100, 1, 1), (3, 101, 2, 1), (3, 103, 3, 0)]


@pytest.fixture()
def t(spark):
    return {
        "orders": frame(spark, "grocery_orders", ORDERS),
        "products": frame(spark, "grocery_products", PRODUCTS),
        "prior": frame(spark, "order_lines_prior", PRIOR),
        "train": frame(spark, "order_lines_train", TRAIN),
    }


def lines(t):
    return g.union_order_lines(t["prior"], t["train"])


def test_union_keeps_every_row(t):
    assert lines(t).count() == 8


def test_clean_order_lines_counts_before_joining(t):
    rows = g.clean_order_lines(t["orders"], t["products"], t["prior"], t["train"]).collect()
    per_order = {}
    for r in rows:
        per_order[r.order_id] = per_order.get(r.order_id, 0) + 1
    # Order 4 qualifies with two lines, then loses the unknown product 999.
    assert per_order == {1: 2, 3: 3, 4: 1}


def test_top_products_ties_by_id(t):
    got = [(r.product_id, r.n_lines, r.product_name) for r in g.top_products(lines(t), t["products"]).collect()]
    assert sorted(got, key=lambda x: (-x[1], x[0])) == [
        (100, 3, "Banana"),
        (101, 2, "Milk"),
        (102, 1, 'Bread, 12" loaf'),
        (103, 1, "Apple"),
    ]


def test_top_products_limit_before_name_lookup(spark, t):
    # 999 is among the top two but unknown, so only one named row remains.
    extra = frame(spark, "order_lines_prior", [(9, 999, 1, 0)] * 5)
    got = g.top_products(lines(t).unionByName(extra), t["products"], k=2).collect()
    assert [(r.product_id, r.n_lines) for r in got] == [(100, 3)]


def test_top_aisles_pool(t):
    full = {r.aisle_id: r.n_lines for r in g.top_aisles(lines(t), t["products"], pool=None).collect()}
    assert full == {1: 4, 2: 2, 3: 1}
    pooled = {r.aisle_id: r.n_lines for r in g.top_aisles(lines(t), t["products"], pool=2).collect()}
    assert pooled == {1: 3, 2: 2}


def test_orders_by_hour_and_dow(t):
    assert {r[0]: r[1] for r in g.orders_by_hour(t["orders"]).collect()} == {8: 3, 17: 1, 23: 1}
    assert {r[0]: r[1] for r in g.orders_by_dow(t["orders"]).collect()} == {0: 2, 3: 2, 6: 1}


def test_reorder_gap_distribution_smallest_gaps(t):
    assert {r[0]: r[1] for r in g.reorder_gap_distribution(t["orders"]).collect()} == {0.0: 1, 7.0: 1, 30.0: 1}
    assert {r[0]: r[1] for r in g.reorder_gap_distribution(t["orders"], n=2).collect()} == {0.0: 1, 7.0: 1}


def test_reorder_ratio(t):
    got = {r.reordered: (r.n_lines, r.pct) for r in g.reorder_ratio(lines(t)).collect()}
    assert got == {0: (5, 62.5), 1: (3, 37.5)}


def test_reorder_ratio_without_valid_lines(spark):
    empty = frame(spark, "order_lines_prior", [(1, 1, 1, 7)])
    got = {r.reordered: (r.n_lines, r.pct) for r in g.reorder_ratio(empty).collect()}
    assert got == {0: (0, None), 1: (0, None)}


def test_order_baskets_distinct_and_min_two(spark):
    rows = [(1, 5, 1, 0), (1, 5, 2, 0), (2, 7, 1, 0), (2, 6, 2, 0), (2, 7, 3, 1)]
    got = {r.order_id: r["items"] for r in g.order_baskets(frame(spark, "order_lines_prior", rows)).collect()}
    assert got == {2: [6, 7]}


def test_quarantine_flags_each_copy_after_the_first(spark, t):
    prior = frame(spark, "order_lines_prior", PRIOR + [(1, 100, 1, 0), (1, 100, 1, 0), (2, 101, None, 3)])
    bad = g.quarantine_order_lines(g.union_order_lines(prior, t["train"], True), t["orders"], t["products"])
    got = sorted((r.order_id, r.product_id, tuple(r.reasons)) for r in bad.collect())
    assert got == [
        (1, 100, ("repeated",)),
        (1, 100, ("repeated",)),
        (2, 101, ("bad_reordered", "no_cart_position")),
        (4, 999, ("unknown_product",)),
    ]


def test_cleaning_export_round_trips_quotes_and_spaces(spark, scratch_dir):
    # Made-up product names with quotes, commas, surrounding spaces and accents.
    products = PRODUCTS + [(104, '  "Crème", brûlée  ', 1, 1), (105, None, 1, 1)]
    folder = write_tables(
        spark,
        f"{scratch_dir}/tables",
        {
            "grocery_orders": ORDERS,
            "grocery_products": products,
            "order_lines_prior": PRIOR + [(2, 104, 2, 0), (2, 105, 3, 0)],
            "order_lines_train": TRAIN,
        },
    )
    out = f"{scratch_dir}/export"
    got = jobs.clean_grocery_order_lines(spark, folder, out_dir=out)
    names = sorted((r.product_name or "<null>") for r in got.collect())
    assert '  "Crème", brûlée  ' in names and "<null>" in names
    files = lambda folder: [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files(out)) > 1
    single = jobs.clean_grocery_order_lines(spark, folder, out_dir=f"{out}_single", single_file=True)
    assert len(files(f"{out}_single")) == 1 and single.count() == got.count()


def test_missing_input_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        jobs.clean_grocery_order_lines(spark, f"{scratch_dir}/nothing")


def test_summaries_cover_six_tables(spark, scratch_dir, t):
    folder = write_tables(
        spark,
        f"{scratch_dir}/tables",
        {"grocery_orders": ORDERS, "grocery_products": PRODUCTS, "order_lines_prior": PRIOR, "order_lines_train": TRAIN},
    )
    got = jobs.grocery_order_summaries(spark, folder, out_dir=f"{scratch_dir}/out")
    counts = {r.summary: r["count"] for r in got.groupBy("summary").count().collect()}
    assert counts == {
        "top_products": 4,
        "orders_by_hour": 3,
        "orders_by_dow": 3,
        "reorder_gap_distribution": 3,
        "top_aisles": 3,
        "reorder_ratio": 2,
    }
    assert got.where(F.col("summary") == "reorder_ratio").agg(F.sum("pct")).first()[0] == 100.0
