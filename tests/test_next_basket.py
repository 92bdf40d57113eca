"""Next-basket jobs on small order logs made up here."""

import pytest

from retailflow.operators import next_basket as nb
from retailflow.plans import next_basket as plans
from tests.conftest import data_root
from tests.helpers import frame, write_tables
from tests.oracle import duck


def order(order_id, user, kind, number, gap=7.0):
    return (order_id, user, kind, number, 1, 10, gap)


def shop(spark, folder, orders, prior, train):
    products = [(p, f"p{p}", 1, 1) for p in range(1, 9)]
    lines = lambda rows: [(o, p, at, 0) for at, (o, p) in enumerate(rows, 1)]
    return write_tables(
        spark, folder, {"grocery_orders": orders, "order_lines_prior": lines(prior), "order_lines_train": lines(train), "grocery_products": products}
    )


def regular_shoppers(n=60):
    """Everybody buys product 1 each time and one other product once; only 1 comes back."""
    orders, prior, train = [], [], []
    for u in range(1, n + 1):
        for k in range(1, 5):
            orders.append(order(100 * u + k, u, "prior", k, None if k == 1 else 7.0))
            prior.append((100 * u + k, 1))
        prior.append((100 * u + 4, 2 + u % 7))
        orders.append(order(100 * u + 5, u, "test" if u % 3 == 0 else "train", 5))
        if u % 3:
            train += [(100 * u + 5, 1), (100 * u + 5, 8 if u % 7 != 6 else 3)]
    return orders, prior, train


def test_often_bought_products_score_higher(spark, scratch_dir):
    orders, prior, train = regular_shoppers()
    folder = shop(spark, f"{scratch_dir}/shop", orders + orders[:3], prior, train)
    rows = plans.predict_next_grocery_orders(spark, folder, f"{scratch_dir}/out").collect()
    assert len(rows) == 2 * 20 and len({(r.order_id, r.product_id) for r in rows}) == 40
    assert all((r.product_rank == 1) == (r.product_id == 1) for r in rows)
    assert all((r.probability > 0.9) == (r.product_id == 1) for r in rows)
    # The folder can be written again.
    assert plans.predict_next_grocery_orders(spark, folder, f"{scratch_dir}/out").count() == 40


def test_evaluation_of_a_clear_case(spark, scratch_dir):
    """The truth is product 1 alone; the last order has one product more."""
    folder = shop(spark, f"{scratch_dir}/shop", *regular_shoppers())
    got = plans.evaluate_next_order_predictions(spark, folder).first()
    assert got.n_orders == 8 and got.model_f1 == 1.0 and got.repeat_f1 == pytest.approx(2 / 3)


def test_without_examples(spark, scratch_dir):
    orders, prior, _ = regular_shoppers(6)
    folder = shop(spark, f"{scratch_dir}/shop", [o for o in orders if o[2] != "train"], prior, [])
    rows = plans.predict_next_grocery_orders(spark, folder).collect()
    assert {(r.product_rank, r.probability) for r in rows} == {(1, 1.0), (2, 0.25)}
    assert tuple(plans.evaluate_next_order_predictions(spark, folder).first()) == (0, None, None)


def test_f1_by_hand(spark):
    pairs = lambda rows: spark.createDataFrame(rows, "order_id long, product_id long")
    orders = spark.createDataFrame([(1,), (2,), (3,)], "order_id long")
    got = nb.order_f1(orders, pairs([(1, 1), (1, 2), (2, 1)]), pairs([(1, 2), (1, 3), (1, 4)]))
    assert {r.order_id: r.f1 for r in got.collect()} == {1: 0.4, 2: 0.0, 3: 1.0}


def test_likely_products_stop_where_f1_falls(spark):
    rows = [(1, 1, 1, 0.9, 1), (1, 1, 2, 0.8, 2), (1, 1, 3, 0.05, 3), (2, 2, 1, 0.1, 1), (2, 2, 2, 0.1, 2)]
    scored = spark.createDataFrame(rows, "order_id long, user_id long, product_id long, probability double, product_rank int")
    assert {tuple(r) for r in nb.likely_products(scored).collect()} == {(1, 1), (1, 2)}


def test_repeating_the_last_order_matches_sql(spark):
    folder = f"{data_root()}/sf0.001"
    got = plans.evaluate_next_order_predictions(spark, folder).first()
    (want,) = duck(folder, plans.REPEAT_LAST_ORDER_F1_SQL)[1]
    assert got.n_orders == want[0] and got.repeat_f1 == pytest.approx(want[1])
    assert 0 <= got.model_f1 <= 1


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_calendar_in_blocks(spark, block):
    rows = [order(i, 1, "prior", i, [None, 3.0, float("nan"), 0.5][i % 4]) for i in range(1, 21)] + [order(90, 2, "test", 1, 5.0)]
    got = {r.order_id: r.day for r in nb.order_days(frame(spark, "grocery_orders", rows + rows[:5]), block).collect()}
    day, want = 0.0, {90: 5.0}
    for i in range(1, 21):
        want[i] = day = day + [0, 3.0, 0, 0.5][i % 4]
    assert got == want


def test_gaps_of_a_product_that_everybody_buys(spark):
    orders = [order(10 * u + k, u, "prior", k, float(u % 5)) for u in range(1, 301) for k in (1, 2, 3)]
    lines = [(o[0], 1, 1, 0) for o in orders] + [(11, 2, 2, 0), (13, 2, 1, 0), (21, 3, 1, 0)]
    products = frame(spark, "grocery_products", [(1, "hot", 1, 1)])
    got = nb.replenishment_cycles(frame(spark, "grocery_orders", orders), frame(spark, "order_lines_prior", lines), products)
    assert {tuple(r) for r in got.collect()} == {(1, "hot", 300, 600, 2.0, 2.0), (2, None, 1, 1, 2.0, 2.0)}
