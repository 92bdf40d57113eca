"""Basket mining against brute force."""

import datetime
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from retailflow.operators import grocery as g
from retailflow.operators import mining as m
from retailflow.operators import transactions as t
from tests.conftest import data_root
from tests.helpers import basket_rows


def brute_itemsets(baskets: list[list], min_support: float) -> dict[tuple, int]:
    """Every frequent set by level-wise counting over the baskets."""
    baskets = [set(b) for b in baskets]
    need = min_support * len(baskets)
    result = {}
    level = {(i,) for b in baskets for i in b}
    size = 1
    while level:
        counts = {s: sum(1 for b in baskets if set(s) <= b) for s in level}
        frequent = {s: n for s, n in counts.items() if n >= need}
        result.update(frequent)
        items = sorted({i for s in frequent for i in s})
        size += 1
        level = {
            c for c in itertools.combinations(items, size)
            if all(sub in frequent for sub in itertools.combinations(c, size - 1))
        }
    return result


def brute_rules(itemsets: dict[tuple, int], n: int, min_conf: float) -> dict[tuple, tuple]:
    rules = {}
    for s, freq in itemsets.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = tuple(x for x in s if x != c)
            conf = freq / itemsets[ante]
            if conf >= min_conf:
                rules[(ante, c)] = (conf, conf / (itemsets[(c,)] / n), freq / n)
    return rules


def test_example_rules(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["a", "b", "c"],), (["a", "c"],), (["b", "d"],)], "items array<string>")
    model = m.fit_fpgrowth(baskets, 0.5, 0.6)
    sets = {tuple(r["items"]): r.freq for r in m.frequent_itemsets(model).collect()}
    assert sets == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2}
    rules = {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift, r.support) for r in m.association_rules(model).collect()}
    assert rules.keys() == {(("a",), "b"), (("b",), "a"), (("a",), "c"), (("c",), "a")}
    assert rules[(("c",), "a")] == pytest.approx((1.0, 4 / 3, 0.5))
    assert rules[(("a",), "b")] == pytest.approx((2 / 3, 8 / 9, 0.5))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grocery_itemsets_and_rules_match_brute_force(spark, scale):
    folder = os.path.join(data_root(), scale)
    prior = spark.read.parquet(f"{folder}/order_lines_prior.parquet")
    train = spark.read.parquet(f"{folder}/order_lines_train.parquet")
    baskets = g.order_baskets(g.union_order_lines(prior, train))
    lists = [list(r["items"]) for r in baskets.collect()]
    model = m.fit_fpgrowth(baskets, 0.05, 0.2)
    want = brute_itemsets(lists, 0.05)
    got = {tuple(r["items"]): r.freq for r in m.frequent_itemsets(model).collect()}
    assert got == want
    want_rules = brute_rules(want, len(lists), 0.2)
    got_rules = {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift, r.support) for r in m.association_rules(model).collect()}
    assert got_rules.keys() == want_rules.keys()
    for key, value in want_rules.items():
        assert got_rules[key] == pytest.approx(value)


def test_recommend_from_rules_matches_brute_force(spark):
    # Made-up baskets; one has a null day.
    rows = [("c1", "2021-01-01", ["a", "b"]), ("c2", "2021-01-01", ["a", "c", "a"]), ("c3", None, ["b", "c"]), ("c4", "2021-01-02", ["d", "e"])]
    baskets = spark.createDataFrame(rows, "customer_id string, t_dat_date string, items array<string>")
    rules = spark.createDataFrame(
        [(["a"], ["d"]), (["a", "b"], ["c"]), (["c"], ["a"]), (["b", "c"], ["e"]), (["d"], ["e"])],
        "antecedent array<string>, consequent array<string>",
    )
    got = {r.customer_id: r.prediction for r in m.recommend_from_rules(baskets, rules).collect()}
    assert got == {"c1": ["c", "d"], "c2": ["d"], "c3": ["a", "e"], "c4": []}


def test_recommend_from_rules_small(spark):
    baskets = spark.createDataFrame([("c1", "d", ["a", "b"])], "customer_id string, t_dat_date string, items array<string>")
    rules = spark.createDataFrame([(["a"], ["z"])], "antecedent array<string>, consequent array<string>")
    got = m.recommend_from_rules(baskets, rules).collect()
    assert got[0].prediction == ["z"]


def test_purchase_sequences_keep_purchases_of_popular_articles_only(spark, monkeypatch):
    kept, keep = [], m.stored
    monkeypatch.setattr(m, "stored", lambda df, job: kept.append(keep(df, job)) or kept[-1])
    rows = [(f"c{c}", datetime.date(2022, 1, 1 + d), x) for c in range(30) for d, x in enumerate(["a", f"rare{c}", "b"])]
    found = m.purchase_sequences(spark.createDataFrame(rows, "customer_id string, day date, article_id string")).collect()
    assert [(r["items"], r.n_customers) for r in found] == [(["a", "b"], 30)]
    assert {r.article_id for r in kept[0].collect()} == {"a", "b"}


def test_rules_are_matched_without_moving_baskets(spark):
    rules = spark.createDataFrame([(["a", "b"], ["c"]), (["a"], ["d"]), (["b"], ["a"])], "antecedent array<string>, consequent array<string>")
    rows = [("p", None, ["a", "b", "x"]), ("q", None, ["a", "a", "d"]), ("r", None, ["x", "y"]), ("r", None, ["x", "b"])]
    found = m.recommend_from_rules(spark.createDataFrame(rows, "customer_id string, t_dat_date date, items array<string>"), rules)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.customer_id, r.prediction) for r in found.collect()) == [("p", ["c", "d"]), ("q", []), ("r", []), ("r", ["a"])]


def test_fpgrowth_reads_frequent_items_only(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(m.FPGrowth, "fit", lambda self, baskets: seen.extend(sorted(r["items"]) for r in baskets.collect()))
    m.fit_fpgrowth(spark.createDataFrame([(["a", "b"],), (["a", "a"],), (["c"],), (["d", "b"],)], "items array<string>"), 0.5)
    assert sorted(seen) == [[], ["a"], ["a", "b"], ["b"]]


def test_baskets_of_rare_items_count_for_support(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["a", "b", "x"],), (["a"],), (["c"],), (["d"],)], "items array<string>")
    found = lambda support: {tuple(r["items"]): r.freq for r in m.frequent_itemsets(m.fit_fpgrowth(baskets, support)).collect()}
    assert found(0.4) == {("a",): 3, ("b",): 2, ("a", "b"): 2}
    assert found(0.41) == {("a",): 3} and found(0.9) == {}


def test_co_purchase_edges_match_pair_counting(spark):
    folder = os.path.join(data_root(), "sf0.001")
    raw = spark.read.parquet(f"{folder}/fashion_transactions.parquet")
    sets = t.dated_sales(raw).groupBy("customer_id", "day").agg(F.collect_set("article_id").alias("items"))
    lists = [sorted(set(r["items"])) for r in sets.collect()]
    n = len(lists)
    single, pair = {}, {}
    for b in lists:
        for i in b:
            single[i] = single.get(i, 0) + 1
        for x, y in itertools.combinations(b, 2):
            pair[(x, y)] = pair.get((x, y), 0) + 1
    want = {k: (v, v * n / (single[k[0]] * single[k[1]])) for k, v in pair.items() if v >= 3}
    got = {(r.item_a, r.item_b): (r.n_baskets, r.lift) for r in m.co_purchase_edges(basket_rows(sets), 3).collect()}
    assert got.keys() == want.keys()
    for k, (cnt, lift) in want.items():
        assert got[k][0] == cnt and got[k][1] == pytest.approx(lift)


@pytest.mark.parametrize("block", [7, 1000])
def test_co_purchase_edges_of_large_baskets(spark, block):
    """Ten equal baskets of 40 items have 780 pairs, whether or not they are split into blocks."""
    baskets = spark.createDataFrame([([f"{i:03d}" for i in range(40)] + [f"only{b}"],) for b in range(10)], "items array<string>")
    edges = m.co_purchase_edges(basket_rows(baskets), 10, block).collect()
    assert len({(r.item_a, r.item_b) for r in edges}) == len(edges) == 780
    assert all(r.n_baskets == 10 and r.lift == 1.0 and r.item_a < r.item_b for r in edges)
    assert m.co_purchase_edges(basket_rows(baskets.limit(0))).count() == 0


def test_co_purchase_edges_count_repeats_once_and_shuffle_no_pairs(spark):
    rows = [(b, item) for b in range(4) for item in "xyz"] + [(9, "x"), (9, "y")]
    edges = m.co_purchase_edges(spark.createDataFrame(rows * 3, "basket int, item string"), 5)
    assert edges._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in edges.collect()] == [("x", "y", 5, 1.0)]


def test_purchase_sequences_equal_brute_force(spark):
    rng = random.Random(5)
    day = lambda n: datetime.date(2022, 1, 1) + datetime.timedelta(n)
    rows = [(f"c{c}", day(rng.randrange(12)), rng.choice("aaabbcd")) for c in range(40) for _ in range(rng.randint(1, 9))]
    rows += [(f"c{c}", day(0), f"rare{c}") for c in range(40, 50)]
    bought = {}
    for customer, when, article in rows:
        bought.setdefault(customer, {}).setdefault(when, set()).add(article)

    def follows(days, items):
        at = 0
        for when in sorted(days):
            if at < len(items) and items[at] in days[when]:
                at += 1
        return at == len(items)

    count = lambda items: sum(follows(days, items) for days in bought.values())
    want, longer = {}, [(x,) for x in "abcd"]
    while longer:
        kept = [s for s in longer if 10 * count(s) >= len(bought)]
        want |= {s: (count(s), count(s) / len(bought), count(s) / count(s[:-1])) for s in kept if len(s) > 1}
        longer = [(*s, x) for s in kept for x in "abcd"]
    sales = spark.createDataFrame(rows + rows[:20], "customer_id string, day date, article_id string")
    got = {tuple(r["items"]): (r.n_customers, r.support, r.confidence) for r in m.purchase_sequences(sales).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(got[s] == pytest.approx(want[s]) for s in want)
    assert m.purchase_sequences(sales.limit(0)).count() == 0
