"""Fashion operators on small made-up tables with known answers."""

import datetime

import pytest
from pyspark.sql import functions as F

from retailflow.operators import articles as a
from retailflow.operators import customers as c
from retailflow.operators import transactions as t
from retailflow.plans import fashion as jobs
from tests.helpers import frame, write_tables

# Made-up transactions, customers and articles (customer ids shortened).
TX = [
    ("2020-09-01", "c1", "0100000001", 0.05, 1),
    ("2020-09-01", "c1", "0100000001", 0.05, 1),
    ("2020-09-01", "c2", "100000001", 0.05, 2),
    ("2020-09-01", "c2", "0100000002", 0.03, 2),
    ("2020-09-02", "c2", "0100000003", 0.02, 1),
    ("2020-09-20", "c3", "0100000002", 0.03, 1),
    ("2020-09-21", "c4", "0100000003", 0.02, 2),
    ("2020-09-22", "c1", "0100000002", 0.03, 2),
    ("2020-09-22", "c5", "0100000002", 0.03, 2),
]
CUSTOMERS = [
    ("c1", 1.0, 1.0, " active ", "Regularly", 20, "p1"),
    ("c1", 1.0, 1.0, " active ", "Regularly", 20, "p1"),
    ("c2", None, None, "PRE-CREATE", "NONE", 30, "p2"),
    ("c3", None, None, "LEFT CLUB", "Monthly", 101, "p3"),
    ("c4", 1.0, None, None, "None", 15, "p4"),
    ("c5", None, None, "other", "weekly", 100, "p5"),
    ("c6", 1.0, 1.0, "ACTIVE", "NO", 99, "p6"),
]
ARTICLES = [
    ("0100000001", 1000000, "Plain vest", "Vest", "Upper body", "Black", "Jersey", "Soft, narrow straps."),
    ("100000002", 1000000, "Linen shirt", "Shirt", "Upper body", None, "Shirts", None),
    ("0100000003", 1000000, None, "Socks", "Hosiery", "White", None, "Three pairs."),
    ("0100000009", 1000000, "Wool coat", "Coat", "Outerwear", "Grey", "Coats", "Never sold."),
]


@pytest.fixture()
def raw(spark):
    return frame(spark, "fashion_transactions", TX)


def test_clean_transactions_keep_every_row(raw):
    clean = t.normalize_transactions(raw)
    assert clean.count() == 9
    assert t.sold_article_ids(clean).count() == 3


def test_baskets_keep_repeats(raw):
    baskets = t.build_baskets(t.normalize_transactions(raw)).collect()
    got = {(r.customer_id, r.t_dat_date): r["items"] for r in baskets}
    assert got == {
        ("c1", datetime.date(2020, 9, 1)): ["0100000001", "0100000001"],
        ("c2", datetime.date(2020, 9, 1)): ["0100000001", "0100000002"],
    }


def test_baskets_group_null_days_per_customer(spark):
    rows = [("bad", "c1", "1", 1.0, 1), ("2021-02-30", "c1", "2", 1.0, 1), (None, "c2", "3", 1.0, 1)]
    baskets = t.build_baskets(t.normalize_transactions(frame(spark, "fashion_transactions", rows))).collect()
    assert [(r.customer_id, r.t_dat_date, r["items"]) for r in baskets] == [
        ("c1", None, ["0000000001", "0000000002"])
    ]


def test_prepare_articles(spark, raw):
    sold = t.sold_article_ids(t.normalize_transactions(raw))
    got = {r.article_id: r for r in a.prepare_articles(frame(spark, "fashion_articles", ARTICLES), sold).collect()}
    assert set(got) == {"0100000001", "0100000002", "0100000003"}
    assert got["0100000002"].colour_group_name == "Unknown"
    assert got["0100000002"].detail_desc == "Unknown"
    assert got["0100000003"].prod_name == "Unknown"


def test_prepare_customers_matches_expected(spark, raw):
    prepared = c.prepare_customers(frame(spark, "fashion_customers", CUSTOMERS), raw)
    got = sorted(tuple(r) for r in prepared.collect())
    assert got == [
        ("c1", 20, 1.0, 1.0, 0, 2),
        ("c2", 30, 0.0, 0.0, 1, 0),
        ("c3", 20, 0.0, 0.0, 2, 1),
        ("c4", 15, 1.0, 0.0, -1, 0),
        ("c5", 100, 0.0, 0.0, -1, 0),
    ]


def test_all_null_ages_stay_null(spark, raw):
    rows = [(cid, None, None, None, None, None, "p") for cid in ("c1", "c2")]
    prepared = c.prepare_customers(frame(spark, "fashion_customers", rows), raw)
    assert [r.age for r in prepared.collect()] == [None, None]


def test_lower_median_is_an_actual_value(spark):
    df = spark.createDataFrame([(v,) for v in [20, 30, 40, 50]], "age int")
    assert c.lower_median(df, "age").first()[0] == 30


def test_dedupe_survivor_is_repeatable(spark):
    rows = [
        ("c1", 1.0, None, "ACTIVE", "NONE", 40, "z"),
        ("c1", None, None, "active", "NONE", 30, "y"),
        ("c1", None, None, "ACTIVE", "NONE", 35, "x"),
    ]
    df = frame(spark, "fashion_customers", rows)
    for parts in (1, 3):
        kept = c.dedupe_customers(df.repartition(parts)).collect()
        assert [tuple(r) for r in kept] == [("c1", None, None, "ACTIVE", "NONE", 35, "x")]


def test_approx_median_within_rank_error(spark, raw):
    ages = spark.createDataFrame([(v,) for v in range(15, 101)] * 7, "age int")
    got = c.approx_median(ages, "age", 0.01).first()
    values = sorted(range(15, 101)) * 7
    values.sort()
    n = len(values)
    target = -(-n // 2)
    ranks = [i + 1 for i, v in enumerate(values) if v == got[0]]
    assert got[1] == n
    assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_validation_reasons(spark):
    rows = [
        ("2021-03-01", "c1", "0100000001", 0.1, 1),
        ("2021-02-30", "c1", "9.0E8", 0.0, 1),
        (None, "zz", "0123456789012", None, 2),
    ]
    customers = frame(spark, "fashion_customers", [("c1", None, None, None, None, 30, "p")])
    got = [tuple(r.reasons) for r in t.validate_transactions(frame(spark, "fashion_transactions", rows), customers).collect()]
    assert sorted(got) == [
        ("bad_article", "bad_date", "bad_price"),
        ("bad_article", "bad_date", "bad_price", "unknown_customer"),
    ]


def test_sales_trend_uses_smallest_attribute(spark, raw):
    articles = frame(spark, "fashion_articles", ARTICLES + [("0100000001", 1, "x", "y", "Upper body", "Aqua", None, None)])
    trend = t.sales_by_attribute(raw, articles, "colour_group_name", "month", "month")
    got = {r.colour_group_name: r.units for r in trend.collect()}
    assert got == {"Aqua": 3, "Unknown": 4, "White": 2}


def test_transaction_job_writes_three_outputs(spark, scratch_dir):
    folder = write_tables(spark, f"{scratch_dir}/tables", {"fashion_transactions": TX})
    clean = jobs.prepare_fashion_transactions(spark, folder, out_dir=f"{scratch_dir}/out")
    assert clean.count() == 9
    assert spark.read.parquet(f"{scratch_dir}/out/baskets").count() == 2
    sold = spark.read.option("header", True).csv(f"{scratch_dir}/out/sold_articles")
    assert sorted(r[0] for r in sold.collect()) == ["0100000001", "0100000002", "0100000003"]


def test_article_job_needs_sold_list(spark, scratch_dir):
    articles = frame(spark, "fashion_articles", ARTICLES)
    with pytest.raises(FileNotFoundError):
        jobs.prepare_articles_from_list(spark, articles, f"{scratch_dir}/missing", f"{scratch_dir}/out")


def test_weekly_top_articles_ranks(spark, raw):
    top = t.weekly_top_articles(raw, k=1).where(F.col("week_start") == datetime.date(2020, 8, 31)).collect()
    assert [(r.article_id, r.units, r.buyers) for r in top] == [("0100000001", 3, 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_median_age_rank_on_tables(spark, scale):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), scale)
    got = jobs.approx_median_age(spark, folder).first()
    customers = spark.read.parquet(f"{folder}/fashion_customers.parquet")
    raw = spark.read.parquet(f"{folder}/fashion_transactions.parquet")
    ages = sorted(r.age for r in c.purchasing_customer_ages(customers, raw).collect() if r.age is not None)
    assert got.n_ages == len(ages)
    target = -(-len(ages) // 2)
    ranks = [i + 1 for i, v in enumerate(ages) if v == got.median_age]
    assert any(abs(r - target) <= 0.01 * len(ages) for r in ranks)


def test_validation_job_writes_both_tables(spark, scratch_dir):
    customers = [("c1", None, None, None, None, 30, "p"), ("c2", None, None, None, None, 30, "p")]
    folder = write_tables(spark, f"{scratch_dir}/tables", {"fashion_transactions": TX, "fashion_customers": customers})
    out = f"{scratch_dir}/out"
    quarantined = jobs.validate_fashion_transactions(spark, folder, out_dir=out)
    passing = spark.read.parquet(f"{out}/checked/outcome=passing")
    assert quarantined.count() + passing.count() == len(TX)
    assert quarantined.count() == 3
    assert passing.where(F.size("reasons") > 0).count() == 0


def test_hexadecimal_customer_ids_are_grouped_as_bytes(spark):
    ids = ["ab12", "AB12", "abc", "0abc", "", "zz", "ab 12"]
    clean = spark.createDataFrame([(c, None, x) for c in ids for x in "ba"], "customer_id string, t_dat_date date, article_id string")
    baskets = t.build_baskets(clean)
    assert "unhex(" in baskets._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.customer_id, r["items"]) for r in baskets.collect()) == [(c, ["a", "b"]) for c in sorted(ids)]
