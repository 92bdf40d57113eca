"""Jobs that are given one output folder share ids, splits and models."""

import os

from retailflow.plans import fashion, mining, segments
from tests.conftest import data_root
from tests.helpers import write_tables


def test_suggestions_use_the_rules_mined_before(spark, scratch_dir, monkeypatch):
    tables, out = os.path.join(data_root(), "sf0.001"), f"{scratch_dir}/run"
    rules = mining.basket_association_rules(spark, tables, out).count()
    monkeypatch.setattr(mining.m, "fit_fpgrowth", lambda *_, **__: 1 / 0)
    assert rules >= 0 and mining.recommend_from_rules(spark, tables, out).count() > 0


def test_profiles_use_the_segments_made_before(spark, scratch_dir, monkeypatch):
    tables, out = os.path.join(data_root(), "sf0.001"), f"{scratch_dir}/run"
    made = segments.customer_segments_kmeans(spark, tables, out).count()
    monkeypatch.setattr(segments.s, "fit_segments", lambda *_, **__: 1 / 0)
    assert sum(r.n_customers for r in segments.segment_profiles(spark, tables, out).collect()) == made


def test_cohort_with_a_month_without_buyers(spark, scratch_dir):
    sales = [("2021-01-05", "a", "1", 0.1, 1), ("2021-03-05", "a", "1", 0.1, 1), ("2021-03-06", "a", "1", 0.1, 1)]
    sales += [("2021-01-09", "b", "1", 0.1, 1), ("2021-03-31", "c", "1", 0.1, 1), ("2022-02-30", "d", "1", 0.1, 1)]
    tables = write_tables(spark, f"{scratch_dir}/tables", {"fashion_transactions": sales})
    rows = {(str(r.cohort_month), r.months_since): (r.n_customers, r.n_active, r.retention) for r in fashion.customer_cohort_retention(spark, tables).collect()}
    assert rows == {("2021-01-01", 0): (2, 2, 1.0), ("2021-01-01", 1): (2, 0, 0.0), ("2021-01-01", 2): (2, 1, 0.5), ("2021-03-01", 0): (1, 1, 1.0)}
