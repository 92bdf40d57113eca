"""Weekly demand forecasts and markdowns on small made-up sales."""

import datetime

import pytest

from retailflow.operators import demand
from retailflow.operators import transactions as t
from retailflow.plans.demand import forecast_article_demand
from tests.helpers import frame, write_tables

LAST = datetime.date(2022, 12, 31)


def _sales(units_per_week: dict[str, list[int]]) -> list[tuple]:
    """Sales of each article, given its units per week from the latest week back."""
    return [
        (str(LAST - datetime.timedelta(days=7 * week + i % 7)), f"c{i}", article, 0.1, 1)
        for article, weeks in units_per_week.items()
        for week, units in enumerate(weeks)
        for i in range(units)
    ]


def test_examples_equal_a_plain_count(spark):
    history = {"0000000001": [3, 0, 2, 5, 1, 4] * 10, "0000000002": [0, 0, 0, 0, 0, 7], "0000000003": [2]}
    weekly = demand.weekly_units(frame(spark, "fashion_transactions", _sales(history)))
    got = {(r.article_id, r.cut, r.ahead): r for r in demand.demand_examples(weekly, [0, 4]).collect()}
    want = {(a, c, h) for a, weeks in history.items() for c in (0, 4) for h in (1, 2, 3, 4) if any(weeks[c:])}
    assert set(got) == want
    for (article, cut, ahead), row in got.items():
        weeks = history[article] + [0] * 60
        assert row.units == (weeks[cut - ahead] if cut >= ahead else 0)
        assert [row[f"mean_{n}"] for n in demand.SPANS] == pytest.approx([sum(weeks[cut : cut + n]) / n for n in demand.SPANS])
        assert row.last_year == weeks[cut + 52 - ahead]
        assert row.before_last_year == sum(weeks[cut + 52 : cut + 56]) / 4


def test_known_weeks_are_forecast_from_earlier_ones_only(spark):
    steady = {f"000000001{i}": [4 * i] * 40 for i in range(6)}
    changed = {a: [50 if i % 2 else 0] * 3 + [1] + weeks[4:] for i, (a, weeks) in enumerate(steady.items())}
    found = []
    for history in (steady, changed):
        # One article holds the latest day in both.
        rows = _sales(history) + [(str(LAST), "c", "0000000099", 0.1, 1)]
        rows = demand.forecast_demand(demand.weekly_units(frame(spark, "fashion_transactions", rows))).collect()
        found.append({(r.article_id, r.week_start): r.forecast_units for r in rows if r.units is not None})
        coming = {r.week_start for r in rows if r.units is None}
        assert coming == {LAST + datetime.timedelta(days=d) for d in (1, 8, 15, 22)}
    assert found[0] == pytest.approx(found[1])
    assert all(value == pytest.approx(4 * int(article[-1]), abs=0.5) for (article, _), value in found[0].items())


@pytest.mark.parametrize("rows", [[], [("2022-02-30", "c", "1", 0.1, 1)], [("2022-02-03", "c", "1", None, 1)]])
def test_little_or_no_history(spark, scratch_dir, rows):
    table = forecast_article_demand(spark, write_tables(spark, scratch_dir, {"fashion_transactions": rows}))
    valid = bool(rows) and rows[0][0] == "2022-02-03"
    assert [r.forecast_units for r in table.collect()] == ([0.25] * 4 if valid else [])


def test_markdowns_by_hand(spark):
    rows = [
        ("2022-01-01", "a", "1", 0.5, 1), ("2022-01-02", "a", "1", 0.5, 1),
        ("2022-01-03", "a", "0000000001", 0.4, 1), ("2022-01-03", "b", "1", 0.4, 1), ("2022-01-03", "c", "1", 0.4, 2),
        ("2022-01-04", "a", "1", 0.6, 1), ("2022-02-30", "a", "1", 0.1, 1),
        # A tie of one day each: the higher price is the regular one.
        ("2022-01-01", "a", "2", 0.2, 1), ("2022-01-02", "a", "2", 0.1, 1),
        ("2022-01-01", "a", "3", float("nan"), 1), ("2022-01-01", "a", "3", float("inf"), 1), ("2022-01-01", "a", "3", 0.0, 1),
        ("2022-01-01", "a", "3", None, 1),
    ]
    got = {r[0]: tuple(r)[1:] for r in t.article_markdowns(frame(spark, "fashion_transactions", rows)).collect()}
    assert set(got) == {"0000000001", "0000000002"}
    assert got["0000000001"] == pytest.approx((0.5, 6, 3, 0.3, 0.2))
    assert got["0000000002"] == pytest.approx((0.2, 2, 1, 0.1, 0.5))
