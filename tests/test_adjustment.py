"""Prices adjusted for corporate actions, on small made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from eodlake.operators import adjustment

DAY = dt.date(2026, 1, 5)


def frames(spark):
    """Closes of 100 on days 0, 1, 4 and 5 for a series with a symbol, one without and one without actions."""
    bars = [(DAY + dt.timedelta(days=d), "twse", s, *[100.0] * 4) for s in ("1101", None, "2330") for d in (0, 1, 4, 5)]
    actions = [
        (0, 50.0, None),  # no bar before it
        (2, 10.0, None), (2, 10.0, None), (3, None, 1.0),  # a repeated row, and a second action before the next bar
        (5, 20.0, 0.0), (5, 150.0, 0.5),  # parts of one day above the price
        (6, 50.0, None),  # no bar after it
    ]
    rows = [("twse", s, DAY + dt.timedelta(days=d), cash, ratio) for s in ("1101", None) for d, cash, ratio in actions]
    clean = spark.createDataFrame(bars, "date date, market string, symbol string, open double, high double, low double, close double")
    return clean, spark.createDataFrame(rows, "market string, symbol string, ex_date date, cash_dividend double, stock_ratio double")


def test_factors_of_earlier_bars(spark):
    clean, actions = frames(spark)
    rows = sorted(adjustment.adjusted_bars(clean, actions).collect(), key=lambda r: r.date)
    for symbol, factors in (("1101", [0.45, 0.45, 1, 1]), (None, [0.45, 0.45, 1, 1]), ("2330", [1] * 4)):
        assert [r.factor for r in rows if r.symbol == symbol] == pytest.approx(factors)
        assert [r.close for r in rows if r.symbol == symbol] == pytest.approx([100 * f for f in factors])
    rejected = adjustment.rejected_actions(clean, actions).collect()
    assert {(r.symbol, r.ex_date, r.cash, r.last_close) for r in rejected} == {(s, DAY + dt.timedelta(days=5), 170.0, 100.0) for s in ("1101", None)}
    assert adjustment.adjusted_bars(clean.limit(0), actions).count() == 0


def test_series_are_sorted_once(spark):
    plan = adjustment.adjusted_bars(*frames(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
