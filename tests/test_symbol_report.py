"""Per-symbol analysis documents."""

from __future__ import annotations

import datetime as dt

from compare import norm

from eodlake.operators.symbol_report import symbol_report
from eodlake.plans import technical
from eodlake.schemas import BARS_DDL, LISTINGS_DDL
from eodlake.sources.lake import Lake

FIRST = dt.date(2026, 1, 1)


def bar(day: int, market: str, close: float):
    """A made-up bar."""
    return (FIRST + dt.timedelta(day), market, "1234", "x", close, close, close, close, 10, 10, 1, "f")


def test_latest_values_agree_with_the_market_scan(spark, lake_tiny):
    lake = Lake(spark, lake_tiny)
    docs = {(r.market, r.symbol): r for r in symbol_report(
        lake.bars, lake.listings, series_limit=3, series_key=("market", "symbol")).collect()}
    scanned = technical.market_snapshot(spark, lake_tiny).collect()
    assert scanned
    for row in scanned:
        doc = docs[row.market, row.symbol]
        for field in ("date", "close", "change_pct", "volume_ratio_20", "rsi_14", "macd_hist", "pct_from_sma60"):
            assert norm(doc.latest[field]) == norm(row[field]), field
        assert (doc.trend.ma_alignment, doc.signals) == (row.ma_alignment, row.signals)
        assert len(doc.series) == 3 and doc.series[-1].date == doc.latest.date


def test_bars_of_two_markets_have_one_order(spark):
    # On each day the symbol trades at 10 in one market and at 11 in the other; one print is bad.
    rows = [bar(d, m, c) for d in range(8) for m, c in (("tpex", 10.0), ("twse", 11.0))]
    rows[7] = bar(3, "twse", 99.0)
    bars = spark.createDataFrame(rows[::-1], BARS_DDL).repartition(5)
    none = spark.createDataFrame([], LISTINGS_DDL)
    doc = symbol_report(bars, none, series_limit=4).first()
    assert [(b.date.day, b.market) for b in doc.series] == [(7, "tpex"), (7, "twse"), (8, "tpex"), (8, "twse")]
    assert (doc.latest.close, doc.latest.sma_5, doc.latest.change_pct, doc.latest.outlier_count) == (11.0, 10.6, 10.0, 1)
    assert doc.span.bars == 15 and doc.listing == []
    assert doc.warnings == ["unadjusted_prices", "unlisted_symbol", "dropped_spikes:2026-01-04", "short_history"]
    unfiltered = symbol_report(bars, none, spike_filter=False).first()
    assert unfiltered.span.bars == 16 and unfiltered.levels.high_52w is None
    assert "series" not in unfiltered.asDict()
    assert symbol_report(bars.limit(0), none).count() == 0


def test_documents_sort_their_bars_twice_at_most(spark):
    """Each further sort of a series would hold all of a task's bars in memory once more."""
    bars = spark.createDataFrame([bar(d, "twse", 10.0) for d in range(3)], BARS_DDL)
    docs = symbol_report(bars, spark.createDataFrame([], LISTINGS_DDL), series_limit=2)
    steps = [line.split("- ", 1)[-1] for line in docs._jdf.queryExecution().executedPlan().toString().splitlines()]
    after = steps[next(i for i, step in enumerate(steps) if "InArrow" in step):]
    within_task = after[:next(i for i, step in enumerate(after) if step.startswith("Exchange"))]
    assert sum(step.startswith("Sort [") for step in within_task) <= 2
