"""Outcomes of screen presets and the effect of the spike filter."""

from __future__ import annotations

import datetime as dt
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from eodlake.operators import signals
from eodlake.operators.bars import price_spike_filter, resolve_as_of
from eodlake.plans import technical
from eodlake.sources.lake import Lake


def test_outcomes_equal_a_walk_over_each_series(spark, lake_tiny):
    lake = Lake(spark, lake_tiny)
    listed = {r.symbol for r in lake.listings.collect()}
    series: dict = {}
    for r in technical.indicator_series(spark, lake_tiny).collect():
        if len(r.symbol) == 4 and r.symbol.isascii() and r.symbol.isdigit() and r.symbol in listed:
            series.setdefault((r.market, r.symbol), []).append(r)
    rules = {
        "any": lambda r: True,
        "rsi_oversold": lambda r: r.rsi_14 is not None and round(r.rsi_14, 4) <= 30,
        "breakout_20d": lambda r: r.prev_high_20 is not None and round(r.close, 4) > round(r.prev_high_20, 4),
    }
    got = {(r.preset, r.horizon): r for r in technical.signal_outcomes(spark, lake_tiny).collect()}
    assert len(got) == 36
    for preset, rule in rules.items():
        for horizon in (5, 20, 60):
            hits, changes = 0, []
            for bars in series.values():
                bars.sort(key=lambda r: r.date)
                for i, bar in enumerate(bars):
                    if rule(bar):
                        hits += 1
                        if i + horizon < len(bars):
                            changes.append((bars[i + horizon].close / bar.close - 1) * 100)
            row = got[preset, horizon]
            assert (row.hits, row.outcomes) == (hits, len(changes))
            if changes:
                assert row.mean_change_pct == pytest.approx(fmean(changes))
                assert row.rise_pct == pytest.approx(100 * sum(c > 0 for c in changes) / len(changes))


def test_outcomes_without_bars(spark, lake_tiny):
    from eodlake.operators.outcomes import signal_outcomes

    lake = Lake(spark, lake_tiny)
    rows = signal_outcomes(lake.bars.limit(0), lake.listings).collect()
    assert len(rows) == 36
    assert {(r.hits, r.outcomes, r.mean_change_pct, r.rise_pct) for r in rows} == {(0, 0, None, None)}


def test_spike_impact_equals_two_snapshots(spark, lake_small):
    lake = Lake(spark, lake_small)
    as_of = resolve_as_of(lake.bars)
    runs = [
        {(r.market, r.symbol): r for r in signals.market_snapshot(lake.bars, lake.listings, as_of, spike_filter=on).collect()}
        for on in (True, False)
    ]
    dropped = {
        (r.market, r.symbol, r.date) for r in price_spike_filter(lake.bars).filter(F.col("dropped")).collect()
    }
    got = {(r.market, r.symbol): r for r in technical.spike_filter_impact(spark, lake_small).collect()}
    assert got.keys() == {k for k, r in runs[0].items() if r.outlier_count} and got
    for key, row in got.items():
        on, off = runs[0][key], runs[1][key]
        assert (row.ma_alignment, row.signals) == (on.ma_alignment, on.signals)
        assert (row.ma_alignment_raw, row.signals_raw) == (off.ma_alignment, off.signals)
        assert row.gained == [t for t in on.signals if t not in off.signals]
        assert row.lost == [t for t in off.signals if t not in on.signals]
        assert row.dropped == sorted(row.dropped) and all((*key, day) in dropped for day in row.dropped)


def test_adjusted_scan_equals_a_scan_of_adjusted_prices(spark, lake_small):
    lake = Lake(spark, lake_small)
    as_of = resolve_as_of(lake.bars)
    got = {(r.market, r.symbol): r for r in technical.adjusted_scan_impact(spark, lake_small).collect()}
    factors: dict = {}
    adjusted = {(r.date, r.market, r.symbol): r.factor for r in technical.adjusted_bars(spark, lake_small).collect()}
    for r in technical.scan_universe(spark, lake_small).orderBy("date").collect():
        factors.setdefault((r.market, r.symbol), []).append(adjusted[r.date, r.market, r.symbol])
    plain = {(r.market, r.symbol): r for r in technical.market_snapshot(spark, lake_small).collect()}
    scanned = signals.market_snapshot(lake.bars, lake.listings, as_of, actions=lake.corporate_actions)
    corrected = {(r.market, r.symbol): r for r in scanned.collect()}
    assert got and got.keys() == {k for k in plain if any(f != 1 for f in factors[k])}
    for k, r in got.items():
        assert r.factor == pytest.approx(factors[k][0])
        for field in ("change_pct", "ma_alignment", "signals"):
            assert (r[field], r[f"{field}_adjusted"]) == (plain[k][field], corrected[k][field])
        assert r.gained == [s for s in r.signals_adjusted if s not in r.signals]
        assert r.lost == [s for s in r.signals if s not in r.signals_adjusted]
    assert signals.adjusted_scan_impact(lake.bars, lake.listings, lake.corporate_actions.limit(0), as_of).count() == 0


def test_correlations_of_copies_and_of_steady_series(spark):
    # Made-up series: a copy at ten times the price, one that never moves and one that moves evenly.
    from eodlake.operators.correlation import return_correlations

    closes = [100 + (i * 37 % 11) for i in range(70)]
    series = {"1": closes, "2": [10 * c for c in closes], "3": [50.0] * 70, "4": [2.0**i for i in range(70)], "5": closes[:60]}
    rows = [("twse", s, dt.date(2026, 1, 1) + dt.timedelta(i), float(c)) for s, held in series.items() for i, c in enumerate(held)]
    scan = spark.createDataFrame(rows, "market string, symbol string, date date, close double")
    for block in (1, 2, 128):
        got = {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in return_correlations(scan, block=block).collect()}
        assert got.keys() == {(a, b) for a in "1234" for b in "1234" if a < b}
        assert got["1", "2"] == (69, pytest.approx(1)) and {got[p] for p in got if p != ("1", "2")} == {(69, None)}
