"""Indicator columns against worked examples and a brute-force recurrence."""

from __future__ import annotations

import datetime as dt
import duckdb
import pytest
from compare import rows_equal

from eodlake.operators import indicators as ind
from eodlake.plans import technical

COLS = "date DATE, market STRING, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"


def series(spark, closes, symbol="1101", market="twse", start=dt.date(2026, 1, 5)):
    rows = [
        (start + dt.timedelta(days=i), market, symbol, c, c, c, c, 1000)
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, COLS)


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def test_ema_and_macd_on_two_closes(spark):
    out = ind.ema_macd_series(series(spark, [10.0, 23.0])).orderBy("date").collect()
    first, second = out
    assert (first.ema_12, first.ema_26, first.macd, first.macd_signal, first.macd_hist) == (10, 10, 0, 0, 0)
    assert second.ema_12 == pytest.approx(12.0)
    assert second.ema_26 == pytest.approx(10.962963, abs=1e-6)
    assert second.macd == pytest.approx(1.037037, abs=1e-6)
    assert second.macd_signal == pytest.approx(0.207407, abs=1e-6)
    assert second.macd_hist == pytest.approx(0.829630, abs=1e-6)


@pytest.mark.parametrize(
    ("closes", "tail"),
    [
        ([float(10 + i) for i in range(15)], 100.0),
        ([float(30 - i) for i in range(15)], 0.0),
        ([12.0] * 15, None),
    ],
    ids=["rising", "falling", "flat"],
)
def test_rsi_edge_series(spark, closes, tail):
    values = by_date(ind.rsi_series(series(spark, closes)), "rsi_14")
    assert values[:14] == [None] * 14
    assert values[14] == (pytest.approx(tail) if tail is not None else None)


def test_rsi_stays_in_range_and_series_stay_apart(spark):
    # Made-up zigzag closes for two series sharing dates, one repeated symbol in both markets.
    closes = [10, 11, 9, 12, 8, 13, 7, 14, 9, 15, 10, 11, 12, 9, 8, 10, 12, 13, 9, 10]
    a = series(spark, [float(c) for c in closes], market="twse")
    b = series(spark, [float(c) * 2 for c in reversed(closes)], market="tpex")
    out = ind.rsi_series(a.unionByName(b)).collect()
    vals = [r.rsi_14 for r in out if r.rsi_14 is not None]
    assert vals and all(0 <= v <= 100 for v in vals)
    one = {r.date: r.rsi_14 for r in ind.rsi_series(a).collect()}
    both = {r.date: r.rsi_14 for r in out if r.market == "twse"}
    assert one == both


def test_stochastic_zero_range_is_null(spark):
    values = by_date(ind.stochastic_kd_series(series(spark, [5.0] * 12)), "kd_k")
    assert values == [None] * 12


def test_indicator_series_does_not_depend_on_partitioning(spark, lake_tiny):
    base = technical._clean(spark, lake_tiny)
    a = ind.indicator_series(base).collect()
    b = ind.indicator_series(base.repartition(5, "date").sortWithinPartitions("close")).collect()
    ok, why = rows_equal(a, b)
    assert ok, why


def test_series_are_whole_across_batches(spark):
    """Many series share a pass, and a batch may end anywhere in them."""
    bars = spark.sql("""
        SELECT date_add(DATE'2024-01-01', CAST(id % 40 AS INT)) AS date, 'twse' AS market, CAST(1000 + id DIV 40 AS STRING) AS symbol,
               x AS open, x + 2 AS high, x - 1 AS low, x AS close, id AS volume
        FROM (SELECT id, 50D + id * 7919 % 31 AS x FROM range(2000))""")
    found = ind.indicator_series(bars)
    assert "FlatMapGroups" not in found._jdf.queryExecution().executedPlan().toString()
    whole = sorted(found.collect(), key=lambda r: (r.symbol, r.date))
    assert [r.sma_20 is None for r in whole] == [i % 40 < 19 for i in range(2000)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(ind.indicator_series(bars).collect(), key=lambda r: (r.symbol, r.date)) == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_constant_closes_have_no_macd(spark):
    rows = ind.indicator_series(series(spark, [33.1] * 60)).collect()
    assert {(r.ema_12, r.ema_26, r.macd, r.macd_signal, r.macd_hist) for r in rows} == {(33.1, 33.1, 0.0, 0.0, 0.0)}


def test_arrow_pass_returns_only_the_wanted_columns(spark):
    found = ind.indicator_series(series(spark, [10.0, 11.0]))
    assert found._jdf.queryExecution().optimizedPlan().nodeName() == "MapInArrow"
    extras = set(ind.with_indicators(series(spark, [10.0])).columns) - set(found.columns)
    assert extras == {"prev_macd", "prev_macd_signal", "true_range", "prev_close"}


def test_indicators_of_bars_without_a_symbol_and_of_no_bars(spark):
    bars = series(spark, [10.0, 11.0, 12.0, 13.0, 14.0], symbol=None)
    assert by_date(ind.indicator_series(bars), "sma_5") == [None] * 4 + [12.0]
    assert ind.indicator_series(bars.limit(0)).collect() == []
