"""The market snapshot, its labels and tags, screens, breadth and movers."""

from __future__ import annotations
import pandas as pd
import pytest

from eodlake.functions.numbers import round4
from eodlake.operators import screen, signals

# Made-up last bars: a strong riser, a weak faller, a mixed one with both crosses absent, a new listing.
OPERANDS = [
    "symbol", "close", "prev_close", "volume", "volume_ma_20", "sma_20", "sma_60", "sma_120", "sma_240", "ema_12", "ema_26",
    "rsi_14", "prev_high_20", "prev_low_20", "high_252", "low_252", "macd", "macd_signal", "prev_macd", "prev_macd_signal",
]
LAST_BARS = [
    ("up", 110.0, 100.0, 300, 100.0, 100.0, 90.0, 80.0, 70.0, 105.0, 100.0, 75.0, 109.0, 95.0, 110.0, 50.0, 2.0, 1.0, 0.5, 0.5),
    ("down", 40.0, 50.0, 40, 100.0, 50.0, 60.0, 70.0, 80.0, 45.0, 50.0, 30.0, 55.0, 41.0, 99.0, 40.0, -2.0, -1.0, 0.1, 0.1),
    ("mixed", 50.0, 50.0, 100, 100.0, 50.0, 49.0, 51.0, 50.5, 48.0, 49.0, 50.0, 60.0, 40.0, 80.0, 30.0, 1.0, 1.0, 1.0, 1.0),
    ("new", 10.0, None, 5, None, None, None, None, None, 10.0, 10.0, None, None, None, None, None, 0.0, 0.0, None, None),
]
LABELS = {
    "up": ("bullish", "bullish", "above_ma240", "bullish_alignment"),
    "down": ("bearish", "bearish", "below_ma240", "bearish_alignment"),
    "mixed": ("neutral", "bullish", "below_ma240", "mixed"),
    "new": ("insufficient", "insufficient", "insufficient", "insufficient"),
}
TAGS = {
    "up": ["close_above_sma_20", "close_above_sma_60", "close_above_sma_120", "close_above_sma_240", "rsi_overbought",
           "volume_surge", "breakout_20d", "near_52w_high", "macd_bullish_cross"],
    "down": ["close_below_sma_20", "close_below_sma_60", "close_below_sma_120", "close_below_sma_240", "rsi_oversold",
             "volume_dry", "breakdown_20d", "near_52w_low", "macd_bearish_cross"],
    "mixed": ["close_above_sma_20", "close_above_sma_60", "close_below_sma_120", "close_below_sma_240", "rsi_neutral"],
    "new": [],
}


@pytest.fixture(scope="module")
def made(spark):
    types = ["string" if c == "symbol" else "bigint" if c == "volume" else "double" for c in OPERANDS]
    last = spark.createDataFrame(LAST_BARS, ", ".join(f"{c} {t}" for c, t in zip(OPERANDS, types, strict=True)))
    return signals.snapshot_from_last(last.selectExpr("'twse' AS market", "*")).persist()


def test_labels_and_tags_of_made_bars(made):
    for r in made.collect():
        assert (r.trend_short, r.trend_mid, r.trend_long, r.ma_alignment) == LABELS[r.symbol], r.symbol
        assert r.signals == TAGS[r.symbol], r.symbol


def test_derived_figures_of_made_bars(made):
    got = {r.symbol: (r.change_pct, r.volume_ratio_20, r.pct_from_sma20) for r in made.collect()}
    assert got == {"up": (10.0, 3.0, 10.0), "down": (-20.0, 0.4, -20.0), "mixed": (0.0, 1.0, 0.0), "new": (None, None, None)}


@pytest.mark.parametrize("preset", screen.PRESETS)
def test_every_preset_finds_its_made_bar(made, preset):
    found = [r.symbol for r in screen.screen_ranked(made, preset).collect()]
    held = {"ma_bullish_alignment": ["up"], "ma_bearish_alignment": ["down"]}
    assert found == held.get(preset, [s for s in ("up", "mixed", "down") if preset in TAGS[s]])
    assert found


def test_round4_is_half_up(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [1.00005, -1.00005, 5e-5, 2.5e-5, float("nan"), None]}))
    got = [r[0] for r in df.select(round4(df.x)).collect()]
    assert got == [1.0001, -1.0, 0.0001, 0.0, None, None]
