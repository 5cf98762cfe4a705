"""Trend labels, signal tags and the per-series market snapshot.

All of it reads the last bar of each series and, for the MACD crosses and
the change, the bar before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.functions.numbers import round4_sql
from eodlake.operators.adjustment import adjust_prices, with_factors
from eodlake.operators.bars import FOUR_DIGITS, scan_universe_with_flags, series_window
from eodlake.operators.last_bar import last_bar_indicators

# Operands of the labels and tags, rounded to 4 decimals before any comparison.
ROUNDED_OPERANDS = [
    "close", "prev_close", "sma_20", "sma_60", "sma_120", "sma_240", "ema_12", "ema_26", "rsi_14",
    "volume_ma_20", "prev_high_20", "prev_low_20", "high_252", "low_252", "macd", "macd_signal",
    "prev_macd", "prev_macd_signal", "macd_hist",
]

SNAPSHOT_COLUMNS = [
    "market", "symbol", "date", "name", "close", "change_pct", "volume", "volume_ratio_20", "rsi_14",
    "macd_hist", "pct_from_sma20", "pct_from_sma60", "trend_short", "trend_mid", "trend_long",
    "ma_alignment", "signals", "outlier_count",
]


def trend_columns() -> dict[str, Column]:
    """Short, mid and long labels and the moving-average alignment; first
    match wins and any NULL operand gives ``insufficient``."""
    return {
        "trend_short": F.expr("""CASE WHEN close + sma_20 + ema_12 + ema_26 IS NULL THEN 'insufficient'
            WHEN close >= sma_20 AND ema_12 >= ema_26 THEN 'bullish' WHEN close < sma_20 THEN 'bearish' ELSE 'neutral' END"""),
        "trend_mid": F.expr("""CASE WHEN close + sma_60 + sma_20 IS NULL THEN 'insufficient'
            WHEN close >= sma_60 AND sma_20 >= sma_60 THEN 'bullish' WHEN close < sma_60 THEN 'bearish' ELSE 'neutral' END"""),
        "trend_long": F.expr("""CASE WHEN close + sma_240 IS NULL THEN 'insufficient'
            WHEN close >= sma_240 THEN 'above_ma240' ELSE 'below_ma240' END"""),
        "ma_alignment": F.expr("""CASE WHEN sma_20 + sma_60 + sma_120 + sma_240 IS NULL THEN 'insufficient'
            WHEN sma_20 > sma_60 AND sma_60 > sma_120 AND sma_120 > sma_240 THEN 'bullish_alignment'
            WHEN sma_20 < sma_60 AND sma_60 < sma_120 AND sma_120 < sma_240 THEN 'bearish_alignment' ELSE 'mixed' END"""),
    }


# In the order in which a series lists its tags; a NULL operand gives no tag.
TAG_RULES = [
    *[f"WHEN close >= sma_{n} THEN 'close_above_sma_{n}' WHEN close < sma_{n} THEN 'close_below_sma_{n}'" for n in (20, 60, 120, 240)],
    "WHEN rsi_14 >= 70 THEN 'rsi_overbought' WHEN rsi_14 <= 30 THEN 'rsi_oversold' WHEN rsi_14 IS NOT NULL THEN 'rsi_neutral'",
    """WHEN volume_ma_20 <> 0 AND volume >= 1.5D * volume_ma_20 THEN 'volume_surge'
       WHEN volume_ma_20 <> 0 AND volume <= 0.5D * volume_ma_20 THEN 'volume_dry'""",
    "WHEN close > prev_high_20 THEN 'breakout_20d'",
    "WHEN close < prev_low_20 THEN 'breakdown_20d'",
    "WHEN close >= 0.95D * high_252 THEN 'near_52w_high'",
    "WHEN close <= 1.05D * low_252 THEN 'near_52w_low'",
    "WHEN prev_macd <= prev_macd_signal AND macd > macd_signal THEN 'macd_bullish_cross'",
    "WHEN prev_macd >= prev_macd_signal AND macd < macd_signal THEN 'macd_bearish_cross'",
]


def signals_column() -> Column:
    """The ordered tag list."""
    return F.expr(f"array_compact(array({', '.join(f'CASE {rule} END' for rule in TAG_RULES)}))")


def round_operands(df: DataFrame) -> DataFrame:
    """The operands of labels and tags at the 4 decimals they are judged by."""
    return df.withColumns({c: F.expr(round4_sql(c)) for c in ROUNDED_OPERANDS if c in df.columns})


def snapshot_from_last(last: DataFrame) -> DataFrame:
    """The 15 scalar fields plus labels and tags of each last bar."""
    figures = last.withColumns({c: F.expr(text) for c, text in {
        "change_pct": "(close / nullif(prev_close, 0D) - 1) * 100", "volume_ratio_20": "volume / nullif(volume_ma_20, 0D)",
        "pct_from_sma20": "(close / nullif(sma_20, 0D) - 1) * 100", "pct_from_sma60": "(close / nullif(sma_60, 0D) - 1) * 100",
    }.items()})
    rounded = {c: F.expr(round4_sql(c)) for c in ("change_pct", "volume_ratio_20", "pct_from_sma20", "pct_from_sma60")}
    return figures.withColumns({**rounded, **trend_columns(), "signals": signals_column()})


def snapshot_frame(
    bars: DataFrame,
    listings: DataFrame,
    as_of: dt.date,
    lookback: int = 300,
    symbol_regex: str | None = FOUR_DIGITS,
    market: str | None = None,
    include_stale: bool = False,
    spike_filter: bool = True,
    actions: DataFrame | None = None,
) -> DataFrame:
    """Every snapshot column plus the rounded indicator operands of the last bar.

    Without ``spike_filter`` suspected bad prints stay in the series. With corporate ``actions``
    prices are adjusted for them."""
    flagged = scan_universe_with_flags(bars, listings, as_of, lookback, symbol_regex, market)
    if not spike_filter:
        flagged = flagged.withColumn("dropped", F.lit(False))
    flagged = flagged.withColumn("outlier_count", F.max(F.col("dropped").cast("int")).over(series_window()))
    kept = flagged.filter(~F.col("dropped"))
    if actions is not None:
        kept = adjust_prices(kept, bars, actions)
    last = round_operands(last_bar_indicators(kept, carried=("name", "outlier_count")))
    if not include_stale:
        last = last.filter(F.col("date") == F.lit(as_of))
    return snapshot_from_last(last)


def market_snapshot(
    bars: DataFrame,
    listings: DataFrame,
    as_of: dt.date,
    lookback: int = 300,
    symbol_regex: str | None = FOUR_DIGITS,
    market: str | None = None,
    include_stale: bool = False,
    spike_filter: bool = True,
    actions: DataFrame | None = None,
) -> DataFrame:
    """One row per current series of the market scan."""
    return snapshot_frame(
        bars, listings, as_of, lookback, symbol_regex, market, include_stale, spike_filter, actions
    ).select(*SNAPSHOT_COLUMNS)


def spike_filter_impact(
    bars: DataFrame, listings: DataFrame, as_of: dt.date, lookback: int = 300, symbol_regex: str | None = FOUR_DIGITS
) -> DataFrame:
    """Alignment and tags of each current series with and without its suspected bad prints.

    Only series that lost a bar are computed. Each of their bars is labelled with the versions
    of the series that hold it, so both versions come from one pass over the scan's partitions."""
    flagged = scan_universe_with_flags(bars, listings, as_of, lookback, symbol_regex)
    dropped = F.array_sort(F.collect_list(F.when(F.col("dropped"), F.col("date"))).over(series_window()))
    hit = flagged.withColumn("dropped_dates", dropped).filter(F.size("dropped_dates") > 0)
    held_by = F.when(F.col("dropped"), F.array(F.lit("raw"))).otherwise(F.array(F.lit("raw"), F.lit("filtered")))
    versions = hit.select(
        "date", "market", "symbol", "open", "high", "low", "close", "volume", "dropped_dates",
        F.explode(held_by).alias("version"),
    )
    key = ("market", "symbol", "version")
    last = round_operands(last_bar_indicators(versions, key, ("dropped_dates",))).filter(F.col("date") == F.lit(as_of))
    judged = last.withColumns({"ma_alignment": trend_columns()["ma_alignment"], "signals": signals_column()})

    def of(version: str, column: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col(column)))

    both = judged.groupBy("market", "symbol").agg(
        F.max("dropped_dates").alias("dropped"),
        of("filtered", "ma_alignment").alias("ma_alignment"), of("raw", "ma_alignment").alias("ma_alignment_raw"),
        of("filtered", "signals").alias("signals"), of("raw", "signals").alias("signals_raw"),
    )
    return both.withColumns({
        "gained": F.array_except("signals", "signals_raw"), "lost": F.array_except("signals_raw", "signals"),
    })


def adjusted_scan_impact(
    bars: DataFrame, listings: DataFrame, actions: DataFrame, as_of: dt.date, lookback: int = 300, symbol_regex: str | None = FOUR_DIGITS
) -> DataFrame:
    """Change, alignment and tags of each current series with and without prices adjusted for corporate actions.

    Only series with an adjusted bar are computed. ``factor`` is that of the series' first bar."""
    scanned = scan_universe_with_flags(bars, listings, as_of, lookback, symbol_regex).filter(~F.col("dropped"))
    acted = scanned.join(actions.select("market", "symbol").distinct(), ["market", "symbol"], "left_semi")
    prices = with_factors(acted, bars, actions).withColumns({
        "first_factor": F.min_by("factor", "date").over(series_window()), "touched": F.max((F.col("factor") != 1).cast("int")).over(series_window()),
    }).filter("touched = 1")
    versions = prices.select(
        "date", "market", "symbol", "volume", "first_factor", F.inline(F.array(
            F.struct(F.lit("plain").alias("version"), "high", "low", "close"),
            F.struct(F.lit("adjusted").alias("version"), *[(F.col(c) * F.col("factor")).alias(c) for c in ("high", "low", "close")]),
        )),
    )
    key = ("market", "symbol", "version")
    last = round_operands(last_bar_indicators(versions, key, ("first_factor",))).filter(F.col("date") == F.lit(as_of))
    shown = ("change_pct", "ma_alignment", "signals")

    def of(version: str, suffix: str) -> list[Column]:
        return [F.max(F.when(F.col("version") == version, F.col(c))).alias(c + suffix) for c in shown]

    both = snapshot_from_last(last).groupBy("market", "symbol").agg(F.max("first_factor").alias("factor"), *of("plain", ""), *of("adjusted", "_adjusted"))
    return both.select(
        "market", "symbol", "factor", *[c + suffix for c in shown for suffix in ("", "_adjusted")],
        F.array_except("signals_adjusted", "signals").alias("gained"), F.array_except("signals", "signals_adjusted").alias("lost"),
    )


def trend_labels(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("market", "symbol", "trend_short", "trend_mid", "trend_long", "ma_alignment")


def signal_tags(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("market", "symbol", "signals")


__all__ = [
    "market_snapshot", "snapshot_frame", "spike_filter_impact", "adjusted_scan_impact", "round_operands", "trend_labels", "signal_tags",
    "snapshot_from_last", "trend_columns", "signals_column",
]
