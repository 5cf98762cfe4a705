"""Technical-analysis jobs over a lake folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eodlake.operators import adjustment, correlation
from eodlake.operators import bars as bar_ops
from eodlake.operators import indicators as ind
from eodlake.operators import industry_index as index_ops
from eodlake.operators import outcomes
from eodlake.operators import screen as scr
from eodlake.operators import signals as sig
from eodlake.session import ensure_checkpoint_dir
from eodlake.sources.lake import Lake


def latest_trading_date(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.latest_trading_date(Lake(spark, root).footers("bars"))


def valid_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.valid_bars(Lake(spark, root).bars)


def price_spike_filter(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.price_spike_filter(Lake(spark, root).bars)


def listed_only_bars(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return bar_ops.listed_only_bars(lake.bars, lake.listings)


def scan_universe(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return bar_ops.scan_universe(lake.bars, lake.listings, bar_ops.resolve_as_of(lake.footers("bars")))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.clean_series(Lake(spark, root).bars)


def indicator_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.indicator_series(_clean(spark, root))


def sma_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.sma_series(_clean(spark, root))


def ema_macd_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.ema_macd_series(_clean(spark, root))


def rsi_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.rsi_series(_clean(spark, root))


def stochastic_kd_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.stochastic_kd_series(_clean(spark, root))


def bollinger_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger_series(_clean(spark, root))


def atr_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.atr_series(_clean(spark, root))


def volume_ma_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.volume_ma_series(_clean(spark, root))


def support_resistance_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.support_resistance_series(_clean(spark, root))


def prior_channel_series(spark: SparkSession, root: str) -> DataFrame:
    return ind.prior_channel_series(_clean(spark, root))


def market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sig.market_snapshot(lake.bars, lake.listings, bar_ops.resolve_as_of(lake.footers("bars")))


def trend_labels(spark: SparkSession, root: str) -> DataFrame:
    return sig.trend_labels(market_snapshot(spark, root))


def signal_tags(spark: SparkSession, root: str) -> DataFrame:
    return sig.signal_tags(market_snapshot(spark, root))


def screen_ranked(spark: SparkSession, root: str) -> DataFrame:
    return scr.screen_ranked(market_snapshot(spark, root), "breakout_20d", "volume_ratio_20", False, 50)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return scr.market_breadth(market_snapshot(spark, root))


def market_movers(spark: SparkSession, root: str) -> DataFrame:
    return scr.market_movers(market_snapshot(spark, root), 10)


def adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    return adjustment.adjusted_bars(_clean(spark, root), Lake(spark, root).corporate_actions)


def spike_filter_impact(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sig.spike_filter_impact(lake.bars, lake.listings, bar_ops.resolve_as_of(lake.footers("bars")))


def adjusted_scan_impact(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return sig.adjusted_scan_impact(lake.bars, lake.listings, lake.corporate_actions, bar_ops.resolve_as_of(lake.footers("bars")))


def industry_indexes(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return index_ops.industry_indexes(lake.bars, lake.listings, lake.corporate_actions)


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return correlation.return_correlations(scan_universe(spark, root))


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return outcomes.signal_outcomes(lake.bars, lake.listings)
