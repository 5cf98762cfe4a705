"""Flow-analysis jobs over a lake folder for the latest trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eodlake.operators import flows as fl
from eodlake.operators import outcomes
from eodlake.operators import streaks
from eodlake.operators.bars import resolve_as_of
from eodlake.session import ensure_checkpoint_dir
from eodlake.sources.lake import Lake


def _base(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    target = resolve_as_of(lake.footers("bars"))
    return fl.chip_base(lake.bars, lake.listings, lake.margin_book, lake.day_trades, lake.inst_flows, target)


def stock_meta_dedup(spark: SparkSession, root: str) -> DataFrame:
    return fl.stock_meta_dedup(Lake(spark, root).listings)


def chip_price_momentum(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return fl.chip_price_momentum(lake.bars, resolve_as_of(lake.footers("bars")))


def chip_base(spark: SparkSession, root: str) -> DataFrame:
    return _base(spark, root)


def source_status(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    tables = {name: lake.table(name) for name in ("bars", "margin_book", "day_trades", "inst_flows")}
    return fl.source_status(tables, resolve_as_of(lake.footers("bars")))


def institutional_totals(spark: SparkSession, root: str) -> DataFrame:
    return fl.institutional_totals(_base(spark, root))


def industry_flow(spark: SparkSession, root: str) -> DataFrame:
    return fl.industry_flow(_base(spark, root))


def institutional_rankings(spark: SparkSession, root: str) -> DataFrame:
    return fl.institutional_rankings(_base(spark, root))


def margin_rankings(spark: SparkSession, root: str) -> DataFrame:
    return fl.margin_rankings(_base(spark, root))


def day_trading_heat(spark: SparkSession, root: str) -> DataFrame:
    return fl.day_trading_heat(_base(spark, root))


def price_up_foreign_sell(spark: SparkSession, root: str) -> DataFrame:
    return fl.price_up_foreign_sell(_base(spark, root))


def price_down_investment_trust_buy(spark: SparkSession, root: str) -> DataFrame:
    return fl.price_down_investment_trust_buy(_base(spark, root))


def margin_increase_price_weak(spark: SparkSession, root: str) -> DataFrame:
    return fl.margin_increase_price_weak(_base(spark, root))


def high_day_trading_ratio_risk(spark: SparkSession, root: str) -> DataFrame:
    return fl.high_day_trading_ratio_risk(_base(spark, root), 30.0)


def chip_report(spark: SparkSession, root: str) -> DataFrame:
    """The nested daily flow document; its one-day base is checkpointed."""
    ensure_checkpoint_dir(spark)
    lake = Lake(spark, root)
    target = resolve_as_of(lake.footers("bars"))
    return fl.chip_report(lake.bars, lake.listings, lake.margin_book, lake.day_trades, lake.inst_flows, target)


def institutional_streaks(spark: SparkSession, root: str) -> DataFrame:
    return streaks.institutional_streaks(Lake(spark, root).inst_flows)


def divergence_outcomes(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return outcomes.divergence_outcomes(lake.bars, lake.margin_book, lake.day_trades, lake.inst_flows)
