"""How screen presets have done: their hits over all history and what prices did next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.functions.numbers import round4_sql
from eodlake.operators.bars import FOUR_DIGITS, by_date, clean_series, listed_only_bars
from eodlake.operators.flows import DAY_TRADE_RISK_RATIO
from eodlake.operators.indicators import with_indicators
from eodlake.operators.screen import PRESETS, preset_matches
from eodlake.operators.signals import round_operands, signals_column, trend_columns

EVERY_BAR = "any"


def signal_outcomes(bars: DataFrame, listings: DataFrame, horizons: tuple[int, ...] = (5, 20, 60)) -> DataFrame:
    """Per preset and horizon: bars that match, those with a bar ``horizon`` places later, and
    over these the mean percentage change and the percentage that rose.

    The preset ``any`` matches every bar, as the yardstick for the others. All presets appear,
    also without hits. Each bar is counted under its presets with partial sums per task, so only
    one row per task and preset is shuffled."""
    chosen = listed_only_bars(bars.filter(F.col("symbol").rlike(FOUR_DIGITS)), listings)
    series = clean_series(chosen).select("date", "market", "symbol", "open", "high", "low", "close", "volume")
    ahead = {
        f"change_{h}": (F.lead("close", h).over(by_date()) / F.col("close") - 1) * 100 for h in horizons
    }
    judged = round_operands(with_indicators(series.withColumns(ahead)))
    judged = judged.select(*ahead, trend_columns()["ma_alignment"].alias("ma_alignment"), signals_column().alias("signals"))
    rules = {EVERY_BAR: F.lit(True)} | {p: preset_matches(p) for p in PRESETS}
    return _tally(judged, rules, horizons, "preset")


def _tally(judged: DataFrame, rules: dict[str, Column], horizons: tuple[int, ...], name: str) -> DataFrame:
    """Hits of each rule and, per horizon, the ``change_<horizon>`` that followed them."""
    changes = [f"change_{h}" for h in horizons]
    matched = F.array_compact(F.array(*[F.when(rule, F.lit(r)) for r, rule in rules.items()]))
    hits = judged.select(*changes, F.explode(matched).alias(name))
    sums = [F.count(F.lit(1)).alias("hits")]
    for change in changes:
        sums += [
            F.count(change).alias(f"{change}_n"), F.avg(change).alias(f"{change}_mean"),
            F.count_if(F.col(change) > 0).alias(f"{change}_up"),
        ]
    per_rule = hits.groupBy(name).agg(*sums)
    names = judged.sparkSession.createDataFrame([(r,) for r in rules], f"{name} string")
    none = F.lit(0).cast("bigint")
    rows = F.inline(F.array(*[
        F.struct(
            F.lit(h).alias("horizon"), F.coalesce("hits", none).alias("hits"),
            F.coalesce(f"change_{h}_n", none).alias("outcomes"), F.col(f"change_{h}_mean").alias("mean_change_pct"),
            F.try_divide(F.col(f"change_{h}_up") * 100.0, F.col(f"change_{h}_n")).alias("rise_pct"),
        )
        for h in horizons
    ]))
    return names.join(per_rule, name, "left").select(name, rows)


def divergence_outcomes(
    bars: DataFrame, margin_book: DataFrame, day_trades: DataFrame, inst_flows: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)
) -> DataFrame:
    """As ``signal_outcomes``, for the flow report's four divergence signals on every day of history.

    A day is judged as the report would have judged it then: its change counts from the previous bar within
    90 days, and each fact table gives one row per day and security."""
    series = "OVER (PARTITION BY market, symbol ORDER BY date)"
    judged = clean_series(bars.filter(F.col("symbol").rlike(FOUR_DIGITS))).selectExpr(
        "date", "market", "symbol", "volume",
        f"if(lag(date) {series} >= date - INTERVAL 90 DAYS, (close / lag(close) {series} - 1) * 100, NULL) AS price_change",
        *[f"(lead(close, {h}) {series} / close - 1) * 100 AS change_{h}" for h in horizons],
    )
    for facts, columns in (
        (margin_book, ["margin_balance", "margin_prev_balance", "margin_buy", "margin_sell"]), (day_trades, ["day_trade_volume"]),
        (inst_flows, ["foreign_net", "investment_trust_net", "dealer_net", "total_net"]),
    ):
        best = facts.groupBy("date", "market", "symbol").agg(F.max(F.struct("source_file", *columns)).alias("best"))
        judged = judged.join(best.select("date", "market", "symbol", *[f"best.{c}" for c in columns]), ["date", "market", "symbol"], "left")
    judged = judged.withColumn("day_trade_ratio", F.expr("day_trade_volume * 100D / nullif(volume, 0)"))
    judged = judged.withColumns({c: F.expr(round4_sql(c)) for c in ("price_change", "day_trade_ratio")})
    return _tally(judged, {
        EVERY_BAR: F.lit(True),
        "price_up_foreign_sell": F.expr("price_change > 0 AND foreign_net < 0"),
        "price_down_investment_trust_buy": F.expr("price_change < 0 AND investment_trust_net > 0"),
        "margin_increase_price_weak": F.expr("price_change < 0 AND margin_balance > margin_prev_balance"),
        "high_day_trading_ratio_risk": F.col("day_trade_ratio") >= DAY_TRADE_RISK_RATIO,
    }, horizons, "signal")
