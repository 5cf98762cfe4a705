"""Institutional, margin and day-trading flow analysis for one target day.

Everything hangs off ``chip_base``: the day's valid four-digit bars with
their momentum, joined to listing metadata and the day's three flow facts.
The facts are filtered to the target date at the scan (a pushed literal), so
each join side holds one row per security and day and is broadcast behind a
size check; the only series window reads a 90-day slice of bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.numbers import pct_change, ratio, round4
from eodlake.operators.bars import FOUR_DIGITS, by_date, valid_bars
from eodlake.operators.screen import ranked

CHIP_LIMIT = 20
DAY_TRADE_RISK_RATIO = 30.0

CHIP_BASE_COLUMNS = [
    "market", "symbol", "name", "industry", "close", "prev_close", "price_change_pct", "volume",
    "volume_ratio_20", "margin_balance", "margin_prev_balance", "margin_balance_change", "margin_buy",
    "margin_sell", "day_trade_volume", "day_trade_ratio", "foreign_net", "investment_trust_net",
    "dealer_net", "total_net",
]



def _tie() -> list[Column]:
    """Ties are broken by market then symbol, ascending."""
    return [F.col("market").asc(), F.col("symbol").asc()]


def stock_meta_dedup(listings: DataFrame) -> DataFrame:
    """One name, industry and market label per listed symbol: the earliest
    listing (NULL dates last), then market, then name."""
    key = F.struct(
        F.col("listing_date").isNull().alias("k0"), F.col("listing_date").alias("k1"),
        F.col("market").alias("k2"), F.col("name").alias("k3"), F.col("industry").alias("k4"),
        F.col("source_file").alias("k5"),
    )
    pick = F.min_by(F.struct("name", "industry", "market"), key)
    out = listings.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(pick.alias("m"))
    return out.select(
        "symbol", F.col("m.name").alias("name"), F.coalesce(F.col("m.industry"), F.lit("")).alias("industry"),
        F.col("m.market").alias("market"),
    )


def one_per_key_on_day(facts: DataFrame, target: dt.date, columns: list[str]) -> DataFrame:
    """The target day's rows, one per (market, symbol): identical copies once,
    else the greatest source_file (then the greatest values)."""
    day = facts.filter(F.col("date") == F.lit(target))
    ordered = ["source_file"] + [c for c in columns if c != "source_file"]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("best")
    picked = day.groupBy("market", "symbol").agg(best)
    return picked.select("market", "symbol", *[F.col(f"best.{c}").alias(c) for c in columns])


def momentum_frame(bars: DataFrame, target: dt.date, window_days: int = 90) -> DataFrame:
    """Target-day momentum with the bar's name kept for the chip base."""
    floor = target - dt.timedelta(days=window_days)
    recent = bars.filter((F.col("date") >= F.lit(floor)) & (F.col("date") <= F.lit(target)))
    recent = recent.filter(F.col("symbol").rlike(FOUR_DIGITS))
    w = by_date()
    earlier = w.rowsBetween(-20, -1)
    enriched = valid_bars(recent).withColumns(
        {"prev_close": F.lag("close").over(w), "_vavg": F.avg("volume").over(earlier)}
    )
    today = enriched.filter(F.col("date") == F.lit(target))
    return today.select(
        "market", "symbol", "name", "close", "prev_close",
        round4(pct_change(F.col("close"), F.col("prev_close"))).alias("price_change_pct"),
        "volume",
        round4(ratio(F.col("volume"), F.col("_vavg"))).alias("volume_ratio_20"),
    )


def chip_price_momentum(bars: DataFrame, target: dt.date) -> DataFrame:
    return momentum_frame(bars, target).drop("name")


def chip_base(
    bars: DataFrame, listings: DataFrame, margin_book: DataFrame, day_trades: DataFrame,
    inst_flows: DataFrame, target: dt.date,
) -> DataFrame:
    """The target day's bars joined to listing metadata and the day's flows."""
    momentum = momentum_frame(bars, target)
    meta = stock_meta_dedup(listings).select(
        "symbol", F.col("name").alias("list_name"), "industry")
    margin = one_per_key_on_day(
        margin_book, target, ["margin_balance", "margin_prev_balance", "margin_buy", "margin_sell", "source_file"]
    ).drop("source_file")
    day = one_per_key_on_day(
        day_trades, target, ["day_trade_volume", "source_file"]).drop("source_file")
    flows = one_per_key_on_day(
        inst_flows, target, ["foreign_net", "investment_trust_net", "dealer_net", "total_net", "source_file"]
    ).drop("source_file")
    joined = (
        momentum.join(meta, "symbol", "left")
        .join(margin, ["market", "symbol"], "left")
        .join(day, ["market", "symbol"], "left")
        .join(flows, ["market", "symbol"], "left")
    )
    out = joined.withColumns(
        {
            "name": F.coalesce(F.col("list_name"), F.col("name")),
            "margin_balance_change": F.col("margin_balance") - F.col("margin_prev_balance"),
            "day_trade_ratio": round4(ratio(F.col("day_trade_volume") * 100, F.col("volume"))),
        }
    )
    return out.select(*CHIP_BASE_COLUMNS)


def source_status(tables: dict[str, DataFrame], target: dt.date) -> DataFrame:
    """Per fact table: rows, date span and rows on the target date."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                F.count_if(F.col("date") == F.lit(target)).alias("target_rows"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("missing_target", F.col("target_rows") == 0)


def institutional_totals(base: DataFrame) -> DataFrame:
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    return base.agg(
        total("foreign_net"), total("investment_trust_net"), total("dealer_net"), total("total_net"),
        F.count("total_net").alias("rows_with_flows"),
    )


def industry_flow(base: DataFrame, limit: int | None = CHIP_LIMIT) -> DataFrame:
    grouped = (
        base.filter(F.col("total_net").isNotNull())
        .withColumn("industry", F.coalesce(F.col("industry"), F.lit("")))
        .groupBy("industry")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("foreign_net", "investment_trust_net", "dealer_net", "total_net")],
        )
    )
    order = [F.abs(F.col("total_net")).desc(), F.col("industry").asc()]
    return ranked(grouped, order, limit).select(
        "rank", "industry", "symbols", "foreign_net", "investment_trust_net", "dealer_net", "total_net"
    )


INVESTORS = (("foreign", "foreign_net"), ("investment_trust", "investment_trust_net"), ("dealer", "dealer_net"))


def _both_ends(rows: DataFrame, lists: list[str], value: str, sides: tuple[str, str], limit: int | None) -> DataFrame:
    """``rows`` ranked by ``value`` in each list from both ends: the first of ``sides`` has the
    largest first, the second the smallest. The rows of one day are ranked in one
    pass; they number at most the day's securities."""
    doubled = rows.withColumn("side", F.explode(F.array(*[F.lit(s) for s in sides])))
    key = F.when(F.col("side") == sides[0], F.col(value)).otherwise(-F.col(value))
    order = Window.partitionBy(*lists, "side").orderBy(key.desc(), *_tie())
    ranks = doubled.withColumn("rank", F.row_number().over(order))
    return ranks if limit is None else ranks.filter(F.col("rank") <= limit)


def institutional_rankings(base: DataFrame, limit: int | None = CHIP_LIMIT) -> DataFrame:
    nets = F.array(*[F.struct(F.lit(i).alias("investor"), F.col(c).alias("net")) for i, c in INVESTORS])
    rows = base.select("market", "symbol", "name", F.inline(nets)).filter(F.col("net").isNotNull())
    return _both_ends(rows, ["investor"], "net", ("buy", "sell"), limit).select(
        "investor", "side", "rank", "market", "symbol", "name", "net"
    )


def margin_rankings(base: DataFrame, limit: int | None = CHIP_LIMIT) -> DataFrame:
    rows = base.filter(F.col("margin_balance_change").isNotNull())
    return _both_ends(rows, [], "margin_balance_change", ("increase", "decrease"), limit).select(
        "side", "rank", "market", "symbol", "margin_balance", "margin_balance_change"
    )


def day_trading_heat(base: DataFrame, limit: int | None = CHIP_LIMIT) -> DataFrame:
    rows = base.filter(F.col("day_trade_ratio").isNotNull())
    order = [F.col("day_trade_ratio").desc(), F.col("day_trade_volume").desc_nulls_last(), *_tie()]
    return ranked(rows, order, limit).select("rank", "market", "symbol", "day_trade_ratio", "day_trade_volume", "volume")


def price_up_foreign_sell(base: DataFrame, limit: int | None = CHIP_LIMIT) -> DataFrame:
    rows = base.filter((F.col("price_change_pct") > 0) & (F.col("foreign_net") < 0))
    return ranked(rows, [F.abs(F.col("foreign_net")).desc(), *_tie()], limit).select(
        "rank", "market", "symbol", "price_change_pct", "foreign_net")


def price_down_investment_trust_buy(base: DataFrame, limit: int | None = CHIP_LIMIT) -> DataFrame:
    rows = base.filter((F.col("price_change_pct") < 0) & (F.col("investment_trust_net") > 0))
    return ranked(rows, [F.col("investment_trust_net").desc(), *_tie()], limit).select(
        "rank", "market", "symbol", "price_change_pct", "investment_trust_net")


def margin_increase_price_weak(base: DataFrame, limit: int | None = CHIP_LIMIT) -> DataFrame:
    rows = base.filter((F.col("price_change_pct") < 0) & (F.col("margin_balance_change") > 0))
    return ranked(rows, [F.col("margin_balance_change").desc(), *_tie()], limit).select(
        "rank", "market", "symbol", "price_change_pct", "margin_balance_change")


def high_day_trading_ratio_risk(
    base: DataFrame, threshold: float = DAY_TRADE_RISK_RATIO, limit: int | None = CHIP_LIMIT
) -> DataFrame:
    rows = base.filter(F.col("day_trade_ratio") >= threshold)
    order = [F.col("day_trade_ratio").desc(), F.col("day_trade_volume").desc_nulls_last(), *_tie()]
    return ranked(rows, order, limit).select("rank", "market", "symbol", "day_trade_ratio", "day_trade_volume")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chip_report(
    bars: DataFrame, listings: DataFrame, margin_book: DataFrame, day_trades: DataFrame,
    inst_flows: DataFrame, target: dt.date, limit: int | None = CHIP_LIMIT,
    day_trade_risk_ratio: float = DAY_TRADE_RISK_RATIO,
) -> DataFrame:
    """One nested row for the target day: source status, totals, industry
    flow, rankings and divergence lists. The chip base is checkpointed once
    (it is one day of data) and every section reads it."""
    base = chip_base(bars, listings, margin_book, day_trades, inst_flows, target).checkpoint(eager=True)
    status = source_status(
        {"bars": bars, "margin_book": margin_book, "day_trades": day_trades, "inst_flows": inst_flows}, target
    )
    sections: dict[str, DataFrame] = {
        "source_status": status.withColumn("rank", F.row_number().over(Window.orderBy("dataset"))),
        "industry_flow": industry_flow(base, limit),
        "day_trading_heat": day_trading_heat(base, limit),
        "price_up_foreign_sell": price_up_foreign_sell(base, limit),
        "price_down_investment_trust_buy": price_down_investment_trust_buy(base, limit),
        "margin_increase_price_weak": margin_increase_price_weak(base, limit),
        "high_day_trading_ratio_risk": high_day_trading_ratio_risk(base, day_trade_risk_ratio, limit),
    }
    report = institutional_totals(base).select(
        F.lit(target).alias("date"), F.struct("*").alias("totals"), F.lit(1).alias("_k")
    )
    for name, df in sections.items():
        nested = df.agg(F.array_sort(F.collect_list(F.struct("rank", *[c for c in df.columns if c != "rank"]))).alias(name))
        report = report.join(nested.withColumn("_k", F.lit(1)), "_k")
    inst = institutional_rankings(base, limit)
    inst_nested = inst.agg(
        F.array_sort(F.collect_list(F.struct("investor", "side", "rank", "market", "symbol", "name", "net"))).alias(
            "institutional_rankings")
    )
    margin = margin_rankings(base, limit)
    margin_nested = margin.agg(
        F.array_sort(F.collect_list(F.struct("side", "rank", "market", "symbol", "margin_balance",
                                             "margin_balance_change"))).alias("margin_rankings")
    )
    report = report.join(inst_nested.withColumn("_k", F.lit(1)), "_k").join(margin_nested.withColumn("_k", F.lit(1)), "_k")
    warnings = F.filter(
        F.transform("source_status", lambda s: F.when(s["missing_target"], F.concat(F.lit("no_rows_on_target:"), s["dataset"]))),
        lambda x: x.isNotNull(),
    )
    return report.withColumn("warnings", warnings).drop("_k")
