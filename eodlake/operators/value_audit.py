"""Lake values that contradict each other, which an audit of files cannot see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per table and rule: the value, how it must not stand to its bound, and the bound.
RULES = {
    "bars": {
        "high": ("high", "<", "if(open IS NULL OR close IS NULL, NULL, greatest(open, close))"),
        "low": ("low", ">", "if(open IS NULL OR close IS NULL, NULL, least(open, close))"),
        "amount_low": ("amount", "<", "low * volume - 1"),
        "amount_high": ("amount", ">", "high * volume + 1"),
    },
    "margin_book": {
        "margin_balance": ("margin_balance", "<>", "margin_prev_balance + margin_buy - margin_sell - margin_cash_repay"),
        "short_balance": ("short_balance", "<>", "short_prev_balance + short_sell - short_buy - short_stock_repay"),
    },
    "inst_flows": {
        f"{who}_net": (f"{who}_net", "<>", f"{who}_buy - {who}_sell")
        for who in ("foreign", "foreign_dealer", "investment_trust", "dealer_self", "dealer_hedge")
    },
    "day_trades": {"day_trade_volume": ("day_trade_volume", ">", "market_volume")},
}
PRICES = ("open", "high", "low", "close")


def _broken(table: DataFrame, dataset: str) -> DataFrame:
    """One row per broken rule and row of ``table``; rows equal in every column count once.

    Only rows that break a rule are compared with each other."""
    broken = " , ".join(
        f"CASE WHEN {value} {sign} {bound} THEN named_struct('rule', '{rule}', 'value', double({value}), 'bound', double({bound})) END"
        for rule, (value, sign, bound) in RULES[dataset].items()
    )
    given = table.columns
    numbers = {c: F.expr(f"nanvl({c}, NULL)") for c in PRICES if c in given}
    found = table.withColumns(numbers).withColumn("broken", F.expr(f"array_compact(array({broken}))"))
    return found.filter("size(broken) > 0").distinct().select(F.lit(dataset).alias("dataset"), "date", "market", "symbol", F.inline("broken"))


def lake_value_audit(bars: DataFrame, margin_book: DataFrame, day_trades: DataFrame, inst_flows: DataFrame) -> DataFrame:
    """Every row of the daily tables that breaks a rule, with the value and the bound it breaks.

    Missing operands break no rule. A day-trading volume is held against the greatest volume
    that bars have for its day and security."""
    volumes = bars.groupBy("date", "market", "symbol").agg(F.max("volume").alias("market_volume"))
    traded = day_trades.join(volumes, ["date", "market", "symbol"])
    tables = {"bars": bars, "margin_book": margin_book, "inst_flows": inst_flows, "day_trades": traded}
    parts = [_broken(table, dataset) for dataset, table in tables.items()]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return rows.select("dataset", "rule", "date", "market", "symbol", "value", "bound")


def broken_rules(findings: DataFrame) -> DataFrame:
    """How many rows break each rule, per market."""
    return findings.groupBy("dataset", "rule", "market").agg(F.count(F.lit(1)).alias("rows"))
