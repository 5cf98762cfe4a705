"""Reference SQL for the chip base, flow totals, rankings and divergence lists (DuckDB dialect)."""

from __future__ import annotations

from eodlake.plans.sql_fragments import AS_OF, CLEAN, r4, target_day_rows, valid

STOCK_META_DEDUP_SQL = """
SELECT symbol, name, coalesce(industry, '') AS industry, market FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY listing_date ASC NULLS LAST, market, name,
                                industry NULLS FIRST, source_file NULLS FIRST) AS rn
  FROM listings WHERE symbol IS NOT NULL
) WHERE rn = 1
"""

CHIP_PRICE_MOMENTUM_CORE = f"""
SELECT market, symbol, name, close, prev_close,
  {r4("(close / nullif(prev_close, 0) - 1.0) * 100.0")} AS price_change_pct, volume,
  {r4("volume / nullif(vavg, 0)")} AS volume_ratio_20
FROM (
  SELECT *, lag(close) OVER w AS prev_close,
         avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS vavg
  FROM ({valid(f"regexp_full_match(symbol, '[0-9]{{4}}') AND date BETWEEN {AS_OF} - 90 AND {AS_OF}")})
  WINDOW w AS (PARTITION BY market, symbol ORDER BY date)
) WHERE date = {AS_OF}
"""

CHIP_PRICE_MOMENTUM_SQL = f"""
SELECT market, symbol, close, prev_close, price_change_pct, volume, volume_ratio_20 FROM ({CHIP_PRICE_MOMENTUM_CORE})
"""

CHIP_BASE_SQL = f"""
SELECT p.market, p.symbol, coalesce(m.name, p.name) AS name, m.industry, p.close, p.prev_close, p.price_change_pct,
  p.volume, p.volume_ratio_20, g.margin_balance, g.margin_prev_balance,
  g.margin_balance - g.margin_prev_balance AS margin_balance_change, g.margin_buy, g.margin_sell,
  d.day_trade_volume, {r4("d.day_trade_volume * 100.0 / nullif(p.volume, 0)")} AS day_trade_ratio,
  f.foreign_net, f.investment_trust_net, f.dealer_net, f.total_net
FROM ({CHIP_PRICE_MOMENTUM_CORE}) p
LEFT JOIN ({STOCK_META_DEDUP_SQL}) m ON p.symbol = m.symbol
LEFT JOIN ({target_day_rows('margin_book', ['margin_balance', 'margin_prev_balance', 'margin_buy', 'margin_sell'])}) g
  ON p.market = g.market AND p.symbol = g.symbol
LEFT JOIN ({target_day_rows('day_trades', ['day_trade_volume'])}) d ON p.market = d.market AND p.symbol = d.symbol
LEFT JOIN ({target_day_rows('inst_flows', ['foreign_net', 'investment_trust_net', 'dealer_net', 'total_net'])}) f
  ON p.market = f.market AND p.symbol = f.symbol
"""

SOURCE_STATUS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dataset, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
        count(*) FILTER (WHERE date = {AS_OF}) AS target_rows, count(*) FILTER (WHERE date = {AS_OF}) = 0 AS missing_target
        FROM {t}"""
    for t in ("bars", "margin_book", "day_trades", "inst_flows")
)

INSTITUTIONAL_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(foreign_net), 0) AS BIGINT) AS foreign_net,
       CAST(coalesce(sum(investment_trust_net), 0) AS BIGINT) AS investment_trust_net,
       CAST(coalesce(sum(dealer_net), 0) AS BIGINT) AS dealer_net,
       CAST(coalesce(sum(total_net), 0) AS BIGINT) AS total_net, count(total_net) AS rows_with_flows
FROM ({CHIP_BASE_SQL})
"""

INDUSTRY_FLOW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(total_net) DESC, industry) AS INTEGER) AS rank, * FROM (
  SELECT coalesce(industry, '') AS industry, count(*) AS symbols,
    CAST(coalesce(sum(foreign_net), 0) AS BIGINT) AS foreign_net,
    CAST(coalesce(sum(investment_trust_net), 0) AS BIGINT) AS investment_trust_net,
    CAST(coalesce(sum(dealer_net), 0) AS BIGINT) AS dealer_net,
    CAST(coalesce(sum(total_net), 0) AS BIGINT) AS total_net
  FROM ({CHIP_BASE_SQL}) WHERE total_net IS NOT NULL GROUP BY 1
) QUALIFY rank <= 20
"""

INSTITUTIONAL_RANKINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{inv}' AS investor, '{side}' AS side,
        CAST(row_number() OVER (ORDER BY {col} {'DESC' if side == 'buy' else 'ASC'}, market, symbol) AS INTEGER) AS rank,
        market, symbol, name, {col} AS net
        FROM ({CHIP_BASE_SQL}) WHERE {col} IS NOT NULL QUALIFY rank <= 20"""
    for inv, col in (("foreign", "foreign_net"), ("investment_trust", "investment_trust_net"), ("dealer", "dealer_net"))
    for side in ("buy", "sell")
)

MARGIN_RANKINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{side}' AS side,
        CAST(row_number() OVER (ORDER BY margin_balance_change {'DESC' if side == 'increase' else 'ASC'}, market, symbol) AS INTEGER) AS rank,
        market, symbol, margin_balance, margin_balance_change
        FROM ({CHIP_BASE_SQL}) WHERE margin_balance_change IS NOT NULL QUALIFY rank <= 20"""
    for side in ("increase", "decrease")
)

DAY_TRADING_HEAT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY day_trade_ratio DESC, day_trade_volume DESC NULLS LAST, market, symbol) AS INTEGER) AS rank,
  market, symbol, day_trade_ratio, day_trade_volume, volume
FROM ({CHIP_BASE_SQL}) WHERE day_trade_ratio IS NOT NULL QUALIFY rank <= 20
"""

PRICE_UP_FOREIGN_SELL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(foreign_net) DESC, market, symbol) AS INTEGER) AS rank,
  market, symbol, price_change_pct, foreign_net
FROM ({CHIP_BASE_SQL}) WHERE price_change_pct > 0 AND foreign_net < 0 QUALIFY rank <= 20
"""

PRICE_DOWN_INVESTMENT_TRUST_BUY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY investment_trust_net DESC, market, symbol) AS INTEGER) AS rank,
  market, symbol, price_change_pct, investment_trust_net
FROM ({CHIP_BASE_SQL}) WHERE price_change_pct < 0 AND investment_trust_net > 0 QUALIFY rank <= 20
"""

MARGIN_INCREASE_PRICE_WEAK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY margin_balance_change DESC, market, symbol) AS INTEGER) AS rank,
  market, symbol, price_change_pct, margin_balance_change
FROM ({CHIP_BASE_SQL}) WHERE price_change_pct < 0 AND margin_balance_change > 0 QUALIFY rank <= 20
"""

HIGH_DAY_TRADING_RATIO_RISK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY day_trade_ratio DESC, day_trade_volume DESC NULLS LAST, market, symbol) AS INTEGER) AS rank,
  market, symbol, day_trade_ratio, day_trade_volume
FROM ({CHIP_BASE_SQL}) WHERE day_trade_ratio >= 30 QUALIFY rank <= 20
"""

# Streaks as gaps and islands: a day's number among all days of the series less its number
# among the days of the same direction is constant within an unbroken run.
INSTITUTIONAL_STREAKS_SQL = """
WITH daily AS (
  SELECT * FROM inst_flows
  QUALIFY row_number() OVER (PARTITION BY date, market, symbol ORDER BY source_file DESC, total_net DESC NULLS LAST,
    foreign_net DESC NULLS LAST, investment_trust_net DESC NULLS LAST, dealer_net DESC NULLS LAST) = 1
), nets AS (
  SELECT date, market, symbol, 'foreign' AS investor, foreign_net AS net FROM daily
  UNION ALL SELECT date, market, symbol, 'investment_trust', investment_trust_net FROM daily
  UNION ALL SELECT date, market, symbol, 'dealer', dealer_net FROM daily
), runs AS (
  SELECT *, coalesce(sign(net), 0) AS direction,
    row_number() OVER (PARTITION BY market, symbol, investor ORDER BY date)
    - row_number() OVER (PARTITION BY market, symbol, investor, coalesce(sign(net), 0) ORDER BY date) AS island
  FROM nets
)
SELECT market, symbol, investor, CASE WHEN direction > 0 THEN 'buy' ELSE 'sell' END AS side,
  min(date) AS start_date, max(date) AS end_date, count(*) AS days, CAST(sum(net) AS BIGINT) AS net,
  max(date) = (SELECT max(date) FROM inst_flows i WHERE i.market = runs.market) AS current
FROM runs WHERE direction <> 0 GROUP BY market, symbol, investor, direction, island
"""


def _every_day(table: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["source_file"] + cols)
    return f"""(SELECT date, market, symbol, {', '.join(cols)} FROM {table}
      QUALIFY row_number() OVER (PARTITION BY date, market, symbol ORDER BY {order}) = 1)"""


_DIVERGENCES = {
    "any": "TRUE", "price_up_foreign_sell": "pct > 0 AND foreign_net < 0",
    "price_down_investment_trust_buy": "pct < 0 AND investment_trust_net > 0",
    "margin_increase_price_weak": "pct < 0 AND margin_balance - margin_prev_balance > 0",
    "high_day_trading_ratio_risk": "ratio >= 30",
}

DIVERGENCE_OUTCOMES_SQL = f"""
WITH clean AS (
  SELECT *, lag(close) OVER w AS before, lag(date) OVER w AS day_before, {", ".join(f"lead(close, {h}) OVER w AS next_{h}" for h in (1, 5, 20))}
  FROM ({CLEAN}) WHERE regexp_full_match(symbol, '[0-9]{{4}}') WINDOW w AS (PARTITION BY market, symbol ORDER BY date)
), base AS (
  SELECT clean.*, foreign_net, investment_trust_net, margin_balance, margin_prev_balance,
    CASE WHEN day_before >= date - 90 THEN {r4("(close / before - 1) * 100")} END AS pct,
    {r4("day_trade_volume * 100.0 / nullif(volume, 0)")} AS ratio
  FROM clean LEFT JOIN {_every_day('margin_book', ['margin_balance', 'margin_prev_balance', 'margin_buy', 'margin_sell'])} USING (date, market, symbol)
  LEFT JOIN {_every_day('day_trades', ['day_trade_volume'])} USING (date, market, symbol)
  LEFT JOIN {_every_day('inst_flows', ['foreign_net', 'investment_trust_net', 'dealer_net', 'total_net'])} USING (date, market, symbol)
)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS signal, {h} AS horizon, count(*) AS hits, count(next_{h}) AS outcomes,
      avg((next_{h} / close - 1) * 100) AS mean_change_pct,
      100.0 * count(*) FILTER (WHERE next_{h} / close - 1 > 0) / nullif(count(next_{h}), 0) AS rise_pct
    FROM base WHERE {rule}"""
    for name, rule in _DIVERGENCES.items() for h in (1, 5, 20)
)
