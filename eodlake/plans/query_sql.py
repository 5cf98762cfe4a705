"""Reference SQL for the table queries, joined query and ad hoc SQL (DuckDB dialect)."""

from __future__ import annotations

DATASET_QUERY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC, symbol, market NULLS FIRST, name NULLS FIRST, close NULLS FIRST,
                                        volume NULLS FIRST) AS INTEGER) AS rank,
  date, market, symbol, name, close, volume
FROM bars WHERE market = 'twse' AND date BETWEEN DATE '2026-05-01' AND DATE '2026-06-05' AND contains(name, '電')
QUALIFY rank <= 100
"""

JOINED_DAILY_SQL = """
SELECT b.date, b.market, b.symbol, b.name, b.open, b.high, b.low, b.close, b.volume, b.amount, b.transactions,
  m.margin_balance, m.margin_prev_balance, m.short_balance,
  d.day_trade_volume, d.day_trade_buy_amount, d.day_trade_sell_amount,
  l.foreign_net, l.investment_trust_net, l.dealer_net, l.total_net
FROM bars b
LEFT JOIN margin_book m ON b.date = m.date AND b.market = m.market AND b.symbol = m.symbol
LEFT JOIN day_trades d ON b.date = d.date AND b.market = d.market AND b.symbol = d.symbol
LEFT JOIN inst_flows l ON b.date = l.date AND b.market = l.market AND b.symbol = l.symbol
"""

STOCK_META_LOOKUP_SQL = """
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY listing_date ASC NULLS LAST, market NULLS LAST,
         name NULLS LAST, industry NULLS LAST, source_file NULLS LAST) AS INTEGER) AS seq,
  name, listing_date, market, industry
FROM listings
"""

DATASET_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, count(*) AS rows FROM {t}"
    for t in ("bars", "margin_book", "day_trades", "inst_flows", "listings")
)

DUPLICATE_FACT_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dataset, date, market, symbol, count(*) AS copies, count(DISTINCT x) = 1 AS identical
        FROM (SELECT date, market, symbol, to_json(t) AS x FROM {t} t) GROUP BY date, market, symbol HAVING count(*) > 1"""
    for t in ("bars", "margin_book", "day_trades", "inst_flows")
)

ADHOC_SQL_SQL = """
SELECT b.market, year(b.date) AS year, count(*) AS bars, count(DISTINCT b.symbol) AS symbols, sum(b.amount) AS amount,
       sum(CASE WHEN l.symbol IS NOT NULL THEN 1 ELSE 0 END) AS listed_bars
FROM bars b LEFT JOIN (SELECT DISTINCT symbol FROM listings) l ON b.symbol = l.symbol
GROUP BY b.market, year(b.date)
"""

JOINED_QUERY_SQL = """
SELECT p.date, p.market, p.symbol, p.name, p.open, p.high, p.low, p.close, p.volume, p.amount, p.transactions,
  m.margin_buy, m.margin_sell, m.margin_balance, m.short_sell, m.short_balance, m."offset",
  d.day_trade_volume, d.day_trade_buy_amount, d.day_trade_sell_amount,
  l.foreign_net, l.investment_trust_net, l.dealer_net, l.total_net
FROM bars p
LEFT JOIN margin_book m USING (date, market, symbol)
LEFT JOIN day_trades d USING (date, market, symbol)
LEFT JOIN inst_flows l USING (date, market, symbol)
WHERE p.market = 'twse' AND p.date BETWEEN DATE '2026-01-01' AND DATE '2026-06-05'
  AND d.day_trade_volume >= 0.3 * p.volume AND (l.foreign_net < 0 OR m.short_balance > m.short_prev_balance)
"""
