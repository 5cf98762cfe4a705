"""Reference SQL for the completeness and freshness audit (DuckDB dialect)."""

from __future__ import annotations

_INVENTORY = """
SELECT dataset, market, file_name,
  CASE WHEN NOT regexp_full_match(file_name, '[0-9]{8}\\.csv') THEN 'bad_name'
       WHEN try_strptime(substr(file_name, 1, 8), '%Y%m%d') IS NULL THEN 'bad_date'
       WHEN dayofweek(CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE)) IN (0, 6) THEN 'weekend'
       ELSE 'valid' END AS class,
  CASE WHEN regexp_full_match(file_name, '[0-9]{8}\\.csv')
       THEN CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) END AS date,
  CAST(arg_max(octet_length(content), (landed_at, report_id)) AS BIGINT) AS bytes, count(*) AS landings
FROM landed_reports GROUP BY dataset, market, file_name
"""

AUDIT_INVENTORY_SQL = _INVENTORY

_FILE_DAYS = f"SELECT DISTINCT dataset, market, date FROM ({_INVENTORY}) WHERE class IN ('valid', 'weekend')"

_RANGES = f"""
SELECT dataset, market, min(date) AS first_date, (SELECT max(date) FROM ({_FILE_DAYS})) AS end_date
FROM ({_FILE_DAYS}) GROUP BY dataset, market
"""

_PRICE_EXPECTED = f"""
SELECT DISTINCT x.dataset, x.market, x.date
FROM (SELECT * FROM ({_FILE_DAYS}) WHERE dataset = 'price'
      UNION SELECT dataset, market, date FROM no_data_days WHERE dataset = 'price') x
JOIN ({_RANGES}) r ON r.dataset = x.dataset AND r.market = x.market
WHERE x.date BETWEEN r.first_date AND r.end_date AND dayofweek(x.date) NOT IN (0, 6)
"""

EXPECTED_CALENDAR_SQL = f"""
SELECT * FROM ({_PRICE_EXPECTED})
UNION ALL
SELECT r.dataset, r.market, p.date
FROM ({_PRICE_EXPECTED}) p JOIN ({_RANGES}) r ON r.market = p.market AND r.dataset <> 'price'
WHERE p.date BETWEEN r.first_date AND r.end_date
"""

MISSING_DATES_SQL = f"""
SELECT * FROM ({EXPECTED_CALENDAR_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM ({_FILE_DAYS}) f WHERE f.dataset = e.dataset AND f.market = e.market AND f.date = e.date)
  AND NOT EXISTS (SELECT 1 FROM no_data_days n WHERE n.dataset = e.dataset AND n.market = e.market AND n.date = e.date)
"""

TAIL_GAPS_SQL = f"""
SELECT DISTINCT o.market, o.date
FROM ({_FILE_DAYS}) o
LEFT JOIN (SELECT market, max(date) AS last_price FROM ({_FILE_DAYS}) WHERE dataset = 'price' GROUP BY market) l
  ON l.market = o.market
WHERE o.dataset <> 'price' AND (l.last_price IS NULL OR o.date > l.last_price) AND dayofweek(o.date) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM no_data_days n WHERE n.dataset = 'price' AND n.market = o.market AND n.date = o.date)
"""

_FEEDS = """
(SELECT * FROM (VALUES ('price'), ('margin'), ('day_trading'), ('legal_person')) d(dataset),
               (VALUES ('twse'), ('tpex')) m(market))
"""

AUDIT_FRESHNESS_SQL = f"""
WITH l AS (SELECT dataset, market, max(date) AS latest FROM ({_FILE_DAYS}) GROUP BY dataset, market)
SELECT f.dataset, f.market, l.latest, CAST(p.latest - l.latest AS INTEGER) AS lag_days,
  CASE WHEN l.latest IS NULL THEN true WHEN p.latest IS NULL THEN NULL ELSE p.latest - l.latest > 0 END AS stale
FROM {_FEEDS} f
LEFT JOIN l ON l.dataset = f.dataset AND l.market = f.market
LEFT JOIN l p ON p.dataset = 'price' AND p.market = f.market
"""

LOAD_HIGH_WATERMARK_SQL = f"""
WITH landed AS (SELECT dataset, market, max(date) AS landed FROM ({_INVENTORY}) WHERE class = 'valid' GROUP BY ALL),
stored AS (
  SELECT 'price' AS dataset, market, max(date) AS stored FROM bars GROUP BY market
  UNION ALL SELECT 'margin', market, max(date) FROM margin_book GROUP BY market
  UNION ALL SELECT 'day_trading', market, max(date) FROM day_trades GROUP BY market
  UNION ALL SELECT 'legal_person', market, max(date) FROM inst_flows GROUP BY market
)
SELECT f.dataset, f.market, l.landed, s.stored,
  coalesce(greatest(l.landed, s.stored), DATE '2000-01-01') AS watermark
FROM {_FEEDS} f
LEFT JOIN landed l ON l.dataset = f.dataset AND l.market = f.market
LEFT JOIN stored s ON s.dataset = f.dataset AND s.market = f.market
"""

BACKFILL_WORKLIST_SQL = f"""
WITH cal AS (
  SELECT f.dataset, f.market, CAST(d AS DATE) AS date
  FROM {_FEEDS} f, generate_series(DATE '2026-06-01', DATE '2026-07-03', INTERVAL 1 DAY) g(d)
  WHERE f.dataset <> 'price' AND dayofweek(CAST(d AS DATE)) NOT IN (0, 6)
), open AS (
  SELECT * FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM ({_FILE_DAYS}) x WHERE x.dataset = c.dataset AND x.market = c.market AND x.date = c.date)
    AND NOT EXISTS (SELECT 1 FROM no_data_days n WHERE n.dataset = c.dataset AND n.market = c.market AND n.date = c.date)
)
SELECT dataset, market, CAST(row_number() OVER (PARTITION BY dataset, market ORDER BY date DESC) AS INTEGER) AS seq, date
FROM open QUALIFY seq <= 5
"""

CALENDAR_MODE_GAPS_SQL = """
WITH files AS (
  SELECT DISTINCT dataset, market, CAST(try_strptime(left(file_name, 8), '%Y%m%d') AS DATE) AS date
  FROM landed_reports WHERE regexp_full_match(file_name, '[0-9]{8}\\.csv')
    AND try_strptime(left(file_name, 8), '%Y%m%d') IS NOT NULL
), known AS (SELECT * FROM files UNION SELECT dataset, market, date FROM no_data_days),
feeds AS (SELECT * FROM (VALUES ('price'), ('margin'), ('day_trading'), ('legal_person')) d(dataset),
                        (VALUES ('twse'), ('tpex')) m(market)),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-06-01', (SELECT max(date) FROM files), INTERVAL 1 DAY)) AS DATE) AS date),
gaps AS (SELECT dataset, market, date FROM feeds, days WHERE isodow(date) < 6
         EXCEPT SELECT dataset, market, date FROM known)
SELECT 'strict' AS mode, * FROM gaps
UNION ALL
SELECT 'inferred', * FROM gaps WHERE (dataset, date) IN (SELECT (dataset, date) FROM known)
"""


def _broken(table: str, rule: str, value: str, test: str, bound: str, source: str | None = None) -> str:
    return f"""SELECT '{table}' AS dataset, '{rule}' AS rule, date, market, symbol, CAST({value} AS DOUBLE) AS value, CAST({bound} AS DOUBLE) AS bound
    FROM ({source or f'SELECT DISTINCT * FROM {table}'}) WHERE {value} {test} {bound}"""


_PRICES = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("open", "high", "low", "close"))
_BARS = f"SELECT date, market, symbol, {_PRICES}, volume, amount FROM (SELECT DISTINCT * FROM bars)"
_TRADED = """SELECT d.*, b.most FROM (SELECT DISTINCT * FROM day_trades) d
  JOIN (SELECT date, market, symbol, max(volume) AS most FROM bars GROUP BY ALL) b USING (date, market, symbol)"""

LAKE_VALUE_AUDIT_SQL = " UNION ALL ".join([
    _broken("bars", "high", "high", "<", "(CASE WHEN open >= close THEN open WHEN close > open THEN close END)", _BARS),
    _broken("bars", "low", "low", ">", "(CASE WHEN open <= close THEN open WHEN close < open THEN close END)", _BARS),
    _broken("bars", "amount_low", "amount", "<", "(low * volume - 1)", _BARS),
    _broken("bars", "amount_high", "amount", ">", "(high * volume + 1)", _BARS),
    _broken("margin_book", "margin_balance", "margin_balance", "<>", "(margin_prev_balance + margin_buy - margin_sell - margin_cash_repay)"),
    _broken("margin_book", "short_balance", "short_balance", "<>", "(short_prev_balance + short_sell - short_buy - short_stock_repay)"),
    *[_broken("inst_flows", f"{x}_net", f"{x}_net", "<>", f"({x}_buy - {x}_sell)")
      for x in ("foreign", "foreign_dealer", "investment_trust", "dealer_self", "dealer_hedge")],
    _broken("day_trades", "day_trade_volume", "day_trade_volume", ">", "most", _TRADED),
])
