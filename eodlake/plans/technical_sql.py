"""Reference SQL for the bar hygiene, scan and indicator jobs (DuckDB dialect)."""

from __future__ import annotations

from eodlake.plans.sql_fragments import AS_OF, CLEAN, full, r4, spikes, valid

LATEST_TRADING_DATE_SQL = "SELECT max(date) AS as_of FROM bars"

VALID_BARS_SQL = valid()

PRICE_SPIKE_FILTER_SQL = f"SELECT date, market, symbol, close, dropped FROM ({spikes(valid())})"

LISTED_ONLY_BARS_SQL = "SELECT * FROM bars WHERE symbol IN (SELECT symbol FROM listings)"

SCAN_UNIVERSE_SQL = f"""
WITH cut AS (
  SELECT * FROM ({valid(f"regexp_full_match(symbol, '[0-9]{{4}}') AND symbol IN (SELECT symbol FROM listings) "
                        f"AND date BETWEEN {AS_OF} - 900 AND {AS_OF}")})
  QUALIFY row_number() OVER (PARTITION BY market, symbol ORDER BY date DESC) <= 300
)
SELECT date, market, symbol, CAST(row_number() OVER (PARTITION BY market, symbol ORDER BY date) AS INTEGER) AS bar_no,
       open, high, low, close, volume
FROM ({spikes("SELECT * FROM cut")}) WHERE NOT dropped
"""

SMA_SERIES_SQL = f"""
SELECT date, market, symbol, {', '.join(f"{full('avg', 'close', n)} AS sma_{n}" for n in (5, 10, 20, 60, 120, 240))}
FROM ({CLEAN})
"""

STOCHASTIC_KD_SERIES_SQL = f"""
WITH k AS (
  SELECT date, market, symbol,
    (close - {full('min', 'low', 9)}) / nullif({full('max', 'high', 9)} - {full('min', 'low', 9)}, 0) * 100.0 AS kd_k
  FROM ({CLEAN})
)
SELECT date, market, symbol, kd_k, {full('avg', 'kd_k', 3)} AS kd_d FROM k
"""

BOLLINGER_SERIES_SQL = f"""
WITH b AS (SELECT date, market, symbol, {full('avg', 'close', 20)} AS m, {full('stddev_samp', 'close', 20)} AS sd
           FROM ({CLEAN}))
SELECT date, market, symbol, m AS bb_middle, m + 2.0 * sd AS bb_upper, m - 2.0 * sd AS bb_lower FROM b
"""

ATR_SERIES_SQL = f"""
WITH t AS (
  SELECT date, market, symbol,
    CASE WHEN lag(close) OVER w IS NULL THEN high - low
         ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS true_range
  FROM ({CLEAN}) WINDOW w AS (PARTITION BY market, symbol ORDER BY date)
)
SELECT date, market, symbol, true_range, {full('avg', 'true_range', 14)} AS atr_14 FROM t
"""

VOLUME_MA_SERIES_SQL = f"""
SELECT date, market, symbol, {full('avg', 'volume', 5)} AS volume_ma_5, {full('avg', 'volume', 20)} AS volume_ma_20
FROM ({CLEAN})
"""

SUPPORT_RESISTANCE_SERIES_SQL = f"""
SELECT date, market, symbol,
  {', '.join(f"{full('max', 'high', n)} AS high_{n}, {full('min', 'low', n)} AS low_{n}" for n in (20, 60, 252))}
FROM ({CLEAN})
"""

PRIOR_CHANNEL_SERIES_SQL = f"""
SELECT date, market, symbol,
  CASE WHEN count(high) OVER p = 20 THEN max(high) OVER p END AS prev_high_20,
  CASE WHEN count(low) OVER p = 20 THEN min(low) OVER p END AS prev_low_20
FROM ({CLEAN}) WINDOW p AS (PARTITION BY market, symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

ADJUSTED_BARS_SQL = f"""
WITH clean AS ({CLEAN}), parts AS (
  SELECT market, symbol, ex_date, coalesce(sum(cash_dividend), 0) AS cash, coalesce(sum(stock_ratio), 0) AS ratio
  FROM (SELECT DISTINCT * FROM corporate_actions) GROUP BY ALL
), actions AS (
  SELECT p.market, p.symbol, p.ex_date,
    (1 - p.cash / arg_max(c.close, c.date) FILTER (WHERE c.date < p.ex_date)) / (1 + p.ratio) AS factor
  FROM parts p JOIN clean c USING (market, symbol) GROUP BY p.market, p.symbol, p.ex_date, p.cash, p.ratio
  HAVING max(c.date) >= p.ex_date
), factors AS (
  SELECT c.date, c.market, c.symbol, coalesce(product(a.factor), 1) AS factor
  FROM clean c LEFT JOIN actions a
    ON a.market = c.market AND a.symbol = c.symbol AND a.ex_date > c.date AND a.factor > 0
  GROUP BY c.date, c.market, c.symbol
)
SELECT date, market, symbol, open * factor AS open, high * factor AS high, low * factor AS low,
  close * factor AS close, factor
FROM clean JOIN factors USING (date, market, symbol)
"""

INDUSTRY_INDEXES_SQL = f"""
WITH labels AS (
  SELECT symbol, coalesce(industry, '') AS industry FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY listing_date NULLS LAST, market, name, industry NULLS FIRST, source_file) AS n
    FROM listings) WHERE n = 1
), returns AS (
  SELECT date, symbol, close / lag(close) OVER (PARTITION BY market, symbol ORDER BY date) - 1 AS change FROM ({ADJUSTED_BARS_SQL})
), days AS (
  SELECT industry, date, count(*) AS members, count(*) FILTER (WHERE change > 0) AS rising, avg(change) AS mean
  FROM returns JOIN labels USING (symbol)
  WHERE change IS NOT NULL AND regexp_full_match(symbol, '[0-9]{{4}}') GROUP BY industry, date
)
SELECT industry, date, members, rising, {r4("mean * 100")} AS return_pct,
  100 * product(1 + mean) OVER (PARTITION BY industry ORDER BY date) AS index_level
FROM days
"""

RETURN_CORRELATIONS_SQL = f"""
WITH returns AS (
  SELECT market, symbol, date, change FROM (
    SELECT *, close / lag(close) OVER (PARTITION BY market, symbol ORDER BY date) - 1 AS change FROM ({SCAN_UNIVERSE_SQL})
  ) WHERE change IS NOT NULL
)
SELECT a.market AS market_a, a.symbol AS symbol_a, b.market AS market_b, b.symbol AS symbol_b, count(*) AS days,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND (a.market, a.symbol) < (b.market, b.symbol)
GROUP BY ALL HAVING count(*) >= 60
"""
