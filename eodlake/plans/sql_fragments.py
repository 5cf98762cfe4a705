"""Shared fragments of the reference SQL (DuckDB dialect).

The reference SQL constants are whole queries over views named after the lake
tables; the test suite runs them in DuckDB and compares each job's rows with
them. Rounded values use ``floor(x * 1e4 + 0.5 + 1e-6) / 1e4`` on both sides.
"""

from __future__ import annotations

def r4(x: str) -> str:
    return f"(floor(({x}) * 1e4 + 0.5 + 1e-6) / 1e4)"


def valid(where: str = "TRUE") -> str:
    """Valid bars, one per key, with an extra filter applied first."""
    return f"""
    SELECT date, market, symbol, name, open, high, low, close, volume FROM (
      SELECT *, row_number() OVER (PARTITION BY date, market, symbol ORDER BY
        source_file DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, name DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
      FROM bars
      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
        AND close > 0 AND date IS NOT NULL AND ({where})
    ) WHERE rn = 1"""


def spikes(src: str) -> str:
    return f"""
    SELECT *, coalesce((close < 0.3 * pc AND close < 0.3 * nc) OR (close > 3 * pc AND close > 3 * nc), false) AS dropped
    FROM (SELECT *, lag(close) OVER w AS pc, lead(close) OVER w AS nc FROM ({src})
          WINDOW w AS (PARTITION BY market, symbol ORDER BY date))"""


AS_OF = "(SELECT max(date) FROM bars)"
CLEAN = f"SELECT * FROM ({spikes(valid())}) WHERE NOT dropped"


def full(agg: str, col: str, n: int) -> str:
    frame = f"OVER (PARTITION BY market, symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) {frame} = {n} THEN {agg}({col}) {frame} END"



def target_day_rows(table: str, cols: list[str]) -> str:
    """The target day's rows of a fact table, one per (market, symbol)."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["source_file"] + cols)
    return f"""
    SELECT market, symbol, {', '.join(cols)} FROM (
      SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY {order}) AS rn
      FROM {table} WHERE date = {AS_OF}
    ) WHERE rn = 1"""

