"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "bars", "margin_book", "day_trades", "inst_flows", "listings", "landed_reports", "no_data_days",
    "listing_pages", "industry_ids", "security_master", "month_docs", "listing_loads", "corporate_actions",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    a = sorted((tuple(norm(x, digits) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(norm(x, digits) for x in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def rows_close(spark_rows, want_rows, key_len: int, tol: float = 1e-9) -> tuple[bool, str]:
    """Rows matched by their first ``key_len`` values, which must be unique;
    the other values agree within a relative tolerance."""
    a = {tuple(r[:key_len]): tuple(r) for r in spark_rows}
    b = {tuple(r[:key_len]): tuple(r) for r in want_rows}
    if len(a) != len(spark_rows) or len(b) != len(want_rows):
        return False, "repeated keys"
    if a.keys() != b.keys():
        return False, f"keys differ: {sorted(a.keys() - b.keys(), key=repr)[:3]} / {sorted(b.keys() - a.keys(), key=repr)[:3]}"
    for k in a:
        if not _close(a[k], b[k], tol):
            return False, f"{k}: spark {a[k]} vs expected {b[k]}"
    return True, ""
