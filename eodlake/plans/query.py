"""Table-query jobs over a lake folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from eodlake.operators import query as q
from eodlake.schemas import FACT_TABLES, LAKE_VIEWS
from eodlake.session import ensure_checkpoint_dir
from eodlake.sources.lake import Lake, register_views, table_path

# An example statement over the views: bars, symbols and traded value per
# market and year, with the share of bars whose symbol is listed.
YEARLY_ACTIVITY_SQL = """
SELECT b.market,
       year(b.date) AS year,
       count(*) AS bars,
       count(DISTINCT b.symbol) AS symbols,
       sum(b.amount) AS amount,
       sum(CASE WHEN l.symbol IS NOT NULL THEN 1 ELSE 0 END) AS listed_bars
FROM bars b
LEFT JOIN (SELECT DISTINCT symbol FROM listings) l ON b.symbol = l.symbol
GROUP BY b.market, year(b.date)
"""


def dataset_schema(spark: SparkSession, root: str) -> DataFrame:
    return q.dataset_schema(spark, {name: table_path(root, name) for name in LAKE_VIEWS})


def dataset_query(spark: SparkSession, root: str) -> DataFrame:
    bars = Lake(spark, root).bars
    return q.dataset_query(
        bars, ["date", "market", "symbol", "name", "close", "volume"], market="twse",
        start=dt.date(2026, 5, 1), end=dt.date(2026, 6, 5), name_contains="電", limit=100,
    )


def joined_daily(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return q.joined_daily(lake.bars, lake.margin_book, lake.day_trades, lake.inst_flows)


def joined_query(spark: SparkSession, root: str) -> DataFrame:
    """Days of heavy day trading in which foreign investors sold or the short balance grew."""
    lake = Lake(spark, root)
    return q.joined_query(
        lake.bars, lake.margin_book, lake.day_trades, lake.inst_flows,
        market="twse", start=dt.date(2026, 1, 1), end=dt.date(2026, 6, 5),
        where="d.day_trade_volume >= 0.3 * p.volume AND (l.foreign_net < 0 OR m.short_balance > m.short_prev_balance)",
    )


def stock_meta_lookup(spark: SparkSession, root: str) -> DataFrame:
    return q.stock_meta_lookup(Lake(spark, root).listings)


def adhoc_sql(spark: SparkSession, root: str) -> DataFrame:
    register_views(spark, root)
    return q.adhoc_sql(spark, YEARLY_ACTIVITY_SQL)


def dataset_row_counts(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return q.dataset_row_counts({name: lake.footers(name) for name in LAKE_VIEWS})


def duplicate_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return q.duplicate_fact_keys({name: lake.table(name) for name in FACT_TABLES})


def export_results(spark: SparkSession, root: str) -> DataFrame:
    """Exports all bars in the three formats to a fresh folder under the
    checkpoint location and reads each back: rows per format."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/export-{uuid.uuid4().hex}"
    bars = Lake(spark, root).bars
    counts = []
    for fmt in ("jsonl", "json", "csv"):
        path = q.export_results(bars, f"{base}/{fmt}", fmt)
        if fmt == "csv":
            back = spark.read.option("header", True).csv(path)
        elif fmt == "jsonl":
            back = spark.read.json(path)
        else:
            back = spark.read.option("multiLine", True).json(path)
        counts.append((fmt, back.count()))
    return spark.createDataFrame(counts, "format string, rows long")
