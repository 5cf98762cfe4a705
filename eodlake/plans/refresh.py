"""The daily run and the per-symbol report job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators import audit as au
from eodlake.operators import flows as fl
from eodlake.operators import screen as scr
from eodlake.operators import signals as sig
from eodlake.operators.bars import resolve_as_of
from eodlake.operators.symbol_report import symbol_report as build_symbol_report
from eodlake.schemas import DATASET_TABLE, FACT_TABLES
from eodlake.session import ensure_checkpoint_dir
from eodlake.sources import build as bd
from eodlake.sources.lake import Lake


def _one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Appends newly landed report days to the lake (written as new day
    partitions in a fresh folder under the checkpoint location), then
    recomputes the market snapshot, the flow report and the completeness
    audit for the new as-of date. Returns one summary row."""
    lake = Lake(spark, root)
    facts = {name: lake.table(name) for name in FACT_TABLES}
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/daily-refresh-{uuid.uuid4().hex}"
    refreshed: dict[str, DataFrame] = {}
    appended = []
    for dataset, table in DATASET_TABLE.items():
        rows = bd.incremental_rows(lake.landed_reports, facts, dataset)
        path = f"{base}/{table}"
        n = bd.write_partitioned(rows, path)
        appended.append((table, n))
        cols = facts[table].columns
        refreshed[table] = facts[table].unionByName(spark.read.parquet(path).select(*cols)) if n else facts[table]
    as_of = resolve_as_of(refreshed["bars"])
    snapshot = sig.market_snapshot(refreshed["bars"], lake.listings, as_of).checkpoint(eager=True)
    breadth = scr.market_breadth(snapshot)
    report = fl.chip_report(
        refreshed["bars"], lake.listings, refreshed["margin_book"], refreshed["day_trades"], refreshed["inst_flows"], as_of
    )
    coverage = au.audit_coverage(spark, au.audit_inventory(lake.landed_reports), lake.no_data_days)
    appended_df = spark.createDataFrame(appended, "dataset string, rows long").agg(
        F.array_sort(F.collect_list(F.struct("dataset", "rows"))).alias("appended"))
    coverage_doc = coverage.agg(
        F.array_sort(F.collect_list(F.struct("dataset", "market", "files", "missing", "tail_missing", "status"))).alias("coverage"),
        F.bool_and(F.col("status") == "OK").alias("audit_ok"),
    )
    out = (
        _one_row(appended_df)
        .join(_one_row(breadth.select(F.struct("*").alias("breadth"))), "_k")
        .join(_one_row(report.select("totals", "warnings")), "_k")
        .join(_one_row(coverage_doc), "_k")
        .join(_one_row(snapshot.agg(F.count(F.lit(1)).alias("snapshot_series"))), "_k")
    )
    return out.select(F.lit(as_of).alias("as_of"), "appended", "snapshot_series", "breadth", "totals", "warnings",
                      "coverage", "audit_ok")


def symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Analysis documents of every symbol in the bars, with the last 20 bars."""
    lake = Lake(spark, root)
    return build_symbol_report(lake.bars, lake.listings, series_limit=20)
