"""Report ingest jobs over a lake folder holding landed_reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eodlake.schemas import FACT_TABLES
from eodlake.session import ensure_checkpoint_dir
from eodlake.sources import build as bd
from eodlake.sources import rebuild
from eodlake.sources import reports as rp
from eodlake.sources.lake import Lake, stored


def _facts(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.table(name) for name in FACT_TABLES}


def ingest_price_reports(spark: SparkSession, root: str) -> DataFrame:
    return rp.ingest_price_reports(Lake(spark, root).landed_reports)


def ingest_margin_reports(spark: SparkSession, root: str) -> DataFrame:
    return rp.ingest_margin_reports(Lake(spark, root).landed_reports)


def ingest_day_trading_reports(spark: SparkSession, root: str) -> DataFrame:
    return rp.ingest_day_trading_reports(Lake(spark, root).landed_reports)


def ingest_legal_person_reports(spark: SparkSession, root: str) -> DataFrame:
    return rp.ingest_legal_person_reports(Lake(spark, root).landed_reports)


def build_errors(spark: SparkSession, root: str) -> DataFrame:
    return rp.build_errors(Lake(spark, root).landed_reports)


def normalize_price_reports(spark: SparkSession, root: str) -> DataFrame:
    return rp.normalize_price_reports(Lake(spark, root).landed_reports)


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    return bd.classify_payloads(Lake(spark, root).landed_reports)


def no_data_registry(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return stored(bd.no_data_registry(lake.no_data_days, lake.landed_reports), "no_data_days")


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return bd.build_manifest(lake.landed_reports, _facts(lake))


def incremental_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return bd.incremental_report_ingest(lake.landed_reports, _facts(lake))


def lake_range_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds June's later days of the main market into a new folder under the checkpoint location."""
    lake = Lake(spark, root)
    report = rebuild.rebuild_range(
        lake.landed_reports, _facts(lake), ensure_checkpoint_dir(spark), dt.date(2026, 6, 5), dt.date(2026, 6, 30), "twse"
    )
    return report.drop("market")
