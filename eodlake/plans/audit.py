"""Audit jobs over a lake folder holding landed_reports and no_data_days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eodlake.operators import audit as au
from eodlake.operators import value_audit as values
from eodlake.schemas import DATASET_TABLE
from eodlake.sources.lake import Lake


def _inventory(lake: Lake) -> DataFrame:
    return au.audit_inventory(lake.landed_reports)


def audit_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _inventory(Lake(spark, root))


def expected_calendar(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return au.expected_calendar(_inventory(lake), lake.no_data_days)


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return au.missing_dates(_inventory(lake), lake.no_data_days)


def tail_gaps(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return au.tail_gaps(_inventory(lake), lake.no_data_days)


def audit_coverage(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return au.audit_coverage(spark, _inventory(lake), lake.no_data_days)


def audit_run(spark: SparkSession, root: str) -> DataFrame:
    """The coverage summary, for runs that must stop on missing days or a feed without files."""
    return au.require_complete(audit_coverage(spark, root))


def audit_freshness(spark: SparkSession, root: str) -> DataFrame:
    return au.audit_freshness(spark, _inventory(Lake(spark, root)))


def load_high_watermark(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    tables = {ds: lake.table(name) for ds, name in DATASET_TABLE.items()}
    return au.load_high_watermark(spark, _inventory(lake), tables)


def backfill_worklist(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return au.backfill_worklist(
        spark, _inventory(lake), lake.no_data_days, dt.date(2026, 6, 1), dt.date(2026, 7, 3), 5
    )


def calendar_mode_gaps(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return au.calendar_mode_gaps(_inventory(lake), lake.no_data_days, dt.date(2026, 6, 1))


def lake_value_audit(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return values.lake_value_audit(lake.bars, lake.margin_book, lake.day_trades, lake.inst_flows)
