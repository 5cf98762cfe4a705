"""Rebuilding a range of the lake's days from landed reports."""

from __future__ import annotations

import datetime as dt
import os

from eodlake.schemas import DATASET_TABLE, FACT_TABLES
from eodlake.sources.lake import Lake
from eodlake.sources.rebuild import rebuild_range
from eodlake.sources.reports import build_errors, ingest_dataset

START, END = dt.date(2026, 6, 5), dt.date(2026, 6, 30)


def key(row):
    return (row.market, row.date, row.symbol, row.source_file)


def test_rebuild_replaces_only_converted_days(spark, lake_small, scratch):
    lake = Lake(spark, lake_small)
    facts = {name: lake.table(name) for name in FACT_TABLES}

    def run(tables, **options):
        report = rebuild_range(lake.landed_reports, tables, scratch, START, END, "twse", **options)
        return {(r.dataset, r.date): r for r in report.collect()}

    planned = run(facts, dry_run=True)
    assert os.listdir(scratch) == []
    first = run(facts)
    assert first == planned and first
    errors = {(r.dataset, r.file_name[:8]): r.reason for r in build_errors(lake.landed_reports).collect() if r.market == "twse"}
    for (dataset, day), row in first.items():
        assert row.error == errors.get((dataset, f"{day:%Y%m%d}"))
        assert row.status == ("ok" if row.error is None else "error")
        assert row.status == "ok" or row.new_rows == row.old_rows

    folder = os.path.join(scratch, os.listdir(scratch)[0])
    rebuilt = {name: spark.read.schema(facts[name].schema).parquet(f"{folder}/{name}.parquet") for name in FACT_TABLES}
    for dataset, table in DATASET_TABLE.items():
        days = {day for (ds, day), r in first.items() if ds == dataset and r.status == "ok"}
        old = [key(r) for r in facts[table].collect() if r.market != "twse" or r.date not in days]
        new = [key(r) for r in ingest_dataset(lake.landed_reports, dataset).collect() if r.market == "twse" and r.date in days]
        assert sorted(map(key, rebuilt[table].collect())) == sorted(old + new)
    manifest = spark.read.parquet(f"{folder}/manifest").collect()
    assert {r.dataset: r.ok for r in manifest} == {
        ds: sum(r.status == "ok" for (d, _), r in first.items() if d == ds) for ds in {d for d, _ in first}
    }
    assert all(r.built_at for r in manifest)
    again = run(rebuilt)
    assert all(r.old_rows == r.new_rows for r in again.values()) and again.keys() == first.keys()
