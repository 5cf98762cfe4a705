"""Completeness audit, payload classes and the no-data registry."""

from __future__ import annotations

import datetime as dt

import pytest

from eodlake.operators import audit as au
from eodlake.plans import audit, ingest
from eodlake.schemas import TABLE_DDL


def test_coverage_agrees_with_its_parts(spark, lake_small):
    cov = {(r.dataset, r.market): r for r in audit.audit_coverage(spark, lake_small).collect()}
    assert len(cov) == 8
    expected, missing = {}, {}
    for r in audit.expected_calendar(spark, lake_small).collect():
        expected[(r.dataset, r.market)] = expected.get((r.dataset, r.market), 0) + 1
    for r in audit.missing_dates(spark, lake_small).collect():
        missing.setdefault((r.dataset, r.market), []).append(r.date)
    tails = {}
    for r in audit.tail_gaps(spark, lake_small).collect():
        tails[r.market] = tails.get(r.market, 0) + 1
    inv = audit.audit_inventory(spark, lake_small).collect()
    for key, row in cov.items():
        files = [i for i in inv if (i.dataset, i.market) == key and i["class"] in ("valid", "weekend")]
        assert row.files == len(files)
        assert row.expected == expected.get(key, 0)
        assert row.missing == len(missing.get(key, []))
        assert row.tail_missing == (0 if key[0] == "price" else tails.get(key[1], 0))
        days = sorted(missing.get(key, []))
        assert row.missing_first == days[:8] and row.missing_last == days[-8:]
        want = "NO_LOCAL_FILES" if row.files == 0 else "MISSING" if row.missing + row.tail_missing else "OK"
        assert row.status == want
        if files:
            assert (row.first_date, row.last_date) == (min(i.date for i in files), max(i.date for i in files))
    assert {r.status for r in audit.audit_run(spark, lake_small).collect()} == {"OK"}


@pytest.mark.parametrize("status", ["MISSING", "NO_LOCAL_FILES"])
def test_incomplete_feeds_stop_an_audit_run(spark, status):
    coverage = spark.createDataFrame([("price", "twse", "OK"), ("margin", "tpex", status)], "dataset string, market string, status string")
    with pytest.raises(Exception, match=f"audit failed: margin tpex {status}"):
        au.require_complete(coverage).collect()


def landed(spark, rows):
    at = dt.datetime(2026, 6, 8, 10, 0)
    data = [(i + 1, ds, mk, fn, at, c.encode()) for i, (ds, mk, fn, c) in enumerate(rows)]
    return spark.createDataFrame(data, TABLE_DDL["landed_reports"])
