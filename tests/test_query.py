"""Table views and schema, duplicate quarantine and result export."""

from __future__ import annotations

import csv
import glob
import json

from eodlake.operators import query as qo
from eodlake.plans import query
from eodlake.schemas import FACT_TABLES, LAKE_VIEWS
from eodlake.sources.lake import Lake, register_views


def test_dataset_schema_lists_stored_columns(spark, lake_small):
    got = query.dataset_schema(spark, lake_small).collect()
    for view in LAKE_VIEWS:
        stored = spark.read.parquet(f"{lake_small}/{view}.parquet").dtypes
        mine = sorted((r.position, r.column, r.type) for r in got if r.view == view)
        assert mine == [(i + 1, n, t) for i, (n, t) in enumerate(stored)]
    assert set(LAKE_VIEWS) <= {t.name for t in spark.catalog.listTables()}


def test_quarantine_drops_only_repeated_copies(spark, lake_odd):
    lk = Lake(spark, lake_odd)
    tables = {t: lk.table(t) for t in FACT_TABLES}
    dups = qo.duplicate_fact_keys(tables)
    for name, df in tables.items():
        cleaned = qo.drop_repeated_rows(df, dups.filter(dups.dataset == name))
        assert cleaned.count() == df.distinct().count()
        assert cleaned.distinct().count() == cleaned.count()


def test_copies_are_identical_only_if_every_value_is(spark):
    rows = [
        ("same", 1.0, None, "x"), ("same", 1.0, None, "x"), ("once", 1.0, 1.0, "x"),
        ("swapped", 1.0, None, "x"), ("swapped", None, 1.0, "x"), ("text", 1.0, 1.0, "x"), ("text", 1.0, 1.0, ""),
        ("zero", 0.0, float("nan"), None), ("zero", -0.0, float("nan"), None), (None, 1.0, 1.0, "x"), (None, 1.0, 1.0, "x"),
        ("third", 1.0, 1.0, "x"), ("third", 1.0, 1.0, "x"), ("third", 2.0, 1.0, "x"),
    ]
    df = spark.createDataFrame(rows, "symbol string, low double, high double, name string").selectExpr("DATE'2026-01-05' AS date", "'twse' AS market", "*")
    found = qo.duplicate_fact_keys({"bars": df})
    assert {r.symbol: (r.copies, r.identical) for r in found.collect()} == {
        "same": (2, True), "swapped": (2, False), "text": (2, False), "zero": (2, True), None: (2, True), "third": (3, False),
    }
    # Whole rows in the groups would need a sort, and would be shuffled twice.
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_export_formats_round_trip(spark, lake_tiny, scratch):
    register_views(spark, lake_tiny)
    df = spark.sql("SELECT date, symbol, close, volume FROM bars ORDER BY date, symbol LIMIT 50").unionByName(
        spark.sql("SELECT DATE '2026-06-05' AS date, 'NUL1' AS symbol, CAST(NULL AS DOUBLE) AS close, "
                  "CAST(NULL AS BIGINT) AS volume")
    )
    rows = sorted((r.date.isoformat(), r.symbol, r.close, r.volume) for r in df.collect())

    def flat(items):
        return sorted((g["date"], g["symbol"], g["close"], g["volume"]) for g in items)

    qo.export_results(df, f"{scratch}/jl", "jsonl")
    got = [json.loads(line) for p in glob.glob(f"{scratch}/jl/part-*") for line in open(p, encoding="utf-8")]
    assert flat(got) == rows
    assert all(set(g) == {"date", "symbol", "close", "volume"} for g in got)
    qo.export_results(df, f"{scratch}/js", "json")
    arrays = [json.loads(open(p, encoding="utf-8").read()) for p in glob.glob(f"{scratch}/js/part-*")]
    assert flat([x for a in arrays for x in a]) == rows
    qo.export_results(df, f"{scratch}/csv", "csv")
    read = [r for p in glob.glob(f"{scratch}/csv/part-*.csv") for r in csv.DictReader(open(p, encoding="utf-8"))]
    as_text = sorted((d, s, "" if c is None else repr(c), "" if v is None else str(v)) for d, s, c, v in rows)
    assert sorted((r["date"], r["symbol"], r["close"], r["volume"]) for r in read) == as_text


def test_json_export_ends_a_file_before_its_array_grows_long(spark, scratch):
    qo.export_results(spark.range(0, 35_000, 1, 1), f"{scratch}/js", "json", array_bytes=100_000)
    arrays = [json.loads(open(p, encoding="utf-8").read()) for p in glob.glob(f"{scratch}/js/part-*")]
    assert len(arrays) > 2
    assert sorted(x["id"] for a in arrays for x in a) == list(range(35_000))
