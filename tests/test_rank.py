"""Unlimited rankings against a plain Python sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from eodlake.operators.screen import ranked


def test_unlimited_rank_matches_python_sort(spark):
    # Many rows over many partitions, with repeated scores and NULL scores;
    # the symbol breaks ties so the order is total.
    rows = [(f"S{i:05d}", None if i % 97 == 0 else float((i * 7919) % 503)) for i in range(5000)]
    df = spark.createDataFrame(rows, "symbol string, score double").repartition(16)
    # Without coalescing the sort keeps several partitions, so the numbering
    # has to add the rows of earlier partitions.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = ranked(df, [F.col("score").desc_nulls_last(), F.col("symbol")], None)
        assert out.select(F.spark_partition_id()).distinct().count() > 1
        got = {r.symbol: r["rank"] for r in out.collect()}
    finally:
        spark.conf.set(key, before)
    present = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0]))
    missing = sorted(r for r in rows if r[1] is None)
    want = {sym: i + 1 for i, (sym, _) in enumerate(present + missing)}
    assert got == want


def test_unlimited_rank_of_empty_frame(spark):
    df = spark.createDataFrame([], "symbol string, score double")
    assert ranked(df, [F.col("score").desc(), F.col("symbol")], None).collect() == []
