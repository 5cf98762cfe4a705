"""The streaming ingest ends with the same lake as a batch build, whatever
the arrival order, batch sizes and restarts."""

from __future__ import annotations

import datetime as dt
import random

from compare import rows_equal

from eodlake.schemas import DATASET_TABLE, DATASETS, LANDED_REPORTS_DDL, struct_type
from eodlake.sources import reports as rp
from eodlake.sources.lake import Lake
from eodlake.streaming import report_stream as rs


def test_stream_with_restart_equals_batch(spark, lake_tiny, scratch):
    landed = Lake(spark, lake_tiny).landed_reports
    rows = landed.collect()
    random.Random(7).shuffle(rows)
    chunks = [rows[i::4] for i in range(4)]
    src, lake, ckpt = (f"{scratch}/{n}" for n in ("landed", "lake", "ckpt"))

    def land(i):
        spark.createDataFrame(chunks[i], landed.schema).repartition(2).write.mode("append").parquet(src)

    def check():
        for dataset in DATASETS:
            want = rp.ingest_dataset(landed, dataset).select(*struct_type(DATASET_TABLE[dataset]).names).collect()
            assert want
            ok, why = rows_equal(rs.read_lake(spark, lake, dataset).collect(), want)
            assert ok, (dataset, why)
        assert sorted(rs.failed_files(spark, lake).collect()) == sorted(rp.build_errors(landed).collect())

    land(0)
    land(1)
    rs.start_report_stream(spark, src, lake, ckpt, max_files_per_trigger=2).awaitTermination()
    land(2)
    land(3)
    rs.start_report_stream(spark, src, lake, ckpt, max_files_per_trigger=3).awaitTermination()
    check()
    # A third start with nothing new changes nothing.
    rs.start_report_stream(spark, src, lake, ckpt).awaitTermination()
    check()


def test_later_landing_without_rows_clears_the_day(spark, scratch):
    # Made-up report, then a web page landed under the same name, then a late copy of the report.
    report = '"證券代號","證券名稱","成交股數","成交筆數","成交金額","開盤價","最高價","最低價","收盤價"\n"1101","x","1","1","1","1","1","1","1"\n'
    src, lake, ckpt = (f"{scratch}/{n}" for n in ("landed", "lake", "ckpt"))
    for i, (hour, content, held) in enumerate([(8, report, 1), (9, "<html></html>", 0), (7, report, 0)]):
        row = (i, "price", "twse", "20260604.csv", dt.datetime(2026, 6, 4, hour), content.encode())
        spark.createDataFrame([row], LANDED_REPORTS_DDL).write.mode("append").parquet(src)
        rs.start_report_stream(spark, src, lake, ckpt).awaitTermination()
        assert rs.read_lake(spark, lake).count() == held
    assert [r.reason for r in rs.failed_files(spark, lake).collect()] == ["price_header_not_found"]
