"""Landed reports ingested as a stream.

``readStream`` watches the landing table's folder. Spark's streaming state holds, for each report file,
when its current landing arrived, and lets only newer landings through. Each micro-batch converts these and
replaces their days in the lake by dynamic partition overwrite. A later landing of a file thus replaces all its
rows, an older one that arrives late changes nothing, and a batch that is run
again after a failure writes the same partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eodlake.schemas import DATASET_TABLE, DATASETS, LANDED_REPORTS_DDL, TABLE_DDL, struct_type
from eodlake.sources import reports as rp
from eodlake.sources.build import union_all

# Python tasks run this module's functions; pickling them by value lets
# executors run them without the package installed on their side.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def newer_landing(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A file's newest landing of this batch, if it is newer than all before it."""
    newest = None
    for batch in batches:
        best = batch.sort_values(["landed_micros", "report_id"]).iloc[-1:]
        order = (int(best["landed_micros"].iloc[0]), int(best["report_id"].iloc[0]))
        if newest is None or order > newest[0]:
            newest = (order, best)
    if newest and (not state.exists or newest[0] > tuple(state.get)):
        state.update(newest[0])
        yield newest[1]


def current_landings(landed: DataFrame) -> DataFrame:
    """Of a stream of landings those that are the newest of their file so far."""
    timed = landed.select("report_id", *rp.FILE_KEY, F.unix_micros("landed_at").alias("landed_micros"), "content")
    schema = "report_id long, dataset string, market string, file_name string, landed_micros long, content binary"
    newer = timed.groupBy(*rp.FILE_KEY).applyInPandasWithState(
        newer_landing, schema, "landed_micros long, report_id long", "update", GroupStateTimeout.NoTimeout
    )
    return newer.withColumn("landed_at", F.timestamp_micros("landed_micros")).drop("landed_micros")


def _table_path(lake: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/{DATASET_TABLE[dataset]}.parquet"


def apply_batch(batch: DataFrame, batch_id: int, lake: str, datasets: tuple[str, ...]) -> None:
    """Replaces the days of the batch's files in the lake and notes each file's outcome."""
    batch = batch.persist()
    try:
        for dataset in datasets:
            rows = rp.ingest_dataset(batch, dataset).select(*struct_type(DATASET_TABLE[dataset]).names)
            # Every applied day also gets a row without a symbol, which readers leave out. A landing
            # that yields nothing thus still replaces the day's earlier rows.
            days = batch.filter(F.col("dataset") == dataset).select("market", rp.file_date(F.col("file_name")).alias("date"))
            rows = rows.unionByName(days.filter("date IS NOT NULL"), allowMissingColumns=True)
            (rows.repartition("market", "date").write.mode("overwrite").partitionBy("market", "date")
             .option("partitionOverwriteMode", "dynamic").option("compression", "zstd").parquet(_table_path(lake, dataset)))
        outcomes = union_all([rp.file_outcomes(batch, dataset) for dataset in datasets]).drop("report_id", "date")
        outcomes.coalesce(1).write.mode("overwrite").parquet(f"{lake.rstrip('/')}/files/batch={batch_id}")
    finally:
        batch.unpersist()


def start_report_stream(
    spark: SparkSession, source: str, lake: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, datasets: tuple[str, ...] = DATASETS,
):
    """Starts the stream from a landing table, a single file or a folder of part files, to the
    daily tables in the folder ``lake``; returns the StreamingQuery.

    Started again with the same ``checkpoint_path`` it goes on where it stopped."""
    reader = spark.readStream.schema(LANDED_REPORTS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only when a pattern names it; braces make the name one.
    parent, _, name = source.rstrip("/").rpartition("/")
    landed = reader.parquet(f"{parent}/{{{name}}}").filter(F.col("dataset").isin(*datasets))
    writer = current_landings(landed).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: apply_batch(df, batch_id, lake, datasets)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_lake(spark: SparkSession, lake: str, dataset: str = "price") -> DataFrame:
    """The rows of one daily table that the stream has written."""
    table = DATASET_TABLE[dataset]
    stored = spark.read.schema(TABLE_DDL[table]).parquet(_table_path(lake, dataset))
    return stored.filter("symbol IS NOT NULL").select(*struct_type(table).names)


def failed_files(spark: SparkSession, lake: str) -> DataFrame:
    """(dataset, market, file_name, reason) of the files whose current landing could not be converted."""
    noted = spark.read.parquet(f"{lake.rstrip('/')}/files")
    last = noted.groupBy(*rp.FILE_KEY).agg(F.max_by("reason", "batch").alias("reason"))
    return last.filter("reason IS NOT NULL")
