"""Rebuilding a market's days of the lake from landed reports, after a correction or a parser change."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.schemas import DATASET_TABLE
from eodlake.sources import reports as rp
from eodlake.sources.build import union_all, stored_manifest

DAY = ["market", "date"]


def files_in_range(landed: DataFrame, market: str | None, start: dt.date, end: dt.date) -> DataFrame:
    """Landings of report files whose name is a real date within the range."""
    day = rp.file_date(F.col("file_name"))
    chosen = landed.filter((day >= F.lit(start)) & (day <= F.lit(end)))
    return chosen if market is None else chosen.filter(F.col("market") == market)


def _report(files: DataFrame, old: DataFrame, new: DataFrame | None) -> DataFrame:
    """One row per file with its day's row counts before and after."""
    key = ["dataset", *DAY]
    counted = files.join(old.withColumnRenamed("n", "old"), key, "left")
    before = F.coalesce("old", F.lit(0)).cast("bigint")
    if new is None:
        after = F.when(F.col("reason").isNull(), F.col("rows")).otherwise(before)
    else:
        counted = counted.join(new.withColumnRenamed("n", "new"), key, "left")
        after = F.coalesce("new", F.lit(0)).cast("bigint")
    return counted.select(
        "dataset", "market", "date", F.when(F.col("reason").isNull(), "ok").otherwise("error").alias("status"),
        F.col("reason").alias("error"), before.alias("old_rows"), after.alias("new_rows"),
    )


def rebuild_range(
    landed: DataFrame, facts: dict[str, DataFrame], target: str, start: dt.date, end: dt.date,
    market: str | None = None, datasets: tuple[str, ...] = tuple(DATASET_TABLE), dry_run: bool = False,
) -> DataFrame:
    """Converts the range's current report files again and replaces their days in the lake.

    A converted file replaces all rows of its market and day, also when it yields none; where
    conversion fails the old rows stay, as do all other days. Each run writes the rebuilt tables
    to a new folder ``target/rebuild-<id>`` and last of all its ``manifest``: a folder without one
    was interrupted, and running again builds the same lake anew. The input is never written
    to, and rows that stay are copied without a shuffle. Returns one row per file; a dry run
    only reports what would change.
    """
    spark = landed.sparkSession
    chosen = files_in_range(landed, market, start, end)
    files = union_all([rp.file_outcomes(chosen, d) for d in datasets]).select(
        "dataset", "market", "date", "file_name", "reason", "rows"
    )

    def day_counts(tables: dict[str, DataFrame]) -> DataFrame:
        in_range = (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
        return union_all([
            tables[DATASET_TABLE[d]].filter(in_range).groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(d).alias("dataset"), *DAY, "n")
            for d in datasets
        ])

    if dry_run:
        return _report(files, day_counts(facts), None)

    folder = f"{target.rstrip('/')}/rebuild-{uuid.uuid4().hex}"
    files.write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    rebuilt = {}
    for dataset in datasets:
        table = DATASET_TABLE[dataset]
        replaced = files.filter((F.col("dataset") == dataset) & F.col("reason").isNull()).select(*DAY)
        kept = facts[table].join(replaced, DAY, "left_anti")
        rows = kept.unionByName(rp.ingest_dataset(chosen, dataset).select(*facts[table].columns))
        path = f"{folder}/{table}.parquet"
        rows.write.option("compression", "zstd").parquet(path)
        rebuilt[table] = spark.read.schema(facts[table].schema).parquet(path)
    stored_manifest(files).write.parquet(f"{folder}/manifest")
    return _report(files, day_counts(facts), day_counts(rebuilt))
