"""Reading the lake: named tables under one root folder, as typed DataFrames."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eodlake.schemas import LAKE_VIEWS, TABLE_DDL
from eodlake.session import ensure_checkpoint_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One lake table with its declared schema.

    The schema is given, not inferred, so no footer sampling job runs and
    column pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(root, name))


class Lake:
    """Lazy access to the tables under ``root``; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._footer_session: SparkSession | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def footers(self, name: str) -> DataFrame:
        """A table for counts, least and greatest values over all its rows, which Spark then
        takes from the Parquet footers. It belongs to a session of its own, as the settings for
        this would make other reads lose theirs."""
        if self._footer_session is None:
            self._footer_session = self.spark.newSession()
            self._footer_session.conf.set("spark.sql.sources.useV1SourceList", "")
            self._footer_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return read_table(self._footer_session, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        return self.table(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a merged table to a new folder under the checkpoint location and reads it back,
    so that a merge never overwrites what it reads."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}.parquet"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_views(spark: SparkSession, root: str, names=LAKE_VIEWS) -> list[str]:
    """Expose the lake tables as session views named after the tables."""
    lake = Lake(spark, root)
    for name in names:
        lake.table(name).createOrReplaceTempView(name)
    return list(names)
