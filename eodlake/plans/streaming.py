"""Streaming ingest jobs over a folder holding landed_reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.schemas import DATASET_TABLE, DATASETS, struct_type
from eodlake.session import ensure_checkpoint_dir
from eodlake.sources.build import union_all
from eodlake.sources.lake import table_path
from eodlake.streaming import report_stream as rs


def _streamed_lake(spark: SparkSession, root: str, datasets: tuple[str, ...]) -> str:
    """Streams the landed reports into a fresh lake under the checkpoint location until caught up."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/report-stream-{uuid.uuid4().hex}"
    source = table_path(root, "landed_reports")
    rs.start_report_stream(spark, source, f"{base}/lake", f"{base}/checkpoint", datasets=datasets).awaitTermination()
    return f"{base}/lake"


def streaming_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The price rows of a lake that the landed reports were streamed into."""
    return rs.read_lake(spark, _streamed_lake(spark, root, ("price",)))


def streaming_lake_build(spark: SparkSession, root: str) -> DataFrame:
    """Every number in the four daily tables that the landed reports were streamed into, one per row."""
    lake, parts = _streamed_lake(spark, root, DATASETS), []
    for dataset in DATASETS:
        measures = [f.name for f in struct_type(DATASET_TABLE[dataset]) if f.dataType.typeName() in ("long", "double")]
        numbers = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        parts.append(rs.read_lake(spark, lake, dataset).select(
            F.lit(dataset).alias("dataset"), "date", "market", "symbol", "name", "source_file", numbers
        ))
    return union_all(parts)
