"""Gapless numbers over a sorted table without one task holding it all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.session import ensure_checkpoint_dir


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a long column ``name``: 0, 1, 2 and so on in ``order``.

    The rows are sorted in ranges and checkpointed; a row's number is its place in
    its part plus the rows of all earlier parts (a table of one row per part).
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__id")
    ).checkpoint()
    before = F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = parts.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    starts = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__start"))
    place = F.col("__id").bitwiseAND((1 << 33) - 1)
    return parts.join(F.broadcast(starts), "__part").withColumn(name, F.col("__start") + place).select(*df.columns, name)
