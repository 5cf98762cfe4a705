"""Screens, market breadth and movers over the market snapshot.

Top-k lists are a global sort with a limit, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so the cost does not grow with the ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.numbers import round4
from eodlake.session import ensure_checkpoint_dir

# The screen presets; each is a signal tag except the two alignments.
PRESETS = (
    "breakout_20d", "breakdown_20d", "ma_bullish_alignment", "ma_bearish_alignment", "volume_surge",
    "rsi_oversold", "rsi_overbought", "macd_bullish_cross", "macd_bearish_cross", "near_52w_high",
    "near_52w_low",
)
ALIGNMENT_PRESETS = {"ma_bullish_alignment": "bullish_alignment", "ma_bearish_alignment": "bearish_alignment"}
SORT_KEYS = ("volume_ratio_20", "change_pct", "rsi_14", "close")


def preset_matches(preset: str) -> Column:
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {', '.join(PRESETS)}")
    if preset in ALIGNMENT_PRESETS:
        return F.col("ma_alignment") == ALIGNMENT_PRESETS[preset]
    return F.array_contains(F.col("signals"), preset)


def ranked(df: DataFrame, order: list[Column], limit: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``limit`` rows by ``order`` with a 1-based rank; ``None`` is
    unlimited. Ties must be broken inside ``order`` for a stable result."""
    if limit is None:
        return global_rank(df, order, rank_col)
    if limit <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    # The rank window runs over the at most ``limit`` rows the top-k leaves.
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """A 1-based row number over a global order without pulling all rows into
    one task: a range-partitioned sort, then each row's place in its sorted
    partition plus the rows of all earlier partitions.

    The sorted rows are checkpointed once, so the per-partition counts and
    the numbering read the same partitions. The offsets table has one row
    per partition, so its broadcast is bounded by the partition count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    # monotonically_increasing_id is the partition index shifted left by 33
    # bits plus the row's place in its partition.
    place = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33) + 1
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns], (F.col("_before") + place).cast("int").alias(rank_col)
    )


def screen_ranked(
    snapshot: DataFrame, preset: str = "breakout_20d", sort: str = "volume_ratio_20", ascending: bool = False,
    limit: int | None = 50,
) -> DataFrame:
    """Snapshot rows matching ``preset``, ranked by ``sort`` (NULL lowest)."""
    if sort not in SORT_KEYS:
        raise ValueError(f"unknown sort key {sort!r}")
    key = F.col(sort).asc_nulls_first() if ascending else F.col(sort).desc_nulls_last()
    matches = snapshot.filter(preset_matches(preset))
    out = ranked(matches, [key, F.col("market").asc(), F.col("symbol").asc()], limit)
    return out.select("rank", "market", "symbol", "close", "change_pct", "volume_ratio_20", "rsi_14")


def market_breadth(snapshot: DataFrame) -> DataFrame:
    """One row of market-wide counts, with percentages of all snapshots."""
    def has(tag: str) -> Column:
        return F.count_if(F.array_contains("signals", tag))

    counts = snapshot.agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(F.col("change_pct") > 0).alias("up"),
        F.count_if(F.col("change_pct") < 0).alias("down"),
        F.count_if(F.col("change_pct") == 0).alias("flat"),
        has("close_above_sma_20").alias("above_sma20"),
        has("close_above_sma_60").alias("above_sma60"),
        has("close_above_sma_240").alias("above_sma240"),
        has("breakout_20d").alias("breakout"),
        has("breakdown_20d").alias("breakdown"),
        has("volume_surge").alias("volume_surge"),
        F.count_if(F.col("ma_alignment") == "bullish_alignment").alias("bullish_alignment"),
        F.count_if(F.col("ma_alignment") == "bearish_alignment").alias("bearish_alignment"),
    )
    def pct(c: str) -> Column:
        return round4(F.try_divide(F.col(c) * 100.0, F.when(F.col("symbols") > 0, F.col("symbols").cast("double"))))

    return counts.withColumns(
        {
            "up_pct": pct("up"),
            "down_pct": pct("down"),
            "above_sma20_pct": pct("above_sma20"),
            "above_sma60_pct": pct("above_sma60"),
            "above_sma240_pct": pct("above_sma240"),
        }
    )


def market_movers(snapshot: DataFrame, limit: int = 10) -> DataFrame:
    """Gainers, losers, surges, breakouts and breakdowns, ``limit`` each.

    Each snapshot row names the lists it belongs to, so the market scan runs once."""
    def tagged(tag: str, name: str) -> Column:
        return F.when(F.array_contains("signals", tag), F.lit(name))

    lists = F.array(
        F.lit("gainers"), F.lit("losers"),
        tagged("volume_surge", "surge"), tagged("breakout_20d", "breakout"), tagged("breakdown_20d", "breakdown"),
    )
    rows = snapshot.select("market", "symbol", "change_pct", "volume_ratio_20", F.explode(F.array_compact(lists)).alias("list"))
    key = F.when(F.col("list") == "gainers", F.col("change_pct")).when(F.col("list") == "losers", -F.col("change_pct"))
    key = key.when(~F.col("list").isin("gainers", "losers"), F.col("volume_ratio_20"))
    # A missing value is the lowest: first among losers, last elsewhere.
    missing = F.when(F.col("key").isNotNull(), 0).when(F.col("list") == "losers", -1).otherwise(1)
    best = Window.partitionBy("list").orderBy(missing, F.col("key").desc(), "market", "symbol")
    ranks = rows.withColumn("key", key).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= limit)
    return ranks.select("list", "rank", "market", "symbol", "change_pct", "volume_ratio_20")
