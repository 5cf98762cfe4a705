"""Daily return indexes of industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.numbers import round4_sql
from eodlake.operators.adjustment import adjusted_bars
from eodlake.operators.bars import FOUR_DIGITS, clean_series, listed_only_bars
from eodlake.operators.flows import stock_meta_dedup


def industry_indexes(bars: DataFrame, listings: DataFrame, actions: DataFrame) -> DataFrame:
    """Per industry and day: how many of its listed four-digit stocks have a return, how many rose, their
    plain mean return, and an index that starts at 100 and moves by these means.

    Prices are adjusted for dividends and splits. The means are partial sums per task; only one row
    per industry and day reaches the running product."""
    chosen = listed_only_bars(bars.filter(F.col("symbol").rlike(FOUR_DIGITS)), listings)
    before = "lag(close) OVER (PARTITION BY market, symbol ORDER BY date)"
    returns = adjusted_bars(clean_series(chosen), actions).selectExpr("date", "symbol", f"close / {before} - 1 AS change")
    industries = stock_meta_dedup(listings).select("symbol", "industry")
    days = returns.filter("change IS NOT NULL").join(industries, "symbol").groupBy("industry", "date").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("change") > 0).alias("rising"), F.avg("change").alias("mean")
    ).withColumn("return_pct", F.col("mean") * 100)
    so_far = Window.partitionBy("industry").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "industry", "date", "members", "rising", F.expr(round4_sql("return_pct")).alias("return_pct"),
        (100 * F.product(1 + F.col("mean")).over(so_far)).alias("index_level"),
    )
