"""Per-symbol analysis documents for any set of symbols.

Unlike the market scan there is no symbol pattern, listing check, date floor
or staleness test: valid bars (optionally within dates), the latest
``lookback`` per series, spike removal, indicators. The series key is a
parameter; by default one symbol is one series across markets, its bars in
order of date, then market.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.numbers import round4
from eodlake.operators.adjustment import adjust_prices
from eodlake.operators.bars import spike_flags_by, valid_bars
from eodlake.operators.indicators import INDICATOR_COLUMNS, with_indicators
from eodlake.operators.signals import round_operands, snapshot_from_last

MIN_HISTORY = 240
BAR_FIELDS = ["date", "market", "open", "high", "low", "close", "volume"]
LISTING_TYPE = "array<struct<name:string,listing_date:date,market:string,industry:string>>"


def _listing_rows(listings: DataFrame) -> DataFrame:
    """All listing rows of each symbol, earliest first, undated ones last."""
    rows = F.array_sort(F.collect_list(F.struct(
        F.col("listing_date").isNull().alias("undated"), "listing_date", "market", "name", "industry",
    )))
    return listings.groupBy("symbol").agg(rows.alias("rows")).select("symbol", F.transform("rows", lambda r: F.struct(
        r["name"].alias("name"), r["listing_date"].alias("listing_date"), r["market"].alias("market"),
        r["industry"].alias("industry"),
    )).alias("listing"))


def symbol_report(
    bars: DataFrame, listings: DataFrame, symbols: list[str] | None = None, start: dt.date | None = None,
    end: dt.date | None = None, lookback: int = 300, series_limit: int | None = None,
    series_key: tuple[str, ...] = ("symbol",), spike_filter: bool = True,
    actions: DataFrame | None = None,
) -> DataFrame:
    """One nested row per series: listing rows, bar span, latest values with every indicator,
    trend, signals, levels, warning codes and optionally the last ``series_limit`` bars.

    The latest values and the recent bars come from one grouping of each series' last bars.
    Without ``spike_filter`` suspected bad prints stay in the series. With corporate ``actions``
    prices are adjusted for them."""
    src = bars
    if symbols is not None:
        src = src.filter(F.col("symbol").isin(*symbols))
    if start is not None:
        src = src.filter(F.col("date") >= F.lit(start))
    if end is not None:
        src = src.filter(F.col("date") <= F.lit(end))
    key = list(series_key)
    whole = Window.partitionBy(*key)
    newest = whole.orderBy(F.desc("date"), F.desc("market"))
    cut = valid_bars(src).withColumn("place", F.row_number().over(newest)).filter(F.col("place") <= lookback)
    cut = spike_flags_by(cut, key) if spike_filter else cut.withColumn("dropped", F.lit(False))
    dropped = F.array_sort(F.collect_list(F.when(F.col("dropped"), F.col("date"))).over(whole))
    # Places from the newest bar are counted from the oldest, so that one sort serves all that follows.
    oldest = whole.orderBy("date", "market")
    kept = cut.withColumn("dropped_dates", dropped).filter(~F.col("dropped")).drop("dropped").withColumns({
        "bars": F.count(F.lit(1)).over(whole), "first_date": F.min("date").over(whole), "place": F.row_number().over(oldest),
    }).withColumn("place", (F.col("bars") + 1 - F.col("place")).cast("int"))
    if actions is not None:
        kept = adjust_prices(kept, bars, actions)
    recent = with_indicators(kept, key).filter(F.col("place") <= max(series_limit or 1, 1))
    last_row = F.min_by(F.struct(*[c for c in recent.columns if c not in key]), "place")
    bar = F.struct(*BAR_FIELDS, *INDICATOR_COLUMNS)
    grouped = recent.groupBy(*key).agg(last_row.alias("last"), F.array_sort(F.collect_list(bar)).alias("series"))
    last = snapshot_from_last(round_operands(grouped.select(*key, "series", "last.*")))
    doc = last.join(_listing_rows(listings), "symbol", "left")
    warnings = F.array_compact(F.array(
        F.lit("unadjusted_prices" if actions is None else None),
        F.when(F.col("listing").isNull(), F.lit("unlisted_symbol")),
        F.when(F.size("dropped_dates") > 0, F.concat(F.lit("dropped_spikes:"), F.array_join(
            F.transform("dropped_dates", lambda d: F.date_format(d, "yyyy-MM-dd")), ","))),
        F.when(F.col("bars") < MIN_HISTORY, F.lit("short_history")),
    ))
    out = doc.select(
        *key,
        F.coalesce("listing", F.array().cast(LISTING_TYPE)).alias("listing"),
        F.struct("bars", "first_date", F.col("date").alias("last_date")).alias("span"),
        F.struct(
            "name", *BAR_FIELDS, "change_pct", "volume_ratio_20", "pct_from_sma20", "pct_from_sma60",
            *[round4(F.col(c)).alias(c) for c in INDICATOR_COLUMNS], F.size("dropped_dates").alias("outlier_count"),
        ).alias("latest"),
        F.struct("trend_short", "trend_mid", "trend_long", "ma_alignment").alias("trend"),
        "signals",
        F.struct(F.col("low_20").alias("support_20d"), F.col("high_20").alias("resistance_20d"),
                 F.col("low_60").alias("support_60d"), F.col("high_60").alias("resistance_60d"),
                 F.col("low_252").alias("low_52w"), F.col("high_252").alias("high_52w")).alias("levels"),
        warnings.alias("warnings"),
        "series",
    )
    return out if series_limit else out.drop("series")
