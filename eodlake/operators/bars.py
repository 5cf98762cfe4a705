"""Bar hygiene and the market-scan cut.

A *series* is one (market, symbol) ordered by date; a *bar* is one price row.
Every operator here is a window over the series key, so a chain of them plans
a single hash exchange on (market, symbol): the series is the unit of work and
its length is bounded by the trading calendar, whatever the table size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def series_window() -> Window:
    """The series partitioning, unordered."""
    return Window.partitionBy("market", "symbol")


def by_date() -> Window:
    """The series partitioning ordered by date."""
    return series_window().orderBy("date")


FOUR_DIGITS = r"\A[0-9]{4}\z"

# Among differing rows of a key the greatest by these wins (the last three
# only make the pick deterministic).
VALID_TIE_COLUMNS = ["source_file", "close", "volume", "name", "open", "high", "low"]

VALID_COLUMNS = ["date", "market", "symbol", "name", "open", "high", "low", "close", "volume"]


def latest_trading_date(bars: DataFrame) -> DataFrame:
    """One row, ``as_of``: the greatest date over all bars, before any filter."""
    return bars.agg(F.max("date").alias("as_of"))


def resolve_as_of(bars: DataFrame, as_of: dt.date | str | None = None) -> dt.date | None:
    """The as-of date as a Python value, so later filters are literals that
    reach the Parquet scan as pushed predicates. Without bars it is a day before all data,
    on which every job finds nothing."""
    if as_of is not None:
        return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return latest_trading_date(bars).first()["as_of"] or dt.date(1900, 1, 1)


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def is_valid_bar() -> Column:
    """All four prices present (NaN counts as missing) and a positive close."""
    return _present("open") & _present("high") & _present("low") & _present("close") & (F.col("close") > 0)


def one_row_per_key(
    df: DataFrame, tie_columns: list[str], partition: list[str] | None = None, newest_first: bool = False
) -> DataFrame:
    """Keep one row per (date, market, symbol): the greatest by ``tie_columns``.

    Identical copies collapse to one. The window is partitioned by the series
    key and ordered by date, so it shares its exchange with the series
    windows that follow instead of adding one on the full key. ``newest_first``
    sorts the series the other way, for windows after it that do so too.
    """
    partition = partition or ["market", "symbol"]
    order = [F.desc("date") if newest_first else F.col("date")] + [F.col(c).desc_nulls_last() for c in tie_columns]
    w = Window.partitionBy(*partition).orderBy(*order)
    first_of_day = F.lag("date").over(w).isNull() | (F.lag("date").over(w) != F.col("date"))
    return df.withColumn("_first", first_of_day).filter("_first").drop("_first")


def valid_bars(bars: DataFrame, newest_first: bool = False) -> DataFrame:
    """Bars usable for analysis, one row per day and security.

    Among differing rows of a key the one with the greatest
    (source_file, close, volume, name) is kept.
    """
    valid = bars.filter(is_valid_bar()).filter(F.col("date").isNotNull())
    deduped = one_row_per_key(valid, VALID_TIE_COLUMNS, newest_first=newest_first)
    return deduped.select(*VALID_COLUMNS)


def spike_flags(bars: DataFrame) -> DataFrame:
    """Adds ``dropped``: the close is under 0.3 times, or over 3 times, both
    neighbours' closes. One pass, so neighbours are taken before removal; the
    first and last bars of a series always stay."""
    return spike_flags_by(bars, ["market", "symbol"])


def spike_flags_by(bars: DataFrame, series_key: list[str], newest_first: bool = False) -> DataFrame:
    """``spike_flags`` over series defined by ``series_key``; bars of one day go by market.

    Both neighbours count alike, so the direction of the sort changes no flag."""
    order = ["date", *([] if "market" in series_key else ["market"])]
    w = Window.partitionBy(*series_key).orderBy(*[F.desc(c) if newest_first else F.col(c) for c in order])
    prev_close = F.lag("close").over(w)
    next_close = F.lead("close").over(w)
    low = (F.col("close") < 0.3 * prev_close) & (F.col("close") < 0.3 * next_close)
    high = (F.col("close") > 3 * prev_close) & (F.col("close") > 3 * next_close)
    return bars.withColumn("dropped", F.coalesce(low | high, F.lit(False)))


def price_spike_filter(bars: DataFrame) -> DataFrame:
    """Every valid bar with its spike flag."""
    return spike_flags(valid_bars(bars)).select("date", "market", "symbol", "close", "dropped")


def clean_series(bars: DataFrame) -> DataFrame:
    """Valid bars without spikes, over all history: the input of the indicators."""
    return spike_flags(valid_bars(bars)).filter(~F.col("dropped")).drop("dropped")


def listed_only_bars(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars whose symbol equals some listing symbol exactly."""
    symbols = listings.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return bars.join(symbols, "symbol", "left_semi").select(*bars.columns)


def scan_universe_with_flags(
    bars: DataFrame,
    listings: DataFrame,
    as_of: dt.date,
    lookback: int = 300,
    symbol_regex: str | None = FOUR_DIGITS,
    market: str | None = None,
) -> DataFrame:
    """The market-scan cut with spike flags and names, before removal.

    Order matters and follows the scan: date floor, symbol pattern and listing
    check first, then the latest ``lookback`` valid bars per series, then the
    spike flags within that cut (so EMA seeds fall on the cut's first bar).
    All three sort a series from its newest bar, so it is sorted once.
    """
    floor = as_of - dt.timedelta(days=max(3 * lookback, 420))
    cut = bars.filter((F.col("date") >= F.lit(floor)) & (F.col("date") <= F.lit(as_of)))
    if market is not None:
        cut = cut.filter(F.col("market") == market)
    if symbol_regex is not None:
        cut = cut.filter(F.col("symbol").rlike(symbol_regex))
    cut = listed_only_bars(cut, listings)
    cut = valid_bars(cut, newest_first=True)
    newest_first = series_window().orderBy(F.col("date").desc())
    cut = cut.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= lookback).drop("_rn")
    return spike_flags_by(cut, ["market", "symbol"], newest_first=True)


def scan_universe(
    bars: DataFrame,
    listings: DataFrame,
    as_of: dt.date,
    lookback: int = 300,
    symbol_regex: str | None = FOUR_DIGITS,
    market: str | None = None,
) -> DataFrame:
    """The bars a market scan works on, numbered from 1 by date per series."""
    flagged = scan_universe_with_flags(bars, listings, as_of, lookback, symbol_regex, market)
    kept = flagged.filter(~F.col("dropped"))
    return kept.withColumn("bar_no", F.row_number().over(by_date())).select(
        "date", "market", "symbol", "bar_no", "open", "high", "low", "close", "volume"
    )
