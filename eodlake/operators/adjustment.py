"""Prices corrected for dividends, free shares and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.bars import clean_series, series_window
from eodlake.schemas import SERIES_KEY

PRICES = ["open", "high", "low", "close"]


def _with_actions(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """Clean bars and corporate actions as one set of rows per series, each action with its price
    ``factor``. An action's day comes before that day's bar: it changes the bars before it.

    Repeated action rows count once; the parts of one ex-date are summed."""
    per_day = actions.select("market", "symbol", "ex_date", "cash_dividend", "stock_ratio").distinct().groupBy(
        "market", "symbol", "ex_date"
    ).agg(
        F.coalesce(F.sum("cash_dividend"), F.lit(0.0)).alias("cash"),
        F.coalesce(F.sum("stock_ratio"), F.lit(0.0)).alias("ratio"),
    )
    events = clean.select("date", "market", "symbol", *PRICES, F.lit(1).alias("is_bar")).unionByName(
        per_day.select(F.col("ex_date").alias("date"), "market", "symbol", "cash", "ratio", F.lit(0).alias("is_bar")),
        allowMissingColumns=True,
    )
    # Both neighbours are looked up from the newest row on, as the factors are, so a series is sorted once.
    newest_first = "OVER (PARTITION BY market, symbol ORDER BY date DESC, is_bar DESC)"
    events = events.withColumns({
        "last_close": F.expr(f"lead(close) IGNORE NULLS {newest_first}"),
        "next_close": F.expr(f"lag(close) IGNORE NULLS {newest_first}"),
    })
    factor = F.try_divide(1 - F.try_divide("cash", "last_close"), 1 + F.col("ratio"))
    in_range = (F.col("is_bar") == 0) & F.col("last_close").isNotNull() & F.col("next_close").isNotNull()
    return events.withColumns({"in_range": in_range, "factor": F.when(in_range, factor)})


def _usable(factor: str):
    return F.coalesce((F.col(factor) > 0) & ~F.isnan(factor), F.lit(False))


def adjusted_bars(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """Every clean bar with its prices times the factors of all later actions of its series.

    The latest bar of a series keeps its prices. Actions before the first or after the last bar,
    and those whose factor is not a positive number, change nothing."""
    later = series_window().orderBy(F.desc("date"), F.desc("is_bar")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = _with_actions(clean, actions)
    events = events.withColumn("step", F.when(_usable("factor"), F.col("factor")).otherwise(1.0))
    events = events.withColumn("factor", F.product("step").over(later)).filter("is_bar = 1")
    return events.select(
        "date", "market", "symbol", *[(F.col(c) * F.col("factor")).alias(c) for c in PRICES], "factor"
    )


def with_factors(cut: DataFrame, bars: DataFrame, actions: DataFrame) -> DataFrame:
    """``cut``, some of the rows of ``bars``, with the ``factor`` that adjusts their prices.

    The factor is the one that ``adjusted_bars`` gives to the row's series and day, also where
    the row is not among the clean bars over all history."""
    acted = clean_series(bars.join(actions.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"))
    steps = _with_actions(acted, actions).filter(F.col("in_range") & _usable("factor")).select(
        "date", *SERIES_KEY, F.col("factor").alias("step"), F.lit(0).alias("is_bar")
    )
    later = series_window().orderBy(F.desc("date"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = cut.withColumns({"step": F.lit(1.0), "is_bar": F.lit(1)}).unionByName(steps, allowMissingColumns=True)
    return rows.withColumn("factor", F.product("step").over(later)).filter("is_bar = 1").drop("step", "is_bar")


def adjust_prices(cut: DataFrame, bars: DataFrame, actions: DataFrame) -> DataFrame:
    """``cut`` with its prices times their factors."""
    return with_factors(cut, bars, actions).withColumns({c: F.col(c) * F.col("factor") for c in PRICES}).drop("factor")


def rejected_actions(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """Actions within a series' range that are ignored because their factor is not a positive
    number, such as a dividend above the price: to be reviewed."""
    return _with_actions(clean, actions).filter(F.col("in_range") & ~_usable("factor")).select(
        "market", "symbol", F.col("date").alias("ex_date"), "cash", "ratio", "last_close", "factor"
    )
