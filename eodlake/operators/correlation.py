"""Correlation of daily returns between all pairs of scanned securities."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python tasks run this module's functions; pickling them by value lets
# executors run them without the package installed on their side.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT = "market_a string, symbol_a string, market_b string, symbol_b string, days long, correlation double"


def _pairs(left: pd.DataFrame, right: pd.DataFrame, least_days: int) -> pd.DataFrame:
    """All pairs of a series of ``left`` with a later one of ``right``, by products of whole matrices."""
    dates = np.unique(np.concatenate([*left["dates"], *right["dates"]]))
    sides = []
    for side in (left, right):
        values = np.full((len(side), len(dates)), np.nan)
        for row, (days, changes) in enumerate(zip(side["dates"], side["changes"], strict=True)):
            values[row, np.searchsorted(dates, days)] = changes
        held = ~np.isnan(values)
        sides.append((values, np.where(held, values, 0.0), held.astype(float)))
    (a, x, has_x), (b, y, has_y) = sides
    days = has_x @ has_y.T
    later = left["place"].to_numpy()[:, None] < right["place"].to_numpy()[None]
    i, j = np.nonzero(later & (days >= least_days))
    n = days[i, j]
    sum_x, sum_y = (x @ has_y.T)[i, j], (has_x @ y.T)[i, j]
    spread_x, spread_y = ((x * x) @ has_y.T)[i, j] - sum_x**2 / n, (has_x @ (y * y).T)[i, j] - sum_y**2 / n
    together = (x @ y.T)[i, j] - sum_x * sum_y / n
    with np.errstate(divide="ignore", invalid="ignore"):
        result = np.clip(together / np.sqrt(spread_x * spread_y), -1, 1)
    # Where hardly anything varies, rounding could pass for a spread: look at the returns themselves.
    small = (spread_x <= 1e-9 * (spread_x + sum_x**2 / n)) | (spread_y <= 1e-9 * (spread_y + sum_y**2 / n))
    for p in np.flatnonzero(small):
        both = (has_x[i[p]] > 0) & (has_y[j[p]] > 0)
        u, v = a[i[p], both], b[j[p], both]
        result[p] = np.nan if np.ptp(u) == 0 or np.ptp(v) == 0 else np.corrcoef(u, v)[0, 1]
    names = [side[c].to_numpy()[at] for side, at in ((left, i), (right, j)) for c in ("market", "symbol")]
    out = pd.DataFrame(dict(zip(["market_a", "symbol_a", "market_b", "symbol_b"], names, strict=True)))
    return out.assign(days=n.astype("int64"), correlation=pd.Series(result, dtype="object").where(~np.isnan(result), None))


def return_correlations(scan: DataFrame, least_days: int = 60, block: int = 128) -> DataFrame:
    """Per pair of series with ``least_days`` common returns: how many they share and their Pearson
    coefficient, NULL if either does not vary there.

    ``scan`` has the bars of the market scan. Series are dealt into blocks of about ``block`` by a hash, and
    each pair of blocks is one task's matrix product. A series goes to as many tasks as there are blocks."""
    before = "lag(close) OVER (PARTITION BY market, symbol ORDER BY date)"
    returns = scan.selectExpr("market", "symbol", "date", f"close / {before} - 1 AS change").filter("change IS NOT NULL")
    order = F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "change")))
    series = returns.groupBy("market", "symbol").agg(order.alias("rows")).filter(F.size("rows") >= least_days)
    series = series.select(
        "market", "symbol", F.concat("market", F.lit("\x00"), "symbol").alias("place"),
        F.col("rows.day").alias("dates"), F.col("rows.change").alias("changes"),
    ).checkpoint()
    blocks = max(1, -(-series.count() // block))
    dealt = series.withColumn("own", F.pmod(F.xxhash64("market", "symbol"), F.lit(blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    # Each pair of blocks meets once; within it either side may hold the pair's first series.
    met = dealt.select("*", others).select(
        "market", "symbol", "place", "dates", "changes", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        one, two = int(group["one"].iloc[0]), int(group["two"].iloc[0])
        left, right = group[group["own"] == one], group[group["own"] == two]
        if one == two:
            return _pairs(group, group, least_days)
        if left.empty or right.empty:
            return _pairs(group.iloc[:1], group.iloc[:1], least_days)  # no pair, as a series does not come before itself
        return pd.concat([_pairs(left, right, least_days), _pairs(right, left, least_days)])

    return met.groupBy("one", "two").applyInPandas(compare, RESULT)
