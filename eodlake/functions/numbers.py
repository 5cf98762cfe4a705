"""Numeric column helpers shared by the analytics jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(x: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def round4(x: Column) -> Column:
    """Round half up to 4 decimals; NaN and infinity become NULL.

    ``floor(x * 1e4 + 0.5 + 1e-6) / 1e4``: the small bias keeps a tie on the
    same side whatever the summation order that produced ``x``, so results
    do not flip between engines or partitionings in the last bit.
    """
    v = clean(x.cast("double"))
    return (F.floor(v * 1e4 + 0.5 + 1e-6) / 1e4).cast("double")


def round4_sql(x: str) -> str:
    """``round4`` as SQL text, which Spark parses in one step where a wide table needs many of them."""
    return f"(CASE WHEN NOT isnan({x}) AND abs({x}) <> double('Infinity') THEN CAST(floor({x} * 1e4D + 0.5D + 1e-6D) / 1e4D AS double) END)"


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL on a zero or NULL divisor."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def pct_change(x: Column, base: Column) -> Column:
    """(x / base - 1) * 100, NULL on a zero or NULL base."""
    return (ratio(x, base) - 1.0) * 100.0
