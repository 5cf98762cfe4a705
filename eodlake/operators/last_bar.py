"""The indicators of each series' last bar, as one aggregate.

An exponential average is a sum of its inputs with known weights: at ``k`` bars before
the last one the weight is ``alpha * (1 - alpha)**k``, and ``(1 - alpha)**k`` at the bar that
started the average. An average of averages, as the MACD signal is, has such weights too. So a scan that
needs the last bar only reads each bar once and keeps no series in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAST, SLOW, SIGNAL, RSI = 2 / 13, 2 / 27, 2 / 10, 1 / 14
SMA_PERIODS = (20, 60, 120, 240)
# Bars that each indicator needs; the strength index needs 14 changes.
BARS_NEEDED = {f"sma_{n}": n for n in SMA_PERIODS} | {"prev_high_20": 21, "prev_low_20": 21, "high_252": 252, "low_252": 252, "rsi_14": 15}


def _average(alpha: float, k: str, starts: str = "starts") -> str:
    """The weight of a value ``k`` places before the last in an exponential average."""
    return f"(power({1 - alpha!r}D, {k}) * if({starts}, 1D, {alpha!r}D))"


def _signal_part(alpha: float, k: str) -> str:
    """The weight of a close in the MACD signal by way of the average with ``alpha``.

    The start's own share of the signal is the same for both averages and left out, as it
    cancels in their difference."""
    slow, fast, keeps = f"power({1 - SIGNAL!r}D, {k})", f"power({1 - alpha!r}D, {k})", f"{1 - alpha!r}D"
    first = f"{keeps} * ({slow} - {fast})"
    later = f"{alpha!r}D * ({1 - SIGNAL!r}D * {slow} - {keeps} * {fast})"
    return f"({SIGNAL / (alpha - SIGNAL)!r}D * if(starts, {first}, {later}))"


def last_bar_indicators(bars: DataFrame, partition: tuple[str, ...] = ("market", "symbol"), carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per series: its last bar's date, close, volume and ``carried`` columns, and the
    indicators that labels and tags need, NULL where the series is too short for them.

    ``bars`` are clean: no price is missing and a day occurs once per series."""
    newest = f"OVER (PARTITION BY {', '.join(partition)} ORDER BY date DESC)"
    placed = bars.selectExpr(
        *partition, "date", "high", "low", "close", "volume", *carried, f"row_number() {newest} - 1 AS k",
        f"lead(close) {newest} AS older", f"lead(close, 2) {newest} IS NULL AS starts_changes",
    ).selectExpr("*", "older IS NULL AS starts", "close - older AS change")
    macd = "sum(close * ({} - {})) FILTER (WHERE k >= {})"
    rsi_weight = _average(RSI, "k", "starts_changes")
    columns = {
        "bars": "count(1)",
        **{c: f"max({c}) FILTER (WHERE k = 0)" for c in ("date", "close", "volume", *carried)},
        "prev_close": "max(close) FILTER (WHERE k = 1)",
        **{f"sma_{n}": f"avg(close) FILTER (WHERE k < {n})" for n in SMA_PERIODS},
        "ema_12": f"sum(close * {_average(FAST, 'k')})", "ema_26": f"sum(close * {_average(SLOW, 'k')})",
        "macd": macd.format(_average(FAST, "k"), _average(SLOW, "k"), 0),
        "macd_signal": macd.format(_signal_part(FAST, "k"), _signal_part(SLOW, "k"), 0),
        "prev_macd": macd.format(_average(FAST, "(k - 1)"), _average(SLOW, "(k - 1)"), 1),
        "prev_macd_signal": macd.format(_signal_part(FAST, "(k - 1)"), _signal_part(SLOW, "(k - 1)"), 1),
        "gain": f"sum(greatest(change, 0D) * {rsi_weight})", "loss": f"sum(greatest(-change, 0D) * {rsi_weight})",
        "volumes": "count(volume) FILTER (WHERE k < 20)", "volume_ma_20": "avg(volume) FILTER (WHERE k < 20)",
        "prev_high_20": "max(high) FILTER (WHERE k BETWEEN 1 AND 20)", "prev_low_20": "min(low) FILTER (WHERE k BETWEEN 1 AND 20)",
        "high_252": "max(high) FILTER (WHERE k < 252)", "low_252": "min(low) FILTER (WHERE k < 252)",
    }
    sums = placed.groupBy(*partition).agg(*[F.expr(f"{text} AS {name}") for name, text in columns.items()])
    strength = "CASE WHEN loss > 0 THEN 100 - 100 / (1 + gain / loss) WHEN gain > 0 THEN 100D END AS rsi_14"
    whole = {c: f"if(bars >= {n}, {c}, NULL) AS {c}" for c, n in BARS_NEEDED.items()}
    whole |= {"volume_ma_20": "if(volumes = 20, volume_ma_20, NULL) AS volume_ma_20"}
    kept = [c for c in columns if c not in ("bars", "volumes", "gain", "loss")]
    return sums.selectExpr("*", strength).selectExpr(*partition, *[whole.get(c, c) for c in [*kept, "rsi_14"]], "macd - macd_signal AS macd_hist")
