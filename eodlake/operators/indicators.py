"""Technical indicators per series, every bar.

Frames count bars, not calendar days. Single indicators over short frames are Spark window
frames over the series key. The exponential recurrences (EMA, MACD signal, RSI smoothing) are not
window aggregates: each output depends on the previous output. They, and all
indicators where the whole table is wanted, come from one Arrow pass over series that Spark
has partitioned and sorted: one hash exchange on (market, symbol) in all. A batch holds
many series, so a series costs no call of its own, and each bar a few array steps whatever
a frame's length. Spark cannot see the partitioning of that pass's output, so everything that needs the
series order (including the previous bar's MACD pair) is settled before or inside it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Python tasks run this module's functions; pickling them by value lets
# executors run them without the package installed on their side.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMA_PERIODS = (5, 10, 20, 60, 120, 240)
CHANNEL_PERIODS = (20, 60, 252)

RECURRENCE_COLUMNS = ["ema_12", "ema_26", "macd", "macd_signal", "macd_hist", "rsi_14"]
# The previous bar's MACD pair, for the crosses; filled in the same pass.
PREVIOUS_MACD_COLUMNS = ["prev_macd", "prev_macd_signal"]

INDICATOR_COLUMNS = (
    [f"sma_{n}" for n in SMA_PERIODS]
    + RECURRENCE_COLUMNS
    + ["kd_k", "kd_d", "bb_middle", "bb_upper", "bb_lower", "atr_14", "volume_ma_5", "volume_ma_20"]
    + [f"{side}_{n}" for n in CHANNEL_PERIODS for side in ("high", "low")]
    + ["prev_high_20", "prev_low_20"]
)


def _by_date(partition=("market", "symbol")) -> Window:
    """A series by date; one that spans markets has their bars of a day in market order."""
    return Window.partitionBy(*partition).orderBy("date", *([] if "market" in partition else ["market"]))


def full(agg, col: str | Column, n: int, partition=("market", "symbol")) -> Column:
    """``agg`` over this bar and the n-1 before, NULL unless all n values exist."""
    c = F.col(col) if isinstance(col, str) else col
    frame = _by_date(partition).rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def _earlier(values: np.ndarray, bar: np.ndarray, n: int = 1) -> np.ndarray:
    """The value ``n`` bars before in the same series, NaN where there is none."""
    out = np.full(len(values), np.nan)
    out[n:] = values[: max(0, len(values) - n)]
    out[bar <= n] = np.nan
    return out


def _frames(join: np.ufunc, values: np.ndarray, bar: np.ndarray, *periods: int) -> list[np.ndarray]:
    """``join`` (add, maximum or minimum) over this bar and the n-1 before for each n of the rising ``periods``,
    NaN unless all n values exist. A frame is put together from the next shorter one, as in ``with_frames``."""
    found, size = [], 1
    for n in periods:
        total = values
        for place in sorted({*range(0, n - size, size), n - size} - {0}):
            total = join(total, _earlier(values, bar, place))
        found.append(total)
        values, size = total, n
    return found


def _recursive(values: np.ndarray, bar: np.ndarray, alpha: float) -> np.ndarray:
    """y[0] = x[0], y[t] = (1 - alpha) * y[t-1] + alpha * x[t] in each series; leading NaNs
    are skipped, so the seed is the first present value. A constant series stays exactly constant."""
    out, y, keep = [], np.nan, 1.0 - alpha
    for x, first in zip(values.tolist(), (bar == 1).tolist()):
        if first or y != y:
            y = x
        elif x != y:
            y = keep * y + alpha * x
        out.append(y)
    return np.array(out, dtype="float64")


def recurrence_arrays(bars: dict[str, np.ndarray], bar: np.ndarray) -> dict[str, np.ndarray]:
    """EMA 12 and 26, MACD line, signal and histogram, RSI 14 and the previous bar's MACD pair.

    The arrays hold whole series one after the other, each by date; ``bar`` numbers a series' bars from 1."""
    close = bars["close"]
    ema12, ema26 = _recursive(close, bar, 2.0 / 13.0), _recursive(close, bar, 2.0 / 27.0)
    macd = ema12 - ema26
    signal = _recursive(macd, bar, 2.0 / 10.0)
    change = close - _earlier(close, bar)
    gain = _recursive(np.maximum(change, 0.0), bar, 1.0 / 14.0)
    loss = _recursive(np.maximum(-change, 0.0), bar, 1.0 / 14.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss > 0, 100.0 - 100.0 / (1.0 + gain / loss), np.where(gain > 0, 100.0, np.nan))
    rsi[bar <= 14] = np.nan
    return {
        "ema_12": ema12, "ema_26": ema26, "macd": macd, "macd_signal": signal, "macd_hist": macd - signal,
        "rsi_14": rsi, "prev_macd": _earlier(macd, bar), "prev_macd_signal": _earlier(signal, bar),
    }


def indicator_arrays(bars: dict[str, np.ndarray], bar: np.ndarray) -> dict[str, np.ndarray]:
    """``recurrence_arrays`` and all indicators over frames, with the true range and the previous close."""
    close, high, low = bars["close"], bars["high"], bars["low"]
    out = recurrence_arrays(bars, bar)
    out |= {f"sma_{n}": total / n for n, total in zip(SMA_PERIODS, _frames(np.add, close, bar, *SMA_PERIODS))}
    out |= {f"high_{n}": top for n, top in zip(CHANNEL_PERIODS, _frames(np.maximum, high, bar, *CHANNEL_PERIODS))}
    out |= {f"low_{n}": bottom for n, bottom in zip(CHANNEL_PERIODS, _frames(np.minimum, low, bar, *CHANNEL_PERIODS))}
    out |= {f"volume_ma_{n}": total / n for n, total in zip((5, 20), _frames(np.add, bars["volume"], bar, 5, 20))}
    [high9], [low9] = _frames(np.maximum, high, bar, 9), _frames(np.minimum, low, bar, 9)
    with np.errstate(divide="ignore", invalid="ignore"):
        kd_k = np.where(high9 != low9, (close - low9) / (high9 - low9) * 100.0, np.nan)
    middle = out["sma_20"]
    band = 2.0 * np.sqrt(sum((_earlier(close, bar, i) - middle) ** 2 for i in range(20)) / 19)
    prev_close = _earlier(close, bar)
    true_range = np.fmax(high - low, np.fmax(np.abs(high - prev_close), np.abs(low - prev_close)))
    return out | {
        "kd_k": kd_k, "kd_d": _frames(np.add, kd_k, bar, 3)[0] / 3,
        "bb_middle": middle, "bb_upper": middle + band, "bb_lower": middle - band,
        "true_range": true_range, "atr_14": _frames(np.add, true_range, bar, 14)[0] / 14, "prev_close": prev_close,
        "prev_high_20": _earlier(out["high_20"], bar), "prev_low_20": _earlier(out["low_20"], bar),
    }


def _series_pass(
    bars: DataFrame, partition: tuple[str, ...], inputs: list[str], arrays: Callable[..., dict[str, np.ndarray]], added: list[str]
) -> DataFrame:
    """Adds the columns ``added``, which ``arrays`` computes from ``inputs``; all other columns pass through.

    The window that numbers the bars also brings each series together and in order. Rows are
    held back only until their series is whole."""
    schema = StructType(list(bars.schema.fields) + [StructField(c, DoubleType(), True) for c in added])
    names = bars.columns

    def complete(pieces: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(pieces).combine_chunks()
        values = {c: table.column(c).to_numpy().astype("float64") for c in inputs}
        found = arrays(values, table.column("_bar").to_numpy())
        new = [pa.array(found[c], type=pa.float64(), from_pandas=True) for c in added]
        return pa.Table.from_arrays([*(table.column(c) for c in names), *new], names=[*names, *added]).to_batches()

    def whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = []
        for batch in batches:
            starts = np.flatnonzero(batch.column("_bar").to_numpy() == 1)
            if len(starts):
                yield from complete([*pieces, batch.slice(0, starts[-1])])
                pieces, batch = [], batch.slice(starts[-1])
            pieces.append(batch)
        if pieces:
            yield from complete(pieces)

    numbered = bars.withColumn("_bar", F.row_number().over(_by_date(partition)))
    return numbered.mapInArrow(whole_series, schema)


def with_recurrences(bars: DataFrame, partition=("market", "symbol")) -> DataFrame:
    """Adds the recurrence columns and the previous bar's MACD pair to every bar."""
    return _series_pass(bars, partition, ["close"], recurrence_arrays, RECURRENCE_COLUMNS + PREVIOUS_MACD_COLUMNS)


def with_indicators(
    bars: DataFrame, partition=("market", "symbol"), extras: tuple[str, ...] = (*PREVIOUS_MACD_COLUMNS, "true_range", "prev_close")
) -> DataFrame:
    """All indicator columns on every bar of a clean series, plus the ``extras``.

    Spark cannot drop columns inside the Arrow pass, so a caller leaves out the extras it does not read."""
    return _series_pass(bars, partition, ["high", "low", "close", "volume"], indicator_arrays, [*INDICATOR_COLUMNS, *extras])


SERIES_KEY_COLUMNS = ["date", "market", "symbol"]


def indicator_series(clean: DataFrame) -> DataFrame:
    """All 28 indicator columns for every clean bar."""
    base = clean.select(*SERIES_KEY_COLUMNS, "open", "high", "low", "close", "volume")
    return with_indicators(base, extras=())


def with_frames(bars: DataFrame, frames: dict[str, str], periods: tuple[int, ...]) -> DataFrame:
    """Adds ``<name>_<n>`` for each n of ``periods``: the sum, greatest or least value of a column over
    this bar and the n-1 before, NULL until n bars exist.

    ``frames`` maps a name to ``sum``, ``greatest`` or ``least`` and its column, as in ``greatest high``. A frame
    is put together from the next shorter one at a few earlier bars, so each bar costs a handful of
    lookups whatever the frame's length. For sums each period must divide the next one."""
    step = {name: frame.split()[1] for name, frame in frames.items()}
    size = 1
    for n in sorted(periods):
        # Starts of the shorter frames, counted back from this bar; the last two may overlap.
        places = sorted({*range(0, n - size, size), n - size})
        columns = {}
        for name, frame in frames.items():
            parts = [f"lag({step[name]}, {i}) OVER (PARTITION BY market, symbol ORDER BY date)" if i else step[name] for i in places]
            joined = " + ".join(parts) if frame.startswith("sum") else f"{frame.split()[0]}({', '.join(parts)})"
            columns[f"{name}_{n}"] = F.expr(f"CASE WHEN {parts[-1]} IS NOT NULL THEN {joined} END")
            step[name] = f"{name}_{n}"
        bars, size = bars.withColumns(columns), n
    return bars


def sma_series(clean: DataFrame) -> DataFrame:
    sums = with_frames(clean.select(*SERIES_KEY_COLUMNS, "close"), {"sma": "sum close"}, SMA_PERIODS)
    return sums.select(*SERIES_KEY_COLUMNS, *[(F.col(f"sma_{n}") / n).alias(f"sma_{n}") for n in SMA_PERIODS])


def ema_macd_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "close")
    return with_recurrences(base).select(*SERIES_KEY_COLUMNS, "ema_12", "ema_26", "macd", "macd_signal", "macd_hist")


def rsi_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "close")
    return with_recurrences(base).select(*SERIES_KEY_COLUMNS, "rsi_14")


def stochastic_kd_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "high", "low", "close")
    low9, high9 = full(F.min, "low", 9), full(F.max, "high", 9)
    with_k = base.withColumn("kd_k", F.try_divide(F.col("close") - low9, F.when(high9 != low9, high9 - low9)) * 100.0)
    return with_k.withColumn("kd_d", full(F.avg, "kd_k", 3)).select(*SERIES_KEY_COLUMNS, "kd_k", "kd_d")


def bollinger_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "close")
    mid, sd = full(F.avg, "close", 20), full(F.stddev_samp, "close", 20)
    out = base.withColumns({"bb_middle": mid, "_sd": sd})
    return out.select(
        *SERIES_KEY_COLUMNS,
        "bb_middle",
        (F.col("bb_middle") + 2.0 * F.col("_sd")).alias("bb_upper"),
        (F.col("bb_middle") - 2.0 * F.col("_sd")).alias("bb_lower"),
    )


def atr_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "high", "low", "close")
    prev_close = F.lag("close").over(_by_date())
    tr = F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - prev_close), F.abs(F.col("low") - prev_close)
    )
    return base.withColumn("true_range", tr).withColumn("atr_14", full(F.avg, "true_range", 14)).select(
        *SERIES_KEY_COLUMNS, "true_range", "atr_14"
    )


def volume_ma_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "volume")
    return base.withColumns(
        {"volume_ma_5": full(F.avg, "volume", 5), "volume_ma_20": full(F.avg, "volume", 20)}
    ).drop("volume")


def support_resistance_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "high", "low")
    return with_frames(base, {"high": "greatest high", "low": "least low"}, CHANNEL_PERIODS).drop("high", "low")


def prior_channel_series(clean: DataFrame) -> DataFrame:
    base = clean.select(*SERIES_KEY_COLUMNS, "high", "low")
    prior = _by_date().rowsBetween(-20, -1)
    return base.select(
        *SERIES_KEY_COLUMNS,
        F.when(F.count("high").over(prior) == 20, F.max("high").over(prior)).alias("prev_high_20"),
        F.when(F.count("low").over(prior) == 20, F.min("low").over(prior)).alias("prev_low_20"),
    )
