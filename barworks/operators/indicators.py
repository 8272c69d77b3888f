"""Technical indicators over daily bars, per symbol in date order.

Windows count rows, not calendar days: a missing day is simply not there. Each operator takes the
grouping keys (``symbol`` by default, plus ``split`` or ``strategy`` where a series is cut) and
adds columns; nothing is collected. Window sums of prices are exact decimals, so equal averages
compare equal and thresholds such as RSI 75 decide exactly. The two recursive smoothers (EMA and
Wilder's RSI) cannot be written as a fixed window frame; they run in one Python pass per series,
and a daily series is bounded by the length of its trading history.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.functions import EXACT_SUM, exact, rsi_from_sums
from barworks.operators.crossovers import decimal_ticks, whole_prices

KEYS = ("symbol",)


def series_window(keys=KEYS):
    return Window.partitionBy(*keys).orderBy("date")


def trailing(n: int, keys=KEYS):
    """The frame of the last ``n`` rows up to and including the current one."""
    return series_window(keys).rowsBetween(-(n - 1), 0)


def cumulative(keys=KEYS):
    return series_window(keys).rowsBetween(Window.unboundedPreceding, 0)


def with_row_number(df: DataFrame, keys=KEYS, name: str = "rn") -> DataFrame:
    """1-based position of each row within its series."""
    return df.withColumn(name, F.row_number().over(series_window(keys)))


def returns(df: DataFrame, keys=KEYS, price: str = "close") -> DataFrame:
    """``ret = close / previous close - 1``; null on the first row and after a zero close."""
    prev = F.lag(price).over(series_window(keys))
    return df.withColumn("ret", F.try_divide(F.col(price), prev) - F.lit(1.0))


def gains_losses(df: DataFrame, keys=KEYS, price: str = "close") -> DataFrame:
    """Close-to-close change split into non-negative ``gain`` and ``loss``; 0 on the first row."""
    d = F.col(price) - F.lag(price, 1).over(series_window(keys))
    d = F.coalesce(d, F.lit(0.0))
    return (df.withColumn("gain", F.greatest(d, F.lit(0.0)) + F.lit(0.0))
              .withColumn("loss", F.greatest(-d, F.lit(0.0)) + F.lit(0.0)))


def sma(df: DataFrame, n: int, name: str | None = None, keys=KEYS, price: str = "close") -> DataFrame:
    """Mean of the last ``n`` closes; null before the ``n``-th row."""
    frame = trailing(n, keys)
    value = F.when(F.count(price).over(frame) == n, F.avg(price).over(frame))
    return df.withColumn(name or f"sma{n}", value)


def volatility(df: DataFrame, n: int = 20, keys=KEYS, ret: str = "ret") -> DataFrame:
    """Sample standard deviation of the last ``n`` returns; null unless all ``n`` are present."""
    frame = trailing(n, keys)
    value = F.when(F.count(ret).over(frame) == n, F.stddev_samp(ret).over(frame))
    return df.withColumn("volatility", value)


def with_exact(df: DataFrame, keys=KEYS, price: str = "close", name: str = "_px") -> DataFrame:
    """Add the price as an exact decimal in the unit of its series."""
    peak = F.max(F.abs(price)).over(Window.partitionBy(*keys))
    return df.withColumn("_peak", peak).withColumn(name, exact(F.col(price), F.col("_peak"))).drop("_peak")


def rsi_simple(df: DataFrame, n: int = 14, keys=KEYS, price: str = "close") -> DataFrame:
    """RSI from plain ``n``-row means of gains and losses: ``100 * G / (G + L)``.

    Null before row ``n`` and over a flat stretch; exact sums make 0, 75 and 100 exact.
    """
    w = series_window(keys)
    df, px = with_exact(df, keys, price), F.col("_px")
    d = F.coalesce(px - F.lag(px, 1).over(w), F.lit(0).cast("decimal(1,0)"))
    zero = F.lit(0).cast("decimal(1,0)")
    tmp = (df.withColumn("_g", F.greatest(d, zero)).withColumn("_l", F.greatest(-d, zero))
             .withColumn("_rn", F.row_number().over(w)))
    cum = cumulative(keys)
    tmp = (tmp.withColumn("_gc", F.sum("_g").over(cum).cast(EXACT_SUM))
              .withColumn("_lc", F.sum("_l").over(cum).cast(EXACT_SUM)))
    g = (F.col("_gc") - F.coalesce(F.lag("_gc", n).over(w), F.lit(0))).cast(EXACT_SUM)
    loss = (F.col("_lc") - F.coalesce(F.lag("_lc", n).over(w), F.lit(0))).cast(EXACT_SUM)
    value = F.when(F.col("_rn") >= n, rsi_from_sums(g, loss))
    return tmp.withColumn("rsi", value).drop("_px", "_g", "_l", "_rn", "_gc", "_lc")


# ---------------------------------------------------------------------------------------------
# Recursive smoothers: one Python pass per series.

RSI_LIMIT = 75  # the level that strategies compare with


BLOCK = 64  # rows smoothed at once


@cache
def _block_weights(alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """How much each row of a block adds to each later one, and what remains of the value carried into the block."""
    lag = np.subtract.outer(np.arange(BLOCK), np.arange(BLOCK))
    return np.where(lag >= 0, alpha * (1 - alpha) ** np.maximum(lag, 0), 0.0), (1 - alpha) ** np.arange(1, BLOCK + 1)


def smoothed(x: np.ndarray, alpha: float, start: float) -> np.ndarray:
    """``e = e_prev + alpha * (x - e_prev)`` from ``start`` on, block by block.

    A block is smoothed from zero by one matrix product, and the faded value carried into it is added.
    """
    weights, fading = _block_weights(alpha)
    out = np.empty(len(x))
    for at in range(0, len(x), BLOCK):
        part = x[at:at + BLOCK]
        block = weights[:len(part), :len(part)] @ part + fading[:len(part)] * start
        out[at:at + BLOCK], start = block, block[-1]
    return out


def ema_values(close: np.ndarray, span: int) -> np.ndarray:
    """Exponential moving average with ``alpha = 2 / (span + 1)``, seeded with the first close.

    Distances from the first close are smoothed, so a series that never moves keeps its exact price.
    """
    return close[0] + smoothed(close - close[0], 2.0 / (span + 1), 0.0) if len(close) else np.empty(0)


def wilder_rsi_values(close: np.ndarray, period: int = 14) -> np.ndarray:
    """Wilder RSI of a series.

    Row ``period + 1`` is seeded with the means of the first ``period`` gains and losses; then
    ``a = ((period - 1) * a_prev + x) / period``. Where rounding could decide whether a value
    reaches RSI_LIMIT, or averages have all but vanished, the series is computed in exact integers.
    """
    out = np.full(len(close), np.nan)
    if len(close) <= period:
        return out
    change = np.diff(close)
    means = []
    for moves in (np.maximum(change, 0), np.maximum(-change, 0)):
        seed = moves[:period].mean()
        means.append(np.concatenate([[seed], smoothed(moves[period:], 1 / period, seed)]))
    total = means[0] + means[1]
    known = total > 0
    out[period:][known] = 100 * means[0][known] / total[known]
    least = total[known].min(initial=np.inf)
    if least < 1e-250 or (np.abs(out - RSI_LIMIT) < 1e-9).any():
        return _exact_wilder_rsi(close, period)
    return out


def _exact_wilder_rsi(close: np.ndarray, period: int) -> np.ndarray:
    """Averages as integers scaled by a growing power of ``period``; each ratio is rounded once."""
    ticks = decimal_ticks(close)
    changes = [b - a for a, b in zip(ticks, ticks[1:])]
    g = sum(c for c in changes[:period] if c > 0)
    lo = -sum(c for c in changes[:period] if c < 0)
    out, scale = np.full(len(close), np.nan), period
    for i in range(period, len(close)):
        if i > period:
            g = (period - 1) * g + scale * max(changes[i - 1], 0)
            lo = (period - 1) * lo + scale * max(-changes[i - 1], 0)
            scale *= period
        if g + lo:
            out[i] = 100 * g / (g + lo)
    return out


def return_values(close: np.ndarray) -> np.ndarray:
    """``returns`` of one series in date order; NaN where there is none."""
    ret, before = np.full(len(close), np.nan), close[:-1]
    np.divide(close[1:], before, out=ret[1:], where=before != 0)
    return ret - 1


def volatility_values(ret: np.ndarray, n: int = 20) -> np.ndarray:
    """``volatility`` of one series in date order; NaN unless all ``n`` returns are present."""
    out = np.full(len(ret), np.nan)
    if len(ret) >= n:
        windows = np.lib.stride_tricks.sliding_window_view(ret, n)
        away = windows - windows[:, :1]  # so that equal returns deviate by exactly 0
        away -= away.mean(axis=1, keepdims=True)
        out[n - 1:] = np.sqrt(np.square(away).sum(axis=1) / (n - 1))
    return out


def simple_rsi_values(close: np.ndarray, n: int = 14) -> np.ndarray:
    """``rsi_simple`` of one series in date order, from sums of whole numbers; NaN where there is none."""
    out = np.full(len(close), np.nan)
    if len(close) < n:
        return out
    prices = np.where(np.isfinite(close), close, 0.0)
    peak, ticks = np.abs(prices).max(), whole_prices(prices, 4 * len(close))
    change = np.diff(ticks, prepend=ticks[:1])
    totals = [np.concatenate([[0], np.cumsum(np.maximum(moves, 0))]) for moves in (change, -change)]
    gain, loss = (total[n:] - total[:-n] for total in totals)
    moved = np.flatnonzero(gain + loss)
    if not len(moved):
        return out
    gain, loss = gain[moved], loss[moved]
    # The sums as doubles in the unit of ``exact``, so that ratios round as in ``rsi_from_sums``.
    power = round(math.log10(int(np.abs(ticks).max())) - math.log10(peak)) + 6 * math.floor(math.log10(peak) / 6)
    unit = 10 ** abs(power) if ticks.dtype == object else 10.0 ** abs(power)
    g, lo = ((total / unit if power >= 0 else total * unit).astype("float64") for total in (gain, loss))
    out[n - 1 + moved] = np.select([loss == 0, gain == 3 * loss], [100.0, 75.0], 100 * g / (g + lo))
    return out


def _recursive_kernel(spans, period, names):
    def kernel(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        close = series["close"].to_numpy().astype("float64")
        for span, name in zip(spans, names[: len(spans)]):
            series = series.append_column(name, pa.array(ema_values(close, span)))
        if period:
            series = series.append_column(names[-1], pa.array(wilder_rsi_values(close, period)))
        return series
    return kernel


def recursive_indicators(df: DataFrame, keys=KEYS, spans=(12, 26), wilder_period: int | None = 14,
                         ema_names=None, rsi_name: str = "rsi_wilder") -> DataFrame:
    """Add EMAs of the close (``ema12``, ``ema26`` by default) and Wilder's RSI per series.

    One Python pass per series; all input columns pass through. Spark does not know the result's
    partitioning, so windows that follow shuffle again: run them first where the order is free.
    """
    ema_names = list(ema_names or [f"ema{s}" for s in spans])
    names = ema_names + ([rsi_name] if wilder_period else [])
    schema = T.StructType(list(df.schema.fields)
                          + [T.StructField(n, T.DoubleType()) for n in names])
    out = df.groupBy(*keys).applyInArrow(_recursive_kernel(tuple(spans), wilder_period, names), schema)
    # NaN marks a missing value inside the kernel; outside it is null.
    for n in names:
        out = out.withColumn(n, F.nanvl(F.col(n), F.lit(None).cast("double")))
    return out


def macd(df: DataFrame, keys=KEYS) -> DataFrame:
    """MACD line: EMA(12) - EMA(26) of the close; 0 on the first row."""
    if "ema12" not in df.columns:
        df = recursive_indicators(df, keys, wilder_period=None)
    return df.withColumn("macd", F.col("ema12") - F.col("ema26"))


def rsi_wilder(df: DataFrame, keys=KEYS, period: int = 14) -> DataFrame:
    """Wilder-smoothed RSI as column ``rsi``."""
    out = recursive_indicators(df, keys, spans=(), wilder_period=period, rsi_name="rsi")
    return out


BAR_FIELDS = ["symbol", "date", "open", "high", "low", "close", "volume"]
FEATURE_COLUMNS = [*BAR_FIELDS, "ret", "rsi", "macd", "volatility"]


def features(bars: DataFrame, start: str | Column | None = "2020-01-01", keys=KEYS) -> DataFrame:
    """Model and strategy features: return, simple RSI, MACD and volatility.

    Rows before ``start`` are removed before anything is computed; rows where any of the four is
    missing (the first 20 of a series, flat 14-row stretches, the row after a zero close) drop out.
    One NumPy pass per series computes all four.
    """
    b = bars if start is None else bars.where(F.col("date") >= (
        start if isinstance(start, Column) else F.lit(start).cast("date")))
    bar_cols = [c for c in BAR_FIELDS if c not in keys and c in b.columns]
    b = b.select(*keys, *bar_cols)

    def kernel(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        close = rows["close"].to_numpy().astype("float64")
        ret = return_values(close)
        found = [ret, simple_rsi_values(close), ema_values(close, 12) - ema_values(close, 26), volatility_values(ret)]
        for name, values in zip(FEATURE_COLUMNS[-4:], found):
            rows = rows.append_column(name, pa.array(values))
        return rows.filter(pa.array(~np.isnan(found).any(axis=0)))

    schema = T.StructType([*b.schema.fields, *(T.StructField(name, T.DoubleType()) for name in FEATURE_COLUMNS[-4:])])
    return b.groupBy(*keys).applyInArrow(kernel, schema)


def window_sums(df: DataFrame, lengths, keys=KEYS, price: str = "close",
                name: str = "sums") -> DataFrame:
    """Exact sums of the last ``n`` prices for every ``n`` in ``lengths``, as one array column.

    Element ``i`` is the sum of rows ``rn - n_i + 1 .. rn``, or null while fewer rows exist. One
    running sum serves all lengths: a window sum is the difference of two lagged prefix sums.
    """
    w = series_window(keys)
    tmp = with_exact(df, keys, price).withColumn("_pc", F.sum("_px").over(cumulative(keys)).cast(EXACT_SUM))
    tmp = tmp.withColumn("_rn", F.row_number().over(w))
    parts = [F.when(F.col("_rn") >= n,
                    (F.col("_pc") - F.coalesce(F.lag("_pc", n).over(w), F.lit(0))).cast(EXACT_SUM))
             for n in lengths]
    return tmp.withColumn(name, F.array(*parts)).drop("_px", "_pc", "_rn")
