"""Moving-average crossover strategies: signals, positions and daily strategy returns.

The signal is a state, not a crossing event: 1 while the short average is above the long one,
else 0, with ties and warm-up rows flat. Averages are compared exactly through their window sums
(``S_s / s > S_l / l`` as ``S_s * l > S_l * s`` on exact decimals). Today's position is
yesterday's signal, so no row ever trades on its own close.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.functions import times
from barworks.operators import crossovers
from barworks.operators.indicators import KEYS, RSI_LIMIT, return_values, series_window, wilder_rsi_values, window_sums, with_row_number
from barworks.operators.packed import day_rows, each_series, is_packed, pack

DEFAULT_SHORT, DEFAULT_LONG = 20, 60
POSITIONS = ["default", "tuned", "gated"]


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def sum_at(sums: str | Column, lengths, n) -> Column:
    """The window sum of length ``n`` (a number or a column) from an array built by window_sums."""
    arr = F.col(sums) if isinstance(sums, str) else sums
    if isinstance(n, Column):
        idx = F.array_position(F.array(*[F.lit(x) for x in lengths]), n).cast("int")
        return F.when(idx > 0, F.element_at(arr, idx))
    return F.element_at(arr, lengths.index(n) + 1)


def above(sums: str | Column, lengths, short_w, long_w, rn: str | Column = "rn") -> Column:
    """1 when the short average is strictly above the long one, both defined; else 0."""
    s, l_ = _as_col(short_w), _as_col(long_w)
    rn_col = F.col(rn) if isinstance(rn, str) else rn
    s_sum, l_sum = sum_at(sums, lengths, short_w), sum_at(sums, lengths, long_w)
    cond = (rn_col >= l_) & (rn_col >= s) & (times(s_sum, l_) > times(l_sum, s))
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def rsi_gate(signal: Column, rsi: Column, limit: float = RSI_LIMIT) -> Column:
    """Keep a long signal only while RSI is strictly below ``limit``; a missing RSI closes it."""
    return F.when((signal == 1) & F.coalesce(rsi < limit, F.lit(False)), 1).otherwise(0)


def crossover_signal(df: DataFrame, short_w: int = DEFAULT_SHORT, long_w: int = DEFAULT_LONG,
                     keys=KEYS, name: str = "signal") -> DataFrame:
    """Add the long-or-flat crossover state of the ``short_w``/``long_w`` averages."""
    lengths = sorted({short_w, long_w})
    out = with_row_number(window_sums(df, lengths, keys, name="_sums"), keys, "_rn")
    return out.withColumn(name, above("_sums", lengths, short_w, long_w, "_rn")).drop("_sums", "_rn")


def positions(df: DataFrame, signal: str = "signal", keys=KEYS, name: str = "position") -> DataFrame:
    """Today's position is yesterday's signal; flat on the first row."""
    return df.withColumn(name, F.lag(signal, 1, 0).over(series_window(keys)))


def strategy_returns(df: DataFrame, signal: str = "signal", ret: str = "ret", keys=KEYS,
                     name: str = "strat_ret") -> DataFrame:
    """``position * ret``: no fees, shorting or interest, and flat days earn exactly 0."""
    pos = F.lag(signal, 1, 0).over(series_window(keys))
    return df.withColumn(name, pos * F.coalesce(F.col(ret), F.lit(0.0)) + F.lit(0.0))


def five_year_start(as_of: str | Column, years: int = 5) -> Column:
    """First day of the look-back window: ``as_of - 365 * years`` days, no leap-day correction."""
    return F.date_sub(_as_col(as_of).cast("date"), 365 * years)


def daily_returns(close: np.ndarray) -> np.ndarray:
    """``close / previous close - 1`` of one series; 0 on the first row, after a zero close and where a close is missing."""
    ret = return_values(close)
    return np.where(np.isnan(ret), 0.0, ret)


def _rule_series(bars: DataFrame, keys, packed: bool) -> DataFrame:
    def kernel(key: tuple, rows: pa.Table) -> pa.Table:
        date, close = (column.combine_chunks() for column in rows.select(["date", "close"]).sort_by("date").columns)
        prices = close.to_numpy(zero_copy_only=False).astype("float64")
        days = {"date": date, "close": close, "ret": pa.array(daily_returns(prices)), "rsi": pa.array(wilder_rsi_values(prices), from_pandas=True)}
        names = {name: pa.repeat(value, 1 if packed else len(rows)) for name, value in zip(keys, key)}
        return pa.table(names | (pack(days) if packed else days))

    daily = [*(bars.schema[name] for name in ("date", "close")), *(T.StructField(name, T.DoubleType()) for name in ("ret", "rsi"))]
    if packed:
        daily = [T.StructField(field.name, T.ArrayType(field.dataType)) for field in daily]
    schema = T.StructType([*(bars.schema[name] for name in keys), *daily])
    return bars.select(*keys, "date", "close").groupBy(*keys).applyInArrow(kernel, schema)


def rule_series(bars: DataFrame, keys=KEYS) -> DataFrame:
    """(keys, date, close, ret, rsi): what crossover rules trade on, each series starting afresh.

    ``ret`` is 0 where there is none and ``rsi`` is Wilder's. Fixed-pair backtests, grid searches and
    tuned rules all start from this table, so a job that needs several of them writes it once, best packed.
    """
    return _rule_series(bars, keys, packed=False)


def packed_rule_series(bars: DataFrame, keys=KEYS) -> DataFrame:
    """``rule_series`` with one row per series, whose daily columns are arrays in date order."""
    return _rule_series(bars, keys, packed=True)


def look_back_bars(bars: DataFrame, as_of: str | Column, years: int = 5) -> DataFrame:
    """The bars from ``years`` before ``as_of`` on."""
    return bars.where(F.col("date") >= five_year_start(as_of, years))


def look_back_series(bars: DataFrame, as_of: str | Column, years: int = 5, keys=KEYS) -> DataFrame:
    """``rule_series`` of the bars from ``years`` before ``as_of`` on."""
    return rule_series(look_back_bars(bars, as_of, years), keys)


def with_window_sums(series: DataFrame, lengths, keys=KEYS) -> DataFrame:
    """Add ``sums``, the exact window sums of all ``lengths``, and the row number ``rn``."""
    return with_row_number(window_sums(series, lengths, keys), keys)


def pair_signals(series: DataFrame, keys=KEYS) -> DataFrame:
    """Add the crossover states ``default`` (20/60) and ``tuned``, the pair in the columns ``short_w`` and ``long_w``.

    All rows of a series have the same pair. One NumPy pass per series, so any pair costs two window sums. ``series`` may be packed.
    """
    if is_packed(series):
        return day_rows(series, lambda batch: (
            series_signals(close, *pair) for (close,), *pair in zip(each_series(batch, ["close"]), *_pairs(batch))), POSITIONS[:2])

    def kernel(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        signals = series_signals(rows["close"].to_numpy(), rows["short_w"][0].as_py(), rows["long_w"][0].as_py())
        for name, signal in zip(["default", "tuned"], signals):
            rows = rows.append_column(name, pa.array(signal.astype(np.int32)))
        return rows

    schema = T.StructType([*series.schema.fields, *(T.StructField(name, T.IntegerType()) for name in ("default", "tuned"))])
    return series.groupBy(*keys).applyInArrow(kernel, schema)


def _pairs(batch: pa.RecordBatch) -> list[list[int]]:
    """The short and the long windows of a batch of packed series."""
    return [batch[name].to_pylist() for name in ("short_w", "long_w")]


def series_signals(close: np.ndarray, short_w: int, long_w: int) -> np.ndarray:
    """The crossover states of 20/60 and of the given pair on each day of one series in date order."""
    return crossovers.above(close, np.array([DEFAULT_SHORT, short_w]), np.array([DEFAULT_LONG, long_w]))


def series_positions(close: np.ndarray, rsi: np.ndarray, short_w: int, long_w: int) -> np.ndarray:
    """What each rule of POSITIONS holds on each day of one series in date order."""
    default, tuned = series_signals(close, short_w, long_w)
    return crossovers.day_before(np.stack([default, tuned, tuned & (rsi < RSI_LIMIT)]))


def pair_positions(series: DataFrame, keys=KEYS) -> DataFrame:
    """Add what three rules hold on each day: ``default`` (20/60), ``tuned`` (the pair of the columns ``short_w`` and ``long_w``)
    and ``gated``, the tuned rule while the column ``rsi`` is below RSI_LIMIT.

    A position is the signal of the series' row before. The pass that finds the signals sees whole series in order, so no window
    has to shuffle and sort the rows again. ``series`` may be packed.
    """
    if is_packed(series):
        return day_rows(series, lambda batch: (
            series_positions(*days, *pair) for days, *pair in zip(each_series(batch, ["close", "rsi"]), *_pairs(batch))), POSITIONS, ("close", "rsi"))

    def kernel(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        held = series_positions(rows["close"].to_numpy(), rows["rsi"].to_numpy(), rows["short_w"][0].as_py(), rows["long_w"][0].as_py())
        for name, position in zip(POSITIONS, held):
            rows = rows.append_column(name, pa.array(position.astype(np.int32)))
        return rows.drop_columns(["close", "rsi"])

    kept = [field for field in series.schema.fields if field.name not in ("close", "rsi")]
    schema = T.StructType([*kept, *(T.StructField(name, T.IntegerType()) for name in POSITIONS)])
    return series.groupBy(*keys).applyInArrow(kernel, schema)


def ma_backtest_full_sample(bars: DataFrame, as_of: str | Column = "2025-12-31",
                            short_w: int = DEFAULT_SHORT, long_w: int = DEFAULT_LONG,
                            years: int = 5, keys=KEYS) -> DataFrame:
    """Crossover over the last ``years`` of each series, with and without the RSI < 75 filter.

    Warm-up rows stay in as zero returns. Columns: keys, date, ret, strat_ret, strat_ret_rsi.
    """
    lengths = sorted({short_w, long_w})
    f = with_window_sums(look_back_series(bars, as_of, years, keys), lengths, keys)
    f = f.withColumn("signal", above("sums", lengths, short_w, long_w))
    f = f.withColumn("signal_rsi", rsi_gate(F.col("signal"), F.col("rsi")))
    f = strategy_returns(f, "signal", "ret", keys, "strat_ret")
    f = strategy_returns(f, "signal_rsi", "ret", keys, "strat_ret_rsi")
    return f.select(*keys, "date", "ret", "strat_ret", "strat_ret_rsi")


def split_backtest(feats: DataFrame, short_w=DEFAULT_SHORT, long_w=DEFAULT_LONG,
                   use_rsi: bool = False, keys=("symbol", "split"), lengths=None) -> DataFrame:
    """Crossover on feature slices, averages restarting in each slice (``keys`` cut the series).

    ``short_w`` and ``long_w`` may be columns (a pair per symbol), drawn from ``lengths``. With
    ``use_rsi`` the signal is kept only while the features' simple RSI is below 75.
    """
    if lengths is None:
        lengths = sorted({short_w, long_w})
    f = with_window_sums(feats, lengths, keys)
    sig = above("sums", lengths, short_w, long_w)
    if use_rsi:
        sig = rsi_gate(sig, F.col("rsi"))
    f = f.withColumn("signal", sig)
    f = positions(f, "signal", keys)
    return f.withColumn("strat_ret", F.col("position") * F.col("ret")).drop("sums", "rn")
