"""Yearly re-tuned crossovers: the pair is chosen on the past five years and trades the next one.

The years of a symbol overlap in most of their bars, so a pass over a symbol cuts them from its bars instead of storing each
bar once per year. A daily series is bounded by its trading history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.operators.indicators import wilder_rsi_values
from barworks.operators.metrics import risk_table
from barworks.operators.ranking import ranked
from barworks.operators.search import FIGURES, best_params_full_sample, grid_pairs, score_figures, series_figures
from barworks.operators.strategy import series_positions

KEYS = ["symbol", "year"]
YEARS = 5


def yearly_series(bars: DataFrame) -> DataFrame:
    """What the yearly rules trade on: (symbol, date, close)."""
    return bars.select("symbol", "date", "close")


def _years(rows: pa.Table, years: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each year in which a symbol trades, the bars of that year and of the ``years`` before it as a series of its own.

    Gives the year, the number of bars before it, and the series' dates, closes, returns (0 where there is none) and Wilder RSI.
    """
    rows = rows.sort_by("date")
    dates, close = rows["date"].to_numpy().astype("datetime64[D]"), rows["close"].to_numpy()
    for year in np.unique(dates.astype("datetime64[Y]")):
        opening = year.astype("datetime64[D]")
        first, start, end = np.searchsorted(dates, [opening - 1 - 365 * years, opening, (year + 1).astype("datetime64[D]")])
        prices = close[first:end]
        before, ret = prices[:-1], np.zeros(len(prices))
        np.divide(prices[1:], before, out=ret[1:], where=before != 0)
        ret[1:][before != 0] -= 1
        yield int(year.astype(int)) + 1970, start - first, dates[first:end], prices, ret, wilder_rsi_values(prices)


def yearly_pairs(series: DataFrame, years: int = YEARS) -> DataFrame:
    """The best pair of each symbol and year, from the bars of the ``years`` before that year alone."""
    pairs = grid_pairs()

    def kernel(key: tuple, rows: pa.Table) -> pa.Table:
        found = [series_figures({"symbol": key[0], "year": pa.scalar(year, pa.int32())}, close[:past], ret[:past], rsi[:past], pairs)
                 for year, past, _, close, ret, rsi in _years(rows, years) if past]
        return pa.concat_tables(found) if found else empty

    empty = series_figures({"symbol": pa.scalar("", pa.string()), "year": pa.scalar(0, pa.int32())}, *np.zeros((3, 1)), pairs).slice(0, 0)
    figures = series.groupBy("symbol").applyInArrow(kernel, f"symbol string, year int, {FIGURES}")
    return best_params_full_sample(score_figures(figures, keys=KEYS), KEYS)


def traded_days(series: DataFrame, pairs: DataFrame, years: int = YEARS) -> DataFrame:
    """Each traded year's rows with the daily returns ``tuned``, ``default`` (20/60) and ``ret``."""
    def kernel(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        best, found = {row["year"]: row for row in chosen.to_pylist()}, []
        for year, past, dates, close, ret, rsi in _years(rows, years) if best else ():
            if year in best:
                pair, traded = best[year], ret[past:]
                default, _, gated = series_positions(close, rsi, pair["short_w"], pair["long_w"])[:, past:]
                same = {name: pa.repeat(pa.scalar(pair[name], kind), len(traded)) for name, kind in kinds.items()}
                found.append(pa.table({**same, "date": dates[past:], "ret": traded, "default": default * traded + 0.0,
                                       "tuned": gated * traded + 0.0}))
        return pa.concat_tables(found) if found else empty

    kinds = {"symbol": pa.string(), "year": pa.int32(), "short_w": pa.int32(), "long_w": pa.int32(), "sharpe": pa.float64()}
    columns = {**kinds, "date": pa.date32(), **dict.fromkeys(["ret", "default", "tuned"], pa.float64())}
    empty = pa.schema(columns).empty_table()
    return series.groupBy("symbol").cogroup(pairs.groupBy("symbol")).applyInArrow(
        kernel, "symbol string, year int, short_w int, long_w int, sharpe double, date date, ret double, default double, tuned double")


def yearly_results(days: DataFrame) -> DataFrame:
    """One row per symbol and year: the pair, its score in training, and what it earned."""
    def grown(returns: str):
        return F.product(F.lit(1.0) + F.col(returns)) - F.lit(1.0)

    return days.groupBy(*KEYS, "short_w", "long_w", F.col("sharpe").alias("train_sharpe")).agg(
        F.count("*").alias("days"), grown("tuned").alias("total_return"), grown("ret").alias("benchmark_return"))


def portfolio(days: DataFrame) -> DataFrame:
    """Return and risk of holding all symbols in equal parts, under each of the three strategies.

    Returns are averaged by date first, so what follows has one row per strategy and calendar date.
    """
    means = days.groupBy("date").agg(*[F.avg(c).alias(c) for c in ("tuned", "default", "ret")])
    name = F.when(F.col("column") == "tuned", "Walk_Forward").when(F.col("column") == "default", "Default(20/60)").otherwise("Benchmark")
    panel = means.unpivot(["date"], ["tuned", "default", "ret"], "column", "ret").select(name.alias("strategy"), "date", "ret")
    table = risk_table(panel, ["strategy"], F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"))
    return table.select("strategy", "first_date", "last_date", "days", "ann_return", "ann_vol", "sharpe", "max_drawdown")


def leaders_next_year(results: DataFrame, path: str) -> DataFrame:
    """What each tenth of a year's symbols earned, the tenths formed by the score that chose their pairs on earlier bars.

    ``results`` are ``yearly_results``; they are written to ``path`` in order of their scores. Tenth 1 had the best. Equal scores
    go by symbol.
    """
    rows = ranked(results, ["year"], [F.desc("train_sharpe"), F.asc("symbol")], path)
    sizes = rows.groupBy("year").agg(F.count("*").alias("size"))
    beats = F.round("total_return", 9) > F.round("benchmark_return", 9)
    return rows.join(sizes, "year").groupBy("year", F.expr("int((rank - 1) * 10 div size + 1)").alias("tenth")).agg(
        F.count("*").alias("symbols"), F.avg("train_sharpe").alias("mean_train_sharpe"), F.avg("total_return").alias("mean_return"),
        F.avg("benchmark_return").alias("mean_benchmark_return"), F.count_if(beats).alias("beats_benchmark"))
