"""Grid search over moving-average window pairs, best-pair selection and score reshaping.

The grid is small and fixed by its parameters (60 pairs by default), and a daily series is bounded by
its trading history. So each series is shuffled once and tried with all pairs in one NumPy pass; what
leaves the pass is one row per series and pair, never one per day and pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.operators.crossovers import above, day_before
from barworks.operators.packed import each_series, is_packed
from barworks.operators.strategy import DEFAULT_LONG, DEFAULT_SHORT, RSI_LIMIT, five_year_start, look_back_series, rule_series

# The studied grid: short windows 5 to 40 by 5, long windows 30 to 100 by 10, short < long.
GRID_SHORTS = list(range(5, 41, 5))
GRID_LONGS = list(range(30, 101, 10))
PERIODS_PER_YEAR = 252
SCORES = ["short_w", "long_w", "sharpe"]
SCORE_COLUMNS = ["symbol", *SCORES]


def grid_pairs(shorts=GRID_SHORTS, longs=GRID_LONGS) -> list[tuple[int, int]]:
    """Valid (short, long) pairs: every short crossed with every long, keeping short < long."""
    return [(s, l_) for s in shorts for l_ in longs if s < l_]


def window_lengths(pairs, extra=(DEFAULT_SHORT, DEFAULT_LONG)) -> list[int]:
    """Distinct window lengths used by ``pairs`` plus ``extra``, ascending."""
    return sorted({n for p in pairs for n in p} | set(extra))


def pair_figures(series: DataFrame, pairs, keys=("symbol",), rsi: str | None = None, fees=(0,)) -> DataFrame:
    """What each pair's rule did on each whole series, in one pass per series.

    One row per series, pair and fee (in hundredths of a percent of the traded value): ``earned`` (whether any day had a
    return), ``trades`` (days whose position differs from the day before), ``days``, and the ``growth`` of one unit, ``mean`` and
    sample ``sd`` of the daily returns after the fee. With ``rsi`` a signal only counts while that column is below RSI_LIMIT.
    ``series`` may be packed.
    """
    named = ", ".join(f"`{name}` {series.schema[name].dataType.simpleString()}" for name in keys)
    if is_packed(series):
        columns = ["close", "ret", *([rsi] if rsi else [])]

        def packed_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, (close, ret, *strength) in enumerate(each_series(batch, columns)):
                    key = {name: batch[name][row] for name in keys}
                    yield from series_figures(key, close, ret, strength[0] if rsi else None, pairs, fees).combine_chunks().to_batches()

        return series.select(*keys, *columns).mapInArrow(packed_kernel, f"{named}, {FIGURES}")

    def kernel(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        strength = rows[rsi].to_numpy() if rsi else None
        return series_figures(dict(zip(keys, key)), rows["close"].to_numpy(), rows["ret"].to_numpy(), strength, pairs, fees)

    needed = series.select(*keys, "date", "close", "ret", *([rsi] if rsi else []))
    return needed.groupBy(*keys).applyInArrow(kernel, f"{named}, {FIGURES}")


FIGURES = ("short_w int, long_w int, fee_bps int, earned boolean, trades bigint, "
           "days bigint, growth double, mean double, sd double")


def series_figures(key: dict, close: np.ndarray, ret: np.ndarray, rsi: np.ndarray | None, pairs, fees=(0,)) -> pa.Table:
    """The rows of ``pair_figures`` for one series in date order, named by ``key``."""
    shorts, longs = (np.array(side, dtype=np.int64) for side in zip(*pairs))
    signals = above(close, shorts, longs)
    if rsi is not None:
        signals &= rsi < RSI_LIMIT
    held = day_before(signals)
    traded = held != day_before(held)
    plain, days, parts = np.where(held, ret, 0.0), len(close), []
    for fee in fees:
        r = np.where(traded, (1 + plain) * (1 - fee / 10_000) - 1, plain) if fee else plain
        mean = r.mean(axis=1)
        sd = pa.array(np.sqrt(np.square(r - mean[:, None]).sum(axis=1) / (days - 1))) if days > 1 else pa.nulls(len(r), pa.float64())
        parts.append(pa.table({
            **{name: pa.repeat(value, len(r)) for name, value in key.items()},
            "short_w": shorts.astype(np.int32), "long_w": longs.astype(np.int32), "fee_bps": np.full(len(r), fee, dtype=np.int32),
            "earned": plain.any(axis=1), "trades": np.count_nonzero(traded, axis=1), "days": np.full(len(r), days),
            "growth": (1 + r).prod(axis=1), "mean": mean, "sd": sd}))
    return pa.concat_tables(parts)


def geometric_sharpe(r: Column, periods: int = PERIODS_PER_YEAR) -> dict[str, Column]:
    """Aggregates for annualised return and volatility, whose ratio is the Sharpe (risk-free rate 0).

    The return is null where prices below zero leave no real root.
    """
    return annual_figures(F.product(F.lit(1.0) + r), F.count(r), F.stddev_samp(r), periods)


def annual_figures(growth: Column, days: Column, sd: Column, periods: int = PERIODS_PER_YEAR) -> dict[str, Column]:
    """Annualised return and volatility from the growth of one unit, the number of days and the daily deviation."""
    ann_return = F.nanvl(F.pow(growth, F.lit(float(periods)) / days), F.lit(None).cast("double")) - F.lit(1.0)
    return {"ann_return": ann_return, "ann_vol": sd * F.lit(math.sqrt(periods))}


def grid_search_full_sample(bars: DataFrame, as_of: str | Column = "2025-12-31",
                            pairs=None, years: int = 5, digits: int = 4) -> DataFrame:
    """Geometric Sharpe of every pair over each symbol's look-back window, RSI filter on."""
    return score_series(look_back_series(bars, as_of, years), pairs, digits)


def searches_by_end(bars: DataFrame, ends: dict[str, Column], pairs=None, years: int = 5, digits: int = 4) -> DataFrame:
    """``grid_search_full_sample`` for several last days at once, each under its name in the column ``search``.

    An end in the past sees no later bars; the last of the ``ends`` sees all of them.
    """
    latest = F.greatest(*ends.values()) if len(ends) > 1 else next(iter(ends.values()))
    seen = [F.when((F.col("date") >= five_year_start(end, years)) & ((F.col("date") <= end) | (end == latest)), F.lit(name))
            for name, end in ends.items()]
    first = F.least(*[five_year_start(end, years) for end in ends.values()]) if len(ends) > 1 else five_year_start(latest, years)
    copies = bars.where(F.col("date") >= first).select("symbol", "date", "close", F.explode(F.array_compact(F.array(*seen))).alias("search"))
    keys = ("symbol", "search")
    return score_series(rule_series(copies, keys), pairs, digits, keys)


def score_series(series: DataFrame, pairs=None, digits: int = 4, keys=("symbol",)) -> DataFrame:
    """Geometric Sharpe of every pair over each whole series of ``rule_series``, RSI filter on.

    Pairs that never trade, or whose Sharpe is undefined, get no row. Sharpe is rounded to
    ``digits`` places, as the ranking that follows compares rounded values.
    """
    return score_figures(pair_figures(series, pairs or grid_pairs(), keys, rsi="rsi"), digits, keys)


def score_figures(figures: DataFrame, digits: int = 4, keys=("symbol",)) -> DataFrame:
    """The scores of ``score_series`` from the figures of its pairs."""
    g = annual_figures(F.col("growth"), F.col("days"), F.col("sd"))
    sharpe = F.round(F.try_divide(g["ann_return"], g["ann_vol"]), digits)
    return figures.where("earned").select(*keys, "short_w", "long_w", sharpe.alias("sharpe")).where(F.col("sharpe").isNotNull())


def arithmetic_sharpe(r: Column, periods: int = PERIODS_PER_YEAR) -> Column:
    """``mean / sample sd * sqrt(periods)``; exactly 0 when sd is 0; null under 2 values."""
    return mean_over_deviation(F.avg(r), F.count(r), F.stddev_samp(r), periods)


def mean_over_deviation(mean: Column, days: Column, sd: Column, periods: int = PERIODS_PER_YEAR) -> Column:
    return (F.when(days < 2, F.lit(None).cast("double"))
            .when(sd == 0, F.lit(0.0))
            .otherwise(mean / sd * F.lit(math.sqrt(periods))))


def grid_search_holdout(split_rows: DataFrame, pairs=None) -> DataFrame:
    """Arithmetic Sharpe of every pair on each symbol's training slice, RSI filter off.

    Averages restart at the slice's first row and warm-up rows count as zero returns. Test rows
    are filtered out before any window, so they cannot affect a score.
    """
    train = split_rows.where(F.col("split") == "train")
    sharpe = mean_over_deviation(F.col("mean"), F.col("days"), F.col("sd"))
    return pair_figures(train, pairs or grid_pairs()).select("symbol", "short_w", "long_w", sharpe.alias("sharpe"))


def best_params_holdout(scores: DataFrame, digits: int = 9) -> DataFrame:
    """Each symbol's best pair by Sharpe rounded to ``digits``; ties to the smallest short, then
    long; a symbol without any defined Sharpe falls back to 20/60 with a null Sharpe."""
    w = Window.partitionBy("symbol").orderBy(
        F.desc_nulls_last(F.round("sharpe", digits)), F.asc("short_w"), F.asc("long_w"))
    top = scores.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    found = F.col("sharpe").isNotNull()
    return top.select(
        "symbol",
        F.when(found, F.col("short_w")).otherwise(F.lit(DEFAULT_SHORT)).alias("short_w"),
        F.when(found, F.col("long_w")).otherwise(F.lit(DEFAULT_LONG)).alias("long_w"),
        "sharpe")


def best_params_full_sample(scores: DataFrame, keys=("symbol",)) -> DataFrame:
    """The best pair of each symbol by (rounded) Sharpe; ties to the smallest long, then short.

    Symbols without a scored pair are left out.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.desc("sharpe"), F.asc("long_w"), F.asc("short_w"))
    ranked = scores.where(F.col("sharpe").isNotNull()).withColumn("_k", F.row_number().over(w))
    return ranked.where(F.col("_k") == 1).select(*keys, *SCORES)


def score_matrix(scores: DataFrame, shorts=GRID_SHORTS, longs=GRID_LONGS) -> DataFrame:
    """One row per symbol and short window, one column ``l<N>`` per long window N.

    Every symbol gets a row for every short window; a missing pair is a null cell.
    """
    def cell(short_w: int, long_w: int) -> Column:
        here = (F.col("short_w") == short_w) & (F.col("long_w") == long_w)
        return F.max(F.when(here, F.col("sharpe"))).alias(f"l{long_w}")

    rows = F.array(*[F.struct(F.lit(s).alias("short_w"), *[cell(s, n) for n in longs]) for s in shorts])
    return scores.groupBy("symbol").agg(rows.alias("matrix")).select("symbol", F.inline("matrix"))


def melt_scores(matrix: DataFrame) -> DataFrame:
    """The matrix back as (symbol, short_w, long_w, sharpe) rows, without empty cells."""
    cols = [c for c in matrix.columns if c.startswith("l") and c[1:].isdigit()]
    long = matrix.unpivot(["symbol", "short_w"], cols, "col", "sharpe")
    return long.where(F.col("sharpe").isNotNull()).select(
        "symbol", F.col("short_w").cast("int"),
        F.substring("col", 2, 10).cast("int").alias("long_w"), "sharpe")


def parameter_plateau(scores: DataFrame, best: DataFrame, short_reach: int = 5, long_reach: int = 10) -> DataFrame:
    """Each symbol's pair with the highest mean score over the scored pairs near it, itself included.

    ``best`` is the symbol's single best pair; ``has_best`` says whether it lies in that region. Ties
    go to the smallest long, then short window. A symbol's scores are one array as long as the grid.
    """
    def region(cell: Column) -> Column:
        near = F.filter("grid", lambda c: (F.abs(c["short_w"] - cell["short_w"]) <= short_reach)
                        & (F.abs(c["long_w"] - cell["long_w"]) <= long_reach))
        total = F.aggregate(near, F.lit(0.0), lambda a, c: a + c["sharpe"])
        has_best = F.exists(near, lambda c: (c["short_w"] == F.col("best_short")) & (c["long_w"] == F.col("best_long")))
        return F.struct(F.round(total / F.size(near), 9).alias("plateau_sharpe"), (-cell["long_w"]).alias("l"), (-cell["short_w"]).alias("s"),
                        F.size(near).alias("cells"), cell["sharpe"].alias("sharpe"), has_best.alias("has_best"))

    grids = scores.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("short_w", "long_w", "sharpe"))).alias("grid"))
    pairs = best.select("symbol", F.col("short_w").alias("best_short"), F.col("long_w").alias("best_long"))
    top = grids.join(pairs, "symbol").select("symbol", F.array_max(F.transform("grid", region)).alias("top"))
    return top.select("symbol", (-F.col("top.s")).alias("short_w"), (-F.col("top.l")).alias("long_w"), "top.plateau_sharpe",
                      "top.cells", "top.sharpe", "top.has_best")


def compare_searches(scores: DataFrame, earlier_scores: DataFrame) -> DataFrame:
    """Each symbol's best pair, the best pair of an earlier search, and the earlier score of the first."""
    best, before = best_params_full_sample(scores), best_params_full_sample(earlier_scores)
    same = earlier_scores.withColumnRenamed("sharpe", "same_pair_earlier_sharpe")
    before = before.select("symbol", *[F.col(c).alias(f"earlier_{c}") for c in SCORES])
    return best.join(before, "symbol", "left").join(same, ["symbol", "short_w", "long_w"], "left").select(
        *SCORE_COLUMNS, *[f"earlier_{c}" for c in SCORES], "same_pair_earlier_sharpe")
