"""The two strategy studies, as DataFrame plans over the canonical bars.

In-sample ("full_sample"): over each symbol's last five years, search the window grid by geometric
Sharpe with the RSI filter on, then compare the default 20/60 rule, the tuned rule with and without
the filter, and buy-and-hold by annualised return, volatility and Sharpe.

Out-of-sample ("holdout"): from a start date, compute features, split each symbol 80/20 in time,
search the grid on the training slice by arithmetic Sharpe, then compare buy-and-hold, 20/60, the
tuned rule and the tuned rule with the filter by total return over the common evaluation dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.operators.dataset import evaluation_window, time_split
from barworks.operators.indicators import features
from barworks.operators.metrics import performance_table, total_return
from barworks.operators.search import (
    best_params_full_sample, best_params_holdout, grid_search_holdout, score_series,
)
from barworks.operators.strategy import POSITIONS, pair_positions, pair_signals, rsi_gate

FULL_SAMPLE_STRATEGIES = ["Default(20/60)", "Optimized_MA", "Optimized+RSI", "Benchmark"]
HOLDOUT_STRATEGIES = ["Ret_BH", "Ret_Default", "Ret_Optimized", "Ret_Opt_RSI"]
DEFAULT_AS_OF = "2025-12-31"
DEFAULT_START = "2020-01-01"


def earned(positions: list[str]) -> list[Column]:
    """The day's return under each position; flat days earn exactly 0."""
    return [(F.col(c) * F.col("ret") + F.lit(0.0)).alias(c) for c in positions]


def to_panel(wide: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Wide strategy columns to the long panel (symbol, strategy, date, ret)."""
    long = wide.unpivot(["symbol", "date"], list(columns), "col", "ret")
    name = F.col("col")
    for col, strategy in columns.items():
        name = F.when(F.col("col") == col, F.lit(strategy)).otherwise(name)
    return long.select("symbol", name.alias("strategy"), "date", "ret")


def tuned_signals(series: DataFrame, best: DataFrame, keys=("symbol",)) -> DataFrame:
    """The signals of three rules on each row of ``rule_series``, for every series with a best pair.

    Adds ``default`` (20/60), ``tuned`` (the series' own pair in ``best``) and ``gated``, the
    tuned signal while RSI is below 75. A signal says what to hold over the next trading day.
    """
    f = pair_signals(series.join(best, list(keys)), keys)
    return f.withColumn("gated", rsi_gate(F.col("tuned"), F.col("rsi")))


def full_sample_panel(series: DataFrame, best: DataFrame) -> DataFrame:
    """Daily returns of the four in-sample strategies for each symbol with a best pair."""
    held = pair_positions(series.join(best.select("symbol", "short_w", "long_w"), "symbol"))
    wide = held.select("symbol", "date", *earned(POSITIONS), "ret")
    return to_panel(wide, dict(zip([*POSITIONS, "ret"], FULL_SAMPLE_STRATEGIES)))


def full_sample_study(series: DataFrame, best: DataFrame | None = None) -> DataFrame:
    """Annualised performance table (rounded to 4 places) of the four in-sample strategies.

    ``series`` is used by the search and by the strategies: write it first.
    """
    if best is None:
        best = best_params_full_sample(score_series(series))
    return performance_table(full_sample_panel(series, best))


def holdout_split(bars: DataFrame, start: str | Column = DEFAULT_START) -> DataFrame:
    """Feature rows with their chronological train/test split."""
    return time_split(features(bars, start))


def holdout_panel(split_rows: DataFrame, best: DataFrame) -> DataFrame:
    """Daily returns of the four rule strategies over the evaluation dates of each symbol.

    The series run over the whole test slice, averages restarting there; only then are the
    evaluation dates kept, so early test rows still warm the averages up.
    """
    test = split_rows.where(F.col("split") == "test").select("symbol", "date", "split", "rn_in_split", "close", "ret", "rsi")
    held = pair_positions(test.join(best.select("symbol", "short_w", "long_w"), "symbol"))
    wide = evaluation_window(held).select("symbol", "date", "ret", *earned(POSITIONS))
    return to_panel(wide, dict(zip(["ret", *POSITIONS], HOLDOUT_STRATEGIES)))


def holdout_rule_study(split_rows: DataFrame, scores: DataFrame | None = None,
                       best: DataFrame | None = None) -> DataFrame:
    """Total return and days of the four rule strategies, with each symbol's tuned pair."""
    if best is None:
        best = best_params_holdout(scores if scores is not None else grid_search_holdout(split_rows))
    panel = holdout_panel(split_rows, best)
    totals = total_return(panel)
    return totals.join(best.select("symbol", "short_w", "long_w"), "symbol", "inner").select(
        "symbol", "strategy", "total_return", "days", "short_w", "long_w")
