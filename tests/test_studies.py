"""The signals of default and tuned pairs, against exact sums of made-up prices."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barworks.operators.strategy import pair_signals
from barworks.plans.studies import full_sample_panel, tuned_signals

FIRST_DAY = dt.date(2024, 1, 1)


def test_each_series_follows_its_own_pair(spark):
    chance, pairs = random.Random(8), {"A": (5, 30), "B": (40, 100)}
    ticks = {symbol: [chance.randint(900, 1100) for _ in range(130)] for symbol in pairs}
    rows = [(symbol, FIRST_DAY + dt.timedelta(days=i), tick / 100, *pairs[symbol]) for symbol in pairs for i, tick in enumerate(ticks[symbol])]
    chance.shuffle(rows)
    series = spark.createDataFrame(rows, "symbol string, date date, close double, short_w int, long_w int")

    def above(prices, short_w, long_w):
        return [int(i >= long_w and sum(prices[i - short_w:i]) * long_w > sum(prices[i - long_w:i]) * short_w) for i in range(1, len(prices) + 1)]

    found = sorted(pair_signals(series).collect(), key=lambda r: (r.symbol, r.date))
    for symbol, pair in pairs.items():
        assert [r.default for r in found if r.symbol == symbol] == above(ticks[symbol], 20, 60)
        assert [r.tuned for r in found if r.symbol == symbol] == above(ticks[symbol], *pair)


def test_positions_come_from_the_pass_that_finds_the_signals(spark):
    rows = [("A", FIRST_DAY + dt.timedelta(days=i), 100.0 + i % 7, 0.01, 50.0 if i % 2 else None) for i in range(80)]
    series = spark.createDataFrame(rows, "symbol string, date date, close double, ret double, rsi double")
    best = spark.createDataFrame([("A", 5, 30, 1.0)], "symbol string, short_w int, long_w int, sharpe double")
    panel = full_sample_panel(series, best)
    assert "Window" not in panel._jdf.queryExecution().optimizedPlan().toString()
    signals = sorted(tuned_signals(series, best).collect(), key=lambda r: r.date)
    for strategy, signal in [("Default(20/60)", "default"), ("Optimized_MA", "tuned"), ("Optimized+RSI", "gated")]:
        found = sorted(panel.where(F.col("strategy") == strategy).collect(), key=lambda r: r.date)
        assert [r.ret for r in found] == [0.0] + [0.01 * r[signal] for r in signals[:-1]]
