"""Indicators, signals and metrics on a worked 12-bar example and on edge cases."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barworks.operators import indicators, metrics, strategy
from barworks.operators.search import arithmetic_sharpe

CLOSES = [100, 102, 101, 105, 107, 106, 103, 99, 100, 104, 108, 107]
# Expected values from the formulas, in exact fractions, rounded for display.
EMA3 = [100.0, 101.0, 101.0, 103.0, 105.0, 105.5, 104.25, 101.625, 100.8125, 102.40625,
        105.203125, 106.1015625]
RSI_SIMPLE3 = [None, None, 66.6667, 85.7143, 85.7143, 85.7143, 33.3333, 0.0, 12.5, 55.5556,
               100.0, 88.8889]
RSI_WILDER3 = [None, None, None, 85.7143, 90.0, 73.4694, 40.2235, 21.1144, 33.0429, 64.8940,
               79.5126, 68.7733]
SIGNAL_2_3 = [0, 0, 1, 1, 1, 1, 0, 0, 0, 1, 1, 1]
EQUITY = [1.0, 1.0, 1.0, 1.039604, 1.059406, 1.049505, 1.019802, 1.019802, 1.019802, 1.019802,
          1.059025, 1.049219]
DRAWDOWN = [0.0, 0.0, 0.0, 0.0, 0.0, -0.009346, -0.037383, -0.037383, -0.037383, -0.037383,
            -0.000359, -0.009615]


def bars(spark, closes, symbol="AAA"):
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def column(df, name):
    return [r[name] for r in df.orderBy("symbol", "date").collect()]


def close_to(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_ema_and_rsi_worked_example(spark):
    b = bars(spark, CLOSES)
    ema = indicators.recursive_indicators(b, spans=(3,), wilder_period=3, ema_names=["ema3"])
    assert all(close_to(a, e, 1e-9) for a, e in zip(column(ema, "ema3"), EMA3))
    assert all(close_to(a, e) for a, e in zip(column(ema, "rsi_wilder"), RSI_WILDER3))
    simple = indicators.rsi_simple(b, 3)
    assert all(close_to(a, e) for a, e in zip(column(simple, "rsi"), RSI_SIMPLE3))


def test_signal_positions_equity_and_drawdown(spark):
    b = indicators.returns(bars(spark, CLOSES))
    s = strategy.crossover_signal(b, 2, 3)
    assert column(s, "signal") == SIGNAL_2_3
    s = strategy.positions(s)
    s = s.withColumn("ret", F.col("position") * F.coalesce(F.col("ret"), F.lit(0.0)))
    panel = s.withColumn("strategy", F.lit("x"))
    perf = metrics.performance_series(panel).orderBy("date").collect()
    assert all(close_to(r["cum_return"] + 1, e, 1e-6) for r, e in zip(perf, EQUITY))
    assert all(close_to(r["drawdown"], e, 1e-6) for r, e in zip(perf, DRAWDOWN))
    table = metrics.annualized(panel).first()
    assert close_to(table["ann_return"], 1.742787, 1e-6)
    assert close_to(table["ann_vol"], 0.309251, 1e-6)
    assert close_to(table["sharpe"], 5.635510, 1e-6)
    total = metrics.total_return(panel).first()
    assert close_to(total["total_return"], 0.049219, 1e-6)
    sharpe = panel.groupBy("symbol").agg(arithmetic_sharpe(F.col("ret")).alias("s")).first()["s"]
    assert close_to(sharpe, 3.409301, 1e-6)


def test_constant_price_is_flat_and_rsi_missing(spark):
    b = bars(spark, [50.0] * 80)
    s = strategy.crossover_signal(indicators.rsi_simple(b), 20, 60)
    assert set(column(s, "signal")) == {0}
    assert set(column(s, "rsi")) == {None}
    feats = indicators.features(b, None)
    assert feats.count() == 0


def test_rising_and_falling_prices(spark):
    up = indicators.rsi_simple(bars(spark, list(range(10, 40))))
    assert column(up, "rsi")[13:] == [100.0] * 17
    down = indicators.rsi_simple(bars(spark, list(range(40, 10, -1))))
    assert column(down, "rsi")[13:] == [0.0] * 17
    wild = indicators.rsi_wilder(bars(spark, list(range(10, 40))))
    assert column(wild, "rsi")[14:] == [100.0] * 16


def test_rsi_exactly_75_is_exact_and_filtered(spark):
    # Gains sum to three times the losses over the 14-bar window: RSI is exactly 75.
    closes = [10.0, 10.1, 10.2, 10.3, 10.2, 10.3, 10.4, 10.5, 10.4, 10.5, 10.6, 10.7, 10.6, 10.6]
    r = indicators.rsi_simple(bars(spark, closes))
    assert column(r, "rsi")[13] == 75.0
    gated = r.withColumn("f", strategy.rsi_gate(F.lit(1), F.col("rsi")))
    assert column(gated, "f")[13] == 0


def test_float_noise_does_not_make_a_tie_signal(spark):
    # 60 equal closes, the last 20 delivered with float noise in the 16th digit: the short mean
    # is above the long one by exact arithmetic, so the signal must be 1; identical closes are a tie.
    closes = [12.34] * 40 + [12.340000000000002] * 20
    s = strategy.crossover_signal(bars(spark, closes), 20, 60)
    assert column(s, "signal")[-1] == 1
    s2 = strategy.crossover_signal(bars(spark, [12.34] * 60), 20, 60)
    assert column(s2, "signal")[-1] == 0


def test_zero_close_gives_null_return_and_gap(spark):
    r = indicators.returns(bars(spark, [10.0, 0.0, 5.0, 6.0]))
    assert column(r, "ret")[:3] == [None, -1.0, None]
    assert math.isclose(column(r, "ret")[3], 0.2)


def test_series_do_not_mix_across_symbols(spark):
    a = bars(spark, CLOSES, "AAA")
    b = bars(spark, list(reversed(CLOSES)), "BBB")
    both = indicators.recursive_indicators(a.unionByName(b), spans=(3,), wilder_period=3,
                                           ema_names=["ema3"])
    alone = indicators.recursive_indicators(a, spans=(3,), wilder_period=3, ema_names=["ema3"])
    assert column(both.where("symbol = 'AAA'"), "ema3") == column(alone, "ema3")


@pytest.mark.parametrize("n", [1, 2])
def test_sharpe_needs_two_rows(spark, n):
    df = spark.createDataFrame([("a", 0.01 * i) for i in range(n)], "k string, r double")
    got = df.groupBy("k").agg(arithmetic_sharpe(F.col("r")).alias("s")).first()["s"]
    assert (got is None) == (n < 2)


def test_smoothing_weights_are_computed_once_per_rate():
    assert indicators._block_weights(0.125) is indicators._block_weights(0.125)


def test_features_equal_the_single_indicators_in_one_pass(spark, capsys):
    closes = {"A": [50 + (i * 7919 % 101) / 4 for i in range(90)], "B": [0.0 if i == 40 else 3.1 for i in range(80)],
              "C": [1e-9 * (1 + i % 7) for i in range(60)], "D": [4.0 + i % 2 * 0.1 for i in range(30)], "E": [5.0] * 10}
    rows = [(name, dt.date(2024, 1, 1) + dt.timedelta(days=i), close) for name, prices in closes.items() for i, close in enumerate(prices)]
    bars = spark.createDataFrame(rows[::-1], "symbol string, date date, close double")
    single = indicators.macd(indicators.rsi_simple(indicators.volatility(indicators.returns(bars)))).dropna(subset=["ret", "rsi", "macd", "volatility"])
    names = ["symbol", "date", "close", "ret", "rsi", "macd", "volatility"]
    wanted, found = (df.select(*names).orderBy("symbol", "date").collect() for df in (single, indicators.features(bars)))
    assert [row[:3] for row in found] == [row[:3] for row in wanted] and {row.symbol for row in found} == set("ABCD")
    assert [row.rsi for row in found] == [row.rsi for row in wanted]
    assert np.allclose([row[3:] for row in found], [row[3:] for row in wanted], rtol=1e-11, atol=1e-15)
    capsys.readouterr()
    indicators.features(bars).explain()
    assert "Window" not in capsys.readouterr().out
