import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barworks.operators import indicators, strategy
from barworks.operators.indicators import _exact_wilder_rsi, wilder_rsi_values
from barworks.sources.bar_files import read_bars_csv, write_bars_csv
from barworks.sources.csv_files import csv_records

DAY = dt.date(2024, 1, 1)


def series(spark, closes, symbol="AAA"):
    rows = [(symbol, DAY + dt.timedelta(i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


@pytest.mark.parametrize("unit", [2e8, 1.0, 1e-15, 3e12])
def test_signals_and_rsi_do_not_depend_on_the_size_of_prices(spark, unit):
    # A rise, an exact tie of both averages while prices stand still, then a fall.
    shape = [1.25] * 6 + [1.5, 1.75, 2.0] + [2.0] * 6 + [1.5, 1.25]
    df = series(spark, [x * unit for x in shape])
    signals = [r.signal for r in strategy.crossover_signal(df, 2, 5).orderBy("date").collect()]
    expected = []
    for i in range(len(shape)):
        short, long = shape[max(0, i - 1):i + 1], shape[max(0, i - 4):i + 1]
        expected.append(int(i >= 4 and sum(short) / 2 > sum(long) / 5))
    assert signals == expected and 0 < sum(signals) < len(signals)
    rsi = [r.rsi for r in indicators.rsi_simple(df, 4).orderBy("date").collect()]
    assert rsi[5] is None and rsi[8] == 100.0 and rsi[-1] == 0.0


def test_an_rsi_of_exactly_75_is_exact(spark):
    closes = [0.1, 0.4, 0.3]  # in floats the gain is not three times the loss
    assert wilder_rsi_values(np.array(closes), 2)[-1] == 75.0
    assert [r.rsi for r in indicators.rsi_simple(series(spark, closes), 3).orderBy("date").collect()][-1] == 75.0


def test_wilder_rsi_in_floats_equals_exact_integers():
    closes = np.round(np.random.default_rng(1).normal(0, 1, 900).cumsum() + 200, 2)
    closes[300:330] = closes[300]
    np.testing.assert_allclose(wilder_rsi_values(closes), _exact_wilder_rsi(closes, 14), rtol=1e-10)


def test_csv_files_keep_every_symbol(spark, tmp_path):
    symbols = ["^GSPC", "EURUSD=X", "BRK+A", "BRK A", "50%", "AAA.XB"]
    rows = [(s, DAY, 1.0, 2.0, 0.5, float(i), i) for i, s in enumerate(symbols)]
    bars = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume long")
    write_bars_csv(bars, f"{tmp_path}/bars")
    assert sorted(map(tuple, read_bars_csv(spark, f"{tmp_path}/bars").collect())) == sorted(rows)


def test_flat_days_return_plain_zero(spark):
    df = indicators.returns(strategy.crossover_signal(series(spark, [3.0, 2.0, 1.0]), 1, 2))
    found = [r.strat_ret for r in strategy.strategy_returns(df).collect()]
    assert [str(x) for x in found] == ["0.0"] * 3


def test_smoothing_in_blocks_equals_row_by_row():
    chance = np.random.default_rng(2)
    for size in (1, 15, 64, 65, 700):
        close = np.round(50 + chance.normal(0, 1, size).cumsum(), 2)
        average, expected = close[0], []
        for price in close:
            average += 2 / 13 * (price - average)
            expected.append(average)
        assert indicators.ema_values(close, 12) == pytest.approx(expected, rel=1e-12)
    assert set(indicators.ema_values(np.full(200, 12.34), 26)) == {12.34}


def test_prices_far_below_zero_are_no_error(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), -3e6 - i % 4) for i in range(20)], "symbol string, date date, close double")
    found = [r.rsi for r in indicators.rsi_simple(df).orderBy("date").collect()]
    assert found[:13] == [None] * 13 and all(0 < rsi < 100 for rsi in found[13:])


def test_columns_of_a_csv_file_are_found_once_per_file(spark):
    lines = [(1, 0, "Volume,Date,Close,Open,High,Low"), (1, 1, "7.0,2024-02-29,4.5,1,9,.5"), (1, 2, "x,2024-02-29,4.5,1,9,.5"),
             (1, 3, "7,2024-02-30,4.5,1,9,.5"), (1, 4, "7,2024-03-01,,1,9,.5"), (1, 5, "7,2024-03-01,1"), (2, 0, "Date,Open"), (2, 1, "2024-03-01,1")]
    drops = spark.createDataFrame(lines, "load_id long, line_no int, line string").withColumn("loaded_at", F.current_timestamp())
    requests = spark.createDataFrame([(1, " abc "), (2, "d")], "request_id long, ticker string")
    records = csv_records(drops, requests)
    found = {(r.load_id, r.line_no): r for r in records.collect()}
    assert {k: r.reason for k, r in found.items()} == {
        (1, 1): None, (1, 2): "bad_number", (1, 3): "bad_date", (1, 4): "incomplete", (1, 5): "field_count", (2, 1): "missing_column"}
    bar = found[1, 1]
    assert (bar.symbol, str(bar.date), bar.open, bar.high, bar.low, bar.close, bar.adj_close, bar.volume) == (
        "ABC", "2024-02-29", 1.0, 9.0, 0.5, 4.5, None, 7)
    assert records._jdf.queryExecution().optimizedPlan().toString().count("array_position") <= 7
