"""Backtest requests and yearly re-tuned rules on made-up bars."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from barworks.operators import requests, search
from barworks.operators.indicators import features
from barworks.operators.dataset import time_split
from barworks.plans import walk_forward
from tests.test_search import held_returns, wilder_rsi

SCHEMA = ("request_id long, symbol string, profile string, short_w int, long_w int, use_rsi boolean, "
          "start_date date, as_of date")


def made_up_bars(days: int, first: dt.date, seed: int) -> list[tuple]:
    chance, cents, rows = random.Random(seed), 10_000, []
    for i in range(days):
        cents = max(100, cents + chance.randint(-300, 310))
        rows.append(("AAA", first + dt.timedelta(i), cents / 100))
    return rows


def geometric(r: list[float]) -> float:
    return (math.prod(1 + x for x in r) ** (252 / len(r)) - 1) / (statistics.stdev(r) * math.sqrt(252))


def test_requests_equal_plain_python(spark):
    rows = made_up_bars(400, dt.date(2024, 1, 1), 4)
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    start, as_of = dt.date(2024, 2, 1), dt.date(2024, 3, 1) + dt.timedelta(1825)
    asked = [(1, " aaa", "full_sample", 3, 10, True, None, as_of), (2, "AAA", "full_sample", 7, 11, False, None, as_of),
             (3, "AAA", "holdout", 2, 5, False, start, None), (4, "AAA", "holdout", 3, 9, True, start, None),
             (5, "AAA", "holdout", 3, 9, True, dt.date(2030, 1, 1), None), (6, "AAA", "full_sample", 5, 5, True, None, as_of),
             (7, "BBB", "holdout", 3, 9, None, start, None), (8, "AAA", "full_sample", 500, 900, False, None, as_of)]
    asked = spark.createDataFrame(asked, SCHEMA)
    rejects = requests.request_rejects(asked, bars)
    assert {tuple(r) for r in rejects.collect()} == {(6, "bad_windows"), (7, "unknown_symbol")}
    found = {r.request_id: r for r in requests.run_requests(asked, rejects, bars).collect()}

    closes = [c for _, day, c in rows if day >= dt.date(2024, 3, 1)]
    expected = {1: geometric(held_returns(closes, 3, 10, wilder_rsi(closes))), 2: geometric(held_returns(closes, 7, 11))}
    test = time_split(features(bars, "2024-02-01")).where("split = 'test'").orderBy("date").collect()
    for number, short_w, long_w, rsi in [(3, 2, 5, None), (4, 3, 9, [r.rsi for r in test])]:
        held = held_returns([r.close for r in test], short_w, long_w, rsi)
        expected[number] = statistics.mean(held) / statistics.stdev(held) * math.sqrt(252)
    assert {n: found[n].sharpe for n in expected} == pytest.approx(expected, abs=5.1e-5)
    assert set(found) == {1, 2, 3, 4, 5, 8} and found[1].symbol == "AAA"
    assert [found[n].days for n in (1, 3, 5, 8)] == [len(closes), len(test), 0, len(closes)]
    assert found[5].sharpe is None and found[8].sharpe is None


def test_each_year_trades_the_pair_of_the_years_before(spark):
    rows = made_up_bars(900, dt.date(2022, 6, 1), 9)
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    series = walk_forward.yearly_series(bars)
    pairs = walk_forward.yearly_pairs(series)
    results = {r.year: r for r in walk_forward.yearly_results(walk_forward.traded_days(series, pairs)).collect()}
    assert set(results) == {2023, 2024}
    for year, row in results.items():
        past = bars.where(F.year("date") < year)
        best = search.best_params_full_sample(search.grid_search_full_sample(past, f"{year - 1}-12-31")).first()
        assert (row.short_w, row.long_w, row.train_sharpe) == tuple(best)[1:]
        closes = [c for _, day, c in rows if day.year <= year]
        days = sum(day.year == year for _, day, _ in rows)
        held = held_returns(closes, row.short_w, row.long_w, wilder_rsi(closes))[-days:]
        assert row.days == days and row.total_return == pytest.approx(math.prod(1 + r for r in held) - 1)
        assert row.benchmark_return == pytest.approx(closes[-1] / closes[-days - 1] - 1)


def test_yearly_rules_store_each_bar_once(spark):
    bars = spark.createDataFrame(made_up_bars(900, dt.date(2022, 6, 1), 9), "symbol string, date date, close double")
    assert walk_forward.yearly_series(bars).count() == 900


def test_searches_up_to_several_days_equal_one_search_each(spark):
    bars = spark.createDataFrame(made_up_bars(700, dt.date(2023, 3, 1), 4), "symbol string, date date, close double")
    ends = {"last": F.lit("2024-12-31").cast("date"), "earlier": F.lit("2023-12-31").cast("date")}
    found = search.searches_by_end(bars, ends)
    for name, seen in {"last": bars, "earlier": bars.where("date <= '2023-12-31'")}.items():
        alone = search.grid_search_full_sample(seen, ends[name])
        assert sorted(found.where(F.col("search") == name).drop("search").collect()) == sorted(alone.collect()) != []


def test_plateau_and_comparison_of_searches(spark):
    schema = "symbol string, short_w int, long_w int, sharpe double"
    scores = spark.createDataFrame([("A", 5, 30, 3.0), ("A", 20, 60, 2.0), ("A", 25, 60, 2.5), ("A", 20, 70, 2.4), ("A", 10, 40, -1.0),
                                    ("B", 5, 50, 1.0), ("B", 40, 90, 1.0)], schema)
    best = search.best_params_full_sample(scores)
    found = {tuple(r) for r in search.parameter_plateau(scores, best).collect()}
    assert found == {("A", 20, 60, 2.3, 3, 2.0, False), ("B", 5, 50, 1.0, 1, 1.0, True)}
    earlier = spark.createDataFrame([("A", 5, 30, 0.5), ("A", 20, 60, 0.7)], schema)
    assert {tuple(r) for r in search.compare_searches(scores, earlier).collect()} == {
        ("A", 5, 30, 3.0, 20, 60, 0.7, 0.5), ("B", 5, 50, 1.0, None, None, None, None)}
