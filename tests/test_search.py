"""Both grid searches against plain Python, the choice of the best pair, and the score matrix."""

import datetime as dt
import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from barworks.operators import search

FIRST_DAY = dt.date(2024, 1, 1)


def made_up_closes() -> dict[str, list[float]]:
    """A random walk in cents, a climb that is overbought throughout, and a price that never moves."""
    chance, walk = random.Random(5), [10_000]
    for _ in range(159):
        walk.append(max(100, walk[-1] + chance.randint(-300, 310)))
    return {"WALK": [c / 100 for c in walk], "CLIMB": [100.0 + i for i in range(120)], "FLAT": [50.0] * 120}


def returns_of(closes: list[float]) -> list[float]:
    return [0.0] + [b / a - 1 for a, b in zip(closes, closes[1:])]


def wilder_rsi(closes: list[float], period: int = 14) -> list[float | None]:
    ticks = [round(c * 100) for c in closes]
    changes = [b - a for a, b in zip(ticks, ticks[1:])]
    up = sum(max(c, 0) for c in changes[:period]) / period
    down = sum(max(-c, 0) for c in changes[:period]) / period
    out = [None] * period
    for i in range(period, len(closes)):
        if i > period:
            up = (up * (period - 1) + max(changes[i - 1], 0)) / period
            down = (down * (period - 1) + max(-changes[i - 1], 0)) / period
        out.append(100 * up / (up + down) if up + down else None)
    return out


def held_returns(closes: list[float], short_w: int, long_w: int, rsi: list | None = None) -> list[float]:
    """Each day's return where the day before ended with the short mean above the long one."""
    ticks, out = [round(c * 100) for c in closes], [0.0]
    for i, ret in enumerate(returns_of(closes)[1:], 1):
        above = i >= long_w and Fraction(sum(ticks[i - short_w:i]), short_w) > Fraction(sum(ticks[i - long_w:i]), long_w)
        if rsi is not None:
            above = above and rsi[i - 1] is not None and rsi[i - 1] < 75
        out.append(ret if above else 0.0)
    return out


@pytest.fixture(scope="module")
def bars(spark):
    rows = [(symbol, FIRST_DAY + dt.timedelta(days=i), close, ret)
            for symbol, closes in made_up_closes().items()
            for i, (close, ret) in enumerate(zip(closes, returns_of(closes)))]
    return spark.createDataFrame(rows, "symbol string, date date, close double, ret double")


def found_scores(df) -> dict:
    return {(r.symbol, r.short_w, r.long_w): r.sharpe for r in df.collect()}


def test_training_slice_scores_equal_plain_python(spark, bars):
    cut = FIRST_DAY + dt.timedelta(days=130)
    split = bars.withColumn("split", F.when(F.col("date") < F.lit(cut), "train").otherwise("test"))
    expected = {}
    for symbol, closes in made_up_closes().items():
        for pair in search.grid_pairs():
            r = held_returns(closes[:130], *pair)
            sd = statistics.stdev(r)
            expected[(symbol, *pair)] = statistics.mean(r) / sd * math.sqrt(252) if sd else 0.0
    scores = search.grid_search_holdout(split)
    assert found_scores(scores) == pytest.approx(expected, abs=1e-9)
    best = {r.symbol: (r.short_w, r.long_w) for r in search.best_params_holdout(scores).collect()}
    order = sorted(search.grid_pairs(), key=lambda p: (-round(expected[("WALK", *p)], 9), *p))
    assert best["WALK"] == order[0] and best["FLAT"] == (5, 30)


def test_look_back_scores_equal_plain_python(bars):
    expected = {}
    for symbol, closes in made_up_closes().items():
        rsi = wilder_rsi(closes)
        for pair in search.grid_pairs():
            r = held_returns(closes, *pair, rsi)
            if any(r):
                growth = math.prod(1 + x for x in r) ** (252 / len(r)) - 1
                expected[(symbol, *pair)] = growth / (statistics.stdev(r) * math.sqrt(252))
    scores = search.grid_search_full_sample(bars, "2025-12-31")
    assert {symbol for symbol, _, _ in expected} == {"WALK"}  # the climb is overbought, the flat price never crosses
    assert found_scores(scores) == pytest.approx(expected, abs=5.1e-5)


def test_ties_and_missing_scores(spark):
    rows = [("A", 10, 40, 1.5), ("A", 5, 50, 1.5), ("A", 15, 40, 1.5), ("A", 5, 30, None), ("B", 5, 30, None)]
    scores = spark.createDataFrame(rows, "symbol string, short_w int, long_w int, sharpe double")
    assert [tuple(r) for r in search.best_params_full_sample(scores).collect()] == [("A", 10, 40, 1.5)]
    assert {tuple(r) for r in search.best_params_holdout(scores).collect()} == {("A", 5, 50, 1.5), ("B", 20, 60, None)}


def test_score_matrix_has_every_short_window_and_melts_back(spark):
    rows = [("A", 10, 40, 1.5), ("A", 5, 100, -0.25), ("B", 40, 50, 0.0)]
    scores = spark.createDataFrame(rows, "symbol string, short_w int, long_w int, sharpe double")
    matrix = search.score_matrix(scores)
    assert matrix.columns == ["symbol", "short_w", *[f"l{n}" for n in range(30, 101, 10)]]
    cells = {(r.symbol, r.short_w): r for r in matrix.collect()}
    assert set(cells) == {(s, w) for s in "AB" for w in range(5, 41, 5)}
    assert cells["A", 10].l40 == 1.5 and cells["A", 5].l100 == -0.25 and cells["A", 10].l50 is None
    assert sorted(tuple(r) for r in search.melt_scores(matrix).collect()) == sorted(rows)


def test_searches_make_no_row_per_day_and_pair(bars, capsys):
    search.score_series(bars.withColumn("rsi", F.lit(50.0))).explain()
    search.grid_search_holdout(bars.withColumn("split", F.lit("train"))).explain()
    plans = capsys.readouterr().out
    assert plans.count("FlatMapGroupsInArrow") == 2 and "Generate" not in plans
