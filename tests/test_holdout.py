"""The out-of-sample rule strategies on a made-up test slice, against plain Python."""

import datetime as dt
import math

import pytest

from barworks.plans import studies
from tests.test_search import held_returns, made_up_closes, returns_of


def test_rules_run_over_the_whole_slice_and_count_on_evaluation_days(spark):
    closes = made_up_closes()["WALK"]
    rsi = [80.0 if i % 5 == 0 else 60.0 for i in range(len(closes))]
    rows = [("WALK", dt.date(2024, 1, 1) + dt.timedelta(i), close, ret, rsi[i], "test", i + 1)
            for i, (close, ret) in enumerate(zip(closes, returns_of(closes)))]
    split = spark.createDataFrame(rows, "symbol string, date date, close double, ret double, rsi double, split string, rn_in_split int")
    best = spark.createDataFrame([("WALK", 5, 30, 1.0)], "symbol string, short_w int, long_w int, sharpe double")
    daily = {"Ret_BH": returns_of(closes), "Ret_Default": held_returns(closes, 20, 60),
             "Ret_Optimized": held_returns(closes, 5, 30), "Ret_Opt_RSI": held_returns(closes, 5, 30, rsi)}
    expected = {name: math.prod(1 + r for r in series[60:-1]) - 1 for name, series in daily.items()}
    assert len(set(expected.values())) == 4
    found = studies.holdout_rule_study(split, best=best).collect()
    assert {r.strategy: r.total_return for r in found} == pytest.approx(expected)
    assert {(r.days, r.short_w, r.long_w) for r in found} == {(len(closes) - 61, 5, 30)}
