"""Crossovers of one series in NumPy, against exact fractions."""

from fractions import Fraction

import numpy as np
import pytest

from barworks.operators import crossovers

PAIRS = [(1, 2), (2, 3), (2, 5)]


def by_fractions(close, short_w, long_w):
    prices = [Fraction(repr(x)) for x in close]
    means = [[sum(prices[i + 1 - n:i + 1]) / n for n in (short_w, long_w)] if i + 1 >= long_w else [0, 0] for i in range(len(prices))]
    return [short > long for short, long in means]


@pytest.mark.parametrize("close", [
    [0.1, 0.2, 0.3, 0.2, 0.2, 0.2, 0.2, 0.2, 0.7], [62.26, 62.26, 62.26, 62.27, 62.25, 62.26],
    [1 / 3, 2 / 3, 1 / 7, 1 / 3, 1e-5], [1e200, 1e200, 3e200, 1.0, 2e200], [-1.5, -2.5, -0.5, 0.0, 4.0, -3.0], [5.0]])
def test_averages_compare_exactly(close):
    found = crossovers.above(np.array(close), *(np.array(side) for side in zip(*PAIRS)))
    assert found.tolist() == [by_fractions(close, *pair) for pair in PAIRS]


def test_positions_follow_a_day_later():
    assert crossovers.day_before(np.array([[True, False, True]])).tolist() == [[False, True, False]]
