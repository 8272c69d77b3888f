"""Scaled model inputs, their labels and the slices they come from, on series worked out by hand."""

import datetime as dt
import statistics

import pytest

from barworks.operators import dataset

FIRST_DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def split_rows(spark):
    """Twenty made-up days: 16 for training, 4 for testing. The last feature never changes."""
    rows = [("A", FIRST_DAY + dt.timedelta(days=i), float(i % 3), float(i), float(i * i), -float(i), 7.0) for i in range(20)]
    names = ["symbol", "date", "close", "f0", "f1", "f2", "f3"]
    df = spark.createDataFrame(rows, names).toDF("symbol", "date", "close", *dataset.MODEL_FEATURES)
    return dataset.time_split(df)


def test_scaler_sees_training_rows_only(split_rows):
    found = {r.feature: (r["mean"], r.sd) for r in dataset.fit_scaler(split_rows).collect()}
    values = [range(16), [i * i for i in range(16)], [-i for i in range(16)]]
    for name, v in zip(dataset.MODEL_FEATURES, values):
        assert found[name] == pytest.approx((statistics.mean(v), statistics.pstdev(v)))
    assert found[dataset.MODEL_FEATURES[3]] == (7.0, 1.0)


def test_sequences_hold_the_rows_before_and_never_cross_the_split(split_rows):
    scaled = dataset.apply_scaler(split_rows, dataset.fit_scaler(split_rows))
    out = dataset.sequences(scaled, dataset.direction_labels(split_rows), length=2).collect()
    # Rows 3 to m - 1 of each slice: days 2 to 14 of training, and day 18 of the test slice.
    days = {(r.date - FIRST_DAY).days: r for r in out}
    assert sorted(days) == [*range(2, 15), 18] and len(out) == 14
    mean, sd = statistics.mean(range(16)), statistics.pstdev(range(16))
    for day, r in days.items():
        assert r.split == ("train" if day < 16 else "test")
        assert [step[0] for step in r.x] == pytest.approx([(day - 2 - mean) / sd, (day - 1 - mean) / sd], rel=1e-5)
        assert [step[3] for step in r.x] == [0.0, 0.0]
        assert r.label == int((day + 1) % 3 > day % 3)


def test_windows_are_cut_from_blocks_and_not_gathered_row_by_row(split_rows, capsys):
    labelled = dataset.apply_scaler(dataset.direction_labels(split_rows), dataset.fit_scaler(split_rows))
    dataset.sequences(labelled).explain()
    plan = capsys.readouterr().out
    assert "collect_list" in plan and "specifiedwindowframe(RowFrame, -60, -1)" not in plan


def test_windows_cross_blocks(spark):
    """A made-up slice of 600 rows, more than two blocks."""
    rows = [("A", "train", FIRST_DAY + dt.timedelta(days=i), i % 2, *[float(i)] * 4) for i in range(600)]
    scaled = spark.createDataFrame(rows, ["symbol", "split", "date", "label", *[f"z_{c}" for c in dataset.MODEL_FEATURES]])
    found = {(r.date - FIRST_DAY).days: r for r in dataset.sequences(scaled).collect()}
    assert sorted(found) == list(range(60, 599))
    assert all(r.x == [[float(i)] * 4 for i in range(day - 60, day)] and r.label == day % 2 for day, r in found.items())
