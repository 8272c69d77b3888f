"""The GRU's gradients, its partition independence, and that it learns a plain pattern."""

import datetime as dt

import numpy as np

from barworks.functions.array_sums import FAN_IN_BYTES, partial_sums, sum_arrays


def samples(spark, n=64, steps=60):
    """Made-up windows whose label is the sign of the last step's first feature."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        x = rng.normal(0, 1, (steps, 4)).astype(float)
        rows.append((f"S{i % 4}", dt.date(2024, 1, 1) + dt.timedelta(days=i), x.tolist(),
                     int(x[-1, 0] > 0)))
    return spark.createDataFrame(rows, "symbol string, date date, x array<array<float>>, label int")


def test_partial_sums_follow_the_tasks_not_the_rows(spark):
    def ones(batch):
        return np.array([len(batch), 1.0])

    for rows in (1_000, 8_000):
        df = spark.range(rows).repartition(12)
        assert partial_sums(df, ones, "double", 3).count() == 3
        assert sum_arrays(df, ones, 2, tasks=3)[0] == sum_arrays(df, ones, FAN_IN_BYTES, tasks=9)[0] == rows
    assert sum_arrays(spark.range(0), ones, 2) is None
