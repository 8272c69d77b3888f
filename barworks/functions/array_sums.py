"""Sums of arrays over a whole table, one partial sum per core instead of one per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FAN_IN_BYTES = 64 << 20  # partial sums that meet in one place, the driver included


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sum of all arrays of a partition."""
    total = None
    for batch in batches:
        for row in batch["total"]:
            values = row.values.to_numpy()
            total = values.copy() if total is None else np.add(total, values, out=total)
    if total is not None:
        yield pa.record_batch({"total": pa.array([total])})


def partial_sums(df: DataFrame, arrays: Callable[[pa.RecordBatch], np.ndarray | None], kind: str, tasks: int) -> DataFrame:
    """At most ``tasks`` rows with the sums of ``arrays(batch)`` over shares of ``df``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = arrays(batch) if batch.num_rows else None
            if values is not None:
                total = values.copy() if total is None else np.add(total, values, out=total)
        if total is not None:
            yield pa.record_batch({"total": pa.array([total])})

    return df.coalesce(tasks).mapInArrow(run, f"total array<{kind}>")


def sum_arrays(df: DataFrame, arrays: Callable[[pa.RecordBatch], np.ndarray | None], size: int,
               kind: str = "double", tasks: int | None = None) -> np.ndarray | None:
    """The sum of ``arrays(batch)`` over all Arrow batches of ``df``; None if there are none.

    ``arrays`` gives an array of ``size`` numbers of SQL type ``kind`` (double or bigint), or None.
    Each of ``tasks`` tasks (as many as there are cores by default) streams its share of the rows
    into one sum, so what is shuffled or sent to the driver follows the cluster, not the table.
    """
    tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    parts = partial_sums(df, arrays, kind, tasks)
    fan_in = min(64, max(2, FAN_IN_BYTES // (8 * size + 1)))
    while tasks > fan_in:
        tasks = -(-tasks // fan_in)
        parts = parts.repartition(tasks).mapInArrow(_add_up, f"total array<{kind}>")
    found = [row.values.to_numpy() for row in parts.toArrow()["total"]]
    return np.sum(found, axis=0) if found else None
