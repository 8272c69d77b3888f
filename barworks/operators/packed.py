"""Whole daily series as single rows: the keys, and an array for each daily column, all in date order.

Several steps need each series whole and in order. Packed once, it is read by all of them without another shuffle or sort. A
daily series is bounded by its trading history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Readers hold a whole row group, so a written table of series has small ones.
WRITE_OPTIONS = {"parquet.block.size": str(16 << 20)}
AT_ONCE = 64  # series whose days are written out together


def is_packed(series: DataFrame) -> bool:
    return isinstance(series.schema["date"].dataType, T.ArrayType)


def pack(values: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """The daily columns of a single series as one row."""
    return {name: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column) for name, column in values.items()}


def each_series(batch: pa.RecordBatch, names: list[str]) -> Iterator[list[np.ndarray]]:
    """For each series of a batch, the named daily columns; a missing number is NaN."""
    columns = [batch[name].flatten().to_numpy(zero_copy_only=False) for name in names]
    starts = batch[names[0]].offsets.to_numpy()
    for start, end in zip(starts - starts[0], starts[1:] - starts[0]):
        yield [column[start:end] for column in columns]


def day_rows(series: DataFrame, flags: Callable[[pa.RecordBatch], Iterable[np.ndarray]] | None = None, names: Iterable[str] = (),
             without: tuple[str, ...] = ()) -> DataFrame:
    """One row per series and day. ``flags`` may add the integer columns ``names``: for each series of a batch an array (name, day).

    The columns ``without`` are there for ``flags`` alone.
    """
    fields = [field for field in series.schema.fields if field.name not in without]
    daily = {field.name for field in fields if isinstance(field.dataType, T.ArrayType)}

    def kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(start, AT_ONCE) for batch in batches for start in range(0, len(batch), AT_ONCE)):
            series_of_day = pa.array(np.repeat(np.arange(len(part)), np.diff(part["date"].offsets.to_numpy())))
            columns = {field.name: part[field.name].flatten() if field.name in daily else part[field.name].take(series_of_day) for field in fields}
            found = np.concatenate(list(flags(part)), axis=1).astype(np.int32) if flags else ()
            yield pa.record_batch(columns | {name: pa.array(row) for name, row in zip(names, found)})

    schema = T.StructType([T.StructField(field.name, field.dataType.elementType) if field.name in daily else field for field in fields]
                          + [T.StructField(name, T.IntegerType()) for name in names])
    return series.mapInArrow(kernel, schema)
