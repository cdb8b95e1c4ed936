"""Small helpers for functions that take and return Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow import RecordBatch
from pyspark.sql import SparkSession

# Rows in one returned batch; small, so that a task never holds a large copy.
BATCH_ROWS = 50_000


def short_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand at most ``rows`` rows and about 4 MB at a time to Python from now on, as rows with several long texts fill much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def gather(batches: Iterable[RecordBatch], columns: list[str]) -> list[np.ndarray]:
    """The columns of all batches of a task as arrays; the columns hold no nulls."""
    parts = [[b.column(c).to_numpy(zero_copy_only=False) for c in columns] for b in batches if b.num_rows]
    if not parts:
        return [np.zeros(0, np.int64) for _ in columns]
    return [np.concatenate(x) for x in zip(*parts)]


def batches_of(**columns):
    """Record batches of equally long arrays, cut to a bounded size."""
    size = len(next(iter(columns.values())))
    for low in range(0, size, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([v[low:low + BATCH_ROWS] if isinstance(v, pa.Array) else pa.array(v[low:low + BATCH_ROWS]) for v in columns.values()], list(columns))


def runs(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys in sorted arrays, and the length of the arrays at the end."""
    size = len(keys[0])
    if not size:
        return np.zeros(1, np.int64)
    new = np.zeros(size, bool)
    new[0] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), size)


def binary_groups(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct keys, and for each the bytes of its rows of ``values``."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], np.ascontiguousarray(values[order])
    cuts = runs(keys)
    width = values.dtype.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.py_buffer((cuts * width).astype(np.int32).tobytes())
    data = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(values.tobytes())])
    return keys[cuts[:-1]], data
