"""Vectors dealt into shards, each searched by a stream of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Queries answered at once by one task.
QUERY_BLOCK = 1024


def usable(vector: str) -> Column:
    """Whether a vector is there, not zero, and holds finite numbers only."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def deal(vectors: DataFrame, group: list[str], shard_rows: int) -> DataFrame:
    """Spread each group over as many shards as keep them near ``shard_rows``; adds ``shard`` and ``shards``."""
    counts = vectors.groupBy(*group).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    return vectors.join(counts, group).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))


def search_shards(index: DataFrame, queries: DataFrame, group: list[str],
                  build: Callable, answer: Callable, schema: str, numbers: tuple[str, ...] = ()) -> DataFrame:
    """Put every query to every shard of its group.

    ``index`` has the group's columns, ``shard``, ``id`` and ``vector``; ``queries`` has
    ``shards`` in place of ``shard``.  A task reads a shard's vectors, calls
    ``build(ids, vectors)`` once, and then streams the queries past it in blocks through
    ``answer(built, ids, vectors)``, which yields record batches.  So memory holds one shard and
    one block, whatever the number of queries.  Columns named in ``numbers``, without nulls on both
    sides, are handed to both functions after the vectors.
    """
    ask = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    columns = ["id", "vector", *numbers]
    key = F.xxhash64(*group, "shard").alias("key")
    rows = index.select(key, F.lit(0).alias("asks"), *columns).unionByName(ask.select(key, F.lit(1).alias("asks"), *columns))
    rows = rows.repartition("key").sortWithinPartitions("key", "asks", "id")
    return rows.mapInArrow(lambda b: _stream(b, build, answer, numbers), schema)


def _pieces(batches: Iterable[pa.RecordBatch], numbers: tuple[str, ...]) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Runs of rows of one shard and kind."""
    for batch in batches:
        key, asks = batch.column("key").to_numpy(), batch.column("asks").to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (asks[1:] != asks[:-1])) + 1), len(key)]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                part = batch.slice(low, high - low)
                yield int(key[low]), int(asks[low]), [part.column("id").to_numpy(), matrix(part.column("vector")), *(part.column(c).to_numpy() for c in numbers)]


def _stream(batches, build, answer, numbers):
    now, parts, built = None, [], None
    for key, asks, columns in _pieces(batches, numbers):
        if key != now:
            now, parts, built = key, [], None
        if not asks:
            parts.append(columns)
            continue
        if built is None:
            if not parts:
                continue
            built = build(*(np.concatenate(x) for x in zip(*parts)))
            parts = []
        for low in range(0, len(columns[0]), QUERY_BLOCK):
            yield from answer(built, *(c[low:low + QUERY_BLOCK] for c in columns))
        parts = parts or [()]
