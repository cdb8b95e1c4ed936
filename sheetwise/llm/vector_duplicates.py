"""Near-duplicate vectors, found through small-world graphs.

Equal vectors are folded into one first.  The vectors of a label are dealt into shards,
each with a graph of its own, and every vector is put to every shard of its label.  The
beam of all searches is widened while an audit against brute force finds too few of the true
pairs.  Each pair is then verified by its cosine in double precision.

Where even the narrowest beam holds similar vectors only, a vector lies in a dense group.  Its beam is
widened to the whole shard, and what it finds leaves the task as one number and a few ties
that keep the group connected.  So a group of many near copies never becomes a list of all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.arrow import batches_of
from sheetwise.llm.components import connected_components
from sheetwise.llm.small_world import SmallWorld
from sheetwise.llm.vectors import deal, search_shards, usable
from sheetwise.session import materialize

# Queries of each block that are also answered by brute force.
_AUDITED = 32
# Beam width at the start; a vector with as many similar ones in a shard lies in a dense group.
_NARROW = 32
# Rounding of the graph's single precision.
_MARGIN = 1e-4


class _Shard:
    def __init__(self, ids, vectors, copies):
        self.ids, self.copies = ids, copies
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.graph = SmallWorld(self.units)
        self.width = _NARROW
        # For each vector the position of one that it is already tied to.
        self.tied = np.arange(len(ids), dtype=np.int32)


def _similar(shard: _Shard, units: np.ndarray, least: float, recall: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which queries lie in dense groups, and the query and shard positions of the pairs of all others."""
    size = len(shard.ids)
    audit = np.unique(np.linspace(0, len(units) - 1, _AUDITED).astype(int))
    true = units[audit] @ shard.units.T >= least
    while True:
        ids, near = shard.graph.search(units, min(shard.width, size))
        close = near >= least - _MARGIN
        dense = close[:, :_NARROW].all(1) & (size > _NARROW)
        row, col = np.nonzero(close & ~dense[:, None])
        found = ids[row, col]
        hit = np.repeat(dense[audit][:, None], size, 1)
        place = np.minimum(np.searchsorted(audit, row), len(audit) - 1)
        own = audit[place] == row
        hit[place[own], found[own]] = True
        if (hit & true).sum() >= recall * true.sum() or shard.width >= size:
            return dense, row, found
        shard.width *= 2


def _tie(shard: _Shard, close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tie shard vectors that share a query: the tie of each query, and the positions and new ties of vectors whose tie changes."""
    none, before = np.int32(len(shard.ids)), shard.tied
    while True:
        query = np.where(close, shard.tied, none).min(1)
        tied = np.minimum(shard.tied, np.where(close, query[:, None], none).min(0))
        if (tied == shard.tied).all():
            break
        shard.tied = tied
    moved = np.flatnonzero(tied != before)
    return query, moved, tied[moved]


def _answer(shard, ids, vectors, copies, least, recall):
    """Rows of similar vectors ``a`` and ``b``; with ``links``, the number of vectors like ``a`` in the whole shard of ``b`` instead.

    Rows without ``links`` but with ``tie`` say only that both belong to one component.
    """
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dense, a, b = _similar(shard, units, least, recall)
    keep = (np.einsum("nd,nd->n", units[a], shard.units[b]) >= least) & (ids[a] != shard.ids[b])
    yield from _rows(ids[a[keep]], shard.ids[b[keep]], False)
    rows = np.flatnonzero(dense)
    for low in range(0, len(rows), 256):
        part = rows[low:low + 256]
        close = (units[part] @ shard.units.T >= least) & (ids[part][:, None] != shard.ids)
        some = close.any(1)
        part, close = part[some], close[some]
        if len(part):
            yield from _rows(ids[part], np.repeat(shard.ids[:1], len(part)), False, (close @ shard.copies.astype(float)).astype(np.int64))
            query, moved, tied = _tie(shard, close)
            yield from _rows(np.concatenate([ids[part], shard.ids[moved]]), shard.ids[np.concatenate([query, tied])], True)


def _rows(a, b, tie, links=None):
    return batches_of(a=a, b=b, tie=np.full(len(a), tie), links=pa.nulls(len(a), pa.int64()) if links is None else links)


def near_duplicate_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", group: str = "label",
                           least: float = 0.93, shard_rows: int = 8192, recall: float = 0.98) -> DataFrame:
    """Link vectors of one ``group`` whose cosine is at least ``least``.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether that is the row itself).
    Rows with a null group, and vectors that are null, empty, zero or hold a null or non-finite
    number, link with nothing; so do vectors of different lengths.  Ids are distinct integers.
    """
    rows = df.select(F.col(id_column).cast("long").alias("vec"), F.col(vector).alias("vector"), F.col(group).alias("group"))
    good = rows.where(usable("vector") & F.col("group").isNotNull() & F.col("vec").isNotNull())
    good = good.select("vec", "group", "vector", F.size("vector").alias("length"))
    distinct = good.groupBy("group", "length", "vector").agg(F.min("vec").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(distinct)
    dealt = deal(distinct, ["group", "length"], shard_rows)
    found = search_shards(dealt, dealt, ["group", "length"], lambda i, v, c: _Shard(i, v, c),
                          lambda s, i, v, c: _answer(s, i, v, c, least, recall), "a long, b long, tie boolean, links long", ("copies",))
    found = materialize(found)
    parts = connected_components(found.where("links is null"))
    pairs = found.where("links is null and not tie").select("a", "b")
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().withColumn("links", F.lit(None).cast("long"))
    ends = pairs.unionByName(found.where("links is not null").select("a", "b", "links"))
    # What a vector finds in a whole shard already holds the pairs found from the other side.
    linked = ends.join(dealt.select(F.col("id").alias("b"), "shard", "copies"), "b").groupBy("a", "shard").agg(
        F.coalesce(F.max("links"), F.sum("copies")).alias("linked"))
    linked = linked.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    folded = distinct.join(linked, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "group", "length", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least", "id").alias("component_id"))
    out = rows.withColumn("length", F.size("vector")).withColumn("usable", usable("vector"))
    out = out.join(folded.withColumn("usable", F.lit(True)), ["group", "length", "vector", "usable"], "left")
    component = F.coalesce("component_id", "vec")
    return out.select(F.col("vec").alias("id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("vec"), F.lit(True)).alias("kept"))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return near_duplicate_vectors(df).withColumnRenamed("id", "vec_id")
