"""Connected components of links between integer ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.arrow import batches_of, gather
from sheetwise.session import materialize


def _forest(batches):
    """Links of one task as a star per component, which keeps what they connect."""
    a, b = gather(batches, ["node", "least"])
    if not len(a):
        return
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    rest = root != np.arange(len(nodes))
    yield from batches_of(node=nodes[rest], least=nodes[root[rest]])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked id as ``node`` with the smallest id of its component as ``least``.

    Links are first reduced inside each task.  Then each id passes its smallest
    neighbour to its larger neighbours and to its smaller ones in turn, until
    nothing changes; the number of turns grows with the logarithm of a component's size.
    The smallest id of a component is not listed itself.  Null ends and links of an id to itself are ignored.
    """
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("least"))
    edges = edges.where(F.col("node") != F.col("least"))
    edges = materialize(edges.mapInArrow(_forest, "node long, least long").distinct())
    seen = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("least").alias("node"), F.col("node").alias("least")))
        low = both.groupBy("node").agg(F.min("least").alias("low"))
        low = low.select("node", F.least("node", "low").alias("low"))
        large = both.where("least > node").join(low, "node").select(F.col("least").alias("node"), F.col("low").alias("least")).distinct()
        low = large.groupBy("node").agg(F.min("least").alias("low"))
        small = large.join(low, "node").where("least != low").select(F.col("least").alias("node"), F.col("low").alias("least"))
        edges = materialize(small.unionByName(low.select("node", F.col("low").alias("least"))).distinct())
        now = _summary(edges)
        if now == seen:
            return edges
        seen = now


def _summary(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first()
