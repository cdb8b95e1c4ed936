"""A training mix that takes set shares of its words from each source.

The documents of a source are dealt into blocks by a hash.  A source's target is met by
whole passes over its blocks, then by some blocks of one more pass, the last of them in part.  These
block quotas are split exactly among the output shards: a tree halves the shards again and again,
and each half gets a multivariate hypergeometric draw from the quotas above it.  So every
shard is a fair sample of the mix, and no block is drawn twice in a pass.  Within a shard the documents
take a random order.  Only sizes of blocks and sources reach the driver, never rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

BLOCKS = 256


def source_targets(sizes: dict[str | None, int], weights: list[float], limit: float = 3.0) -> dict[str | None, float]:
    """Share the sum of all sizes among the sources by weight, none above ``limit`` times its own size.

    Sources follow code point order, null last, and take the weights in turn.  What a full source can't take is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target, open_ = float(sum(sizes.values())), {}, list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > limit * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = float(limit * sizes[s])
            left -= target[s]
            open_.remove(s)
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal the quotas of each source out to ``shards`` rows whose totals differ by one at most."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    total = int(quotas.sum())
    left = rng.multivariate_hypergeometric(quotas, total * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def _plan(blocks, weights, limit, shards, seed):
    """Rows of source, block, size and target of the source, the shard of each draw, and the words to take of a last, partial one."""
    rng = np.random.default_rng(seed)
    held: dict = {}
    for row in blocks:
        held.setdefault(row.source, {})[row.block] = row.held
    sizes = {s: sum(b.values()) for s, b in held.items()}
    targets = source_targets(sizes, weights, limit)
    order = sorted(held, key=lambda s: (s is None, s or ""))
    draws: dict = {}
    for s in order:
        left, draws[s] = targets[s], []
        names = sorted(held[s])
        while left > 0.5 and sizes[s]:
            for b in rng.permutation(names).tolist():
                if left <= 0.5:
                    break
                draws[s].append((b, left if left < held[s][b] else None))
                left -= min(left, held[s][b])
    quotas = split_quotas(np.array([len(draws[s]) for s in order], np.int64), shards, rng) if order else np.zeros((0, 0), int)
    rows = []
    for i, s in enumerate(order):
        at: dict = {b: ([], []) for b in held[s]}
        for (b, part), shard in zip(draws[s], np.repeat(np.arange(len(quotas)), quotas[:, i]).tolist()):
            at[b][part is not None].append((shard, part))
        for b, (full, part) in at.items():
            rows.append((s, b, sizes[s], targets[s], [x for x, _ in full], part[0][0] if part else None, float(part[0][1]) if part else 0.0))
    return rows


def mix_sources(docs: DataFrame, weights: list[float], text: str = "text", source: str = "source", limit: float = 3.0,
                shards: int = 64, seed: int = 1) -> DataFrame:
    """Draw a mix in which each source has its target of words.

    A document's size is its number of words; a null text has none.  Returns one row per input row: ``row`` (its columns as a
    struct), ``size``, ``source_size``, ``target`` and ``shards``, the output shard of each time the mix takes
    the document, so an empty list where it doesn't.  A document is taken ``limit`` times at most, rounded up.  A null source is a
    source.  The result depends on the rows and ``seed`` alone, not on their order; equal rows may swap places.
    There is one small record on the driver for each source and block.
    """
    words = F.coalesce(F.size(F.filter(F.split(F.col(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")), F.lit(0))
    words = F.when(F.col(text).isNull(), F.lit(0)).otherwise(words).cast("long")
    ticket = F.xxhash64(F.struct("*"))
    rows = docs.select(F.col(source).alias("source"), words.alias("size"), ticket.alias("ticket"), F.struct("*").alias("row"))
    rows = rows.withColumn("block", F.pmod("ticket", F.lit(BLOCKS)).cast("int"))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("held")).collect()
    plan = docs.sparkSession.createDataFrame(
        _plan(blocks, weights, limit, shards, seed),
        "source string, block int, source_size long, target double, full array<int>, part int, words double")
    key = F.concat(F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source")), F.lit("/"), "block")
    plan = plan.select(key.alias("key"), "source_size", "target", "full", "part", "words")
    joined = rows.withColumn("key", key).join(F.broadcast(plan), "key")  # sources times BLOCKS rows
    running = Window.partitionBy("key").orderBy("ticket").rowsBetween(Window.unboundedPreceding, 0)
    partly = F.col("part").isNotNull()
    some = joined.where(partly).withColumn("upto", F.sum("size").over(running))
    taken = F.col("upto") - F.col("size") / 2 < F.col("words")
    some = some.withColumn("shards", F.when(taken, F.concat("full", F.array("part"))).otherwise(F.col("full")))
    out = joined.where(~partly).withColumn("shards", F.col("full"))
    columns = ["row", "size", "source_size", "target", "shards"]
    return out.select(*columns).unionByName(some.select(*columns))


def mixed_rows(mix: DataFrame) -> DataFrame:
    """The rows of a mix, repeats included, shard by shard in random order."""
    rows = mix.select("row", F.posexplode("shards").alias("time", "shard"))
    rows = rows.withColumn("order", F.xxhash64("row", "time"))
    return rows.repartition("shard").sortWithinPartitions("shard", "order").select("row.*")


def document_mix(spark, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, [1, 2, 3]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
