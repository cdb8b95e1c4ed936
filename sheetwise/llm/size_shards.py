"""Shards of near equal size, cut out of one key order at sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours and
usually share a shard.  A sample of keys, drawn in proportion to size, gives the boundaries of
many small ranges; each document finds its range by comparing its key with them.  A range that holds
far more than its share, as one with thousands of copies of one text does, is subdivided by a
hash of the id.  Running sizes within the pieces and a total of each piece then cut the
order into shards, without ever sorting all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetwise.session import materialize

# Ranges: this many groups of this many, so that a key meets two short lists.
_FAN = 32
# Expected sample keys for each range.
_SAMPLES = 64


def _share(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def size_shards(docs: DataFrame, shards: int = 16, text: str = "text", id_column: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Give every document a shard from 0 and a slot within it, gapless from 0.

    A document's size is its text's UTF-8 bytes plus 1; a null text has none.  The sizes of
    shards differ by little more than the largest document or range.  Equal texts share a shard unless they
    fill more than a range.  Returns ``id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``kept``, a struct of the
    columns named in ``keep``, for instance the text where shards are to be written.  Repeated rows and null ids take slots of their own.
    """
    kept = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None).cast("boolean")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(whole) + F.lit(1)).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("key"), kept.alias("kept")))
    total = rows.agg(F.sum("size")).first()[0] or 1

    ranges = _FAN * _FAN
    drawn = rows.where(_share("key", "id", F.lit("sample")) < F.col("size") * (ranges * _SAMPLES / total))
    steps = [k / ranges for k in range(1, ranges)]
    cuts = drawn.agg(F.percentile_approx("key", steps, 10 * ranges)).first()[0] or [0] * (ranges - 1)
    below = lambda bounds: F.size(F.filter(bounds, lambda x: x <= F.col("key")))
    fine = F.array(*[F.lit(c) for c in cuts])
    coarse = F.array(*[F.lit(c) for c in cuts[_FAN - 1::_FAN]])
    rows = rows.withColumn("group", below(coarse))
    rows = rows.withColumn("range", F.col("group") * _FAN + below(F.slice(fine, F.col("group") * _FAN + 1, F.lit(_FAN - 1)))).drop("group")

    full = rows.groupBy("range").agg(F.ceil(F.sum("size") * ranges / total / 2).alias("parts"))  # at most one row per range
    rows = rows.join(F.broadcast(full), "range").withColumn("part", F.floor(_share("id", F.lit("part")) * F.col("parts"))).drop("parts")

    sizes = rows.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("rows"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("size_before"),
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    piece = Window.partitionBy("range", "part").orderBy("key", "id", "text_crc32")
    copies = Window.partitionBy("range", "part", "key")
    placed = rows.withColumn("row", F.row_number().over(piece)).withColumn("upto", F.sum("size").over(piece.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("middle", (F.min(F.col("upto") - F.col("size")).over(copies) + F.max("upto").over(copies)) / 2)
    placed = placed.join(F.broadcast(starts), ["range", "part"])  # at most two rows per range
    shard = F.least(F.floor((F.col("middle") + F.col("size_before")) * shards / total), F.lit(shards - 1)).cast("int")
    placed = materialize(placed.select("id", "size", "text_crc32", shard.alias("shard"), (F.col("row") + F.col("rows_before")).alias("place"), "kept"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"), "kept")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard's kept columns in slot order, below ``folder/shard=N``."""
    rows = sharded.select("shard", "slot", "kept.*")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return size_shards(docs).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
