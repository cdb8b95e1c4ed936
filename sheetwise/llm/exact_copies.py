"""Groups of equal documents, found by their bytes alone.

Texts are told apart like keys in a radix sort that begins at the first byte.  Each task first groups the texts it
reads, so a text with very many copies goes on once for each block of rows.  Then all texts are split by their
first bytes; where the texts behind one beginning are too many for a task, they are split by further bytes, and again.
What lies behind one beginning meets in one task, which goes on splitting by successive bytes
until a group holds a single text or its texts have ended.  No digest decides what is equal.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.arrow import short_batches
from sheetwise.session import checkpoint_root

# Bytes of the first split; each further one looks at four times as many.
_HEAD = 16
_BLOCK_BYTES = 32 << 20


def equal_groups(texts: list[bytes]) -> list[list[int]]:
    """Positions of equal texts together, in the order of their first ones; split by successive bytes, ever more at a time."""
    done, open_ = [], [(0, _HEAD, list(range(len(texts))))]
    while open_:
        at, width, members = open_.pop()
        parts: dict[bytes, list[int]] = {}
        for i in members:
            parts.setdefault(texts[i][at:at + width], []).append(i)
        for chunk, part in parts.items():
            if len(part) == 1 or len(chunk) < width:  # alone, or ended
                done.append(part)
            else:
                open_.append((at + width, 2 * width, part))
    return sorted(done)


def _blocks(batches):
    """Columns ``at``, ``id`` and ``text`` of a task in blocks of bounded size, and the type of the ids."""
    held, parts = 0, []
    for batch in batches:
        parts.append(batch)
        held += batch.nbytes + 100 * batch.num_rows
        if held >= _BLOCK_BYTES:
            yield parts
            held, parts = 0, []
    if parts:
        yield parts


def _largest(members, ids: list, rows: list) -> int:
    """The member with the largest id, of several the last row; a null id is below any other."""
    return max(members, key=lambda i: (ids[i] is not None, 0 if ids[i] is None else ids[i], rows[i]))


def _local(batches, lower: bool):
    """One row per document; the first of equal ones in a block also carries the text for all of them."""
    for block in _blocks(batches):
        kind = block[0].schema.field("id").type
        rows, ids, texts = (sum((b.column(c).to_pylist() for b in block), []) for c in ("at", "id", "text"))
        texts = [(t or b"").lower() if lower else t or b"" for t in texts]
        head, best, held = [0] * len(rows), [None] * len(rows), [0] * len(rows)
        for members in equal_groups(texts):
            for i in members:
                head[i] = rows[members[0]]
            best[members[0]], held[members[0]] = _largest(members, ids, rows), len(members)
        for low in range(0, len(rows), 2000):
            part = range(low, min(low + 2000, len(rows)))
            own = [texts[i] if held[i] else None for i in part]
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[low:low + 2000], pa.int64()), pa.array(ids[low:low + 2000], kind), pa.array(head[low:low + 2000], pa.int64()),
                pa.array(held[low:low + 2000], pa.int64()),
                pa.array([None if best[i] is None else rows[best[i]] for i in part], pa.int64()),
                pa.array([None if best[i] is None else ids[best[i]] for i in part], kind),
                pa.array([None if t is None else t[:_HEAD] for t in own], pa.binary()),
                pa.array([None if t is None else len(t) for t in own], pa.int64()), pa.array(own, pa.binary())],
                ["at", "id", "head", "held", "best", "best_id", "start", "bytes", "text"])


def _merged(found: list[tuple]) -> list[tuple]:
    """One entry for each different text: its heads, the number of its rows, and the row that stays with its id."""
    out = []
    for members in equal_groups([f[0] for f in found]):
        if len(members) > 1:
            same = [found[i] for i in members]
            top = same[_largest(range(len(same)), [f[4] for f in same], [f[3] for f in same])]
            out.append((top[0], sum((f[1] for f in same), []), sum(f[2] for f in same), top[3], top[4]))
        else:
            out.append(found[members[0]])
    return out


def _meet(batches):
    """What all heads of equal texts share.  Rows come sorted by their beginning, so only texts behind one beginning are held at a time."""
    now, found, held, most = None, [], 0, _BLOCK_BYTES
    out, kind = [], None
    for batch in batches:
        kind = batch.schema.field("best_id").type
        for start, text, head, rows, best, best_id in zip(*(batch.column(c).to_pylist() for c in ("start", "text", "head", "held", "best", "best_id"))):
            if start != now:
                out += _rows(found)
                now, found, held, most = start, [], 0, _BLOCK_BYTES
            found.append((text, [head], rows, best, best_id))
            held += len(text)
            if held > most:  # many heads of the same texts; each text is needed once
                found = _merged(found)
                held = sum(len(f[0]) for f in found)
                most = max(_BLOCK_BYTES, 2 * held)
        if len(out) >= 2000:
            yield from _batches(out, kind)
            out = []
    yield from _batches(out + _rows(found), kind)


def _rows(found: list[tuple]) -> list[tuple]:
    out = []
    for text, heads, rows, best, best_id in _merged(found):
        digest = hashlib.sha256(text).hexdigest()
        out += [(head, best, best_id, rows, digest) for head in heads]
    return out


def _batches(rows: list[tuple], kind):
    for low in range(0, len(rows), 10_000):
        head, keep, keep_id, size, digest = zip(*rows[low:low + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(head, pa.int64()), pa.array(keep, pa.int64()), pa.array(keep_id, kind), pa.array(size, pa.int64()),
                                          pa.array(digest)], ["head", "keep", "keep_id", "group_size", "text_sha256"])


def exact_copies(docs: DataFrame, text: str = "text", id_column: str = "doc_id", lower: bool = True, task_bytes: int = 64 << 20) -> DataFrame:
    """Group documents with equal texts; of each group the row with the largest id stays.

    ``lower`` makes A-Z equal to a-z.  Beginnings with more than ``task_bytes`` of text behind them are split further.  Returns one row per document: ``id``,
    ``keep_id`` (the id of the row that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text as compared).
    A null text counts as empty.  Of rows that share the largest id one stays; a row without an id stays
    only where no other has one.
    """
    spark = docs.sparkSession
    short_batches(spark)
    folder = f"{checkpoint_root(spark)}/copies-{uuid.uuid4().hex}"
    rows = docs.select(F.monotonically_increasing_id().alias("at"), F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = f"at long, id {kind}, head long, held long, best long, best_id {kind}, start binary, bytes long, text binary"
    rows.mapInArrow(lambda b: _local(b, lower), schema).write.parquet(folder)
    rows = spark.read.schema(schema).parquet(folder)

    texts, width = rows.where("held > 0"), _HEAD
    while True:
        full = texts.where(F.length("start") == width).groupBy("start").agg(F.sum("bytes").alias("behind"), F.max("bytes").alias("longest"))
        full = full.where((F.col("behind") > task_bytes) & (F.col("longest") > width)).select("start", F.lit(True).alias("full"))
        if full.isEmpty():
            break
        width *= 4
        longer = F.when(F.col("full"), F.substring("text", 1, width)).otherwise(F.col("start"))
        texts = texts.join(full, "start", "left").withColumn("start", longer).drop("full")  # full has a row for each task_bytes of text at most

    met = texts.select("start", "text", "head", "held", "best", "best_id").repartition("start").sortWithinPartitions("start")
    met = met.mapInArrow(_meet, f"head long, keep long, keep_id {kind}, group_size long, text_sha256 string")
    return rows.select("at", "id", "head").join(met, "head").select(
        "id", "keep_id", "group_size", (F.col("at") == F.col("keep")).alias("kept"), "text_sha256")


def document_copies(spark, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text, whatever the case of A-Z."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return exact_copies(docs).withColumnRenamed("id", "doc_id")
