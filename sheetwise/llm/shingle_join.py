"""Documents grouped by the Jaccard similarity of their word shingles.

Two documents link when their sets of distinct shingles overlap enough.  Shingles are
put in one order for all documents, rare ones before frequent ones.  Similar sets share
some of their first shingles, so only a prefix of each set is indexed:

- a rare shingle is indexed alone;
- frequent ones, such as those of a passage that thousands of documents hold, say little
  alone.  They are dealt into classes, the prefix is extended by one shingle for each
  class, and pairs of one class are indexed.  Similar sets still share at least one such pair.

Shingles count as frequent by a table of counters over all documents.  Its size is fixed,
and a wrong guess costs time but loses no link.

Within an index entry every set is first held against the one with the fewest rare shingles.
That settles groups of many near copies with one comparison each.  Afterwards only sets
that are still in different components are compared, so no link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.arrow import batches_of, gather, runs, short_batches
from sheetwise.llm.components import connected_components
from sheetwise.llm.words import find_words, mix, sequence_hashes, text_chunks
from sheetwise.session import materialize

_CELLS = 1 << 19
_BLOCKS = 64
# Bits that mark the documents whose texts are needed; a document marked by chance costs time only.
_MARKS = 1 << 24
# Classes in which the shingles of a set are counted, to bound how many two sets can share.
_CLASSES = 128
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _shingles(offsets, data, width):
    """Text index and 63-bit hash of every shingle; texts with fewer words are one shingle."""
    words = find_words(offsets, data)
    hashes, first = words.hashes(lower=True), words.first
    parts = []
    for size in range(1, width + 1):
        at, found = sequence_hashes(hashes, first, size)
        text = np.searchsorted(first, at, "right") - 1
        if size < width:
            pick = np.diff(first)[text] == size
            text, found = text[pick], found[pick]
        parts.append((text, found))
    text, found = (np.concatenate(x) for x in zip(*parts))
    return text, found >> np.uint64(1)


def _sets(offsets, data, width, frequent=None):
    """Distinct shingles by text, rare ones first, with the bounds of each text's part."""
    text, token = _shingles(offsets, data, width)
    key = token.copy()
    if frequent is not None:
        key |= frequent[(token & np.uint64(_CELLS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    order = np.argsort(key)
    small = text.astype(np.uint16) if len(offsets) < 1 << 16 else text
    order = order[np.argsort(small[order], kind="stable")]
    text, key = text[order], key[order]
    cuts = runs(text, key)[:-1]
    text, key = text[cuts], key[cuts]
    return text, key, np.searchsorted(text, np.arange(len(offsets)))


def _set_ids(token, first):
    """One hash for each set; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(token), dtype=np.uint64)])
    size = np.diff(first).astype(np.uint64)
    return np.where(size > 0, mix(sums[first[1:]] - sums[first[:-1]] + size), np.uint64(0)).view(np.int64)


def _count(batches, width):
    """Counters of the shingles of a task's documents, in blocks."""
    cells = np.zeros(_CELLS, np.int64)
    for batch in batches:
        for _, offsets, data in text_chunks(batch):
            _, token, _ = _sets(offsets, data, width)
            cells += np.bincount((token & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS)
    if cells.any():
        small = cells.astype(np.int32 if cells.max() < 2**31 else np.int64)
        rows = [x.astype(np.int64).tobytes() if small.dtype == np.int64 else x.tobytes() for x in small.reshape(_BLOCKS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BLOCKS)), pa.array([small.itemsize] * _BLOCKS, pa.int64()), pa.array(rows, pa.binary())],
                                         ["block", "width", "counts"])


def _sum_blocks(batches):
    """Counters of a task's blocks added up."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, width, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "width", "counts"))):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, f"i{width}").astype(np.int64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([8] * len(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                         ["block", "width", "counts"])


def frequent_cells(docs: DataFrame, width: int) -> np.ndarray:
    """Which counters hold a frequent shingle: well above what evenly spread rare ones would give."""
    schema = "block long, width long, counts binary"
    blocks = docs.select("text").mapInArrow(lambda b: _count(b, width), schema).repartition("block").mapInArrow(_sum_blocks, schema)
    cells = np.zeros(_CELLS, np.int64)
    for row in blocks.collect():
        cells[row.block * (_CELLS // _BLOCKS):(row.block + 1) * (_CELLS // _BLOCKS)] = np.frombuffer(row.counts, np.int64)
    mean = cells.mean()
    return cells > mean + 8 * np.sqrt(mean) + 16


def _pairs_of_classes(token, need, size, percent):
    """Index keys of frequent shingles: pairs within classes, enough that ``need`` lost shingles can't break all."""
    level = int(size).bit_length() - 1
    levels = [level] + [level - 1] * (level > 0 and -(-size * percent // 100) < 1 << level)
    out = []
    for level in levels:
        classes = 1 << max(0, level - 4)
        kind = token & np.uint64(classes - 1)
        counted = np.ones(len(token), np.int64)
        counted[np.unique(kind, return_index=True)[1]] = 0
        enough = np.cumsum(counted)
        upto = int(np.searchsorted(enough, need)) + 1
        salt = np.uint64((level + 1) * int(_MIX) % 2**64)
        if upto > len(token):
            out.append(mix(token[:need] * _MIX + salt))
        order = np.argsort(kind[:upto], kind="stable")
        part, kind = token[:upto][order], kind[:upto][order]
        for step in range(1, len(part)):
            same = kind[step:] == kind[:-step]
            if not same.any():
                break
            out.append(mix((part[:-step][same] * _MIX ^ part[step:][same]) + salt))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def _profiles(text, token, texts):
    """For each text the number of its shingles in each class, as bytes of 32-bit numbers."""
    kind = text * _CLASSES + (mix(token) & np.uint64(_CLASSES - 1)).astype(np.int64)
    return [row.tobytes() for row in np.bincount(kind, minlength=texts * _CLASSES).astype(np.int32).reshape(texts, -1)]


def _can_link(batches, percent):
    """Pairs that may share enough shingles: no more in a class than the set with fewer of them has there."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32).reshape(-1, _CLASSES).astype(np.int64) for c in ("profile_a", "profile_b"))
        shared = np.minimum(a, b).sum(1)
        keep = shared * (100 + percent) >= (a.sum(1) + b.sum(1)) * percent
        yield from batches_of(a=batch.column("a").to_numpy()[keep], b=batch.column("b").to_numpy()[keep])


def _index(batches, width, percent, frequent):
    """A row for each document, and index rows for each distinct set of the task."""
    seen: set[int] = set()
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for rows, offsets, data in text_chunks(batch):
            text, key, first = _sets(offsets, data, width, frequent)
            token = key & np.uint64(2**63 - 1)
            often = key >> np.uint64(63) > 0
            sets, size = _set_ids(token, first), np.diff(first)
            yield from batches_of(spread=ids[rows], entry=ids[rows], set_id=sets, size=size, rank=np.full(len(size), -1),
                                  profile=pa.array(_profiles(text, token, len(size)), pa.binary()))
            new = np.zeros(len(size), bool)
            for i, s in enumerate(sets.tolist()):
                if s and s not in seen:
                    seen.add(s)
                    new[i] = True
            prefix = size - -(-size * percent // 100) + 1
            rank = np.arange(len(text)) - first[text]
            pick = new[text] & ~often & (rank < prefix[text])
            entry = token[pick].view(np.int64)
            yield from batches_of(spread=entry, entry=entry, set_id=sets[text[pick]], size=size[text[pick]], rank=rank[pick],
                                  profile=pa.nulls(len(entry), pa.binary()))
            rare = np.concatenate([[0], np.cumsum(~often)])
            rare = rare[first[1:]] - rare[first[:-1]]
            parts = []
            for i in np.flatnonzero(new & (rare < prefix)):
                found = _pairs_of_classes(token[first[i] + rare[i]:first[i + 1]], int(prefix[i] - rare[i]), int(size[i]), percent)
                parts.append((found, np.full(len(found), i)))
            if parts:
                entry, i = (np.concatenate(x) for x in zip(*parts))
                spread = mix(entry + sets[i].view(np.uint64)).view(np.int64)
                yield from batches_of(spread=spread, entry=entry.view(np.int64) | np.int64(-2**63), set_id=sets[i], size=size[i], rank=rare[i],
                                      profile=pa.nulls(len(entry), pa.binary()))


def _drop_single(batches):
    """Index rows without rare shingles that one set alone holds."""
    names = ["entry", "set_id", "size", "rank"]
    parts = []
    for batch in batches:
        listed = batch.column("rank").to_numpy() < 0
        yield batch.select([*names, "profile"]).filter(pa.array(listed))
        parts.append(batch.select(names).filter(pa.array(~listed)))
    entry, sets, size, rank = gather(parts, names)
    parts.clear()
    none = lambda rows: pa.nulls(rows, pa.binary())
    free = entry < 0
    yield from batches_of(entry=entry[free], set_id=sets[free], size=size[free], rank=rank[free], profile=none(free.sum()))
    rows = np.flatnonzero(~free)
    rows = rows[np.lexsort((sets[rows], entry[rows]))]
    rows = rows[runs(entry[rows], sets[rows])[:-1]]
    if len(rows):
        count = np.diff(runs(entry[rows]))
        rows = rows[np.repeat(count > 1, count)]
        yield from batches_of(entry=entry[rows], set_id=sets[rows], size=size[rows], rank=rank[rows], profile=none(len(rows)))


def _set_texts(batches, width, marks):
    """The text of each marked document with its set's id."""
    for batch in batches:
        place = batch.column("place").to_numpy()
        batch = batch.filter(pa.array(marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1))
        for rows, offsets, data in text_chunks(batch):
            _, token, first = _sets(offsets, data, width)
            text = batch.column("text").slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(token, first)), text.cast(pa.string())], ["set_id", "text"])


def _verify(batches, width, percent):
    """Pairs whose sets overlap enough."""
    for batch in batches:
        a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
        keep = np.zeros(len(a), bool)
        for low in range(0, len(a), 500):
            both = []
            for side in ("text_a", "text_b"):
                part = pa.RecordBatch.from_arrays([batch.column(side).slice(low, 500)], ["text"])
                found = []
                for _, offsets, data in text_chunks(part):
                    _, token, first = _sets(offsets, data, width)
                    found += [token[first[i]:first[i + 1]] for i in range(len(first) - 1)]
                both.append(found)
            for i, (x, y) in enumerate(zip(*both)):
                z = np.sort(np.concatenate([x, y]))
                shared = int((z[1:] == z[:-1]).sum())
                keep[low + i] = 100 * shared >= percent * (len(z) - shared)
        yield from batches_of(a=a[keep], b=b[keep])


def _possible(a: str, b: str, percent: int):
    """Whether two sets can still overlap enough, given their sizes and the shingles already passed."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.rank"), F.col(f"{b}.size") - F.col(f"{b}.rank"))
    return (left * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent) & (F.col(f"{a}.set_id") != F.col(f"{b}.set_id"))


def similar_documents(docs: DataFrame, text: str = "text", id_column: str = "doc_id", width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Shingles are ``width`` consecutive words with A-Z in lower case; a text with fewer words is one shingle.
    Returns one row per input row: ``id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Texts that are null or hold no words have no shingles and link with nothing.
    Equal sets always link.  Rows with a null id take part; their ``id`` is null and
    never names a component unless it holds no other id.  Ids are integers.
    """
    missing = -2**63
    short_batches(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(missing)).alias("id"), F.col(text).alias("text"))
    frequent = frequent_cells(docs, width)
    schema = "entry long, set_id long, size long, rank long, profile binary"
    rows = docs.mapInArrow(lambda b: _index(b, width, percent, frequent), "spread long, " + schema)
    rows = materialize(rows.repartition("spread").mapInArrow(_drop_single, schema))
    listed = rows.where("rank < 0").select(F.col("entry").alias("id"), "set_id", F.col("size").alias("n_shingles"), "profile")
    index = rows.where("rank >= 0").drop("profile")

    centre = index.groupBy("entry").agg(F.min(F.struct("rank", "set_id", "size")).alias("c"), F.max("set_id").alias("most"), F.min("set_id").alias("least"))
    centre = centre.where("most != least").select("entry", "c.*")
    pairs = index.alias("a").join(centre.alias("b"), "entry").where(_possible("a", "b", percent))
    pairs = _ordered(pairs)
    links = materialize(_linked(docs, listed, pairs, width, percent))
    parts = connected_components(links)

    placed = index.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", F.coalesce("least", "set_id")).drop("least")
    placed = materialize(placed)
    main = placed.groupBy("entry").agg(F.min(F.struct("rank", "set_id", "part")).alias("c"), F.max("part").alias("most"), F.min("part").alias("least"))
    main = main.where("most != least").select("entry", F.col("c.part").alias("main"))
    apart = placed.join(main, "entry").where("part != main").drop("main")
    more = apart.alias("a").join(placed.alias("b"), "entry").where(_possible("a", "b", percent) & (F.col("a.part") != F.col("b.part")))
    more = materialize(_ordered(more).join(pairs, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        links = links.unionByName(_linked(docs, listed, more, width, percent))
        parts = connected_components(links)

    ids = F.when(F.col("id") != missing, F.col("id"))
    grouped = listed.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", F.coalesce("least", "set_id"))
    grouped = materialize(grouped.select(ids.alias("id"), "n_shingles", "part"))
    lowest = grouped.where("n_shingles > 0").groupBy("part").agg(F.min("id").alias("lowest"))
    return grouped.join(lowest, "part", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()


def _linked(docs: DataFrame, listed: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs of sets that are similar, by the texts of one document for each set.

    Pairs that can't share enough go first, by counts in a few classes.  A table of bits of fixed size
    tells which texts are needed for the others, so that only those are shuffled.
    """
    profiles = listed.groupBy("set_id").agg(F.first("profile").alias("profile"))
    both = pairs.join(profiles.select(F.col("set_id").alias("a"), F.col("profile").alias("profile_a")), "a")
    both = both.join(profiles.select(F.col("set_id").alias("b"), F.col("profile").alias("profile_b")), "b")
    pairs = materialize(both.mapInArrow(lambda x: _can_link(x, percent), "a long, b long"))
    needed = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    chosen = listed.groupBy("set_id").agg(F.min("id").alias("id")).join(needed, "set_id").select("id")
    place = F.pmod(F.xxhash64("id"), F.lit(_MARKS)) + 1
    marks = np.zeros(_MARKS, bool)
    for row in chosen.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        part = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little").astype(bool)
        marks[(row.part - 1) * len(part):row.part * len(part)] = part
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))
    texts = docs.select((place - 1).alias("place"), "text").mapInArrow(lambda b: _set_texts(b, width, shared.value), "set_id long, text string")
    texts = texts.dropDuplicates(["set_id"])
    both = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.mapInArrow(lambda x: _verify(x, width, percent), "a long, b long")


def document_groups(spark, folder: str) -> DataFrame:
    """Each document's number of 4-word shingles and its group at a similarity of 0.85."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return similar_documents(docs).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
