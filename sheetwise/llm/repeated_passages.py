"""Removal of passages that occur more than once in a corpus.

A passage is a run of ``min_words`` words.  Comparing every such run with every
other would shuffle one row per word of the corpus, so candidates are found level by
level, each level twice as long as the one before:

1. Each run is represented by one window of about a quarter of its length, the
   one with the smallest hash.  Equal runs have equal representatives, so a run whose
   representative occurs once is unique and goes no further.
2. Surviving windows are extended to twice their length, to the right and to the
   left.  A run holds at least one of the two extensions, so it stays a candidate only
   while one that it holds occurs again.  Where all the text that a window
   represents occurs again, its runs are known to be repeated without a further test.
3. What is left is extended to the full length, at which each run is compared itself.

Sequences are compared by 64-bit hashes.  The rows of one key are combined inside each
task before the shuffle, so a passage that a third of all documents share sends a few
rows per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.arrow import batches_of, binary_groups, gather, runs
from sheetwise.llm.words import find_words, mix, sequence_hashes, text_chunks
from sheetwise.session import materialize

# What a row of the first level says, in the low bits of its place.
_ONE, _TWICE, _MANY, _SURE, _TEST = range(5)
# A task that sees a window in more surroundings than this has all of them tested in full.
_SURROUNDINGS = 8


def _pack(low, span, at, right, left, kind):
    return (low << 33 | span << 25 | at << 17 | right << 10 | left << 3 | kind).astype(np.int64)


def _unpack(place):
    return place >> 33, place >> 25 & 255, place >> 17 & 255, place >> 10 & 127, place >> 3 & 127, place & 7


def _representatives(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per distinct representative of neighbouring runs: window hash, hash of all it stands for, text key, place."""
    short = -(-length // 4)
    width = length - short + 1
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for rows, offsets, data in text_chunks(batch):
            words = find_words(offsets, data)
            hashes = words.hashes()
            first = words.first
            counts = np.maximum(np.diff(first) - length + 1, 0)
            if not counts.sum():
                continue
            at, short_hashes = sequence_hashes(hashes, first, short)
            grid = np.full(len(hashes) + width, np.iinfo(np.uint64).max)
            grid[at] = short_hashes
            text = np.repeat(np.arange(len(counts)), counts)
            start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[text]
            best = np.empty(len(start), np.int64)
            view = sliding_window_view(grid, width)
            for low in range(0, len(start), 1 << 16):
                part = start[low:low + (1 << 16)]
                best[low:low + (1 << 16)] = part + np.argmin(view[part], 1)
            cuts = runs(best)
            low, high, anchor = start[cuts[:-1]], start[cuts[1:] - 1], best[cuts[:-1]]
            text = text[cuts[:-1]]
            spans = high + length - low
            whole = np.zeros(len(low), np.uint64)
            for size in np.unique(spans):
                pick = spans == size
                whole[pick] = _at(hashes, low[pick], int(size))
            whole = mix(whole + (anchor - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            double = np.full(len(hashes) + 1, 0, np.uint64)
            at, long_hashes = sequence_hashes(hashes, first, 2 * short)
            double[at] = long_hashes
            right = (double[anchor] & np.uint64(127)).astype(np.int64)
            left = (double[np.maximum(anchor - short, 0)] & np.uint64(127)).astype(np.int64)
            place = _pack(low - first[text], high - low, anchor - low, right, left, _ONE)
            yield grid[anchor].view(np.int64), whole.view(np.int64), keys[rows][text], place


def _at(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` words at each start."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        out = (out + hashes[starts + k]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def _combine(batches, length):
    """First level inside one task: settle what the task's own rows settle, send on one row for the rest."""
    parts = list(_representatives(batches, length))
    if not parts:
        return
    window, whole, key, place = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((whole, window))
    window, whole, key, place = window[order], whole[order], key[order], place[order]
    cuts = runs(window, whole)
    copies = np.diff(cuts)
    sure = np.repeat(copies > 1, copies)
    yield from batches_of(spread=key[sure], window=window[sure], whole=whole[sure], text_key=key[sure], place=place[sure] | _SURE)
    head = cuts[:-1]
    window, whole, key, place = window[head], whole[head], key[head], place[head] | np.where(copies > 1, _TWICE, _ONE)
    cuts = runs(window)
    kinds = np.diff(cuts)
    many = np.repeat(kinds > _SURROUNDINGS, kinds)
    test = place[many] & ~7 | _TEST
    yield from batches_of(spread=key[many], window=window[many], whole=whole[many], text_key=key[many], place=test)
    place[cuts[:-1][kinds > _SURROUNDINGS]] |= 7
    place = np.where(place & 7 == 7, place & ~7 | _MANY, place)
    send = ~many | (place & 7 == _MANY)
    yield from batches_of(spread=window[send], window=window[send], whole=whole[send], text_key=key[send], place=place[send])


def _settle(batches, length):
    """First two levels over all rows of a window: runs known to be repeated, and runs to test in full."""
    short = -(-length // 4)
    window, whole, key, place = gather(batches, ["window", "whole", "text_key", "place"])
    kind = place & 7
    done = kind >= _SURE
    found = [(key[done], place[done], kind[done] == _SURE)]
    window, whole, key, place = window[~done], whole[~done], key[~done], place[~done]
    if len(window):
        order = np.lexsort((whole, window))
        window, whole, key, place = window[order], whole[order], key[order], place[order]
        kind = place & 7
        cuts = runs(window, whole)
        copies = np.diff(cuts)
        # The copies behind a row of kind ``_TWICE`` are known already; every other row with an equal one is settled here.
        sure = np.repeat(copies > 1, copies) & (kind != _TWICE)
        found.append((key[sure], place[sure], np.ones(sure.sum(), bool)))
        head = cuts[:-1]
        many = np.logical_or.reduceat(kind == _MANY, head)
        window, key, place = window[head], key[head], place[head]
        cuts = runs(window)
        sizes = np.diff(cuts)
        many = np.repeat(np.logical_or.reduceat(many, cuts[:-1]), sizes)
        again = np.repeat(sizes > 1, sizes)
        low, span, at, right, left, _ = _unpack(place)
        on_right, on_left = _shared(window, right) | many, _shared(window, left) | many
        # Offsets of the window within a run at which the run holds the right or the left extension.
        near = np.where(on_left, length - short, length - 2 * short)
        far = np.where(on_right, 0, short)
        begin = np.maximum(low, low + at - near)
        end = np.minimum(low + span, low + at - far)
        keep = again & (on_right | on_left) & (begin <= end) | many
        begin, end = np.where(many, low, begin), np.where(many, low + span, end)
        found.append((key[keep], _pack(begin, end - begin, begin * 0, begin * 0, begin * 0, 0)[keep], np.zeros(keep.sum(), bool)))
    key, place, sure = (np.concatenate(x) for x in zip(*found))
    low, span = place >> 33, place >> 25 & 255
    yield from _spans(key, low, low + span, sure)


def _shared(window: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Whether another row of the same window has the same extension; ``window`` is sorted."""
    order = np.lexsort((side, window))
    cuts = runs(window[order], side[order])
    out = np.empty(len(window), bool)
    out[order] = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
    return out


def _spans(key, low, high, sure):
    """One row per text and state with its ranges of run starts."""
    for state in (True, False):
        pick = sure == state
        if pick.any():
            keys, data = binary_groups(key[pick], np.stack([low[pick], high[pick]], 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), state)), data], ["text_key", "sure", "starts"])


def _marks(starts, size: int) -> np.ndarray:
    """Positions covered by ranges of run starts, as booleans."""
    out = np.zeros(size + 1, np.int32)
    for blob in starts or ():
        pairs = np.frombuffer(blob, np.int32).reshape(-1, 2)
        np.add.at(out, pairs[:, 0], 1)
        np.add.at(out, pairs[:, 1] + 1, -1)
    return np.cumsum(out[:-1]) > 0


def _full_runs(batches, length):
    """Last level: every run that is still a candidate, combined inside the task."""
    parts = []
    for batch in batches:
        keys, starts = batch.column("text_key").to_numpy(), batch.column("starts").to_pylist()
        for rows, offsets, data in text_chunks(batch):
            words = find_words(offsets, data)
            first = words.first
            at, hashes = sequence_hashes(words.hashes(), first, length)
            marks = np.zeros(len(words.starts) + 1, bool)
            for i, blobs in enumerate(starts[rows]):
                marks[first[i]:first[i + 1]] = _marks(blobs, first[i + 1] - first[i])
            pick = marks[at]
            at, hashes = at[pick], hashes[pick]
            text = np.searchsorted(first, at, "right") - 1
            parts.append((hashes.view(np.int64), keys[rows][text], (at - first[text]).astype(np.int64)))
    if not parts:
        return
    run, key, at = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(run, kind="stable")
    run, key, at = run[order], key[order], at[order]
    cuts = runs(run)
    copies = np.diff(cuts)
    sure = np.repeat(copies > 1, copies)
    yield from batches_of(spread=key[sure], run=run[sure], text_key=key[sure], place=at[sure] << 2 | 2)
    head = cuts[:-1]
    yield from batches_of(spread=run[head], run=run[head], text_key=key[head], place=at[head] << 2 | (copies > 1))


def _settle_runs(batches):
    """Runs of full length that occur again."""
    run, key, place = gather(batches, ["run", "text_key", "place"])
    if not len(run):
        return
    done = place & 2 > 0
    order = np.argsort(run, kind="stable")
    rows = order[~done[order]]
    cuts = runs(run[rows])
    sizes = np.diff(cuts)
    again = rows[np.repeat(sizes > 1, sizes)] if len(rows) else rows
    pick = np.concatenate([np.flatnonzero(done), again[place[again] & 1 == 0]])
    at = place[pick] >> 2
    yield from _spans(key[pick], at, at, np.ones(len(pick), bool))


def _keep(batches, length):
    """Texts without the words that repeated runs cover."""
    for batch in batches:
        texts, starts = batch.column("text").to_pylist(), batch.column("starts").to_pylist()
        kept, total, removed = [], [], []
        for text, blobs in zip(texts, starts):
            words = (text or "").encode().split()
            total.append(len(words))
            if blobs:
                marks = _marks(blobs, len(words)).astype(np.int32)
                cover = np.convolve(marks, np.ones(length, np.int32))[:len(words)] > 0
                words = [w for w, gone in zip(words, cover.tolist()) if not gone]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["row", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, text: str = "text", id_column: str = "doc_id", min_words: int = 35) -> DataFrame:
    """Drop every word that lies in a run of ``min_words`` words occurring more than once.

    Runs are compared as they stand in the input, within a document as well as
    between documents, so all occurrences go, the first included.  Returns
    one row per input row: ``row`` (its columns as a struct, so no name can clash),
    ``n_words``, ``n_removed`` and ``kept_text`` (the kept words joined by single
    blanks).  Null, empty and short texts lose nothing; a null text gives an
    empty ``kept_text``.  Repeated rows count as occurrences of their own.
    """
    if not 4 <= min_words <= 256:
        raise ValueError("min_words must be from 4 to 256")
    base = docs.select(F.xxhash64(F.col(id_column), F.col(text)).alias("text_key"), F.col(text).alias("text"), F.struct("*").alias("row"))
    keyed = base.select("text_key", "text")
    level = keyed.mapInArrow(lambda b: _combine(b, min_words), "spread long, window long, whole long, text_key long, place long")
    settled = level.repartition("spread").mapInArrow(lambda b: _settle(b, min_words), "text_key long, sure boolean, starts binary")
    settled = settled.groupBy("text_key", "sure").agg(F.collect_list("starts").alias("starts"))
    settled = materialize(settled)
    tests = settled.where(~F.col("sure")).select("text_key", "starts")
    full = keyed.join(tests, "text_key").mapInArrow(lambda b: _full_runs(b, min_words), "spread long, run long, text_key long, place long")
    found = full.repartition("spread").mapInArrow(_settle_runs, "text_key long, sure boolean, starts binary")
    found = found.groupBy("text_key").agg(F.collect_list("starts").alias("starts"))
    known = settled.where("sure").select("text_key", "starts")
    spans = known.unionByName(found).groupBy("text_key").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    schema = "row " + base.schema["row"].dataType.simpleString() + ", n_words long, n_removed long, kept_text string"
    return base.join(spans, "text_key", "left").select("row", "text", "starts").mapInArrow(lambda b: _keep(b, min_words), schema)


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Each document's word count, removed words and digest of what is left, with 35-word passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
