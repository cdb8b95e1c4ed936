"""Language-model scores from a probabilistic suffix tree over characters.

A text is read as its words in lower case, joined by single blanks, with an end mark.  Spark counts
every run of characters up to the tree's depth over all training texts.  A context of up to ``SHORT`` characters is always a
state of the tree; a longer one becomes a state where the distribution of the next character diverges from that of the context
without its oldest character.  Each distribution is smoothed by that shorter one.  A text's score adds up
the logarithms of each character's probability in the state with the longest matching suffix.

What a context needs to become a state doesn't depend on the size of the corpus, so the tree grows with it and stays a
distributed table.  Tasks hold the most frequent runs only and join the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.llm.arrow import batches_of, gather, short_batches
from sheetwise.llm.words import find_words, text_chunks
from sheetwise.session import materialize

DEPTH = 5
_END = 1
# Contexts of up to this many characters are few enough for every task to hold.
SHORT = 2
# Natural logarithm by which a longer context must make the training characters behind it more likely, over all of them.
_GAIN = 0.1
_END_WORD = np.int64(1)
_SLOTS = 1 << 21
_SMOOTH = 4.0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _characters(words) -> tuple[np.ndarray, np.ndarray]:
    """Each position's last ``DEPTH`` + 1 characters as one number, newest lowest, and the bounds of each text's positions."""
    first, lengths = words.first, words.ends - words.starts
    texts = len(first) - 1
    counts = np.diff(first)
    text = np.repeat(np.arange(texts), counts)
    # Every text starts with DEPTH zeros; every word is followed by a blank, the last one by the end mark instead.
    lead = np.arange(1, texts + 1) * DEPTH + np.concatenate([[0], np.cumsum(counts == 0)[:-1]])
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])
    size = int(begin[-1] + texts * DEPTH + (counts == 0).sum())
    out = np.zeros(size + DEPTH, np.uint8)
    place = begin[:-1] + lead[text]
    total = int(lengths.sum())
    inside = np.repeat(words.starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(total)
    target = np.repeat(place - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(total)
    out[target] = _LOWER[words.data[inside]]
    out[place + lengths] = 32
    stop = begin[first[1:]] + lead - (counts > 0)
    out[stop] = _END
    start = begin[first[:-1]] + lead
    codes = np.zeros(size, np.int64)
    for k in range(DEPTH + 1):
        codes[k:] |= out[:size - k].astype(np.int64) << 8 * k
    keep = np.ones(size, bool)
    for k in range(1, DEPTH + 1):
        keep[start - k] = False
    return codes[keep], np.concatenate([[0], np.cumsum(stop - start + 1)])


def _sum_up(parts):
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[cuts], np.add.reduceat(counts, cuts)


def _counts(batches):
    """Words (kind 0) and runs of characters (kind 1) of a task with their number in training texts; of other texts only the runs, with 0."""
    parts: tuple[list, list] = ([], [])
    held = [0, 0]
    for batch in batches:
        learn = pc.fill_null(batch.column("learn"), False)
        for weight, part in ((1, batch.filter(learn)), (0, batch.filter(pc.invert(learn)))):
            for _, offsets, data in text_chunks(part):
                words = find_words(offsets, data)
                found = [(1, _characters(words)[0])]
                if weight:
                    found.append((0, np.concatenate([words.hashes(lower=True).view(np.int64), np.full(len(offsets) - 1, _END_WORD)])))
                for kind, keys in found:
                    keys, times = np.unique(keys, return_counts=True)
                    parts[kind].append((keys, times * weight))
                    held[kind] += len(keys)
                    if held[kind] > 3_000_000:
                        parts[kind][:] = [_sum_up(parts[kind])]
                        held[kind] = len(parts[kind][0][0])
                        if held[kind] > 1_500_000:
                            yield from _rows(kind, parts[kind])
                            parts[kind].clear()
                            held[kind] = 0
    for kind in (0, 1):
        if parts[kind]:
            yield from _rows(kind, [_sum_up(parts[kind])])


def _rows(kind, parts):
    for keys, counts in parts:
        yield from batches_of(kind=np.full(len(keys), kind, np.int32), key=keys, times=counts)


def _step(codes, times, base):
    """Probability of the newest character of each distinct run after the characters before it, smoothed by ``base``; and its context's place."""
    contexts, at = np.unique(codes >> 8, return_inverse=True)
    return (times + _SMOOTH * base) / (np.bincount(at, times, len(contexts))[at] + _SMOOTH), at


def short_chances(codes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Probability of the newest character of each distinct run of ``SHORT`` + 1 characters."""
    chance = np.full(len(codes), 1 / 256)
    for depth in range(SHORT + 1):
        run, first, at = np.unique(codes & (1 << 8 * (depth + 1)) - 1, return_index=True, return_inverse=True)
        chance = _step(run, np.bincount(at, times, len(run)), chance[first])[0][at]
    return chance


def long_chances(codes: np.ndarray, times: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability of the newest character of each distinct run of ``DEPTH`` + 1 characters in its longest state.

    ``chance`` is the probability in the state of ``SHORT`` characters.  With a run come all others whose last ``SHORT`` + 2 characters but the
    newest are the same.  The suffixes of a state are states too.
    """
    levels = [chance]
    gains = []
    for depth in range(SHORT + 1, DEPTH + 1):
        run, first, at = np.unique(codes & (1 << 8 * (depth + 1)) - 1, return_index=True, return_inverse=True)
        count, base = np.bincount(at, times, len(run)), levels[-1][first]
        own, context = _step(run, count, base)
        levels.append(own[at])
        gains.append((context[at], np.bincount(context, count * np.log(own / base))))
    out, longer = levels[-1], np.zeros(len(codes), bool)
    for level, (context, gain) in zip(reversed(levels[:-1]), reversed(gains)):
        state = gain >= _GAIN
        state[context[longer]] = True
        longer = state[context]
        out = np.where(longer, out, level)
    return out


def _grow(batches, short, chances):
    """The tree's logarithms to base 10 for all runs of a task."""
    key, times = gather(batches, ["key", "times"])
    if len(key):
        chance = long_chances(key, times, chances[np.searchsorted(short, key & (1 << 8 * (SHORT + 1)) - 1)])
        yield from batches_of(kind=np.ones(len(key), np.int32), key=key, times=times, value=np.log10(chance))


class Frequent:
    """Values of the most frequent keys, which come by falling frequency.  The first key of each slot is found at once, the others by search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots, self.ready = np.full(_SLOTS, -1, np.int64), np.zeros(_SLOTS)
        slot, first = np.unique(self._slot(keys), return_index=True)
        self.slots[slot], self.ready[slot] = keys[first], values[first]

    @staticmethod
    def _slot(keys):
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key, 0 if it isn't there, and whether it is."""
        slot = self._slot(keys)
        there = self.slots[slot] == keys
        out = np.where(there, self.ready[slot], 0)
        if len(self.keys):
            rest = np.flatnonzero(~there)
            at = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
            there[rest] = self.keys[at] == keys[rest]
            out[rest] = np.where(there[rest], self.values[at], 0)
        return out, there


def _scores(batches, runs, words):
    """A row per text: words, how many are common training words, the sum of their log counts, and the tree's score of common runs."""
    for batch in batches:
        parts = []
        for _, offsets, data in text_chunks(batch):
            found = find_words(offsets, data)
            codes, bounds = _characters(found)
            sums = np.concatenate([[0], np.cumsum(runs.look_up(codes)[0])])
            score = sums[bounds[1:]] - sums[bounds[:-1]]
            first = found.first
            values, known = words.look_up(found.hashes(lower=True).view(np.int64))
            logs, seen = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(known)])
            parts.append((np.diff(first) + 1, seen[first[1:]] - seen[first[:-1]], logs[first[1:]] - logs[first[:-1]], score))
        if parts:
            columns = [np.concatenate(x) for x in zip(*parts)]
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("row"), *map(pa.array, columns)],
                                             ["text_key", "row", "n_tokens", "common", "logs", "score"])


def _rare(batches, runs, words):
    """Words (kind 0) and runs (kind 1) that aren't among the common ones, once for each time they occur in a text."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for rows, offsets, data in text_chunks(batch):
            found = find_words(offsets, data)
            codes, bounds = _characters(found)
            for kind, table, own, first in ((0, words, found.hashes(lower=True).view(np.int64), found.first), (1, runs, codes, bounds)):
                rare = np.flatnonzero(~table.look_up(own)[1])
                text = np.searchsorted(first, rare, "right") - 1
                yield from batches_of(kind=np.full(len(rare), kind, np.int32), key=own[rare], text_key=keys[rows][text])


def score_texts(docs: DataFrame, train: Column, text: str = "text", id_column: str = "doc_id", common: int = 1 << 19) -> DataFrame:
    """Score every text by a suffix tree and by plain word counts, both learnt from the rows where ``train`` holds.

    Returns ``row`` (the input columns as a struct), ``n_tokens`` (words and one end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts plus one) and ``score`` (log10 probability by the tree).  A null text is
    empty and has an end only.  The ``common`` most frequent words and four times as many runs of characters go to every task, and all others are joined.
    """
    short_batches(docs.sparkSession)
    rows = docs.select(F.xxhash64(F.col(id_column), F.col(text)).alias("text_key"), F.col(text).alias("text"), F.struct("*").alias("row"))
    counts = docs.select(F.col(text).alias("text"), train.alias("learn")).mapInArrow(_counts, "kind int, key long, times long")
    counts = materialize(counts.groupBy("kind", "key").agg(F.sum("times").alias("times")))
    words = counts.where("kind = 0").select("kind", "key", "times", F.log10(F.col("times") + 1).alias("value"))
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()

    every = counts.where("kind = 1").select("key", "times")
    short = every.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1)).alias("key")).agg(F.sum("times").alias("times")).toArrow()
    order = np.argsort(short.column("key").to_numpy())
    codes, times = (short.column(c).to_numpy()[order] for c in ("key", "times"))
    context = docs.sparkSession.sparkContext
    begin = context.broadcast((codes, short_chances(codes, times)))
    near = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    runs = every.withColumn("near", near).repartition("near").select("key", "times")
    runs = materialize(runs.mapInArrow(lambda b: _grow(b, *begin.value), "kind int, key long, times long, value double"))

    end = words.where(F.col("key") == int(_END_WORD)).first()
    end_count = end.times if end else 0
    frequent = []
    for table, most in ((runs, 4 * common), (words.where(F.col("key") != int(_END_WORD)), common)):
        top = table.orderBy(F.desc("times"), "key").limit(most).select("key", "value").toArrow()
        frequent.append(Frequent(top.column("key").to_numpy(), top.column("value").to_numpy()))
    shared = context.broadcast(tuple(frequent))

    schema = "text_key long, row " + rows.schema["row"].dataType.simpleString() + ", n_tokens long, common long, logs double, score double"
    scored = rows.mapInArrow(lambda b: _scores(b, *shared.value), schema)
    rare = rows.select("text_key", "text").mapInArrow(lambda b: _rare(b, *shared.value), "kind int, key long, text_key long")
    rare = rare.join(words.unionByName(runs), ["kind", "key"]).select("text_key", F.lit(0).alias("copy"), "kind", "value")
    # Equal rows share a key, so what their words and runs add up to is shared out among them.
    copies = rows.select("text_key", F.lit(1).alias("copy"), F.lit(None).cast("int").alias("kind"), F.lit(0.0).alias("value"))
    rare = rare.unionByName(copies).groupBy("text_key").agg(
        F.expr("count_if(kind = 0) div sum(copy)").alias("rare"), *[
            (F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0)) / F.sum("copy")).alias(name)
            for kind, name in enumerate(("rare_logs", "rare_score"))])
    out = scored.join(rare, "text_key", "left")
    none = F.lit(0)
    base = F.col("logs") + F.coalesce("rare_logs", none) + float(np.log10(end_count + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return out.select("row", "n_tokens", (F.col("common") + F.coalesce("rare", none) + (1 if end_count else 0)).alias("n_known"),
                      F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                      (F.col("score") + F.coalesce("rare_score", none)).alias("score"))


def document_scores(spark, folder: str) -> DataFrame:
    """Scores of all documents, learnt from those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, ~held_out).select("row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
