"""Toxic words found by a linear-chain conditional random field, and document scores from them.

Only documents are labelled, so words are labelled first: a word of a toxic document counts as
toxic where it, or the beginning that it shares with its inflections, is far more common among toxic documents than
among clean ones.  The field learns from these words and their neighbours.  To score a text, the
forward-backward algorithm gives each word its probability of being toxic, sentence by sentence;
their sum, put through a fitted logistic curve, is the score of the document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sheetwise.llm.arrow import short_batches
from sheetwise.llm.words import find_words, text_chunks
from sheetwise.session import materialize

_BITS = 18
_BEGINNING = 5
# Words after which a sentence is cut, as lists and tables have no stops.
_LONGEST = 200
# Bytes that are not part of a word: all of ASCII but letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class ToxicModel:
    """Weights of words and of word beginnings, log weights of state changes, and the curve of document scores."""

    word: np.ndarray = field(default_factory=lambda: np.zeros(1 << _BITS, np.float32))
    begin: np.ndarray = field(default_factory=lambda: np.zeros(1 << _BITS, np.float32))
    bias: float = -8.0
    change: np.ndarray = field(default_factory=lambda: np.zeros(3))  # clean-toxic, toxic-clean, toxic-toxic
    slope: float = 1.0
    offset: float = 0.0


def _features(offsets, data):
    """Words with their two feature numbers, and where sentences begin."""
    words = find_words(offsets, data, _BETWEEN)
    a = (words.hashes(lower=True) >> np.uint64(64 - _BITS)).astype(np.int64)
    b = (words.hashes(lower=True, upto=_BEGINNING) >> np.uint64(64 - _BITS)).astype(np.int64)
    stops = np.concatenate([[0], np.cumsum(_ENDS[data])])
    new = np.ones(len(a), bool)
    new[1:] = stops[words.starts[1:]] > stops[words.ends[:-1]]
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    at = np.arange(len(a))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % _LONGEST == 0
    return words, a, b, np.append(np.flatnonzero(new), len(a))


def _grids(cuts):
    """Sentences of similar length as the rows of index grids; -1 stands beyond the end."""
    lengths = np.diff(cuts)
    order = np.argsort(lengths, kind="stable")
    low = 0
    while low < len(order):
        high = min(len(order), low + max(1, 100_000 // max(1, int(lengths[order[low]]))))
        high = max(low + 1, int(np.searchsorted(lengths[order[low:high]], 2 * lengths[order[low]] + 8, "right")) + low)
        rows = order[low:high]
        at = np.arange(lengths[rows].max())[:, None]
        yield np.where(at < lengths[rows], cuts[rows] + at, -1)
        low = high


def _marginals(weight, grid, change):
    """Probability of the toxic state for each word of a grid of odds, and how often each change of state is expected."""
    ct, tc, tt = np.exp(change)
    there = grid >= 0
    steps = len(grid)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[0] = weight[0]
    for t in range(1, steps):
        ahead[t] = weight[t] * (ct + tt * ahead[t - 1]) / (1 + tc * ahead[t - 1])
    for t in range(steps - 2, -1, -1):
        g = weight[t + 1] * back[t + 1]
        back[t] = np.where(there[t + 1], (tc + tt * g) / (1 + ct * g), 1.0)
    both = ahead * back
    r, g = ahead[:-1], (weight * back)[1:]
    parts = np.stack([ct * g, tc * r, tt * r * g])
    expected = np.where(there[1:], parts / (1 + parts.sum(0)), 0).sum((1, 2))
    return both / (1 + both), expected


def _odds(model, a, b, grid):
    """Odds of the toxic state by a word's own features; 1 beyond the end of a sentence."""
    odds = np.exp(np.clip(model.word[a[grid]] + model.begin[b[grid]] + model.bias, -30, 30).astype(np.float64))
    return np.where(grid >= 0, odds, 1.0)


def _word_chances(model, a, b, cuts):
    out = np.zeros(len(a))
    for grid in _grids(cuts):
        chance, _ = _marginals(_odds(model, a, b, grid), grid, model.change)
        out[grid[grid >= 0]] = chance[grid >= 0]
    return out


def _total(text, chance, texts):
    """Logarithm of the expected number of toxic words, in which faint doubts weigh little, however many words a text has."""
    return np.log(0.05 + np.bincount(text, chance ** 4, texts))


def _telling(feature, before, toxic):
    """Features much more common in toxic texts than in clean ones, by a likelihood ratio.

    What counts is after how many different words a feature stands, so copies of a passage add nothing.
    """
    places = [np.unique(feature[pick].astype(np.int64) << _BITS | before[pick]) >> _BITS for pick in (toxic, ~toxic)]
    hit, miss = (np.bincount(p, minlength=1 << _BITS).astype(float) for p in places)
    share = hit.sum() / (hit.sum() + miss.sum())
    ratio = 2 * (hit * np.log(np.maximum(hit, 1) / np.maximum((hit + miss) * share, 1e-9))
                 + miss * np.log(np.maximum(miss, 1) / np.maximum((hit + miss) * (1 - share), 1e-9)))
    return (ratio > 15) & (hit / hit.sum() > 20 * miss / max(miss.sum(), 1))


def _packed(offsets, data) -> tuple[np.ndarray, np.ndarray]:
    """Each word as one number, of its two features and whether a sentence begins; and the first word of each text."""
    words, a, b, cuts = _features(offsets, data)
    out = a << _BITS | b
    out[cuts[:-1]] |= 1 << 2 * _BITS
    return out, words.first


def train(texts: list[str | None], toxic: np.ndarray, rounds: int = 40) -> ToxicModel:
    """Fit the field and the score curve to labelled texts."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    parts = [_packed(offsets, data) for _, offsets, data in text_chunks(batch)]
    sizes = np.concatenate([np.diff(first) for _, first in parts] or [np.zeros(0, int)])
    return fit(np.concatenate([w for w, _ in parts] or [np.zeros(0, int)]), sizes, toxic, rounds)


def fit(words: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, rounds: int = 40) -> ToxicModel:
    """Fit the field and the score curve to the packed words of labelled texts, ``sizes`` words each; without both kinds of
    text every score is near the share of toxic ones."""
    model = ToxicModel()
    if not len(toxic) or toxic.all() or not toxic.any() or not len(words):
        model.slope, model.offset = 0.0, 6.0 if len(toxic) and toxic.all() else -6.0
        return model
    a, b = (words >> _BITS & (1 << _BITS) - 1).astype(np.int32), (words & (1 << _BITS) - 1).astype(np.int32)
    cuts = np.append(np.flatnonzero(words >> 2 * _BITS), len(words))
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    own = toxic[text]
    before = np.concatenate([a[:1] * 0, a[:-1]])
    label = own & (_telling(a, before, own)[a] | _telling(b, before, own)[b])
    del before, own, words

    begins = np.zeros(len(a), bool)
    begins[cuts[:-1]] = True
    after = ~begins[1:]
    seen = np.array([(after & ~label[:-1] & label[1:]).sum(), (after & label[:-1] & ~label[1:]).sum(), (after & label[:-1] & label[1:]).sum()], float)
    speed = [np.full(1 << _BITS, 1e-3), np.full(1 << _BITS, 1e-3), 1e-3, np.full(3, 1e-3)]
    grids = [grid.astype(np.int32) for grid in _grids(cuts)]
    for _ in range(rounds):
        rest, expected = label.astype(np.float32), np.zeros(3)
        for grid in grids:
            chance, changes = _marginals(_odds(model, a, b, grid), grid, model.change)
            rest[grid[grid >= 0]] -= chance[grid >= 0]
            expected += changes
        slopes = [np.bincount(a, rest, 1 << _BITS) - 0.01 * model.word, np.bincount(b, rest, 1 << _BITS) - 0.01 * model.begin,
                  float(rest.sum(dtype=float)), seen - expected - 0.1 * model.change]
        speed = [s + g * g for s, g in zip(speed, slopes)]
        moves = [0.7 * g / np.sqrt(s) for s, g in zip(speed, slopes)]
        model.word += moves[0].astype(np.float32)
        model.begin += moves[1].astype(np.float32)
        model.bias += float(moves[2])
        model.change = np.clip(model.change + moves[3], -6, 6)
    total = _total(text, _word_chances(model, a, b, cuts), len(toxic))
    w = np.zeros(2)
    features = np.stack([total, np.ones(len(total))], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        w += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(2), features.T @ (toxic - p) - 0.05 * w)
    model.slope, model.offset = float(w[0]), float(w[1])
    return model


def _score(batches, model):
    for batch in batches:
        scores, spans = [], []
        for _, offsets, data in text_chunks(batch):
            words, a, b, cuts = _features(offsets, data)
            chance = _word_chances(model, a, b, cuts)
            text = np.searchsorted(words.first, np.arange(len(a)), "right") - 1
            total = _total(text, chance, len(offsets) - 1)
            scores.append(1 / (1 + np.exp(-np.clip(model.slope * total + model.offset, -30, 30))))
            found = [[] for _ in range(len(offsets) - 1)]
            for i in np.flatnonzero(chance >= 0.5):
                start = offsets[text[i]]
                found[text[i]].append({"start": int(words.starts[i] - start), "end": int(words.ends[i] - start), "chance": float(chance[i])})
            spans += found
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
        if scores:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate(scores)), pa.array(spans, kind)], ["row", "score", "spans"])


def _sampled(batches, most):
    for batch in batches:
        for rows, offsets, data in text_chunks(batch):
            words, first = _packed(offsets, data)
            part = batch.slice(rows.start, rows.stop - rows.start)
            sizes = np.diff(first)
            packed = pa.array([words[a:b].tobytes() if b - a <= most else None for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("toxic"), pa.array(sizes), packed], ["place", "toxic", "size", "words"])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, words: int = 1_500_000, text: str = "text") -> DataFrame:
    """A sample of labelled documents to ``learn`` from: at most ``rows`` toxic and ``rows`` clean ones, and at most ``words`` words in all.

    Documents are chosen by a hash of their id.  Each kind may fill half of ``words``; a text that alone would fill a tenth
    of that half isn't learnt from.  It holds 8 bytes for each word, so its size has a bound whatever the texts are.
    """
    one = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    one = one.withColumn("place", F.xxhash64("doc_id"))
    chosen = one.where("toxic = 1").orderBy("place").limit(rows).unionByName(one.where("toxic = 0").orderBy("place").limit(rows))
    short_batches(docs.sparkSession)
    found = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id").select("place", "toxic", "text")
    found = materialize(found.mapInArrow(lambda b: _sampled(b, words // 20), "place long, toxic int, size long, words binary").where("words is not null"))
    upto = F.sum("size").over(Window.partitionBy("toxic").orderBy("place"))  # over the sizes of the sample alone
    last = found.select("place", "toxic", "size").withColumn("upto", upto).where(F.col("upto") <= words // 2)
    last = {r.toxic: r.place for r in last.groupBy("toxic").agg(F.max("place").alias("place")).collect()}
    within = F.lit(False)
    for kind, place in last.items():
        within = within | ((F.col("toxic") == kind) & (F.col("place") <= place))
    return found.where(within)


def learn(sample: DataFrame) -> ToxicModel:
    """Fit the model to a ``labelled_sample`` in one task; the driver gets the weights alone."""
    def task(batches):
        table = pa.Table.from_batches(batches, schema)
        toxic, size = table.column("toxic").to_numpy() == 1, table.column("size").to_numpy()
        m = fit(np.frombuffer(b"".join(table.column("words").to_pylist()), np.int64), size, toxic)
        rest = [m.bias, *m.change.tolist(), m.slope, m.offset]
        yield pa.RecordBatch.from_arrays([pa.array([m.word.tobytes()]), pa.array([m.begin.tobytes()]), pa.array([rest])], ["word", "begin", "rest"])

    schema = pa.schema([("toxic", pa.int32()), ("size", pa.int64()), ("words", pa.binary())])
    rows = sample.repartition(1).sortWithinPartitions("place").select("toxic", "size", "words")
    found = rows.mapInArrow(task, "word binary, begin binary, rest array<double>").first()
    if found is None:  # without a single row there may be no task
        return fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    bias, *change, slope, offset = found.rest
    return ToxicModel(np.frombuffer(found.word, np.float32), np.frombuffer(found.begin, np.float32), bias, np.array(change), slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicModel, text: str = "text") -> DataFrame:
    """Score whole texts: ``row`` (the input columns as a struct), ``score`` from 0 to 1, and ``spans``, the toxic
    words with their UTF-8 byte offsets and probability.  Null and empty texts get the score of a text without toxic words."""
    short_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    schema = "row " + rows.schema["row"].dataType.simpleString() + ", score double, spans array<struct<start:long,end:long,chance:double>>"
    return rows.mapInArrow(lambda b: _score(b, model), schema)


def document_toxicity(spark, folder: str, sample_rows: int = 3000) -> DataFrame:
    """Toxicity of every document, learnt from the four fifths of the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = learn(labelled_sample(docs, labels, sample_rows))
    scored = score_toxicity(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
