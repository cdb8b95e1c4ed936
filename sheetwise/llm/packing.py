"""Token sequences packed into as few rows of a fixed length as possible.

Only the histogram of piece lengths matters for packing, and it has as many entries as a sequence has
tokens.  Patterns of up to three lengths that fill a sequence exactly are listed, and
non-negative least squares fits how often to repeat each so that the histogram is met.
The counts are rounded down; what is left is packed by best fit, longest first, again on counts and not on pieces.
Each piece then finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sheetwise.llm.arrow import short_batches
from sheetwise.session import materialize

# Pieces of one length that are numbered by one task.
_NUMBERED = 100_000
_encoders: dict = {}
# How a byte-level vocabulary with the usual pre-tokenizer cuts texts into words.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(settings: dict) -> dict[bytes, int] | None:
    """Tokens of a byte-level vocabulary by their merge order, or None for a tokenizer file of another kind."""
    model, before = settings["model"], settings.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not settings.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback")))
    if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]):
        return None
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    added = {t["content"] for t in settings["added_tokens"]}
    order = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    in_order = all(x < y for x, y in zip(order, order[1:]))
    return ranks if in_order and len(ranks) == 256 + len(order) else None


def _encoder(path: str):
    """A function from a text to its token ids, the same for each kind of tokenizer file; byte-level ones have a faster way."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        ranks = _byte_ranks(settings)
        if ranks is None:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            _encoders[path] = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        else:
            import tiktoken

            special = {t["content"]: t["id"] for t in settings["added_tokens"]}
            encoding = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
            _encoders[path] = lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    return _encoders[path]


def _pieces(batches, path: str, length: int, end: int, keep_ids: bool):
    encode, stop = _encoder(path), np.array([end], "<u4").tobytes()
    for batch in batches:
        texts, ids, places = batch.column("text"), batch.column("id"), batch.column("at")
        for low in range(0, len(texts), 256):
            owner, rows = [], []
            for i, text in enumerate(texts.slice(low, 256).to_pylist()):
                found = encode(text or "").astype("<u4", copy=False).tobytes() + stop
                first = (len(found) // 4 - 1) % length + 1
                cuts = [0, *range(first, len(found) // 4 + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = found[4 * a:4 * b]
                    owner.append(low + i)
                    rows.append((k, a, b - a, zlib.crc32(part), part if keep_ids else None))
            columns, owner = list(zip(*rows)), pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [places.take(owner), ids.take(owner), *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                ["at", "id", "piece", "start", "length", "ids_crc32", "ids"])


def _fit(counts: np.ndarray, rounds: int = 600) -> list[tuple[tuple[int, ...], int]]:
    """Exactly full patterns of two and three lengths with the number of times to use each."""
    full = len(counts) - 1
    there = np.flatnonzero(counts[:full])
    a, b = np.meshgrid(there, there, indexing="ij")
    a, b = a[a >= b], b[a >= b]
    c = full - a - b
    keep = (c == 0) | (c > 0) & (c <= b) & (counts[np.maximum(c, 0)] > 0)
    parts = np.stack([a[keep], b[keep], c[keep]], 1)
    if not len(parts):
        return []
    aim = counts.astype(float)
    aim[0] = aim[full] = 0

    def used(x):
        out = sum(np.bincount(parts[:, k], x, len(counts)) for k in range(3))
        out[0] = 0
        return out

    def slope(r):
        r = r.copy()
        r[0] = 0
        return r[parts].sum(1)

    probe = np.ones(len(parts))  # the largest eigenvalue bounds the step
    for _ in range(20):
        probe = slope(used(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(parts))
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - slope(used(ahead) - aim) / (1.05 * norm))
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, x, t = new + (t - 1) / after * (new - x), new, after
    left, out = counts.copy(), []
    for i in np.argsort(-x):
        if x[i] < 0.5:
            break
        lengths = [int(n) for n in parts[i] if n]
        times = min([int(x[i] + 0.5), *(int(left[n]) // lengths.count(n) for n in lengths)])
        if times:
            for n in lengths:
                left[n] -= times
            out.append((tuple(lengths), times))
    return out


def _best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack counted lengths, longest first, each into the fullest sequences that have room."""
    full = len(counts) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for n in range(full, 0, -1):
        left = int(counts[n])
        while left:
            space = min((s for s in room if s >= n and room[s]), default=None)
            if space is None:
                fits = full // n
                whole, rest = divmod(left, fits)
                for size, times in ((fits, whole), (rest, 1)):
                    if size and times:
                        room.setdefault(full - n * size, []).append(((n,) * size, times))
                break
            lengths, times = room[space].pop()
            use = min(times, left)
            if times > use:
                room[space].append((lengths, times - use))
            room.setdefault(space - n, []).append((lengths + (n,), use))
            left -= use
    return [x for rows in room.values() for x in rows]


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and their repeats that use up ``counts[n]`` pieces of each length ``n``."""
    counts = np.asarray(counts, np.int64)
    plan, left = _fit(counts), counts.copy()
    for lengths, times in plan:
        for n in lengths:
            left[n] -= times
    return plan + _best_fit(left)


def _places(plan):
    """For each length, numbers of its pieces at which a new column of a pattern begins, with the sequence and offset there."""
    rows, base, used = [], 0, {}
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used.get(n, 0), base, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        base += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _place(batches, places):
    key = places[:, 0] << 48 | places[:, 1]
    for batch in batches:
        row = np.searchsorted(key, batch.column("length").to_numpy() << 48 | batch.column("number").to_numpy(), "right") - 1
        sequence = places[row, 2] + batch.column("number").to_numpy() - places[row, 1]
        kept = [c for c in batch.schema.names if c != "number"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(places[row, 3])],
                                         [*kept, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id", length: int = 1024,
                   end: int = 2, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.  Each document ends with the id ``end``; a null text is
    empty.  Longer documents are cut into pieces of ``length`` tokens, of which the first may be shorter.  Returns one row per piece: ``id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``ids`` (32-bit little-endian ids if ``keep_ids``, else null), ``sequence_id`` and
    ``offset``.  Repeated rows and null ids are packed like any other.
    """
    if length >= 1 << 15:
        raise ValueError("length must be below 32768")
    short_batches(docs.sparkSession)
    kind = dict(docs.dtypes)[id_column]
    columns = f"id {kind}, piece long, start long, length long, ids_crc32 long, ids binary"
    rows = docs.select(F.monotonically_increasing_id().alias("at"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    pieces = materialize(rows.mapInArrow(lambda b: _pieces(b, tokenizer, length, end, keep_ids), "at long, " + columns))
    counts = np.zeros(length + 1, np.int64)
    for g in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[g["length"]] = g["count"]
    places = _places(packing_plan(counts))

    # Pieces of one length are numbered in groups of bounded size; each group starts after those before it.
    groups = F.element_at(F.lit((counts // _NUMBERED + 1).tolist()), F.col("length").cast("int") + 1)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("at", "piece"), groups))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "group").orderBy("at", "piece")
    numbered = pieces.withColumn("row", F.row_number().over(order) - 1).join(starts, ["length", "group"])
    numbered = numbered.select("id", "piece", "start", "length", "ids_crc32", "ids", (F.col("row") + F.col("before")).alias("number"))
    return numbered.mapInArrow(lambda b: _place(b, places), columns + ", sequence_id long, offset long")


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; ``TOKENIZER_DIR`` names the folder of the vocabulary."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.withColumnRenamed("id", "doc_id").drop("ids")
