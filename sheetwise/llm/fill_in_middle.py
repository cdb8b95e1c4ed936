"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the middle is moved to the end.
Places are counted in units: a run of letters A-Z or any other single character.  To find them, a rolling
hash cuts each text into chunks at places that depend on the content alone, so passages that
texts share give the same chunks.  A task remembers what it counted in a chunk and looks it up by
the chunk's whole content.  The counts of neighbouring chunks are added up, less one where a run of letters
goes on from one to the next, and only the chunk that holds a cut is looked at more closely.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.llm.arrow import short_batches
from sheetwise.llm.words import text_chunks

MARKS = ("<P>", "<S>", "<M>")

# A chunk ends on average after this many bytes; 8 bytes decide where.
_CHUNK = 512
_SEEN = 8
# Chunks a task remembers, and how long one may be.
_REMEMBERED = 60_000
_LONGEST = 4096
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# Letters become "a", other characters "." by their first byte; the further bytes of a character are left out.
_SHAPE = bytes(97 if _LETTER[b] else 46 for b in range(256))
_FURTHER = bytes(range(128, 192))
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, 256, dtype=np.uint64)


def _chunk_ends(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Ends of content-defined chunks within many texts; the end of a text isn't listed."""
    rolling, step = _CODES[data], 1
    while step < _SEEN:
        longer = rolling.copy()
        longer[step:] += rolling[:-step] << np.uint64(7 * step)
        rolling, step = longer, 2 * step
    cut = (rolling >> np.uint64(40)) % np.uint64(_CHUNK) == 0
    cut[1:] &= ~cut[:-1]  # a long run of one character is one chunk
    ends = np.flatnonzero(cut) + 1
    text = np.searchsorted(offsets, ends, "right") - 1
    return ends[(ends - offsets[text] >= _SEEN) & (text < len(offsets) - 1)]


class _Counts:
    """Units and characters of chunks, remembered by their content."""

    def __init__(self):
        self.recent, self.older = {}, {}

    def __call__(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """Units, characters, and whether the chunk begins and ends with a letter."""
        found = self.recent.get(chunk)
        if found is None:
            found = self.older.get(chunk)
            if found is None:
                shape = chunk.translate(_SHAPE, _FURTHER)
                begins = shape[:1] == b"a"
                # The last byte may be a further byte of a character, so it is looked at itself.
                found = shape.count(b".") + shape.count(b".a") + begins, len(shape), bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]])
            if len(chunk) <= _LONGEST:
                if len(self.recent) >= _REMEMBERED:  # what was met lately stays
                    self.older, self.recent = self.recent, {}
                self.recent[chunk] = found
        return found


def _unit_starts(chunk: bytes, goes_on: bool) -> np.ndarray:
    data = np.frombuffer(chunk, np.uint8)
    letter = _LETTER[data]
    before = np.concatenate([[goes_on], letter[:-1]])
    return np.flatnonzero(np.where(letter, ~before, (data & 0xC0) != 0x80))


def _cut(text: bytes, ends: list[int], counts: _Counts, draws: tuple[int, int]) -> tuple[int, list[tuple[int, int]]]:
    """Units of a text, and for each drawn place its bytes and characters."""
    starts = [0, *ends]
    chunks = [text[a:b] for a, b in zip(starts, [*ends, len(text)])] if text else []
    found = [counts(c) for c in chunks]
    joined = [False, *(a[3] and b[2] for a, b in zip(found, found[1:]))]
    upto = list(accumulate((f[0] - j for f, j in zip(found, joined)), initial=0))
    chars = list(accumulate((f[1] for f in found), initial=0))
    places = []
    for units in sorted(d % (upto[-1] + 1) for d in draws):
        if units == upto[-1]:
            places.append((len(text), chars[-1]))
            continue
        k = bisect_right(upto, units) - 1
        at = int(_unit_starts(chunks[k], joined[k])[units - upto[k]])
        places.append((starts[k] + at, chars[k] + len(chunks[k][:at].translate(_SHAPE, _FURTHER))))
    return upto[-1], places


def _rearranged(batches, marks: tuple[bytes, bytes, bytes], plain_from: int, suffix_first: int):
    counts = _Counts()
    first, second, third = marks
    for batch in batches:
        draws = [batch.column(f"h{i}").to_numpy() for i in range(1, 5)]
        for rows, offsets, data in text_chunks(batch):
            ends = _chunk_ends(offsets, data)
            within = np.searchsorted(ends, offsets)
            whole, out = data.tobytes(), []
            for i, row in enumerate(range(rows.start, rows.stop)):
                text = whole[offsets[i]:offsets[i + 1]]
                own = (ends[within[i]:within[i + 1]] - offsets[i]).tolist()
                n, ((a, a_chars), (b, b_chars)) = _cut(text, own, counts, (int(draws[0][row]), int(draws[1][row])))
                if not text or draws[2][row] % 100 >= plain_from or any(m in text for m in marks):
                    out.append((n, "plain", None, None, text))
                elif draws[3][row] % 100 < suffix_first:
                    out.append((n, "spm", a_chars, b_chars - a_chars, b"".join([second, text[b:], first, text[:a], third, text[a:b]])))
                else:
                    out.append((n, "psm", a_chars, b_chars - a_chars, b"".join([first, text[:a], second, text[b:], third, text[a:b]])))
            n, form, prefix, middle, texts = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(rows.start, len(out)), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(texts, pa.binary()).view(pa.string())],
                ["row", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, text: str = "text", id_column: str = "doc_id", seed: int = 1, percent: int = 90,
                   suffix_first: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange ``percent`` of the documents, of these ``suffix_first`` percent with the suffix before the prefix.

    ``marks`` stand before prefix, suffix and middle.  Texts that are empty or hold a mark stay as they are.  Returns
    ``row`` (the input columns without the text, as a struct), ``n`` (units of the text), ``form`` (``plain``, ``psm`` or ``spm``), the characters of
    prefix and middle (null if plain) and ``output``.  Cuts depend on ``seed`` and the id alone, so equal
    rows come out equal.  A null text is empty, and rows without an id all draw the same numbers.
    """
    short_batches(docs.sparkSession)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), *draws)
    schema = "row " + rows.schema["row"].dataType.simpleString() + ", n long, form string, prefix_chars long, middle_chars long, output string"
    bytes_ = tuple(m.encode() for m in marks)
    return rows.mapInArrow(lambda b: _rearranged(b, bytes_, percent, suffix_first), schema)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before it was rearranged."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark, folder: str) -> DataFrame:
    """All documents in the form a model learns filling in from, with digests of the result and of the text restored from it."""
    done = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return done.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
