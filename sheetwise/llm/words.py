"""Words of whole texts as arrays: bounds, hashes and hashes of word sequences.

A word is a longest run of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return.  All functions work on the UTF-8 bytes of many
texts at once and treat a null text as one without words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in groups of about this many bytes, so the arrays of a task stay small.
CHUNK_BYTES = 512 << 10

_BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEPARATES = np.zeros(256, bool)
_SEPARATES[[32, *range(9, 14)]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240817)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(int(_BASE), 2 * _BLOCK)
_DOWN = _powers(pow(int(_BASE), -1, 2**64), 2 * _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for ranges sorted by start, each as a polynomial of its codes.

    The codes are summed block by block; a block ends where a range ends, or
    grows with a range that is longer than a block.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        high = int(ends[upto - 1])
        up, down = (_UP, _DOWN) if high - low < len(_UP) else (
            _powers(int(_BASE), high - low + 1), _powers(pow(int(_BASE), -1, 2**64), high - low + 1))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[low:high] * up[:high - low], out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[b] - sums[a]) * down[a]
        done = upto
    return mix(out)


@dataclass
class Words:
    """Words of the texts of some rows: ``first[i]:first[i + 1]`` are those of row ``i``."""

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, lower: bool = False, upto: int | None = None) -> np.ndarray:
        """One 64-bit hash for each word, or for its first ``upto`` bytes; ``lower`` makes A-Z equal to a-z."""
        table = _LOWER_CODES if lower else _BYTE_CODES
        out = np.empty(len(self.starts), np.uint64)
        for low in range(0, len(out), _BLOCK // 4):
            a, b = self.starts[low:low + _BLOCK // 4], self.ends[low:low + _BLOCK // 4]
            codes = table[self.data[a[0]:b[-1]]]
            b = b if upto is None else np.minimum(b, a + upto)
            out[low:low + _BLOCK // 4] = _range_hashes(codes, a - a[0], b - a[0])
        return out


def find_words(offsets: np.ndarray, data: np.ndarray, separates: np.ndarray = _SEPARATES) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; no word spans two texts.

    ``separates`` says of each byte whether it stands between words.
    """
    inside = ~separates[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, np.searchsorted(starts, offsets), starts, ends)


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` words that lies within one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    starts = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    return starts, _range_hashes(hashes, starts, starts + length)


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Groups of rows with the offsets and the UTF-8 bytes of their texts."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1)
        high = min(high, len(texts))
        yield slice(low, high), offsets[low:high + 1] - offsets[low], data[offsets[low]:offsets[high]]
        low = high
