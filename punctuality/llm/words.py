"""Words and word shingles of whole texts, computed on Arrow batches.

Texts are handled as UTF-8 bytes in numpy, a few megabytes at a time, so that
one task needs the same memory whatever the number or the length of its texts
(a text above the limit is handled alone). Words are runs of characters other
than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def slices(batch: pa.RecordBatch, *columns: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts (columns ``text`` unless
    named) hold at most ``limit`` bytes together; a longer row comes alone."""
    sizes = [pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False)
             for c in columns or ("text",)]
    ends = np.cumsum(np.sum(sizes, axis=0, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + limit, side="right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the bounds of each; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
    up = np.full(1 << bits, base)
    down = np.full(1 << bits, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:stop]`` for every pair, equal for equal runs
    wherever they stand. All runs share one prefix sum."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    runs = (total[stops] - total[starts]) * down[starts]
    return mix(runs + (stops - starts).astype(np.uint64) * _STEP)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's bounds among the words."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return run_hashes(BYTE_CODES[data], starts, stops)


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each text's bounds among them.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    data, bounds = utf8(texts)
    starts, stops, first = word_spans(data, bounds)
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], runs)
    end = np.minimum(begin + size, np.repeat(first[1:], runs))
    return run_hashes(word_hashes(data, starts, stops), begin, end), out


def multisets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct 48-bit hashes of each text with their counts: (text, hash, count)."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((text << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    return ((keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1),
            np.diff(np.append(at, len(new))))
