"""Removal of repeated and nearly repeated lines across documents.

Lines are compared by their lower-cased words, with digits made equal; in scripts
without spaces every character is a word. MinHash values of a line's word pairs
are banded; lines with a band in common meet. Similar lines share most of their
word pairs wherever the changed words stand. Lines that meet are verified by edit
similarity of their words, and one occurrence per connected group stays. Lines of
fewer words than that needs repeat only if they are equal to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.grouping import common_items, join_narrow, joined, linked_groups, stored
from punctuality.llm.words import BYTE_CODES, mix, run_hashes, slices, utf8, word_spans

BANDS, ROWS = 12, 3
MIN_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * _STEP)
_FOLD = np.array([b if b >= 128 or b == 10 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48
# First bytes of the characters U+3000 to U+9FFF, three bytes each.
_UNSPACED = np.isin(np.arange(256), np.arange(0xE3, 0xEA))


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    starts, stops, _ = word_spans(data, bounds)
    alone = np.flatnonzero(_UNSPACED[data])
    if len(alone):
        cuts = np.union1d(alone, alone + 3)
        word = np.searchsorted(starts, cuts, side="right") - 1
        cuts = cuts[(word >= 0) & (cuts > starts[word]) & (cuts < stops[word])]
        starts, stops = np.union1d(starts, cuts), np.union1d(stops, cuts)
    return starts, stops


def _lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The hashes of all words, and ``(text, line number, first word, end, hash
    of the bytes)`` of all lines that have a word."""
    plain, bounds = utf8(texts)
    data = _FOLD[plain]
    starts, stops = _words(data, bounds)
    words = run_hashes(BYTE_CODES[data], starts, stops)
    breaks = np.flatnonzero(data == 10)
    text = np.concatenate([np.arange(len(texts)), np.searchsorted(bounds, breaks, side="right") - 1])
    begin, end = np.concatenate([bounds[:-1], breaks + 1]), np.concatenate([bounds[1:], breaks])
    order = np.lexsort([begin, text])
    text, begin, end = text[order], begin[order], np.sort(end)
    number = np.arange(len(text)) - np.searchsorted(text, text)
    first = np.searchsorted(starts, begin)
    last = np.append(first[1:], len(starts))
    kept = last > first
    return words, text[kept], number[kept], first[kept], last[kept], run_hashes(BYTE_CODES[plain], begin[kept], end[kept])


def line_hashes(texts: pa.Array, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, line number, hash)`` of all lines that have a word. Lines of at
    least ``min_words`` words have the hash of these, shorter ones of their bytes."""
    words, text, number, first, last, whole = _lines(texts)
    return text, number, np.where(last - first >= min_words, run_hashes(words, first, last), whole).view(np.int64)


def _word_pairs(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of each word with the next one of its line, the last word alone."""
    size = last - first
    at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
    return run_hashes(words, at, np.minimum(at + 2, np.repeat(last, size)))


def line_bands(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One number per band for every run of words."""
    if not len(first):
        return np.zeros((0, BANDS), np.int64)
    heads = np.cumsum(last - first) - (last - first)
    pairs = (_word_pairs(words, first, last) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(first), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(first), band + 1, np.uint64) * _STEP
        for seed in _SEEDS[band * ROWS:(band + 1) * ROWS]:
            draw = (pairs ^ np.uint32(seed >> np.uint64(32))) * np.uint32(seed & np.uint64(0xFFFFFFFF) | np.uint64(1))
            draw = (draw ^ (draw >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            key = mix(key + np.minimum.reduceat(draw, heads))
        keys[:, band] = key
    return keys.view(np.int64)


def edit_similar(a: Sequence, b: Sequence, similarity: float) -> bool:
    """Whether insertions and deletions that turn ``a`` into ``b`` number at
    most ``1 - similarity`` of their joint length. Follows the furthest path on
    each diagonal, so similar sequences take little more than one pass."""
    limit = int((1 - similarity) * (len(a) + len(b)) + 1e-9)
    furthest = {1: 0}
    for edits in range(limit + 1):
        for diagonal in range(-edits, edits + 1, 2):
            down = diagonal == -edits or (
                diagonal != edits and furthest[diagonal - 1] < furthest[diagonal + 1])
            x = furthest[diagonal + 1] if down else furthest[diagonal - 1] + 1
            while x < len(a) and x - diagonal < len(b) and a[x] == b[x - diagonal]:
                x += 1
            furthest[diagonal] = x
            if x >= len(a) and x - diagonal >= len(b):
                return True
    return False


def similar_lines(lines: pa.Array, met: np.ndarray, similarity: float) -> np.ndarray:
    """For each line, all of which have words, the first one it is linked with.

    ``met`` tells which lines to compare. Only lines with enough words and word
    pairs in common are aligned: an insertion or deletion costs at most half a
    word and one and a half pairs.
    """
    words, _, _, first, last, _ = _lines(lines)
    size, bounds = last - first, np.append(first, last[-1])
    both = size[:, None] + size
    limit = np.floor((1 - similarity) * both + 1e-9)
    near = met & (2 * common_items(words, bounds) >= both - limit)
    if near.sum() > len(near):
        near &= 2 * common_items(_word_pairs(words, first, last), bounds) >= both - 3 * limit

    @cache
    def listed(line: int) -> list[int]:
        return words[first[line]:last[line]].tolist()

    def linked(a: int, b: int) -> bool:
        """Whether replacing words in place or one stretch is cheap enough, or else the best alignment."""
        least = min(size[a], size[b])
        ahead = np.flatnonzero(words[first[a]:first[a] + least] != words[first[b]:first[b] + least])
        behind = np.flatnonzero(words[last[a] - least:last[a]] != words[last[b] - least:last[b]])
        spared = min(least, (ahead[0] if len(ahead) else least) + (least - 1 - behind[-1] if len(behind) else least))
        in_place = 2 * min(len(ahead), len(behind)) + abs(size[a] - size[b])
        return min(in_place, both[a, b] - 2 * spared) <= limit[a, b] or edit_similar(listed(a), listed(b), similarity)

    return joined(near, linked)


def dedupe_lines(docs: DataFrame, similarity: float = 0.9, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` without the repeated lines of its texts, plus ``removed_lines``.

    Of every group of equal or similar lines the occurrence in the smallest id
    stays, within a text the first. Lines of fewer than ``min_words`` words are
    only removed if they are equal to the byte. Blank lines always stay, and so
    do all documents, even those left without a line. Null texts stay null. Rows
    with the same id count as one document.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, number, line = line_hashes(part.column("text"), min_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(text)), pa.array(number.astype(np.int32)), pa.array(line)],
                    ["doc", "number", "line"])

    def sign_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, text, number, first, last, _ = _lines(part.column("text"))
                numbers = part.column("numbers")
                wanted = np.repeat(np.arange(len(numbers)), numbers.value_lengths().to_numpy()) << 32
                at = np.isin((text << 32) | number, wanted | numbers.flatten().to_numpy()) & (last - first >= min_words)
                text, number, first, last = text[at], number[at], first[at], last[at]
                split, contents = -1, []
                for row, line in zip(text.tolist(), number.tolist()):
                    if row != split:
                        split, content = row, part.column("text")[row].as_py().split("\n")
                    contents.append(content[line])
                offsets = pa.array(np.arange(len(first) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run_hashes(words, first, last).view(np.int64)), pa.array(contents, pa.string()),
                     pa.ListArray.from_arrays(offsets, pa.array(line_bands(words, first, last).ravel()))],
                    ["node", "text", "bands"])

    lines = stored(texts.mapInArrow(hash_lines, f"doc {kind}, number int, line long"))
    distinct = stored(lines.groupBy("line").agg(F.min(F.struct("doc", "number")).alias("first"), F.count("*").alias("n")))
    firsts = stored(distinct.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list("first.number").alias("numbers")))
    signed = stored(join_narrow(texts, firsts, "doc").select("text", "numbers")
                    .mapInArrow(sign_lines, "node long, text string, bands array<long>"))
    keys = signed.select(F.explode("bands").alias("key"), "node", F.octet_length("text").alias("size"))
    groups = linked_groups(keys, signed.select("node", "text"), lambda some, met: similar_lines(some, met, similarity)) \
        .withColumnRenamed("node", "line")
    repeated = stored(distinct.join(groups, "line", "left").where("n > 1 or component is not null")
                      .select("line", "first", F.coalesce("component", "line").alias("component")))
    stays = stored(repeated.groupBy("component").agg(F.min("first").alias("stays")))
    repeated = stored(join_narrow(repeated, stays, "component").select("line", "stays"))
    marks = next(name for name in map("_removed{}".format, range(len(docs.columns) + 1)) if name not in docs.columns)
    removed = stored(join_narrow(lines, repeated, "line").where(F.struct("doc", "number") != F.col("stays"))
                     .groupBy(F.col("doc").alias(id_col)).agg(F.collect_set("number").alias(marks)))
    kept = F.filter(F.split(text_col, "\n"), lambda _, at: ~F.array_contains(marks, at))
    return join_narrow(docs, removed, id_col, "left") \
        .withColumn(text_col, F.when(F.col(marks).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))) \
        .withColumn("removed_lines", F.coalesce(F.size(marks), F.lit(0))) \
        .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
