"""Stretches of a text in which the same words come round again and again.

A run is a stretch with a smallest period q that repeats at least
``min_periods`` times and that no neighbouring word extends. Shifted by its
period it covers itself, so its first word and the one q further start a
maximal pair: equal words that differ both before and after. Conversely, a
maximal pair whose length is at least ``min_periods - 1`` times its distance
spans a run, so runs need no extension once the pairs are known.

Maximal pairs come from the tree of LCP intervals of the text's suffix array,
built bottom-up. An interval keeps the places of its suffixes in order, each
with the class of its left word. Where two intervals join, a pair is maximal if
the classes differ; only the nearest places can be close enough to span a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.words import shingles, slices

MIN_WORDS = 24
MIN_PERIODS = 3


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes of ``words``, and how many words each has in
    common with the next one. Words may be ordered in any way."""
    n = len(words)
    ranks, width = [np.unique(words, return_inverse=True)[1].astype(np.int64)], 1
    while width < n and ranks[-1].max() < n - 1:
        following = np.zeros(n, np.int64)
        following[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + following, return_inverse=True)[1].astype(np.int64))
        width *= 2
    order = np.argsort(ranks[-1], kind="stable")
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        size = 1 << level
        room = np.maximum(a, b) + size <= n
        same = room & (ranks[level][np.where(room, a, 0)] == ranks[level][np.where(room, b, 0)])
        a, b = a + size * same, b + size * same
        common[:-1] += size * same
    return order, common


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of a text, given as one number
    per word, sorted."""
    if len(words) < min_words:
        return []
    shortest = least_overlap(min_words, min_periods)
    order, common = suffix_array(words)
    left = np.unique(words, return_inverse=True)[1].tolist()
    runs: dict[tuple[int, int], int] = {}

    def join(places: list[int], others: list[int], length: int) -> list[int]:
        """The places of both intervals, whose suffixes share ``length`` words."""
        if len(places) < len(others):
            places, others = others, places
        for place in others:
            at = bisect_left(places, place)
            for near in places[max(at - 1, 0):at + 1]:
                first, distance = min(place, near), abs(place - near)
                if length >= (min_periods - 1) * distance and length + distance >= min_words \
                        and (first == 0 or left[first - 1] != left[first + distance - 1]):
                    span = first, length + distance
                    runs[span] = min(distance, runs.get(span, distance))
        for place in others:
            insort(places, place)
        return places

    repeated = common >= shortest
    repeated[1:] |= repeated[:-1].copy()
    open_intervals: list[tuple[list[int], int]] = []
    for place, shared in zip(order[repeated].tolist(), common[repeated].tolist()):
        places = [place]
        while open_intervals and open_intervals[-1][1] >= shared:
            others, length = open_intervals.pop()
            places = join(others, places, length)
        if shared >= shortest:
            open_intervals.append((places, shared))
    return sorted((start, length, period) for (start, length), period in runs.items())


def least_overlap(min_words: int, min_periods: int) -> int:
    """Words that any run has in common with itself one period further."""
    return -(-min_words * (min_periods - 1) // min_periods)


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of every run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, runs, collapsed)`` for every row of ``docs``.

    ``runs`` lists ``(start, length, period)`` in words, counted from 0, sorted.
    ``collapsed`` is the text without the words that a run repeats after its
    first period, joined by single blanks. Words are what stands between white
    space. A null or empty text has no runs and an empty ``collapsed``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    fields = ("start", "length", "period")
    run_type = pa.list_(pa.struct([(field, pa.int64()) for field in fields]))
    overlap = least_overlap(min_words, min_periods)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                repeats = with_repeated_shingles(part.column("text"), overlap)
                found, texts = [], []
                for text, repeat in zip(part.column("text").to_pylist(), repeats):
                    words = (text or "").encode().split()
                    runs = periodic_runs(word_numbers(words), min_words, min_periods) if repeat else []
                    found.append([dict(zip(fields, run)) for run in runs])
                    texts.append(b" ".join(without_repeats(words, runs) if runs else words).decode())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, run_type), pa.array(texts, pa.string())],
                                                 ["id", "runs", "collapsed"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(collapse, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string") \
        .withColumnRenamed("id", id_col)


def word_numbers(words: list) -> np.ndarray:
    """One number per word, the same for equal words."""
    numbers: dict = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))


def with_repeated_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Whether each text holds some run of ``size`` words twice; without one it
    has no periodic run of that overlap."""
    hashes, bounds = shingles(texts, size)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort([hashes, text])
    twice = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    found = np.zeros(len(texts), bool)
    found[text[order][1:][twice]] = True
    return found
