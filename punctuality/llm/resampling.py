"""Selection of the documents that resemble a target collection.

Every run of up to ``longest`` words is a feature, hashed into a bucket. A
bucket's gain is the logarithm of how much more frequent it is in the target
than in the documents; a document's weight is the sum of its features' gains.
Adding Gumbel noise to the weights and keeping the highest sums draws documents
without replacement with probabilities that follow their importance.

Texts are handled in batches joined by a separator: one pass of a pattern finds
all words, and runs that reach over a separator are masked.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.ordering import with_rank
from punctuality.llm.words import slices

# Letters, digits and all characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
BUCKETS = 10_000
MIN_WORDS = 20
SEED = 2024

_SHORT = 64
_TABLE = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def extended_crc32(crc: np.ndarray, data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The checksums ``crc``, each continued over its own part of ``data``."""
    octets, sizes = np.frombuffer(data, np.uint8), stops - starts
    order = np.argsort(-np.minimum(sizes, _SHORT + 1).astype(np.int16), kind="stable")
    state, begin = ~crc[order], starts[order]
    longer = np.searchsorted(-sizes[order].clip(max=_SHORT + 1), -np.arange(_SHORT), side="left")
    for at, active in enumerate(longer):
        if not active:
            break
        head = state[:active]
        state[:active] = _TABLE[(head ^ octets[begin[:active] + at]) & np.uint32(255)] ^ (head >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~state
    for i in np.flatnonzero(sizes > _SHORT):
        out[i] = zlib.crc32(data[starts[i] + _SHORT:stops[i]], int(out[i]))
    return out


def features(texts: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, checksum)`` of every run of up to ``longest`` words, and the
    number of words of each text. A null text has none."""
    parts = [text or b"" for text in texts.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]
    data = SEPARATOR.join(parts).lower()
    spans = np.fromiter(chain.from_iterable(map(re.Match.span, WORD.finditer(data))), np.int64).reshape(-1, 2)
    starts, stops = spans[:, 0], spans[:, 1]
    text = np.searchsorted(np.cumsum([len(part) + len(SEPARATOR) for part in parts]), starts, side="right")
    crc = extended_crc32(np.zeros(len(text), np.uint32), data, starts, stops)
    found, size = [(text, crc)], 1
    while size < longest and size < len(text):
        blank = np.full(len(crc) - 1, len(data))
        crc = extended_crc32(extended_crc32(crc[:-1], data + b" ", blank, blank + 1), data, starts[size:], stops[size:])
        inside = text[size:] == text[:-size]
        found.append((text[size:][inside], crc[inside]))
        size += 1
    return *map(np.concatenate, zip(*found)), np.bincount(text, minlength=len(parts))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = 1, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(features(part.column("text"), longest)[1] % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket int, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share in ``target`` over its share in
    ``raw`` in thousandths, rounded down; every bucket counts once more than found."""
    size, all_raw, all_target = len(raw), float(raw.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_raw + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_features, weight)`` of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, crc, words = features(part.column("text"), longest)
                weight = np.bincount(text, gains[crc % np.uint32(len(gains))], part.num_rows).astype(np.int64)
                number = np.bincount(text, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, (words, number, weight))],
                                                 ["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = MIN_WORDS, longest: int = 1,
             buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) are drawn, ranked from 1 by score, then by smaller id; the
    rank of all others is null. The noise depends on ``seed`` and the id alone,
    so rows of one id share it. Null and empty texts have no features and
    weight 0; an empty ``target`` favours rare features. Both tables name their
    texts ``text_col``; other columns are ignored.
    """
    gains = bucket_gains(*(bucket_counts(table, buckets, longest, text_col) for table in (docs, target)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.coalesce(F.floor(-1000 * F.log(-F.log(uniform))), F.lit(0))
    scored = with_weights(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + noise)
    enough = F.col("n_words") >= min_words
    ranked = with_rank(scored, enough.desc(), F.col("score").desc(), F.col(id_col))
    drawn = percent * ranked.where(enough).count() // 100
    return ranked.withColumn("rank", F.when(enough & (F.col("rank") <= drawn), F.col("rank")))
