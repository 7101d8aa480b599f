"""Near-duplicate documents by weighted MinHash over five-word shingles.

A text is the multiset of its shingles. BagMinHash gives every unit of a
shingle's weight a Poisson process of points in time, each point aiming at one
register; a register keeps the earliest point. Two texts agree in a register
with the probability of their multiset Jaccard similarity. The weight axis is
split into doubling intervals with a process of their own, so a shingle that
occurs a thousand times costs ten processes, and a process stops once all
registers of the text hold earlier points.

Registers are banded to find candidates, whose multiset overlap is then
computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.grouping import common_items, join_narrow, joined, linked_groups, stored
from punctuality.llm.words import mix, multisets, shingles, slices

BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
SHINGLE = 5
NEVER = np.iinfo(np.int64).max

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TICKS = float(1 << 44)


def signatures(text: np.ndarray, item: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Earliest point of every register, ``(texts, REGISTERS)``, from the
    distinct items of each text and their counts. Times are whole ticks, so
    sums do not depend on the order of addition. A text without items has
    ``NEVER`` everywhere."""
    registers = np.full(texts * REGISTERS, NEVER)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(item)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(low, 1)
    text, top = text[at], count[at]
    seed = mix(item[at] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
    clock, step = np.zeros(len(at), np.int64), 0
    while len(seed):
        many = int(np.clip((1 << 16) // len(seed), 1, 128))
        steps = (np.arange(step + 1, step + many + 1, dtype=np.uint64)) * _STEP
        draw = mix(seed[:, None] + steps)
        gap = -np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / (REGISTERS * width[:, None])
        times = clock[:, None] + np.cumsum((gap * _TICKS).astype(np.int64), axis=1)
        aim = mix(draw)
        place = low[:, None] + width[:, None] * ((aim & np.uint64(0xFFFFFFFF)) * 2.0 ** -32)
        register = text[:, None] * REGISTERS + ((aim >> np.uint64(32)) % np.uint64(REGISTERS)).astype(np.int64)
        inside = place < top[:, None]
        np.minimum.at(registers, register[inside], times[inside])
        clock, step = times[:, -1], step + many
        going = clock < registers.reshape(texts, REGISTERS).max(axis=1)[text]
        seed, clock, text, top, low, width = (x[going] for x in (seed, clock, text, top, low, width))
    return registers.reshape(texts, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One number per band of every signature, different for each band."""
    grouped = registers.astype(np.uint64).reshape(len(registers), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, grouped.shape[:2])
    for row in range(ROWS):
        keys = mix(keys + grouped[:, :, row])
    return keys.astype(np.int64)


def similarities(texts: pa.Array) -> np.ndarray:
    """Multiset Jaccard similarity of the shingles of each two texts; 0 if both
    have no words."""
    items, bounds = shingles(texts, SHINGLE)
    common, size = common_items(items, bounds), np.diff(bounds)
    return common / np.maximum(size[:, None] + size - common, 1)


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, bounds = shingles(part.column("text"), SHINGLE)
            keys = band_keys(signatures(*multisets(hashes, bounds), part.num_rows))
            offsets = np.concatenate([[0], np.cumsum(np.where(np.diff(bounds) > 0, BANDS, 0))])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[np.diff(bounds) > 0].ravel()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("node", "digest", "size")), lists],
                                             ["node", "digest", "size", "bands"])


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``(id_col, group_id)`` for every row of ``docs``.

    ``group_id`` is the smallest id among the texts that are linked, directly
    or through others, by at least ``similarity``; a text without a near
    duplicate is its own group. Equal texts always share a group, empty and
    null texts as well. Rows with the same id count as one document.
    """
    texts = docs.select(F.col(id_col).alias("node"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    digest = F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")
    kind = texts.schema["node"].dataType.simpleString()
    first = stored(texts.select("node", digest).groupBy("digest").agg(F.min("node").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first"))
    size = F.octet_length("text").alias("size")
    signed = texts.select("node", digest, "text", size) \
        .mapInArrow(_with_bands, f"node {kind}, digest binary, size int, bands array<long>")
    members = stored(join_narrow(signed, first, "digest", "left").withColumn("first", F.coalesce("first", "node"))
                     .select("node", "first", "size", F.when(F.col("node") == F.col("first"), F.col("bands")).alias("bands")))
    keys = members.select(F.explode("bands").alias("key"), "node", "size")
    groups = linked_groups(keys, texts, lambda some, met: joined(met & (similarities(some) >= similarity)))
    return members.select(F.col("node").alias(id_col), F.col("first").alias("node")).join(groups, "node", "left") \
        .select(id_col, F.coalesce("component", "node").alias("group_id"))
