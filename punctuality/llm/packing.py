"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces of at most ``length`` tokens. Shortest-pack-first
histogram packing then works on the number of pieces of each length alone: it
places lengths longest first, each into the pattern with the most room left,
and keeps a count for every pattern of lengths. Its work depends on ``length``,
not on the number of documents. Pieces find their place by rank: the k-th piece
of a length takes the k-th slot that the patterns have for that length.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from punctuality.llm.words import slices
from punctuality.session import cut_lineage

# The split pattern and the special token that belong to the vocabulary file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = 0
RANK_RUN = 50_000


def byte_bpe(ranks_file: str):
    """The byte-level BPE encoder of a vocabulary file of ranks."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def cut_documents(docs: DataFrame, ranks_file: str, length: int = 1024,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``length`` token ids: ``(id_col, start, length,
    doc_tokens, ids)``.

    A document's ids are those of its text followed by the separator id 0; a
    null text counts as empty. ``start`` counts the document's ids before the
    piece and ``ids`` holds little-endian unsigned 32-bit numbers. Repeated
    rows give repeated pieces. ``ranks_file`` is read on the executors.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_bpe(ranks_file)
        end = SEPARATOR.to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch):
                rows, starts, totals, ids = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    found = tokenizer.encode_to_numpy(text or "", allowed_special="all")
                    whole = found.astype("<u4").tobytes() + end
                    for start in range(0, len(whole), 4 * length):
                        rows.append(row)
                        starts.append(start // 4)
                        totals.append(len(whole) // 4)
                        ids.append(whole[start:start + 4 * length])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(totals, pa.int64()),
                     pa.array(ids, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths, each with the number of sequences that use it.

    Lengths are placed longest first. Each goes to the patterns with the most
    room left, as often as pieces and sequences last; the pieces left over
    open sequences of their own.
    """
    by_room: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(length + 1)]
    for size in sorted(counts, reverse=True):
        left, room = counts[size], length
        while left and room >= size:
            if not by_room[room]:
                room -= 1
                continue
            number, pattern = by_room[room].pop()
            used = min(number, left)
            left -= used
            by_room[room - size].append((used, (*pattern, size)))
            if number > used:
                by_room[room].append((number - used, pattern))
        each = length // size
        for number, copies in ((left // each, each), (1, left % each)):
            if number and copies:
                by_room[length - copies * size].append((number, (size,) * copies))
    return [entry for entries in by_room for entry in entries]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """For every length, which of its ranks fall into which sequences.

    Piece ``rank`` of ``size`` belongs to the last row of that size whose
    ``rank`` is not above it. A row covers ``number`` sequences from
    ``sequence`` on, one piece each, at ``offset``.
    """
    rows, taken, sequence = [], {}, 0
    for number, pattern in patterns:
        offsets = accumulate((0, *pattern[:-1]))
        for size, offset in zip(pattern, offsets):
            rank = taken.get(size, 0)
            rows.append((size, rank, sequence, offset))
            taken[size] = rank + number
        sequence += number
    return pd.DataFrame(rows, columns=["size", "rank", "sequence", "offset"], dtype="int64") \
        .sort_values(["size", "rank"], ignore_index=True)


def place_pieces(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    ``pieces`` may carry any other columns. Every row is placed exactly once;
    a sequence's pieces follow each other from offset 0 without gaps. An empty
    table gives an empty table. The pieces are checkpointed, then ranked inside
    runs of rows, and the runs by their sizes, so a length that most pieces
    have is still ranked by many tasks.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = cut_lineage(pieces.select(*kept))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(pack_histogram(counts, length))
    dealt = (pieces.withColumn("_row", F.monotonically_increasing_id())
             .withColumn("_run", F.floor(F.col("_row") / RANK_RUN)))
    before = Window.partitionBy("length").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy("length", "_run").agg(F.count("*").alias("_n")) \
        .select("length", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_run").orderBy("_row")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1) \
        .join(runs, ["length", "_run"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    size, rank = slots["size"].to_numpy(), slots["rank"].to_numpy()
    sequence, offset = slots["sequence"].to_numpy(), slots["offset"].to_numpy()
    span = int(rank.max(initial=0)) + sum(counts.values()) + 1
    ordered = size * span + rank

    @F.pandas_udf("sequence_id long, offset long")
    def slot(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(ordered, sizes.to_numpy() * span + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + ranks.to_numpy() - rank[at],
                             "offset": offset[at]})

    return ranked.withColumn("_slot", slot(F.col("length"), F.col("_rank"))) \
        .select(*kept, "_slot.sequence_id", "_slot.offset")
