"""Token ids of documents in Parquet files that can be read in parts.

Files hold one row per document, in order of its id, with the ids of its tokens
as a list column. Token ids are dictionary encoded, document ids and positions
as differences. Row groups and pages are small enough that a reader who wants
some documents, or only their lengths, skips the rest through the page index.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from punctuality.llm.ordering import sorted_table
from punctuality.llm.words import slices

END_ID = 1
SEPARATOR = "\0"
MARKS = ".,;:!?"
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 500_000


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and splits words from
    punctuation, so each distinct word needs to be encoded only once. The first
    few hundred thousand words are remembered, also by later tasks of a worker."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.separator_id, = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word. Words are encoded a hundred at a time with a
        separator between them; a group in which a word holds the separator's
        id itself is encoded word by word."""
        groups = [words[at:at + 100] for at in range(0, len(words), 100)]
        joined = [f" {SEPARATOR} ".join(group) for group in groups]
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoding.ids, np.int32)
            cuts = np.flatnonzero(ids == self.separator_id)
            if len(cuts) == len(group) - 1:
                data, cuts = ids.tobytes(), (4 * cuts).tolist()
                yield from (data[low:high] for low, high in zip([0, *(cut + 4 for cut in cuts)], [*cuts, len(data)]))
            else:
                for single in self.tokenizer.encode_batch_fast(group, add_special_tokens=False):
                    yield array("i", single.ids).tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the bounds of each; a null text is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = list(map(without_marks, coded.dictionary.to_numpy(zero_copy_only=False).tolist()))
        new = list({piece for pieces in distinct for piece in pieces} - self.known.keys())
        self.known.update(zip(new, self.encode_words(new)))
        codes = [self.known[word] + self.known[marks] for word, marks in distinct]
        if len(self.known) > REMEMBERED_WORDS:
            for word in new:
                del self.known[word]
        ends = np.cumsum([0, *map(len, codes)]) // 4
        by_word = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), np.int32)))
        found = by_word.take(coded.indices)
        total = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())]).astype(np.int64)
        return found.flatten().to_numpy(), total[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])]


def without_marks(word: str) -> tuple[str, str]:
    """``word`` and the punctuation that ends it, if that follows a letter or digit."""
    core = word.rstrip(MARKS)
    return (core, word[len(core):]) if core[-1:].isalnum() else (word, "")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token ids of ``docs``, each followed by ``end_id``, to the new folder ``path``.

    Rows are in ascending order of id over all files; null ids come first, and
    rows of one id are ordered by the hash of their text. A null text counts as
    empty and holds ``end_id`` alone. The tokenizer file is read on the
    executors. There are as many files as ``spark.sql.shuffle.partitions``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part_id, before = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                ids, bounds = encoder(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.full(part.num_rows, part_id, np.int32)),
                     pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))],
                    ["id", "part", "first", "n_tokens", "ids"])
                before += int(bounds[-1])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = sorted_table(rows, F.col("id").asc_nulls_first(), F.xxhash64("text"), partitions=files) \
        .mapInArrow(encode, f"id {kind}, part int, first long, n_tokens long, ids array<int>")
    encoded.withColumnRenamed("id", id_col).write.options(**{
        "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows, "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ids.list.element": "true", "parquet.enable.dictionary#part": "true",
    }).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: id, ``start`` (how many ids all documents
    before it have), ``n_tokens`` and ``ids``.

    Positions follow from the lengths alone. A reader that selects no ``ids``
    does not load them, and a filter on the id reads only the pages that match.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(sizes), "part") \
        .select(files.columns[0], (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
