"""Benchmark decontamination: test items that occur in training texts.

Texts and items are reduced to lower-cased words. An item occurs where thirteen
of its words follow each other in a text (or all its words, if it has fewer).
One Aho-Corasick automaton holds every seventh run of seven words of every
item: each run of thirteen item words contains one of these, so the automaton
needs no more room than the items. A text is scanned once, and a hit is
extended word by word to the whole common run.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from punctuality.llm.words import slices

WINDOW = 13
ANCHOR = (WINDOW + 1) // 2
MAX_ITEM_BYTES = 128 << 20

# ASCII letters and digits and all other characters beyond ASCII make words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def item_words(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8; a null text has none."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemIndex:
    """Finds where items occur in a text."""

    def __init__(self, items: list[tuple[object, str | None]]):
        import ahocorasick
        self._items = [(key, words) for key, text in items if (words := item_words(text))]
        anchors: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words) in enumerate(self._items):
            if len(words) <= WINDOW:
                anchors[self._join(words)].append((number, 0))
            else:
                for at in range(0, len(words) - ANCHOR + 1, ANCHOR):
                    anchors[self._join(words[at:at + ANCHOR])].append((number, at))
        self._automaton = ahocorasick.Automaton()
        for anchor, places in anchors.items():
            self._automaton.add_word(anchor, (len(anchor), places))
        if anchors:
            self._automaton.make_automaton()

    @staticmethod
    def _join(words: list[bytes]) -> str:
        return (b" " + b" ".join(words) + b" ").decode("latin-1")

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int, object]]]:
        """The number of words of a text, and ``(first word, end, item key)`` of
        every longest run that it shares with an item."""
        words = item_words(text)
        if not words or not self._items:
            return len(words), []
        runs, starts, done = [], None, {}
        for end, (size, places) in self._automaton.iter(self._join(words)):
            starts = starts or list(accumulate((len(w) + 1 for w in words), initial=0))
            first = bisect_right(starts, end + 1 - size) - 1
            for number, at in places:
                key, item = self._items[number]
                if done.get((number, first - at), -1) > first:
                    continue
                low, high = first, first + (ANCHOR if len(item) > WINDOW else len(item))
                while low and at - (first - low) and words[low - 1] == item[at - (first - low) - 1]:
                    low -= 1
                while high < len(words) and high - first + at < len(item) and words[high] == item[high - first + at]:
                    high += 1
                done[number, first - at] = high
                if high - low >= min(WINDOW, len(item)):
                    runs.append((low, high, key))
        return len(words), runs


def covered(runs: list[tuple[int, int, object]]) -> int:
    """Words inside any of the runs."""
    total = reach = 0
    for low, high, _ in sorted(runs, key=lambda run: run[:2]):
        total += max(0, high - max(low, reach))
        reach = max(reach, high)
    return total


def with_benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_hit, hits)`` for every row of ``docs``.

    ``hits`` lists each common run as ``(start, end, item_id)`` in characters
    of the original text, ``n_hit`` counts the words inside them. Null texts
    and texts or items without words have no hits. Every task holds all items,
    so more than ``MAX_ITEM_BYTES`` of them raise an error: pass such a set in
    parts.
    """
    size = items.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes; pass it in parts of {MAX_ITEM_BYTES}")
    known = docs.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.select(F.col(item_id_col).cast("string"), item_text_col).distinct().collect()])
    id_type = docs.schema[id_col].dataType.simpleString()
    hit = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("item_id", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(known.value)
        for batch in batches:
            for part in slices(batch):
                sizes, counts, hits = [], [], []
                for text in part.column("text").to_pylist():
                    number, runs = index.find(text)
                    places = [m.span() for m in WORD.finditer(text)] if runs else []
                    sizes.append(number)
                    counts.append(covered(runs))
                    hits.append([{"start": places[low][0], "end": places[high - 1][1], "item_id": key}
                                 for low, high, key in runs])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(hits, pa.list_(hit))], ["id", "n_words", "n_hit", "hits"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(scan, f"id {id_type}, n_words long, n_hit long, "
                          "hits array<struct<start:int,end:int,item_id:string>>") \
        .withColumnRenamed("id", id_col)


def is_contaminated() -> Column:
    """Whether at least a twentieth of a text's words stem from test items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
