"""Passages that repeat across documents, wherever they stand in a text.

Every run of fifty words is a paragraph. It repeats if its five-word shingles
have a Jaccard similarity of 0.8 or more with those of another text, which a
changed, added or missing word still allows. At least 25 words in a row are then
the same in both. A text's keys are runs of 13 words: of every 25 words in a row
it has the one of smallest hash, so such texts share a key.

Each text is first compared with the first text that has one of its keys. Where a
key does not lie in a passage found that way, the words around it are then compared
with those around it in all other texts that have the key. Equal texts are compared with their first one alone.
Documents linked by repeated paragraphs form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from punctuality.llm.components import connected_components
from punctuality.llm.grouping import join_narrow, joined, stored, whole_sets
from punctuality.llm.words import run_hashes, shingles, slices, utf8, word_hashes, word_spans
from punctuality.session import cut_lineage

PARAGRAPH, SHINGLE = 50, 5
SHINGLES = PARAGRAPH - SHINGLE + 1
KEY, SAME_WORDS = 13, 25
BLOCK = 128

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SPANS_SQL = "array<struct<start:int,end:int>>"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over ``values[i:i + size]`` for every i with a whole window."""
    out, width = values, 1
    while 2 * width <= size:
        out, width = pick(out[:-width], out[width:]), 2 * width
    rest = size - width
    return pick(out[:len(out) - rest], out[rest:]) if rest else out


def _key_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, key, word)`` of every key of all texts and the word where it begins."""
    data, bounds = utf8(texts)
    starts, stops, first = word_spans(data, bounds)
    if len(starts) < SAME_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(starts) - KEY + 1)
    hashes = run_hashes(word_hashes(data, starts, stops), at, at + KEY)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    runs = SAME_WORDS - KEY + 1
    least = _sliding(hashes, runs, np.minimum)
    least[text[:len(least)] != text[SAME_WORDS - 1:]] = 0
    around = np.concatenate([np.zeros(runs - 1, np.uint64), least, np.zeros(runs - 1, np.uint64)])
    found = np.flatnonzero((_sliding(around, runs, np.maximum) == hashes) & (hashes > 0))
    return text[found], hashes[found].view(np.int64), found - first[text[found]]


def paragraph_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, key)``, distinct, for the texts that have a paragraph."""
    text, key, _ = _key_places(texts)
    _, bounds = shingles(texts, SHINGLE)
    long = np.diff(bounds)[text] >= SHINGLES
    found = np.unique(np.column_stack([text[long], key[long]]), axis=0)
    return found[:, 0], found[:, 1]


def _repeating(shared: np.ndarray, similarity: float) -> np.ndarray:
    """Which paragraphs repeat, given how many shingles are shared before each one."""
    common = shared[..., SHINGLES:] - shared[..., :-SHINGLES]
    return common >= similarity * (2 * SHINGLES - common)


def _hits(mine: np.ndarray, theirs: np.ndarray, similarity: float) -> np.ndarray:
    """First words of the paragraphs of one text that repeat in another one."""
    if len(mine) < SHINGLES:
        return np.zeros(0, np.int64)
    return np.flatnonzero(_repeating(np.concatenate([[0], np.cumsum(np.isin(mine, theirs))]), similarity))


def _covered(words: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Whether the key that begins at each of ``words`` lies in one of the paragraphs."""
    last = np.concatenate([[-PARAGRAPH], hits])[np.searchsorted(hits, words, side="right")]
    return words + KEY <= last + PARAGRAPH


def _passages(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Character spans of the paragraphs that begin at the words ``hits``."""
    if not len(hits):
        return []
    data = np.frombuffer(text.encode(), np.uint8)
    starts, stops, _ = word_spans(data, np.array([0, len(data)]))
    gaps = np.flatnonzero(np.diff(hits) > PARAGRAPH)
    low = starts[hits[np.concatenate([[0], gaps + 1])]]
    high = stops[hits[np.concatenate([gaps, [len(hits) - 1]])] + PARAGRAPH - 1]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": a, "end": b} for a, b in zip(characters[low].tolist(), characters[high].tolist())]


def _contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, key, start, stop)``: for every key the bytes of its text, counted
    from there, that all paragraphs around it span; equal ones once."""
    text, key, word = _key_places(texts)
    data, bounds = utf8(texts)
    starts, stops, first = word_spans(data, bounds)
    low = np.maximum(word + KEY - PARAGRAPH, 0) + first[text]
    high = np.minimum(word + PARAGRAPH + first[text], first[text + 1])
    same = np.column_stack([text, key, run_hashes(word_hashes(data, starts, stops), low, high).view(np.int64)])
    one = np.unique(same, axis=0, return_index=True)[1]
    text, low, high = text[one], low[one], high[one]
    return text, key[one], starts[low] - bounds[text], stops[high - 1] - bounds[text]


def paragraph_matches(texts: pa.Array, met: np.ndarray, similarity: float = 0.8) \
        -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each short text ``(text, others, repeats)``: the texts it may share a
    paragraph with, and for each of them which paragraphs repeat there. ``met``
    tells which texts to compare."""
    items, bounds = shingles(texts, SHINGLE)
    _, items = np.unique(items, return_inverse=True)
    pairs = np.unique(items * len(texts) + np.repeat(np.arange(len(texts)), np.diff(bounds)))
    holder, begin = pairs % len(texts), np.searchsorted(pairs, np.arange(items.max(initial=-1) + 2) * len(texts))
    for one in np.flatnonzero((np.diff(bounds) >= SHINGLES) & met.any(axis=1)).tolist():
        mine = items[bounds[one]:bounds[one + 1]]
        counts = begin[mine + 1] - begin[mine]
        place = np.repeat(np.arange(len(mine)), counts)
        owner = holder[np.arange(len(place)) + np.repeat(begin[mine] - np.cumsum(counts) + counts, counts)]
        common = np.bincount(owner, minlength=len(texts))
        others = np.flatnonzero(met[one] & (common >= similarity * (2 * SHINGLES - common)))
        if len(others):
            row = np.full(len(texts), -1)
            row[others] = np.arange(len(others))
            kept = row[owner] >= 0
            shared = np.zeros((len(others), len(mine) + 1), np.int32)
            shared[row[owner[kept]], place[kept] + 1] = 1
            yield one, others, _repeating(np.cumsum(shared, axis=1), similarity)


def _open_keys(members: DataFrame, covered: DataFrame) -> DataFrame:
    """``(node, wanted)``: the keys to compare again, with their sets.

    A key is open in a text if the comparison with the key's first text did not
    cover it. Open texts and all texts of a key are dealt into blocks of about
    ``BLOCK``; each two blocks form a set, so every open text meets all others."""
    kept = stored(members.where("n > 2").join(covered.withColumn("covered", F.lit(True)), ["a", "b", "key"], "left")
                  .select("key", F.col("a").alias("node"), F.col("covered").isNull().alias("open")))
    blocks = kept.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts"),
                                     F.ceil(F.count_if("open") / BLOCK).alias("open_parts")).where("open_parts > 0")
    sets = F.expr("""array_distinct(concat(
        transform(sequence(0L, open_parts - 1), i -> i * parts + pmod(xxhash64(node), parts)),
        if(open, transform(sequence(0L, parts - 1), j -> pmod(xxhash64(node), open_parts) * parts + j), array())))""")
    return kept.join(blocks, "key").select("node", "key", "open", F.explode(sets).alias("cell")) \
        .groupBy("node").agg(F.collect_list(F.struct("key", F.xxhash64("key", "cell").alias("set"), "open")).alias("wanted"))


def _compare_around(wanted: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``(a, b, mine, removed)``: passages of ``a`` that repeat around a key of
    ``wanted``, apart for those that an earlier text has, and a text ``b`` that
    ``a`` is linked with."""
    kind = texts.schema["node"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                whole = [text.encode() for text in part.column("text").to_pylist()]
                sets = [{} for _ in whole]
                for known, wanted in zip(sets, part.column("wanted").to_pylist()):
                    for w in wanted:
                        known.setdefault(w["key"], []).append((w["set"], w["open"]))
                rows = [(number, at, is_open, len(whole[at][:low].decode()), whole[at][low:high].decode())
                        for at, key, low, high in zip(*(x.tolist() for x in _contexts(part.column("text"))))
                        for number, is_open in sets[at].get(key, ())]
                if rows:
                    number, at, is_open, offset, text = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number, pa.int64()), part.column("node").take(pa.array(at)), pa.array(is_open),
                         pa.array(offset, pa.int32()), pa.array(text)], ["set", "node", "open", "offset", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_sets(batches):
            of, node = rows.column("set").to_numpy(), rows.column("node").dictionary_encode().indices.to_numpy()
            is_open = rows.column("open").to_numpy(zero_copy_only=False)
            met = (of[:, None] == of) & (node[:, None] != node) & (is_open[:, None] | is_open)
            near, found = np.zeros(met.shape, bool), []
            for one, others, repeats in paragraph_matches(rows.column("text"), met, similarity):
                near[one, others] = repeats.any(axis=1)
                for removed, part in ((True, repeats[others < one]), (False, repeats[others > one])):
                    if part.any():
                        found.append((one, removed, np.flatnonzero(part.any(axis=0))))
            if found:
                ones = pa.array([one for one, _, _ in found])
                root = joined(near | near.T)[ones.to_numpy()]
                spans = [[{"start": span["start"] + offset, "end": span["end"] + offset} for span in _passages(text, hits)]
                         for text, offset, (_, _, hits) in zip(rows.column("text").take(ones).to_pylist(),
                                                               rows.column("offset").take(ones).to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node").take(ones), rows.column("node").take(pa.array(root)), pa.array(spans, _SPANS),
                     pa.array([removed for _, removed, _ in found])], ["a", "b", "mine", "removed"])

    # A fixed number, as the work grows faster than the bytes that Spark sizes partitions by.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return join_narrow(texts, wanted, "node").select("node", "text", "wanted") \
        .mapInArrow(cut, f"set long, node {kind}, open boolean, offset int, text string") \
        .repartition(parts, "set").sortWithinPartitions("set", "node") \
        .mapInArrow(compare, f"a {kind}, b {kind}, mine {_SPANS_SQL}, removed boolean")


def _with_span(done: Column, span: Column) -> Column:
    """``done`` with the next span, which is joined to the last one if they overlap."""
    last = F.get(done, F.size(done) - 1)
    longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    return F.when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))) \
        .otherwise(F.concat(done, F.array(span)))


def repeated_passages(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id_col, start, end, removed, group_id)`` for every repeated passage.

    ``start`` and ``end`` count characters. A passage is to be removed where an
    earlier document (smaller id) of the group has it too; the occurrence that
    stays is listed with ``removed`` false. ``group_id`` is the smallest id of
    the documents that repeated passages link. Documents without a passage of
    fifty words that occurs elsewhere are absent, as are null and short texts.
    Where two documents share more of a passage than its first one has, up to
    fifty words at its edges can be missing from the span.
    """
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    kind = texts.schema["node"].dataType.simpleString()
    digest = F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")
    first = stored(texts.select("node", digest).groupBy("digest").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                   .where("first != last").select("digest", "first"))
    marked = join_narrow(texts.select("node", "text", digest), first, "digest", "left")

    def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, key = paragraph_keys(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(key), part.column("node").take(pa.array(text))], ["key", "node"])

    keys = stored(marked.where("first is null or node = first").select("node", "text")
                  .mapInArrow(find_keys, f"key long, node {kind}"))
    shared = cut_lineage(keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last"), F.count("*").alias("n"))
                         .where("b != last").select("key", "b", "n"))
    members = stored(join_narrow(keys.withColumnRenamed("node", "a"), shared, "key").where("a != b"))
    copies = marked.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    pairs = stored(members.select("a", "b").union(copies).distinct())
    later = join_narrow(texts.withColumnRenamed("node", "a"), pairs, "a")
    earlier = join_narrow(texts.select(F.col("node").alias("b"), F.col("text").alias("other")),
                          pairs.select("b").distinct(), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", "other"):
                text, key, word = _key_places(part.column("text"))
                low = np.searchsorted(text, np.arange(part.num_rows + 1))
                (mine, at), (theirs, there) = (shingles(part.column(c), SHINGLE) for c in ("text", "other"))
                columns = [[], [], []]
                for i, (x, y) in enumerate(zip(part.column("text").to_pylist(), part.column("other").to_pylist())):
                    x_items, y_items = mine[at[i]:at[i + 1]], theirs[there[i]:there[i + 1]]
                    hits, own = _hits(x_items, y_items, similarity), slice(low[i], low[i + 1])
                    inside = _covered(word[own], hits)
                    columns[0].append(_passages(x, hits))
                    columns[1].append(_passages(y, _hits(y_items, x_items, similarity)))
                    columns[2].append(np.setdiff1d(key[own][inside], key[own][~inside]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(columns[0], _SPANS), pa.array(columns[1], _SPANS),
                     pa.array(columns[2], pa.list_(pa.int64()))], ["a", "b", "mine", "theirs", "covered"])

    found = stored(later.join(earlier, "b").select("a", "b", "text", "other")
                   .mapInArrow(compare, f"a {kind}, b {kind}, mine {_SPANS_SQL}, theirs {_SPANS_SQL}, covered array<long>")
                   .where("size(mine) > 0"))
    wanted = stored(_open_keys(members, found.select("a", "b", F.explode("covered").alias("key"))))
    more = stored(_compare_around(wanted, texts, similarity))
    groups = cut_lineage(connected_components(found.select("a", "b").union(more.select("a", "b"))))
    spans = found.select(F.col("a").alias("node"), F.inline("mine")).withColumn("removed", F.lit(True)) \
        .union(found.select(F.col("b").alias("node"), F.inline("theirs")).withColumn("removed", F.lit(False))) \
        .union(more.select(F.col("a").alias("node"), "removed", F.inline("mine")).select("node", "start", "end", "removed"))
    merged = F.reduce(F.array_sort(F.collect_set(F.struct("start", "end"))), F.array().cast(_SPANS_SQL), _with_span)
    spans = spans.groupBy("node", "removed").agg(merged.alias("spans")).select("node", "removed", F.inline("spans"))
    return spans.groupBy("node", "start", "end").agg(F.max("removed").alias("removed")).join(groups, "node") \
        .select(F.col("node").alias(id_col), "start", "end", "removed", F.col("component").alias("group_id"))
