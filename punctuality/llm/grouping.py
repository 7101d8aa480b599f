"""Groups of similar texts found through shared keys.

Texts that share a key are compared in sets of a bounded number of rows and
bytes, each by one task at a time, which reports only as many links as hold a
set's similar texts together. A key of more texts is first cut into several
sets. Its best connected text is put into each, as that one joins most of them;
sets of whatever still stands apart are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.components import connected_components
from punctuality.session import cut_lineage, work_dir

MAX_BROADCAST_ROWS = 1_000_000
SET_ROWS, SET_BYTES = 256, 1 << 22
JOINT_ROWS, JOINT_BYTES = 64, 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 21


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the session's checkpoint folder."""
    path = work_dir(df.sparkSession, "llm", uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_narrow(rows: DataFrame, narrow: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join with a stored table of a few numbers per row, which is broadcast
    when it has at most ``MAX_BROADCAST_ROWS`` rows and items of lists."""
    lists = [F.size(f.name) for f in narrow.schema if f.dataType.typeName() == "array"]
    held = narrow.select(F.sum(sum(lists, F.lit(1)))).first()[0] or 0
    return rows.join(F.broadcast(narrow) if held <= MAX_BROADCAST_ROWS else narrow, on, how)


def common_items(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many items each two texts have in common, repeats counted.

    ``items`` holds the 64-bit hashes of all texts' items one text after the
    other, ``bounds`` where each begins and the last one ends.
    """
    n = len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort([text, items])
    text, items = text[order], items[order]
    at = np.arange(len(items))
    new = np.ones(len(items), bool)
    new[1:] = (items[1:] != items[:-1]) | (text[1:] != text[:-1])
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    items = items + repeat.astype(np.uint64) * _STEP
    order = np.argsort(items, kind="stable")
    text, items = text[order], items[order]
    change = np.ones(len(items) + 1, bool)
    change[1:-1] = items[1:] != items[:-1]
    several = ~(change[:-1] & change[1:])
    text, column = text[several], np.cumsum(change[:-1][several]) - 1
    common, width = np.zeros((n, n), np.float32), _CELLS // n
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((n, min(width, int(column[-1]) + 1 - low)), np.float32)
        has[text[part], column[part] - low] = 1
        common += has @ has.T
    return common


def joined(near: np.ndarray, confirm: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """For each text the first one that it is linked with, directly or through
    others. ``near`` tells which texts may be links and ``confirm`` whether two
    of them are; it is only asked for texts not yet joined."""
    root = np.full(len(near), -1)
    for first in range(len(near)):
        if root[first] >= 0:
            continue
        root[first], waiting = first, [first]
        while waiting:
            one = waiting.pop()
            others = np.flatnonzero(near[one] & (root < 0))
            if confirm:
                others = np.array([x for x in others.tolist() if confirm(one, x)], np.int64)
            root[others] = first
            waiting.extend(others.tolist())
    return root


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole sets, which come one after the other; small sets together."""
    held: list[pa.RecordBatch] = []
    rows = size = 0
    last = None
    for batch in batches:
        ids = batch.column("set").to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)])
        low = 0
        for edge in np.flatnonzero(np.concatenate([ids[:1] != last, ids[1:] != ids[:-1]])).tolist():
            if rows + edge - low >= JOINT_ROWS or size + ends[edge] - ends[low] >= JOINT_BYTES:
                yield pa.concat_batches([*held, batch.slice(low, edge - low)])
                held, rows, size, low = [], 0, 0, edge
        if len(ids):
            held.append(batch.slice(low))
            rows, size, last = rows + len(ids) - low, size + ends[-1] - ends[low], ids[-1]
    if held:
        yield pa.concat_batches(held)


def _links(sets: DataFrame, texts: DataFrame, roots: Callable[[pa.Array, np.ndarray], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that hold together what is similar within each of ``sets``."""
    kind = texts.schema["node"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_sets(batches):
            of = rows.column("set").to_numpy()
            root = roots(rows.column("text"), of[:, None] == of)
            linked = np.flatnonzero(root != np.arange(len(root)))
            if len(linked):
                nodes = rows.column("node")
                yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(root[linked]))], ["a", "b"])

    dealt = stored(sets.select("nodes").distinct().select(F.xxhash64("nodes").alias("set"), F.explode("nodes").alias("node")))
    return join_narrow(texts, dealt, "node").select("set", "node", "text") \
        .repartition("set").sortWithinPartitions("set").mapInArrow(compare, f"a {kind}, b {kind}")


def _blocks(rows: DataFrame, *by: str) -> DataFrame:
    """The nodes of each group of ``rows`` in sorted lists of bounded size."""
    sizes = cut_lineage(rows.groupBy(*by).agg(F.count("*").alias("n"), F.sum("size").alias("bytes")))
    count = F.greatest(F.ceil(F.col("n") / SET_ROWS), F.ceil(F.col("bytes") / SET_BYTES), F.lit(1))
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"sizes.{c}")) for c in by]
    return rows.alias("rows").join(sizes.select(*by, count.alias("parts")).alias("sizes"), same) \
        .groupBy(*[F.col(f"rows.{c}").alias(c) for c in by], F.expr("pmod(xxhash64(node), parts)").alias("block")) \
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))


def _with_centre(large: DataFrame) -> DataFrame:
    """Sets of each large key, all with the text that shares the most keys.

    Similar copies of one text differ from each other more than from the text
    itself, which therefore becomes the centre.
    """
    weight = large.groupBy("node").agg(F.sum("n").alias("weight"))
    centre = large.select("key", "node").join(weight, "node").groupBy("key") \
        .agg(F.min(F.struct(-F.col("weight"), "node")).alias("centre")).select("key", "centre.node")
    return _blocks(large, "key").join(centre, "key") \
        .select(F.array_sort(F.array_union("nodes", F.array("node"))).alias("nodes"))


def _between(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Sets in which all nodes of a large key meet that belong to different groups.

    Groups that fill a set have sets of their own, which need not meet.
    """
    found = cut_lineage(large.join(groups, "node", "left").select(
        "key", "node", "size", F.coalesce("component", "node").alias("of")))
    sizes = found.groupBy("key", "of").agg(F.count("*").alias("n"))
    split = sizes.groupBy("key").agg(F.count("*").alias("groups")).where("groups > 1")
    parts = cut_lineage(sizes.join(split, "key").select("key", "of", F.when(F.col("n") >= SET_ROWS, F.col("of")).alias("own")))
    blocks = cut_lineage(_blocks(found.join(parts, ["key", "of"]), "key", "own"))
    others = blocks.select("key", F.col("own").alias("own_b"), F.col("block").alias("block_b"), F.col("nodes").alias("nodes_b"))
    order = F.struct("own", "block") <= F.struct("own_b", "block_b")
    return blocks.join(others, "key").where(order & (F.col("own").isNull() | ~F.col("own").eqNullSafe(F.col("own_b")))) \
        .select(F.array_sort(F.array_union("nodes", "nodes_b")).alias("nodes"))


def linked_groups(keys: DataFrame, texts: DataFrame, roots: Callable[[pa.Array, np.ndarray], np.ndarray]) -> DataFrame:
    """``(node, component)`` of all nodes that are linked to another one.

    ``keys`` is a stored table of distinct ``(key, node, size)``, with the bytes
    of the node's text, and ``texts`` holds ``(node, text)``. ``roots`` gets
    some texts and a matrix that tells which of them to compare; it gives for each
    text the first one that it is linked with, as ``joined`` does.
    The groups are those of comparing all nodes that share a key.
    """
    shared = cut_lineage(keys.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).where("n > 1"))
    members = stored(join_narrow(keys, shared, "key"))
    fits = (F.col("n") <= SET_ROWS) & ((F.col("bytes") <= SET_BYTES) | (F.col("n") == 2))
    sets = members.where(fits).groupBy("key").agg(F.sort_array(F.collect_list("node")).alias("nodes")).select("nodes")
    large = members.where(~fits)
    if large.isEmpty():
        return cut_lineage(connected_components(_links(sets, texts, roots)))
    links = cut_lineage(_links(sets.union(_with_centre(large)), texts, roots))
    groups = cut_lineage(connected_components(links))
    more = cut_lineage(_links(_between(large, groups), texts, roots))
    if more.isEmpty():
        return groups
    return cut_lineage(connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)))
