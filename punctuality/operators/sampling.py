"""Exact, seeded sampling without replacement, by hash rank.

``df.sample`` returns only about ``fraction * n`` rows, and the count changes
with the partitioning. These operators return exactly k rows: each row gets a
64-bit draw ``xxhash64("<stage>:<seed>", row columns)`` and the k smallest
draws are kept. The draw depends only on the row's content, the seed and the
stage name, so reruns on the same input (any partitioning, any cluster size,
any task retry) pick the same rows, and stages named differently draw
independently.

Finding the k-th smallest draw never sorts the whole table. A histogram of the
leading 16 bits (at most 65,536 counts) locates the bucket that holds the cut;
if that bucket is still large it is refined by the next 16 bits, and so on.
Only rows in the final bucket are ranked with a window; every other row is
kept or dropped by a plain comparison. Identical rows share a draw and are
therefore drawn together, except in the final bucket, where ``row_number``
separates them; a row never appears more often than it occurs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRAW = "_draw"
_BITS = 16
# Largest number of rows ranked by a window in a single task.
MAX_RANKED_ROWS = 1_000_000


def sample_size(n: int, fraction: float, rounding: str = "half_even") -> int:
    """Rows to keep: Python's ``round`` (half to even) or ``ceil`` of fraction*n."""
    value = fraction * n
    k = math.ceil(value) if rounding == "ceil" else round(value)
    return max(0, min(n, int(k)))


def with_draw(df: DataFrame, seed: int, stage: str, columns: list[str] | None = None) -> DataFrame:
    """Add the 64-bit draw of each row (over ``columns``, all by default)."""
    columns = columns or df.columns
    return df.withColumn(DRAW, F.xxhash64(F.lit(f"{stage}:{seed}"), *[F.col(c) for c in columns]))


def _histogram(rows: DataFrame, shift: int) -> list[tuple[int, int]]:
    """(bucket, rows) of draw >> shift, ascending; at most 2**16 buckets."""
    hist = (rows.groupBy(F.shiftright(F.col(DRAW), shift).alias("b"))
            .agg(F.count(F.lit(1)).alias("n")).collect())
    return sorted((r["b"], r["n"]) for r in hist)


def _cut(drawn: DataFrame, size) -> tuple[int, int, int, int, int]:
    """Locate the k-th smallest draw, with k = size(n).

    Returns (n, k, shift, bucket, need): rows with draw < bucket << shift are
    all kept, and ``need`` more are taken, by rank, from the rows with
    draw >> shift == bucket. The first histogram also counts the rows, so
    the input is scanned once to find the cut.
    """
    hist = _histogram(drawn, 64 - _BITS)
    n = sum(c for _, c in hist)
    k = size(n)
    if k <= 0 or k >= n:
        return n, k, 0, 0, 0
    below, shift = 0, 64 - _BITS
    while True:
        running = below
        for bucket, count in hist:
            if running + count >= k:
                break
            running += count
        if count <= MAX_RANKED_ROWS or shift == 0:
            return n, k, shift, bucket, k - running
        below, prev = running, shift
        shift -= _BITS
        rows = drawn.filter(F.shiftright(F.col(DRAW), prev) == F.lit(bucket))
        hist = _histogram(rows, shift)


def _split_at(drawn: DataFrame, size):
    """(n, k, kept_condition, ranked) describing the k smallest draws."""
    n, k, shift, bucket, need = _cut(drawn, size)
    if k <= 0:
        return n, k, F.lit(False), None
    if k >= n:
        return n, k, F.lit(True), None
    lower = bucket << shift  # fits in a signed long: bucket was shifted down
    in_bucket = F.shiftright(F.col(DRAW), shift) == F.lit(bucket)
    order = [F.col(DRAW)] + [F.col(c) for c in drawn.columns if c != DRAW]
    ranked = (drawn.filter(in_bucket)
              .withColumn("_rank", F.row_number().over(
                  Window.partitionBy(F.shiftright(F.col(DRAW), shift)).orderBy(*order))))
    return n, k, (F.col(DRAW) < F.lit(lower)), (ranked, in_bucket, need)


def draw_sample(df: DataFrame, fraction: float, seed: int, stage: str,
                rounding: str = "half_even") -> tuple[DataFrame, int, int]:
    """(sample, n, k): exactly k = ``sample_size(n, fraction, rounding)`` of
    the n rows of ``df``."""
    drawn = with_draw(df, seed, stage)
    n, k, kept, ranked = _split_at(drawn, lambda rows: sample_size(rows, fraction, rounding))
    if ranked is None:
        return drawn.filter(kept).drop(DRAW), n, k
    ranked_df, _, need = ranked
    take = ranked_df.filter(F.col("_rank") <= F.lit(need)).drop("_rank")
    return drawn.filter(kept).unionByName(take).drop(DRAW), n, k


def exact_sample(df: DataFrame, fraction: float, seed: int, stage: str,
                 rounding: str = "half_even") -> DataFrame:
    """Exactly ``sample_size(n, fraction, rounding)`` of the n rows of ``df``."""
    return draw_sample(df, fraction, seed, stage, rounding)[0]


def exact_flag(df: DataFrame, fraction: float, seed: int, stage: str, flag: str,
               rounding: str = "half_even") -> DataFrame:
    """Every row of ``df`` with boolean ``flag`` true on exactly
    ``sample_size(n, fraction, rounding)`` of them."""
    return _flag_smallest(with_draw(df, seed, stage), lambda n: sample_size(n, fraction, rounding), flag)


def _flag_smallest(drawn: DataFrame, size, flag: str) -> DataFrame:
    _, _, kept, ranked = _split_at(drawn, size)
    if ranked is None:
        return drawn.withColumn(flag, kept).drop(DRAW)
    ranked_df, in_bucket, need = ranked
    outside = drawn.filter(~in_bucket).withColumn(flag, kept)
    inside = ranked_df.withColumn(flag, F.col("_rank") <= F.lit(need)).drop("_rank")
    return outside.unionByName(inside).drop(DRAW)


def draw_copies(df: DataFrame, copies: str, fraction: float, seed: int, stage: str, drawn: str = "drawn",
                rounding: str = "half_even") -> tuple[DataFrame, int, int]:
    """(``df`` with ``drawn``, n, k) for rows that stand for ``copies`` equal rows
    each, n in all: ``drawn`` says how many of them belong to a sample of exactly
    k = ``sample_size(n, fraction, rounding)``.

    Each row gives its share k / n of its copies, rounded down. The copies still
    missing come one each from the rows of smallest draw, where a draw is smaller
    the larger the part of the share that was cut off. Rows of one copy are thus
    drawn as ``draw_sample`` draws them. ``df`` is read several times.
    """
    n = df.agg(F.sum(copies)).first()[0] or 0
    k = sample_size(n, fraction, rounding)
    if k in (0, n):
        return df.withColumn(drawn, F.col(copies) if k else F.lit(0).cast("long")), n, k
    share = F.col(copies) * F.lit(k / n)
    shares = df.withColumn(drawn, F.least(F.floor(share), F.col(copies) - 1))
    missing = k - shares.agg(F.sum(drawn)).first()[0]
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{stage}:{seed}"), *[F.col(c) for c in df.columns]), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    ranked = shares.withColumn(DRAW, (even / (even + share - F.col(drawn)) * F.lit(2.0 ** 62)).cast("long"))
    flagged = _flag_smallest(ranked, lambda _: missing, "_one_more")
    return flagged.withColumn(drawn, F.col(drawn) + F.col("_one_more").cast("long")).drop("_one_more"), n, k
