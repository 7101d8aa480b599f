"""Exact sampling: sizes, determinism under any partitioning, refinement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punctuality.operators import sampling
from punctuality.operators.sampling import exact_flag, exact_sample, sample_size


@pytest.mark.parametrize("n,expected", [(4, 0), (15, 2), (25, 2), (5733, 573), (0, 0)])
def test_sample_size_rounds_half_to_even(n, expected):
    assert sample_size(n, 0.1) == expected


def test_split_size_rounds_up():
    assert sample_size(11, 0.2, "ceil") == 3


def _rows(spark, n, repeat_every=10):
    # Made-up rows; every tenth row is repeated, like a redelivered record.
    data = [(i, float(i % 37)) for i in range(n)]
    data += [r for r in data if r[0] % repeat_every == 0]
    return spark.createDataFrame(data, "id long, v double")


def test_exact_size_and_same_rows_whatever_the_partitioning(spark):
    df = _rows(spark, 2000)
    n = df.count()
    a = exact_sample(df.repartition(7), 0.1, 42, "ingest")
    b = exact_sample(df.coalesce(1), 0.1, 42, "ingest")
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert len(ra) == sample_size(n, 0.1)
    assert ra == rb


def test_stages_draw_independently(spark):
    df = _rows(spark, 2000)
    a = {tuple(r) for r in exact_sample(df, 0.1, 42, "ingest").collect()}
    b = {tuple(r) for r in exact_sample(df, 0.1, 42, "fact").collect()}
    assert a != b


def test_refinement_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", 3)
    df = _rows(spark, 3000)
    n = df.count()
    k = sample_size(n, 0.1)
    drawn = sampling.with_draw(df, 42, "ingest").collect()
    brute = sorted(drawn, key=lambda r: (r[sampling.DRAW], r.id, r.v))[:k]
    got = exact_sample(df, 0.1, 42, "ingest").collect()
    assert sorted((r.id, r.v) for r in got) == sorted((r.id, r.v) for r in brute)


def test_no_row_more_often_than_it_occurs(spark):
    df = spark.createDataFrame([(1, 1.0)] * 30 + [(2, 2.0)] * 5, "id long, v double")
    got = exact_sample(df, 0.5, 42, "ingest").collect()
    assert len(got) == 18
    assert sum(1 for r in got if r.id == 2) <= 5


def test_flag_marks_exactly_k_and_keeps_every_row(spark):
    df = _rows(spark, 1000)
    n = df.count()
    flagged = exact_flag(df, 0.2, 42, "split", "is_test", rounding="ceil")
    assert flagged.count() == n
    assert flagged.filter(F.col("is_test")).count() == sample_size(n, 0.2, "ceil")


def test_empty_input_gives_empty_sample(spark):
    df = spark.createDataFrame([], "id long, v double")
    assert exact_sample(df, 0.1, 42, "ingest").count() == 0
    assert exact_flag(df, 0.2, 42, "split", "is_test", rounding="ceil").count() == 0
