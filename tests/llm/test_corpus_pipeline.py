"""The stages that filter a corpus, on small tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

FILTERS = {name: stage for name, stage in pipeline.STAGES if name != "packing"}


@pytest.fixture(scope="module")
def tables(spark, prose, tmp_path_factory):
    """A folder with labels of made-up good and bad texts and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, prose(i, 120) if i % 2 else "!! $$ 77 " * (20 + i)) for i in range(100, 180)]
    spark.createDataFrame([(i, i % 2, 0) for i, _ in docs], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(7, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


@pytest.fixture(scope="module")
def corpus(spark, prose, tables):
    """Null, empty, repeated, edited and tainted texts; two rows are equal."""
    line = prose(3, 40)
    odd = [(0, None), (1, ""), (2, prose(1, 200)), (3, prose(1, 200) + " end"), (4, f"{line}\n{prose(4, 90)}"),
           (5, f"{line}\n{prose(5, 90)}"), (6, f"{prose(6, 50)} {prose(7, 30)}"), (8, prose(8, 99)), (8, prose(8, 99))]
    return spark.createDataFrame(odd + tables[1], "doc_id long, text string").withColumn("_removed0", F.lit("own")) \
        .withColumn("n_chars", F.length("text")).withColumn("node", F.lit(1))


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns_and_take_no_rows(spark, tables, corpus, name):
    if name != "quality":
        none = FILTERS[name](spark, corpus.limit(0), tables[0])
        assert none.columns == corpus.columns and none.count() == 0
    some = FILTERS[name](spark, corpus, tables[0])
    assert some.schema.simpleString() == corpus.schema.simpleString()
    assert {r._removed0 for r in some.collect()} == {"own"}


def test_quality_stage_drops_what_resembles_bad_texts(spark, tables, corpus):
    kept = {r.doc_id for r in pipeline.keep_quality(spark, corpus, tables[0]).collect()}
    assert {2, 3, 4, 5, 6, 8} | {i for i, _ in tables[1] if i % 2} <= kept
    assert not kept & {i for i, _ in tables[1] if i % 2 == 0}


def test_line_stage_cuts_the_later_line_only(spark, tables, corpus, prose):
    kept = {r.doc_id: r for r in pipeline.drop_repeated_lines(spark, corpus.where("doc_id < 7"), tables[0]).collect()}
    assert len(kept) == 7 and kept[0].text is None and kept[1].text == ""
    assert kept[4].text == f"{prose(3, 40)}\n{prose(4, 90)}" and kept[5].text == prose(5, 90)
    assert kept[5].n_chars == len(prose(5, 90))


def test_near_duplicate_stage_keeps_one_of_each_group(spark, tables, corpus):
    kept = [r.doc_id for r in pipeline.drop_near_duplicates(spark, corpus.where("doc_id < 9"), tables[0]).collect()]
    assert sorted(kept) == [0, 2, 4, 5, 6, 8, 8]


def test_benchmark_stage_drops_tainted_texts(spark, tables, corpus):
    kept = {r.doc_id for r in pipeline.drop_contaminated(spark, corpus.where("doc_id < 9"), tables[0]).collect()}
    assert kept == {0, 1, 2, 3, 4, 5, 8}


def test_packing_places_every_document(spark, tables, corpus):
    placed = pipeline.pack(spark, corpus.where("doc_id < 7"), tables[0])
    assert {r.doc_id for r in placed.collect()} == set(range(7))
    assert pipeline.pack(spark, corpus.limit(0), tables[0]).count() == 0
