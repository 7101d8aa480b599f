"""Builds a training corpus: documents in, packed token sequences out.

Each stage is a function ``(spark, docs, sf_dir)`` that works on all documents
its predecessor kept. ``run`` writes every stage's result as Parquet below the
session's checkpoint folder, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from punctuality.llm import decontamination, jobs, line_dedup, near_duplicates
from punctuality.llm.grouping import join_narrow, stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is listed; all columns stay."""
    return join_narrow(docs, stored(ids.distinct()), "doc_id", "left_anti").select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = jobs.quality_scores(docs, jobs.read(spark, sf_dir, "labels"))
    return _without(docs, scores.where("predicted = 0").select("doc_id"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated lines out of the texts; every document stays, and its
    ``n_chars``, if there is one, counts what is left."""
    cleaned = line_dedup.dedupe_lines(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(kind))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return _without(docs, groups.where("doc_id != group_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stems from the benchmark."""
    found = decontamination.with_benchmark_hits(docs, jobs.read(spark, sf_dir, "benchmark"))
    return _without(docs, found.where(decontamination.is_contaminated()).select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return jobs.packed(docs)


STAGES = [
    ("quality", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
