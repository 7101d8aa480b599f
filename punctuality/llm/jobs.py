"""The corpus jobs: each reads the tables of a folder and returns one result.

Labels are learned from documents whose id's checksum is not a multiple of
five; the others are held out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from punctuality.llm import (credentials, decontamination, line_dedup, near_duplicates, packing, passage_dedup,
                             periodic_runs, quality, resampling, text_rules, token_files, toxicity)
from punctuality.session import work_dir

SEQUENCE_LENGTH = 1024
MIN_WORDS = 50


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 1024."""
    return packed(read(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their place and the checksum of their ids."""
    pieces = packing.cut_documents(docs, vocabulary(), SEQUENCE_LENGTH)
    placed = packing.place_pieces(
        pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), SEQUENCE_LENGTH)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, tables_dir, "documents"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from ``labels.quality``."""
    return quality_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    measured = quality.stored_statistics(docs)
    labelled = measured.join(labels.select("doc_id", "quality"), "doc_id").where(~held_out())
    return quality.with_quality(measured, quality.fit_discriminant(labelled, "quality")) \
        .select("doc_id", held_out().alias("held_out"), "score", "predicted")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that occur, alike or nearly so, before."""
    return line_dedup.dedupe_lines(read(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per plain kind and all spans."""
    found = credentials.with_secrets(read(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, credentials.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document and whether they taint it."""
    found = decontamination.with_benchmark_hits(read(spark, tables_dir, "documents"),
                                                read(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def apply_text_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    docs = read(spark, tables_dir, "documents")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = text_rules.judge_texts(docs, min_words=MIN_WORDS)
    return judged.select("doc_id", *text_rules.MEASURES, failed.alias("base_failed"),
                         (~failed & F.col("predictable")).alias("kept"), "log_perplexity")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels.toxic``."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    network = toxicity.train(*toxicity.labelled_sample(docs, labels.where(~held_out())))
    return toxicity.with_toxicity(docs, network).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that several documents share."""
    return passage_dedup.repeated_passages(read(spark, tables_dir, "documents"))


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document, its periodic runs, the one with most periods, and checksums
    of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    most = F.reduce("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark."""
    return resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")) \
        .select("doc_id", "n_features", "weight", "score", "rank")


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report what these hold."""
    path = work_dir(spark, "llm", f"tokens-{uuid4().hex}")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, bounds = memoryview(lists.values.to_numpy()), lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[low:high]) for low, high in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             [*batch.schema.names[:3], "ids_crc32"])

    return token_files.read_token_files(spark, path) \
        .mapInArrow(sum_up, "doc_id long, start long, n_tokens long, ids_crc32 long")
