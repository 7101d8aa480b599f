"""Periodic runs, resampling and token files against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings, strategies as st

from punctuality.llm import jobs, periodic_runs, resampling, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_runs(words, min_words, min_periods):
    """Every period is tried at every place."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(min_words, min_periods * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9), st.integers(0, 60),
       st.sampled_from([(24, 3), (6, 2), (9, 3), (10, 4)]))
def test_periodic_runs_equal_plain_search(words, period, tail, limits):
    words = words + [words[i % min(period, len(words))] for i in range(tail if words else 0)]
    assert periodic_runs.periodic_runs(np.array(words, np.int64), *limits) == plain_runs(words, *limits)


def test_collapsed_texts(documents, prose):
    line = prose(1, 9)
    texts = [None, "", " \n ", line, f"a b\n{' '.join([line] * 4)} end", " ".join(["x"] * 200_000), "x " * 23, "é x y " * 12]
    docs = documents(*texts, texts[4])
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    assert [found[i] for i in range(4)] == [([], ""), ([], ""), ([], ""), ([], line)]
    assert found[4] == found[8] == ([(2, 36, 9)], f"a b {line} end")
    assert found[5] == ([(0, 200_000, 1)], "x") and found[6] == ([], " ".join(["x"] * 23))
    assert found[7] == ([(0, 24, 2)], "é x y")
    report = {r.doc_id: r for r in jobs.report_periodic_runs(docs).collect()}
    assert (report[4].n_runs, report[4].start, report[4].length, report[4].period, report[4].exponent_milli) == (1, 2, 36, 9, 4000)
    assert report[4].runs_sha256 == sha256(b"2,36,9\n").hexdigest()
    assert report[0].start is None and report[0].runs_sha256 == report[0].collapsed_sha256 == sha256(b"").hexdigest()
    assert periodic_runs.collapse_runs(documents(*texts).where("false")).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text("aB1é\n \0'", max_size=30) | st.just("ß" * 90 + " x"), min_size=1, max_size=5), st.integers(1, 3))
def test_hashed_features_equal_plain_words(texts, longest):
    text, crc, words = resampling.features(pa.array(texts, pa.string()), longest)
    plain = [plain_features(t, longest) for t in texts]
    assert words.tolist() == [len(found) for found, _ in plain]
    assert sorted(zip(text.tolist(), crc.tolist())) == sorted((i, zlib.crc32(f.encode())) for i, (_, fs) in enumerate(plain) for f in fs)


def test_resampling_draws_the_highest_scores(documents, prose):
    texts = [prose(i, 5 + i) for i in range(60)] + [None, "", prose(3, 40), prose(3, 40), prose(1, 30_000)]
    target = documents(prose(3, 400), None)
    for longest in (1, 2):
        buckets = 500
        s, t = (np.bincount([zlib.crc32(f.encode()) % buckets for text in table for f in plain_features(text, longest)[1]],
                            minlength=buckets) for table in (texts, [prose(3, 400)]))
        gain = [math.floor(1000 * math.log((b + 1.0) * (s.sum() + buckets) / ((a + 1.0) * (t.sum() + buckets)))) for a, b in zip(s, t)]
        expected = []
        for i, text in enumerate(texts):
            words, found = plain_features(text, longest)
            weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
            h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            expected.append([i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
        enough = sorted((row for row in expected if row[1] >= 20), key=lambda row: (-row[4], row[0]))
        for rank, row in enumerate(enough[:30 * len(enough) // 100], 1):
            row[5] = rank
        found = resampling.resample(documents(*texts), target, percent=30, longest=longest, buckets=buckets)
        assert sorted(map(list, found.collect())) == expected
    assert resampling.resample(documents("a").where("false"), target).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(max_size=40) | st.text("aZ.,'!\0 \n9é́<|>", max_size=40)
                | st.just("x<|endoftext|>. \0"), min_size=1, max_size=4))
def test_word_encoder_equals_the_tokenizer(texts):
    encoder = token_files.word_encoder(TOKENIZER)
    ids, bounds = encoder(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_token_files_round_trip(spark, documents, prose, tmp_path):
    texts = [prose(i, random.Random(i).randint(0, 300)) for i in range(300)] + [None, "", prose(7, 300_000)]
    docs = documents(*texts)
    docs = docs.union(docs.where("doc_id = 5")).repartition(7)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, TOKENIZER, page_rows=20)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted([*range(len(texts)), 5])
    encode, at = token_files.word_encoder(TOKENIZER).tokenizer.encode, 0
    for r in found:
        assert r.ids == encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        at += r.n_tokens
    for file in tmp_path.glob("tokens/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert all(column.has_offset_index for column in columns.values())
        assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    token_files.write_token_files(docs.where("false"), str(tmp_path / "none"), TOKENIZER)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
