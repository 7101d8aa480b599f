"""Packing round trip and held-out accuracy of the classifiers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from punctuality.llm import jobs, packing, quality, toxicity
from tests.conftest import data_dir


def test_pieces_rebuild_every_document(documents, prose):
    from tokenizers import Tokenizer
    texts = [prose(i, n) for i, n in enumerate([3, 40, 900, 2500, 700, 700])]
    texts += [None, "", "two  spaces\n\n x ", "<|endoftext|> é 日本", texts[0]]
    pieces = packing.cut_documents(documents(*texts), jobs.vocabulary(), 256)
    rows = packing.place_pieces(pieces, 256).orderBy("doc_id", "start").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for number, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == number]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert own[0].doc_tokens == len(ids) and [r.start for r in own] == list(range(0, len(ids), 256))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and sorted(filled) == list(range(len(filled)))
    assert packing.place_pieces(pieces.limit(0), 256).count() == 0


def test_histogram_packing_places_all_and_wastes_little():
    draw = np.random.default_rng(0)
    counts = {int(k): int(n) for k, n in zip(*np.unique(draw.integers(1, 1025, 50_000), return_counts=True))}
    patterns = packing.pack_histogram(counts, 1024)
    placed = {}
    for number, pattern in patterns:
        assert sum(pattern) <= 1024
        for size in pattern:
            placed[size] = placed.get(size, 0) + number
    assert placed == counts
    used = sum(k * n for k, n in counts.items()) / 1024
    assert used / sum(number for number, _ in patterns) > 0.98
    assert sorted(packing.pack_histogram({100: 25}, 1024)) == [(1, (100,) * 5), (2, (100,) * 10)]


def accuracy(scored, label, tables):
    labels = scored.sparkSession.read.parquet(f"{tables}/labels.parquet")
    return scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_documents(spark):
    tables = data_dir("sf0.1")
    assert accuracy(jobs.score_quality(spark, tables), "quality", tables) > 0.98


def test_toxicity_on_held_out_documents(spark):
    tables = data_dir("sf0.1")
    assert accuracy(jobs.score_toxicity(spark, tables), "toxic", tables) > 0.97


def test_classifiers_without_labels_or_texts(spark, documents):
    docs, labels = documents(None, "", "a few words"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in jobs.quality_scores(docs, labels).collect()} == {0.5}
    network = toxicity.train(*toxicity.labelled_sample(docs, labels))
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, network).collect()}
    assert scores == {0: 0, 1: 0, 2: 0.5}
    assert toxicity.with_toxicity(docs.limit(0), network).count() == 0
    assert quality.stored_statistics(docs.limit(0)).count() == 0


def test_network_gradients():
    draw = np.random.default_rng(1)
    net = toxicity.Network.fresh(3)
    batch = draw.integers(1, 40, (5, toxicity.WINDOW, 3))
    batch[0, 9:] = 0
    target = np.array([0, 1, 1, 0, 1])

    def loss():
        logit = net.forward(batch)[0].astype(float)
        return np.sum(np.log1p(np.exp(logit)) - target * logit)

    for name in ("bias", "recurrent", "attention", "output", "shift"):
        setattr(net, name, getattr(net, name).astype(float))
    logit, kept = net.forward(batch)
    found = net.gradients(toxicity._sigmoid(logit) - target, kept)
    for name in ("recurrent", "attention", "output", "shift"):
        values, slope = getattr(net, name), found[name]
        at = tuple(int(draw.integers(0, n)) for n in values.shape)
        before, step = values[at], 1e-2
        values[at] = before + step
        high = loss()
        values[at] = before - step
        low = loss()
        values[at] = before
        assert abs((high - low) / (2 * step) - slope[at]) < 1e-2
