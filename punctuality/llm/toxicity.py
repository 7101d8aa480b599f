"""Toxicity classifier: a bidirectional recurrent network over word windows.

Each word enters as the sum of a vector for the whole word and vectors for its
first and last characters, so inflected forms of a known stem are recognised.
A gated recurrent unit reads a window in both directions, attention pools its
states, and a logistic output scores the window. A text scores as its most
toxic window, over all overlapping windows of the whole text.

The network is small and trained in numpy on a bounded sample of labelled
texts; scoring runs in Spark tasks, vectorised over windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.words import BYTE_CODES, run_hashes, slices, utf8, word_spans

WINDOW = 24
STRIDE = 12
BUCKETS = 1 << 14
UNITS = 6
HEAD_BYTES, TAIL_BYTES = 5, 4
CHUNK = 8192

_FOLD = np.arange(256)
_FOLD[65:91] += 32
_CODES = BYTE_CODES[_FOLD]
_KEPT = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three table rows per word (word, first and last characters) and each
    text's bounds among the words. Case and punctuation around a word do not
    count; row 0 is padding."""
    data, bounds = utf8(texts)
    data = np.where(_KEPT[data], data, 32).astype(np.uint8)
    starts, stops, first = word_spans(data, bounds)
    codes = _CODES[data]
    rows = [run_hashes(codes, starts, stops), run_hashes(codes, starts, np.minimum(starts + HEAD_BYTES, stops)),
            run_hashes(codes, np.maximum(stops - TAIL_BYTES, starts), stops)]
    rows = [(r % np.uint64(BUCKETS - 1)).astype(np.int32) + 1 + k * BUCKETS for k, r in enumerate(rows)]
    return np.column_stack(rows), first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window and its text. Windows overlap by half and the last
    one ends with the text; a text shorter than a window has one, a text
    without words none."""
    n = np.diff(first)
    number = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), number)
    at = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return first[text] + np.minimum(at * STRIDE, np.maximum(n[text] - WINDOW, 0)), text


def take_windows(inputs: np.ndarray, first: np.ndarray, start: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Table rows of the windows' words, (windows, WINDOW, 3); 0 beyond a text's end."""
    at = start[:, None] + np.arange(WINDOW)
    inside = at < first[text + 1][:, None]
    return np.where(inside[..., None], inputs[np.where(inside, at, 0)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """``table``: per word feature, its share of the update gate and candidate
    inputs of both directions; ``recurrent``: state to gates, per direction;
    ``attention`` and ``output``: weights over both states."""

    table: np.ndarray
    bias: np.ndarray
    recurrent: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    shift: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (scale * draw.standard_normal(shape)).astype(np.float32)

        table = normal(3 * BUCKETS, 2, 2 * UNITS, scale=0.05)
        table[0] = 0
        bias = np.zeros((2, 2 * UNITS), np.float32)
        return cls(table, bias, normal(2, UNITS, 2 * UNITS, scale=0.3), normal(2 * UNITS, scale=0.3),
                   normal(2 * UNITS, scale=0.5), np.full(1, -1, np.float32))

    def forward(self, batch: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of every window, and what ``gradients`` needs."""
        number, steps, _ = batch.shape
        real = batch[:, :, 0] > 0
        inputs = self.table[batch[:, :, 0]] + self.table[batch[:, :, 1]] + self.table[batch[:, :, 2]] + self.bias
        states = np.zeros((2, steps + 1, number, UNITS), np.float32)
        gates = np.empty((2, 2, steps, number, UNITS), np.float32)
        for way in (0, 1):
            to_gate, to_new = np.split(self.recurrent[way], 2, axis=1)
            for step in range(steps):
                now, state = inputs[:, step if way == 0 else steps - 1 - step, way], states[way, step]
                gate = gates[way, 0, step] = _sigmoid(now[:, :UNITS] + state @ to_gate)
                new = gates[way, 1, step] = np.tanh(now[:, UNITS:] + state @ to_new)
                states[way, step + 1] = state + gate * (new - state)
        both = np.concatenate([states[0, 1:], states[1, :0:-1]], axis=2)
        weight = np.exp(np.clip(both @ self.attention, -20, 20)) * real.T
        weight /= weight.sum(axis=0) + 1e-9
        pooled = (weight[..., None] * both).sum(axis=0)
        return pooled @ self.output + self.shift[0], (batch, states, gates, both, weight, pooled)

    def gradients(self, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradients for ``error``, the loss's derivative by each logit. The
        table's gradient is given per word, as ``inputs``."""
        batch, states, gates, both, weight, pooled = kept
        steps, number = weight.shape
        back = error[:, None] * self.output
        to_weight = ((both - pooled) * back).sum(axis=2) * weight
        to_both = weight[..., None] * back + to_weight[..., None] * self.attention
        out = {"output": error @ pooled, "shift": np.array([error.sum()], np.float32),
               "attention": np.einsum("tn,tnu->u", to_weight, both),
               "recurrent": np.zeros_like(self.recurrent),
               "inputs": np.empty((number, steps, 2, 2 * UNITS), np.float32)}
        for way in (0, 1):
            flow = np.zeros((number, UNITS), np.float32)
            for step in reversed(range(steps)):
                at = step if way == 0 else steps - 1 - step
                flow = flow + to_both[at, :, way * UNITS:(way + 1) * UNITS]
                state, gate, new = states[way, step], gates[way, 0, step], gates[way, 1, step]
                inner = np.concatenate([flow * (new - state) * gate * (1 - gate),
                                        flow * gate * (1 - new * new)], axis=1)
                out["recurrent"][way] += state.T @ inner
                out["inputs"][:, at, way] = inner
                flow = flow * (1 - gate) + inner @ self.recurrent[way].T
        out["bias"] = out["inputs"].sum(axis=(0, 1))
        return out


def train(inputs: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 700,
          size: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network to labelled texts by Adam, half of each batch toxic.

    Only texts are labelled, not windows. The first half of the steps gives a
    text's label to any of its windows; after that, a text is represented by
    the window that scored highest at the last look.
    """
    draw, net = np.random.default_rng(seed), Network.fresh(seed)
    start, text = windows(first)
    by_class = [np.flatnonzero(labels[text] == k) for k in (0, 1)]
    if not len(by_class[0]) or not len(by_class[1]):
        net.output[:] = 0
        net.shift[0] = np.log((np.sum(labels == 1) + 1) / (np.sum(labels != 1) + 1))
        return net
    names = ("bias", "recurrent", "attention", "output", "shift", "table")
    first_moment = {n: np.zeros_like(getattr(net, n)) for n in names}
    second_moment = {n: np.zeros_like(getattr(net, n)) for n in names}
    for step in range(1, steps + 1):
        if step > steps // 2 and (step - steps // 2) % (steps // 8) == 1:
            by_class = _strongest(net, inputs, first, start, text, labels)
        chosen = np.concatenate([draw.choice(of, size // 2) for of in by_class])
        batch = take_windows(inputs, first, start[chosen], text[chosen])
        logit, kept = net.forward(batch)
        error = ((_sigmoid(logit) - labels[text[chosen]]) / size).astype(np.float32)
        found = net.gradients(error, kept)
        rows, place = np.unique(batch, return_inverse=True)
        sums = np.zeros((len(rows), 2, 2 * UNITS), np.float32)
        np.add.at(sums, place.reshape(-1), np.repeat(found.pop("inputs").reshape(-1, 2, 2 * UNITS), 3, axis=0))
        found["table"] = sums
        pace = rate * min(1.0, 2 - 2 * step / steps + 0.05)
        for name, slope in found.items():
            at = rows if name == "table" else slice(None)
            m = first_moment[name][at] = 0.9 * first_moment[name][at] + 0.1 * slope
            v = second_moment[name][at] = 0.99 * second_moment[name][at] + 0.01 * slope ** 2
            getattr(net, name)[at] -= pace * m / (np.sqrt(v) + 1e-6)
        net.table[rows] *= 1 - 0.1 * pace
        net.table[0] = 0
    return net


def _strongest(net: Network, inputs: np.ndarray, first: np.ndarray, start: np.ndarray,
               text: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of every text its highest-scoring window, by label."""
    score = window_logits(net, inputs, first, start, text)
    order = np.lexsort([score, text])
    best = order[np.append(text[order][1:] != text[order][:-1], True)]
    return [best[labels[text[best]] == k] for k in (0, 1)]


def window_logits(net: Network, inputs: np.ndarray, first: np.ndarray, start: np.ndarray,
                  text: np.ndarray) -> np.ndarray:
    parts = [net.forward(take_windows(inputs, first, start[i:i + CHUNK], text[i:i + CHUNK]))[0]
             for i in range(0, len(start), CHUNK)]
    return np.concatenate(parts) if parts else np.zeros(0)


def text_scores(net: Network, texts: pa.Array) -> np.ndarray:
    """Toxicity of each text, 0 to 1; a text without words scores 0."""
    inputs, first = word_inputs(texts)
    start, text = windows(first)
    out = np.full(len(texts), -np.inf)
    np.maximum.at(out, text, window_logits(net, inputs, first, start, text))
    return np.where(np.isinf(out), 0, _sigmoid(np.where(np.isinf(out), 0, out)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2000,
                    max_words: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training texts as ``(inputs, bounds, labels)`` for ``train``.

    At most ``per_class`` labelled ids per class are taken, in the order of
    their hash, and of these the texts of at most ``max_words`` words. That
    bounds what the driver receives.
    """
    chosen = None
    for value in (0, 1):
        some = (labels.where(F.col(label) == value).select(F.col(id_col).alias("id"), F.col(label).alias("label"))
                .orderBy(F.xxhash64("id"), "id").limit(per_class))
        chosen = some if chosen is None else chosen.union(some)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                inputs, first = word_inputs(part.column("text"))
                fits = np.flatnonzero(np.diff(first) <= max_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label").take(pa.array(fits)),
                     pa.array([inputs[first[i]:first[i + 1]].tobytes() for i in fits], pa.binary())],
                    ["label", "inputs"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(chosen), "id").select("text", F.col("label").cast("int").alias("label"))
            .mapInArrow(encode, "label int, inputs binary").orderBy(F.xxhash64("inputs")).collect())
    found = [np.frombuffer(r["inputs"], np.int32).reshape(-1, 3) for r in rows]
    bounds = np.cumsum([0, *map(len, found)])
    return (np.concatenate(found) if found else np.zeros((0, 3), np.int32), bounds,
            np.array([r["label"] for r in rows], np.int64))


def with_toxicity(docs: DataFrame, net: Network, threshold: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, score, predicted)`` for every row; a null text scores as an
    empty one, 0."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(text_scores(shared.value, part.column("text")), pa.float64())],
                    ["id", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
