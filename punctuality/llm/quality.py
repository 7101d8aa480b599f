"""Quality classifier: regularised quadratic discriminant over text statistics.

Every text is reduced to a few transformed statistics (length, case, symbols,
repetition). Each class is a Gaussian whose covariance is shrunk towards the
pooled diagonal; a text's score comes from the difference of the two log
densities, i.e. of Mahalanobis distances taken with Cholesky factors that are
inverted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from punctuality.llm.grouping import stored
from punctuality.llm.words import multisets, run_hashes, slices, utf8, word_hashes, word_spans

STATISTICS = ("words", "word_length", "upper", "symbols", "marks", "digits", "lines",
              "repeated_words", "repeated_triples", "doubled_words")

_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~_=+@"))
_MARK = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Variance-stabilised share; short texts lean towards a common value."""
    return np.arcsin(np.sqrt((part + 0.5) / (np.maximum(whole, part) + 10)))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; null and empty texts give the same row."""
    data, bounds = utf8(texts)
    starts, stops, first = word_spans(data, bounds)
    n = np.diff(first).astype(float)

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[bounds])

    words = word_hashes(data, starts, stops)
    begin = np.arange(len(words))
    end = np.minimum(begin + 3, np.repeat(first[1:], np.diff(first)))
    distinct = [np.bincount(multisets(hashes, first)[0], minlength=len(n))
                for hashes in (words, run_hashes(words, begin, end))]
    same = np.zeros(len(words) + 1)
    same[2:] = words[1:] == words[:-1]
    doubled = np.diff(np.cumsum(same)[first])
    size = np.diff(bounds)
    return np.column_stack([
        np.log1p(n), np.log1p(size / np.maximum(n, 1)),
        _share(count(_UPPER), count(_LETTER)), _share(count(_SYMBOL), size),
        _share(count(_MARK), size), _share(count(_DIGIT), size),
        _share(count(np.arange(256) == 10), n),
        _share(n - distinct[0], n), _share(n - distinct[1], n), _share(doubled, n)])


def stored_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, statistics)`` for every row of ``docs``, written once: both
    fitting and scoring read it."""
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(list(text_statistics(part.column("text"))),
                                                 pa.list_(pa.float64()))], ["id", "statistics"])

    return stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                  .mapInArrow(measure, f"id {kind}, statistics array<double>").withColumnRenamed("id", id_col))


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior minus half the log determinant, mean, and the
    inverse of the covariance's Cholesky factor."""

    offsets: tuple[float, ...]
    means: tuple[np.ndarray, ...]
    factors: tuple[np.ndarray, ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``x``."""
        if not self.means:
            return np.full(len(x), 1 / (1 + np.exp(self.offsets[0] - self.offsets[1])))
        density = [offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
                   for offset, mean, factor in zip(self.offsets, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(rows: DataFrame, label: str, shrinkage: float = 0.3) -> Discriminant:
    """Fit on all ``rows`` with ``statistics`` and a 0/1 ``label``.

    Sums and products are aggregated by Spark; the driver gets one row per
    class. Rows without a label are ignored. If a class has no rows, the model
    gives every text the smoothed share of class 1.
    """
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = (rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label"))
            .agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect())
    found = {r["label"]: r for r in sums}
    n = [found[k]["n"] if k in found else 0 for k in (0, 1)]
    priors = [np.log((k + 1) / (sum(n) + 2)) for k in n]
    if min(n) == 0:
        return Discriminant(tuple(priors), (), ())
    means, covariances = [], []
    for k in (0, 1):
        mean = np.array(found[k]["sums"]) / n[k]
        square = np.zeros((size, size))
        for (i, j), total in zip(pairs, found[k]["products"]):
            square[i, j] = square[j, i] = total / n[k]
        means.append(mean)
        covariances.append(square - np.outer(mean, mean))
    pooled = np.diag(np.average([np.diag(c) for c in covariances], axis=0, weights=n) + 1e-4)
    factors = [np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * c + shrinkage * pooled))
               for c in covariances]
    offsets = [p + np.log(np.diag(f)).sum() for p, f in zip(priors, factors)]
    return Discriminant(tuple(offsets), tuple(means), tuple(factors))


def with_quality(measured: DataFrame, model: Discriminant, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on) to measured rows."""

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        if not len(statistics):
            return pd.Series(dtype=float)
        return pd.Series(model.score(np.stack(statistics.to_numpy())))

    return measured.withColumn("score", score("statistics")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
