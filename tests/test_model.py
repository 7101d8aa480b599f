"""Evaluation tables, scaling and the classifier's save and reload."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from punctuality.operators import model as ml


def test_classification_report_worked_example(spark):
    scored = spark.createDataFrame(
        list(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 1])), "target int, prediction int")
    rows = {r.row: r for r in ml.classification_report(scored).collect()}
    assert list(rows) == ["0", "1", "2", "accuracy", "macro avg", "weighted avg"]
    expect = {"0": (2 / 3, 2 / 3, 2 / 3, 3), "1": (1 / 3, 1 / 2, 2 / 5, 2), "2": (0, 0, 0, 1),
              "macro avg": (1 / 3, 7 / 18, 16 / 45, 6), "weighted avg": (4 / 9, 1 / 2, 7 / 15, 6)}
    for name, (p, r, f, s) in expect.items():
        got = rows[name]
        assert math.isclose(got.precision, p, abs_tol=1e-12)
        assert math.isclose(got.recall, r, abs_tol=1e-12)
        assert math.isclose(got.f1, f, abs_tol=1e-12)
        assert got.support == s
    assert rows["accuracy"].f1 == 0.5 and rows["accuracy"].precision is None


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = {r.feature: r for r in ml.fit_scaler(df, ["a", "b"]).collect()}
    assert stats["a"].mean == 2.0 and math.isclose(stats["a"].scale, 0.816497, rel_tol=1e-6)
    assert stats["b"].scale == 1.0


def _labelled(spark):
    # Made-up rows: the label is the bucket of dep + arr, as in the pipeline.
    rows = []
    for month in (1, 6, 12):
        for dep in range(-20, 60, 3):
            for arr in range(-30, 50, 7):
                total = dep + arr
                label = 0 if total < 0 else (1 if total <= 15 else 2)
                rows.append((month, float(dep), float(arr), label))
    return spark.createDataFrame(rows, "month int, dep_delay double, arr_delay double, target int")


def test_fit_save_load_predicts_the_same(spark, tmp_path):
    df = _labelled(spark)
    model = ml.fit_classifier(df, max_iter=100)
    path = str(tmp_path / "model")
    ml.save_model(model, path)
    again = ml.load_model(path)
    a = ml.score(model, df).collect()
    b = ml.score(again, df).collect()
    assert [r.prediction for r in a] == [r.prediction for r in b]
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in a)
    accuracy = sum(r.prediction == t.target for r, t in zip(a, df.collect())) / len(a)
    assert accuracy > 0.9
    coef = ml.feature_importance(model, spark).collect()
    for feature in ("month", "dep_delay", "arr_delay"):
        values = [r.coefficient for r in coef if r.feature == feature]
        assert abs(sum(values)) <= 1e-3 * max(abs(v) for v in values) + 1e-9


def test_training_needs_all_three_classes(spark):
    df = _labelled(spark).filter(F.col("target") != 1)
    with pytest.raises(ValueError):
        ml.fit_classifier(df)


def test_probability_histogram_has_thirty_cells(spark):
    scored = spark.createDataFrame([([0.2, 0.3, 0.5],), ([1.0, 0.0, 0.0],)], "probability array<double>")
    rows = ml.probability_histogram(scored).collect()
    assert len(rows) == 30
    cells = {(r["class"], r["bin"]): r.rows for r in rows}
    assert cells[(0, 9)] == 1 and cells[(0, 2)] == 1 and cells[(2, 0)] == 1
    for c in range(3):
        assert sum(v for (k, _), v in cells.items() if k == c) == 2


def testweighted_scaler_params_matches_plain_statistics(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (2.0, 9.0), (7.0, 4.0)], "a double, b double")
    plain = {r.feature: (r.mean, r.scale) for r in ml.fit_scaler(df, ["a", "b"]).collect()}
    grouped = df.groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("w"))
    weighted = ml.weighted_scaler_params(grouped, ["a", "b"], "w")
    for c in ("a", "b"):
        assert math.isclose(plain[c][0], weighted[c][0], rel_tol=1e-12)
        assert math.isclose(plain[c][1], weighted[c][1], rel_tol=1e-12)
