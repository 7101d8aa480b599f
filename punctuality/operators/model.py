"""The delay classifier: labels, scaling, logistic regression, evaluation.

The scaler and the classifier are stages of one ``PipelineModel``, saved and
loaded together. Scaling uses the training rows' mean and population standard
deviation (a constant feature keeps scale 1), and is a ``SQLTransformer`` so
it is stored with the model. The classifier is multinomial logistic
regression with an intercept and an L2 penalty of strength 1 on the summed
loss, which in Spark's averaged-loss form is ``regParam = 1 / n_train``.

Training rows are first grouped into distinct (features, label) rows with a
weight, which leaves the objective unchanged and shrinks each L-BFGS pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions import delay_class
from punctuality.schemas import MODEL_FEATURES

LABEL = "target"
CLASSES = (0, 1, 2)


def _times(copies: str | None) -> Column:
    return F.col(copies) if copies else F.lit(1)


def training_rows(clean: DataFrame) -> DataFrame:
    """flight_id, target (bucket code of total delay) and the feature array
    [month, dep_delay, arr_delay] as doubles."""
    return clean.select(
        "flight_id",
        delay_class(F.col("dep_delay") + F.col("arr_delay")).alias(LABEL),
        F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"))


def fit_scaler(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """feature, mean, scale (population std, 1 when it is 0), one pass."""
    features = features or MODEL_FEATURES
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__mean`, CASE WHEN `{c}__std` = 0 THEN 1.0D ELSE `{c}__std` END"
        for c in features)
    return wide.selectExpr(f"stack({len(features)}, {stack}) AS (feature, mean, scale)")


def scaler_params(df: DataFrame, features: list[str] | None = None) -> dict[str, tuple[float, float]]:
    """The scaler statistics as {feature: (mean, scale)}; a few numbers."""
    return {r["feature"]: (r["mean"], r["scale"]) for r in fit_scaler(df, features).collect()}


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    """Add ``prefix + feature`` = (value - mean) / scale for each feature."""
    return df.withColumns({
        f"{prefix}{c}": (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        for c, (m, s) in params.items()})


def scaler_stage(params: dict[str, tuple[float, float]], prefix: str = "z_") -> SQLTransformer:
    exprs = ", ".join(
        f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{prefix}{c}`"
        for c, (m, s) in params.items())
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def weighted_scaler_params(grouped: DataFrame, features: list[str], weight: str):
    """Mean and population std of each feature over weighted rows (two
    passes over the small grouped table); a zero std becomes 1."""
    w = F.col(weight)
    first = grouped.agg(F.sum(w).alias("_n"), *[
        F.sum(w * F.col(c)).alias(c) for c in features]).collect()[0]
    n = first["_n"]
    means = {c: first[c] / n for c in features}
    second = grouped.agg(*[
        F.sum(w * (F.col(c) - F.lit(means[c])) ** 2).alias(c) for c in features]).collect()[0]
    params = {}
    for c in features:
        std = (second[c] / n) ** 0.5
        params[c] = (means[c], std if std > 0 else 1.0)
    return params


def fit_classifier(train: DataFrame, features: list[str] | None = None,
                   max_iter: int = 200, tol: float = 1e-9, copies: str | None = None) -> PipelineModel:
    """Fit scaler + multinomial logistic regression on ``train``.

    ``train`` has the feature columns and ``target``; a row counts as often as
    its column ``copies`` says, once without it. Rows are grouped into
    distinct (features, label) rows weighted by their count and persisted;
    the scaler statistics, the class check and every L-BFGS pass read that
    table, so ``train`` itself is read once. Raises unless all three classes
    occur.
    """
    features = features or MODEL_FEATURES
    rows = train.select(*[F.col(c).cast("double").alias(c) for c in features],
                        F.col(LABEL).cast("double").alias(LABEL), _times(copies).alias("_n"))
    grouped = (rows.groupBy(*features, LABEL)
               .agg(F.sum("_n").cast("double").alias("_w")).persist())
    try:
        classes = grouped.select(LABEL).distinct().count()
        if classes < len(CLASSES):
            raise ValueError("training rows must hold all three delay classes")
        n = grouped.agg(F.sum("_w")).collect()[0][0]
        params = weighted_scaler_params(grouped, features, "_w")
        pipeline = Pipeline(stages=[
            scaler_stage(params),
            VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol=LABEL, weightCol="_w",
                               family="multinomial", maxIter=max_iter, tol=tol,
                               regParam=1.0 / float(n), elasticNetParam=0.0,
                               standardization=False, fitIntercept=True),
        ])
        return pipeline.fit(grouped)
    finally:
        grouped.unpersist()


def fit_forest(train: DataFrame, features: list[str], trees: int = 40, depth: int = 10, seed: int = 42) -> PipelineModel:
    """Fit a random forest on ``train``, which has the feature columns and ``target``.

    Trees split on values in any unit, so features are not scaled. Each level of
    all trees takes one pass that sends histograms, not rows, to the driver.
    """
    rows = train.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(LABEL).cast("double").alias(LABEL))
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol=LABEL, numTrees=trees, maxDepth=depth, seed=seed),
    ]).fit(rows)


def accuracy_and_f1(scored: DataFrame) -> tuple[int, float, float]:
    """Rows, accuracy and the mean F1 of the three classes (0/0 is 0), from the
    counts per label and prediction."""
    counts = {(r[LABEL], r["prediction"]): r["rows"] for r in confusion_counts(scored).collect()}
    rows, hits = sum(counts.values()), {c: counts.get((c, c), 0) for c in CLASSES}
    named = {c: sum(n for pair, n in counts.items() for side in pair if side == c) for c in CLASSES}
    f1 = sum(2 * hits[c] / named[c] for c in CLASSES if named[c]) / len(CLASSES)
    return rows, sum(hits.values()) / rows if rows else 0.0, f1


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus prediction (int) and probability (array of 3)."""
    keep = keep or []
    scored = model.transform(df)
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array(F.col("probability")).alias("probability"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def confusion_counts(scored: DataFrame, copies: str | None = None) -> DataFrame:
    """target, prediction, rows for each occurring pair. A row counts as often as
    its column ``copies`` says, once without it."""
    return scored.groupBy(F.col(LABEL).cast("int").alias(LABEL),
                          F.col("prediction").cast("int").alias("prediction")
                          ).agg(F.sum(_times(copies)).alias("rows"))


def classification_report(scored: DataFrame, copies: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class seen in labels or
    predictions, then accuracy, macro and weighted averages (0/0 is 0).

    Only the confusion counts (at most nine rows) are aggregated further.
    """
    counts = confusion_counts(scored, copies)
    by_label = counts.groupBy(F.col(LABEL).alias("c")).agg(F.sum("rows").alias("support"))
    by_pred = counts.groupBy(F.col("prediction").alias("c")).agg(F.sum("rows").alias("predicted"))
    hits = counts.filter(F.col(LABEL) == F.col("prediction")).select(
        F.col(LABEL).alias("c"), F.col("rows").alias("tp"))
    per_class = (by_label.join(by_pred, "c", "full").join(hits, "c", "left")
                 .select("c", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x)
                                for x in ("support", "predicted", "tp")]))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    p = ratio(F.col("tp"), F.col("predicted"))
    r = ratio(F.col("tp"), F.col("support"))
    metrics = per_class.select("c", "support", "tp", p.alias("precision"), r.alias("recall"))
    metrics = metrics.withColumn(
        "f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    rows = metrics.select(F.col("c").cast("string").alias("row"), "precision", "recall", "f1",
                          F.col("support").cast("long").alias("support"),
                          F.col("c").cast("int").alias("_order"))
    totals = metrics.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("n")

    def summary_row(name, precision, recall, f1, order):
        return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        n.cast("long").alias("support"), F.lit(order).alias("_order"))

    none = F.lit(None)
    summary = totals.select(F.inline(F.array(
        summary_row("accuracy", none, none, ratio(F.col("tp"), n), 10),
        summary_row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 11),
        summary_row("weighted avg", ratio(F.col("wp"), n), ratio(F.col("wr"), n),
                    ratio(F.col("wf"), n), 12))))
    return rows.unionByName(summary).orderBy("_order").drop("_order")


def feature_importance(model: PipelineModel, spark: SparkSession,
                       features: list[str] | None = None) -> DataFrame:
    """class, feature, coefficient (on standardized features), mean_abs."""
    features = features or MODEL_FEATURES
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    rows = []
    for j, name in enumerate(features):
        mean_abs = float(sum(abs(matrix[i][j]) for i in range(matrix.shape[0])) / matrix.shape[0])
        for i in range(matrix.shape[0]):
            rows.append((i, name, float(matrix[i][j]), mean_abs))
    return spark.createDataFrame(rows, "class int, feature string, coefficient double, mean_abs double")


def probability_histogram(scored: DataFrame, bins: int = 10, copies: str | None = None) -> DataFrame:
    """class, bin, rows: each row's probability of each class in ``bins``
    equal bins on [0, 1] (1 falls in the last); empty bins give 0. A row counts
    as often as its column ``copies`` says, once without it."""
    spark = scored.sparkSession
    per = scored.select(_times(copies).alias("_n"), F.posexplode("probability").alias("class", "p")).select(
        "_n", F.col("class").cast("int").alias("class"),
        F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = per.groupBy("class", "bin").agg(F.sum("_n").alias("rows"))
    grid = spark.range(len(CLASSES) * bins).select(
        (F.col("id") / bins).cast("int").alias("class"), (F.col("id") % bins).cast("int").alias("bin"))
    return (grid.join(counts, ["class", "bin"], "left")
            .select("class", "bin", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
