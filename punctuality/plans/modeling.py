"""Delay classifier jobs: training rows, scaling, the training run, scoring
and evaluation.

The training run follows the daily pipeline: pairs of the 10% flight sample
are labelled by the bucket of their total delay, split 80/20 exactly by hash
rank, scaled with the training rows' statistics and fitted with multinomial
logistic regression. The fitted pipeline is saved (overwriting) and later
jobs load it rather than refit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions import clock_hour, delay_class, is_present
from punctuality.operators import model as ml
from punctuality.operators.pairing import COPIES, join_on_date, weather_rows_per_date
from punctuality.operators.sampling import draw_copies, exact_flag
from punctuality.plans import inputs
from punctuality.plans.runs import run_dir
from punctuality.plans.staging import FRACTION, SEED, merged_sample_counts
from punctuality.schemas import DATE_PARTS, MODEL_FEATURES, WEATHER_READINGS
from punctuality.session import cut_lineage, path_exists
from punctuality.sources import read_stage, write_stage

TEST_FRACTION = 0.2


def _stand_in_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows labelled by their total delay with a fixed stand-in
    prediction, the bucket of 2 * dep_delay: a rule that makes mistakes, for
    checking the evaluation itself."""
    clean = inputs.clean(spark, tables_dir)
    return clean.select(
        delay_class(F.col("dep_delay") + F.col("arr_delay")).alias(ml.LABEL),
        delay_class(F.lit(2) * F.col("dep_delay")).alias("prediction"))


def delay_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.training_rows(inputs.clean(spark, tables_dir))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row with is_test true on exactly ceil(0.2 * n) rows."""
    clean = inputs.clean_all_columns(spark, tables_dir)
    flagged = exact_flag(clean, TEST_FRACTION, SEED, "split", "is_test", rounding="ceil")
    return flagged.select("flight_id", "is_test")


def fit_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.fit_scaler(inputs.clean(spark, tables_dir))


def apply_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = inputs.clean(spark, tables_dir)
    scaled = ml.apply_scaler(clean, ml.scaler_params(clean))
    return scaled.select("flight_id", *[f"z_{c}" for c in MODEL_FEATURES])


def delay_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.classification_report(_stand_in_scored(spark, tables_dir))


def delay_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.confusion_counts(_stand_in_scored(spark, tables_dir))


def model_path(spark: SparkSession, tables_dir: str) -> str:
    return run_dir(spark, tables_dir, "models", "delay_classifier")


def split_pairs(merged: DataFrame, seed: int = SEED) -> DataFrame:
    """Pairs, given as distinct rows with their ``copies``, by features and
    ``target``: how many are ``train_rows`` and how many ``test_rows``, of which
    there are exactly ceil(0.2 * n)."""
    labelled = cut_lineage(merged.groupBy(*MODEL_FEATURES, delay_class(F.col("total_delay")).alias(ml.LABEL))
                           .agg(F.sum(COPIES).alias(COPIES)))
    split, _, _ = draw_copies(labelled, COPIES, TEST_FRACTION, seed, "split", "test_rows", rounding="ceil")
    return split.withColumn("train_rows", F.col(COPIES) - F.col("test_rows")).drop(COPIES)


def labelled_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``split_pairs`` of the flight sample, written as the split stage so
    training and scoring read it rather than redraw."""
    path = run_dir(spark, tables_dir, "stages", "split")
    write_stage(split_pairs(merged_sample_counts(spark, tables_dir, FRACTION, SEED)), path)
    return read_stage(spark, path)


def fit_on_pairs(split: DataFrame) -> PipelineModel:
    return ml.fit_classifier(split.filter(F.col("train_rows") > 0), MODEL_FEATURES, copies="train_rows")


def score_test_pairs(model: PipelineModel, split: DataFrame) -> DataFrame:
    """The scored test rows, each distinct one with its number, ``test_rows``."""
    return ml.score(model, split.filter(F.col("test_rows") > 0), keep=[ml.LABEL, "test_rows"])


def train(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the classifier; returns it with the scored test rows."""
    split = labelled_split(spark, tables_dir)
    model = fit_on_pairs(split)
    ml.save_model(model, model_path(spark, tables_dir))
    return model, score_test_pairs(model, split)


def saved_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved classifier; trained and saved first if none exists yet."""
    path = model_path(spark, tables_dir)
    if not path_exists(spark, path):
        train(spark, tables_dir)
    return ml.load_model(path)


def train_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training run's hold-out classification report."""
    _, scored = train(spark, tables_dir)
    return ml.classification_report(scored, copies="test_rows")


def _scored_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = saved_model(spark, tables_dir)
    return score_test_pairs(model, labelled_split(spark, tables_dir))


def model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.feature_importance(saved_model(spark, tables_dir), spark)


def prediction_probability_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.probability_histogram(_scored_test_rows(spark, tables_dir), copies="test_rows")


def score_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every clean flight with the saved model (no refit)."""
    model = saved_model(spark, tables_dir)
    return ml.score(model, inputs.clean(spark, tables_dir), keep=["flight_id"])


ARRIVAL_FEATURES = ["month", "dep_delay", "sched_hour", "distance", *WEATHER_READINGS]


def arrival_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose arrival bucket can be forecast from what is known at departure:
    with exactly one weather row for their date and every feature present."""
    clean = inputs.clean_all_columns(spark, tables_dir)
    single = weather_rows_per_date(inputs.weather(spark, tables_dir)).filter(
        F.col("weather_rows") == 1).drop("weather_rows")
    weather = join_on_date(inputs.weather(spark, tables_dir), single, "left_semi")
    rows = join_on_date(
        clean.withColumn("sched_hour", clock_hour(F.col("sched_dep_time"))),
        weather.select(*DATE_PARTS, *WEATHER_READINGS), "inner")
    rows = rows.withColumn(ml.LABEL, delay_class(F.col("arr_delay")))
    for c in ARRIVAL_FEATURES:
        rows = rows.filter(is_present(F.col(c).cast("double")))
    return rows


def arrival_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``arrival_rows`` split 80/20 and written as a stage."""
    rows = arrival_rows(spark, tables_dir)
    split = exact_flag(rows, TEST_FRACTION, SEED, "split", "is_test", rounding="ceil")
    path = run_dir(spark, tables_dir, "stages", "arrival_split")
    write_stage(split.select(*ARRIVAL_FEATURES, ml.LABEL, "is_test"), path)
    return read_stage(spark, path)


def arrival_model_path(spark: SparkSession, tables_dir: str) -> str:
    return run_dir(spark, tables_dir, "models", "arrival_classifier")


def predict_arrival_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the arrival bucket. Same split, scaling and model family as the
    delay model; the fitted model is saved, overwriting."""
    split = arrival_split(spark, tables_dir)
    model = ml.fit_classifier(split.filter(~F.col("is_test")), ARRIVAL_FEATURES)
    ml.save_model(model, arrival_model_path(spark, tables_dir))
    scored = ml.score(model, split.filter(F.col("is_test")), keep=[ml.LABEL])
    return ml.classification_report(scored)


def saved_arrival_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The latest model that ``predict_arrival_category`` saved; it runs first
    if there is none."""
    path = arrival_model_path(spark, tables_dir)
    if not path_exists(spark, path):
        predict_arrival_category(spark, tables_dir)
    return ml.load_model(path)


def most_frequent_label(rows: DataFrame) -> int:
    """The label that most rows have, the lower one of several."""
    return rows.groupBy(ml.LABEL).count().orderBy(F.desc("count"), ml.LABEL).first()[ml.LABEL]


def model_decay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model fitted on the first year forecasts each later month, next
    to always naming that year's most frequent bucket."""
    path = run_dir(spark, tables_dir, "stages", "arrival_rows")
    write_stage(arrival_rows(spark, tables_dir).select("year", *ARRIVAL_FEATURES, ml.LABEL), path)
    rows = read_stage(spark, path)
    first_year = rows.agg(F.min("year")).first()[0]
    train = rows.filter(F.col("year") == first_year)
    scored = ml.score(ml.fit_classifier(train, ARRIVAL_FEATURES), rows.filter(F.col("year") > first_year),
                      keep=["year", "month", ml.LABEL])

    def share(hit: Column) -> Column:
        return F.avg(hit.cast("double"))

    return scored.groupBy("year", "month").agg(
        F.count("*").alias("test_rows"), share(F.col("prediction") == F.col(ml.LABEL)).alias("accuracy"),
        share(F.col(ml.LABEL) == most_frequent_label(train)).alias("baseline_accuracy"))


def compare_arrival_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression and a random forest on the same split, next to always
    naming the most frequent bucket. The one with the best mean F1 is saved as
    ``models/selected_arrival_classifier``, overwriting."""
    split = arrival_split(spark, tables_dir)
    train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
    frequent = most_frequent_label(train)
    models = {"logistic": ml.fit_classifier(train, ARRIVAL_FEATURES), "forest": ml.fit_forest(train, ARRIVAL_FEATURES)}
    scored = {"majority": test.select(ml.LABEL, F.lit(frequent).alias("prediction"))} | {
        name: ml.score(model, test, keep=[ml.LABEL]) for name, model in models.items()}
    figures = {name: ml.accuracy_and_f1(rows) for name, rows in scored.items()}
    best = max(figures, key=lambda name: figures[name][2])
    if best in models:
        ml.save_model(models[best], run_dir(spark, tables_dir, "models", "selected_arrival_classifier"))
    return spark.createDataFrame([(name, *found, name == best) for name, found in figures.items()],
                                 "model string, test_rows bigint, accuracy double, macro_f1 double, selected boolean")
