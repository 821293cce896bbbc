"""Model jobs: labels, split, features, fitting, evaluation and persistence."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import model as M
from kerbside.plans.features import build_training_table
from kerbside.schemas import SHARE_COLUMNS
from kerbside.session import ensure_checkpoint_dir, model_dir, run_dir
from kerbside.sources import tables

TRAINING_ROW_COLUMNS = [
    "SegmentID", "Segment_ID", "HH", "Season", "StreetWidt", "Number_Tra",
    *SHARE_COLUMNS, "IsWeekend", "SHAPE_Leng", "Vol",
]
LEVEL_COLUMNS = ["SegmentID", "Season", "IsWeekend", "HH", "Vol", "level"]
EVALUATION = "path string, n_train bigint, n_test bigint, accuracy double"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-table rows with a matched street, lanes defaulting to two: the model inputs."""
    return M.training_rows(build_training_table(spark, data_dir)).select(*TRAINING_ROW_COLUMNS)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their volume level, checkpointed: every model job reuses them."""
    ensure_checkpoint_dir(spark)
    return M.volume_level(training_rows(spark, data_dir).checkpoint())


def volume_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / Medium / High label of each training row from its log-volume z-score."""
    return labelled_rows(spark, data_dir).select(*LEVEL_COLUMNS)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stratified_split(labelled_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with a 75/25 train/test split that keeps each level's proportion."""
    return split_rows(spark, data_dir).select(*LEVEL_COLUMNS, "split")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of all labelled rows, preprocessing fitted on those rows."""
    rows = labelled_rows(spark, data_dir).filter(F.col("level").isNotNull())
    stages = M.fit_preprocessing(rows)
    return M.feature_array(stages, rows).select("SegmentID", "Season", "HH", "IsWeekend", "level", "features")


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the logistic regression fitted on all labelled rows (index -1: intercept)."""
    rows = labelled_rows(spark, data_dir).filter(F.col("level").isNotNull())
    stages = M.fit_preprocessing(rows)
    feats = M.with_label(PipelineModel(stages).transform(rows), "level").select(M.FEATURES, "_label").persist()
    lr_model = M.fit_logistic(feats)
    feats.unpersist()
    return spark.createDataFrame(M.coefficient_rows(lr_model), "level string, feature_index int, coefficient double")


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models trained on the tables as they are now, one subfolder each."""
    state = tables.state(spark, data_dir, ["street_segments", "parcels", "traffic_counts"])
    return f"{model_dir(spark)}/traffic_level-{hashlib.sha1(state.encode()).hexdigest()[:16]}"


def kept_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of all rows with a level, checkpointed."""
    return split_rows(spark, data_dir).filter(F.col("level").isNotNull()).checkpoint()


def train(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> tuple[PipelineModel, str, dict]:
    """Split (unless a ``split`` is given), fit on the train rows, save to a new folder, reload and evaluate.

    Returns the fitted model, where it is saved, and the evaluation (n_train,
    n_test, accuracy) of the reloaded one.  The evaluation is stored last: a
    model without one is unfinished.
    """
    split = kept_split(spark, data_dir) if split is None else split
    train_rows, test_rows = split.filter("split = 'train'"), split.filter("split = 'test'")
    path = f"{model_root(spark, data_dir)}/{uuid.uuid4().hex}"
    model = M.fit_model(train_rows)
    model.save(f"{path}/model")
    n_test, accuracy, _ = M.rate(PipelineModel.load(f"{path}/model"), test_rows)
    metrics = {"n_train": train_rows.count(), "n_test": n_test, "accuracy": accuracy}
    found = spark.createDataFrame([(f"{path}/model", *metrics.values())], EVALUATION)
    found.withColumn("trained_at", F.current_timestamp()).coalesce(1).write.parquet(f"{path}/evaluation")
    return model, f"{path}/model", metrics


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The latest model trained on these tables, by this application or an earlier one; trained if there is none."""
    try:
        done = spark.read.schema(f"{EVALUATION}, trained_at timestamp").parquet(f"{model_root(spark, data_dir)}/*/evaluation")
        last = done.orderBy(F.desc("trained_at")).first()
    except AnalysisException:  # no model yet
        last = None
    return PipelineModel.load(last["path"] if last else train(spark, data_dir)[1])


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the traffic-level model; one row of counts and accuracy."""
    _, _, m = train(spark, data_dir)
    return spark.createDataFrame(
        [(int(m["n_train"]), int(m["n_test"]), float(m["accuracy"] or 0.0))],
        "n_train bigint, n_test bigint, accuracy double",
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every kind of classifier on the train rows, rate it on the test rows, and save the most accurate."""
    split = kept_split(spark, data_dir)
    train_rows, test_rows = split.filter("split = 'train'"), split.filter("split = 'test'")
    models = {name: M.fit_model(train_rows, classifier=name) for name in sorted(M.CLASSIFIERS)}
    rated = {name: M.rate(model, test_rows) for name, model in models.items()}
    best = max(rated, key=lambda name: rated[name][1])
    models[best].save(f"{run_dir(spark, data_dir, 'best_classifier')}/{best}")
    return spark.createDataFrame(
        [(name, *row, name == best) for name, row in rated.items()],
        "classifier string, n_test bigint, accuracy double, macro_f1 double, chosen boolean")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every labelled row with the fitted model and with a copy reloaded from
    storage; count rows per (before, after) level pair."""
    rows = kept_split(spark, data_dir)
    model, path, _ = train(spark, data_dir, rows)
    before = M.predict(model, rows).withColumnRenamed(M.PREDICTION, "level_before")
    both = M.predict(PipelineModel.load(path), before).withColumnRenamed(M.PREDICTION, "level_after")
    return both.groupBy("level_before", "level_after").agg(F.count(F.lit(1)).alias("n"))
