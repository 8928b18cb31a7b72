"""Classifier jobs over the feature snapshots: feature matrix, labels, split, training,
accuracy, gates, saved-model scoring and retraining on volume drift."""

from __future__ import annotations

import json
import os
import uuid
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators import drift as drift_ops
from quillstone.operators import ml, scoring
from quillstone.plans import drift
from quillstone.plans.common import lakehouse, table
from quillstone.session import new_workspace
from quillstone.sources import files
from quillstone.sources.csv_tree import write_csv
from quillstone.sources.tables import Lakehouse

FEATURES = ml.FEATURES
MIN_ACCURACY = 0.9
#: Deep trees grow with their training rows, and so does the part of a forest that each executor
#: holds. A part learns from about this many rows at most, chosen by a hash of the row id.
MAX_FOREST_ROWS = 500_000
TRAINING_STATUS = ("ml", "runs", "training_set_status")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "feature_rows")


def labelled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """May 2026 rows with a label: the training month."""
    rows = _rows(spark, data_dir)
    return rows.filter(drift._between(drift.BASELINE) & F.col("label").isNotNull())


def model_path(lake: Lakehouse, name: str) -> str:
    return lake.path("ml", "models", name)


def save_model(lake: Lakehouse, name: str, model: PipelineModel, train_rows: int | None = None) -> None:
    """Save a model as the next version of ``name``; earlier versions stay, to go back to."""
    path = lake.next_version(model_path(lake, name))
    model.write().overwrite().save(path)
    lake.commit_version(path, json.dumps({"train_rows": train_rows}))


def load_model(lake: Lakehouse, name: str, version: int | None = None) -> tuple[PipelineModel, int | None]:
    """The model in use, or one of its versions, and the number of rows it was trained on."""
    path, about = lake.committed_version(model_path(lake, name), version)
    return PipelineModel.load(path), json.loads(about)["train_rows"]


def save_forest(lake: Lakehouse, name: str, train: DataFrame, seed: int = 42,
                max_rows: int = MAX_FOREST_ROWS, **limits: int) -> int:
    """Grow a forest on ``train`` and save it as the next version of ``name``, each part as soon as
    it is grown; the number of training rows."""
    path = lake.next_version(model_path(lake, name))
    parts = count()
    train = ml.spread(train).persist()
    try:
        n_train = train.count()
        ml.grow_forest(train, n_train, lambda part: part.write().overwrite().save(_part_path(path, next(parts))),
                       seed=seed, max_rows=max_rows, **limits)
    finally:
        train.unpersist()
    lake.commit_version(path, json.dumps({"train_rows": n_train, "parts": next(parts)}))
    return n_train


def _part_path(path: str, part: int) -> str:
    return os.path.join(path, f"part={part:03d}")


def predict_with_forest(lake: Lakehouse, name: str, df: DataFrame, keep: list[str]) -> DataFrame:
    """Predict with a saved forest: the class with most votes over all of its parts.

    Parts vote one after the other and the votes so far are stored between them, so that only one
    part is in memory at a time."""
    path, about = lake.committed_version(model_path(lake, name))
    n_parts = json.loads(about)["parts"]
    if n_parts == 1:
        return ml.predict(PipelineModel.load(_part_path(path, 0)), df, keep)
    rows, before = df.select(*FEATURES, F.struct(*keep).alias("_keep")), None
    folder = new_workspace(lake.spark, "votes")
    for part in range(n_parts):
        target = os.path.join(folder, f"{part:03d}")
        ml.add_votes(PipelineModel.load(_part_path(path, part)), rows).write.parquet(target)
        if before:
            files.delete(lake.spark, before)
        rows, before = lake.spark.read.parquet(target), target
    return rows.select("_keep.*", ml.argmax(F.col("_votes")).alias("prediction"))


def numeric_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_matrix(_rows(spark, data_dir))


def parity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label an unlabelled table by row position modulo 2 (explicitly requested)."""
    return ml.require_label(_rows(spark, data_dir).select("row_id"), parity=True)


def split_train_test(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    rows = _rows(spark, data_dir).filter(F.col("label").isNotNull())
    return ml.split(rows.select("row_id"), test_size=test_size, seed=seed)


def _fit(pipeline_for, train: DataFrame):
    """Fit on the training rows, spread over the cluster and cached for the passes; the model
    and the number of its rows."""
    train = ml.spread(train).persist()
    try:
        n_train = train.count()
        return pipeline_for(n_train).fit(train), n_train
    finally:
        train.unpersist()


def _train_and_test(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                    seed: int = 42) -> tuple[DataFrame, DataFrame]:
    data = ml.split(labelled_baseline(spark, data_dir), test_size=test_size, seed=seed)
    return data.filter(~F.col("is_test")), data.filter(F.col("is_test"))


def _train_logistic(spark: SparkSession, data_dir: str):
    train, test = _train_and_test(spark, data_dir)
    return *_fit(ml.logistic_pipeline, train), test


def train_logistic(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Fit the logistic model on the training rows of May, save it, predict the test rows."""
    lake = lake or lakehouse(spark)
    model, n_train, test = _train_logistic(spark, data_dir)
    save_model(lake, "logistic", model, n_train)
    return ml.predict(model, test, ["row_id", F.col("label").cast("int").alias("label")])


def train_forest(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or lakehouse(spark)
    train, test = _train_and_test(spark, data_dir)
    save_forest(lake, "forest", train)
    return predict_with_forest(lake, "forest", test, ["row_id", F.col("label").cast("int").alias("label")])


def train_and_record(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None,
                     run_name: str = "forest") -> DataFrame:
    """Split, fit the forest, evaluate on held-out rows, save the model and append the
    metrics row (model type, training size, test accuracy) to the run table, which keeps
    every run. Returns this run's row."""
    lake = lake or lakehouse(spark)
    train, test = _train_and_test(spark, data_dir)
    n_train = save_forest(lake, run_name, train)
    metrics = ml.accuracy(predict_with_forest(lake, run_name, test, ["label"])).select(
        F.lit("RandomForest").alias("model_type"),
        F.lit(n_train).cast("bigint").alias("train_samples"), F.col("accuracy").alias("test_accuracy"))
    run_id = f"{run_name}-{uuid.uuid4().hex}"
    lake.append(metrics.withColumns({"run_name": F.lit(run_name), "run_id": F.lit(run_id)}),
                "ml", "runs", "training_metrics", "run_id")
    stored = lake.read_appended("ml", "runs", "training_metrics", "run_id")
    return stored.filter(F.col("run_id") == run_id).select("model_type", "train_samples",
                                                          "test_accuracy")


def evaluate_saved_model(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Score the labelled May rows with the saved forest, report accuracy and write the
    evaluation table's feature statistics as CSV."""
    lake = lake or lakehouse(spark)
    if not lake.exists_path(model_path(lake, "forest")):
        train_and_record(spark, data_dir, lake)
    evaluation = labelled_baseline(spark, data_dir)
    stats = drift_ops.feature_statistics(drift_ops.long_values(evaluation, FEATURES))
    write_csv(stats, os.path.join(lake.root, "reports", "evaluation_feature_statistics"),
              single_file=True)
    acc = ml.accuracy(predict_with_forest(lake, "forest", evaluation, ["label"]))
    return acc.select("n_rows", "accuracy")


def _saved_logistic(spark: SparkSession, data_dir: str, lake: Lakehouse) -> PipelineModel:
    if not lake.exists_path(model_path(lake, "logistic")):
        train_logistic(spark, data_dir, lake)
    return load_model(lake, "logistic")[0]


def score_feature_table(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Predict a class for every feature row with the saved logistic model."""
    lake = lake or lakehouse(spark)
    model = _saved_logistic(spark, data_dir, lake)
    return ml.predict(model, _rows(spark, data_dir), ["row_id"])


def monitor_model_accuracy(spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY,
                           lake: Lakehouse | None = None) -> DataFrame:
    """Accuracy of the saved logistic model on each snapshot day after its training month.

    The model is never refitted. Days without labelled rows have no accuracy and no verdict."""
    lake = lake or lakehouse(spark)
    model = _saved_logistic(spark, data_dir, lake)
    june = _rows(spark, data_dir).filter(drift._between(drift.CURRENT))
    scored = ml.predict(model, june, ["snapshot_date", "label"])
    right = F.count_if(F.col("prediction") == F.col("label"))
    per_day = scored.groupBy("snapshot_date").agg(
        F.count("*").alias("n_rows"), F.count("label").alias("n_labelled"), right.alias("_right"))
    return per_day.withColumn("accuracy", F.try_divide("_right", "n_labelled")).select(
        "snapshot_date", "n_rows", "n_labelled", "accuracy", (F.col("accuracy") >= min_accuracy).alias("passed"))


def score_json_requests(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or lakehouse(spark)
    model = _saved_logistic(spark, data_dir, lake)
    return scoring.score_requests(model, table(spark, data_dir, "score_requests"), FEATURES)


def model_accuracy_of(scored: DataFrame, scores: str = "scores", label: str = "label") -> DataFrame:
    """Accuracy of rows carrying class scores: each row's prediction is its top class."""
    return ml.accuracy(scored.withColumn("prediction", ml.argmax(F.col(scores))), label)


def accuracy_gate(spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY,
                  evaluation: DataFrame | None = None, lake: Lakehouse | None = None) -> DataFrame:
    """Train the logistic model, score the evaluation table (the held-out rows by
    default) and pass when accuracy reaches the minimum; only a passing model is saved."""
    lake = lake or lakehouse(spark)
    model, n_train, test = _train_logistic(spark, data_dir)
    evaluation = test if evaluation is None else evaluation
    acc = ml.accuracy(ml.predict(model, evaluation, ["label"])).first()["accuracy"]
    passed = acc is not None and acc >= min_accuracy
    if passed:
        save_model(lake, "gated_logistic", model, n_train)
    return spark.createDataFrame([(acc, float(min_accuracy), passed)],
                                 "accuracy double, min_accuracy double, passed boolean")


def volume_signal(spark: SparkSession, data_dir: str) -> str | None:
    row = drift.volume_drift(spark, data_dir).first()
    return row["signal"] if row else None


def prepare_training_set(spark: SparkSession, data_dir: str, signal: str | None = "auto",
                         lake: Lakehouse | None = None) -> DataFrame:
    """The retraining set — June rows with no NULL or NaN anywhere — built and written
    as CSV only when the volume signal says DRIFT; otherwise no rows.

    A status row says which it was: WRITTEN or SKIPPED (``training_set_status``)."""
    lake = lake or lakehouse(spark)
    if signal == "auto":
        signal = volume_signal(spark, data_dir)
    rows = _rows(spark, data_dir)
    drifted = signal == "DRIFT"
    found = ml.drop_incomplete(rows.filter(drift._between(drift.CURRENT))) if drifted else rows.limit(0)
    if drifted:
        write_csv(found, os.path.join(lake.root, "ml", "training_set"))
    lake.replace(spark.createDataFrame([(signal, "WRITTEN" if drifted else "SKIPPED")], "signal string, status string"),
                 *TRAINING_STATUS)
    return found


def training_set_status(lake: Lakehouse) -> DataFrame:
    """What became of the latest request for a training set: signal and status."""
    return lake.read(*TRAINING_STATUS)


def retrain_on_drift(spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY,
                     test_size: float = 0.25, seed: int = 42,
                     lake: Lakehouse | None = None) -> DataFrame:
    """Volume signal → training set → split → logistic fit → accuracy gate → save only
    when the gate passes. The verdict is a row: SKIPPED, SAVED or REJECTED."""
    lake = lake or lakehouse(spark)
    schema = ("signal string, status string, train_rows bigint, test_rows bigint, "
              "accuracy double")
    signal = volume_signal(spark, data_dir)
    if signal != "DRIFT":
        return spark.createDataFrame([(signal, "SKIPPED", None, None, None)], schema)
    data = ml.spread(ml.split(prepare_training_set(spark, data_dir, signal, lake),
                              test_size=test_size, seed=seed)).persist()
    try:
        train, test = data.filter(~F.col("is_test")), data.filter(F.col("is_test"))
        n_train, n_test = train.count(), test.count()
        model = ml.logistic_pipeline(n_train).fit(train)
        acc = ml.accuracy(ml.predict(model, test, ["label"])).first()["accuracy"]
    finally:
        data.unpersist()
    status = "SAVED" if acc is not None and acc >= min_accuracy else "REJECTED"
    if status == "SAVED":
        save_model(lake, "retrained_logistic", model, n_train)
    return spark.createDataFrame([(signal, status, n_train, n_test, acc)], schema)


def promote_better_model(spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY,
                         test_size: float = 0.25, seed: int = 42, lake: Lakehouse | None = None) -> DataFrame:
    """Train a challenger on the latest snapshots; it replaces the saved logistic model only if it
    reaches ``min_accuracy`` and beats that model on held-out rows that neither has seen.

    The challenger becomes the model's next version, so ``load_model`` still finds the old one.
    Without rows to train on there is no challenger, and the saved model stays."""
    lake = lake or lakehouse(spark)
    _saved_logistic(spark, data_dir, lake)
    champion, champion_rows = load_model(lake, "logistic")
    rows = prepare_training_set(spark, data_dir, "DRIFT", lake)
    data = ml.spread(ml.split(rows, test_size=test_size, seed=seed)).persist()
    try:
        train, test = data.filter(~F.col("is_test")), data.filter(F.col("is_test"))
        n_train, n_test = train.count(), test.count()
        challenger = ml.logistic_pipeline(n_train).fit(train) if n_train else None
        old, new = (model and ml.accuracy(ml.predict(model, test, ["label"])).first()["accuracy"]
                    for model in (champion, challenger))
    finally:
        data.unpersist()
    better = new is not None and new >= min_accuracy and new > old
    if better:
        save_model(lake, "logistic", challenger, n_train)
    return spark.createDataFrame(
        [("champion", champion_rows, n_test, old, not better), ("challenger", n_train, n_test, new, better)],
        "model string, train_rows bigint, test_rows bigint, accuracy double, in_service boolean")
