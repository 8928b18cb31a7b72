"""Saved, rejected and skipped outcomes of the classifier jobs, and monitoring."""

import pytest
from pyspark.sql import functions as F

from quillstone.operators import ml
from quillstone.plans import drift, models
from quillstone.plans.common import lakehouse


@pytest.fixture(scope="module")
def lake(spark):
    return lakehouse(spark)


def test_gate_saves_only_a_passing_model(spark, sf001, lake):
    path = models.model_path(lake, "gated_logistic")
    assert not models.accuracy_gate(spark, sf001, min_accuracy=1.01, lake=lake).first()["passed"]
    assert not lake.exists_path(path)
    empty = models.labelled_baseline(spark, sf001).limit(0)
    none = models.accuracy_gate(spark, sf001, evaluation=empty, lake=lake).first()
    assert none["accuracy"] is None and not none["passed"] and not lake.exists_path(path)
    assert models.accuracy_gate(spark, sf001, min_accuracy=0.5, lake=lake).first()["passed"]
    assert models.load_model(lake, "gated_logistic")[0].stages


@pytest.mark.parametrize("signal,minimum,status", [("NO_DRIFT", 0.5, "SKIPPED"), (None, 0.5, "SKIPPED"),
                                                   ("DRIFT", 1.01, "REJECTED"), ("DRIFT", 0.5, "SAVED")])
def test_retraining_outcomes(spark, sf001, monkeypatch, signal, minimum, status):
    monkeypatch.setattr(models, "volume_signal", lambda *_: signal)
    lake = lakehouse(spark)
    found = models.retrain_on_drift(spark, sf001, min_accuracy=minimum, lake=lake).first()
    assert (found["signal"], found["status"]) == (signal, status)
    assert lake.exists_path(models.model_path(lake, "retrained_logistic")) == (status == "SAVED")


def test_training_set_says_whether_it_was_skipped(spark, sf001, lake):
    june = spark.read.parquet(f"{sf001}/feature_rows.parquet").filter(F.month("snapshot_date") == 6).toPandas()
    assert models.prepare_training_set(spark, sf001, "DRIFT", lake).count() == len(june.dropna())
    assert models.training_set_status(lake).first()["status"] == "WRITTEN"
    assert models.prepare_training_set(spark, sf001, "NO_DRIFT", lake).count() == 0
    assert models.training_set_status(lake).first()["status"] == "SKIPPED"


def test_monitoring_agrees_with_the_scored_table(spark, sf001, lake):
    found = models.monitor_model_accuracy(spark, sf001, lake=lake).toPandas().set_index("snapshot_date")
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet").toPandas().merge(
        models.score_feature_table(spark, sf001, lake).toPandas(), on="row_id")
    for day, part in rows[rows.snapshot_date.astype(str) >= "2026-06-01"].groupby("snapshot_date"):
        known = part.dropna(subset=["label"])
        assert (found.n_rows[day], found.n_labelled[day]) == (len(part), len(known))
        assert found.accuracy[day] == pytest.approx((known.label == known.prediction).mean())
        assert found.passed[day] == (found.accuracy[day] >= 0.9)


def test_a_day_without_labels_has_no_verdict(spark, sf001, lake, tmp_path):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet")
    rows.withColumn("label", F.when(F.dayofmonth("snapshot_date") != 3, F.col("label"))).write.parquet(
        str(tmp_path / "feature_rows.parquet"))
    found = models.monitor_model_accuracy(spark, str(tmp_path), lake=lake).filter(F.dayofmonth("snapshot_date") == 3).first()
    assert (found["n_labelled"], found["accuracy"], found["passed"]) == (0, None, None) and found["n_rows"] > 0


def test_bounded_rows_are_the_same_on_every_run(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "row_id")
    some = ml.about_rows(rows, 2000)
    assert 1700 < some.count() < 2300 and some.exceptAll(ml.about_rows(rows.repartition(7), 2000)).isEmpty()
    assert ml.about_rows(rows, 20_000).count() == 20_000


def test_features_default_to_the_numeric_columns(spark):
    schema = "day date, flag boolean, shared double, gone int"
    baseline = spark.createDataFrame([(None, True, float(i), i) for i in range(40)], schema)
    current = spark.createDataFrame([(i + 100.0, "x") for i in range(40)], "shared double, other string")
    lake = lakehouse(spark)
    found = {r["feature"]: r for r in drift.training_serving_drift(spark, "", baseline, current, lake=lake).collect()}
    assert set(found) == {"shared", "gone"} and found["shared"]["drift"] and found["shared"]["out_of_range"] == 40
    gone = found["gone"]
    assert (gone["n_current"], gone["drift"], gone["reason"], gone["out_of_range"]) == (0, None, "not enough data", None)
    assert [r["feature"] for r in lake.read(*drift.SERVING_ALERTS).collect()] == ["shared"]
    only = drift.training_serving_drift(spark, "", baseline, current, ["gone"], lake)
    assert [r["feature"] for r in only.collect()] == ["gone"]


def test_only_a_better_challenger_takes_over(spark, sf001):
    lake = lakehouse(spark)
    models.train_logistic(spark, sf001, lake)
    stay = {r["model"]: r for r in models.promote_better_model(spark, sf001, min_accuracy=1.01, lake=lake).collect()}
    assert stay["champion"]["in_service"] and not stay["challenger"]["in_service"]
    with pytest.raises(FileNotFoundError):
        models.load_model(lake, "logistic", version=2)
    june = models.prepare_training_set(spark, sf001, "DRIFT", lake).count()
    assert stay["challenger"]["train_rows"] + stay["challenger"]["test_rows"] == june
    may = ml.split(models.labelled_baseline(spark, sf001)).filter("not is_test").count()
    assert stay["champion"]["train_rows"] == may and stay["champion"]["test_rows"] == stay["challenger"]["test_rows"]

    # A champion that learned from shuffled labels loses; its version stays to go back to.
    wrong = models.labelled_baseline(spark, sf001).withColumn("label", (F.col("label") + 1) % 3)
    models.save_model(lake, "logistic", ml.logistic_pipeline(may).fit(wrong), 7)
    found = {r["model"]: r for r in models.promote_better_model(spark, sf001, min_accuracy=0.5, lake=lake).collect()}
    assert found["challenger"]["in_service"] and found["challenger"]["accuracy"] > found["champion"]["accuracy"]
    assert found["champion"]["train_rows"] == 7 == models.load_model(lake, "logistic", version=2)[1]
    assert models.load_model(lake, "logistic")[1] == found["challenger"]["train_rows"]


def test_no_snapshots_no_challenger(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet")
    rows.filter(F.month("snapshot_date") == 5).write.parquet(str(tmp_path / "feature_rows.parquet"))
    found = {r["model"]: r[1:] for r in models.promote_better_model(spark, str(tmp_path)).collect()}
    assert found["challenger"] == (0, 0, None, False) and found["champion"][1:] == (0, None, True)


def test_a_forest_grown_in_parts_votes_as_one(spark, sf001):
    lake, rows = lakehouse(spark), models.labelled_baseline(spark, sf001)
    n_rows = models.save_forest(lake, "forest", rows, trees=6, max_nodes=4 * rows.count())
    path, _ = lake.committed_version(models.model_path(lake, "forest"))
    parts = [models.PipelineModel.load(f"{path}/{part}") for part in models.files.list_dirs(spark, path)]
    trees = [part.stages[-1].getNumTrees for part in parts]
    assert len(parts) > 1 and sum(trees) == 6 and n_rows == rows.count()
    found = {r[0]: r[1] for r in models.predict_with_forest(lake, "forest", rows, ["row_id"]).collect()}
    votes = {}
    for part in parts:
        for r in part.transform(rows).select("row_id", "rawPrediction").collect():
            votes[r[0]] = votes.get(r[0], 0) + r[1].toArray()
    assert found == {row: int(given.argmax()) for row, given in votes.items()}


def test_a_forest_counts_all_rows_it_learned_from(spark, sf001):
    rows = models.labelled_baseline(spark, sf001)
    n_rows = rows.count()
    lake = lakehouse(spark)
    assert models.save_forest(lake, "small_parts", rows, trees=2, max_rows=n_rows // 2, max_nodes=1) == n_rows


def test_parts_of_a_forest_learn_from_different_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "row_id")
    first, second = (ml.about_rows(rows, 2000, draw=draw) for draw in (0, 1))
    assert first.intersect(second).count() < 400
