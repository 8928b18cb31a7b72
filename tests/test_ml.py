"""Classifier building blocks: split, labels, accuracy, scoring requests."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quillstone.operators import ml, scoring
from quillstone.plans import models


def test_split_is_reproducible_and_partition_independent(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "row_id")
    a = ml.split(df).select("row_id", "is_test")
    b = ml.split(df.repartition(7).orderBy(F.rand(1))).select("row_id", "is_test")
    assert a.exceptAll(b).count() == 0
    share = a.filter("is_test").count() / 20000
    assert abs(share - 0.2) <= 0.01


def test_parity_requires_explicit_request(spark):
    df = spark.createDataFrame([(5,), (2,), (9,)], "row_id long")
    with pytest.raises(ValueError):
        ml.require_label(df)
    got = {r.row_id: r.label for r in ml.require_label(df, parity=True).collect()}
    assert got == {2: 0, 5: 1, 9: 0}


def test_argmax_ties_to_lowest(spark):
    df = spark.createDataFrame([([0.0, 1.0, 1.0], 1), ([2.0, 2.0, 0.0], 0), ([0.0, 0.0, 3.0], 1)],
                               "scores array<double>, label int")
    r = models.model_accuracy_of(df).first()
    assert (r.n_rows, r.n_correct) == (3, 2)


def test_score_requests(spark, sf001):
    model = ml.logistic_pipeline(100).fit(
        spark.read.parquet(f"{sf001}/feature_rows.parquet").filter("label IS NOT NULL"))
    # Request bodies below are made up for the test.
    bodies = [
        (1, '{"inputs": [[30.0, 2, 5.0, 0.1, 12], [80.0, 9, 1.0, 0.5, 36]]}'),
        (2, '{"inputs": []}'),
        (3, '{"inputs": [[30.0, 2, 5.0, 0.1]]}'),
        (4, '{"inputs": [[30.0, null, 5.0, 0.1, 12]]}'),
        (5, '{"data": [[30.0, 2, 5.0, 0.1, 12]]}'),
        (6, '{"inputs": [[30.0, 2, 5.0, 0.1, 12]], "params": {"x": 1}}'),
        (7, '{"inputs": [[30.0, 2, 5.0, 0.1, 12]'),
        (8, "{'inputs': [[30.0, 2, 5.0, 0.1, 12]]}"),
        (9, '[1, 2]'),
        (10, '{"inputs": [[30.0, 2, 5.0, 0.1, 12], [80.0, 9, 1.0, 0.5, 36]]}'),
    ]
    reqs = spark.createDataFrame(bodies, "request_id long, body string")
    out = {r.request_id: r for r in scoring.score_requests(model, reqs, ml.FEATURES).collect()}
    assert out[1].n_inputs == 2 and len(out[1].predictions) == 2 and out[1].error is None
    assert out[2].n_inputs == 0 and out[2].predictions == [] and out[2].error is None
    for bad in (3, 4, 5, 7, 8, 9):
        assert out[bad].error and out[bad].predictions is None and out[bad].n_inputs is None
    assert out[6].error is None and out[6].n_inputs == 1
    assert out[10].predictions == out[1].predictions


def test_logistic_accuracy_floor(spark, sf001):
    preds = models.train_logistic(spark, sf001)
    acc = ml.accuracy(preds).first().accuracy
    assert acc >= 0.9


def test_parts_of_a_forest_stay_small(spark, monkeypatch):
    """However large its trees, the driver never holds many more nodes than fit into its memory."""
    nodes, sizes = 17_000, []

    def pipeline(trees, seed):
        return SimpleNamespace(fit=lambda _: SimpleNamespace(stages=[SimpleNamespace(totalNumNodes=trees * nodes)]))

    monkeypatch.setattr(ml, "forest_pipeline", pipeline)
    ml.grow_forest(spark.range(10), 200_000, lambda part: sizes.append(part.stages[-1].totalNumNodes))
    assert sum(sizes) == 100 * nodes
    assert max(sizes) <= 50_000
