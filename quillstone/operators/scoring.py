"""Scoring JSON requests of the form ``{"inputs": [[f1, ..., f5], ...]}``.

A body is valid when it is a JSON object whose ``inputs`` key holds an array of arrays of
exactly as many numbers as the model has features, none NULL; other keys are ignored.
Valid requests get one predicted class per input row, in input order. Invalid ones get
an error message instead. Rows of all requests are exploded, scored in one pass of the
model, and gathered back per request by position."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstone.functions.json_text import kind, with_json


def parse_requests(requests: DataFrame, features: list[str], key: str = "request_id",
                   body: str = "body") -> DataFrame:
    """``(key, inputs, error)`` with ``inputs`` NULL exactly when ``error`` is set."""
    width = len(features)
    read = with_json(requests.select(key, body), body, "_request")
    out = read.withColumn("_rows", F.try_variant_get("_request", "$.inputs", "array<array<variant>>"))
    rows = F.col("_rows")
    is_number = lambda v: F.coalesce(kind(v).isin("INTEGER", "NUMBER"), F.lit(False))
    inputs = F.transform(rows, lambda r: F.transform(r, lambda v: F.try_variant_get(v, "$", "double")))
    error = (F.when(F.col("_request").isNull(), "body is not a JSON object")
              .when(kind(F.col("_request"), "$.inputs").isNull(), "missing 'inputs'")
              .when(rows.isNull(), "'inputs' must be an array of arrays of numbers")
              .when(F.exists(rows, lambda r: r.isNull()), "'inputs' rows must be arrays")
              .when(F.exists(rows, lambda r: F.size(r) != width), f"every input row needs exactly {width} values")
              .when(F.exists(rows, lambda r: F.exists(r, lambda v: ~is_number(v))), "input rows may hold numbers only"))
    return out.select(key, F.when(error.isNull(), inputs).alias("inputs"), error.alias("error"))


def score_requests(model: PipelineModel, requests: DataFrame, features: list[str],
                   key: str = "request_id", body: str = "body") -> DataFrame:
    """``(key, n_inputs, predictions array<int>, error)`` per request."""
    parsed = parse_requests(requests, features, key, body)
    rows = parsed.filter(F.col("inputs").isNotNull()).select(
        key, F.posexplode("inputs").alias("_pos", "_row"))
    rows = rows.select(key, "_pos", *[F.col("_row")[i].alias(f) for i, f in enumerate(features)])
    scored = model.transform(rows).select(key, "_pos", F.col("prediction").cast("int").alias("p"))
    gathered = scored.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "p"))), lambda s: s["p"])
        .alias("_preds"))
    out = parsed.join(gathered, key, "left")
    valid = F.col("error").isNull()
    return out.select(
        key,
        F.when(valid, F.size("inputs")).cast("int").alias("n_inputs"),
        F.when(valid, F.coalesce(F.col("_preds"), F.array().cast("array<int>"))).alias("predictions"),
        "error")
