"""Scoring requests as they arrive: each micro-batch is scored with the saved model and
written under its batch id, so a replayed batch replaces its own output."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators.scoring import score_requests
from quillstone.sources.tables import Lakehouse

SCORED = ("ml", "serving", "scored_requests")


def score_stream(spark: SparkSession, stream: DataFrame, model: PipelineModel,
                 features: list[str], lake: Lakehouse, checkpoint: str, run_id: str):
    def score(batch: DataFrame, epoch: int) -> None:
        out = score_requests(model, batch, features).withColumn(
            "_batch_id", F.lit(f"{run_id}-{epoch:06d}"))
        lake.append(out, *SCORED, batch_col="_batch_id")

    query = (stream.writeStream.foreachBatch(score)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
