"""Streaming jobs wired to the lakehouse. Each takes the folder where its input files
arrive; the checkpoint lives in the lakehouse unless given."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.plans import drift, models, sales
from quillstone.plans.common import (AS_OF, LANDING_AS_OF, LANDING_PROCESSED_AT, lakehouse,
                                     table)
from quillstone.sources import silver as silver_table
from quillstone.sources.tables import Lakehouse
from quillstone.streaming import landing, scoring, volume


def _checkpoint(lake: Lakehouse, name: str, checkpoint: str | None) -> str:
    return checkpoint or os.path.join(lake.root, "_checkpoints", name)


def ingest_landing_stream(spark: SparkSession, data_dir: str, landing_dir: str,
                          lake: Lakehouse | None = None, checkpoint: str | None = None,
                          silver_as_of: dt.datetime = AS_OF,
                          ingested_at: dt.datetime = LANDING_AS_OF,
                          processed_at: dt.datetime = LANDING_PROCESSED_AT,
                          files_per_batch: int | None = None, run_id: str | None = None) -> DataFrame:
    """Silver starts as the daily build over bronze (when the lakehouse has none yet);
    then every landing file not yet taken is streamed in. Returns silver afterwards."""
    lake = lake or lakehouse(spark)
    if not silver_table.exists(lake):
        sales.build_silver_sales(spark, data_dir, silver_as_of, lake)
    landing.ingest_stream(spark, landing_dir, lake, _checkpoint(lake, "landing", checkpoint),
                          run_id or f"landing-{ingested_at:%Y%m%d}", ingested_at, processed_at,
                          files_per_batch)
    return silver_table.read(lake)


def volume_monitor_stream(spark: SparkSession, data_dir: str, snapshot_dir: str,
                          lake: Lakehouse | None = None, checkpoint: str | None = None,
                          threshold: float = 0.15, files_per_batch: int = 16) -> DataFrame:
    """Assess each current-month snapshot arriving in ``snapshot_dir`` (Parquet files of
    feature rows) against the baseline month's mean daily volume."""
    lake = lake or lakehouse(spark)
    rows = table(spark, data_dir, "feature_rows")
    start, end = drift.BASELINE
    days = (end - start).days
    baseline_daily = rows.filter(drift._between(drift.BASELINE)).count() / days
    stream = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(snapshot_dir)
              .filter(drift._between(drift.CURRENT)))
    volume.monitor_volume(spark, stream, baseline_daily, lake,
                          _checkpoint(lake, "volume", checkpoint), threshold)
    return lake.read(*volume.SIGNALS).select("snapshot_date", "n_rows", "change", "signal")


def score_request_stream(spark: SparkSession, data_dir: str, requests_dir: str,
                         lake: Lakehouse | None = None, checkpoint: str | None = None,
                         files_per_batch: int = 16, run_id: str | None = None) -> DataFrame:
    """Score requests arriving in ``requests_dir`` (Parquet files) with the saved
    logistic model; returns every scored request so far.

    Output is keyed by the checkpoint's location and the micro-batch number. Both survive a
    restart, so a micro-batch that is replayed after a crash replaces its own rows."""
    lake = lake or lakehouse(spark)
    model = models._saved_logistic(spark, data_dir, lake)
    schema = table(spark, data_dir, "score_requests").schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(requests_dir))
    checkpoint = _checkpoint(lake, "scoring", checkpoint)
    scoring.score_stream(spark, stream, model, models.FEATURES, lake, checkpoint,
                         run_id or f"scoring-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}")
    out = lake.read_appended(*scoring.SCORED, batch_col="_batch_id")
    return out.select("request_id", F.col("n_inputs").cast("int"), "predictions", "error")
