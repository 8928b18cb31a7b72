"""Shared defaults and input access for the jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from quillstone.session import new_workspace, utc
from quillstone.sources.tables import Lakehouse

UTC = dt.timezone.utc
# Evaluation time of the daily build: the morning after the last bronze run.
AS_OF = dt.datetime(2026, 7, 1, 9, 0, tzinfo=UTC)
# The next landing batch, its ingestion time and the follow-up steps of that day.
LANDING_BATCH_ID = "landing-20260703"
LANDING_AS_OF = dt.datetime(2026, 7, 3, 6, 0, tzinfo=UTC)
LANDING_PROCESSED_AT = dt.datetime(2026, 7, 3, 6, 30, tzinfo=UTC)
LANDING_AGGREGATED_AT = dt.datetime(2026, 7, 3, 7, 0, tzinfo=UTC)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def lakehouse(spark: SparkSession, root: str | None = None, env: str = "prod") -> Lakehouse:
    """The lakehouse a job writes to; a fresh one under the shared folder by default."""
    utc(spark)
    return Lakehouse(spark, root or new_workspace(spark, "lakehouse"), env)
