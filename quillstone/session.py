"""Session helpers: time zone, working folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def utc(spark: SparkSession) -> SparkSession:
    """All jobs interpret and derive dates in UTC, whatever the caller's default zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at distributed storage that every executor can
    reach. Only when it is unset (a local session, as in tests) is a local folder made
    and registered as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="quillstone-")
    spark.sparkContext.setCheckpointDir(configured)
    current = spark.sparkContext.getCheckpointDir() or configured
    return current.removeprefix("file:")


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder below the shared folder for one job run's tables."""
    path = os.path.join(shared_dir(spark), "quillstone", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
