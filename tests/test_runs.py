"""Recorded training runs and the scoring stream across restarts."""

import os
import shutil

from pyspark.sql import functions as F

from quillstone.plans import models, streams
from quillstone.plans.common import lakehouse


def test_every_training_run_is_kept(spark, sf0001):
    lake = lakehouse(spark)
    for _ in range(2):
        assert models.train_and_record(spark, sf0001, lake).count() == 1
    assert lake.read_appended("ml", "runs", "training_metrics", "run_id").count() == 2


def test_replayed_requests_are_scored_once(spark, sf0001, tmp_path):
    lake, arrived, checkpoint = lakehouse(spark), str(tmp_path / "requests"), tmp_path / "checkpoint"
    table = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    table.repartition(3).write.parquet(arrived)
    once = streams.score_request_stream(spark, sf0001, arrived, lake, str(checkpoint), files_per_batch=1)
    assert once.count() == table.count()
    # A crash before the last commit: its marker is missing, so the micro-batch runs again.
    commits = checkpoint / "commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    shutil.move(commits / last, tmp_path / "last-commit")
    (commits / f".{last}.crc").unlink(missing_ok=True)
    again = streams.score_request_stream(spark, sf0001, arrived, lake, str(checkpoint), files_per_batch=1)
    assert again.count() == again.select(F.count_distinct("request_id")).first()[0] == table.count()
