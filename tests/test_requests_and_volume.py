"""Validation of scoring requests, and snapshot volumes that arrive in several files."""

import datetime as dt

from quillstone.operators.scoring import parse_requests
from quillstone.plans.common import lakehouse
from quillstone.streaming.volume import SIGNALS, monitor_volume


def test_only_strict_json_requests_are_scored(spark):
    # Request bodies made up for the test.
    good = {'{"inputs": [[1, 2.5], [3, 1e2]], "inputs2": "x"}': [[1.0, 2.5], [3.0, 100.0]], '{"inputs": []}': []}
    bad = ["{'inputs': [[1, 2]]}", '{"inputs": [[1, 2]]} x', '{"inputs": [["NaN", 2]]}', '{"inputs": [[NaN, 2]]}',
           '{"inputs": [[1, null]]}', '{"inputs": [[1]]}', '{"inputs": [1, 2]}', '{"inputs": [null]}',
           '{"inputs": null}', "{}", "[[1, 2]]", "", None, '{"inputs": [[true, 2]]}']
    bodies = [*good, *bad]
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    rows = {bodies[r.request_id]: r for r in parse_requests(requests, ["a", "b"]).collect()}
    assert {b: rows[b].inputs for b in good} == good
    assert all(rows[b].error is None for b in good)
    assert all(rows[b].inputs is None and rows[b].error for b in bad)


def test_snapshot_spread_over_files_is_judged_once(spark, tmp_path):
    day, lake = dt.date(2026, 6, 1), lakehouse(spark)
    rows = spark.createDataFrame([(day,)] * 50, "snapshot_date date")
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    for _ in range(2):  # the second start finds nothing new
        stream = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
                  .parquet(str(tmp_path / "in")))
        query = monitor_volume(spark, stream, 100.0, lake, str(tmp_path / "checkpoint"))
        assert [tuple(r) for r in lake.read(*SIGNALS).collect()] == [(day, 100, 0.0, "NO_DRIFT")]
    versions = lake._versions(lake.path(*SIGNALS))
    assert query is not None and len(versions) == 2
