"""Erasure of customers, checked releases of the marts, joined files and deleted versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillstone.operators import cleaning, erasure, marts
from quillstone.plans.common import lakehouse


def test_ids_are_erased_from_text(spark):
    ids = ["CUST0100", "C-7", "A.B"]
    # Made-up remains of corrupt lines.
    cases = {"x cust0100,CUST01000;aCUST0100 CuSt0100": "x ERASED,CUST01000;aCUST0100 ERASED", "": "", None: None,
             "c-7|C-77|A.B|AxB\n_CUST0100_": "ERASED|C-77|ERASED|AxB\n_ERASED_", "éCUST0100é": "éERASEDé"}
    df = spark.createDataFrame(list(cases.items()), "text string, expected string")
    got = df.select(erasure.text_without(F.col("text"), ids), "expected").collect()
    assert all(a == b for a, b in got)
    names = spark.createDataFrame([(" cust0100 ",), ("\tCUST0100",), ("CUST01000",), (None,)], "id string")
    assert [r[0] for r in names.select(erasure.without_listed(F.col("id"), ids)).collect()] == [
        None, "\tCUST0100", "CUST01000", None]


def test_compaction_keeps_every_row(spark):
    lake, table = lakehouse(spark), ("bronze", "test", "events")
    batch = lambda name, n: spark.range(n).select("id", F.lit(name).alias("run"))
    read = lambda: {r["run"]: r["count"] for r in lake.read_appended(*table, batch_col="run").groupBy("run").count().collect()}
    for name in "abc":
        lake.append(batch(name, 10), *table, batch_col="run")
    hour = dt.timedelta(hours=1)
    assert len(lake.compact(*table, batch_col="run", keep_for=hour)) == 3
    assert read() == {"a": 10, "b": 10, "c": 10} and lake.stored_rows(*table).count() == 60
    assert lake.compact(*table, batch_col="run") == []
    assert read() == {"a": 10, "b": 10, "c": 10} and lake.stored_rows(*table).count() == 30
    assert len(lake.stored_rows(*table).inputFiles()) < 3
    lake.append(batch("b", 4), *table, batch_col="run")  # sent again
    assert read() == {"a": 10, "b": 4, "c": 10}
    assert lake.compact(*table, batch_col="run") == []
    assert read() == {"a": 10, "b": 4, "c": 10} and lake.stored_rows(*table).count() == 24
