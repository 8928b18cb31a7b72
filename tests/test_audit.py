"""Change history, restatements, landing validation and dated features."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quillstone.functions.money import r2_mean
from quillstone.operators import history
from quillstone.plans import audit, sales
from quillstone.plans.common import lakehouse
from quillstone.sources.landing import rejected_lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_last_versions_equal_silver(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    found = audit.transaction_change_history(spark, data_dir)
    last = found.filter(F.col("valid_to").isNull())
    silver = sales.build_silver_sales(spark, data_dir).filter(F.col("transaction_id").isNotNull())
    shared = [c for c in last.columns if c in silver.columns]
    assert last.count() == silver.count()
    assert last.select(*shared).exceptAll(silver.select(*shared)).isEmpty()


def test_versions_open_only_on_a_change(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("a", 3, None), ("a", 4, None), ("a", 5, "x"), ("b", 9, None)]
    found = history.version_intervals(spark.createDataFrame(rows, "id string, at int, value string"), "id", "at", ["value"])
    assert sorted(map(tuple, found.select("id", "version", "valid_from", "valid_to").collect())) == [
        ("a", 1, 1, 3), ("a", 2, 3, 5), ("a", 3, 5, None), ("b", 1, 9, None)]


def test_null_keys_of_two_tables_match(spark):
    schema = "day int, store string, n int"
    before = spark.createDataFrame([(None, None, 1), (1, None, 2), (1, "s", 3), (2, "s", 4)], schema)
    after = spark.createDataFrame([(None, None, 1), (1, None, 5), (1, "s", 3), (3, "s", 6)], schema)
    found = history.table_difference(before, after, ["day", "store"], ["n"])
    assert sorted(found.select("day", "change").collect()) == [(1, "changed"), (2, "removed"), (3, "added")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_revenue_adds_up(spark, data_root, scale):
    data_dir, lake = f"{data_root}/{scale}", lakehouse(spark)
    found = audit.daily_sales_restatement(spark, data_dir, lake=lake)
    total = lambda df: df.agg(F.sum(F.col("net_revenue").cast("decimal(28,2)"))).first()[0]
    change = found.agg(F.sum(F.coalesce("net_revenue_after", F.lit(0)).cast("decimal(28,2)")
                             - F.coalesce("net_revenue_before", F.lit(0)).cast("decimal(28,2)"))).first()[0]
    flow = lakehouse(spark)
    sales.run_sales_flow(spark, data_dir, lake=flow)
    after = flow.read(*sales.gold("daily_sales_summary"))
    assert change == total(after) - total(sales.daily_sales_summary(spark, data_dir)) != 0
    measures = [c for c in after.columns if c != "_aggregated_timestamp"]
    assert lake.read(*sales.gold("daily_sales_summary")).select(*measures).exceptAll(after.select(*measures)).isEmpty()


def test_an_ingested_batch_restates_nothing_again(spark, sf001):
    lake = lakehouse(spark)
    audit.daily_sales_restatement(spark, sf001, lake=lake)
    assert audit.daily_sales_restatement(spark, sf001, lake=lake).isEmpty()


def test_rejected_lines_name_their_reason(spark):
    good = {"transaction_id": "T1", "quantity": 2, "unit_price": 1.5, "transaction_date": "2026-07-02T10:00:00Z"}
    cases = [(json.dumps(good), None, None), ("{'transaction_id': ''}", None, None),
             ("", "not_an_object", None), ("[1]", "not_an_object", None), (json.dumps(good)[:30], "not_an_object", None),
             (json.dumps(good | {"transaction_id": None, "other": 1}), "missing_id", None),
             (json.dumps(good | {"unit_price": "1", "quantity": "2", "transaction_id": None}), "wrong_type",
              ["quantity", "unit_price"]),
             (json.dumps(good | {"transaction_date": "yesterday"}), "wrong_type", ["transaction_date"])]
    lines = spark.createDataFrame([("/f", i, line) for i, (line, _, _) in enumerate(cases)],
                                  "file_path string, line_no int, line string")
    found = {r["line_no"]: (r["line"], r["reason"], r["bad_fields"]) for r in rejected_lines(lines).collect()}
    assert found == {i: case for i, case in enumerate(cases) if case[1]}


def test_every_landed_line_is_accounted_for(spark, sf001):
    lake = lakehouse(spark)
    rejected = audit.validate_ingestion(spark, sf001, lake=lake).count()
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    report = audit.landing_report(lake).toPandas()
    assert report.landed.sum() == lines.count() and report.rejected.sum() == rejected > 0
    assert (report.landed == report.accepted + report.rejected).all()
    assert report.missing_in_bronze.sum() == report.surplus_in_bronze.sum() == 0
    # Bronze loses some lines and gains one twice; the report says so, the rejected lines stay.
    stored = sales.landed_batch(lake, "landing-20260703")
    rows = stored.collect()
    lake.append(spark.createDataFrame(rows[2:] + rows[-1:], stored.schema), *sales.BRONZE, batch_col="_batch_id")
    assert audit.validate_ingestion(spark, sf001, lake=lake).count() == rejected
    report = audit.landing_report(lake).toPandas()
    assert (report.missing_in_bronze.sum(), report.surplus_in_bronze.sum()) == (2, 1)


def test_half_cents_round_away_from_zero(spark):
    rows = spark.createDataFrame([("0.01", 2, 0.01), ("-0.01", 2, -0.01), ("0.01", 3, 0.0), ("1.00", 3, 0.33), ("0", 0, None)],
                                 "total string, n long, mean double")
    got = rows.select("mean", r2_mean(F.col("total").cast("decimal(38,6)"), F.col("n"))).collect()
    assert all(a == b for a, b in got)
