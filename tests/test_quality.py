"""Rule semantics on small hand-made tables, including edge cases."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from quillstone.operators import results
from quillstone.plans import quality as plans
from quillstone.plans import sales_sql
from quillstone.plans.common import lakehouse

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, 9, 0, tzinfo=UTC)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        ("CUST0001", dt.datetime(2026, 7, 1, 3, 0, tzinfo=UTC), "a", 1),
        ("CUST0002", dt.datetime(2026, 6, 30, 9, 0, tzinfo=UTC), "a", 1),
        ("CUST0001\n", dt.datetime(2026, 6, 30, 9, 0, tzinfo=UTC), None, 2),
        (None, None, "b", None),
    ]
    df = spark.createDataFrame(rows, "cid string, ts timestamp, k string, q int")
    empty = spark.createDataFrame([], "cid string, ts timestamp")
    return {"t": lambda: df, "empty": lambda: empty, "t_prev": lambda: df.limit(2)}


def test_gate_and_publish(spark):
    t1 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2026, 6, 1, tzinfo=UTC)
    schema = "run_timestamp timestamp, rule_name string, severity string, status string, violation_count bigint, message string"
    hist = spark.createDataFrame([
        (t1, "a", "critical", "FAILED", 1, None),
        (t2, "a", "critical", "PASSED", 0, None),
        (t2, "b", "info", "FAILED", 3, None),
        (t2, "c", "warning", "ERROR", None, "x"),
    ], schema)
    gate = {(r.fail_on_error, r.fail_on_warning): r for r in results.quality_gate(results.latest_run(hist)).collect()}
    r = gate[(True, True)]
    assert (r.total_checks, r.critical_failures, r.warnings, r.other_failures, r.passed, r.unknown_status) == (3, 0, 0, 1, 2, 1)
    assert all(g.gate_passed for g in gate.values())
    empty = spark.createDataFrame([], schema)
    assert all(g.gate_passed and g.total_checks == 0 for g in results.quality_gate(empty).collect())
    run1 = spark.createDataFrame([(AS_OF, "a", "critical", "PASSED", 0, None)], schema)
    once = results.publish(hist, run1, AS_OF)
    twice = results.publish(once, run1, AS_OF)
    assert twice.count() == once.count() == 4  # t1 expired, run added once


def test_identical_results_stand_together(spark):
    rows = [("r", "critical", m) for m in ("a", "b", "a", "b", "a")]
    out = results.order_by_severity(spark.createDataFrame(rows, "rule_name string, severity string, message string"))
    assert [r.message for r in out.orderBy("position").collect()] == ["a", "a", "a", "b", "b"]


def test_rule_set_against_direct_counts(spark, sf001):
    """Every kind of rule of the stored rule set, judged from tables that DuckDB builds."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW txn_bronze AS SELECT * FROM '{sf001}/txn_bronze.parquet'")
    for name, sql in (("silver_sales", sales_sql.SILVER_SALES_SQL), ("daily_sales_summary", sales_sql.DAILY_SALES_SUMMARY_SQL),
                      ("product_performance", sales_sql.PRODUCT_PERFORMANCE_SQL),
                      ("customer_lifetime_value", sales_sql.CUSTOMER_LIFETIME_VALUE_SQL)):
        con.execute(f"CREATE TABLE {name} AS {sql}")
    one = lambda sql: con.execute(sql).fetchone()[0]
    found = {r["rule_name"]: r for r in plans.run_quality_rules(spark, sf001).collect()}
    rules = [r for r in spark.read.parquet(f"{sf001}/dq_rules.parquet").collect() if r["enabled"]]
    assert set(found) == {r["rule_name"] for r in rules}
    judged = set()
    for r in rules:
        got, table, kind = found[r["rule_name"]], r["table_name"], r["rule_type"]
        if kind == "row_count":
            want = max(0, r["min_rows"] - one(f"SELECT count(*) FROM {table}"))
        elif kind == "null_check":
            want = one(f"SELECT count(*) FILTER ({r['column_name']} IS NULL) FROM {table}")
        elif kind == "duplicate_check":
            want = one(f"SELECT count(*) - count(DISTINCT ({', '.join(r['keys'])},)) FROM {table}")
        elif kind == "row_count_ratio":
            ratio = one(f"SELECT (SELECT count(*) FROM {r['target_table']}) / (SELECT count(*) FROM {r['source_table']})")
            want = int(not (r["min_ratio"] or 0) <= ratio <= (r["max_ratio"] or ratio))
        elif kind == "row_count_deviation" and table in ("txn_bronze", "silver_sales"):
            rows = "count(*)" if table == "txn_bronze" else (
                "count(DISTINCT transaction_id) FILTER (_corrupt_record IS NULL)"
                " + max(CASE WHEN transaction_id IS NULL AND _corrupt_record IS NULL THEN 1 ELSE 0 END)")
            before = one(f"SELECT {rows} FROM txn_bronze WHERE _ingestion_timestamp <"
                         " (SELECT max(_ingestion_timestamp) FROM txn_bronze)")
            want = abs(one(f"SELECT count(*) FROM {table}") - before)
        else:
            continue
        judged.add(kind)
        assert got["violation_count"] == want, r["rule_name"]
    assert len(judged) >= 4


def test_expired_history_leaves_the_disk(spark, sf001):
    lake = lakehouse(spark)
    plans.publish_quality_results(spark, sf001, lake=lake)
    later = dt.datetime(2026, 9, 1, 9, 0, tzinfo=dt.timezone.utc)
    kept = plans.publish_quality_results(spark, sf001, as_of=later, lake=lake)
    on_disk = spark.read.option("recursiveFileLookup", "true").parquet(lake.path(*plans.RESULTS))
    assert on_disk.count() == kept.count()
    assert on_disk.agg(F.min("run_timestamp")).first()[0] >= dt.datetime(2026, 6, 3, 9, 0)
