"""Data-quality jobs: evaluate the rule set over bronze, silver and gold, publish the
results, fetch the latest run, gate and alert."""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.operators import cleaning, history, marts, results
from quillstone.operators.quality import evaluate_rules, rules_from_table
from quillstone.plans.common import AS_OF, lakehouse, table
from quillstone.plans.sales import gold, write_silver
from quillstone.sources.tables import Lakehouse

RESULTS = ("quality", "dq", "dq_results")


def sales_tables(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                 lake: Lakehouse) -> tuple[dict, dict]:
    """Rule tables by name, built on first use: bronze as given, silver and the marts as
    the daily build writes them. Also the same tables as of the previous bronze run
    (rows ingested before the latest ingestion); deviation rules only count these."""
    bronze = table(spark, data_dir, "txn_bronze")

    @cache
    def silver() -> DataFrame:
        return write_silver(lake, cleaning.clean_sales(bronze, as_of))

    def mart(name):
        @cache
        def build() -> DataFrame:
            return lake.replace(getattr(marts, name)(silver(), as_of), *gold(name))
        return build

    current = {"txn_bronze": lambda: bronze, "silver_sales": silver}
    current.update({name: mart(name) for name in marts.MARTS})

    latest = bronze.select(F.max("_ingestion_timestamp")).scalar()
    before = bronze.filter(F.col("_ingestion_timestamp") < latest)

    def prev_silver() -> DataFrame:
        return cleaning.clean_sales(before, as_of)

    # Silver has one row per transaction id, NULL included: to count it, nothing need be built.
    previous = {"txn_bronze": lambda: before,
                "silver_sales": lambda: cleaning.drop_corrupt(before).select("transaction_id").distinct()}
    previous.update({name: (lambda n=name: getattr(marts, n)(prev_silver(), as_of))
                     for name in marts.MARTS})
    return current, previous


def _evaluate(spark: SparkSession, data_dir: str, as_of: dt.datetime,
              rule_type: str | None = None, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or lakehouse(spark)
    rules = rules_from_table(table(spark, data_dir, "dq_rules"))
    if rule_type:
        rules = [r for r in rules if r.rule_type == rule_type]
    current, previous = sales_tables(spark, data_dir, as_of, lake)
    return evaluate_rules(spark, rules, current, as_of, previous)


def run_quality_rules(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                      lake: Lakehouse | None = None) -> DataFrame:
    """Every enabled rule evaluated at ``as_of`` (also the run timestamp)."""
    out = _evaluate(spark, data_dir, as_of, lake=lake)
    return out.select(F.lit(as_of).cast("timestamp").alias("run_timestamp"), "rule_name",
                      "severity", "status", "violation_count", "message")


def _rule_job(rule_type: str):
    def job(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
        out = _evaluate(spark, data_dir, as_of, rule_type)
        return out.select("rule_name", "status", "violation_count", "observed")
    job.__name__ = f"rule_{rule_type}"
    job.__doc__ = f"Evaluate the enabled {rule_type} rules of the rule set."
    return job


rule_row_count = _rule_job("row_count")
rule_freshness = _rule_job("freshness")
rule_null_check = _rule_job("null_check")
rule_regex_check = _rule_job("regex_check")
rule_custom_sql = _rule_job("custom_sql")
rule_cross_table_check = _rule_job("cross_table_check")
rule_row_count_ratio = _rule_job("row_count_ratio")
rule_duplicate_check = _rule_job("duplicate_check")
rule_row_count_deviation = _rule_job("row_count_deviation")


def distinct_customer_count_match(spark: SparkSession, data_dir: str,
                                  as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct customers in silver against those in the customer value mart: one
    violation when the counts differ (counts are compared, not sets)."""
    lake = lakehouse(spark)
    current, _ = sales_tables(spark, data_dir, as_of, lake)
    left = current["silver_sales"]().agg(F.count_distinct("customer_id").alias("left_count"))
    right = current["customer_lifetime_value"]().agg(F.count_distinct("customer_id").alias("right_count"))
    pair = left.crossJoin(right)
    return pair.withColumn("violations",
                           F.when(F.col("left_count") == F.col("right_count"), 0).otherwise(1))


def publish_quality_results(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                            retention_days: int = 90, lake: Lakehouse | None = None,
                            keep_versions_for: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Evaluate the rules, append the run to the result history (partitioned by run
    date) and delete history older than the retention period.

    The history is written anew without the expired rows, and its older versions, which still
    hold them, are deleted once no reader can need them (``keep_versions_for``)."""
    lake = lake or lakehouse(spark)
    run = run_quality_rules(spark, data_dir, as_of, lake)
    history = lake.read_or_none(*RESULTS)
    if history is None:
        history = table(spark, data_dir, "dq_results")
    published = results.publish(history, run, as_of, retention_days)
    stored = lake.replace(published.withColumn("run_date", F.to_date("run_timestamp")),
                          *RESULTS, partition_by=["run_date"])
    lake.drop_outdated(*RESULTS, keep_for=keep_versions_for)
    return stored.select(*results.RESULT_COLUMNS)


def latest_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    run = results.latest_run(table(spark, data_dir, "dq_results"))
    return results.order_by_severity(run).select(
        "position", "rule_name", "severity", "status", "violation_count", "message")


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each rule began to fail, for how many runs, and when it recovered.

    An incident is an unbroken series of results with status exactly 'FAILED', the status that
    the gate counts. Any other result ends it; a run without a result of the rule does not."""
    runs = table(spark, data_dir, "dq_results").dropDuplicates(["rule_name", "run_timestamp"])
    failures = history.unbroken_runs(runs, ["rule_name"], "run_timestamp", F.col("status") == results.FAILED)
    return failures.groupBy("rule_name", "run").agg(
        F.min("run_timestamp").alias("started_at"), F.max("run_timestamp").alias("last_failed_at"),
        F.max_by("next_at", "run_timestamp").alias("resolved_at"), F.count("*").alias("failed_runs"),
        F.max("violation_count").cast("bigint").alias("max_violations")).drop("run")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.quality_gate(results.latest_run(table(spark, data_dir, "dq_results")))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.alerts(results.latest_run(table(spark, data_dir, "dq_results")))


def quality_check_flow(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       fail_on_error: bool = True, fail_on_warning: bool = False) -> DataFrame:
    """Evaluate, publish, fetch the latest run of the published history and decide the
    gate; the verdict is a row, not an exit code."""
    published = publish_quality_results(spark, data_dir, as_of)
    counts = results.gate_counts(results.latest_run(published))
    return counts.withColumn("gate_passed",
                             results.gate_decision(counts, fail_on_error, fail_on_warning))

