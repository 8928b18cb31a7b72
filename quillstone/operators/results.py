"""Quality result history: publishing runs, fetching the latest run, the deployment
gate and alert tagging.

The history holds one row per rule per run. The latest run is the set of rows whose
``run_timestamp`` equals the greatest one of the whole table (not per rule). It is
selected with a scalar subquery, which Spark evaluates once and then uses as a plain
filter, so a history partitioned by run date is pruned to one partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = ["run_timestamp", "rule_name", "severity", "status", "violation_count", "message"]

# The only status that counts as a failure.
FAILED = "FAILED"

# Alert policy by severity: (notify immediately, block the flow).
ALERT_POLICY = {"critical": (True, True), "warning": (False, False), "info": (False, False)}


def latest_run(results: DataFrame) -> DataFrame:
    newest = results.select(F.max("run_timestamp")).scalar()
    return results.filter(F.col("run_timestamp") == newest)


def severity_rank(col: str = "severity") -> Column:
    """Exactly 'critical' first, exactly 'warning' second, anything else (other case,
    info, NULL) third."""
    c = F.col(col)
    return F.when(c == "critical", 1).when(c == "warning", 2).otherwise(3)


def order_by_severity(run: DataFrame) -> DataFrame:
    """Number one run's rows most severe first, then by rule name (code-point order) and
    the remaining columns, so that identical rows take adjacent positions.

    One run holds one row per rule, so the global numbering sorts a rule set, not data."""
    rest = [F.col(c).asc_nulls_last() for c in run.columns if c != "rule_name"]
    order = [severity_rank(), F.col("rule_name").asc_nulls_last(), *rest]
    return run.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def gate_counts(run: DataFrame) -> DataFrame:
    """Critical failures, warnings, other failures, passes and unknown statuses.

    Only status exactly 'FAILED' fails; any other status (ERROR and unknown values
    included) counts as a pass, as the gate has always done; ``unknown_status`` makes
    those visible."""
    failed = F.col("status") == FAILED
    sev = F.col("severity")
    return run.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(failed & (sev == "critical")).alias("critical_failures"),
        F.count_if(failed & (sev == "warning")).alias("warnings"),
        F.count_if(failed & ~F.coalesce(sev.isin("critical", "warning"), F.lit(False))).alias("other_failures"),
        F.count_if(~F.coalesce(failed, F.lit(False))).alias("passed"),
        F.count_if(~F.coalesce(F.col("status").isin("PASSED", "FAILED"), F.lit(False))).alias("unknown_status"),
    )


def gate_decision(counts: DataFrame, fail_on_error: Column | bool, fail_on_warning: Column | bool) -> Column:
    foe = fail_on_error if isinstance(fail_on_error, Column) else F.lit(fail_on_error)
    fow = fail_on_warning if isinstance(fail_on_warning, Column) else F.lit(fail_on_warning)
    blocked = (foe & (F.col("critical_failures") > 0)) | (fow & (F.col("warnings") > 0))
    return ~blocked


def quality_gate(run: DataFrame) -> DataFrame:
    """The gate verdict of one run under each of the four flag settings."""
    spark = run.sparkSession
    flags = spark.createDataFrame([(a, b) for a in (False, True) for b in (False, True)],
                                  "fail_on_error boolean, fail_on_warning boolean")
    counts = gate_counts(run)
    out = F.broadcast(flags).crossJoin(counts)
    return out.select("fail_on_error", "fail_on_warning", "total_checks", "critical_failures",
                      "warnings", "other_failures", "passed", "unknown_status",
                      gate_decision(counts, F.col("fail_on_error"), F.col("fail_on_warning"))
                      .alias("gate_passed"))


def alerts(run: DataFrame) -> DataFrame:
    """Every failed row tagged with its severity's alert policy (unknown severity: none)."""
    spark = run.sparkSession
    policy = spark.createDataFrame([(k, *v) for k, v in ALERT_POLICY.items()],
                                   "severity string, notify_immediately boolean, block_pipeline boolean")
    failed = run.filter(F.col("status") == FAILED)
    tagged = failed.join(F.broadcast(policy), "severity", "left")
    return tagged.select("rule_name", "severity", "violation_count",
                         F.coalesce("notify_immediately", F.lit(False)).alias("notify_immediately"),
                         F.coalesce("block_pipeline", F.lit(False)).alias("block_pipeline"))


def publish(history: DataFrame | None, run: DataFrame, as_of: dt.datetime,
            retention_days: int = 90) -> DataFrame:
    """History after appending ``run``: rows of the same run already present are
    replaced (publishing twice keeps one copy) and rows older than the retention period
    expire."""
    run = run.select(*RESULT_COLUMNS)
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(retention_days))
    if history is None:
        combined = run
    else:
        stamps = run.select("run_timestamp").distinct()
        kept = history.select(*RESULT_COLUMNS).join(F.broadcast(stamps), "run_timestamp", "left_anti")
        combined = kept.unionByName(run)
    return combined.filter(F.col("run_timestamp") >= cutoff)
