"""Reference SQL (DuckDB dialect) for the result-history jobs, used to test them."""

# Rows of the latest run (greatest run_timestamp of the whole history).
_LATEST = "SELECT * FROM dq_results WHERE run_timestamp = (SELECT max(run_timestamp) FROM dq_results)"

LATEST_RUN_RESULTS_SQL = f"""
SELECT CAST(row_number() OVER (
         ORDER BY CASE WHEN severity = 'critical' THEN 1 WHEN severity = 'warning' THEN 2 ELSE 3 END,
                  rule_name COLLATE "C") AS INTEGER) AS position,
       rule_name, severity, status, violation_count, message
FROM ({_LATEST})
"""

QUALITY_GATE_SQL = f"""
WITH run AS ({_LATEST}),
c AS (
  SELECT count(*) AS total_checks,
         count(*) FILTER (WHERE status = 'FAILED' AND severity = 'critical') AS critical_failures,
         count(*) FILTER (WHERE status = 'FAILED' AND severity = 'warning') AS warnings,
         count(*) FILTER (WHERE status = 'FAILED' AND coalesce(severity NOT IN ('critical', 'warning'), true))
           AS other_failures,
         count(*) FILTER (WHERE coalesce(status <> 'FAILED', true)) AS passed,
         count(*) FILTER (WHERE coalesce(status NOT IN ('PASSED', 'FAILED'), true)) AS unknown_status
  FROM run
),
flags AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true))
          AS f(fail_on_error, fail_on_warning))
SELECT fail_on_error, fail_on_warning, total_checks, critical_failures, warnings, other_failures,
       passed, unknown_status,
       NOT ((fail_on_error AND critical_failures > 0) OR (fail_on_warning AND warnings > 0)) AS gate_passed
FROM flags, c
"""

QUALITY_ALERTS_SQL = f"""
SELECT rule_name, severity, violation_count,
       coalesce(severity = 'critical', false) AS notify_immediately,
       coalesce(severity = 'critical', false) AS block_pipeline
FROM ({_LATEST}) WHERE status = 'FAILED'
"""

# Failures that lie between the same two other results of their rule form one incident.
QUALITY_INCIDENTS_SQL = """
WITH runs AS (
  SELECT rule_name, run_timestamp, any_value(status) AS status, any_value(violation_count) AS violation_count
  FROM dq_results GROUP BY rule_name, run_timestamp
), placed AS (
  SELECT *, count(*) FILTER (WHERE status <> 'FAILED') OVER w AS others, lead(run_timestamp) OVER w AS next_at
  FROM runs WINDOW w AS (PARTITION BY rule_name ORDER BY run_timestamp)
)
SELECT rule_name, min(run_timestamp) AS started_at, max(run_timestamp) AS last_failed_at,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS resolved_at,
       count(*) AS failed_runs, max(violation_count) AS max_violations
FROM placed WHERE status = 'FAILED' GROUP BY rule_name, others
"""
