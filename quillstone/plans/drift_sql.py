"""Reference SQL (DuckDB dialect) for the drift and feature jobs, used to test them."""

_LONG = """
SELECT f.feature, f.value FROM feature_rows,
  LATERAL (VALUES ('basket_value', CAST(basket_value AS DOUBLE)),
                  ('visits_30d', CAST(visits_30d AS DOUBLE)),
                  ('days_since_visit', CAST(days_since_visit AS DOUBLE)),
                  ('discount_share', CAST(discount_share AS DOUBLE)),
                  ('tenure_months', CAST(tenure_months AS DOUBLE))) AS f(feature, value)
WHERE f.value IS NOT NULL AND NOT isnan(f.value)
"""

FEATURE_STATISTICS_SQL = f"""
SELECT feature, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS count
FROM ({_LONG}) GROUP BY feature
"""

VOLUME_DRIFT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE snapshot_date = DATE '2026-06-01') AS n_baseline,
         count(*) FILTER (WHERE snapshot_date = DATE '2026-06-10') AS n_latest
  FROM feature_rows
)
SELECT n_baseline, n_latest,
       CASE WHEN n_baseline <> 0 THEN abs(n_latest - n_baseline) / n_baseline END AS change,
       CASE WHEN n_baseline = 0 OR abs(n_latest - n_baseline) / n_baseline > 0.15 THEN 'DRIFT'
            ELSE 'NO_DRIFT' END AS signal
FROM c
"""

NUMERIC_FEATURE_MATRIX_SQL = """
SELECT row_id,
       [coalesce(CASE WHEN isnan(CAST(basket_value AS DOUBLE)) THEN 0 ELSE CAST(basket_value AS DOUBLE) END, 0),
        coalesce(CAST(visits_30d AS DOUBLE), 0),
        coalesce(CASE WHEN isnan(CAST(days_since_visit AS DOUBLE)) THEN 0 ELSE CAST(days_since_visit AS DOUBLE) END, 0),
        coalesce(CASE WHEN isnan(CAST(discount_share AS DOUBLE)) THEN 0 ELSE CAST(discount_share AS DOUBLE) END, 0),
        coalesce(CAST(tenure_months AS DOUBLE), 0)] AS features,
       label
FROM feature_rows
"""

PARITY_LABEL_SQL = """
SELECT row_id, CAST((row_number() OVER (ORDER BY row_id) - 1) % 2 AS INTEGER) AS label FROM feature_rows
"""

# Two-sample KS distance per feature: May 2026 baseline against June 2026, the greatest
# gap between the two empirical distribution functions over all pooled values.
KS_STATISTIC_SQL = """
WITH long AS (
  SELECT CASE WHEN snapshot_date < DATE '2026-06-01' THEN 'b' ELSE 'c' END AS side, f.feature, f.value
  FROM feature_rows,
    LATERAL (VALUES ('basket_value', CAST(basket_value AS DOUBLE)),
                    ('visits_30d', CAST(visits_30d AS DOUBLE)),
                    ('days_since_visit', CAST(days_since_visit AS DOUBLE)),
                    ('discount_share', CAST(discount_share AS DOUBLE)),
                    ('tenure_months', CAST(tenure_months AS DOUBLE))) AS f(feature, value)
  WHERE snapshot_date >= DATE '2026-05-01' AND snapshot_date < DATE '2026-07-01'
    AND f.value IS NOT NULL AND NOT isnan(f.value)
), sizes AS (
  SELECT feature, count(*) FILTER (WHERE side = 'b') AS n_baseline,
         count(*) FILTER (WHERE side = 'c') AS n_current
  FROM long GROUP BY feature
), per_value AS (
  SELECT feature, value, count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 'c') AS nc
  FROM long GROUP BY feature, value
), cum AS (
  SELECT feature, value,
         sum(nb) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cb,
         sum(nc) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cc
  FROM per_value
)
SELECT s.feature,
       CASE WHEN s.n_baseline > 0 AND s.n_current > 0
            THEN max(abs(CAST(c.cb AS DOUBLE) / s.n_baseline - CAST(c.cc AS DOUBLE) / s.n_current)) END AS ks_stat,
       s.n_baseline, s.n_current
FROM sizes s JOIN cum c USING (feature)
GROUP BY s.feature, s.n_baseline, s.n_current
"""
