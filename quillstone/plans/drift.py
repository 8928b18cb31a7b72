"""Drift jobs over feature snapshots: statistics, percentile edges, histograms, PSI,
Kolmogorov–Smirnov, per-feature reports (whole June and per day) and row volume.

The baseline is the snapshots of one month (May 2026 by default) and the current sample
the next month's; both are filters on ``snapshot_date`` that reach the Parquet scan."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstone.operators import drift, scoring
from quillstone.plans.common import lakehouse, table
from quillstone.session import shared_dir
from quillstone.sources.csv_tree import read_csv, write_csv
from quillstone.sources.tables import Lakehouse

FEATURES = ["basket_value", "visits_30d", "days_since_visit", "discount_share", "tenure_months"]
BASELINE = (dt.date(2026, 5, 1), dt.date(2026, 6, 1))
CURRENT = (dt.date(2026, 6, 1), dt.date(2026, 7, 1))
SERVING_REPORT = ("quality", "drift", "training_serving_report")
SERVING_ALERTS = ("quality", "drift", "training_serving_alerts")


def _between(period: tuple[dt.date, dt.date], col: str = "snapshot_date") -> Column:
    return (F.col(col) >= F.lit(period[0])) & (F.col(col) < F.lit(period[1]))


class Samples:
    """Baseline and current values of the features, long form and counted per value.

    Without ``features``, or with an empty list, all numeric columns of the baseline are
    compared. A feature that the current table lacks has no current values."""

    def __init__(self, baseline: DataFrame, current: DataFrame, features: Sequence[str] | None = None,
                 groups: list[str] | None = None):
        self.features = list(features or drift.numeric_columns(baseline))
        self.groups = groups or []
        self.absent = [f for f in self.features if f not in current.columns]
        self.base = drift.long_values(baseline, self.features)
        self.cur = drift.long_values(current.withColumns({f: F.lit(None).cast("double") for f in self.absent}),
                                     self.features, self.groups)
        self.feature_names = baseline.sparkSession.createDataFrame([(f,) for f in self.features], "feature string")
        shared_dir(baseline.sparkSession)

    # Per-value counts feed every exact statistic; they are far smaller than the rows, so
    # they are computed once and checkpointed to the shared folder instead of being
    # re-derived from a scan of the feature table in each branch of the plan.
    @cached_property
    def base_counts(self) -> DataFrame:
        return drift.value_counts(self.base).checkpoint()

    @cached_property
    def cur_counts(self) -> DataFrame:
        return drift.value_counts(self.cur, self.groups).checkpoint()


def _samples(spark: SparkSession, data_dir: str, groups=None) -> Samples:
    rows = table(spark, data_dir, "feature_rows")
    return Samples(rows.filter(_between(BASELINE)), rows.filter(_between(CURRENT)), FEATURES, groups)


def feature_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean, sample standard deviation and count per feature over all rows; also written
    as a CSV folder with a header."""
    rows = table(spark, data_dir, "feature_rows")
    stats = drift.feature_statistics(drift.long_values(rows, FEATURES))
    stats = spark.createDataFrame([(f,) for f in FEATURES], "feature string") \
        .join(stats, "feature", "left") \
        .select("feature", "mean", "std", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    path = out_dir or os.path.join(lakehouse(spark).root, "reports", "feature_statistics")
    write_csv(stats, path, single_file=True)
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("mean", T.DoubleType()),
                           T.StructField("std", T.DoubleType()),
                           T.StructField("count", T.LongType())])
    return read_csv(spark, path, schema)


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir)
    return drift.exact_edges(s.base_counts)


def quantile_edges_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    s = _samples(spark, data_dir)
    return drift.approx_edges(s.base, accuracy=accuracy)


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir)
    return drift.histogram(s.base_counts, s.cur_counts, drift.exact_edges(s.base_counts))


def psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir)
    return drift.psi(s.base_counts, s.cur_counts, drift.exact_edges(s.base_counts),
                     features=s.feature_names)


def psi_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """PSI on approximate percentile edges: neither ranks values nor counts them one by one."""
    s = _samples(spark, data_dir)
    one_each = lambda long: long.withColumn("n", F.lit(1).cast("long"))
    return drift.psi(one_each(s.base), one_each(s.cur), drift.approx_edges(s.base, accuracy=accuracy),
                     features=s.feature_names)


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir)
    out = drift.ks_statistic(s.base_counts, s.cur_counts)
    return s.feature_names.join(out, "feature", "left").select(
        "feature", "ks_stat", F.coalesce("n_baseline", F.lit(0)).alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).alias("n_current"))


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = drift.with_ks_pvalue(ks_statistic(spark, data_dir))
    return stats.select("feature", "ks_stat", "ks_pvalue")


def report_between(s: Samples, psi_threshold: float = 0.1, pvalue_threshold: float = 0.05) -> DataFrame:
    """The drift verdict of every feature of two samples."""
    edges = drift.exact_edges(s.base_counts)
    psi_df = drift.psi(s.base_counts, s.cur_counts, edges, features=s.feature_names)
    ks_df = drift.with_ks_pvalue(
        s.feature_names.join(drift.ks_statistic(s.base_counts, s.cur_counts), "feature", "left"))
    found = drift.drift_report(psi_df, ks_df, psi_threshold=psi_threshold, pvalue_threshold=pvalue_threshold)
    return found.withColumn("out_of_range", F.when(~F.col("feature").isin(s.absent), F.col("out_of_range")))


def drift_report(spark: SparkSession, data_dir: str, psi_threshold: float = 0.1,
                 pvalue_threshold: float = 0.05) -> DataFrame:
    return report_between(_samples(spark, data_dir), psi_threshold, pvalue_threshold)


def served_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature values sent for scoring: one row per input row of every valid request."""
    parsed = scoring.parse_requests(table(spark, data_dir, "score_requests"), FEATURES)
    rows = parsed.select(F.explode("inputs").alias("row"))
    return rows.select(*[F.col("row")[i].alias(f) for i, f in enumerate(FEATURES)])


def training_serving_drift(spark: SparkSession, data_dir: str, baseline: DataFrame | None = None,
                           current: DataFrame | None = None, features: Sequence[str] | None = None,
                           lake: Lakehouse | None = None) -> DataFrame:
    """Drift between any two tables; by default the training month and the inputs served.

    Features default to the baseline's numeric columns. One that the current table lacks is
    reported with 'not enough data'. The drifted ones are stored as alerts."""
    if baseline is None:
        baseline = table(spark, data_dir, "feature_rows").filter(_between(BASELINE))
    if current is None:
        current = served_inputs(spark, data_dir)
    lake = lake or lakehouse(spark)
    report = lake.replace(report_between(Samples(baseline, current, features)), *SERVING_REPORT)
    lake.replace(report.filter("drift").select("feature", "psi", "ks_pvalue"), *SERVING_ALERTS)
    return report


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_report(spark, data_dir).filter(F.col("drift")).select("feature", "psi", "ks_pvalue")


def daily_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift report of each current snapshot day against the whole baseline."""
    s = _samples(spark, data_dir, groups=["snapshot_date"])
    edges = drift.exact_edges(s.base_counts)
    days = table(spark, data_dir, "feature_rows").filter(_between(CURRENT)) \
        .select("snapshot_date").distinct()
    n_base = s.base_counts.groupBy("feature").agg(F.sum("n").alias("n_baseline"))
    keys = days.crossJoin(s.feature_names).join(n_base, "feature", "left")
    stats = drift.ks_statistic(s.base_counts, s.cur_counts, ["snapshot_date"]).drop("n_baseline")
    ks_df = drift.with_ks_pvalue(keys.join(stats, ["snapshot_date", "feature"], "left"))
    psi_df = drift.psi(s.base_counts, s.cur_counts, edges, groups=["snapshot_date"])
    return drift.drift_report(psi_df, ks_df, groups=["snapshot_date"])


def volume_drift(spark: SparkSession, data_dir: str, baseline_date: dt.date = dt.date(2026, 6, 1),
                 latest_date: dt.date = dt.date(2026, 6, 10), threshold: float = 0.15) -> DataFrame:
    """Row count of the latest snapshot against the baseline snapshot's."""
    rows = table(spark, data_dir, "feature_rows").filter(
        F.col("snapshot_date").isin(baseline_date, latest_date))
    counts = rows.agg(
        F.count_if(F.col("snapshot_date") == F.lit(baseline_date)).alias("n_baseline"),
        F.count_if(F.col("snapshot_date") == F.lit(latest_date)).alias("n_latest"))
    return counts.select("n_baseline", "n_latest",
                         *drift.volume_drift(F.col("n_baseline"), F.col("n_latest"), threshold))
