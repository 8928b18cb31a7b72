"""Drift between a baseline and a current sample of numeric features.

Features arrive as columns of a wide table. They are unpivoted once to
``(feature, value)`` rows, so each statistic is one job over all features, not a loop
of jobs per column. NULL and NaN are missing and dropped per feature.

Exact rank statistics (percentile edges, Kolmogorov–Smirnov) need cumulative counts in
value order. A window partitioned only by feature would send a whole column to one task,
so values are first counted per distinct value, then range-partitioned; running sums are
taken within each range and the ranges' totals are added back as offsets (see
``running_counts``). Every step is a normal shuffle over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstone.functions import ks
from quillstone.session import shared_dir

EPS = 1e-8
BUCKETS = 10
SIDES = ("baseline", "current")


# ---- shaping ----------------------------------------------------------------------
def long_values(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(keep..., feature, value)`` rows, values as doubles, missing values dropped."""
    keep = keep or []
    cast = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    long = cast.unpivot(keep or None, features, "feature", "value") if keep else \
        cast.unpivot([], features, "feature", "value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns (booleans, dates and timestamps are not numeric)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def value_counts(long: DataFrame, keys: list[str] | None = None, name: str = "n") -> DataFrame:
    """Count of each distinct value per (keys..., feature)."""
    return long.groupBy(*(keys or []), "feature", "value").agg(F.count(F.lit(1)).alias(name))


# ---- distributed running sums ----------------------------------------------------
def running_counts(counts: DataFrame, part: list[str], order: str, cols: list[str]) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same ``part`` whose ``order``
    value is at most this row's. Rows must be distinct in ``order`` within ``part``.

    The rows are range-partitioned by (part, order) once, so that each partition is a range
    that follows the one before it. A running sum inside each range plus the totals of the
    earlier ranges gives the exact result, however many rows or parts there are. The
    partitioned rows are checkpointed with the number of their range: every later use,
    including a recomputation after a lost executor, sees the same ranges."""
    shared_dir(counts.sparkSession)
    ranged = (counts.repartitionByRange(*part, order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    within = Window.partitionBy(*part, "_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_local_{c}": F.sum(c).over(within) for c in cols})
    totals = ranged.groupBy(*part, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    before = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_range", *[
        F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols])
    joined = local.join(offsets, [*part, "_range"])
    out = joined.withColumns({f"cum_{c}": F.col(f"_off_{c}") + F.col(f"_local_{c}") for c in cols})
    return out.drop("_range", *[f"_local_{c}" for c in cols], *[f"_off_{c}" for c in cols])


# ---- percentile edges -------------------------------------------------------------
def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation, evaluated from the nearer end as NumPy does."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (1 - t)).otherwise(a + diff * t)


def exact_edges(base_counts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``buckets + 1`` evenly spaced percentiles (minimum to maximum) per feature,
    interpolated linearly between neighbouring order statistics.

    ``base_counts`` holds ``(feature, value, n)``. Order statistics are read from the
    cumulative counts, so no task ever sorts a whole feature."""
    cum = running_counts(base_counts, ["feature"], "value", ["n"])
    cum = cum.withColumn("_lo_rank", F.col("cum_n") - F.col("n"))
    sizes = base_counts.groupBy("feature").agg(F.sum("n").alias("_size"))
    ks_ = F.sequence(F.lit(0), F.lit(buckets))
    targets = sizes.select("feature", "_size", F.explode(ks_).alias("edge_index"))
    # Position (n − 1)·q of percentile q = (100·k/buckets)/100, in double arithmetic.
    q = (F.col("edge_index") * F.lit(100.0 / buckets)) / F.lit(100.0)
    pos = (F.col("_size") - 1).cast("double") * q
    targets = targets.withColumns({
        "_pos": pos,
        "_lo": F.floor(pos).cast("long"),
    }).withColumns({
        "_hi": F.least(F.col("_lo") + 1, F.col("_size") - 1),
        "_t": F.col("_pos") - F.col("_lo"),
    })
    wanted = targets.select("feature", "edge_index", "_t",
                            F.explode(F.array(
                                F.struct(F.lit("lo").alias("end"), F.col("_lo").alias("rank")),
                                F.struct(F.lit("hi").alias("end"), F.col("_hi").alias("rank")))).alias("w"))
    wanted = wanted.select("feature", "edge_index", "_t", "w.end", "w.rank").alias("w")
    # Each target rank falls inside exactly one distinct value's rank interval. The
    # targets are two ranks per edge per feature, so they are broadcast to the counts.
    c = cum.select("feature", "value", "_lo_rank", "cum_n").alias("c")
    hit = F.broadcast(wanted).join(c, (F.col("w.feature") == F.col("c.feature"))
                      & (F.col("w.rank") >= F.col("c._lo_rank")) & (F.col("w.rank") < F.col("c.cum_n")))
    hit = hit.select(F.col("w.feature").alias("feature"), "edge_index", "_t", "end", F.col("c.value"))
    edges = hit.groupBy("feature", "edge_index").agg(
        F.first("_t").alias("_t"),
        F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("_a"),
        F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("_b"))
    return edges.select("feature", F.col("edge_index").cast("int"),
                        _lerp(F.col("_a"), F.col("_b"), F.col("_t")).alias("edge"))


def approx_edges(base: DataFrame, buckets: int = BUCKETS, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentile edges with rank error at most about n/accuracy; the first
    and last edge are the exact minimum and maximum. One pass, bounded memory."""
    probs = [k / buckets for k in range(1, buckets)]
    agg = base.groupBy("feature").agg(
        F.min("value").alias("_min"), F.max("value").alias("_max"),
        F.percentile_approx("value", probs, accuracy).alias("_mid"))
    arr = F.array_sort(F.concat(F.array("_min"), F.col("_mid"), F.array("_max")))
    return agg.select("feature", F.posexplode(arr).alias("edge_index", "edge")) \
              .withColumn("edge_index", F.col("edge_index").cast("int"))


def edge_arrays(edges: DataFrame) -> DataFrame:
    """``(feature, edges)`` with the edges as an array in index order."""
    return edges.groupBy("feature").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("edge_index", "edge"))),
                    lambda s: s["edge"]).alias("edges"))


# ---- histogram and PSI ------------------------------------------------------------
def _binned(counts: DataFrame, arrays: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Bin counts per (keys, feature, bin) plus ``out_of_range`` per (keys, feature).

    A value belongs to the highest bin whose lower edge is at most the value; the top
    edge belongs to the last bin; values outside [first edge, last edge] are left out.
    Repeated edges therefore leave empty bins."""
    e = F.col("edges")
    joined = counts.join(arrays, "feature")
    inside = (F.col("value") >= e[0]) & (F.col("value") <= e[buckets])
    lower = F.slice(e, 1, buckets)
    bin_ = F.least(F.size(F.filter(lower, lambda x: x <= F.col("value"))), F.lit(buckets))
    tagged = joined.withColumn("bin", F.when(inside, bin_)).drop("edges")
    bins = tagged.filter(F.col("bin").isNotNull()).groupBy(*keys, "feature", "bin") \
                 .agg(F.sum("n").alias("count"))
    outside = tagged.groupBy(*keys, "feature").agg(
        F.sum(F.when(F.col("bin").isNull(), F.col("n")).otherwise(0)).alias("out_of_range"))
    return bins, outside


def _bin_grid(spark, buckets: int) -> DataFrame:
    return spark.range(1, buckets + 1).select(F.col("id").cast("int").alias("bin"))


def histogram(base_counts: DataFrame, cur_counts: DataFrame, edges: DataFrame,
              buckets: int = BUCKETS) -> DataFrame:
    """Counts and shares of both sides in the baseline's bins, empty bins included.
    ``share = count / (side total + 1e-8)``."""
    spark = base_counts.sparkSession
    arrays = edge_arrays(edges)
    b_bins, _ = _binned(base_counts, arrays, [], buckets)
    c_bins, _ = _binned(cur_counts, arrays, [], buckets)
    sided = b_bins.withColumn("side", F.lit("baseline")).unionByName(
        c_bins.withColumn("side", F.lit("current")))
    sides = spark.createDataFrame([(s,) for s in SIDES], "side string")
    grid = arrays.select("feature").crossJoin(sides).crossJoin(_bin_grid(spark, buckets))
    full = grid.join(sided, ["feature", "side", "bin"], "left").fillna(0, ["count"])
    total = F.sum("count").over(Window.partitionBy("feature", "side"))
    return full.select("feature", "side", "bin", F.col("count").cast("bigint"),
                       (F.col("count") / (total + F.lit(EPS))).alias("share"))


def psi(base_counts: DataFrame, cur_counts: DataFrame, edges: DataFrame,
        groups: list[str] | None = None, features: DataFrame | None = None,
        buckets: int = BUCKETS) -> DataFrame:
    """Population stability index per (groups..., feature):
    ``Σ (b − c) · ln((b + ε) / (c + ε))`` over the baseline's bins, with shares
    ``b, c = count / (side total + ε)``. Current values outside the baseline's range are
    excluded from counts and totals and reported as ``out_of_range``. PSI is NULL when
    the baseline has no values."""
    groups = groups or []
    spark = base_counts.sparkSession
    arrays = edge_arrays(edges)
    b_bins, _ = _binned(base_counts, arrays, [], buckets)
    c_bins, c_out = _binned(cur_counts, arrays, groups, buckets)
    # Every (group, feature) seen on the current side, and every feature asked for.
    present = cur_counts.select(*groups, "feature").distinct()
    if features is not None and not groups:
        present = features.select("feature").unionByName(present).distinct()
    grid = present.join(arrays.select("feature"), "feature").crossJoin(_bin_grid(spark, buckets))
    b_tot = b_bins.groupBy("feature").agg(F.sum("count").alias("b_total"))
    cells = (grid.join(b_bins.withColumnRenamed("count", "b"), ["feature", "bin"], "left")
                 .join(c_bins.withColumnRenamed("count", "c"), [*groups, "feature", "bin"], "left")
                 .fillna(0, ["b", "c"]))
    c_total = F.sum("c").over(Window.partitionBy(*groups, "feature"))
    cells = cells.join(b_tot, "feature").withColumns({
        "bs": F.col("b") / (F.col("b_total") + F.lit(EPS)),
        "cs": F.col("c") / (c_total + F.lit(EPS)),
    })
    term = (F.col("bs") - F.col("cs")) * F.log((F.col("bs") + F.lit(EPS)) / (F.col("cs") + F.lit(EPS)))
    per = cells.groupBy(*groups, "feature").agg(F.sum(term).alias("psi"))
    # Features without baseline values get no edges: PSI NULL, every current value out.
    all_keys = cur_counts.groupBy(*groups, "feature").agg(F.sum("n").alias("_n_cur"))
    if features is not None and not groups:
        all_keys = features.select("feature").join(all_keys, "feature", "left")
    out = (all_keys.join(per, [*groups, "feature"], "left")
                   .join(c_out, [*groups, "feature"], "left"))
    has_edges = out.join(arrays.select("feature", F.lit(True).alias("_has")), "feature", "left")
    return has_edges.select(
        *groups, "feature",
        F.when(F.col("_has"), F.nanvl(F.col("psi"), F.lit(None).cast("double"))).alias("psi"),
        F.when(F.col("_has"), F.coalesce(F.col("out_of_range"), F.lit(0)))
         .otherwise(F.coalesce(F.col("_n_cur"), F.lit(0))).cast("bigint").alias("out_of_range"))


# ---- Kolmogorov–Smirnov -----------------------------------------------------------
def ks_statistic(base_counts: DataFrame, cur_counts: DataFrame,
                 groups: list[str] | None = None) -> DataFrame:
    """Two-sample KS distance per (groups..., feature): the greatest |F_b(x) − F_c(x)|,
    F being the share of a side's values ≤ x, ties counted before comparing.

    Both F are step functions, so the supremum is reached at a current value, either at
    it or just before it. Baseline cumulative counts are taken once over the pooled
    distinct values and looked up at every current value; current cumulative counts are
    taken per group. ``n_baseline`` and ``n_current`` are the non-missing counts."""
    groups = groups or []
    cur_values = cur_counts.select("feature", "value").distinct()
    pooled = (base_counts.select("feature", "value", F.col("n").alias("nb"))
              .join(cur_values, ["feature", "value"], "full")
              .fillna(0, ["nb"]))
    base_cum = running_counts(pooled, ["feature"], "value", ["nb"])
    cur_cum = running_counts(cur_counts.withColumnRenamed("n", "nc"), [*groups, "feature"],
                             "value", ["nc"])
    n_b = base_counts.groupBy("feature").agg(F.sum("n").alias("n_baseline"))
    n_c = cur_counts.groupBy(*groups, "feature").agg(F.sum("n").alias("n_current"))
    pts = (cur_cum.join(base_cum.select("feature", "value", "nb", "cum_nb"), ["feature", "value"])
                  .join(n_b, "feature").join(n_c, [*groups, "feature"]))
    fb_in = F.col("cum_nb") / F.col("n_baseline")
    fb_ex = (F.col("cum_nb") - F.col("nb")) / F.col("n_baseline")
    fc_in = F.col("cum_nc") / F.col("n_current")
    fc_ex = (F.col("cum_nc") - F.col("nc")) / F.col("n_current")
    gap = F.greatest(F.abs(fb_in - fc_in), F.abs(fb_ex - fc_ex))
    stat = pts.groupBy(*groups, "feature").agg(F.max(gap).alias("ks_stat"))
    keys = n_c.join(n_b, "feature", "full") if not groups else n_c.join(n_b, "feature", "left")
    out = keys.join(stat, [*groups, "feature"], "left")
    return out.select(*groups, "feature", "ks_stat",
                      F.coalesce("n_baseline", F.lit(0)).cast("bigint").alias("n_baseline"),
                      F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"))


def with_ks_pvalue(stats: DataFrame) -> DataFrame:
    """Add the two-sided p-value; it runs on the per-feature summary rows only."""
    return stats.withColumn("ks_pvalue", F.when(
        F.col("ks_stat").isNotNull(),
        ks.ks_pvalue_udf(F.col("n_baseline"), F.col("n_current"), F.col("ks_stat"))))


# ---- report -----------------------------------------------------------------------
def drift_report(psi_df: DataFrame, ks_df: DataFrame, groups: list[str] | None = None,
                 psi_threshold: float = 0.1, pvalue_threshold: float = 0.05,
                 min_values: int = 10) -> DataFrame:
    """Per-feature verdict: drift when PSI > threshold or the KS p-value < threshold
    (both strict). With fewer than ``min_values`` values on a side, the statistics and the
    verdict are NULL and the reason is 'not enough data'."""
    groups = groups or []
    joined = ks_df.join(psi_df, [*groups, "feature"], "full")
    few = (F.coalesce(F.col("n_baseline"), F.lit(0)) < min_values) | \
          (F.coalesce(F.col("n_current"), F.lit(0)) < min_values)
    drift = F.coalesce(F.col("psi") > psi_threshold, F.lit(False)) | \
        F.coalesce(F.col("ks_pvalue") < pvalue_threshold, F.lit(False))
    null_d = F.lit(None).cast("double")
    return joined.select(
        *groups, "feature",
        F.coalesce("n_baseline", F.lit(0)).cast("bigint").alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
        F.when(few, null_d).otherwise(F.col("psi")).alias("psi"),
        F.coalesce(F.col("out_of_range"), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.when(few, null_d).otherwise(F.col("ks_stat")).alias("ks_stat"),
        F.when(few, null_d).otherwise(F.col("ks_pvalue")).alias("ks_pvalue"),
        F.when(few, F.lit(None).cast("boolean")).otherwise(drift).alias("drift"),
        F.when(few, F.lit("not enough data")).alias("reason"))


def feature_statistics(long: DataFrame) -> DataFrame:
    """Mean, sample standard deviation (NULL below two values) and count per feature."""
    return long.groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count("value").alias("count"))


def volume_drift(n_baseline: Column, n_latest: Column, threshold: float = 0.15) -> list[Column]:
    """``change = |latest − baseline| / baseline`` (NULL for an empty baseline);
    DRIFT when the baseline is empty or the change exceeds the threshold (strict)."""
    change = F.when(n_baseline != 0, F.abs(n_latest - n_baseline) / n_baseline)
    signal = F.when((n_baseline == 0) | (change > threshold), "DRIFT").otherwise("NO_DRIFT")
    return [change.cast("double").alias("change"), signal.alias("signal")]
