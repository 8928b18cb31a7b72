"""Drift statistics against a direct NumPy computation of the same definitions."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from quillstone.plans import drift

FEATURES = drift.FEATURES


@pytest.fixture(scope="module")
def samples(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet").toPandas()
    month = rows["snapshot_date"].astype(str).str[:7]
    out = {}
    for f in FEATURES:
        v = rows[f].astype("float64")
        ok = v.notna() & ~np.isnan(v)
        out[f] = (np.sort(v[ok & (month == "2026-05")].to_numpy()),
                  np.sort(v[ok & (month == "2026-06")].to_numpy()))
    return out


def np_edges(base):
    return np.percentile(base, np.linspace(0, 100, 11))


def np_bins(values, edges):
    lower = edges[:10]
    inside = (values >= edges[0]) & (values <= edges[10])
    v = values[inside]
    b = np.minimum(np.searchsorted(lower, v, side="right"), 10)
    return np.bincount(b, minlength=11)[1:], int((~inside).sum())


def np_psi(base, cur):
    edges = np_edges(base)
    b, _ = np_bins(base, edges)
    c, out = np_bins(cur, edges)
    bs, cs = b / (b.sum() + 1e-8), c / (c.sum() + 1e-8)
    return float(np.sum((bs - cs) * np.log((bs + 1e-8) / (cs + 1e-8)))), out


def np_ks(base, cur):
    allv = np.concatenate([base, cur])
    fb = np.searchsorted(base, allv, side="right") / len(base)
    fc = np.searchsorted(cur, allv, side="right") / len(cur)
    return float(np.max(np.abs(fb - fc)))


def test_quantile_edges(spark, sf001, samples):
    got = {(r.feature, r.edge_index): r.edge for r in drift.quantile_edges(spark, sf001).collect()}
    for f in FEATURES:
        for k, e in enumerate(np_edges(samples[f][0])):
            assert math.isclose(got[(f, k)], e, rel_tol=1e-12, abs_tol=1e-12), (f, k)


def test_histogram(spark, sf001, samples):
    got = {(r.feature, r.side, r.bin): r["count"] for r in drift.feature_histogram(spark, sf001).collect()}
    for f in FEATURES:
        edges = np_edges(samples[f][0])
        for side, vals in zip(("baseline", "current"), samples[f]):
            counts, _ = np_bins(vals, edges)
            for i, c in enumerate(counts, start=1):
                assert got[(f, side, i)] == c, (f, side, i)


def test_psi(spark, sf001, samples):
    got = {r.feature: (r.psi, r.out_of_range) for r in drift.psi_by_feature(spark, sf001).collect()}
    for f in FEATURES:
        psi, out = np_psi(*samples[f])
        assert math.isclose(got[f][0], psi, rel_tol=1e-9, abs_tol=1e-12)
        assert got[f][1] == out


def test_ks_statistic(spark, sf001, samples):
    got = {r.feature: r for r in drift.ks_statistic(spark, sf001).collect()}
    for f in FEATURES:
        base, cur = samples[f]
        assert got[f].ks_stat == pytest.approx(np_ks(base, cur), abs=1e-15)
        assert (got[f].n_baseline, got[f].n_current) == (len(base), len(cur))


def _brute_pvalue(n, m, d):
    hits = total = 0
    for comb in itertools.combinations(range(n + m), n):
        chosen, i, j, worst = set(comb), 0, 0, 0
        for k in range(n + m):
            if k in chosen:
                i += 1
            else:
                j += 1
            worst = max(worst, abs(i * m - j * n))
        total += 1
        hits += worst >= round(d * n * m)
    return hits / total


def test_identical_samples_do_not_drift(spark, sf001):
    from quillstone.operators import drift as ops
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet")
    long = ops.long_values(rows, FEATURES)
    counts = ops.value_counts(long)
    edges = ops.exact_edges(counts)
    psi = {r.feature: r.psi for r in ops.psi(counts, counts, edges).collect()}
    ks = {r.feature: r.ks_stat for r in ops.ks_statistic(counts, counts).collect()}
    assert all(abs(v) < 1e-12 for v in psi.values())
    assert all(v == 0 for v in ks.values())


def test_drift_report_flags(spark, sf001):
    rows = {r.feature: r for r in drift.drift_report(spark, sf001).collect()}
    assert set(rows) == set(FEATURES)
    for r in rows.values():
        expected = (r.psi is not None and r.psi > 0.1) or (r.ks_pvalue is not None and r.ks_pvalue < 0.05)
        assert r.drift == expected


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_running_counts_match_cumsum(spark, ranges, sql_settings):
    from quillstone.operators.drift import running_counts
    sql_settings({"shuffle.partitions": ranges, "adaptive.coalescePartitions.enabled": False})
    rng = np.random.default_rng(7)
    rows = []
    for part in ("a", "b", *"cdefghij"):
        values = np.unique(np.round(rng.normal(size=500 if part < "c" else 3), 3))
        for v in values:
            rows.append((part, float(v), int(rng.integers(1, 5))))
    df = spark.createDataFrame(rows, "p string, v double, n long")
    got = running_counts(df, ["p"], "v", ["n"]).toPandas()
    ref = pd.DataFrame(rows, columns=["p", "v", "n"]).sort_values(["p", "v"])
    ref["cum_n"] = ref.groupby("p")["n"].cumsum()
    merged = ref.merge(got, on=["p", "v"], suffixes=("", "_got"))
    assert len(merged) == len(ref)
    assert (merged["cum_n"] == merged["cum_n_got"]).all()


def test_edge_cases(spark):
    from quillstone.operators import drift as ops
    schema = "g string, feature string, value double"
    base = spark.createDataFrame([("x", "c", 5.0)] * 20 + [("x", "e", 1.0)] * 9, schema)
    cur = spark.createDataFrame([("x", "c", 5.0)] * 10 + [("x", "c", 9.0)] * 3 + [("x", "e", 1.0)] * 10, schema)
    bc, cc = ops.value_counts(base.drop("g")), ops.value_counts(cur.drop("g"))
    edges = ops.exact_edges(bc)
    psi = {r.feature: r for r in ops.psi(bc, cc, edges).collect()}
    # A constant feature: every edge equal, all mass in the last bin; 9.0 is out of range.
    assert psi["c"].out_of_range == 3 and abs(psi["c"].psi) < 1e-12
    ks = ops.with_ks_pvalue(ops.ks_statistic(bc, cc))
    report = {r.feature: r for r in ops.drift_report(
        ops.psi(bc, cc, edges), ks).collect()}
    assert report["e"].reason == "not enough data" and report["e"].drift is None
    assert report["c"].reason is None and report["c"].ks_stat == pytest.approx(3 / 13)


def test_daily_report_matches_numpy(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/feature_rows.parquet").toPandas()
    month = rows["snapshot_date"].astype(str).str[:7]
    got = {(str(r.snapshot_date), r.feature): r for r in drift.daily_drift_report(spark, sf001).collect()}
    june_days = sorted(rows.loc[month == "2026-06", "snapshot_date"].astype(str).unique())
    assert len(got) == len(june_days) * len(FEATURES)
    for f in FEATURES:
        v = rows[f].astype("float64")
        ok = v.notna() & ~np.isnan(v)
        base = np.sort(v[ok & (month == "2026-05")].to_numpy())
        for day in june_days[::7]:
            cur = np.sort(v[ok & (rows["snapshot_date"].astype(str) == day)].to_numpy())
            r = got[(day, f)]
            assert r.n_current == len(cur)
            if len(cur) >= 10:
                assert r.psi == pytest.approx(np_psi(base, cur)[0], rel=1e-9, abs=1e-12)
                assert r.ks_stat == pytest.approx(np_ks(base, cur), abs=1e-15)


def test_approximate_edges_rank_error(spark, sf001, samples):
    got = {(r.feature, r.edge_index): r.edge for r in drift.quantile_edges_approx(spark, sf001).collect()}
    for f in FEATURES:
        base = samples[f][0]
        n = len(base)
        edges = [got[(f, k)] for k in range(11)]
        assert edges == sorted(edges)
        assert edges[0] == base[0] and edges[10] == base[-1]
        for k, e in enumerate(edges):
            lo = np.searchsorted(base, e, side="left") + 1   # 1-based ranks holding e
            hi = np.searchsorted(base, e, side="right")
            target = max(1.0, k / 10 * n)
            best = min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi)))
            assert best <= 0.001 * n + 1, (f, k)
