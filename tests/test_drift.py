"""Drift statistics against direct numpy computations over the same windows."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.stats import chi2_survival
from txnrisk.operators import drift
from txnrisk.sources.tables import latest_copy, read_table

FEATURES = ["amount"] + [f"v{i}" for i in range(1, 29)]
END = (pd.Timestamp("2026-05-01", tz="UTC") - pd.Timestamp("2026-03-01", tz="UTC")).total_seconds()


def windows(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    path = os.path.join(data_dir, "card_txns.parquet")
    df = duckdb.sql(
        f"SELECT * FROM '{path}' QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1"
    ).df()
    e = df["elapsed_seconds"]
    cur = df[(e >= END - 86400) & (e < END)]
    base = df[(e >= END - 8 * 86400) & (e < END - 86400)]
    return base, cur


def ks_stat(a: np.ndarray, b: np.ndarray) -> float:
    grid = np.sort(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def psi(a: np.ndarray, b: np.ndarray) -> float:
    lo, hi = min(a.min(), b.min()), max(a.max(), b.max())
    if lo == hi:
        return 0.0
    edges = np.linspace(lo, hi, 11)
    ca = np.histogram(a, edges)[0] / len(a) + 1e-10
    cb = np.histogram(b, edges)[0] / len(b) + 1e-10
    return float(np.sum((cb - ca) * np.log(cb / ca)))


@pytest.fixture(scope="module")
def frames(sf_mid):
    return windows(sf_mid)


def test_ks_matches_direct_computation(spark, sf_mid, frames):
    base, cur = frames
    got = {r["feature"]: r for r in drift.drift_ks(spark, sf_mid).collect()}
    assert list(got) == FEATURES
    for f in FEATURES:
        a = base[f].dropna().to_numpy()
        b = cur[f].dropna().to_numpy()
        assert got[f]["ks_stat"] == pytest.approx(ks_stat(a, b), abs=1e-12)
        assert 0.0 <= got[f]["p_value"] <= 1.0


def test_psi_matches_numpy_histogram(spark, sf_mid, frames):
    base, cur = frames
    got = {r["feature"]: r["psi"] for r in drift.drift_psi(spark, sf_mid).collect()}
    for f in FEATURES:
        a = base[f].dropna().to_numpy()
        b = cur[f].dropna().to_numpy()
        assert got[f] == pytest.approx(psi(a, b), rel=1e-6, abs=1e-9)


def test_chi_square_statistic_and_tail(spark, sf_mid, frames):
    base, cur = frames
    got = {r["field"]: r for r in drift.drift_chi_square(spark, sf_mid).collect()}
    for field in drift.CATEGORY_FIELDS:
        b = base[field].dropna().value_counts()
        c = cur[field].dropna()
        unseen = int((~c.isin(b.index)).sum())
        c = c[c.isin(b.index)].value_counts().reindex(b.index, fill_value=0)
        expected = c.sum() * b / b.sum()
        chi2 = float(((c - expected) ** 2 / expected).sum())
        assert got[field]["unseen"] == unseen
        assert got[field]["categories"] == len(b)
        assert got[field]["chi2"] == pytest.approx(chi2, rel=1e-9)


def test_chi2_tail_known_values():
    # Published table values of the chi-square upper tail.
    assert chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_survival(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-9)
    assert chi2_survival(0.0, 3) == 1.0
    assert chi2_survival(100.0, 2) == pytest.approx(math.exp(-50), rel=1e-9)


def test_target_drift_example(spark):
    rows = spark.createDataFrame(
        [("baseline", 1)] * 5 + [("baseline", 0)] * 95 + [("current", 1)] * 8 + [("current", 0)] * 92,
        "side string, is_fraud int",
    )
    r = drift.target_drift_table(rows).first()
    assert r["psi"] == pytest.approx(0.015063, abs=1e-6)
    assert r["pct_change"] == pytest.approx(60.0)
    assert r["drift"] is False


def test_column_summary_quartiles(spark, sf_mid, frames):
    base, cur = frames
    got = {(r["side"], r["feature"]): r for r in drift.drift_column_summary(spark, sf_mid).collect()}
    for side, frame in (("baseline", base), ("current", cur)):
        for f in ("amount", "v1", "v14"):
            v = frame[f].dropna()
            r = got[(side, f)]
            assert r["rows"] == len(frame)
            assert r["p25"] == pytest.approx(v.quantile(0.25), rel=1e-12)
            assert r["p50"] == pytest.approx(v.quantile(0.5), rel=1e-12)
            assert r["p75"] == pytest.approx(v.quantile(0.75), rel=1e-12)
            assert r["std"] == pytest.approx(v.std(), rel=1e-9)


def test_concept_drift_uses_complete_pairs(spark, sf_mid, frames):
    base, cur = frames
    got = {r["feature"]: r for r in drift.drift_concept(spark, sf_mid).collect()}
    for f in drift.CONCEPT_FEATURES:
        pairs = base[[f, "is_fraud"]].dropna()
        expected = pairs[f].corr(pairs["is_fraud"].astype(float))
        if np.isnan(expected):
            assert got[f]["r_baseline"] is None
        else:
            assert got[f]["r_baseline"] == pytest.approx(expected, rel=1e-9)


def test_wasserstein_matches_cdf_integral(spark, sf_mid, frames):
    base, cur = frames
    rows = drift.compared_rows(spark, sf_mid)
    got = {r["feature"]: r["distance"] for r in drift.wasserstein_table(drift.long_values(rows)).collect()}
    for f in ("amount", "v1", "v14"):
        a = base[f].dropna().to_numpy()
        b = cur[f].dropna().to_numpy()
        grid = np.unique(np.concatenate([a, b]))
        fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
        fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
        expected = float(np.sum(np.abs(fa - fb)[:-1] * np.diff(grid))) / a.std()
        assert got[f] == pytest.approx(expected, rel=1e-9)


def test_sliding_windows_match_a_direct_count(spark, sf_small):
    txns = read_table(spark, sf_small, "card_txns")
    features = ["amount", "v1", "v2"]
    odd = txns.withColumn("v2", F.lit(3.0))
    frame = latest_copy(odd).select("elapsed_seconds", *features).toPandas()
    end = 61 * 86400.0
    base = frame[(frame.elapsed_seconds >= end - 14 * 86400) & (frame.elapsed_seconds < end - 7 * 86400)]
    expected = []
    for i in range(25):
        low = end - 7 * 86400 + i * 6 * 3600
        now, drifted = frame[(frame.elapsed_seconds >= low) & (frame.elapsed_seconds < low + 86400)], 0
        for c in features:
            a, b = now[c].dropna().to_numpy(), base[c].dropna().to_numpy()
            edges = np.linspace(min(a.min(), b.min()), max(a.max(), b.max()), 11)
            share = lambda x: np.histogram(x, edges)[0] / len(x) + 1e-10
            drifted += ((share(a) - share(b)) * np.log(share(a) / share(b))).sum() >= 0.1
        expected.append((len(now), int(drifted)))
    found = drift.sliding_windows(odd, features=features).orderBy("window_start").collect()
    assert [(r["rows"], r["drifted_features"]) for r in found] == expected
    assert drift.sliding_windows(odd.limit(0), features=features).count() == 0
