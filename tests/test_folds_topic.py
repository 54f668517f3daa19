"""Keyed folds and topic parsing against direct Python computations."""

import datetime as dt
import random
import json
import math
import os

import duckdb
import pandas as pd
import pytest

from txnrisk.operators import folds, monitoring


def table(data_dir: str, name: str) -> pd.DataFrame:
    return duckdb.sql(f"SELECT * FROM '{os.path.join(data_dir, name + '.parquet')}'").df()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_alert_rate_limit(spark, sf_small, odd_dir, which):
    d = sf_small if which == "small" else odd_dir
    alerts = table(d, "drift_metrics")
    alerts = alerts[alerts["threshold_exceeded"]].sort_values(["measured_at", "id"])
    accepted, expected = [], {}
    for i, t in zip(alerts["id"], alerts["measured_at"]):
        accepted = [a for a in accepted if a >= t - pd.Timedelta(hours=1)]
        ok = len(accepted) < 10
        expected[i] = ok
        if ok:
            accepted.append(t)
    got = {r["id"]: r["accepted"] for r in folds.alert_rate_limit(spark, d).collect()}
    assert got == expected


def test_retrain_triggers(spark, sf_small):
    dm = table(sf_small, "drift_metrics")
    runs = []
    for t, g in dm.groupby("measured_at"):
        data = bool(((g.metric_type == "data_drift") & (g.metric_name == "drifted_share") & g.threshold_exceeded).any())
        target = bool(((g.metric_type == "target_drift") & g.threshold_exceeded).any())
        concept = bool(((g.metric_type == "concept_drift") & g.threshold_exceeded).any())
        runs.append((t, data + target + concept))
    last, expected = None, {}
    for t, score in sorted(runs):
        if score >= 3:
            trig = True
        elif last is not None and t - last < pd.Timedelta(hours=48):
            trig = False
        else:
            trig = score >= 1
        if trig:
            last = t
        expected[pd.Timestamp(t).tz_convert("UTC").tz_localize(None)] = trig
    got = {pd.Timestamp(r["run_at"]): r["triggered"] for r in folds.retrain_triggers(spark, sf_small).collect()}
    assert got == expected


def test_request_quota(spark, odd_dir):
    req = table(odd_dir, "api_requests").sort_values(["client_id", "requested_at", "request_id"])
    expected = {}
    for _, g in req.groupby("client_id"):
        start, pos = None, 0
        for rid, t in zip(g.request_id, g.requested_at):
            if start is None or t >= start + pd.Timedelta(seconds=60):
                start, pos = t, 0
            pos += 1
            expected[rid] = pos
    got = {r["request_id"]: r["position"] for r in folds.request_quota(spark, odd_dir).collect()}
    assert got == expected


def test_latency_quantiles_follow_histogram_interpolation(spark, sf_mid):
    req = table(sf_mid, "api_requests").dropna(subset=["latency_ms"])
    bounds = monitoring.LATENCY_BUCKETS
    got = {r["route"]: r for r in monitoring.latency_quantiles(spark, sf_mid).collect()}
    for route, g in req.groupby("route"):
        s = g["latency_ms"] / 1000.0
        cum = [(s <= b).sum() for b in bounds]
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s")):
            rank = q * len(s)
            value = bounds[-1]
            for i, b in enumerate(bounds):
                if cum[i] >= rank:
                    lower = 0.0 if i == 0 else bounds[i - 1]
                    prev = 0 if i == 0 else cum[i - 1]
                    value = lower + (b - lower) * (rank - prev) / (cum[i] - prev)
                    break
            assert got[route][col] == pytest.approx(value, rel=1e-12)


def _order(t):
    return tuple((x is None, str(x)) for x in t)


def _payload(value):
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def test_quota_of_clients_that_never_pause(spark):
    """Request times made up for the test, against a walk through each client's requests in order."""
    rand, start = random.Random(8), dt.datetime(2026, 4, 1)
    steps = {"busy": [0.0, 0.5, 3.0], "steady": [20.0], "pauses": [1.0, 59.999999, 60.0, 400.0]}
    rows = []
    for client, gaps in steps.items():
        at = start + dt.timedelta(seconds=rand.random())
        for _ in range(1500):
            at += dt.timedelta(seconds=rand.choice(gaps))
            rows.append((len(rows), client, at))
    expected, opened = {}, {}
    for i, client, at in rows:
        if client not in opened or at >= opened[client][0] + dt.timedelta(seconds=60):
            opened[client] = (at, 0)
        opened[client] = (opened[client][0], opened[client][1] + 1)
        expected[i] = opened[client]
    rand.shuffle(rows)
    requests = spark.createDataFrame(rows, "request_id long, client_id string, requested_at timestamp")
    for block_seconds in (60, 100, 3600):
        found = folds.quota_windows(requests, limit=30, block_seconds=block_seconds).collect()
        assert {r["request_id"]: (r["window_start"], r["position"]) for r in found} == expected
        assert all(r["over_limit"] == (r["position"] > 30) and r["remaining"] == max(30 - r["position"], 0) for r in found)
    assert folds.quota_windows(requests.limit(0)).count() == 0
