"""Keyed sequential folds: alert rate limit, retraining cooldown, request quota, alert grouping.

Each rule's decision depends on earlier *accepted* events, so it is a fold,
not a window aggregate.  A fold only looks back a bounded time (one hour, a
48-hour cooldown, a 60-second window), so a gap longer than that resets its
state: events are cut into independent segments at such gaps (positions and
running counts from ``ordering``, never a single-partition window), and each
(key, segment) is folded by ``applyInPandas`` on its sorted rows.  The request
quota also splits clients that never pause, see ``window_starts``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.ordering import descending_cumulative, with_row_index
from txnrisk.sources.tables import read_table

SEGMENT = "_segment"


def gap_segments(df: DataFrame, keys: list[str], time_col: str, tie: list[str], gap_seconds: float,
                 inclusive: bool = False) -> DataFrame:
    """Add ``_segment``: a new segment starts where the time since the previous event exceeds the gap.

    With ``inclusive`` a gap exactly equal to ``gap_seconds`` also starts a
    segment.  Segment numbers are running counts of segment starts per key.
    """
    t = F.unix_micros(F.col(time_col)).cast("double") / F.lit(1e6)
    base = df.withColumn("_t", t)
    indexed = with_row_index(base, [F.col("_t"), *[F.col(c) for c in tie]], "_t", partition_by=keys, name="_i")
    prev = indexed.select(*keys, (F.col("_i") + 1).alias("_i"), F.col("_t").alias("_prev_t"))
    gap = F.col("_t") - F.col("_prev_t")
    starts = indexed.join(prev, [*keys, "_i"], "left").withColumn(
        "_start", F.when(F.col("_prev_t").isNull() | ((gap >= gap_seconds) if inclusive else (gap > gap_seconds)), 1).otherwise(0)
    )
    numbered = descending_cumulative(starts.withColumn("_neg_i", -F.col("_i")), keys, "_neg_i", ["_start"])
    return numbered.withColumnRenamed("cum__start", SEGMENT).drop("_t", "_prev_t", "_start", "_neg_i", "_i")


# ---------------------------------------------------------------- alert rate limit

ALERT_SCHEMA = "id long, measured_at timestamp, accepted boolean"


def _rate_limit_fold(max_alerts: int, window: pd.Timedelta):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["measured_at", "id"], kind="mergesort")
        accepted_times: list[pd.Timestamp] = []
        flags = []
        for t in pdf["measured_at"]:
            recent = [a for a in accepted_times if a >= t - window]
            accepted_times = recent
            ok = len(recent) < max_alerts
            flags.append(ok)
            if ok:
                accepted_times.append(t)
        return pd.DataFrame({"id": pdf["id"].to_numpy(), "measured_at": pdf["measured_at"].to_numpy(), "accepted": flags})

    return fold


def rate_limited_alerts(drift: DataFrame, max_alerts: int = 10, window_seconds: int = 3600) -> DataFrame:
    """Accept alerts in time order while fewer than ``max_alerts`` accepted ones lie in the last hour."""
    alerts = drift.where(F.col("threshold_exceeded")).select("id", "measured_at").withColumn("_k", F.lit(0))
    segmented = gap_segments(alerts, ["_k"], "measured_at", ["id"], window_seconds)
    return segmented.groupBy("_k", SEGMENT).applyInPandas(
        _rate_limit_fold(max_alerts, pd.Timedelta(seconds=window_seconds)), ALERT_SCHEMA
    )


def alert_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: accept or reject each drift alert under the hourly rate limit."""
    return rate_limited_alerts(read_table(spark, data_dir, "drift_metrics"))


# ---------------------------------------------------------------- retraining cooldown

RUN_SCHEMA = "run_at timestamp, score int, triggered boolean, priority string"


def drift_runs(drift: DataFrame) -> DataFrame:
    """One row per monitor run (distinct measured_at) with its exceeded drift types."""
    exceeded = F.col("threshold_exceeded")
    return drift.groupBy(F.col("measured_at").alias("run_at")).agg(
        F.coalesce(F.max((F.col("metric_type") == "data_drift") & (F.col("metric_name") == "drifted_share") & exceeded), F.lit(False)).alias("data"),
        F.coalesce(F.max((F.col("metric_type") == "target_drift") & exceeded), F.lit(False)).alias("target"),
        F.coalesce(F.max((F.col("metric_type") == "concept_drift") & exceeded), F.lit(False)).alias("concept"),
    ).withColumn("score", F.col("data").cast("int") + F.col("target").cast("int") + F.col("concept").cast("int"))


def _cooldown_fold(cooldown: pd.Timedelta, force_score: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("run_at", kind="mergesort")
        last = None
        out = []
        for t, score in zip(pdf["run_at"], pdf["score"]):
            if score >= force_score:
                trig = True
            elif last is not None and t - last < cooldown:
                trig = False
            else:
                trig = score >= 1
            if trig:
                last = t
            out.append(trig)
        return pd.DataFrame({"run_at": pdf["run_at"].to_numpy(), "triggered": out})

    return fold


def retraining_decisions(drift: DataFrame, cooldown_hours: int = 48, force_score: int = 3) -> DataFrame:
    """Replay monitor runs: trigger at score >= 3, else at score >= 1 outside the cooldown.

    Runs with score 0 never trigger and never start a cooldown, so only
    candidate runs are folded, segmented at gaps of at least the cooldown.
    """
    runs = drift_runs(drift)
    candidates = runs.where(F.col("score") >= 1).select("run_at", "score").withColumn("_k", F.lit(0))
    segmented = gap_segments(candidates, ["_k"], "run_at", [], cooldown_hours * 3600.0, inclusive=True)
    decided = segmented.groupBy("_k", SEGMENT).applyInPandas(
        _cooldown_fold(pd.Timedelta(hours=cooldown_hours), force_score), "run_at timestamp, triggered boolean"
    )
    priority = (
        F.when((F.col("score") >= force_score) | F.col("concept"), "CRITICAL")
        .when(F.col("data") | F.col("target"), "MEDIUM")
        .otherwise("LOW")
    )
    return runs.join(decided, "run_at", "left").select(
        "run_at", F.col("score").cast("int"), F.coalesce("triggered", F.lit(False)).alias("triggered"), priority.alias("priority")
    )


def retrain_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: replay the hourly drift runs and decide retraining with a 48-hour cooldown."""
    return retraining_decisions(read_table(spark, data_dir, "drift_metrics"))


# ---------------------------------------------------------------- request quota

BLOCK_SECONDS = 3600


def _next_opener(times: np.ndarray, period: int) -> np.ndarray:
    """For each request the first one outside a window that it opens; their number if there is none."""
    return np.searchsorted(times, times + period, "left")


def _handover(times: np.ndarray, block_start: int, period: int) -> tuple[list[int], list[int]]:
    """How a block passes on an open window: ``upto[i]`` and ``ends[i]``.

    A window that is open until at most ``upto[i]``, and longer than ``upto[i - 1]``, leaves
    ``ends[i]`` as the end of the block's last window.
    """
    last = np.minimum(_next_opener(times, period), len(times) - 1)
    last = np.where(_next_opener(times, period) == len(times), np.arange(len(times)), last)
    while (further := last[last] != last).any():
        last = np.where(further, last[last], last)
    first = np.arange(min(len(times), np.searchsorted(times, block_start + period, "left") + 1))
    ends = times[last[first]] + period
    kept = np.flatnonzero(np.append(ends[1:] != ends[:-1], True))
    return times[first[kept]].tolist(), ends[kept].tolist()


def window_starts(requests: DataFrame, period_seconds: int = 60, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``requests(request_id, client_id, requested_at)`` with ``window_start``, the time of the request that opened its window.

    A window depends on the one before it, so a client that never pauses is one long chain.
    It is cut into blocks of time.  Each block first works out, for every
    window that may still be open when it begins, which one is open when it ends.  A pass
    over these short tables gives each block its true beginning, and all blocks then
    find their windows side by side.
    """
    period, length = int(period_seconds * 1_000_000), int(max(block_seconds, period_seconds) * 1_000_000)
    at = F.unix_micros("requested_at")
    rows = requests.select("request_id", "client_id", "requested_at", at.alias("_at"), F.floor(at / length).alias("_block"))
    keys = ["client_id", "_block"]

    def hand_over(block: pd.DataFrame) -> pd.DataFrame:
        upto, ends = _handover(np.sort(block["_at"].to_numpy()), int(block["_block"].iloc[0]) * length, period)
        return pd.DataFrame({"client_id": [block["client_id"].iloc[0]], "_block": [block["_block"].iloc[0]], "_upto": [upto], "_ends": [ends]})

    def follow(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, open_until, begins = blocks.sort_values("_block"), np.iinfo(np.int64).min, []
        for upto, ends in zip(blocks["_upto"], blocks["_ends"], strict=True):
            begins.append(open_until)
            place = np.searchsorted(upto, open_until, "left")
            open_until = int(ends[place]) if place < len(ends) else open_until
        return blocks[keys].assign(_open_until=begins)

    def assign(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("_at")
        times, open_until = block["_at"].to_numpy(), int(block["_open_until"].iloc[0])
        at, following = int(np.searchsorted(times, open_until, "left")), _next_opener(times, period)
        starts = np.full(len(times), open_until - period if at else 0)
        while at < len(times):
            starts[at : following[at]] = times[at]
            at = following[at]
        return block[["request_id", "client_id", "_at"]].assign(_start=starts)

    tables = rows.select(*keys, "_at").groupBy(*keys).applyInPandas(hand_over, "client_id string, _block long, _upto array<long>, _ends array<long>")
    begins = tables.groupBy("client_id").applyInPandas(follow, "client_id string, _block long, _open_until long")
    found = rows.drop("requested_at").join(begins, keys).groupBy(*keys).applyInPandas(assign, "request_id long, client_id string, _at long, _start long")
    return found.select("request_id", "client_id", F.timestamp_micros("_at").alias("requested_at"), F.timestamp_micros("_start").alias("window_start"))


def quota_windows(requests: DataFrame, limit: int = 100, period_seconds: int = 60, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Per client, fixed windows opened by the first request outside an open window."""
    order = Window.partitionBy("client_id", "window_start").orderBy("requested_at", "request_id")
    placed = window_starts(requests, period_seconds, block_seconds).withColumn("position", F.row_number().over(order))
    return placed.select(
        "request_id", "client_id", "window_start", "position", (F.col("position") > limit).alias("over_limit"),
        F.greatest(F.lit(limit) - F.col("position"), F.lit(0)).alias("remaining"),
    )


def request_quota(spark: SparkSession, data_dir: str, limit: int = 100, period_seconds: int = 60) -> DataFrame:
    """Job: flag requests over the per-client quota of each 60-second window."""
    return quota_windows(read_table(spark, data_dir, "api_requests"), limit, period_seconds)


# ---------------------------------------------------------------- alert grouping

# Receivers by alert severity; anything else goes to the default receiver.
RECEIVERS = {"CRITICAL": "pager", "HIGH": "oncall-email"}
DEFAULT_RECEIVER = "team-email"
GROUP_SCHEMA = "alert_name string, severity string, group_start timestamp, alerts long, notify boolean, reason string"


def _repeat_fold(repeat: pd.Timedelta):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("group_start", kind="mergesort")
        last = None
        notify, reason = [], []
        for t in pdf["group_start"]:
            if last is None:
                notify.append(True), reason.append("new")
                last = t
            elif t - last >= repeat:
                notify.append(True), reason.append("repeat")
                last = t
            else:
                notify.append(False), reason.append("suppressed")
        out = pdf[["alert_name", "severity", "group_start", "alerts"]].copy()
        out["notify"] = notify
        out["reason"] = reason
        return out

    return fold


def grouped_notifications(alerts: DataFrame, group_minutes: int = 5, repeat_hours: int = 4) -> DataFrame:
    """Alerts grouped by (name, severity) every ``group_minutes``; unresolved groups repeat after ``repeat_hours``.

    A group that fires in consecutive intervals is one unresolved alert: it
    notifies once, then again only after ``repeat_hours``.  A group silent
    for longer than the repeat interval starts afresh, which is also where
    the fold's segments are cut.
    """
    grouped = alerts.groupBy(
        "alert_name", "severity", F.window("fired_at", f"{group_minutes} minutes").start.alias("group_start")
    ).agg(F.count(F.lit(1)).alias("alerts"))
    segmented = gap_segments(grouped, ["alert_name", "severity"], "group_start", [], repeat_hours * 3600.0, inclusive=True)
    folded = segmented.groupBy("alert_name", "severity", SEGMENT).applyInPandas(
        _repeat_fold(pd.Timedelta(hours=repeat_hours)), GROUP_SCHEMA
    )
    receiver = F.lit(DEFAULT_RECEIVER)
    for sev, name in reversed(list(RECEIVERS.items())):
        receiver = F.when(F.col("severity") == sev, name).otherwise(receiver)
    return folded.withColumn("receiver", receiver)


def drift_alert_events(drift: DataFrame) -> DataFrame:
    """Fired drift alerts as (alert_name, severity, fired_at)."""
    return drift.where(F.col("threshold_exceeded")).select(
        F.concat_ws(":", "metric_type", "metric_name").alias("alert_name"),
        F.coalesce(F.upper(F.trim("severity")), F.lit("UNKNOWN")).alias("severity"),
        F.col("measured_at").alias("fired_at"),
    )


def group_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: group fired drift alerts into notifications with repeat suppression and receivers."""
    return grouped_notifications(drift_alert_events(read_table(spark, data_dir, "drift_metrics")))
