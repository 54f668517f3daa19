"""Hourly drift monitor: data, target and concept drift of the last day against a baseline week.

One checkpointed frame holds both windows; the three detectors are grouped
aggregates over it (``operators.drift``).  The job appends per-feature and
summary rows to the drift-metric log, writes one alert per exceeded drift
type, decides on retraining against the cooldown state kept beside the log,
and writes a dated JSON report.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, parse_as_of, ts_literal
from txnrisk.operators.drift import NUMERIC_FEATURES, compared_rows, concept_drift_table, long_values, psi_table, target_drift_table
from txnrisk.session import fresh_dir, job_dir
from txnrisk.sources.tables import existing_table

# Drift types: threshold, severity when exceeded.
DRIFT_TYPES = {
    "data_drift": (0.05, "HIGH"),
    "target_drift": (0.1, "CRITICAL"),
    "concept_drift": (0.2, "MEDIUM"),
}
# Overall severity by the number of exceeded drift types.
OVERALL_SEVERITY = {0: "LOW", 1: "MEDIUM", 2: "HIGH", 3: "CRITICAL"}
FEATURE_PSI_LIMIT = 0.1


def drift_summary(rows: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """(per-feature PSI rows, summary rows of the three drift types and the overall verdict)."""
    psi = psi_table(long_values(rows), []).cache()
    per_feature = psi.collect()
    drifted = sum(1 for r in per_feature if r["psi"] is not None and r["psi"] >= FEATURE_PSI_LIMIT)
    data_metric = drifted / len(NUMERIC_FEATURES)
    target = target_drift_table(rows).first()
    concept = concept_drift_table(rows).agg(F.max(F.coalesce("change", F.lit(0.0))).alias("m")).first()["m"]
    metrics = {"data_drift": data_metric, "target_drift": target["psi"], "concept_drift": concept}
    summary = []
    exceeded_count = 0
    for name, (threshold, severity) in DRIFT_TYPES.items():
        value = metrics[name]
        exceeded = value is not None and value > threshold
        exceeded_count += int(exceeded)
        summary.append((name, None if value is None else float(value), threshold, exceeded, severity if exceeded else None))
    summary.append(("overall", float(exceeded_count), 0.0, exceeded_count > 0, OVERALL_SEVERITY[exceeded_count]))
    return psi, summary


def retrain_decision(summary: list[tuple], last_trigger: dt.datetime | None, now: dt.datetime,
                     cooldown_hours: int = 48) -> tuple[bool, str]:
    exceeded = {name for name, _, _, hit, _ in summary if hit and name != "overall"}
    if len(exceeded) >= 3 or "concept_drift" in exceeded:
        return True, "severe drift"
    if exceeded and (last_trigger is None or now - last_trigger >= dt.timedelta(hours=cooldown_hours)):
        return True, "drift outside cooldown"
    if exceeded:
        return False, "in cooldown"
    return False, "no drift"


def hourly_drift_monitor(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Job: the hourly drift check with its metric rows, alerts, retraining decision and report."""
    when = parse_as_of(as_of)
    base = out_dir or job_dir(spark, "drift_monitor")
    rows = compared_rows(spark, data_dir, as_of)
    psi, summary = drift_summary(rows)
    result = spark.createDataFrame(
        summary, "metric_type string, metric_value double, threshold double, threshold_exceeded boolean, severity string"
    )
    stamp = ts_literal(when)
    details = json.dumps({"window_hours": 24, "reference_days": 7})
    feature_rows = psi.select(
        F.lit("data_drift").alias("metric_type"), F.lit("psi").alias("metric_name"), F.col("psi").alias("metric_value"),
        F.lit(FEATURE_PSI_LIMIT).alias("threshold"), F.coalesce(F.col("psi") >= FEATURE_PSI_LIMIT, F.lit(False)).alias("threshold_exceeded"),
        F.lit(None).cast("string").alias("severity"), F.col("feature").alias("feature_name"),
        F.lit(details).alias("details"), stamp.alias("measured_at"),
    )
    summary_rows = result.select(
        "metric_type", F.when(F.col("metric_type") == "data_drift", "drifted_share").otherwise("score").alias("metric_name"),
        "metric_value", "threshold", "threshold_exceeded", "severity", F.lit(None).cast("string").alias("feature_name"),
        F.lit(details).alias("details"), stamp.alias("measured_at"),
    )
    feature_rows.unionByName(summary_rows).write.mode("append").parquet(base + "/drift_metrics")
    result.where(F.col("threshold_exceeded") & (F.col("metric_type") != "overall")).withColumn("raised_at", stamp) \
        .write.mode("append").parquet(base + "/alerts")

    state_path = base + "/retrain_state"
    state = existing_table(spark, state_path)
    prior = None if state is None else state.where(F.col("triggered") & (F.col("run_at") < stamp)).agg(F.max("run_at")).first()[0]
    if prior is not None and prior.tzinfo is None:
        prior = prior.replace(tzinfo=dt.timezone.utc)
    triggered, reason = retrain_decision(summary, prior, when)
    spark.createDataFrame([(when, triggered, reason)], "run_at timestamp, triggered boolean, reason string") \
        .write.mode("append").parquet(state_path)
    report = {"as_of": when.isoformat(), "summary": [dict(zip(("metric_type", "metric_value", "threshold", "threshold_exceeded", "severity"), s)) for s in summary],
              "retrain": {"triggered": triggered, "reason": reason}}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.text(
        fresh_dir(base + f"/reports/{when.strftime('%Y%m%d%H')}")
    )
    return result


HOURLY_DRIFT_MONITOR_SQL = f"""
WITH latest AS (FROM card_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1),
w AS (SELECT elapsed_seconds >= 60 * 86400 AS now, * FROM latest WHERE elapsed_seconds >= 53 * 86400 AND elapsed_seconds < 61 * 86400),
long AS (SELECT now, feature, value FROM (SELECT now, {", ".join(NUMERIC_FEATURES)} FROM w) UNPIVOT (value FOR feature IN ({", ".join(NUMERIC_FEATURES)})) WHERE NOT isnan(value)),
b AS (SELECT *, min(value) OVER f AS lo, max(value) OVER f AS hi FROM long WINDOW f AS (PARTITION BY feature)),
n AS (SELECT feature, CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) * (10 / (hi - lo))), 9) END AS bin, count_if(now) AS c, count_if(NOT now) AS p FROM b GROUP BY ALL),
q AS (SELECT feature, c / sum(c) OVER f + 1e-10 AS c, p / sum(p) OVER f + 1e-10 AS p FROM n WINDOW f AS (PARTITION BY feature)),
psi AS (SELECT feature, sum((c - p) * ln(c / p)) AS psi FROM q GROUP BY 1),
rate AS (SELECT avg(is_fraud) FILTER (now) AS c, avg(is_fraud) FILTER (NOT now) AS p FROM w),
pairs AS (SELECT greatest(c, 1e-4) AS c, greatest(p, 1e-4) AS p FROM rate UNION ALL SELECT greatest(1 - c, 1e-4), greatest(1 - p, 1e-4) FROM rate),
r AS (SELECT feature, now, CASE WHEN var_pop(value) > 0 AND var_pop(is_fraud) > 0 THEN corr(value, is_fraud) END AS r FROM (
  SELECT now, is_fraud, amount, v1, v2, v3 FROM w WHERE is_fraud IS NOT NULL) UNPIVOT (value FOR feature IN (amount, v1, v2, v3)) WHERE NOT isnan(value) GROUP BY ALL),
m AS (
  SELECT 'data_drift' AS metric_type, count_if(psi >= 0.1) / {len(NUMERIC_FEATURES)} AS metric_value, 0.05 AS threshold, 'HIGH' AS severity FROM psi
  UNION ALL SELECT 'target_drift', sum((c - p) * ln(c / p)), 0.1, 'CRITICAL' FROM pairs
  UNION ALL SELECT 'concept_drift', max(coalesce(abs(a.r - b.r), 0)), 0.2, 'MEDIUM' FROM r a JOIN r b ON a.feature = b.feature AND a.now AND NOT b.now
)
SELECT metric_type, CAST(metric_value AS DOUBLE) AS metric_value, CAST(threshold AS DOUBLE) AS threshold, metric_value > threshold AS threshold_exceeded,
  CASE WHEN metric_value > threshold THEN severity END AS severity FROM m
UNION ALL SELECT 'overall', count_if(metric_value > threshold), 0, count_if(metric_value > threshold) > 0,
  ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][count_if(metric_value > threshold)::BIGINT + 1] FROM m
"""


# Alert rules on drift results: (rule, severity ladder as (limit, severity), highest first).
PSI_LADDER = [(0.7, "CRITICAL"), (0.5, "HIGH")]
RATE_CHANGE_LADDER = [(1.0, "CRITICAL"), (0.5, "HIGH")]
ZSCORE_LADDER = [(5.0, "CRITICAL"), (4.0, "HIGH"), (3.0, "MEDIUM")]
SEVERITY_RANK = {None: 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


def _ladder(value: float | None, ladder: list[tuple[float, str]]) -> str | None:
    if value is None:
        return None
    for limit, severity in ladder:
        if value > limit:
            return severity
    return None


def alert_rule_rows(rows: DataFrame, served: DataFrame | None, registered: dict | None) -> list[tuple]:
    """Evaluate the drift alert rules on the two windows; one row per (rule, subject) plus a summary."""
    from txnrisk.operators.drift import zscore_flags

    out = []
    psi = {r["feature"]: r["psi"] for r in psi_table(long_values(rows), []).collect()}
    for feature in NUMERIC_FEATURES:
        value = psi.get(feature)
        sev = _ladder(value, PSI_LADDER)
        out.append(("psi", feature, value, sev is not None, sev))
    target = target_drift_table(rows).first()
    change = None
    if target["baseline_rate"] is not None and target["current_rate"] is not None and target["baseline_rate"] > 0:
        change = abs(target["current_rate"] - target["baseline_rate"]) / target["baseline_rate"]
    sev = _ladder(change, RATE_CHANGE_LADDER)
    out.append(("fraud_rate_change", "*", change, sev is not None, sev))
    z = zscore_flags(rows).agg(F.max(F.abs("z")).alias("m")).first()["m"]
    sev = _ladder(z, ZSCORE_LADDER)
    out.append(("amount_zscore", "amount", z, sev is not None, sev))
    drifted = sum(1 for v in psi.values() if v is not None and v >= FEATURE_PSI_LIMIT) / len(NUMERIC_FEATURES)
    concept = concept_drift_table(rows).agg(F.max(F.coalesce("change", F.lit(0.0))).alias("m")).first()["m"] or 0.0
    both = drifted > DRIFT_TYPES["data_drift"][0] and concept > DRIFT_TYPES["concept_drift"][0]
    out.append(("data_and_concept_drift", "*", float(both), both, "HIGH" if both else None))
    if served is not None and registered:
        perf = served.agg(
            F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).alias("tp"),
            F.count_if((F.col("prediction") != 1) & (F.col("label") == 1)).alias("fn"),
            F.count_if((F.col("prediction") == 1) & (F.col("label") != 1)).alias("fp"),
            F.count_if((F.col("prediction") != 1) & (F.col("label") != 1)).alias("tn"),
        ).first()
        recall = perf["tp"] / (perf["tp"] + perf["fn"]) if perf["tp"] + perf["fn"] else None
        fpr = perf["fp"] / (perf["fp"] + perf["tn"]) if perf["fp"] + perf["tn"] else None
        drop = None if recall is None or registered.get("recall") is None else registered["recall"] - recall
        rise = None if fpr is None or registered.get("fpr") is None else fpr - registered["fpr"]
        fired = (drop is not None and drop > 0.05) or (rise is not None and rise > 0.01)
        out.append(("performance_degradation", registered["model_version"], drop, fired, "HIGH" if fired else None))
    fired = [r for r in out if r[3]]
    worst = max((r[4] for r in fired), key=SEVERITY_RANK.get, default=None)
    out.append(("*", "*", float(len(fired)), bool(fired), worst))
    return out


def drift_alert_rules(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: alert rules over the current day's drift and the production model's served quality.

    Rules: feature PSI above 0.5 (critical above 0.7); relative fraud-rate change above 0.5 (critical
    above 1); amount z-score above 3, 4 and 5; data and concept drift together; recall falling more
    than 0.05 or FPR rising more than 0.01 against the production model's registered metrics.  The
    last row counts the fired rules and carries the worst severity.
    """
    from txnrisk.sources.tables import read_table, scored_with_labels

    rows = compared_rows(spark, data_dir, as_of)
    end = parse_as_of(as_of)
    prod = read_table(spark, data_dir, "model_versions").where(F.col("is_production")).orderBy(F.col("registered_at").desc()).first()
    served = None
    if prod is not None:
        served = scored_with_labels(spark, data_dir).where(
            (F.col("model_version") == prod["model_version"])
            & (F.col("created_at") >= ts_literal(end - dt.timedelta(hours=24))) & (F.col("created_at") < ts_literal(end))
        )
    out = alert_rule_rows(rows, served, prod.asDict() if prod is not None else None)
    return spark.createDataFrame(out, "rule string, subject string, value double, fired boolean, severity string")
