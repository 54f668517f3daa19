"""Daily reports: what was flagged, for how much money and how often rightly; drift and model quality of a day."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, clean_double, parse_as_of, risk_level, safe_ratio, ts_literal
from txnrisk.operators.evaluation import auc_table, confusion_counts
from txnrisk.plans.performance import reviewed_predictions
from txnrisk.session import job_dir
from txnrisk.sources.tables import latest_copy, read_table


def risk_flags_by_day(predictions: DataFrame, txns: DataFrame) -> DataFrame:
    """Per UTC day of scoring and risk level: scored, flagged, flagged money, right flags.

    Every prediction row with a score counts once (re-scored transactions once
    per scoring); amount and label come from the transaction's latest copy.
    The join is on the transaction id, which has no hot value, and the
    aggregate is partial before its shuffle, so the output is one row per
    (day, level) whatever the input size.
    """
    latest = latest_copy(
        txns.select("transaction_id", "ingestion_timestamp", "amount", "is_fraud")
    ).select("transaction_id", clean_double("amount").alias("amount"), "is_fraud")
    scored = predictions.where(F.col("probability").isNotNull()).select(
        "transaction_id", "prediction", "probability", "created_at"
    )
    flagged = F.col("prediction") == 1
    return (
        scored.join(latest, "transaction_id")
        .withColumn("day", F.to_date("created_at"))
        .withColumn("risk_level", risk_level("probability"))
        .groupBy("day", "risk_level")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.count_if(flagged).alias("flagged"),
            F.coalesce(F.sum(F.when(flagged, F.col("amount"))), F.lit(0.0)).alias("flagged_amount"),
            F.count_if(flagged & (F.col("is_fraud") == 1)).alias("correct_flags"),
            F.count_if(flagged & F.col("is_fraud").isNull()).alias("unlabelled_flags"),
        )
    )


def daily_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the daily risk-flag report over the prediction log and transactions."""
    return risk_flags_by_day(
        read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "card_txns")
    )


# The same report in plain SQL, used to check the DataFrame version.
DAILY_RISK_FLAGS_SQL = """
WITH latest AS (
  SELECT transaction_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, is_fraud
  FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), scored AS (
  SELECT CAST(timezone('UTC', p.created_at) AS DATE) AS day,
         CASE WHEN p.probability >= 0.9 THEN 'CRITICAL' WHEN p.probability >= 0.7 THEN 'HIGH'
              WHEN p.probability >= 0.5 THEN 'MEDIUM' WHEN p.probability >= 0.3 THEN 'LOW'
              ELSE 'MINIMAL' END AS risk_level,
         p.prediction, l.amount, l.is_fraud
  FROM predictions p JOIN latest l USING (transaction_id)
  WHERE p.probability IS NOT NULL
)
SELECT day, risk_level,
       count(*) AS scored,
       count(*) FILTER (WHERE prediction = 1) AS flagged,
       coalesce(sum(amount) FILTER (WHERE prediction = 1), 0.0) AS flagged_amount,
       count(*) FILTER (WHERE prediction = 1 AND is_fraud = 1) AS correct_flags,
       count(*) FILTER (WHERE prediction = 1 AND is_fraud IS NULL) AS unlabelled_flags
FROM scored GROUP BY day, risk_level
"""


# ---------------------------------------------------------------- monitoring report

REPORT_SCHEMA = "section string, subject string, metric string, value double"


def _values(section: str, subject: Column, metrics: dict[str, Column]) -> list[Column]:
    """Columns of a report with one row for each metric."""
    each = [F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")) for name, value in metrics.items()]
    return [F.lit(section).alias("section"), subject.alias("subject"), F.inline(F.array(*each))]


def drift_values(drift: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Drift measurements per metric in ``[start, end)``; a row written twice under a new id counts once."""
    day = drift.where((F.col("measured_at") >= ts_literal(start)) & (F.col("measured_at") < ts_literal(end)))
    found = day.drop("id").distinct().groupBy(F.concat("metric_type", F.lit("."), "metric_name").alias("subject")).agg(
        F.count("*").alias("n"), F.count_if("threshold_exceeded").alias("hits"), F.avg("metric_value").alias("mean"), F.max("metric_value").alias("most")
    )
    return found.select(*_values("drift", F.col("subject"), {
        "measurements": F.col("n"), "drift_detection_rate": F.col("hits") / F.col("n"),
        "avg_drift_score": F.col("mean"), "max_drift_score": F.col("most"),
    }))


def quality_values(reviewed: DataFrame) -> DataFrame:
    """Quality of reviewed predictions per model version; rows without a probability stay out of the AUC alone."""
    scored = reviewed.where(F.col("probability").isNotNull() & ~F.isnan("probability"))
    rows = confusion_counts(reviewed).join(auc_table(scored).select("model_version", "roc_auc"), "model_version", "left")
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return rows.select(*_values("performance", F.col("model_version"), {
        "total_predictions": tp + fp + tn + fn, "recall": safe_ratio(tp, tp + fn), "precision": safe_ratio(tp, tp + fp),
        "f1_score": safe_ratio(2 * tp, 2 * tp + fp + fn), "false_positive_rate": safe_ratio(fp, fp + tn),
        "false_negative_rate": safe_ratio(fn, fn + tp), "auc_roc": F.col("roc_auc"),
    }))


def write_monitoring_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Job: write the JSON report of the 24 hours before ``as_of`` and return its values.

    The file is named after the day it covers, so a second run for that day
    replaces it.  A day without measurements or predictions still gets a report,
    with ``has_data`` false.  A report has one row for each metric of a drift
    measure or model version, so its size does not depend on the tables.
    """
    end = parse_as_of(as_of)
    start = end - dt.timedelta(hours=24)
    reviewed = reviewed_predictions(read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "card_txns"), as_of)
    values = drift_values(read_table(spark, data_dir, "drift_metrics"), start, end).unionByName(quality_values(reviewed))
    rows = sorted(values.collect(), key=lambda r: (r["section"], r["subject"] or "", r["metric"]))
    day = (end - dt.timedelta(microseconds=1)).date().isoformat()
    report = {"date": day, "from": start.isoformat(), "to": end.isoformat(), "has_data": bool(rows), "values": [r.asDict() for r in rows]}
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir or job_dir(spark, 'monitoring_reports')}/monitoring_report_{day}.json")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(json.dumps(report, indent=1).encode("utf-8")))
    finally:
        stream.close()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


WRITE_MONITORING_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT * EXCLUDE (id) FROM drift_metrics
  WHERE measured_at >= TIMESTAMPTZ '2026-04-30 00:00:00+00' AND measured_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
), drift AS (
  SELECT metric_type || '.' || metric_name AS subject, count(*) AS n, count(*) FILTER (WHERE threshold_exceeded) AS hits,
         avg(metric_value) AS mean, max(metric_value) AS most
  FROM d GROUP BY 1
), latest AS (
  SELECT transaction_id, analyst_reviewed, is_fraud FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, analyst_reviewed DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1
), p AS (
  SELECT model_version, prediction = 1 AS flag, is_fraud = 1 AS fraud,
         CASE WHEN isnan(probability) THEN NULL ELSE probability END AS score
  FROM predictions JOIN latest USING (transaction_id)
  WHERE created_at >= TIMESTAMPTZ '2026-04-30 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    AND prediction IS NOT NULL AND analyst_reviewed AND is_fraud IS NOT NULL
), c AS (
  SELECT model_version, count(*) AS n, count(*) FILTER (WHERE flag AND fraud) AS tp, count(*) FILTER (WHERE flag AND NOT fraud) AS fp,
         count(*) FILTER (WHERE NOT flag AND NOT fraud) AS tn, count(*) FILTER (WHERE NOT flag AND fraud) AS fn
  FROM p GROUP BY 1
), pairs AS (
  SELECT a.model_version, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM p a JOIN p b ON a.model_version = b.model_version AND a.fraud AND NOT b.fraud
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY 1
), performance AS (SELECT * FROM c LEFT JOIN pairs USING (model_version))
SELECT 'drift' AS section, subject, unnest(['measurements', 'drift_detection_rate', 'avg_drift_score', 'max_drift_score']) AS metric,
       unnest([CAST(n AS DOUBLE), hits / n, mean, most]) AS value
FROM drift
UNION ALL
SELECT 'performance', model_version,
       unnest(['total_predictions', 'recall', 'precision', 'f1_score', 'false_positive_rate', 'false_negative_rate', 'auc_roc']),
       unnest([CAST(n AS DOUBLE), coalesce(tp / nullif(tp + fn, 0), 0), coalesce(tp / nullif(tp + fp, 0), 0),
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0), coalesce(fp / nullif(fp + tn, 0), 0),
               coalesce(fn / nullif(fn + tp, 0), 0), auc])
FROM performance
"""
