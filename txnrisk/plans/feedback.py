"""Feedback collection: analyst-reviewed outcomes of recent predictions become feedback rows.

New rows are the day's scored predictions whose transactions an analyst
reviewed, minus transactions already in the feedback table (an anti-join);
they are appended, the feedback quality of the last week is assessed, and
30 days of feedback, that of earlier runs included, are exported with customer and merchant features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, parse_as_of, ts_literal
from txnrisk.operators.joins import join_lookup
from txnrisk.session import fresh_dir, job_dir
from txnrisk.sources.tables import existing_table, latest_copy, read_table


def new_feedback(predictions: DataFrame, txns: DataFrame, feedback: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    end = parse_as_of(as_of)
    recent = predictions.where(
        (F.col("created_at") >= ts_literal(end - dt.timedelta(hours=24))) & (F.col("created_at") < ts_literal(end))
        & F.col("prediction").isNotNull()
    )
    asked = txns.join(recent.select("transaction_id").distinct(), "transaction_id", "left_semi")
    truth = latest_copy(asked.select("transaction_id", "ingestion_timestamp", "analyst_reviewed", "is_fraud")).where(
        F.col("analyst_reviewed") & F.col("is_fraud").isNotNull()
    ).select("transaction_id", "is_fraud")
    fresh = recent.join(truth, "transaction_id").join(feedback.select("transaction_id"), "transaction_id", "left_anti")
    w = Window.partitionBy("transaction_id").orderBy(F.col("created_at").desc(), F.col("probability").desc_nulls_last(), F.col("model_version").desc())
    latest = fresh.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    p, a = F.col("prediction"), F.col("is_fraud")
    quality = F.when(p == a, "CORRECT").when((p == 1) & (a == 0), "FALSE_POSITIVE").when((p == 0) & (a == 1), "FALSE_NEGATIVE")
    return latest.select(
        "transaction_id", p.alias("predicted_label"), a.alias("analyst_label"), F.col("probability").alias("confidence"),
        quality.alias("feedback_quality"), ts_literal(end).alias("created_at"),
    )


def feedback_quality(feedback: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7,
                     min_accuracy: float = 0.90, max_fn_share: float = 0.05) -> DataFrame:
    """Accuracy, false-positive and false-negative shares of all feedback, mean confidence, retrain flag."""
    end = parse_as_of(as_of)
    rows = feedback.where((F.col("created_at") >= ts_literal(end - dt.timedelta(days=days))) & (F.col("created_at") <= ts_literal(end)))
    q = F.col("feedback_quality")
    t = rows.agg(
        F.count(F.lit(1)).alias("feedback"),
        F.avg((q == "CORRECT").cast("double")).alias("accuracy"),
        F.avg((q == "FALSE_POSITIVE").cast("double")).alias("false_positive_share"),
        F.avg((q == "FALSE_NEGATIVE").cast("double")).alias("false_negative_share"),
        F.avg("confidence").alias("mean_confidence"),
    )
    return t.withColumn(
        "retrain", (F.col("accuracy") < min_accuracy) | (F.col("false_negative_share") > max_fn_share)
    )


def feedback_export(feedback: DataFrame, txns: DataFrame, customers: DataFrame, merchants: DataFrame,
                    as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """30 days of feedback joined to the transaction and the latest customer and merchant snapshots."""
    end = parse_as_of(as_of)
    recent = feedback.where((F.col("created_at") >= ts_literal(end - dt.timedelta(days=days))) & (F.col("created_at") <= ts_literal(end)))
    tx = latest_copy(txns.join(recent.select("transaction_id").distinct(), "transaction_id", "left_semi")).drop("is_fraud")
    cust = latest_copy(customers, "customer_id", "updated_at").select("customer_id", "num_purchases_24h", "avg_transaction_amount")
    merch = latest_copy(merchants, "merchant_id", "updated_at").select("merchant_id", "merchant_risk_score")
    out = recent.join(tx, "transaction_id")
    out = join_lookup(out, cust, "customer_id")
    return join_lookup(out, merch, "merchant_id")


def feedback_collection(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Job: collect new feedback rows, append them, assess feedback quality and export the training set."""
    base = out_dir or job_dir(spark, "feedback")
    existing = read_table(spark, data_dir, "feedback_labels")
    rows = new_feedback(read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "card_txns"), existing, as_of).cache()
    collected = existing_table(spark, base + "/feedback_labels")
    unseen = rows if collected is None else rows.join(collected.select("transaction_id"), "transaction_id", "left_anti")
    unseen.write.mode("append").parquet(base + "/feedback_labels")
    everything = existing.select(*rows.columns).unionByName(unseen)
    if collected is not None:  # what earlier runs appended
        everything = everything.unionByName(collected)
    feedback_quality(everything, as_of).withColumn("as_of", ts_literal(parse_as_of(as_of))).write.mode("append").parquet(base + "/quality")
    feedback_export(
        everything, read_table(spark, data_dir, "card_txns"), read_table(spark, data_dir, "customer_features"),
        read_table(spark, data_dir, "merchant_features"), as_of,
    ).write.parquet(fresh_dir(base + f"/export/{parse_as_of(as_of).strftime('%Y%m%d')}"))
    return rows


FEEDBACK_COLLECTION_SQL = """
WITH latest AS (
  SELECT transaction_id, analyst_reviewed, is_fraud FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), c AS (
  SELECT p.*, l.is_fraud FROM predictions p JOIN latest l USING (transaction_id)
  WHERE p.created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 24 HOUR
    AND p.created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' AND p.prediction IS NOT NULL
    AND l.analyst_reviewed AND l.is_fraud IS NOT NULL
    AND p.transaction_id NOT IN (SELECT transaction_id FROM feedback_labels)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC, probability DESC NULLS LAST, model_version DESC) = 1
)
SELECT transaction_id, prediction AS predicted_label, is_fraud AS analyst_label, probability AS confidence,
  CASE WHEN prediction = is_fraud THEN 'CORRECT' WHEN prediction = 1 AND is_fraud = 0 THEN 'FALSE_POSITIVE'
       WHEN prediction = 0 AND is_fraud = 1 THEN 'FALSE_NEGATIVE' END AS feedback_quality,
  TIMESTAMPTZ '2026-05-01 00:00:00+00' AS created_at
FROM c
"""


def feedback_quality_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Job: accuracy, false-positive and false-negative shares and mean confidence of the last week's feedback,
    with the retraining flag (accuracy below 0.90 or false-negative share above 0.05)."""
    return feedback_quality(read_table(spark, data_dir, "feedback_labels"), as_of, days)


FEEDBACK_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT * FROM feedback_labels
  WHERE created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 7 DAY AND created_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
)
SELECT count(*) AS feedback,
  avg(CASE WHEN feedback_quality = 'CORRECT' THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN feedback_quality = 'FALSE_POSITIVE' THEN 1.0 ELSE 0.0 END) AS false_positive_share,
  avg(CASE WHEN feedback_quality = 'FALSE_NEGATIVE' THEN 1.0 ELSE 0.0 END) AS false_negative_share,
  avg(confidence) AS mean_confidence,
  avg(CASE WHEN feedback_quality = 'CORRECT' THEN 1.0 ELSE 0.0 END) < 0.90
    OR avg(CASE WHEN feedback_quality = 'FALSE_NEGATIVE' THEN 1.0 ELSE 0.0 END) > 0.05 AS retrain
FROM f
"""
