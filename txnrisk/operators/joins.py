"""Joins of transactions with predictions, labels, audit updates and entity statistics.

Every join here is an equi-join on a transaction or entity id.  Lookup
tables are broadcast only after their row count has been checked against a
bound; above it the join stays a shuffle join, where adaptive execution
splits a skewed key (the merchant with a tenth of all rows) across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, clean_double, parse_as_of, risk_level, ts_literal
from txnrisk.session import cut_lineage, fresh_dir, job_dir
from txnrisk.sources.tables import existing_table, read_table

BROADCAST_ROWS = 2_000_000


def join_lookup(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "left",
                max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is at most ``max_rows``; it is computed once."""
    small = cut_lineage(small)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def latest_scored(predictions: DataFrame) -> DataFrame:
    """Per transaction, its latest prediction with a score (ties to the larger score)."""
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("created_at").desc(), F.col("probability").desc(), F.col("model_version").desc()
    )
    return (
        predictions.where(F.col("probability").isNotNull())
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def attach_predictions(txns: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every transaction row with its latest prediction, or explicit defaults and is_scored false."""
    latest = latest_scored(predictions).select("transaction_id", "probability", "model_version")
    joined = txns.select("transaction_id", "ingestion_timestamp", clean_double("amount").alias("amount")).join(
        latest, "transaction_id", "left"
    )
    scored = F.col("probability").isNotNull()
    return joined.select(
        "transaction_id", "ingestion_timestamp", "amount",
        F.coalesce("probability", F.lit(0.0)).alias("fraud_score"),
        F.coalesce(F.col("probability") >= 0.5, F.lit(False)).alias("is_fraud_predicted"),
        F.coalesce("model_version", F.lit("unknown")).alias("model_version"),
        scored.alias("is_scored"),
    )


def attach_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: each transaction row with its latest prediction or explicit defaults."""
    return attach_predictions(read_table(spark, data_dir, "card_txns"), read_table(spark, data_dir, "predictions"))


ATTACH_LATEST_PREDICTIONS_SQL = """
WITH p AS (
  SELECT transaction_id, probability, model_version FROM predictions WHERE probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC, probability DESC, model_version DESC) = 1
)
SELECT t.transaction_id, t.ingestion_timestamp, CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS amount,
       coalesce(p.probability, 0.0) AS fraud_score,
       coalesce(p.probability >= 0.5, false) AS is_fraud_predicted,
       coalesce(p.model_version, 'unknown') AS model_version,
       p.probability IS NOT NULL AS is_scored
FROM card_txns t LEFT JOIN p USING (transaction_id)
"""


def first_predictions(predictions: DataFrame) -> DataFrame:
    """Per transaction, its earliest prediction row (then by model version)."""
    w = Window.partitionBy("transaction_id").orderBy("created_at", "model_version")
    return predictions.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def pair_labels(labels: DataFrame, txns: DataFrame, predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): analyst labels paired with the original prediction.

    A label is accepted when its transaction exists.  The prediction itself is
    never changed; agreement is null when either side is missing.
    """
    known = txns.select("transaction_id").distinct()
    accepted = labels.join(known, "transaction_id", "left_semi")
    rejected = labels.join(known, "transaction_id", "left_anti").withColumn("reason", F.lit("unknown_transaction"))
    original = first_predictions(predictions).select(
        "transaction_id",
        F.col("prediction").alias("original_prediction"),
        F.col("probability").alias("original_probability"),
    )
    paired = accepted.join(original, "transaction_id", "left").select(
        "id", "transaction_id",
        F.lower(F.trim("analyst_id")).alias("analyst_id"),
        "analyst_label", "original_prediction", "original_probability",
        (F.col("analyst_label") == F.col("original_prediction")).alias("agrees"),
    )
    return paired, rejected


def apply_analyst_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: accept analyst labels for known transactions, reject the rest, audit each acceptance."""
    paired, rejected = pair_labels(
        read_table(spark, data_dir, "analyst_labels"),
        read_table(spark, data_dir, "card_txns"),
        read_table(spark, data_dir, "predictions"),
    )
    base = out_dir or job_dir(spark, "analyst_labels")
    rejected.write.mode("append").parquet(base + "/rejected")
    audit = paired.select(
        "transaction_id",
        F.lit("label_updated").alias("action"),
        F.col("analyst_id").alias("user_id"),
        F.to_json(F.struct("analyst_label", "original_prediction", "agrees")).alias("details"),
        F.current_timestamp().alias("logged_at"),
    )
    audit.write.mode("append").parquet(base + "/audit")
    return paired


APPLY_ANALYST_LABELS_SQL = """
WITH p AS (
  SELECT transaction_id, prediction, probability FROM predictions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, model_version) = 1
)
SELECT l.id, l.transaction_id, lower(trim(l.analyst_id)) AS analyst_id, l.analyst_label,
       p.prediction AS original_prediction, p.probability AS original_probability,
       l.analyst_label = p.prediction AS agrees
FROM analyst_labels l LEFT JOIN p USING (transaction_id)
WHERE l.transaction_id IN (SELECT transaction_id FROM card_txns)
"""


def reuse_fresh(txns: DataFrame, predictions: DataFrame, as_of: str = DEFAULT_AS_OF, ttl: int = 3600,
                window_hours: int = 24) -> DataFrame:
    """Requested ids of the last day: 'cached' with a fresh score, else 'to_score'."""
    end = parse_as_of(as_of)
    requested = (
        txns.where((F.col("ingestion_timestamp") >= ts_literal(end - dt.timedelta(hours=window_hours)))
                   & (F.col("ingestion_timestamp") < ts_literal(end)))
        .select("transaction_id").distinct()
    )
    fresh = latest_scored(
        predictions.where((F.col("created_at") > ts_literal(end - dt.timedelta(seconds=ttl)))
                          & (F.col("created_at") <= ts_literal(end)))
    ).select("transaction_id", F.col("probability").alias("fraud_score"))
    return requested.join(fresh, "transaction_id", "left").select(
        "transaction_id",
        F.when(F.col("fraud_score").isNotNull(), "cached").otherwise("to_score").alias("source"),
        "fraud_score",
    )


def score_incremental(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, ttl: int = 3600) -> DataFrame:
    """Job: reuse predictions younger than the TTL; list the rest of the day's ids for scoring."""
    return reuse_fresh(read_table(spark, data_dir, "card_txns"), read_table(spark, data_dir, "predictions"), as_of, ttl)


SCORE_INCREMENTAL_SQL = """
WITH req AS (
  SELECT DISTINCT transaction_id FROM card_txns
  WHERE ingestion_timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 24 HOUR
    AND ingestion_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
), fresh AS (
  SELECT transaction_id, probability FROM predictions
  WHERE probability IS NOT NULL
    AND created_at > TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 3600 SECOND
    AND created_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC, probability DESC) = 1
)
SELECT r.transaction_id, CASE WHEN f.probability IS NOT NULL THEN 'cached' ELSE 'to_score' END AS source,
       f.probability AS fraud_score
FROM req r LEFT JOIN fresh f USING (transaction_id)
"""


def status_snapshot(txns: DataFrame, audit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, unmatched): latest status update per transaction; 'pending' without one."""
    parsed = F.try_parse_json(F.col("details"))
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    status_is_text = F.schema_of_variant(F.try_variant_get(parsed, "$.status", "variant")) == F.lit("STRING")
    updates = audit.where(
        (F.col("action") == "status_changed") & F.coalesce(is_object & status_is_text, F.lit(False))
    ).select("id", "transaction_id", "logged_at", F.try_variant_get(parsed, "$.status", "string").alias("status"))
    w = Window.partitionBy("transaction_id").orderBy(F.col("logged_at").desc(), F.col("id").desc())
    latest = updates.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
    ids = txns.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    snapshot = ids.join(latest, "transaction_id", "left").select(
        "transaction_id",
        F.coalesce("status", F.lit("pending")).alias("status"),
        F.col("logged_at").alias("status_updated_at"),
    )
    unmatched = updates.join(ids, "transaction_id", "left_anti")
    return snapshot, unmatched


UPDATE_TRANSACTION_STATUS_SQL = """
WITH u AS (
  SELECT transaction_id, logged_at, json_extract_string(details, '$.status') AS status FROM audit_logs
  WHERE action = 'status_changed' AND json_valid(details) AND json_type(details) = 'OBJECT'
    AND json_type(details, '$.status') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY logged_at DESC, id DESC) = 1
), ids AS (SELECT DISTINCT transaction_id FROM card_txns WHERE transaction_id IS NOT NULL)
SELECT i.transaction_id, coalesce(u.status, 'pending') AS status, u.logged_at AS status_updated_at
FROM ids i LEFT JOIN u USING (transaction_id)
"""


def update_transaction_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: apply status changes from the audit log as a new status snapshot."""
    snapshot, unmatched = status_snapshot(read_table(spark, data_dir, "card_txns"), read_table(spark, data_dir, "audit_logs"))
    base = fresh_dir(out_dir or job_dir(spark, "transaction_status"))
    snapshot.write.parquet(base + "/snapshot")
    unmatched.write.parquet(base + "/unmatched_updates")
    return snapshot


def prediction_log(predictions: DataFrame) -> DataFrame:
    """The earliest row of each transaction id, with its risk level."""
    w = Window.partitionBy("transaction_id").orderBy("created_at", "model_version")
    first = predictions.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return first.select(
        "transaction_id", "prediction", "probability", "confidence",
        risk_level("probability").alias("risk_level"), "model_version", "created_at",
    )


def append_prediction_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Job: append predictions whose transaction id is not in the log yet.

    The log holds at most one row per id: new rows are anti-joined against
    what the log already holds before the append.
    """
    rows = prediction_log(read_table(spark, data_dir, "predictions"))
    target = log_dir or job_dir(spark, "prediction_log")
    existing = existing_table(spark, target)
    new = rows if existing is None else rows.join(existing.select("transaction_id"), "transaction_id", "left_anti")
    new.write.mode("append").parquet(target)
    return rows


APPEND_PREDICTION_LOG_SQL = """
SELECT transaction_id, prediction, probability, confidence,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.9 THEN 'CRITICAL' WHEN probability >= 0.7 THEN 'HIGH'
            WHEN probability >= 0.5 THEN 'MEDIUM' WHEN probability >= 0.3 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level,
       model_version, created_at
FROM predictions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at, model_version) = 1
"""


def current_predictions(predictions: DataFrame) -> DataFrame:
    """One row per scored id from its latest scored prediction."""
    return latest_scored(predictions).select(
        "transaction_id", "prediction", "confidence", F.col("probability").alias("fraud_score")
    )


def export_predictions_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: write the current prediction of every scored transaction as CSV with a header."""
    rows = current_predictions(read_table(spark, data_dir, "predictions"))
    rows.write.option("header", "true").csv(fresh_dir(out_dir or job_dir(spark, "predictions_csv")))
    return rows


EXPORT_PREDICTIONS_CSV_SQL = """
SELECT transaction_id, prediction, confidence, probability AS fraud_score FROM predictions
WHERE probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC, probability DESC, model_version DESC) = 1
"""
