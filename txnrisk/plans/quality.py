"""Daily data-quality scorecard: freshness, critical nulls, ranges, duplicate ids, prediction coverage.

All window measures come from one aggregate over the last 24 hours (a range
filter on ``ingestion_timestamp`` that reaches the scan) and one semi-join
against the prediction log; the five checks and the overall row are then a
handful of values, appended to the data-quality log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, clean_double, parse_as_of, ts_literal
from txnrisk.session import job_dir
from txnrisk.sources.tables import read_table

# Status severity, lowest first.
STATUS_RANK = {"OK": 0, "WARNING": 1, "CRITICAL": 2}


def quality_scorecard(txns: DataFrame, predictions: DataFrame, as_of: str = DEFAULT_AS_OF,
                      max_age_hours: float = 2.0, min_coverage: float = 95.0) -> DataFrame:
    end = parse_as_of(as_of)
    start = end - dt.timedelta(hours=24)
    spark = txns.sparkSession
    newest = txns.where(F.col("ingestion_timestamp") <= ts_literal(end)).agg(F.max("ingestion_timestamp").alias("t")).first()["t"]
    window = txns.where((F.col("ingestion_timestamp") >= ts_literal(start)) & (F.col("ingestion_timestamp") < ts_literal(end)))
    amt = clean_double("amount")
    w = window.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(amt.isNull()).alias("null_amount"),
        F.count_if(amt < 0).alias("negative"),
        F.max(amt).alias("largest"),
        F.count_distinct("transaction_id").alias("ids"),
    ).first()
    ids = window.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    covered = ids.join(predictions.select("transaction_id"), "transaction_id", "left_semi").count()

    if newest is None:
        age = None
    else:
        newest = newest if newest.tzinfo else newest.replace(tzinfo=dt.timezone.utc)
        age = (end - newest).total_seconds() / 3600.0
    n = w["n"]
    null_pct = 100.0 * w["null_amount"] / n if n else 0.0
    coverage = 100.0 * covered / w["ids"] if w["ids"] else 100.0
    checks = [
        ("freshness", age, "OK" if age is not None and age < max_age_hours else "WARNING"),
        ("critical_nulls", null_pct, "WARNING" if null_pct > 0 else "OK"),
        ("ranges", float(w["negative"]),
         "WARNING" if w["negative"] > 0 or (w["largest"] is not None and w["largest"] > 1_000_000) else "OK"),
        ("duplicate_ids", float(n - w["ids"]), "WARNING" if n - w["ids"] > 0 else "OK"),
        ("prediction_coverage", coverage, "CRITICAL" if coverage < min_coverage else "OK"),
    ]
    worst = max((s for _, _, s in checks), key=STATUS_RANK.get)
    checks.append(("overall", float(sum(1 for _, _, s in checks if s == "OK")), worst))
    return spark.createDataFrame([(c, None if m is None else float(m), s) for c, m, s in checks],
                                 "check string, metric double, status string")


def data_quality_scorecard(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           log_dir: str | None = None) -> DataFrame:
    """Job: the daily scorecard, appended to the data-quality log."""
    card = quality_scorecard(read_table(spark, data_dir, "card_txns"), read_table(spark, data_dir, "predictions"), as_of)
    card.withColumn("as_of", ts_literal(parse_as_of(as_of))).write.mode("append").parquet(
        log_dir or job_dir(spark, "data_quality_log")
    )
    return card


DATA_QUALITY_SCORECARD_SQL = """
WITH w AS (
  SELECT transaction_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns
  WHERE ingestion_timestamp >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 24 HOUR
    AND ingestion_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
), m AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE amount IS NULL) AS nulls, count(*) FILTER (WHERE amount < 0) AS neg,
         max(amount) AS largest, count(DISTINCT transaction_id) AS ids,
         (SELECT count(DISTINCT transaction_id) FROM w WHERE transaction_id IN (SELECT transaction_id FROM predictions)) AS covered,
         (SELECT epoch(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch(max(ingestion_timestamp)) FROM card_txns
           WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-05-01 00:00:00+00') / 3600.0 AS age
  FROM w
), c AS (
  SELECT 'freshness' AS "check", age AS metric, CASE WHEN age < 2 THEN 'OK' ELSE 'WARNING' END AS status FROM m
  UNION ALL SELECT 'critical_nulls', CASE WHEN n > 0 THEN 100.0 * nulls / n ELSE 0 END,
                   CASE WHEN nulls > 0 THEN 'WARNING' ELSE 'OK' END FROM m
  UNION ALL SELECT 'ranges', neg, CASE WHEN neg > 0 OR largest > 1000000 THEN 'WARNING' ELSE 'OK' END FROM m
  UNION ALL SELECT 'duplicate_ids', n - ids, CASE WHEN n - ids > 0 THEN 'WARNING' ELSE 'OK' END FROM m
  UNION ALL SELECT 'prediction_coverage', CASE WHEN ids > 0 THEN 100.0 * covered / ids ELSE 100 END,
                   CASE WHEN ids > 0 AND 100.0 * covered / ids < 95 THEN 'CRITICAL' ELSE 'OK' END FROM m
)
SELECT "check", CAST(metric AS DOUBLE) AS metric, status FROM c
UNION ALL
SELECT 'overall', count(*) FILTER (WHERE status = 'OK'),
       CASE WHEN bool_or(status = 'CRITICAL') THEN 'CRITICAL' WHEN bool_or(status = 'WARNING') THEN 'WARNING' ELSE 'OK' END
FROM c
"""
