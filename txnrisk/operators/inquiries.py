"""Inquiries about stored transactions, their scores, their reviewers and the services behind them.

The latest copy of a transaction is found by one mergeable maximum over a
struct, so repeated copies are reduced before the shuffle and a busy key never
meets in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, clean_double, parse_as_of, ts_literal
from txnrisk.sources.tables import read_table

REQUEST_FIELDS = ["source_system", "device_id", "session_id", "ip_address"]


def find_transactions(ids: DataFrame, txns: DataFrame, predictions: DataFrame) -> DataFrame:
    """The latest copy and the latest prediction of every distinct ``transaction_id`` of ``ids``.

    Unknown ids stay, with ``found`` false.  Ties on the time go to the larger
    amount and label, or the larger probability and model version.
    """
    wanted = ids.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    copy = F.struct("ingestion_timestamp", clean_double("amount").alias("amount"), "is_fraud")
    stored = txns.join(wanted, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.max(copy).alias("t"))
    score = F.struct("created_at", "probability", "model_version", "prediction")
    scored = predictions.join(wanted, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.max(score).alias("p"))
    return (
        wanted.join(stored, "transaction_id", "left")
        .join(scored, "transaction_id", "left")
        .select(
            "transaction_id", F.col("t").isNotNull().alias("found"), "t.amount", "t.is_fraud",
            "p.prediction", "p.probability", "p.model_version", F.col("p.created_at").alias("scored_at"),
        )
    )


def lookup_transactions(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Job: stored transaction and prediction of each requested id, by default of all ids that analysts labelled."""
    requested = read_table(spark, data_dir, "analyst_labels") if ids is None else ids
    return find_transactions(requested, read_table(spark, data_dir, "card_txns"), read_table(spark, data_dir, "predictions"))


LOOKUP_TRANSACTIONS_SQL = """
WITH ids AS (SELECT DISTINCT transaction_id FROM analyst_labels WHERE transaction_id IS NOT NULL),
c AS (SELECT transaction_id, ingestion_timestamp, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, is_fraud FROM card_txns),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY ingestion_timestamp DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC NULLS LAST) = 1),
p AS (SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY created_at DESC NULLS LAST, probability DESC NULLS LAST, model_version DESC NULLS LAST) = 1)
SELECT ids.transaction_id, t.transaction_id IS NOT NULL AS found, t.amount, t.is_fraud,
       p.prediction, p.probability, p.model_version, p.created_at AS scored_at
FROM ids LEFT JOIN t ON t.transaction_id = ids.transaction_id LEFT JOIN p ON p.transaction_id = ids.transaction_id
"""


def prediction_metadata(predictions: DataFrame, txns: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Each prediction with the origin of its request and the way it was scored, as nested records.

    The origin comes from the transaction's latest copy; where several copies tie,
    each field takes its largest text.  A request without any known field is null.
    """
    latest = [F.max(F.struct("ingestion_timestamp", name))[name].alias(name) for name in REQUEST_FIELDS]
    origins = txns.groupBy("transaction_id").agg(*latest)
    known = F.coalesce(*REQUEST_FIELDS).isNotNull()
    return predictions.join(origins, "transaction_id", "left").select(
        "transaction_id", "created_at", F.when(known, F.struct(*REQUEST_FIELDS)).alias("request"),
        F.struct("model_version", "confidence", "processing_ms").alias("prediction"), ts_literal(processed_at).alias("processed_at"),
    )


def merge_prediction_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: request origin and scoring details of every stored prediction."""
    now = dt.datetime.now(dt.timezone.utc)
    return prediction_metadata(read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "card_txns"), now)


def audit_activity_by_user(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Job: audit entries per user, action and day, beside the user's usual number a day in the period."""
    end = parse_as_of(as_of)
    logs = read_table(spark, data_dir, "audit_logs").where(
        (F.col("logged_at") >= ts_literal(end - dt.timedelta(days=days))) & (F.col("logged_at") < ts_literal(end))
    )
    daily = logs.groupBy("user_id", "action", F.to_date("logged_at").alias("day")).agg(
        F.count("*").alias("entries"), F.countDistinct("transaction_id").alias("transactions")
    )
    period = Window.partitionBy("user_id", "action")  # one row a day
    return daily.withColumn("usual_entries", F.sum("entries").over(period) / F.lit(float(days)))


AUDIT_ACTIVITY_BY_USER_SQL = """
WITH d AS (SELECT user_id, action, CAST(logged_at AS DATE) AS day, count(*) AS entries, count(DISTINCT transaction_id) AS transactions
           FROM audit_logs
           WHERE logged_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND logged_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
           GROUP BY ALL)
SELECT *, CAST(sum(entries) OVER (PARTITION BY user_id, action) AS DOUBLE) / 30 AS usual_entries FROM d
"""


def daily_uptime(gauges: DataFrame) -> DataFrame:
    """Share of readings that are up, and the outages that start, per service instance and day.

    Readings of one moment count once and are down if any of them is.  An outage
    lasts from its first down reading to the next up reading, or to the last
    reading; only the readings at which the state changes are compared.  An
    instance has one reading a minute, which bounds the window's partitions.
    """
    instance = ["service", "instance"]
    up = F.min(F.coalesce("is_up", F.lit(True))).alias("up")
    readings = gauges.groupBy(*instance, "measured_at").agg(up)
    in_time = Window.partitionBy(*instance).orderBy("measured_at")
    changes = (
        readings.withColumn("before", F.lag("up").over(in_time))
        .withColumn("last", F.max("measured_at").over(Window.partitionBy(*instance)))
        .where(F.col("before").isNull() | (F.col("before") != F.col("up")))
        .withColumn("until", F.coalesce(F.lead("measured_at").over(in_time), "last"))
    )
    lasted = (F.unix_micros("until") - F.unix_micros("measured_at")) / F.lit(1e6)
    outages = changes.where(~F.col("up")).groupBy(*instance, F.to_date("measured_at").alias("day")).agg(
        F.count("*").alias("outages"), F.max(lasted).alias("longest")
    )
    days = readings.groupBy(*instance, F.to_date("measured_at").alias("day")).agg(
        F.count("*").alias("readings"), F.avg(F.col("up").cast("double")).alias("uptime")
    )
    return days.join(outages, [*instance, "day"], "left").select(
        *instance, "day", "readings", "uptime", F.coalesce("outages", F.lit(0)).cast("long").alias("outages"),
        F.coalesce("longest", F.lit(0.0)).alias("longest_outage_seconds"),
    )


def service_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: daily uptime and outages of every service instance."""
    return daily_uptime(read_table(spark, data_dir, "service_gauges"))


SERVICE_UPTIME_SQL = """
WITH r AS (SELECT service, instance, measured_at, bool_and(coalesce(is_up, true)) AS up FROM service_gauges GROUP BY ALL),
n AS (SELECT *, lag(up) OVER w AS before,
        min(CASE WHEN up THEN measured_at END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_up,
        max(measured_at) OVER (PARTITION BY service, instance) AS last
      FROM r WINDOW w AS (PARTITION BY service, instance ORDER BY measured_at)),
o AS (SELECT service, instance, CAST(measured_at AS DATE) AS day, count(*) AS outages,
        max(epoch_us(coalesce(next_up, last)) - epoch_us(measured_at)) / 1e6 AS longest
      FROM n WHERE NOT up AND coalesce(before, true) GROUP BY ALL),
d AS (SELECT service, instance, CAST(measured_at AS DATE) AS day, count(*) AS readings, avg(CAST(up AS INT)) AS uptime FROM r GROUP BY ALL)
SELECT d.*, coalesce(o.outages, 0) AS outages, coalesce(o.longest, 0.0) AS longest_outage_seconds
FROM d LEFT JOIN o USING (service, instance, day)
"""
