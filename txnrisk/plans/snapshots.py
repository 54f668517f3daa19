"""Jobs that write a new snapshot of a stored table: by date, with settled labels, with fresh features.

Each run writes into its own folder, so a repeated run repeats no row and readers
of an earlier snapshot are not disturbed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    DEFAULT_AS_OF, V_COLUMNS, clean_double, elapsed_at, event_time_from_elapsed, parse_as_of, ts_literal,
)
from txnrisk.operators.ordering import percentile_map
from txnrisk.session import fresh_dir, job_dir
from txnrisk.sources.tables import read_table

# A merchant's fraud rate is drawn towards this rate, with the weight of so many transactions.
PRIOR_FRAUD_RATE = 0.01
PRIOR_TRANSACTIONS = 50


def _written(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    df.write.partitionBy(*partitions).parquet(path) if partitions else df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the transaction table in one folder per transaction date and count what each holds.

    Adaptive execution splits a busy date over several files and puts quiet ones together.
    """
    dated = read_table(spark, data_dir, "card_txns").withColumn("txn_date", F.to_date(event_time_from_elapsed()))
    table = _written(dated.hint("rebalance", "txn_date"), fresh_dir(job_dir(spark, "transactions_by_date")), "txn_date")
    return table.groupBy("txn_date").agg(
        F.count("*").alias("row_count"), F.countDistinct("transaction_id").alias("transactions"),
        F.min("ingestion_timestamp").alias("first_ingested"), F.max("ingestion_timestamp").alias("last_ingested"),
    )


PARTITION_TRANSACTIONS_SQL = """
SELECT CAST(make_timestamp(1772323200000000 + CAST(round(elapsed_seconds * 1e6) AS BIGINT)) AS DATE) AS txn_date,
       count(*) AS row_count, count(DISTINCT transaction_id) AS transactions,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM card_txns GROUP BY ALL
"""


def settled_verdicts(labels: DataFrame) -> DataFrame:
    """Per transaction its latest analyst verdict, the number of verdicts and whether they differ."""
    latest = F.max(F.struct("labeled_at", "id", "analyst_label"))
    return labels.where("analyst_label is not null and transaction_id is not null").groupBy("transaction_id").agg(
        latest["analyst_label"].cast("int").alias("is_fraud"), latest["labeled_at"].alias("labeled_at"),
        F.count("*").alias("verdicts"), (F.min("analyst_label") != F.max("analyst_label")).alias("disputed"),
    )


def with_verdicts(txns: DataFrame, settled: DataFrame) -> DataFrame:
    """``txns`` with the settled label on every copy of a reviewed transaction; all else is unchanged."""
    verdict = settled.select("transaction_id", F.col("is_fraud").alias("settled"))
    marked = txns.join(verdict, "transaction_id", "left")
    reviewed = F.col("settled").isNotNull()
    new = {"is_fraud": F.coalesce("settled", "is_fraud"), "analyst_reviewed": reviewed | F.col("analyst_reviewed")}
    return marked.withColumns(new).select(*txns.columns)


def record_analyst_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: carry each transaction's latest analyst verdict into a new snapshot of the transaction table.

    Labels whose transaction does not exist are written to a table of their own.
    """
    txns, labels = read_table(spark, data_dir, "card_txns"), read_table(spark, data_dir, "analyst_labels")
    path = fresh_dir(job_dir(spark, "analyst_verdicts"))
    known = txns.select("transaction_id")
    labels.join(known, "transaction_id", "left_anti").write.parquet(f"{path}/unknown_labels")
    settled = _written(settled_verdicts(labels.join(known, "transaction_id", "left_semi")), f"{path}/verdicts")
    with_verdicts(txns, settled).write.parquet(f"{path}/card_txns")
    return settled


RECORD_ANALYST_VERDICTS_SQL = """
WITH v AS (SELECT * FROM analyst_labels WHERE analyst_label IS NOT NULL AND transaction_id IN (SELECT transaction_id FROM card_txns))
SELECT transaction_id, arg_max(analyst_label, (labeled_at, id)) AS is_fraud, max(labeled_at) AS labeled_at,
       count(*) AS verdicts, count(DISTINCT analyst_label) > 1 AS disputed
FROM v GROUP BY transaction_id
"""


def _entity_transactions(txns: DataFrame, entity: str) -> DataFrame:
    """Each transaction of an entity once, by its latest copy."""
    copy = F.struct("ingestion_timestamp", clean_double("amount").alias("amount"), "elapsed_seconds", "is_fraud")
    once = txns.where(F.col(entity).isNotNull()).groupBy(F.col(entity).alias("entity_id"), "transaction_id")
    return once.agg(F.max(copy).alias("t")).select("entity_id", "t.*")


def refresh_entity_features(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: write current customer and merchant feature snapshots and return both.

    A merchant's risk score is its fraud rate among labelled transactions, drawn
    towards the usual rate while there are few of them.
    """
    end = parse_as_of(as_of)
    txns = read_table(spark, data_dir, "card_txns").where(F.col("elapsed_seconds") < elapsed_at(end))
    recent = F.col("elapsed_seconds") >= elapsed_at(end - dt.timedelta(hours=24))
    path, none = fresh_dir(job_dir(spark, "entity_features")), F.lit(None)
    customers = _entity_transactions(txns, "customer_id").groupBy("entity_id").agg(
        F.count(F.when(recent, 1)).cast("int").alias("num_purchases_24h"), F.avg("amount").alias("avg_transaction_amount")
    )
    risk = (F.coalesce(F.sum("is_fraud"), F.lit(0)) + PRIOR_FRAUD_RATE * PRIOR_TRANSACTIONS) / (F.count("is_fraud") + PRIOR_TRANSACTIONS)
    merchants = _entity_transactions(txns, "merchant_id").groupBy("entity_id").agg(risk.alias("merchant_risk_score"))

    def snapshot(kind: str, features: DataFrame, **absent: Column) -> DataFrame:
        rows = features.withColumns({"entity_type": F.lit(kind), "updated_at": ts_literal(end), **absent})
        return _written(rows, f"{path}/{kind}").select(
            "entity_type", "entity_id", "num_purchases_24h", "avg_transaction_amount", "merchant_risk_score", "updated_at"
        )

    return snapshot("customer", customers, merchant_risk_score=none.cast("double")).unionByName(
        snapshot("merchant", merchants, num_purchases_24h=none.cast("int"), avg_transaction_amount=none.cast("double"))
    )


REFRESH_ENTITY_FEATURES_SQL = """
WITH t AS (SELECT customer_id, merchant_id, transaction_id, ingestion_timestamp, elapsed_seconds, is_fraud,
                  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns WHERE elapsed_seconds < 5270400),
c AS (SELECT * FROM t WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id, transaction_id
        ORDER BY ingestion_timestamp DESC, amount DESC NULLS LAST, elapsed_seconds DESC, is_fraud DESC NULLS LAST) = 1),
m AS (SELECT * FROM t WHERE merchant_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY merchant_id, transaction_id
        ORDER BY ingestion_timestamp DESC, amount DESC NULLS LAST, elapsed_seconds DESC, is_fraud DESC NULLS LAST) = 1)
SELECT 'customer' AS entity_type, customer_id AS entity_id, count(*) FILTER (elapsed_seconds >= 5184000) AS num_purchases_24h,
       avg(amount) AS avg_transaction_amount, CAST(NULL AS DOUBLE) AS merchant_risk_score, TIMESTAMPTZ '2026-05-01 00:00:00+00' AS updated_at
FROM c GROUP BY customer_id
UNION ALL
SELECT 'merchant', merchant_id, NULL, NULL, (coalesce(sum(is_fraud), 0) + 0.5) / (count(is_fraud) + 50.0), TIMESTAMPTZ '2026-05-01 00:00:00+00'
FROM m GROUP BY merchant_id
"""


def fit_preprocessing(txns: DataFrame) -> DataFrame:
    """One row of fitted state: the amount's fences, and its mean and deviation once clipped to them."""
    quartiles = percentile_map(txns, "amount", [0.25, 0.75])
    q25, q75 = quartiles[0.25], quartiles[0.75]
    low, high = (None, None) if q25 is None else (q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25))
    bounds = [F.lit(low).cast("double"), F.lit(high).cast("double")]
    amount = clean_double("amount")
    clipped = F.when(amount.isNotNull(), F.least(F.greatest(amount, bounds[0]), bounds[1]))
    state = txns.agg(F.avg(clipped).alias("mean"), F.stddev_pop(clipped).alias("deviation"))
    return state.select(bounds[0].alias("low"), bounds[1].alias("high"), "mean", "deviation")


def apply_preprocessing(txns: DataFrame, state: DataFrame) -> DataFrame:
    """``txns`` with the amount clipped and scaled by the fitted ``state``; each row depends on nothing else."""
    low, high, mean, deviation = (F.lit(v).cast("double") for v in state.select("low", "high", "mean", "deviation").first())
    amount = clean_double("amount")
    scaled = F.when(deviation == 0, 0.0).otherwise((F.least(F.greatest(amount, low), high) - mean) / deviation)
    return txns.select(
        "transaction_id", "ingestion_timestamp", *V_COLUMNS,
        F.when(amount.isNotNull() & mean.isNotNull(), scaled).alias("amount"), F.col("is_fraud").alias("label"),
    )


def preprocess_new_transactions(spark: SparkSession, data_dir: str, fit_until: float = 3_888_000) -> DataFrame:
    """Job: fit the preprocessing on transactions before ``fit_until`` seconds, save it and apply it to the later ones."""
    txns = read_table(spark, data_dir, "card_txns")
    past = F.coalesce(F.col("elapsed_seconds") < fit_until, F.lit(False))
    state = _written(fit_preprocessing(txns.where(past)), fresh_dir(job_dir(spark, "preprocessing")))
    return apply_preprocessing(txns.where(~past), state)


PREPROCESS_NEW_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM card_txns),
q AS (SELECT quantile_cont(amount, 0.25) AS a, quantile_cont(amount, 0.75) AS b FROM t WHERE elapsed_seconds < 3888000),
f AS (SELECT a - 1.5 * (b - a) AS low, b + 1.5 * (b - a) AS high FROM q),
s AS (SELECT avg(least(greatest(amount, low), high)) AS mean, stddev_pop(least(greatest(amount, low), high)) AS deviation
      FROM t, f WHERE elapsed_seconds < 3888000 AND amount IS NOT NULL)
SELECT transaction_id, ingestion_timestamp, {", ".join(V_COLUMNS)},
       CASE WHEN amount IS NULL OR mean IS NULL THEN NULL WHEN deviation = 0 THEN 0.0
            ELSE (least(greatest(amount, low), high) - mean) / deviation END AS amount, is_fraud AS label
FROM t, f, s WHERE elapsed_seconds >= 3888000 OR elapsed_seconds IS NULL
"""
