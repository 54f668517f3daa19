"""Readers for the risk tables and the common derived views.

Tables are Parquet folders or files named after the table.  Readers return
lazy DataFrames, so filters and projections written later by the operators
reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import V_COLUMNS, clean_double
from txnrisk.session import ship_package, use_utc

TABLES = (
    "card_txns",
    "txn_messages",
    "predictions",
    "member_scores",
    "analyst_labels",
    "feedback_labels",
    "audit_logs",
    "api_requests",
    "service_gauges",
    "customer_features",
    "merchant_features",
    "model_versions",
    "drift_metrics",
)

DOUBLE_FEATURES = ["amount"] + V_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """The table's location: ``<name>.parquet`` (file or folder) if present, else a ``<name>`` folder."""
    base = data_dir.rstrip("/")
    if "://" not in base:
        single = os.path.join(base, f"{name}.parquet")
        return single if os.path.exists(single) else os.path.join(base, name)
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table under ``data_dir`` (local or any Hadoop-compatible store)."""
    ship_package(use_utc(spark))
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" and path.endswith(".parquet"):
            return spark.read.parquet(path[: -len(".parquet")])
        raise


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_copy(txns: DataFrame, key: str = "transaction_id", order: str = "ingestion_timestamp") -> DataFrame:
    """One row per key: the copy with the largest ``order`` value.

    Exact repeats tie on every column, so any of them is the same row; other
    ties fall back to a fixed order on the remaining columns, which keeps the
    choice independent of partitioning.  ``row_number() = 1`` lets Catalyst
    plan a per-partition group limit before the shuffle on the key.
    """
    tie_break = [F.col(c).desc_nulls_last() for c in txns.columns if c not in (key, order)]
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last(), *tie_break)
    return (
        txns.where(F.col(key).isNotNull())
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest copy of every transaction with a known label."""
    txns = read_table(spark, data_dir, "card_txns")
    return latest_copy(txns).where(F.col("is_fraud").isNotNull())


def scored_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions joined to the label of their transaction's latest copy.

    Only predictions with a decision and a score count; each prediction row is
    kept once, so a re-scored transaction counts once per scoring.
    """
    preds = read_table(spark, data_dir, "predictions").where(
        F.col("prediction").isNotNull() & F.col("probability").isNotNull()
    )
    labels = (
        latest_copy(read_table(spark, data_dir, "card_txns").select("transaction_id", "ingestion_timestamp", "is_fraud"))
        .where(F.col("is_fraud").isNotNull())
        .select("transaction_id", F.col("is_fraud").alias("label"))
    )
    return preds.join(labels, "transaction_id")


def nan_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all double) columns."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    targets = [c for c in (columns or doubles) if c in doubles]
    return df.withColumns({c: clean_double(c) for c in targets}) if targets else df
