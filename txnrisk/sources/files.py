"""Delimited-file landing: export transactions as CSV and read landed CSV files back.

Landed files are read with an explicit schema (no inference pass over the
data), their column names normalised, and the 31 training columns checked
before anything else runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import standardize_names, training_columns
from txnrisk.session import fresh_dir, job_dir
from txnrisk.sources.tables import read_table


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as header CSV into a new folder under ``folder``; returns that folder."""
    target = fresh_dir(folder)
    df.write.option("header", "true").csv(target)
    return target


def read_transactions_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Header CSV of transactions with normalised names; fails if a training column is missing."""
    raw = spark.read.option("header", "true").schema(schema).csv(path)
    named = standardize_names(raw)
    training_columns(named)
    return named


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: land the transaction table as CSV and read it back as a checked training source."""
    txns = read_table(spark, data_dir, "card_txns")
    timestamps = [f.name for f in txns.schema.fields if f.dataType.typeName() == "timestamp"]
    text = txns.withColumns({c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") for c in timestamps})
    folder = write_csv(text, out_dir or job_dir(spark, "landed_csv"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in txns.schema.fields)
    back = read_transactions_csv(spark, folder, schema)
    return training_columns(back)
