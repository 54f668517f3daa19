"""Shared steps of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import fresh_dir, job_dir, use_utc
from txnrisk.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one corpus table under ``data_dir``."""
    return read_table(spark, data_dir, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The written table cuts the lineage: every later stage starts from files that
    all executors can read, so the loss of an executor never repeats the work
    before it.  Each call writes a new folder.
    """
    spark = use_utc(df.sparkSession)
    path = fresh_dir(job_dir(spark, "corpus", name))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
