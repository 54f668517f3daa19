"""Feedback collected day after day adds up."""

from pyspark.sql import functions as F

from txnrisk.plans.feedback import feedback_collection
from txnrisk.sources.tables import read_table

DAYS = ["2026-04-29T00:00:00Z", "2026-04-30T00:00:00Z", "2026-04-30T00:00:00Z"]  # the last day is run again


def test_later_runs_include_what_earlier_ones_collected(spark, sf_mid, tmp_path):
    found = {day: {r["transaction_id"] for r in feedback_collection(spark, sf_mid, day, str(tmp_path)).collect()} for day in DAYS}
    first, second = found[DAYS[0]], found[DAYS[1]]
    assert first and second
    week = read_table(spark, sf_mid, "feedback_labels").where(F.col("created_at").between(F.lit("2026-04-23").cast("timestamp"), F.lit("2026-04-30").cast("timestamp"))).count()
    quality = spark.read.parquet(str(tmp_path / "quality")).where(F.col("as_of") == F.lit("2026-04-30").cast("timestamp"))
    assert {r["feedback"] for r in quality.collect()} == {week + len(first | second)}
    exported = spark.read.parquet(str(tmp_path / "export" / "20260430"))
    assert first | second <= {r["transaction_id"] for r in exported.select("transaction_id").collect()}
    stored = spark.read.parquet(str(tmp_path / "feedback_labels"))
    assert stored.count() == len(first | second)
