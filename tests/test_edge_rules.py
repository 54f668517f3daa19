"""Boundary cases of the jobs, on small rows made up for each test."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.monitoring import canary_hours, request_rates, sustained
from txnrisk.operators.ordering import with_row_index
from txnrisk.operators.validation import batch_checks


@pytest.mark.parametrize("rows_per_bucket", [5, 1000])
def test_positions_cover_null_sort_values_and_null_keys(spark, rows_per_bucket):
    rows = [(None if i % 5 == 0 else float(i), None if i % 3 == 0 else "k", i) for i in range(20)]
    df = spark.createDataFrame(rows, "x double, key string, i int")
    whole = with_row_index(df, [F.col("x"), F.col("i")], "x", rows_per_bucket).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    assert [r["i"] for r in sorted(whole, key=lambda r: r[common_index()])] == [r[2] for r in expected]
    by_key = with_row_index(df, [F.col("x"), F.col("i")], "x", rows_per_bucket, partition_by=["key"])
    assert {(r["key"], r["n"]) for r in by_key.groupBy("key").agg(F.countDistinct(common_index()).alias("n")).collect()} == {(None, 7), ("k", 13)}


def common_index():
    from txnrisk.operators.ordering import INDEX

    return INDEX


def requests(spark, rows):
    schema = "requested_at timestamp, route string, deployment string, status_code int, latency_ms double"
    return spark.createDataFrame([(dt.datetime(2026, 4, 1, 10, m), "/score", "canary", s, ms) for m, s, ms in rows], schema)


def test_wide_buckets_divide_by_one_hour(spark):
    row = request_rates(requests(spark, [(0, 200, 1.0)] * 36), 120).first()
    assert row["per_second"] == pytest.approx(0.01)


def test_missing_latency_is_not_an_error(spark):
    row = canary_hours(requests(spark, [(1, 200, None), (2, 500, 5.0), (3, 200, 5.0)])).first()
    assert (row["requests"], row["errors"]) == (3, 1)


def test_condition_over_midnight_fires(spark):
    start = dt.datetime(2026, 4, 1, 23, 57)
    minutes = spark.createDataFrame([(start + dt.timedelta(minutes=i), 1) for i in (0, 1, 2, 3, 4, 5, 9)], "minute timestamp, bad int")
    runs = sustained(minutes, [("Bad", "warning", "bad = 1", 5)]).orderBy("started_at").collect()
    assert [(r["minutes"], r["fired"]) for r in runs] == [(6, True), (1, False)]


def test_id_of_tabs_is_empty(spark, sf_small):
    txns = spark.read.parquet(f"{sf_small}/card_txns.parquet").limit(1).withColumn("transaction_id", F.lit("\t \n"))
    checks = {r["check_name"]: r["violations"] for r in batch_checks(txns).collect()}
    assert checks["empty_id"] == 1


def message(offset, second, txn="t1", amount=1.0):
    value = json.dumps({"transaction_id": txn, "amount": amount, "Time": 1.0, "timestamp": "2026-04-01T10:00:00Z"})
    return (offset, 0, txn, value, dt.datetime(2026, 4, 1, 10, 0, second))
