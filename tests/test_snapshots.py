"""Nested prediction records and settled labels, on small rows made up for each test."""

import datetime as dt

from txnrisk.operators.inquiries import prediction_metadata
from txnrisk.plans.snapshots import settled_verdicts, with_verdicts

EARLY, LATE = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2)


def test_request_comes_from_the_latest_copy(spark):
    schema = "transaction_id string, ingestion_timestamp timestamp, source_system string, device_id string, session_id string, ip_address string"
    txns = spark.createDataFrame(
        [("a", EARLY, "old", "old", "old", "old"), ("a", LATE, None, "d1", "", None), ("a", LATE, "web", "d2", None, None), ("b", LATE, *[None] * 4)], schema
    )
    predictions = spark.createDataFrame(
        [(i, EARLY, "m1", 0.5, 2.0) for i in ("a", "a", "b", "c")],
        "transaction_id string, created_at timestamp, model_version string, confidence double, processing_ms double",
    )
    rows = prediction_metadata(predictions, txns, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)).collect()
    seen = sorted((r["transaction_id"], r["request"] and tuple(r["request"])) for r in rows)
    assert seen == [("a", ("web", "d2", "", None))] * 2 + [("b", None), ("c", None)]
    assert {tuple(r["prediction"]) for r in rows} == {("m1", 0.5, 2.0)} and len({r["processed_at"] for r in rows}) == 1


def test_every_copy_takes_the_latest_verdict(spark):
    txns = spark.createDataFrame(
        [("a", 0, False, 1.0), ("a", None, None, 2.0), ("b", 1, False, 3.0)], "transaction_id string, is_fraud int, analyst_reviewed boolean, amount double"
    )
    labels = spark.createDataFrame(
        [(1, "a", 0, LATE), (2, "a", 1, LATE), (3, "a", 0, EARLY), (4, "b", None, LATE)], "id long, transaction_id string, analyst_label int, labeled_at timestamp"
    )
    settled = settled_verdicts(labels)
    assert [tuple(r) for r in settled.collect()] == [("a", 1, LATE, 3, True)]
    assert sorted(tuple(r) for r in with_verdicts(txns, settled).collect()) == [("a", 1, True, 1.0), ("a", 1, True, 2.0), ("b", 1, False, 3.0)]
