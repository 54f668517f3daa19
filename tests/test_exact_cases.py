"""Small exact cases built in the test, including empty, all-null, constant and one-class inputs."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import cleaning, validation
from txnrisk.operators.cleaning import standard_name, standardize_names


def test_standard_names():
    assert [standard_name(c) for c in ["Column Name", "ANOTHER_COL", "mixedCase"]] == ["column_name", "another_col", "mixedcase"]


def test_colliding_names_are_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        standardize_names(df)


def test_sparse_column_dropped(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (5.0, 1.0)], "a double, b double")
    report, table = cleaning.drop_sparse(df, 0.5)
    assert table.columns == ["a"]
    assert {r["column_name"]: r["dropped"] for r in report.collect()} == {"a": False, "b": True}


def test_median_and_mode_imputation(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (2.0, "b"), (None, None), (4.0, "d"), (5.0, "e")], "x double, c string"
    )
    out = cleaning.impute(df, ["x"], ["c"]).collect()
    assert out[2]["x"] == 3.0
    assert out[2]["c"] == "a"  # every value once: the smallest wins


def test_all_null_text_column_gets_unknown(spark):
    df = spark.createDataFrame([(None,), (None,)], "c string")
    assert {r["c"] for r in cleaning.impute(df, [], ["c"]).collect()} == {"UNKNOWN"}


def test_iqr_filter_removes_the_outlier(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 100]], "amount double")
    assert sorted(r["amount"] for r in cleaning.filter_iqr(df).collect()) == [1, 2, 3, 4, 5]


def test_zscore_filter_with_threshold_two(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 50]], "amount double")
    assert sorted(r["amount"] for r in cleaning.filter_zscore(df, threshold=2.0).collect()) == [1, 2, 3, 4, 5]


def test_zscore_filter_keeps_a_constant_column(spark):
    df = spark.createDataFrame([(7.0,), (7.0,), (None,)], "amount double")
    assert cleaning.filter_zscore(df).count() == 2


def test_missing_and_duplicate_profiles(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (float("nan"),)], "v double")
    rows = {(r["check_name"], r["column_name"]): r for r in validation.quality_checks(df).collect()}
    assert rows[("missing", "v")]["count"] == 2
    assert rows[("missing", "v")]["share"] == 0.5
    assert rows[("missing", "v")]["passed"] is False
    dup = spark.createDataFrame([(1,), (2,), (3,), (1,), (2,)], "v int")
    d = {r["check_name"]: r for r in validation.quality_checks(dup).collect()}
    assert d["duplicates"]["count"] == 4
    assert d["duplicates"]["share"] == pytest.approx(0.8)


def test_bias_corrected_skewness(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 100]], "v double")
    rows = {(r["check_name"], r["column_name"]): r for r in validation.column_anomalies(df).collect()}
    assert rows[("skewness", "v")]["value"] == pytest.approx(2.442473, abs=1e-6)
    assert rows[("skewness", "v")]["flagged"] is True


# Hourly amounts of a made-up five-transaction batch.
SAMPLE = [("TXN001", 0.0, 100.0), ("TXN002", 3600.0, 50.0), ("TXN003", 7200.0, 200.0),
          ("TXN004", 10800.0, 75.0), ("TXN005", 14400.0, 150.0)]


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame(SAMPLE, "transaction_id string, elapsed_seconds double, amount double").withColumn(
        "ingestion_timestamp", F.current_timestamp()
    )
