"""The bucketed ordering helpers must give the same answers with many buckets as with one."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txnrisk.operators.ordering import (
    CARRY,
    INDEX,
    descending_cumulative,
    exact_percentiles,
    trailing_blocks,
    with_row_index,
)


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 3000
    pdf = pd.DataFrame({
        "key": rng.choice(["a", "b", "hot"], size=n, p=[0.1, 0.2, 0.7]),
        "t": np.round(rng.uniform(0, 500, size=n), 1),  # many ties on the leading key
        "id": [f"r{i:05d}" for i in range(n)],
        "x": rng.normal(0, 1, size=n),
    })
    pdf.loc[rng.choice(n, 50, replace=False), "x"] = np.nan
    return spark.createDataFrame(pdf).repartition(7)


def test_row_index_matches_a_global_sort(frame):
    got = with_row_index(frame, [F.col("t"), F.col("id")], "t", rows_per_bucket=97).select("id", INDEX).toPandas()
    expected = frame.select("id", "t").toPandas().sort_values(["t", "id"]).reset_index(drop=True)
    expected[INDEX] = np.arange(len(expected))
    merged = got.merge(expected, on="id")
    assert len(merged) == len(expected)
    assert (merged[f"{INDEX}_x"] == merged[f"{INDEX}_y"]).all()


def test_row_index_per_key(frame):
    got = with_row_index(frame, [F.col("t"), F.col("id")], "t", rows_per_bucket=50, partition_by=["key"], name="p").toPandas()
    for key, g in got.groupby("key"):
        ordered = g.sort_values(["t", "id"])
        assert list(ordered["p"]) == list(range(len(g)))


def test_trailing_blocks_equal_global_frame(frame):
    indexed = with_row_index(frame, [F.col("t"), F.col("id")], "t", rows_per_bucket=200)
    blocks = trailing_blocks(indexed, 10, block_rows=64)
    w = Window.partitionBy("_block").orderBy(INDEX).rowsBetween(-9, 0)
    got = blocks.withColumn("m", F.avg("x").over(w)).where(~F.col(CARRY)).select("id", "m").toPandas()
    pdf = frame.toPandas().sort_values(["t", "id"]).reset_index(drop=True)
    pdf["m"] = pdf["x"].rolling(10, min_periods=1).mean()
    merged = got.merge(pdf[["id", "m"]], on="id")
    assert len(merged) == len(pdf)
    assert np.allclose(merged["m_x"], merged["m_y"], equal_nan=True)


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_exact_percentiles_bracket_path(frame, accuracy):
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_percentiles(frame, "x", probs, by=["key"], accuracy=accuracy).toPandas()
    pdf = frame.toPandas()
    for key, g in pdf.groupby("key"):
        values = g["x"].dropna()
        for q in probs:
            v = got[(got["key"] == key) & (got["q"] == q)]["value"].iloc[0]
            assert v == pytest.approx(values.quantile(q), rel=1e-12, abs=1e-12)


def test_descending_cumulative_many_buckets(frame):
    pts = frame.groupBy("key", F.col("t").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    got = descending_cumulative(pts, ["key"], "s", ["n"], rows_per_bucket=40).toPandas()
    pdf = frame.toPandas()
    for _, row in got.sample(200, random_state=1).iterrows():
        expected = ((pdf["key"] == row["key"]) & (pdf["t"] >= row["s"])).sum()
        assert row["cum_n"] == expected


def test_next_larger_score_across_buckets(frame):
    pts = frame.groupBy("key", F.col("t").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    got = descending_cumulative(pts, ["key"], "s", ["n"], rows_per_bucket=30, previous=True).toPandas()
    for key, g in got.groupby("key"):
        g = g.sort_values("s")
        expected = list(g["s"].iloc[1:]) + [None]
        assert [None if pd.isna(v) else v for v in g["next_s"]] == expected
