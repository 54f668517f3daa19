"""Smoothed amounts and rank correlations against direct computation, on numbers made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from txnrisk.operators.rank_sums import rank_sums
from txnrisk.operators.selection import spearman_pairs


def test_rank_correlation_of_pairs_with_gaps(spark):
    rand = np.random.default_rng(8)
    a = rand.integers(0, 20, 200).astype(float)
    table = pd.DataFrame({"a": a, "b": a**3, "c": rand.random(200), "d": 1.0, "e": -a + rand.random(200)})
    table.loc[::7, "a"] = np.nan
    table.loc[::5, "c"] = np.nan
    found = {(r["col_a"], r["col_b"]): r for r in spearman_pairs(spark.createDataFrame(table), list(table)).collect()}
    assert len(found) == 10
    for (x, y), row in found.items():
        both = table[[x, y]].dropna().rank()
        expected = None if "d" in (x, y) else pytest.approx(np.corrcoef(both[x], both[y])[0, 1])
        assert row["rho"] == expected
        assert row["drop_candidate"] == (y if row["is_correlated"] else None)
    assert found["a", "b"]["is_correlated"] and not found["a", "d"]["is_correlated"]


def test_ranks_are_the_same_however_a_column_is_cut(spark):
    rand = np.random.default_rng(9)
    a = rand.normal(size=900)
    table = pd.DataFrame({"a": a, "b": np.where(a < 0.5, 0.0, a), "c": rand.integers(0, 4, 900) + a, "d": rand.choice([1.0, 2.0, np.inf], 900)})
    table.loc[::7, "a"] = np.nan
    table.loc[::5, "d"] = np.nan
    rows = spark.createDataFrame(table).replace(float("nan"), None).repartition(3)
    for sums in rank_sums(rows, list(table), block_rows=200, bucket_rows=60).collect():
        both = table.iloc[:, [sums["a"], sums["b"]]].dropna().rank()
        x, y = (both - both.mean()).to_numpy().T
        assert [sums["xx"], sums["yy"], sums["xy"]] == pytest.approx([x @ x, y @ y, x @ y])
