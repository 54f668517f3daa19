"""Feature selection by variance and by correlation.

Pairwise Pearson correlations over complete pairs need, per pair, the
count, sums, sums of squares and cross products over rows where both
values exist.  With ``m`` the presence indicators and ``x`` the centred
values set to 0 where missing, every such sum is an entry of one of four
k x k matrices (x'x, x'm, (x*x)'m, m'm).  Each task computes them for its
rows with numpy and Spark sums the per-task matrices, so the cost is one
scan and the result is k x k numbers, whatever the row count.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import V_COLUMNS, clean_double
from txnrisk.operators.rank_sums import rank_sums
from txnrisk.sources.tables import read_table

CORRELATION_COLUMNS = ["amount", *V_COLUMNS]
VARIANCE_COLUMNS = ["elapsed_seconds", *V_COLUMNS, "amount", "mcc"]


def column_variances(df: DataFrame, columns: list[str] = VARIANCE_COLUMNS, threshold: float = 0.0) -> DataFrame:
    """Population variance of each column's non-null, non-NaN values; kept when above ``threshold``."""
    spark = df.sparkSession
    row = df.agg(*[F.var_pop(clean_double(F.col(c).cast("double"))).alias(c) for c in columns]).first()
    rows = [(c, row[c], row[c] is not None and row[c] > threshold) for c in columns]
    return spark.createDataFrame(rows, "column_name string, variance double, kept boolean")


def variance_filter(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Job: keep the numeric feature columns whose variance exceeds the threshold."""
    return column_variances(read_table(spark, data_dir, "card_txns"), threshold=threshold)


def _variance_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, var_pop(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS variance FROM card_txns"
        for c in VARIANCE_COLUMNS
    ]
    return "WITH v AS (" + "\nUNION ALL ".join(parts) + ")\nSELECT column_name, variance, coalesce(variance > 0.0, false) AS kept FROM v"


# Population variance per feature column in plain SQL.
VARIANCE_FILTER_SQL = _variance_sql()


def correlation_matrix(df: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> np.ndarray:
    """k x k Pearson correlations over complete pairs; NaN where undefined."""
    k = len(columns)
    shift_row = df.agg(*[F.avg(clean_double(c)).alias(c) for c in columns]).first()
    shift = np.array([shift_row[c] if shift_row[c] is not None else 0.0 for c in columns], dtype=np.float64)

    def partial(batches):
        g_xx = np.zeros((k, k)); g_xm = np.zeros((k, k)); g_qm = np.zeros((k, k)); g_mm = np.zeros((k, k))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=np.float64)
            m = np.isfinite(x).astype(np.float64)
            x = np.where(m > 0, x - shift, 0.0)
            g_xx += x.T @ x
            g_xm += x.T @ m
            g_qm += (x * x).T @ m
            g_mm += m.T @ m
        yield pd.DataFrame({"g": [np.concatenate([g_xx.ravel(), g_xm.ravel(), g_qm.ravel(), g_mm.ravel()]).tolist()]})

    parts = df.select(*[F.col(c).cast("double") for c in columns]).mapInPandas(partial, "g array<double>")
    size = 4 * k * k
    sums = parts.select(F.posexplode("g").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(size)
    for row in sums:
        total[row["i"]] = row["v"]
    g = total.reshape(4, k, k)
    sxy, sx_m, sxx_m, n = g[0], g[1], g[2], g[3]
    # For pair (a, b) over rows where both exist: sum a = sx_m[a, b], sum b = sx_m[b, a].
    sa, sb = sx_m, sx_m.T
    saa, sbb = sxx_m, sxx_m.T
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        r = cov / np.sqrt(va * vb)
    r[(n < 2) | (va <= 1e-12 * np.maximum(saa, 1e-300)) | (vb <= 1e-12 * np.maximum(sbb, 1e-300))] = np.nan
    return np.clip(r, -1.0, 1.0)


def pair_correlations(df: DataFrame, columns: list[str] = CORRELATION_COLUMNS, threshold: float = 0.9) -> DataFrame:
    spark = df.sparkSession
    r = correlation_matrix(df, columns)
    rows = []
    for i, a in enumerate(columns):
        for j in range(i + 1, len(columns)):
            v = None if np.isnan(r[i, j]) else float(r[i, j])
            hit = v is not None and abs(v) >= threshold
            rows.append((a, columns[j], v, hit, columns[j] if hit else None))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double, is_correlated boolean, drop_candidate string")


def correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Job: Pearson correlation of every pair of amount and v1..v28, flagging |r| >= 0.9."""
    return pair_correlations(read_table(spark, data_dir, "card_txns"), threshold=threshold)


def _pairs_sql() -> str:
    cols = CORRELATION_COLUMNS
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in cols)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
                f"OR stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 "
                f"THEN NULL ELSE corr({a}, {b}) END AS r FROM t"
            )
    return (
        f"WITH t AS (SELECT {clean} FROM card_txns), p AS (" + "\nUNION ALL ".join(parts) + ")\n"
        "SELECT col_a, col_b, r, coalesce(abs(r) >= 0.9, false) AS is_correlated, "
        "CASE WHEN abs(r) >= 0.9 THEN col_b END AS drop_candidate FROM p"
    )


# Pairwise correlations of amount and v1..v28 in plain SQL.
CORRELATED_PAIRS_SQL = _pairs_sql()


def collinear_drops(r: np.ndarray, columns: list[str], threshold: float = 0.9, protected: tuple[str, ...] = ("amount",)) -> list[bool]:
    """Drop a column correlated with any earlier one (dropped or not) unless protected;
    a protected column instead drops its unprotected earlier partners."""
    dropped = [False] * len(columns)
    for j, name in enumerate(columns):
        partners = [i for i in range(j) if not np.isnan(r[i, j]) and abs(r[i, j]) >= threshold]
        if not partners:
            continue
        if name in protected:
            for i in partners:
                if columns[i] not in protected:
                    dropped[i] = True
        else:
            dropped[j] = True
    return dropped


def drop_collinear(spark: SparkSession, data_dir: str, threshold: float = 0.9, protected: tuple[str, ...] = ("amount",)) -> DataFrame:
    """Job: which of amount and v1..v28 to drop for collinearity, sparing protected columns."""
    cols = CORRELATION_COLUMNS
    r = correlation_matrix(read_table(spark, data_dir, "card_txns"), cols)
    flags = collinear_drops(r, cols, threshold, protected)
    return spark.createDataFrame(list(zip(cols, flags)), "column_name string, dropped boolean")


def spearman_pairs(df: DataFrame, columns: list[str], threshold: float = 0.9) -> DataFrame:
    """Spearman rank correlation of each pair of ``columns``, over the rows in which both have a value.

    The result has one row a pair, whatever the size of the data.
    """
    sums = rank_sums(df.select(*[clean_double(F.col(c).cast("double")).alias(c) for c in columns]), columns)
    rho = {(r["a"], r["b"]): r["xy"] / math.sqrt(r["xx"] * r["yy"]) for r in sums.collect() if r["xx"] > 0 and r["yy"] > 0}
    found = [(columns[a], columns[b], rho.get((a, b))) for a, b in itertools.combinations(range(len(columns)), 2)]
    near = F.coalesce(F.abs("rho") >= threshold, F.lit(False))
    return df.sparkSession.createDataFrame(found, "col_a string, col_b string, rho double").select(
        "*", near.alias("is_correlated"), F.when(near, F.col("col_b")).alias("drop_candidate")
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: redundant features by rank correlation, which heavy-tailed amounts do not distort."""
    return spearman_pairs(read_table(spark, data_dir, "card_txns"), CORRELATION_COLUMNS)
