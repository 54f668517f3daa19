"""Drift between the current day and a baseline week, and its history.

Both windows are tagged on one frame (``side`` = 'baseline' or 'current')
and unpivoted to (side, feature, value), so every statistic below is a
grouped aggregate over that long table: counts by (feature, value or bin),
cumulative sums over range buckets, or moments.  No statistic needs a
window's rows in one place.

Windows use the transaction time span start + ``elapsed_seconds``; rows are
each transaction's latest copy by ``ingestion_timestamp``.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, V_COLUMNS, clean_double, elapsed_at, parse_as_of, ts_literal
from txnrisk.functions.stats import chi2_survival, kolmogorov_p_value
from txnrisk.operators.ordering import descending_cumulative, exact_percentiles
from txnrisk.session import cut_lineage, fresh_dir, job_dir
from txnrisk.sources.tables import latest_copy, read_table

NUMERIC_FEATURES = ["amount"] + V_COLUMNS
CATEGORY_FIELDS = ["transaction_type", "currency", "merchant_country"]
DAY = 86400.0
EPS_PSI = 1e-10


def window_rows(txns: DataFrame, as_of: str = DEFAULT_AS_OF, current_hours: float = 24,
                baseline: tuple[float, float] = (8 * DAY, DAY)) -> DataFrame:
    """Latest copy of each transaction in either window, tagged with ``side``.

    Only ids seen in the windows' time range are de-duplicated: the range
    filter reaches the Parquet scan, and the semi-join limits the
    latest-copy shuffle to those ids (other copies may lie outside the range).
    """
    end = elapsed_at(parse_as_of(as_of))
    lo, hi = end - baseline[0], end
    in_range = (F.col("elapsed_seconds") >= lo) & (F.col("elapsed_seconds") < hi)
    ids = txns.where(in_range).select("transaction_id").distinct()
    latest = latest_copy(txns.join(ids, "transaction_id", "left_semi")).where(in_range)
    e = F.col("elapsed_seconds")
    side = (
        F.when((e >= end - current_hours * 3600.0) & (e < end), "current")
        .when((e >= end - baseline[0]) & (e < end - baseline[1]), "baseline")
    )
    return latest.withColumn("side", side).where(F.col("side").isNotNull())


def compared_rows(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The two windows of the transaction table, checkpointed once for the statistics that follow."""
    return cut_lineage(window_rows(read_table(spark, data_dir, "card_txns"), as_of))


def long_values(rows: DataFrame, features: list[str] = NUMERIC_FEATURES, keep: list[str] | None = None) -> DataFrame:
    """(side, feature, value) for non-null, non-NaN values."""
    keep = keep or ["side"]
    items = F.array(*[F.struct(F.lit(f).alias("feature"), clean_double(f).alias("value")) for f in features])
    return rows.select(*keep, F.explode(items).alias("_p")).select(*keep, "_p.feature", "_p.value").where(
        F.col("value").isNotNull()
    )


def _feature_frame(spark: SparkSession, features: list[str], name: str = "feature") -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], f"{name} string, _ord int")


# ---------------------------------------------------------------- KS


def cdf_points(long: DataFrame) -> DataFrame:
    """Per (feature, distinct value): both sides' empirical CDFs at the value and the next larger value.

    One descending cumulative pass over (feature, value) counts gives, for
    each value x, the rows >= x per side; the CDF at x is 1 - (rows > x) / n.
    """
    pts = long.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "baseline").alias("nb"), F.count_if(F.col("side") == "current").alias("nc")
    )
    totals = pts.groupBy("feature").agg(F.sum("nb").alias("tot_b"), F.sum("nc").alias("tot_c"))
    cum = descending_cumulative(pts, ["feature"], "value", ["nb", "nc"], previous=True)
    fb = F.lit(1.0) - F.try_divide((F.col("cum_nb") - F.col("nb")).cast("double"), F.col("tot_b").cast("double"))
    fc = F.lit(1.0) - F.try_divide((F.col("cum_nc") - F.col("nc")).cast("double"), F.col("tot_c").cast("double"))
    return cum.join(F.broadcast(totals), "feature").select(
        "feature", "value", F.col("next_value"), "tot_b", "tot_c", fb.alias("fb"), fc.alias("fc")
    )


def ks_statistics(long: DataFrame, features: list[str] = NUMERIC_FEATURES, cdf: DataFrame | None = None) -> DataFrame:
    """Largest gap between the two empirical CDFs per feature, with n, m and the p-value."""
    cdf = cdf if cdf is not None else cdf_points(long)
    gaps = cdf.groupBy("feature").agg(
        F.max(F.abs(F.col("fb") - F.col("fc"))).alias("_d"), F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c"),
    )
    found = {r["feature"]: r for r in gaps.collect()}
    rows = []
    for i, f in enumerate(features):
        r = found.get(f)
        nb, nc = (int(r["tot_b"] or 0), int(r["tot_c"] or 0)) if r else (0, 0)
        ok = nb > 0 and nc > 0
        d = float(r["_d"]) if ok else None
        rows.append((f, i, d, kolmogorov_p_value(d, nb, nc) if ok else None, nb, nc))
    return long.sparkSession.createDataFrame(
        rows, "feature string, _ord int, ks_stat double, p_value double, tot_b long, tot_c long"
    )


def ks_drift(rows: DataFrame, alpha: float = 0.05) -> DataFrame:
    t = ks_statistics(long_values(rows))
    return t.orderBy("_ord").select("feature", "ks_stat", "p_value", (F.col("p_value") < alpha).alias("drift"))


def drift_ks(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: two-sample KS test per feature, current day against the baseline week."""
    return ks_drift(compared_rows(spark, data_dir, as_of))


# ---------------------------------------------------------------- chi-square


def category_counts(rows: DataFrame, fields: list[str]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    long = rows.select("side", F.explode(items).alias("_p")).select("side", "_p.field", "_p.value").where(
        F.col("value").isNotNull()
    )
    return long.groupBy("field", "value").agg(
        F.count_if(F.col("side") == "baseline").alias("b"), F.count_if(F.col("side") == "current").alias("c")
    )


def chi_square_table(rows: DataFrame, fields: list[str] = CATEGORY_FIELDS, alpha: float = 0.05) -> DataFrame:
    """Goodness of fit of current category counts to baseline shares, per field."""
    counts = category_counts(rows, fields)
    nb = F.sum("b").over(Window.partitionBy("field"))
    seen = F.col("b") > 0
    per = counts.withColumn("tot_b", nb).groupBy("field").agg(
        F.count_if(seen).alias("categories"),
        F.sum(F.when(~seen, F.col("c"))).alias("unseen"),
        F.sum(F.when(seen, F.col("c"))).alias("n_seen"),
        F.first("tot_b").alias("tot_b"),
    )
    terms = counts.join(per.select("field", "n_seen", "tot_b"), "field").where(seen).select(
        "field", (F.col("n_seen") * F.col("b") / F.col("tot_b")).alias("E"), "c"
    )
    chi = terms.groupBy("field").agg(F.sum(F.pow(F.col("c") - F.col("E"), 2) / F.col("E")).alias("_chi2"))
    stats = {r["field"]: r for r in per.join(chi, "field", "left").collect()}
    out = []
    for i, f in enumerate(fields):
        r = stats.get(f)
        k = int(r["categories"] or 0) if r else 0
        n_seen = int(r["n_seen"] or 0) if r else 0
        ok = k >= 2 and n_seen > 0
        chi2 = float(r["_chi2"]) if ok else None
        p = chi2_survival(chi2, k - 1) if ok else None
        out.append((f, i, k, int(r["unseen"] or 0) if r else 0, chi2, p, int(r["tot_b"] or 0) if r else 0, n_seen,
                    None if p is None else p < alpha))
    return counts.sparkSession.createDataFrame(
        out, "field string, _ord int, categories int, unseen bigint, chi2 double, p_value double, tot_b bigint, "
             "n_seen bigint, drift boolean"
    )


def drift_chi_square(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: chi-square test of categorical fields, current day against the baseline week."""
    t = chi_square_table(compared_rows(spark, data_dir, as_of))
    return t.orderBy("_ord").select("field", "categories", "unseen", "chi2", "p_value", "drift")


# ---------------------------------------------------------------- PSI


def psi_table(long: DataFrame, group: list[str], features: list[str] | None = None, bins: int = 10,
              base_side: str = "baseline", other: str = "current") -> DataFrame:
    """PSI per (group..., feature) over ``bins`` equal-width bins of the pooled range.

    ``long`` holds (group..., side, feature, value).  The pooled range is a
    small table (one row per group and feature); each value's bin is column
    arithmetic after joining it.
    """
    keys = [*group, "feature"]
    ranges = long.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) * (F.lit(float(bins)) / width)), F.lit(bins - 1))
    )
    counts = long.join(F.broadcast(ranges), keys).groupBy(*keys, b.alias("_bin")).agg(
        F.count_if(F.col("side") == base_side).alias("nb"), F.count_if(F.col("side") == other).alias("nc")
    )
    w = Window.partitionBy(*keys)
    shares = counts.select(
        *keys, "_bin",
        (F.col("nb") / F.sum("nb").over(w) + F.lit(EPS_PSI)).alias("b"),
        (F.col("nc") / F.sum("nc").over(w) + F.lit(EPS_PSI)).alias("c"),
        F.sum("nb").over(w).alias("tot_b"), F.sum("nc").over(w).alias("tot_c"),
    )
    return shares.groupBy(*keys).agg(
        F.when((F.first("tot_b") > 0) & (F.first("tot_c") > 0), F.sum((F.col("c") - F.col("b")) * F.log(F.col("c") / F.col("b")))).alias("psi")
    )


def psi_drift(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    psi = psi_table(long_values(rows), [])
    t = _feature_frame(spark, NUMERIC_FEATURES).join(psi, "feature", "left")
    return t.orderBy("_ord").select(
        "feature", "psi", (F.col("psi") > 0.5).alias("alert"), (F.col("psi") > 0.7).alias("critical")
    )


def drift_psi(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: PSI per feature, current day against the baseline week."""
    return psi_drift(compared_rows(spark, data_dir, as_of))


# ---------------------------------------------------------------- target and concept drift


def target_drift_table(rows: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Two-bin PSI of the fraud rate (exact zeros -> 1e-4) and its percentage change."""
    labelled = rows.where(F.col("is_fraud").isNotNull())
    r = labelled.agg(
        F.avg(F.when(F.col("side") == "baseline", F.col("is_fraud").cast("double"))).alias("baseline_rate"),
        F.avg(F.when(F.col("side") == "current", F.col("is_fraud").cast("double"))).alias("current_rate"),
    )

    def fix(x: Column) -> Column:
        return F.when(x == 0, F.lit(1e-4)).otherwise(x)

    rb, rc = F.col("baseline_rate"), F.col("current_rate")
    b1, c1, b0, c0 = fix(rb), fix(rc), fix(F.lit(1.0) - rb), fix(F.lit(1.0) - rc)
    psi = (c1 - b1) * F.log(c1 / b1) + (c0 - b0) * F.log(c0 / b0)
    both = rb.isNotNull() & rc.isNotNull()
    psi = F.when(both, psi)
    pct = F.when(both, F.when(rb == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (rc - rb) / F.abs(rb)))
    return r.select(
        F.when(both, rb).alias("baseline_rate"), F.when(both, rc).alias("current_rate"),
        psi.alias("psi"), (psi > threshold).alias("drift"), pct.alias("pct_change"),
    )


def drift_target(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: fraud-rate drift between the baseline week and the current day."""
    return target_drift_table(compared_rows(spark, data_dir, as_of))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; null when either deviation is 0 (no division error)."""
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_pop(xx, yy), F.stddev_pop(xx) * F.stddev_pop(yy))


CONCEPT_FEATURES = ["amount", "v1", "v2", "v3"]


def concept_drift_table(rows: DataFrame, features: list[str] = CONCEPT_FEATURES, threshold: float = 0.2) -> DataFrame:
    """Change of each feature's correlation with the label between the two sides."""
    y = F.col("is_fraud").cast("double")
    aggs = []
    for f in features:
        for side in ("baseline", "current"):
            on = F.col("side") == side
            aggs.append(pearson(F.when(on, clean_double(f)), F.when(on, y)).alias(f"{f}__{side}"))
    wide = rows.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("_ord"), F.col(f"{f}__baseline").alias("r_baseline"),
                 F.col(f"{f}__current").alias("r_current"))
        for i, f in enumerate(features)
    ])
    long = wide.select(F.inline(items)).withColumn("change", F.abs(F.col("r_current") - F.col("r_baseline")))
    every = Window.partitionBy()
    return long.select(
        "feature", "_ord", "r_baseline", "r_current", "change",
        F.coalesce(F.max(F.col("change") > threshold).over(every), F.lit(False)).alias("drift"),
        (F.sum(F.coalesce("change", F.lit(0.0))).over(every) / F.lit(float(len(features)))).alias("score"),
    )


def drift_concept(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: change of feature-label correlations between the baseline week and the current day."""
    t = concept_drift_table(compared_rows(spark, data_dir, as_of))
    return t.orderBy("_ord").drop("_ord")


# ---------------------------------------------------------------- dataset drift


def wasserstein_table(long: DataFrame, cdf: DataFrame | None = None) -> DataFrame:
    """W1 distance between the two sides per feature, divided by the baseline population deviation.

    W1 = sum over distinct values x of |F_b(x) - F_c(x)| times the gap to the next larger value.
    """
    cdf = cdf if cdf is not None else cdf_points(long)
    spread = long.groupBy("feature").agg(F.stddev_pop(F.when(F.col("side") == "baseline", F.col("value"))).alias("sb"))
    gap = F.abs(F.col("fb") - F.col("fc")) * (F.col("next_value") - F.col("value"))
    w1 = cdf.groupBy("feature").agg(
        F.sum(F.coalesce(gap, F.lit(0.0))).alias("_w1"), F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c")
    )
    return w1.join(spread, "feature", "left").select(
        "feature", "tot_b", "tot_c",
        F.when((F.col("tot_b") > 0) & (F.col("tot_c") > 0), F.try_divide(F.col("_w1"), F.col("sb"))).alias("distance"),
    )


def js_table(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Jensen-Shannon distance (base 2) between baseline and current category shares."""
    counts = category_counts(rows, fields)
    w = Window.partitionBy("field")
    p = F.col("c") / F.sum("c").over(w)
    q = F.col("b") / F.sum("b").over(w)
    shares = counts.select("field", p.alias("p"), q.alias("q"), F.sum("b").over(w).alias("tot_b"), F.sum("c").over(w).alias("tot_c"))
    m = (F.col("p") + F.col("q")) / 2

    def kl(a: Column) -> Column:
        return F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))

    return shares.groupBy("field").agg(
        F.first("tot_b").alias("tot_b"), F.first("tot_c").alias("tot_c"),
        F.when((F.first("tot_b") > 0) & (F.first("tot_c") > 0), F.sqrt(F.greatest(F.sum(kl(F.col("p")) / 2 + kl(F.col("q")) / 2), F.lit(0.0)))).alias("distance"),
    )


def dataset_drift_table(rows: DataFrame, numeric: list[str] = NUMERIC_FEATURES,
                        categorical: list[str] = ("transaction_type", "currency"),
                        small_baseline: int = 1000, alpha: float = 0.05, distance_limit: float = 0.1,
                        share_limit: float = 0.5) -> DataFrame:
    """Per column: a test p-value (small baseline) or a distance (large baseline), and the verdict.

    Baselines of at most ``small_baseline`` values use the KS or chi-square
    test at ``alpha``; larger ones the normalised Wasserstein-1 distance or
    the Jensen-Shannon distance at ``distance_limit``, because p-values flag
    almost every column once samples are large.
    """
    categorical = list(categorical)
    long = long_values(rows, numeric)
    cdf = cdf_points(long).cache()
    ks = ks_statistics(long, numeric, cdf).select(F.col("feature").alias("column_name"), "_ord", "p_value", F.col("tot_b").alias("nb"))
    ws = wasserstein_table(long, cdf).select(F.col("feature").alias("column_name"), "distance")
    num = ks.join(ws, "column_name", "left").select(
        "column_name", "_ord",
        F.when(F.col("nb") <= small_baseline, F.col("p_value")).otherwise(F.col("distance")).alias("statistic"),
        F.when(F.col("nb") <= small_baseline, F.col("p_value") < alpha).otherwise(F.col("distance") >= distance_limit).alias("drift"),
    )
    chi = chi_square_table(rows, categorical, alpha).select(F.col("field").alias("column_name"), (F.col("_ord") + len(numeric)).alias("_ord"), "p_value", "tot_b")
    js = js_table(rows, categorical).select(F.col("field").alias("column_name"), "distance")
    cat = chi.join(js, "column_name", "left").select(
        "column_name", "_ord",
        F.when(F.coalesce(F.col("tot_b"), F.lit(0)) <= small_baseline, F.col("p_value")).otherwise(F.col("distance")).alias("statistic"),
        F.when(F.coalesce(F.col("tot_b"), F.lit(0)) <= small_baseline, F.col("p_value") < alpha).otherwise(F.col("distance") >= distance_limit).alias("drift"),
    )
    cols = num.unionByName(cat).withColumn("drift", F.coalesce("drift", F.lit(False)))
    summary = cols.agg(F.avg(F.col("drift").cast("double")).alias("statistic")).select(
        F.lit("*").alias("column_name"), F.lit(10_000).alias("_ord"), "statistic", (F.col("statistic") >= share_limit).alias("drift")
    )
    return cols.unionByName(summary)


def drift_dataset(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Job: per-column drift tests with a dataset verdict; the pass/fail suite is written out."""
    table = dataset_drift_table(compared_rows(spark, data_dir, as_of)).cache()
    result = table.orderBy("_ord").select("column_name", "statistic", "drift")
    columns = table.where(F.col("column_name") != "*")
    drifted = columns.agg(F.count_if("drift").alias("n"), F.count(F.lit(1)).alias("k")).first()
    share = drifted["n"] / drifted["k"] if drifted["k"] else 0.0
    suite = columns.select(
        F.concat(F.lit("column_drift:"), F.col("column_name")).alias("test"), (~F.col("drift")).alias("passed")
    ).unionByName(spark.createDataFrame(
        [("drifted_share", share < 0.5), ("drifted_count", drifted["n"] < max(1, math.ceil(0.5 * drifted["k"])))],
        "test string, passed boolean",
    ))
    suite.withColumn("as_of", F.lit(str(as_of))).write.mode("append").parquet(out_dir or job_dir(spark, "drift_test_suite"))
    return result


def column_summary(rows: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Rows, nulls, moments, extremes and exact quartiles per (side, feature)."""
    spark = rows.sparkSession
    items = F.array(*[F.struct(F.lit(f).alias("feature"), clean_double(f).alias("value")) for f in features])
    long_all = rows.select("side", F.explode(items).alias("_p")).select("side", "_p.feature", "_p.value")
    stats = long_all.groupBy("side", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_percentiles(long_all.where(F.col("value").isNotNull()), "value", [0.25, 0.5, 0.75], by=["side", "feature"])
    wide_q = q.groupBy("side", "feature").agg(
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(name) for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    grid = spark.createDataFrame(
        [(s, f, i) for s in ("baseline", "current") for i, f in enumerate(features)], "side string, feature string, _ord int"
    )
    return grid.join(stats, ["side", "feature"], "left").join(wide_q, ["side", "feature"], "left").select(
        "side", "feature", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def drift_column_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: summary statistics of each feature for both windows, side by side."""
    return column_summary(compared_rows(spark, data_dir, as_of))


def zscore_flags(rows: DataFrame, threshold: float = 3.0, eps: float = 1e-10) -> DataFrame:
    """Current-day amounts more than ``threshold`` population deviations from the day's mean."""
    cur = rows.where(F.col("side") == "current").select("transaction_id", clean_double("amount").alias("amount")).where(
        F.col("amount").isNotNull()
    )
    m = cur.agg(F.avg("amount").alias("m"), F.stddev_pop("amount").alias("s")).first()
    if m["m"] is None:
        return cur.select("transaction_id", "amount", F.lit(None).cast("double").alias("z"), F.lit(None).cast("boolean").alias("is_anomaly"))
    z = (F.col("amount") - F.lit(m["m"])) / (F.lit(m["s"]) + F.lit(eps))
    return cur.select("transaction_id", "amount", z.alias("z"), (F.abs(z) > threshold).alias("is_anomaly"))


def zscore_anomalies(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: flag current-day amounts far from the day's mean."""
    return zscore_flags(compared_rows(spark, data_dir, as_of))


# ---------------------------------------------------------------- sliding windows


def sliding_windows(txns: DataFrame, as_of: str = DEFAULT_AS_OF, window_hours: int = 24, step_hours: int = 6,
                    period_hours: int = 168, features: list[str] = NUMERIC_FEATURES, limit: float = 0.1) -> DataFrame:
    """Feature drift of each 24-hour window (6-hour steps over a week) against one baseline week.

    The steps cut the week into panes.  The extremes of every pane and of the baseline
    give each window's ten bins; all windows' bin edges together cut a feature's axis into
    cells.  Each row is then counted once, in its pane's cell, and a window's bins are sums of cells.
    What reaches the driver is bounded by the numbers of panes, features and edges.
    """
    end = elapsed_at(parse_as_of(as_of))
    start, step = end - period_hours * 3600.0, step_hours * 3600.0
    across, panes = window_hours // step_hours, period_hours // step_hours
    if window_hours % step_hours or period_hours % step_hours:
        raise ValueError("windows and period must consist of whole steps")
    e = F.col("elapsed_seconds")
    in_range = (e >= end - 2 * period_hours * 3600.0) & (e < end)
    ids = txns.where(in_range).select("transaction_id").distinct()
    pane = F.when(e < start, -1).otherwise(F.floor((e - start) / step)).cast("int").alias("pane")
    rows = cut_lineage(latest_copy(txns.join(ids, "transaction_id", "left_semi")).where(in_range).select(pane, *[clean_double(c).alias(c) for c in features]))
    extremes = {r["pane"]: r for r in rows.groupBy("pane").agg(F.count("*").alias("rows"), *[f(c).alias(f"{f.__name__}_{c}") for c in features for f in (F.min, F.max)]).collect()}
    windows = [i for i in range(panes - across + 1) if any(p in extremes for p in range(i, i + across))]

    edges: dict[tuple[int, str], np.ndarray] = {}
    for i in windows:
        seen = [extremes[p] for p in (-1, *range(i, i + across)) if p in extremes]
        for c in features:
            if known := [r for r in seen if r[f"min_{c}"] is not None]:
                low, high = min(r[f"min_{c}"] for r in known), max(r[f"max_{c}"] for r in known)
                edges[i, c] = low + (high - low) * np.arange(1, 10) / 10 if high > low else np.full(9, np.inf)
    cuts = {c: np.unique([x for (_, name), found in edges.items() if name == c for x in found if np.isfinite(x)]) for c in features}
    cells = {c: np.zeros((panes + 1, len(cuts[c]) + 1)) for c in features}  # the baseline is the last pane, -1
    cutter = Bucketizer(splitsArray=[[-np.inf, *map(float, cuts[c]), np.inf] for c in features if len(cuts[c])],
                        inputCols=[c for c in features if len(cuts[c])], outputCols=[f"_cell_{c}" for c in features if len(cuts[c])], handleInvalid="keep")
    placed = cutter.transform(rows) if cutter.getInputCols() else rows
    cell = lambda c: F.when(F.col(c).isNotNull(), F.col(f"_cell_{c}") if len(cuts[c]) else F.lit(0.0)).cast("int")
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), cell(c).alias("cell")) for c in features])).alias("_v")
    for r in placed.select("pane", items).select("pane", "_v.*").where("cell is not null").groupBy("pane", "feature", "cell").count().collect():
        cells[r["feature"]][r["pane"], r["cell"]] = r["count"]

    def stability(i: int, c: str) -> float:
        if (i, c) not in edges:
            return 0.0
        bins = np.searchsorted(edges[i, c], np.concatenate([[-np.inf], cuts[c]]), "right")
        now, before = (np.bincount(bins, n, minlength=10) for n in (cells[c][i : i + across].sum(axis=0), cells[c][-1]))
        if not now.sum() or not before.sum():
            return 0.0
        now, before = now / now.sum() + EPS_PSI, before / before.sum() + EPS_PSI
        return float(((now - before) * np.log(now / before)).sum())

    out = []
    for i in windows:
        drifted = sum(stability(i, c) >= limit for c in features)
        begin = parse_as_of(as_of) - dt.timedelta(hours=period_hours - i * step_hours)
        out.append((begin, sum(extremes[p]["rows"] for p in range(i, i + across) if p in extremes), drifted, drifted / len(features), drifted / len(features) >= 0.5))
    return txns.sparkSession.createDataFrame(out, "window_start timestamp, rows long, drifted_features int, drifted_share double, drift boolean")


def sliding_drift(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Job: sliding-window drift over the last week; a dated JSON report is written."""
    result = sliding_windows(read_table(spark, data_dir, "card_txns"), as_of).cache()
    stamp = parse_as_of(as_of).strftime("%Y%m%d")
    result.coalesce(1).write.json(fresh_dir((out_dir or job_dir(spark, "sliding_drift_reports")) + f"/{stamp}"))
    return result


# ---------------------------------------------------------------- history


def drift_history_trend(drift: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 168) -> DataFrame:
    """Per drift type over the last ``hours``: detection rate, mean/max score, direction, magnitude, severity."""
    end = parse_as_of(as_of)
    rows = drift.where(
        (F.col("measured_at") >= ts_literal(end - dt.timedelta(hours=hours))) & (F.col("measured_at") < ts_literal(end))
        & (((F.col("metric_type") == "data_drift") & (F.col("metric_name") == "drifted_share"))
           | F.col("metric_type").isin("target_drift", "concept_drift"))
    )
    others = [c for c in drift.columns if c != "id"]
    unique = rows.groupBy(*others).agg(F.min("id").alias("id"))
    order = F.struct("measured_at", "id")
    t = unique.groupBy("metric_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("threshold_exceeded").cast("double")).alias("detection_rate"),
        F.avg("metric_value").alias("mean_score"),
        F.max("metric_value").alias("max_score"),
        F.min_by("metric_value", order).alias("_first"),
        F.max_by("metric_value", order).alias("_last"),
    )
    magnitude = F.abs(F.col("_last") - F.col("_first")) / (F.col("_first") + F.lit(1e-10))
    return t.select(
        "metric_type", "runs", "detection_rate", "mean_score", "max_score",
        F.when(F.col("_last") > F.col("_first"), "increasing").when(F.col("_last") < F.col("_first"), "decreasing")
        .otherwise("stable").alias("direction"),
        magnitude.alias("magnitude"),
        F.when((magnitude > 0.5) | (F.col("detection_rate") > 0.5), "HIGH")
        .when((magnitude > 0.2) | (F.col("detection_rate") > 0.3), "MEDIUM").otherwise("LOW").alias("severity"),
    )


def drift_trend(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = 168) -> DataFrame:
    """Job: drift history summary per drift type over the last week."""
    return drift_history_trend(read_table(spark, data_dir, "drift_metrics"), as_of, hours)


DRIFT_TREND_SQL = """
WITH h AS (
  SELECT min(id) AS id, metric_type, metric_name, metric_value, threshold, threshold_exceeded, severity, feature_name,
         details, measured_at
  FROM drift_metrics
  WHERE measured_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 168 HOUR
    AND measured_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    AND ((metric_type = 'data_drift' AND metric_name = 'drifted_share') OR metric_type IN ('target_drift', 'concept_drift'))
  GROUP BY ALL
), t AS (
  SELECT metric_type, count(*) AS runs, avg(CAST(threshold_exceeded AS DOUBLE)) AS detection_rate,
         avg(metric_value) AS mean_score, max(metric_value) AS max_score,
         arg_min(metric_value, (measured_at, id)) AS f, arg_max(metric_value, (measured_at, id)) AS l
  FROM h GROUP BY 1
)
SELECT metric_type, runs, detection_rate, mean_score, max_score,
  CASE WHEN l > f THEN 'increasing' WHEN l < f THEN 'decreasing' ELSE 'stable' END AS direction,
  abs(l - f) / (f + 1e-10) AS magnitude,
  CASE WHEN abs(l - f) / (f + 1e-10) > 0.5 OR detection_rate > 0.5 THEN 'HIGH'
       WHEN abs(l - f) / (f + 1e-10) > 0.2 OR detection_rate > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM t
"""


def report_json(rows: list[dict]) -> str:
    return json.dumps(rows, default=str, sort_keys=True)
