"""Per-entity and table-wide summaries of transactions and logs.

All of these are one ``groupBy().agg()`` (or a grouping-sets aggregate), so
Spark combines partial aggregates map-side before the shuffle: a merchant
holding a tenth of all rows costs one partial row per input partition, not a
hot reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import (
    DEFAULT_AS_OF,
    clean_double,
    elapsed_at,
    parse_as_of,
    ts_literal,
)
from txnrisk.sources.tables import read_table


def _amount_summary(txns: DataFrame, keys: list[str], prefix: str, count_name: str, with_total: bool,
                    with_min: bool = True) -> DataFrame:
    amt = clean_double("amount")
    aggs = [
        F.count(amt).alias(count_name),
        F.coalesce(F.avg(amt), F.lit(0.0)).alias(f"{prefix}_avg_amount"),
        F.coalesce(F.stddev_samp(amt), F.lit(0.0)).alias(f"{prefix}_std_amount"),
    ]
    if with_min:
        aggs.append(F.coalesce(F.min(amt), F.lit(0.0)).alias(f"{prefix}_min_amount"))
    aggs.append(F.coalesce(F.max(amt), F.lit(0.0)).alias(f"{prefix}_max_amount"))
    if with_total:
        aggs.append(F.coalesce(F.sum(amt), F.lit(0.0)).alias(f"{prefix}_total_amount"))
    present = None
    for k in keys:
        cond = F.col(k).isNotNull()
        present = cond if present is None else present & cond
    return txns.where(present).groupBy(*keys).agg(*aggs)


def customer_amounts(txns: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, max and total of amounts per customer."""
    return _amount_summary(txns, ["customer_id"], "customer", "customer_total_transactions", True)


def merchant_amounts(txns: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of amounts per merchant."""
    return _amount_summary(txns, ["merchant_id"], "merchant", "merchant_total_transactions", False)


def pair_amounts(txns: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and max of amounts per customer-merchant pair."""
    return _amount_summary(
        txns, ["customer_id", "merchant_id"], "pair", "pair_transactions", False, with_min=False
    )


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: amount statistics per customer over the whole transaction table."""
    return customer_amounts(read_table(spark, data_dir, "card_txns"))


def merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: amount statistics per merchant over the whole transaction table."""
    return merchant_amounts(read_table(spark, data_dir, "card_txns"))


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: amount statistics per customer-merchant pair."""
    return pair_amounts(read_table(spark, data_dir, "card_txns"))


def _stats_sql(key_list: str, prefix: str, count_name: str, with_min: bool, with_total: bool) -> str:
    amt = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
    cols = [
        f"count({amt}) AS {count_name}",
        f"coalesce(avg({amt}), 0.0) AS {prefix}_avg_amount",
        f"coalesce(stddev_samp({amt}), 0.0) AS {prefix}_std_amount",
    ]
    if with_min:
        cols.append(f"coalesce(min({amt}), 0.0) AS {prefix}_min_amount")
    cols.append(f"coalesce(max({amt}), 0.0) AS {prefix}_max_amount")
    if with_total:
        cols.append(f"coalesce(sum({amt}), 0.0) AS {prefix}_total_amount")
    where = " AND ".join(f"{k.strip()} IS NOT NULL" for k in key_list.split(","))
    return f"SELECT {key_list}, {', '.join(cols)} FROM card_txns WHERE {where} GROUP BY {key_list}"


# Per-entity amount statistics in plain SQL.
CUSTOMER_STATS_SQL = _stats_sql("customer_id", "customer", "customer_total_transactions", True, True)
MERCHANT_STATS_SQL = _stats_sql("merchant_id", "merchant", "merchant_total_transactions", True, False)
PAIR_STATS_SQL = _stats_sql("customer_id, merchant_id", "pair", "pair_transactions", False, False)


def table_summary(txns: DataFrame) -> DataFrame:
    """Total rows, frauds, fraud rate (4 places) and mean amount (2 places)."""
    amt = clean_double("amount")
    total = F.count(F.lit(1))
    frauds = F.count_if(F.col("is_fraud") == 1)
    return txns.agg(
        total.alias("total"),
        frauds.alias("frauds"),
        F.round(F.coalesce(F.try_divide(frauds.cast("double"), total.cast("double")), F.lit(0.0)), 4).alias("fraud_rate"),
        F.round(F.coalesce(F.avg(amt), F.lit(0.0)), 2).alias("avg_amount"),
    )


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: one-row summary of the transaction table."""
    return table_summary(read_table(spark, data_dir, "card_txns"))


TRANSACTION_STATS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       round(coalesce(CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / nullif(count(*), 0), 0.0), 4) AS fraud_rate,
       round(coalesce(avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0), 2) AS avg_amount
FROM card_txns
"""


def recent_fraud_summary(txns: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Transactions, frauds, rate, mean and largest fraud amount in the last ``hours``.

    Transaction time is the span start plus ``elapsed_seconds``; the window is
    a range filter on that column, so it is pushed into the Parquet scan.
    """
    end = elapsed_at(parse_as_of(as_of))
    start = end - hours * 3600.0
    window = txns.where((F.col("elapsed_seconds") >= start) & (F.col("elapsed_seconds") < end))
    is_fraud = F.col("is_fraud") == 1
    amt = clean_double("amount")
    n = F.count(F.lit(1))
    frauds = F.count_if(is_fraud)
    return window.agg(
        n.alias("transactions"),
        frauds.alias("frauds"),
        F.coalesce(F.try_divide(frauds.cast("double"), n.cast("double")), F.lit(0.0)).alias("fraud_rate"),
        F.coalesce(F.avg(F.when(is_fraud, amt)), F.lit(0.0)).alias("avg_fraud_amount"),
        F.coalesce(F.max(F.when(is_fraud, amt)), F.lit(0.0)).alias("max_fraud_amount"),
    )


def fraud_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Job: fraud summary of the last ``hours`` before ``as_of``."""
    return recent_fraud_summary(read_table(spark, data_dir, "card_txns"), as_of, hours)


FRAUD_STATS_SQL = """
WITH w AS (
  SELECT is_fraud, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM card_txns
  WHERE elapsed_seconds >= epoch(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00') - 86400
    AND elapsed_seconds < epoch(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00')
)
SELECT count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       coalesce(CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / nullif(count(*), 0), 0.0) AS fraud_rate,
       coalesce(avg(amount) FILTER (WHERE is_fraud = 1), 0.0) AS avg_fraud_amount,
       coalesce(max(amount) FILTER (WHERE is_fraud = 1), 0.0) AS max_fraud_amount
FROM w
"""


def label_balance(txns: DataFrame) -> DataFrame:
    """Rows per label, balanced weight n / (2 max(rows, 1)) and the negative/positive ratio.

    The per-label counts are a handful of rows, so the table-wide totals are
    taken with a window over that small result rather than a second scan.
    """
    counts = txns.where(F.col("is_fraud").isNotNull()).groupBy(F.col("is_fraud").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    neg = F.sum(F.when(F.col("label") == 0, F.col("rows"))).over(everything)
    pos = F.sum(F.when(F.col("label") == 1, F.col("rows"))).over(everything)
    return counts.select(
        "label",
        "rows",
        (n.cast("double") / (F.lit(2.0) * F.greatest(F.col("rows"), F.lit(1)))).alias("weight"),
        F.try_divide(F.coalesce(neg, F.lit(0)).cast("double"), pos.cast("double")).alias("neg_pos_ratio"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: class counts and balanced class weights of the labelled transactions."""
    return label_balance(read_table(spark, data_dir, "card_txns"))


CLASS_BALANCE_SQL = """
WITH c AS (SELECT is_fraud AS label, count(*) AS rows FROM card_txns WHERE is_fraud IS NOT NULL GROUP BY 1)
SELECT label, rows,
       CAST(sum(rows) OVER () AS DOUBLE) / (2.0 * greatest(rows, 1)) AS weight,
       CAST(coalesce(sum(rows) FILTER (WHERE label = 0) OVER (), 0) AS DOUBLE)
         / nullif(sum(rows) FILTER (WHERE label = 1) OVER (), 0) AS neg_pos_ratio
FROM c
"""


def audit_counts(audit: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Audit entries in [as_of - days, as_of): in total, per action and per UTC day.

    One grouping-sets aggregate: a single scan feeds all three groupings.
    """
    end = parse_as_of(as_of)
    start = end - dt.timedelta(days=days)
    rows = audit.where((F.col("logged_at") >= ts_literal(start)) & (F.col("logged_at") < ts_literal(end)))
    rows = rows.select("action", F.to_date("logged_at").alias("day"))
    return rows.groupingSets([[], ["action"], ["day"]], "action", "day").agg(
        F.when(F.grouping("action") == 0, "action")
        .when(F.grouping("day") == 0, "day")
        .otherwise("total")
        .alias("grouping"),
        F.count(F.lit(1)).alias("entries"),
    ).select("grouping", "action", "day", "entries")


def audit_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Job: audit-log activity over the last ``days``."""
    return audit_counts(read_table(spark, data_dir, "audit_logs"), as_of, days)


AUDIT_SUMMARY_SQL = """
WITH w AS (
  SELECT action, CAST(timezone('UTC', logged_at) AS DATE) AS day FROM audit_logs
  WHERE logged_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 30 DAY
    AND logged_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
)
SELECT 'total' AS grouping, CAST(NULL AS VARCHAR) AS action, CAST(NULL AS DATE) AS day, count(*) AS entries FROM w HAVING count(*) > 0
UNION ALL SELECT 'action', action, NULL, count(*) FROM w GROUP BY action
UNION ALL SELECT 'day', NULL, day, count(*) FROM w GROUP BY day
"""


def amount_bins(txns: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of amounts between the smallest and largest amount.

    The range is a one-row fitted parameter; every row then maps to its bin
    with column arithmetic, and the count is a partial aggregate.  Empty bins
    come from a generated range of ``bins`` rows joined to the counts.
    """
    amt = clean_double("amount")
    values = txns.select(amt.alias("amount")).where(F.col("amount").isNotNull())
    bounds = values.agg(F.min("amount").alias("lo"), F.max("amount").alias("hi")).first()
    spark = txns.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, rows bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        n = values.count()
        return spark.createDataFrame([(0, lo, hi, n)], "bin int, bin_low double, bin_high double, rows bigint")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("amount") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_high"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
    )


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Job: 100-bin equal-width histogram of transaction amounts."""
    return amount_bins(read_table(spark, data_dir, "card_txns"), bins)


AMOUNT_HISTOGRAM_SQL = """
WITH v AS (SELECT amount FROM card_txns WHERE amount IS NOT NULL AND NOT isnan(amount)),
b AS (SELECT min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 100.0 AS width FROM v),
c AS (SELECT CAST(least(floor((amount - lo) / width), 99) AS INTEGER) AS bin, count(*) AS rows FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * width AS bin_low, lo + (g.bin + 1) * width AS bin_high,
       coalesce(c.rows, 0) AS rows
FROM range(100) AS g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""

# Cumulative confidence buckets of the serving metrics, upper bounds in order.
CONFIDENCE_BUCKETS = [0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95, 0.98, 0.99, 1.0]


def serving_kpis(predictions: DataFrame) -> DataFrame:
    """Counters behind the serving dashboards, as rows.

    One pass computes, per model version, the counts per label, the high-score
    count and every cumulative confidence bucket as conditional counts; the
    wide row is then unpivoted.  No row-level explode is needed.
    """
    by_label = predictions.groupBy("model_version", F.col("prediction").alias("label")).agg(
        F.count(F.lit(1)).alias("value")
    )
    bucket_aggs = [
        F.count_if(F.col("confidence").isNotNull() & (F.col("confidence") <= F.lit(le))).alias(f"le_{i}")
        for i, le in enumerate(CONFIDENCE_BUCKETS)
    ]
    per_version = predictions.groupBy("model_version").agg(
        F.count_if(F.col("probability") > F.lit(0.8)).alias("high"), *bucket_aggs
    )
    label_rows = by_label.select(
        F.lit("predictions").alias("metric"), "model_version", F.col("label").cast("int"),
        F.lit(None).cast("double").alias("le"), F.col("value").cast("long"),
    )
    high_rows = per_version.select(
        F.lit("high_score").alias("metric"), "model_version", F.lit(None).cast("int").alias("label"),
        F.lit(None).cast("double").alias("le"), F.col("high").cast("long").alias("value"),
    )
    stacked = F.inline(
        F.array(*[
            F.struct(F.lit(le).cast("double").alias("le"), F.col(f"le_{i}").cast("long").alias("value"))
            for i, le in enumerate(CONFIDENCE_BUCKETS)
        ])
    )
    bucket_rows = per_version.select("model_version", stacked).select(
        F.lit("confidence_le").alias("metric"), "model_version", F.lit(None).cast("int").alias("label"),
        "le", "value",
    )
    return label_rows.unionByName(high_rows).unionByName(bucket_rows)


def scoring_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: serving counters from the prediction log."""
    return serving_kpis(read_table(spark, data_dir, "predictions"))


SCORING_KPIS_SQL = """
SELECT 'predictions' AS metric, model_version, prediction AS label, CAST(NULL AS DOUBLE) AS le, count(*) AS value
FROM predictions GROUP BY model_version, prediction
UNION ALL
SELECT 'high_score', model_version, NULL, NULL, count(*) FILTER (WHERE probability > 0.8) FROM predictions GROUP BY model_version
UNION ALL
SELECT 'confidence_le', model_version, NULL, b.le, count(*) FILTER (WHERE confidence IS NOT NULL AND confidence <= b.le)
FROM predictions CROSS JOIN (VALUES (0.5), (0.6), (0.7), (0.8), (0.85), (0.9), (0.95), (0.98), (0.99), (1.0)) AS b(le)
GROUP BY model_version, b.le
"""


def merchant_amount_quantiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of amounts per merchant, with an exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / ``accuracy``; the summaries combine map-side,
    so the merchant holding a tenth of the rows is summarised in parallel.
    """
    amt = clean_double("amount")
    q = F.percentile_approx(amt, [0.5, 0.95, 0.99], accuracy)
    return (
        txns.where(F.col("merchant_id").isNotNull() & amt.isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(amt).alias("n"), q.alias("q"))
        .select(
            "merchant_id", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: approximate per-merchant amount quantiles with a bounded rank error."""
    return merchant_amount_quantiles(read_table(spark, data_dir, "card_txns"))


def column_distinct_profile(txns: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: rows, nulls (NaN counts as null) and a sketch-based distinct estimate.

    Every column is profiled in one aggregate over one scan.  Each value is
    hashed to a 64-bit integer and fed to a DataSketches HLL sketch with
    2^``lg_k`` buckets (relative standard error about 0.8% at 14); a sketch
    is a single fixed-size binary buffer, mergeable map-side, so the cost does
    not grow with the number of distinct values.
    """
    aggs = []
    fields = txns.schema.fields
    for f in fields:
        value = clean_double(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        aggs += [
            F.count_if(value.isNull()).alias(f"{f.name}__nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_k)).alias(f"{f.name}__distinct"),
        ]
    wide = txns.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    rows = F.inline(
        F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").alias("nulls"),
                F.col(f"{f.name}__distinct").cast("long").alias("distinct_approx"),
                F.lit(f.dataType.typeName() == "string").alias("is_text"),
            )
            for f in fields
        ])
    )
    ratio = F.try_divide(F.col("distinct_approx").cast("double"), F.col("rows").cast("double"))
    return wide.select(F.col("__rows").alias("rows"), rows).select(
        "column_name", "rows", "nulls", "distinct_approx",
        ((F.col("distinct_approx") <= 1) | F.coalesce(ratio < 0.01, F.lit(False))).alias("near_constant"),
        (F.col("is_text") & (F.col("distinct_approx") > 1000)).alias("high_cardinality"),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: approximate distinct counts of every transaction column."""
    return column_distinct_profile(read_table(spark, data_dir, "card_txns"))
