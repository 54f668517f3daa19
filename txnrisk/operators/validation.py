"""Validation and profiling of transaction batches and logged predictions.

Each report is a long table (one row per check and column).  All per-column
measures of a report come from one wide aggregate over one scan; exact
distinct counts come from a (column, value) unpivot deduplicated by a
shuffle on the pair, so no column's values are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import fresh_dir, job_dir
from txnrisk.sources.tables import read_table

# Business schema of a transaction batch: required columns and their types.
REQUIRED_COLUMNS = [
    "transaction_id", "customer_id", "merchant_id", "amount", "currency", "txn_time",
    "customer_zip", "merchant_zip", "customer_country", "merchant_country",
]
EXPECTED_TYPES = {"amount": "double", "mcc": "int", "is_disputed": "boolean"}


def _type_name(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def _is_double(df: DataFrame, c: str) -> bool:
    return _type_name(df, c) == "double"


def _missing(df: DataFrame, c: str):
    return F.col(c).isNull() | (F.isnan(c) if _is_double(df, c) else F.lit(False))


def batch_checks(txns: DataFrame) -> DataFrame:
    """All-or-nothing schema and business-rule checks; one row per check.

    If required columns are absent only the ``columns`` and ``batch`` rows are
    reported, because the value checks cannot run.
    """
    spark = txns.sparkSession
    absent = [c for c in REQUIRED_COLUMNS if c not in txns.columns]
    rows = [("columns", len(absent))]
    if not absent:
        wrong = 0
        for c in REQUIRED_COLUMNS + [c for c in ("mcc", "is_disputed") if c in txns.columns]:
            expected = EXPECTED_TYPES.get(c, "string")
            if _type_name(txns, c) != expected:
                wrong += 1
        rows.append(("types", wrong))
        any_null = None
        for c in REQUIRED_COLUMNS:
            cond = _missing(txns, c)
            any_null = cond if any_null is None else any_null | cond
        counts = txns.agg(
            F.count_if(any_null).alias("required_nulls"),
            F.count_if(F.col("amount") < 0).alias("negative_amount"),
            F.count_if(F.col("currency").isNotNull() & (F.length("currency") != 3)).alias("currency_length"),
            F.count_if(~F.col("transaction_id").rlike(r"\S")).alias("empty_id"),
        ).first()
        rows += [(k, int(counts[k])) for k in ("required_nulls", "negative_amount", "currency_length", "empty_id")]
    rows.append(("batch", sum(v for _, v in rows)))
    return spark.createDataFrame(
        [(name, int(v), v == 0) for name, v in rows], "check_name string, violations bigint, passed boolean"
    )


def validate_transaction_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: validate the batch; every row of a failed batch is written out marked invalid."""
    txns = read_table(spark, data_dir, "card_txns")
    report = batch_checks(txns)
    passed = report.where(F.col("check_name") == "batch").first()["passed"]
    txns.withColumn("is_valid", F.lit(bool(passed))).write.parquet(
        fresh_dir(out_dir or job_dir(spark, "validated_batch"))
    )
    return report


VALIDATE_TRANSACTION_BATCH_SQL = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL OR merchant_id IS NULL OR amount IS NULL
                      OR isnan(amount) OR currency IS NULL OR txn_time IS NULL OR customer_zip IS NULL
                      OR merchant_zip IS NULL OR customer_country IS NULL OR merchant_country IS NULL) AS required_nulls,
    count(*) FILTER (WHERE amount < 0) AS negative_amount,
    count(*) FILTER (WHERE currency IS NOT NULL AND length(currency) <> 3) AS currency_length,
    count(*) FILTER (WHERE NOT regexp_matches(transaction_id, '\\S')) AS empty_id
  FROM card_txns
), r AS (
  SELECT 'columns' AS check_name, CAST(0 AS BIGINT) AS violations UNION ALL
  SELECT 'types', 0 UNION ALL
  SELECT 'required_nulls', required_nulls FROM c UNION ALL
  SELECT 'negative_amount', negative_amount FROM c UNION ALL
  SELECT 'currency_length', currency_length FROM c UNION ALL
  SELECT 'empty_id', empty_id FROM c
)
SELECT check_name, violations, violations = 0 AS passed FROM r
UNION ALL SELECT 'batch', sum(violations), sum(violations) = 0 FROM r
"""


def _exact_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values per column (NaN as null), via a (column, value fingerprint) unpivot.

    Each value is shuffled as a 96-bit fingerprint (a 64-bit and an
    independent 32-bit hash of the typed value) instead of its text, so a
    long device id costs as much as a short code; two distinct values share a
    fingerprint with probability about n^2 / 2^97, negligible even for 10^12
    distinct values.  Map-side partial aggregation removes repeats first.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("c"),
            F.when(~_missing(df, c), F.xxhash64(F.col(c))).alias("h1"),
            F.when(~_missing(df, c), F.hash(F.col(c))).alias("h2"),
        )
        for i, c in enumerate(columns)
    ])).alias("p")).select("p.c", "p.h1", "p.h2")
    distinct = pairs.where(F.col("h1").isNotNull()).groupBy("c", "h1", "h2").agg(F.count(F.lit(1)).alias("_k"))
    counts = {r["c"]: int(r["distinct"]) for r in distinct.groupBy("c").agg(F.count(F.lit(1)).alias("distinct")).collect()}
    return df.sparkSession.createDataFrame([(c, counts.get(i, 0)) for i, c in enumerate(columns)], "c string, distinct bigint")


def quality_checks(txns: DataFrame) -> DataFrame:
    """Missing values per column, duplicate rows, 5-sigma outliers per double column, batch verdict."""
    spark = txns.sparkSession
    cols = txns.columns
    doubles = [c for c in cols if _is_double(txns, c)]
    wide = txns.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(_missing(txns, c)).alias(f"m__{c}") for c in cols],
        *[F.avg(F.nanvl(F.col(c), F.lit(None))).alias(f"a__{c}") for c in doubles],
        *[F.stddev_samp(F.nanvl(F.col(c), F.lit(None))).alias(f"s__{c}") for c in doubles],
    ).first()
    n = int(wide["__n"])
    dup_rows = txns.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).agg(
        F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).alias("d")
    ).first()["d"]
    outlier_aggs = []
    for c in doubles:
        m, s = wide[f"a__{c}"], wide[f"s__{c}"]
        if s is None or s == 0 or s != s:
            outlier_aggs.append(F.lit(0).alias(c))
        else:
            v = F.nanvl(F.col(c), F.lit(None))
            outlier_aggs.append(F.count_if(F.abs(v - F.lit(m)) / F.lit(s) > F.lit(5.0)).alias(c))
    outliers = txns.agg(*outlier_aggs).first() if outlier_aggs else {}

    def share(k: int) -> float | None:
        return k / n if n else 0.0

    rows = []
    for c in cols:
        k = int(wide[f"m__{c}"])
        rows.append(("missing", c, k, share(k), share(k) <= 0.05))
    rows.append(("duplicates", "*", int(dup_rows), share(int(dup_rows)), share(int(dup_rows)) <= 0.01))
    for c in doubles:
        k = int(outliers[c])
        rows.append(("outliers", c, k, share(k), True))
    batch_ok = all(r[4] for r in rows if r[0] in ("missing", "duplicates"))
    rows.append(("batch", "*", n, 1.0, batch_ok))
    return spark.createDataFrame(rows, "check_name string, column_name string, count bigint, share double, passed boolean")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: missing, duplicate and outlier profile of the transaction table with a pass flag."""
    return quality_checks(read_table(spark, data_dir, "card_txns"))


def column_anomalies(txns: DataFrame) -> DataFrame:
    """Null shares, bias-corrected skew, near-constant columns and high-cardinality text."""
    spark = txns.sparkSession
    cols = txns.columns
    numeric = [c for c in cols if _type_name(txns, c) in ("double", "int", "bigint", "float", "smallint")]
    texts = [c for c in cols if _type_name(txns, c) == "string"]
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs.append(F.count_if(_missing(txns, c)).alias(f"m__{c}"))
    for c in numeric:
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        aggs.append(F.count(v).alias(f"c__{c}"))
        aggs += [F.skewness(v).alias(f"g__{c}"), F.stddev_pop(v).alias(f"s__{c}")]
    wide = txns.agg(*aggs).first()
    distinct = {r["c"]: int(r["distinct"]) for r in _exact_distinct(txns, cols).collect()}
    n = int(wide["__n"])
    rows = []
    for c in cols:
        share = wide[f"m__{c}"] / n if n else 0.0
        rows.append(("null_share", c, float(share), share > 0.3))
    for c in numeric:
        m = int(wide[f"c__{c}"])
        if m == 0:
            continue
        g, s = wide[f"g__{c}"], wide[f"s__{c}"]
        value = None
        if m >= 3 and s not in (None, 0.0) and g is not None and g == g:
            value = float(g) * (m * (m - 1)) ** 0.5 / (m - 2)
        rows.append(("skewness", c, value, value is not None and abs(value) > 2))
    for c in cols:
        d = distinct.get(c, 0)
        value = d / n if n else 0.0
        rows.append(("constant", c, float(value), d <= 1 or value < 0.01))
    for c in texts:
        d = distinct.get(c, 0)
        rows.append(("cardinality", c, float(d), d > 1000))
    flagged = sum(1 for r in rows if r[3])
    rows.append(("any_anomaly", "*", float(flagged), flagged > 0))
    return spark.createDataFrame(rows, "check_name string, column_name string, value double, flagged boolean")


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: column anomaly report of the transaction table."""
    return column_anomalies(read_table(spark, data_dir, "card_txns"))


def prediction_checks(predictions: DataFrame) -> DataFrame:
    """Reason a logged prediction is invalid (label, then score, then confidence), or null."""
    def bad_unit(c: str):
        return F.col(c).isNull() | F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 1)

    reason = (
        F.when(F.col("prediction").isNull() | ~F.col("prediction").isin(0, 1), "bad_prediction")
        .when(bad_unit("probability"), "bad_probability")
        .when(bad_unit("confidence"), "bad_confidence")
    )
    return predictions.select("transaction_id", "created_at", reason.isNull().alias("is_valid"), reason.alias("reason"))


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: check logged predictions for valid labels, scores and confidences."""
    return prediction_checks(read_table(spark, data_dir, "predictions"))


VALIDATE_PREDICTIONS_SQL = """
WITH r AS (
  SELECT transaction_id, created_at,
    CASE WHEN prediction IS NULL OR prediction NOT IN (0, 1) THEN 'bad_prediction'
         WHEN probability IS NULL OR isnan(probability) OR probability < 0 OR probability > 1 THEN 'bad_probability'
         WHEN confidence IS NULL OR isnan(confidence) OR confidence < 0 OR confidence > 1 THEN 'bad_confidence'
    END AS reason
  FROM predictions
)
SELECT transaction_id, created_at, reason IS NULL AS is_valid, reason FROM r
"""


def _quality_sql() -> str:
    from txnrisk.functions.columns import V_COLUMNS

    columns = (["transaction_id", "customer_id", "merchant_id", "amount", "currency", "txn_time", "elapsed_seconds",
                "customer_zip", "merchant_zip", "customer_country", "merchant_country", "device_id", "session_id",
                "ip_address", "mcc", "transaction_type", "is_disputed", "source_system", "ingestion_timestamp"]
               + V_COLUMNS + ["is_fraud", "analyst_reviewed"])
    doubles = ["amount", "elapsed_seconds", *V_COLUMNS]
    missing = "\nUNION ALL ".join(
        f"SELECT 'missing' AS check_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in doubles else "") + ") AS count FROM card_txns"
        for c in columns
    )
    outliers = "\nUNION ALL ".join(
        f"SELECT 'outliers' AS check_name, '{c}' AS column_name, (SELECT count(*) FROM card_txns, (SELECT avg({c}) AS m, "
        f"stddev_samp({c}) AS s FROM card_txns WHERE NOT isnan({c})) st WHERE NOT isnan({c}) AND st.s > 0 "
        f"AND abs({c} - st.m) / st.s > 5) AS count"
        for c in doubles
    )
    group_cols = ", ".join(columns)
    return f"""
WITH n AS (SELECT count(*) AS n FROM card_txns),
m AS ({missing}),
d AS (SELECT 'duplicates' AS check_name, '*' AS column_name, coalesce(sum(k) FILTER (WHERE k > 1), 0) AS count
      FROM (SELECT count(*) AS k FROM card_txns GROUP BY {group_cols})),
o AS ({outliers}),
r AS (
  SELECT check_name, column_name, CAST(count AS BIGINT) AS count, count / (SELECT n FROM n) AS share,
         count / (SELECT n FROM n) <= 0.05 AS passed FROM m
  UNION ALL SELECT check_name, column_name, CAST(count AS BIGINT), count / (SELECT n FROM n),
         count / (SELECT n FROM n) <= 0.01 FROM d
  UNION ALL SELECT 'outliers', column_name, CAST(count AS BIGINT), count / (SELECT n FROM n), true FROM o
)
SELECT * FROM r
UNION ALL SELECT 'batch', '*', (SELECT n FROM n), 1.0, bool_and(passed) FROM r WHERE check_name IN ('missing', 'duplicates')
"""


# Missing, duplicate and outlier profile of the transaction table in plain SQL.
QUALITY_REPORT_SQL = _quality_sql()


def _anomaly_sql() -> str:
    from txnrisk.functions.columns import V_COLUMNS

    strings = ["transaction_id", "customer_id", "merchant_id", "currency", "txn_time", "customer_zip", "merchant_zip",
               "customer_country", "merchant_country", "device_id", "session_id", "ip_address", "transaction_type",
               "source_system"]
    doubles = ["amount", "elapsed_seconds", *V_COLUMNS]
    numeric = ["amount", "elapsed_seconds", "mcc", *V_COLUMNS, "is_fraud"]
    columns = (["transaction_id", "customer_id", "merchant_id", "amount", "currency", "txn_time", "elapsed_seconds",
                "customer_zip", "merchant_zip", "customer_country", "merchant_country", "device_id", "session_id",
                "ip_address", "mcc", "transaction_type", "is_disputed", "source_system", "ingestion_timestamp"]
               + V_COLUMNS + ["is_fraud", "analyst_reviewed"])

    def clean(c: str) -> str:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in doubles else c

    parts = []
    for c in columns:
        parts.append(f"SELECT 'null_share' AS check_name, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {clean(c)} IS NULL) / count(*) AS value FROM card_txns")
    for c in numeric:
        x = f"CAST({clean(c)} AS DOUBLE)"
        parts.append(f"SELECT 'skewness', '{c}', CASE WHEN count({x}) < 3 OR stddev_pop({x}) = 0 THEN NULL "
                     f"ELSE skewness({x}) END FROM card_txns HAVING count({x}) > 0")
    for c in columns:
        parts.append(f"SELECT 'constant', '{c}', count(DISTINCT {clean(c)}) / count(*) FROM card_txns")
    for c in strings:
        parts.append(f"SELECT 'cardinality', '{c}', CAST(count(DISTINCT {c}) AS DOUBLE) FROM card_txns")
    body = "\nUNION ALL ".join(parts)
    distinct = "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {clean(c)}) AS d FROM card_txns" for c in columns)
    return f"""
WITH v AS ({body}),
dc AS ({distinct}),
f AS (
  SELECT v.check_name, v.column_name, v.value,
    CASE v.check_name
      WHEN 'null_share' THEN v.value > 0.3
      WHEN 'skewness' THEN coalesce(abs(v.value) > 2, false)
      WHEN 'constant' THEN dc.d <= 1 OR v.value < 0.01
      ELSE v.value > 1000 END AS flagged
  FROM v LEFT JOIN dc ON dc.column_name = v.column_name
)
SELECT check_name, column_name, CAST(value AS DOUBLE) AS value, flagged FROM f
UNION ALL SELECT 'any_anomaly', '*', CAST(count(*) FILTER (WHERE flagged) AS DOUBLE), count(*) FILTER (WHERE flagged) > 0 FROM f
"""


# Column anomaly report of the transaction table in plain SQL.
ANOMALY_REPORT_SQL = _anomaly_sql()
