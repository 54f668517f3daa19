"""Cleaning: names, duplicates, sparse columns, imputation, outliers, scaling.

Fitted values (medians, modes, fences, moments, category levels) are
computed by distributed aggregates and brought back as a handful of
parameters; applying them is plain column arithmetic in the same stage as
the scan.  Exact medians and quartiles come from ``ordering.exact_percentiles``,
which never holds a column's values in one place.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import V_COLUMNS, clean_double
from txnrisk.operators.ordering import exact_percentiles, percentile_map
from txnrisk.session import cut_lineage, fresh_dir, job_dir
from txnrisk.sources.tables import read_table
from txnrisk.sources.topic import FEATURE_NAMES, parse_messages, typed_payload

# ---------------------------------------------------------------- names


def standard_name(name: str, strict: bool = True) -> str:
    """Lower-case, spaces to underscores; ``strict`` also deletes [^a-z0-9_]."""
    out = name.lower().replace(" ", "_")
    return re.sub(r"[^a-z0-9_]", "", out) if strict else out


def standardize_names(df: DataFrame, strict: bool = True) -> DataFrame:
    """Rename every column to its standard name; two names that collide are an error."""
    names = [standard_name(c, strict) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


# ---------------------------------------------------------------- duplicates


def deduplicate(df: DataFrame, keep: str = "first", key: str = "transaction_id",
                order: str = "ingestion_timestamp") -> DataFrame:
    """Keep the first, the last or none of each key's copies (ordered by ``order``).

    ``first``/``last`` use ``row_number() = 1`` per key, which Spark plans with
    a partial group limit before the shuffle; ``none`` keeps keys seen once.
    Ties on ``order`` fall back to the other columns, so the pick is fixed.
    """
    others = [c for c in df.columns if c not in (key, order)]
    if keep == "none":
        return df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key))).where(F.col("_n") == 1).drop("_n")
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first', 'last' or 'none'")
    primary = F.col(order).asc_nulls_last() if keep == "first" else F.col(order).desc_nulls_last()
    w = Window.partitionBy(key).orderBy(primary, *[F.col(c).asc_nulls_last() for c in others])
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def deduplicate_transactions(spark: SparkSession, data_dir: str, keep: str = "first") -> DataFrame:
    """Job: one row per transaction id, the first-ingested copy by default."""
    return deduplicate(read_table(spark, data_dir, "card_txns"), keep)


DEDUPLICATE_TRANSACTIONS_SQL = """
SELECT * FROM card_txns
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp) = 1
"""


# ---------------------------------------------------------------- missing values


def _is_double(df: DataFrame, c: str) -> bool:
    return df.schema[c].dataType.typeName() == "double"


def missing_shares(df: DataFrame) -> DataFrame:
    """Share of rows where each column is null (or NaN in a double column); one scan."""
    aggs = [
        F.count_if(F.col(c).isNull() | (F.isnan(c) if _is_double(df, c) else F.lit(False))).alias(c)
        for c in df.columns
    ]
    wide = df.agg(F.count(F.lit(1)).alias("__n"), *aggs)
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns]))
    return wide.select("__n", stacked).select(
        "column_name",
        F.coalesce(F.try_divide(F.col("missing").cast("double"), F.col("__n").cast("double")), F.lit(0.0)).alias("missing_share"),
    )


def drop_sparse(df: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """(report, table): columns whose missing share is strictly above ``threshold`` are dropped."""
    report = missing_shares(df).withColumn("dropped", F.col("missing_share") > F.lit(threshold))
    dropped = [r["column_name"] for r in report.where("dropped").select("column_name").collect()]
    return report, df.drop(*dropped)


def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Job: write the transactions without their sparse columns; missing share per column and whether it is dropped."""
    report, table = drop_sparse(read_table(spark, data_dir, "card_txns"), threshold)
    table.write.parquet(fresh_dir(job_dir(spark, "dense_transactions")))
    return report


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, ties to the smallest (binary order).

    Values are unpivoted to (column, text), counted, and reduced with
    ``min(struct(-count, value))`` -- a partial aggregate, so neither a hot
    value nor a high-cardinality column gathers in one task.
    """
    if not columns:
        return {}
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns
    ])).alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull())
    counted = pairs.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("c").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("v").alias("v"))).alias("b"))
    found = {r["c"]: r["b"]["v"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of the non-null, non-NaN values of each column."""
    if not columns:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("p")).select("p.c", "p.v")
    found = {r["c"]: r["value"] for r in exact_percentiles(long, "v", [0.5], by=["c"]).collect()}
    return {c: found.get(c) for c in columns}


def impute(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Numeric gaps (null or NaN) take the median; categorical gaps the mode or 'UNKNOWN'."""
    medians = column_medians(df, numeric)
    modes = column_modes(df, categorical)
    fills = {}
    for c in numeric:
        value = clean_double(c) if _is_double(df, c) else F.col(c)
        fills[c] = F.coalesce(value, F.lit(medians[c]).cast(df.schema[c].dataType)) if medians[c] is not None else value
    for c in categorical:
        dtype = df.schema[c].dataType
        mode = modes[c]
        if mode is None:
            fallback = F.lit("UNKNOWN") if dtype.typeName() == "string" else F.lit(None).cast(dtype)
        else:
            fallback = F.lit(mode).cast(dtype)
        fills[c] = F.coalesce(F.col(c), fallback)
    return df.withColumns(fills)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: median-fill amounts and mode-fill currency, type and country."""
    txns = read_table(spark, data_dir, "card_txns").select(
        "transaction_id", "amount", "currency", "transaction_type", "customer_country"
    )
    return impute(txns, ["amount"], ["currency", "transaction_type", "customer_country"])


IMPUTE_MISSING_SQL = """
WITH med AS (SELECT quantile_cont(amount, 0.5) AS m FROM card_txns WHERE amount IS NOT NULL AND NOT isnan(amount)),
cur AS (SELECT currency AS v FROM card_txns WHERE currency IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
typ AS (SELECT transaction_type AS v FROM card_txns WHERE transaction_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
cty AS (SELECT customer_country AS v FROM card_txns WHERE customer_country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT transaction_id,
       coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, (SELECT m FROM med)) AS amount,
       coalesce(currency, (SELECT v FROM cur), 'UNKNOWN') AS currency,
       coalesce(transaction_type, (SELECT v FROM typ), 'UNKNOWN') AS transaction_type,
       coalesce(customer_country, (SELECT v FROM cty), 'UNKNOWN') AS customer_country
FROM card_txns
"""


# ---------------------------------------------------------------- outliers


def iqr_fences(df: DataFrame, columns: list[str], k: float = 1.5) -> dict[str, tuple[float, float] | None]:
    """[q25 - k IQR, q75 + k IQR] per column from exact interpolated quartiles."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("p")).select("p.c", "p.v")
    q = {}
    for r in exact_percentiles(long, "v", [0.25, 0.75], by=["c"]).collect():
        q.setdefault(r["c"], {})[float(r["q"])] = r["value"]
    fences = {}
    for c in columns:
        if c not in q:
            fences[c] = None
            continue
        lo, hi = q[c][0.25], q[c][0.75]
        fences[c] = (lo - k * (hi - lo), hi + k * (hi - lo))
    return fences


def filter_iqr(df: DataFrame, column: str = "amount", k: float = 1.5) -> DataFrame:
    """Keep rows whose value lies within the IQR fences of the unfiltered input."""
    fence = iqr_fences(df, [column], k)[column]
    v = clean_double(column)
    if fence is None:
        return df.where(F.lit(False))
    return df.where(v.between(F.lit(fence[0]), F.lit(fence[1])))


def filter_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: drop transactions whose amount is outside the table's IQR fences."""
    txns = read_table(spark, data_dir, "card_txns").select("transaction_id", "ingestion_timestamp", "amount")
    return filter_iqr(txns)


FILTER_OUTLIERS_IQR_SQL = """
WITH q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
           FROM card_txns WHERE amount IS NOT NULL AND NOT isnan(amount))
SELECT transaction_id, ingestion_timestamp, amount FROM card_txns, q
WHERE NOT isnan(amount) AND amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""


def filter_zscore(df: DataFrame, column: str = "amount", threshold: float = 3.0) -> DataFrame:
    """Keep rows with |x - mean| / sample std <= threshold; a constant column rejects nothing."""
    v = clean_double(column)
    row = df.agg(F.avg(v).alias("m"), F.stddev_samp(v).alias("s")).first()
    present = df.where(v.isNotNull())
    if row["s"] is None or row["s"] == 0 or row["s"] != row["s"]:
        return present
    return present.where(F.abs(v - F.lit(row["m"])) / F.lit(row["s"]) <= F.lit(threshold))


def filter_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: drop transactions more than three sample deviations from the mean amount."""
    txns = read_table(spark, data_dir, "card_txns").select("transaction_id", "ingestion_timestamp", "amount")
    return filter_zscore(txns)


FILTER_OUTLIERS_ZSCORE_SQL = """
WITH t AS (SELECT transaction_id, ingestion_timestamp, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns),
s AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM t)
SELECT transaction_id, ingestion_timestamp, amount FROM t, s
WHERE amount IS NOT NULL AND (sd IS NULL OR sd = 0 OR abs(amount - m) / sd <= 3)
"""


def clip_to_fences(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """Clip each column to its IQR fences, keeping every row; missing stays missing."""
    fences = iqr_fences(df, columns, k)
    out = {}
    for c in columns:
        v = clean_double(c)
        f = fences[c]
        out[c] = v if f is None else (
            F.when(v < F.lit(f[0]), F.lit(f[0])).when(v > F.lit(f[1]), F.lit(f[1])).otherwise(v)
        )
    return df.withColumns(out)


def clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: clip amount and v1..v28 to their IQR fences."""
    cols = ["amount"] + V_COLUMNS
    txns = read_table(spark, data_dir, "card_txns").select("transaction_id", "ingestion_timestamp", *cols)
    return clip_to_fences(txns, cols)


def _clip_sql() -> str:
    cols = ["amount"] + V_COLUMNS
    fences = ",\n".join(
        f"quantile_cont({c}, 0.25) FILTER (WHERE NOT isnan({c})) AS {c}_q1, "
        f"quantile_cont({c}, 0.75) FILTER (WHERE NOT isnan({c})) AS {c}_q3" for c in cols
    )
    clipped = ",\n".join(
        f"CASE WHEN isnan({c}) THEN NULL WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
        f"WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) ELSE {c} END AS {c}"
        for c in cols
    )
    return f"WITH q AS (SELECT {fences} FROM card_txns)\nSELECT transaction_id, ingestion_timestamp, {clipped} FROM card_txns, q"


# IQR clipping of amount and v1..v28 in plain SQL.
CLIP_IQR_SQL = _clip_sql()


# ---------------------------------------------------------------- scaling and encoding


def scale_amount(df: DataFrame, column: str = "amount") -> DataFrame:
    """Standard score (population deviation) and min-max of ``column``; constants map to 0."""
    v = clean_double(column)
    r = df.agg(F.avg(v).alias("m"), F.stddev_pop(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if r["m"] is None:
        std_col = mm_col = F.lit(None).cast("double")
    else:
        std_col = F.lit(0.0) if r["s"] == 0 else (v - F.lit(r["m"])) / F.lit(r["s"])
        mm_col = F.lit(0.0) if r["hi"] == r["lo"] else (v - F.lit(r["lo"])) / F.lit(r["hi"] - r["lo"])
    return df.select(
        "transaction_id", "ingestion_timestamp",
        F.when(v.isNotNull(), std_col).alias(f"{column}_std"),
        F.when(v.isNotNull(), mm_col).alias(f"{column}_minmax"),
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: standard and min-max scaling of the amount."""
    return scale_amount(read_table(spark, data_dir, "card_txns"))


SCALE_FEATURES_SQL = """
WITH t AS (SELECT transaction_id, ingestion_timestamp, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM card_txns),
s AS (SELECT avg(amount) AS m, stddev_pop(amount) AS sd, min(amount) AS lo, max(amount) AS hi FROM t)
SELECT transaction_id, ingestion_timestamp,
  CASE WHEN amount IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (amount - m) / sd END AS amount_std,
  CASE WHEN amount IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (amount - lo) / (hi - lo) END AS amount_minmax
FROM t, s
"""


def one_hot_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null levels of a categorical column (a fitted parameter)."""
    return sorted(
        (r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()),
        key=lambda s: s.encode("utf-8"),
    )


def encode_type(df: DataFrame, column: str = "transaction_type") -> DataFrame:
    """One-hot map without the first level, and the product feature amount * v1."""
    levels = one_hot_levels(df, column)[1:]
    pairs = []
    for level in levels:
        pairs += [F.lit(level), F.when(F.col(column) == F.lit(level), 1).otherwise(0)]
    encoded = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
    return df.select(
        "transaction_id", "ingestion_timestamp",
        encoded.cast("map<string,int>").alias("encoded"),
        (clean_double("amount") * F.col("v1")).alias("amount_v1"),
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: one-hot transaction type (first level dropped) and amount * v1."""
    return encode_type(read_table(spark, data_dir, "card_txns"))


# ---------------------------------------------------------------- cleaning chain


def clean_chain(df: DataFrame, threshold: float = 0.5, label: str = "is_fraud") -> tuple[DataFrame, list[dict]]:
    """Names -> exact duplicates -> sparse columns -> imputation, with a report per step.

    Numeric columns (double, int) other than the label take their median,
    text and boolean columns their mode ('UNKNOWN' for an all-null text
    column); timestamps and the label are left as they are.
    """
    report = []

    def step(name: str, before: DataFrame, after: DataFrame, n_before: int, extra: dict | None = None):
        n_after = after.count()
        report.append({"step": name, "rows_before": n_before, "rows_after": n_after,
                       "columns_before": len(before.columns), "columns_after": len(after.columns), **(extra or {})})
        return n_after

    n = df.count()
    named = standardize_names(df, strict=False)
    n = step("standardize_names", df, named, n)
    unique = cut_lineage(named.dropDuplicates())  # every later step reads it
    n = step("remove_duplicates", named, unique, n)
    shares, kept = drop_sparse(unique, threshold)
    dropped = [c for c in unique.columns if c not in kept.columns]
    n = step("drop_sparse_columns", unique, kept, n, {"dropped_columns": dropped})
    missing = {r["column_name"]: r["missing_share"] for r in shares.collect()}
    numeric = [f.name for f in kept.schema.fields
               if f.dataType.typeName() in ("double", "integer", "long", "float", "short") and f.name != label
               and missing.get(f.name, 0) > 0]
    categorical = [f.name for f in kept.schema.fields
                   if f.dataType.typeName() in ("string", "boolean") and missing.get(f.name, 0) > 0]
    filled = impute(kept, numeric, categorical)
    step("impute", kept, filled, n, {"imputed_columns": numeric + categorical})
    return filled, report


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: the cleaning chain over the transaction table, with its step report written out."""
    cleaned, report = clean_chain(read_table(spark, data_dir, "card_txns"))
    spark.createDataFrame([(json.dumps(r),) for r in report], "step string").write.text(
        fresh_dir(out_dir or job_dir(spark, "clean_transactions_report"))
    )
    return cleaned


# ---------------------------------------------------------------- topic batch cleaning

SCORING_COLUMNS = ["transaction_id", *FEATURE_NAMES]


def scoring_batch(messages: DataFrame, trim_quantile: float | None = 0.999) -> DataFrame:
    """First record per id -> all 30 features numeric and finite -> trim the top amounts.

    The trim is per batch: rows above the interpolated ``trim_quantile`` of
    the surviving amounts are dropped (``None`` disables it, as in streams).
    """
    parsed = typed_payload(parse_messages(messages).where(F.col("is_object")))
    first = Window.partitionBy("transaction_id").orderBy("published_at", "msg_partition", "msg_offset")
    firsts = (
        parsed.where(F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
    )
    complete = firsts
    for c in FEATURE_NAMES:
        complete = complete.where(F.col(c).isNotNull())
    complete = complete.select(*SCORING_COLUMNS)
    if trim_quantile is None:
        return complete
    cap = percentile_map(complete, "amount", [trim_quantile])[float(trim_quantile)]
    return complete if cap is None else complete.where(F.col("amount") <= F.lit(cap))


def clean_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: prepare topic records for scoring (dedupe, validate, trim)."""
    return scoring_batch(read_table(spark, data_dir, "txn_messages"))


# ---------------------------------------------------------------- loading

TRAINING_COLUMNS = ["elapsed_seconds", *V_COLUMNS, "amount", "is_fraud"]


def training_columns(txns: DataFrame, limit: int | None = None) -> DataFrame:
    """The 31 training columns (names matched without case), as time, v1..v28, amount, class."""
    lower = {c.lower(): c for c in txns.columns}
    missing = [c for c in TRAINING_COLUMNS if c not in lower]
    if missing:
        raise ValueError(f"training columns missing: {', '.join(missing)}")
    out = txns.select(
        F.col(lower["transaction_id"]).alias("transaction_id") if "transaction_id" in lower else F.lit(None).cast("string").alias("transaction_id"),
        clean_double(lower["elapsed_seconds"]).alias("time"),
        *[clean_double(lower[c]).alias(c) for c in V_COLUMNS],
        clean_double(lower["amount"]).alias("amount"),
        F.col(lower["is_fraud"]).cast("int").alias("class"),
    )
    return out.limit(limit) if limit else out


def load_training_set(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Job: read and check the training columns of the transaction table."""
    return training_columns(read_table(spark, data_dir, "card_txns"), limit)


def tag_load(df: DataFrame, dataset_source: str, imported_at: dt.datetime) -> DataFrame:
    """Standardised names plus the two load tags; nothing else changes."""
    from txnrisk.functions.columns import ts_literal

    return standardize_names(df).withColumn("dataset_source", F.lit(dataset_source)).withColumn(
        "imported_at", ts_literal(imported_at)
    )


def bulk_load_transactions(spark: SparkSession, data_dir: str, dataset_source: str = "bulk_csv",
                           imported_at: dt.datetime | None = None, table_dir: str | None = None) -> DataFrame:
    """Job: append the landed transaction file to the transactions table and recount it.

    The load is tagged with ``dataset_source`` and one ``imported_at`` for the
    run; the table's row count after the write is recorded beside it.
    """
    from txnrisk.functions.columns import parse_as_of

    stamp = parse_as_of(imported_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    loaded = tag_load(read_table(spark, data_dir, "card_txns"), dataset_source, stamp)
    target = table_dir or job_dir(spark, "transactions")
    loaded.write.mode("append").parquet(target)
    total = spark.read.parquet(target).count()
    spark.createDataFrame([(stamp, dataset_source, total)], "imported_at timestamp, dataset_source string, table_rows long") \
        .write.mode("append").parquet(target + "_load_counts")
    return loaded
