"""Row features: calendar, amount, country risk, and the two feature frames.

Calendar and amount features are pure column expressions.  Country risk is
a per-country count (a table with one row per country value) joined back
after a size check.  The behavioural frame combines the ordered features of
``operators.windows``; the entity frame joins per-entity statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import V_COLUMNS, clean_double, parse_iso_utc
from txnrisk.operators.aggregations import customer_amounts, merchant_amounts, pair_amounts
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordering import CARRY, INDEX, trailing_blocks, with_row_index
from txnrisk.operators.windows import TIME_ORDER, exponential_moments, time_order
from txnrisk.sources.tables import latest_copy, read_table

# Amount buckets: upper bound (inclusive) and name; above the last bound is 'huge'.
AMOUNT_BUCKETS = [(25.0, "tiny"), (100.0, "small"), (500.0, "medium"), (2000.0, "large")]


def calendar_columns(text: str | Column = "txn_time") -> list[Column]:
    """hour, day_of_week (Monday 0), day_of_month, month, quarter, is_weekend, is_business_hours."""
    ts = parse_iso_utc(text)
    hour = F.hour(ts)
    dow = F.weekday(ts)
    return [
        hour.alias("hour"),
        dow.alias("day_of_week"),
        F.dayofmonth(ts).alias("day_of_month"),
        F.month(ts).alias("month"),
        F.quarter(ts).alias("quarter"),
        (dow >= 5).alias("is_weekend"),
        hour.between(9, 17).alias("is_business_hours"),
    ]


def amount_columns(amount: str | Column = "amount") -> list[Column]:
    """amount_log = ln(1 + x) (null for x <= -1), amount_squared, amount_bucket (null for x <= 0)."""
    x = clean_double(amount)
    bucket = None
    for bound, name in AMOUNT_BUCKETS:
        cond = x <= F.lit(bound)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    return [
        F.when(x > F.lit(-1.0), F.log1p(x)).alias("amount_log"),
        (x * x).alias("amount_squared"),
        F.when(x > 0, bucket.otherwise("huge")).alias("amount_bucket"),
    ]


def calendar_amount(txns: DataFrame) -> DataFrame:
    return txns.select("transaction_id", "ingestion_timestamp", *calendar_columns(), *amount_columns())


def calendar_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: calendar features of the transaction time text and amount features."""
    return calendar_amount(read_table(spark, data_dir, "card_txns"))


CALENDAR_AMOUNT_FEATURES_SQL = r"""
WITH t AS (
  SELECT transaction_id, ingestion_timestamp, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
    CASE WHEN regexp_full_match(txn_time, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)?')
         THEN TRY_CAST(regexp_extract(txn_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                       regexp_extract(txn_time, '[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) AS TIMESTAMP) END AS ts
  FROM card_txns
)
SELECT transaction_id, ingestion_timestamp,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
  CAST(day(ts) AS INTEGER) AS day_of_month, CAST(month(ts) AS INTEGER) AS month,
  CAST(quarter(ts) AS INTEGER) AS quarter, isodow(ts) >= 6 AS is_weekend,
  hour(ts) BETWEEN 9 AND 17 AS is_business_hours,
  CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
  amount * amount AS amount_squared,
  CASE WHEN amount <= 0 OR amount IS NULL THEN NULL WHEN amount <= 25 THEN 'tiny' WHEN amount <= 100 THEN 'small'
       WHEN amount <= 500 THEN 'medium' WHEN amount <= 2000 THEN 'large' ELSE 'huge' END AS amount_bucket
FROM t
"""


def country_risk(txns: DataFrame, country: str = "customer_country") -> DataFrame:
    """1 - the country's share of rows with a country; the null country has risk 1.0.

    The per-country table is small (one row per distinct value), so the
    total is a window over that table rather than a second scan.
    """
    counts = txns.groupBy(country).agg(F.count(F.lit(1)).alias("rows"))
    known = F.sum(F.when(F.col(country).isNotNull(), F.col("rows"))).over(Window.partitionBy())
    return counts.select(
        country, "rows",
        F.when(F.col(country).isNull(), F.lit(1.0)).otherwise(F.lit(1.0) - F.col("rows") / known).alias("geo_risk"),
    )


def geo_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: risk per customer country from its share of transactions."""
    return country_risk(read_table(spark, data_dir, "card_txns"))


GEO_RISK_SQL = """
WITH c AS (SELECT customer_country, count(*) AS rows FROM card_txns GROUP BY 1)
SELECT customer_country, rows,
  CASE WHEN customer_country IS NULL THEN 1.0
       ELSE 1.0 - rows / sum(rows) FILTER (WHERE customer_country IS NOT NULL) OVER () END AS geo_risk
FROM c
"""


def behavioural_frame(txns: DataFrame, k: int = 10, alpha: float = 1.0 / 3.0,
                      block_rows: int = 1_000_000, keep: list[str] | None = None) -> DataFrame:
    """Rolling, standardised and smoothed amounts, hour, weekday and country risk; gaps -> 0.

    Rows get one fixed order (exact repeats broken by a row id), so every
    ordered feature of a row refers to the same position.  The rolling frame
    runs over all rows; the smoothed amounts over rows with an amount.
    ``keep`` columns are carried through unchanged.
    """
    keep = list(keep or [])
    base = txns.select(
        "transaction_id", "ingestion_timestamp", "elapsed_seconds", "txn_time", "customer_country",
        clean_double("amount").alias("amount"), *keep,
    ).withColumn("_row", F.monotonically_increasing_id())
    order = [*time_order(), F.col("_row")]

    indexed = with_row_index(base.select("_row", *TIME_ORDER, "amount"), order, "elapsed_seconds")
    frame = Window.partitionBy("_block").orderBy(INDEX).rowsBetween(-(k - 1), 0)
    rolling = (
        trailing_blocks(indexed, k, block_rows)
        .withColumn("amt_rollmean_10", F.avg("amount").over(frame))
        .withColumn("amt_rollstd_10", F.stddev_pop("amount").over(frame))
        .where(~F.col(CARRY))
        .select("_row", "amt_rollmean_10", "amt_rollstd_10")
    )

    present = base.where(F.col("amount").isNotNull()).select("_row", *TIME_ORDER, "amount")
    ewm_idx = with_row_index(present, order, "elapsed_seconds")
    smoothed = exponential_moments(ewm_idx.select("_row", INDEX, "amount"), alpha).select("_row", "amt_ewm_mean", "amt_ewm_std")

    moments = base.agg(F.avg("amount").alias("m"), F.stddev_pop("amount").alias("s")).first()
    z = ((F.col("amount") - F.lit(moments["m"])) / (F.lit(moments["s"]) + F.lit(1e-8))) if moments["m"] is not None else F.lit(None)
    risk = country_risk(base).select("customer_country", "geo_risk")
    ts = parse_iso_utc("txn_time")
    frame_df = (
        base.join(rolling, "_row", "left")
        .join(smoothed, "_row", "left")
        .join(F.broadcast(risk.where(F.col("customer_country").isNotNull())), "customer_country", "left")
        .select(
            "transaction_id", "ingestion_timestamp", "amount", "amt_rollmean_10", "amt_rollstd_10",
            z.cast("double").alias("amt_z"), "amt_ewm_mean", "amt_ewm_std",
            F.hour(ts).alias("hour"), F.weekday(ts).alias("dayofweek"),
            F.when(F.col("customer_country").isNull(), F.lit(1.0)).otherwise(F.col("geo_risk")).alias("geo_risk"),
            *keep,
        )
    )
    numeric = ["amount", "amt_rollmean_10", "amt_rollstd_10", "amt_z", "amt_ewm_mean", "amt_ewm_std", "hour", "dayofweek", "geo_risk"]
    return frame_df.fillna(0, subset=numeric).fillna(0.0, subset=numeric)


def behavioral_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the behavioural feature frame of the transaction table."""
    return behavioural_frame(read_table(spark, data_dir, "card_txns"))


def entity_features(txns: DataFrame) -> DataFrame:
    """28 features per transaction: calendar (7), amount (3), customer (7), merchant (6), pair (5).

    Entity statistics are whole-table aggregates joined back by key (a
    broadcast when the statistics table is small enough, otherwise a shuffle
    join with adaptive skew splitting); prior counts come from the bucketed
    positions of ``windows.prior_transactions``.
    """
    base = txns.withColumn("_row", F.monotonically_increasing_id())
    prior = prior_transactions_by_row(base)
    out = base.select("_row", "transaction_id", "ingestion_timestamp", "customer_id", "merchant_id",
                      *calendar_columns(), *amount_columns())
    out = join_lookup(out, customer_amounts(base), "customer_id")
    out = join_lookup(out, merchant_amounts(base), "merchant_id")
    out = join_lookup(out, pair_amounts(base), ["customer_id", "merchant_id"])
    out = out.join(prior, "_row", "left")
    return out.drop("_row")


def prior_transactions_by_row(base: DataFrame) -> DataFrame:
    counts = None
    for name, keys in (("customer_prior", ["customer_id"]), ("merchant_prior", ["merchant_id"]),
                       ("pair_prior", ["customer_id", "merchant_id"])):
        present = base
        for key in keys:
            present = present.where(F.col(key).isNotNull())
        numbered = with_row_index(
            present.select("_row", *TIME_ORDER, *keys), [*time_order(), F.col("_row")], "elapsed_seconds",
            partition_by=keys, name=name,
        ).select("_row", name)
        counts = numbered if counts is None else counts.join(numbered, "_row", "full")
    return counts


def entity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the 28 entity features of every transaction."""
    return entity_features(read_table(spark, data_dir, "card_txns"))


FEATURE_ORDER = ["time", *V_COLUMNS, "amount"]


def largest_features(txns: DataFrame, top: int = 10) -> DataFrame:
    """Per transaction, its ``top`` features by absolute value, with direction and sign counts.

    The ranking is per row over 30 values (array sort with a position
    tie-break), so it needs no shuffle beyond taking each id's latest copy.
    """
    latest = latest_copy(txns.select("transaction_id", "ingestion_timestamp", "elapsed_seconds", "amount", *V_COLUMNS))
    values = [clean_double("elapsed_seconds")] + [clean_double(c) for c in V_COLUMNS] + [clean_double("amount")]
    items = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("feature"), v.alias("value"))
        for i, (name, v) in enumerate(zip(FEATURE_ORDER, values))
    ])
    present = F.filter(items, lambda s: s["value"].isNotNull())
    ranked = F.array_sort(
        present,
        lambda a, b: F.when(F.abs(a["value"]) > F.abs(b["value"]), -1)
        .when(F.abs(a["value"]) < F.abs(b["value"]), 1)
        .otherwise(a["pos"] - b["pos"]),
    )
    chosen = F.slice(ranked, 1, top)
    per_txn = latest.select(
        "transaction_id",
        chosen.alias("_top"),
    ).select(
        "transaction_id", "_top",
        F.size(F.filter("_top", lambda s: s["value"] > 0)).alias("positives"),
        F.size(F.filter("_top", lambda s: s["value"] < 0)).alias("negatives"),
    )
    return per_txn.select("transaction_id", F.posexplode("_top").alias("_i", "_f"), "positives", "negatives").select(
        "transaction_id",
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_f.feature").alias("feature"),
        F.col("_f.value").alias("value"),
        F.when(F.col("_f.value") > 0, "increases").when(F.col("_f.value") < 0, "decreases").otherwise("none").alias("direction"),
        F.col("positives").cast("int"),
        F.col("negatives").cast("int"),
    )


def top_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: fallback explanation -- each transaction's ten largest features by magnitude."""
    return largest_features(read_table(spark, data_dir, "card_txns"))


def _top_sql() -> str:
    cols = [("time", "elapsed_seconds")] + [(c, c) for c in V_COLUMNS] + [("amount", "amount")]
    unions = "\n  UNION ALL ".join(
        f"SELECT transaction_id, {i} AS pos, '{name}' AS feature, {src} AS value FROM latest"
        for i, (name, src) in enumerate(cols)
    )
    return f"""
WITH latest AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), f AS (
  SELECT * FROM ({unions}) WHERE value IS NOT NULL AND NOT isnan(value)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY abs(value) DESC, pos) AS rank FROM f
)
SELECT transaction_id, CAST(rank AS INTEGER) AS rank, feature, value,
  CASE WHEN value > 0 THEN 'increases' WHEN value < 0 THEN 'decreases' ELSE 'none' END AS direction,
  CAST(count(*) FILTER (WHERE value > 0) OVER (PARTITION BY transaction_id) AS INTEGER) AS positives,
  CAST(count(*) FILTER (WHERE value < 0) OVER (PARTITION BY transaction_id) AS INTEGER) AS negatives
FROM r WHERE rank <= 10
"""


# Fallback explanation in plain SQL.
TOP_CONTRIBUTIONS_SQL = _top_sql()
