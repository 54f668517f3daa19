"""Batch preparation job: load, clean, validate, preprocess and build the behavioural feature table.

Stage row counts are counts of checkpointed stage outputs (cheap scans of
already-materialised data); the feature table is written once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import V_COLUMNS, clean_double
from txnrisk.operators.cleaning import impute
from txnrisk.operators.features import behavioural_frame
from txnrisk.session import cut_lineage, fresh_dir, job_dir
from txnrisk.sources.tables import read_table

REQUIRED = ["transaction_id", "amount", *V_COLUMNS]


def prepare(txns: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    counts: dict[str, int] = {}
    counts["loaded"] = txns.count()
    unique = cut_lineage(txns.dropDuplicates())
    counts["deduplicated"] = unique.count()
    texts = [f.name for f in unique.schema.fields if f.dataType.typeName() == "string"]
    imputed = impute(unique, ["amount"], texts)
    counts["imputed"] = counts["deduplicated"]
    missing = [c for c in REQUIRED if c not in imputed.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    counts["validated"] = counts["imputed"]
    labelled = cut_lineage(imputed.where(F.col("is_fraud").isNotNull()))
    counts["labelled"] = labelled.count()
    return labelled, counts


def feature_table(labelled: DataFrame) -> DataFrame:
    """v1..v28, scaled amount, behavioural features and the label, per labelled row."""
    amt = clean_double("amount")
    m = labelled.agg(F.avg(amt).alias("m"), F.stddev_pop(amt).alias("s")).first()
    if m["m"] is None:
        scaled = F.lit(None).cast("double")
    else:
        scaled = F.lit(0.0) if not m["s"] else (amt - F.lit(m["m"])) / F.lit(m["s"])
    rows = labelled.withColumn("amount_scaled", scaled).withColumn("label", F.col("is_fraud"))
    frame = behavioural_frame(rows, keep=[*V_COLUMNS, "amount_scaled", "label"])
    return frame.select("transaction_id", *V_COLUMNS, "amount_scaled", "amt_rollmean_10", "amt_rollstd_10", "amt_z",
                        "amt_ewm_mean", "amt_ewm_std", "hour", "dayofweek", "geo_risk", "label")


def batch_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job: row counts of each batch preparation stage; the feature table is written out."""
    labelled, counts = prepare(read_table(spark, data_dir, "card_txns"))
    features = feature_table(labelled)
    target = fresh_dir(out_dir or job_dir(spark, "feature_table"))
    features.write.parquet(target)
    counts["featured"] = spark.read.parquet(target).count()
    order = ["loaded", "deduplicated", "imputed", "validated", "labelled", "featured"]
    result = spark.createDataFrame([(s, int(counts[s])) for s in order], "stage string, rows bigint")
    result.withColumn("feature_table", F.lit(target)).withColumn("recorded_at", F.current_timestamp()) \
        .write.mode("append").parquet(job_dir(spark, "batch_etl_counts"))
    return result


BATCH_ETL_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_txns)
SELECT 'loaded' AS stage, (SELECT count(*) FROM card_txns) AS rows
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM d)
UNION ALL SELECT 'imputed', (SELECT count(*) FROM d)
UNION ALL SELECT 'validated', (SELECT count(*) FROM d)
UNION ALL SELECT 'labelled', (SELECT count(*) FROM d WHERE is_fraud IS NOT NULL)
UNION ALL SELECT 'featured', (SELECT count(*) FROM d WHERE is_fraud IS NOT NULL)
"""
