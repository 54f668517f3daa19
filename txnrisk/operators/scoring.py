"""Ensemble scoring over member scores: combination, calibration, gates, tuning, routing.

Member scores are columns of one row per (transaction, model version), so
combining them is column arithmetic.  Per-version fitted values (score
quantiles, moments) are small tables joined back by version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import agreement_confidence, ensemble_score, hash_uniform, risk_level, safe_ratio
from txnrisk.operators.ordering import exact_percentiles
from txnrisk.sources.tables import latest_copy, read_table


def isolation_vote_score(vote: str | Column = "isolation_vote") -> Column:
    """A +1 / -1 anomaly vote as a fraud score: (1 - vote) / 2."""
    v = F.col(vote) if isinstance(vote, str) else vote
    return (F.lit(1.0) - v.cast("double")) / F.lit(2.0)


def combine_members(scores: DataFrame) -> DataFrame:
    """Weighted ensemble score, decision at 0.5, agreement confidence and risk level."""
    b, f, m, i = F.col("boosted"), F.col("forest"), F.col("mlp"), isolation_vote_score()
    score = ensemble_score(b, f, m, i)
    return scores.select(
        "transaction_id", "model_version",
        score.alias("fraud_score"),
        F.when(score >= 0.5, 1).otherwise(0).alias("prediction"),
        agreement_confidence(b, f, m, i).alias("confidence"),
        risk_level(score).alias("risk_level"),
    )


def ensemble_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: ensemble score of every member-score row."""
    return combine_members(read_table(spark, data_dir, "member_scores"))


ENSEMBLE_SCORE_SQL = """
WITH s AS (
  SELECT transaction_id, model_version, coalesce(boosted, 0) AS b, coalesce(forest, 0) AS f, coalesce(mlp, 0) AS m,
         coalesce((1 - isolation_vote) / 2.0, 0) AS i
  FROM member_scores
), e AS (SELECT *, 0.5 * b + 0.3 * f + 0.15 * m + 0.05 * i AS score, (b + f + m + i) / 4 AS mu FROM s)
SELECT transaction_id, model_version, score AS fraud_score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction,
  1 - least(2 * ((b - mu) ^ 2 + (f - mu) ^ 2 + (m - mu) ^ 2 + (i - mu) ^ 2) / 4, 0.5) AS confidence,
  CASE WHEN score >= 0.9 THEN 'CRITICAL' WHEN score >= 0.7 THEN 'HIGH' WHEN score >= 0.5 THEN 'MEDIUM'
       WHEN score >= 0.3 THEN 'LOW' ELSE 'MINIMAL' END AS risk_level
FROM e
"""


def calibrated_anomaly(scores: DataFrame, contamination: float = 0.04, score: str = "isolation_score",
                       by: list[str] | None = None) -> DataFrame:
    """max(1 / (1 + exp((s - t) / (sigma + 1e-8))), 2c): t = quantile c of s, sigma = population std."""
    by = by or ["model_version"]
    rows = scores.where(F.col(score).isNotNull())
    t = exact_percentiles(rows, score, [contamination], by=by).select(*by, F.col("value").alias("_t"))
    s = rows.groupBy(*by).agg(F.stddev_pop(score).alias("_sigma"))
    fitted = t.join(s, by)
    x = F.col(score)
    curve = F.lit(1.0) / (F.lit(1.0) + F.exp((x - F.col("_t")) / (F.col("_sigma") + F.lit(1e-8))))
    return rows.join(F.broadcast(fitted), by).select(
        "transaction_id", *by, F.greatest(curve, F.lit(2.0 * contamination)).alias("calibrated")
    )


def calibrate_anomaly(spark: SparkSession, data_dir: str, contamination: float = 0.04) -> DataFrame:
    """Job: isolation scores mapped to fraud probabilities per model version."""
    return calibrated_anomaly(read_table(spark, data_dir, "member_scores"), contamination)


CALIBRATE_ANOMALY_SQL = """
WITH f AS (SELECT model_version, quantile_cont(isolation_score, 0.04) AS t, stddev_pop(isolation_score) AS sigma
           FROM member_scores WHERE isolation_score IS NOT NULL GROUP BY 1)
SELECT m.transaction_id, m.model_version,
       greatest(1 / (1 + exp((m.isolation_score - f.t) / (f.sigma + 1e-8))), 0.08) AS calibrated
FROM member_scores m JOIN f USING (model_version) WHERE m.isolation_score IS NOT NULL
"""


def labelled_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member scores joined to the label of the transaction's latest copy (labelled only)."""
    labels = latest_copy(read_table(spark, data_dir, "card_txns").select("transaction_id", "ingestion_timestamp", "is_fraud")).where(
        F.col("is_fraud").isNotNull()
    ).select("transaction_id", F.col("is_fraud").alias("label"))
    return read_table(spark, data_dir, "member_scores").join(labels, "transaction_id")


MEMBERS = [("boosted", "boosted"), ("forest", "forest"), ("mlp", "mlp")]


def member_gates(rows: DataFrame, min_recall: float = 0.80, max_fpr: float = 0.30) -> DataFrame:
    """Recall and FPR of each member; every gated member must pass (isolation is not gated)."""
    pos = F.col("label") == 1
    aggs = []
    for name, col in MEMBERS:
        present = F.col(col).isNotNull()
        flag = F.col(col) >= 0.5
        aggs += [
            F.count_if(present & flag & pos).alias(f"{name}_tp"), F.count_if(present & ~flag & pos).alias(f"{name}_fn"),
            F.count_if(present & flag & ~pos).alias(f"{name}_fp"), F.count_if(present & ~flag & ~pos).alias(f"{name}_tn"),
        ]
    present = F.col("isolation_vote").isNotNull()
    flag = F.col("isolation_vote") == -1
    aggs += [
        F.count_if(present & flag & pos).alias("isolation_tp"), F.count_if(present & ~flag & pos).alias("isolation_fn"),
        F.count_if(present & flag & ~pos).alias("isolation_fp"), F.count_if(present & ~flag & ~pos).alias("isolation_tn"),
    ]
    r = rows.agg(*aggs).first()
    out = []
    for name in ["boosted", "forest", "mlp", "isolation"]:
        tp, fn, fp, tn = (r[f"{name}_{k}"] for k in ("tp", "fn", "fp", "tn"))
        recall = tp / (tp + fn) if tp + fn else 0.0
        fpr = fp / (fp + tn) if fp + tn else 0.0
        passed = None if name == "isolation" else (recall >= min_recall and fpr <= max_fpr)
        out.append((name, recall, fpr, passed))
    out.append(("all", None, None, all(p for _, _, _, p in out if p is not None)))
    return rows.sparkSession.createDataFrame(out, "member string, recall double, fpr double, passed boolean")


MODEL_GATES_SQL = """
WITH latest AS (SELECT transaction_id, is_fraud FROM card_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1),
s AS (SELECT m.*, is_fraud = 1 AS fraud FROM member_scores m JOIN latest USING (transaction_id) WHERE is_fraud IS NOT NULL AND model_version = 'fx-2026.04.1'),
f AS (
  SELECT 'boosted' AS member, boosted >= 0.5 AS flagged, fraud FROM s UNION ALL SELECT 'forest', forest >= 0.5, fraud FROM s
  UNION ALL SELECT 'mlp', mlp >= 0.5, fraud FROM s UNION ALL SELECT 'isolation', isolation_vote = -1, fraud FROM s
), r AS (
  SELECT member, coalesce(count_if(flagged AND fraud) / nullif(count_if(fraud), 0), 0.0) AS recall,
    coalesce(count_if(flagged AND NOT fraud) / nullif(count_if(NOT fraud), 0), 0.0) AS fpr
  FROM f WHERE flagged IS NOT NULL GROUP BY 1
), g AS (SELECT *, CASE WHEN member <> 'isolation' THEN recall >= 0.80 AND fpr <= 0.30 END AS passed FROM r)
FROM g UNION ALL SELECT 'all', NULL, NULL, bool_and(passed) FROM g
"""


def model_gates(spark: SparkSession, data_dir: str, model_version: str = "fx-2026.04.1",
                min_recall: float = 0.80, max_fpr: float = 0.30) -> DataFrame:
    """Job: recall and FPR gates of each ensemble member of one model version."""
    rows = labelled_member_scores(spark, data_dir).where(F.col("model_version") == model_version)
    return member_gates(rows, min_recall, max_fpr)


# Candidate percentiles of the isolation score for the anomaly threshold.
THRESHOLD_PERCENTILES = [5, 10, 20, 30, 50]


def anomaly_thresholds(rows: DataFrame, percentiles: list[int] = THRESHOLD_PERCENTILES) -> DataFrame:
    """Per version, the percentile threshold maximising 0.7 recall + 0.2 precision - 0.1 FPR."""
    rows = rows.where(F.col("isolation_score").isNotNull())
    q = exact_percentiles(rows, "isolation_score", [p / 100 for p in percentiles], by=["model_version"]).select(
        "model_version", F.round(F.col("q") * 100).cast("int").alias("percentile"), F.col("value").alias("threshold")
    )
    flagged = F.col("isolation_score") < F.col("threshold")
    pos = F.col("label") == 1
    counts = rows.join(F.broadcast(q), "model_version").groupBy("model_version", "percentile", "threshold").agg(
        F.count_if(flagged & pos).alias("tp"), F.count_if(flagged & ~pos).alias("fp"),
        F.count_if(~flagged & pos).alias("fn"), F.count_if(~flagged & ~pos).alias("tn"),
    )
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    fpr = safe_ratio(F.col("fp"), F.col("fp") + F.col("tn"))
    scored = counts.select(
        "model_version", "percentile", "threshold", recall.alias("recall"), precision.alias("precision"), fpr.alias("fpr"),
        (F.lit(0.7) * recall + F.lit(0.2) * precision - F.lit(0.1) * fpr).alias("objective"),
    )
    best = scored.groupBy("model_version").agg(
        F.min_by(F.struct("percentile", "threshold", "recall", "precision", "fpr", "objective"),
                 F.struct((-F.col("objective")).alias("o"), F.col("percentile").alias("p"))).alias("b")
    )
    return best.select("model_version", "b.*")


def tune_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: best isolation-score percentile threshold per model version."""
    return anomaly_thresholds(labelled_member_scores(spark, data_dir))


TUNE_ANOMALY_THRESHOLD_SQL = """
WITH latest AS (
  SELECT transaction_id, is_fraud FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), r AS (
  SELECT m.model_version, m.isolation_score AS s, l.is_fraud AS label
  FROM member_scores m JOIN latest l USING (transaction_id)
  WHERE l.is_fraud IS NOT NULL AND m.isolation_score IS NOT NULL
), q AS (
  SELECT model_version, unnest([5, 10, 20, 30, 50]) AS percentile,
         unnest(quantile_cont(s, [0.05, 0.1, 0.2, 0.3, 0.5])) AS threshold
  FROM r GROUP BY 1
), c AS (
  SELECT q.model_version, q.percentile, q.threshold,
    count(*) FILTER (WHERE s < threshold AND label = 1) AS tp, count(*) FILTER (WHERE s < threshold AND label <> 1) AS fp,
    count(*) FILTER (WHERE s >= threshold AND label = 1) AS fn, count(*) FILTER (WHERE s >= threshold AND label <> 1) AS tn
  FROM r JOIN q USING (model_version) GROUP BY 1, 2, 3
), m AS (
  SELECT *, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
            coalesce(fp / nullif(fp + tn, 0), 0.0) AS fpr FROM c
)
SELECT model_version, CAST(percentile AS INTEGER) AS percentile, threshold, recall, precision, fpr,
       0.7 * recall + 0.2 * precision - 0.1 * fpr AS objective
FROM m QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY 0.7 * recall + 0.2 * precision - 0.1 * fpr DESC, percentile) = 1
"""


def canary_routes(txns: DataFrame, percent: float = 10.0) -> DataFrame:
    """Stable routing: 'challenger' when u('canary', id) < percent / 100."""
    ids = txns.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    return ids.select(
        "transaction_id",
        F.when(hash_uniform("canary", "transaction_id") < F.lit(percent / 100.0), "challenger").otherwise("champion").alias("route"),
    )


def route_canary(spark: SparkSession, data_dir: str, percent: float = 10.0) -> DataFrame:
    """Job: route a fixed share of transactions to the challenger by a stable hash."""
    return canary_routes(read_table(spark, data_dir, "card_txns"), percent)


ROUTE_CANARY_SQL = """
SELECT DISTINCT transaction_id,
  CASE WHEN ('0x' || substr(md5('canary:' || transaction_id), 1, 8))::BIGINT / 4294967296.0 < 0.1
       THEN 'challenger' ELSE 'champion' END AS route
FROM card_txns WHERE transaction_id IS NOT NULL
"""
