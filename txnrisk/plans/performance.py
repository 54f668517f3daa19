"""Model performance jobs: daily tracking, training trigger, champion/challenger decision.

Daily tracking joins the day's predictions to analyst-reviewed truth and
reuses the grouped confusion counts and curve-based AUC of
``operators.evaluation``.  The registry (``model_versions``) is a small
table read as parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import DEFAULT_AS_OF, ensemble_score, parse_as_of, safe_ratio, ts_literal
from txnrisk.operators.evaluation import auc_table, confusion_counts
from txnrisk.operators.scoring import isolation_vote_score
from txnrisk.session import job_dir
from txnrisk.sources.tables import latest_copy, read_table

# Baseline used when no production model was registered in the last 30 days.
FALLBACK_BASELINE = {"recall": 0.80, "f1": 0.77, "auc_roc": 0.85}
# Performance limits: minimum recall and precision, maximum false-positive rate.
LIMITS = {"recall": 0.80, "precision": 0.75, "fpr": 0.05}


def reviewed_predictions(predictions: DataFrame, txns: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    end = parse_as_of(as_of)
    day = predictions.where(
        (F.col("created_at") >= ts_literal(end - dt.timedelta(hours=24))) & (F.col("created_at") < ts_literal(end))
        & F.col("prediction").isNotNull()
    )
    asked = txns.join(day.select("transaction_id").distinct(), "transaction_id", "left_semi")
    truth = latest_copy(asked.select("transaction_id", "ingestion_timestamp", "analyst_reviewed", "is_fraud")).where(
        F.col("analyst_reviewed") & F.col("is_fraud").isNotNull()
    ).select("transaction_id", F.col("is_fraud").alias("label"))
    return day.join(truth, "transaction_id")


def production_baseline(models: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> dict[str, float]:
    end = parse_as_of(as_of)
    recent = models.where(
        F.col("is_production") & (F.col("registered_at") >= ts_literal(end - dt.timedelta(days=days)))
        & (F.col("registered_at") < ts_literal(end))
    )
    r = recent.agg(F.count(F.lit(1)).alias("n"), F.avg("recall").alias("recall"), F.avg("f1_score").alias("f1"),
                   F.avg("auc_roc").alias("auc_roc")).first()
    if not r["n"]:
        return dict(FALLBACK_BASELINE)
    return {k: (r[k] if r[k] is not None else FALLBACK_BASELINE[k]) for k in FALLBACK_BASELINE}


def daily_performance(rows: DataFrame, baseline: dict[str, float], margin: float = 0.05) -> DataFrame:
    c = confusion_counts(rows)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    precision, recall, fpr = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(fp, fp + tn)
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    scored = rows.where(F.col("probability").isNotNull() & ~F.isnan("probability"))
    auc = auc_table(scored).select("model_version", "roc_auc")
    t = c.select("model_version", "tp", "fp", "tn", "fn", precision.alias("precision"), recall.alias("recall"),
                 f1.alias("f1"), fpr.alias("fpr")).join(auc, "model_version", "left")
    degraded = (
        (F.col("recall") < F.lit(baseline["recall"] - margin))
        | (F.col("f1") < F.lit(baseline["f1"] - margin))
        | F.coalesce(F.col("roc_auc") < F.lit(baseline["auc_roc"] - margin), F.lit(False))
    )
    breaches = (
        (F.col("recall") < LIMITS["recall"]).cast("int") + (F.col("precision") < LIMITS["precision"]).cast("int")
        + (F.col("fpr") > LIMITS["fpr"]).cast("int")
    )
    return t.select("model_version", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "fpr", "roc_auc",
                    degraded.alias("degraded"), breaches.cast("int").alias("breaches"))


def daily_performance_tracking(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """Job: per-version quality of the day's reviewed predictions, with baseline comparison and breaches."""
    base = out_dir or job_dir(spark, "model_performance")
    rows = reviewed_predictions(read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "card_txns"), as_of)
    result = daily_performance(rows, production_baseline(read_table(spark, data_dir, "model_versions"), as_of)).cache()
    stamp = ts_literal(parse_as_of(as_of))
    result.withColumn("as_of", stamp).write.mode("append").parquet(base + "/daily")
    violations = result.select(
        "model_version",
        F.explode(F.array(
            F.when(F.col("recall") < LIMITS["recall"], F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("value"), F.lit(LIMITS["recall"]).alias("limit"))),
            F.when(F.col("precision") < LIMITS["precision"], F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value"), F.lit(LIMITS["precision"]).alias("limit"))),
            F.when(F.col("fpr") > LIMITS["fpr"], F.struct(F.lit("fpr").alias("metric"), F.col("fpr").alias("value"), F.lit(LIMITS["fpr"]).alias("limit"))),
        )).alias("v"),
    ).where(F.col("v").isNotNull()).select("model_version", "v.*").withColumn("as_of", stamp)
    violations.write.mode("append").parquet(base + "/violations")
    return result


def training_conditions(drift: DataFrame, predictions: DataFrame, models: DataFrame, as_of: str = DEFAULT_AS_OF,
                        score_floor: float = 0.85, max_model_age_days: int = 7) -> DataFrame:
    end = parse_as_of(as_of)
    week = ts_literal(end - dt.timedelta(days=7))
    breach = drift.where(
        F.col("threshold_exceeded") & F.upper(F.trim("severity")).isin("HIGH", "CRITICAL")
        & (F.col("measured_at") >= week) & (F.col("measured_at") < ts_literal(end))
    ).limit(1).count() > 0
    days = predictions.where(
        (F.col("created_at") >= ts_literal(end - dt.timedelta(days=7))) & (F.col("created_at") < ts_literal(end))
        & F.col("probability").isNotNull()
    ).groupBy(F.to_date("created_at").alias("day")).agg(F.avg("probability").alias("mean_score"))
    low_days = days.where(F.col("mean_score") < score_floor).count()
    recent_model = models.where(
        (F.col("registered_at") >= ts_literal(end - dt.timedelta(days=max_model_age_days))) & (F.col("registered_at") <= ts_literal(end))
    ).limit(1).count() > 0
    stale = not recent_model
    spark = drift.sparkSession
    return spark.createDataFrame(
        [(breach, int(low_days), stale, bool(breach or low_days > 0 or stale))],
        "drift_breach boolean, low_score_days int, model_stale boolean, should_train boolean",
    )


def training_trigger(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: decide whether to start training from drift, daily scores and model age."""
    return training_conditions(read_table(spark, data_dir, "drift_metrics"), read_table(spark, data_dir, "predictions"),
                               read_table(spark, data_dir, "model_versions"), as_of)


TRAINING_TRIGGER_SQL = """
WITH b AS (
  SELECT count(*) > 0 AS drift_breach FROM drift_metrics
  WHERE threshold_exceeded AND upper(trim(severity)) IN ('HIGH', 'CRITICAL')
    AND measured_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 7 DAY AND measured_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
), d AS (
  SELECT CAST(count(*) AS INTEGER) AS low_score_days FROM (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, avg(probability) AS m FROM predictions
    WHERE probability IS NOT NULL AND created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 7 DAY
      AND created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    GROUP BY 1) WHERE m < 0.85
), m AS (
  SELECT count(*) = 0 AS model_stale FROM model_versions
  WHERE registered_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 7 DAY AND registered_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
)
SELECT drift_breach, low_score_days, model_stale, drift_breach OR low_score_days > 0 OR model_stale AS should_train
FROM b, d, m
"""


def version_scores(scores: DataFrame) -> DataFrame:
    """Ensemble score per (transaction, version) from member scores; a null member counts 0."""
    return scores.select(
        "transaction_id", "model_version",
        ensemble_score(F.col("boosted"), F.col("forest"), F.col("mlp"), isolation_vote_score()).alias("score"),
    )


def compare_versions(scores: DataFrame, txns: DataFrame, models: DataFrame, challenger: str = "fx-2026.04.2",
                     min_recall: float = 0.30, max_fpr: float = 0.03, min_gain: float = 0.01) -> DataFrame:
    """Champion and challenger on the same labelled transactions, and the promotion decision."""
    spark = scores.sparkSession
    champ_row = models.where(F.col("is_production")).orderBy(F.col("registered_at").desc()).select("model_version").first()
    champion = champ_row["model_version"] if champ_row else None
    labels = latest_copy(txns.select("transaction_id", "ingestion_timestamp", "is_fraud")).where(F.col("is_fraud").isNotNull()).select(
        "transaction_id", F.col("is_fraud").alias("label")
    )
    v = version_scores(scores)
    chal = v.where(F.col("model_version") == challenger).select("transaction_id", F.col("score").alias("chal"))
    if champion is not None:
        champ = v.where(F.col("model_version") == champion).select("transaction_id", F.col("score").alias("champ"))
        both = chal.join(champ, "transaction_id").join(labels, "transaction_id")
    else:
        both = chal.join(labels, "transaction_id").withColumn("champ", F.lit(None).cast("double"))

    def metrics(col: str) -> list:
        flag = F.col(col) >= 0.5
        pos = F.col("label") == 1
        return [F.count_if(flag & pos).alias(f"{col}_tp"), F.count_if(flag & ~pos).alias(f"{col}_fp"),
                F.count_if(~flag & pos).alias(f"{col}_fn"), F.count_if(~flag & ~pos).alias(f"{col}_tn")]

    r = both.agg(F.count(F.lit(1)).alias("n"), *metrics("chal"), *metrics("champ")).first()

    def summary(prefix: str) -> tuple[float, float, float]:
        tp, fp, fn, tn = (r[f"{prefix}_{k}"] for k in ("tp", "fp", "fn", "tn"))
        recall = tp / (tp + fn) if tp + fn else 0.0
        fpr = fp / (fp + tn) if fp + tn else 0.0
        precision = tp / (tp + fp) if tp + fp else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        return recall, fpr, f1

    c_recall, c_fpr, c_f1 = summary("chal")
    if champion is None:
        promote = True
        rows = [("challenger", challenger, int(r["n"]), c_recall, c_fpr, c_f1, promote)]
    else:
        h_recall, h_fpr, h_f1 = summary("champ")
        gain_ok = c_f1 > 0 if h_f1 == 0 else c_f1 >= h_f1 * (1 + min_gain)
        promote = c_recall >= min_recall and c_fpr <= max_fpr and gain_ok
        rows = [("champion", champion, int(r["n"]), h_recall, h_fpr, h_f1, promote),
                ("challenger", challenger, int(r["n"]), c_recall, c_fpr, c_f1, promote)]
    return spark.createDataFrame(rows, "role string, model_version string, rows bigint, recall double, fpr double, f1 double, promote boolean")


CHAMPION_CHALLENGER_SQL = """
WITH latest AS (SELECT transaction_id, is_fraud FROM card_txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1),
champion AS (SELECT model_version FROM model_versions WHERE is_production),
s AS (
  SELECT transaction_id, CASE model_version WHEN 'fx-2026.04.2' THEN 'challenger' ELSE 'champion' END AS role, model_version,
    0.50 * coalesce(boosted, 0) + 0.30 * coalesce(forest, 0) + 0.15 * coalesce(mlp, 0) + 0.05 * coalesce((1 - isolation_vote) / 2.0, 0) >= 0.5 AS flagged
  FROM member_scores WHERE model_version = 'fx-2026.04.2' OR model_version IN (FROM champion)
), e AS (
  SELECT s.*, is_fraud = 1 AS fraud FROM s JOIN latest USING (transaction_id)
  WHERE is_fraud IS NOT NULL QUALIFY count(DISTINCT role) OVER (PARTITION BY transaction_id) = 2
), m AS (
  SELECT role, model_version, count(*) AS rows, coalesce(count_if(flagged AND fraud) / nullif(count_if(fraud), 0), 0.0) AS recall,
    coalesce(count_if(flagged AND NOT fraud) / nullif(count_if(NOT fraud), 0), 0.0) AS fpr,
    coalesce(2 * count_if(flagged AND fraud) / nullif(count_if(flagged) + count_if(fraud), 0), 0.0) AS f1
  FROM e GROUP BY 1, 2
)
SELECT m.*, n.recall >= 0.30 AND n.fpr <= 0.03 AND (CASE WHEN o.f1 = 0 THEN n.f1 > 0 ELSE n.f1 >= 1.01 * o.f1 END) AS promote
FROM m, (FROM m WHERE role = 'challenger') n, (FROM m WHERE role = 'champion') o
"""


def champion_challenger(spark: SparkSession, data_dir: str, challenger: str = "fx-2026.04.2") -> DataFrame:
    """Job: compare the challenger with the production champion and decide promotion."""
    return compare_versions(read_table(spark, data_dir, "member_scores"), read_table(spark, data_dir, "card_txns"),
                            read_table(spark, data_dir, "model_versions"), challenger)


def _daily_sql() -> str:
    return """
WITH latest AS (
  SELECT transaction_id, analyst_reviewed, is_fraud FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC) = 1
), s AS (
  SELECT p.model_version, p.prediction, p.probability, l.is_fraud AS label FROM predictions p JOIN latest l USING (transaction_id)
  WHERE p.created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 24 HOUR AND p.created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    AND p.prediction IS NOT NULL AND l.analyst_reviewed AND l.is_fraud IS NOT NULL
), c AS (
  SELECT model_version,
    count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
    count(*) FILTER (WHERE prediction <> 1 AND label <> 1) AS tn, count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn
  FROM s GROUP BY 1
), pts AS (SELECT model_version, probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
           FROM s GROUP BY 1, 2),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb FROM pts),
auc AS (SELECT model_version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (coalesce(nb, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
        FROM cum GROUP BY 1),
base AS (
  SELECT CASE WHEN count(*) = 0 THEN 0.80 ELSE avg(recall) END AS br, CASE WHEN count(*) = 0 THEN 0.77 ELSE avg(f1_score) END AS bf,
         CASE WHEN count(*) = 0 THEN 0.85 ELSE avg(auc_roc) END AS ba
  FROM model_versions WHERE is_production AND registered_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' - INTERVAL 30 DAY
    AND registered_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
), m AS (
  SELECT c.*, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
         coalesce(fp / nullif(fp + tn, 0), 0.0) AS fpr, auc.roc_auc FROM c LEFT JOIN auc USING (model_version)
)
SELECT model_version, tp, fp, tn, fn, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, fpr, roc_auc,
  recall < br - 0.05 OR coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) < bf - 0.05
    OR coalesce(roc_auc < ba - 0.05, false) AS degraded,
  CAST((recall < 0.80)::INT + (precision < 0.75)::INT + (fpr > 0.05)::INT AS INTEGER) AS breaches
FROM m, base
"""


# Daily performance of reviewed predictions in plain SQL.
DAILY_PERFORMANCE_TRACKING_SQL = _daily_sql()
