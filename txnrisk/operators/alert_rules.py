"""Alert rules replayed over stored readings: what fired, when, and when it cleared.

Two kinds of rule need two kinds of timeline.  A rule on an instance's gauges goes by
its readings: a run of successive readings breaks it, and a missing reading says nothing.
A rule on jobs or on service quality goes by time: its condition holds over spans of
time, also where nothing is reported, because silence can be the very thing to report.
Such conditions are kept as changes, ``+1`` where a reason to alert begins and ``-1``
where it ends, with reasons against it counted the same way; running sums then give the spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.operators.monitoring import minute_metrics, sustained
from txnrisk.sources.tables import read_table
from txnrisk.sources.topic import FEATURE_FIELDS, numeric, parse_messages

DEFAULT_AS_OF = "2026-05-01T00:00:00Z"
ALERT_COLUMNS = ["rule", "severity", "service", "instance", "started_at", "fired_at", "resolved_at"]
CPU_WINDOW_S = 300

# Rules on time: severity and seconds that the condition must last.
TIME_RULES = {
    "DriftDetectionFailure": ("warning", 300),
    "TrainingPipelineStuck": ("warning", 1800),
    "ModelRetrainingNeeded": ("info", 3600),
    "ModelDriftDetected": ("warning", 600),
    "FeatureDriftDetected": ("warning", 600),
    "DataPipelineFailure": ("critical", 300),
    "DataQualityIssues": ("warning", 300),
    "ModelAccuracyDrop": ("critical", 900),
    "HighFalsePositiveRate": ("warning", 600),
    "LowPredictionVolume": ("info", 900),
}


def single_readings(gauges: DataFrame) -> DataFrame:
    """One reading per service, instance and time: that with the largest reading_id."""
    key = ["service", "instance", "measured_at"]
    rest = [c for c in gauges.columns if c not in (*key, "reading_id")]
    return gauges.groupBy(*key).agg(F.max_by(F.struct(*rest), "reading_id").alias("_r")).select(*key, "_r.*")


def with_cpu_share(readings: DataFrame, window_s: int = CPU_WINDOW_S) -> DataFrame:
    """Add ``cpu_share``: CPU seconds per second over the last ``window_s`` seconds of known readings.

    The counter starts again at 0 when an instance restarts, so a fall counts as growth from 0.
    """
    known = F.col("cpu_seconds_total").isNotNull()
    order = Window.partitionBy("service", "instance", known).orderBy("measured_at")
    before = F.lag("cpu_seconds_total").over(order)
    grown = F.when(F.col("cpu_seconds_total") >= before, F.col("cpu_seconds_total") - before).otherwise(F.col("cpu_seconds_total"))
    recent = Window.partitionBy("service", "instance", known).orderBy(F.unix_micros("measured_at")).rangeBetween(-window_s * 1_000_000, 0)
    lasted = (F.unix_micros("measured_at") - F.first(F.unix_micros("measured_at")).over(recent)) / 1e6
    rows = readings.withColumn("_grown", F.coalesce(grown, F.lit(0.0)))
    share = (F.sum("_grown").over(recent) - F.first("_grown").over(recent)) / F.nullif(lasted, F.lit(0.0))
    return rows.withColumn("cpu_share", F.when(known, share)).drop("_grown")


def health_alerts(gauges: DataFrame) -> DataFrame:
    """Every run of an instance's readings that broke a health rule for long enough.

    An alert fires at the first reading at least the rule's duration after the run began, and
    is resolved by the next reading after the run.  A null value breaks no rule.  An instance has
    about a reading a minute, so its series stays small however many instances there are.
    """
    slow = F.col("service") == "training"
    rule = lambda name, severity, seconds, broken: F.struct(
        F.lit(name).alias("rule"), severity.alias("severity"), seconds.alias("_for"), F.coalesce(broken, F.lit(False)).alias("_broken")
    )
    critical, warning = F.lit("critical"), F.lit("warning")
    rules = F.array(
        rule("ServiceDown", F.when(slow, warning).otherwise(critical), F.when(slow, 600).otherwise(300), ~F.col("is_up")),
        rule("DataPipelineBacklog", warning, F.lit(600), F.col("queue_size") > 1000),
        rule("HighMemoryUsage", warning, F.lit(300), F.col("memory_bytes") > 0.9 * F.col("memory_limit_bytes")),
        rule("HighCPUUsage", warning, F.lit(300), F.col("cpu_share") > 0.8),
        rule("DiskSpaceLow", critical, F.lit(300), F.col("disk_free_bytes") < 0.1 * F.col("disk_size_bytes")),
    )
    series = ["service", "instance", "rule"]
    order = Window.partitionBy(*series).orderBy("measured_at")
    judged = with_cpu_share(single_readings(gauges)).select("service", "instance", "measured_at", F.explode(rules).alias("_r")).select("*", "_r.*")
    begins = F.col("_broken") & ~F.coalesce(F.lag("_broken").over(order), F.lit(False))
    runs = judged.select("*", F.sum(begins.cast("int")).over(order).alias("_run"), F.lead("measured_at").over(order).alias("_next")).where("_broken")
    started = F.min("measured_at").over(Window.partitionBy(*series, "_run"))
    late = F.when(F.unix_micros("measured_at") - F.unix_micros("started_at") >= F.col("_for").cast("long") * 1_000_000, F.col("measured_at"))
    return (
        runs.withColumn("started_at", started)
        .groupBy(*series, "_run", "severity", "started_at")
        .agg(F.min(late).alias("fired_at"), F.max_by("_next", "measured_at").alias("resolved_at"))
        .where("fired_at is not null")
        .select(*ALERT_COLUMNS)
    )


def service_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: alerts on service health, memory, CPU, disk space and backlog from the instances' readings."""
    return health_alerts(read_table(spark, data_dir, "service_gauges"))


# ---------------------------------------------------------------- conditions over time


def held(rule: str, spans: DataFrame, against: bool = False) -> DataFrame:
    """Changes from ``spans(since, until)`` in which a reason for ``rule``, or ``against`` it, holds; a null end is open."""
    begin, end = (F.struct(F.col(c).alias("at"), F.lit(n).alias("n")) for c, n in (("since", 1), ("until", -1)))
    changes = spans.select(F.explode(F.array(begin, end)).alias("_c")).where("_c.at is not null")
    n, none = F.col("_c.n"), F.lit(0)
    return changes.select(F.lit(rule).alias("rule"), "_c.at", (none if against else n).alias("reasons"), (n if against else none).alias("excuses"))


def condition_spans(changes: DataFrame, as_of: str) -> DataFrame:
    """``(rule, started_at, resolved_at)``: longest spans up to ``as_of`` with a reason and no excuse.

    Spans that still last then have no end.
    """
    order = Window.partitionBy("rule").orderBy("at")
    sums = changes.where(F.col("at") < F.lit(as_of).cast("timestamp")).groupBy("rule", "at").agg(F.sum("reasons").alias("_r"), F.sum("excuses").alias("_e"))
    holds = (F.sum("_r").over(order) > 0) & (F.sum("_e").over(order) == 0)
    states = sums.select("rule", "at", holds.alias("_holds"))
    turns = states.withColumn("_before", F.coalesce(F.lag("_holds").over(order), F.lit(False))).where("_holds <> _before")
    return turns.select("rule", F.col("at").alias("started_at"), F.lead("at").over(order).alias("resolved_at"), "_holds").where("_holds").drop("_holds")


def timed_alerts(changes: DataFrame, as_of: str, rules: dict = TIME_RULES) -> DataFrame:
    """Alerts ``(rule, severity, started_at, fired_at, resolved_at)`` whose condition lasted as long as its rule asks."""
    spark = changes.sparkSession
    known = spark.createDataFrame([(name, *rule) for name, rule in rules.items()], "rule string, severity string, _for int")
    lasted = F.unix_micros(F.coalesce("resolved_at", F.lit(as_of).cast("timestamp"))) - F.unix_micros("started_at")
    fired = F.timestamp_micros(F.unix_micros("started_at") + F.col("_for").cast("long") * 1_000_000)
    spans = condition_spans(changes, as_of).join(F.broadcast(known), "rule")
    return spans.where(lasted >= F.col("_for").cast("long") * 1_000_000).select("rule", "severity", "started_at", fired.alias("fired_at"), "resolved_at")


def overdue(runs: DataFrame, at: str, limit_s: int) -> DataFrame:
    """Spans ``(since, until)`` in which the latest run is more than ``limit_s`` seconds old; none before the first run."""
    times = runs.select(F.col(at).alias("_at")).where("_at is not null").distinct()
    due = F.timestamp_micros(F.unix_micros("_at") + F.lit(limit_s * 1_000_000))
    following = times.select(due.alias("since"), F.lead("_at").over(Window.partitionBy(F.lit(0)).orderBy("_at")).alias("until"))
    return following.where("until is null or since < until")


def service_down(gauges: DataFrame, service: str) -> DataFrame:
    """Spans ``(since, until)`` in which the latest reading of every instance of ``service`` is down.

    An instance without a reading yet counts as up.
    """
    readings = single_readings(gauges.where(F.col("service") == service).select("service", "instance", "measured_at", "reading_id", "is_up"))
    mine = Window.partitionBy("instance").orderBy("measured_at")
    turns = readings.withColumn("_was_up", F.coalesce(F.lag("is_up").over(mine), F.lit(True))).where("is_up <> _was_up")
    instances = readings.agg(F.count_distinct("instance")).first()[0]
    order = Window.partitionBy(F.lit(0)).orderBy("measured_at")
    changes = turns.groupBy("measured_at").agg(F.sum(F.when(F.col("is_up"), -1).otherwise(1)).alias("_n"))
    states = changes.select("measured_at", (F.sum("_n").over(order) == instances).alias("_down"))
    states = states.withColumn("_before", F.coalesce(F.lag("_down").over(order), F.lit(False))).where("_down <> _before")
    return states.select(F.col("measured_at").alias("since"), F.lead("measured_at").over(order).alias("until"), "_down").where("_down").drop("_down")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def stale_job_changes(metrics: DataFrame, models: DataFrame, gauges: DataFrame) -> DataFrame:
    """Changes of the rules on jobs that stopped running and on a model grown old."""
    return _union([
        held("DriftDetectionFailure", overdue(metrics, "measured_at", 3600)),
        held("DriftDetectionFailure", service_down(gauges, "drift"), against=True),
        held("TrainingPipelineStuck", overdue(models, "registered_at", 24 * 3600)),
        held("ModelRetrainingNeeded", overdue(models, "registered_at", 30 * 24 * 3600)),
    ])


def _known_until(spark: SparkSession, data_dir: str, as_of: str, **times: str) -> list[DataFrame]:
    """The tables with their rows up to ``as_of`` by the named time columns."""
    return [read_table(spark, data_dir, name).where(F.col(at) <= F.lit(as_of).cast("timestamp")) for name, at in times.items()]


def stale_job_alerts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: alerts on drift monitoring without a recent run, training without a recent success and an old model."""
    tables = _known_until(spark, data_dir, as_of, drift_metrics="measured_at", model_versions="registered_at", service_gauges="measured_at")
    return timed_alerts(stale_job_changes(*tables), as_of)


def _buckets(rows: DataFrame, at: str, seconds: int, *sums: Column) -> DataFrame:
    """Sums per bucket of ``seconds``, with the bucket as ``since`` and ``until``."""
    start = F.floor(F.unix_seconds(at) / seconds) * seconds
    return rows.groupBy(start.alias("_b")).agg(*sums).select(
        "*", F.timestamp_seconds("_b").alias("since"), F.timestamp_seconds(F.col("_b") + seconds).alias("until")
    )


def quality_changes(metrics: DataFrame, messages: DataFrame, labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Changes of the rules on drift scores, the topic's records, reviewed predictions and prediction volume.

    A drift score holds until the next run.  Records and predictions count in buckets of five
    minutes, reviewed predictions in hours; only low volume holds where there are none at all.
    """
    runs = metrics.groupBy("measured_at").agg(
        F.max(F.when(F.col("metric_name") == "drifted_share", F.col("metric_value"))).alias("_share"),
        F.max(F.when((F.col("metric_type") == "data_drift") & (F.col("metric_name") == "psi"), F.col("metric_value"))).alias("_psi"),
    ).select("*", F.col("measured_at").alias("since"), F.lead("measured_at").over(Window.partitionBy(F.lit(0)).orderBy("measured_at")).alias("until"))
    n = F.count("*").alias("_n")
    values = F.array(*[numeric(F.col(f"payload.{name}")) for name in FEATURE_FIELDS])
    invalid = ~F.col("is_object") | F.exists(values, lambda value: value.isNull() | F.isnan(value))
    records = _buckets(parse_messages(messages), "published_at", 300, n, F.count_if(~F.col("is_object")).alias("_failed"), F.count_if(invalid).alias("_invalid"))
    reviewed = _buckets(labels.where("analyst_label is not null"), "labeled_at", 3600, n,
                        F.count_if(F.col("predicted_label") == F.col("analyst_label")).alias("_right"),
                        F.count_if((F.col("predicted_label") == 1) & (F.col("analyst_label") == 0)).alias("_false_alarms"))
    volume = _buckets(predictions, "created_at", 300, n)
    return _union([
        held("ModelDriftDetected", runs.where("_share > 0.7")),
        held("FeatureDriftDetected", runs.where("_psi > 0.8")),
        held("DataPipelineFailure", records.where("_failed > 0.1 * _n")),
        held("DataQualityIssues", records.where("_invalid > 5 * 300")),
        held("ModelAccuracyDrop", reviewed.where("_right < 0.85 * _n")),
        held("HighFalsePositiveRate", reviewed.where("_false_alarms > 0.15 * _n")),
        held("LowPredictionVolume", volume.agg(F.min("since").alias("since")).withColumn("until", F.lit(None).cast("timestamp"))),
        held("LowPredictionVolume", volume.where("_n >= 300"), against=True),
    ])


def sustained_alerts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Job: every service alert that fired, over request log, gauges, jobs, drift, topic and served quality.

    One row per rule, instance (null where the rule is about none) and unbroken time in which
    its condition held for the rule's duration.
    """
    metrics, models, gauges, messages, labels, predictions, requests = _known_until(
        spark, data_dir, as_of, drift_metrics="measured_at", model_versions="registered_at", service_gauges="measured_at",
        txn_messages="published_at", analyst_labels="labeled_at", predictions="created_at", api_requests="requested_at",
    )
    none = F.lit(None).cast("string")
    timed = timed_alerts(stale_job_changes(metrics, models, gauges).unionByName(quality_changes(metrics, messages, labels, predictions)), as_of)
    traffic = sustained(minute_metrics(requests)).where("fired").select(
        F.col("alert_name").alias("rule"), "severity", "started_at", "fired_at", (F.col("ended_at") + F.expr("INTERVAL 1 MINUTE")).alias("resolved_at")
    )
    whole = timed.unionByName(traffic).withColumns({"service": none, "instance": none})
    return health_alerts(gauges).unionByName(whole.select(*ALERT_COLUMNS))


SERVICE_HEALTH_ALERTS_SQL = """
WITH r AS (SELECT * FROM service_gauges QUALIFY row_number() OVER (PARTITION BY service, instance, measured_at ORDER BY reading_id DESC) = 1),
c AS (SELECT *, CASE WHEN cpu_seconds_total >= lag(cpu_seconds_total) OVER w THEN cpu_seconds_total - lag(cpu_seconds_total) OVER w
        WHEN lag(cpu_seconds_total) OVER w IS NULL THEN 0 ELSE cpu_seconds_total END AS grown
      FROM r WHERE cpu_seconds_total IS NOT NULL WINDOW w AS (PARTITION BY service, instance ORDER BY measured_at)),
u AS (SELECT a.reading_id, sum(b.grown) - arg_min(b.grown, b.measured_at) AS used, epoch(max(b.measured_at)) - epoch(min(b.measured_at)) AS s
      FROM c a JOIN c b ON a.service = b.service AND a.instance = b.instance AND b.measured_at BETWEEN a.measured_at - INTERVAL 300 SECOND AND a.measured_at GROUP BY 1),
j AS (SELECT r.*, coalesce(used > 0.8 * s, false) AS hot FROM r LEFT JOIN u USING (reading_id)),
f AS (
  SELECT 'ServiceDown' AS rule, CASE service WHEN 'training' THEN 'warning' ELSE 'critical' END AS severity,
    CASE service WHEN 'training' THEN 600 ELSE 300 END AS dur, NOT is_up AS bad, * FROM j
  UNION ALL SELECT 'DataPipelineBacklog', 'warning', 600, coalesce(queue_size > 1000, false), * FROM j
  UNION ALL SELECT 'HighMemoryUsage', 'warning', 300, coalesce(memory_bytes > 0.9 * memory_limit_bytes, false), * FROM j
  UNION ALL SELECT 'HighCPUUsage', 'warning', 300, hot, * FROM j
  UNION ALL SELECT 'DiskSpaceLow', 'critical', 300, disk_free_bytes < 0.1 * disk_size_bytes, * FROM j),
g AS (SELECT *, lead(measured_at) OVER w AS following, row_number() OVER w - row_number() OVER (PARTITION BY rule, service, instance, bad ORDER BY measured_at) AS run
      FROM f WINDOW w AS (PARTITION BY rule, service, instance ORDER BY measured_at)),
h AS (SELECT *, min(measured_at) OVER (PARTITION BY rule, service, instance, run) AS started_at FROM g WHERE bad)
SELECT rule, severity, service, instance, started_at, min(measured_at) FILTER (WHERE measured_at >= started_at + to_seconds(dur)) AS fired_at,
  arg_max(coalesce(following, TIMESTAMPTZ '9999-01-01'), measured_at) AS last_following
FROM h GROUP BY ALL HAVING fired_at IS NOT NULL
"""
SERVICE_HEALTH_ALERTS_SQL = f"SELECT * EXCLUDE last_following, nullif(last_following, TIMESTAMPTZ '9999-01-01') AS resolved_at FROM ({SERVICE_HEALTH_ALERTS_SQL})"
