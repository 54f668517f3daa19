"""Service monitoring from the request log: rates, latency quantiles, canary health, sustained alerts.

The metric expressions of a monitoring system are restated as grouped
aggregates over the request log: counter rates are counts per time bucket,
histogram quantiles interpolate within cumulative bucket counts, and a
condition that must hold "for" a duration is a gaps-and-islands run over
per-minute metric rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import safe_ratio
from txnrisk.operators.ordering import exact_percentiles
from txnrisk.sources.tables import read_table

# Latency histogram bucket bounds in seconds (upper bounds; +Inf is implied).
LATENCY_BUCKETS = [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]


def time_bucket(ts: str | Column, minutes: int) -> Column:
    """The hour plus the minute within it floored to ``minutes`` (widths over 60 act as 60)."""
    width = min(int(minutes), 60)
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", t) + F.make_dt_interval(
        mins=(F.floor(F.minute(t) / F.lit(width)) * F.lit(width)).cast("int")
    )


def request_rates(requests: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Requests, errors, rejections and successes per (bucket, route), with rates and ratios."""
    status = F.col("status_code")
    t = requests.groupBy(time_bucket("requested_at", bucket_minutes).alias("bucket_start"), "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status >= 500).alias("errors"),
        F.count_if(status == 429).alias("rejections"),
        F.count_if(status.between(200, 299)).alias("successes"),
    )
    n = F.col("requests")
    return t.select(
        "bucket_start", "route", "requests", "errors", "rejections", "successes",
        (n / F.lit(float(min(bucket_minutes, 60) * 60))).alias("per_second"),
        safe_ratio(F.col("errors"), n).alias("error_ratio"),
        safe_ratio(F.col("successes"), n).alias("success_ratio"),
        safe_ratio(F.col("rejections"), n).alias("rejection_ratio"),
    )


def metric_rates(spark: SparkSession, data_dir: str, bucket_minutes: int = 5) -> DataFrame:
    """Job: request rates and outcome ratios per route in short time buckets."""
    return request_rates(read_table(spark, data_dir, "api_requests"), bucket_minutes)


METRIC_RATES_SQL = """
SELECT date_trunc('hour', requested_at) + to_minutes(CAST(floor(minute(requested_at) / 5) * 5 AS BIGINT)) AS bucket_start,
  route, count(*) AS requests, count(*) FILTER (WHERE status_code >= 500) AS errors,
  count(*) FILTER (WHERE status_code = 429) AS rejections,
  count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS successes,
  count(*) / 300.0 AS per_second,
  count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_ratio,
  count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) / count(*) AS success_ratio,
  count(*) FILTER (WHERE status_code = 429) / count(*) AS rejection_ratio
FROM api_requests GROUP BY 1, 2
"""


def histogram_quantile(q: float, cumulative: list[Column], total: Column, bounds: list[float]) -> Column:
    """Linear interpolation inside the first cumulative bucket reaching rank q * total.

    ``cumulative[i]`` counts observations <= ``bounds[i]``; the implied +Inf
    bucket returns the largest finite bound.
    """
    rank = F.lit(q) * total
    expr = F.lit(bounds[-1])
    for i in reversed(range(len(bounds))):
        lower = F.lit(0.0) if i == 0 else F.lit(bounds[i - 1])
        prev = F.lit(0) if i == 0 else cumulative[i - 1]
        value = lower + (F.lit(bounds[i]) - lower) * (rank - prev) / (cumulative[i] - prev)
        expr = F.when(cumulative[i] >= rank, value).otherwise(expr)
    return expr


def latency_by_route(requests: DataFrame, bounds: list[float] = LATENCY_BUCKETS) -> DataFrame:
    """p50 and p95 latency (seconds) per route from cumulative histogram buckets."""
    seconds = F.col("latency_ms") / F.lit(1000.0)
    counted = requests.where(F.col("latency_ms").isNotNull()).groupBy("route").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(seconds <= F.lit(b)).alias(f"le_{i}") for i, b in enumerate(bounds)],
    )
    cum = [F.col(f"le_{i}") for i in range(len(bounds))]
    return counted.select(
        "route", "requests",
        histogram_quantile(0.5, cum, F.col("requests"), bounds).alias("p50_s"),
        histogram_quantile(0.95, cum, F.col("requests"), bounds).alias("p95_s"),
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: median and 95th-percentile latency per route, as a histogram quantile."""
    return latency_by_route(read_table(spark, data_dir, "api_requests"))


def canary_hours(requests: DataFrame, max_error_rate: float = 0.05, max_p95_ms: float = 100.0) -> DataFrame:
    """Per UTC hour of canary traffic: error rate, exact p95 latency and the rollout decision."""
    canary = requests.where(F.col("deployment") == "canary").withColumn("hour", F.date_trunc("hour", "requested_at"))
    counts = canary.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("errors"),
    )
    p95 = exact_percentiles(canary.select("hour", "latency_ms"), "latency_ms", [0.95], by=["hour"]).select(
        "hour", F.col("value").alias("p95_ms")
    )
    out = counts.join(p95, "hour", "left").withColumn("error_rate", F.col("errors") / F.col("requests"))
    bad = (F.col("error_rate") > max_error_rate) | F.coalesce(F.col("p95_ms") > max_p95_ms, F.lit(False))
    return out.select(
        "hour", "requests", "errors", "error_rate", "p95_ms",
        F.when(bad, "rollback").otherwise("advance").alias("decision"),
    )


def canary_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: hour-by-hour canary verdict from the request log."""
    return canary_hours(read_table(spark, data_dir, "api_requests"))


CANARY_HEALTH_SQL = """
SELECT date_trunc('hour', requested_at) AS hour, count(*) AS requests,
  count(*) FILTER (WHERE status_code >= 500) AS errors,
  count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate,
  quantile_cont(latency_ms, 0.95) AS p95_ms,
  CASE WHEN count(*) FILTER (WHERE status_code >= 500) / count(*) > 0.05
         OR coalesce(quantile_cont(latency_ms, 0.95) > 100, false) THEN 'rollback' ELSE 'advance' END AS decision
FROM api_requests WHERE deployment = 'canary' GROUP BY 1
"""


# Service alert rules over per-minute request metrics: name, severity, condition, minutes it must hold.
SERVICE_RULES = [
    ("HighErrorRate", "critical", "error_ratio > 0.05", 5),
    ("ElevatedErrorRate", "warning", "error_ratio > 0.01", 10),
    ("HighServerErrors", "critical", "errors >= 5", 2),
    ("HighLatencyP95", "warning", "p95_s > 0.1", 5),
    ("VeryHighLatencyP95", "critical", "p95_s > 0.5", 2),
    ("HighLatencyP50", "warning", "p50_s > 0.05", 10),
    ("HighAPILatency", "warning", "p95_s > 2.0", 5),
    ("APIRateLimitExceeded", "warning", "rejection_ratio * requests > 600", 2),
    ("HighTimeoutRate", "warning", "timeout_ratio > 0.02", 5),
    ("HighRejectionRate", "warning", "rejection_ratio > 0.1", 5),
    ("HighClientErrorRate", "warning", "client_error_ratio > 0.1", 10),
    ("LowSuccessRate", "critical", "success_ratio < 0.9", 5),
    ("CanaryErrorRate", "critical", "canary_error_ratio > 0.05", 5),
    ("SingleClientDominance", "warning", "top_client_share > 0.8", 15),
    ("TrafficSpike", "warning", "rate_5m > 3 * rate_1h", 5),
    ("TrafficDrop", "warning", "rate_5m < 0.2 * rate_1h", 10),
    ("NoTraffic", "critical", "requests = 0", 15),
]


def minute_metrics(requests: DataFrame) -> DataFrame:
    """Per-minute request metrics on a dense minute grid between the first and last request.

    The grid is generated from the log's time range; the 5-minute and hourly
    rates are trailing range frames per route-free series, computed with
    bucketed windows of bounded width.
    """
    minute = F.date_trunc("minute", "requested_at").alias("minute")
    canary = F.col("deployment") == "canary"
    per_minute = requests.groupBy(minute).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("errors"),
        F.count_if(F.col("status_code") == 429).alias("rejections"),
        F.count_if(F.col("status_code").between(400, 499) & (F.col("status_code") != 429)).alias("client_errors"),
        F.count_if(F.col("status_code").between(200, 299)).alias("successes"),
        F.count_if(F.col("latency_ms").isNull()).alias("timeouts"),
        F.count_if(canary).alias("canary_requests"),
        F.count_if(canary & (F.col("status_code") >= 500)).alias("canary_errors"),
        F.percentile_approx(F.col("latency_ms") / 1000.0, [0.5, 0.95], 1000).alias("_q"),
    ).withColumn("p50_s", F.col("_q")[0]).withColumn("p95_s", F.col("_q")[1]).drop("_q")
    top_client = requests.groupBy(minute, "client_id").agg(F.count(F.lit(1)).alias("_n")).groupBy("minute").agg(
        F.max("_n").alias("top_client")
    )
    per_minute = per_minute.join(top_client, "minute", "left")
    span = per_minute.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    counts = ["requests", "errors", "rejections", "client_errors", "successes", "timeouts", "canary_requests",
              "canary_errors", "top_client"]
    dense = grid.join(per_minute, "minute", "left").fillna(0, subset=counts)
    day = F.date_trunc("day", "minute")
    t = F.unix_seconds("minute")
    # Trailing frames are at most an hour long; partitioning by day with a one-hour overlap keeps them exact.
    overlap = dense.select("*", F.explode(F.array(day, F.when(F.hour("minute") == 23, day + F.expr("INTERVAL 1 DAY")))).alias("_part")).where(
        F.col("_part").isNotNull()
    )
    w5 = Window.partitionBy("_part").orderBy(t).rangeBetween(-4 * 60, 0)
    w60 = Window.partitionBy("_part").orderBy(t).rangeBetween(-59 * 60, 0)
    n = F.col("requests")
    return overlap.select(
        "minute", "requests", "errors", "p50_s", "p95_s",
        safe_ratio(F.col("errors"), n).alias("error_ratio"),
        safe_ratio(F.col("timeouts"), n).alias("timeout_ratio"),
        safe_ratio(F.col("client_errors"), n).alias("client_error_ratio"),
        safe_ratio(F.col("canary_errors"), F.col("canary_requests")).alias("canary_error_ratio"),
        safe_ratio(F.col("top_client"), n).alias("top_client_share"),
        safe_ratio(F.col("rejections"), n).alias("rejection_ratio"),
        F.when(n > 0, F.col("successes") / n).otherwise(F.lit(1.0)).alias("success_ratio"),
        (F.sum("requests").over(w5) / F.lit(300.0)).alias("rate_5m"),
        (F.sum("requests").over(w60) / F.lit(3600.0)).alias("rate_1h"),
        (day == F.col("_part")).alias("_own"),
    ).where("_own").drop("_own")


def sustained(metrics: DataFrame, rules: list[tuple[str, str, str, int]] = SERVICE_RULES) -> DataFrame:
    """Runs of consecutive minutes where each rule holds; fired when a run lasts its duration.

    Runs are first found within each day, by many tasks; runs that meet at
    midnight are then joined, over a table with one row for each run.
    """
    flags = metrics.select(
        "minute",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("alert_name"), F.lit(sev).alias("severity"), F.lit(dur).alias("for_minutes"),
                     F.coalesce(F.expr(cond), F.lit(False)).alias("holds"))
            for name, sev, cond, dur in rules
        ])).alias("r"),
    ).select("minute", "r.*").where("holds")
    t = F.unix_seconds("minute") / 60
    w = Window.partitionBy("alert_name", F.date_trunc("day", "minute")).orderBy("minute")
    runs = flags.withColumn("_run", (t - F.row_number().over(w)).cast("long"))
    runs = runs.groupBy("alert_name", "severity", "for_minutes", F.date_trunc("day", "minute").alias("_day"), "_run").agg(
        F.min("minute").alias("started_at"), F.max("minute").alias("ended_at"), F.count(F.lit(1)).alias("minutes"),
    )
    order = Window.partitionBy("alert_name").orderBy("started_at")
    apart = F.coalesce(F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(order)) > 60, F.lit(True))
    joined = runs.withColumn("_apart", apart.cast("int")).withColumn("_whole", F.sum("_apart").over(order))
    return joined.groupBy("alert_name", "severity", "for_minutes", "_whole").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("minutes").alias("minutes"),
    ).select(
        "alert_name", "severity", "started_at", "ended_at", "minutes", "for_minutes",
        (F.col("minutes") >= F.col("for_minutes")).alias("fired"),
        F.when(F.col("minutes") >= F.col("for_minutes"), F.col("started_at") + F.make_dt_interval(mins=F.col("for_minutes"))).alias("fired_at"),
    )
