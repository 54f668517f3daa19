"""Alert rules on readings with gaps and on spans of time; all readings are made up for the tests."""

import datetime as dt

from txnrisk.operators import alert_rules

START = dt.datetime(2026, 4, 1)
GAUGES = ("reading_id long, service string, instance string, measured_at timestamp, is_up boolean, memory_bytes long, memory_limit_bytes long, "
          "cpu_seconds_total double, disk_free_bytes long, disk_size_bytes long, queue_size long")


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def reading(number, minute, service="api", instance="a", up=True, cpu=None, queue=None):
    return (number, service, instance, at(minute), up, 1, 100, cpu, 50, 100, queue)


def test_runs_of_readings_with_gaps(spark):
    down = [reading(i, m, up=False) for i, m in enumerate([1, 2, 9, 10])]  # minutes 3 to 8 are missing
    rows = [reading(10, 0), *down, reading(11, 12), reading(12, 13, up=False), reading(13, 16, up=False)]  # the last run is too short
    rows += [reading(1, 20, up=False), reading(20, 20)]  # the later of two readings at one time counts
    rows += [reading(30 + m, m, "training", "t", up=m == 0) for m in range(12)]
    rows += [reading(50 + m, m, "data", "d", queue=None if m == 5 else 2000) for m in range(17)]  # an unknown queue ends the run
    found = {tuple(r) for r in alert_rules.health_alerts(spark.createDataFrame(rows, GAUGES)).collect()}
    assert found == {
        ("ServiceDown", "critical", "api", "a", at(1), at(9), at(12)),
        ("ServiceDown", "warning", "training", "t", at(1), at(11), None),
        ("DataPipelineBacklog", "warning", "data", "d", at(6), at(16), None),
    }


def test_cpu_counter_that_starts_again(spark):
    cpu = [0, 6, 12, 60, 115, 170, 50, 105, 160, None, 215, 270, 325, 326, 327, 328, 329]
    rows = [reading(m, m, cpu=None if c is None else float(c)) for m, c in enumerate(cpu)]
    share = {r["measured_at"]: r["cpu_share"] for r in alert_rules.with_cpu_share(spark.createDataFrame(rows, GAUGES)).collect()}
    assert share[at(0)] is None and share[at(9)] is None
    assert abs(share[at(5)] - 170 / 300) < 1e-9
    assert abs(share[at(8)] - (48 + 55 + 55 + 50 + 55 + 55 - 48) / 300) < 1e-9
    alerts = [tuple(r)[4:] for r in alert_rules.health_alerts(spark.createDataFrame(rows, GAUGES)).collect()]
    assert alerts == []


def test_jobs_that_stopped_running(spark):
    hours = lambda h: at(60 * h)
    metrics = spark.createDataFrame([(hours(h),) for h in (0, 1, 1, 4, 4.5, 8)], "measured_at timestamp")
    models = spark.createDataFrame([(START - dt.timedelta(days=31),), (START + dt.timedelta(hours=2),)], "registered_at timestamp")
    gauges = spark.createDataFrame(
        [reading(1, 0, "drift", "x"), reading(2, 0, "drift", "y"), reading(3, 150, "drift", "x", up=False), reading(4, 160, "drift", "y", up=False), reading(5, 170, "drift", "y")], GAUGES)
    changes = alert_rules.stale_job_changes(metrics, models, gauges)
    found = {tuple(r) for r in alert_rules.timed_alerts(changes, "2026-04-01T09:03:00Z").collect()}
    assert found == {
        ("DriftDetectionFailure", "warning", at(120), at(125), at(160)),
        ("DriftDetectionFailure", "warning", at(170), at(175), at(240)),
        ("DriftDetectionFailure", "warning", at(330), at(335), at(480)),
        ("TrainingPipelineStuck", "warning", START - dt.timedelta(days=30), START - dt.timedelta(days=30, minutes=-30), at(120)),
        ("ModelRetrainingNeeded", "info", START - dt.timedelta(days=1), START - dt.timedelta(days=1, minutes=-60), at(120)),
    }


def test_silence_is_low_volume(spark):
    busy = spark.createDataFrame([(at(m),) for m in [0, 5, 30, 35] for _ in range(300)], "created_at timestamp")
    none = lambda columns: spark.createDataFrame([], columns)
    changes = alert_rules.quality_changes(
        none("measured_at timestamp, metric_type string, metric_name string, metric_value double"),
        none("msg_offset long, msg_partition int, msg_key string, value string, published_at timestamp"),
        none("predicted_label int, analyst_label int, labeled_at timestamp"), busy)
    found = [tuple(r) for r in alert_rules.timed_alerts(changes, "2026-04-01T00:50:00Z").collect()]
    assert found == [("LowPredictionVolume", "info", at(10), at(25), at(30))]


def test_all_alerts_of_the_small_tables(spark, sf_small):
    rows = alert_rules.sustained_alerts(spark, sf_small).collect()
    assert "TrainingPipelineStuck" in {r["rule"] for r in rows}
    assert all(r["started_at"] <= r["fired_at"] and (r["resolved_at"] is None or r["resolved_at"] >= r["fired_at"]) for r in rows)
