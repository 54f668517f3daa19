"""The monitoring report file: named by day, replaced on a second run, written for empty days too."""

import json
import os
import tempfile

from txnrisk.plans.reports import write_monitoring_report


def test_report_file_holds_what_is_returned(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        rows = [r.asDict() for r in write_monitoring_report(spark, sf_small, out_dir=folder).collect()]
    names = [n for n in os.listdir(folder) if not n.startswith(".")]
    assert names == ["monitoring_report_2026-04-30.json"]
    with open(os.path.join(folder, names[0])) as file:
        report = json.load(file)
    assert report["has_data"] and rows and report["values"] == rows


def test_empty_day_is_marked(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert write_monitoring_report(spark, sf_small, as_of="2020-01-02T00:00:00Z", out_dir=folder).count() == 0
    with open(os.path.join(folder, "monitoring_report_2020-01-01.json")) as file:
        assert json.load(file)["has_data"] is False
