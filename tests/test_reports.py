"""Reports and documents against results worked out by hand."""

import json
from datetime import datetime, timedelta

import pytest

from cellguard.operators import metrics, runs
from cellguard.sources.exports import threat_events

START = datetime(2026, 2, 2, 9)


def test_recent_points_and_their_status(spark):
    # Every third of 12 reports is an anomaly: minutes 0, 3, 6 and 9.
    rows = [(START + timedelta(minutes=i), i % 3 == 0) for i in range(12)] + [(None, True)]
    recent = metrics.recent_points(spark.createDataFrame(rows, "report_time timestamp, is_anomaly boolean"), 4)
    assert sorted(r["report_time"].minute for r in recent.collect()) == [8, 9, 10, 11]
    assert tuple(metrics.network_status(recent).first()) == (4, 1, 25.0, "warning")
    assert tuple(metrics.network_status(recent.where("is_anomaly")).first()) == (1, 1, 100.0, "danger")
    assert tuple(metrics.network_status(recent.where("false")).first()) == (0, 0, 0.0, "success")


def test_search_summary_finds_the_parameter_that_matters(spark):
    # The value follows the width alone: 0.2 and 0.6, so the width explains all of its variance.
    rows = [("s", 0, "COMPLETE", 0.2, 16, 1), ("s", 1, "COMPLETE", 0.6, 32, 1), ("s", 2, "COMPLETE", 0.2, 16, 2), ("s", 3, "COMPLETE", 0.6, 32, 2), ("s", 4, "FAIL", None, 64, 1)]
    trials = spark.createDataFrame(rows, "study string, number int, state string, value double, width int, layers int")
    got = runs.search_summary(trials, ["width", "layers"]).collect()
    assert {r["name"]: pytest.approx(r["importance"]) for r in got if r["kind"] == "param"} == {"width": 1.0, "layers": 0.0}
    assert sorted((r["number"], r["running_best"]) for r in got if r["kind"] == "trial") == [(0, 0.2), (1, 0.6), (2, 0.6), (3, 0.6)]
    assert [(r["number"], r["value"]) for r in got if r["kind"] == "best"] == [(1, 0.6)]


def test_threat_event_names_device_score_and_traffic(spark):
    row = (START, "0012", "1001", 0.1234567, {"ul_tx": 5.5})
    found = spark.createDataFrame([row], "timestamp timestamp, imeisv string, cell string, anomaly_score double, traffic_metrics map<string,double>")
    got = threat_events(found).first()
    event = json.loads(got["event"])
    values = {a["object_relation"]: a["value"] for a in event["Attribute"]}
    assert got["date"] == event["date"] == "2026-02-02" and event["info"].endswith("0012")
    assert values == {"anomaly-score": "0.123457", "device-id": "0012", "cell": "1001", "detection-time": "2026-02-02T09:00:00+00:00", "ul_tx": "5.5"}
