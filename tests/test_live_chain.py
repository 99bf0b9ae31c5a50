"""The live chain: a run in two parts, with a late and a repeated message, gives what one run over everything gives."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellguard.plans import live, modeling
from cellguard.plans.network import fit_scaler
from cellguard.plans.serving import load_model
from cellguard.schema import INPUT_FEATURES
from helpers import spark_rows


@pytest.fixture(scope="module")
def feeds(spark, data_root, tmp_path_factory):
    """The stored folder, and a copy of it whose tick feed arrives in two parts."""
    whole = os.path.join(data_root, "sf0.001")
    parts = tmp_path_factory.mktemp("feed")
    for name in ("telemetry", "model_versions", "model_tensors"):
        os.symlink(os.path.join(whole, f"{name}.parquet"), parts / f"{name}.parquet")
    feed = spark.read.parquet(os.path.join(whole, "tick_feed.parquet"))
    middle = feed.approxQuantile("msg_id", [0.5], 0.0)[0]
    early = [r["msg_id"] for r in feed.orderBy("msg_id").limit(9).collect()]

    def deliver(part):
        """The fourth message comes hours late, in the second part; the seventh comes again there."""
        first = (F.col("msg_id") <= middle) & (F.col("msg_id") != early[3])
        again = feed.where(F.col("msg_id") == early[6]).withColumn("msg_id", F.col("msg_id") + 10**9)
        chosen = feed.where(first) if part == 1 else feed.where(~first).unionByName(again)
        chosen.coalesce(1).write.mode("append").parquet(str(parts / "tick_feed.parquet"))

    return whole, str(parts), deliver


def test_restarted_live_jobs_equal_one_run(spark, feeds, tmp_path):
    whole, parts, deliver = feeds
    jobs = [live.decode_ticks, live.stream_sequences, live.live_baseline_scores, live.stream_detect]
    for part in (1, 2):
        deliver(part)
        got = [job(spark, parts, str(tmp_path / job.__name__)) for job in jobs]
    for job, rows in zip(jobs, got):
        assert spark_rows(rows, rows.columns) == spark_rows(job(spark, whole), rows.columns), job.__name__
    # The second part added or changed only the sequences that hold its ticks.
    stored = spark.read.parquet(str(tmp_path / "stream_sequences" / "out"))
    late = [r["n"] for r in stored.groupBy("end_ts").agg(F.count("*").alias("n")).where("n > 1").collect()]
    assert 0 < len(late) <= 2 * 12 and set(late) == {2}


def test_live_and_batch_scores_of_unlabelled_telemetry_are_equal(spark, data_root, tmp_path):
    whole, folder, registry = os.path.join(data_root, "sf0.001"), tmp_path / "tables", tmp_path / "registry"
    for place in (folder, registry):
        os.mkdir(place)
        for name in ("model_versions", "model_tensors"):
            os.symlink(os.path.join(whole, f"{name}.parquet"), place / f"{name}.parquet")
    rows = spark.read.parquet(os.path.join(whole, "telemetry.parquet")).withColumn("attack", F.lit(None).cast("bigint"))
    rows.dropDuplicates(["imeisv", "report_time"]).write.parquet(str(folder / "telemetry.parquet"))
    feed = live.encode_ticks(spark, str(folder)).selectExpr(
        "unix_seconds(report_time) msg_id", "0 topic_partition", "string(null) msg_key", "payload", "report_time received_at"
    )
    feed.write.parquet(str(folder / "tick_feed.parquet"))

    model = load_model(spark, whole, str(registry))  # stores the scaler of the labelled telemetry with the model
    assert os.listdir(registry / "scalers") == [f"run_id={model.run_id}"]
    batch = {r["end_ts"]: r["score"] for r in modeling.predict_anomalies(spark, str(folder), str(registry)).collect()}
    streamed = {r["end_ts"]: r["score"] for r in live.stream_detect(spark, str(folder), registry=str(registry)).collect()}
    assert len(batch) > 50 and len(streamed) == len(batch) + 1  # the last sequence has no next tick to label it in the batch
    assert all(streamed[t] == pytest.approx(value) for t, value in batch.items())


def test_alerts_name_the_cell_with_the_highest_uplink_rate(spark):
    at = [datetime(2026, 2, 2, 8, i) for i in range(3)]
    scored = spark.createDataFrame([(t, 0.9, 0.5, [[0.0] * 8] * 12) for t in at], "end_ts timestamp, score double, threshold double, x array<array<double>>")
    alerts = spark.createDataFrame([("network", t, 5, 300) for t in at[:2]], "imeisv string, alert_time timestamp, anomaly_count int, window_seconds int")
    sums = [(at[0], (3.0, "a")), (at[0], (9.0, "b")), (at[1], (1.0, None)), (at[2], (5.0, "c"))]
    sums = spark.createDataFrame(sums, "report_time timestamp, busiest struct<rate double, cell string>")
    got = live.alert_documents(scored, alerts, sums).collect()
    assert {r["timestamp"]: r["cell"] for r in got} == {at[0]: "b", at[1]: None}
    assert all(json.loads(r["data"]).get("cell") == r["cell"] for r in got)


def test_baseline_score_is_the_mean_scaled_distance(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    profile = {r["feature"]: r for r in fit_scaler(spark, folder).collect()}
    ticks = live.stream_preprocess(spark, folder).orderBy("report_time").collect()
    steps = [sum(abs((t[f] - profile[f]["mean"]) / profile[f]["scale"]) for f in INPUT_FEATURES) / len(INPUT_FEATURES) for t in ticks]
    got = live.live_baseline_scores(spark, folder).orderBy("window_id").collect()
    assert [r["window_id"] for r in got] == list(range(11, len(ticks)))
    for r in got:
        i = r["window_id"]
        assert r["end_ts"] == ticks[i]["report_time"] and r["label"] == ticks[i]["attack"]
        assert r["score"] == pytest.approx(sum(steps[i - 11 : i + 1]) / 12)


def test_models_are_compared_on_one_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = live.compare_models(spark, folder).collect()
    assert got and sum(r["serving"] for r in got) == len({r["name"] for r in got})
    scored = live.stream_detect(spark, folder).toPandas()
    run_id = live.served_model(spark, folder)[0]
    row = next(r for r in got if r["run_id"] == run_id)
    assert row["sequences"] == len(scored)
    assert row["mean_score"] == pytest.approx(scored["score"].mean())
    assert row["flagged_share"] == pytest.approx((scored["score"] > row["threshold"]).mean())


def test_cell_alerts_follow_the_rule_however_late_reports_come(spark, data_root, tmp_path):
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "scored_reports.parquet")).collect()]
    best, parts = {}, tmp_path / "parts"
    for r in rows:
        if r["score"] is not None and r["score"] > r["threshold"]:  # never true for NaN
            key = (r["imeisv"], r["report_time"])
            best[key] = max(best.get(key, (-1, 0, "", 0)), (r["score"], -r["score_id"], r["cell"], r["threshold"]))
    want, kept = {}, {}
    for device, at in sorted(best):
        kept[device] = [t for t in kept.get(device, []) if (at - t).total_seconds() < 300] + [at]
        if len(kept[device]) == 5:
            want[device, at], kept[device] = best[device, at], []
    schema = spark.read.parquet(os.path.join(data_root, "sf0.001", "scored_reports.parquet")).schema
    for part in (0, 1):  # every third report comes in a second run
        chosen = [r for r in rows if (r["score_id"] % 3 == 0) == bool(part)]
        spark.createDataFrame(chosen, schema).coalesce(1).write.mode("append").parquet(str(parts / "scored_reports.parquet"))
        got = live.cell_alerts(spark, str(parts), str(tmp_path / "alerts")).collect()
    assert {(r["imeisv"], r["alert_time"]): (r["score"], r["cell"], r["threshold"]) for r in got} == {k: (v[0], v[2], v[3]) for k, v in want.items()}
    assert len(got) == len(want) > 0 and len({r["alert_id"] for r in got}) == len(got)
