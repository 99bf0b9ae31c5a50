"""Streaming jobs over the tick topic and the explanation topic.

Each job runs its streaming queries to the end of the available input (the
topic is replayed from stored message files) with checkpoints in the shared
work folder, then returns the stored result.  Run again with the same
checkpoint and output folders, a query resumes where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions.errors import column_of, reconstruction_error
from cellguard.operators import metrics, runs
from cellguard.operators.model import load_weights, reconstruct
from cellguard.operators.sequences import network_time_index
from cellguard.plans.explaining import explain_sequences
from cellguard.plans.network import fit_scaler
from cellguard.plans.prepare import raw_telemetry
from cellguard.plans.serving import Model, load_model, model_scaler, served_model
from cellguard.schema import INPUT_FEATURES, TIME
from cellguard.session import cut_lineage, new_output_path, table
from cellguard.sources.messages import decode_explain_requests, decode_tick_payloads, encode_ticks as encode
from cellguard.streaming import alerts as alert_ops
from cellguard.streaming.sequences import changed_sequences, disk_state
from cellguard.streaming.ticks import (
    TICK_FEED_SCHEMA,
    decoded_rows,
    latest_rows,
    read_topic,
    run_to_table,
    tick_averages,
    tick_sums,
)

EXPLAIN_SCHEMA = "msg_id bigint, request_id string, payload string, received_at timestamp"
# Lateness the replayed feed may show; the stream's watermark must cover it for
# the final result to equal the batch result.
REPLAY_DELAY = "2 hours"


def _paths(spark: SparkSession, name: str, base: str | None) -> tuple[str, str]:
    root = base or new_output_path(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, data_dir, "tick_feed.parquet", TICK_FEED_SCHEMA)


def encode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry as one JSON tick message per timestamp."""
    return encode(raw_telemetry(spark, data_dir))


def decode_ticks(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Stream the tick topic into device rows, with bad messages quarantined.

    Output rows and quarantined message ids go to separate stored tables.  Of a
    message delivered several times, however late, the rows with the smallest id count.
    """
    out, ckpt = _paths(spark, "decode_ticks", base)
    run_to_table(decoded_rows(tick_stream(spark, data_dir)), out, ckpt)
    bad = decode_tick_payloads(tick_stream(spark, data_dir)).where(F.col("bad")).select("msg_id", "payload")
    run_to_table(bad, out + "_quarantine", ckpt + "_quarantine")
    stored = spark.read.parquet(out)
    first = stored.groupBy("_digest").agg(F.min("msg_id").alias("msg_id"))
    return stored.join(first, ["_digest", "msg_id"], "left_semi").drop("_digest")


def tick_sums_stream(spark: SparkSession, data_dir: str, root: str, labelled: bool = True) -> DataFrame:
    """Store the new messages' partial ticks, each message once; returns the stored table as a stream."""
    out = os.path.join(root, "sums")
    with disk_state(spark):
        run_to_table(tick_sums(tick_stream(spark, data_dir), labelled), out, os.path.join(root, "sums_checkpoint"))
    return spark.readStream.schema(spark.read.parquet(out).schema).parquet(out)


def stream_preprocess(
    spark: SparkSession, data_dir: str, base: str | None = None, watermark: str = "30 seconds"
) -> DataFrame:
    """Per event time: devices, mean inputs and max label, from the tick stream.

    ``watermark`` is how late a message may be against those of earlier runs;
    raise it where messages come later than that.
    """
    root = base or new_output_path(spark, "ticks")
    ticks = tick_averages(tick_sums_stream(spark, data_dir, root), watermark)
    out = run_to_table(ticks, os.path.join(root, "out"), os.path.join(root, "checkpoint"), mode="update")
    return latest_rows(spark, out, [TIME]).select(TIME, "devices", *INPUT_FEATURES, "attack")


def sequences_to_table(
    spark: SparkSession,
    data_dir: str,
    root: str,
    seq_len: int = 12,
    change: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    labelled: bool = True,
) -> str:
    """Cut the new messages' sequences from the kept series and store them, each changed by ``change``.

    A run reads new messages only.  A late one changes the sequences that hold its tick.
    """
    sums = tick_sums_stream(spark, data_dir, root, labelled)
    with disk_state(spark, partitions=1):  # one series, of one tick a second at most
        return run_to_table(changed_sequences(sums, seq_len), os.path.join(root, "out"), os.path.join(root, "checkpoint"), "update", change)


def numbered_sequences(spark: SparkSession, stored: str, seq_len: int = 12) -> DataFrame:
    """The newest version of each stored sequence; ``window_id`` is the number of its last tick, from 0."""
    found = network_time_index(latest_rows(spark, stored, ["end_ts"]), time_col="end_ts")
    return found.select((F.col("time_idx") + seq_len - 1).alias("window_id"), *[c for c in found.columns if c != "time_idx"])


def stream_sequences(spark: SparkSession, data_dir: str, base: str | None = None, seq_len: int = 12) -> DataFrame:
    """One sequence per streamed tick once ``seq_len`` are there, labelled by its last tick.

    The series is checkpointed state: a restart goes on with it, and late messages count in full.
    """
    root = base or new_output_path(spark, "sequences")
    return numbered_sequences(spark, sequences_to_table(spark, data_dir, root, seq_len), seq_len)


def live_baseline_scores(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Score each live sequence by its distance from the benign profile, a yardstick for trained models.

    The profile (mean and scale of each input over benign ticks) is fitted and
    stored by the first run; later runs with the same ``base`` use the stored one.
    The score is the mean absolute scaled value over all steps and inputs.
    """
    root = base or new_output_path(spark, "baseline")
    profile_dir = os.path.join(root, "profile")
    try:
        profile = spark.read.parquet(profile_dir)
    except AnalysisException:  # the first run
        fit_scaler(spark, data_dir, profile_dir)
        profile = spark.read.parquet(profile_dir)
    scaler = {r["feature"]: (r["mean"], r["scale"]) for r in profile.collect()}
    seqs = stream_sequences(spark, data_dir, os.path.join(root, "ticks"))
    distance = lambda step: sum(F.abs((step[i] - scaler[f][0]) / scaler[f][1]) for i, f in enumerate(INPUT_FEATURES))
    total = F.aggregate("x", F.lit(0.0), lambda total, step: total + distance(step))
    return seqs.select("window_id", "end_ts", (total / (F.size("x") * len(INPUT_FEATURES))).alias("score"), "label")


def detect(seqs: DataFrame, model: Model, threshold: float | None = None, seq_len: int = 12, loss: str = "l1") -> DataFrame:
    """Score and flag sequences of raw inputs (served rule: ``score > threshold``).

    The model sees inputs scaled as in its training; the result keeps the raw ones.
    """
    threshold = model.threshold if threshold is None else threshold
    rec = reconstruct(seqs.withColumn("_raw", F.col("x")).withColumn("x", model.scaled(F.col("x"))), model.weights, seq_len)
    scored = rec.withColumn("score", reconstruction_error("x", "x_hat", loss)).drop("x", "x_hat").withColumnRenamed("_raw", "x")
    return metrics.flag_anomalies(scored, threshold, "serve").withColumn("threshold", F.lit(threshold))


def stream_detect(
    spark: SparkSession, data_dir: str, base: str | None = None, threshold_table: str | None = None, registry: str | None = None
) -> DataFrame:
    """Score the sequence stream with the served model; the threshold is re-read every micro-batch.

    ``threshold_table`` names a one-row Parquet table with a ``threshold``
    column that operators may replace while the query runs; without it the
    served model's threshold applies.  ``registry`` is the folder of the model's
    tables and scaler, if not ``data_dir``.  Reports without a label are scored too.
    """
    root = base or new_output_path(spark, "detect")
    model = load_model(spark, data_dir, registry, None if registry else os.path.join(root, "scalers"))

    def scored(batch: DataFrame) -> DataFrame:
        threshold = None
        if threshold_table:
            try:
                row = spark.read.parquet(threshold_table).first()
                threshold = float(row["threshold"]) if row else None
            except AnalysisException:  # nobody has set one yet
                pass
        return detect(batch, model, threshold).drop("x")

    return numbered_sequences(spark, sequences_to_table(spark, data_dir, root, change=scored, labelled=False))


def compared_versions(versions: DataFrame, tensors: DataFrame) -> DataFrame:
    """Per model name, the version that is served and the newest one (often the same), if their weights are stored."""
    served = runs.champion_models(versions).select("name", "run_id", F.lit(True).alias("serving"))
    newest = versions.groupBy("name").agg(F.max_by("run_id", F.struct("version", "created_at")).alias("run_id"))
    both = served.unionByName(newest.withColumn("serving", F.lit(False))).groupBy("name", "run_id").agg(F.max("serving").alias("serving"))
    details = versions.select("name", "run_id", F.col("version").cast("int").alias("version"), runs.decision_threshold(versions).alias("threshold"))
    return both.join(details, ["name", "run_id"]).join(tensors, "run_id", "left_semi")


def compare_models(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """How the served and the newest version of each model do on the same live feed.

    Each model gets the scaler stored with it under ``base``.  A model has one row, with
    the mean score, the share of flagged sequences and the ROC area (null without both
    classes).  The loop runs over the registry: two models a name at most.
    """
    root = base or new_output_path(spark, "comparison")
    seqs = cut_lineage(stream_sequences(spark, data_dir, os.path.join(root, "feed")))
    tensors, rows, fitted = table(spark, data_dir, "model_tensors"), [], {}
    for r in [] if seqs.isEmpty() else compared_versions(table(spark, data_dir, "model_versions"), tensors).collect():
        scaler = model_scaler(spark, r["run_id"], os.path.join(root, "scalers"), data_dir, fitted)
        model = Model(r["run_id"], r["threshold"], load_weights(tensors, r["run_id"]), scaler)
        scored = cut_lineage(detect(seqs, model).select("score", "is_anomaly", "label"))
        found = scored.agg(F.count("*"), F.avg("score"), F.avg(F.col("is_anomaly").cast("int"))).first()
        rows.append((r["name"], r["version"], r["run_id"], r["serving"], r["threshold"], *found, metrics.roc_auc(scored).first()["auc"]))
    return spark.createDataFrame(
        rows,
        "name string, version int, run_id string, serving boolean, threshold double, sequences bigint, mean_score double, flagged_share double, auc double",
    )


def alerts_stream_to_table(spark: SparkSession, scored_dir: str, root: str) -> str:
    """Third query of the chain: debounce the scored stream's anomalies with checkpointed state."""
    schema = spark.read.parquet(scored_dir).schema
    scored = spark.readStream.schema(schema).parquet(scored_dir)
    anomalies = scored.where("is_anomaly").select(F.lit("network").alias("imeisv"), F.col("end_ts").alias(TIME))
    out, ckpt = os.path.join(root, "alerts"), os.path.join(root, "alerts_checkpoint")
    run_to_table(alert_ops.stream_alerts(anomalies, watermark=REPLAY_DELAY), out, ckpt)
    return out


def live_detection(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Ticks to scored sequences to debounced alerts; each scored sequence with its alert flag.

    Three checkpointed queries joined by stored tables: tick averages,
    sequences and scores, then the per-device alert state.
    """
    root = base or new_output_path(spark, "live_detection")
    scored = stream_detect(spark, data_dir, os.path.join(root, "detect"))
    alerts_dir = alerts_stream_to_table(spark, os.path.join(root, "detect", "out"), root)
    alerts = spark.read.parquet(alerts_dir).select(F.col("alert_time").alias("end_ts"), F.lit(True).alias("alert"))
    return scored.join(alerts, on="end_ts", how="left").select(
        "window_id", "end_ts", "score", "threshold", "is_anomaly", "label", F.coalesce("alert", F.lit(False)).alias("alert")
    )


def alert_records(spark: SparkSession, data_dir: str, base: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Alert documents for the debounced alerts of the live chain (default decision threshold 0.5)."""
    root = base or new_output_path(spark, "alerts")
    model = load_model(spark, data_dir, scalers_dir=os.path.join(root, "scalers"))
    scored = detect(stream_sequences(spark, data_dir, root), model, threshold)
    anomalies = scored.where("is_anomaly").select(F.lit("network").alias("imeisv"), F.col("end_ts").alias(TIME))
    sums = spark.read.parquet(os.path.join(root, "sums"))
    return alert_documents(scored, alert_ops.debounce_alerts(anomalies), sums)


def alert_documents(scored: DataFrame, alerts: DataFrame, sums: DataFrame) -> DataFrame:
    """One alert record per alert, carrying the alerting sequence as its source message.

    The id is a hash of device and event time, so replays produce the same ids.  The
    cell is that of the device with the highest uplink rate in the sequence's last
    tick, from the partial ticks ``sums``.
    """
    feats = F.map_from_arrays(
        F.array(*[F.lit(f) for f in INPUT_FEATURES]),
        F.array(*[column_of("x", j) for j in range(len(INPUT_FEATURES))]),
    )
    times = sums.join(alerts.select(F.col("alert_time").alias(TIME)), TIME, "left_semi")
    cells = times.groupBy(F.col(TIME).alias("alert_time")).agg(F.max("busiest")["cell"].alias("cell"))
    j = alerts.join(scored.withColumnRenamed("end_ts", "alert_time"), on="alert_time", how="inner").join(cells, "alert_time", "left")
    message = F.to_json(F.struct(F.col("imeisv").alias("device_id"), "cell", F.col("alert_time").alias("timestamp"), feats.alias("features")))
    return j.select(
        F.sha2(F.concat_ws("|", "imeisv", F.col("alert_time").cast("string")), 256).alias("alert_id"),
        F.col("imeisv").alias("device_id"),
        "cell",
        feats.alias("feature_values"),
        F.col("alert_time").alias("timestamp"),
        F.col("score").alias("reconstruction_error"),
        "threshold",
        "anomaly_count",
        "window_seconds",
        message.alias("data"),
    )


def cell_alerts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Debounced alerts from the detector's stored scores as they arrive, each with the cell to look at.

    A report is an anomaly if its score is above its threshold; of those of one device
    and time, the highest score counts, then the smallest id.  Each micro-batch works
    out the alerts of its own devices anew from their stored anomalies, so a report
    counts however late it comes.  ``alert_id`` is a digest of device and time.
    """
    root = base or new_output_path(spark, "cell_alerts")
    anomalies, out = os.path.join(root, "anomalies"), os.path.join(root, "out")
    reports = read_topic(spark, data_dir, "scored_reports.parquet", table(spark, data_dir, "scored_reports").schema)
    flagged = reports.where(F.col("score").isNotNull() & ~F.isnan("score") & (F.col("score") > F.col("threshold")))
    run_to_table(flagged.select("imeisv", TIME, "cell", "score", "threshold", "score_id"), anomalies, os.path.join(root, "anomalies_checkpoint"))
    stored = spark.read.parquet(anomalies)

    def alerts(batch: DataFrame) -> DataFrame:
        """All alerts of the devices in a batch."""
        rows = stored.join(batch.select("imeisv").distinct(), "imeisv", "left_semi")
        best = F.max_by(F.struct("cell", "score", "threshold"), F.struct("score", -F.col("score_id")))
        at = rows.groupBy("imeisv", F.col(TIME).alias("alert_time")).agg(best.alias("best")).select("imeisv", "alert_time", "best.*")
        found = alert_ops.debounce_alerts(rows).join(at, ["imeisv", "alert_time"])
        return found.withColumn("alert_id", F.sha2(F.concat_ws("|", "imeisv", F.unix_micros("alert_time")), 256))

    arrived = spark.readStream.schema(stored.schema).parquet(anomalies)
    run_to_table(arrived, out, os.path.join(root, "checkpoint"), mode="update", change=alerts)
    columns = ["alert_id", "imeisv", "alert_time", "cell", "score", "threshold", "anomaly_count", "window_seconds"]
    return latest_rows(spark, out, ["imeisv"]).select(*columns)


def stream_explain(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Answer the explanation topic: importances, per-step error, top features, summary per request id."""
    out, ckpt = _paths(spark, "explain", base)
    run_id, _ = served_model(spark, data_dir)
    weights = load_weights(table(spark, data_dir, "model_tensors"), run_id)
    requests = read_topic(spark, data_dir, "explain_requests.parquet", EXPLAIN_SCHEMA)
    unique = requests.withWatermark("received_at", REPLAY_DELAY).dropDuplicatesWithinWatermark(["request_id"])
    decoded = decode_explain_requests(unique)

    def answer(batch: DataFrame, epoch: int) -> None:
        explain_sequences(batch, weights).withColumn("_epoch", F.lit(int(epoch))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("_epoch").parquet(out)

    q = decoded.writeStream.option("checkpointLocation", ckpt).foreachBatch(answer).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(out).drop("_epoch")
