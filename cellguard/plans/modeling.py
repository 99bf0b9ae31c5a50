"""Model jobs: scoring with a registered model, training, privacy, federation and search.

Model input is built by the network pipeline (clean, average per timestamp,
standardize, cut sequences).  Training uses the seeded row split: the scaler is
fitted on benign training ticks, training sequences come from benign rows only,
validation and test sequences keep their labels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
import uuid
from datetime import datetime, timezone

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import autoencoder as ae
from cellguard.operators import aggregate as agg
from cellguard.operators import clean, metrics, runs, split
from cellguard.operators.model import load_weights, reconstruct, score, weights_table
from cellguard.operators.sequences import cut_sequences, network_time_index
from cellguard.operators.training import TrainConfig, evaluate_weights, noise_for_epsilon, train
from cellguard.plans.prepare import cleaned_telemetry, raw_telemetry
from cellguard.plans.serving import load_model, served_model, telemetry_sequences
from cellguard.schema import CELL, INPUT_FEATURES, LABEL, TIME
from cellguard.session import cut_lineage, new_output_path, table

MODEL_SEQ_LEN = 12


def reconstruct_sequences(
    spark: SparkSession, data_dir: str, registry: str | None = None, seq_len: int = MODEL_SEQ_LEN, num_heads: int = 1
) -> DataFrame:
    """Every network sequence, scaled as for the served model, with that model's reconstruction."""
    model = load_model(spark, data_dir, registry)
    seqs = telemetry_sequences(raw_telemetry(spark, data_dir), seq_len).withColumn("x", model.scaled(F.col("x")))
    rec = reconstruct(seqs, model.weights, seq_len, num_heads=num_heads)
    return rec.select("window_id", "end_ts", "x", "x_hat", "label")


def predict_anomalies(
    spark: SparkSession, data_dir: str, registry: str | None = None, seq_len: int = MODEL_SEQ_LEN, loss: str = "l1", num_heads: int = 1
) -> DataFrame:
    """Telemetry in, labelled or not; sequences with score, served flag (score > threshold) and label out.

    ``registry`` is the folder of the model's tables and scaler, if not ``data_dir``.
    """
    model = load_model(spark, data_dir, registry)
    seqs = telemetry_sequences(raw_telemetry(spark, data_dir), seq_len).withColumn("x", model.scaled(F.col("x")))
    scored = score(seqs, model.weights, seq_len, loss, num_heads=num_heads)
    flagged = metrics.flag_anomalies(scored, model.threshold, "serve")
    return flagged.select(
        "window_id", "end_ts", "score", F.lit(model.threshold).alias("threshold"), "is_anomaly", "label",
        F.lit(model.run_id).alias("run_id"),
    )


def split_rows(spark: SparkSession, data_dir: str, seed: int, extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned telemetry of registered devices, split 80/10/10: time, label and model inputs, and ``extra`` columns."""
    rows = clean.known_devices(cleaned_telemetry(spark, data_dir), table(spark, data_dir, "devices"))
    return split.stratified_split(rows, seed=seed, columns=[TIME, LABEL, *INPUT_FEATURES, *extra])


def split_ticks(spark: SparkSession, data_dir: str, seed: int = 42, scaler_dir: str | None = None) -> dict[str, DataFrame]:
    """Scaled and numbered network ticks per split: ``train`` (benign rows only), ``val`` and ``test``.

    The rows of :func:`split_rows` are averaged in one pass for all splits; the ticks are
    checkpointed, and every later pass reads that copy.  The scaler of the training ticks
    is stored in ``scaler_dir``, a new folder by default.
    """
    rows = split_rows(spark, data_dir, seed)
    used = rows.where((F.col("split") != "train") | (F.col(LABEL) == 0))
    averaged = cut_lineage(agg.aggregate_by_time(used, keys=["split"]))
    ticks = {name: averaged.where(F.col("split") == name).drop("split") for name in ("train", "val", "test")}
    scaler = agg.fit_scaler_wide(ticks["train"])
    path = scaler_dir or new_output_path(spark, "scalers")
    agg.save_scaler(agg.scaler_to_long(scaler), path)
    stored = agg.scaler_to_wide(spark.read.parquet(path))
    return {name: network_time_index(agg.apply_scaler(t, stored)) for name, t in ticks.items()}


def split_sequences(
    spark: SparkSession, data_dir: str, seq_len: int = MODEL_SEQ_LEN, seed: int = 42, scaler_dir: str | None = None
) -> dict[str, DataFrame]:
    """Network sequences per split, from :func:`split_ticks`."""
    return {name: cut_sequences(ticks, seq_len) for name, ticks in split_ticks(spark, data_dir, seed, scaler_dir).items()}


def balanced_report(scored: DataFrame, threshold: float) -> DataFrame:
    """Classification report on all attack sequences plus as many of the earliest benign ones."""
    rows = scored.select(F.col("end_ts").alias(TIME), F.col("label").alias(LABEL), "score")
    head = split.balanced_head(rows)
    return metrics.classification_report(head.withColumn("predicted", (F.col("score") > threshold).cast("int")).withColumnRenamed(LABEL, "label"))


def batch_prediction(spark: SparkSession, data_dir: str, seq_len: int = MODEL_SEQ_LEN, loss: str = "l1") -> DataFrame:
    """Every test sequence scored by the served model, with flag, label and balanced-set membership."""
    run_id, threshold = served_model(spark, data_dir)
    weights = load_weights(table(spark, data_dir, "model_tensors"), run_id)
    test = split_sequences(spark, data_dir, seq_len)["test"]
    scored = cut_lineage(score(test, weights, seq_len, loss).drop("x"))
    flagged = metrics.flag_anomalies(scored, threshold, "serve")
    head = split.balanced_head(
        flagged.select("window_id", F.col("end_ts").alias(TIME), F.col("label").alias(LABEL))
    ).select("window_id", F.lit(True).alias("in_balanced"))
    return flagged.join(head, on="window_id", how="left").select(
        "window_id", "end_ts", "score", F.lit(threshold).alias("threshold"), "is_anomaly", "label",
        F.coalesce(F.col("in_balanced"), F.lit(False)).alias("in_balanced"),
    )


def _history_frame(spark: SparkSession, run_id: str, history: list[dict]) -> DataFrame:
    rows = []
    for h in history:
        for m in ("train_loss", "val_loss", "val_f1-score", "val_roc_auc"):
            v = h.get(m)
            rows.append((run_id, m, int(h["epoch"]), float(v) if v is not None else float("nan")))
    return spark.createDataFrame(rows, "run_id string, metric string, step int, value double")


def _train_job(
    spark: SparkSession, data_dir: str, cfg: TrainConfig, private: dict | None = None, scaler_dir: str | None = None
):
    seqs = split_sequences(spark, data_dir, cfg.seq_len, cfg.seed, scaler_dir)
    if private:
        n = seqs["train"].count()
        q = min(1.0, cfg.batch_size / max(n, 1))
        total_steps = max(1, math.ceil(n / cfg.batch_size)) * cfg.epochs
        cfg.clip_norm = private["clip_norm"]
        cfg.delta = private["delta"]
        cfg.noise_multiplier = noise_for_epsilon(q, total_steps, private["epsilon"], private["delta"])
    result = train(seqs["train"], seqs["val"], cfg)
    return result, seqs


def train_autoencoder(
    spark: SparkSession, data_dir: str, epochs: int = 30, patience: int = 3, lr: float = 1e-3, seed: int = 42
) -> DataFrame:
    """Data-parallel training until it stops helping; returns the best weights as a tensor table with the best epoch."""
    cfg = TrainConfig(seq_len=MODEL_SEQ_LEN, epochs=epochs, lr=lr, seed=seed, warmup=1, patience=patience)
    result, _ = _train_job(spark, data_dir, cfg)
    run_id = uuid.uuid4().hex
    return weights_table(spark, result.weights, run_id).withColumn("best_epoch", F.lit(result.best_epoch))


def train_private(
    spark: SparkSession,
    data_dir: str,
    epsilon: float = 0.5,
    delta: float = 1e-6,
    clip_norm: float = 0.7,
    epochs: int = 3,
    batch_size: int = 2048,
    seed: int = 42,
) -> DataFrame:
    """DP-SGD training (per-sequence clipping, Gaussian noise sized for the target epsilon)."""
    cfg = TrainConfig(seq_len=MODEL_SEQ_LEN, epochs=epochs, batch_size=batch_size, seed=seed, warmup=1, patience=5)
    result, _ = _train_job(spark, data_dir, cfg, {"epsilon": epsilon, "delta": delta, "clip_norm": clip_norm})
    return weights_table(spark, result.weights, uuid.uuid4().hex).select(
        "*",
        F.lit(result.best_epoch).alias("best_epoch"),
        F.lit(result.epsilon).alias("epsilon"),
        F.lit(delta).alias("delta"),
        F.lit(cfg.noise_multiplier).alias("noise_multiplier"),
    )


def private_training(spark: SparkSession, data_dir: str, epsilon: float = 0.5, delta: float = 1e-6) -> DataFrame:
    """Per-epoch history of a private run with the epsilon spent."""
    cfg = TrainConfig(seq_len=MODEL_SEQ_LEN, epochs=3, batch_size=2048, warmup=1, patience=5)
    result, _ = _train_job(spark, data_dir, cfg, {"epsilon": epsilon, "delta": delta, "clip_norm": 0.7})
    rows = [
        (h["epoch"], h.get("train_loss"), h.get("val_loss"), h.get("val_f1-score"), h.get("val_roc_auc"), h["is_best"])
        for h in result.history
    ]
    hist = spark.createDataFrame(
        rows, "epoch int, train_loss double, val_loss double, val_f1 double, val_auc double, is_best boolean"
    )
    return hist.select(
        "*",
        F.lit(result.epsilon).alias("epsilon_spent"),
        F.lit(epsilon).alias("target_epsilon"),
        F.lit(delta).alias("delta"),
        F.lit(cfg.noise_multiplier).alias("noise_multiplier"),
    )


def next_version(spark: SparkSession, registry: str, name: str) -> int:
    """The version after the latest one of a model in a registry folder; 1 for its first."""
    try:
        versions = table(spark, registry, "model_versions")
    except AnalysisException:  # nothing is registered yet
        return 1
    return (versions.where(F.col("name") == name).agg(F.max("version")).first()[0] or 0) + 1


def train_and_evaluate(
    spark: SparkSession, data_dir: str, epochs: int = 30, patience: int = 3, registry_dir: str | None = None
) -> DataFrame:
    """Train, pick the threshold on validation, evaluate on test with it, register the model.

    Registration adds the weights, the scaler of the model's inputs, the training
    history and the next version's row to the tables under ``registry_dir``.
    """
    cfg = TrainConfig(seq_len=MODEL_SEQ_LEN, epochs=epochs, warmup=1, patience=patience)
    run_id = uuid.uuid4().hex
    registry = registry_dir or new_output_path(spark, "registry")
    result, seqs = _train_job(spark, data_dir, cfg, scaler_dir=f"{registry}/scalers/run_id={run_id}")
    val = evaluate_weights(seqs["val"], result.weights, cfg)
    thr = val.get("threshold")
    test = cut_lineage(score(seqs["test"], result.weights, cfg.seq_len, cfg.loss).select("score", "label"))
    test_eval = metrics.evaluate_scores(test, thr)
    weights_table(spark, result.weights, run_id).write.mode("append").parquet(f"{registry}/model_tensors.parquet")
    _history_frame(spark, run_id, result.history).write.mode("append").parquet(f"{registry}/run_metrics.parquet")
    created, name = datetime.now(timezone.utc), "network_autoencoder"
    version = spark.createDataFrame(
        [(run_id, "network-ad", name, next_version(spark, registry, name), created, val.get("val_f1-score"), thr)],
        "run_id string, experiment string, name string, version int, created_at timestamp, val_f1 double, val_threshold double",
    )
    # last, so that a listed version has all its parts
    version.write.mode("append").parquet(f"{registry}/model_versions.parquet")
    return test_eval.select(
        F.lit(run_id).alias("run_id"),
        F.lit(result.best_epoch).alias("best_epoch"),
        F.lit(val.get("val_f1-score")).cast("double").alias("val_f1"),
        "auc", "precision", "recall", "f1", "support", "threshold",
        F.lit(registry).alias("registry"),
    )


def validation_report(spark: SparkSession, data_dir: str, seed: int = 42, loss: str = "l1") -> DataFrame:
    """Threshold from a seeded class-balanced validation sample; metrics on the full and balanced sets."""
    run_id, _ = served_model(spark, data_dir)
    weights = load_weights(table(spark, data_dir, "model_tensors"), run_id)
    val = split_sequences(spark, data_dir, MODEL_SEQ_LEN, seed)["val"]
    scored = cut_lineage(score(val, weights, MODEL_SEQ_LEN, loss).select("window_id", "score", F.col("label").alias(LABEL)))
    balanced = split.balanced_sample(scored, seed=seed).withColumnRenamed(LABEL, "label")
    full = scored.withColumnRenamed(LABEL, "label")
    thr = metrics.optimal_threshold(balanced).first()
    t = thr["threshold"] if thr else None
    out = None
    for name, df in (("full", full), ("balanced", balanced)):
        ev = metrics.evaluate_scores(df, t).select(F.lit(name).alias("set"), "*")
        out = ev if out is None else out.unionByName(ev)
    return out


def federated_training(
    spark: SparkSession,
    data_dir: str,
    n_clients: int = 3,
    rounds: int = 2,
    local_epochs: int = 1,
    seed: int = 42,
    weights_dir: str | None = None,
) -> DataFrame:
    """Federated averaging over clients sharded by cell; one row per round with global validation metrics.

    Each round every client trains from the global weights on its own
    sequences (data-parallel within the client); client weights are merged by
    the example-weighted element-wise mean.  The best round's weights are stored
    as a tensor table in ``weights_dir`` (a new folder by default), which its row names.
    """
    from cellguard.operators.runs import federated_average

    cfg = TrainConfig(seq_len=MODEL_SEQ_LEN, epochs=local_epochs, seed=seed, warmup=0, patience=10**6)
    rows = cut_lineage(split_rows(spark, data_dir, seed, [CELL]))
    ranked_cells, n_cells = split.ranked_keys(rows)
    ranked_cells = cut_lineage(ranked_cells)
    train_rows = clean.benign_only(rows.where(F.col("split") == "train"))
    scaler = agg.fit_scaler_wide(agg.aggregate_by_time(train_rows))
    path = new_output_path(spark, "scalers")
    agg.save_scaler(agg.scaler_to_long(scaler), path)
    stored = agg.scaler_to_wide(spark.read.parquet(path))

    def client_seqs(p: int, which: str) -> DataFrame:
        mine = split.client_keys(ranked_cells, p, n_clients)
        r = rows.where(F.col("split") == which).join(mine, on=CELL, how="left_semi")
        if which == "train":
            r = clean.benign_only(r)
        return cut_sequences(network_time_index(agg.apply_scaler(agg.aggregate_by_time(r), stored)), cfg.seq_len)

    val_all = cut_lineage(
        cut_sequences(
            network_time_index(agg.apply_scaler(agg.aggregate_by_time(rows.where(F.col("split") == "val")), stored)),
            cfg.seq_len,
        )
    )
    clients = list(range(min(n_clients, n_cells)))
    train_sets = {p: cut_lineage(client_seqs(p, "train")) for p in clients}
    weights_n = {p: client_seqs(p, "val").count() for p in clients}
    global_w = ae.init_weights(seed=seed)
    history, best = [], (-math.inf, global_w, 0)
    for rnd in range(1, rounds + 1):
        start_w = global_w

        def local(p: int) -> list[tuple]:
            res = train(train_sets[p], None, cfg, init={k2: v.copy() for k2, v in start_w.items()})
            n_ex = max(weights_n[p], 1)
            return [
                (rnd, p, n_ex, name, [int(s) for s in np.shape(arr)], [float(x) for x in np.ravel(arr)])
                for name, arr in res.weights.items()
            ]

        # the clients of a round train at the same time, as concurrent Spark jobs
        with ThreadPoolExecutor(max_workers=len(clients)) as pool:
            updates = [u for part in pool.map(local, clients) for u in part]
        upd = spark.createDataFrame(
            updates, "round int, client_id int, num_examples long, tensor string, shape array<int>, values array<double>"
        )
        merged = federated_average(upd).collect()
        global_w = {r["tensor"]: np.asarray(r["values"]).reshape(r["shape"]) for r in merged}
        ev = evaluate_weights(val_all, global_w, cfg)
        value = ev.get("val_f1-score")
        value = -(ev.get("val_loss") or math.inf) if value is None else value
        if value > best[0]:
            best = (value, {k2: v.copy() for k2, v in global_w.items()}, rnd)
        history.append((rnd, len(clients), ev.get("val_loss"), ev.get("val_f1-score"), ev.get("val_roc_auc")))
    out = spark.createDataFrame(history, "round int, clients int, val_loss double, val_f1 double, val_auc double")
    kept = weights_dir or new_output_path(spark, "federated_weights")
    weights_table(spark, best[1], uuid.uuid4().hex).write.parquet(kept)
    is_best = F.col("round") == F.lit(best[2])
    return out.withColumn("is_best", is_best).withColumn("weights", F.when(is_best, F.lit(kept)))


def evaluate_clients(
    spark: SparkSession, data_dir: str, n_clients: int = 3, registry: str | None = None, seed: int = 42
) -> DataFrame:
    """The served model on each client's own test rows, merged by example count, plus a global row.

    One threshold serves all clients: the best on the validation rows of all, or the
    model's own where those have one class only.
    """
    model = load_model(spark, data_dir, registry)
    rows = cut_lineage(split_rows(spark, data_dir, seed, [CELL]))
    ranked_cells, n_cells = split.ranked_keys(rows)
    ranked_cells = cut_lineage(ranked_cells)

    def scores(part: DataFrame) -> DataFrame:
        """Scores of the sequences of some rows, stored because every metric reads them."""
        seqs = cut_sequences(network_time_index(agg.aggregate_by_time(part)), MODEL_SEQ_LEN)
        return cut_lineage(score(seqs.withColumn("x", model.scaled(F.col("x"))), model.weights, MODEL_SEQ_LEN).select("score", "label"))

    best = metrics.optimal_threshold(scores(rows.where(F.col("split") == "val"))).first()
    threshold = best["threshold"] if best and best["threshold"] is not None else model.threshold
    per_client = None
    for p in range(min(n_clients, n_cells)):
        mine = split.client_keys(ranked_cells, p, n_clients)
        r = rows.where(F.col("split") == "test").join(mine, on=CELL, how="left_semi")
        ev = metrics.evaluate_scores(scores(r), threshold).select(F.lit(p).alias("client_id"), "*")
        per_client = ev if per_client is None else per_client.unionByName(ev)
    long = per_client.select(
        F.lit(1).alias("round"),
        "client_id",
        F.col("support").alias("num_examples"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("auc", "precision", "recall", "f1")])
        ).alias("_m"),
    ).select("round", "client_id", "num_examples", "_m.metric", "_m.value").where(F.col("value").isNotNull())
    long = cut_lineage(long)
    merged = runs.weighted_metrics(long).select(F.lit(None).cast("int").alias("client_id"), "metric", "value")
    return long.select("client_id", "metric", "value").unionByName(merged)
