"""The served model with all that scoring needs: weights, threshold, and the scaler of its inputs.

A registry is a folder with the tables ``model_versions`` and ``model_tensors`` and, in
``scalers``, the scaler that each model was trained with.  Scoring never fits a
scaler to what it scores, so it also works on telemetry without labels.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.operators import aggregate as agg
from cellguard.operators import clean, runs
from cellguard.operators.model import load_weights
from cellguard.operators.sequences import cut_sequences, network_time_index
from cellguard.plans.network import fit_scaler
from cellguard.schema import INPUT_FEATURES, LABEL, TIME
from cellguard.session import new_output_path, table


@dataclass(frozen=True)
class Model:
    run_id: str
    threshold: float
    weights: dict
    scaler: list[tuple[float, float]]

    def scaled(self, x: Column) -> Column:
        """A sequence of raw inputs as the model was trained to see it."""
        return F.transform(x, lambda step: F.array(*[(step[i] - mean) / scale for i, (mean, scale) in enumerate(self.scaler)]))


def served_model(spark: SparkSession, data_dir: str, name: str | None = None) -> tuple[str, float]:
    """(run_id, threshold) of the model to serve: the named model, else the latest champion.

    The champion table has one row per model name, a registry-sized result.
    """
    versions = table(spark, data_dir, "model_versions")
    champs = runs.champion_models(versions).join(
        versions.select("run_id", "created_at"), on="run_id", how="left"
    )
    if name:
        champs = champs.where(F.col("name") == name)
    best = champs.orderBy(F.col("is_champion").desc(), F.col("created_at").desc(), F.col("name")).first()
    if best is None:
        raise ValueError("no registered model")
    return best["run_id"], float(best["threshold"])


def model_scaler(
    spark: SparkSession, run_id: str, scalers_dir: str, telemetry_dir: str, fitted: dict[str, str] | None = None
) -> list[tuple[float, float]]:
    """Mean and scale of each input from the scaler stored with a model.

    A model that was registered without one gets that of the benign ticks in
    ``telemetry_dir``, once; it is stored for every later use.  Several such models share
    one fit if they are given the same ``fitted``, which notes where it is stored.
    """
    path = os.path.join(scalers_dir, f"run_id={run_id}")
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:  # the model has no scaler yet
        fitted = {} if fitted is None else fitted
        if telemetry_dir in fitted:
            spark.read.parquet(fitted[telemetry_dir]).write.parquet(path)
        else:
            fit_scaler(spark, telemetry_dir, path)
            fitted[telemetry_dir] = path
        stored = spark.read.parquet(path)
    rows = {r["feature"]: (r["mean"], r["scale"]) for r in stored.collect()}
    return [rows[f] for f in INPUT_FEATURES]


def load_model(
    spark: SparkSession, data_dir: str, registry: str | None = None, scalers_dir: str | None = None, name: str | None = None
) -> Model:
    """The served model of ``registry``, by default the tables in ``data_dir``.

    ``scalers_dir`` is where models keep their scalers: by default the registry's
    ``scalers``, or a new folder for models that come from ``data_dir``.
    """
    run_id, threshold = served_model(spark, registry or data_dir, name)
    weights = load_weights(table(spark, registry or data_dir, "model_tensors"), run_id)
    scalers = scalers_dir or (os.path.join(registry, "scalers") if registry else new_output_path(spark, "scalers"))
    return Model(run_id, threshold, weights, model_scaler(spark, run_id, scalers, data_dir))


def telemetry_sequences(telemetry: DataFrame, seq_len: int, label_at: str = "next") -> DataFrame:
    """Sequences of raw averaged inputs from device reports, with or without labels.

    Reports that lack their time or a model input are left out, and repeated ones
    count once.  The label is null where nobody has labelled the tick.
    """
    rows = telemetry if LABEL in telemetry.columns else telemetry.withColumn(LABEL, F.lit(None).cast("bigint"))
    rows = clean.drop_duplicates(rows).dropna(how="any", subset=[TIME, *INPUT_FEATURES])
    return cut_sequences(network_time_index(agg.aggregate_by_time(rows)), seq_len, label_at=label_at)
