"""Distributed inference with the reconstruction model.

Weights are a table ``(run_id, tensor, shape, values)``; one model is a few
thousand numbers, so it is gathered once and shipped inside each task's closure.
Sequences stay distributed: each task converts an Arrow batch of flattened
sequences to one NumPy array and runs the model on it in slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellguard.functions import autoencoder as ae
from cellguard.functions.errors import reconstruction_error
from cellguard.session import ship_package

MAX_MODEL_TENSORS = 10_000


def load_weights(tensors: DataFrame, run_id: str) -> dict[str, np.ndarray]:
    """The named weight arrays of one registered model.

    A model's tensor table is bounded by the architecture (tens of rows), which
    is checked before the rows are gathered.
    """
    rows = tensors.where(F.col("run_id") == run_id).dropDuplicates(["tensor"]).select("tensor", "shape", "values")
    n = rows.count()
    if n == 0:
        raise ValueError(f"no tensors stored for run {run_id}")
    if n > MAX_MODEL_TENSORS:
        raise ValueError(f"run {run_id} has {n} tensors; not a model of this package")
    return {r["tensor"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows.collect()}


def weights_table(spark, weights: dict, run_id: str) -> DataFrame:
    """Weights as rows of the tensor table."""
    rows = [(run_id, k, [int(s) for s in np.shape(v)], [float(x) for x in np.ravel(v)]) for k, v in weights.items()]
    return spark.createDataFrame(rows, "run_id string, tensor string, shape array<int>, values array<double>")


def _as_batch(col: pd.Series, length: int, width: int) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col]).reshape(-1, length, width)


def reconstruct(
    seqs: DataFrame,
    weights: dict,
    seq_len: int,
    n_features: int = 8,
    num_heads: int = 1,
    x_col: str = "x",
    out: str = "x_hat",
) -> DataFrame:
    """Add the model's reconstruction ``x_hat`` (same shape as ``x``) to every sequence.

    Only flat arrays cross into Python: the nested ``x`` is flattened before the
    Arrow batches are built and both matrices are rebuilt from flat arrays in the
    JVM afterwards, which keeps the conversion to and from pandas cheap.
    """
    columns = seqs.columns
    staged = seqs.withColumn("_flat", F.flatten(x_col)).drop(x_col)
    schema = T.StructType(staged.schema.fields + [T.StructField("_rec", T.ArrayType(T.DoubleType()))])
    ship_package(seqs.sparkSession)

    model = ae.Reconstructor(weights, seq_len, num_heads)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _as_batch(pdf["_flat"], seq_len, n_features)
            pdf["_rec"] = list(model(x).reshape(len(x), -1))
            yield pdf

    done = staged.mapInPandas(run, schema)

    def matrix(flat: str):
        return F.transform(F.sequence(F.lit(0), F.lit(seq_len - 1)), lambda i: F.slice(flat, i * n_features + 1, n_features))

    rebuilt = done.withColumn(x_col, matrix("_flat")).withColumn(out, matrix("_rec"))
    return rebuilt.select(*[F.col(f"`{c}`") for c in columns], out)


def score(
    seqs: DataFrame,
    weights: dict,
    seq_len: int,
    loss: str = "l1",
    n_features: int = 8,
    num_heads: int = 1,
    x_col: str = "x",
) -> DataFrame:
    """Add the anomaly score (mean element-wise loss of the reconstruction)."""
    rec = reconstruct(seqs, weights, seq_len, n_features, num_heads, x_col)
    return rec.withColumn("score", reconstruction_error(x_col, "x_hat", loss)).drop("x_hat")
