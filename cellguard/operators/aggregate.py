"""Per-tick averaging and the standard scaler.

Both are algebraic aggregates, so Spark computes them as a map-side partial
aggregate followed by a small final one: a tick holding a third of all rows
still reaches the shuffle as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.schema import INPUT_FEATURES, LABEL, TIME


def aggregate_by_time(
    df: DataFrame,
    features: Sequence[str] = INPUT_FEATURES,
    time_col: str = TIME,
    label: str = LABEL,
    keys: Sequence[str] = (),
    tick_seconds: int | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """One row per exact timestamp (and ``keys``): mean of each feature, max of the label.

    ``tick_seconds`` widens the tick to fixed ranges (the tick then starts its
    range); ``count_col`` adds the number of rows averaged.
    """
    tick = F.col(time_col)
    if tick_seconds:
        tick = F.timestamp_seconds(F.floor(F.unix_seconds(tick) / tick_seconds) * tick_seconds)
    aggs = [F.avg(f).alias(f) for f in features]
    if label in df.columns:
        aggs.append(F.max(label).alias(label))
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys, tick.alias(time_col)).agg(*aggs)


def fit_scaler_wide(
    df: DataFrame, features: Sequence[str] = INPUT_FEATURES, keys: Sequence[str] = ()
) -> DataFrame:
    """Mean and population deviation per feature as one row (per key).

    Columns ``<feature>_mean`` and ``<feature>_scale``; a deviation of 0 (or an
    undefined one) becomes a scale of 1 so constant features map to 0.
    """
    aggs = []
    for f in features:
        aggs.append(F.avg(f).alias(f"{f}_mean"))
        sd = F.stddev_pop(f)
        aggs.append(F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias(f"{f}_scale"))
    return df.groupBy(*keys).agg(*aggs)


def scaler_to_long(wide: DataFrame, features: Sequence[str] = INPUT_FEATURES) -> DataFrame:
    """The stored form of a scaler: one row per feature, in model order."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("feature_idx"),
                F.lit(f).alias("feature"),
                F.col(f"{f}_mean").alias("mean"),
                F.col(f"{f}_scale").alias("scale"),
            )
            for i, f in enumerate(features)
        ]
    )
    keys = [c for c in wide.columns if not (c.endswith("_mean") or c.endswith("_scale"))]
    return wide.select(*keys, F.inline(entries))


def scaler_to_wide(long: DataFrame, features: Sequence[str] = INPUT_FEATURES) -> DataFrame:
    """Turn a stored scaler back into one row with a mean and a scale per feature."""
    keys = [c for c in long.columns if c not in ("feature_idx", "feature", "mean", "scale")]
    aggs = []
    for f in features:
        aggs.append(F.first(F.when(F.col("feature") == f, F.col("mean")), ignorenulls=True).alias(f"{f}_mean"))
        aggs.append(F.first(F.when(F.col("feature") == f, F.col("scale")), ignorenulls=True).alias(f"{f}_scale"))
    return long.groupBy(*keys).agg(*aggs)


def fit_scaler(df: DataFrame, features: Sequence[str] = INPUT_FEATURES, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a standard scaler; returns ``feature, mean, scale`` rows in model order."""
    return scaler_to_long(fit_scaler_wide(df, features, keys), features)


def save_scaler(scaler: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a fitted scaler as a table for later jobs."""
    scaler.coalesce(1).write.mode(mode).parquet(path)


def apply_scaler(
    df: DataFrame,
    scaler_wide: DataFrame,
    features: Sequence[str] = INPUT_FEATURES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Replace each feature by ``(value - mean) / scale``; other columns pass through.

    Without ``keys`` the scaler is one row and is broadcast; with keys it is one
    row per key and joined on them.
    """
    if keys:
        joined = df.join(scaler_wide, on=list(keys), how="inner")
    else:
        joined = df.crossJoin(F.broadcast(scaler_wide))
    cols = [
        ((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_scale")).alias(c) if c in features else F.col(f"`{c}`")
        for c in df.columns
    ]
    return joined.select(*cols)
