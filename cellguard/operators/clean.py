"""Cleaning and row filters for telemetry.

The cleaning chain is: keep the non-drop columns, remove rows with a missing value
in any kept column, collapse whole-row repeats.  Removing incomplete rows before
de-duplicating gives the same rows as the reverse order (a row filter commutes with
``distinct``) and shrinks the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.schema import (
    CELL,
    CLEAN_ORDER,
    DEVICE,
    DROPPED_COLUMNS,
    KEPT_COLUMNS,
    LABEL,
    TIME,
)


def project_columns(df: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """Remove drop-role columns; names absent from ``df`` are ignored."""
    to_drop = set(DROPPED_COLUMNS if drop is None else drop)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in to_drop])


def kept_columns(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Project to the kept columns present in ``df`` in the given order."""
    present = set(df.columns)
    return df.select(*[c for c in (order or KEPT_COLUMNS) if c in present])


def drop_duplicates(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Collapse rows equal in every kept column (null equals null, NaN equals NaN)."""
    return kept_columns(df, order or CLEAN_ORDER).dropDuplicates()


def missing_times(df: DataFrame) -> DataFrame:
    """One row: how many rows have no time."""
    return df.agg(F.count_if(F.col(TIME).isNull()).alias("missing_times"))


def drop_incomplete(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any kept column."""
    return kept_columns(df, order or CLEAN_ORDER).dropna(how="any")


def clean_telemetry(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The full cleaning chain: kept columns, complete rows, distinct rows."""
    return drop_incomplete(df, order).dropDuplicates()


def benign_only(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is 0; a table without the label passes unchanged."""
    if label not in df.columns:
        return df
    return df.filter(F.col(label) == 0)


def known_devices(telemetry: DataFrame, devices: DataFrame, key: str = DEVICE) -> DataFrame:
    """Keep rows of registered devices; a left-semi join emits each row at most once."""
    return telemetry.join(devices.select(key), on=key, how="left_semi")


def relabel_attacks(
    telemetry: DataFrame,
    devices: DataFrame,
    key: str = DEVICE,
    malicious_only: bool = False,
) -> DataFrame:
    """Label a row as an attack when its attack period is in its device's list.

    Rows of unknown devices go.  By default the device's malicious flag is not
    consulted, so benign devices listed in an attack period are labelled too;
    ``malicious_only`` restricts labels to malicious devices.
    """
    dev = devices.select(
        F.col(key),
        F.col("in_attacks").alias("_in_attacks"),
        F.col("malicious").cast("boolean").alias("_dev_malicious"),
    )
    member = F.coalesce(
        F.array_contains(F.col("_in_attacks"), F.col("attack_number").cast("int")), F.lit(False)
    )
    if malicious_only:
        member = member & F.coalesce(F.col("_dev_malicious"), F.lit(False))
    joined = telemetry.join(dev, on=key, how="inner")
    out_cols = [
        member.cast("bigint").alias(LABEL) if c == LABEL else F.col(f"`{c}`")
        for c in telemetry.columns
    ]
    if LABEL not in telemetry.columns:
        out_cols.append(member.cast("bigint").alias(LABEL))
    return joined.select(*out_cols)


def pseudonymize_devices(
    df: DataFrame,
    salt: str,
    key: str = DEVICE,
    out: str = "pseudonym",
    buckets: int | None = None,
    keep_key: bool = False,
) -> DataFrame:
    """Replace device ids by ``anon-`` plus a salted SHA-256 of the id.

    The same salt gives the same pseudonym in every run; without the salt the id
    cannot be recovered.  ``buckets`` reduces the hash modulo a bucket count
    (short names, at the price of collisions).  Null ids stay null.
    """
    digest = F.sha2(F.concat(F.lit(salt), F.lit("|"), F.col(key)), 256)
    if buckets:
        code: Column = F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), F.lit(buckets)).cast(
            "string"
        )
    else:
        code = digest
    pseudo = F.when(F.col(key).isNull(), F.lit(None)).otherwise(F.concat(F.lit("anon-"), code))
    cols = []
    for c in df.columns:
        if c == key:
            if keep_key:
                cols.append(F.col(c))
            cols.append(pseudo.alias(out))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def merge_telemetry(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames by column name; repeats are kept, order is left open."""
    if not frames:
        raise ValueError("merge_telemetry needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def label_by_schedule(telemetry: DataFrame, devices: DataFrame, attacks: DataFrame) -> DataFrame:
    """Label rows from the attack schedule and the device list, whatever labels they have.

    A row's ``attack_number`` is the lowest period that runs at its time, else 0.
    It is an attack if its device is malicious and listed in that period.  ``reason``
    says why a row can't be labelled (``no time``, ``unknown device``), else null.
    The schedule is a short list kept by hand and travels as one row.
    """
    schedule = attacks.agg(F.collect_list(F.struct("attack_number", "start", "stop")).alias("_periods"))
    known = devices.groupBy(DEVICE).agg(
        F.max(F.col("malicious").cast("bigint")).alias("_malicious"), F.flatten(F.collect_set("in_attacks")).alias("_listed")
    )
    running = F.filter("_periods", lambda p: (p["start"] <= F.col(TIME)) & (F.col(TIME) < p["stop"]))
    number = F.coalesce(F.array_min(F.transform(running, lambda p: p["attack_number"])), F.lit(0))
    rows = telemetry.select(TIME, DEVICE, CELL).join(known, DEVICE, "left").crossJoin(F.broadcast(schedule)).withColumn("_number", number.cast("int"))
    listed = (F.col("_malicious") == 1) & F.array_contains("_listed", F.col("_number"))
    return rows.select(
        TIME,
        DEVICE,
        CELL,
        F.col("_number").cast("bigint").alias("attack_number"),
        F.coalesce("_malicious", F.lit(0)).cast("bigint").alias("malicious"),
        F.coalesce(listed, F.lit(False)).cast("bigint").alias("attack"),
        F.when(F.col(TIME).isNull(), "no time").when(F.col("_listed").isNull(), "unknown device").alias("reason"),
    )
