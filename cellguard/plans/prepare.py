"""Data preparation jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds ``telemetry.parquet``
and the dimension tables, and returns a lazy DataFrame unless it must store a
table on the way (splits, scalers).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.operators import clean, split
from cellguard.schema import CELL, CLEAN_ORDER, DEVICE, KEPT_COLUMNS, TIME
from cellguard.session import new_output_path, table
from cellguard.sources.telemetry import read_telemetry


def raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry typed by the declared schema."""
    return read_telemetry(spark, os.path.join(data_dir, "telemetry.parquet"))


def cleaned_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept columns, complete rows, whole-row repeats collapsed."""
    return clean.clean_telemetry(raw_telemetry(spark, data_dir))


def read_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every telemetry row with the declared columns and types."""
    return raw_telemetry(spark, data_dir)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry without its drop-role columns, in declaration order."""
    return clean.project_columns(raw_telemetry(spark, data_dir)).select(*KEPT_COLUMNS)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows over the kept columns."""
    return clean.drop_duplicates(raw_telemetry(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Rows complete in every kept column; the number of rows without a time is stored under ``report_dir``."""
    raw = raw_telemetry(spark, data_dir)
    clean.missing_times(raw).write.parquet(report_dir or new_output_path(spark, "missing-times"))
    return clean.drop_incomplete(raw)


def benign_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows labelled benign."""
    return clean.benign_only(raw_telemetry(spark, data_dir))


def known_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of registered devices."""
    return clean.known_devices(raw_telemetry(spark, data_dir), table(spark, data_dir, "devices"))


def relabel_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows relabelled from their device's attack list."""
    return clean.relabel_attacks(raw_telemetry(spark, data_dir), table(spark, data_dir, "devices"))


def label_by_schedule(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Label an unlabelled export from the attack schedule, for training and evaluation.

    Rows that can't be labelled are stored under ``rejected_dir`` with the reason.
    """
    marked = clean.label_by_schedule(raw_telemetry(spark, data_dir), table(spark, data_dir, "devices"), table(spark, data_dir, "attacks"))
    rejected = marked.where("reason is not null").select(TIME, DEVICE, CELL, "reason")
    rejected.write.parquet(rejected_dir or new_output_path(spark, "unlabelled"))
    return marked.where("reason is null").drop("reason")


def assign_clients(
    spark: SparkSession, data_dir: str, client_id: int = 0, cells_per_client: int = 1
) -> DataFrame:
    """The rows of one federated client, sharded by cell."""
    return split.assign_clients(raw_telemetry(spark, data_dir), client_id, cells_per_client)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every raw row with its seeded 80/10/10 split within (device, attack period)."""
    return split.stratified_split(raw_telemetry(spark, data_dir), seed=seed)


def pseudonymize_devices(
    spark: SparkSession, data_dir: str, salt: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Raw rows with the device id replaced by a salted pseudonym.

    The salt comes from the argument or the ``spark.cellguard.pseudonym.salt``
    setting, so it never needs to be written into code.  Without either, a
    random salt is drawn once and kept in the session, so pseudonyms agree
    within the session and cannot be linked across sessions.
    """
    salt = salt or spark.conf.get("spark.cellguard.pseudonym.salt", None)
    if not salt:
        import secrets

        salt = secrets.token_hex(16)
        spark.conf.set("spark.cellguard.pseudonym.salt", salt)
    raw = raw_telemetry(spark, data_dir)
    return clean.pseudonymize_devices(raw, salt, buckets=buckets)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A fixed-size seeded sample of raw rows."""
    return split.sample_rows(raw_telemetry(spark, data_dir), n, seed)


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded class-balanced sample of labelled raw rows."""
    return split.balanced_sample(raw_telemetry(spark, data_dir), seed=seed)


def balanced_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """All attack rows plus as many of the earliest benign rows."""
    return split.balanced_head(raw_telemetry(spark, data_dir))


def split_cleaned(spark: SparkSession, data_dir: str, seed: int = 42, registered_only: bool = False) -> DataFrame:
    """Cleaned rows with a split column."""
    rows = cleaned_telemetry(spark, data_dir)
    if registered_only:
        rows = clean.known_devices(rows, table(spark, data_dir, "devices"))
    return split.stratified_split(rows, seed=seed)


def store_splits(df: DataFrame, out_dir: str, split_col: str = "split") -> str:
    """Store one table per split under ``out_dir``; fails if ``out_dir`` holds data.

    Partitioning by the split gives three folders (``split=train`` and so on)
    that later jobs read with partition pruning.
    """
    df.write.mode("errorifexists").partitionBy(split_col).parquet(out_dir)
    return out_dir


def read_splits(spark: SparkSession, out_dir: str, which: str | None = None) -> DataFrame:
    """Read stored splits back, optionally only one of them."""
    df = spark.read.parquet(out_dir)
    return df.where(F.col("split") == which) if which else df


def prepare_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Clean, keep registered devices, split 80/10/10 and store the three splits.

    Returns the stored rows read back with their split.  The number of raw rows
    without a time is stored beside them, in ``<out_dir>-missing-times``.
    """
    rows = split_cleaned(spark, data_dir, seed, registered_only=True)
    out_dir = out_dir or new_output_path(spark, "splits")
    store_splits(rows.select(*CLEAN_ORDER, "split"), out_dir)
    clean.missing_times(raw_telemetry(spark, data_dir)).write.parquet(f"{out_dir}-missing-times")
    return read_splits(spark, out_dir).select(*CLEAN_ORDER, "split")


def write_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Store cleaned rows as train, val and test tables and read them back."""
    rows = split_cleaned(spark, data_dir, seed)
    out_dir = out_dir or new_output_path(spark, "splits")
    store_splits(rows.select(*CLEAN_ORDER, "split"), out_dir)
    return read_splits(spark, out_dir).select("split", *CLEAN_ORDER)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the tests compare each job with its statement.
_KEPT = ", ".join(KEPT_COLUMNS)
_CLEAN = ", ".join(CLEAN_ORDER)
_DOUBLES = ["dl_bitrate", "dl_retx", "dl_tx", "ul_bitrate", "ul_mcs", "ul_retx", "ul_tx", "turbo_decoder_avg",
            "dl_mcs", "ul_path_loss", "ul_phr", "p_ue", "pusch_snr"]


def not_nan_sql(col: str) -> str:
    """DuckDB test that a double is a number (text form too, for NaNs with any payload bits)."""
    return f"(NOT isnan({col}) AND lower(CAST({col} AS VARCHAR)) NOT LIKE '%nan%')"


_COMPLETE = " AND ".join([f"{c} IS NOT NULL" for c in CLEAN_ORDER] + [not_nan_sql(c) for c in _DOUBLES])

PROJECT_COLUMNS_SQL = f"SELECT {_KEPT} FROM telemetry"

DISTINCT_KEPT_ROWS_SQL = f"SELECT DISTINCT {_CLEAN} FROM telemetry"

COMPLETE_ROWS_SQL = f"SELECT {_CLEAN} FROM telemetry WHERE {_COMPLETE}"

CLEANED_TELEMETRY_SQL = f"SELECT DISTINCT {_CLEAN} FROM telemetry WHERE {_COMPLETE}"

BENIGN_ROWS_SQL = "SELECT * FROM telemetry WHERE attack = 0"

REGISTERED_ROWS_SQL = "SELECT * FROM telemetry WHERE imeisv IN (SELECT imeisv FROM devices)"

RELABELLED_ROWS_SQL = """
SELECT t.* REPLACE (CAST(coalesce(list_contains(d.in_attacks, CAST(t.attack_number AS INTEGER)), false) AS BIGINT) AS attack)
FROM telemetry t JOIN devices d ON t.imeisv = d.imeisv
"""

SCHEDULE_LABELS_SQL = """
WITH d AS (SELECT imeisv, max(CAST(malicious AS BIGINT)) AS malicious, flatten(list(in_attacks)) AS listed FROM devices GROUP BY imeisv),
t AS (
  SELECT report_time, imeisv, cell,
         coalesce((SELECT min(attack_number) FROM attacks WHERE start <= report_time AND report_time < stop), 0) AS attack_number
  FROM telemetry WHERE report_time IS NOT NULL
)
SELECT report_time, imeisv, cell, attack_number, malicious,
       CAST(malicious = 1 AND list_contains(listed, CAST(attack_number AS INTEGER)) AS BIGINT) AS attack
FROM t JOIN d USING (imeisv)
"""
