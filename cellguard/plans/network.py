"""Model-input jobs: per-tick averages, scalers, time indexes and sequences.

Network level averages all devices into one series (one row per timestamp);
device level keeps one series per device.  Both end in fixed-length sequences of
scaled model inputs, the input of scoring and training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions.errors import column_of
from cellguard.operators import aggregate as agg
from cellguard.operators import clean
from cellguard.operators.ordering import dense_index, time_bucket
from cellguard.operators.sequences import cut_sequences, device_time_index, network_time_index
from cellguard.plans.prepare import CLEANED_TELEMETRY_SQL, cleaned_telemetry, not_nan_sql, raw_telemetry
from cellguard.schema import DEVICE, INPUT_FEATURES, LABEL, TIME
from cellguard.session import cut_lineage, new_output_path, table

NETWORK_SEQ_LEN = 77
DEVICE_SEQ_LEN = 12


def network_ticks(spark: SparkSession, data_dir: str, benign: bool = False) -> DataFrame:
    """Cleaned telemetry averaged per exact timestamp (mean inputs, max label)."""
    rows = cleaned_telemetry(spark, data_dir)
    if benign:
        rows = clean.benign_only(rows)
    return agg.aggregate_by_time(rows)


def aggregate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct report time with mean inputs and max attack label."""
    return network_ticks(spark, data_dir).select(TIME, *INPUT_FEATURES, LABEL)


def fit_and_store_scaler(ticks: DataFrame, out_path: str | None = None) -> tuple[DataFrame, str]:
    """Fit the scaler on benign rows of ``ticks``, store it and return (wide scaler, path)."""
    spark = ticks.sparkSession
    wide = agg.fit_scaler_wide(ticks.where(F.col(LABEL) == 0))
    path = out_path or new_output_path(spark, "scalers")
    agg.save_scaler(agg.scaler_to_long(wide), path)
    stored = spark.read.parquet(path)
    return agg.scaler_to_wide(stored), path


def fit_scaler(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the network scaler on benign ticks, store it and return the stored rows."""
    ticks = network_ticks(spark, data_dir)
    _, path = fit_and_store_scaler(ticks, out_path)
    return spark.read.parquet(path).orderBy("feature_idx").select("feature", "mean", "scale")


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows standardized by a scaler fitted on all benign cleaned rows."""
    rows = cut_lineage(cleaned_telemetry(spark, data_dir))
    scaler = agg.fit_scaler_wide(rows.where(F.col(LABEL) == 0))
    return agg.apply_scaler(rows, scaler)


def network_time_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged ticks numbered from 0 in time order."""
    ticks = network_ticks(spark, data_dir).select(TIME, LABEL)
    return network_time_index(ticks).select(TIME, "time_idx", LABEL)


def scaled_network_ticks(
    spark: SparkSession, data_dir: str, scaler_path: str | None = None
) -> tuple[DataFrame, str]:
    """Indexed, scaled network ticks and the path of the stored scaler.

    Ticks are one row per timestamp, far fewer than raw rows, so they are
    checkpointed once: the scaler fit and the sequences then read that copy
    instead of scanning and cleaning the raw table twice.
    """
    ticks = cut_lineage(network_ticks(spark, data_dir))
    scaler, path = fit_and_store_scaler(ticks, scaler_path)
    scaled = agg.apply_scaler(ticks, scaler)
    return network_time_index(scaled), path


def network_sequences(
    spark: SparkSession,
    data_dir: str,
    seq_len: int = NETWORK_SEQ_LEN,
    scaler_path: str | None = None,
    label_at: str = "next",
) -> DataFrame:
    """Network-level sequences: window_id, end_ts, x (seq_len x 8 scaled inputs), label."""
    indexed, _ = scaled_network_ticks(spark, data_dir, scaler_path)
    return cut_sequences(indexed, seq_len, label_at=label_at)


def device_time_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's cleaned reports numbered from 0 in time order."""
    rows = cut_lineage(cleaned_telemetry(spark, data_dir))
    return device_time_index(rows).select(DEVICE, TIME, LABEL, "time_idx")


def relabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of registered devices with attack labels from the device list."""
    rows = cleaned_telemetry(spark, data_dir)
    return clean.relabel_attacks(rows, table(spark, data_dir, "devices"))


def device_sequences(
    spark: SparkSession,
    data_dir: str,
    seq_len: int = DEVICE_SEQ_LEN,
    scaler_path: str | None = None,
    label_at: str = "next",
) -> DataFrame:
    """Per-device sequences of scaled raw reports: imeisv, window_id, end_ts, x, label.

    The relabelled rows are checkpointed once; the scaler fit and the
    sequences both read that copy.
    """
    rows = cut_lineage(relabelled_rows(spark, data_dir))
    scaler, _ = fit_and_store_scaler(rows, scaler_path)
    scaled = agg.apply_scaler(rows, scaler)
    indexed = device_time_index(scaled)
    return cut_sequences(indexed, seq_len, keys=[DEVICE], label_at=label_at)


def attack_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive attack ticks: first/last index and time.

    Gaps and islands: ticks are indexed in time order, attack ticks are indexed
    again among themselves, and the difference is constant along a run.
    """
    raw = raw_telemetry(spark, data_dir).where(F.col(TIME).isNotNull() & F.col(LABEL).isNotNull())
    ticks = raw.groupBy(TIME).agg(F.max(LABEL).alias(LABEL))
    indexed = network_time_index(ticks)
    hits = indexed.where(F.col(LABEL) == 1)
    ranked = dense_index(hits, [F.col(TIME)], bucket=time_bucket(TIME), out="_rank")
    runs = ranked.groupBy((F.col("time_idx") - F.col("_rank")).alias("_run")).agg(
        F.min("time_idx").alias("first_idx"),
        F.max("time_idx").alias("last_idx"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )
    return runs.select("first_idx", "last_idx", "first_time", "last_time")


def dataset_profile(spark: SparkSession, data_dir: str, metric: str = "ul_bitrate") -> DataFrame:
    """Row, attack and benign counts, time span and metric range per device and overall."""
    raw = raw_telemetry(spark, data_dir)
    value = F.when(~F.isnan(F.col(metric)), F.col(metric))
    return raw.rollup(DEVICE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("attack_rows"),
        F.count_if(F.col(LABEL) == 0).alias("benign_rows"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        F.min(value).alias(f"min_{metric}"),
        F.max(value).alias(f"max_{metric}"),
    )


def device_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A device is malicious if any of its rows is; null when no row says."""
    raw = raw_telemetry(spark, data_dir)
    return raw.groupBy(DEVICE).agg(F.max(F.col("malicious") == 1).alias("is_malicious"))


def device_metric_series(
    spark: SparkSession, data_dir: str, metric: str = "ul_bitrate", role: str = "all"
) -> DataFrame:
    """One metric per device in time order, for malicious, benign or all devices."""
    raw = raw_telemetry(spark, data_dir)
    rows = raw.where(F.col(TIME).isNotNull()).select(DEVICE, TIME, F.col(metric).alias("value"))
    if role != "all":
        roles = raw.groupBy(DEVICE).agg(F.max(F.col("malicious") == 1).alias("_mal"))
        want = F.coalesce(F.col("_mal"), F.lit(False))
        roles = roles.where(want if role == "malicious" else ~want)
        rows = rows.join(roles.select(DEVICE), on=DEVICE, how="left_semi")
    out = rows.select(DEVICE, F.substring(F.col(DEVICE), -5, 5).alias("label"), TIME, "value")
    return out.orderBy(DEVICE, TIME)


def sequence_messages(spark: SparkSession, data_dir: str, seq_len: int = DEVICE_SEQ_LEN) -> DataFrame:
    """Each device window of raw cleaned inputs as a feature-to-list message row."""
    rows = cut_lineage(cleaned_telemetry(spark, data_dir))
    indexed = device_time_index(rows)
    meta = ["attack", "malicious", "cell", "attack_number"]
    seqs = cut_sequences(indexed, seq_len, keys=[DEVICE], label=None, extra_last=meta)
    features = F.map_from_arrays(
        F.array(*[F.lit(f) for f in INPUT_FEATURES]),
        F.array(*[column_of("x", j) for j in range(len(INPUT_FEATURES))]),
    )
    return seqs.select(
        F.col(DEVICE).alias("device_id"),
        "window_id",
        F.col("end_ts").alias("timestamp"),
        features.alias("features"),
        F.col("attack").cast("int").alias("attack"),
        F.col("malicious").cast("int").alias("malicious"),
        "cell",
        F.col("attack_number").cast("int").alias("attack_number"),
    )


# Reference SQL (DuckDB) for the jobs above; the tests compare each job with it.
_CLEAN_CTE = f"WITH clean AS ({CLEANED_TELEMETRY_SQL})"
_AVGS = ", ".join(f"avg({f}) AS {f}" for f in INPUT_FEATURES)

TICK_AVERAGES_SQL = f"{_CLEAN_CTE} SELECT report_time, {_AVGS}, max(attack) AS attack FROM clean GROUP BY report_time"

NETWORK_SCALER_SQL = (
    f"{_CLEAN_CTE}, ticks AS (SELECT report_time, {_AVGS}, max(attack) AS attack FROM clean GROUP BY report_time) "
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, avg({f}) AS mean, "
        f"CASE WHEN coalesce(stddev_pop({f}), 0) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale "
        f"FROM ticks WHERE attack = 0"
        for f in INPUT_FEATURES
    )
)

NETWORK_TIME_INDEX_SQL = (
    f"{_CLEAN_CTE}, ticks AS (SELECT report_time, max(attack) AS attack FROM clean GROUP BY report_time) "
    "SELECT report_time, row_number() OVER (ORDER BY report_time) - 1 AS time_idx, attack FROM ticks"
)

ATTACK_PERIODS_SQL = """
WITH ticks AS (
  SELECT report_time, max(attack) AS attack FROM telemetry
  WHERE report_time IS NOT NULL AND attack IS NOT NULL GROUP BY report_time
), idx AS (
  SELECT report_time, attack, row_number() OVER (ORDER BY report_time) - 1 AS i FROM ticks
), hits AS (
  SELECT report_time, i, i - row_number() OVER (ORDER BY i) AS run FROM idx WHERE attack = 1
)
SELECT min(i) AS first_idx, max(i) AS last_idx, min(report_time) AS first_time, max(report_time) AS last_time
FROM hits GROUP BY run
"""

DATASET_PROFILE_SQL = """
SELECT imeisv, count(*) AS rows, count(*) FILTER (WHERE attack = 1) AS attack_rows,
       count(*) FILTER (WHERE attack = 0) AS benign_rows, min(report_time) AS first_time,
       max(report_time) AS last_time,
       min(ul_bitrate) FILTER (WHERE {ok}) AS min_ul_bitrate,
       max(ul_bitrate) FILTER (WHERE {ok}) AS max_ul_bitrate
FROM telemetry GROUP BY ROLLUP (imeisv)
""".format(ok=not_nan_sql("ul_bitrate"))

DEVICE_ROLES_SQL = "SELECT imeisv, bool_or(malicious = 1) AS is_malicious FROM telemetry GROUP BY imeisv"

DEVICE_METRIC_SERIES_SQL = """
SELECT imeisv, right(imeisv, 5) AS label, report_time, ul_bitrate AS value
FROM telemetry WHERE report_time IS NOT NULL
"""
