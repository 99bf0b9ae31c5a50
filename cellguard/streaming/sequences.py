"""Sequences cut from a stream of ticks, with the series itself kept as state.

The state of a series is its ticks, in chunks of ten minutes.  New rows touch the
chunks of their own times only.  A tick on time is cut together with the few
before it.  A late one, however late, changes its tick, and every sequence that
holds this tick comes out again; the newest version of a sequence counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cellguard.schema import INPUT_FEATURES, LABEL, TIME

CHUNK_US = 600 * 1_000_000
#: What a tick's row in the state starts with; the sums of its inputs follow.
HEAD = ["time", "devices", "label"]


def merge_ticks(parts: np.ndarray) -> np.ndarray:
    """One row per time, in order: devices and sums add up, and the label is the largest."""
    parts = parts[np.argsort(parts[:, 0], kind="stable")]
    starts = np.flatnonzero(np.r_[True, parts[1:, 0] != parts[:-1, 0]])
    merged = np.add.reduceat(parts, starts, axis=0)
    merged[:, 0] = parts[starts, 0]
    merged[:, 2] = np.fmax.reduceat(parts[:, 2], starts)  # missing labels are NaN
    return merged


class SeriesKeeper(StatefulProcessor):
    """Keeps one series of ticks and gives the sequences that new rows add or change."""

    def __init__(self, seq_len: int, n_features: int):
        self.seq_len, self.width = seq_len, len(HEAD) + n_features

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chunks = handle.getMapState("ticks", "chunk bigint", "rows binary")
        self.listed = handle.getValueState("chunks", "ids binary")

    def load(self, chunk: int) -> np.ndarray:
        return np.frombuffer(self.chunks.getValue((int(chunk),))[0], dtype=np.float64).reshape(-1, self.width)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = merge_ticks(np.concatenate([part.iloc[:, 1:].to_numpy(dtype=np.float64) for part in rows]))
        ids = np.frombuffer(self.listed.get()[0], dtype=np.int64) if self.listed.exists() else np.zeros(0, dtype=np.int64)
        places = (new[:, 0] // CHUNK_US).astype(np.int64)
        touched = np.unique(places)
        for chunk in touched:
            mine = new[places == chunk]
            if chunk in ids:
                mine = merge_ticks(np.concatenate([self.load(chunk), mine]))
            self.chunks.updateValue((int(chunk),), (mine.tobytes(),))
        ids = np.union1d(ids, touched)
        self.listed.update((ids.tobytes(),))
        for ends, x, labels in self.changed(ids, touched, new[:, 0]):
            yield pd.DataFrame({"series": key[0], "end_us": ends, "x": x, "label": labels})

    def changed(self, ids: np.ndarray, touched: np.ndarray, times: np.ndarray) -> Iterator[tuple]:
        """The sequences that hold a tick of ``times``: end times, inputs and labels, chunk by chunk."""
        reach, due = self.seq_len - 1, 0  # due: so many more ticks end a sequence with the last changed one
        for i, chunk in enumerate(ids):
            if not due and chunk not in touched:
                continue
            ticks, before = self.load(chunk), np.zeros((0, self.width))
            j = i
            while len(before) < reach and j:
                j -= 1
                before = np.concatenate([self.load(ids[j]), before])
            before = before[len(before) - min(reach, len(before)) :]
            at = np.arange(len(ticks))
            last = np.maximum.accumulate(np.where(np.isin(ticks[:, 0], times), at, due - 1 - reach))
            series = np.concatenate([before, ticks])
            chosen = at[(at - last <= reach) & (at + len(before) >= reach)]
            due = max(0, int(last[-1]) + reach - int(at[-1]))
            if len(chosen):
                means = series[:, len(HEAD) :] / series[:, 1:2]
                x = [means[k + len(before) - reach : k + len(before) + 1].tolist() for k in chosen]
                yield ticks[chosen, 0].astype(np.int64), x, [None if np.isnan(v) else int(v) for v in ticks[chosen, 2]]

    def close(self) -> None:
        pass


def changed_sequences(sums: DataFrame, seq_len: int) -> DataFrame:
    """Sequences of ``seq_len`` ticks that each micro-batch of tick sums adds or changes.

    ``sums`` is a stream of partial ticks: time, ``devices``, label and the sum of each
    input.  Output: ``end_ts, x, label``, labelled by the last tick.  Run it in update
    mode with :func:`disk_state`; of rows with one ``end_ts``, the newest counts.
    """
    # Spark sets state functions up in a process of its own that doesn't get shipped packages.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = sums.select(
        F.lit("network").alias("series"), F.unix_micros(TIME).alias("time"), "devices", F.col(LABEL).alias("label"), *INPUT_FEATURES
    )
    found = rows.groupBy("series").transformWithStateInPandas(
        SeriesKeeper(seq_len, len(INPUT_FEATURES)), "series string, end_us bigint, x array<array<double>>, label int", "Update", "None"
    )
    return found.select(F.timestamp_micros("end_us").alias("end_ts"), "x", "label")


@contextmanager
def disk_state(spark: SparkSession, partitions: int | None = None):
    """Queries started inside keep their state in RocksDB, on disk, in so many partitions.

    A query that resumes from a checkpoint keeps the settings it began with.
    """
    wanted = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
