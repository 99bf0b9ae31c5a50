"""Debounced alerts: alert when ``count`` anomalies of a device fall within a window.

Rule, per device in time order: on an anomaly at ``t`` keep the stored times
strictly after ``t - window`` and add ``t``; when ``count`` are stored, alert at
``t`` and clear the store.  Clearing makes each alert depend on the previous one,
so no window frame expresses the rule; it is a small state machine.

Its state is always a suffix of the device's anomalies of length ``m < count``,
so it is fully described by ``m``.  The batch form uses that to run without a
per-device task: each device's anomalies are cut into chunks of consecutive
anomalies (each chunk also receiving the ``count - 1`` anomalies before it);
every chunk is simulated once for each possible entry state ``m`` in parallel;
the chunk transitions, one small row per chunk, are chained per device; and the
alerts of the chosen entry state are kept.  A device holding a third of all
anomalies is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.operators.sequences import time_index
from cellguard.schema import DEVICE, TIME
from cellguard.session import ship_package

ALERT_COUNT = 5
WINDOW_SECONDS = 300


def step_alerts(times: np.ndarray, store: list[int], count: int, window_us: int) -> tuple[list[int], list[int]]:
    """Run the rule over sorted ``times`` (microseconds) from ``store``; return (alerts, final store)."""
    alerts: list[int] = []
    s = list(store)
    for t in times:
        t = int(t)
        s = [u for u in s if u > t - window_us]
        s.append(t)
        if len(s) >= count:
            alerts.append(t)
            s = []
    return alerts, s


def _chunk_transitions(count: int, window_us: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_i")
        chunk = int(pdf["_chunk"].iloc[0])
        own = pdf[pdf["_own"]]
        ctx = pdf[~pdf["_own"]]["_t"].to_numpy()
        times = own["_t"].to_numpy()
        rows = []
        max_entry = min(count - 1, len(ctx))
        for m in range(0, max_entry + 1):
            start = list(ctx[len(ctx) - m :]) if m else []
            alerts, s = step_alerts(times, [int(u) for u in start], count, window_us)
            rows.append((pdf[DEVICE].iloc[0], chunk, m, len(s), alerts))
        return pd.DataFrame(rows, columns=[DEVICE, "_chunk", "_m_in", "_m_out", "_alerts"])

    return run


def _chain(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per device: follow entry states chunk by chunk (one small row per chunk and state)."""
    pdf = pdf.sort_values(["_chunk", "_m_in"])
    trans = {(int(c), int(m)): int(o) for c, m, o in zip(pdf["_chunk"], pdf["_m_in"], pdf["_m_out"])}
    chosen = []
    m = 0
    for c in sorted(set(int(x) for x in pdf["_chunk"])):
        chosen.append((pdf[DEVICE].iloc[0], c, m))
        m = trans[(c, m)]
    return pd.DataFrame(chosen, columns=[DEVICE, "_chunk", "_m_in"])


def debounce_alerts(
    anomalies: DataFrame,
    key: str = DEVICE,
    time_col: str = TIME,
    count: int = ALERT_COUNT,
    window_seconds: int = WINDOW_SECONDS,
    chunk: int = 50_000,
) -> DataFrame:
    """Alerts of the debounce rule over a batch of anomalies.

    Input: one row per anomaly (``key``, ``time_col``); repeated (key, time)
    pairs count once.  Output: ``imeisv, alert_time, anomaly_count, window_seconds``.
    """
    b = max(int(chunk), count)
    ship_package(anomalies.sparkSession)
    events = anomalies.select(F.col(key).alias(DEVICE), F.col(time_col).alias(TIME)).where(
        F.col(TIME).isNotNull() & F.col(DEVICE).isNotNull()
    ).distinct()
    indexed = time_index(events, keys=[DEVICE], out="_i")
    own_chunk = F.floor(F.col("_i") / b).cast("bigint")
    pos = F.col("_i") - own_chunk * b
    staged = indexed.select(
        DEVICE,
        "_i",
        F.unix_micros(TIME).alias("_t"),
        F.explode(
            F.filter(
                F.array(
                    F.struct(own_chunk.alias("c"), F.lit(True).alias("own")),
                    F.when(pos >= b - (count - 1), F.struct((own_chunk + 1).alias("c"), F.lit(False).alias("own"))),
                ),
                lambda s: s.isNotNull(),
            )
        ).alias("_e"),
    ).select(DEVICE, "_i", "_t", F.col("_e.c").alias("_chunk"), F.col("_e.own").alias("_own"))
    window_us = int(window_seconds) * 1_000_000
    trans = staged.groupBy(DEVICE, "_chunk").applyInPandas(
        _chunk_transitions(count, window_us),
        f"{DEVICE} string, _chunk bigint, _m_in int, _m_out int, _alerts array<bigint>",
    )
    # chunks that are only context (no own rows) produce no transitions of their own
    trans = trans.join(staged.where("_own").select(DEVICE, "_chunk").distinct(), [DEVICE, "_chunk"], "left_semi")
    chosen = trans.select(DEVICE, "_chunk", "_m_in", "_m_out").groupBy(DEVICE).applyInPandas(
        _chain, f"{DEVICE} string, _chunk bigint, _m_in int"
    )
    picked = trans.join(chosen, on=[DEVICE, "_chunk", "_m_in"], how="left_semi")
    return picked.select(
        DEVICE,
        F.explode("_alerts").alias("_a"),
    ).select(
        DEVICE,
        F.timestamp_micros("_a").alias("alert_time"),
        F.lit(count).cast("int").alias("anomaly_count"),
        F.lit(window_seconds).cast("int").alias("window_seconds"),
    )


def alert_state_function(count: int = ALERT_COUNT, window_seconds: int = WINDOW_SECONDS):
    """State function for ``applyInPandasWithState`` keyed by device.

    State holds the stored anomaly times (at most ``count - 1``) and the event
    time up to which anomalies were processed.  Rows reach the function unsorted
    within a micro-batch; those at or below the watermark are processed in time
    order, later ones are held in state until the watermark passes them.  An
    event-time timeout on the earliest held time calls the function again when
    the watermark gets there, so held anomalies are not stranded when their
    device falls silent.
    """
    window_us = int(window_seconds) * 1_000_000

    def fn(key, pdfs: Iterator[pd.DataFrame], state):
        if state.exists:
            store_s, pending_s = state.get
            store = [int(v) for v in store_s]
            pending = [int(v) for v in pending_s]
        else:
            store, pending = [], []
        for pdf in pdfs:
            pending.extend(int(v) for v in pdf["_t"].tolist())
        wm = state.getCurrentWatermarkMs()
        wm_us = wm * 1000 if wm and wm > 0 else None
        pending = sorted(set(pending))
        ready = [t for t in pending if wm_us is None or t <= wm_us]
        hold = [t for t in pending if not (wm_us is None or t <= wm_us)]
        alerts, store = step_alerts(np.array(ready, dtype=np.int64), store, count, window_us)
        state.update((store, hold))
        if hold:
            # Wake this device once the watermark reaches its earliest held anomaly,
            # even if the device sends nothing more.
            wake_ms = min(hold) // 1000 - 1
            state.setTimeoutTimestamp(max(wake_ms, wm + 1) if wm and wm > 0 else wake_ms)
        if alerts:
            yield pd.DataFrame(
                {
                    DEVICE: [key[0]] * len(alerts),
                    "alert_time": pd.to_datetime(alerts, unit="us", utc=True),
                    "anomaly_count": [count] * len(alerts),
                    "window_seconds": [window_seconds] * len(alerts),
                }
            )

    return fn


def stream_alerts(
    anomalies: DataFrame,
    key: str = DEVICE,
    time_col: str = TIME,
    count: int = ALERT_COUNT,
    window_seconds: int = WINDOW_SECONDS,
    watermark: str = "30 seconds",
) -> DataFrame:
    """Streaming form of :func:`debounce_alerts` with per-device checkpointed state."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    events = anomalies.select(F.col(key).alias(DEVICE), F.col(time_col).alias(TIME)).withWatermark(TIME, watermark)
    events = events.dropDuplicates([DEVICE, TIME]).withColumn("_t", F.unix_micros(TIME))
    return events.groupBy(DEVICE).applyInPandasWithState(
        alert_state_function(count, window_seconds),
        f"{DEVICE} string, alert_time timestamp, anomaly_count int, window_seconds int",
        "store array<bigint>, pending array<bigint>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

