"""Structured Streaming jobs over tick messages.

Tick messages (one JSON object of per-device lists per timestamp) arrive on a
topic.  The jobs here read them as a stream, decode them, remove re-deliveries,
and average each tick by event time; each
query keeps its progress and state in a checkpoint so a restart neither loses
nor repeats output.

Stateful steps do not chain inside one Spark query (an aggregation cannot feed
a state function), so the chain is several queries joined by stored tables:
ticks are written by one query and read as a stream by the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.schema import CELL, DECLARED_TYPES, INPUT_FEATURES, LABEL, TIME
from cellguard.sources.messages import TICK_COLUMNS, decode_tick_payloads, device_rows, explode_ticks

# Columns the tick averages need from a message, and the cell that alerts name.
AVERAGE_COLUMNS: list[tuple[str, str]] = [(c, DECLARED_TYPES[c]) for c in (TIME, *INPUT_FEATURES, LABEL)]
PARTIAL_COLUMNS = [*AVERAGE_COLUMNS, (CELL, DECLARED_TYPES[CELL])]

TICK_FEED_SCHEMA = "msg_id bigint, topic_partition int, msg_key string, payload string, received_at timestamp"


def read_topic(spark: SparkSession, folder: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream over a stored message table, one file or a folder of files.

    With the Kafka connector on the classpath, ``spark.readStream.format("kafka")``
    gives the same columns after a ``from_json`` of the value.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only by way of a pattern.
    return reader.load(os.path.join(folder, f"{name[:-1]}[{name[-1]}]"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Each payload once, however late it is delivered again.

    Re-deliveries carry new message ids, so they are found by payload digest.  The
    state has one digest a message for ever; run the stream with ``disk_state``.
    """
    return messages.withColumn("_digest", F.sha2("payload", 256)).dropDuplicates(["_digest"])


def decoded_rows(messages: DataFrame, columns=TICK_COLUMNS) -> DataFrame:
    """Device rows of every good tick message, with the payload's digest as ``_digest``."""
    staged = messages.withColumn("_digest", F.sha2("payload", 256))
    return explode_ticks(decode_tick_payloads(staged), columns=columns, keep=("_digest",))


def tick_sums(messages: DataFrame, labelled: bool = True) -> DataFrame:
    """Partial ticks: per message and event time the devices, the sum of each model input and the max label.

    ``busiest`` has the highest uplink rate of a device, with its cell.
    Device rows with a missing time or input, or label if ``labelled``, are dropped
    first.  A payload counts once, however late it is delivered again: the state has a
    digest of each.  A message shrinks to one row where it is decoded, so no device row is shuffled.
    """
    whole = lambda r: reduce(Column.__and__, [r[c].isNotNull() for c, _ in AVERAGE_COLUMNS if labelled or c != LABEL] + [~F.isnan(r[f]) for f in INPUT_FEATURES])
    decoded = decode_tick_payloads(messages).where(~F.col("bad") & (F.col("_n") > 0))
    rows = decoded.select(F.sha2("payload", 256).alias("_digest"), device_rows(PARTIAL_COLUMNS).alias("rows"))
    rows = rows.select("_digest", F.filter("rows", whole).alias("rows"))

    def tick(time: Column) -> Column:
        own = F.filter("rows", lambda r: r[TIME] == time)
        total = lambda f: F.aggregate(own, F.lit(0.0), lambda acc, r: acc + r[f])
        label = F.array_max(F.transform(own, lambda r: r[LABEL]))
        busiest = F.array_max(F.transform(own, lambda r: F.struct(r["ul_bitrate"].alias("rate"), r[CELL].alias("cell"))))
        sums = [total(f).alias(f) for f in INPUT_FEATURES]
        return F.struct(time.alias(TIME), F.size(own).cast("long").alias("devices"), *sums, label.alias(LABEL), busiest.alias("busiest"))

    times = F.array_distinct(F.transform("rows", lambda r: r[TIME]))
    return rows.select("_digest", F.inline(F.transform(times, tick))).dropDuplicates(["_digest", TIME]).drop("_digest")


def tick_averages(sums: DataFrame, watermark: str = "30 seconds") -> DataFrame:
    """Per event time: devices, mean of each model input and max label, from partial ticks.

    On a stream the watermark bounds the state and decides when a tick is final.
    """
    if sums.isStreaming:
        sums = sums.withWatermark(TIME, watermark)
    devices = F.sum("devices")
    return sums.groupBy(TIME).agg(devices.alias("devices"), *[(F.sum(f) / devices).alias(f) for f in INPUT_FEATURES], F.max(LABEL).alias(LABEL))


def run_to_table(
    stream: DataFrame, out_dir: str, checkpoint: str, mode: str = "append", change: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> str:
    """Run a streaming query until its available input is drained, storing its output under ``out_dir``.

    ``append`` writes Parquet files.  ``update`` and ``complete`` go through
    ``foreachBatch``: each micro-batch is stored in its own ``_epoch`` partition,
    overwritten if the batch is replayed after a failure, so a restart never
    duplicates output; :func:`latest_rows` reads the newest row per key.  What they
    store of each micro-batch is ``change(batch)``.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if mode == "append":
        query = writer.outputMode("append").format("parquet").option("path", out_dir).trigger(availableNow=True).start()
    else:
        def write(batch: DataFrame, epoch: int) -> None:
            (
                change(batch).withColumn("_epoch", F.lit(int(epoch)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_epoch")
                .parquet(out_dir)
            )

        query = writer.outputMode(mode).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    return out_dir


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest stored version of each keyed row written by an update-mode query."""
    df = spark.read.parquet(out_dir)
    cols = [c for c in df.columns if c != "_epoch"]
    if not keys:
        return df.where(F.col("_epoch") == df.agg(F.max("_epoch")).first()[0]).select(*cols)
    newest = df.groupBy(*keys).agg(F.max("_epoch").alias("_epoch"))
    return df.join(newest, on=[*keys, "_epoch"], how="left_semi").select(*cols)
