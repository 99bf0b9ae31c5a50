"""Groups of equal texts, found by exchanging Golomb-coded fingerprints.

Each partition sorts the fingerprints of its texts and sends every owner, who
holds a range of fingerprints, a compressed list of those in its range.  Owners
answer with a bit per fingerprint: is it met anywhere else?  Only texts with a
repeated fingerprint are then shuffled and compared whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.sieve import only_listed
from cellguard.llm.storage import stored
from cellguard.session import ship_package, table

#: Bits of a fingerprint: of 50 billion texts, one in 5,000 is compared without need.
BITS = 48
#: Most texts in one round of messages of a partition, some 100 bytes each.
ROUND = 500_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending integers by their gaps: quotients by 2**k in unary, then remainders in k bits."""
    gaps = np.diff(values, prepend=values.dtype.type(0))
    k = max(0, int(np.log2(max(1.0, float(values[-1]) / len(values)))))
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.ones(ends[-1] + 1, dtype=np.uint8)
    unary[ends] = 0
    rest = (gaps[:, None] >> np.arange(k)[None, :]) & 1
    head = np.array([len(values), k, len(unary)], dtype="<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    n, k, length = np.frombuffer(code, dtype="<i8", count=3).tolist()
    split = 24 + -(-length // 8)
    unary = np.unpackbits(np.frombuffer(code[24:split], dtype=np.uint8), count=length)
    quotients = np.diff(np.flatnonzero(unary == 0), prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(code[split:], dtype=np.uint8), count=n * k).reshape(n, k).astype(np.int64)
    return np.cumsum((quotients << k) + (rest << np.arange(k)).sum(axis=1))


def fingerprints(digests: pa.Array) -> np.ndarray:
    """The first BITS bits of each digest."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint8).reshape(len(digests), -1)
    value = np.zeros(len(digests), dtype=np.int64)
    for i in range(BITS // 8):
        value = (value << 8) | raw[:, i]
    return value


def _messages(owners: int):
    """Turn a partition's (doc_id, digest) rows into one row for each owner that has to hear of some."""

    def send(rows: pa.Table, sender: int) -> pa.RecordBatch:
        prints = fingerprints(rows["digest"])
        order = np.argsort(prints, kind="stable")
        prints, rows = prints[order], rows.take(order).combine_chunks()
        bounds = np.searchsorted(prints, [-(-(owner << BITS) // owners) for owner in range(owners + 1)])
        used = np.flatnonzero(np.diff(bounds))
        offsets = pa.array([*bounds[used], len(prints)], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, c.chunk(0) if isinstance(c, pa.ChunkedArray) else c) for c in (rows["doc_id"], rows["digest"])]
        codes = pa.array([golomb_encode(np.unique(prints[bounds[o] : bounds[o + 1]])) for o in used], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([sender] * len(used), pa.int64()), pa.array(used, pa.int64()), codes, *lists], ["sender", "owner", "codes", "doc_ids", "digests"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, held, n = TaskContext.get().partitionId() << 24, [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= ROUND:
                yield send(pa.Table.from_batches(held), sender)
                sender, held, n = sender + 1, [], 0
        if n:
            yield send(pa.Table.from_batches(held), sender)

    return run


def _answers(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message to one owner, a bit per fingerprint: has another message got it too?"""
    lists = [golomb_decode(code) for code in messages["codes"]]
    met = np.sort(np.concatenate(lists))
    repeated = np.unique(met[1:][met[1:] == met[:-1]])
    bits = [np.packbits(np.isin(x, repeated)).tobytes() for x in lists]
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "repeated": bits})


def _marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the texts again, each with whether its fingerprint is met twice."""
    for batch in batches:
        for i in range(len(batch)):
            ids, digests = batch.column("doc_ids")[i].values, batch.column("digests")[i].values
            _, at, counts = np.unique(fingerprints(digests), return_inverse=True, return_counts=True)
            elsewhere = np.unpackbits(np.frombuffer(batch.column("repeated")[i].as_py(), dtype=np.uint8), count=len(counts))
            suspect = (elsewhere[at] > 0) | (counts[at] > 1)
            yield pa.RecordBatch.from_arrays([ids, digests, pa.array(suspect)], ["doc_id", "digest", "suspect"])


def equal_texts(docs: DataFrame) -> DataFrame:
    """Find the documents whose texts are equal but for their white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id with
    that text), ``group_size`` (rows with that text), ``kept`` (it has the
    smallest id) and ``text_sha256`` of the text with each run of ASCII white
    space as one space.  A null text counts as empty, and all empty texts are
    equal.  Where an id is repeated with one text, its rows are all marked kept.
    A row without an id is kept only if no row with its text has one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
    messages = stored(
        docs.select("doc_id", digest.alias("digest")).mapInArrow(
            _messages(owners), f"sender long, owner long, codes binary, doc_ids array<{id_type}>, digests array<binary>"
        ),
        "fingerprints",
    )
    answers = messages.select("sender", "owner", "codes").groupBy("owner").applyInPandas(_answers, "sender long, owner long, repeated binary")
    marked = stored(messages.join(answers, ["sender", "owner"]).mapInArrow(_marked, f"doc_id {id_type}, digest binary, suspect boolean"), "marked-texts")

    suspects = marked.where("suspect").select("doc_id", "digest")
    texts = only_listed(docs.select("doc_id", "text"), suspects.select("doc_id"), F.col("doc_id"))
    groups = (
        texts.select("doc_id", normalised(F.col("text")).alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    alone = marked.where("not suspect").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    rows = alone.unionByName(suspects.join(groups, "digest"))
    return rows.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which of each group stays."""
    return equal_texts(table(spark, sf_dir, "documents"))
