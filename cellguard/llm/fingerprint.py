"""Threshold-scaled document fingerprints, and how alike two of them are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cellguard.llm.hashing import shingle_sets
from cellguard.session import ship_package, table

WIDTH = 5
#: Shingle hashes below this fraction of their range are kept.
FRACTION = 1 / 8
#: So many of the smallest hashes are kept in any case, for short texts.
LEAST = 16


def sketch(hashes: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """Of a text's ascending shingle hashes, all below the fraction and at least the LEAST smallest.

    The sketch of two texts taken together is the sketch of their sketches' union.
    """
    return hashes[: max(LEAST, int(np.searchsorted(hashes, np.uint64(fraction * 2.0**64))))]


def reach(kept: np.ndarray, fraction: float = FRACTION) -> int:
    """Every hash of the text up to this value is in its sketch."""
    if len(kept) < LEAST:
        return (1 << 64) - 1
    return max(int(kept[-1]), int(fraction * 2.0**64) - 1)


def likeness(a: np.ndarray, b: np.ndarray, fraction: float = FRACTION) -> float:
    """Estimated share of the shingles of one text that the other has, the larger of both ways.

    1 for equal sketches, those of texts without words too; 0 if only one has
    words, or if one has no hash in the range that both sketches cover.
    """
    if len(a) == len(b) and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    top = np.uint64(min(reach(a, fraction), reach(b, fraction)))
    a, b = a[: np.searchsorted(a, top, side="right")], b[: np.searchsorted(b, top, side="right")]
    least = min(len(a), len(b))
    return float(len(np.intersect1d(a, b, assume_unique=True)) / least) if least else 0.0


def to_text(kept: np.ndarray) -> str:
    """A sketch as 16 hexadecimal digits a hash, ascending."""
    return kept.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype=">u8").astype(np.uint64)


def sketches(texts: list[str]) -> list[np.ndarray]:
    return [sketch(x) for x in shingle_sets(pa.array(texts, pa.large_string()), WIDTH)]


def _compare(id_type: pa.DataType):
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def rows(pairs: list[tuple]) -> pa.RecordBatch:
        own = sketches([text for _, text, _ in pairs])
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for _, text, after in pairs]
        changed, last = sketches(edited), sketches([pairs[-1][2]])
        columns = [
            pa.array([doc_id for doc_id, _, _ in pairs], id_type),
            pa.array([len(text) for _, text, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array(map(to_text, own), pa.string()),
            pa.array(map(to_text, changed), pa.string()),
            pa.array(map(likeness, own, changed), pa.float64()),
            pa.array(map(likeness, own, own[1:] + last), pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None
        for batch in batches:
            pairs, size = [], 0
            for doc_id, text, lot, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lot", "guest"))):
                if before and before[2] == lot:
                    pairs.append((before[0], before[1], text))
                    size += len(text)
                before = None if guest else (doc_id, text, lot)
                if size > 1 << 22 or guest and pairs:  # after a guest, a pair's second text isn't the next pair's first
                    yield rows(pairs)
                    pairs, size = [], 0
            if pairs:
                yield rows(pairs)

    return run


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited text, whose last half comes from the next document.

    The next document is that with the next smaller ``doc_id``; after the
    smallest comes the largest.  The last ``floor(n_chars / 2)`` code points of the
    text are replaced by the first as many, or all, of the next one's.

    Returns one row per input row: ``doc_id``, ``n_chars`` (code points),
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (see :func:`likeness`).  A null text counts as empty.  Rows
    that share an id follow each other in the order of a hash of their texts;
    rows without an id come last.  A single row is its own next.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id", F.col("doc_id").cast("double").alias("place"))
    cuts = ids.approxQuantile("place", [i / lots for i in range(1, lots)], 0.1 / lots) if lots > 1 else []
    cutter = Bucketizer(splits=[-np.inf, *sorted({*cuts} or {0.0}), np.inf], inputCol="place", outputCol="cut", handleInvalid="keep")
    lot = F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("cut").cast("int"))

    # The first row of each lot is also a guest at the end of the lot before it: at most one id for each lot.
    heads = cutter.transform(ids).groupBy(lot.alias("lot")).agg(F.max("doc_id").alias("head")).orderBy(F.desc("lot")).collect()
    guests = [(heads[i]["head"], heads[i - 1]["lot"]) for i in range(len(heads))]
    id_type = docs.schema["doc_id"].dataType
    guests = F.broadcast(spark.createDataFrame(guests, f"head {id_type.simpleString()}, host int"))
    placed = cutter.transform(docs.withColumn("place", F.col("doc_id").cast("double"))).select("doc_id", "text", lot.alias("lot"))
    own = F.struct(F.col("lot").alias("lot"), F.lit(False).alias("guest"))
    other = F.struct(F.col("host").alias("lot"), F.lit(True).alias("guest"))
    places = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, other))
    rows = (
        placed.join(guests, F.col("doc_id").eqNullSafe(F.col("head")), "left")
        .select("doc_id", "text", F.explode(places).alias("at"))
        .select("doc_id", "text", "at.lot", "at.guest")
        .repartition(lots, "lot")
        .sortWithinPartitions("lot", "guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    )
    return rows.mapInArrow(
        _compare(to_arrow_type(id_type)),
        f"doc_id {id_type.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to a neighbour."""
    return compare_with_edits(table(spark, sf_dir, "documents"))
