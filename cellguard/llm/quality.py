"""Text quality by the votes of the nearest labelled documents in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.hashing import groups, utf8, word_hashes
from cellguard.session import ship_package, table

#: Most labelled documents that the space is fitted on and that vote: 2 MB of vectors to broadcast.
SAMPLE = 8_000
#: Dimensions of the latent space, and neighbours with a vote.
DIMENSIONS, NEIGHBOURS = 48, 25
#: A document is good from this score on.
GOOD = 0.7

#: Kinds of characters; other bytes, those of letters beyond ASCII too, count as lower-case letters.
KINDS = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".", ",", ":;", "!?", "'\"`", "()[]{}<>", "|", "*#", "$%&@", "-_/\\", "+=~^"]
KIND_OF = np.zeros(256, dtype=np.int64)
for _kind, _letters in enumerate(KINDS):
    KIND_OF[list(_letters.encode())] = _kind
#: After the triples of kinds: words that repeat the word before, words met earlier, and all other words.
TERMS = len(KINDS) ** 3 + 3


def term_weights(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the terms it has and their weights.

    Terms are triples of neighbouring runs of one character kind, which show how
    a text is written in any language, and how often words repeat.  A weight is
    the square root of the term's share.
    """
    data, offsets = utf8(column)
    for first, end in groups(offsets):
        words, bounds = word_hashes(data, offsets[first : end + 1])
        for i in range(end - first):
            kinds = KIND_OF[data[offsets[first + i] : offsets[first + i + 1]]]
            runs = kinds[np.flatnonzero(np.diff(kinds, prepend=-1))] if len(kinds) else kinds
            triples = np.bincount((runs[:-2] * len(KINDS) + runs[1:-1]) * len(KINDS) + runs[2:], minlength=TERMS).astype(float)
            triples /= max(1.0, triples.sum())
            own = words[bounds[i] : bounds[i + 1]]
            if len(own):
                again, distinct = int((own[1:] == own[:-1]).sum()), len(np.unique(own))
                triples[-3:] = np.array([again, len(own) - distinct - again, distinct]).clip(0) / len(own)
            used = np.flatnonzero(triples)
            yield used, np.sqrt(triples[used])


class Space:
    """A latent semantic space of labelled texts, and their vectors and labels in it."""

    def __init__(self, weights: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS):
        self.rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))).astype(np.float32) + 1
        self.used = np.flatnonzero(weights.any(axis=0))
        scaled = weights[:, self.used] * self.rarity[self.used]
        _, vectors = np.linalg.eigh(scaled.T @ scaled)
        self.axes = np.zeros((TERMS, min(dimensions, len(self.used))), dtype=np.float32)
        self.axes[self.used] = self.rarity[self.used, None] * vectors[:, ::-1][:, :dimensions]
        self.labels = labels.astype(np.float32)
        self.vectors = self.place(weights)

    def place(self, weights: np.ndarray) -> np.ndarray:
        """Unit vectors of texts; a text without any term stays at zero."""
        at = weights @ self.axes
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def scores(self, weights: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The labels' mean over the most similar labelled texts, weighted by 1 / (1 - similarity).

        So a few very similar texts outweigh many distant ones.  A text without
        terms gets the mean of all labels, and any text 0.5 if there are none.
        """
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        placed = self.place(weights)
        alike = placed @ self.vectors.T
        k = min(neighbours, len(self.labels))
        best = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        votes = 1 / (1.0001 - np.clip(np.take_along_axis(alike, best, axis=1), 0, 1))
        scores = (votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1)
        return np.where(placed.any(axis=1), scores, self.labels.mean()).clip(0, 1)


def dense(rows: Iterable[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    out = np.zeros((n, TERMS), dtype=np.float32)
    for i, (terms, weights) in enumerate(rows):
        out[i, terms] = weights
    return out


def _sparse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, weights = zip(*term_weights(batch.column("text")))
        columns = [batch.column("quality"), pa.array(terms, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["quality", "terms", "weights"])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Space:
    """Fit the space on labelled documents, ``sample`` at most.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored).  Of more
    labels than ``sample``, those with the smallest hashes of their id are taken.
    """
    ship_package(docs.sparkSession)
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = texts.mapInArrow(_sparse, "quality double, terms array<long>, weights array<double>").toPandas()
    return Space(dense(zip(rows["terms"], rows["weights"]), len(rows)), rows["quality"].to_numpy(dtype=np.float64))


def _scores(space: Space, texts: pa.Array) -> np.ndarray:
    """Scores of a batch, by blocks of documents against all labelled vectors."""
    blocks = [texts.slice(i, 512) for i in range(0, len(texts), 512)]
    return np.concatenate([space.scores(dense(term_weights(x), len(x))) for x in blocks])


def _scorer(space: Broadcast):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = pa.array(_scores(space.value, batch.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return score


def _filter(space: Broadcast, good: float):
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(_scores(space.value, batch.column("text")) >= good))

    return keep


def score_quality(docs: DataFrame, space: Space) -> DataFrame:
    """Score every text from 0 (poor) to 1 (good): ``doc_id``, ``score`` and ``predicted``.

    Only the text counts.  A null text is an empty one; see :meth:`Space.scores`.
    """
    ship_package(docs.sparkSession)
    score = _scorer(docs.sparkSession.sparkContext.broadcast(space))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def good_documents(docs: DataFrame, space: Space, good: float = GOOD) -> DataFrame:
    """The rows whose text scores ``good`` or more, with all their columns."""
    ship_package(docs.sparkSession)
    return docs.mapInArrow(_filter(docs.sparkSession.sparkContext.broadcast(space), good), docs.schema)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels."""
    docs, labels = (table(spark, sf_dir, name) for name in ("documents", "labels"))
    space = fit(docs, labels.where(~held_out()))
    scored = score_quality(docs, space)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
