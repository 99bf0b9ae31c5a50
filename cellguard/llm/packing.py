"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.storage import stored
from cellguard.llm.token_counts import token_counts
from cellguard.session import ship_package, table

#: Pieces that are packed together; each such lot wastes at most a few sequences at its end.
LOT = 200_000
CAPACITIES = (512, 1024, 2048, 4096)


class Supply:
    """How many pieces of each length are left; finds the longest that fits a space."""

    def __init__(self, lengths: np.ndarray, longest: int):
        self.left = np.bincount(lengths, minlength=longest + 1).tolist()
        self.below = list(range(longest + 1))

    def fitting(self, space: int, used: dict[int, int]) -> int:
        """The longest length up to ``space`` with a piece beyond those in ``used``; 0 if none."""
        while space > 0:
            root = space
            while self.below[root] != root:
                root = self.below[root]
            while self.below[space] != root:
                self.below[space], space = root, self.below[space]
            if root == 0:
                return 0
            if self.left[root] == 0:
                self.below[root] = root - 1
                space = root
            elif self.left[root] > used.get(root, 0):
                return root
            else:
                space = root - 1
        return 0

    def fill(self, first: int, capacity: int) -> dict[int, int]:
        """Lengths and their counts in a bin that starts with ``first`` and takes the best fit each time."""
        used, space = {first: 1}, capacity - first
        while length := self.fitting(space, used):
            n = min(space // length, self.left[length] - used.get(length, 0))
            used[length] = used.get(length, 0) + n
            space -= n * length
        return used


def pack(lengths: np.ndarray, capacities: Sequence[int], costs: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give each piece a bin, an offset in it and the bin's capacity.

    The longest piece left opens a bin.  Each permitted capacity is tried with
    the pieces that would best fit it, and the one with the least cost per token
    is taken.  A bin then shrinks to the smallest capacity that holds its contents.
    """
    order = np.argsort(-lengths, kind="stable")
    ends = np.searchsorted(-lengths[order], -np.arange(capacities[-1] + 1), side="right")
    supply = Supply(lengths, capacities[-1])
    bins, offsets, sizes = (np.zeros(len(lengths), dtype=np.int64) for _ in range(3))
    count = 0
    while longest := supply.fitting(capacities[-1], {}):
        best = min(
            ((cost / sum(k * n for k, n in used.items()), capacity, used) for capacity, cost in zip(capacities, costs) if capacity >= longest for used in [supply.fill(longest, capacity)]),
            key=lambda x: x[:2],
        )[2]
        size = capacities[int(np.searchsorted(capacities, sum(k * n for k, n in best.items())))]
        at = 0
        for length, n in best.items():
            taken = ends[length] - supply.left[length]
            for i in order[taken : taken + n]:
                bins[i], offsets[i], sizes[i] = count, at, size
                at += length
            supply.left[length] -= n
        count += 1
    return bins, offsets, sizes


def _packer(capacities: Sequence[int], costs: Sequence[float]):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        lot = pd.concat(frames, ignore_index=True)
        bins, offsets, sizes = pack(lot["n_tokens"].to_numpy(), capacities, costs)
        yield lot.assign(bin_id=(TaskContext.get().partitionId() << 32) + bins, bin_offset=offsets, capacity=sizes)

    return run


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES, costs: Sequence[float] | None = None) -> DataFrame:
    """Pack documents of known token counts into sequences of the permitted capacities.

    ``lengths`` has ``doc_id`` and ``n_tokens``.  ``costs`` gives the price of a
    sequence of each capacity; by default its number of token slots.  Documents
    over the largest capacity are cut into pieces of that length and a rest.

    Returns one row per piece: ``doc_id``, ``start`` (its first token in the
    document), ``n_tokens``, ``bin_id``, ``bin_offset`` (its place in the
    sequence) and ``capacity`` of the sequence.  Every token is in one piece.
    Rows without tokens (zero, negative or null counts) give one row with
    ``n_tokens`` 0 and no sequence.  Repeated ids are packed each for itself.
    """
    ship_package(lengths.sparkSession)
    capacities, costs = zip(*sorted(zip(capacities, costs or capacities)))
    largest = F.lit(capacities[-1]).cast("long")
    lengths = lengths.select("doc_id", F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long").alias("total"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), largest)
    pieces = lengths.select("doc_id", "total", F.explode(starts).alias("start")).select(
        "doc_id", "start", F.least(F.col("total") - F.col("start"), largest).alias("n_tokens")
    )
    pieces = stored(pieces, "pieces")
    lots = max(1, -(-pieces.count() // LOT))
    order = ["n_tokens", "doc_id", "start"]
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    packed = (
        pieces.where("n_tokens > 0")
        .repartition(lots, F.xxhash64("doc_id", "start"))
        .sortWithinPartitions(*order)
        .mapInPandas(_packer(capacities, costs), f"doc_id {id_type}, start long, n_tokens long, bin_id long, bin_offset long, capacity long")
    )
    return packed.unionByName(pieces.where("n_tokens = 0"), allowMissingColumns=True)


def document_lengths(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokens of each document with one more for the end-of-text token that separates documents."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(docs, model_path).select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4,096 tokens."""
    return pack_documents(document_lengths(table(spark, sf_dir, "documents")))
