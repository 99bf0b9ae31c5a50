"""Look up listed rows among all documents without shuffling the texts of the others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a sieve, whatever the length of the list, in words of 64: some 8 MB at most.
BITS = 1 << 24


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def split_by(rows: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in the first column of ``listed``, and those where it surely isn't.

    Every listed key sets one bit.  A long list lets more rows pass than are listed, so
    the first rows still need a join; the others stay where they are.
    """
    places = listed.select(_place(F.col(listed.columns[0])).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(63).cast("int"))
    words = places.groupBy(F.shiftright("place", 6).alias("sieve_word")).agg(F.bit_or(bit).alias("sieve_bits"))
    marked = rows.join(F.broadcast(words), F.shiftright(_place(key), 6) == F.col("sieve_word"), "left")
    own = F.call_function("shiftright", F.col("sieve_bits"), _place(key).bitwiseAND(63).cast("int")).bitwiseAND(1)
    passes = F.coalesce(own == 1, F.lit(False))
    return marked.where(passes).select(*rows.columns), marked.where(~passes).select(*rows.columns)


def _join(rows: DataFrame, keys: tuple[Column, ...], listed: DataFrame, how: str) -> DataFrame:
    # a list grows with the corpus, so it is never broadcast
    listed = listed.toDF(*(f"listed_{i}" for i in range(len(keys)))).hint("merge")
    same = [key.eqNullSafe(F.col(f"listed_{i}")) for i, key in enumerate(keys)]
    return rows.join(listed, reduce(Column.__and__, same), how)


def only_listed(rows: DataFrame, listed: DataFrame, *keys: Column) -> DataFrame:
    """The rows whose ``keys`` are a row of ``listed``; nulls are equal."""
    return _join(split_by(rows, keys[0], listed)[0], keys, listed, "left_semi")


def without_listed(rows: DataFrame, listed: DataFrame, *keys: Column) -> DataFrame:
    """The rows whose ``keys`` are no row of ``listed``; nulls are equal."""
    passing, others = split_by(rows, keys[0], listed)
    return others.unionByName(_join(passing, keys, listed, "left_anti"))
