"""Mixing document sources to target weights by hash-seeded Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.storage import stored
from cellguard.session import table

#: A Poisson variable with a larger mean is drawn as a sum of several with this mean at most.
LARGEST_MEAN = 32.0


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, until the rest is below 2**-53."""
    terms = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int"))
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))

    return F.aggregate(terms, start, step, lambda acc: acc["sums"])


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None, smoothing: float, epochs: float) -> DataFrame:
    """One row per source: its characters and the mean number of times to repeat a document."""
    sizes = stored(docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("chars")), "source-sizes")
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(w))).otherwise(weight)
    sizes = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    total = sizes.agg(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).first()
    goal = F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(float(total["chars"] or 0) * epochs)
    return sizes.select("source", "chars", F.when(F.col("chars") > 0, goal / F.col("chars")).otherwise(0.0).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """Repeat and drop documents so that each source holds its target share of the characters.

    ``weights`` gives the shares by source, in any unit; sources it does not
    name get none.  Without it, a source's share follows its size to the power
    ``smoothing``: 1 keeps the natural mix, 0 makes all sources equal.  The
    result holds about ``epochs`` times the characters of the input.

    Each document appears a Poisson-distributed number of times whose mean is
    its source's repetition rate.  The draw inverts the distribution at a hash of
    the seed and the document, so a rerun gives the same rows.  All copies are
    then shuffled over the whole output.  The result has the input's columns,
    in which ``doc_id`` may repeat, and ``copy``, counted from 1 (``copy_number`` if
    the input has a column ``copy``).

    A null source is a source of its own.  Sources without any text get no rows,
    as no repetition of them reaches a share.  Equal rows get equal counts.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rates = repetition_rates(docs, weights, smoothing, epochs)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.where("rate > 0").select("source", draws.alias("draws"), poisson_steps(F.col("rate") / draws).alias("steps"))
    key = [F.col("row.doc_id"), F.col("row.text")]
    one = lambda k: F.size(F.filter("steps", lambda s: s <= uniform(seed, *key, k)))
    times = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda acc, k: acc + one(k))
    copies = (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("source")))
        .select("row", times.alias("times"))
        .where("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("number"))
    )
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "number", F.length("row.text"))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", F.col("number").alias("copy_number" if "copy" in docs.columns else "copy"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One epoch of the corpus with its sources evened out by the square root of their size."""
    return mix_sources(table(spark, sf_dir, "documents"))
