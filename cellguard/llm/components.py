"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.llm.storage import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest of itself and its ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked document reaches: ``id`` and ``component_id``.

    ``links`` has pairs ``a`` and ``b`` in any order.  Alternately, all larger
    neighbours of a document are linked to its smallest one, then all smaller
    ones, until each component is a star.  Every step handles links one by one
    and never gathers a document's neighbours, and their number never grows.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        total = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if total["n"] == 0 or tuple(total) == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = tuple(total)
        both = edges.union(edges.select("b", "a"))
        edges = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _smallest(edges)
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
