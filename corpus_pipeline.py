"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  Its result is
stored, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm import exact_dedup, mixing, near_dedup, packing, quality
from cellguard.llm.sieve import only_listed, without_listed
from cellguard.llm.storage import stored
from cellguard.session import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality.fit(docs, table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep one with the smallest id, also where that id is repeated."""
    keys = F.col("doc_id"), F.sha2(exact_dedup.normalised(F.col("text")), 256)
    counts = exact_dedup.equal_texts(docs).groupBy("doc_id", "text_sha256", "kept").agg(F.count("*").alias("n"))
    copies = stored(counts.where("n > 1 or not kept"), "copies")
    once = without_listed(docs, copies.select("doc_id", "text_sha256"), *keys)
    repeated = copies.where("kept").select("doc_id", "text_sha256")
    if repeated.isEmpty():
        return once
    first = only_listed(docs, repeated, *keys).withColumn("kept_digest", keys[1]).dropDuplicates(["doc_id", "kept_digest"])
    return once.unionByName(first.drop("kept_digest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Where an id is missing or names several texts, each text is a document of its own.
    """
    key = F.col("doc_id")
    if not docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        key = F.struct(key.isNull().alias("no_id"), key.alias("id"), F.xxhash64("text").alias("text_hash"))
    groups = near_dedup.near_copies(docs.select(key.alias("doc_id"), "text"))
    return without_listed(docs, stored(groups.where("not kept").select("doc_id"), "copies"), key)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that large sources don't outweigh the others."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; repeated documents are packed each for itself."""
    return packing.pack_documents(packing.document_lengths(docs))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
