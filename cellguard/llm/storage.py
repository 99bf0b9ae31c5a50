"""Stored intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellguard.session import new_output_path


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor sees: a lost executor
    costs a reread, not a rerun, and a row's partition no longer changes.
    """
    path = new_output_path(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
