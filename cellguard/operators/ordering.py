"""Global ranks and running sums without a single-partition window.

A window with no partition key runs in one task.  Instead, rows are cut into
ordered buckets (a time range, or a range of scores), each bucket is summed,
the small per-bucket table is prefix-summed, and its offsets are joined back to a
window that is partitioned by bucket.  The per-bucket table has one row per
bucket (per key), so it is small wherever the bucket width is sensible; Spark's
adaptive execution turns the join back into a broadcast when its measured size
allows and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import cut_lineage

BUCKET = "_bucket"


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null; the key columns appear once."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], *[F.col(c) for c in right.columns if c not in cols]
    )
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def time_bucket(ts: str | Column, seconds: int = 3600) -> Column:
    """Bucket a timestamp into fixed ranges of ``seconds``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")


def range_bucket(df: DataFrame, value: str, rows: int = 100_000) -> DataFrame:
    """Attach ``_bucket``: the number of the range of ``value`` that a row lies in, with about ``rows`` rows each.

    The ranges are those of a range partitioner, so there are as many as the table
    needs.  The result is stored, so that every use of it agrees on them.
    """
    ranges = 1 + df.count() // rows
    if ranges == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("bigint"))
    return cut_lineage(df.repartitionByRange(ranges, value).withColumn(BUCKET, F.spark_partition_id().cast("bigint")))


def sampled_bucket(df: DataFrame, value: str, n: int, buckets: int = 64, sample: int = 10_000, seed: int = 42) -> Column:
    """A bucket number monotone in ``value`` for any orderable type (strings included).

    Boundaries are ``buckets - 1`` order statistics of a seeded sample of about
    ``sample`` rows (``n`` is the row count of ``df``), as a range partitioner
    draws them; only that bounded sample reaches the driver.
    """
    fraction = min(1.0, sample / max(n, 1))
    drawn = sorted(r[0] for r in df.select(value).where(F.col(value).isNotNull()).sample(False, fraction, seed).collect())
    if not drawn:
        return F.lit(0).cast("bigint")
    bounds = sorted({drawn[min(len(drawn) - 1, (i * len(drawn)) // buckets)] for i in range(1, buckets)})
    literal = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(literal, lambda b: b < F.col(value))).cast("bigint")


def running_sums(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column],
    keys: Sequence[str] = (),
    bucket: Column | None = None,
    descending_buckets: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add one running-sum column per entry of ``sums``, in ``order`` within ``keys``.

    ``bucket`` must be monotone in ``order`` (non-decreasing, or non-increasing
    with ``descending_buckets``); ``df`` may already carry a ``_bucket`` column.
    ``inclusive`` includes the current row.  Output keeps all input columns.
    """
    if bucket is not None:
        df = df.withColumn(BUCKET, bucket)
    names = list(sums)
    per_row = df.select("*", *[sums[n].alias(f"_v_{n}") for n in names])
    totals = per_row.groupBy(*keys, BUCKET).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    border = F.col(BUCKET).desc() if descending_buckets else F.col(BUCKET).asc()
    wb = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, BUCKET, *[F.coalesce(F.sum(f"_t_{n}").over(wb), F.lit(0)).alias(f"_o_{n}") for n in names]
    )
    joined = join_null_safe(per_row, offsets, [*keys, BUCKET])
    upper = Window.currentRow if inclusive else -1
    wr = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    out = joined.select(
        *per_row.columns,
        *[(F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(wr), F.lit(0))).alias(n) for n in names],
    )
    return out.drop(BUCKET, *[f"_v_{n}" for n in names])


def dense_index(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    bucket: Column | None = None,
    out: str = "time_idx",
) -> DataFrame:
    """Number rows from 0 in ``order`` within ``keys``, with no gaps.

    Rows equal in ``order`` take consecutive numbers in an open order unless the
    caller adds tie-breaking columns to ``order``.
    """
    if bucket is not None:
        df = df.withColumn(BUCKET, bucket)
    counts = df.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    joined = join_null_safe(df, offsets, [*keys, BUCKET])
    wr = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    idx = (F.col("_off") + F.row_number().over(wr) - 1).cast("bigint")
    return joined.select(*df.columns, idx.alias(out)).drop(BUCKET)
