"""Dense time indexes and fixed-length sequences.

A series is cut into every run of ``L`` consecutive rows (stride 1).  Sequences are
``L`` times the size of the series, so they are built last, in place, and never
shuffled: the series is split into blocks of ``B >= L`` consecutive indexes, each
block also receives the ``L - 1`` rows before it and the one row after it, and a
sliding window inside the block builds the sequences that end in that block.
Only ``(L - 1 + 1) / B`` of the rows are copied, whatever the length of the
series, and a hot device is spread over many blocks instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellguard.operators.ordering import dense_index, time_bucket
from cellguard.schema import DEVICE, INPUT_FEATURES, LABEL, TIME


def time_index(
    df: DataFrame,
    keys: Sequence[str] = (),
    time_col: str = TIME,
    tie: Sequence[str] = (),
    out: str = "time_idx",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Index rows 0.. in time order within ``keys``, ignoring clock gaps."""
    order = [F.col(time_col).asc(), *[F.col(c).asc() for c in tie]]
    return dense_index(df, order, keys=keys, bucket=time_bucket(time_col, bucket_seconds), out=out)


def network_time_index(ticks: DataFrame, time_col: str = TIME, bucket_seconds: int = 3600) -> DataFrame:
    """Number averaged network ticks densely from 0 in time order."""
    return time_index(ticks, time_col=time_col, bucket_seconds=bucket_seconds)


def device_time_index(
    rows: DataFrame,
    key: str = DEVICE,
    time_col: str = TIME,
    tie: Sequence[str] = (),
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Number each device's rows densely from 0 in time order."""
    return time_index(rows, keys=[key], time_col=time_col, tie=tie, bucket_seconds=bucket_seconds)


def cut_sequences(
    indexed: DataFrame,
    seq_len: int,
    features: Sequence[str] = INPUT_FEATURES,
    keys: Sequence[str] = (),
    idx_col: str = "time_idx",
    time_col: str = TIME,
    label: str | None = LABEL,
    label_at: str = "next",
    block: int = 4096,
    extra_last: Sequence[str] = (),
) -> DataFrame:
    """Every run of ``seq_len`` consecutive indexed rows within ``keys``.

    Output: ``keys, window_id, end_ts, x, label`` where ``window_id`` is the index
    of the first row, ``end_ts`` the time of the last, ``x`` the rows' feature
    lists in time order.  ``label_at='next'`` labels a sequence by the row after
    it (``N`` rows give ``N - L`` sequences); ``'last'`` by its own last row
    (``N - L + 1`` sequences).  ``extra_last`` columns are taken from the last row.
    """
    if seq_len < 1:
        raise ValueError("seq_len must be positive")
    b = max(int(block), seq_len + 1)
    own = F.floor(F.col(idx_col) / b).cast("bigint")
    pos = F.col(idx_col) - own * b
    targets = F.filter(
        F.array(
            own,
            F.when(pos >= b - (seq_len - 1), own + 1),
            F.when((pos == 0) & (own > 0), own - 1),
        ),
        lambda t: t.isNotNull(),
    )
    feats = F.array(*[F.col(f).cast("double") for f in features])
    carried = [F.col(c) for c in extra_last]
    base = indexed.select(
        *[F.col(k) for k in keys],
        F.col(idx_col),
        F.col(time_col),
        feats.alias("_f"),
        *([F.col(label).alias("_label")] if label else []),
        *carried,
        F.explode(targets).alias("_block"),
    )
    w = Window.partitionBy(*keys, "_block").orderBy(idx_col)
    # L offsets of one ordered window are evaluated in a single pass over the block.
    x = F.array(*[F.lag("_f", j).over(w) for j in range(seq_len - 1, 0, -1)], F.col("_f"))
    cols = [
        *[F.col(k) for k in keys],
        F.col("_block"),
        F.col(idx_col),
        F.col(time_col).alias("end_ts"),
        x.alias("x"),
        F.lag(idx_col, seq_len - 1).over(w).alias("_first_idx"),
        *[F.col(c) for c in extra_last],
    ]
    if label:
        lab = F.lead("_label", 1).over(w) if label_at == "next" else F.col("_label")
        cols.append(lab.cast("int").alias("label"))
        if label_at == "next":
            cols.append(F.lead(idx_col, 1).over(w).alias("_next_idx"))
    seqs = base.select(*cols)
    keep = (F.floor(F.col(idx_col) / b) == F.col("_block")) & (
        F.col("_first_idx") == F.col(idx_col) - (seq_len - 1)
    )
    if label and label_at == "next":
        keep = keep & (F.col("_next_idx") == F.col(idx_col) + 1)
    out = seqs.filter(keep).select(
        *[F.col(k) for k in keys],
        (F.col(idx_col) - (seq_len - 1)).cast("bigint").alias("window_id"),
        "end_ts",
        "x",
        *(["label"] if label else []),
        *extra_last,
    )
    return out
