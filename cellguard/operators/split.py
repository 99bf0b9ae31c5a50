"""Splitting, sharding and sampling of rows.

Every random choice is derived from a seeded hash of the row, so reruns over the
same input agree and no step depends on task scheduling.  To cut a group at a rank,
the hash at that rank is found from counts: first per range of hashes, then per
hash in the one range that holds the cut.  Each row is then compared with that
hash where it lies, so no rows are sorted and a large group is no hot spot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.operators.ordering import dense_index, range_bucket, running_sums, sampled_bucket, time_bucket
from cellguard.schema import CELL, DEVICE, LABEL, TIME
from cellguard.session import cut_lineage

#: About so many rows lie in the range of hashes that is searched for a cut.
RANGE_ROWS = 1000
#: Most groups whose sizes or cuts are broadcast, about 100 bytes each.
BROADCAST_GROUPS = 500_000


def seeded_hash(df: DataFrame, seed: int, cols: Sequence[str] | None = None) -> Column:
    """A 64-bit hash of the seed and the row's values."""
    use = list(cols) if cols is not None else df.columns
    return F.xxhash64(F.lit(int(seed)), *[F.col(f"`{c}`") for c in use])


def _beside(rows: DataFrame, small: DataFrame, n: int, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a table of ``n`` short rows to ``rows``, without a sort at any size."""
    return rows.join(F.broadcast(small) if n <= BROADCAST_GROUPS else small.hint("shuffle_hash"), list(keys), how)


def hash_cuts(hashed: DataFrame, cuts: Callable[[Column], list[Column]]) -> DataFrame:
    """The hashes at which each group ``_s`` of a table of hashes ``_h`` is cut.

    ``cuts`` turns the size of a group into ascending ranks.  Returns ``_s`` and
    ``_cuts``: for each rank that some row has, the hash ``value`` of that row, how many
    ``equal`` ones there are, and how many of these (``before``) still come before the cut.
    """
    sizes = cut_lineage(hashed.groupBy("_s").agg(F.count("*").alias("_n")))
    n_groups = sizes.count()
    bits = F.greatest(F.ceil(F.log2(F.col("_n") / RANGE_ROWS)), F.lit(0)).cast("int")
    sized = _beside(hashed, sizes.withColumn("_bits", bits), n_groups, ["_s"])
    ranged = sized.withColumn("_range", F.when(F.col("_bits") == 0, 0).otherwise(F.expr("shiftright(_h, 64 - _bits)")))

    def holding(counts: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
        """Rows of ``counts`` with the number of hashes before them in their group."""
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))

    per_range = holding(ranged.groupBy("_s", "_n", "_range").agg(F.count("*").alias("_rows")), ["_s"], "_range")
    inside = (F.col("_cut") >= F.col("_before")) & (F.col("_cut") < F.col("_before") + F.col("_rows"))
    ranks = F.array(*[c.cast("long") for c in cuts(F.col("_n"))])
    wanted = per_range.select("_s", "_range", "_rows", "_before", F.explode(ranks).alias("_cut")).where(inside)
    wanted = cut_lineage(wanted.select("_s", "_range", (F.col("_cut") - F.col("_before")).alias("_cut")))
    chosen = _beside(ranged, wanted.select("_s", "_range").distinct(), wanted.count(), ["_s", "_range"])
    per_hash = holding(chosen.groupBy("_s", "_range", "_h").agg(F.count("*").alias("_rows")), ["_s", "_range"], "_h")
    found = per_hash.join(wanted, ["_s", "_range"]).where(inside)
    cut = F.struct(F.col("_h").alias("value"), F.col("_rows").alias("equal"), (F.col("_cut") - F.col("_before")).alias("before"))
    return found.groupBy("_s").agg(F.collect_list(cut).alias("_cuts"))


def part_by_hash(
    df: DataFrame, keys: Sequence[str], cuts: Callable[[Column], list[Column]], seed: int, out: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cut each group of rows at given ranks of a seeded hash; ``out`` is the number of the part, from 0.

    Equal rows are cut too: they are counted, and each is given its own place.  With
    ``columns``, only these are returned; they are stored beside the hash of the whole
    row, so that ``df`` is computed once, not for the hashes and again for the rows.
    """
    kept = list(columns or df.columns)
    hashed = df.select(*[F.col(f"`{c}`") for c in kept], F.struct(*[F.col(k) for k in keys]).alias("_s"), seeded_hash(df, seed).alias("_h"))
    if columns:
        hashed = cut_lineage(hashed)
    hashes = hashed.select("_s", "_h")
    found = cut_lineage(hash_cuts(hashes if columns else cut_lineage(hashes), cuts))
    rows = _beside(hashed, found, found.count(), ["_s"], "left")

    def part(place: Column) -> Column:
        passed = F.filter("_cuts", lambda c: (F.col("_h") > c["value"]) | ((F.col("_h") == c["value"]) & (place >= c["before"])))
        return F.coalesce(F.size(passed), F.lit(0)).alias(out)

    tied = F.coalesce(F.exists("_cuts", lambda c: (F.col("_h") == c["value"]) & (c["equal"] > 1)), F.lit(False))
    if found.where(F.exists("_cuts", lambda c: c["equal"] > 1)).isEmpty():
        return rows.select(*kept, part(F.lit(0)))
    copies = rows.where(tied).groupBy(*kept, "_h", "_cuts").agg(F.count("*").alias("_n"))
    copies = copies.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_place"))
    return rows.where(~tied).select(*kept, part(F.lit(0))).unionByName(copies.select(*kept, part(F.col("_place"))))


def stratified_split(
    df: DataFrame,
    strata: Sequence[str] = (DEVICE, "attack_number"),
    fractions: Sequence[float] = (0.8, 0.1, 0.1),
    names: Sequence[str] = ("train", "val", "test"),
    seed: int = 42,
    out: str = "split",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Give every row one split; each stratum's shares are exact to within one row.

    Within a stratum of ``n`` rows, the order of a seeded hash is cut at the rounded
    cumulative fractions.  A null stratum value forms a
    stratum of its own.  ``columns`` are those to return, as for :func:`part_by_hash`.
    """
    if len(fractions) != len(names) or abs(sum(fractions) - 1.0) > 1e-9:
        raise ValueError("fractions must match names and sum to 1")
    shares = list(accumulate(fractions[:-1]))
    parts = part_by_hash(df, strata, lambda n: [F.floor(n * F.lit(share) + F.lit(0.5)) for share in shares], seed, "_part", columns)
    return parts.select(*(columns or df.columns), F.element_at(F.array(*map(F.lit, names)), F.col("_part") + 1).alias(out))


def key_positions(values: DataFrame, key: str, n: int) -> DataFrame:
    """``key, _pos``: each distinct non-null value with its 0-based position in sorted order.

    ``values`` holds the distinct values and ``n`` their count.  The ranking runs
    in sampled range buckets, not in one task, since the set grows with the data.
    """
    return dense_index(values, [F.col(key)], bucket=sampled_bucket(values, key, n), out="_pos")


def ranked_keys(df: DataFrame, key: str = CELL) -> tuple[DataFrame, int]:
    """The distinct non-null ``key`` values of ``df`` with sorted positions, and their count."""
    values = df.select(key).where(F.col(key).isNotNull()).distinct()
    n = values.count()
    return key_positions(values, key, n), n


def client_keys(ranked: DataFrame, client_id: int, clients: int, key: str = CELL) -> DataFrame:
    """The ``key`` values of one of ``clients`` clients: every ``clients``-th in sorted order.

    ``ranked`` comes from :func:`ranked_keys`.  Every value belongs to exactly one client.
    """
    return ranked.where(F.pmod(F.col("_pos"), F.lit(clients)) == client_id).select(key)


def assign_clients(
    df: DataFrame,
    client_id: int,
    cells_per_client: int = 1,
    key: str = CELL,
    time_col: str = TIME,
) -> DataFrame:
    """Rows of one federated client, sharded non-identically by ``key`` values.

    With ``n`` distinct non-null values sorted as strings, client ``p`` takes the
    values at positions ``(p + i) mod n`` for ``i < k``.  A value shared by
    several clients (``k > 1``) has its rows, in time order, cut into ``k``
    near-equal consecutive runs; run ``i`` goes to client ``(pos - i) mod n``.
    ``client_id = -1`` returns every row.  Output adds ``client_id``.
    """
    if client_id == -1:
        return df.withColumn("client_id", F.lit(-1))
    k = int(cells_per_client)
    values = df.select(key).where(F.col(key).isNotNull()).distinct()
    n = values.count()
    if not 0 <= client_id < n:
        raise ValueError(f"client_id {client_id} out of range for {n} clients")
    if not 1 <= k <= n:
        raise ValueError(f"cells_per_client must be in 1..{n}")
    ranked = key_positions(values, key, n)
    wanted = ranked.where(
        F.pmod(F.col("_pos") - F.lit(client_id), F.lit(n)) < F.lit(k)
    ).withColumn("_run", F.pmod(F.col("_pos") - F.lit(client_id), F.lit(n)))
    rows = df.join(F.broadcast(wanted), on=key, how="inner")
    if k > 1:
        timed = range_bucket(rows.withColumn("_at", F.unix_micros(time_col)), "_at")
        idx = dense_index(timed, [F.col(time_col)], keys=[key], out="_i")
        sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        idx = idx.join(sizes, on=key)
        rows = idx.where(F.floor(F.col("_i") * F.lit(k) / F.col("_n")) == F.col("_run"))
    return rows.select(F.lit(client_id).cast("int").alias("client_id"), *[F.col(f"`{c}`") for c in df.columns])


def sample_rows(df: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows without replacement, the same rows for the same seed.

    Rows are ordered by a seeded hash and the first ``n`` taken with a top-k
    (each task keeps its own ``n`` best, so only ``tasks * n`` rows move).
    Identical rows tie, which leaves the chosen multiset unchanged.
    """
    h = seeded_hash(df, seed)
    return df.withColumn("_h", h).orderBy("_h").limit(int(n)).drop("_h")


def balanced_sample(df: DataFrame, label: str = LABEL, seed: int = 42) -> DataFrame:
    """``min(attack, benign)`` rows of each class, drawn by a seeded hash."""
    rows = df.where(F.col(label).isin(0, 1))
    counts = rows.agg(F.count_if(F.col(label) == 0).alias("benign"), F.count_if(F.col(label) == 1).alias("attack")).first()
    parts = part_by_hash(rows, [label], lambda n: [F.lit(min(counts))], seed, "_part")
    return parts.where("_part = 0").select(*df.columns)


def earliest_rows(rows: DataFrame, n: int, time_col: str, ties: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in order of time, then of ``ties`` (all if there are fewer).

    Rows are counted per time to find where to cut; only those of the time that
    the cut goes through are sorted.
    """
    per_time = rows.groupBy(time_col).agg(F.count("*").alias("_rows"))
    through = running_sums(per_time, [F.col(time_col)], {"_through": F.col("_rows")}, bucket=time_bucket(time_col))
    at = F.unix_micros(time_col).alias("at")
    cut = through.where(F.col("_through") > n).orderBy(time_col).select(at, (F.col("_through") - F.col("_rows")).alias("before")).first()
    if cut is None:
        return rows
    moment = F.timestamp_micros(F.lit(cut["at"]))
    last = rows.where(F.col(time_col) == moment).orderBy(*ties).limit(n - cut["before"])
    return rows.where(F.col(time_col) < moment).unionByName(last)


def balanced_head(df: DataFrame, label: str = LABEL, time_col: str = TIME) -> DataFrame:
    """Every attack row plus as many of the earliest benign rows (fewer if short)."""
    rows = df.where(F.col(time_col).isNotNull() & F.col(label).isin(0, 1))
    attacks, benign = rows.where(F.col(label) == 1), rows.where(F.col(label) == 0)
    return attacks.unionByName(earliest_rows(benign, attacks.count(), time_col, [seeded_hash(df, 0)]))
