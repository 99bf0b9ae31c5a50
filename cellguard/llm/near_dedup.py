"""Near copies of documents, by a chosen-path similarity join of their shingle sets.

Each set has a signature of minwise hashes.  A tree starts with all sets in one
node; a node picks a few signature places and deals its sets out by their hash
there, on average to as many children as keep a pair of the wanted similarity
together once.  Small nodes are compared exhaustively, large ones branch on.
Independent trees make up for pairs that one tree parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cellguard.llm.components import components
from cellguard.llm.hashing import BASE, mix, shingle_sets
from cellguard.llm.sieve import only_listed
from cellguard.llm.storage import stored
from cellguard.session import ship_package, table

#: Places of a signature, and independent trees: a pair at the wanted similarity
#: is missed by all of them once in a million times where nodes are soon small.
PLACES, TREES = 64, 8
#: Most sets in a node that is compared exhaustively.
SMALL = 256
#: Levels that large nodes branch at a time.  What is still large after the last is
#: a dense group of near copies.  It is first compared in parts of up to 2 * SMALL sets,
#: dealt out DEALS times in each node, which some SHARED common members hold together.
#: Sets that this leaves apart are then compared with all others of their node.
LEVELS, SHARED, DEALS = (1, 1, 2, 4), 16, 3
#: In groups of more sets, the shared shingles of all pairs are counted at once,
#: for so many shingles at a time.
FEW, COUNTED = 32, 4096

_FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
_SHIFTS = mix(_FACTORS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """At each place, the smallest of the set's hashes in the order of that place."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(hashes), 2048):
        part = hashes[first : first + 2048]
        least = np.minimum(least, (part[:, None] * _FACTORS + _SHIFTS).min(axis=0))
    return mix(least)


def branch(nodes: np.ndarray, signatures: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of each set in its node, and the row that each comes from.

    A node picks 1 / similarity places on average; the choice depends on the node alone.
    """
    rows, children = [], []
    rest = mix(nodes).astype(np.float64) / 2.0**64
    for pick in range(int(np.ceil(1 / similarity))):
        at = np.flatnonzero(rest < 1 / similarity - pick)
        seed = mix(nodes[at] + np.uint64(pick + 1))
        place = (seed % np.uint64(PLACES)).astype(np.int64)
        children.append(mix(seed ^ (signatures[at, place].astype(np.uint64) * np.uint64(BASE))))
        rows.append(at)
    return np.concatenate(rows), np.concatenate(children)


def _sign(width: int, similarity: float):
    """For each text its number of shingles, a key of its set, the first nodes and a short signature."""
    roots = mix(np.arange(1, TREES + 1, dtype=np.uint64))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, nodes, short = [], [], [], []
            for hashes in shingle_sets(batch.column("text"), width):
                sizes.append(len(hashes))
                if not len(hashes):
                    keys.append(None), nodes.append(None), short.append(None)
                    continue
                whole = signature(hashes)
                keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                nodes.append(branch(roots, np.broadcast_to(whole, (TREES, PLACES)), similarity)[1].view(np.int64))
                short.append(whole.astype("<u2").tobytes())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(nodes, pa.list_(pa.int64())), pa.array(short, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "nodes", "signature"])

    return run


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(-1, PLACES)


def _branch(levels: int, similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short, nodes = _signatures(batch.column("signature")), batch.column("node").to_numpy().view(np.uint64)
            rows = np.arange(len(nodes))
            for _ in range(levels):
                at, nodes = branch(nodes, short[rows], similarity)
                rows = rows[at]
            for first in range(0, len(rows), 10_000):
                part = pa.array(rows[first : first + 10_000])
                columns = [pa.array(nodes[first : first + 10_000].view(np.int64)), batch.column("member").take(part), batch.column("signature").take(part)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "member", "signature"])

    return run


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from rows that are sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[0].as_py() != keys[0]):
            held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _alike(least: float):
    """Of each node's sets, those whose signature is like another's; equal findings get equal groups."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "node"):
            nodes, short = rows["node"].to_numpy(), _signatures(rows["signature"])
            found = np.zeros(len(nodes), dtype=bool)
            for gap in range(1, len(nodes)):
                at = np.flatnonzero(nodes[gap:] == nodes[:-gap])
                if not len(at):
                    break
                for first in range(0, len(at), 20_000):
                    part = at[first : first + 20_000]
                    near = part[(short[part] == short[part + gap]).mean(axis=1) >= least]
                    found[near] = found[near + gap] = True
            at = np.flatnonzero(found)
            if len(at):
                names = mix(rows["name"].to_numpy()[at].view(np.uint64))
                starts = np.flatnonzero(np.diff(nodes[at], prepend=~nodes[at[0]]))
                groups = np.repeat(np.add.reduceat(names, starts), np.diff(np.append(starts, len(at))))
                members = rows["member"].take(pa.array(at)).combine_chunks()
                members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
                yield pa.RecordBatch.from_arrays([pa.array(groups.view(np.int64)), members], ["group", "member"])

    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["member", "hashes"])

    return run


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of the wanted similarity; pairs already joined are not compared."""
    parts: list[list[int]] = []
    links = []
    for i, own in enumerate(sets):
        joined, apart = [i], []
        for part in parts:
            for j in part:
                other = sets[j]
                if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
                    continue
                both = np.concatenate([own, other])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(own) + len(other) - shared):
                    links.append((i, j))
                    joined += part
                    break
            else:
                apart.append(part)
        parts = [*apart, joined]
    return links


def links_by_counts(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of the wanted similarity, from a matrix of all pairs' shared shingles."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    _, shingle, met = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(met > 1, np.cumsum(met > 1) - 1, -1)[shingle]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], np.repeat(np.arange(n), sizes)[order]
    shared = np.zeros((n, n), dtype=np.int64)
    for first in range(0, int(column[-1]) + 1, COUNTED):
        a, b = np.searchsorted(column, [first, first + COUNTED])
        has = np.zeros((n, min(COUNTED, int(column[-1]) + 1 - first)), dtype=np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += (has @ has.T).astype(np.int64)
    alike = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    links, left = [], np.ones(n, dtype=bool)
    for start in range(n):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            i = reached.pop()
            near = np.flatnonzero(alike[i] & left).tolist()
            left[near] = False
            links += [(i, j) for j in near]
            reached += near
    return links


def _link(percent: int, id_type: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, "group"):
            groups, members = rows["group"].to_numpy(), rows["member"].to_pylist()
            sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["hashes"].to_pylist()]
            bounds = [*np.flatnonzero(np.diff(groups, prepend=~groups[0])).tolist(), len(groups)]
            links = []
            for a, b in zip(bounds, bounds[1:]):
                join = links_within if b - a <= FEW else links_by_counts
                links += [(members[a + i], members[a + j]) for i, j in join(sets[a:b], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], id_type) for k in (0, 1)], ["a", "b"])

    return run


def _sized(frontier: DataFrame) -> DataFrame:
    """The rows with the size of their node where that is large, else null.

    Only the nodes are counted and joined, so the signatures stay where they are.
    """
    sizes = frontier.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > SMALL)
    return stored(frontier.join(stored(sizes, "large-nodes"), "node", "left"), "nodes")


def _groups(nodes: DataFrame, similarity: float) -> DataFrame:
    """Groups of each node's sets that may have a similar one there: ``group`` and ``member``."""
    least = similarity - 4 * (similarity * (1 - similarity) / PLACES) ** 0.5
    id_type = nodes.schema["member"].dataType.simpleString()
    nodes = nodes.withColumn("name", F.xxhash64("member")).repartition("node").sortWithinPartitions("node")
    return nodes.mapInArrow(_alike(least), f"group long, member {id_type}").distinct()


def similar_pairs(sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Groups of sets among which each may have a similar one: ``group`` and ``member``.

    Also returns the rows of the large nodes that the trees begin with, and of
    the dense nodes that they end with, if any: not all pairs of these are in a
    group.  ``sets`` has ``member``, ``nodes`` and ``signature``, a row for each distinct set.
    """
    id_type = sets.schema["member"].dataType.simpleString()
    columns = ["node", "member", "signature"]
    rows = _sized(sets.select(F.explode("nodes").alias("node"), "member", "signature"))
    large = rows.where("size is not null")
    small, begun, dense = [rows.where("size is null")], large, None
    for levels in LEVELS:
        if large.isEmpty():
            break
        frontier = stored(large.select(*columns).mapInArrow(_branch(levels, similarity), f"node long, member {id_type}, signature binary"), "nodes")
        rows = _sized(frontier)
        large = rows.where("size is not null")
        small.append(rows.where("size is null"))
    else:
        parts = F.ceil(F.col("size") / (2 * SMALL)).cast("long")
        dealt = F.pmod(F.xxhash64("member", "node"), F.lit(1 << 40))
        shared = dealt < F.lit(float(SHARED << 40)) / F.col("size")
        own = F.array(*[F.pmod(F.xxhash64("node", "member", F.lit(i)), parts) + i * parts for i in range(DEALS)])
        part = F.when(shared, F.sequence(F.lit(0).cast("long"), DEALS * parts - 1)).otherwise(own)
        dense = large
        dealt_out = dense.select("node", "member", "signature", F.explode(part).alias("part"))
        small.append(dealt_out.select(F.xxhash64("node", "part").alias("node"), "member", "signature", F.lit(0).cast("long").alias("size")))
    nodes = small[0].select(*columns)
    for more in small[1:]:
        nodes = nodes.unionByName(more.select(*columns))
    return _groups(nodes, similarity), begun, dense


def _divided(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of the nodes that links don't hold together; ``apart`` are the sets outside a node's largest component."""
    placed = nodes.join(found.withColumnRenamed("id", "member"), "member", "left").select("node", "member", "signature", F.coalesce("component_id", "member").alias("component"))
    sizes = placed.groupBy("node", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("node").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("n_apart")
    )
    rows = placed.join(largest.where("n_apart > 0"), "node")
    return stored(rows.select("node", "member", "signature", "size", "n_apart", (F.col("component") != F.col("largest")).alias("apart")), "divided-nodes")


def _numbers(end: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), end - 1))


def _with_hubs(divided: DataFrame, dense: DataFrame, links: DataFrame) -> DataFrame:
    """Small nodes of the sets that are apart, each with the dense sets of their node that have the most links.

    Where many copies are similar to one original only, this joins them without a comparison of all pairs.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("member")).groupBy("member").agg(F.count("*").alias("degree"))
    degrees = degrees.join(dense.select("member").distinct(), "member")
    lot = F.pmod(F.xxhash64("member"), F.lit(SHARED)).alias("lot")
    most = F.max_by(F.struct("member", "signature", "n_apart"), F.struct("degree", "member")).alias("hub")
    hubs = stored(divided.join(degrees, "member").groupBy("node", lot).agg(most).select("node", "hub.*"), "hubs")
    parts = F.ceil(F.col("n_apart") / SMALL).cast("long")
    own = divided.where("apart").join(hubs.select("node").distinct(), "node", "left_semi")
    rows = own.select("node", "member", "signature", F.pmod(F.xxhash64("member", "node"), parts).alias("part"))
    rows = rows.unionByName(hubs.select("node", "member", "signature", _numbers(parts).alias("part")))
    return rows.select(F.xxhash64("node", "part").alias("node"), "member", "signature").distinct()


def _in_blocks(divided: DataFrame) -> DataFrame:
    """Small nodes in which each set that is apart meets every other set of its node, as pairs of blocks."""
    high, wide = (F.ceil(F.col(size) / (2 * SMALL)).cast("long") for size in ("n_apart", "size"))
    apart = divided.where("apart").select("node", "member", "signature", F.pmod(F.xxhash64("member", "node"), high).alias("row"), _numbers(wide).alias("column"))
    others = divided.select("node", "member", "signature", _numbers(high).alias("row"), F.pmod(F.xxhash64("node", "member"), wide).alias("column"))
    return apart.unionByName(others).select(F.xxhash64("node", "row", "column").alias("node"), "member", "signature").distinct()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, over others too, by similar shingle sets.

    A text's set holds its distinct runs of ``width`` words (all words as one run
    if there are fewer), with A-Z in lower case.  Two documents are linked if
    100 * shared >= ``percent`` * all shingles of the two, on their full sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (it has that
    id).  Null and empty texts and those of white space have no shingles and no
    links.  Rows that share an id count as one document.  A row without an id
    takes the group of the documents with the same set.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_field = docs.schema["doc_id"].dataType
    id_type, similarity = id_field.simpleString(), percent / 100
    texts = docs.select("doc_id", "text")
    signed = stored(
        texts.mapInArrow(_sign(width, similarity), f"doc_id {id_type}, n_shingles long, set_key binary, nodes array<long>, signature binary"), "signatures"
    )
    sets = stored(
        signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("member"), F.first("nodes").alias("nodes"), F.first("signature").alias("signature")),
        "sets",
    )

    def confirmed(groups: DataFrame) -> DataFrame:
        """Links within each group, on the full sets."""
        groups = stored(groups, "groups")
        full = only_listed(texts, groups.select("member").distinct(), F.col("doc_id")).mapInArrow(_sets(width), f"member {id_type}, hashes binary")
        gathered = groups.join(full, "member").repartition("group").sortWithinPartitions("group", "member").select("group", "member", "hashes")
        return stored(gathered.mapInArrow(_link(percent, to_arrow_type(id_field)), f"a {id_type}, b {id_type}"), "confirmed-links")

    groups, begun, dense = similar_pairs(sets.where("member is not null").select("member", "nodes", "signature"), similarity)
    links = confirmed(groups)
    found = components(links)
    if dense is not None:
        for nodes, regroup in (begun, lambda rows: _with_hubs(rows, dense, links)), (dense, _in_blocks):
            divided = _divided(nodes, found)
            if not divided.isEmpty():
                found = components(found.toDF("a", "b").union(confirmed(_groups(regroup(divided), similarity))))
    placed = sets.select("set_key", "member").join(found.withColumnRenamed("id", "member"), "member", "left").select("set_key", F.coalesce("component_id", "member").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", "set_key").join(placed, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, 85 percent of them shared."""
    return near_copies(table(spark, sf_dir, "documents"), width=3, percent=85)
