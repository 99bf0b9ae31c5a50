"""The trie of shared conversation beginnings, built as a burst trie.

Conversations that begin alike lie in one container under a trie head, each as the
ids of its remaining turns.  A container that is too large for one task bursts: its
head becomes a node of its own, and the conversations go on to containers by their
next turn.  The containers that remain are sorted, and a sweep over each gives its
nodes.  The figures of the heads are then summed up from those of the containers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.llm.storage import stored
from cellguard.session import ship_package

#: Most turns in a container of several conversations.
CONTAINER_TURNS = 100_000
#: Most heads of one round that are broadcast, about 100 bytes each; more are joined.
BROADCAST_HEADS = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
TURNS = "array<struct<id:string,bytes:long>>"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_lists(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, as ids and text sizes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32))
    one = F.struct(F.col("turn"), turn_id.alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["one"].dataType)))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return rows.select("conv_id", F.transform("all", lambda x: F.struct(x["id"], x["bytes"])).cast(TURNS).alias("rest"))


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by turns and id, the first for each list of turns, with the number of rows and a digest of their ids."""

    def rows(done: list[tuple[pa.RecordBatch, int, str]]) -> pa.RecordBatch:
        first = pa.Table.from_batches([row for row, _, _ in done]).combine_chunks().to_batches()[0]
        counts, digests = pa.array([n for _, n, _ in done], pa.int64()), pa.array([x for _, _, x in done], pa.string())
        return pa.RecordBatch.from_arrays([first.column("rest"), first.column("conv_id"), counts, digests], ["rest", "conv_id", "n", "ends"])

    first, same, n, digest = None, None, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for i, (key, conv_id) in enumerate(zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist())):
            if key != same:
                if first:
                    done.append((first, n, digest.hexdigest()))
                first, same, n, digest = batch.slice(i, 1), key, 0, hashlib.sha256()
            digest.update(f"{',' if n else ''}{conv_id}".encode())
            n += 1
        if done:
            yield rows(done)
    if first:
        yield rows([(first, n, digest.hexdigest())])


def _container_nodes(top: tuple, rows: list[tuple]) -> list[tuple]:
    """The nodes of one container, whose ``rows`` are sorted by their turns."""
    above, depth, parent_conv, size = top
    parents, depths, sizes, convs, counts, ends = [-1], [depth], [size], [rows[0][2]], [0], [NO_ENDS]
    path, before = [0], []
    for ids, id_sizes, conv_id, n, digest in rows:
        shared = next((i for i, (a, b) in enumerate(zip(before, ids)) if a != b), min(len(before), len(ids)))
        del path[shared + 1 :]
        for i in range(shared, len(ids)):
            for column, value in zip((parents, depths, sizes, convs, counts, ends), (path[-1], depth + i + 1, id_sizes[i], conv_id, 0, NO_ENDS)):
                column.append(value)
            path.append(len(parents) - 1)
        node, before = path[-1], ids
        counts[node], ends[node], convs[node] = n, digest, min(convs[node], conv_id)
    children, leaves, saved = ([0] * len(parents) for _ in range(3))
    for i in range(len(parents) - 1, -1, -1):  # each node comes after its parent
        leaves[i] = leaves[i] or 1
        saved[i] += (counts[i] - 1) * sizes[i]
        if i:
            p = parents[i]
            children[p], leaves[p], saved[p] = children[p] + 1, leaves[p] + leaves[i], saved[p] + saved[i]
            counts[p], convs[p] = counts[p] + counts[i], min(convs[p], convs[i])
    return [
        (convs[i], depths[i], convs[parents[i]] if i else parent_conv, counts[i], children[i], leaves[i], saved[i], ends[i], None if i else above)
        for i in range(len(parents))
    ]


def _swept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of whole containers; only one container is held at a time."""
    names = [*(x.split()[0] for x in NODE.split(", ")), "above"]
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]

    def batch_of(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*nodes), types)], names)

    nodes, head, top, rows = [], None, None, []
    for batch in batches:
        lists = batch.column("rest")
        offsets, turns = lists.offsets.to_pylist(), lists.values
        ids, sizes = turns.field("id").to_pylist(), turns.field("bytes").to_pylist()
        columns = [batch.column(c).to_pylist() for c in ("head", "above", "depth", "parent_conv", "bytes", "conv_id", "n", "ends")]
        for i, (own, *own_top, conv_id, n, digest) in enumerate(zip(*columns)):
            if own != head:
                if rows:
                    nodes += _container_nodes(top, rows)
                head, top, rows = own, own_top, []
                if len(nodes) > 20_000:
                    yield batch_of(nodes)
                    nodes = []
            rows.append((ids[offsets[i] : offsets[i + 1]], sizes[offsets[i] : offsets[i + 1]], conv_id, n, digest))
    if rows:
        yield batch_of(nodes + _container_nodes(top, rows))


def burst(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Deal conversations out to containers of at most ``limit`` turns; returns them, and the heads above.

    A container of one distinct conversation may be longer.  The root always bursts.
    A container bursts where its conversations part, so its head stands for a run of
    nodes: ``sizes`` has the bytes of each one's last turn.
    """
    blank = {"enclosing": F.array().cast("array<string>"), "depth": F.lit(0).cast("long"), "parent_conv": F.lit(None).cast("long"), "bytes": F.lit(0).cast("long")}
    rows, top = rows.withColumns({"head": F.lit(""), **blank}), ["head", *blank]
    # All conversations of a container share what its first and last in order share.
    same = F.transform(F.arrays_zip("first", "last"), lambda x: F.coalesce(x["first"] == x["last"], F.lit(False)))
    shared = F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size("first")).cast("int")
    heads, containers = [], []
    while True:
        found = rows.groupBy(*top).agg(
            F.sum(F.size("rest")).alias("turns"),
            F.count("*").alias("lists"),
            F.min("conv_id").alias("head_conv"),
            F.sum("n").alias("n_convs"),
            F.min("rest").alias("first"),
            F.max("rest").alias("last"),
            F.min_by("ends", F.size("rest")).alias("shortest_ends"),
            F.min(F.size("rest")).alias("shortest"),
        )
        full = found.where((F.col("lists") > 1) & (F.col("turns") > limit)) if heads else found
        full = full.withColumn("shared", shared).withColumns({
            "sizes": F.concat(F.array("bytes"), F.transform(F.slice("first", F.lit(1), F.col("shared")), lambda x: x["bytes"])),
            "ends": F.when(F.col("shortest") == F.col("shared"), F.col("shortest_ends")),
        })
        full = stored(full.select("head", "enclosing", "depth", "parent_conv", "head_conv", "n_convs", "shared", "sizes", "ends"), "trie-heads")
        n = full.count()
        if heads and not n:
            return reduce(DataFrame.unionByName, [*containers, rows]), reduce(DataFrame.unionByName, heads)
        heads.append(full)
        bursting = full.select("head", "head_conv", "shared")
        joined = rows.join(F.broadcast(bursting) if n <= BROADCAST_HEADS else bursting, "head", "left")
        containers.append(joined.where("head_conv is null").select(*rows.columns))
        turn = F.get("rest", F.col("shared"))
        onward = {
            "head": F.sha2(F.concat("head", turn["id"]), 256),
            "enclosing": F.concat("enclosing", F.array("head")),
            "depth": F.col("depth") + F.col("shared") + 1,
            "parent_conv": F.col("head_conv"),
            "bytes": turn["bytes"],
            "rest": F.slice("rest", F.col("shared") + 2, F.size("rest")),
        }
        rows = stored(joined.where("head_conv is not null and size(rest) > shared").withColumns(onward).select(*rows.columns), "trie-containers")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = CONTAINER_TURNS) -> DataFrame:
    """Build the trie of all conversation beginnings; returns one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A node of depth ``d`` stands for a
    distinct sequence of first ``d`` turns (role and text), and its members are the
    conversations that begin with it; the root has depth 0 and all as members.
    ``conversations`` may list further ``conv_id``, of conversations without turns.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (that of the
    node above), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below,
    or itself), ``saved_tokens`` (bytes of text that members share in the node and below:
    those of its last turn for each member but one), ``ends_sha256`` (digest of the ids,
    ascending and comma-joined, of the members that end here).

    A null role or text counts as empty.  Turns are ordered by ``turn``, null first, and
    those with equal numbers by a digest of their contents.  Rows without a
    ``conv_id`` belong to no conversation.  Without conversations there are no nodes.
    A task holds the turn ids, not the texts, of one conversation or container.
    """
    ship_package(turns.sparkSession)
    lists = turn_lists(turns, conversations)
    keyed = lists.select(F.sha2(F.array_join(F.transform("rest", lambda x: x["id"]), ""), 256).alias("key"), "conv_id", "rest")
    distinct = keyed.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_distinct, f"rest {TURNS}, conv_id long, n long, ends string")
    containers, heads = burst(stored(distinct, "turn-lists"), limit)

    sorted_rows = containers.withColumn("above", F.try_element_at("enclosing", F.lit(-1))).drop("enclosing").repartition("head").sortWithinPartitions("head", "rest")
    nodes = stored(sorted_rows.mapInArrow(_swept, f"{NODE}, above string"), "trie-nodes")
    tops = nodes.where("above is not null").groupBy(F.col("above").alias("head")).agg(F.count("*").alias("tops"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    heads = heads.join(tops, "head", "left").na.fill(0, ["tops", "leaves", "saved"])

    def bytes_from(i: Column | int) -> Column:
        """Text bytes that the members of a head share in its nodes from the i-th on."""
        later = F.slice("sizes", F.lit(1) + i, F.size("sizes"))
        return (F.col("n_convs") - 1) * F.aggregate(later, F.lit(0).cast("long"), lambda total, x: total + x)

    def share(head: Column, i: Column) -> Column:
        """What a head adds to the last node of itself and of each head above it."""
        itself = i == F.size("enclosing")
        children = F.when(itself, F.col("tops")).when(i == F.size("enclosing") - 1, 1).otherwise(0)
        saved = F.col("saved") + F.when(itself, 0).otherwise(bytes_from(0))
        return F.struct(head.alias("head"), children.alias("last_children"), F.col("leaves").alias("n_leaves"), saved.alias("below"))

    shares = heads.select(F.explode(F.transform(F.concat("enclosing", F.array("head")), share)).alias("share")).select("share.*")
    sums = shares.groupBy("head").agg(*(F.sum(c).alias(c) for c in ("last_children", "n_leaves", "below")))

    def node(_: Column, i: Column) -> Column:
        """The i-th node of a head's run."""
        last = i == F.size("sizes") - 1
        values = {
            "conv_id": F.col("head_conv"),
            "depth": F.col("depth") + i,
            "parent_conv_id": F.when(i == 0, F.col("parent_conv")).otherwise(F.col("head_conv")),
            "n_convs": F.col("n_convs"),
            "n_children": F.when(last, F.col("last_children")).otherwise(1),
            "n_leaves": F.greatest("n_leaves", F.lit(1).cast("long")),
            "saved_tokens": F.col("below") + bytes_from(i),
            "ends_sha256": F.when(last & F.col("ends").isNotNull(), F.col("ends")).otherwise(NO_ENDS),
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    top_nodes = heads.join(sums, "head").select(F.explode(F.transform("sizes", node)).alias("node")).select("node.*")
    return nodes.drop("above").unionByName(top_nodes)
