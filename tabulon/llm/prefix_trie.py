"""Which openings conversations share: the trie of their turns, with totals for every node.

Conversations are sorted by their turns and cut into shards at chosen *splitters*. All conversations
that share an opening then lie next to each other, and only an opening of a splitter can reach into
two shards. These openings form the skeleton, a small trie that every task knows. A task reads its
sorted shard once, finishes every other node on the spot and leaves partial totals for the
skeleton's nodes, which are summed afterwards. A conversation held by a third of all ids spreads
over several shards like any other rows, as ids decide among equal conversations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import materialize

# Bytes of a turn in a path: 16 of a hash of role and text, 4 for the text's length.
TURN = 20
# Rows looked at for each shard to choose the splitters, and the turns of each that are looked at.
SAMPLE_PER_SHARD, SAMPLE_TURNS = 20, 1000
# Ids of equal conversations that are handed on in one row.
IDS_IN_ROW = 50_000
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path)``, one row per conversation of ``turns(conv_id, turn, role, text)``.

    ``path`` holds ``TURN`` bytes for each turn, in order of ``turn``, null first; turns of equal number
    come in order of role and then of a hash. A null role or text counts as empty. Turns without a
    conversation id are left out. A path must fit one task's memory; texts are not carried along.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    key = F.concat(F.substring(said, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))
    return (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", role.alias("role"), key.alias("key")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("ts"))
        .select("conv_id", F.unhex(F.array_join(F.col("ts.key"), "")).alias("path"))
    )


@dataclass
class Skeleton:
    """The trie of the splitters. Node 0 is the root, and a node follows its parent."""

    splitters: list[tuple[bytes, int]]
    parent: list[int] = field(default_factory=lambda: [-1])
    chars: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    child: dict[tuple[int, bytes], int] = field(default_factory=dict)

    def __post_init__(self):
        for path, _ in self.splitters:
            node = 0
            for at in range(0, len(path), TURN):
                step = node, path[at:at + TURN]
                if step not in self.child:
                    self.child[step] = len(self.parent)
                    self.parent.append(node)
                    self.chars.append(text_length(step[1]))
                    self.depth.append(self.depth[node] + 1)
                node = self.child[step]


def text_length(turn: bytes) -> int:
    return int.from_bytes(turn[-4:], "big")


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that both paths begin with."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // TURN
    at = 0
    while a[at:at + TURN] == b[at:at + TURN]:
        at += TURN
    return at // TURN


def choose_splitters(rows: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """At most ``shards - 1`` borders ``(path, conv_id)`` that cut the sorted rows into even shards.

    A border is as short as it can be: the turns by which a sampled row differs from the one before it.
    Only between equal paths does the id count. The sample decides how even the shards are, nothing else.
    """
    every = max(1, rows.count() // (shards * SAMPLE_PER_SHARD))
    seen = sorted((bytes(r["path"]), r["conv_id"]) for r in rows.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0)
                  .select(F.substring("path", 1, SAMPLE_TURNS * TURN).alias("path"), "conv_id").collect())
    found = set()
    for k in range(1, shards):
        at = k * len(seen) // shards
        if at:
            (before, _), (path, conv_id) = seen[at - 1], seen[at]
            short = path[:(shared_turns(before, path) + 1) * TURN]
            found.add((path, conv_id) if before == path else (short, -(1 << 63)))
    return sorted(found)


class Node:
    """An opening on the way to the current conversation, with the totals of what was read below it."""

    __slots__ = ("shared", "chars", "n", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, shared: int | None, chars: int):
        self.shared, self.chars = shared, chars
        self.n = self.children = self.leaves = self.saved = 0
        self.least = self.ends = None
        # Finished children, which wait for this node's smallest id.
        self.waiting: list[list] = []


class Sweep:
    """Reads conversations in order and writes rows ``(shared, parent_shared, *node columns)``.

    Finished nodes have no ``shared``. If their parent is in the skeleton, ``parent_shared`` names it. Rows
    with ``shared`` hold partial totals of that skeleton node or, where ``n_convs`` is null, ids of
    conversations that end there.
    """

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.path, self.open, self.rows = b"", [Node(0, 0)], []

    def read(self, path: bytes, conv_id: int) -> None:
        if path != self.path:
            keep = shared_turns(path, self.path)
            self.close(keep)
            for at in range(keep * TURN, len(path), TURN):
                turn, above = path[at:at + TURN], self.open[-1].shared
                shared = None if above is None else self.skeleton.child.get((above, turn))
                self.open.append(Node(shared, text_length(turn)))
            self.path = path
        node = self.open[-1]
        node.n += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.shared is not None:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) == IDS_IN_ROW:
                self.hand_on_ids(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def hand_on_ids(self, node: Node) -> None:
        if node.ends:
            self.rows.append([node.shared, None, node.ends[0], *[None] * 6, ",".join(map(str, node.ends))])
            node.ends = None

    def close(self, keep: int) -> None:
        """Finish all open nodes deeper than ``keep``."""
        while len(self.open) > keep + 1:
            node, above = self.open.pop(), self.open[-1]
            if node.shared is None:
                node.leaves = node.leaves or 1
                node.saved += (node.n - 1) * node.chars
                ends = (node.ends or hashlib.sha256()).hexdigest()
                row = [None, above.shared, node.least, len(self.open), None, node.n, node.children, node.leaves, node.saved, ends]
                (self.rows if above.shared is not None else above.waiting).append(row)
                for child in node.waiting:
                    child[4] = node.least
                self.rows += node.waiting
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
            else:
                self.partial(node)
            above.n += node.n
            above.least = node.least if above.least is None else min(above.least, node.least)

    def partial(self, node: Node) -> None:
        self.hand_on_ids(node)
        self.rows.append([node.shared, None, node.least, None, None, node.n, node.children, node.leaves, node.saved, None])

    def finish(self) -> None:
        self.close(0)
        if self.open[0].n:
            self.partial(self.open[0])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations in ``paths(conv_id, path)``, the empty one included.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns. ``n_convs`` counts its
    members, the conversations that begin with it; ``n_children`` its continuations by one turn;
    ``n_leaves`` the nodes without children among it and all below. ``saved_tokens`` is the text, in
    characters, that a cache of openings spares at it and below: its last turn's length for every
    member but one. ``ends_sha256`` is the SHA-256 of the ids that end exactly here, in rising order and joined by
    commas; as such a hash can only be taken in order, one task reads these ids, many to a row. An
    id must not occur twice. No conversations give no nodes.
    """
    spark = paths.sparkSession
    rows = materialize(paths.select("conv_id", "path"), "paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = Skeleton(choose_splitters(rows, shards))
    shared = spark.sparkContext.broadcast(vars(skeleton))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = shared.value["splitters"]
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(borders, key) for key in keys], pa.int32()))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Skeleton([])
        vars(known).update(shared.value)
        found = Sweep(known)

        def out() -> pa.RecordBatch:
            columns = list(zip(*found.rows)) or [()] * len(schema)
            found.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
                found.read(path, conv_id)
                if len(found.rows) > 10_000:
                    yield out()
        found.finish()
        yield out()

    schema = pa.schema([("shared", pa.int32()), ("parent_shared", pa.int32()), *[(c, pa.int64()) for c in (
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")], ("ends_sha256", pa.string())])
    found = materialize(
        rows.mapInArrow(assign, "conv_id bigint, path binary, shard int").repartitionById(shards, "shard")
        .sortWithinPartitions("path", "conv_id").select("path", "conv_id")
        .mapInArrow(sweep, f"shared int, parent_shared int, {NODE}"), "trie")
    top = skeleton_nodes(found, skeleton)
    names = spark.createDataFrame([(i, row[0]) for i, row in top.items()], "parent_shared int, above bigint")
    rest = found.where("shared IS NULL").join(F.broadcast(names), "parent_shared", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [f.name for f in found.schema][2:]
    return rest.select(columns).union(spark.createDataFrame(list(top.values()), NODE))


def skeleton_nodes(found: DataFrame, skeleton: Skeleton) -> dict[int, list]:
    """The node columns of every skeleton node, from the partial totals of all shards."""
    parts = found.where("shared IS NOT NULL AND n_convs IS NOT NULL").groupBy("shared").agg(
        F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    totals = {r[0]: list(r[1:]) for r in parts.collect()}

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ends = None, None
        for batch in batches:
            for own, ids in zip(batch.column("shared").to_pylist(), batch.column("ends_sha256").to_pylist()):
                if own != node:
                    if ends:
                        yield pa.RecordBatch.from_pydict({"shared": pa.array([node], pa.int32()), "sha": [ends.hexdigest()]})
                    node, ends = own, hashlib.sha256(ids.encode())
                else:
                    ends.update(b"," + ids.encode())
        if ends:
            yield pa.RecordBatch.from_pydict({"shared": pa.array([node], pa.int32()), "sha": [ends.hexdigest()]})

    ids = found.where("shared IS NOT NULL AND n_convs IS NULL").select("shared", "conv_id", "ends_sha256")
    ends = dict(ids.repartition("shared").sortWithinPartitions("shared", "conv_id").select("shared", "ends_sha256")
                .mapInArrow(hash_ids, "shared int, sha string").collect())
    # A node comes after its parent, so going back through them meets children first.
    for i in sorted(totals, reverse=True):
        _, n, _, leaves, saved = totals[i]
        totals[i][3:] = leaves or 1, saved + (n - 1) * skeleton.chars[i]
        if i:
            above = totals[skeleton.parent[i]]
            above[2] += 1
            above[3] += totals[i][3]
            above[4] += totals[i][4]
    none = hashlib.sha256().hexdigest()
    return {i: [t[0], skeleton.depth[i], totals[skeleton.parent[i]][0] if i else None, *t[1:], ends.get(i, none)]
            for i, t in totals.items()}
