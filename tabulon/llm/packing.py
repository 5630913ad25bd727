"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)

# Pieces packed together: enough to fill sequences to within a few tokens, little for a task.
GROUP_PIECES = 1024


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, its tokens, and attention."""
    return 256 + length + length * length / 32768


def best_fit(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of every length, and the size of every bin.

    Longest first, each piece goes where it leaves the least room. If it fits nowhere, a bin opens
    at the capacity that costs least per token it can still be filled with. At the end every bin
    shrinks to the smallest capacity that holds its contents.
    """
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has room for exactly r
    used: list[int] = []
    sizes: list[int] = []
    rest = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        if fitting := rooms >> n:
            free = n + (fitting & -fitting).bit_length() - 1
            b = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            free = min((c for c in capacities if c >= n), key=lambda c: (sequence_cost(c) / min(c, rest), c))
            b = len(used)
            used.append(0)
            sizes.append(free)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        rest -= n
        if free > n:
            room.setdefault(free - n, []).append(b)
            rooms |= 1 << (free - n)
    return bins, offsets, [min(c for c in capacities if c >= u) for u in used]


def pack(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Pack ``docs(doc_id, length)`` into sequences.

    Returns ``(doc_id, start, length, sequence_id, offset, sequence_length)``: tokens ``start`` to
    ``start + length`` of the document stand at ``offset`` of the sequence. Documents longer than the
    largest capacity are cut into pieces of it. Pieces are dealt by a hash of their row to groups of about
    ``GROUP_PIECES``, so an id that fills the table needs no task of its own, and each group is packed
    by itself. Documents of null or no length take no place and are not returned; repeated rows are
    packed each time. ``docs`` should be a stored table: its rows must keep their order when read again.
    """
    top = max(capacities)
    n = docs.agg(F.sum(F.ceil(F.col("length") / top))).first()[0] or 0
    groups = max(1, round(n / GROUP_PIECES))
    pieces = (
        docs.select("doc_id", "length", F.monotonically_increasing_id().alias("row")).where("length > 0")
        .select("row", "doc_id", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / top))).alias("k"))
        .select("row", "doc_id", (F.col("k") * top).alias("start"),
                F.least(F.col("length") - F.col("k") * top, F.lit(top)).alias("length"))
        .withColumn("pack", F.pmod(F.xxhash64("row", "start"), F.lit(groups))).drop("row")
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets, sizes = best_fit(table["length"].to_pylist(), capacities)
        group = table["pack"][0].as_py()
        return pa.table([table["doc_id"], table["start"], table["length"],
                         pa.array([f"{group}-{b}" for b in bins]), pa.array(offsets, pa.int64()),
                         pa.array([sizes[b] for b in bins], pa.int64())],
                        names=["doc_id", "start", "length", "sequence_id", "offset", "sequence_length"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("pack").applyInArrow(
        pack_group, f"doc_id {kind}, start bigint, length bigint, sequence_id string, offset bigint, "
                    "sequence_length bigint")
