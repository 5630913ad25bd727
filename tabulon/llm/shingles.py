"""Near-duplicate texts by an exact Jaccard join of their word shingles.

The texts and their shingles form a sparse 0/1 matrix; its product with itself counts shared
shingles. The product is never formed whole. Sizes bound it: two sets of similarity ``3/4`` must
share one of the first quarter of their elements in any common order, so only those columns are
joined, the rare ones first. Products are taken column by column in sorted blocks:

1. Texts with equal sets become one.
2. In every column each text is paired with the column's smallest id, which finds most groups at
   a cost that grows with the column, not with its square. Sets of these pairs are compared.
3. Pairs between groups that are still apart are formed for all columns, except where too few
   elements follow in either set to reach the threshold, and compared unless step 2 did so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.llm.words import utf8
from tabulon.session import materialize

WORDS = 5

# Counters in which shingles are counted roughly; they only settle which columns come first.
COUNTERS = 1 << 21
COUNTER_SHIFT = np.uint64(43)
PART = 1 << 16

# Bits that tell which texts a pass may skip. Bits shared by chance only cost time.
SLOTS = 1 << 25

MIX = np.uint64(0x9E3779B97F4A7C15)

# A quarter of all hashes lies below.
QUARTER = np.uint64(1 << 62)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Distinct shingles of texts as sorted 64-bit hashes; remembers the hashes of words."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        if len(self.known) > 1_000_000:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(WORDS, len(words))
        if not size:
            return h
        joined = np.full(len(words) - size + 1, size, np.uint64)
        for i in range(size):
            joined = _mixed(joined + h[i:len(words) - size + 1 + i])
        return np.unique(joined)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each text's set, and at the end the task's shingle counters."""
    shingles, counts = Shingler(), np.zeros(COUNTERS, np.int64)
    names = ["doc_id", "n", "f1", "f2", "part", "counts"]
    for batch in batches:
        sets = [shingles(x) for x in utf8(batch.column("text"))]
        if sets:
            counts += np.bincount(np.concatenate(sets) >> COUNTER_SHIFT, minlength=COUNTERS)
        rows = len(sets)
        with np.errstate(over="ignore"):
            sums = [np.array([s.sum(dtype=np.uint64) for s in x], np.uint64).view(np.int64)
                    for x in (sets, [_mixed(s) for s in sets])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
             pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names)
    parts = COUNTERS // PART
    whole = np.minimum(counts, 255).astype(np.uint8).reshape(parts, PART)
    yield pa.RecordBatch.from_arrays(
        [pa.nulls(parts, pa.int64())] * 4 + [pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in whole])], names)


def _add_counts(kind: type, out: type):
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(PART, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), kind)
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.astype(out).tobytes()])})

    return add


def _column_ranks(parts: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, in steps of half a power of two."""
    some = parts.withColumn("salt", F.pmod(F.xxhash64("counts"), F.lit(32))).groupBy("part", "salt").applyInArrow(
        _add_counts(np.uint8, np.int64), "part int, counts binary")
    rows = some.groupBy("part").applyInArrow(_add_counts(np.int64, np.int64), "part int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["part"])])
    return np.floor(2 * np.log2(counts + 1)).astype(np.uint8)


def _slot(name: str):
    return F.pmod(F.xxhash64(name), F.lit(SLOTS))


def _marked(ids: DataFrame, name: str) -> np.ndarray:
    """A bit for each slot that holds an id of ``ids``."""
    width = 1 << 15
    bits = np.zeros(SLOTS // 8, np.uint8)
    slots = ids.select(_slot(name).alias("slot"))
    for r in slots.groupBy(F.floor(F.col("slot") / width).alias("bucket")).agg(
            F.bitmap_construct_agg(F.col("slot") % width).alias("bits")).collect():
        bits[r["bucket"] * width // 8:(r["bucket"] + 1) * width // 8] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _per_text(docs: DataFrame, ids: DataFrame, name: str, schema: str, make) -> DataFrame:
    """``make(doc_id, shingles)`` for the texts whose slot is marked by ``ids``: columns of a batch."""
    bits = docs.sparkSession.sparkContext.broadcast(_marked(ids, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, marked = Shingler(), bits.value
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((marked[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1))
            if batch.num_rows:
                yield make(batch.column("doc_id").to_numpy(), [shingles(x) for x in utf8(batch.column("text"))])

    return docs.select("doc_id", "text", _slot("doc_id").alias("slot")).mapInArrow(run, schema)


def _columns(docs: DataFrame, ids: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``(shingle, doc_id, n, place)`` of the columns in which similar texts must meet; ``place`` counts the
    text's elements before this one."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        rank, first = shared.value, []
        for s in sets:
            order = (rank[s >> COUNTER_SHIFT].astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8))
            most = len(s) // 4 + 1
            first.append(np.sort(np.partition(order, most - 1)[:most]) if len(s) > 1 else order)
        sizes = np.array([len(s) for s in sets])
        times = np.array([len(x) for x in first])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(first).view(np.int64)), pa.array(np.repeat(ids, times)),
             pa.array(np.repeat(sizes, times), pa.int64()),
             pa.array(np.concatenate([np.arange(t) for t in times]), pa.int64())], ["shingle", "doc_id", "n", "place"])

    return _per_text(docs, ids, "doc_id", "shingle bigint, doc_id bigint, n bigint, place bigint", make)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted columns that hold at least two texts, with the column's first text as ``hub``."""
    held = None  # the last row: whether it stands alone shows in the next batch
    last = None
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("shingle", "doc_id", "n", "place")]
        if held:
            rows = [np.concatenate([h, x]) for h, x in zip(held, rows)]
        if len(rows[0]) < 2:
            held = rows if len(rows[0]) else None
            continue
        out, last = _mark_runs(rows, last, len(rows[0]) - 1)
        held = [x[-1:] for x in rows]
        yield out
    if held:
        yield _mark_runs(held, last, 1)[0]


def _mark_runs(rows: list[np.ndarray], last: tuple | None, upto: int) -> tuple[pa.RecordBatch, tuple]:
    """The first ``upto`` rows with their hubs, and the key and hub of the last of them; ``last`` is the same of the
    row before."""
    key, ids, n, place = rows
    same = np.concatenate([[last is not None and key[0] == last[0]], key[1:] == key[:-1]])
    start = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
    carried = same[0] & (start == 0)
    hubs = [np.where(carried, last[i] if last else 0, x[start]) for i, x in enumerate((ids, n, place), 1)]
    keep = (same | np.concatenate([same[1:], [False]]))[:upto]
    out = pa.RecordBatch.from_arrays(
        [pa.array(x[:upto][keep]) for x in (*rows, *hubs)], ["shingle", "doc_id", "n", "place", "hub", "hub_n", "hub_place"])
    return out, (key[upto - 1], *(x[upto - 1] for x in hubs))


def _in_reach(docs: DataFrame, pairs: DataFrame, quarter: bool) -> DataFrame:
    """The rows of ``pairs(a, b)`` that reach the threshold by their whole sets, or can still reach it by a
    ``quarter`` of them."""
    # Six bytes tell the shingles of two texts apart. Three suffice to rule pairs out, as hashes that are equal
    # by chance only let a pair through.
    width, drop = (3, np.uint64(38)) if quarter else (6, np.uint64(16))

    def pack(s: np.ndarray) -> bytes:
        some = s[:np.searchsorted(s, QUARTER)] if quarter else s
        return np.ascontiguousarray((some >> drop).view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()

    def unpack(x: bytes) -> np.ndarray:
        wide = np.zeros((len(x) // width, 8), np.uint8)
        wide[:, :width] = np.frombuffer(x, np.uint8).reshape(-1, width)
        return wide.view(np.uint64).ravel()

    def make(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([len(s) for s in sets], pa.int64()), pa.array([pack(s) for s in sets], pa.binary())],
            ["doc_id", "n", "part"])

    sets = materialize(_per_text(docs, pairs.select("a").union(pairs.select("b")), "a", "doc_id bigint, n bigint, part binary", make),
                       "shingle-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n", "m", "x", "y"))):
                both = np.sort(np.concatenate([unpack(x), unpack(y)]))
                shared = int((both[1:] == both[:-1]).sum())
                # What is not compared yet may all be shared.
                left = min(n - len(x) // width, m - len(y) // width)
                # The same as 100 * shared >= 75 * union.
                keep.append(7 * (shared + left) >= 3 * (n + m))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), "n", F.col("part").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("part").alias("y")), "b")
            .select("a", "b", "n", "m", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def _compare(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose whole sets are similar.

    About a quarter of each set, the elements with the smallest hashes, is compared first. Whole sets are made
    and sent only for pairs that reach the threshold if they share all of the smaller rest.
    """
    return _in_reach(docs, materialize(_in_reach(docs, pairs, True), "close-pairs"), False)


def _cross_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each sorted column whose groups differ and that can still reach the threshold."""
    rest = None

    def out(table):
        key, ids, n, place, group = table
        ends = np.concatenate([np.nonzero(key[1:] != key[:-1])[0] + 1, [len(key)]])
        found = []
        # Row i meets the later rows of its column, at distance 1, 2, ...
        end = ends[np.searchsorted(ends, np.arange(len(key)), side="right")]
        i, step = np.arange(len(key)), 1
        while len(i := i[i + step < end[i]]):
            j = i + step
            # So many elements both must share; the first of them has as many behind it in either set.
            least = (3 * (n[i] + n[j]) + 6) // 7
            near = (group[i] != group[j]) & (place[i] <= n[i] - least) & (place[j] <= n[j] - least)
            found.append((i[near], j[near]))
            step += 1
            if sum(len(x) for x, _ in found) > 1_000_000:
                yield batch_of(found, ids)
                found = []
        if found:
            yield batch_of(found, ids)

    def batch_of(found, ids):
        i, j = (np.concatenate(x) for x in zip(*found))
        i, j = np.where(ids[i] > ids[j], i, j), np.where(ids[i] > ids[j], j, i)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[i], ids[j])], ["a", "b"])

    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("shingle", "doc_id", "n", "place", "group")]
        if rest:
            rows = [np.concatenate([r, x]) for r, x in zip(rest, rows)]
        if not len(rows[0]):
            continue
        whole = int(np.searchsorted(rows[0], rows[0][-1]))
        rest = [x[whole:] for x in rows]
        if whole:
            yield from out([x[:whole] for x in rows])
    if rest:
        yield from out(rest)


def _grouped(ids: DataFrame, links: DataFrame) -> DataFrame:
    group = components(links).withColumnRenamed("id", "doc_id")
    return ids.join(group, "doc_id", "left").withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id")


def link_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs(doc_id bigint, text)``.

    A text's set holds its distinct runs of five words, A-Z lower-cased, or all its words if it has fewer.
    Two texts link when they share at least 75 % of their joint shingles; ``component_id`` is the
    smallest id reachable over links. A null, empty or blank text has no shingles and links with
    nothing, and neither does a row without id, whose component is null. Rows with one id and one
    text are one text.
    """
    found = materialize(docs.select("doc_id", "text").mapInArrow(
        _summaries, "doc_id bigint, n bigint, f1 bigint, f2 bigint, part int, counts binary"), "shingle-summaries")
    sizes = found.where("part IS NULL").select("doc_id", "n", "f1", "f2")
    ranks = _column_ranks(found.where("part IS NOT NULL").select("part", "counts"))
    same = ["n", "f1", "f2"]
    first = materialize(sizes.where("n > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("doc_id")),
                        "distinct-texts")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    columns = materialize(
        _columns(docs, first, ranks).repartition("shingle").sortWithinPartitions("shingle", "doc_id")
        .mapInArrow(_runs, "shingle bigint, doc_id bigint, n bigint, place bigint, hub bigint, hub_n bigint, hub_place bigint"),
        "shared-shingles")
    # If this is the first element that both share, all others that they need follow it in either set.
    near = F.expr("7 * (n - place) >= 3 * (n + hub_n) AND 7 * (hub_n - hub_place) >= 3 * (n + hub_n)")
    tried = materialize(columns.where(near).where("doc_id != hub").select(
        F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), "shingle-pairs")
    links = materialize(_compare(docs, tried), "shingle-links")

    apart = _grouped(columns.select("shingle", "doc_id", "n", "place"), links)
    pairs = (apart.repartition("shingle").sortWithinPartitions("shingle")
             .mapInArrow(_cross_pairs, "a bigint, b bigint").distinct().join(tried, ["a", "b"], "left_anti"))
    links = links.union(_compare(docs, materialize(pairs, "shingle-pairs")))
    whole = _grouped(first, links)
    linked = sizes.where("n > 0 AND doc_id IS NOT NULL").join(whole.select(*same, "group"), same)
    alone = sizes.where("n = 0 OR doc_id IS NULL").withColumn("group", F.col("doc_id"))
    return linked.select("doc_id", "n", "group").union(alone.select("doc_id", "n", "group")).toDF(
        "doc_id", "n_shingles", "component_id")
