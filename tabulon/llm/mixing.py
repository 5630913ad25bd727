"""Mixing sources to target weights.

The mix is a line of slots, each a block of equally many words. Slot ``k`` goes to the source
under the ``k``-th point of a golden-ratio sequence laid over the sources' cumulative shares, so
every stretch of the mix holds the sources close to their weights. A source's ``r``-th slot takes
the ``r``-th block of its shuffled documents, which are read again from the start once they run
out. All of it is joins and partial sums; no source has to fit in a task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.joins import checked_broadcast
from tabulon.operators.ranking import dense_positions, running_total
from tabulon.session import materialize

# The golden ratio's fraction in units of 2**-31: k * STEP mod 2**31 stays exact in a bigint.
UNIT, STEP = 1 << 31, 1327217885

# Slots ranked within one window, and cells in which slots look for their source.
SLOT_CHUNK, CELLS = 1 << 14, 1 << 10


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target``.

    Sources in code point order, null last, take the ``weights`` in turn and divide ``share``
    times all words by them. No target exceeds ``most`` times its source: the surplus goes to the
    others by weight, until none is above. An empty source gets 0.
    """
    ranked = dense_positions(sizes, [F.col("source").asc_nulls_last()], "rank", start=0)
    table = F.array(*[F.lit(float(w)) for w in weights])
    rows = materialize(ranked.withColumn("weight", F.get(table, (F.col("rank") % len(weights)).cast("int"))),
                       "source-sizes")
    total, all_weights = rows.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (share * (total or 0) / all_weights if all_weights else 0.0), -1
    while True:
        # Sources that reach their limit keep it; the rest share what is left by weight.
        at_limit = F.col("source_size") * most <= F.col("weight") * F.lit(level)
        count, taken, left = rows.agg(
            F.count(F.when(at_limit, 1)), F.sum(F.when(at_limit, F.col("source_size") * most)),
            F.sum(F.when(~at_limit, F.col("weight")))).first()
        if count == full or not left:
            break
        full, level = count, (share * total - (taken or 0.0)) / left
    return rows.withColumn("target", F.least(F.col("source_size") * F.lit(float(most)),
                                             F.col("weight") * F.lit(level))).drop("rank")


def slot_order(targets: DataFrame, block: int) -> DataFrame:
    """``(source_no, block_no, slot)``: the place in the mix of each block that a source gives.

    ``targets`` has ``source_no`` and ``blocks``. The few blocks that the sequence leaves over,
    as its points fall evenly but not exactly, come last.
    """
    n = targets.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    shares = (
        running_total(targets.where("blocks > 0"), [F.col("source_no")], "blocks", "upto")
        .withColumn("lo", (F.col("upto") - F.col("blocks")) * UNIT / max(n, 1))
        .withColumn("hi", F.col("upto") * UNIT / max(n, 1))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("lo") * CELLS / UNIT),
                                                 F.least(F.floor(F.col("hi") * CELLS / UNIT), F.lit(CELLS - 1)))))
    )
    spark = targets.sparkSession
    point = (F.col("id") % UNIT) * STEP % UNIT
    slots = (
        spark.range(n).select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.floor(F.col("point") * CELLS / UNIT))
        .join(shares.select("source_no", "lo", "hi", "cell"), "cell").where("point >= lo AND point < hi")
        .select("source_no", "slot", F.floor(F.col("slot") / SLOT_CHUNK).alias("chunk"))
    )
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slots.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    within = Window.partitionBy("source_no", "chunk").orderBy("slot")
    return (slots.withColumn("i", F.row_number().over(within) - 1).join(starts, ["source_no", "chunk"])
            .select("source_no", (F.col("start") + F.col("i")).alias("block_no"), "slot"))


def mix_sources(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, block: int = 256) -> tuple[DataFrame, DataFrame]:
    """The mix of documents ``sizes(row, source, size)`` and each source's target.

    ``row`` is a unique key and ``size`` a number of words. Returns ``mix(slot, row, pass, start,
    words)``: which words of which document stand in which slot, ``start`` counted in the document
    and ``pass`` in readings of the source; and ``targets(source, source_size, weight, target)``.
    A source gives exactly its rounded target. Documents of size 0 are in no slot; a null source
    is a source of its own. An empty table gives an empty mix.
    """
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    quota = F.floor("target")
    targets = materialize(
        targets.withColumn("quota", quota).withColumn("blocks", F.ceil(quota / block))
        .withColumn("source_no", F.xxhash64("source", F.col("source").isNull())), "source-targets")
    line = materialize(
        running_total(sizes.where("size > 0").withColumn("mixed", F.xxhash64("row")),
                      [F.col("source").asc_nulls_last(), F.col("mixed"), F.col("row")], "size", "upto")
        .withColumn("source_no", F.xxhash64("source", F.col("source").isNull())), "mix-line")
    first = line.groupBy("source_no").agg(F.min(F.col("upto") - F.col("size")).alias("first"))
    own = targets.join(first, "source_no").select("source_no", "source_size", "quota", "first")
    passes = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("pass")
    lo = F.col("upto") - F.col("size") - F.col("first") + F.col("pass") * F.col("source_size")
    pieces = (
        line.select("row", "size", "upto", "source_no", passes).join(checked_broadcast(own), "source_no")
        .withColumn("lo", lo).withColumn("hi", F.least(F.col("lo") + F.col("size"), "quota")).where("hi > lo")
        .withColumn("block_no", F.explode(F.sequence(F.floor(F.col("lo") / block),
                                                     F.floor((F.col("hi") - 1) / block))))
        .withColumn("from", F.greatest("lo", F.col("block_no") * block))
        .select("source_no", "block_no", "row", "pass", (F.col("from") - F.col("lo")).alias("start"),
                (F.least("hi", (F.col("block_no") + 1) * block) - F.col("from")).alias("words"))
    )
    slots = slot_order(targets.select("source_no", "blocks"), block)
    last = F.lit(1 << 62) + F.pmod(F.xxhash64("source_no", "block_no"), F.lit(1 << 40))
    mix = (pieces.join(slots, ["source_no", "block_no"], "left")
           .select(F.coalesce("slot", last).alias("slot"), "row", "pass", "start", "words"))
    return mix, targets.select("source", "source_size", "weight", "target")
