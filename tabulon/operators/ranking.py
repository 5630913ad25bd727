"""Ranks and top-k without moving a whole table into one task.

A window with no PARTITION BY sends every row to one task. ``dense_positions`` instead
range-partitions the rows on the order keys, counts each range, turns the (few) range counts
into offsets, and numbers rows inside each range: the classic distributed ``zipWithIndex``,
written with DataFrame operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_range_id"


def tag_ranges(df: DataFrame, order: Sequence[Column], ranges: int) -> DataFrame:
    """Range-partition ``df`` on ``order`` and record each row's range number.

    The tagged rows are persisted: every later branch (range counts, offsets, the rows
    themselves) then reads one materialization, so all branches agree on which range a row
    is in. Two independent range exchanges could sample different bounds.
    """
    tagged = df.repartitionByRange(ranges, *order).withColumn(_RANGE, F.spark_partition_id())
    return tagged.persist(StorageLevel.MEMORY_AND_DISK)


def prefix_offsets(sizes: DataFrame, key: str, size: str, name: str = "_offset") -> DataFrame:
    """``(key, name)``: for each row of a small table, the sum of ``size`` over rows with a
    smaller ``key``.

    The table has one row per range or file (bounded by the partition count), so it is
    gathered into one sorted array and summed there, without a window over a single partition.
    """
    entries = sizes.agg(F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), F.col(size).alias("s"))))
                        .alias("_a"))
    before = F.transform(
        "_a", lambda e, i: F.struct(
            e["k"].alias(key),
            F.aggregate(F.slice("_a", 1, i), F.lit(0).cast("bigint"), lambda acc, y: acc + y["s"]).alias(name)))
    return entries.select(F.inline(before))


def dense_positions(df: DataFrame, order: Sequence[Column], name: str = "rank",
                    start: int = 1, ranges: int | None = None) -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (ties must already be broken).

    ``order`` must be a total order on the rows (add a unique key as the last term). Rows are
    range-partitioned and sorted inside each range; ``monotonically_increasing_id`` is then
    consecutive within a partition and gives the place inside the range with no further
    shuffle, and the sizes of earlier ranges give the offset.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col(_RANGE).cast("bigint"), 33))
        # Persisted so that the range sizes and the rows read one materialization.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = ranged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_size"))
    offsets = prefix_offsets(sizes, _RANGE, "_size")
    # ``offsets`` has one row per range: a table bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), _RANGE)
        .withColumn(name, F.col("_local") + F.col("_offset") + start)
        .drop(_RANGE, "_offset", "_local")
    )


def top_k(df: DataFrame, sort_key: Column, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``sort_key`` (a struct compared field by field, ascending;
    negate a numeric field to order it descending), with 1-based ``name``.

    Planned as TakeOrderedAndProject (each task keeps its own best ``k``); the at most ``k``
    survivors are then numbered by sorting them as one array.
    """
    head = df.withColumn("_key", sort_key).orderBy("_key").limit(k)
    gathered = head.agg(F.sort_array(F.collect_list(F.struct(F.col("_key"), F.struct(*df.columns).alias("_row"))))
                        .alias("_top"))
    ranked = gathered.select(F.posexplode("_top").alias("_i", "_e"))
    return ranked.select("_e._row.*", (F.col("_i") + 1).cast("int").alias(name))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before the shuffle, so
    each map task forwards at most ``k`` rows per group: a hot group is cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int"))


def running_total(df: DataFrame, order: Sequence[Column], weight: str, name: str = "cum",
                  ranges: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows up to and including this one in ``order``
    (a total order), computed per range partition plus the totals of earlier ranges."""
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = tag_ranges(df, order, n)
    sizes = ranged.groupBy(_RANGE).agg(F.sum(weight).cast("bigint").alias("_size"))
    offsets = prefix_offsets(sizes, _RANGE, "_size")
    within = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), _RANGE)
        .withColumn(name, F.sum(weight).over(within) + F.col("_offset"))
        .drop(_RANGE, "_offset")
    )
