"""Order-dependent operators on many numeric series stored as ``(series_id, pos, x)`` rows.

An element's neighbour is the element with the next lower ``pos`` in its series; gaps in
``pos`` do not matter. A window per series would send a long series (one series may hold a
third of all rows) to one task, so the operators here cut every series into blocks of
``block_size`` consecutive positions:

1. rows are hash-partitioned once on ``(series_id, block)``, over more tasks the more rows
   there are; de-duplication, the windows inside a block and the per-block summaries all
   reuse that partitioning;
2. what crosses block edges (the last value of the previous block, runs that touch an edge)
   is a small table with a row or two per block, read with a window per series over blocks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.joins import checked_broadcast

KEY, POS, X = "series_id", "pos", "x"
BLOCK = "_block"

# Positions per block. A block holds at most this many elements, so each window is bounded
# whatever the length of the series.
DEFAULT_BLOCK = 1 << 16

# Elements per task, about. Rows compress so well that tasks cut by shuffled bytes hold millions.
ROWS_PER_TASK = 500_000


def task_count(df: DataFrame) -> int:
    """Tasks for the rows of ``df``: as many as the session's shuffles have, more for a large table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def blocked(df: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct elements, hash-partitioned on ``(series_id, block)``.

    Rows equal in (series_id, pos) are copies, so de-duplication keeps one per position; it
    runs on the block partitioning and adds no shuffle of its own.
    """
    # Exact integer division; never NULL, so joins on the block add no inferred filter and
    # every branch of a plan reads the same exchange.
    block = F.coalesce(F.expr(f"{POS} div {int(block_size)}"), F.lit(0).cast("bigint"))
    with_block = df.withColumn(BLOCK, block)
    return with_block.repartition(task_count(df), KEY, BLOCK).dropDuplicates([KEY, BLOCK, POS])


def _in_block() -> Window:
    return Window.partitionBy(KEY, BLOCK).orderBy(POS)


def negate_between(df: DataFrame, lo: int = 3, hi: int = 8) -> DataFrame:
    """x becomes -x when lo <= x <= hi; other values and NULL stay."""
    distinct = blocked(df)
    x = F.col(X)
    return distinct.select(KEY, POS, F.when(x.between(lo, hi), -x).otherwise(x).alias(X))


def zero_first_max(df: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Set the first (lowest pos) occurrence of each series' maximum to 0.

    The arg-max is one aggregate per series (partial results merge map-side), joined back on
    the block that holds it, so the elements are shuffled once.
    """
    distinct = blocked(df, block_size)
    first_max = distinct.filter(F.col(X).isNotNull()).groupBy(KEY).agg(
        F.max_by(F.struct(BLOCK, POS), F.struct(F.col(X), -F.col(POS))).alias("_at")).select(
        KEY, F.col(f"_at.{BLOCK}").alias(BLOCK), F.col(f"_at.{POS}").alias("_at"))
    return distinct.join(first_max, [KEY, BLOCK], "left").select(
        KEY, POS, F.when(F.col(POS) == F.col("_at"), F.lit(0).cast("bigint")).otherwise(F.col(X)).alias(X))


def max_after_zero(df: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Per series, the largest x whose predecessor is 0; NULL when no element follows a zero.

    Each block gives its own largest such x and its first and last value; a zero that ends a
    block counts for the first value of the series' next block.
    """
    previous = F.lag(X).over(_in_block())
    blocks = (
        blocked(df.filter(F.col(X).isNotNull()), block_size)
        .withColumn("_after", F.when(previous == 0, F.col(X)))
        .groupBy(KEY, BLOCK)
        .agg(F.max("_after").alias("_after"), F.min_by(X, POS).alias("_first"), F.max_by(X, POS).alias("_last"))
    )
    carry = F.lag("_last").over(Window.partitionBy(KEY).orderBy(BLOCK))
    return blocks.withColumn("_at_edge", F.when(carry == 0, F.col("_first"))).groupBy(KEY).agg(
        F.max(F.greatest("_after", "_at_edge")).alias("max_after_zero"))


def run_length_encode(df: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of equal consecutive values: (series_id, start_pos, end_pos, x, run_length).

    Runs are found inside each block from the elements that begin one. Only a block's first and
    last run can go on in a neighbouring block; these few are joined up over the series.
    """
    w = _in_block()
    block = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    elements = blocked(df.filter(F.col(X).isNotNull()), block_size).select(
        KEY, BLOCK, POS, X, F.lag(POS).over(w).alias("_prev_pos"), F.lag(X).over(w).alias("_prev_x"),
        F.row_number().over(w).alias("_row"), F.last(POS).over(block).alias("_last_pos"),
        F.count(F.lit(1)).over(block).alias("_size"))
    begins = elements.filter(F.col("_prev_pos").isNull() | (F.col("_prev_x") != F.col(X)))
    next_row = F.lead("_row").over(w)
    runs = begins.select(
        KEY, BLOCK, F.col(POS).alias("start_pos"),
        F.when(next_row.isNull(), F.col("_last_pos")).otherwise(F.lead("_prev_pos").over(w)).alias("end_pos"), X,
        (F.coalesce(next_row, F.col("_size") + 1) - F.col("_row")).alias("run_length"),
        (next_row.isNull() | F.lag("_row").over(w).isNull()).alias("_edge"))
    columns = [KEY, "start_pos", "end_pos", X, "run_length"]
    along = Window.partitionBy(KEY).orderBy(BLOCK, "start_pos")
    goes_on = (F.lag(BLOCK).over(along) != F.col(BLOCK)) & (F.lag(X).over(along) == F.col(X))
    joined = (
        runs.filter("_edge").withColumn("_new", F.when(goes_on, 0).otherwise(1))
        .withColumn("_run", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(KEY, "_run")
        .agg(F.min("start_pos").alias("start_pos"), F.max("end_pos").alias("end_pos"), F.min(X).alias(X),
             F.sum("run_length").alias("run_length"))
    )
    return runs.filter("NOT _edge").select(*columns).unionByName(joined.select(*columns))


def sort_positions(df: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each non-NULL element with ``new_pos``: its 0-based place when its series is sorted by
    (x, pos).

    Rows are range-partitioned on (series_id, x, pos), so a long series spreads over several
    ranges; inside a range the sorted row number comes from ``monotonically_increasing_id``
    (consecutive within a partition). A table with one row per (range, series) gives each
    range the count of the series' elements in earlier ranges.
    """
    present = df.filter(F.col(X).isNotNull())
    n = ranges or task_count(present)
    ordered = (
        present.repartitionByRange(n, KEY, X, POS)
        .dropDuplicates([KEY, X, POS])
        .sortWithinPartitions(KEY, X, POS)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("bigint"), 33))
        # Persisted so that the per-range counts and the rows read one materialization and
        # agree on range numbers and local positions.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    per_range = ordered.groupBy("_range", KEY).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range", KEY, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per (range, series): broadcast when its checked size allows, so the rows stay put.
    return ordered.join(checked_broadcast(offsets), ["_range", KEY]).select(
        KEY, (F.col("_local") - F.col("_first") + F.col("_offset")).alias("new_pos"), X, POS)


def _fingerprint_terms(x: Column, c: Column) -> list[Column]:
    """Four 32-bit halves of two 64-bit hashes of (value, count); summing them over a series'
    distinct values gives an order-free fingerprint that fits a BIGINT without overflow."""
    terms = []
    for seed in (17, 1_000_003):
        h = F.xxhash64(x, c, F.lit(seed))
        terms += [h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)]
    return terms


def multiset_classes(df: DataFrame) -> DataFrame:
    """Per series, the smallest series_id holding the same values with the same frequencies.

    Series are grouped by a 128-bit fingerprint of their (value, count) histogram; each series
    is then compared exactly with the representative of its group, histogram row by row. A
    fingerprint collision fails the query instead of returning a wrong class.
    """
    present = blocked(df.filter(F.col(X).isNotNull()))
    hist = present.groupBy(KEY, X).agg(F.count(F.lit(1)).alias("c"))
    terms = _fingerprint_terms(F.col(X), F.col("c"))
    prints = hist.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("c").alias("_size"),
        *[F.sum(t).alias(f"_h{i}") for i, t in enumerate(terms)])
    fp_cols = ["_distinct", "_size"] + [f"_h{i}" for i in range(len(terms))]
    reps = prints.groupBy(*fp_cols).agg(F.min(KEY).alias("same_as"))
    assigned = prints.join(reps, fp_cols).select(KEY, "same_as", "_distinct")
    rep_hist = hist.select(F.col(KEY).alias("same_as"), X, F.col("c").alias("_rc"))
    matched = (
        hist.join(assigned.select(KEY, "same_as"), KEY)
        .join(rep_hist, ["same_as", X], "left")
        .groupBy(KEY).agg(F.sum(F.when(F.col("c") == F.col("_rc"), 1).otherwise(0)).alias("_agree"))
    )
    checked = assigned.join(matched, KEY)
    return checked.select(
        KEY,
        F.when(F.col("_agree") == F.col("_distinct"), F.col("same_as"))
        .otherwise(F.raise_error(F.lit("multiset fingerprint collision")).cast("bigint")).alias("same_as"),
    )


def multiset_equal(x: DataFrame, y: DataFrame, col: str = X) -> DataFrame:
    """One row, ``equal``: whether both columns hold the same values with the same counts.

    Rows of ``x`` weigh +1 and rows of ``y`` -1; the vectors are equal as multisets exactly
    when every value's weights sum to zero.
    """
    weighted = x.select(F.col(col).alias("_v"), F.lit(1).alias("_w")).unionByName(
        y.select(F.col(col).alias("_v"), F.lit(-1).alias("_w")))
    sums = weighted.groupBy("_v").agg(F.sum("_w").alias("_s"))
    return sums.agg(F.coalesce(F.bool_and(F.col("_s") == 0), F.lit(True)).alias("equal"))
