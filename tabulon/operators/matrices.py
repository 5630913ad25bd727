"""Operators on many small integer matrices stored as ``(matrix_id, row_id, v ARRAY)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.joins import salted_equi_join

M, R, V = "matrix_id", "row_id", "v"

# Combinations that one row stands for until they are written out.
COMBINATIONS_PER_ROW = 10_000

# Values of all pattern sets together that are compared with every matrix row directly.
SMALL_PATTERNS = 100_000


def rows_not_all_equal(df: DataFrame) -> DataFrame:
    """Rows holding at least two distinct values; a narrow filter, no shuffle."""
    return df.filter(F.size(F.array_distinct(V)) > 1)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per matrix and distinct ``v`` (compared element by element), keeping the
    smallest row_id."""
    return df.groupBy(M, V).agg(F.min(R).alias(R)).select(M, R, V)


def diagonal_entries(df: DataFrame) -> DataFrame:
    """``d`` = element ``row_id`` (0-based) of each row long enough to have one."""
    d = F.get(F.col(V), F.col(R).cast("int"))
    return df.filter(F.col(R) < F.size(V)).select(M, R, d.alias("d"), (d != 0).alias("nonzero"))


def diagonal_product(df: DataFrame) -> DataFrame:
    """Per matrix, the product of its non-zero diagonal entries as a double; 1.0 when none.

    One aggregate over the rows; each row contributes its diagonal entry or nothing.
    """
    d = F.get(F.col(V), F.col(R).cast("int"))
    factor = F.when((F.col(R) < F.size(V)) & (d != 0), d.cast("double"))
    return df.groupBy(M).agg(F.coalesce(F.product(factor), F.lit(1.0)).alias("product"))


def cartesian_product(patterns: DataFrame, key: str = "pattern_set", block: int = COMBINATIONS_PER_ROW) -> DataFrame:
    """Every choice of one element from each row of each pattern, rows in row_id order.

    The combinations of a set are numbered, and a number's digits, in a base of its own for each row, name the
    elements. Any task can so write any range of numbers: ranges of ``block`` are dealt over all tasks, however
    few or many elements a set's rows have. Equal elements give equal combinations, all kept; a set with an
    empty row yields nothing. A set may have up to 2^63 - 1 combinations.
    """
    one = F.lit(1).cast("bigint")
    rows = F.transform(F.sort_array(F.collect_list(F.struct(R, V))), lambda s: s[V])
    count = F.aggregate("_rows", one, lambda n, r: n * F.size(r))
    # How many combinations of the later rows follow one element of each row.
    steps = F.transform("_rows", lambda _, i: F.aggregate(F.slice("_rows", i + 2, F.size("_rows")), one, lambda n, r: n * F.size(r)))
    ranges = (
        patterns.groupBy(key).agg(rows.alias("_rows")).withColumn("_n", count).where("_n > 0")
        .select(key, "_rows", "_n", steps.alias("_steps"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1, F.lit(block).cast("bigint"))).alias("_from"))
        .repartition(patterns.sparkSession.sparkContext.defaultParallelism)
    )
    number = F.explode(F.sequence("_from", F.least(F.col("_from") + block, F.col("_n")) - 1))
    digits = F.expr("transform(_rows, (r, i) -> get(r, cast((_number div _steps[i]) % size(r) AS int)))")
    return ranges.select(key, "_rows", "_steps", number.alias("_number")).select(key, digits.alias("combo"))


def rows_matching_all(rows: DataFrame, patterns: DataFrame, key: str = "pattern_set",
                      salts: int = 64, small: int = SMALL_PATTERNS) -> DataFrame:
    """(pattern key, matrix_id, row_id) for matrix rows sharing at least one value with every
    row of the pattern set.

    Pattern sets of at most ``small`` values together are laid beside every matrix row as one
    broadcast value, and the matrix rows stay where they are. Larger ones are joined on their values:
    both sides as distinct (row, value) pairs, each value spread over ``salts`` tasks, and a matrix
    row matches a set when it meets all of the set's rows.
    """
    if (patterns.agg(F.sum(F.size(V) + 1)).first()[0] or 0) <= small:
        sets = patterns.groupBy(key).agg(F.collect_list(V).alias("_rows"))
        return rows.join(F.broadcast(sets), F.forall("_rows", lambda r: F.arrays_overlap(F.col(V), r))).select(key, M, R)
    a = rows.select(M, R, F.explode(F.array_distinct(V)).alias("_val"))
    b = patterns.select(key, F.col(R).alias("_prow"), F.explode(F.array_distinct(V)).alias("_val"))
    need = patterns.groupBy(key).agg(F.countDistinct(R).alias("_need"))
    met = salted_equi_join(a, b, ["_val"], salts, salt_of=[M, R]).groupBy(key, M, R).agg(
        F.countDistinct("_prow").alias("_met"))
    return met.join(need, key).filter(F.col("_met") == F.col("_need")).select(key, M, R)
