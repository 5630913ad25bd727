"""Grouped profiling of a table: frequencies, shares, statistics, pivots and group filters.

Every operator is a declarative aggregate, so Spark combines partial results map-side before
the shuffle: a group that holds a third of all rows still ships one partial row per task.
NULL keys are left out of group outputs, as pandas ``groupby`` and ``value_counts`` do, while
a NULL value in a comparison counts as a failed comparison and stays in denominators.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.labels import flag
from tabulon.operators.joins import checked_broadcast


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def frequency(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct non-NULL key: ``(*keys, n)``."""
    return _non_null(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share(df: DataFrame, condition: Column, name: str = "share") -> DataFrame:
    """Fraction of all rows meeting ``condition``; NULL outcomes count as not meeting it."""
    return df.agg(F.avg(flag(condition)).cast("double").alias(name))


def indicator_stats(df: DataFrame, key: str) -> DataFrame:
    """For each distinct non-NULL value c of ``key``: mean and sample deviation of the 0/1
    indicator ``key == c`` over all rows (NULL keys give 0)."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = frequency(df, [key], "_k")
    k = F.col("_k").cast("double")
    n = total.cast("double")
    # One row has no deviation.
    deviation = F.when(n > 1, F.sqrt(F.greatest(k * (n - k) / (n * (n - 1)), F.lit(0.0))))
    return counts.select(
        key,
        (k / n).alias("mean"),
        deviation.alias("std"),
    )


def describe(df: DataFrame, keys: Sequence[str], value: str,
             quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quantiles and max of ``value``.

    ``percentile`` keeps one counter per distinct value, so memory follows the number of
    distinct values (ages: under a hundred), not the number of rows.
    """
    v = F.col(value)
    q = F.percentile(v, F.array(*[F.lit(x) for x in quantiles]))
    out = _non_null(df, keys).groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    cols = [F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)]
    return out.select(*keys, "count", "mean", "std", "min", *cols, "max")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     quantiles: Sequence[float], rank_error: float) -> DataFrame:
    """``(*keys, n, quantiles)``: for each group and each ``q`` an input value whose 0-based rank lies within
    ``rank_error * n`` of ``q * (n - 1)``, or within half a rank where that is more.

    One pass in bounded memory: a sketch is asked once for ``4 / rank_error`` evenly spaced quantiles, and of
    these the one nearest to each wanted rank is taken, the same rule for groups of every size.
    """
    steps = math.ceil(4 / rank_error)
    grid = F.percentile_approx(value, [i / steps for i in range(steps + 1)], math.ceil(10 / rank_error))
    found = _non_null(df, [*keys, value]).groupBy(*keys).agg(F.count(value).alias("n"), grid.alias("_grid"))
    n = F.col("n")
    picks = [F.get("_grid", F.round((F.round(F.lit(q) * (n - 1)) + 0.5) * steps / n).cast("int")) for q in quantiles]
    return found.select(*keys, "n", F.when(n > 0, F.array(*picks)).alias("quantiles"))


def shares_within(df: DataFrame, outer: str, inner: str, name: str = "proportion") -> DataFrame:
    """Share of each ``inner`` value within its ``outer`` group; sums to 1 per ``outer``.

    The window runs over the aggregated (outer, inner) counts, not over the input rows.
    """
    counts = frequency(df, [outer, inner], "_n")
    w = Window.partitionBy(outer)
    return counts.select(outer, inner, (F.col("_n") / F.sum("_n").over(w)).cast("double").alias(name))


def top_rate(df: DataFrame, key: str, condition: Column, name: str = "rate") -> DataFrame:
    """The ``key`` value with the highest share of rows meeting ``condition``; ties go to
    the smallest key. NULL outcomes count as not meeting it."""
    rates = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.avg(flag(condition)).alias(name))
    return rates.orderBy(F.desc(name), F.asc(key)).limit(1)


def group_filter(df: DataFrame, key: str, keep: Column) -> DataFrame:
    """Every row of the groups of ``key`` for which the aggregate predicate ``keep`` is true.

    The passing groups are found with one aggregate and joined back with a left-semi join;
    the list of groups is broadcast only after its size is checked.
    """
    groups = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(keep, F.lit(False)).alias("_keep"))
    passing = checked_broadcast(groups.filter("_keep").select(key))
    return df.join(passing, key, "left_semi").select(*df.columns)


def pivot_mean(df: DataFrame, key: str, pivot_col: str, values: Sequence[str], measure: str,
               names: Sequence[str]) -> DataFrame:
    """Mean of ``measure`` per ``key`` with one column per listed ``pivot_col`` value."""
    out = df.filter(F.col(key).isNotNull()).groupBy(key).pivot(pivot_col, list(values)).agg(
        F.avg(measure))
    return out.select(key, *[F.col(f"`{v}`").cast("double").alias(nm) for v, nm in zip(values, names)])
