"""Exact and approximate distribution statistics of one numeric column.

Exact percentiles follow the linear rule: with n sorted values at 0-based ranks, percentile p
lies at rank p/100 * (n - 1), interpolated between the two neighbouring ranks. They are
computed without gathering the values: a histogram of distinct values is ranked by range
partitions, the (at most 2 per percentile) wanted ranks are looked up against its cumulative
counts, and the two neighbours are interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.labels import flag
from tabulon.operators.profiling import approx_quantiles
from tabulon.operators.ranking import running_total

PERCENTS = list(range(1, 101))


def histogram(values: DataFrame, col: str = "x") -> DataFrame:
    """Distinct non-NULL values with their counts, ``(x, c)``; partial counts merge map-side."""
    return values.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("x")).agg(
        F.count(F.lit(1)).alias("c"))


def exact_percentiles(values: DataFrame, col: str = "x", percents: Sequence[int] = PERCENTS) -> DataFrame:
    """``(p INT, value DOUBLE)`` for each whole percent ``p`` in ``percents``; no rows when
    there are no values."""
    hist = histogram(values, col)
    cum = running_total(hist, [F.col("x")], "c", "_end").withColumn("_start", F.col("_end") - F.col("c"))
    n = hist.select(F.sum("c")).scalar()
    spark = values.sparkSession
    # The wanted ranks: two per percent, a table of at most 2 * len(percents) rows.
    wanted = spark.createDataFrame([(int(p),) for p in percents], "p int").select(
        "p",
        F.floor(F.col("p") * (n - 1) / 100).cast("bigint").alias("_lo"),
        F.ceil(F.col("p") * (n - 1) / 100).cast("bigint").alias("_hi"),
        ((F.col("p") * (n - 1)) % 100 / F.lit(100.0)).alias("_frac"),
    ).select("p", "_frac", F.explode(F.array("_lo", "_hi")).alias("_k"), "_lo", "_hi")
    hit = F.broadcast(wanted).join(cum, (F.col("_k") >= F.col("_start")) & (F.col("_k") < F.col("_end")))
    per_p = hit.groupBy("p", "_frac").agg(
        F.max(F.when(F.col("_k") == F.col("_lo"), F.col("x"))).alias("_vlo"),
        F.max(F.when(F.col("_k") == F.col("_hi"), F.col("x"))).alias("_vhi"),
    )
    value = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    return per_p.select(F.col("p").cast("int"), value.cast("double").alias("value"))


def exact_median(values: DataFrame, col: str = "x") -> DataFrame:
    out = exact_percentiles(values, col, [50])
    # One row even without values.
    return values.sparkSession.range(1).select(out.agg(F.max("value")).scalar().alias("median"))


def first_percent_above(table: DataFrame, threshold: float) -> DataFrame:
    """Smallest ``p`` of a percentile table whose value is strictly above ``threshold``; 0 if none."""
    return table.agg(
        F.coalesce(F.min(F.when(F.col("value") > threshold, F.col("p"))), F.lit(0)).cast("int").alias("p"))


def moments(values: DataFrame, col: str, baseline: float, threshold: float) -> DataFrame:
    """n, mean, mean - baseline, share strictly above threshold, population deviation: one scan."""
    x = F.col(col)
    return values.filter(x.isNotNull()).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        (F.avg(x) - F.lit(float(baseline))).alias("mean_gap"),
        F.avg(flag(x > threshold)).cast("double").alias("share"),
        F.stddev_pop(x).alias("stddev"),
    )


def approx_percentiles(values: DataFrame, col: str, percents: Sequence[int], rank_error: float) -> DataFrame:
    """``(p, value)`` for each of ``percents`` by ``approx_quantiles``: one pass, bounded memory. No rows
    for an empty column."""
    found = approx_quantiles(values, [], col, [p / 100.0 for p in percents], rank_error)
    wanted = F.array(*[F.lit(int(p)) for p in percents])
    return found.select(F.posexplode("quantiles").alias("at", "value")).select(
        F.get(wanted, F.col("at")).alias("p"), F.col("value").cast("double"))
