"""Euclidean distances between point sets stored as ``(point_id, v ARRAY<DOUBLE>)`` rows."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.joins import BROADCAST_ROW_LIMIT, checked_broadcast, fits_broadcast, salted_equi_join
from tabulon.operators.ranking import top_k_per_group


def euclidean(a: Column, b: Column) -> Column:
    """sqrt(sum((a_i - b_i)^2)), elements cast to double and subtracted directly (no expansion
    of the square, which loses precision for close points)."""
    squares = F.zip_with(a, b, lambda p, q: F.pow(p.cast("double") - q.cast("double"), 2))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, y: acc + y))


def euclidean_unrolled(a: Column, b: Column, dims: int) -> Column:
    """The same sum as ``euclidean``, in the same order, written out for vectors of up to
    ``dims`` elements so that it compiles into whole-stage code instead of lambda calls.
    Both vectors must have the same length."""
    total = F.lit(0.0)
    for i in range(dims):
        term = F.pow(F.get(a, i).cast("double") - F.get(b, i).cast("double"), 2)
        total = total + F.when(F.lit(i) < F.size(a), term).otherwise(F.lit(0.0))
    return F.sqrt(total)


# Longest vector written out term by term; longer ones use the lambda form.
UNROLL_LIMIT = 256

# Pivots of a search for nearest points, and the base points looked at to choose them.
PIVOTS, SAMPLE = 8, 1000


def pairwise_distance(probes: DataFrame, base: DataFrame, probe_rows_limit: int = BROADCAST_ROW_LIMIT,
                      salts: int = 64) -> DataFrame:
    """``(probe_id, base_id, distance)`` for every pair whose vectors have equal length.

    The vector length is the join key, so unequal lengths never meet. The probe side is
    broadcast after its row count is checked; a larger probe set is joined on (length, salt)
    with the probes copied per salt, so the few length values do not pile onto a few tasks.
    """
    p = probes.select(F.col("point_id").alias("probe_id"), F.col("v").alias("_pv"), F.size("v").alias("_dim"))
    b = base.select(F.col("point_id").alias("base_id"), F.col("v").alias("_bv"), F.size("v").alias("_dim"))
    if fits_broadcast(p, probe_rows_limit):
        pairs = b.join(F.broadcast(p), "_dim")
    else:
        pairs = salted_equi_join(b, p, ["_dim"], salts, salt_of=["base_id"])
    dims = p.agg(F.max("_dim")).collect()[0][0] or 0
    if dims <= UNROLL_LIMIT:
        distance = euclidean_unrolled(F.col("_pv"), F.col("_bv"), dims)
    else:
        distance = euclidean(F.col("_pv"), F.col("_bv"))
    return pairs.select("probe_id", "base_id", distance.alias("distance"))


def near_pairs(probes: DataFrame, base: DataFrame, k: int, pivots: int = PIVOTS, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``pairwise_distance`` that can be among a probe's ``k`` nearest, most others never computed.

    A few base points far apart serve as pivots, and every base point belongs to its nearest one. By the
    triangle inequality the distances of a probe and of a base point to a pivot differ by no more than the two lie
    apart. The k-th nearest of a bounded sample limits how far a probe has to look, so each pivot's points are
    compared only with probes whose ring around it they lie in. Points without a pivot of their length are
    compared with every probe. Sample and pivots decide the work, not the result.
    """
    spark = base.sparkSession
    whole = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    seen = [(r["point_id"], list(r["v"])) for r in
            base.where(whole).orderBy(F.xxhash64("point_id"), "point_id").limit(sample).select("point_id", "v").collect()]
    lengths = [len(v) for _, v in seen]
    dim = max(set(lengths), key=lambda n: (lengths.count(n), n), default=0)
    dim = dim if dim <= UNROLL_LIMIT else 0
    points = [v for _, v in seen if dim and len(v) == dim]
    chosen = points[:1]
    far = [math.dist(v, chosen[0]) for v in points]
    while chosen and len(chosen) < min(pivots, len(points)):
        chosen.append(points[far.index(max(far))])
        far = [min(d, math.dist(v, chosen[-1])) for d, v in zip(far, points)]

    places = [F.array(*[F.lit(float(x)) for x in pivot]) for pivot in chosen]
    own = F.lit(None).cast("struct<r:double,pivot:int>")
    if chosen:
        distances = [euclidean_unrolled(F.col("v"), pivot, dim) for pivot in places]
        least = F.array_min(F.array(*[F.struct(d.alias("r"), F.lit(i).alias("pivot")) for i, d in enumerate(distances)]))
        own = F.when(whole & (F.size("v") == dim), least)
    # Rings of the probes around each pivot, and one without limits around none.
    rings = probes.select(F.col("point_id").alias("probe_id"), F.col("v").alias("_pv"), F.lit(-1).alias("pivot"),
                          F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    if chosen:
        # Both the sample and the pivots are of bounded size.
        near = F.broadcast(spark.createDataFrame(pa.table({"_sv": pa.array(points, pa.list_(pa.float64()))})))
        kth = F.get(F.sort_array(F.collect_list(euclidean_unrolled(F.col("_pv"), F.col("_sv"), dim))), F.lit(k - 1))
        reach = rings.where(F.size("_pv") == dim).join(near).groupBy("probe_id", "_pv").agg(kth.alias("reach"))
        away = F.explode(F.array(*[F.struct(F.lit(i).alias("pivot"), euclidean_unrolled(F.col("_pv"), pivot, dim).alias("d"))
                                   for i, pivot in enumerate(places)]))
        # A little more than the reach, for rounding.
        margin = F.coalesce("reach", F.lit(float("inf"))) * (1 + 1e-9) + F.col("a.d") * 1e-9
        rings = rings.union(reach.select("probe_id", "_pv", "reach", away.alias("a")).select(
            "probe_id", "_pv", "a.pivot", (F.col("a.d") - margin).alias("low"), (F.col("a.d") + margin).alias("high")))
    rings = checked_broadcast(rings.withColumn("_dim", F.size("_pv")))
    placed = base.select(F.col("point_id").alias("base_id"), F.col("v").alias("_bv"), F.size("v").alias("_dim"), own.alias("_own")).select(
        "base_id", "_bv", "_dim", F.coalesce("_own.pivot", F.lit(-1)).alias("pivot"), F.coalesce("_own.r", F.lit(0.0)).alias("r"))
    met = placed.join(rings, ["_dim", "pivot"]).where("r BETWEEN low AND high")
    distance = F.when(F.col("_dim") <= dim, euclidean_unrolled(F.col("_pv"), F.col("_bv"), dim)).otherwise(
        euclidean(F.col("_pv"), F.col("_bv")))
    return met.select("probe_id", "base_id", distance.alias("distance"))


def nearest(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest base points per probe, ties to the lower base_id, ranked 1..k.

    Spark cuts each probe's candidates to ``k`` per map task before the shuffle
    (WindowGroupLimit), so no task gathers all distances of one probe.
    """
    ranked = top_k_per_group(pairs, ["probe_id"], [F.col("distance"), F.col("base_id")], k)
    return ranked.select("probe_id", "rank", "base_id", "distance")
