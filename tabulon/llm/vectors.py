"""Near-duplicate vectors by exact cosine, compared as int8 tiles first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.session import materialize

# Vectors of a tile; a task holds two tiles.
TILE = 1024


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127, their scales, and the length of what
    rounding took from each."""
    scale = np.abs(x).max(axis=1) / 127
    q = np.rint(x / scale[:, None])
    return q.astype(np.int8), scale, np.linalg.norm(x - q * scale[:, None], axis=1)


def similar(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors whose inner product reaches ``threshold``.

    With x = x' + e and y = y' + f, the int8 product x'y' is off by at most |e| |y| + |x'| |f|.
    Only pairs that could reach the threshold within that bound are computed in full precision.
    """
    (p, s, e), (q, t, f) = quantise(x), quantise(y)
    # float32 holds every partial sum of int8 products exactly up to 1,040 dimensions.
    kind = np.float32 if x.shape[1] <= 1040 else np.float64
    rough = (p.astype(kind) @ q.astype(kind).T) * s[:, None] * t
    i, j = np.nonzero(rough + e[:, None] + (1 + e[:, None]) * f >= threshold - 1e-9)
    near = np.einsum("ij,ij->i", x[i], y[j]) >= threshold
    return i[near], j[near]


def _tile_links(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        right = table["right"].to_numpy(zero_copy_only=False)
        vectors = np.array(table["embedding"].to_pylist(), dtype=np.float64)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        alone = table["i"][0].as_py() == table["j"][0].as_py()
        a = np.nonzero(~right)[0]
        b = a if alone else np.nonzero(right)[0]
        i, j = similar(vectors[a], vectors[b], threshold) if len(a) and len(b) else (a[:0], a[:0])
        i, j = a[i], b[j]
        if alone:
            i, j = i[i != j], j[i != j]
        else:
            i, j = np.concatenate([i, j]), np.concatenate([j, i])
        linked = np.bincount(i, weights=copies[j], minlength=len(ids)).astype(np.int64)
        # Hang every vector on the smallest id it can reach within the two tiles.
        hub = ids.copy()
        while True:
            least = hub.copy()
            np.minimum.at(least, i, hub[j])
            if (least == hub).all():
                break
            hub = least
        some = linked > 0
        return pa.table({"id": ids[some], "links": linked[some], "hub": hub[some]})

    return links


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors(vec_id, embedding,
    label)``.

    Two vectors link when their labels are equal and their cosine is at least ``threshold``.
    ``n_links`` counts the other vectors linked to this one, and ``component_id`` is the smallest
    id reachable over links. A vector without a label, without length, or with a null, NaN or
    infinite component links with nothing, nor do vectors of different lengths. Equal vectors are
    compared once, however many there are; the rest of a label is cut into tiles of about
    ``TILE`` vectors, and every pair of tiles is one task's work.
    """
    e = F.col("embedding")
    whole = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
             & F.exists(e, lambda x: x != 0)
             & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select("vec_id", "embedding", "label", F.size(e).alias("dims"),
                          F.coalesce(whole, F.lit(False)).alias("whole"))
    key = ["label", "embedding"]
    distinct = materialize(
        rows.where("whole").groupBy(*key, "dims").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors")
    tiles = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    placed = (
        distinct.join(tiles, ["label", "dims"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
        .select("label", "dims", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                (F.col("own") > F.col("other")).alias("right"), "id", "copies", "embedding")
    )
    found = materialize(placed.groupBy("label", "dims", "i", "j").applyInArrow(
        _tile_links(threshold), "id bigint, links bigint, hub bigint"), "tile-links")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    group = components(found.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    classes = (distinct.join(linked, "id", "left").join(group, "id", "left")
               .select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    alone = rows.where("NOT whole").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                           F.col("vec_id").alias("component_id"))
    return (rows.where("whole").join(classes, key).select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
