"""Matrix and point exercises of the array notebook over ``grid_rows``, ``grid_patterns``,
``probe_points`` and ``base_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators import matrices as Mx
from tabulon.operators import points as Pt
from tabulon.sources.tables import read_table


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_rows").select("matrix_id", "row_id", "v")


def _patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_patterns").select("pattern_set", "row_id", "v")


def rows_not_all_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mx.rows_not_all_equal(_grid(spark, data_dir))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mx.dedupe_rows(_grid(spark, data_dir))


def diagonal_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mx.diagonal_entries(_grid(spark, data_dir))


def diagonal_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mx.diagonal_product(_grid(spark, data_dir))


def cartesian_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mx.cartesian_product(_patterns(spark, data_dir))


def rows_matching_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mx.rows_matching_all(_grid(spark, data_dir), _patterns(spark, data_dir))


def pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pt.pairwise_distance(read_table(spark, data_dir, "probe_points"), read_table(spark, data_dir, "base_points"))


def nearest_base_points(spark: SparkSession, data_dir: str) -> DataFrame:
    probes, base = read_table(spark, data_dir, "probe_points"), read_table(spark, data_dir, "base_points")
    return Pt.nearest(Pt.near_pairs(probes, base, 5), 5)


ROWS_NOT_ALL_EQUAL_SQL = "SELECT matrix_id, row_id, v FROM grid_rows WHERE len(list_distinct(v)) > 1"

DEDUPE_ROWS_SQL = "SELECT matrix_id, MIN(row_id) AS row_id, v FROM grid_rows GROUP BY matrix_id, v"

DIAGONAL_ENTRIES_SQL = """SELECT matrix_id, row_id, v[row_id + 1] AS d, v[row_id + 1] <> 0 AS nonzero
FROM grid_rows WHERE row_id < len(v)"""

DIAGONAL_PRODUCT_SQL = """SELECT matrix_id, COALESCE(PRODUCT(CASE WHEN row_id < len(v) AND v[row_id + 1] <> 0
  THEN v[row_id + 1]::DOUBLE END), 1.0) AS product FROM grid_rows GROUP BY matrix_id"""

ROWS_MATCHING_ALL_SQL = """SELECT p.pattern_set, g.matrix_id, g.row_id FROM grid_rows g, grid_patterns p
GROUP BY p.pattern_set, g.matrix_id, g.row_id
HAVING BOOL_AND(len(list_intersect(g.v, p.v)) > 0)"""

PAIRWISE_DISTANCE_SQL = """SELECT p.point_id AS probe_id, b.point_id AS base_id,
  sqrt(list_sum(list_transform(list_zip(p.v, b.v), lambda t: (t[1] - t[2]) ^ 2))) AS distance
FROM probe_points p JOIN base_points b ON len(p.v) = len(b.v)"""

NEAREST_BASE_POINTS_SQL = f"""SELECT probe_id, rank::INT AS rank, base_id, distance FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY probe_id ORDER BY distance, base_id) AS rank
  FROM ({PAIRWISE_DISTANCE_SQL})) WHERE rank <= 5"""
