"""Array-notebook sequence exercises applied to every series of ``series_values``.

Rows repeated exactly count once; the operators in ``tabulon.operators.sequences`` keep
long series spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators import sequences as S
from tabulon.sources.tables import read_table


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_values").select("series_id", "pos", "x")


def negate_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.negate_between(series(spark, data_dir), 3, 8)


def zero_first_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.zero_first_max(series(spark, data_dir))


def max_after_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.max_after_zero(series(spark, data_dir))


def run_length_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.run_length_encode(series(spark, data_dir)).select(
        "series_id", "start_pos", "end_pos", "x", "run_length")


def sort_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sort_positions(series(spark, data_dir))


def multiset_equal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.multiset_classes(series(spark, data_dir))


_DISTINCT = "(SELECT DISTINCT series_id, pos, x FROM series_values)"
_PRESENT = "(SELECT DISTINCT series_id, pos, x FROM series_values WHERE x IS NOT NULL)"

NEGATE_BETWEEN_SQL = f"""SELECT series_id, pos, CASE WHEN x BETWEEN 3 AND 8 THEN -x ELSE x END AS x
FROM {_DISTINCT}"""

ZERO_FIRST_MAX_SQL = f"""SELECT d.series_id, d.pos, CASE WHEN d.pos = m.pos THEN 0 ELSE d.x END AS x
FROM {_DISTINCT} d LEFT JOIN (
  SELECT series_id, arg_max(pos, (x, -pos)) AS pos FROM {_PRESENT} GROUP BY series_id) m
ON d.series_id = m.series_id"""

MAX_AFTER_ZERO_SQL = f"""SELECT series_id, MAX(CASE WHEN prev_x = 0 THEN x END) AS max_after_zero FROM (
  SELECT series_id, x, LAG(x) OVER (PARTITION BY series_id ORDER BY pos) AS prev_x FROM {_PRESENT})
GROUP BY series_id"""

RUN_LENGTH_ENCODE_SQL = f"""SELECT series_id, MIN(pos) AS start_pos, MAX(pos) AS end_pos, MIN(x) AS x,
  COUNT(*)::BIGINT AS run_length FROM (
  SELECT *, SUM(starts) OVER (PARTITION BY series_id ORDER BY pos) AS run_no FROM (
    SELECT series_id, pos, x, CASE WHEN LAG(x) OVER (PARTITION BY series_id ORDER BY pos)
      IS DISTINCT FROM x THEN 1 ELSE 0 END AS starts FROM {_PRESENT}))
GROUP BY series_id, run_no"""

SORT_VECTOR_SQL = f"""SELECT series_id, (ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY x, pos) - 1)::BIGINT
  AS new_pos, x, pos FROM {_PRESENT}"""

MULTISET_EQUAL_GROUPS_SQL = f"""WITH canon AS (
  SELECT series_id, string_agg(x || ':' || c, ',' ORDER BY x) AS k FROM (
    SELECT series_id, x, COUNT(*) AS c FROM {_PRESENT} GROUP BY series_id, x) GROUP BY series_id)
SELECT series_id, MIN(series_id) OVER (PARTITION BY k) AS same_as FROM canon"""
