"""The distribution findings of the array notebook over ``calorie_lines``.

The calorie vector is every numeric field of every line; fields that are not numbers are
set aside with their position and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import distribution as D
from tabulon.sources.calories import scan_numbers
from tabulon.session import new_work_dir
from tabulon.sources.tables import read_table

BASELINE = 60.0
THRESHOLD = 60.0


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calorie_lines").select("line_id", "line")


def calorie_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric fields as ``(line_id, idx, x)``, without side effects."""
    values, _ = scan_numbers(_lines(spark, data_dir))
    return values


def calorie_scan(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse every line; write the fields that are not numbers (``line_id, idx, text``) to a
    quarantine table (a new folder under the shared folder unless given) and return the
    numbers as ``(line_id, idx, x)``."""
    values, rejects = scan_numbers(_lines(spark, data_dir))
    target = quarantine or new_work_dir(spark, "calorie-quarantine")
    rejects.write.mode("errorifexists").parquet(target)
    return values


def calorie_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that are not numbers: ``(line_id, idx, text)``."""
    _, rejects = scan_numbers(_lines(spark, data_dir))
    return rejects


def mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.moments(calorie_vector(spark, data_dir), "x", BASELINE, THRESHOLD).select("mean", "mean_gap")


def exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.exact_median(calorie_vector(spark, data_dir), "x")


def percentile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.exact_percentiles(calorie_vector(spark, data_dir), "x")


def first_percentile_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.first_percent_above(percentile_table(spark, data_dir), THRESHOLD)


def share_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.moments(calorie_vector(spark, data_dir), "x", BASELINE, THRESHOLD).select("share")


def population_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.moments(calorie_vector(spark, data_dir), "x", BASELINE, THRESHOLD).select("stddev")


def calorie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    values = calorie_vector(spark, data_dir)
    stats = D.moments(values, "x", BASELINE, THRESHOLD)
    table = D.exact_percentiles(values, "x")
    # The median is the 50th percentile of the same table (rank (n - 1) / 2, interpolated).
    median = table.agg(F.max(F.when(F.col("p") == 50, F.col("value")))).scalar()
    first_p = table.agg(F.coalesce(F.min(F.when(F.col("value") > THRESHOLD, F.col("p"))), F.lit(0))).scalar()
    return stats.select("n", "mean", "mean_gap", median.alias("median"), first_p.cast("int").alias("first_p"),
                        "share", "stddev")


def approx_calorie_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_percentiles(calorie_vector(spark, data_dir), "x", D.PERCENTS, 0.001)


_VECTOR = r"""(SELECT line_id, idx, TRIM(field, ' ')::DOUBLE AS x FROM (
  SELECT line_id, UNNEST(string_split(line, ',')) AS field,
         generate_subscripts(string_split(line, ','), 1) - 1 AS idx
  FROM calorie_lines WHERE line <> '')
 WHERE regexp_full_match(TRIM(field, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))"""

CALORIE_SCAN_SQL = f"SELECT line_id, idx::BIGINT AS idx, x FROM {_VECTOR}"

MEAN_GAP_SQL = f"SELECT AVG(x) AS mean, AVG(x) - 60 AS mean_gap FROM {_VECTOR}"

EXACT_MEDIAN_SQL = f"SELECT QUANTILE_CONT(x, 0.5) AS median FROM {_VECTOR}"

_PERCENT_LIST = "[" + ", ".join(f"{p / 100:.2f}" for p in range(1, 101)) + "]"

PERCENTILE_TABLE_SQL = f"""SELECT (generate_subscripts(q, 1))::INT AS p, UNNEST(q) AS value
FROM (SELECT QUANTILE_CONT(x, {_PERCENT_LIST}) AS q FROM {_VECTOR}) WHERE q IS NOT NULL"""

FIRST_PERCENTILE_ABOVE_SQL = f"""SELECT COALESCE(MIN(CASE WHEN value > 60 THEN p END), 0)::INT AS p
FROM ({PERCENTILE_TABLE_SQL})"""

SHARE_ABOVE_SQL = f"SELECT AVG(CASE WHEN x > 60 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share FROM {_VECTOR}"

POPULATION_STDDEV_SQL = f"SELECT STDDEV_POP(x) AS stddev FROM {_VECTOR}"

CALORIE_SUMMARY_SQL = f"""SELECT COUNT(*)::BIGINT AS n, AVG(x) AS mean, AVG(x) - 60 AS mean_gap,
  QUANTILE_CONT(x, 0.5) AS median, ({FIRST_PERCENTILE_ABOVE_SQL}) AS first_p,
  AVG(CASE WHEN x > 60 THEN 1.0 ELSE 0.0 END)::DOUBLE AS share, STDDEV_POP(x) AS stddev
FROM {_VECTOR}"""
