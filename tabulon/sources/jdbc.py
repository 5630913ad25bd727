"""Relational databases through Spark's JDBC data source.

Reads split the id range into parallel strides: Spark's first stride also takes NULL ids and
the last takes everything above, so no row is lost or read twice at the edges. Writes go to
a staging table in pages of ``batch_size`` rows and replace the target only afterwards, so
readers see the previous table or the complete new one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest ``column`` value, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).collect()[0]
    return int(row[0] or 0), int(row[1] or 0)


def read_by_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                   properties: dict) -> DataFrame:
    lo, hi = id_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=properties)


def write_replacing(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000,
                    catalog: str = "tabulon_jdbc") -> None:
    """Write ``df`` into ``table`` through a staging table.

    The staging table (a fresh name) is written in pages of ``batch_size`` rows; once
    complete, the current target is renamed aside as ``<table>_previous_<n>`` and the staging
    table takes its name, through Spark's JDBC table catalog. No table is dropped.
    """
    spark = df.sparkSession
    stamp = time.time_ns()
    staging = f"{table}_staging_{stamp}"
    df.write.mode("errorifexists").option("batchsize", batch_size).jdbc(url, staging, properties=properties)
    spark.conf.set(f"spark.sql.catalog.{catalog}",
                   "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"spark.sql.catalog.{catalog}.url", url)
    for key, value in properties.items():
        spark.conf.set(f"spark.sql.catalog.{catalog}.{key}", value)
    if spark.catalog.tableExists(f"{catalog}.{table}"):
        spark.sql(f"ALTER TABLE {catalog}.{table} RENAME TO {table}_previous_{stamp}")
    spark.sql(f"ALTER TABLE {catalog}.{staging} RENAME TO {table}")
