"""Store the students table clustered by room or by birth, and describe its files.

Rows are range-partitioned on (room_id, birthday) and sorted within each file, so each file
covers a narrow, ordered range of rooms and per-room reads skip most files by their Parquet
min/max statistics. Range partitioning (not hashing on room_id) splits a room that holds a
tenth of all students over several files instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_KEYS = ("room_id", "birthday")


def write_clustered(df: DataFrame, path: str, files: int | None = None) -> None:
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *CLUSTER_KEYS).sortWithinPartitions(*CLUSTER_KEYS)
     .write.mode("errorifexists").parquet(path))


def layout_stats(stored: DataFrame) -> DataFrame:
    """One row per data file: file_path, size_bytes, row_count, min_room_id, max_room_id,
    largest first (the grouping reads only the file metadata column and room_id)."""
    files = stored.select(F.col("_metadata.file_path").alias("file_path"),
                          F.col("_metadata.file_size").alias("size_bytes"), "room_id")
    return files.groupBy("file_path", "size_bytes").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("room_id").alias("min_room_id"),
        F.max("room_id").alias("max_room_id")).orderBy(F.desc("size_bytes"), "file_path")


def write_by_birth(df: DataFrame, path: str, files: int | None = None) -> None:
    """Store ``df`` for searches by birthday, sex or both.

    There is a folder for each sex and year of birth, in which rows are sorted by birthday. A search opens only the
    folders it needs and in them skips all parts whose smallest and largest birthday lie outside it. Many
    people of one sex and year spread over several files.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["sex", "birth_year", "birthday"]
    (df.withColumn("birth_year", F.year("birthday")).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy("sex", "birth_year").parquet(path))


def find_by_birth(stored: DataFrame, sex: str | None = None, born_from: str | None = None, born_before: str | None = None) -> DataFrame:
    """Rows of a table written by ``write_by_birth`` with the given sex and a birthday from ``born_from`` up to, but
    not including, ``born_before`` (ISO timestamps without zone). What is None does not restrict."""
    if sex is not None:
        stored = stored.where(F.col("sex") == sex)
    for bound, later in ((born_from, True), (born_before, False)):
        if bound is not None:
            time = F.lit(bound).cast("timestamp_ntz")
            year = int(bound[:4])
            stored = stored.where((F.col("birthday") >= time) & (F.col("birth_year") >= year) if later
                                  else (F.col("birthday") < time) & (F.col("birth_year") <= year))
    return stored
