"""Delivered JSON feed files: one row per file with its whole body.

A body should be a JSON array of objects. It is parsed once into VARIANT, which keeps JSON's
own types (an integer, the text "2", 3.0, true and null stay distinguishable), and exploded
into one row per element with its 0-based array position. A file is the unit of parsing, so
work spreads over files; a body that is not a JSON array gets ``records`` NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import prepare_session

FILE_COLS = ["file_id", "kind", "batch_no", "file_name"]


def read_json_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The ``.json`` files under ``folder`` whose path ends in ``<kind>/b<batch>/<name>.json``, one row each:
    ``(file_id, file_name, batch_no, received_at, body)``.

    ``file_name`` is that end of the path, ``file_id`` its hash and ``received_at`` when the file was written.
    """
    name = F.regexp_extract("path", rf"(?s)(?:^|/)({kind}/b[0-9]+/.*)\z", 1)
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(folder)
        .withColumn("file_name", name).filter("file_name != ''")
        .select(F.xxhash64("file_name").alias("file_id"), "file_name",
                F.regexp_extract("file_name", r"/b([0-9]+)/", 1).cast("bigint").alias("batch_no"),
                F.col("modificationTime").alias("received_at"), F.col("content").cast("string").alias("body"))
    )


def spread(files: DataFrame) -> DataFrame:
    """Files over at least as many tasks as there are cores.

    Parsing JSON is CPU-bound and a file is parsed by one task. A large feed table already
    scans as many splits and is left alone; a table that arrives as a few splits holding many
    files is hashed on file_id first.
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores, "file_id")
    return files


def parse_elements(files: DataFrame, kind: str) -> DataFrame:
    """Parse each body once: ``(file_id, kind, batch_no, file_name, records, pos, el)``.

    A file whose body is not a JSON array, or is an empty array, keeps one row with ``pos``
    NULL, so every file appears; a file's first row is the one with pos 0 or pos NULL.
    """
    # Settings the parse relies on (repeated keys keep the last value) are fixed into the
    # expression when it is built, so they are applied first.
    prepare_session(files.sparkSession)
    # The body is read as the first element of an array whose second holds the file's own id. A body that
    # is cut short, followed by other text or not one array never gives exactly these two. Bodies and strings may be of any length.
    whole = F.concat(F.lit("["), F.col("body"), F.lit(",["), F.col("file_id").cast("string"), F.lit("]]"))
    read = F.from_json(whole, "array<array<variant>>", {
        "maxStringLen": "2147483647", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    end = F.try_variant_get(F.get(F.get("_read", F.lit(1)), F.lit(0)), "$", "bigint")
    parsed = (
        spread(files).select("file_id", F.lit(kind).alias("kind"), "batch_no", "file_name", read.alias("_read"))
        .withColumn("_arr", F.when((F.size("_read") == 2) & (end == F.col("file_id")), F.get("_read", F.lit(0))))
    )
    return parsed.select(
        *FILE_COLS, F.when(F.col("_arr").isNotNull(), F.size("_arr").cast("bigint")).alias("records"),
        F.posexplode_outer("_arr").alias("pos", "el"),
    ).withColumn("pos", F.col("pos").cast("bigint"))


def file_rows(elements: DataFrame) -> DataFrame:
    """One row per file from the output of ``parse_elements`` (no shuffle)."""
    return elements.filter(F.col("pos").isNull() | (F.col("pos") == 0)).select(*FILE_COLS, "records")
