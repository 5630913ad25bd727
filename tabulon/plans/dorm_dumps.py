"""Full dumps: all rooms in one JSON array and all students in another, each of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans import dorm_load as L
from tabulon.plans.dorm_store import DormStore
from tabulon.sources.json_array import read_json_array


def dump_elements(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The elements of one dump in the form that the load takes, as the only file of batch 1."""
    elements = read_json_array(spark, path)
    records, rows = elements.select(F.count("pos"), F.count("*")).first()
    is_array = records == rows
    return elements.select(
        F.lit(1).cast("bigint").alias("file_id"), F.lit(kind).alias("kind"), F.lit(1).cast("bigint").alias("batch_no"),
        F.lit(path).alias("file_name"), F.lit(records if is_array else None).cast("bigint").alias("records"), "pos", "el")


def import_dumps(spark: SparkSession, rooms_path: str, students_path: str, root: str) -> DataFrame:
    """Load both dumps into tables under ``root``, rooms first and by the rules of the feeds.

    One bad record rejects its whole dump, which then changes nothing. Returns the students with ``records``, how
    often the array names their id, and ``last_pos``, the place of the last one. If a file is missing, nothing is written.
    """
    for path in (rooms_path, students_path):
        spark.read.text(path)
    students = dump_elements(spark, students_path, "students")
    load = L.load_elements(dump_elements(spark, rooms_path, "rooms"), students)
    store = DormStore(spark, root)
    store.ensure_tables()
    store.commit(load.rooms, load.students, last_batch=1)
    named = load.students_checked.groupBy("id").agg(F.count("*").alias("records"), F.max("pos").alias("last_pos"))
    return store.students().select(*L.STUDENT_COLUMNS).join(named, "id")
