"""Save the good records of rejected files.

The load rejects a file for one bad record. Here only the bad records are cut out and all others apply, in
the load's order. More rooms exist that way, so a student record may pass whose room the load did not know.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.joins import checked_broadcast
from tabulon.plans import dorm_load as L
from tabulon.plans.dorm import feeds
from tabulon.plans.dorm_store import DormStore
from tabulon.session import materialize, new_work_dir
from tabulon.sources.feeds import parse_elements


@dataclass
class Repaired:
    """The repaired tables and ``cut_out(kind, file_id, pos, rules, record)`` with each bad record as JSON text."""

    store: DormStore
    cut_out: DataFrame
    recovered: DataFrame


def repair(spark: SparkSession, room_files: DataFrame, student_files: DataFrame, root: str) -> Repaired:
    """Load both feeds without their bad records into tables under ``root``.

    ``recovered`` is the students table with a flag for records that come from a file which the load rejects.
    Bodies that are not one JSON array hold no records to save and stay out whole.
    """
    load = L.load(room_files, student_files)
    good_rooms = load.rooms_checked.where("size(rules) = 0")
    first = materialize(L.room_first_batches(good_rooms), "repaired-room-batches")
    students = L.with_room_existence(load.students_checked.drop("room_known", "room_known_then", "rules", "final_rules"), first)
    students = materialize(students.withColumn("rules", L.student_rules(students, as_loaded=True)), "repaired-students")
    good_students = L.with_provenance(students.where("size(rules) = 0")).withColumn("room_id", F.col("room_ref").cast("int"))
    rooms = L.last_wins(L.with_provenance(good_rooms), "id", ["name"]).join(first, "id")

    store = DormStore(spark, root)
    store.ensure_tables()
    batches = room_files.select("batch_no").union(student_files.select("batch_no"))
    taken = room_files.select(F.lit("rooms").alias("kind"), "file_id").union(student_files.select(F.lit("students"), "file_id"))
    store.commit(rooms, L.last_wins(good_students, "id", ["name", "birthday", "sex", "room_id"]),
                 last_batch=batches.agg(F.max("batch_no")).first()[0] or 0, files=taken)

    bad = load.rooms_checked.unionByName(students, allowMissingColumns=True).where("size(rules) > 0").select("kind", "file_id", "pos", "rules")
    bad = materialize(bad, "bad-records")
    texts = []
    for kind, files in (("rooms", room_files), ("students", student_files)):
        # Only files with a bad record are read again, for its text.
        own = bad.where(F.col("kind") == kind)
        elements = parse_elements(files.join(checked_broadcast(own.select("file_id").distinct()), "file_id", "left_semi"), kind)
        texts.append(own.join(elements.select("file_id", "pos", F.to_json("el").alias("record")), ["file_id", "pos"])
                     .select("kind", "file_id", "pos", "rules", "record"))
    path = f"{root}/cut_out"
    texts[0].union(texts[1]).write.mode("errorifexists").parquet(path)

    rejected = load.student_audit.where("NOT accepted").select(F.col("file_name").alias("src_file"), F.lit(True).alias("recovered"))
    stored = store.students().join(checked_broadcast(rejected), "src_file", "left")
    return Repaired(store, spark.read.parquet(path),
                    stored.select(*L.STUDENT_COLUMNS, F.coalesce("recovered", F.lit(False)).alias("recovered")))


def repair_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The students table with the good records of rejected files, and which students these changed."""
    return repair(spark, *feeds(spark, data_dir), new_work_dir(spark, "repaired")).recovered
