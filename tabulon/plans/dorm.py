"""Dormitory jobs over the delivered feed files (``room_files``, ``student_files``).

``apply_batches`` is the load: it reads the stored tables, validates the files of the
requested batches, merges the accepted records with the last-wins rule and commits new
table versions. The other jobs are views of one load.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import jsonvalues as J
from tabulon.functions.ages import age_years, as_of_literal
from tabulon.operators import constraints as K
from tabulon.operators.joins import checked_broadcast, fits_broadcast
from tabulon.plans import dorm_export as E
from tabulon.plans import dorm_load as L
from tabulon.plans import dorm_reports as R
from tabulon.plans import layout as Y
from tabulon.plans.dorm_store import DormStore
from tabulon.session import materialize, new_work_dir
from tabulon.sources.feeds import file_rows, parse_elements, read_json_folder
from tabulon.sources.tables import read_table

AS_OF = "2025-02-28 00:00:00"


def feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cols = ["file_id", "file_name", "batch_no", "received_at", "body"]
    return (read_table(spark, data_dir, "room_files").select(*cols),
            read_table(spark, data_dir, "student_files").select(*cols))


def loaded(spark: SparkSession, data_dir: str) -> L.DormLoad:
    """The whole batch-ordered load of both feeds, not written anywhere."""
    rooms, students = feeds(spark, data_dir)
    return L.load(rooms, students)


def apply_batches(store: DormStore, room_files: DataFrame, student_files: DataFrame,
                  up_to_batch: int | None = None, students_writer=None) -> dict:
    """Apply every file not taken before (of batches up to ``up_to_batch``) and commit.

    The tables end as after one load, in batch order, of all files taken so far: a late file
    overwrites nothing from later ones, and a student file that lacked a room is applied by the load
    that brings the room.
    """
    done, taken = store.last_batch(), store.files()
    stored_rooms, stored_students = store.rooms(), store.students()

    def new(files: DataFrame, kind: str) -> DataFrame:
        if up_to_batch is not None:
            files = files.filter(F.col("batch_no") <= up_to_batch)
        if taken.isEmpty():
            return files
        known = taken.filter(F.col("kind") == kind).select("file_id")
        return files.join(F.broadcast(known) if fits_broadcast(known) else known, "file_id", "left_anti")

    new_rooms, new_students = new(room_files, "rooms"), new(student_files, "students")
    arrived = materialize(new_rooms.select(F.lit("rooms").alias("kind"), "file_id", "batch_no").unionByName(
        new_students.select(F.lit("students").alias("kind"), "file_id", "batch_no")), "new-files")
    top = arrived.agg(F.max("batch_no")).first()[0]
    # A bounded run has applied every batch up to its bound, including batches without files.
    done = max(done, top or 0, up_to_batch or 0)
    if top is None:
        if done > store.last_batch():
            return store.commit(stored_rooms, stored_students, last_batch=done, students_writer=students_writer)
        return store.ensure_tables()
    step = L.load(new_rooms, new_students, known_rooms=stored_rooms.select("id", "first_batch"), waited=store.waiting())
    first = stored_rooms.select("id", "first_batch").unionByName(step.rooms.select("id", "first_batch")).groupBy(
        "id").agg(F.min("first_batch").alias("first_batch"))
    rooms = L.merge_tables(stored_rooms, step.rooms, "id", ["name"]).join(first, "id")
    students = L.merge_tables(stored_students, step.students, "id", ["name", "birthday", "sex", "room_id"])
    return store.commit(rooms, students, last_batch=done, students_writer=students_writer,
                        files=taken.unionByName(arrived.select("kind", "file_id")), waiting=step.waiting)


def _fresh_store(spark: SparkSession, name: str) -> DormStore:
    store = DormStore(spark, new_work_dir(spark, name))
    store.ensure_tables()
    return store


def load_dorm_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into fresh tables and return the stored rooms table."""
    store = _fresh_store(spark, "load-dorm-rooms")
    rooms, students = feeds(spark, data_dir)
    apply_batches(store, rooms, students.limit(0))
    return store.rooms().select(*L.ROOM_COLUMNS)


def load_dorm_students(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _fresh_store(spark, "load-dorm-students")
    rooms, students = feeds(spark, data_dir)
    apply_batches(store, rooms, students)
    return store.students().select(*L.STUDENT_COLUMNS)


def dorm_load_resume(spark: SparkSession, data_dir: str, stop_batch: int = 12) -> DataFrame:
    """A load stopped after ``stop_batch`` and restarted: the restart applies only the
    batches after the last commit and ends with the same tables as one run."""
    store = _fresh_store(spark, "dorm-load-resume")
    rooms, students = feeds(spark, data_dir)
    apply_batches(store, rooms, students, up_to_batch=stop_batch)
    restarted = DormStore(spark, store.root)
    apply_batches(restarted, rooms, students)
    return restarted.students().select(*L.STUDENT_COLUMNS)


def changed_students(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(id, change, old_room_id, new_room_id)`` of students that are new in ``after`` or differ in any column."""
    row = F.struct(*L.STUDENT_COLUMNS)
    old = before.select("id", row.alias("old"))
    return (after.select("id", row.alias("new")).join(old, "id", "left").filter(~F.col("old").eqNullSafe(F.col("new")))
            .select("id", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
                    F.col("old.room_id").alias("old_room_id"), F.col("new.room_id").alias("new_room_id")))


def repeated_load_changes(spark: SparkSession, data_dir: str,
                          times: tuple[str, ...] = ("2024-09-03 00:00:00", "2024-09-11 06:00:00")) -> DataFrame:
    """Load what has been received at each of ``times`` and once more at the end; list the students that
    each run added or changed. Times are UTC."""
    store = _fresh_store(spark, "repeated-load")
    runs = []
    for run, time in enumerate([*times, None], 1):
        received = F.lit(True) if time is None else F.col("received_at") < F.lit(time).cast("timestamp")
        before = store.students()
        apply_batches(store, *(files.filter(received) for files in feeds(spark, data_dir)))
        runs.append(changed_students(before, store.students()).select(F.lit(run).alias("run"), "*"))
    return reduce(DataFrame.unionByName, runs)


def load_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of delivered JSON files into fresh tables; students with the names of their rooms.

    Fails before anything is written if the folder holds no room files or no student files.
    """
    files = {kind: read_json_folder(spark, folder, kind) for kind in ("rooms", "students")}
    for kind, found in files.items():
        if found.select("file_id").isEmpty():
            raise FileNotFoundError(f"no files of {kind} in {folder}")
    store = _fresh_store(spark, "load-folder")
    apply_batches(store, files["rooms"], files["students"])
    names = store.rooms().select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    return store.students().join(names, "room_id", "left").select(*L.STUDENT_COLUMNS, "room_name")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    d = loaded(spark, data_dir)
    cols = ["file_id", "kind", "batch_no", "records", "accepted", "rule", "pos"]
    return d.room_audit.select(*cols).unionByName(d.student_audit.select(*cols))


def room_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    rooms = materialize(L.checked_rooms(parse_elements(read_table(spark, data_dir, "room_files"), "rooms")), "rooms-checked")
    return L.violations(file_rows(rooms), rooms.filter(F.col("pos").isNotNull()))


def student_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = loaded(spark, data_dir)
    final = d.students_checked.withColumn("rules", F.col("final_rules"))
    return L.violations(d.student_files, final)


def parse_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    students = L.checked_students_base(parse_elements(read_table(spark, data_dir, "student_files"), "students"))
    s = students.filter(F.col("has_birthday"))
    return s.select("file_id", "pos", F.col("birthday_raw").alias("raw"), "birthday",
                    F.col("birthday").isNotNull().alias("valid"))


def duplicate_ids_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids repeated within one file (the last record silently wins), and per file the
    number of elements without a usable integer id (id NULL)."""
    room_files, student_files = feeds(spark, data_dir)
    parts = []
    for el in (parse_elements(room_files, "rooms"), parse_elements(student_files, "students")):
        el = el.filter(F.col("pos").isNotNull())
        ids = el.select("file_id", "kind", J.as_json_integer(J.field(F.col("el"), "id"), "bigint").alias("id"))
        counted = ids.groupBy("file_id", "kind", "id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.filter(F.col("id").isNull() | (F.col("n") >= 2)))
    return parts[0].unionByName(parts[1])


def orphan_room_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = loaded(spark, data_dir)
    s = d.students_checked.filter(F.col("room_ref").isNotNull() & ~F.coalesce(F.col("room_known"), F.lit(False)))
    return s.select("file_id", "pos", F.col("id_long").alias("student_id"), F.col("room_ref").alias("room_id"))


def final_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, data_dir).rooms.select(*L.ROOM_COLUMNS)


def final_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded(spark, data_dir).students.select(*L.STUDENT_COLUMNS)


def student_ages(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    s = final_students(spark, data_dir)
    return s.select("id", age_years(F.col("birthday"), as_of_literal(as_of)).alias("age"))


def delete_rooms(rooms: DataFrame, students: DataFrame, doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the rooms in ``doomed`` (``id``) and unassign their students (ON DELETE SET NULL)."""
    kept = rooms.join(doomed, "id", "left_anti")
    gone = checked_broadcast(doomed.select(F.col("id").alias("room_id"), F.lit(True).alias("_gone")))
    unassigned = students.join(gone, "room_id", "left").withColumn(
        "room_id", F.when(F.col("_gone"), F.lit(None).cast("int")).otherwise(F.col("room_id"))).drop("_gone")
    return kept, unassigned


def delete_rooms_set_null(spark: SparkSession, data_dir: str, every: int = 7) -> DataFrame:
    """Delete every room whose id is a multiple of ``every``; write both tables; return students."""
    store = _fresh_store(spark, "delete-rooms")
    rooms, students = feeds(spark, data_dir)
    apply_batches(store, rooms, students)
    stored_rooms, stored_students = store.rooms(), store.students()
    doomed = stored_rooms.filter(F.col("id") % every == 0).select("id")
    kept, unassigned = delete_rooms(stored_rooms, stored_students, doomed)
    store.commit(kept, unassigned, last_batch=store.last_batch())
    return store.students().select(*L.STUDENT_COLUMNS)


def _profile(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    d = loaded(spark, data_dir)
    # Read by all four reports.
    return materialize(R.room_profile(d.rooms, d.students, as_of), "room-profile")


def room_student_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.room_student_count(_profile(spark, data_dir))


def top_5_youngest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_5_youngest_rooms(_profile(spark, data_dir))


def top_5_age_diff_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_5_age_diff_rooms(_profile(spark, data_dir))


def mixed_gender_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mixed_gender_rooms(_profile(spark, data_dir))


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_bundle(_profile(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_summary(report_bundle(spark, data_dir))


def _export(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    path = new_work_dir(spark, f"reports-{fmt}")
    E.write_document(report_bundle(spark, data_dir), path, fmt)
    return E.read_document(spark, path, fmt)


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(spark, data_dir, "json")


def export_reports_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return _export(spark, data_dir, "xml")


def students_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _fresh_store(spark, "students-clustered")
    rooms, students = feeds(spark, data_dir)
    apply_batches(store, rooms, students, students_writer=Y.write_clustered)
    return store.students().select(*L.STUDENT_COLUMNS)


def layout_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _fresh_store(spark, "students-layout")
    rooms, students = feeds(spark, data_dir)
    apply_batches(store, rooms, students, students_writer=Y.write_clustered)
    return Y.layout_stats(store.students())


def find_students(spark: SparkSession, data_dir: str, sex: str | None = "F", born_from: str | None = "2004-01-01 00:00:00",
                  born_before: str | None = "2004-04-01 00:00:00") -> DataFrame:
    """Students of one sex born in a stretch of time, from a copy of the table arranged for such searches."""
    path = new_work_dir(spark, "students-by-birth")
    Y.write_by_birth(final_students(spark, data_dir), path)
    stored = spark.read.schema("id INT, name STRING, birthday TIMESTAMP_NTZ, room_id INT, sex STRING, birth_year INT").parquet(path)
    return Y.find_by_birth(stored, sex, born_from, born_before).select(*L.STUDENT_COLUMNS)


def withdraw(spark: SparkSession, room_files: DataFrame, student_files: DataFrame, batches: tuple[int, ...], root: str) -> DataFrame:
    """Take whole batches back out of the loaded tables: write both tables under ``root`` as a load of all other files
    leaves them, and list every room and student whose row is gone or differs.

    What a withdrawn record had replaced comes back, and a student file naming a room that only withdrawn
    files created is now rejected.
    """
    before = L.load(room_files, student_files)
    store = DormStore(spark, root)
    store.ensure_tables()
    kept = ~F.col("batch_no").isin(*batches)
    apply_batches(store, room_files.where(kept), student_files.where(kept))
    parts = []
    for kind, old, new, columns in (("rooms", before.rooms, store.rooms(), L.ROOM_COLUMNS),
                                    ("students", before.students, store.students(), L.STUDENT_COLUMNS)):
        both = old.select("id", F.struct(*columns).alias("old")).join(new.select("id", F.struct(*columns).alias("new")), "id", "left")
        room = [F.col(f"{side}.room_id") if kind == "students" else F.lit(None).cast("int") for side in ("old", "new")]
        parts.append(both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
            F.lit(kind).alias("kind"), "id", F.when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
            F.col("old.name").alias("old_name"), F.col("new.name").alias("new_name"),
            room[0].alias("old_room_id"), room[1].alias("new_room_id")))
    return parts[0].unionByName(parts[1])


def withdraw_batches(spark: SparkSession, data_dir: str, batches: tuple[int, ...] = (6, 7)) -> DataFrame:
    return withdraw(spark, *feeds(spark, data_dir), batches, new_work_dir(spark, "withdrawn"))


def run_report_job(spark: SparkSession, room_files: DataFrame, student_files: DataFrame, root: str,
                   fmt: str = "json", as_of: str = AS_OF) -> dict[str, DataFrame]:
    """The whole dormitory job: load both feeds into the tables under ``root`` (created if
    absent), store students clustered by room, compute the four reports from the stored
    tables, write them as one JSON or XML document and write the per-report summary.

    An unknown format fails before anything is written.
    """
    fmt = E.check_format(fmt)
    store = DormStore(spark, f"{root}/tables")
    store.ensure_tables()
    apply_batches(store, room_files, student_files, students_writer=Y.write_clustered)
    profile = materialize(R.room_profile(store.rooms(), store.students(), as_of), "room-profile")
    bundle = R.report_bundle(profile)
    E.write_document(bundle, f"{root}/reports", fmt)
    summary = R.report_summary(bundle)
    summary.write.mode("errorifexists").json(f"{root}/summary/{uuid.uuid4().hex[:12]}")
    return {"bundle": E.read_document(spark, f"{root}/reports", fmt), "summary": summary}


def dorm_report_job(spark: SparkSession, data_dir: str, fmt: str = "json") -> DataFrame:
    root = new_work_dir(spark, "dorm-report-job")
    rooms, students = feeds(spark, data_dir)
    return run_report_job(spark, rooms, students, root, fmt)["bundle"]


def student_table_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared rules of the stored students table that do not hold: ``(id, rule, field)``.

    The load only writes valid records, so this is empty unless a table was changed by other
    means; it re-checks NOT NULL, name length, 32-bit ids, the sex domain, the primary key and
    the room reference on the stored rows.
    """
    store = _fresh_store(spark, "student-table-violations")
    apply_batches(store, *feeds(spark, data_dir))
    return K.student_table_violations(store.students().select(*L.STUDENT_COLUMNS), store.rooms().select("id"))
