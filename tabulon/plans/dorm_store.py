"""The rooms and students tables as versioned Parquet folders with a commit log.

Spark cannot overwrite a Parquet table it is reading, and plain Parquet has no MERGE. Every
load therefore writes complete new versions of both tables and then appends one commit
record naming them and the last batch they include. Readers take the newest commit, so they
see either the previous tables or the complete new ones. A commit also names the list of files
taken so far, so a later load applies each file once, however late it comes, and the records of
student files that wait for rooms still to be delivered.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOMS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("src_batch", T.LongType()), T.StructField("src_file", T.StringType()),
    T.StructField("src_pos", T.LongType()), T.StructField("first_batch", T.LongType()),
])
STUDENTS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("birthday", T.TimestampNTZType()), T.StructField("sex", T.StringType()),
    T.StructField("room_id", T.IntegerType()),
    T.StructField("src_batch", T.LongType()), T.StructField("src_file", T.StringType()),
    T.StructField("src_pos", T.LongType()),
])
FILES_SCHEMA = "kind STRING, file_id BIGINT"
WAITING_SCHEMA = (
    "file_id BIGINT, kind STRING, batch_no BIGINT, file_name STRING, records BIGINT, pos BIGINT, id INT, id_long BIGINT, "
    "name STRING, birthday TIMESTAMP_NTZ, sex STRING, room_ref BIGINT, birthday_raw STRING, has_birthday BOOLEAN, "
    "f_missing_key BOOLEAN, f_bad_id BOOLEAN, f_bad_sex BOOLEAN, f_bad_birthday BOOLEAN, f_bad_name BOOLEAN, "
    "f_bad_room_type BOOLEAN")
COMMIT_SCHEMA = ("seq BIGINT, last_batch BIGINT, rooms STRING, students STRING, files STRING, waiting STRING, "
                 "committed_at STRING")


class DormStore:
    """Both tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commits_path(self) -> str:
        return os.path.join(self.root, "_commits")

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(self._commits_path())

    def latest(self) -> dict | None:
        """The newest commit record (the log holds one small row per load)."""
        try:
            rows = self.commits().orderBy(F.desc("seq")).limit(1).collect()
        except AnalysisException as exc:
            # No commit log yet: the tables do not exist.
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise
        return rows[0].asDict() if rows else None

    def ensure_tables(self) -> dict:
        """Create both tables, empty, when absent; return the current commit."""
        current = self.latest()
        if current is None:
            empty_rooms = self.spark.createDataFrame([], ROOMS_SCHEMA)
            empty_students = self.spark.createDataFrame([], STUDENTS_SCHEMA)
            current = self.commit(empty_rooms, empty_students, last_batch=0,
                                  files=self.spark.createDataFrame([], FILES_SCHEMA),
                                  waiting=self.spark.createDataFrame([], WAITING_SCHEMA))
        return current

    def rooms(self) -> DataFrame:
        return self.spark.read.schema(ROOMS_SCHEMA).parquet(self.ensure_tables()["rooms"])

    def students(self) -> DataFrame:
        return self.spark.read.schema(STUDENTS_SCHEMA).parquet(self.ensure_tables()["students"])

    def files(self) -> DataFrame:
        """``(kind, file_id)`` of every file that a load has taken, applied or not."""
        return self.spark.read.schema(FILES_SCHEMA).parquet(self.ensure_tables()["files"])

    def waiting(self) -> DataFrame:
        """Checked records of student files that lack nothing but rooms."""
        return self.spark.read.schema(WAITING_SCHEMA).parquet(self.ensure_tables()["waiting"])

    def last_batch(self) -> int:
        return int(self.ensure_tables()["last_batch"])

    def commit(self, rooms: DataFrame, students: DataFrame, last_batch: int, students_writer=None,
               files: DataFrame | None = None, waiting: DataFrame | None = None) -> dict:
        """Write new versions of both tables, then the commit record that publishes them. Without
        ``files`` or ``waiting`` those of the last commit stay."""
        previous = self.latest()
        seq = 0 if previous is None else int(previous["seq"]) + 1
        tag = f"v{seq:06d}-{uuid.uuid4().hex[:8]}"
        rooms_path = os.path.join(self.root, "rooms", tag)
        students_path = os.path.join(self.root, "students", tag)
        rooms.select(*ROOMS_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(rooms_path)
        chosen = students.select(*STUDENTS_SCHEMA.fieldNames())
        if students_writer is None:
            chosen.write.mode("errorifexists").parquet(students_path)
        else:
            students_writer(chosen, students_path)
        notes = {}
        for name, table in (("files", files), ("waiting", waiting)):
            notes[name] = previous[name] if table is None else os.path.join(self.root, name, tag)
            if table is not None:
                table.write.mode("errorifexists").parquet(notes[name])
        record = notes | {"seq": seq, "last_batch": int(last_batch), "rooms": rooms_path, "students": students_path,
                  "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
        self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            os.path.join(self._commits_path(), tag))
        return record

    def truncate(self) -> dict:
        """Empty both tables (a new empty version of each), keeping the batch position."""
        current = self.ensure_tables()
        return self.commit(self.spark.createDataFrame([], ROOMS_SCHEMA), self.spark.createDataFrame([], STUDENTS_SCHEMA),
                           last_batch=int(current["last_batch"]))
