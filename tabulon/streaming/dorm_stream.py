"""Keep the rooms and students tables current while feed files arrive as a stream.

Files may arrive late, after files of later batches. The batch-ordered result is still
reached because every step is order-free:

- a record replaces the stored one only if it is later in (batch, file, pos): ``max_by``;
- a room exists for batch b once any applied room file of batch <= b named it, and such
  files only ever add rooms;
- a student file that passes every rule except room existence waits in a pending table
  until each room it names exists for its batch, and is applied then. Files still waiting
  when the stream ends are the ones a batch-ordered load would reject.

Each micro-batch appends only its own deltas, keyed by its epoch, and then a commit record:
a retried epoch overwrites its own partial output, readers merge only committed epochs, and
the cost of an epoch follows what arrived rather than the size of the tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.plans import dorm_load as L
from tabulon.plans.dorm_store import ROOMS_SCHEMA, STUDENTS_SCHEMA
from tabulon.session import materialize
from tabulon.sources.feeds import file_rows, parse_elements

FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("batch_no", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
PENDING_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("batch_no", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("pos", T.LongType()),
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("birthday", T.TimestampNTZType()), T.StructField("sex", T.StringType()),
    T.StructField("room_ref", T.LongType()),
])
COMMIT_SCHEMA = "epoch BIGINT, attempt STRING, base BOOLEAN"

# Epochs between compactions of the stream state.
COMPACT_EVERY = 16


class StreamState:
    """Append-only state under ``root``. Each attempt at an epoch writes the applied room and
    student records and the student files still waiting to its own folders
    (``<table>/epoch=N/attempt=A``) and then a commit record naming (N, A).

    The current tables are the last-wins merge of all committed deltas (merge on read), so an
    epoch writes only what arrived, not the whole table; an attempt that failed before its
    commit is never read, and nothing is deleted. ``compact`` folds the deltas into one
    epoch when they pile up.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str, epoch: int | None = None, attempt: str | None = None) -> str:
        base = os.path.join(self.root, name)
        if epoch is None:
            return base
        return os.path.join(base, f"epoch={epoch}", f"attempt={attempt}")

    def committed(self) -> DataFrame:
        """``(epoch, attempt, base)`` of the committed attempts that make up the tables: the
        newest compacted base and every attempt of a later epoch."""
        try:
            commits = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                       .json(self._path("_commits")))
            commits.limit(1).collect()
        except AnalysisException as exc:
            # No commit yet: empty state.
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise
        commits = commits.select("epoch", "attempt", F.coalesce("base", F.lit(False)).alias("base")).distinct()
        newest = commits.filter("base").orderBy(F.desc("epoch"), F.desc("attempt")).limit(1).collect()
        if not newest:
            return commits
        epoch, attempt = newest[0]["epoch"], newest[0]["attempt"]
        return commits.filter((F.col("epoch") > epoch) | ((F.col("epoch") == epoch) & (F.col("attempt") == attempt)))

    def _deltas(self, name: str, schema: T.StructType) -> DataFrame:
        done = self.committed()
        with_keys = T.StructType(schema.fields + [T.StructField("epoch", T.LongType()),
                                                  T.StructField("attempt", T.StringType())])
        if not done.limit(1).collect():
            return self.spark.createDataFrame([], with_keys)
        deltas = self.spark.read.schema(with_keys).option("basePath", self._path(name)).parquet(self._path(name))
        return deltas.join(F.broadcast(done.select("epoch", "attempt")), ["epoch", "attempt"], "left_semi")

    def rooms(self) -> DataFrame:
        deltas = self._deltas("rooms", ROOMS_SCHEMA)
        first = deltas.groupBy("id").agg(F.min("first_batch").alias("first_batch"))
        return L.last_wins(deltas, "id", ["name"]).join(first, "id")

    def students(self) -> DataFrame:
        return L.last_wins(self._deltas("students", STUDENTS_SCHEMA), "id", ["name", "birthday", "sex", "room_id"])

    def pending(self) -> DataFrame:
        latest = self.committed().orderBy(F.desc("epoch"), F.desc("base"), F.desc("attempt")).limit(1).collect()
        if not latest:
            return self.spark.createDataFrame([], PENDING_SCHEMA)
        return self.spark.read.schema(PENDING_SCHEMA).parquet(
            self._path("pending", latest[0]["epoch"], latest[0]["attempt"]))

    def commit(self, epoch: int, rooms: DataFrame, students: DataFrame, pending: DataFrame,
               base: bool = False) -> None:
        """Write this attempt's deltas to fresh folders, then the commit record. A ``base``
        commit holds the whole tables and hides every earlier commit from readers."""
        attempt = uuid.uuid4().hex[:12]
        rooms.select(*ROOMS_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(
            self._path("rooms", epoch, attempt))
        students.select(*STUDENTS_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(
            self._path("students", epoch, attempt))
        pending.select(*PENDING_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(
            self._path("pending", epoch, attempt))
        self.spark.createDataFrame([(epoch, attempt, base)], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            os.path.join(self._path("_commits"), f"epoch={epoch}-{attempt}"))

    def compact(self, epoch: int) -> None:
        """Fold the current tables into one base commit at ``epoch``; readers then skip every
        earlier delta. Nothing is deleted."""
        rooms = materialize(self.rooms(), "stream-compact-rooms")
        students = materialize(self.students(), "stream-compact-students")
        self.commit(epoch, rooms, students, self.pending(), base=True)


def apply_arrivals(state: StreamState, arrived: DataFrame, epoch: int,
                   compact_every: int = COMPACT_EVERY) -> None:
    """Validate one micro-batch of arrived files (both feeds, column ``kind``) and commit its
    deltas: newly applied rooms and students, and the student files still waiting."""
    rooms, pending = materialize(state.rooms(), "stream-rooms"), state.pending()
    room_files = arrived.filter(F.col("kind") == "rooms").drop("kind")
    student_files = arrived.filter(F.col("kind") == "students").drop("kind")

    rall = materialize(L.checked_rooms(parse_elements(room_files, "rooms")), "stream-rooms-checked")
    rchecked = rall.filter(F.col("pos").isNotNull())
    raudit = L.file_audit(file_rows(rall), rchecked)
    raccepted = rchecked.join(raudit.filter("accepted").select("file_id"), "file_id", "left_semi")
    new_first = L.room_first_batches(raccepted)
    room_delta = L.last_wins(L.with_provenance(raccepted), "id", ["name"]).join(new_first, "id")
    first = rooms.select("id", "first_batch").unionByName(new_first).groupBy("id").agg(
        F.min("first_batch").alias("first_batch"))

    own_rules = (F.col("f_missing_key") | F.col("f_bad_id") | F.col("f_bad_sex") | F.col("f_bad_birthday") | F.col("f_bad_name")
                 | F.col("f_bad_room_type"))
    typed = L.checked_students_base(parse_elements(student_files, "students"))
    sall = materialize(typed.select(*PENDING_SCHEMA.fieldNames(), (F.col("records").isNull() | own_rules).alias("_fail")),
                       "stream-students-checked")
    failing_files = materialize(sall.filter("_fail").select("file_id").distinct(), "stream-failing")
    self_valid = sall.filter(F.col("pos").isNotNull()).join(failing_files, "file_id", "left_anti")
    waiting = pending.unionByName(self_valid.select(*PENDING_SCHEMA.fieldNames()))

    # Only the rooms that each file names are looked up. The records themselves are read once more, to be stored.
    refs = waiting.filter(F.col("room_ref").isNotNull()).select("file_id", "batch_no", "room_ref").distinct()
    in_time = F.coalesce(F.col("first_batch") <= F.col("batch_no"), F.lit(False))
    blocked = materialize(refs.join(first, refs["room_ref"] == first["id"], "left").filter(~in_time).select("file_id").distinct(),
                          "stream-blocked")
    ready = waiting.join(blocked, "file_id", "left_anti")
    still_waiting = waiting.join(blocked, "file_id", "left_semi")
    # Readers merge all deltas, so the last record of each student is not sought here.
    student_delta = L.with_provenance(ready).withColumn("room_id", F.col("room_ref").cast("int"))
    state.commit(epoch, room_delta, student_delta, still_waiting)
    if compact_every and epoch > 0 and epoch % compact_every == 0:
        state.compact(epoch)


def start_feed_stream(spark: SparkSession, rooms_landing: str, students_landing: str, state_root: str,
                      checkpoint: str, files_per_trigger: int = 1, every: str | None = None,
                      compact_every: int = COMPACT_EVERY):
    """Start the stream over two landing folders of Parquet feed files; returns the query.

    Without ``every`` the query processes what has landed and stops (``availableNow``);
    with ``every`` (such as ``"5 minutes"``) it keeps running on that processing-time trigger.
    """
    def stream(path: str, kind: str) -> DataFrame:
        return (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(path).withColumn("kind", F.lit(kind)))

    state = StreamState(spark, state_root)
    arrivals = stream(rooms_landing, "rooms").unionByName(stream(students_landing, "students"))
    writer = (arrivals.writeStream.foreachBatch(lambda df, epoch: apply_arrivals(state, df, epoch, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """room_id, room_name, student_count (0 for an empty room)."""
    counts = students.filter(F.col("room_id").isNotNull()).groupBy("room_id").agg(
        F.count(F.lit(1)).alias("student_count"))
    named = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    return named.join(counts, "room_id", "left").select(
        "room_id", "room_name", F.coalesce("student_count", F.lit(0)).cast("bigint").alias("student_count"))


def final_occupancy(spark: SparkSession, state_root: str) -> DataFrame:
    state = StreamState(spark, state_root)
    return room_occupancy(state.rooms(), state.students())
