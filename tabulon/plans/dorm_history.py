"""What the tables no longer show: where students lived over time, and how the delivered files fared day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.plans.dorm import feeds, loaded
from tabulon.plans.dorm_load import DormLoad


def applied_students(load: DormLoad) -> DataFrame:
    """Records of all student files that the load applied."""
    applied = load.student_audit.where("accepted").select("file_id")
    return load.students_checked.join(applied, "file_id", "left_semi")


def room_stays(records: DataFrame) -> DataFrame:
    """``(id, from_batch, until_batch, room_id)``: one row per unbroken stretch of batches in one room.

    ``records`` are applied student records. Only the last record of a student in a batch counts, so a room
    left within the same batch leaves no trace. Having no room is a stay too; the last stay has no end. A
    student brings at most one row per batch to the window, however often the record was sent.
    """
    last = F.max_by(F.col("room_ref").cast("int"), F.struct("file_name", "pos"))
    state = records.groupBy("id", F.col("batch_no").alias("from_batch")).agg(last.alias("room_id"))
    in_order = Window.partitionBy("id").orderBy("from_batch")
    moved = F.lag("from_batch").over(in_order).isNull() | ~F.col("room_id").eqNullSafe(F.lag("room_id").over(in_order))
    return (state.withColumn("_moved", moved).where("_moved")
            .select("id", "from_batch", F.lead("from_batch").over(in_order).alias("until_batch"), "room_id"))


def student_room_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's stays, by the batches that began and ended them."""
    return room_stays(applied_students(loaded(spark, data_dir)))


def files_by_day(load: DormLoad, room_files: DataFrame, student_files: DataFrame) -> DataFrame:
    """``(day, applied, rejected, waiting)`` for each day on which a file of either feed arrived.

    Room files are applied or rejected when they arrive, and so are student files that break a rule of their
    own. Any other student file is applied on the first day on which every room it names has been created by a
    room file of its batch or an earlier one; until then, perhaps for ever, it waits. Each file's day follows from the days
    of the rooms it names, so no day has to be replayed.
    """
    arrived = (room_files.select(F.lit("rooms").alias("kind"), "file_id", F.to_date("received_at").alias("day"))
               .union(student_files.select(F.lit("students"), "file_id", F.to_date("received_at"))))
    room_days = load.room_audit.select("kind", "file_id", "accepted").join(arrived, ["kind", "file_id"])
    created = (load.rooms_checked.join(room_days.where("accepted").select("file_id", "day"), "file_id")
               .groupBy(F.col("id").cast("bigint").alias("room_ref"), F.col("batch_no").alias("of_batch")).agg(F.min("day").alias("created")))
    own = " OR ".join(c for c in load.students_checked.columns if c.startswith("f_"))
    faulty = load.students_checked.where(own).select("file_id").distinct().withColumn("faulty", F.lit(True))
    named = load.students_checked.where("room_ref IS NOT NULL").select("file_id", "batch_no", "room_ref").distinct()
    known = (named.join(created, "room_ref", "left").groupBy("file_id", "room_ref")
             .agg(F.min(F.when(F.col("of_batch") <= F.col("batch_no"), F.col("created"))).alias("created")))
    rooms = known.groupBy("file_id").agg(F.max("created").alias("last"), F.count_if(F.col("created").isNull()).alias("missing"))
    students = (load.student_files.select("file_id", F.col("records").isNull().alias("malformed")).join(arrived.where("kind = 'students'"), "file_id")
                .join(faulty, "file_id", "left").join(rooms, "file_id", "left"))
    rejected = F.col("malformed") | F.coalesce("faulty", F.lit(False))
    applied = F.when(~rejected & (F.coalesce("missing", F.lit(0)) == 0), F.greatest("day", "last"))
    # One row for each thing that happens to a file: it arrives and it is applied or rejected.
    one, none = F.lit(1), F.lit(0)
    event = lambda day, a, r, w: F.struct(day.alias("day"), a.alias("applied"), r.alias("rejected"), w.alias("waits"))
    events = room_days.select(event(F.col("day"), F.col("accepted").cast("int"), (~F.col("accepted")).cast("int"), none).alias("e")).union(
        students.select(F.explode(F.array(
            event(F.col("day"), none, rejected.cast("int"), (~rejected).cast("int")),
            event(applied, one, none, F.lit(-1)))).alias("e")))
    days = events.where("e.day IS NOT NULL").groupBy("e.day").agg(*[F.sum(f"e.{c}").alias(c) for c in ("applied", "rejected", "waits")])
    # One row per day goes through this window.
    return days.select("day", "applied", "rejected", F.sum("waits").over(Window.orderBy("day")).alias("waiting"))


def feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files applied, rejected and still waiting for rooms, by day of arrival."""
    return files_by_day(loaded(spark, data_dir), *feeds(spark, data_dir))
