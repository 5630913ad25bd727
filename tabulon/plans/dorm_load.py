"""Validate the rooms and students feeds and upsert them into the two tables.

Rules (a file is applied only when every element passes; a rejected file changes nothing):

- rooms: each element is an object with keys ``id`` and ``name``; ``id`` is a JSON integer
  (not a boolean, text or 3.0) in the signed 32-bit range; ``name`` is a string of at most
  255 characters.
- students: keys ``id``, ``name``, ``birthday``, ``sex`` and ``room``; ``id`` and ``name`` as
  for rooms; ``sex`` is exactly M or F; ``birthday`` is strict ISO-8601 text naming a real
  instant; ``room`` is null, or an integer or integer text naming a room that exists once
  the room files of the same and earlier batches are applied.

Files apply in order of (batch_no, file_name) and records in array order, so the last record
for an id wins. This is an order-free aggregate: ``max_by(record, (batch, file, pos))`` per
id, merged map-side, so a hot id costs one partial row per task. Room existence for a
student file is a join against the first batch that created each room; the join goes
through the distinct (file, room) references, so the one room that a tenth of all students
name never gathers its records in one task.

Stored tables keep each row's provenance (``src_batch``, ``src_file``, ``src_pos``), which
lets later loads, restarts and late arrivals merge with the same last-wins rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions import jsonvalues as J
from tabulon.functions.timestamps import parse_iso_timestamp
from tabulon.operators.joins import checked_broadcast
from tabulon.session import materialize
from tabulon.sources.feeds import file_rows, parse_elements

ROOM_KEYS = ("id", "name")
STUDENT_KEYS = ("id", "name", "birthday", "sex", "room")
ROOM_RULES = ("missing_key", "bad_id", "bad_name")
STUDENT_RULES = ("missing_key", "bad_id", "bad_sex", "bad_birthday", "bad_name", "bad_room")
MAX_NAME = 255
ORDER = ["src_batch", "src_file", "src_pos"]
ROOM_COLUMNS = ["id", "name"]
STUDENT_COLUMNS = ["id", "name", "birthday", "sex", "room_id"]


def _members(elements: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``elements`` with ``_object``, whether ``el`` is a JSON object, and its member of each key as ``_<key>``.

    The rules name each member many times. As columns of a step of its own they are taken out of ``el`` once.
    """
    el = F.col("el")
    return elements.select("*", J.is_object(el).alias("_object"), *[J.field(el, k).alias(f"_{k}") for k in keys])


def _present(key: str) -> Column:
    return F.col("_object") & F.col(f"_{key}").isNotNull()


def _missing(keys: tuple[str, ...]) -> Column:
    missing = ~F.col("_object")
    for k in keys:
        missing = missing | F.col(f"_{k}").isNull()
    return missing


def _name_ok(name: Column) -> Column:
    return F.coalesce(name.isNotNull() & (F.char_length(name) <= MAX_NAME), F.lit(False))


def checked_rooms(elements: DataFrame) -> DataFrame:
    """Room elements with typed values and ``rules``: failing rule names in test order."""
    typed = _members(elements, ROOM_KEYS).select(
        "*", J.as_json_integer(F.col("_id"), "int").alias("id"), J.as_string(F.col("_name")).alias("name"))
    bad = {
        "missing_key": _missing(ROOM_KEYS),
        "bad_id": _present("id") & F.col("id").isNull(),
        "bad_name": _present("name") & ~_name_ok(F.col("name")),
    }
    rules = F.array_compact(F.array(*[F.when(bad[r] & F.col("pos").isNotNull(), F.lit(r)) for r in ROOM_RULES]))
    return typed.select(
        "file_id", "kind", "batch_no", "file_name", "records", "pos", "id", "name", rules.alias("rules"))


def checked_students_base(elements: DataFrame) -> DataFrame:
    """Student elements with typed values and every rule flag except room existence."""
    room, room_text = F.col("_room"), F.col("_room_text")
    typed = _members(elements, STUDENT_KEYS).select(
        "*", J.as_json_integer(F.col("_id"), "bigint").alias("id_long"), J.as_string(F.col("_name")).alias("name"),
        J.as_string(F.col("_sex")).alias("sex"), J.as_string(F.col("_birthday")).alias("birthday_raw"),
        J.as_json_integer(room, "bigint").alias("_room_number"), J.as_string(room).alias("_room_text"))
    from_text = F.when(room_text.rlike(r"^[+-]?[0-9]+\z"), room_text.try_cast("bigint"))
    read = typed.select(
        "*", F.col("id_long").try_cast("int").alias("id"), parse_iso_timestamp(F.col("birthday_raw")).alias("birthday"),
        F.coalesce(F.col("_room_number"), from_text).alias("room_ref"))
    return read.select(
        "file_id", "kind", "batch_no", "file_name", "records", "pos", "id", "id_long", "name", "birthday", "sex",
        "room_ref", "birthday_raw",
        _present("birthday").alias("has_birthday"),
        (_missing(STUDENT_KEYS) & F.col("pos").isNotNull()).alias("f_missing_key"),
        (_present("id") & F.col("id").isNull()).alias("f_bad_id"),
        (_present("sex") & ~F.coalesce(F.col("sex").isin("M", "F"), F.lit(False))).alias("f_bad_sex"),
        (_present("birthday") & F.col("birthday").isNull()).alias("f_bad_birthday"),
        (_present("name") & ~_name_ok(F.col("name"))).alias("f_bad_name"),
        (_present("room") & ~J.is_json_null(room) & F.col("room_ref").isNull()).alias("f_bad_room_type"),
    )


def room_first_batches(accepted_rooms: DataFrame) -> DataFrame:
    """``(id, first_batch)``: the first batch in which an applied file named each room."""
    return accepted_rooms.groupBy("id").agg(F.min("batch_no").alias("first_batch"))


def with_room_existence(students: DataFrame, first_batches: DataFrame) -> DataFrame:
    """Add ``room_known`` (the room exists in the final rooms) and ``room_known_then`` (it
    exists once the room files of the student's batch and earlier ones are applied).

    The distinct (file, batch, room) references, not the records, are checked against the
    rooms; a room that a tenth of all students name appears once per file there. Only the
    references that fail (few) go back to the records, as a broadcast after a size check, so
    the records themselves are not shuffled for this test.
    """
    refs = students.filter(F.col("room_ref").isNotNull()).select("file_id", "batch_no", "room_ref").distinct()
    flags = refs.join(first_batches, refs["room_ref"] == first_batches["id"], "left").select(
        "file_id", "room_ref",
        F.col("first_batch").isNotNull().alias("_known"),
        F.coalesce(F.col("first_batch") <= F.col("batch_no"), F.lit(False)).alias("_known_then"),
    )
    suspects = checked_broadcast(flags.filter(~F.col("_known_then")))
    has_ref = F.col("room_ref").isNotNull()
    return (
        students.join(suspects, ["file_id", "room_ref"], "left")
        .withColumn("room_known", F.when(has_ref, F.coalesce(F.col("_known"), F.lit(True))))
        .withColumn("room_known_then", F.when(has_ref, F.coalesce(F.col("_known_then"), F.lit(True))))
        .drop("_known", "_known_then")
    )


def student_rules(students: DataFrame, as_loaded: bool) -> Column:
    """Failing rule names in test order; room existence as of the batch when ``as_loaded``,
    else against the final rooms."""
    known = F.col("room_known_then") if as_loaded else F.col("room_known")
    bad_room = F.col("f_bad_room_type") | (F.col("room_ref").isNotNull() & ~F.coalesce(known, F.lit(False)))
    bad_room = bad_room & F.col("pos").isNotNull()
    flags = {
        "missing_key": F.col("f_missing_key"), "bad_id": F.col("f_bad_id"), "bad_sex": F.col("f_bad_sex"),
        "bad_birthday": F.col("f_bad_birthday"), "bad_name": F.col("f_bad_name"), "bad_room": bad_room,
    }
    return F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in STUDENT_RULES]))


def violations(files: DataFrame, checked: DataFrame) -> DataFrame:
    """``(file_id, pos, rule)``: one row per failing rule of each element, plus one
    'malformed' row (pos NULL) per file whose body is not a JSON array."""
    malformed = files.filter(F.col("records").isNull()).select(
        "file_id", F.lit(None).cast("bigint").alias("pos"), F.lit("malformed").alias("rule"))
    per_rule = checked.select("file_id", "pos", F.explode("rules").alias("rule"))
    return malformed.unionByName(per_rule)


def file_audit(files: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per file: records, accepted, first failing rule of the lowest failing pos."""
    first = checked.filter(F.size("rules") > 0).groupBy("file_id").agg(
        F.min(F.struct(F.col("pos"), F.element_at("rules", 1).alias("rule"))).alias("_first"))
    joined = files.join(first, "file_id", "left")
    malformed = F.col("records").isNull()
    return joined.select(
        "file_id", "kind", "batch_no", "records",
        (~malformed & F.col("_first").isNull()).alias("accepted"),
        F.when(malformed, F.lit("malformed")).otherwise(F.col("_first.rule")).alias("rule"),
        F.when(~malformed, F.col("_first.pos")).alias("pos"),
        "file_name",
    )


def last_wins(records: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per ``key``: the values of the record latest in (src_batch, src_file, src_pos)."""
    order = F.struct(*[F.col(c) for c in ORDER])
    latest = F.max_by(F.struct(*[F.col(c) for c in values + ORDER]), order).alias("_r")
    return records.groupBy(key).agg(latest).select(key, *[F.col(f"_r.{c}").alias(c) for c in values + ORDER])


def with_provenance(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("batch_no", "src_batch").withColumnRenamed("file_name", "src_file").withColumnRenamed(
        "pos", "src_pos")


@dataclass
class DormLoad:
    """The batch-ordered load of both feeds, as lazy DataFrames.

    ``rooms`` and ``students`` carry provenance columns; ``rooms`` also ``first_batch``.
    """

    room_files: DataFrame
    student_files: DataFrame
    rooms_checked: DataFrame
    students_checked: DataFrame
    room_audit: DataFrame
    student_audit: DataFrame
    rooms: DataFrame
    students: DataFrame
    waiting: DataFrame


def load(room_files: DataFrame, student_files: DataFrame, known_rooms: DataFrame | None = None,
         waited: DataFrame | None = None) -> DormLoad:
    """``load_elements`` of the bodies of both feeds."""
    return load_elements(parse_elements(room_files, "rooms"), parse_elements(student_files, "students"), known_rooms, waited)


def load_elements(room_elements: DataFrame, student_elements: DataFrame, known_rooms: DataFrame | None = None,
                  waited: DataFrame | None = None) -> DormLoad:
    """Validate the parsed elements of both feeds and apply the accepted files.

    ``known_rooms`` (``id``, ``first_batch``) adds rooms loaded before these files, and ``waited`` the
    ``waiting`` records of earlier loads, whose files are tried again. ``waiting`` holds the records of
    student files that break no rule but that their rooms exist.
    """
    # Each body is parsed once. The typed, checked elements are stored in the shared
    # checkpoint folder because the audit, the violations, the room existence join and the
    # upsert all read them.
    rchecked = materialize(checked_rooms(room_elements), "rooms-checked")
    rparsed = file_rows(rchecked)
    rchecked = rchecked.filter(F.col("pos").isNotNull())
    raudit = file_audit(rparsed, rchecked)
    accepted_room_ids = raudit.filter("accepted").select("file_id")
    raccepted = rchecked.join(accepted_room_ids, "file_id", "left_semi")
    first = room_first_batches(raccepted)
    if known_rooms is not None:
        first = first.unionByName(known_rooms.select("id", "first_batch")).groupBy("id").agg(
            F.min("first_batch").alias("first_batch"))
    typed = materialize(checked_students_base(student_elements), "students-typed")
    if waited is not None:
        typed = typed.unionByName(waited)
    sbase = with_room_existence(typed, first)
    schecked = sbase.withColumn("rules", student_rules(sbase, as_loaded=True)).withColumn(
        "final_rules", student_rules(sbase, as_loaded=False))
    sparsed = file_rows(typed)
    schecked = schecked.filter(F.col("pos").isNotNull())
    # Small: one row per file. Staged, so that the rooms are looked up once.
    saudit = materialize(file_audit(sparsed, schecked), "student-audit")
    records = typed.filter(F.col("pos").isNotNull())
    saccepted = records.join(saudit.filter("accepted").select("file_id"), "file_id", "left_semi")
    own = " OR ".join(c for c in typed.columns if c.startswith("f_"))
    refused = records.join(saudit.filter("NOT accepted AND records IS NOT NULL").select("file_id"), "file_id", "left_semi")
    waiting = refused.join(refused.filter(own).select("file_id").distinct(), "file_id", "left_anti")
    rooms = last_wins(with_provenance(raccepted), "id", ["name"]).join(first, "id")
    students = last_wins(
        with_provenance(saccepted).withColumn("room_id", F.col("room_ref").cast("int")), "id",
        ["name", "birthday", "sex", "room_id"])
    return DormLoad(rparsed, sparsed, rchecked, schecked, raudit, saudit, rooms, students, waiting)


def merge_tables(stored: DataFrame, incoming: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Last-wins merge of a stored table (with provenance) and newly applied rows."""
    cols = [key] + values + ORDER
    return last_wins(stored.select(*cols).unionByName(incoming.select(*cols)), key, values)
