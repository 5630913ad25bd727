import datetime as dt
import json
import os

from pyspark.sql import types as T

from tabulon.plans import dorm_load as L
from tabulon.session import materialize
from tabulon.streaming import dorm_stream
from tabulon.streaming.dorm_stream import FILE_SCHEMA, StreamState, apply_arrivals, final_occupancy, room_occupancy
from tests.helpers import rows_of


def _file(file_id, kind, batch, body):
    return (file_id, f"{kind}/b{batch:02d}/{file_id}.json", batch, dt.datetime(2024, 9, batch), json.dumps(body))


import pytest


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_late_room_file_and_pending_student_file(spark, scratch, compact_every):
    # Made-up feed: the room of student 2 is created by a batch-2 room file that arrives last.
    rooms_b1 = _file(1, "rooms", 1, [{"id": 1, "name": "One"}])
    rooms_b2 = _file(2, "rooms", 2, [{"id": 2, "name": "Two"}, {"id": 1, "name": "One renamed"}])
    students_b3 = _file(3, "students", 3, [{"id": 1, "name": "a", "birthday": "2001-01-01", "sex": "M", "room": 1},
                                           {"id": 2, "name": "b", "birthday": "2002-02-02", "sex": "F", "room": 2}])
    students_b1 = _file(4, "students", 1, [{"id": 1, "name": "old", "birthday": "2001-01-01", "sex": "M",
                                            "room": None}])
    rooms_b4 = _file(5, "rooms", 4, [{"id": 3, "name": "Three"}])
    students_b2_bad = _file(6, "students", 2, [{"id": 9, "name": "x", "birthday": "2004", "sex": "M", "room": 1}])
    arrivals = [[rooms_b1], [students_b3, students_b1], [rooms_b4, students_b2_bad], [rooms_b2]]

    state = StreamState(spark, os.path.join(scratch, f"state-{compact_every}"))
    for epoch, files in enumerate(arrivals):
        kinds = [("rooms" if f[1].startswith("rooms") else "students",) + f for f in files]
        with_kind = T.StructType(FILE_SCHEMA.fields + [T.StructField("kind", T.StringType())])
        df = spark.createDataFrame([f[1:] + (f[0],) for f in kinds], with_kind)
        apply_arrivals(state, df, epoch, compact_every)

    everything = [f for files in arrivals for f in files]
    schema = FILE_SCHEMA
    room_files = spark.createDataFrame([f for f in everything if f[1].startswith("rooms")], schema)
    student_files = spark.createDataFrame([f for f in everything if f[1].startswith("students")], schema)
    batch = L.load(room_files, student_files)
    assert rows_of(final_occupancy(spark, state.root)) == rows_of(room_occupancy(batch.rooms, batch.students))
    assert sorted(rows_of(state.students().select("id", "name", "room_id"))) == [(1, "a", 1), (2, "b", 2)]
    assert sorted(rows_of(state.rooms().select("id", "name"))) == [(1, "One renamed"), (2, "Two"), (3, "Three")]


def test_arrived_records_are_staged_once(spark, scratch, monkeypatch):
    staged = {}

    def counted(df, name):
        kept = materialize(df, name)
        staged[name] = kept.count()
        return kept

    monkeypatch.setattr(dorm_stream, "materialize", counted)
    # Made-up feed: one room and a file of 50 students.
    students = [{"id": i, "name": "a", "birthday": "2001-01-01", "sex": "M", "room": 1} for i in range(50)]
    files = [_file(1, "rooms", 1, [{"id": 1, "name": "One"}]), _file(2, "students", 1, students)]
    with_kind = T.StructType(FILE_SCHEMA.fields + [T.StructField("kind", T.StringType())])
    state = StreamState(spark, os.path.join(scratch, "state"))
    apply_arrivals(state, spark.createDataFrame([f + (f[1].split("/")[0],) for f in files], with_kind), 0)
    assert rows_of(final_occupancy(spark, state.root)) == [(1, "One", 50)]
    assert [n for n in staged.values() if n >= 50] == [50]
