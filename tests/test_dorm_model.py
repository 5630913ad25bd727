"""The feed queries without reference SQL, checked against the plain-Python model."""

import datetime as dt
import os

import pytest

from tabulon.plans import dorm as D
from tests import dorm_model as M
from tests.helpers import rows_of

AS_OF = dt.datetime(2025, 2, 28)


def _files(spark, data_dir, name):
    return [r.asDict() for r in spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).collect()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def feed(request, spark):
    data_dir = request.getfixturevalue(request.param)
    rooms_f, students_f = _files(spark, data_dir, "room_files"), _files(spark, data_dir, "student_files")
    rooms, students, _ = M.load(rooms_f, students_f)
    return data_dir, rooms_f, students_f, rooms, students


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_violation_lists(spark, feed):
    data_dir, rooms_f, students_f, rooms, _ = feed
    assert _set(D.room_record_violations(spark, data_dir)) == M.violations(rooms_f, "rooms")
    assert _set(D.student_record_violations(spark, data_dir)) == M.violations(students_f, "students", set(rooms))


def test_birthdays(spark, feed):
    data_dir, _, students_f, _, _ = feed
    assert _set(D.parse_birthdays(spark, data_dir)) == M.birthdays(students_f)


def test_duplicates_and_orphans(spark, feed):
    data_dir, rooms_f, students_f, rooms, _ = feed
    want = M.duplicate_ids(rooms_f, "rooms") | M.duplicate_ids(students_f, "students")
    assert _set(D.duplicate_ids_in_files(spark, data_dir)) == want
    assert _set(D.orphan_room_refs(spark, data_dir)) == M.orphans(students_f, set(rooms))


def test_ages(spark, feed):
    data_dir, _, _, _, students = feed
    want = {(sid, M.age(b, AS_OF)) for sid, (_, b, _, _) in students.items()}
    assert _set(D.student_ages(spark, data_dir)) == want


def test_clustered_layout_laws(spark, feed):
    data_dir, _, _, _, students = feed
    stored = D.students_clustered_layout(spark, data_dir)
    assert len(rows_of(stored)) == len(students)
    stats = D.layout_stats(spark, data_dir).collect()
    assert sum(r["row_count"] for r in stats) == len(students)
    assert len({r["file_path"] for r in stats}) == len(stats)
    rooms_in_students = {v[3] for v in students.values() if v[3] is not None}
    for room in rooms_in_students:
        assert any(r["min_room_id"] is not None and r["min_room_id"] <= room <= r["max_room_id"] for r in stats)
    sizes = [r["size_bytes"] for r in stats]
    assert sizes == sorted(sizes, reverse=True)
