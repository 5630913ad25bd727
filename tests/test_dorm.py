import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from tabulon.functions.timestamps import parse_iso_timestamp
from tabulon.plans import dorm as D
from tabulon.plans import dorm_load as L
from tabulon.sources.feeds import parse_elements
from tests import dorm_model as M
from tests.helpers import rows_of

AS_OF = dt.datetime(2025, 2, 28)


def _files(spark, data_dir, name):
    return [r.asDict() for r in spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).collect()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    rooms, students, audit = M.load(_files(spark, data_dir, "room_files"), _files(spark, data_dir, "student_files"))
    return data_dir, rooms, students, audit


def test_rooms_and_students_match_model(spark, case):
    data_dir, rooms, students, _ = case
    assert rows_of(D.final_rooms(spark, data_dir)) == sorted(((k, v) for k, v in rooms.items()), key=repr)
    want = sorted(((k,) + v for k, v in students.items()), key=repr)
    assert rows_of(D.final_students(spark, data_dir)) == want


def test_audit_matches_model(spark, case):
    data_dir, _, _, audit = case
    got = {r[0]: (r[1], r[3], r[4], r[5], r[6]) for r in D.load_audit(spark, data_dir).collect()}
    assert got == audit


def test_stored_loads_match_model(spark, case):
    data_dir, rooms, students, _ = case
    want = sorted(((k,) + v for k, v in students.items()), key=repr)
    assert rows_of(D.load_dorm_students(spark, data_dir)) == want
    assert rows_of(D.dorm_load_resume(spark, data_dir)) == want
    assert sorted(rows_of(D.load_dorm_rooms(spark, data_dir))) == sorted(rooms.items())


def test_reports_match_model(spark, case):
    data_dir, rooms, students, _ = case
    per_room = {}
    for sid, (name, b, sex, room) in students.items():
        if room is not None:
            per_room.setdefault(room, []).append((M.age(b, AS_OF), sex))
    counts = sorted((r, rooms[r], len(per_room.get(r, []))) for r in rooms)
    assert sorted(rows_of(D.room_student_count(spark, data_dir))) == counts
    avg = sorted(((sum(a for a, _ in v) / len(v), r) for r, v in per_room.items()))[:5]
    got = rows_of(D.top_5_youngest_rooms(spark, data_dir))
    assert sorted(got) == [(i + 1, r, rooms[r], round(a, 6)) for i, (a, r) in enumerate(avg)]
    spread = sorted(((-(max(a for a, _ in v) - min(a for a, _ in v)), r) for r, v in per_room.items()))[:5]
    got = rows_of(D.top_5_age_diff_rooms(spark, data_dir))
    assert sorted(got) == [(i + 1, r, rooms[r], float(-d)) for i, (d, r) in enumerate(spread)]
    mixed = sorted((r, rooms[r]) for r, v in per_room.items() if {"M", "F"} <= {s for _, s in v})
    assert sorted(rows_of(D.mixed_gender_rooms(spark, data_dir))) == mixed


# Made-up rooms and students for the hand-checked cases.
HAND_ROOMS = [{"id": 1, "name": "Room #1"}, {"id": 2, "name": "Room #2"}, {"id": 3, "name": "Room #3"},
              {"id": 4, "name": "A & <é>"}]
HAND_STUDENTS = [
    {"id": 1, "name": "s1", "birthday": "2000-02-28T00:00:00", "sex": "M", "room": 1},
    {"id": 2, "name": "s2", "birthday": "2000-02-29T00:00:00", "sex": "F", "room": 1},
    {"id": 3, "name": "s3", "birthday": "2000-02-28T10:00:00", "sex": "M", "room": 2},
    {"id": 4, "name": "s4", "birthday": "2010-01-01T00:00:00.000000", "sex": "M", "room": 2},
    {"id": 5, "name": "s5", "birthday": "2005-06-15", "sex": "F", "room": 3},
    {"id": 6, "name": "s6", "birthday": "1990-01-01T00:00:00", "sex": "F", "room": None},
]


def _feed(spark, bodies, first_id=0, prefix="f"):
    rows = [(first_id + i, f"{prefix}/b{b:02d}/{i}.json", b, dt.datetime(2024, 9, b), body)
            for i, (b, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, batch_no bigint, received_at timestamp, body string")


def test_bad_records_reject_whole_file(spark):
    # Deliberately broken bodies, made up for this test.
    good = [{"id": 1, "name": "r1"}]
    bad_bodies = [
        '[{"id": "2", "name": "x"}]', '[{"id": 3.0, "name": "x"}]', '[{"id": true, "name": "x"}]',
        '[{"id": null, "name": "x"}]', '[{"id": 3000000000, "name": "x"}]', '[{"id": 5, "name": null}]',
        json.dumps([{"id": 6, "name": "n" * 256}]), '[{"id": 7}]', "[1, 2", "[5]", '{"id": 1}',
    ]
    rooms = _feed(spark, [(1, json.dumps(good))] + [(2, b) for b in bad_bodies], 0, "rooms")
    d = L.load(rooms, rooms.limit(0))
    assert rows_of(d.rooms.select("id", "name")) == [(1, "r1")]
    audit = {r["file_id"]: r["rule"] for r in d.room_audit.collect()}
    assert audit == {0: None, 1: "bad_id", 2: "bad_id", 3: "bad_id", 4: "bad_id", 5: "bad_id", 6: "bad_name",
                     7: "bad_name", 8: "missing_key", 9: "malformed", 10: "missing_key", 11: "malformed"}


def test_student_rules(spark):
    # Made-up student records, each breaking one rule.
    rooms = _feed(spark, [(1, json.dumps(HAND_ROOMS))], 0, "rooms")
    base = {"id": 10, "name": "x", "birthday": "2004-01-07", "sex": "M", "room": 1}
    cases = {
        "no_room": ({k: v for k, v in base.items() if k != "room"}, "missing_key"),
        "null_room": (dict(base, room=None), None),
        "text_room": (dict(base, room="2"), None),
        "sex_m": (dict(base, sex="m"), "bad_sex"),
        "sex_null": (dict(base, sex=None), "bad_sex"),
        "bday_year": (dict(base, birthday="2004"), "bad_birthday"),
        "bday_short": (dict(base, birthday="2004-1-7"), "bad_birthday"),
        "bday_feb30": (dict(base, birthday="2004-02-30"), "bad_birthday"),
        "bday_null": (dict(base, birthday=None), "bad_birthday"),
        "room_99": (dict(base, room=99), "bad_room"),
        "room_float": (dict(base, room=3.0), "bad_room"),
    }
    bodies = [(1, json.dumps([c])) for c, _ in cases.values()]
    d = L.load(rooms, _feed(spark, bodies, 100, "students"))
    audit = {r["file_id"] - 100: r["rule"] for r in d.student_audit.collect()}
    assert audit == {i: rule for i, (_, rule) in enumerate(cases.values())}


def test_last_record_wins_and_counts(spark):
    rooms = _feed(spark, [(1, json.dumps(HAND_ROOMS))], 0, "rooms")
    body = json.dumps([{"id": 1, "name": "a", "birthday": "2001-01-01", "sex": "M", "room": 2},
                       {"id": 1, "name": "b", "birthday": "2001-01-01", "sex": "M", "room": None}])
    d = L.load(rooms, _feed(spark, [(1, body)], 100, "students"))
    assert rows_of(d.students.select("id", "name", "room_id")) == [(1, "b", None)]
    assert [r["records"] for r in d.student_audit.collect()] == [2]


def test_only_whole_json_arrays_are_read(spark):
    # Made-up bodies: valid, text after the array, cut short, an object, and one very long string.
    long = "x" * 25_000_000
    bodies = ['[{"id": 1}]', '[{"id": 1}] xyz', '[{"id": 1}][{"id": 2}]', '[{"id": 1}]]', '[{"id": 1}', '{"id": 1}', "[]",
              f'[{{"id": 1, "note": "{long}"}}]']
    files = spark.createDataFrame([(i, f"f{i}", 1, b) for i, b in enumerate(bodies)],
                                  "file_id bigint, file_name string, batch_no bigint, body string")
    got = {r["file_id"]: r["records"] for r in parse_elements(files, "rooms").select("file_id", "records").collect()}
    assert got == {0: 1, 1: None, 2: None, 3: None, 4: None, 5: None, 6: 0, 7: 1}


def test_line_end_is_no_part_of_a_birthday(spark):
    texts = spark.createDataFrame([("2004-01-07",), ("2004-01-07\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_iso_timestamp(F.col("t"))).collect()] == [False, True]


def test_single_feed_jobs_need_one_table(spark, sf0001, scratch):
    for table, job in (("room_files", D.room_record_violations), ("student_files", D.parse_birthdays)):
        folder = os.path.join(scratch, table)
        os.makedirs(folder)
        shutil.copy(os.path.join(sf0001, f"{table}.parquet"), folder)
        assert rows_of(job(spark, folder)) == rows_of(job(spark, sf0001))


def test_late_files_are_applied(spark, sf001):
    # Each run must leave what one load of all files received so far gives.
    files = {name: _files(spark, sf001, name) for name in ("room_files", "student_files")}
    want, before = [], {}
    for run, time in enumerate([dt.datetime(2024, 9, 3), dt.datetime(2024, 9, 11, 6), dt.datetime.max], 1):
        _, after, _ = M.load(*([f for f in x if f["received_at"].replace(tzinfo=None) < time] for x in files.values()))
        want += [(run, i, "changed" if i in before else "added", before[i][3] if i in before else None, row[3])
                 for i, row in after.items() if before.get(i) != row]
        before = after
    assert rows_of(D.repeated_load_changes(spark, sf001)) == sorted(want, key=repr)


def test_members_are_taken_out_of_a_record_once(spark, sf0001):
    """The rules name each member often; reading it anew for each would take most of a load's time."""
    files = spark.read.parquet(f"{sf0001}/student_files.parquet")
    plan = L.checked_students_base(parse_elements(files, "students"))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$.{key}") for key in L.STUDENT_KEYS] == [1] * len(L.STUDENT_KEYS)
