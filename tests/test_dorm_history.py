"""Stays of students and repaired files against the plain-Python model of the feeds."""

import datetime as dt
import os

import pytest

from tabulon.plans import dorm as D
from tabulon.plans import dorm_history as H
from tabulon.plans import dorm_repair as P
from tabulon.plans import layout as Y
from tabulon.plans.dorm import feeds
from tests import dorm_model as M


def files_of(spark, data_dir):
    return [[r.asDict() for r in spark.read.parquet(os.path.join(data_dir, f"{n}_files.parquet")).collect()] for n in ("room", "student")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stays_equal_a_load_after_every_batch(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rooms, students = files_of(spark, data_dir)
    want, now = {}, {}
    for batch in sorted({f["batch_no"] for f in rooms + students}):
        state = M.load([f for f in rooms if f["batch_no"] <= batch], [f for f in students if f["batch_no"] <= batch])[1]
        for i, (*_, room) in state.items():
            if i not in now or now[i][1] != room:
                if i in now:
                    want[i, now[i][0]] = (batch, now[i][1])
                now[i] = batch, room
    want |= {(i, start): (None, room) for i, (start, room) in now.items()}
    got = {(r["id"], r["from_batch"]): (r["until_batch"], r["room_id"]) for r in H.student_room_history(spark, data_dir).collect()}
    assert got == want and len(want) > len(now)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_only_bad_records_are_cut_out(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    rooms, students = files_of(spark, data_dir)
    first, names, want, cut = {}, {}, {}, {}
    rejected = {i for i, a in M.load(rooms, students)[2].items() if a[0] == "students" and not a[2]}
    order = sorted([(f["batch_no"], k, f["file_name"], f) for k, files in enumerate((rooms, students)) for f in files], key=lambda e: e[:3])
    for batch, kind, _, f in order:
        for pos, el in enumerate(M.parse(f["body"]) or []):
            rules = M.student_rules(el, lambda ref: first.get(ref, batch + 1) <= batch) if kind else M.room_rules(el)
            if rules:
                cut[("rooms", "students")[kind], f["file_id"], pos] = rules
            elif kind:
                room = None if el["room"] is None else M.room_ref(el["room"])
                want[el["id"]] = (el["name"], M.parse_birthday(el["birthday"]), el["sex"], room, f["file_id"] in rejected)
            else:
                names[el["id"]] = el["name"]
                first.setdefault(el["id"], batch)
    done = P.repair(spark, *feeds(spark, data_dir), os.path.join(scratch, "tables"))
    assert {r["id"]: tuple(r)[1:] for r in done.recovered.collect()} == want and any(r[4] for r in want.values())
    assert {r["id"]: r["name"] for r in done.store.rooms().collect()} == names
    found = done.cut_out.collect()
    assert {(r["kind"], r["file_id"], r["pos"]): r["rules"] for r in found} == cut and len(found) == len(cut)
    assert all(r["record"] for r in found)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_withdrawn_batches(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    rooms, students = files_of(spark, data_dir)
    before = M.load(rooms, students)[:2]
    after = M.load(*([f for f in files if f["batch_no"] not in (6, 7)] for files in (rooms, students)))[:2]
    want = set()
    for i, old in before[0].items():
        new = after[0].get(i)
        if new != old:
            want.add(("rooms", i, "removed" if i not in after[0] else "changed", old, new, None, None))
    for i, old in before[1].items():
        new = after[1].get(i)
        if new != old:
            want.add(("students", i, "changed" if new else "removed", old[0], new and new[0], old[3], new and new[3]))
    got = [tuple(r) for r in D.withdraw(spark, *feeds(spark, data_dir), (6, 7), os.path.join(scratch, "kept")).collect()]
    assert set(got) == want and len(got) == len(want) and want


def test_search_by_birth_skips_files(spark, sf001, scratch):
    students = D.final_students(spark, sf001)
    path = os.path.join(scratch, "by-birth")
    Y.write_by_birth(students, path)
    stored = spark.read.schema("id INT, name STRING, birthday TIMESTAMP_NTZ, room_id INT, sex STRING, birth_year INT").parquet(path)
    rows = {tuple(r) for r in students.collect()}
    assert {tuple(r) for r in stored.select(*students.columns).collect()} == rows
    start, end = dt.datetime(2004, 1, 1), dt.datetime(2004, 4, 1)
    found = {tuple(r) for r in D.find_students(spark, sf001).collect()}
    assert found == {r for r in rows if r[3] == "F" and start <= r[2] < end} and found
    files = stored.select("_metadata.file_path").distinct().count()
    search = Y.find_by_birth(stored, "F", "2004-01-01 00:00:00", "2004-04-01 00:00:00")
    assert "PushedFilters: [IsNotNull(birthday), GreaterThanOrEqual(birthday" in search._jdf.queryExecution().toString()
    # Read with no condition on birthdays, the folders chosen hold a fraction of the files.
    opened = stored.where("sex = 'F' AND birth_year = 2004").select("_metadata.file_path").distinct().count()
    assert opened < files / 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_days_equal_a_replay(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rooms, students = files_of(spark, data_dir)
    created, waiting, want = {}, [], {}
    for day in sorted({f["received_at"].date() for f in rooms + students}):
        applied = rejected = 0
        for f in (f for f in rooms if f["received_at"].date() == day):
            doc = M.parse(f["body"])
            good = doc is not None and not any(M.room_rules(el) for el in doc)
            applied, rejected = applied + good, rejected + (not good)
            for el in doc if good else ():
                created[el["id"]] = min(created.get(el["id"], 99), f["batch_no"])
        for f in (f for f in students if f["received_at"].date() == day):
            doc = M.parse(f["body"])
            if doc is None or any(M.student_rules(el, lambda ref: True) for el in doc):
                rejected += 1
            else:
                waiting.append((f["batch_no"], {M.room_ref(el["room"]) for el in doc if el["room"] is not None}))
        still = [(batch, refs) for batch, refs in waiting if any(created.get(r, 99) > batch for r in refs)]
        want[day] = applied + len(waiting) - len(still), rejected, len(still)
        waiting = still
    assert {r["day"]: tuple(r)[1:] for r in H.feed_days(spark, data_dir).collect()} == want
    assert any(w for _, _, w in want.values())
