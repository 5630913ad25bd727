"""A plain-Python model of the feed rules, used as a brute-force check on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$", re.ASCII)
INT_TEXT = re.compile(r"^[+-]?[0-9]+$", re.ASCII)
ROOM_RULES = ("missing_key", "bad_id", "bad_name")
STUDENT_RULES = ("missing_key", "bad_id", "bad_sex", "bad_birthday", "bad_name", "bad_room")


def parse_birthday(raw):
    if not isinstance(raw, str):
        return None
    m = ISO.fullmatch(raw)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                        int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None
    if off and off != "Z":
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None
        delta = dt.timedelta(hours=oh, minutes=om)
        t = t - delta if off[0] == "+" else t + delta
    return t


def is_int32(v):
    return type(v) is int and -(2 ** 31) <= v < 2 ** 31


def name_ok(v):
    return isinstance(v, str) and len(v) <= 255


def room_ref(v):
    if type(v) is int:
        return v
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        return int(v)
    return None


def parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, list) else None


def room_rules(el):
    if not isinstance(el, dict):
        return ["missing_key"]
    out = []
    if "id" not in el or "name" not in el:
        out.append("missing_key")
    if "id" in el and not is_int32(el["id"]):
        out.append("bad_id")
    if "name" in el and not name_ok(el["name"]):
        out.append("bad_name")
    return out


def student_rules(el, exists):
    if not isinstance(el, dict):
        return ["missing_key"]
    out = []
    if any(k not in el for k in ("id", "name", "birthday", "sex", "room")):
        out.append("missing_key")
    if "id" in el and not is_int32(el["id"]):
        out.append("bad_id")
    if "sex" in el and el["sex"] not in ("M", "F"):
        out.append("bad_sex")
    if "birthday" in el and parse_birthday(el["birthday"]) is None:
        out.append("bad_birthday")
    if "name" in el and not name_ok(el["name"]):
        out.append("bad_name")
    if "room" in el and el["room"] is not None:
        ref = room_ref(el["room"])
        if ref is None or not exists(ref):
            out.append("bad_room")
    return out


def load(room_files, student_files):
    """room_files / student_files: dicts with file_id, file_name, batch_no, body."""
    key = lambda f: (f["batch_no"], f["file_name"])
    rooms, first_batch, students, audit = {}, {}, {}, {}
    events = [(f["batch_no"], 0, f["file_name"], "rooms", f) for f in room_files] + [
        (f["batch_no"], 1, f["file_name"], "students", f) for f in student_files]
    for batch, _, _, kind, f in sorted(events, key=lambda e: e[:3]):
        doc = parse(f["body"])
        if doc is None:
            audit[f["file_id"]] = (kind, None, False, "malformed", None)
            continue
        fails = []
        for pos, el in enumerate(doc):
            if kind == "rooms":
                r = room_rules(el)
            else:
                r = student_rules(el, lambda ref: ref in first_batch and first_batch[ref] <= batch)
            if r:
                fails.append((pos, r[0]))
        if fails:
            pos, rule = min(fails)
            audit[f["file_id"]] = (kind, len(doc), False, rule, pos)
            continue
        audit[f["file_id"]] = (kind, len(doc), True, None, None)
        for el in doc:
            if kind == "rooms":
                rooms[el["id"]] = el["name"]
                first_batch.setdefault(el["id"], batch)
            else:
                room = el["room"]
                students[el["id"]] = (el["name"], parse_birthday(el["birthday"]), el["sex"],
                                      None if room is None else room_ref(room))
    return rooms, students, audit


def age(b, as_of):
    def fwd(later, earlier):
        fmt = "%m%d%H%M%S%f"
        return later.year - earlier.year - (later.strftime(fmt) < earlier.strftime(fmt))
    return fwd(as_of, b) if b <= as_of else -fwd(b, as_of)


def is_int64(v):
    return type(v) is int and -(2 ** 63) <= v < 2 ** 63


def violations(files, kind, final_rooms=None):
    out = set()
    for f in files:
        doc = parse(f["body"])
        if doc is None:
            out.add((f["file_id"], None, "malformed"))
            continue
        for pos, el in enumerate(doc):
            rules = room_rules(el) if kind == "rooms" else student_rules(el, lambda ref: ref in final_rooms)
            out.update((f["file_id"], pos, r) for r in rules)
    return out


def birthdays(files):
    out = set()
    for f in files:
        doc = parse(f["body"])
        for pos, el in enumerate(doc or []):
            if isinstance(el, dict) and "birthday" in el:
                raw = el["birthday"] if isinstance(el["birthday"], str) else None
                t = parse_birthday(raw)
                out.add((f["file_id"], pos, raw, t, t is not None))
    return out


def duplicate_ids(files, kind):
    out = set()
    for f in files:
        doc = parse(f["body"])
        if doc is None:
            continue
        counts, bad = {}, 0
        for el in doc:
            v = el.get("id") if isinstance(el, dict) else None
            if is_int64(v):
                counts[v] = counts.get(v, 0) + 1
            else:
                bad += 1
        out.update((f["file_id"], kind, k, n) for k, n in counts.items() if n >= 2)
        if bad:
            out.add((f["file_id"], kind, None, bad))
    return out


def orphans(files, final_rooms):
    out = set()
    for f in files:
        for pos, el in enumerate(parse(f["body"]) or []):
            if isinstance(el, dict) and "room" in el and el["room"] is not None:
                ref = room_ref(el["room"])
                if ref is not None and ref not in final_rooms:
                    sid = el.get("id") if is_int64(el.get("id")) else None
                    out.add((f["file_id"], pos, sid, ref))
    return out
