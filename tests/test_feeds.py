"""Which bodies count as one JSON array."""

import pytest

from tabulon.sources.feeds import parse_elements

A, B = '{"id": 1, "name": "a"}', '{"id": 2, "name": "b"}'
# Made-up bodies: whole arrays with the number of their elements, and bodies that are no array.
BODIES = {
    f"[{A},{B}]": 2, f" [ {A} ]\n": 1, "[]": 0, '[{"id": 1, "id": 2}]': 1, '["' + "x" * 30_000_000 + '"]': 1, "[null]": 1,
    f'[{A}],"x":1': None, f'[{A}],"d":[{B}]': None, f"[{A}],[{B}]": None, f"[{A}],[7": None, "['x']": None, f"[{A}": None,
    f"[{A}]]": None, f"[[{A}]]],[[1": None, A: None, "": None, "null": None, "1": None, "[NaN]": None, f"[{A},]": None, f"[{A}] x": None,
}


def test_only_whole_arrays_are_read(spark):
    files = spark.createDataFrame([(7, f"f{i}", 1, body) for i, body in enumerate(BODIES)],
                                  "file_id bigint, file_name string, batch_no bigint, body string")
    got = {r["file_name"]: r["records"] for r in parse_elements(files, "rooms").select("file_name", "records").distinct().collect()}
    assert got == {f"f{i}": n for i, n in enumerate(BODIES.values())}
