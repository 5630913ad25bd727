"""A JSON array read in many small parts gives the same elements as one parse."""

import json
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tabulon.session import shared_dir
from tabulon.sources import json_array
from tabulon.sources.json_array import read_json_array


def read(spark, scratch, text, part=64):
    path = os.path.join(scratch, f"{random.random()}.json")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(part))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = read_json_array(spark, path)
        rows = sorted((r["pos"], json.loads(str(r["el"]))) if r["pos"] is not None else None for r in found.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return None if rows == [None] else rows


def test_many_parts_equal_one_parse(spark, scratch):
    # Made-up elements whose strings hold all that could be taken for structure.
    rng = random.Random(1)
    texts = ['}', '{', '[{"', ']', '\\', '\\"', '},{', 'é"}', ',', 'x' * 150, '\n', '']

    def value(depth):
        kind = rng.randrange(6 if depth < 3 else 3)
        if kind > 2:
            return [value(depth + 1) for _ in range(2)] if kind == 3 else {rng.choice(texts): value(depth + 1) for _ in range(kind - 3)}
        return (rng.choice(texts), rng.randrange(100), None)[kind]

    for elements in ([{"id": i, "v": value(0)} for i in range(60)], [value(0) for _ in range(60)]):
        text = json.dumps(elements, ensure_ascii=False)
        assert [e for _, e in read(spark, scratch, text)] == elements
    assert [p for p, _ in read(spark, scratch, text)] == list(range(60))


def test_elements_longer_than_a_stretch(spark, scratch, monkeypatch):
    monkeypatch.setattr(json_array, "PART_BITS", 1)
    monkeypatch.setattr(json_array, "STRETCH_BYTES", 1)
    # Made-up elements: objects in objects, and strings full of braces, over many parts of the file each.
    elements = [{"id": i, "v": ([{"w": [{}] * 9}] * 3, "}]{" * 40, i, {})[i % 4]} if i % 7 else ["}", i] for i in range(60)]
    assert read(spark, scratch, json.dumps(elements)) == list(enumerate(elements))
    assert read(spark, scratch, json.dumps(elements) + ']') is None


def test_text_is_moved_once(spark, scratch):
    stages = Path(shared_dir(spark).removeprefix("file:"), "tabulon")
    before = set(stages.glob("stage-json-*"))
    assert len(read(spark, scratch, json.dumps([{"id": i} for i in range(500)]), 1 << 27)) == 500
    stored = {d.name.split("-")[2]: spark.read.parquet(str(d)) for d in set(stages.glob("stage-json-*")) - before}
    # Where elements begin is found without their text, from one row for each part of the file.
    parts = stored["pieces"].select("part").distinct().count()
    assert "text" not in stored["depths"].columns and stored["depths"].count() == parts < 20


@pytest.mark.parametrize("text, count", [
    ("[]", 0), (" [ ] \n", 0), ('[1, 2]', 2), ('\n[ {"a": 1} ,\n {"a": 2} ]\n', 2),
    ("", None), ("{}", None), ('[{"a": 1}', None), ('[{"a": 1},]', None), ('[{"a": 1} {"a": 2}]', None), ('[{"a": 1}],[{"a": 2}]', None),
    ('[{"a": 1}] x', None), ('[,{"a": 1}]', None), ('{"a": [{"b": 1}]}', None), ('[{"a": 1}]]', None), ("[{'a': 1}]", None)])
def test_what_counts_as_an_array(spark, scratch, text, count):
    found = read(spark, scratch, text)
    assert count == (None if found is None else len(found))


def test_more_tasks_sort_than_read(spark, scratch, monkeypatch):
    for name, value in (("PART_BITS", 3), ("TASK_BYTES", 500), ("STRETCH_BYTES", 100)):
        monkeypatch.setattr(json_array, name, value)
    elements = [x for i in range(300) for x in ([i, {"id": i}] if i % 3 else [{"id": [{"at": i}]}])]
    stages = Path(shared_dir(spark).removeprefix("file:"), "tabulon")
    before = set(stages.glob("stage-json-*"))
    assert read(spark, scratch, json.dumps(elements), 1 << 27) == list(enumerate(elements))
    tasks = {d.name.split("-")[2]: len(list(d.glob("part-*"))) for d in set(stages.glob("stage-json-*")) - before}
    assert min(tasks["depths"], tasks["chunks"]) > tasks["pieces"]


def test_missing_file(spark, scratch):
    with pytest.raises(AnalysisException):
        read_json_array(spark, os.path.join(scratch, "none.json"))
