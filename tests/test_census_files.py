"""CSV scan and merge of the census against plain Python."""

import csv
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tabulon.plans import census_files as C
from tabulon.sources.csv_files import scan_csv_files


def plain_records(body):
    """``(row_no, text, fields or None)`` of each record by Python's own CSV reader."""
    lines = [x.removesuffix("\r") for x in body.split("\n")]
    for i, line in enumerate([x for x in lines if x][1:]):
        fields = next(csv.reader([line]))
        fields += [""] * (len(C.COLUMNS) - len(fields))
        numbers = [fields[C.COLUMNS.index(c)] for c in C.NUMBERS]
        good = len(fields) == len(C.COLUMNS) and all(x == "" or (x.isascii() and x.isdigit()) for x in numbers)
        yield i, line, tuple(None if x == "" else int(x) if c in C.NUMBERS else x for c, x in zip(C.COLUMNS, fields)) if good else None


def clean(row):
    out = []
    for c, x in zip(C.COLUMNS, row):
        if c in C.LABELS and x is not None:
            x = x.strip(" ")
            x = x.removesuffix(".") if c == "salary" else x
            x = None if x in ("?", "") else x
        out.append(x)
    return tuple(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scan_and_merge(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    files = spark.read.parquet(os.path.join(data_dir, "census_files.parquet")).collect()
    records = [(r["file_id"], *x) for r in files for x in plain_records(r["body"])]
    target = os.path.join(scratch, "quarantine")
    got = C.census_csv_scan(spark, data_dir, quarantine=target)
    assert got.columns == ["file_id", "row_no", *C.COLUMNS]
    good = [(f, i, *x) for f, i, _, x in records if x]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(good) and set(rows) == set(good)
    kept = {tuple(r) for r in spark.read.parquet(target).select("file_id", "row_no", "text").collect()}
    assert kept == {(f, i, text) for f, i, text, x in records if not x} and kept

    table = [clean(tuple(r)) for r in spark.read.parquet(os.path.join(data_dir, "census_people.parquet")).select(*C.COLUMNS).collect()]
    sides = [table, [clean(r[2:]) for r in good]]
    counts, best = Counter(), {}
    for row in sides[0] + sides[1]:
        counts.update((i, x) for i, (c, x) in enumerate(zip(C.COLUMNS, row)) if c in C.LABELS and x is not None)
    for (i, x), n in counts.items():
        best[i, x.lower()] = min(best.get((i, x.lower()), (0, "")), (-n, x))
    people = defaultdict(lambda: [0, 0])
    for side, found in enumerate(sides):
        for row in found:
            people[tuple(best[i, x.lower()][1] if isinstance(x, str) else x for i, x in enumerate(row))][side] += 1
    merged = {tuple(r)[:15]: list(r)[15:] for r in C.census_merge(spark, data_dir).collect()}
    assert merged == people


def test_merge_shuffles_people_once(spark, scratch):
    # Made-up people: repeated rows, missing values, and spellings of which the most frequent one wins only over both inputs.
    def person(work, salary=">50K", age=30):
        return tuple({"age": age, "workclass": work, "salary": salary}.get(c) for c in C.COLUMNS)

    sides = ([person("Private")] * 2 + [person("private"), person(None, None, None), person("?", "", None)],
             [person(" private", ">50K.")] * 2 + [person("PRIVATE", age=31), person(None, None, None)])
    inputs = []
    for i, rows in enumerate(sides):
        spark.createDataFrame(rows, C.SCHEMA).write.parquet(f"{scratch}/{i}")
        inputs.append(spark.read.parquet(f"{scratch}/{i}"))
    merged = C.merge_people(*inputs)
    assert {tuple(r) for r in merged.collect()} == {
        (*person("private"), 3, 2), (*person("private", age=31), 0, 1), (*person(None, None, None), 2, 1)}
    # Nothing is stored between the inputs and the one shuffle of whole rows.
    assert all(f"/{scratch.strip('/')}/" in file for file in merged.inputFiles() if "stage-spellings" not in file)
    assert C.merge_people(*(x.limit(0) for x in inputs)).isEmpty()


def test_fields_and_reasons(spark):
    schema = StructType().add("a_b", StringType()).add("n", LongType())
    # Made-up files: quotes, line ends, spaces, bad records and a file with other columns.
    bodies = ['a-b,n\r\n"x, ""y""",1\r\n\r\n ?  ,\n"",007\n"lone,2\n,,\nz\nq,1.0\nq,-1\nq,99999999999999999999\n"a"b,5', "a,n\n1,2", "", "a-b,n", None,
              "a-b,n\n" + '"' + '""' * 200_000 + '",1']
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id bigint, body string")
    rows, rejects = scan_csv_files(files, schema)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == [
        (0, 0, 'x, "y"', 1), (0, 1, " ?  ", None), (0, 2, None, 7), (0, 3, '"lone', 2), (0, 5, "z", None), (0, 9, '"a"b', 5),
        (5, 0, '"' * 200_000, 1)]
    assert sorted(map(tuple, rejects.collect())) == [
        (0, 4, ",,", "too many fields"), (0, 6, "q,1.0", "not a number"), (0, 7, "q,-1", "not a number"),
        (0, 8, "q,99999999999999999999", "not a number"), (1, 0, "1,2", "other columns")]
    with pytest.raises(ValueError):
        scan_csv_files(files, StructType().add("x", DoubleType()))
