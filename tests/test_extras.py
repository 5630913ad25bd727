import os

from pyspark.sql import functions as F

from tabulon.operators import constraints as K
from tabulon.operators.sequences import multiset_equal
from tabulon.plans import census as C
from tabulon.plans import dorm
from tabulon.plans.dorm_store import DormStore
from tabulon.sources.text import numbered, read_csv_table, read_lines
from tests.helpers import rows_of


def test_multiset_equal_pairs(spark):
    v = lambda xs: spark.createDataFrame([(x,) for x in xs], "x bigint")
    assert multiset_equal(v([1, 2, 2, 4]), v([4, 2, 1, 2])).collect()[0][0] is True
    assert multiset_equal(v([1, 2, 2, 4]), v([1, 2, 4, 4])).collect()[0][0] is False


def test_csv_round_trip_keeps_file_order(spark, sf001, scratch):
    census = C.census(spark, sf001)
    renamed = census.toDF(*[c.replace("_", "-") if c in ("marital_status", "hours_per_week", "native_country")
                            else c for c in census.columns])
    path = os.path.join(scratch, "census_csv")
    renamed.orderBy("row_no").repartition(1).write.option("header", True).csv(path)
    back = read_csv_table(spark, path)
    assert "marital_status" in back.columns and "hours_per_week" in back.columns
    firsts = [r["row_no"] for r in numbered(back, "row_order", "line_no").orderBy("line_no").limit(5).collect()]
    assert firsts == [r["row_no"] for r in C.head_rows(spark, sf001).collect()]


def test_read_lines_in_order(spark, scratch):
    path = os.path.join(scratch, "cereal.csv")
    with open(path, "w") as f:
        f.write("110, 100 ,n/a\n\n90\n")
    lines = numbered(read_lines(spark, path), "line_order", "line_id").orderBy("line_id")
    assert [r["line"] for r in lines.collect()] == ["110, 100 ,n/a", "", "90"]


def test_table_constraints(spark):
    # Made-up rows, each breaking one declared rule.
    students = spark.createDataFrame(
        [(1, "a", "M", 1), (1, "b", "F", None), (2, None, "m", 9), (3, "n" * 256, "F", 2)],
        "id int, name string, sex string, room_id int").withColumn("birthday", F.current_timestamp())
    rooms = spark.createDataFrame([(1,), (2,)], "id int")
    got = sorted(rows_of(K.student_table_violations(students, rooms)))
    assert got == sorted([(1, "primary_key", "id"), (2, "not_null", "name"), (2, "not_in_domain", "sex"),
                          (2, "foreign_key", "room_id"), (3, "too_long", "name")])


def test_truncate_keeps_position(spark, sf0001, scratch):
    store = DormStore(spark, os.path.join(scratch, "store"))
    rooms, students = dorm.feeds(spark, sf0001)
    dorm.apply_batches(store, rooms, students, up_to_batch=3)
    store.truncate()
    assert store.rooms().count() == 0 and store.students().count() == 0 and store.last_batch() == 3
