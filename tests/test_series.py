import pytest
from pyspark.sql import functions as F

from tabulon.operators import sequences as S
from tabulon.plans import series as Q
from tests.helpers import assert_same, rows_of

CASES = [
    ("negate_between", Q.NEGATE_BETWEEN_SQL),
    ("zero_first_max", Q.ZERO_FIRST_MAX_SQL),
    ("max_after_zero", Q.MAX_AFTER_ZERO_SQL),
    ("run_length_encode", Q.RUN_LENGTH_ENCODE_SQL),
    ("sort_vector", Q.SORT_VECTOR_SQL),
    ("multiset_equal_groups", Q.MULTISET_EQUAL_GROUPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(Q, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("block", [1, 3, 7, 50])
def test_small_blocks_match_sql(spark, odd, block):
    df = Q.series(spark, odd)
    assert_same(S.run_length_encode(df, block).select("series_id", "start_pos", "end_pos", "x", "run_length"),
                odd, Q.RUN_LENGTH_ENCODE_SQL)
    assert_same(S.max_after_zero(df, block), odd, Q.MAX_AFTER_ZERO_SQL)
    assert_same(S.zero_first_max(df, block), odd, Q.ZERO_FIRST_MAX_SQL)


def test_many_ranges_match_sql(spark, odd):
    assert_same(S.sort_positions(Q.series(spark, odd), ranges=23), odd, Q.SORT_VECTOR_SQL)


def _vec(spark, values, series_id=0):
    return spark.createDataFrame([(series_id, i, v) for i, v in enumerate(values)], "series_id bigint, pos bigint, x bigint")


def test_worked_examples(spark):
    assert rows_of(S.max_after_zero(_vec(spark, [6, 2, 0, 3, 0, 0, 5, 7, 0]), 2)) == [(0, 5)]
    assert rows_of(S.max_after_zero(_vec(spark, [1, 2, 0]))) == [(0, None)]
    runs = rows_of(S.run_length_encode(_vec(spark, [2, 2, 2, 3, 3, 3, 5]), 2).select("x", "run_length"))
    assert sorted(runs) == [(2, 3), (3, 3), (5, 1)]
    runs = sorted(rows_of(S.run_length_encode(_vec(spark, [1, 1, 2, 1]), 3).select("start_pos", "x", "run_length")))
    assert runs == [(0, 1, 2), (2, 2, 1), (3, 1, 1)]
    assert rows_of(S.run_length_encode(_vec(spark, []))) == []
    got = sorted(rows_of(S.negate_between(_vec(spark, [2, 3, 8, 9])).select("pos", "x")))
    assert got == [(0, 2), (1, -3), (2, -8), (3, 9)]
    got = sorted(rows_of(S.zero_first_max(_vec(spark, [1, 9, 9])).select("pos", "x")))
    assert got == [(0, 1), (1, 0), (2, 9)]


def test_multiset_equality(spark):
    df = _vec(spark, [1, 2, 2, 4], 5).union(_vec(spark, [4, 2, 1, 2], 3)).union(_vec(spark, [1, 2, 4, 4], 1))
    assert sorted(rows_of(S.multiset_classes(df))) == [(1, 1), (3, 3), (5, 3)]


@pytest.mark.parametrize("operator", [S.run_length_encode, S.zero_first_max, S.max_after_zero, S.negate_between])
def test_more_rows_take_more_tasks(spark, monkeypatch, operator):
    """Each task handles few elements however many there are and however well they compress."""
    monkeypatch.setattr(S, "ROWS_PER_TASK", 100)
    handled = []

    def noted(df, *args, deal=S.blocked):
        handled.append(deal(df, 10))
        return handled[-1]

    monkeypatch.setattr(S, "blocked", noted)
    df = spark.range(4000).selectExpr("id % 2 AS series_id", "id div 2 AS pos", "id div 40 AS x")
    assert operator(df).count() > 0
    sizes = [r["n"] for r in handled[0].groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 300


def test_runs_over_several_blocks(spark):
    values = [7, 7, 7, 7, 7, 7, 7, 1, 7, 7, 2, 7, 7, 7]
    runs = rows_of(S.run_length_encode(_vec(spark, values), 3).select("start_pos", "end_pos", "x", "run_length"))
    assert sorted(runs) == [(0, 6, 7, 7), (7, 7, 1, 1), (8, 9, 7, 2), (10, 10, 2, 1), (11, 13, 7, 3)]
