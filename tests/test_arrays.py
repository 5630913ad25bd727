import itertools

import pytest

from tabulon.operators import matrices as Mx
from tabulon.operators import points as Pt
from tabulon.plans import arrays as A
from tests.helpers import assert_same, rows_of

CASES = [
    ("rows_not_all_equal", A.ROWS_NOT_ALL_EQUAL_SQL),
    ("dedupe_rows", A.DEDUPE_ROWS_SQL),
    ("diagonal_entries", A.DIAGONAL_ENTRIES_SQL),
    ("diagonal_product", A.DIAGONAL_PRODUCT_SQL),
    ("rows_matching_all", A.ROWS_MATCHING_ALL_SQL),
    ("pairwise_distance", A.PAIRWISE_DISTANCE_SQL),
    ("nearest_base_points", A.NEAREST_BASE_POINTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_arrays_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(A, name)(spark, data_dir), data_dir, sql)


def _matrix(spark, rows, matrix_id=0):
    return spark.createDataFrame([(matrix_id, i, r) for i, r in enumerate(rows)],
                                 "matrix_id bigint, row_id bigint, v array<bigint>")


def test_worked_examples(spark):
    m = _matrix(spark, [[1, 0, 1], [2, 0, 2], [3, 0, 3], [4, 4, 4]])
    assert rows_of(Mx.diagonal_product(m)) == [(0, 3.0)]
    assert rows_of(Mx.rows_not_all_equal(_matrix(spark, [[2, 2, 3], [3, 3, 3], [5]])).select("row_id")) == [(0,)]
    assert rows_of(Mx.diagonal_product(_matrix(spark, [[0, 1], [1, 0]]))) == [(0, 1.0)]


def test_cartesian_product_brute_force(spark, odd):
    got = sorted(rows_of(A.cartesian_product(spark, odd)))
    sets = {}
    for s, r, v in sorted(A._patterns(spark, odd).collect(), key=lambda t: (t[0], t[1])):
        sets.setdefault(s, []).append(v)
    want = sorted((s, tuple(c)) for s, rows in sets.items() for c in itertools.product(*rows))
    assert got == want


def test_cartesian_product_example(spark):
    pats = spark.createDataFrame([(1, 0, [1, 2]), (1, 1, [3, 4]), (2, 0, [5, 5]), (3, 0, [1]), (3, 1, [])],
                                 "pattern_set bigint, row_id bigint, v array<bigint>")
    assert sorted(rows_of(Mx.cartesian_product(pats))) == [
        (1, (1, 3)), (1, (1, 4)), (1, (2, 3)), (1, (2, 4)), (2, (5,)), (2, (5,))]


def test_salted_paths_match_broadcast(spark, odd):
    grid, pats = A._grid(spark, odd), A._patterns(spark, odd)
    want = rows_of(Mx.rows_matching_all(grid, pats))
    got = rows_of(Mx.rows_matching_all(grid, pats, salts=5, small=0))
    assert got == want
    probes, base = spark.read.parquet(f"{odd}/probe_points.parquet"), spark.read.parquet(f"{odd}/base_points.parquet")
    assert rows_of(Pt.pairwise_distance(probes, base, probe_rows_limit=0, salts=3)) == rows_of(
        Pt.pairwise_distance(probes, base))


def test_nearest_uses_group_limit(spark, odd):
    plan = A.nearest_base_points(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


def test_matching_rows_are_not_shuffled(spark, odd):
    plan = A.rows_matching_all(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the pattern sets


def test_product_plan_grows_with_the_rows(spark):
    def scans(n):
        pats = spark.createDataFrame([(1, i, [1]) for i in range(n)], "pattern_set bigint, row_id bigint, v array<bigint>")
        return Mx.cartesian_product(pats)._jdf.queryExecution().optimizedPlan().collectLeaves().size()

    assert scans(3) == scans(9) == 1


def test_most_pairs_are_never_compared(spark, sf001, odd):
    for data_dir in (sf001, odd):
        probes, base = spark.read.parquet(f"{data_dir}/probe_points.parquet"), spark.read.parquet(f"{data_dir}/base_points.parquet")
        every = Pt.pairwise_distance(probes, base)
        few = Pt.near_pairs(probes, base, 5)
        assert rows_of(Pt.nearest(few, 5)) == rows_of(Pt.nearest(every, 5))
        assert few.count() < every.count() / 2
    # Other lengths, values that are not finite, fewer points than asked for, no points.
    schema, nan = "point_id bigint, v array<double>", float("nan")
    base = spark.createDataFrame([(i, [float(i % 7), float(i)]) for i in range(40)] + [(50, [1.0]), (51, [nan, 1.0]), (52, []), (53, [2.0] * 3)], schema)
    probes = spark.createDataFrame([(1, [3.0, 3.0]), (2, [0.0]), (3, [1.0] * 3), (4, [1.0] * 4)], schema)
    for rows, k in ((base, 2), (base, 50), (base.limit(0), 2)):
        assert rows_of(Pt.nearest(Pt.near_pairs(probes, rows, k, pivots=3), k)) == rows_of(Pt.nearest(Pt.pairwise_distance(probes, rows), k))
