import pytest

from tabulon.operators import distribution as D
from tabulon.plans import calories as K
from tests.helpers import assert_same, rows_of

CASES = [
    ("calorie_scan", K.CALORIE_SCAN_SQL),
    ("mean_gap", K.MEAN_GAP_SQL),
    ("exact_median", K.EXACT_MEDIAN_SQL),
    ("percentile_table", K.PERCENTILE_TABLE_SQL),
    ("first_percentile_above", K.FIRST_PERCENTILE_ABOVE_SQL),
    ("share_above", K.SHARE_ABOVE_SQL),
    ("population_stddev", K.POPULATION_STDDEV_SQL),
    ("calorie_summary", K.CALORIE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calories_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(K, name)(spark, data_dir), data_dir, sql)


def _vector(spark, counts):
    rows = [(float(v),) for v, c in counts.items() for _ in range(c)]
    return spark.createDataFrame(rows, "x double")


# Histogram of the 77 values of the notebook's calorie file.
CEREAL = {50: 3, 70: 2, 80: 1, 90: 7, 100: 17, 110: 29, 120: 10, 130: 2, 140: 3, 150: 2, 160: 1}


def test_notebook_findings(spark):
    v = _vector(spark, CEREAL)
    m = D.moments(v, "x", 60, 60).collect()[0]
    assert round(m["mean"], 6) == 106.883117 and round(m["mean_gap"], 6) == 46.883117
    assert round(m["share"], 6) == 0.961039 and round(m["stddev"], 6) == 19.357185
    assert D.exact_median(v).collect()[0][0] == 110
    table = dict(rows_of(D.exact_percentiles(v, "x", [1, 2, 3, 4])))
    assert table == {1: 50.0, 2: 50.0, 3: 55.6, 4: 70.0}
    assert D.first_percent_above(D.exact_percentiles(v, "x"), 60).collect()[0][0] == 4


def test_no_value_above_threshold_gives_zero(spark):
    v = _vector(spark, {10: 3, 20: 1})
    assert D.first_percent_above(D.exact_percentiles(v, "x"), 60).collect()[0][0] == 0


def test_percentiles_independent_of_partitions(spark):
    v = _vector(spark, {i: (i % 7) + 1 for i in range(300)})
    a = rows_of(D.exact_percentiles(v, "x"))
    b = rows_of(D.exact_percentiles(v.repartition(13), "x"))
    import numpy as np
    xs = np.array(sorted(r[0] for r in v.collect()))
    want = {p: round(float(np.percentile(xs, p)), 6) for p in range(1, 101)}
    assert dict(a) == dict(b) == want


def test_scan_sets_aside_non_numbers(spark):
    from tabulon.sources.calories import scan_numbers
    # Made-up lines with stray spaces and line ends, empty and non-numeric fields.
    lines = spark.createDataFrame(
        [(1, "110, 120 ,n/a,,1e2"), (2, ""), (3, " -5.5,.5,abc,5.,0.5"), (4, "5\r,6\n")], "line_id bigint, line string")
    values, rejects = scan_numbers(lines)
    assert rows_of(values) == [(1, 0, 110.0), (1, 1, 120.0), (1, 4, 100.0), (3, 0, -5.5), (3, 4, 0.5)]
    assert rows_of(rejects) == [(1, 2, "n/a"), (1, 3, ""), (3, 1, ".5"), (3, 2, "abc"), (3, 3, "5."), (4, 0, "5\r"), (4, 1, "6\n")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_percentiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    xs = sorted(r["x"] for r in K.calorie_vector(spark, data_dir).collect())
    n = len(xs)
    got = sorted(rows_of(K.approx_calorie_percentiles(spark, data_dir)))
    assert [p for p, _ in got] == list(range(1, 101))
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
    import bisect
    for p, v in got:
        lo, hi = bisect.bisect_left(xs, v), bisect.bisect_right(xs, v) - 1
        target = p / 100 * (n - 1)
        assert lo <= hi
        dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert dist <= max(0.001 * n, 0.5)


def test_scan_writes_quarantine(spark, odd, scratch):
    import os
    target = os.path.join(scratch, "quarantine")
    values = K.calorie_scan(spark, odd, quarantine=target)
    kept = spark.read.parquet(target)
    assert rows_of(kept) == rows_of(K.calorie_rejects(spark, odd))
    lines = spark.read.parquet(os.path.join(odd, "calorie_lines.parquet")).filter("line <> ''")
    fields = sum(len(r["line"].split(",")) for r in lines.collect())
    assert values.count() + kept.count() == fields
