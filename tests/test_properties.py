"""Properties of the sequence operators on random series, against plain-Python versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabulon.operators import sequences as S

SERIES = st.lists(
    st.tuples(st.integers(0, 3), st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=30)),
    min_size=1, max_size=4)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, data):
    rows, seen = [], set()
    for sid, values in data:
        if sid in seen:
            continue
        seen.add(sid)
        # Sparse, shuffled positions with one repeated row, as delivered feeds have.
        rows += [(sid, 3 * i + (i % 2), v) for i, v in enumerate(values)]
        if values:
            rows.append(rows[-1])
    rows.reverse()
    return spark.createDataFrame(rows, "series_id bigint, pos bigint, x bigint"), rows


def _present(rows):
    by = {}
    for sid, pos, x in set(rows):
        if x is not None:
            by.setdefault(sid, []).append((pos, x))
    return {k: sorted(v) for k, v in by.items()}


@SLOW
@given(data=SERIES, block=st.integers(1, 9))
def test_runs_decode_to_the_series(spark, data, block):
    df, rows = _frame(spark, data)
    runs = S.run_length_encode(df, block).collect()
    decoded = {}
    for r in sorted(runs, key=lambda r: (r["series_id"], r["start_pos"])):
        decoded.setdefault(r["series_id"], []).extend([r["x"]] * r["run_length"])
    want = {k: [x for _, x in v] for k, v in _present(rows).items()}
    assert decoded == want
    for sid, values in want.items():
        got = [r for r in runs if r["series_id"] == sid]
        assert all(a["x"] != b["x"] for a, b in zip(sorted(got, key=lambda r: r["start_pos"]),
                                                      sorted(got, key=lambda r: r["start_pos"])[1:]))


@SLOW
@given(data=SERIES, ranges=st.integers(1, 7))
def test_sort_positions_match_sorting(spark, data, ranges):
    df, rows = _frame(spark, data)
    got = sorted((r["series_id"], r["new_pos"], r["x"], r["pos"]) for r in S.sort_positions(df, ranges).collect())
    want = sorted((sid, i, x, pos) for sid, v in _present(rows).items()
                  for i, (x, pos) in enumerate(sorted((x, p) for p, x in v)))
    assert got == want
