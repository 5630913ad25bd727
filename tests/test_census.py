import pytest

from tabulon.plans import census as C
from tests.helpers import assert_same, rows_of

CASES = [
    ("count_by_sex", C.COUNT_BY_SEX_SQL),
    ("mean_age_men", C.MEAN_AGE_MEN_SQL),
    ("us_share", C.US_SHARE_SQL),
    ("salary_indicator_stats", C.SALARY_INDICATOR_STATS_SQL),
    ("age_stats_by_salary", C.AGE_STATS_BY_SALARY_SQL),
    ("high_earner_education", C.HIGH_EARNER_EDUCATION_SQL),
    ("high_earners_all_degreed", C.HIGH_EARNERS_ALL_DEGREED_SQL),
    ("age_range_by_race_sex", C.AGE_RANGE_BY_RACE_SEX_SQL),
    ("age_describe_by_race_sex", C.AGE_DESCRIBE_BY_RACE_SEX_SQL),
    ("census_derived_columns", C.CENSUS_DERIVED_COLUMNS_SQL),
    ("salary_share_by_marital", C.SALARY_SHARE_BY_MARITAL_SQL),
    ("top_marital_class_by_rate", C.TOP_MARITAL_CLASS_BY_RATE_SQL),
    ("top_age_band_by_rate", C.TOP_AGE_BAND_BY_RATE_SQL),
    ("max_hours_profile", C.MAX_HOURS_PROFILE_SQL),
    ("hours_pivot", C.HOURS_PIVOT_SQL),
    ("high_earners_by_band", C.HIGH_EARNERS_BY_BAND_SQL),
    ("top_band_by_count", C.TOP_BAND_BY_COUNT_SQL),
    ("occupation_counts", C.OCCUPATION_COUNTS_SQL),
    ("group_filter_occupations", C.GROUP_FILTER_OCCUPATIONS_SQL),
    ("distinct_occupations_in_order", C.DISTINCT_OCCUPATIONS_IN_ORDER_SQL),
    ("head_rows", C.HEAD_ROWS_SQL),
    ("rows_at_max_hours", C.ROWS_AT_MAX_HOURS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_census_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(C, name)(spark, data_dir), data_dir, sql)


def test_approx_quartiles_within_rank_error(spark, odd):
    import duckdb, os
    got = rows_of(C.approx_age_quartiles_by_race_sex(spark, odd))
    path = os.path.join(odd, "census_people.parquet")
    for race, sex, n, *qs in got:
        ages = sorted(
            r[0] for r in duckdb.execute(
                f"SELECT age FROM '{path}' WHERE race = ? AND sex = ? AND age IS NOT NULL", [race, sex]).fetchall())
        assert n == len(ages)
        for q, v in zip((0.25, 0.5, 0.75), qs):
            target = q * (n - 1)
            ranks = [i for i, a in enumerate(ages) if a == v]
            # Below 100 values no rank lies within 0.01 * n of a fractional target; the
            # nearest rank is the best possible answer there.
            assert ranks and min(abs(i - target) for i in ranks) <= max(0.01 * n, 0.5)


def test_percent_label_rounds_half_away(spark):
    from pyspark.sql import functions as F
    from tabulon.functions.labels import percent_label
    df = spark.createDataFrame([(0.298701,), (0.12345,), (1.0,), (0.0,)], ["f"])
    out = [r[0] for r in df.select(percent_label(F.col("f"))).collect()]
    assert out == ["29.87%", "12.35%", "100.00%", "0.00%"]


def test_age_band_edges(spark):
    from pyspark.sql import functions as F
    from tabulon.functions.labels import age_band
    df = spark.createDataFrame([(16,), (17,), (35,), (36,), (70,), (71,), (None,)], "age bigint")
    got = [r[0] for r in df.select(age_band(F.col("age"))).collect()]
    assert got == ["retiree", "young", "young", "adult", "adult", "retiree", "retiree"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_question_set_agrees_with_single_answers(spark, request, which):
    d = request.getfixturevalue(which)
    got = {}
    for r in C.census_question_set(spark, d).collect():
        got.setdefault((r["question"], r["part"]), {})[r["key"]] = (
            None if r["value"] is None else round(r["value"], 6), r["text"])

    def part(q, name):
        return {k: v[0] for k, v in got.get((q, name), {}).items()}

    def single(df, keys, value):
        out = {}
        for r in df.collect():
            key = "|".join(str(r[k]) for k in keys) if keys else None
            out[key] = None if r[value] is None else round(float(r[value]), 6)
        return out

    assert part(1, "count") == single(C.count_by_sex(spark, d), ["sex"], "n")
    assert part(2, "mean_age") == single(C.mean_age_men(spark, d), [], "mean_age")
    assert part(3, "share") == single(C.us_share(spark, d), [], "share")
    assert part(4, "mean_age") == single(C.age_stats_by_salary(spark, d), ["salary"], "mean_age")
    assert part(5, "std_age") == single(C.age_stats_by_salary(spark, d), ["salary"], "std_age")
    assert part(4, "indicator_mean") == single(C.salary_indicator_stats(spark, d), ["salary"], "mean")
    assert part(5, "indicator_std") == single(C.salary_indicator_stats(spark, d), ["salary"], "std")
    degreed = C.high_earners_all_degreed(spark, d).collect()[0][0]
    assert part(6, "all_degreed") == {None: float(int(degreed))}
    assert part(6, "high_earner_education") == single(C.high_earner_education(spark, d), ["education"], "n")
    assert part(7, "min_age") == single(C.age_range_by_race_sex(spark, d), ["race", "sex"], "min_age")
    assert part(7, "max_age") == single(C.age_range_by_race_sex(spark, d), ["race", "sex"], "max_age")
    assert part(8, "proportion") == single(C.salary_share_by_marital(spark, d), ["married_status", "salary"],
                                           "proportion")
    top = C.top_marital_class_by_rate(spark, d).collect()[0]
    assert got[(8, "top_class")][None] == (round(top["rate"], 6), top["married_status"])
    prof = C.max_hours_profile(spark, d).collect()[0]
    assert part(9, "max_hours") == {None: prof["max_hours"]} and part(9, "people") == {None: prof["n"]}
    assert got[(9, "high_earner_share")][None] == (round(prof["high_earner_share"], 6), prof["share_label"])
    assert part(10, "mean_hours_le_50k") == single(C.hours_pivot(spark, d), ["native_country"], "le_50k")
    assert part(10, "mean_hours_gt_50k") == single(C.hours_pivot(spark, d), ["native_country"], "gt_50k")
    bands = C.census_derived_columns(spark, d).groupBy("age_group").count()
    assert part(11, "rows") == single(bands, ["age_group"], "count")
    assert part(12, "high_earners") == single(C.high_earners_by_band(spark, d), ["age_group"], "n")
    by_count = C.top_band_by_count(spark, d).collect()
    assert got.get((13, "top_band_by_count"), {}) == {
        None: (float(r["n"]), r["age_group"]) for r in by_count}
    by_rate = C.top_age_band_by_rate(spark, d).collect()[0]
    assert got[(13, "top_band_by_rate")][None] == (round(by_rate["rate"], 6), by_rate["age_group"])
    assert part(14, "count") == single(C.occupation_counts(spark, d), ["occupation"], "n")
    assert part(14, "passing_first_row") == single(C.distinct_occupations_in_order(spark, d), ["occupation"],
                                                   "first_row_no")


def test_question_set_is_one_scan(spark, sf0001):
    stats = C.question_aggregates(C.census(spark, sf0001))
    stats.collect()
    plan = stats._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan
