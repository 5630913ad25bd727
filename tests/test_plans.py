"""Checks on physical plans: work stays in the JVM, windows are partitioned, scans are pruned."""

import re

import pytest

from tabulon.plans import arrays, calories, census, dorm, series


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    (census, "count_by_sex"), (census, "age_describe_by_race_sex"), (census, "group_filter_occupations"),
    (census, "high_earner_education"), (census, "salary_share_by_marital"), (calories, "percentile_table"),
    (calories, "calorie_summary"), (series, "run_length_encode"), (series, "sort_vector"),
    (series, "multiset_equal_groups"), (arrays, "rows_matching_all"), (arrays, "nearest_base_points"),
    (dorm, "report_bundle"), (dorm, "load_audit"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_and_no_single_partition_window(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert not unpartitioned_windows(plan), name


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators of a plan that have no PARTITION BY. Spark prints a window as
    ``Window [exprs], [partition keys], [order keys]`` and drops a list when it is empty, so
    a window is unpartitioned when the first list after the expressions holds order keys
    (ASC/DESC) or there is none."""
    bad = []
    for line in plan.split("\n"):
        if not re.search(r"\bWindow \[", line):
            continue
        trailing = re.search(r"((?:, \[[^\[\]]*\])+)\s*$", line)
        lists = re.findall(r"\[([^\[\]]*)\]", trailing.group(1)) if trailing else []
        if not lists or re.search(r" (ASC|DESC) NULLS", lists[0]):
            bad.append(line)
    return bad


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(_plan(bad)) and not unpartitioned_windows(_plan(good))


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(census.count_by_sex(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "sex:string" for s in schemas)
    plan = _plan(census.mean_age_men(spark, sf0001))
    assert "PushedFilters: [IsNotNull(sex), EqualTo(sex,Male)]" in plan


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(dorm.top_5_youngest_rooms(spark, sf0001))
    assert "TakeOrderedAndProject" in _plan(census.head_rows(spark, sf0001))


def test_reload_is_idempotent(spark, sf0001, scratch):
    import os

    from tabulon.plans.dorm_store import DormStore
    from tests.helpers import rows_of
    store = DormStore(spark, os.path.join(scratch, "tables"))
    rooms, students = dorm.feeds(spark, sf0001)
    dorm.apply_batches(store, rooms, students)
    first = rows_of(store.students())
    dorm.apply_batches(DormStore(spark, store.root), rooms, students)
    assert rows_of(DormStore(spark, store.root).students()) == first
