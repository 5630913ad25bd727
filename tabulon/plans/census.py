"""The census notebook as Spark jobs over ``census_people``.

Labels compare exactly: ' Male', 'female' and '>50K.' are values of their own. NULL group
keys are left out; NULL outcomes of comparisons count as failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.labels import DEGREES, HIGH_SALARY, LOW_SALARY, age_band, marital_class, percent_label
from tabulon.operators import profiling as P
from tabulon.operators.ranking import dense_positions
from tabulon.session import materialize
from tabulon.sources.tables import read_table

TABLE = "census_people"


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def with_derived_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("married_status", marital_class(F.col("marital_status"))).withColumn(
        "age_group", age_band(F.col("age")))


def census_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital class and age band of every row."""
    return with_derived_columns(census(spark, data_dir)).select("row_no", "married_status", "age_group")


def count_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.frequency(census(spark, data_dir), ["sex"])


def mean_age_men(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir).filter(F.col("sex") == "Male")
    return df.agg(F.avg("age").cast("double").alias("mean_age"))


def us_share(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir)
    return P.share(df, F.col("native_country") == "United-States")


def salary_indicator_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the 0/1 indicator of each salary class (as coded)."""
    return P.indicator_stats(census(spark, data_dir), "salary")


def age_stats_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of age per salary class (as asked)."""
    df = census(spark, data_dir).filter(F.col("salary").isNotNull())
    return df.groupBy("salary").agg(
        F.avg("age").cast("double").alias("mean_age"), F.stddev_samp("age").alias("std_age"))


def high_earner_education(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir).filter(F.col("salary") == HIGH_SALARY)
    counts = P.frequency(df, ["education"])
    ranked = dense_positions(counts, [F.desc("n"), F.asc("education")])
    return ranked.select(F.col("rank").cast("int"), "education", "n")


def high_earners_all_degreed(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir).filter(F.col("salary") == HIGH_SALARY)
    degreed = F.coalesce(F.col("education").isin(*DEGREES), F.lit(False))
    return df.agg(F.coalesce(F.bool_and(degreed), F.lit(True)).alias("all_degreed"))


def age_range_by_race_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir).filter(F.col("race").isNotNull() & F.col("sex").isNotNull())
    return df.groupBy("race", "sex").agg(F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def age_describe_by_race_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(census(spark, data_dir), ["race", "sex"], "age")


def approx_age_quartiles_by_race_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    found = P.approx_quantiles(census(spark, data_dir), ["race", "sex"], "age", (0.25, 0.5, 0.75), 0.01)
    return found.select("race", "sex", "n", *[F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("p25", "p50", "p75"))])


def _men(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_columns(census(spark, data_dir).filter(F.col("sex") == "Male"))


def salary_share_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.shares_within(_men(spark, data_dir), "married_status", "salary")


def top_marital_class_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_rate(_men(spark, data_dir), "married_status", F.col("salary") == HIGH_SALARY)


def top_age_band_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_derived_columns(census(spark, data_dir))
    return P.top_rate(df, "age_group", F.col("salary") == HIGH_SALARY)


def max_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scan: aggregate per distinct hours value, then keep the largest."""
    df = census(spark, data_dir).filter(F.col("hours_per_week").isNotNull())
    per_hours = df.groupBy("hours_per_week").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.coalesce(F.col("salary") == HIGH_SALARY, F.lit(False)).cast("int")).alias("high_earner_share"))
    top = per_hours.orderBy(F.desc("hours_per_week")).limit(1)
    return top.select(
        F.col("hours_per_week").alias("max_hours"), "n",
        F.col("high_earner_share").cast("double").alias("high_earner_share"),
        percent_label(F.col("high_earner_share")).alias("share_label"))


def hours_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pivot_mean(census(spark, data_dir), "native_country", "salary", [LOW_SALARY, HIGH_SALARY],
                        "hours_per_week", ["le_50k", "gt_50k"])


def high_earners_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_derived_columns(census(spark, data_dir)).filter(F.col("salary") == HIGH_SALARY)
    return P.frequency(df, ["age_group"])


def top_band_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    bands = high_earners_by_band(spark, data_dir)
    return bands.orderBy(F.desc("n"), F.asc("age_group")).limit(1)


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.frequency(census(spark, data_dir), ["occupation"])


def _occupation_filter(df: DataFrame) -> DataFrame:
    keep = (F.avg("age") <= 40) & F.bool_and(F.coalesce(F.col("hours_per_week") > 5, F.lit(False)))
    return P.group_filter(df, "occupation", keep)


def group_filter_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir).select("row_no", "occupation", "age", "hours_per_week")
    return _occupation_filter(df)


def distinct_occupations_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = group_filter_occupations(spark, data_dir)
    firsts = rows.groupBy("occupation").agg(F.min("row_no").alias("first_row_no"))
    ranked = dense_positions(firsts, [F.asc("first_row_no"), F.asc("occupation")])
    return ranked.select(F.col("rank").cast("int"), "occupation", "first_row_no")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir)
    return df.orderBy("row_no").limit(5)


def rows_at_max_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir)
    top = df.select(F.max("hours_per_week")).scalar()
    return df.filter(F.col("hours_per_week") == top).select("row_no", "hours_per_week", "salary")


# Reference SQL (DuckDB) over a view named census_people, one statement per job above.

COUNT_BY_SEX_SQL = "SELECT sex, COUNT(*)::BIGINT AS n FROM census_people WHERE sex IS NOT NULL GROUP BY sex"

MEAN_AGE_MEN_SQL = "SELECT AVG(age)::DOUBLE AS mean_age FROM census_people WHERE sex = 'Male'"

US_SHARE_SQL = """SELECT AVG(CASE WHEN native_country = 'United-States' THEN 1 ELSE 0 END)::DOUBLE AS share
FROM census_people"""

SALARY_INDICATOR_STATS_SQL = """SELECT c.salary,
  AVG(CASE WHEN p.salary IS NOT DISTINCT FROM c.salary THEN 1.0 ELSE 0.0 END) AS mean,
  STDDEV_SAMP(CASE WHEN p.salary IS NOT DISTINCT FROM c.salary THEN 1.0 ELSE 0.0 END) AS std
FROM (SELECT DISTINCT salary FROM census_people WHERE salary IS NOT NULL) c, census_people p
GROUP BY c.salary"""

AGE_STATS_BY_SALARY_SQL = """SELECT salary, AVG(age)::DOUBLE AS mean_age, STDDEV_SAMP(age) AS std_age
FROM census_people WHERE salary IS NOT NULL GROUP BY salary"""

HIGH_EARNER_EDUCATION_SQL = """SELECT (ROW_NUMBER() OVER (ORDER BY n DESC, education))::INT AS rank, education, n
FROM (SELECT education, COUNT(*)::BIGINT AS n FROM census_people
      WHERE salary = '>50K' AND education IS NOT NULL GROUP BY education)"""

HIGH_EARNERS_ALL_DEGREED_SQL = """SELECT COALESCE(BOOL_AND(COALESCE(education IN
  ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate'), FALSE)), TRUE) AS all_degreed
FROM census_people WHERE salary = '>50K'"""

AGE_RANGE_BY_RACE_SEX_SQL = """SELECT race, sex, MIN(age) AS min_age, MAX(age) AS max_age FROM census_people
WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex"""

AGE_DESCRIBE_BY_RACE_SEX_SQL = """SELECT race, sex, COUNT(age)::BIGINT AS count, AVG(age)::DOUBLE AS mean,
  STDDEV_SAMP(age) AS std, MIN(age) AS min,
  QUANTILE_CONT(age, 0.25)::DOUBLE AS p25, QUANTILE_CONT(age, 0.5)::DOUBLE AS p50,
  QUANTILE_CONT(age, 0.75)::DOUBLE AS p75, MAX(age) AS max
FROM census_people WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex"""

_MARITAL_CLASS = ("CASE WHEN marital_status IN ('Married-civ-spouse', 'Married-spouse-absent', "
                  "'Married-AF-spouse') THEN 'Married' ELSE 'Single' END")
_AGE_BAND = ("CASE WHEN age BETWEEN 17 AND 35 THEN 'young' WHEN age > 35 AND age <= 70 THEN 'adult' "
             "ELSE 'retiree' END")

CENSUS_DERIVED_COLUMNS_SQL = f"""SELECT row_no, {_MARITAL_CLASS} AS married_status, {_AGE_BAND} AS age_group
FROM census_people"""

SALARY_SHARE_BY_MARITAL_SQL = f"""SELECT married_status, salary,
  (n / SUM(n) OVER (PARTITION BY married_status))::DOUBLE AS proportion
FROM (SELECT {_MARITAL_CLASS} AS married_status, salary, COUNT(*) AS n FROM census_people
      WHERE sex = 'Male' AND salary IS NOT NULL GROUP BY 1, 2)"""

TOP_MARITAL_CLASS_BY_RATE_SQL = f"""SELECT married_status, rate FROM (
  SELECT {_MARITAL_CLASS} AS married_status,
         AVG(CASE WHEN salary = '>50K' THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate
  FROM census_people WHERE sex = 'Male' GROUP BY 1)
ORDER BY rate DESC, married_status LIMIT 1"""

TOP_AGE_BAND_BY_RATE_SQL = f"""SELECT age_group, rate FROM (
  SELECT {_AGE_BAND} AS age_group, AVG(CASE WHEN salary = '>50K' THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate
  FROM census_people GROUP BY 1)
ORDER BY rate DESC, age_group LIMIT 1"""

MAX_HOURS_PROFILE_SQL = """SELECT hours_per_week AS max_hours, COUNT(*)::BIGINT AS n,
  AVG(CASE WHEN salary = '>50K' THEN 1.0 ELSE 0.0 END)::DOUBLE AS high_earner_share,
  printf('%.2f%%', ROUND(AVG(CASE WHEN salary = '>50K' THEN 1.0 ELSE 0.0 END)::DECIMAL(38, 18) * 100, 2)) AS share_label
FROM census_people WHERE hours_per_week = (SELECT MAX(hours_per_week) FROM census_people)
GROUP BY hours_per_week"""

HOURS_PIVOT_SQL = """SELECT native_country,
  AVG(CASE WHEN salary = '<=50K' THEN hours_per_week END)::DOUBLE AS le_50k,
  AVG(CASE WHEN salary = '>50K' THEN hours_per_week END)::DOUBLE AS gt_50k
FROM census_people WHERE native_country IS NOT NULL GROUP BY native_country"""

HIGH_EARNERS_BY_BAND_SQL = f"""SELECT {_AGE_BAND} AS age_group, COUNT(*)::BIGINT AS n
FROM census_people WHERE salary = '>50K' GROUP BY 1"""

TOP_BAND_BY_COUNT_SQL = f"""SELECT age_group, n FROM ({HIGH_EARNERS_BY_BAND_SQL}) ORDER BY n DESC, age_group LIMIT 1"""

OCCUPATION_COUNTS_SQL = """SELECT occupation, COUNT(*)::BIGINT AS n FROM census_people
WHERE occupation IS NOT NULL GROUP BY occupation"""

GROUP_FILTER_OCCUPATIONS_SQL = """SELECT row_no, occupation, age, hours_per_week FROM census_people
WHERE occupation IN (SELECT occupation FROM census_people WHERE occupation IS NOT NULL GROUP BY occupation
  HAVING AVG(age) <= 40 AND BOOL_AND(COALESCE(hours_per_week > 5, FALSE)))"""

DISTINCT_OCCUPATIONS_IN_ORDER_SQL = f"""SELECT (ROW_NUMBER() OVER (ORDER BY first_row_no, occupation))::INT AS rank,
  occupation, first_row_no
FROM (SELECT occupation, MIN(row_no) AS first_row_no FROM ({GROUP_FILTER_OCCUPATIONS_SQL}) GROUP BY occupation)"""

HEAD_ROWS_SQL = "SELECT * FROM census_people ORDER BY row_no LIMIT 5"

ROWS_AT_MAX_HOURS_SQL = """SELECT row_no, hours_per_week, salary FROM census_people
WHERE hours_per_week = (SELECT MAX(hours_per_week) FROM census_people)"""


def _answers(question: int, part: str, df: DataFrame, key_cols: list[str] | None, value: str | Column | None,
             text: str | None = None) -> DataFrame:
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in key_cols]) if key_cols else F.lit(None).cast("string")
    if isinstance(value, str):
        value = F.col(value)
    return df.select(
        F.lit(question).alias("question"), F.lit(part).alias("part"), key.alias("key"),
        (value.cast("double") if value is not None else F.lit(None).cast("double")).alias("value"),
        (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"))


# Group keys of the question set, one grouping set each (the empty set is the whole table).
_SETS = [(), ("sex",), ("salary",), ("education",), ("race", "sex"), ("married_status", "salary"),
         ("married_status",), ("hours_per_week",), ("native_country",), ("age_group",), ("occupation",)]
_KEYS = ["sex", "salary", "education", "race", "married_status", "hours_per_week", "native_country", "age_group",
         "occupation"]


def question_aggregates(df: DataFrame) -> DataFrame:
    """Every statistic the fourteen questions need, from one scan and one shuffle.

    One aggregate over GROUPING SETS: each row of the input is counted once per grouping set
    (map-side partial aggregation keeps the shuffle to one partial row per group and task),
    and conditional aggregates stand in for the per-question filters (men, high earners).
    ``_set`` names the grouping set of each output row.
    """
    derived = with_derived_columns(df)
    male = F.col("sex") == "Male"
    high = F.col("salary") == HIGH_SALARY
    degreed = F.coalesce(F.col("education").isin(*DEGREES), F.lit(False))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(male, F.lit(False))).alias("n_male"),
        F.count_if(F.coalesce(high, F.lit(False))).alias("n_high"),
        F.count_if(F.coalesce(male & high, F.lit(False))).alias("n_male_high"),
        F.count_if(F.coalesce(F.col("native_country") == "United-States", F.lit(False))).alias("n_us"),
        F.avg("age").alias("mean_age"), F.stddev_samp("age").alias("std_age"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.avg(F.when(male, F.col("age"))).alias("mean_age_male"),
        F.bool_and(F.when(high, degreed)).alias("all_degreed"),
        F.avg(F.when(F.col("salary") == LOW_SALARY, F.col("hours_per_week"))).alias("le_50k"),
        F.avg(F.when(high, F.col("hours_per_week"))).alias("gt_50k"),
        F.bool_and(F.coalesce(F.col("hours_per_week") > 5, F.lit(False))).alias("hours_ok"),
        F.max("hours_per_week").alias("max_hours"),
        F.min("row_no").alias("first_row_no"),
        F.grouping_id(*_KEYS).alias("_gid"),
    ]
    sets = [[F.col(c) for c in group] for group in _SETS]
    out = derived.groupingSets(sets, *[F.col(c) for c in _KEYS]).agg(*aggs)
    full = (1 << len(_KEYS)) - 1
    names = F.create_map(*[x for group in _SETS for x in (
        F.lit(full - sum(1 << (len(_KEYS) - 1 - _KEYS.index(c)) for c in group)), F.lit("|".join(group)))])
    return out.withColumn("_set", names[F.col("_gid")]).drop("_gid")


def answer_question_set(df: DataFrame) -> DataFrame:
    """The fourteen numbered census questions over one table, as long rows:
    (question, part, key, value, text). Keys of two-level groups are joined with '|'."""
    stats = materialize(question_aggregates(df), "census-question-aggregates")

    def grouped(name: str) -> DataFrame:
        keys = name.split("|") if name else []
        rows = stats.filter(F.col("_set") == name)
        for k in keys:
            rows = rows.filter(F.col(k).isNotNull())
        return rows

    whole = grouped("")
    total = whole.select("n").scalar()
    salaries = grouped("salary")
    k = F.col("n").cast("double")
    n_all = total.cast("double")
    ranges = grouped("race|sex")
    men_classes = grouped("married_status").filter(F.col("n_male") > 0).withColumn(
        "rate", F.col("n_male_high") / F.col("n_male"))
    men_pairs = grouped("married_status|salary").filter(F.col("n_male") > 0)
    # Shares are within the men of each class whose salary is known.
    class_totals = men_pairs.groupBy(F.col("married_status").alias("_ms")).agg(F.sum("n_male").alias("_class_n"))
    proportions = men_pairs.join(F.broadcast(class_totals), F.col("married_status") == F.col("_ms")).withColumn(
        "proportion", F.col("n_male") / F.col("_class_n"))
    max_hours = whole.select("max_hours").scalar()
    top_hours = grouped("hours_per_week").filter(F.col("hours_per_week") == max_hours).withColumn(
        "share", F.col("n_high") / F.col("n")).withColumn("label", percent_label(F.col("share")))
    bands = grouped("age_group")
    high_bands = bands.filter(F.col("n_high") > 0)
    occupations = grouped("occupation")
    passing = occupations.filter((F.col("mean_age") <= 40) & F.col("hours_ok"))
    parts = [
        _answers(1, "count", grouped("sex"), ["sex"], "n"),
        _answers(2, "mean_age", whole, None, "mean_age_male"),
        _answers(3, "share", whole, None, F.col("n_us") / F.col("n")),
        _answers(4, "mean_age", salaries, ["salary"], "mean_age"),
        _answers(4, "indicator_mean", salaries, ["salary"], k / n_all),
        _answers(5, "std_age", salaries, ["salary"], "std_age"),
        _answers(5, "indicator_std", salaries, ["salary"],
                 F.when(n_all > 1, F.sqrt(F.greatest(k * (n_all - k) / (n_all * (n_all - 1)), F.lit(0.0))))),
        _answers(6, "all_degreed", whole, None, F.coalesce(F.col("all_degreed"), F.lit(True)).cast("int")),
        _answers(6, "high_earner_education", grouped("education").filter(F.col("n_high") > 0), ["education"], "n_high"),
        _answers(7, "min_age", ranges, ["race", "sex"], "min_age"),
        _answers(7, "max_age", ranges, ["race", "sex"], "max_age"),
        _answers(7, "max_age_asian_pac_islander_men",
                 ranges.filter((F.col("race") == "Asian-Pac-Islander") & (F.col("sex") == "Male")), None, "max_age"),
        _answers(8, "proportion", proportions, ["married_status", "salary"], "proportion"),
        _answers(8, "top_class", men_classes.orderBy(F.desc("rate"), F.asc("married_status")).limit(1), None, "rate",
                 "married_status"),
        _answers(9, "max_hours", top_hours, None, "hours_per_week"),
        _answers(9, "people", top_hours, None, "n"),
        _answers(9, "high_earner_share", top_hours, None, "share", "label"),
        _answers(10, "mean_hours_le_50k", grouped("native_country"), ["native_country"], "le_50k"),
        _answers(10, "mean_hours_gt_50k", grouped("native_country"), ["native_country"], "gt_50k"),
        _answers(11, "rows", bands, ["age_group"], "n"),
        _answers(12, "high_earners", high_bands, ["age_group"], "n_high"),
        _answers(13, "top_band_by_count", high_bands.orderBy(F.desc("n_high"), F.asc("age_group")).limit(1), None,
                 "n_high", "age_group"),
        _answers(13, "top_band_by_rate", bands.withColumn("rate", F.col("n_high") / F.col("n")).orderBy(
            F.desc("rate"), F.asc("age_group")).limit(1), None, "rate", "age_group"),
        _answers(14, "count", occupations, ["occupation"], "n"),
        _answers(14, "passing_first_row", passing, ["occupation"], "first_row_no"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def census_question_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen census answers from one grouping-sets aggregate over the table."""
    return answer_question_set(census(spark, data_dir))
