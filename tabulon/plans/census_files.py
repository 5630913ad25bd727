"""Census extracts delivered as CSV files, and their merge with the census table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tabulon.operators.joins import checked_broadcast
from tabulon.plans.census import census
from tabulon.session import materialize, new_work_dir
from tabulon.sources.csv_files import scan_csv_files
from tabulon.sources.tables import read_table

NUMBERS = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
COLUMNS = ("age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation", "relationship", "race",
           "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "salary")
LABELS = tuple(c for c in COLUMNS if c not in NUMBERS)
SCHEMA = reduce(lambda s, c: s.add(c, LongType() if c in NUMBERS else StringType()), COLUMNS, StructType())


def census_csv_scan(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every record of the CSV files, typed, with its place in its file. Records that cannot be read go to a
    quarantine table ``(file_id, row_no, text, reason)`` in a new folder of the shared folder unless given."""
    records, rejects = scan_csv_files(read_table(spark, data_dir, "census_files"), SCHEMA)
    rejects.write.mode("errorifexists").parquet(quarantine or new_work_dir(spark, "census-quarantine"))
    return records


def _cleaned(name: str) -> Column:
    text = F.trim(F.col(name))
    if name == "salary":
        text = F.regexp_replace(text, r"\.\z", "")
    return F.when(~text.isin("?", ""), text)


def merge_people(table: DataFrame, files: DataFrame) -> DataFrame:
    """One row per person of both inputs: the census columns, ``in_table`` and ``in_files``.

    Labels lose outer spaces, a salary also one final dot; ``?`` and empty text mean unknown. Spellings of a
    label that differ in case only all become the most frequent one, of equally frequent ones the first in code
    point order. Rows that are then equal in every column, null equal to null, are one person; the last two
    columns count the rows of each input that it stands for. Both inputs are read twice.
    """
    def part(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(*[_cleaned(c).alias(c) if c in LABELS else F.col(c) for c in COLUMNS],
                           F.lit(1).cast("bigint").alias(own), F.lit(0).cast("bigint").alias(other))

    people = part(table, "in_table", "in_files").unionByName(part(files, "in_files", "in_table"))
    # One pass counts the spellings of all label columns, so that whole rows are shuffled only once, with their final labels.
    label = F.explode(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("text")) for c in LABELS]))
    spellings = people.select(label.alias("l")).where("l.text IS NOT NULL").groupBy("l.of", "l.text").agg(F.count("*").alias("n"))
    best = F.min_by("text", F.struct(-F.col("n"), F.col("text")))
    chosen = materialize(spellings.groupBy("of", F.lower("text").alias("lower")).agg(best.alias("best"), F.count("*").alias("spellings"))
                         .where("spellings > 1").select("of", "lower", "best"), "spellings")
    # Only labels that are spelt in several ways are looked up.
    columns = {r["of"] for r in chosen.select("of").distinct().collect()}
    for c in sorted(columns):
        own = checked_broadcast(chosen.where(F.col("of") == c).select(F.col("lower").alias("_lower"), F.col("best").alias("_best")))
        people = people.join(own, F.lower(c) == F.col("_lower"), "left").withColumn(c, F.coalesce("_best", c)).drop("_lower", "_best")
    return people.groupBy(*COLUMNS).agg(F.sum("in_table").alias("in_table"), F.sum("in_files").alias("in_files"))


def census_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census table and all CSV extracts as one clean table, written once and read back."""
    return materialize(merge_people(census(spark, data_dir), census_csv_scan(spark, data_dir)), "census-merged")
