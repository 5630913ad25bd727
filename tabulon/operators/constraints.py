"""Constraint checks on stored tables.

Parquet tables accept NOT NULL, key and CHECK declarations without enforcing them, so each
constraint is a job that returns its violations; an empty result means the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32 = "int"


def _rule(name: str, bad: Column, column: str) -> Column:
    return F.when(bad, F.struct(F.lit(name).alias("rule"), F.lit(column).alias("field")))


def column_checks(df: DataFrame, key: str, not_null: Sequence[str] = (), max_chars: dict[str, int] | None = None,
                  int32: Sequence[str] = (), domains: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """``(key, rule, field)`` for each failing value, all rules in one pass over the table."""
    checks = []
    for c in not_null:
        checks.append(_rule("not_null", F.col(c).isNull(), c))
    for c, n in (max_chars or {}).items():
        checks.append(_rule("too_long", F.char_length(F.col(c)) > n, c))
    for c in int32:
        checks.append(_rule("out_of_range", F.col(c).isNotNull() & F.col(c).try_cast(INT32).isNull(), c))
    for c, values in (domains or {}).items():
        checks.append(_rule("not_in_domain", F.col(c).isNotNull() & ~F.col(c).isin(*values), c))
    found = df.select(key, F.explode(F.array_compact(F.array(*checks))).alias("_v"))
    return found.select(key, "_v.rule", "_v.field")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once: ``(key, n)``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col(key).isNull() | (F.col("n") > 1))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent row (NULL is allowed)."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def student_table_violations(students: DataFrame, rooms: DataFrame) -> DataFrame:
    """Every declared rule of the students table: columns, primary key and room reference."""
    cols = column_checks(students, "id", not_null=["id", "name", "birthday", "sex"], max_chars={"name": 255},
                         int32=["id", "room_id"], domains={"sex": ["M", "F"]})
    dup = primary_key_violations(students, "id").select("id", F.lit("primary_key").alias("rule"),
                                                        F.lit("id").alias("field"))
    orphans = foreign_key_violations(students, "room_id", rooms, "id").select(
        "id", F.lit("foreign_key").alias("rule"), F.lit("room_id").alias("field"))
    return cols.unionByName(dup).unionByName(orphans)
