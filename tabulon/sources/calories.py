"""Comma-separated numeric text lines to one value per field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent, and nothing after it.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def split_fields(lines: DataFrame, key: str = "line_id", text: str = "line") -> DataFrame:
    """``(key, idx, field)`` for every comma-separated field; an empty line has no fields."""
    nonempty = lines.filter(F.col(text) != "")
    return nonempty.select(key, F.posexplode(F.split(F.col(text), ",", -1)).alias("idx", "field")).withColumn(
        "idx", F.col("idx").cast("bigint"))


def scan_numbers(lines: DataFrame, key: str = "line_id", text: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse every field: numbers as ``(key, idx, x DOUBLE)`` and the rest, set aside, as
    ``(key, idx, text)``. Surrounding spaces are stripped before the test."""
    fields = split_fields(lines, key, text).withColumn("_t", F.trim(F.col("field")))
    numeric = F.col("_t").rlike(NUMBER_PATTERN)
    values = fields.filter(numeric).select(key, "idx", F.col("_t").cast("double").alias("x"))
    rejects = fields.filter(~numeric).select(key, "idx", F.col("field").alias("text"))
    return values, rejects
