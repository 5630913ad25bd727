"""Tests on VARIANT values that keep JSON's own types apart.

A typed JSON read turns an absent key, a JSON null, the text "2" and the number 3.0 into the
same NULL or the same integer. VARIANT keeps them apart, which validation needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(value: Column, key: str) -> Column:
    """The member ``key`` of a JSON object as VARIANT; SQL NULL when the key is absent."""
    return F.variant_get(value, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def as_string(value: Column) -> Column:
    """The text of a JSON string; NULL for every other type."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_json_integer(value: Column, sql_type: str = "bigint") -> Column:
    """The value of a JSON integer (not a boolean, text or 3.0) that fits ``sql_type``."""
    return F.when(json_type(value) == "BIGINT", F.try_variant_get(value, "$", sql_type))
