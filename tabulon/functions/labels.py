"""Census labels derived from row values, and percent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marital statuses counted as married.
MARRIED_STATUSES = ("Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse")

# Degrees listed by the census question on high earners.
DEGREES = ("Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate")

HIGH_SALARY = ">50K"
LOW_SALARY = "<=50K"


def marital_class(status: Column) -> Column:
    """'Married' for the three married statuses, compared exactly; otherwise 'Single'."""
    return F.when(status.isin(*MARRIED_STATUSES), F.lit("Married")).otherwise(F.lit("Single"))


def age_band(age: Column, young_from: int = 17, young_to: int = 35, adult_to: int = 70) -> Column:
    """'young' for [17, 35], 'adult' for (35, 70], otherwise 'retiree' (under 17 and NULL too)."""
    return (
        F.when(age.between(young_from, young_to), F.lit("young"))
        .when((age > young_to) & (age <= adult_to), F.lit("adult"))
        .otherwise(F.lit("retiree"))
    )


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def percent_label(fraction: Column, decimals: int = 2) -> Column:
    """A fraction as percent text, such as 0.29870 -> '29.87%', halves rounded away from zero."""
    scaled = F.round(fraction.cast("decimal(38,18)") * 100, decimals)
    return F.format_string(f"%.{decimals}f%%", scaled.cast("double"))
