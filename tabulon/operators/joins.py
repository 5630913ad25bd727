"""Joins whose broadcast side has a checked size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every task as a broadcast side.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when its row count is within the limit, else unchanged.

    The side is persisted first so that the count and the join share one computation; a lost
    executor recomputes its blocks from lineage.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if fits_broadcast(small, max_rows):
        return F.broadcast(small)
    return small


def salted_equi_join(big: DataFrame, small: DataFrame, on: list[str], salts: int,
                     how: str = "inner", salt_of: list[str] | None = None) -> DataFrame:
    """Equi-join where few key values hold most of ``big``: spread each key over ``salts`` tasks.

    ``big`` rows get a salt from a hash of ``salt_of`` (or all their columns); ``small`` rows
    are copied once per salt. Used when the small side is too large to broadcast.
    """
    cols = salt_of or big.columns
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
