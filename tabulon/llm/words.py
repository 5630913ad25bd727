"""Words of whole texts and corpus-wide word counts.

A word is a run of characters other than space and the control characters 9 to 13. Python's
``bytes.split`` cuts UTF-8 text at exactly these characters and ``bytes.lower`` changes only
A-Z, so the functions here work on the undecoded bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Distinct words a task holds before it passes their counts on.
TASK_WORDS = 400_000


def n_words(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; empty for nulls."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def word_counts(texts: DataFrame, lower: bool) -> DataFrame:
    """``(word binary, n bigint)``: how often each word occurs in the one column of ``texts``.

    Each task counts in memory and hands on at most ``TASK_WORDS`` distinct words at a time, so
    a word that fills the corpus reaches the shuffle as a few rows per task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out():
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                seen.update((text.lower() if lower else text).split())
                if len(seen) > TASK_WORDS:
                    yield out()
                    seen.clear()
        yield out()

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` whose ``n`` reaches a power of two that at most ``limit`` words
    reach. The result has a fixed greatest size, whatever the corpus holds."""
    level = F.floor(F.log2("n")).cast("int").alias("level")
    at = {r["level"]: r["count"] for r in counts.groupBy(level).count().collect()}
    least, total = max(at, default=0) + 1, 0
    while least > 0 and total + at.get(least - 1, 0) <= limit:
        least -= 1
        total += at.get(least, 0)
    return counts.where(F.col("n") >= 2 ** least)


def stored_counts(texts: DataFrame, lower: bool, name: str) -> DataFrame:
    """``word_counts`` written once, for several readers."""
    return materialize(word_counts(texts, lower), name)
