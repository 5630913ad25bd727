"""CSV and plain-text files read in file order.

Position matters for some questions (the first rows, the first appearance of a value), so
the readers attach an order key captured at the scan: the file path, the split's start
offset and the row's place within its split. Ordered by that key the rows come back in file
order across splits; the key is not dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.ranking import dense_positions


def _order_key() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"))


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A CSV file with a header row; hyphens in column names become underscores and
    ``row_order`` keeps file order. Without ``schema`` the column types are inferred."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path).withColumn("row_order", _order_key())
    return df.toDF(*[c.replace("-", "_") for c in df.columns])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(source, line_order, line)``: every text line with its file and file-order key."""
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_path").alias("source"), _order_key().alias("line_order"),
                     F.col("value").alias("line"))


def numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    """Replace a sparse order key by dense 0-based numbers (distributed ranking)."""
    return dense_positions(df, [F.col(order)], name, start=0).drop(order)
