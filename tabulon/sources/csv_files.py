"""Delivered CSV files: one row per file with its whole body.

A body becomes one typed row per record with the record's place in its file. Records that do not fit the
columns are set aside with their place, text and the reason, and never shift the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from tabulon.session import materialize
from tabulon.sources.feeds import spread

# A field with the comma before it: in double quotes up to the next comma or the end, else up to the next comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'
DIGITS = r"^[0-9]+\z"


def fields_of(record: Column) -> Column:
    """The fields of one record as text; a doubled quote within a quoted field means one quote."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.rlike(QUOTED), inner(f)).otherwise(f))


def scan_csv_files(files: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Records of ``files(file_id, body)`` as ``(file_id, row_no, *schema)`` and, set aside, as
    ``(file_id, row_no, text, reason)``.

    Lines end in LF or CRLF and no field spans lines. The first line that is not empty names the columns of
    ``schema``, with hyphens for underscores; ``row_no`` counts the later ones from 0. Empty and missing fields
    are null, all other text stays as it is. A record is set aside if its file names other columns, if it has
    too many fields, or if an integer column holds anything but digits or a number too large for it. Columns are
    text or integers.
    """
    for column in schema:
        if not isinstance(column.dataType, (StringType, IntegralType)):
            raise ValueError(f"{column.name}: only text and integer columns can be read")
    lines = F.filter(F.transform(F.split("body", "\n", -1), lambda x: F.regexp_replace(x, r"\r\z", "")), lambda x: x != "")
    names = F.transform(fields_of(F.get("lines", F.lit(0))), lambda x: F.replace(x, F.lit("-"), F.lit("_")))
    known = names == F.array(*[F.lit(c.name) for c in schema])
    records = (
        spread(files.select("file_id", "body")).select("file_id", lines.alias("lines"))
        # Settled before the lines are spread, or every one of them would carry the whole body along.
        .select("file_id", "lines", known.alias("_known"))
        .select("file_id", "_known", F.posexplode("lines").alias("at", "text")).where("at > 0")
        .select("file_id", "_known", (F.col("at") - 1).cast("bigint").alias("row_no"), "text", fields_of(F.col("text")).alias("_f"))
    )
    values, numbers = [], []
    for i, column in enumerate(schema):
        value = F.nullif(F.get("_f", F.lit(i)), F.lit(""))
        if isinstance(column.dataType, IntegralType):
            number = F.when(value.rlike(DIGITS), value.try_cast(column.dataType))
            numbers.append(value.isNull() | number.isNotNull())
            value = number
        values.append(value.alias(column.name))
    reason = (F.when(~F.col("_known"), "other columns").when(F.size("_f") > len(schema), "too many fields")
              .when(~F.forall(F.array(F.lit(True), *numbers), lambda ok: ok), "not a number"))
    # Both results come from one reading of the bodies.
    read = materialize(records.select("file_id", "row_no", F.struct(*values).alias("record"), reason.alias("reason"),
                                      F.when(reason.isNotNull(), F.col("text")).alias("text")), "csv-records")
    return (read.where("reason IS NULL").select("file_id", "row_no", "record.*"),
            read.where("reason IS NOT NULL").select("file_id", "row_no", "text", "reason"))
