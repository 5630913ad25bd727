"""Strict ISO-8601 text to TIMESTAMP_NTZ in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally THH:MM:SS, then an optional fraction of 1 to 6 digits and an
# optional offset Z or +HH:MM / -HH:MM. There is no year 0.
ISO_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)
OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to TIMESTAMP_NTZ, NULL when the text is not of the accepted form.

    The date and time must exist (no 2004-02-30, no hour 24, no second 60). An offset is
    applied, giving UTC, and then dropped; a date alone means midnight. No trimming.
    """
    local = F.regexp_replace(text, OFFSET_PATTERN, "").try_cast("timestamp_ntz")
    has_offset = text.rlike(r"[+-][0-9]{2}:[0-9]{2}\z")
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(text, -2, 2).try_cast("int")
    utc = F.timestamp_add("MINUTE", F.when(F.substring(text, -6, 1) == "-", minutes).otherwise(-minutes), local)
    return F.when(text.rlike(ISO_PATTERN), F.when(has_offset, utc).otherwise(local))
