"""JSON text encoding shared by message values and JSON Lines files.

Timestamps are written as UTC text with milliseconds and a trailing Z
whatever the session time zone is, NULL fields are left out, and '' is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text form of timestamps in messages and files: ISO-8601, milliseconds, UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def row_to_json(df: DataFrame) -> Column:
    """One compact JSON object per row, keys in column order."""
    return F.to_json(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns]), JSON_OPTIONS)


def to_messages(df: DataFrame) -> DataFrame:
    """The message form of a dataset: one column `value` holding the row as JSON."""
    return df.select(row_to_json(df).alias("value"))
