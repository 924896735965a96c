"""add_fields: add or replace named columns, each computed by a named function."""

from __future__ import annotations

from datetime import datetime
from typing import Iterable, Mapping

from pyspark.sql import DataFrame

from fieldgate.functions.stamps import function_column


def normalize_fields(fields: Iterable) -> list[tuple[str, str]]:
    out = []
    for f in fields or ():
        if isinstance(f, Mapping):
            out.append((str(f["name"]), str(f["function"])))
        else:
            name, fn = f
            out.append((str(name), str(fn)))
    return out


def add_fields(df: DataFrame, fields: Iterable, run_ts: datetime | None = None) -> DataFrame:
    """Add each (name, function) in order.

    A name equal to an existing column, ignoring case, replaces that column in
    place; other names are appended.  All function names are checked before
    the plan is built, so an unknown one fails before any write.
    """
    pairs = normalize_fields(fields)
    columns = [(name, function_column(fn, run_ts)) for name, fn in pairs]
    for name, column in columns:
        df = df.withColumn(name, column)
    return df
