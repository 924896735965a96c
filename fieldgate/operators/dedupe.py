"""Exact repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column (NULL equals NULL).

    Spark's distinct aggregates map-side first, so a row repeated many times
    costs one shuffle record per partition, not one per copy.
    """
    return df.distinct()
