"""Which rows of an embedding table can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL or zero and hold only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def one_vector_per_id(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """(id, vector, others) of the usable vectors; rows without an id are left out.

    Of several rows with one id the smallest counts, so repeated rows are one vector.
    """
    rows = df.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    parts = F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate((vector_col, *others))])
    one = rows.groupBy(F.col(id_col).alias("id")).agg(F.min(parts).alias("row"))
    return one.select("id", F.col("row.v0").alias("vector"), *[F.col(f"row.v{i + 1}").alias(c) for i, c in enumerate(others)])
