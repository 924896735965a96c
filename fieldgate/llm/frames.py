"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgate.session import new_workspace


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Cuts the lineage: what follows starts from stored files, so a lost
    executor repeats only its own tasks, and Spark knows the true size.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, column: str, rows: int) -> DataFrame:
    """At most `rows` rows, those with the lowest hash of a column, so reruns agree.

    Ordering alone would send up to `rows` rows of every partition into one
    task.  The rows are counted first, and only about eight times as many as
    wanted are ordered, however large the table is.  Fewer than `rows` can
    come back where copies of a few values make up most of the table.
    """
    total = df.count()
    if total > 8 * rows:
        df = df.filter(F.xxhash64(column) < 2**67 * rows // total - 2**63)  # hashes start at -2**63
    return df.orderBy(F.xxhash64(column), column).limit(rows)


def fresh_name(df: DataFrame, label: str) -> str:
    """A column name that `df` does not use, whatever its columns are called."""
    name = f"_{label}"
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{label}_{uuid.uuid4().hex[:8]}"
    return name


def text_pieces(texts: Sequence[str], size: int, overlap: int = 0) -> Iterator[list[tuple[int, str]]]:
    """Group texts into work units of about `size` characters, as (text number, piece).

    A text longer than `size` is cut into pieces that repeat `overlap`
    characters, so memory stays bounded however long a text is.
    """
    unit: list[tuple[int, str]] = []
    held = 0
    for i, text in enumerate(texts):
        start = 0
        while True:
            piece = text[start : start + size]
            if unit and held + len(piece) > size:
                yield unit
                unit, held = [], 0
            unit.append((i, piece))
            held += len(piece)
            if start + size >= len(text):
                break
            start += size - overlap
    if unit:
        yield unit
