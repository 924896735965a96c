"""JSON Lines folder sinks."""

from __future__ import annotations

import re
from fnmatch import fnmatchcase
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldgate.functions.jsontext import JSON_OPTIONS
from fieldgate.session import stored
from fieldgate.sources.json_lines import source_folder


class OverlappingPaths(ValueError):
    """A sink would write over a folder that the same dataflow reads."""


def _located(path: str) -> tuple[str, list[str]]:
    """The storage a path names ("" for the default one) and its folders."""
    found = re.fullmatch(r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):)?(?://([^/]*)(?=/|$))?(.*)", source_folder(path), re.DOTALL)
    scheme, host, rest = found[1] or "", found[2] or "", found[3]
    if not scheme:  # `//folder` without a scheme is a folder, not a host
        host, rest = "", f"{host}/{rest}"
    folders = [part for part in rest.split("/") if part not in ("", ".")]
    return ("" if scheme in ("", "file") else f"{scheme}://{host}"), folders


def _may_match(a: str, b: str) -> bool:
    return "{" in a + b or fnmatchcase(a, b) or fnmatchcase(b, a)


def paths_overlap(sink_path: str, source_path: str) -> bool:
    """True when the sink folder may equal, contain or lie inside the source folder.

    Patterns such as `/land/20*` count for every folder they can match, and
    other spellings of a path (`file:///x`, `//x`) for the path itself.  A
    path without a scheme may lie on any storage.
    """
    (a_store, a), (b_store, b) = _located(sink_path), _located(source_path)
    if a_store and b_store and a_store != b_store:
        return False
    return all(_may_match(x, y) for x, y in zip(a, b, strict=False))


def check_no_overlap(sink_paths: Iterable[str], source_paths: Iterable[str]) -> None:
    sources = list(source_paths)
    for p in sink_paths:
        for s in sources:
            if paths_overlap(p, s):
                raise OverlappingPaths(f"sink folder {p!r} overlaps source folder {s!r}; overwriting it would destroy the input")


def write_json(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    replace_partitions: bool = False,
) -> None:
    """Write a dataset as JSON Lines.

    Overwrite replaces the whole folder, even with zero rows.  With
    partition_by and replace_partitions, only the partitions that receive
    rows are replaced and the others stay.  Partitioned writes are
    rebalanced by the partition columns first, so each partition gets a few
    files rather than one per task, and a hot partition is split by adaptive
    execution instead of landing in one task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).options(**JSON_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
        if replace_partitions:
            w = w.option("partitionOverwriteMode", "dynamic")
    w.json(path)


def write_json_copies(df: DataFrame, paths: Sequence[str], mode: str = "overwrite") -> None:
    """Write a full copy of one dataset to every path, computing it once.

    With more than one path the dataset is stored in the shared folder for
    the writes and removed afterwards.
    """
    if len(paths) <= 1:
        for p in paths:
            write_json(df, p, mode)
        return
    with stored(df, "copies") as rows:
        for p in paths:
            write_json(rows, p, mode)


def read_json_folder(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a folder written by write_json, with its known schema when given."""
    # a written `_corrupt_record` field is data here, not a parse failure
    r = spark.read.options(**{k: v for k, v in JSON_OPTIONS.items() if k != "ignoreNullFields"}).option(
        "columnNameOfCorruptRecord", "_unreadable_line"
    )
    if schema is not None:
        r = r.schema(schema)
    return r.json(source_folder(path))
