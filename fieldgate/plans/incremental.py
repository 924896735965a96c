"""Incremental file intake with a processed-files ledger.

Each run lists the landing folder, keeps only files the ledger does not
name yet, validates their records, writes the rejects of the run into its
own sub-folder of the discards folder and then appends one ledger entry per
file.  A run with no new files writes nothing.  Run numbers follow the
ledger, so a run that died before its ledger append is redone under the
same number and replaces its own rejects: no file is processed twice.
"""

from __future__ import annotations

import re
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.operators.validate import with_route
from fieldgate.sinks.files import write_json
from fieldgate.session import child_names, new_workspace, path_exists
from fieldgate.sources.json_lines import FILE_COLUMN, blank, read_json_lines, source_folder

LEDGER_SCHEMA = "file_name string, run int, records bigint, rejected bigint"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger so far: empty before the first run; one that cannot be read is an error."""
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def landed_files(spark: SparkSession, landing: str) -> list[str]:
    """Paths of the files now in the landing folder, hidden ones left out."""
    folder = source_folder(landing).rstrip("/")
    return [f"{folder}/{name}" for name in child_names(spark, folder) if name[0] not in "._"]


def _literal(path: str) -> str:
    """A path as the reader must get it, so that no character counts as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def intake_new_files(
    spark: SparkSession,
    landing: str,
    ledger: str,
    discards: str,
    rules: Iterable,
    visible: Iterable[str] | None = None,
) -> DataFrame:
    """Process the files not yet in the ledger; return the ledger entries added.

    `visible` restricts the run to the given file names (files that have
    fully arrived); by default every listed file counts.
    """
    paths = landed_files(spark, landing)
    if visible is not None:
        allowed = set(visible)
        paths = [p for p in paths if p.rsplit("/", 1)[-1] in allowed]
    listed = spark.createDataFrame([(p, p.rsplit("/", 1)[-1]) for p in paths], "path string, file_name string")
    known = read_ledger(spark, ledger)
    new = [r.path for r in listed.join(known.select("file_name"), "file_name", "left_anti").collect()]
    if not new:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    # new files with only blank lines have no schema to infer and nothing to validate;
    # any read error stops the run before the ledger names a file
    sources = [_literal(p) for p in new]
    if spark.read.text(sources).filter(~blank()).isEmpty():
        entries = spark.createDataFrame([], "file_name string, records bigint, rejected bigint")
    else:
        # the new files feed two writes (rejects and ledger), so they are parsed once and stored
        stored = new_workspace(spark, "intake")
        with_route(read_json_lines(spark, sources, provenance=True), rules).write.parquet(stored)
        records = spark.read.parquet(stored)
        rejects = records.filter(F.col("route") == "ko").drop("route")
        write_json(rejects, f"{discards.rstrip('/')}/run={run}")
        entries = records.groupBy(F.col(FILE_COLUMN).alias("file_name")).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("route") == "ko").alias("rejected")
        )
    # files whose lines are all blank still enter the ledger with zero records
    names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in new], "file_name string")
    entries = names.join(entries, "file_name", "left").select(
        "file_name",
        F.lit(run).cast("int").alias("run"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )
    entries.write.mode("append").parquet(ledger)
    return read_ledger(spark, ledger).filter(F.col("run") == run)
