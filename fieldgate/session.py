"""Session-level helpers: where a job keeps the folders it writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class NoWorkspace(RuntimeError):
    """The session names no shared folder for job outputs."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir.

    Jobs write their intermediate and output folders below it, so every
    executor and the driver see the same files and a lost executor loses
    nothing that was written.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoWorkspace(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared root, one per call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop filesystem ([] if it does not exist).

    A metadata listing on the driver, as Spark does when it plans a file scan.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def kept(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, computed once, in a folder of their own below the shared root.

    For results that are read after the job that made them; `stored` is for
    rows that are needed only while a block of writes runs.
    """
    folder = new_workspace(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows of `df` for several writes: computed once and kept in the shared folder meanwhile.

    A lost executor repeats only its own reads of the stored files.  The
    folder is removed at the end of the block, also after a failure.
    """
    if not df.columns:  # Parquet needs a column
        yield df
        return
    spark = df.sparkSession
    folder = new_workspace(spark, label)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
