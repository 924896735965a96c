"""Current-state tables: keep the latest row per key, merging batches.

The merge keeps, per key, the row that sorts last by the ordering columns,
as a grouped max over a struct, so it is partial on the map side and a hot
key never gathers its rows in one task.  Because a max is associative,
commutative and idempotent, merging batches in any order, or merging a
batch twice, gives the same table.

A table lives in versioned folders `<root>/v=N`; merge N reads version N-1
and writes version N, so a merge that is redone after a failure replaces
its own version and nothing is applied twice.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest `order` values (compared in order)."""
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_w")
    best = df.select(*key, packed).groupBy(*key).agg(F.max("_w").alias("_w"))
    return best.select(*[F.col(c) for c in key], *[F.col(f"_w.{c}").alias(c) for c in order + [c for c in rest]]).select(
        *df.columns
    )


class VersionedTable:
    """A table kept as one Parquet folder per version under `root`."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int) -> DataFrame:
        if version < 1:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(version))  # a version that cannot be read is an error

    def versions(self) -> list[int]:
        """Version numbers present under the root, complete or not (one listing)."""
        from fieldgate.session import child_names

        return sorted(int(n[2:]) for n in child_names(self.spark, self.root) if n.startswith("v=") and n[2:].isdigit())

    def latest(self, before: int | None = None) -> int:
        """The newest complete version (below `before` when given), 0 when none.

        Checks versions from the newest down, so a normal call costs one
        listing of the root and one existence check.  Old versions are kept;
        removing them is left to the table's retention policy.
        """
        from fieldgate.session import path_exists

        for v in reversed(self.versions()):
            if (before is None or v < before) and path_exists(self.spark, f"{self.path(v)}/_SUCCESS"):
                return v
        return 0

    def write(self, version: int, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(version))

    def replace_rows(self, version: int, batch: DataFrame, key: Sequence[str]) -> None:
        """Write `version` = the newest earlier version with the batch's keys replaced."""
        current = self.read(self.latest(before=version))
        kept = current.join(batch.select(*key), list(key), "left_anti")
        self.write(version, kept.unionByName(batch.select(*self.schema.fieldNames())))

    def merge(self, version: int, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
        """Write `version` = the newest earlier version merged with `batch`; return it."""
        current = self.read(self.latest(before=version))
        merged = latest_per_key(current.unionByName(batch.select(*self.schema.fieldNames())), key, order)
        merged.write.mode("overwrite").parquet(self.path(version))
        return self.read(version)


class LatestRows:
    """The latest row per key, for many small upserts: a merged base and the changes since.

    Upsert N writes only its own batch's latest rows, so its work grows with
    the batch and not with the table.  After `merge_every` batches the changes
    are merged into a new base.  Readers take the latest row per key over the
    base and the changes after it.  An upsert that is run again replaces its
    own change, which alters nothing where the base already holds it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str], order: Sequence[str], merge_every: int = 50):
        self.base = VersionedTable(spark, root.rstrip("/") + "/base", schema)
        self.changes = VersionedTable(spark, root.rstrip("/") + "/changes", schema)
        self.key, self.order, self.merge_every = list(key), list(order), merge_every

    def _since(self, version: int) -> list[int]:
        newest = self.changes.latest()  # only the newest batch can have broken off
        return [v for v in self.changes.versions() if version < v <= newest]

    def _latest(self, base: int, since: list[int]) -> DataFrame:
        rows = self.base.read(base)
        if since:
            rows = rows.unionByName(rows.sparkSession.read.schema(self.changes.schema).parquet(*map(self.changes.path, since)))
        return latest_per_key(rows, self.key, self.order)

    def upsert(self, version: int, batch: DataFrame) -> None:
        self.changes.write(version, latest_per_key(batch, self.key, self.order))
        base = self.base.latest()
        since = self._since(base)
        if len(since) >= self.merge_every:
            self.base.write(since[-1], self._latest(base, since))

    def read(self) -> DataFrame:
        base = self.base.latest()
        return self._latest(base, self._since(base))
