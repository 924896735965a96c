"""An audit table of what every run delivered: one row per run and sink, never changed afterwards."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fieldgate.functions.stamps import new_run_ts
from fieldgate.plans.dataflow import RunSettings, run_spec
from fieldgate.session import path_exists

AUDIT_SCHEMA = "spec_id bigint, dataflow_pos int, sink_pos int, dataflow string, sink string, records bigint, run_ts timestamp"


def run_audited(spark: SparkSession, spec_id: int, spec: str | dict, settings: RunSettings, table: str) -> None:
    """Run a spec and append its deliveries to the audit table, a Parquet folder.

    `run_ts` is the timestamp that the run's records carry.  A run that fails
    adds no rows; neither does one without sinks.
    """
    settings = replace(settings, run_ts=settings.run_ts or new_run_ts())
    rows = [
        (spec_id, d.dataflow_pos, d.sink_pos, d.dataflow, d.sink, d.records, settings.run_ts)
        for d in run_spec(spark, spec, settings)
    ]
    if rows:
        spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(table)


def read_audit(spark: SparkSession, table: str) -> DataFrame:
    """Every row of the audit table; empty before the first run."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(table)
