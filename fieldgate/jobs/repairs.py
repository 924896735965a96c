"""Working off rejected person records.

A reject is settled when a valid version of its event arrived.  Otherwise its
missing office or age is filled from the person's latest valid event that is
not later, and what has no such event stays open.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.functions.rules import ERROR_COLUMN
from fieldgate.jobs.records import EXAMPLE_RUN_TS, INTAKE_RULES, person_records
from fieldgate.operators.enrich import add_fields
from fieldgate.operators.timeline import MOST_ROWS, latest_before
from fieldgate.operators.validate import validate
from fieldgate.session import kept, new_workspace
from fieldgate.sinks.files import write_json
from fieldgate.sinks.topics import FolderTopicLog, TopicWriter, publish


def repair_rejects(records: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Every rejected record with `route` and `donor_event_id`, office and age filled where it is repaired.

    `route` is `replaced`, `repaired` or `open`.  Donors are valid events of the
    person with an age and an office that is more than white space; the latest
    event counts, then the one received last, then the greatest id, office and
    age.  A NULL office is valid and stays.
    """
    checked = validate(records, INTAKE_RULES)
    replaced = checked.ok.select("event_id", F.lit(True).alias("_replaced")).distinct()
    usable = F.col("age").isNotNull() & F.coalesce(~F.col("office").rlike(r"(?U)^\s*$"), F.lit(False))
    donors = checked.ok.filter(usable).select("person_id", "event_ts", F.struct("ingest_ts", "event_id", "office", "age").alias("_donor"))
    found = latest_before(checked.ko, donors, "person_id", "event_ts", "_donor", lambda df: kept(df, "donor-points"), most_rows)
    rows = checked.ko.join(replaced, "event_id", "left").join(found, ["person_id", "event_ts"], "left")
    route = F.when(F.col("_replaced"), "replaced").when(F.col("_donor").isNotNull(), "repaired").otherwise("open")
    rows = rows.withColumn("route", route)
    repaired = F.col("route") == "repaired"
    filled = {
        "office": F.when(repaired & (F.col("office") == ""), F.col("_donor.office")).otherwise(F.col("office")),
        "age": F.when(repaired & F.col("age").isNull(), F.col("_donor.age")).otherwise(F.col("age")),
        "donor_event_id": F.when(repaired, F.col("_donor.event_id")),
    }
    return rows.withColumns(filled).select(*checked.ko.columns, "route", "donor_event_id")


def deliver_repairs(worked: DataFrame, writer: TopicWriter, topic: str, discards: str, run_ts: datetime | None = None) -> None:
    """Publish the repaired records, stamped with the run time, then replace the discards by the open ones."""
    plain = worked.drop("route", "donor_event_id")
    repaired = plain.filter(worked["route"] == "repaired").drop(ERROR_COLUMN)
    publish(add_fields(repaired, [("dt", "current_timestamp")], run_ts), [topic], writer)
    write_json(plain.filter(worked["route"] == "open"), discards)


def rejects_repair(spark: SparkSession, root: str) -> DataFrame:
    """Work off the rejects of person_records: what became of each, with its office and age afterwards."""
    ws = new_workspace(spark, "repairs")
    worked = kept(repair_rejects(person_records(spark, root)), "worked-off")
    deliver_repairs(worked, FolderTopicLog(ws + "/topics"), "person", ws + "/discards", EXAMPLE_RUN_TS)
    return worked.select("event_id", "route", "office", "age", "donor_event_id")


REJECTS_REPAIR_SQL = """
WITH v AS (SELECT * FROM person_records WHERE office IS DISTINCT FROM '' AND age IS NOT NULL),
r AS (SELECT row_number() OVER () AS row, * FROM person_records WHERE office = '' OR age IS NULL),
d AS (
  SELECT r.row, v.event_id, v.office, v.age,
         row_number() OVER (PARTITION BY r.row ORDER BY v.event_ts DESC, v.ingest_ts DESC, v.event_id DESC, v.office DESC, v.age DESC) AS place
  FROM r JOIN v ON v.person_id = r.person_id AND v.event_ts <= r.event_ts
  WHERE regexp_matches(v.office, '[^\\s]')),
w AS (
  SELECT r.event_id, r.office, r.age, d.event_id AS donor, d.office AS donor_office, d.age AS donor_age,
         CASE WHEN r.event_id IN (SELECT event_id FROM v) THEN 'replaced' WHEN d.event_id IS NOT NULL THEN 'repaired' ELSE 'open' END AS route
  FROM r LEFT JOIN d ON d.row = r.row AND d.place = 1)
SELECT event_id, route,
       CASE WHEN route = 'repaired' AND office = '' THEN donor_office ELSE office END AS office,
       CASE WHEN route = 'repaired' AND age IS NULL THEN donor_age ELSE age END AS age,
       CASE WHEN route = 'repaired' THEN donor END AS donor_event_id
FROM w
"""
