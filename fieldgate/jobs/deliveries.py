"""Delivery jobs: validated person records written to folders and topics, and read back.

Each job writes below a fresh folder of the session's shared workspace and
returns what the destinations hold afterwards, so the result shows exactly
what a consumer of the folder or topic would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldgate.functions.rules import ERROR_COLUMN, VIOLATIONS_TYPE
from fieldgate.jobs.records import EXAMPLE_RUN_TS, INTAKE_RULES, person_records
from fieldgate.operators.enrich import add_fields
from fieldgate.operators.validate import explode_violations, validate, with_route
from fieldgate.plans.build import checked_intake
from fieldgate.plans.dataflow import RunSettings, apply_steps, deliver_sinks
from fieldgate.session import new_workspace
from fieldgate.sinks.files import read_json_folder, write_json, write_json_copies
from fieldgate.sinks.topics import FolderTopicLog, publish


def write_rejects(spark: SparkSession, root: str, folder: str) -> StructType:
    """Write the intake rejects of person_records as JSON Lines; return their schema."""
    ko = validate(person_records(spark, root), INTAKE_RULES).ko
    write_json(ko, folder)
    return ko.schema


def sink_json_multi_path(spark: SparkSession, root: str) -> DataFrame:
    """Valid records copied to out_a, out_b and out_c, computed once, read back per path."""
    ok = validate(person_records(spark, root), INTAKE_RULES).ok
    ws = new_workspace(spark, "copies")
    labels = ["out_a", "out_b", "out_c"]
    write_json_copies(ok, [f"{ws}/{p}" for p in labels])
    parts = [
        read_json_folder(spark, f"{ws}/{p}", ok.schema).select(
            F.lit(p).alias("path"), "event_id", "person_id", "office", "age"
        )
        for p in labels
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SINK_JSON_MULTI_PATH_SQL = """
SELECT p.path, r.event_id, r.person_id, r.office, r.age
FROM person_records r, (VALUES ('out_a'), ('out_b'), ('out_c')) AS p(path)
WHERE r.office IS DISTINCT FROM '' AND r.age IS NOT NULL
"""


def _stamped_valid(spark: SparkSession, root: str) -> DataFrame:
    ok = validate(person_records(spark, root), INTAKE_RULES).ok
    return add_fields(ok, [("dt", "current_timestamp")], EXAMPLE_RUN_TS)


def sink_kafka(spark: SparkSession, root: str) -> DataFrame:
    """Valid records plus dt published to topic person; the messages on the topic."""
    log = FolderTopicLog(new_workspace(spark, "topics"))
    publish(_stamped_valid(spark, root), ["person"], log)
    return log.read(spark)


def sink_kafka_multi_topic(spark: SparkSession, root: str) -> DataFrame:
    """The same messages published to person-valid and person-audit in one pass."""
    log = FolderTopicLog(new_workspace(spark, "topics"))
    publish(_stamped_valid(spark, root), ["person-valid", "person-audit"], log)
    return log.read(spark)


_EVENT = StructType([StructField("event_id", LongType())])

def route_sinks(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows to topic person, rejects to folder discards; every row lands once."""
    ws = new_workspace(spark, "route")
    records = person_records(spark, root)
    steps, sinks = checked_intake("person", INTAKE_RULES, "person", "/discards")
    scope = apply_steps({"person": records}, steps, EXAMPLE_RUN_TS)
    log = FolderTopicLog(ws + "/topics")
    deliver_sinks(scope, sinks, RunSettings(storage_root=ws, topic_writer=log))
    topic = log.read(spark, "person").select(
        F.lit("topic:person").alias("sink"),
        F.from_json("value", _EVENT)["event_id"].alias("event_id"),
        F.array().cast(VIOLATIONS_TYPE).alias(ERROR_COLUMN),
    )
    folder = read_json_folder(spark, ws + "/discards", scope["person_checks_ko"].schema).select(
        F.lit("folder:discards").alias("sink"), "event_id", ERROR_COLUMN
    )
    return topic.unionByName(folder)


ROUTE_SINKS_SQL = """
SELECT 'topic:person' AS sink, event_id, []::STRUCT(field VARCHAR, error VARCHAR)[] AS failed_validations
FROM person_records WHERE office IS DISTINCT FROM '' AND age IS NOT NULL
UNION ALL
SELECT 'folder:discards', event_id,
       list_concat(
         CASE WHEN office = '' THEN [{'field': 'office', 'error': 'Field cannot be empty'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END,
         CASE WHEN age IS NULL THEN [{'field': 'age', 'error': 'Field cannot be null'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END)
FROM person_records WHERE office = '' OR age IS NULL
"""


def discards_readback(spark: SparkSession, root: str) -> DataFrame:
    """Rejects written as JSON Lines, read back with their schema, one row per violation."""
    folder = new_workspace(spark, "discards")
    schema = write_rejects(spark, root, folder)
    return explode_violations(read_json_folder(spark, folder, schema), "event_id")


# Rules the second check of a discards folder applies: contact details.
CONTACT_RULES = [("email", ["notNull", "notEmpty"]), ("address.city", ["notEmpty", "notNull"])]


def discards_revalidate(spark: SparkSession, root: str) -> DataFrame:
    """A discards folder revalidated with the contact rules; old errors are replaced."""
    folder = new_workspace(spark, "discards")
    schema = write_rejects(spark, root, folder)
    again = with_route(read_json_folder(spark, folder, schema), CONTACT_RULES)
    return again.select("event_id", "route", ERROR_COLUMN)


DISCARDS_REVALIDATE_SQL = """
SELECT event_id,
       CASE WHEN email IS NULL OR email = '' OR address.city IS NULL OR address.city = '' THEN 'ko' ELSE 'ok' END AS route,
       list_concat(
         CASE WHEN email = '' THEN [{'field': 'email', 'error': 'Field cannot be empty'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END,
         CASE WHEN email IS NULL THEN [{'field': 'email', 'error': 'Field cannot be null'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END,
         CASE WHEN address.city = '' THEN [{'field': 'address.city', 'error': 'Field cannot be empty'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END,
         CASE WHEN address.city IS NULL THEN [{'field': 'address.city', 'error': 'Field cannot be null'}]
              ELSE []::STRUCT(field VARCHAR, error VARCHAR)[] END) AS failed_validations
FROM person_records WHERE office = '' OR age IS NULL
"""
