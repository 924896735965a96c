"""Jobs over the upstream topics read as a batch (one row per message)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.jobs.records import INTAKE_RULES
from fieldgate.operators.validate import with_route
from fieldgate.sources.tables import read_table
from fieldgate.sources.topic import MESSAGE_KEY, decode_persons


def person_topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_topic")


def topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each message's payload decoded into person fields, with event_time and parsed."""
    return decode_persons(person_topic(spark, root)).drop("timestamp")


def topic_duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads published at least twice on a topic, with first and last append time."""
    return (
        person_topic(spark, root)
        .filter(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("copies") > 1)
    )


TOPIC_DUPLICATE_PAYLOADS_SQL = """
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM person_topic WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) > 1
"""


def validate_messages(decoded: DataFrame) -> DataFrame:
    """Route every decoded message: 'ok' or 'ko' with its violations.

    A payload that cannot be read has a NULL age, so it is rejected.
    """
    return with_route(decoded, INTAKE_RULES).select(*MESSAGE_KEY, "route", "failed_validations")


def topic_validate_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch validation of every message of the upstream topics."""
    return validate_messages(decode_persons(person_topic(spark, root)))
