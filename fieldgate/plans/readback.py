"""Read what a run delivered: messages on topics and records in folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldgate.functions.rules import ERROR_COLUMN, VIOLATIONS_TYPE
from fieldgate.sinks.files import read_json_folder
from fieldgate.sinks.topics import FolderTopicLog


def topic_records(spark: SparkSession, log: FolderTopicLog, topic: str | None, schema: StructType | str) -> DataFrame:
    """Messages of a topic parsed with `schema`, with the topic they were read from as `delivered_to`."""
    msgs = log.read(spark, topic)
    return msgs.select(F.col("topic").alias("delivered_to"), F.from_json("value", schema).alias("_m")).select(
        "delivered_to", "_m.*"
    )


def no_errors():
    return F.array().cast(VIOLATIONS_TYPE).alias(ERROR_COLUMN)


def folder_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return read_json_folder(spark, path, schema)
