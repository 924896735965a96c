"""Topic messages read as a batch, in the columns a topic reader returns.

`decode_persons` turns each message's UTF-8 JSON payload into person
fields.  Invalid bytes become U+FFFD; a payload that is not a JSON object, or
a NULL value, gives all fields NULL; a value unfit for its declared type
reads as NULL, and either case clears `parsed`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fieldgate.functions.jsonshape import is_json_object
from fieldgate.sources.json_lines import CORRUPT, PARSE_OPTIONS, object_fields

# Declared payload of a person event message; legacy producers send `ts`
# (epoch milliseconds) instead of `event_ts`.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("person_id", LongType()),
        StructField("name", StringType()),
        StructField("age", LongType()),
        StructField("office", StringType()),
        StructField("event_ts", TimestampType()),
        StructField("ts", LongType()),
        StructField(CORRUPT, StringType()),
    ]
)

MESSAGE_KEY = ["topic", "partition", "offset"]


def payload_text(value: Column) -> Column:
    """Message bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_persons(messages: DataFrame) -> DataFrame:
    """Message coordinates plus decoded person fields, event_time and parsed."""
    text = payload_text(F.col("value"))
    parsed = F.from_json(text, PAYLOAD_SCHEMA, PARSE_OPTIONS)
    staged = messages.select(*MESSAGE_KEY, "timestamp", text.alias("_t"), parsed.alias("_j"), is_json_object(text).alias("_o"))
    fields = F.struct(*object_fields(F.col("_t"), F.col("_o"), F.col("_j"), PAYLOAD_SCHEMA))
    out = staged.select(*MESSAGE_KEY, "timestamp", fields.alias("_p"), F.col("_j").isNull().alias("_null"))
    return out.select(
        *MESSAGE_KEY,
        "timestamp",
        F.col("_p.event_id").alias("event_id"),
        F.col("_p.person_id").alias("person_id"),
        F.col("_p.name").alias("name"),
        F.col("_p.office").alias("office"),
        F.col("_p.age").alias("age"),
        F.coalesce(F.col("_p.event_ts"), F.timestamp_millis(F.col("_p.ts"))).alias("event_time"),
        (~F.col("_null") & F.col(f"_p.{CORRUPT}").isNull()).alias("parsed"),
    )


def read_topic_json(spark, messages: DataFrame, staging: str | None = None) -> DataFrame:
    """Topic messages read like a JSON Lines source, keeping their coordinates.

    The payloads are decoded as UTF-8, the schema is inferred over all of
    them (they are staged once as JSON Lines in a new folder, `staging` or
    one below the session's shared workspace, for Spark's schema inference)
    and each payload is parsed into one record.  Records start with
    `_topic`, `_partition` and `_offset`.
    """
    from fieldgate.session import new_workspace
    from fieldgate.sources.json_lines import blank, infer_schema, parse_lines

    staging = staging or new_workspace(spark, "topic-staging")

    text = messages.filter(F.col("value").isNotNull()).select(
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        F.regexp_replace(payload_text(F.col("value")), "[\\r\\n]", " ").alias("value"),
    )
    text.select("value").filter(~blank()).write.text(staging)
    schema = infer_schema(spark, staging)
    keep = CORRUPT in schema.fieldNames()
    return parse_lines(text, schema, keep_corrupt_column=keep).drop("_corrupt")


def kafka_batch(spark, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """The upstream topics read as a batch, earliest to latest (needs Spark's Kafka connector)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .options(**options)
        .load()
    )
