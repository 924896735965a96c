"""Streaming intake from the upstream topics.

Every function takes a streaming DataFrame with the columns a topic reader
returns (key, value, topic, partition, offset, timestamp, ...), such as
`kafka_stream(...)` or a file stream of stored messages, and starts a
checkpointed query.  Restarting with the same checkpoint resumes where the
last committed micro-batch ended.

Writes that are not idempotent by themselves are made so per micro-batch:
each batch writes its own folder (`batch=<id>`, or version `v=<id>` of a
table) and replaces it when the batch is run again after a failure.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldgate.functions.rules import ERROR_COLUMN, any_violation, compile_checks
from fieldgate.functions.stamps import function_column
from fieldgate.operators.upsert import LatestRows, VersionedTable
from fieldgate.operators.validate import with_route
from fieldgate.sinks.files import write_json
from fieldgate.sinks.topics import TopicWriter, publish
from fieldgate.sources.topic import MESSAGE_KEY, decode_persons


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """The upstream topics as a stream (needs Spark's Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )


def _start(df: DataFrame, checkpoint: str, fn, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def validate_topic_stream(
    messages: DataFrame,
    rules,
    out_topics: list[str],
    writer: TopicWriter,
    discards: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Validate every message; publish valid ones with dt, append rejects to `discards`.

    dt is the processing time of the micro-batch.  Rejects of batch N go to
    `discards/batch=N`, replaced if the batch runs again, so no reject is
    appended twice; valid rows are published at least once.
    """
    decoded = decode_persons(messages)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        routed = with_route(batch, rules).persist()
        try:
            ok = routed.filter(F.col("route") == "ok").drop("route", ERROR_COLUMN)
            stamped = ok.withColumn("dt", function_column("current_timestamp", datetime.now(timezone.utc)))
            publish(stamped, out_topics, writer)
            ko = routed.filter(F.col("route") == "ko").drop("route")
            write_json(ko, f"{discards.rstrip('/')}/batch={batch_id}")
        finally:
            routed.unpersist()

    return _start(decoded, checkpoint, each_batch, trigger)


def dedupe_topic_stream(
    messages: DataFrame, output: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep the first copy of each (topic, event_id) over the whole stream.

    Seen ids are checkpointed state kept without expiry, so a repeat is
    dropped however late it comes (size the state store for the number of
    distinct events).  Messages without an event_id go to `quarantine`.
    Both outputs are file sinks, which commit exactly once per batch.
    """
    decoded = decode_persons(messages)
    kept = (
        decoded.filter(F.col("event_id").isNotNull())
        .dropDuplicates(["topic", "event_id"])
        .select("topic", "event_id", "partition", "offset")
    )
    held = decoded.filter(F.col("event_id").isNull()).select(*MESSAGE_KEY, "parsed")

    def sink(df: DataFrame, path: str, ck: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", ck)
        if trigger:
            w = w.trigger(**trigger)
        return w.start()

    return sink(kept, output, checkpoint + "/kept"), sink(held, quarantine, checkpoint + "/quarantine")


HOURLY_SCHEMA = (
    "topic string, window_start timestamp, messages bigint, rejected bigint, empty_office bigint, null_age bigint"
)


def hourly_quality_stream(
    messages: DataFrame, rules, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per topic and event-time hour: messages, rejected, empty office, null age.

    No watermark: a message days late still updates its hour.  The state is
    one row per topic and hour, so it grows with time, not with data, and
    each micro-batch writes the complete (small) table as a new version.
    """
    decoded = decode_persons(messages).filter(F.col("event_time").isNotNull())
    checks = compile_checks(decoded.schema, rules)
    by_error = {(c.field, c.error): c.predicate for c in checks}
    empty_office = by_error.get(("office", "Field cannot be empty"), F.lit(False))
    null_age = by_error.get(("age", "Field cannot be null"), F.lit(False))
    bad = any_violation(checks)
    counts = decoded.groupBy("topic", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(bad).alias("rejected"),
        F.count_if(empty_office).alias("empty_office"),
        F.count_if(null_age).alias("null_age"),
    ).select("topic", F.col("w.start").alias("window_start"), "messages", "rejected", "empty_office", "null_age")
    table = VersionedTable(messages.sparkSession, table_root, StructType.fromDDL(HOURLY_SCHEMA))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id + 1, batch)

    return _start(counts, checkpoint, each_batch, trigger, mode="complete")


CURRENT_SCHEMA = (
    "person_id bigint, event_time timestamp, timestamp timestamp, topic string, partition int, offset bigint, "
    "event_id bigint, office string, age bigint"
)
CURRENT_ORDER = ["event_time", "timestamp", "topic", "partition", "offset"]


def current_persons(spark: SparkSession, table_root: str) -> LatestRows:
    """The table `current_person_stream` maintains; its `read` gives one row per person."""
    return LatestRows(spark, table_root, StructType.fromDDL(CURRENT_SCHEMA), ["person_id"], CURRENT_ORDER)


def current_person_stream(
    messages: DataFrame, rules, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert the latest valid event of each person per micro-batch, into the table `current_persons` reads.

    The winner has the greatest event_time, then message timestamp, topic,
    partition and offset, so a late older event never replaces a newer one
    and replaying a batch changes nothing.
    """
    decoded = decode_persons(messages)
    routed = with_route(decoded, rules)
    valid = routed.filter(
        (F.col("route") == "ok") & F.col("person_id").isNotNull() & F.col("event_time").isNotNull()
    ).select("person_id", "event_time", "timestamp", "topic", "partition", "offset", "event_id", "office", "age")
    table = current_persons(messages.sparkSession, table_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id + 1, batch)

    return _start(valid, checkpoint, each_batch, trigger)
