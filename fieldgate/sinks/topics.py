"""Topic sinks: one keyless JSON message per row.

Building the (topic, value) frame is separate from delivering it, so a
dataset goes to any number of topics in one pass: the topic list is
exploded into a `topic` column and a single write sends every message to
the topic its row names.  Delivery is at least once: a rerun publishes
every message again.
"""

from __future__ import annotations

from typing import Protocol, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.functions.jsontext import row_to_json
from fieldgate.session import kept, path_exists


def message_frame(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """(topic, value) for every row and every topic; no key, no headers."""
    if not topics:
        raise ValueError("a topic sink needs at least one topic")
    value = row_to_json(df).alias("value")
    if len(topics) == 1:
        return df.select(F.lit(topics[0]).alias("topic"), value)
    return df.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"), value)


class TopicWriter(Protocol):
    def write(self, frame: DataFrame) -> None: ...


class KafkaWriter:
    """Deliver messages with Spark's Kafka sink (needs the spark-sql-kafka package).

    The `topic` option is left unset so each row's `topic` column decides.
    """

    def __init__(self, bootstrap_servers: str, **options: str):
        self.bootstrap_servers = bootstrap_servers
        self.options = options

    def write(self, frame: DataFrame) -> None:
        (
            frame.selectExpr("topic", "CAST(value AS STRING) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .options(**self.options)
            .save()
        )


class FolderTopicLog:
    """Append-only message log kept in a folder, one sub-folder per topic.

    Stands in for a broker where none is reachable (dry runs, tests): each
    write appends every message, so reruns keep earlier messages exactly as
    a broker would.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, frame: DataFrame) -> None:
        # rebalanced by topic: a few files per topic, a busy topic split across tasks
        frame.select("topic", F.col("value").cast("string").alias("value")).hint("rebalance", "topic").write.mode(
            "append"
        ).partitionBy("topic").parquet(self.root)

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Every message logged so far as (topic, value), optionally for one topic."""
        schema = "value string, topic string"
        if not path_exists(spark, self.root):  # nothing was ever logged
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).parquet(self.root).select("topic", "value")
        return df if topic is None else df.filter(F.col("topic") == topic)


def publish(df: DataFrame, topics: Sequence[str], writer: TopicWriter) -> None:
    writer.write(message_frame(df, topics))


#: messages equal to one another are sent in portions of this many
PORTION = 10_000


def missing_messages(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """(value) of every wanted message that `held` lacks, as often as it lacks it.

    Both have a `value` column with JSON messages.  The run's time stamp `dt`,
    which is always their last field, is no part of the comparison.  Messages
    are counted by digest, in one shuffle and combined before it; what is sent
    again in great numbers is spread over all tasks.
    """
    digest = F.sha2(F.regexp_replace("value", r',?"dt":"[^"]*"\}$', "}"), 256).alias("digest")
    both = wanted.select(digest, "value", F.lit(1).alias("n")).unionByName(held.select(digest, F.lit(None).cast("string").alias("value"), F.lit(-1).alias("n")))
    counted = kept(both.groupBy("digest").agg(F.max("value").alias("value"), F.sum("n").alias("n")).filter("n > 0").drop("digest"), "missing-messages")
    few, many = counted.filter(F.col("n") <= PORTION), counted.filter(F.col("n") > PORTION)
    portions = many.select("value", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(PORTION))).alias("sent")).repartition("value", "sent")
    parts = few.unionByName(portions.select("value", F.least(F.lit(PORTION), F.col("n") - F.col("sent")).alias("n")))
    return parts.select("value", F.explode(F.sequence(F.lit(1), F.col("n")))).select("value")


def publish_missing(df: DataFrame, topic: str, writer: TopicWriter, held: DataFrame) -> DataFrame:
    """Finish a publish that broke off: send only what the topic does not hold yet; the (topic, value) sent.

    `held` are the topic's messages so far, such as `kafka_batch(...)` or
    `FolderTopicLog.read` gives.  Running it again sends nothing.
    """
    sent = missing_messages(message_frame(df, [topic]), held).select(F.lit(topic).alias("topic"), "value")
    writer.write(sent)
    return sent
