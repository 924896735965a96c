"""Streaming intake of landing files as they arrive in a watched folder.

The file source remembers in its checkpoint which files it has handed out,
so every arriving file is processed exactly once, also across restarts.
Each micro-batch numbers its lines exactly (see sources.json_lines), parses
them with the declared person schema, validates them, publishes valid rows
with dt (the batch's processing time) and writes its rejects to its own
`batch=<id>` folder, replaced if the batch runs again after a failure.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldgate.functions.rules import ERROR_COLUMN
from fieldgate.functions.stamps import function_column
from fieldgate.operators.validate import with_route
from fieldgate.sinks.files import write_json
from fieldgate.sinks.topics import TopicWriter, publish
from fieldgate.sources.json_lines import PERSON_SCHEMA, number_lines, parse_lines, with_file_metadata


def watch_landing(spark: SparkSession, folder: str, files_per_batch: int = 16) -> DataFrame:
    """Lines of files arriving in `folder`, with the metadata needed for line numbers."""
    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return with_file_metadata(stream)


def validate_file_stream(
    lines: DataFrame,
    rules,
    out_topics: list[str],
    writer: TopicWriter,
    discards: str,
    checkpoint: str,
    schema: StructType = PERSON_SCHEMA,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route every record of every arriving file: valid ones published, rejects appended."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        records = parse_lines(number_lines(batch), schema).drop("_corrupt")
        routed = with_route(records, rules).persist()
        try:
            ok = routed.filter(F.col("route") == "ok").drop("route", ERROR_COLUMN)
            stamped = ok.withColumn("dt", function_column("current_timestamp", datetime.now(timezone.utc)))
            publish(stamped, out_topics, writer)
            write_json(routed.filter(F.col("route") == "ko").drop("route"), f"{discards.rstrip('/')}/batch={batch_id}")
        finally:
            routed.unpersist()

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
