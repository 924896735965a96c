"""Streaming intake on small made-up inputs: results equal the batch form, restarts lose nothing."""

import json
import os

from pyspark.sql import functions as F

from fieldgate.jobs.topic import validate_messages
from fieldgate.plans.readback import folder_records, topic_records
from fieldgate.sinks.topics import FolderTopicLog
from fieldgate.sources.topic import decode_persons
from fieldgate.streaming import file_stream, topic_stream

RULES = [("office", ["notEmpty"]), ("age", ["notNull"])]
TOPIC_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def messages(spark, start, payloads):
    # made-up person events; one payload is not JSON and one has bad UTF-8
    rows = [
        (None, p, "person-events", 0, start + i, "2026-01-01 00:00:00", 0) for i, p in enumerate(payloads)
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, ts string, timestampType int")
    return df.select("key", "value", "topic", "partition", "offset", F.to_timestamp("ts").alias("timestamp"), "timestampType")


PAYLOADS = [
    b'{"event_id":1,"person_id":10,"age":30,"office":"AAA","event_ts":"2026-01-01T01:00:00Z"}',
    b'{"event_id":2,"person_id":10,"age":null,"office":"","event_ts":"2026-01-01T02:00:00Z"}',
    b"not json",
    b'{"event_id":3,"person_id":11,"age":40,"office":"B\xff","ts":1767229200000}',
    b'{"event_id":1,"person_id":10,"age":30,"office":"AAA","event_ts":"2026-01-01T01:00:00Z"}',
]


def test_topic_stream_with_restart_equals_batch(spark, scratch):
    incoming = os.path.join(scratch, "in")
    log, discards, ck = FolderTopicLog(scratch + "/topics"), scratch + "/discards", scratch + "/ck"
    for part, chunk in enumerate((PAYLOADS[:3], PAYLOADS[3:])):
        messages(spark, part * 3, chunk).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(incoming)
        q = topic_stream.validate_topic_stream(stream, RULES, ["person"], log, discards, ck, {"availableNow": True})
        q.awaitTermination()
    coords = "topic string, partition int, offset bigint"
    ok = {(r["topic"], r["partition"], r["offset"]) for r in topic_records(spark, log, "person", coords).collect()}
    ko = {(r["topic"], r["partition"], r["offset"]): [tuple(e) for e in r["failed_validations"]]
          for r in folder_records(spark, discards, coords + ", failed_validations array<struct<field:string,error:string>>").collect()}
    batch = validate_messages(decode_persons(spark.read.parquet(incoming))).collect()
    assert ok == {(r["topic"], r["partition"], r["offset"]) for r in batch if r["route"] == "ok"}
    assert ko == {(r["topic"], r["partition"], r["offset"]): [tuple(e) for e in r["failed_validations"]] for r in batch if r["route"] == "ko"}
    assert len(ok) + len(ko) == len(PAYLOADS)


def test_dedupe_stream_keeps_one_copy_and_quarantines_missing_ids(spark, scratch):
    incoming = os.path.join(scratch, "in")
    messages(spark, 0, PAYLOADS).write.parquet(incoming)
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(incoming)
    kept, held = topic_stream.dedupe_topic_stream(stream, scratch + "/kept", scratch + "/q", scratch + "/ck", {"availableNow": True})
    kept.awaitTermination()
    held.awaitTermination()
    ids = sorted(r["event_id"] for r in spark.read.parquet(scratch + "/kept").collect())
    assert ids == [1, 2, 3]
    assert spark.read.parquet(scratch + "/q").count() == 1


def test_file_stream_restart_processes_each_file_once(spark, scratch):
    watched = os.path.join(scratch, "landing")
    os.makedirs(watched)
    log, discards, ck = FolderTopicLog(scratch + "/topics"), scratch + "/discards", scratch + "/ck"
    # made-up landed files
    files = {f"f{i}.json": [json.dumps({"event_id": i * 10 + j, "age": None if j == 1 else 20, "office": "X"}) for j in range(3)] for i in range(4)}
    for arrival in (["f0.json", "f1.json"], ["f2.json", "f3.json"]):
        for name in arrival:
            with open(os.path.join(watched, name), "w") as fh:
                fh.write("\n".join(files[name]) + "\n")
        q = file_stream.validate_file_stream(
            file_stream.watch_landing(spark, watched, files_per_batch=1), RULES, ["person"], log, discards, ck,
            trigger={"availableNow": True},
        )
        q.awaitTermination()
    ko = folder_records(spark, discards, "_file_name string, _line_no int").collect()
    assert sorted((r["_file_name"], r["_line_no"]) for r in ko) == [(f"f{i}.json", 2) for i in range(4)]
    assert log.read(spark).count() == 8
