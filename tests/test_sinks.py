"""JSON Lines folders and topic message frames."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fieldgate.functions.jsontext import row_to_json
from fieldgate.sinks import FolderTopicLog, OverlappingPaths, check_no_overlap, message_frame, publish, read_json_folder, write_json, write_json_copies, topics

SCHEMA = "id bigint, name string, age bigint, ts timestamp, tags array<string>, addr struct<city:string,zip:string>, x double"
# made-up rows for the test
ROWS = [
    (1, "Ana", 30, datetime(2026, 1, 1, 0, 0, 1, 123456, tzinfo=timezone.utc), [], ("Bilbao", None), 1.5),
    (2, "", None, None, ["a", "b"], None, None),
    (3, 'Quote " and \\ back', 5, datetime(2026, 1, 2, tzinfo=timezone.utc), None, (None, None), -0.0),
]


def test_row_to_json_matches_a_plain_encoder(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = [r["value"] for r in df.select(row_to_json(df).alias("value")).orderBy("value").collect()]

    def encode(row):
        out = {}
        for k, v in zip(["id", "name", "age", "ts", "tags", "addr", "x"], row):
            if v is None:
                continue
            if isinstance(v, datetime):
                v = v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"
            if k == "addr":
                v = {a: b for a, b in zip(["city", "zip"], v) if b is not None}
            out[k] = v
        return json.dumps(out, separators=(",", ":"), ensure_ascii=False)

    assert got == sorted(encode(r) for r in ROWS)


def test_overwrite_replaces_stale_files_even_with_no_rows(spark, scratch):
    target = os.path.join(scratch, "out")
    spark.range(5).write.json(target)
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_json(df, target)
    back = read_json_folder(spark, target, df.schema)
    assert sorted(r["id"] for r in back.collect()) == [1, 2, 3]
    write_json(df.filter("id < 0"), target)
    assert read_json_folder(spark, target, df.schema).count() == 0


def test_copies_are_identical(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    paths = [os.path.join(scratch, p) for p in ("a", "b", "c")]
    write_json_copies(df, paths)
    texts = [sorted(r["value"] for r in spark.read.text(p).collect()) for p in paths]
    assert texts[0] == texts[1] == texts[2] and len(texts[0]) == 3
    assert not spark.sparkContext._jsc.getPersistentRDDs().size()


def test_overlapping_sink_is_refused():
    with pytest.raises(OverlappingPaths):
        check_no_overlap(["/data/in"], ["/data/in/*"])
    with pytest.raises(OverlappingPaths):
        check_no_overlap(["/data/in/sub"], ["/data/in"])
    check_no_overlap(["/data/out"], ["/data/in/*"])


def test_multi_topic_frame_and_folder_log(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    frame = message_frame(df, ["t1", "t2"])
    assert frame.columns == ["topic", "value"]
    log = FolderTopicLog(os.path.join(scratch, "log"))
    publish(df, ["t1", "t2"], log)
    publish(df, ["t1"], log)
    counts = {r["topic"]: r["count"] for r in log.read(spark).groupBy("topic").count().collect()}
    assert counts == {"t1": 6, "t2": 3}


class _Recorder:
    """Stands in for a DataFrame and its writer, recording the calls made on them."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls.append((name, args, kwargs))
            return self

        return call

    @property
    def write(self):
        self.calls.append(("write", (), {}))
        return self


def test_kafka_writer_sends_topic_column_and_value_only():
    from fieldgate.sinks.topics import KafkaWriter

    frame = _Recorder()
    KafkaWriter("broker:9092", acks="all").write(frame)
    names = [c[0] for c in frame.calls]
    assert names[:2] == ["selectExpr", "write"] and names[-1] == "save"
    assert frame.calls[0][1] == ("topic", "CAST(value AS STRING) AS value")
    assert ("format", ("kafka",), {}) in frame.calls
    assert ("option", ("kafka.bootstrap.servers", "broker:9092"), {}) in frame.calls
    assert ("options", (), {"acks": "all"}) in frame.calls
    assert not any(c[0] == "option" and c[1][0] == "topic" for c in frame.calls)


def test_a_broken_publish_is_finished_and_not_repeated(spark, scratch, monkeypatch):
    # made-up records: one repeated often, one whose text looks like a time stamp field
    rows = [(1, "a")] * 25 + [(2, 'x","dt":"y"}'), (2, 'x","dt":"y"}'), (3, None), (4, "")]
    records = spark.createDataFrame(rows, "event_id long, name string")
    monkeypatch.setattr(topics, "PORTION", 4)
    log = topics.FolderTopicLog(scratch + "/topics")

    def stamped(df, day):
        return df.withColumn("dt", F.lit(f"2026-03-{day}T00:00:00.000Z"))

    topics.publish(stamped(records.filter("event_id < 4").distinct(), 30), ["person"], log)
    run = lambda day: [json.loads(r["value"]) for r in topics.publish_missing(stamped(records, day), "person", log, log.read(spark, "person")).collect()]
    sent = run(31)
    assert sorted(m["event_id"] for m in sent) == [1] * 24 + [2, 4] and {m["dt"][:10] for m in sent} == {"2026-03-31"}
    assert run(29) == []
    held = sorted(json.loads(r["value"])["event_id"] for r in log.read(spark).collect())
    assert held == sorted(e for e, _ in rows)
    empty = topics.publish_missing(stamped(records, 31), "person", topics.FolderTopicLog(scratch + "/other"), log.read(spark).limit(0))
    assert empty.count() == len(rows)
