"""Jobs over lines, topics, specs and deliveries against reference SQL or a plain-Python check."""

import json
import os
from datetime import datetime

import duckdb
import pytest

from fieldgate.jobs import deliveries as D
from fieldgate.jobs import records as R
from fieldgate.jobs import topic as T


def _rows(root, table, cols):
    con = duckdb.connect()
    return con.execute(f"SELECT {cols} FROM read_parquet('{root}/{table}.parquet')").fetchall()


def _fits_long(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_topic_decode_against_python(spark, data_dir, which):
    sf_dir = os.path.join(data_dir, which)
    got = {(r["topic"], r["partition"], r["offset"]): r for r in T.topic_decode(spark, sf_dir).collect()}
    for topic, part, off, value in _rows(sf_dir, "person_topic", 'topic, "partition", "offset", value'):
        r = got[(topic, part, off)]
        obj = None
        if value is not None:
            try:
                obj = json.loads(bytes(value).decode("utf-8", "replace"))
            except ValueError:
                obj = None
        if not isinstance(obj, dict):
            assert r["parsed"] is False and r["event_id"] is None and r["age"] is None
            continue
        fits = all(obj.get(k) is None or _fits_long(obj[k]) for k in ("event_id", "person_id", "age", "ts"))
        assert r["parsed"] is fits, (topic, part, off)
        if _fits_long(obj.get("age")) and fits:
            assert r["age"] == obj["age"]
        if isinstance(obj.get("office"), str):
            assert r["office"] == obj["office"]
        if fits and obj.get("event_ts") is None and obj.get("ts") is not None:
            assert int(r["event_time"].timestamp() * 1000) == obj["ts"]


def _field(rec, name):
    v = rec
    for part in name.split("."):
        if v is None:
            return None
        key = next((k for k in v if k.lower() == part.lower()), None)
        v = v.get(key) if key else None
    return v


def test_sink_kafka_messages_are_the_valid_rows(spark, sf_dir):
    msgs = D.sink_kafka_multi_topic(spark, sf_dir)
    per_topic = {r["topic"]: r["count"] for r in msgs.groupBy("topic").count().collect()}
    valid = R.validate_ok(spark, sf_dir).count()
    assert per_topic == {"person-valid": valid, "person-audit": valid}
    one = json.loads(msgs.first()["value"])
    assert one["dt"] == "2026-04-01T00:00:00.000Z" and list(one)[-1] == "dt"


def test_invalid_utf8_payloads_decode_like_python(spark, data_dir):
    from pyspark.sql import functions as F

    from fieldgate.sources.topic import payload_text

    root = os.path.join(data_dir, "sf0.1")
    raw = {(t, p, o): bytes(v) for t, p, o, v in _rows(root, "person_topic", 'topic, "partition", "offset", value') if v is not None}
    got = spark.read.parquet(os.path.join(root, "person_topic.parquet")).select(
        "topic", "partition", "offset", payload_text(F.col("value")).alias("t")
    )
    texts = {(r["topic"], r["partition"], r["offset"]): r["t"] for r in got.collect()}
    for key, b in raw.items():
        assert texts[key] == b.decode("utf-8", "replace"), key


# Stored specs that can run; every other stored spec carries a defect its name describes.
RUNNABLE_SPECS = {"intake-basic", "intake-strict", "copy-only", "two-stage", "repeated-entry", "empty-rules", "nested-field"}
