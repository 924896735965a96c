"""Spec-driven runs: deliveries, refusals before any write, failures half way and the audit table."""

import copy
import json
import os
from datetime import datetime, timezone

import pytest
from fieldgate.plans import build
from fieldgate.plans.dataflow import NoTopicWriter, RunSettings, run_spec
from fieldgate.session import child_names, shared_root
from fieldgate.sinks.topics import FolderTopicLog

RULES = [("berth.deck", ["notNull", "notEmpty"]), ("tonnes", ["notNull"])]
SPEC = build.intake_spec("cargo", "/landing/cargo/*", RULES, "cargo", "/held/cargo")
RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)

REPEATED = '{"crate":1,"tonnes":4,"berth":{"deck":"C"}}'
#: one line for each way a record can fare
LINES = {
    "valid, delivered twice": REPEATED,
    "the same again": REPEATED,
    "nested field missing": '{"crate":2,"tonnes":1,"berth":{"row":9}}',
    "nested field empty": '{"crate":3,"tonnes":8,"berth":{"deck":""}}',
    "cut off": '{"crate":4,"tonnes":2,"ber',
    "weight missing": '{"crate":5,"berth":{"deck":"A"}}',
}


def land(root, lines=tuple(LINES.values())):
    folder = os.path.join(root, "landing", "cargo")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "manifest.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def settings(root, **more):
    return RunSettings(storage_root=root, topic_writer=FolderTopicLog(os.path.join(root, "topics")), **more)


def sent(spark, root, topic=None):
    return [json.loads(r["value"]) for r in FolderTopicLog(os.path.join(root, "topics")).read(spark, topic).collect()]


def held(spark, root, folder="held/cargo"):
    return [json.loads(r["value"]) for r in spark.read.text(os.path.join(root, folder)).collect()]


def changed(*path, to):
    """The spec with one part of its dataflow replaced."""
    spec = copy.deepcopy(SPEC)
    part = spec["dataflows"][0]
    for key in path[:-1]:
        part = part[key]
    part[path[-1]] = to
    return spec


def test_every_record_lands_once_with_its_reasons(spark, scratch):
    land(scratch)
    deliveries = run_spec(spark, SPEC, settings(scratch, run_ts=RUN_TS))
    assert sent(spark, scratch) == [{**json.loads(REPEATED), "dt": "2025-01-01T00:00:00.000Z"}] * 2
    errors = {r.get("crate"): [(e["field"], e["error"]) for e in r["failed_validations"]] for r in held(spark, scratch)}
    missing = "Field cannot be null"
    assert errors == {
        2: [("berth.deck", missing)], 3: [("berth.deck", "Field cannot be empty")], 5: [("tonnes", missing)],
        None: [("berth.deck", missing), ("tonnes", missing)],
    }
    assert [r["_corrupt_record"] for r in held(spark, scratch) if "crate" not in r] == [LINES["cut off"]]
    assert [(d.sink, d.records) for d in deliveries] == [("landed-valid", 2), ("landed-rejects", 4)]
    assert not spark.sparkContext._jsc.getPersistentRDDs().size()


def test_one_run_timestamp_for_every_write(spark, scratch):
    land(scratch)
    run_spec(spark, changed("sinks", 0, "topics", to=["a", "b"]), settings(scratch))
    assert len(sent(spark, scratch)) == 4 and len({m["dt"] for m in sent(spark, scratch)}) == 1


def test_failed_sink_keeps_earlier_writes_and_leaves_no_stored_rows(spark, scratch):
    land(scratch)
    with open(os.path.join(scratch, "held"), "w") as fh:
        fh.write("a file where the sink needs a folder")
    with pytest.raises(Exception, match="held"):
        run_spec(spark, SPEC, settings(scratch))
    assert len(sent(spark, scratch)) == 2
    assert not [name for name in child_names(spark, shared_root(spark)) if name.startswith("source-")]


def test_missing_topic_writer_is_refused_before_any_write(spark, scratch):
    land(scratch)
    spec = copy.deepcopy(SPEC)
    spec["dataflows"][0]["sinks"].reverse()
    with pytest.raises(NoTopicWriter):
        run_spec(spark, spec, RunSettings(storage_root=scratch))
    assert not os.path.exists(os.path.join(scratch, "held"))


def two_stages():
    """The second dataflow reads the rejects of the first and keeps those with a deck."""
    first = {"name": "weighed", "sources": [{"name": "all", "path": "/landing/cargo/*", "format": "JSON"}],
             "transformations": [build.check("weight", "all", [("tonnes", ["notNull"])])],
             "sinks": [build.to_folders("light", "weight_ko", "/stage/light", "/stage/copy")]}
    second = {"name": "placed", "sources": [{"name": "light", "path": "/stage/light/*", "format": "JSON"}],
              "transformations": [build.check("deck", "light", [("berth.deck", ["notNull"])]), build.check("none", "deck_ok", [("berth.deck", ["notNull"])])],
              "sinks": [build.to_topics("placed", "deck_ok", "placed"), build.to_folders("nothing", "none_ko", "/stage/nothing")]}
    return {"dataflows": [first, second]}


def test_second_dataflow_reads_first_ones_files(spark, scratch):
    land(scratch)
    run_spec(spark, two_stages(), settings(scratch, run_ts=RUN_TS))
    assert sent(spark, scratch) == [{"berth": {"deck": "A"}, "crate": 5}]


def test_declared_source_schema_skips_inference(spark, scratch):
    land(scratch, [REPEATED, '{"crate":6,"tonnes":"heavy","berth":{"deck":"B"}}'])
    run_spec(spark, changed("sources", 0, "schema", to="crate bigint, tonnes bigint, berth struct<deck: string>"), settings(scratch, run_ts=RUN_TS))
    assert [m["crate"] for m in sent(spark, scratch)] == [1]
    (unfit,) = held(spark, scratch)
    assert unfit["crate"] == 6 and unfit["_corrupt_record"] and unfit["failed_validations"] == [{"field": "tonnes", "error": "Field cannot be null"}]


def spec_with_sinks(name, *flows):
    """A stored spec whose dataflows (name, folders) only differ in the folders they replace."""
    flows = [{"name": n, "sources": [], "sinks": [build.to_topics("t", "x", "/out/ko"), build.to_folders("f", "x", *paths)]} for n, paths in flows]
    return name, json.dumps({"dataflows": flows})
