"""The command-line entry point."""

import json
import os

from fieldgate.cli import main, run_from_args
from fieldgate.plans.build import intake_spec
from fieldgate.sinks.topics import FolderTopicLog

SPEC = intake_spec("guests", "/landing/guests/*", [("room", ["notEmpty"])], "arrivals", "/held")


def test_bad_spec_exits_with_two(capsys):
    assert main(["--spec", '{"dataflows": [ {"name": "x", ', "--check-only"]) == 2
    assert "not valid JSON" in capsys.readouterr().err


def test_check_only_runs_nothing(spark, scratch):
    status, deliveries = run_from_args(spark, ["--spec", json.dumps(SPEC), "--check-only"])
    assert status == 0 and deliveries == []


def test_run_with_mount_and_topic_log(spark, scratch):
    landing = os.path.join(scratch, "elsewhere")
    os.makedirs(landing)
    with open(os.path.join(landing, "p.json"), "w") as fh:
        fh.write('{"room":"12b","nights":2}\n{"room":""}\n')
    spec_file = os.path.join(scratch, "spec.json")
    with open(spec_file, "w") as fh:
        json.dump(SPEC, fh)
    root = os.path.join(scratch, "root")
    status, deliveries = run_from_args(
        spark,
        ["--spec", spec_file, "--storage-root", root, "--mount", f"/landing/guests={landing}",
         "--topic-log", os.path.join(scratch, "log"), "--run-ts", "2026-04-01T00:00:00Z"],
    )
    assert status == 0
    assert [(d.sink, d.format, d.records) for d in deliveries] == [("landed-valid", "KAFKA", 1), ("landed-rejects", "JSON", 1)]
    msgs = [r["value"] for r in FolderTopicLog(os.path.join(scratch, "log")).read(spark, "arrivals").collect()]
    assert msgs == ['{"nights":2,"room":"12b","dt":"2026-04-01T00:00:00.000Z"}']
    held = [json.loads(r["value"]) for r in spark.read.text(os.path.join(root, "held")).collect()]
    assert [r["room"] for r in held] == [""]
