"""Incremental intake with a processed-files ledger."""

import json
import os

from fieldgate.plans.incremental import intake_new_files, read_ledger

RULES = [("office", ["notEmpty"]), ("age", ["notNull"])]


def land(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(json.dumps(r) if isinstance(r, dict) else r for r in records) + "\n")


def test_each_file_is_processed_once(spark, scratch):
    landing, ledger, discards = (os.path.join(scratch, p) for p in ("landing", "ledger", "discards"))
    # made-up person records for the test
    land(landing, "a.json", [{"id": 1, "age": 3, "office": "X"}, {"id": 2, "office": ""}])
    first = intake_new_files(spark, landing, ledger, discards, RULES)
    assert [(r["file_name"], r["run"], r["records"], r["rejected"]) for r in first.collect()] == [("a.json", 1, 2, 1)]
    land(landing, "b.json", [{"id": 3, "age": 5, "office": "Y"}])
    land(landing, "c.json", ["", "   "])
    second = intake_new_files(spark, landing, ledger, discards, RULES)
    assert sorted((r["file_name"], r["run"], r["records"], r["rejected"]) for r in second.collect()) == [
        ("b.json", 2, 1, 0), ("c.json", 2, 0, 0)
    ]
    assert intake_new_files(spark, landing, ledger, discards, RULES).count() == 0
    land(landing, "d.json", ["", ""])
    assert [(r["file_name"], r["run"], r["records"]) for r in intake_new_files(spark, landing, ledger, discards, RULES).collect()] == [
        ("d.json", 3, 0)
    ]
    assert sorted(r["file_name"] for r in read_ledger(spark, ledger).collect()) == ["a.json", "b.json", "c.json", "d.json"]
    rejected = [json.loads(r["value"])["id"] for r in spark.read.text(discards).collect()]
    assert rejected == [2]
