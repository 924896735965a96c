"""Erasing persons from landing files: what goes, what stays and what is not touched."""

import json
import os
import time

import pytest

from fieldgate.plans import erasure
from fieldgate.plans.erasure import erase_persons

# made up for the test: cut-off lines, odd ids and blank lines among good ones
FILES = {
    "a.json": ['{"person_id": 1, "name": "É \\u00e9"}', '{"person_id": 7, "age": ""}', "", '{"person_id": 2, "age": ""}', '{"person_id": 7}'],
    "b.json": ['{"person_id": 3}', '{"name": "no id"}', '{"person_id": null}'],
    "c 100%.json": ['{"person_id": 14, "tags": ["x"]}', '{"person_id": 14}'],
    "d.json": ['{"person_id": "7"}', '{"person_id": 5', "[7]", '{"person_id": 99999999999999999999}', '{"person_id": 5}', '{"person_id": 5} {"person_id": 7}'],
}
WANT = {
    "a.json": ["kept", "erased", None, "kept", "erased"], "b.json": ["kept"] * 3, "c 100%.json": ["erased"] * 2,
    "d.json": ["review", "review", "review", "review", "kept", "review"],
}


def land(folder):
    os.makedirs(folder)
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")


def read(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read().splitlines()


def fates(df):
    return {(r["file_name"], r["line_no"]): r["fate"] for r in df.collect()}


def test_only_files_with_erased_lines_change(spark, scratch):
    landing, review = scratch + "/landing", scratch + "/review"
    land(landing)
    persons = spark.createDataFrame([(7,), (14,), (7,), (None,)], "person_id long")
    before = {name: os.stat(os.path.join(landing, name)).st_mtime_ns for name in FILES}
    time.sleep(0.05)
    got = fates(erase_persons(spark, landing + "/*", persons, review))
    assert got == {(name, i + 1): fate for name, found in WANT.items() for i, fate in enumerate(found) if fate}
    for name, lines in FILES.items():
        assert read(landing, name) == [line for line, fate in zip(lines, WANT[name]) if fate == "kept"]
    changed = {name for name in FILES if os.stat(os.path.join(landing, name)).st_mtime_ns != before[name]}
    assert changed == {"a.json", "c 100%.json", "d.json"}
    moved = spark.read.json(review).orderBy("line_no").collect()
    assert [r["line"] for r in moved] == [line for line, fate in zip(FILES["d.json"], WANT["d.json"]) if fate == "review"]

    again = fates(erase_persons(spark, landing, persons, review))
    assert set(again.values()) == {"kept"} and len(again) == sum(f.count("kept") for f in WANT.values())
    assert spark.read.json(review).count() == 5


def test_a_run_that_breaks_off_loses_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    landing, review = scratch + "/landing", scratch + "/review"
    land(landing)
    persons = spark.createDataFrame([(7,), (14,)], "person_id long")
    whole = erasure._take_places

    def half(spark, staging, landing, names):
        whole(spark, staging, landing, names[-1:])
        raise ConnectionError

    monkeypatch.setattr(erasure, "_take_places", half)
    with pytest.raises(ConnectionError):
        erase_persons(spark, landing, persons, review)
    assert read(landing, "a.json") == FILES["a.json"] and read(landing, "d.json") == ['{"person_id": 5}']
    monkeypatch.setattr(erasure, "_take_places", whole)
    erase_persons(spark, landing, persons, review)
    left = [line for name in FILES for line in read(landing, name)]
    assert left == [line for name, lines in FILES.items() for line, fate in zip(lines, WANT[name]) if fate == "kept"]
    assert spark.read.json(review).count() == 5 and not any(json.loads(x).get("person_id") in (7, 14) for x in left)


def test_nothing_to_erase_writes_nothing(spark, scratch):
    land(scratch + "/landing")
    os.truncate(scratch + "/landing/d.json", 0)
    got = erase_persons(spark, scratch + "/landing", spark.createDataFrame([], "person_id long"), scratch + "/review")
    assert set(fates(got).values()) == {"kept"} and not os.path.exists(scratch + "/review")
