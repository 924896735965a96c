"""Nothing landed is lost: strict object lines, odd file names, failing reads and overlapping folders."""

import os

import pytest
from pyspark.sql import functions as F

from fieldgate.functions.jsonshape import is_json_object
from fieldgate.plans.incremental import intake_new_files, read_ledger
from fieldgate.sinks.files import paths_overlap
from fieldgate.sources.json_lines import read_json_lines

RULES = [("office", ["notEmpty"])]


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"a":1}', True), (' {"a":{"b":[1,"}"]}} ', True), ("{}", True), ('{"a":1} x', False), ('{"a":1}{"a":2}', False),
        ("{'a':1}", False), ('{"a":NaN}', False), ("[1]", False), ("1", False), ('{"a":1', False), ('{"a":1},{"b":2}', False), ("", False), (None, False),
    ],
)
def test_only_single_objects_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_json_object(F.col("t"))).first()[0] is expected


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_line_with_trailing_text_is_flagged(spark, scratch):
    write(scratch + "/in", "a.json", ['{"n":1}', '{"n":2}{"n":3}'])
    rows = {(r["n"], r["_corrupt_record"]) for r in read_json_lines(spark, scratch + "/in").collect()}
    assert rows == {(1, None), (None, '{"n":2}{"n":3}')}


def test_file_names_with_spaces_and_pattern_signs(spark, scratch):
    write(scratch + "/in", "a b.json", ['{"office":""}', '{"office":"OSL"}'])
    write(scratch + "/in", "c[1].json", ['{"office":"LIS"}'])
    write(scratch + "/in", "blank.json", [" "])
    added = intake_new_files(spark, scratch + "/in", scratch + "/ledger", scratch + "/discards", RULES)
    assert {(r["file_name"], r["records"], r["rejected"]) for r in added.collect()} == {("a b.json", 2, 1), ("c[1].json", 1, 0), ("blank.json", 0, 0)}
    assert intake_new_files(spark, scratch + "/in", scratch + "/ledger", scratch + "/discards", RULES).count() == 0


def test_failed_read_leaves_the_ledger_alone(spark, scratch):
    write(scratch + "/in", "a.json", ['{"office":"OSL"}'])
    with pytest.raises(Exception, match="city"):
        intake_new_files(spark, scratch + "/in", scratch + "/ledger", scratch + "/discards", [("city", ["notNull"])])
    assert read_ledger(spark, scratch + "/ledger").count() == 0


@pytest.mark.parametrize(
    "sink,source,expected",
    [
        ("/land/2026", "/land/20*", True), ("file:///land/x", "/land/x/*", True), ("//land//x", "/land/x", True), ("/land", "/land/x", True),
        ("/land/x/y", "/land/x", True), ("/land/xy", "/land/x", False), ("/out", "/land/*/x", False), ("hdfs://a/land", "hdfs://b/land", False), ("hdfs://a/land", "/land", True),
    ],
)
def test_overlap_sees_patterns_and_other_spellings(sink, source, expected):
    assert paths_overlap(sink, source) is expected
