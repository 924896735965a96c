"""JSON Lines sources: one record per non-blank line, malformed lines kept, exact line numbers."""

import json
import os

from pyspark.sql import functions as F

from fieldgate import validate
from fieldgate.sources.json_lines import PERSON_SCHEMA, read_json_lines, read_lines, split_quarantine

# made-up records for the test, including deliberately broken lines
EDGE_LINES = [
    '{"id":1,"age":30,"office":"A"}',
    '{"id":2,"age":30,"office":null}',
    '{"id":3,"age":30,"office":" "}',
    '{"id":4,"age":0,"office":"A"}',
    '{"id":5,"age":null,"office":"A"}',
    '{"id":6,"office":""}',
    '{"id":7,"age":"","office":"A"}',
    '{"id":8,"age":30}',
    '{"id":9,"age":30,"office":"A"',
    "not json",
]
RULES = [("office", ["notEmpty"]), ("age", ["notNull"])]


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_edge_file_splits_five_and_five(spark, scratch):
    write(scratch, "edge.json", EDGE_LINES)
    df = read_json_lines(spark, scratch + "/*")
    assert df.columns == ["_corrupt_record", "age", "id", "office"]
    res = validate(df, RULES)
    assert res.ok.count() == 5
    ko = res.ko
    assert ko.count() == 5
    corrupt = ko.filter(F.col("_corrupt_record").isNotNull()).count()
    assert corrupt == 3


def test_blank_lines_give_no_record_and_numbers_stay_exact(spark, scratch):
    write(scratch, "a.json", ['{"k":1}', "", '{"k":2}', "   ", "[1,2]", '{"k":3}'])
    rows = read_json_lines(spark, scratch, provenance=True).orderBy("_line_no").collect()
    assert [(r["_file_name"], r["_line_no"], r["k"]) for r in rows] == [
        ("a.json", 1, 1), ("a.json", 3, 2), ("a.json", 5, None), ("a.json", 6, 3)
    ]
    assert rows[2]["_corrupt_record"] == "[1,2]"


def test_line_numbers_across_file_splits(spark, scratch):
    # made-up records, long enough that one file spans many splits
    lines = [json.dumps({"n": i, "pad": "x" * 200}) for i in range(3000)]
    write(scratch, "big.json", lines)
    write(scratch, "small.json", lines[:7])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = read_lines(spark, scratch)
        assert numbered.rdd.getNumPartitions() > 1
        got = numbered.select("_file_name", "_line_no", F.get_json_object("value", "$.n").cast("int").alias("n")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r["_line_no"], r["n"]) for r in got if r["_file_name"] == "big.json")
    assert big == [(i + 1, i) for i in range(3000)]
    small = sorted((r["_line_no"], r["n"]) for r in got if r["_file_name"] == "small.json")
    assert small == [(i + 1, i) for i in range(7)]


def test_declared_schema_and_quarantine(spark, scratch):
    # made-up person lines: one fits, one has an unfit age, one is cut short, one is blank
    write(scratch, "p.json", [
        '{"event_id":1,"age":30,"office":"AAA","event_ts":"2026-01-01T00:00:01.123456Z","client":{"v":1}}',
        '{"event_id":2,"age":"","office":"BBB"}',
        '{"event_id":3,"age":3',
        "",
    ])
    good, bad = split_quarantine(read_lines(spark, scratch), PERSON_SCHEMA)
    g = good.collect()
    assert [(r["_line_no"], r["event_id"], r["age"]) for r in g] == [(1, 1, 30)]
    assert str(g[0]["event_ts"]) == "2026-01-01 00:00:01.123456"
    b = sorted((r["line_no"], r["line"]) for r in bad.collect())
    assert b == [(2, '{"event_id":2,"age":"","office":"BBB"}'), (3, '{"event_id":3,"age":3')]


def test_escaped_and_raw_unicode_read_the_same(spark, scratch):
    write(scratch, "u.json", ['{"name":"Zé"}', '{"name":"Z\\u00e9"}'])
    names = {r["name"] for r in read_json_lines(spark, scratch).collect()}
    assert names == {"Zé"}


def test_key_value_folders_become_columns(spark, scratch):
    write(os.path.join(scratch, "day=2026-01-01"), "a.json", ['{"k":1}', '{"k":2}'])
    write(os.path.join(scratch, "day=2026-01-02"), "b.json", ['{"k":3}'])
    plain = read_json_lines(spark, scratch)
    assert sorted((str(r["day"]), r["k"]) for r in plain.collect()) == [("2026-01-01", 1), ("2026-01-01", 2), ("2026-01-02", 3)]
    withp = read_json_lines(spark, scratch, provenance=True)
    assert sorted((r["_file_name"], r["_line_no"], str(r["day"]), r["k"]) for r in withp.collect()) == [
        ("a.json", 1, "2026-01-01", 1), ("a.json", 2, "2026-01-01", 2), ("b.json", 1, "2026-01-02", 3)
    ]


def test_line_cut_inside_a_nested_object_reads_as_all_null(spark, scratch):
    # made-up lines: one cut short inside a nested object, one with an unfit value
    write(scratch, "c.json", ['{"a":1,"b":{"c":2}}', '{"a":1,"b":{"c"', '{"a":"x","b":{"c":3}}'])
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL("a bigint, b struct<c:bigint>")
    rows = read_json_lines(spark, scratch, schema=schema, provenance=True).orderBy("_line_no").collect()
    assert [(r["a"], r["b"]["c"] if r["b"] else None, r["_corrupt_record"] is not None) for r in rows] == [
        (1, 2, False), (None, None, True), (None, 3, True)
    ]
