"""Field rules and validate_fields: expected behaviour on small built tables."""

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fieldgate import EMPTY_ERROR, NULL_ERROR, RuleError, validate
from fieldgate.functions.rules import compile_checks
from fieldgate.operators.validate import collect_errors, with_violations

UNIT_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("age", IntegerType()), StructField("office", StringType())]
)
# invented for the test: two complete people around one with both faults and one with an empty name
UNIT_ROWS = [("Ada", 61, "OSL"), ("both", None, ""), ("", 44, "LIS"), ("Bo", 0, "LIS")]


def errors(rows):
    return {r["name"]: [(e["field"], e["error"]) for e in r["failed_validations"]] for r in rows}


def test_rows_split_by_rules(spark):
    people = spark.createDataFrame(UNIT_ROWS, UNIT_SCHEMA)
    result = validate(people, [("office", ["notEmpty"]), ("name", ["notEmpty"]), ("age", ["notNull"])])
    assert {tuple(r) for r in result.ok.collect()} == {("Ada", 61, "OSL"), ("Bo", 0, "LIS")}
    assert errors(result.ko.collect()) == {"both": [("office", EMPTY_ERROR), ("age", NULL_ERROR)], "": [("name", EMPTY_ERROR)]}
    assert result.ko.columns == [*people.columns, "failed_validations"]


def test_null_and_blank_pass_not_empty(spark):
    df = spark.createDataFrame([("a", None), ("b", " "), ("c", ""), ("d", "\t")], "name string, office string")
    ko = validate(df, [("office", ["notEmpty"])]).ko.collect()
    assert errors(ko) == {"c": [("office", EMPTY_ERROR)]}


def test_zero_and_nan_pass_not_null(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", float("nan")), ("c", None)], "name string, v double")
    ko = validate(df, [("v", ["notNull"])]).ko.collect()
    assert errors(ko) == {"c": [("v", NULL_ERROR)]}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_not_empty_on_non_strings_never_fires(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.sql("SELECT 'x' AS name, 1L AS n, true AS b, TIMESTAMP'2026-01-01 00:00:00' AS t, DATE'2026-01-01' AS d")
        res = validate(df, [("n", ["notEmpty"]), ("b", ["notEmpty"]), ("t", ["notEmpty"]), ("d", ["notEmpty"])])
        assert res.ko.count() == 0 and res.ok.count() == 1
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_not_empty_passes_arrays_structs_and_binary(spark):
    df = spark.sql("SELECT array() AS tags, named_struct('city', '') AS address, X'' AS photo, '' AS name")
    ko = validate(df, [(f, ["notEmpty"]) for f in ("tags", "address", "photo", "name")]).ko.collect()
    assert errors(ko) == {"": [("name", EMPTY_ERROR)]}


def test_order_repeats_and_no_short_circuit(spark):
    df = spark.createDataFrame([("j", None, "")], "name string, age bigint, office string")
    entries = [("office", ["notNull", "notEmpty", "notEmpty"]), ("age", ["notNull"]), ("office", ["notEmpty"])]
    ko = validate(df, entries).ko.collect()
    assert errors(ko) == {"j": [("office", EMPTY_ERROR), ("age", NULL_ERROR), ("office", EMPTY_ERROR)]}


def test_unknown_rules_strict_and_lenient(spark):
    df = spark.createDataFrame([("a", None)], "name string, age bigint")
    with pytest.raises(RuleError):
        validate(df, [("age", ["NotNull"])])
    res = validate(df, [("age", ["NotNull", "notBlank"])], strict=False)
    assert res.ko.count() == 0 and res.ok.count() == 1


def test_no_rules_means_all_valid(spark):
    df = spark.createDataFrame([("a", None)], "name string, age bigint")
    res = validate(df, [])
    assert res.ok.count() == 1 and res.ko.count() == 0
    assert with_violations(df, []).schema["failed_validations"].dataType.simpleString() == "array<struct<field:string,error:string>>"


def test_revalidating_rejects_replaces_errors(spark):
    df = spark.createDataFrame([("a", None, "")], "name string, age bigint, office string")
    first = validate(df, [("office", ["notEmpty"])]).ko
    again = validate(first, [("age", ["notNull"])])
    assert errors(again.ko.collect()) == {"a": [("age", NULL_ERROR)]}
    assert again.ko.columns == ["name", "age", "office", "failed_validations"]
    assert "failed_validations" not in validate(first, [("name", ["notNull"])]).ok.columns


def test_missing_field_fails_with_clear_message(spark):
    df = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(RuleError, match="not in the data"):
        validate(df, [("age", ["notNull"])])


def test_field_names_ignore_case_and_reach_into_structs(spark):
    schema = "name string, Office string, address struct<city:string>"
    df = spark.createDataFrame([("a", "", None), ("b", "X", ("",)), ("c", "Y", (None,)), ("d", "Z", ("Bilbao",))], schema)
    ko = validate(df, [("office", ["notEmpty"]), ("address.CITY", ["notEmpty", "notNull"])]).ko.collect()
    assert errors(ko) == {
        "a": [("office", EMPTY_ERROR), ("address.CITY", NULL_ERROR)],
        "b": [("address.CITY", EMPTY_ERROR)],
        "c": [("address.CITY", NULL_ERROR)],
    }


def test_many_rules_stay_shallow(spark):
    cols = [f"c{i}" for i in range(300)]
    df = spark.createDataFrame([tuple([None] * 300)], ", ".join(f"{c} string" for c in cols))
    entries = [(c, ["notNull", "notEmpty"]) for c in cols]
    res = validate(df, entries)
    row = res.ko.first()
    assert len(row["failed_validations"]) == 300
    assert res.ok.count() == 0


def test_collect_errors_positions(spark):
    df = spark.createDataFrame([(1, None, ""), (2, 5, "A"), (3, None, "A")], "id bigint, age bigint, office string")
    rows = collect_errors(df, [("office", ["notEmpty"]), ("age", ["notNull"])], "id").orderBy("id", "pos").collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, "office", EMPTY_ERROR), (1, 1, "age", NULL_ERROR), (3, 0, "age", NULL_ERROR)
    ]


def test_checks_have_non_null_predicates(spark):
    df = spark.createDataFrame([(None, None)], "office string, age bigint")
    checks = compile_checks(df.schema, [("office", ["notEmpty", "notNull"]), ("age", ["notNull"])])
    row = df.select(*[c.predicate.alias(f"p{i}") for i, c in enumerate(checks)]).first()
    assert all(v is not None for v in row)


def test_add_fields_replaces_in_place_ignoring_case_and_appends_others(spark):
    from datetime import datetime, timezone

    from fieldgate import add_fields
    from fieldgate.functions.stamps import UnknownFunction

    run_ts = datetime(2026, 4, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([("a", "x", 1)], "name string, Ingest_TS string, n int")
    out = add_fields(df, [("dt", "current_timestamp"), ("ingest_ts", "current_timestamp")], run_ts)
    assert [c.lower() for c in out.columns] == ["name", "ingest_ts", "n", "dt"]
    row = out.first()
    assert row[1] == row[3] == datetime(2026, 4, 1)
    with pytest.raises(UnknownFunction):
        add_fields(df, [("dt", "current_timestamp"), ("uid", "uuid")])


def test_violation_totals_reconcile(spark):
    from fieldgate.operators.validate import violation_totals

    df = spark.createDataFrame([(None, ""), (1, ""), (None, "A"), (2, "B")], "age bigint, office string")
    entries = [("office", ["notEmpty"]), ("age", ["notNull"]), ("office", ["notEmpty"])]
    row = violation_totals(df, entries).first()
    assert (row["records"], row["valid"], row["rejected"], row["violations"]) == (4, 1, 3, 6)
    assert [tuple(r) for r in row["by_rule"]] == [("office", EMPTY_ERROR, 4), ("age", NULL_ERROR, 2)]
