"""Plan shape: validation stays narrow, JVM-side and pushed into the scan."""

import os

from fieldgate import validate
from fieldgate.jobs import records as R
from fieldgate.operators.validate import explode_violations


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_branches_have_no_shuffle_and_no_python(spark, sf_dir):
    df = R.person_records(spark, sf_dir)
    res = validate(df, R.INTAKE_RULES)
    for branch in (res.ok, res.ko, explode_violations(res.ko, "event_id")):
        text = plan_text(branch)
        assert "Exchange" not in text
        assert "EvalPython" not in text
        assert "WholeStageCodegen" in text or "*(" in text


def test_reject_filter_reaches_the_parquet_scan(spark, sf_dir):
    text = plan_text(R.validate_collect_errors(spark, sf_dir))
    assert "PushedFilters: [Or(EqualNullSafe(office,),IsNull(age))]" in text
    assert "ReadSchema: struct<event_id:bigint,age:bigint,office:string>" in text


def test_latest_event_per_id_combines_before_each_shuffle(spark, sf_dir):
    plan = plan_text(R.latest_event_per_id(spark, sf_dir))
    lines = [l.strip(" :+-*") for l in plan.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange")]
    assert len(exchanges) == 2
    for i in exchanges:
        assert "Aggregate" in lines[i + 1], lines[i + 1]


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(R.reject_rate_by_file(spark, sf_dir))
    assert "ReadSchema: struct<age:bigint,office:string,source_file:string>" in text


def test_line_numbering_never_shuffles_the_lines(spark, scratch):
    import json as _json

    from fieldgate.sources.json_lines import read_lines

    os.makedirs(scratch, exist_ok=True)
    with open(os.path.join(scratch, "f.json"), "w") as fh:
        fh.write("\n".join(_json.dumps({"n": i}) for i in range(100)) + "\n")
    text = plan_text(read_lines(spark, scratch))
    assert "BroadcastHashJoin" in text
    # the only shuffles are of the per-split counts, whose scan reads no columns
    scans = [line for line in text.splitlines() if "FileScan text" in line or "Scan text" in line]
    assert len(scans) == 2
