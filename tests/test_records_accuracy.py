"""Person-records jobs without reference SQL: accuracy bounds and plain-Python checks."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from fieldgate.jobs import records as R
from fieldgate.jobs import topic as T
from fieldgate.functions.rules import EMPTY_ERROR, NULL_ERROR


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_persons_within_five_percent(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    exact = defaultdict(set)
    rows = Counter()
    for r in _table(root, "person_records"):
        rows[r["office"]] += 1
        if r["person_id"] is not None:
            exact[r["office"]].add(r["person_id"])
    got = {r["office"]: r for r in R.approx_distinct_persons_by_office(spark, root).collect()}
    assert set(got) == set(rows)
    for office, n in rows.items():
        assert got[office]["rows"] == n
        truth = len(exact[office])
        assert abs(got[office]["persons"] - truth) <= 0.05 * truth, office


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_approx_age_quantiles_rank_error(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    ages = defaultdict(list)
    for r in _table(root, "person_records"):
        if r["age"] is not None:
            ages[r["office"]].append(r["age"])
    got = {r["office"]: r for r in R.approx_age_quantiles_by_office(spark, root).collect()}
    assert set(got) == set(ages)
    for office, vals in ages.items():
        vals.sort()
        n = len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact_rank = max(1, math.ceil(q * n))
            v = got[office][name]
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.001 * n - 1 <= exact_rank <= hi + 0.001 * n + 1, (office, name)


def test_sample_rejects_is_a_reproducible_subset(spark, sf_dir):
    a = R.sample_rejects(spark, sf_dir)
    rows_a = Counter(tuple(str(x) for x in r) for r in a.collect())
    rows_b = Counter(tuple(str(x) for x in r) for r in R.sample_rejects(spark, sf_dir).collect())
    assert rows_a == rows_b
    ko = Counter(tuple(str(x) for x in r) for r in R.validate_ko(spark, sf_dir).collect())
    assert not (rows_a - ko)
    total = sum(ko.values())
    n = sum(rows_a.values())
    assert abs(n - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1
    assert a.columns == R.validate_ko(spark, sf_dir).columns


def _ts(v):
    v = v.astimezone(timezone.utc)
    return v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"


def _encode(row):
    out = {}
    for k, v in row.items():
        if v is None:
            continue
        if isinstance(v, datetime):
            v = _ts(v)
        elif isinstance(v, dict):
            v = {a: b for a, b in v.items() if b is not None}
        out[k] = v
    return json.dumps(out, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rows_as_json_match_a_plain_encoder(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    expected = Counter(_encode(r) for r in _table(root, "person_records"))
    got = Counter(r["value"] for r in R.rows_as_json(spark, root).collect())
    assert got == expected


def test_stamp_run_time_is_one_value_between_start_and_end(spark, sf_dir):
    start = datetime.now(timezone.utc)
    df = R.stamp_run_time(spark, sf_dir)
    stamps = {r["dt"] for r in df.select("dt").distinct().collect()}
    end = datetime.now(timezone.utc)
    assert len(stamps) == 1
    (dt,) = stamps
    assert start <= dt.replace(tzinfo=timezone.utc) <= end
    assert df.count() == len(_table(sf_dir, "person_records"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_topic_validate_batch_against_python(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    decoded = {(r["topic"], r["partition"], r["offset"]): r for r in T.topic_decode(spark, root).collect()}
    got = {(r["topic"], r["partition"], r["offset"]): r for r in T.topic_validate_batch(spark, root).collect()}
    assert set(got) == set(decoded)
    for k, d in decoded.items():
        errs = []
        if d["office"] == "":
            errs.append(("office", EMPTY_ERROR))
        if d["age"] is None:
            errs.append(("age", NULL_ERROR))
        assert [tuple(e) for e in got[k]["failed_validations"]] == errs
        assert got[k]["route"] == ("ko" if errs else "ok")
