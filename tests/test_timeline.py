"""Repairs of rejects and office histories against reference SQL and plain-Python versions."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import pytest

from fieldgate.functions.rules import any_violation, compile_checks
from fieldgate.jobs import history, repairs
from fieldgate.jobs.records import INTAKE_RULES, person_records
from fieldgate.jobs.topic import topic_decode
from fieldgate.operators import timeline
from fieldgate.session import child_names, shared_root
from tests.compare import assert_same

START = datetime(2026, 1, 5)
COLUMNS = "event_id long, person_id long, office string, age long, event_ts timestamp, ingest_ts timestamp"


def events(spark, *rows):
    """Made-up events: (event_id, person_id, office, age, event minute, ingest minute)."""
    def at(m):
        return None if m is None else START + timedelta(minutes=m)
    return spark.createDataFrame([(*r[:4], at(r[4]), at(r[5])) for r in rows], COLUMNS)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repairs_match_reference_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    assert_same(repairs.rejects_repair(spark, root), root, repairs.REJECTS_REPAIR_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_frequent_persons_in_slices_are_repaired_alike(spark, data_dir, which):
    records = person_records(spark, os.path.join(data_dir, which))
    worked = [repairs.repair_rejects(records, most_rows=n).select("event_id", "route", "office", "age", "donor_event_id") for n in (20, 10**9)]
    a, b = (sorted(map(repr, df.collect())) for df in worked)
    assert a == b and any("repaired" in r for r in a)


def test_repair_rules_and_tie_order(spark):
    rows = events(
        spark,
        (1, 7, "OSL", 30, 10, 11), (2, 7, "RIO", 31, 10, 12), (3, 7, "ROM", 31, 10, 12),  # one time: last received, then greatest id
        (4, 7, "", None, 10, 20),  # the same minute still counts as earlier
        (5, 7, None, None, 15, 20),  # a NULL office is valid, so it stays
        (6, 7, "", 50, 5, 20),  # nothing before it
        (7, 7, "", 51, 30, 31), (7, 7, "LIM", 51, 30, 40),  # corrected later
        (8, 8, " \t", 20, 1, 2), (9, 8, None, 20, 1, 2), (10, 8, "", 20, 3, 4),  # no donor has an office
        (11, None, "", 9, 3, 4), (12, 7, "", 9, None, 4), (12, 7, "", 9, None, 4),
    )
    got = sorted((tuple(r) for r in repairs.repair_rejects(rows).select("event_id", "route", "office", "age", "donor_event_id").collect()), key=repr)
    assert got == sorted([
        (4, "repaired", "ROM", 31, 3), (5, "repaired", None, 31, 3), (6, "open", "", 50, None), (7, "replaced", "", 51, None),
        (10, "open", "", 20, None), (11, "open", "", 9, None), (12, "open", "", 9, None), (12, "open", "", 9, None),
    ], key=repr)


def test_repaired_rows_pass_and_deliveries_hold_them(spark, sf_dir):
    before = set(child_names(spark, shared_root(spark)))
    got = repairs.rejects_repair(spark, sf_dir)
    repaired = got.filter("route = 'repaired'")
    assert repaired.filter(any_violation(compile_checks(repaired.schema, INTAKE_RULES))).isEmpty()
    made = next(n for n in set(child_names(spark, shared_root(spark))) - before if n.startswith("repairs-"))
    folder = f"{shared_root(spark)}/{made}"
    sent = [json.loads(r["value"]) for r in spark.read.parquet(folder + "/topics").collect()]
    assert sorted(m["event_id"] for m in sent) == sorted(r["event_id"] for r in repaired.collect())
    assert all("dt" in m and "failed_validations" not in m for m in sent)
    assert spark.read.text(folder + "/discards").count() == got.filter("route = 'open'").count()


def test_a_person_with_most_rows_is_split_evenly(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 3 = 0, id, 1) AS person_id", "timestamp_micros(id * id) AS event_ts")
    sliced = timeline.time_slices(rows, "person_id", "event_ts", most_rows=100)
    counts = sliced.groupBy("person_id", timeline.SLICE).count()
    assert counts.agg({"count": "max"}).first()[0] < 20_000 / 50
    assert counts.filter("_slice = -1 AND person_id = 1").isEmpty()


def history_by_hand(rows):
    """Intervals of (event_id, person_id, office, age, event_ts, received) rows, one step after the other."""
    versions = defaultdict(list)
    for event, person, office, age, at, received in rows:
        code = (office or "").strip(" ").upper()
        if None not in (event, person, at, age) and office != "" and code:
            versions[event].append((received, at, code.encode(), person))
    by_time = defaultdict(dict)
    for event, found in sorted(versions.items()):
        _, at, code, person = max(found)
        by_time[person][at] = code.decode()  # greater ids come later
    out = []
    for person, offices in by_time.items():
        runs = []
        for at in sorted(offices):
            if not runs or runs[-1][0] != offices[at]:
                runs.append([offices[at], at, 0])
            runs[-1][2] += 1
        ends = [r[1] for r in runs[1:]] + [None]
        out += [(person, office, start, end, n) for (office, start, n), end in zip(runs, ends)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_office_history_matches_plain_python(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    file = lambda t: f"read_parquet('{root}/{t}.parquet')"
    plain = lambda t: t.replace(tzinfo=None) if t else None
    rows = [(*r[:4], plain(r[4]), plain(r[5])) for r in con.execute(f"SELECT event_id, person_id, office, age, event_ts, ingest_ts FROM {file('person_records')}").fetchall()]
    received = {r[:3]: plain(r[3]) for r in con.execute(f'SELECT topic, "partition", "offset", "timestamp" FROM {file("person_topic")}').fetchall()}
    for r in topic_decode(spark, root).collect():
        rows.append((r["event_id"], r["person_id"], r["office"], r["age"], r["event_time"], received[(r["topic"], r["partition"], r["offset"])]))
    got = sorted((tuple(r) for r in history.person_office_history(spark, root).collect()), key=repr)
    assert got == history_by_hand(rows) and len(got) > 100


def test_sliced_histories_are_the_same_and_repeats_change_nothing(spark):
    offices = ["OSL", "osl ", "RIO", "RIO", "LIM"]
    rows = [(i, 1 if i % 4 else i, offices[i * i // 7 % 5], 30, i * 3 % 997, i) for i in range(900)]
    source = events(spark, *rows).withColumnRenamed("ingest_ts", "received")
    once = history.office_events(source)
    want = history_by_hand([tuple(r) for r in source.collect()])
    for events_, most in ((once, 10**9), (once, 10), (history.office_events(source, source.limit(300)), 10)):
        assert sorted((tuple(r) for r in history.office_intervals(events_, most).collect()), key=repr) == want
    assert history.office_intervals(once.limit(0)).collect() == []


def headcounts_by_hand(intervals):
    """(office, day, joined, departed, headcount) from where every person is at the end of each day."""
    at_end = defaultdict(set)
    last = max(max(i[2], i[3] or i[2]) for i in intervals).date() + timedelta(days=1)
    for person, office, start, end, _ in intervals:
        day = start.date()
        while day < (end.date() if end else last):
            at_end[office, day].add(person)
            day += timedelta(days=1)
    out = []
    for office in {o for o, _ in at_end}:
        before, day = set(), min(i[2] for i in intervals).date()
        while day < last:
            now = at_end.get((office, day), set())
            if now != before:
                out.append((office, day, len(now - before), len(before - now), len(now)))
            before, day = now, day + timedelta(days=1)
    return sorted(out)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_headcounts_match_plain_python(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    intervals = history.person_office_history(spark, root)
    want = headcounts_by_hand([tuple(r) for r in intervals.collect()])
    got = sorted(tuple(r) for r in history.office_headcounts(intervals).collect())
    assert got == want and len(got) > 50
    assert sum({o: n for o, _, _, _, n in got}.values()) == intervals.select("person_id").distinct().count()


def test_offices_held_within_a_day_do_not_count(spark):
    def at(day, hour):
        return START + timedelta(days=day, hours=hour)
    rows = [(1, "OSL", at(0, 5), at(1, 8), 1), (1, "RIO", at(1, 8), at(1, 9), 1), (1, "OSL", at(1, 9), at(2, 0), 1), (1, "LIM", at(2, 0), None, 1)]
    got = history.office_headcounts(spark.createDataFrame(rows, "person_id long, office string, valid_from timestamp, valid_to timestamp, events long"))
    days = [(START + timedelta(days=n)).date() for n in range(3)]
    assert sorted(tuple(r) for r in got.collect()) == [("LIM", days[2], 1, 0, 1), ("OSL", days[0], 1, 0, 1), ("OSL", days[2], 0, 1, 0)]
