"""Exact quantiles against a sort, and current-state merges in any order."""

import os
import random

from pyspark.sql import functions as F

from fieldgate.operators.quantiles import exact_quantiles, rank_of
from fieldgate.operators.upsert import LatestRows, VersionedTable, latest_per_key


def brute(values, q):
    s = sorted(values)
    return s[rank_of(q, len(s)) - 1]


def test_exact_quantiles_with_skew_ties_and_nulls(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(4000)]
    rows += [("cold", rnd.uniform(-5, 5)) for _ in range(37)]
    rows += [("one", 3.25), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.5, 0.9, 0.99]
    for accuracy in (100_000, 20):
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, ["p50", "p90", "p99"], accuracy).collect()}
        for g in ("hot", "cold", "one"):
            vals = [v for k, v in rows if k == g and v is not None]
            assert got[g]["rows"] == len(vals)
            for name, q in zip(["p50", "p90", "p99"], probs):
                assert got[g][name] == brute(vals, q), (g, name, accuracy)


def test_missed_brackets_fall_back_to_the_whole_range(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 9))) for _ in range(300)] + [("b", rnd.random()) for _ in range(50)]
    df = spark.createDataFrame(rows, "g string, v double")
    # an inverted bracket misses on purpose, so every answer comes from the fallback pass
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.5, 0.99], ["p50", "p99"], bracket=-0.3).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in rows if k == g]
        assert (got[g]["p50"], got[g]["p99"]) == (brute(vals, 0.5), brute(vals, 0.99))
        assert (got[g]["min_value"], got[g]["max_value"]) == (min(vals), max(vals))


ORDER = ["ts", "seq"]


def test_latest_per_key_is_order_free_and_idempotent(spark, scratch):
    rows = [(k % 5, i % 13, i, f"v{i}") for i, k in enumerate(range(60))]
    df = spark.createDataFrame(rows, "k bigint, ts bigint, seq bigint, payload string")
    whole = sorted(tuple(r) for r in latest_per_key(df, ["k"], ORDER).collect())
    table = VersionedTable(spark, scratch + "/t", df.schema)
    batches = [df.filter(F.col("seq") % 3 == b) for b in (2, 0, 1)]
    for v, b in enumerate(batches, start=1):
        table.merge(v, b, ["k"], ORDER)
    table.merge(4, batches[0], ["k"], ORDER)
    assert table.latest() == 4
    assert sorted(tuple(r) for r in table.read(4).collect()) == whole
    assert sorted(tuple(r) for r in table.read(3).collect()) == whole


def test_small_upserts_keep_the_latest_rows(spark, scratch):
    rows = [(i * i % 7, i * 5 % 13, i, f"v{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "k bigint, ts bigint, seq bigint, payload string")
    table = LatestRows(spark, scratch + "/t", df.schema, ["k"], ORDER, merge_every=3)
    assert table.read().collect() == []
    for version in range(1, 9):
        batch = df.filter(F.col("seq") % 8 == version - 1)
        table.upsert(version, batch)
        if version in (3, 5):  # run again after a failure, with and without a merge in between
            table.upsert(version, batch)
        seen = df.filter(F.col("seq") % 8 < version)
        assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, latest_per_key(seen, ["k"], ORDER).collect()))
    assert table.base.versions() == [3, 6]
    os.makedirs(table.changes.path(9))  # a batch that broke off
    assert table.read().count() == df.select("k").distinct().count()
