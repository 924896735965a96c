"""Near-duplicate and neighbour operators against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldgate.llm import near_text, near_vectors, neighbours
from fieldgate.llm.components import connected
from fieldgate.llm.frames import hashed_sample


def roots(n, links):
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        parent[y] = x
    return [find(i) for i in range(n)]


def test_chains_and_stars_connect(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 200)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[100 + i] for i in range(40)}) == 1
    assert found[0] != found[100] and 200 not in found
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def five_word_sets(texts):
    for text in texts:
        words = (text or "").encode().lower().split()
        yield {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_long_words_that_swap_characters_differ():
    for apart in (1, 4096, 65536):
        words = ["a" * 70_000 + "x" + "a" * (apart - 1) + "y", "a" * 70_000 + "y" + "a" * (apart - 1) + "x"]
        assert near_text.shingle_set(words[0]) != near_text.shingle_set(words[1])


@pytest.mark.parametrize("block", [None, 500])
def test_text_components_equal_brute_force(spark, monkeypatch, block):
    if block:  # groups beyond the limit meet block by block
        monkeypatch.setattr(near_text, "GROUP_SHINGLES", block)
    rng = np.random.default_rng(4)
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for _ in range(8):
        base = [f"w{x}" for x in rng.integers(0, 5000, 120)]
        for edits in (0, 0, 1, 2, 3, 5, 40):
            copy = list(base)
            for at in rng.integers(0, len(copy), edits):
                copy[at] = "new"
            texts.append(" ".join(copy))
    sets = list(five_word_sets(texts))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_text.similar_documents(docs).collect()}
    assert found == {i: (root, len(s)) for i, (root, s) in enumerate(zip(roots(len(texts), links), sets, strict=True))}


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, None, "z"), (None, "g h", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text_key string")
    kept = near_text.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3]


def made_vectors(seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(0, 0.08 if i % 2 else 1, 16)).tolist(), i % 3) for i in range(600)]
    odd = [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, rows[1][1], None), (604, [1.0, 2.0], 1)]
    return rows, rows + odd


@pytest.mark.parametrize("limits", [(4096, 4096), (60, 50)])
def test_vector_components_equal_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", limits[0])
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", limits[1])
    rows, table = made_vectors()
    x = np.array([r[1] for r in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None]) & ~np.eye(len(rows), dtype=bool)
    found = near_vectors.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in found}
    expected = roots(len(rows), np.argwhere(near).tolist())
    assert near.sum() > 1000
    assert {i: got[i] for i in range(600)} == {i: (int(near[i].sum()), expected[i]) for i in range(600)}
    assert got[604] == (0, 604) and not {600, 601, 602, 603} & got.keys()


@pytest.mark.parametrize("blocks", [1, 4, 5])
def test_any_two_vectors_meet_in_one_task(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", -(-100 // blocks))
    table = spark.range(100).select("id", F.lit(1).alias("label"), F.array(F.lit(1.0)).alias("vector"))
    rows = near_vectors.dealt(table).collect()
    held, read = ({i: {r["task"] for r in rows if r["id"] == i and r["read"] == way} for i in range(100)} for way in (False, True))
    assert all(len(held[i]) == 1 and len(read[i]) <= blocks // 2 for i in range(100))
    for i in range(100):
        assert all((held[i] == held[j]) + len(held[i] & read[j]) + len(read[i] & held[j]) == 1 for j in range(i))


def test_scattered_vectors_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 20)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 300)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(900, 48))
    x[600:] = x[:300] + rng.normal(size=(300, 48)) * rng.uniform(0.35, 0.44, (300, 1))  # cosines on both sides of 0.93
    x = x.astype(np.float32)
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ~np.eye(900, dtype=bool)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in near_vectors.similar_vectors(table).collect()}
    expected = roots(900, np.argwhere(near).tolist())
    assert 100 < near.sum() < 500
    assert found == {i: (int(near[i].sum()), expected[i]) for i in range(900)}


def test_neighbours_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    rows, table = made_vectors()
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    found = neighbours.nearest(df, df.filter("vec_id % 20 = 0"), 10).collect()
    x = np.array([r[1] for r in rows])
    hits = total = 0
    for q in range(0, 600, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        mine = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert np.allclose([m[2] for m in mine], [x[m[1]] @ x[q] for m in mine])
        hits += len({m[1] for m in mine} & set(np.argsort(-scores)[:10].tolist()))
        total += 10
    assert hits / total >= 0.9
    assert neighbours.nearest(df.limit(0), df.filter(F.col("vec_id") < 0)).count() == 0


@pytest.mark.parametrize("percent,own", [(80, 10), (85, 8)])
def test_pairs_at_the_wanted_similarity_share_a_band(percent, own):
    rng = np.random.default_rng(5)
    n_rows, missed = near_text.band_rows(percent), 0
    for _ in range(4000):
        values = rng.integers(0, 1 << 63, 100, dtype=np.uint64)  # of 100 shingles, percent are in both sets
        both, rest = values[:percent], values[percent:]
        a, b = (near_text.band_keys(np.concatenate([both, half]), n_rows) for half in (rest[:own], rest[own:]))
        missed += not (a == b).any()
    assert missed <= 1


def test_samples_are_the_lowest_hashes_of_the_whole_table(spark):
    table = spark.range(5000).withColumn("hash", F.xxhash64("id"))
    lowest = [r["id"] for r in table.orderBy("hash").limit(40).collect()]
    assert [r["id"] for r in hashed_sample(table, "id", 40).collect()] == lowest
    assert hashed_sample(table, "id", 9000).count() == 5000
    assert hashed_sample(table.limit(0), "id", 5).collect() == []
