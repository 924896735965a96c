"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document is the set of its five-word shingles.  Two permutations give every
coordinate of its signature: the first scatters the shingles once, the second
is shifted by one more place for each coordinate, and the smallest value
counts.  Documents that share a band of coordinates fall into one candidate
group; inside each group full shingle sets decide which documents are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm.components import connected
from fieldgate.llm.frames import fresh_name, saved
from fieldgate.sources.tables import read_table

SHINGLE_WORDS = 5
#: bands of a signature, and the most coordinates in one
BANDS, BAND_ROWS = 26, 7
#: the chance with which a pair at the wanted similarity may share no band
MISSED = 5e-5
#: shingles held at once while a candidate group is compared; larger groups are compared in blocks
GROUP_SHINGLES = 2_000_000

_rng = np.random.default_rng(20260101)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = 0xD1342543DE82EF95
_PLACES = np.cumprod(np.full(4096, _PLACE, np.uint64), dtype=np.uint64)
_WORD = _rng.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
_BAND = _rng.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a whole text's shingles.

    A-Z are lower-cased and words end at ASCII white space.  Fewer than five
    words make one shingle of all of them; no words or no text make none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower() + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(blank, prepend=True))  # starts and ends of words by turns
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    inside = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    longest = int((ends - starts).max()) + 1
    places = _PLACES if longest < len(_PLACES) else np.cumprod(np.full(longest + 1, _PLACE, np.uint64), dtype=np.uint64)
    values = _BYTE[data] * places[np.minimum(inside, longest)]  # white space counts 0 below
    values[blank] = 0
    words = _scatter(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return _scatter((words * _WORD[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    sums = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        sums += words[i : i + n] * _WORD[i]
    return np.unique(_scatter(sums))


def band_rows(percent: int) -> int:
    """The most coordinates a band can have to miss pairs at this similarity no more often than MISSED."""
    return max((n for n in range(1, BAND_ROWS + 1) if (1 - (percent / 100) ** n) ** BANDS <= MISSED), default=1)


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: the smallest shifted second permutation for each of `size` coordinates."""
    shifts = _SHIFTS[:size]
    first = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(first), 1024):
        x = first[None, at : at + 1024] + shifts
        for shift, odd in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            x ^= x >> np.uint32(shift)
            x *= np.uint32(odd)
        np.minimum(smallest, x.min(axis=1), out=smallest)
    return smallest


def band_keys(shingles: np.ndarray, n_rows: int) -> np.ndarray:
    """One 64-bit key per band; documents with a key in common are candidates."""
    rows = signature(shingles, BANDS * n_rows).reshape(BANDS, n_rows).astype(np.uint64)
    return _scatter((rows * _BAND[:, :n_rows]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of the group each set belongs to, when sets link at Jaccard >= percent / 100.

    Grows one group at a time: each member is compared with every set that has
    no group yet, so links inside a finished group are never counted twice.
    """
    group = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets], np.int64)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(token.max()) + 1, bool)
    left, flat = np.arange(len(sets)), token
    while len(left):
        grown, queue = left[0], [left[0]]
        group[grown] = grown
        flat, left = flat[sizes[grown] :], left[1:]
        while queue and len(left):
            member = queue.pop()
            own = token[starts[member] : starts[member + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[flat], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            marked[own] = False
            near = 100 * shared >= percent * (len(own) + sizes[left] - shared)
            if near.any():
                group[left[near]] = grown
                queue += left[near].tolist()
                flat, left = flat[~np.repeat(near, sizes[left])], left[~near]
    return group


def text_sketches(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, bands) per row of (doc_id, text).

    `node` stands for the shingle set: equal sets have equal nodes, and a text
    without words has none.  Texts that reach `percent`
    similarity share a band almost surely.
    """
    n_rows = band_rows(percent)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), band_keys(found, n_rows)) if len(found) else (0, None, None))
            yield batch[["doc_id", "text_key"]].assign(n_shingles=[r[0] for r in rows], node=[r[1] for r in rows], bands=[r[2] for r in rows])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInPandas(sketch, f"doc_id {id_type}, text_key long, n_shingles long, node binary, bands array<long>")


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """(node, root) of the nodes that a chain of shared bands joins."""
    keys = nodes.select("node", F.explode("bands").alias("band"))
    heads = keys.groupBy("band").agg(F.min("node").alias("head"), F.max("node").alias("last")).filter("head <> last")
    pairs = keys.join(heads, "band").filter("node <> head")
    return connected(pairs.select(F.col("node").alias("a"), F.col("head").alias("b")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Near-duplicate components: (doc_id, text_key, n_shingles, component_id, first) per row.

    Documents link when their shingle sets reach `percent` Jaccard similarity;
    `component_id` is the smallest id reachable over links, and `first` the
    (id, text key) of the one row to keep.  Equal sets count as one node
    throughout, so copies are never compared.  A candidate group beyond
    GROUP_SHINGLES is dealt into blocks and every two blocks meet in a task of
    their own, so no task holds a whole large group.  Texts without words link
    with nothing.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(text_sketches(texts, percent), "sketches")
    place = F.struct(F.col("doc_id"), F.col("text_key"))
    nodes = sketches.filter(F.col("node").isNotNull()).groupBy("node")
    nodes = saved(nodes.agg(F.min(place).alias("sample"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "text-nodes")
    grouped = saved(candidate_groups(nodes).join(nodes.select("node", "sample", "size"), "node"), "candidates")
    blocks = grouped.groupBy("root").agg(F.ceil(F.sum("size") / F.lit(GROUP_SHINGLES)).cast("int").alias("blocks"))
    dealt = grouped.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))))
    tasks = dealt.withColumn("other", other).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "sample.*"
    )
    ids = tasks.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "root", "low", "high", "node")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    # the list of candidates grows with the corpus, so it is never broadcast
    members = keyed.hint("merge").join(ids, same).select("root", "low", "high", "node", "text")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")  # repeated rows bring a node's text again
        found = similar_sets([shingle_set(t) for t in group["text"]], percent)
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[found]})[found != np.arange(len(found))]

    roots = connected(members.groupBy("root", "low", "high").applyInPandas(link, "a binary, b binary"))
    placed = nodes.select("node", "sample").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    best = placed.groupBy("root").agg(F.min("sample").alias("first"))
    firsts = placed.join(best, "root").select("node", "first")
    first = F.coalesce("first", place)
    rows = sketches.drop("bands").join(firsts, "node", "left")
    return rows.select("doc_id", "text_key", "n_shingles", first["doc_id"].alias("component_id"), first.alias("first"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row of each near-duplicate group, columns unchanged; texts without words all stay.

    Of repeated rows (same id, same text) one stays.
    """
    found = similar_documents(docs, id_col, text_col, percent)
    own = F.struct(F.col("doc_id"), F.col("text_key"))
    kept = found.filter(own.eqNullSafe(F.col("first"))).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    text_key = fresh_name(docs, "text_key")
    keyed = docs.withColumn(text_key, F.xxhash64(text_col))
    joined = keyed.join(kept, keyed[id_col].eqNullSafe(kept["id"]) & (keyed[text_key] == kept["key"]), "left_semi")
    return joined.dropDuplicates([id_col, text_key]).drop(text_key)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set size, near-duplicate component and whether it is kept, for every document."""
    found = similar_documents(read_table(spark, sf_dir, "documents"))
    kept = F.col("doc_id") == F.col("component_id")
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
