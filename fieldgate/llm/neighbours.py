"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Every vector is projected on a few dozen directions, and each direction keeps
its values in one sorted array.  A query opens a window around its own value
in every array; a vector that falls into most windows is a candidate and is
verified by its exact inner product.  When too few vectors collide often
enough, all windows widen by a fixed factor: buckets are never stored, so
widening needs no new index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgate.llm.frames import saved
from fieldgate.llm.vectors import one_vector_per_id
from fieldgate.sources.tables import read_table

DIRECTIONS = 64
#: share of the directions in which a candidate must collide with the query
COLLISIONS = 0.9
#: windows widen until this share of a block's vectors, and some more, are candidates
CANDIDATES = 0.12
#: first half-width of a window, as a share of the longest vector, and its growth
WIDTH, GROWTH = 0.02, 1.25
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


def directions(size: int) -> np.ndarray:
    """Unit directions in groups at right angles, so that each adds what the others miss."""
    rng = np.random.default_rng(7)
    groups = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-DIRECTIONS // size))]
    return np.hstack(groups)[:, :DIRECTIONS]


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(np.sqrt(norms.max()))
        # one more component gives all vectors one length, so the nearest have the largest inner product
        level = np.hstack([vectors, np.sqrt(np.maximum(0, self.longest**2 - norms))[:, None]])
        self.directions = directions(level.shape[1])
        values = (level @ self.directions).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, ids, inner products) of each query's best `k` verified candidates, best first."""
        scaled = queries * (self.longest / np.sqrt(np.einsum("ij,ij->i", queries, queries)))[:, None]
        centres = (np.hstack([scaled, np.zeros((len(queries), 1))]) @ self.directions).T
        wanted = min(len(self.ids), int(CANDIDATES * len(self.ids)) + 2 * k)
        windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def candidates(q: int, level: int) -> np.ndarray:
            if level not in windows:
                half = WIDTH * self.longest * GROWTH**level
                windows[level] = tuple(
                    np.array([np.searchsorted(v, c + side * half) for v, c in zip(self.values, centres, strict=True)]) for side in (-1, 1)
                )
            low, high = windows[level][0][:, q], windows[level][1][:, q]
            if 2 * (high - low).sum() < self.order.size:
                inside = np.concatenate([o[a:b] for o, a, b in zip(self.order, low, high, strict=True)])
                count = np.bincount(inside, minlength=len(self.ids))
            else:  # most vectors collide, so the others are counted
                outside = np.concatenate([x for o, a, b in zip(self.order, low, high, strict=True) for x in (o[:a], o[b:])])
                count = DIRECTIONS - np.bincount(outside, minlength=len(self.ids))
            return np.flatnonzero(count >= COLLISIONS * DIRECTIONS)

        out, level = [], 11
        for q, query_id in enumerate(query_ids):
            # the narrowest windows with enough candidates, looked for from the last query's
            found = candidates(q, level)
            while len(found) < wanted:
                level += 1
                found = candidates(q, level)
            while level and len(fewer := candidates(q, level - 1)) >= wanted:
                level, found = level - 1, fewer
            found = found[self.ids[found] != query_id]
            scores = self.vectors[found] @ queries[q]
            best = np.lexsort((self.ids[found], -scores))[:k]
            out.append((query_id, self.ids[found][best], scores[best]))
        return out


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest(base: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of each query's `k` nearest found by inner product, itself left out.

    Vectors are dealt into blocks with an index each and queries into groups;
    every group visits every block, in a task of bounded size, and only the
    best `k` of a block go on.  NULL, zero and non-finite vectors take no
    part, and vectors of another length are never compared.  Ties go to the
    smaller id.
    """
    pool = saved(one_vector_per_id(base, id_col, vector_col), "vectors")
    asked = saved(one_vector_per_id(queries, id_col, vector_col), "queries")
    blocks, groups = -(-pool.count() // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    size = F.size("vector").alias("size")
    indexed = pool.select("id", "vector", size, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), _each(groups).alias("part"), F.lit(False).alias("asks"))
    asking = asked.select("id", "vector", size, _each(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"), F.lit(True).alias("asks"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
        found = CollisionIndex(ids[~asks], vectors[~asks]).search(ids[asks], vectors[asks], k)
        return pd.DataFrame({
            "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]),
            "id": np.concatenate([i for _, i, _ in found]),
            "score": np.concatenate([s for _, _, s in found]),
        })

    id_type = pool.schema["id"].dataType.simpleString()
    found = indexed.unionByName(asking).groupBy("size", "block", "part").applyInPandas(search, f"query_id {id_type}, id {id_type}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    found = nearest(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
