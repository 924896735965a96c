"""Near-duplicate embeddings: exact links by cosine, block against block.

Each task holds one block of vectors, sorted into cells around centres, and
reads the blocks it has to meet in small batches.  Angles obey the triangle
inequality: a vector can only link with members of a cell if it is not much
further from the centre than they are.  What is left goes through products of
a few leading coordinates, which are never below the cosine, and only pairs
that pass those are measured in double precision.  So no link is lost.
Of each group of linked vectors the one with the smallest id is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm.components import connected
from fieldgate.llm.frames import saved
from fieldgate.llm.vectors import one_vector_per_id
from fieldgate.sources.tables import read_table

#: vectors a cell should hold, and how many of them are compared at once
CELL_VECTORS, RING_VECTORS = 256, 128
#: most vectors and most components that a task holds; it reads the others in batches
BLOCK_VECTORS, BLOCK_VALUES = 300_000, 19_200_000
#: leading coordinates in the first comparison, and the room left for single precision
LEADING, SLACK = 32, 1e-4
#: rows of the own block compared in one go, and links that wait before groups are joined
BATCH_VECTORS, WAITING_LINKS = 10_000, 1_000_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision; rows whose length is 0 or infinite become 0."""
    rows = vectors.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`group` (the first member of each row's group) after the groups of rows `a` and `b` are joined."""
    while (apart := group[a] != group[b]).any():
        a, b = group[a[apart]], group[b[apart]]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := group[group], group):
            group = further
    return group


class Block:
    """Vectors held in cells, with the links found so far and the groups these make."""

    def __init__(self, vectors: np.ndarray, least: float, cell_vectors: int):
        self.least, n = least, len(vectors)
        pieces = [slice(at, at + BATCH_VECTORS) for at in range(0, n, BATCH_VECTORS)]
        spread = sum(unit.T @ unit for unit in (unit_rows(vectors[p]) for p in pieces))
        self.axes = np.linalg.eigh(spread)[1][:, ::-1][:, :LEADING]
        centres = unit_rows(vectors[np.random.default_rng(3).choice(n, -(-n // cell_vectors), replace=False)]).astype(np.float32)
        for last in (False, False, True):
            home, score, sums = np.empty(n, np.int64), np.empty(n, np.float32), np.zeros(centres.shape)
            for p in pieces:
                unit = unit_rows(vectors[p]).astype(np.float32)
                for at in range(0, len(unit), 1000):
                    scores = unit[at : at + 1000] @ centres.T
                    rows = slice(p.start + at, p.start + at + len(scores))
                    home[rows] = scores.argmax(axis=1)
                    score[rows] = scores.max(axis=1)
                if not last:
                    np.add.at(sums, home[p], unit)
            if not last:
                centres = unit_rows(sums).astype(np.float32)
        self.centres = centres
        self.order = np.lexsort((-score, home))
        home, score = home[self.order], score[self.order]
        place = np.arange(n) - np.searchsorted(home, home)
        self.starts = np.flatnonzero(place % RING_VECTORS == 0)
        self.ends = np.append(self.starts[1:], n)
        self.cells = home[self.starts]
        widest = np.arccos(np.clip(score[self.ends - 1] - SLACK, -1, 1)) + np.arccos(least)
        self.needed = np.where(widest < np.pi, np.cos(np.minimum(widest, np.pi)) - SLACK, -np.inf)
        self.vectors = vectors[self.order]
        self.leading = np.concatenate([self.lead(unit_rows(self.vectors[p])) for p in pieces])
        self.links, self.group = np.zeros(n, np.int64), np.arange(n)

    def lead(self, unit: np.ndarray) -> np.ndarray:
        """Leading coordinates and the length of the rest: products of these are never below the cosine."""
        first = unit @ self.axes
        rest = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", first, first), 0))
        return np.column_stack([first, rest]).astype(np.float32)

    def confirmed(self, start: int, vectors: np.ndarray, near: np.ndarray, passed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Held rows and rows of `vectors` that truly link, of the pairs that passed the first comparison."""
        held, met = np.divmod(np.flatnonzero(passed), len(near))
        if len(held) < len(near):
            a, b = unit_rows(self.vectors[start + held]), unit_rows(vectors[near[met]])
            true = np.einsum("ij,ij->i", a, b) >= self.least
            return start + held[true], near[met[true]]
        a, b = unit_rows(self.vectors[start : start + len(passed)]), unit_rows(vectors[near])
        held, met = np.divmod(np.flatnonzero(a @ b.T >= self.least), len(near))
        return start + held, near[met]

    def meet(self, vectors: np.ndarray, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Links of each vector with held ones, and a held row it links with (-1: none).

        `own` is the place of the first vector if they are held ones themselves;
        each then meets only those behind it, and both get the link.
        """
        unit = unit_rows(vectors)
        leading, single = self.lead(unit), unit.astype(np.float32)
        links, partner = np.zeros(len(vectors), np.int64), np.full(len(vectors), -1)
        waiting, size = [], 0
        ring = 0 if own is None else int(np.searchsorted(self.ends, own, "right"))
        while ring < len(self.starts):
            first = self.cells[ring]
            scores = self.centres[first : first + 256] @ single.T
            while ring < len(self.starts) and self.cells[ring] < first + 256:
                start, end = self.starts[ring], self.ends[ring]
                near = np.flatnonzero(scores[self.cells[ring] - first] >= self.needed[ring])
                passed = self.leading[start:end] @ leading[near].T >= self.least - SLACK
                ring += 1
                if not passed.any():
                    continue
                held, met = self.confirmed(start, vectors, near, passed)
                if own is not None:
                    behind = held > own + met
                    held, met = held[behind], met[behind]
                np.add.at(self.links, held, 1)
                np.add.at(links, met, 1)
                new = partner[met] < 0
                partner[met[new]] = held[new]
                a = partner[met] if own is None else own + met
                apart = self.group[a] != self.group[held]
                waiting.append((a[apart], held[apart]))
                size += int(apart.sum())
                if size > WAITING_LINKS:
                    self.group = join_groups(self.group, *map(np.concatenate, zip(*waiting, strict=True)))
                    waiting, size = [], 0
        if size:
            self.group = join_groups(self.group, *map(np.concatenate, zip(*waiting, strict=True)))
        return links, partner

    def meet_itself(self) -> None:
        """Find the links among the held vectors."""
        for at in range(0, len(self.vectors), BATCH_VECTORS):
            links, _ = self.meet(self.vectors[at : at + BATCH_VECTORS], at)
            self.links[at : at + BATCH_VECTORS] += links


def vector_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix, in single precision if it is stored so."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float32 if values.dtype == np.float32 else np.float64, copy=False)


def dealt(vectors: DataFrame) -> DataFrame:
    """Rows (id, label, size, vector, task, read): which task holds a vector, and which ones read it.

    The blocks of a label stand in a circle.  Each is held by its own task and
    read by those of the next half of the circle, so any two blocks meet once.
    """
    sized = vectors.select("id", "label", "vector", F.size("vector").alias("size"))
    most = F.least(F.lit(BLOCK_VECTORS), F.greatest(F.lit(1), F.floor(F.lit(BLOCK_VALUES) / F.col("size"))))
    counts = sized.groupBy("label", "size").agg(F.count(F.lit(1)).alias("count"))
    blocks = counts.select("label", "size", F.ceil(F.col("count") / most).alias("blocks"))
    placed = sized.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    opposite = (F.col("blocks") % 2 == 0) & (F.col("block") < F.col("blocks") / 2)
    steps = F.floor((F.col("blocks") - 1) / 2) + opposite.cast("int")
    met = placed.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), steps)))
    return met.select("id", "label", "size", "vector", F.pmod(F.col("block") + F.col("step"), "blocks").alias("task"), (F.col("step") > 0).alias("read"))


def similar_vectors(df: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id) of every vector that can link, among vectors of one label.

    Vectors link at cosine `least` or more.  Rows with a NULL label or id and
    NULL, zero or non-finite vectors take no part; repeated rows of an id are
    one vector; vectors of different lengths never link.
    """
    vectors = saved(one_vector_per_id(df.filter(F.col(label_col).isNotNull()), id_col, vector_col, label_col).withColumnRenamed(label_col, "label"), "vectors")
    id_type = vectors.schema["id"].dataType.simpleString()
    cell_vectors, keys = CELL_VECTORS, ["label", "size", "task"]
    tasks = dealt(vectors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(ids: pa.Array, links: np.ndarray, roots: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([ids, pa.array(links), roots], ["id", "links", "root"])

        def arranged(held: list[np.ndarray], ids: list[pa.Array]) -> tuple[Block, pa.Array]:
            block = Block(np.concatenate(held), least, cell_vectors)
            held[:] = [block.vectors[:0]]  # the block has its own copy
            return block, pa.concat_arrays(ids).take(pa.array(block.order))

        held, ids, block = [], [], None
        for batch in batches:
            own = batch.num_rows - int(np.count_nonzero(batch["read"].to_numpy(zero_copy_only=False)))
            if own:
                if block or batch["read"][0].as_py():
                    raise RuntimeError("the vectors a task holds must come before those it reads")
                held.append(vector_rows(batch["vector"][:own]))
                ids.append(batch["id"][:own])
            if own < batch.num_rows and held:
                if block is None:
                    block, names = arranged(held, ids)
                links, partner = block.meet(vector_rows(batch["vector"][own:]))
                found = np.flatnonzero(links)
                yield told(batch["id"][own:].take(pa.array(found)), links[found], names.take(pa.array(partner[found])))
        if held:
            if block is None:
                block, names = arranged(held, ids)
            block.meet_itself()
            found = np.flatnonzero((block.links > 0) | (block.group != np.arange(len(names))))
            yield told(names.take(pa.array(found)), block.links[found], names.take(pa.array(block.group[found])))

    ordered = tasks.repartition(*keys).sortWithinPartitions(*keys, "read")
    found = saved(ordered.groupBy(*keys).applyInArrow(compare, f"id {id_type}, links long, root {id_type}"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    roots = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    first = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    components = roots.join(first, "root").select(F.col("node").alias("id"), "component_id")
    linked = counts.join(components, "id")
    return vectors.select("id").join(linked, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, near-duplicate component and whether it is kept, for every embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    found = similar_vectors(embeddings).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    rows = embeddings.select("vec_id").join(found, "vec_id", "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
