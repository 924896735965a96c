"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldgate.llm.frames import saved


def _place(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("id"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links `a`, `b`; nodes that links join share a root.

    In each round every node moves to the first of its neighbours (or stays,
    if it comes before them), and the links between the places reached are the
    next round's table.  Nodes are ordered by hash, so long chains shrink as
    fast as stars.  Every round writes its tables, and only a row count comes
    to the driver.
    """
    left = saved(links.filter("a <> b").select("a", "b").distinct(), "links")
    moves = []
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near_b, own = _place("b"), _place("a")
        nearest = ends.groupBy("a").agg(F.min(near_b).alias("near"))
        moves.append(saved(nearest.select(F.col("a").alias("node"), F.least("near", own)["id"].alias("root")), "moves"))
        to_a, to_b = (moves[-1].select(F.col("node").alias(c), F.col("root").alias(f"to_{c}")) for c in ("a", "b"))
        moved = left.join(to_a, "a").join(to_b, "b").filter("to_a <> to_b")
        left = saved(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
