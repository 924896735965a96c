"""Exact per-group quantiles that never gather a group into one task.

The exact q-quantile of n values is the smallest value v with at least
ceil(q*n) values <= v.  A sort or window per group would put a hot group in
one task, so the answer is bracketed instead:

1. one aggregate per group gives n and approximate quantiles a little below
   and above each target (Greenwald-Khanna, rank error at most n/accuracy);
2. one pass counts, per group, the values below each lower bracket;
3. only values inside the brackets are kept, collapsed to distinct values
   with counts, and a running count over them finds the exact answer.

Step 3 touches about 4n/accuracy distinct values per group and target,
whatever the group size.  A bracket that misses (not expected, as the sketch
bound is deterministic) widens to the whole group range, so the result stays
exact.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = ACCURACY,
    bracket: float | None = None,
) -> DataFrame:
    """Per group: n (as `rows`), one exact quantile column per prob, min_value and max_value.

    Group keys must not be NULL.  `bracket` overrides the half-width of the
    rank brackets (as a fraction of n); the default follows the accuracy.
    """
    eps = 2.0 / accuracy if bracket is None else bracket
    lows = [min(max(p - eps, 0.0), 1.0) for p in probs]
    highs = [min(max(p + eps, 0.0), 1.0) for p in probs]
    vals = df.select(*group, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    stats = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"),
    )
    # One row per (group, target): its rank k and bracket [lo, hi].
    targets = stats.select(
        *group,
        "rows",
        "_min",
        "_max",
        F.posexplode(
            F.array(
                *[
                    F.struct(
                        F.lit(p).cast("decimal(12,9)").alias("p"),
                        F.col("_lo")[i].alias("lo"),
                        F.col("_hi")[i].alias("hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_t", "_b"),
    ).select(
        *group,
        "rows",
        "_t",
        F.greatest(F.lit(1), F.ceil(F.col("_b.p") * F.col("rows"))).cast("long").alias("_k"),
        F.col("_b.lo").alias("_lo"),
        F.col("_b.hi").alias("_hi"),
        "_min",
        "_max",
    )

    def bracketed(tg: DataFrame) -> DataFrame:
        # values strictly below lo, and distinct values within [lo, hi]
        joined = vals.join(tg, list(group))
        below = (
            joined.groupBy(*group, "_t")
            .agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"), F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"))
        )
        inside = (
            joined.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .groupBy(*group, "_t", "_v")
            .agg(F.count(F.lit(1)).alias("_c"))
        )
        return below, inside

    # The table of targets is one row per group and target; Spark broadcasts
    # it only when its measured size is under the broadcast threshold.  It is
    # materialized once (checkpointed to the shared folder when one is set),
    # so the brackets are checked without recomputing the sketch pass.
    below, inside = bracketed(targets)
    checked = _materialize(targets.join(below, list(group) + ["_t"]))
    ok = (F.col("_below") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))
    inside_all = inside.join(checked.filter(ok).select(*group, "_t", "_k", "_below"), list(group) + ["_t"])
    missed = checked.filter(~ok)
    if not missed.isEmpty():
        missed = missed.select(*group, "rows", "_t", "_k", F.col("_min").alias("_lo"), F.col("_max").alias("_hi"), "_min", "_max")
        below2, inside2 = bracketed(missed)
        inside_all = inside_all.unionByName(
            inside2.join(missed.join(below2, list(group) + ["_t"]).select(*group, "_t", "_k", "_below"), list(group) + ["_t"])
        )
    w = Window.partitionBy(*group, "_t").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    answers = (
        inside_all.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
        .filter(F.col("_cum") >= F.col("_k"))
        .groupBy(*group, "_t")
        .agg(F.min("_v").alias("_q"))
    )
    pivoted = answers.groupBy(*group).agg(
        *[F.max(F.when(F.col("_t") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)]
    )
    per_group = checked.filter(F.col("_t") == 0).select(*group, "rows", F.col("_min").alias("min_value"), F.col("_max").alias("max_value"))
    return per_group.join(pivoted, list(group), "left").select(*group, "rows", *names, "min_value", "max_value")


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table: checkpoint it when the session has a checkpoint folder."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def rank_of(q: float, n: int) -> int:
    """1-based rank of the exact q-quantile among n values (for tests)."""
    from decimal import Decimal

    return max(1, math.ceil(Decimal(str(q)) * n))
