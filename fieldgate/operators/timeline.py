"""Looking along each key's rows in time order, also where one key holds most of them.

A window over a key sorts all of its rows in one task.  Here the rows of very
frequent keys are cut into time slices first; each slice is worked on by
itself, and a small table with one row per key and slice carries over what the
earlier slices end with.  Other keys stay whole and need no carrying.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: keys with more rows than this are cut into slices, at most SLICES of them
MOST_ROWS, SLICES = 1_000_000, 256
SLICE = "_slice"


def _place(micros: Column, bounds: list[int], first: int = 0) -> Column:
    """The number of bounds up to a time, as a balanced tree of comparisons."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(micros < bounds[mid], _place(micros, bounds[:mid], first)).otherwise(_place(micros, bounds[mid + 1 :], first + mid + 1))


def time_slices(df: DataFrame, key: str, at: str, most_rows: int = MOST_ROWS) -> DataFrame:
    """Add `_slice`: -1 for keys with up to `most_rows` rows, else the row's place among equally full time slices.

    Reads `df` twice to find the frequent keys, so pass stored rows.  There are
    at most rows / most_rows of them.
    """
    frequent = df.groupBy(key).count().filter(F.col("count") > most_rows).select(key, F.lit(True).alias("_frequent"))
    micros = F.unix_micros(at)
    shares = [i / SLICES for i in range(1, SLICES)]
    found = df.join(frequent, key).agg(F.percentile_approx(micros, shares, 10_000)).first()[0]
    if not found:
        return df.withColumn(SLICE, F.lit(-1))
    place = _place(micros, sorted(set(found)))
    return df.join(frequent, key, "left").withColumn(SLICE, F.when(F.col("_frequent"), place).otherwise(-1)).drop("_frequent")


def carry_over(sliced: DataFrame, key: str, **ends: tuple[Column, Column]) -> DataFrame:
    """Add what the other slices of a key leave behind; NULL for keys in one piece.

    Each of `ends` is a pair: an aggregate that sums up one slice, and an
    expression over `slices_before` or `slices_after` that combines those sums,
    which it finds under the same name.
    """
    summed = sliced.filter(F.col(SLICE) >= 0).groupBy(key, SLICE).agg(*[one.alias(name) for name, (one, _) in ends.items()])
    carried = summed.select(key, SLICE, *[over.alias(name) for name, (_, over) in ends.items()])
    return sliced.join(carried, [key, SLICE], "left")


def slices_before(key: str) -> Window:
    return Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)


def slices_after(key: str) -> Window:
    return Window.partitionBy(key).orderBy(SLICE).rowsBetween(1, Window.unboundedFollowing)


def latest_before(asked: DataFrame, known: DataFrame, key: str, at: str, value: str, store, most_rows: int = MOST_ROWS) -> DataFrame:
    """For every distinct (key, at) of `asked`, the `value` of the latest row of `known` that is not later.

    Of several known rows at one time the greatest value counts.  Both inputs
    are reduced to one row per key and time before anything is sorted, and
    there is no range join.  `store` keeps a DataFrame for repeated reads.
    Rows with a NULL key or time neither ask nor answer.
    """
    there = F.col(key).isNotNull() & F.col(at).isNotNull()
    empty = F.lit(None).cast(known.schema[value].dataType)
    rows = known.filter(there).select(key, at, value, F.lit(False).alias("_asked")).unionByName(
        asked.filter(there).select(key, at, empty.alias(value), F.lit(True).alias("_asked"))
    )
    points = store(rows.groupBy(key, at).agg(F.max(value).alias(value), F.max("_asked").alias("_asked")))
    sliced = time_slices(points, key, at, most_rows)
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at)))
    sliced = carry_over(sliced, key, _earlier=(latest, F.last("_earlier", ignorenulls=True).over(slices_before(key))))
    own = F.last(value, ignorenulls=True).over(Window.partitionBy(key, SLICE).orderBy(at).rowsBetween(Window.unboundedPreceding, 0))
    found = sliced.withColumn(value, F.coalesce(own, F.col("_earlier")))
    return found.filter("_asked").select(key, at, value)
