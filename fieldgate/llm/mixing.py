"""Mixing sources to target weights, by weighted sampling without replacement.

Every source gets a word budget from its weight.  A budget takes whole passes
over the source first; what is left is filled by a sample in the order of
exponential keys scaled by document weight (a heavier document tends to come
earlier), up to the budget.  Keys come from a hash of the document, so reruns
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgate.llm.frames import fresh_name, saved
from fieldgate.sources.tables import read_table

#: a word is a run of characters other than ASCII white space
WORD = r"[^\x20\x09-\x0D]+"
#: marks that running text has few of; their share lowers a document's weight
SYMBOLS = "#$%&*+<=>@[]^_`{|}~!"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a whole text (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_text_weight(text: Column) -> Column:
    """Weight of a document between 0.05 and 1: the square of its share of characters other than symbols."""
    share = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(share * share, F.lit(0.0)))


def sampling_key(weight: Column, *identity: Column, seed: int = 17) -> Column:
    """-ln(u) / weight for a uniform u hashed from the document: ascending order is a weighted sample.

    A NULL weight counts as 1; a weight of 0 or less comes last.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    w = F.coalesce(weight.cast("double"), F.lit(1.0))
    return F.when(w > 0, -F.log(u) / w).otherwise(F.lit(float("inf")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """Word budget of each source, from a table of (source, source_size) with one row per source.

    Sources take `weights` in turn by code point (NULL last) and share the
    total size in proportion.  No budget passes `most` times its source's
    size: the excess goes to the others by weight until none is above.
    """
    ranked = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    weighted = ranked.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    # With sources in order of limit per weight, those that stop at their limit come first: a
    # source stops if the words left, shared by weight among it and all later ones, reach its limit.
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "n").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    words_left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shared = weighted.withColumn("level", words_left / weight_left)
    stops = F.col("level") * F.col("weight") >= F.col("limit")
    level = F.max(F.when(~stops, F.col("level"))).over(every)  # the first source that does not stop has the highest
    return shared.select("source", "source_size", F.when(stops, F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: float = MOST_PASSES) -> DataFrame:
    """Per source: its size, target, whole passes and the last place of the sample that fills the rest.

    `sized` has (source, size, place), where `place` is a struct that starts
    with the sampling key and orders the documents.  A source is never sorted
    as a whole: word sums per slice of the key range find the slice where
    the budget ends, and only that slice is put in order.
    """
    key = F.col("place.key")
    sliced = sized.select("source", "size", "place", F.floor((1 - F.exp(-key)) * (SLICES - 1)).alias("slice"))
    slices = saved(sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    plan = saved(targets.withColumn("passes", passes).withColumn("rest", rest), "mix-targets")
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    last_slice = (
        before.join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select("s", F.col("slice").alias("last"), "before", "rest")
    )
    edge = sliced.join(last_slice, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("last")))
    inside = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    filled = edge.withColumn("filled", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2)
    # a document that crosses the budget is taken if most of it lies within
    ends = filled.groupBy("source").agg(
        F.max(F.when(F.col("filled") <= F.col("rest"), F.col("place"))).alias("end"), F.first("last").alias("last")
    )
    joined = plan.join(ends.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
    return saved(joined.select("source", "source_size", "target", "passes", "rest", "last", "end"), "mix-plan")


def with_copies(sized: DataFrame, plan: DataFrame, out_col: str, source: Column, place: Column) -> DataFrame:
    """Add a struct of `source_size`, `target` and `copies`, how often the mix takes each row.

    The plan has a row per source; Spark broadcasts it where its stored size
    allows, and rows stay where they are.
    """
    src, spot = fresh_name(sized, "source"), fresh_name(sized, "place")
    slice_no = F.floor((1 - F.exp(-F.col(spot)["key"])) * (SLICES - 1))
    p = plan.select(F.struct(*plan.columns).alias(out_col))
    joined = sized.withColumns({src: source, spot: place}).join(p, F.col(src).eqNullSafe(F.col(out_col)["source"]), "left")
    row = F.col(out_col)
    sampled = (row["rest"] > 0) & ((slice_no < row["last"]) | ((slice_no == row["last"]) & F.coalesce(F.col(spot) <= row["end"], F.lit(False))))
    copies = row["passes"] + F.coalesce(sampled, F.lit(False)).cast("long")
    return joined.withColumn(out_col, F.struct(row["source_size"], row["target"], copies.alias("copies"))).drop(src, spot)


def document_place(size: Column, weight: Column, doc_id: Column) -> Column:
    """Where a document stands in its source's sample; equal keys go by id, then size."""
    return F.struct(sampling_key(weight, doc_id, size).alias("key"), doc_id.alias("id"), size.alias("size"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: every row of `docs` as often as the mix takes it, columns unchanged.

    Texts without words add nothing to any budget and are left out; an empty
    table stays empty.
    """
    size = word_count(F.col(text_col))
    place = document_place(size, running_text_weight(F.col(text_col)), F.col(id_col))
    sized = saved(docs.select(F.col(source_col).alias("source"), size.alias("size"), place.alias("place")), "mix-sizes")
    mix = fresh_name(docs, "mix")
    mixed = with_copies(docs.filter(size > 0), mixing_plan(sized), mix, F.col(source_col), place)
    n = F.col(mix)["copies"].cast("int")
    return mixed.filter(n > 0).withColumn(mix, F.explode(F.sequence(F.lit(1), n))).drop(mix)


def mixed_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    size = word_count(F.col("text"))
    sized = saved(docs.select("doc_id", "source", size.alias("size"), running_text_weight(F.col("text")).alias("weight")), "mix-sizes")
    place = document_place(F.col("size"), F.col("weight"), F.col("doc_id"))
    plan = mixing_plan(sized.select("source", "size", place.alias("place")))
    mixed = with_copies(sized, plan, "mix", F.col("source"), place)
    taken = F.col("mix.copies") * F.col("size")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"), "source", "mix.copies")
