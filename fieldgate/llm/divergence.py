"""How far the sources of one language differ in the words they use.

Two passes over the texts.  The first counts, exactly, in how many documents
of its language each term occurs; terms in enough of them are kept.  The kept
terms get minimal perfect hashes, built per shard, so the second pass can
count occurrences in dense slots, one array per source.  Every slot stores its
term, and a word counts only if it equals the stored one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldgate.llm.frames import saved
from fieldgate.sources.tables import read_table

#: a term is kept in a language when this many of its documents hold it
MIN_DOCUMENTS = 30
#: added to every count, so a term that a source lacks has a share above 0
SMOOTHING = 5
#: shares are whole numbers of billionths
SCALE = 1_000_000_000
TOP_TERMS = 50

#: terms of one perfect hash, and of all that are broadcast at once; more terms take more passes
SHARD_TERMS, PASS_TERMS = 1 << 16, 1 << 21
#: distinct words a task holds before it hands on its document counts, and slots before it hands on its term counts
HELD_WORDS, HELD_SLOTS = 1_000_000, 1 << 24
#: shares compared in one block of terms, and sources whose distances one task of a block works out
BLOCK_CELLS, STRIPE_SOURCES = 1 << 22, 512

# letters A-Z in lower case; every other ASCII character separates terms
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_terms(text: str | None) -> list[bytes]:
    """All terms of a whole text in UTF-8: runs of ASCII letters (lower-cased) and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _positions(hashes: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31)) ^ np.uint64(level)) * _SPREAD
    return ((mixed >> np.uint64(32)) % np.asarray(size, np.uint64)).astype(np.int64)


def build_levels(hashes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct 64-bit numbers: (taken places per level, order, left over).

    On each level a number that has a place to itself takes it; the others go
    on to the next.  A number's slot is the rank of its place, and `order`
    lists the numbers by slot.  Equal numbers can never part, so they are left over.
    """
    left, levels, order = np.arange(len(hashes)), [], []
    _, first, copies = np.unique(hashes, return_index=True, return_counts=True)
    alone = np.zeros(len(hashes), bool)
    alone[first[copies == 1]] = True
    over, left = left[~alone], left[alone]
    while len(left):
        size = len(left) + len(left) // 2 + 1
        at = _positions(hashes[left], len(levels), size)
        taken = np.bincount(at, minlength=size) == 1
        levels.append(taken)
        mine = taken[at]
        order.append(left[mine][np.argsort(at[mine])])
        left = left[~mine]
    return levels, np.concatenate([*order, over]).astype(np.int64), over


@dataclass
class TermIndex:
    """The perfect hashes of some shards of one language's terms, looked up for many words at once."""

    shards: int  # of the whole language
    first_slots: np.ndarray  # per shard held here; -1 for the others
    ranks: np.ndarray  # slot (from the first held one) per place, -1 for free places
    starts: np.ndarray  # per shard and level: first place
    sizes: np.ndarray  # per shard and level: places, 0 where there are none
    letters: np.ndarray  # the stored terms, one after the other
    ends: np.ndarray
    over: dict[bytes, int]
    bases: np.ndarray  # global number of each held slot

    @classmethod
    def load(cls, rows: list) -> TermIndex:
        """From stored shards (see `term_shards`) of one language."""
        shards = rows[0]["shards"]
        levels = [[np.unpackbits(np.frombuffer(b, np.uint8))[:n] for b, n in zip(r["taken"], r["places"], strict=True)] for r in rows]
        deepest = max(map(len, levels), default=0)
        starts, sizes = np.zeros((shards, deepest), np.int64), np.zeros((shards, deepest), np.int64)
        first_slots, places, at, slot, parts, over, bases = np.full(shards, -1), [], 0, 0, [], {}, []
        for row, found in zip(rows, levels, strict=True):
            first_slots[row["shard"]] = slot
            taken = np.concatenate(found) if found else np.zeros(0, np.uint8)
            ranks = np.cumsum(taken, dtype=np.int64) - 1 + slot
            places.append(np.where(taken == 1, ranks, -1).astype(np.int32))
            for level, bits in enumerate(found):
                starts[row["shard"], level], sizes[row["shard"], level] = at, len(bits)
                at += len(bits)
            terms = bytes(row["terms"]).split(b" ")
            over |= {term: slot + i for i, term in enumerate(terms) if i >= len(terms) - row["over"]}
            parts.append(terms)
            bases.append(row["base"] + np.arange(len(terms), dtype=np.int64))
            slot += len(terms)
        stored = list(chain.from_iterable(parts))
        ends = np.cumsum(np.fromiter(map(len, stored), np.int64, len(stored)))
        return cls(shards, first_slots, np.concatenate(places), starts, sizes, np.frombuffer(b"".join(stored), np.uint8), ends, over, np.concatenate(bases))

    def slots(self, words: list[bytes]) -> np.ndarray:
        """The slot of each word, -1 for words that are not stored here."""
        n = len(words)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed=42) for w in words), np.uint64, n)
        shard = hashes.view(np.int64) % self.shards
        out, going = np.full(n, -1, np.int64), np.flatnonzero(self.first_slots[shard] >= 0)
        for level in range(self.sizes.shape[1]):
            size = self.sizes[shard[going], level]
            going, size = going[size > 0], size[size > 0]
            if not len(going):
                break
            rank = self.ranks[self.starts[shard[going], level] + _positions(hashes[going], level, size)]
            out[going[rank >= 0]] = rank[rank >= 0]
            going = going[rank < 0]
        # the hash sends unknown words somewhere too: compare with what is stored
        lengths = np.fromiter(map(len, words), np.int64, n)
        found = np.flatnonzero(out >= 0)
        starts = np.append(0, self.ends)[out[found]]
        same = self.ends[out[found]] - starts == lengths[found]
        out[found[~same]] = -1
        found, starts = found[same], starts[same]
        if len(found):
            text = np.frombuffer(b"".join([words[i] for i in found.tolist()]), np.uint8)
            first = np.cumsum(lengths[found]) - lengths[found]
            inside = np.arange(len(text)) - np.repeat(first, lengths[found])
            equal = self.letters[np.repeat(starts, lengths[found]) + inside] == text
            out[found[~np.logical_and.reduceat(equal, first)]] = -1
        if self.over:
            for i, word in enumerate(words):
                if word in self.over:
                    out[i] = self.over[word]
        return out


def _by_group(batch: pd.DataFrame, *columns: str) -> Iterator[tuple[tuple, Iterator[list[bytes]]]]:
    for group, rows in batch.groupby(list(columns), sort=False):
        yield group, map(text_terms, rows["text"])


def document_frequencies(texts: DataFrame) -> DataFrame:
    """(lang, term, documents): in how many texts of its language each term occurs, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = defaultdict(Counter)

        def hand_on() -> Iterator[pd.DataFrame]:
            for lang, counts in held.items():
                yield pd.DataFrame({"lang": lang, "term": list(counts.keys()), "documents": list(counts.values())})
            held.clear()

        for batch in batches:
            for (lang,), found in _by_group(batch, "lang"):
                for terms in found:
                    held[lang].update(set(terms))
                    if sum(map(len, held.values())) > HELD_WORDS:
                        yield from hand_on()
        yield from hand_on()

    counted = texts.select("lang", "text").mapInPandas(count, "lang string, term binary, documents long")
    return counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))


def term_shards(kept: DataFrame) -> DataFrame:
    """One row per shard of a language's kept terms: its perfect hash and its terms in slot order."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / F.lit(SHARD_TERMS)).cast("int").alias("shards"))
    placed = kept.join(sizes, "lang").withColumn("h", F.xxhash64("term"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("term")
        levels, order, over = build_levels(rows["h"].to_numpy(np.int64).view(np.uint64))
        terms = rows["term"].to_numpy()[order]
        head = rows.iloc[0]
        return pd.DataFrame([{
            "lang": head["lang"], "shards": head["shards"], "shard": head["shard"], "size": len(terms), "over": len(over),
            "taken": [np.packbits(bits).tobytes() for bits in levels], "places": [len(bits) for bits in levels], "terms": b" ".join(terms),
        }])

    shard = F.pmod("h", F.col("shards")).cast("int")
    schema = "lang string, shards int, shard int, size long, over long, taken array<binary>, places array<long>, terms binary"
    return placed.withColumn("shard", shard).groupBy("lang", "shard").applyInPandas(build, schema)


def _passes(shards: DataFrame) -> list[DataFrame]:
    """The shards with the global number of their first slot, in groups of at most PASS_TERMS terms (or one shard)."""
    sizes = shards.select("lang", "shard", "size").orderBy("lang", "shard").collect()
    base, number, held, places = 0, 0, 0, []
    for row in sizes:  # a number per 65,536 terms
        if held and held + row["size"] > PASS_TERMS:
            number, held = number + 1, 0
        places.append((row["lang"], row["shard"], base, number))
        base, held = base + row["size"], held + row["size"]
    if not places:
        return []
    numbered = shards.join(shards.sparkSession.createDataFrame(places, "lang string, shard int, base long, pass int"), ["lang", "shard"])
    return [numbered.filter(F.col("pass") == n) for n in range(number + 1)]


def _count_in_slots(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """(lang, source, slot, n): occurrences of the terms of `shards`, summed per task."""
    rows: dict[str, list] = defaultdict(list)
    for row in shards.collect():  # at most PASS_TERMS terms
        rows[row["lang"]].append(row.asDict())
    held = texts.sparkSession.sparkContext.broadcast(dict(rows))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = {lang: TermIndex.load(found) for lang, found in held.value.items()}
        dense: dict[tuple, np.ndarray] = {}

        def hand_on() -> Iterator[pd.DataFrame]:
            for (lang, source), counts in dense.items():
                slots = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "source": source, "slot": index[lang].bases[slots], "n": counts[slots]})
            dense.clear()

        for batch in batches:
            for (lang, source), found in _by_group(batch, "lang", "source"):
                if lang not in index:
                    continue
                words = Counter(chain.from_iterable(found))
                slots = index[lang].slots(list(words))
                if (lang, source) not in dense:
                    if sum(map(len, dense.values())) + len(index[lang].bases) > HELD_SLOTS:
                        yield from hand_on()
                    dense[lang, source] = np.zeros(len(index[lang].bases), np.int64)
                known = slots >= 0
                dense[lang, source][slots[known]] += np.fromiter(words.values(), np.int64, len(words))[known]
        yield from hand_on()

    return texts.mapInPandas(count, "lang string, source string, slot long, n long")


def share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / total), exactly."""
    wide = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", wide, total.cast("decimal(19,0)"))


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """`share` for arrays, dividing in two steps so that nothing overflows below 9e13 occurrences."""
    high, rest = np.divmod((counts + SMOOTHING) * 10_000, totals)
    return 1 + high * 100_000 + rest * 100_000 // totals


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences of the shares of every two sources of a language.

    Works on blocks of terms.  `groups` has a row per source, and the result
    one per pair of them, so the list of sources is small next to the result.
    """
    by_lang: dict[str, list] = defaultdict(list)
    for row in groups.select("lang", "source", "total").orderBy("lang", "source").collect():
        by_lang[row["lang"]].append((row["source"], row["total"]))
    most = max(map(len, by_lang.values()), default=1)
    held = groups.sparkSession.sparkContext.broadcast({lang: (np.array([s for s, _ in rows], object), np.array([t for _, t in rows], np.int64)) for lang, rows in by_lang.items()})
    width = max(1, BLOCK_CELLS // most)
    # a block without terms makes sure that every pair has a value
    empty = groups.select("lang", "source", F.lit(-1).cast("long").alias("slot"), F.lit(0).cast("long").alias("n"))
    stripes = F.explode(F.sequence(F.lit(0), F.lit((most - 1) // STRIPE_SOURCES)))
    cells = counts.select("lang", "source", "slot", "n").unionByName(empty).select("*", F.floor(F.col("slot") / width).alias("block"), stripes.alias("stripe"))

    def distances(rows: pd.DataFrame) -> pd.DataFrame:
        sources, totals = held.value[rows["lang"].iloc[0]]
        first = int(rows["stripe"].iloc[0]) * STRIPE_SOURCES
        mine = np.arange(first, min(first + STRIPE_SOURCES, len(sources)))
        number = {s: i for i, s in enumerate(sources)}
        if rows["block"].iloc[0] < 0:
            values = np.zeros((len(mine), len(sources)), np.int64)
        else:
            slots, column = np.unique(rows["slot"].to_numpy(), return_inverse=True)
            dense = np.zeros((len(sources), len(slots)), np.int64)
            dense[rows["source"].map(number).to_numpy(np.int64), column] = rows["n"].to_numpy()
            dense = _shares(dense, totals[:, None])
            values = np.array([np.abs(dense - dense[i]).sum(axis=1) for i in mine], np.int64).reshape(len(mine), len(sources))
        a, b = np.repeat(mine, len(sources)), np.tile(np.arange(len(sources)), len(mine))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[a], "item": sources[b], "value": values.ravel()})[a != b]

    parts = cells.groupBy("lang", "block", "stripe").applyInPandas(distances, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language stands out.

    Part `pair` lists every other source of the language with the summed
    difference of all term shares, the farthest first.  Part `term` lists the
    terms that the source uses more than the language as a whole, up to
    `top_terms`, the most overused first.  Ties go to the smaller item.

    A missing text, language or source counts as empty; repeated rows count
    each time.  A source without kept terms still has its pairs, a language
    without kept terms gives pairs of value 0, and no documents give no rows.
    Other columns play no part.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])
    kept = saved(document_frequencies(texts).filter(F.col("documents") >= min_documents).select("lang", "term"), "kept-terms")
    shards = saved(term_shards(kept), "term-shards")
    passes = _passes(shards)
    none = docs.sparkSession.createDataFrame([], "lang string, source string, slot long, n long")
    found = reduce(DataFrame.unionByName, [_count_in_slots(texts, p) for p in passes], none)
    counts = saved(found.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), "term-counts")

    vocabulary = shards.groupBy("lang").agg(F.sum("size").alias("terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    sized = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    number = F.coalesce("used", F.lit(0)) + SMOOTHING * F.coalesce("terms", F.lit(0))
    groups = saved(sized.select("lang", "source", number.alias("total"), F.coalesce("used", F.lit(0)).alias("used"), "terms"), "group-sizes")

    whole = groups.groupBy("lang").agg((F.sum("used") + SMOOTHING * F.max("terms")).alias("lang_total"))
    terms = counts.groupBy("slot").agg(F.sum("n").alias("lang_n"))
    over = counts.join(terms, "slot").join(groups.select("lang", "source", "total"), ["lang", "source"]).join(whole, "lang")
    over = over.withColumn("value", share(F.col("n"), F.col("total")) - share(F.col("lang_n"), F.col("lang_total"))).filter("value > 0")
    near_top = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc()))  # ties stay until terms are known
    over = over.withColumn("place", near_top).filter(F.col("place") <= top_terms)
    spelled = [p.select("base", F.posexplode(F.split(F.col("terms").cast("string"), " ")).alias("at", "item")) for p in passes]
    if spelled:
        names = reduce(DataFrame.unionByName, spelled).select((F.col("base") + F.col("at")).alias("slot"), "item")
        over = over.join(names, "slot")
    else:
        over = over.withColumn("item", F.lit(""))
    top = _ranked(over, "term").filter(F.col("rank") <= top_terms)
    return _ranked(source_distances(counts, groups), "pair").unionByName(top)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each source of the `documents` table differs from the others of its language."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
