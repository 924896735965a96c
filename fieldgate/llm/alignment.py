"""Aligning the tokens that two tokenizers make of the same texts.

Every token covers some bytes of the text, so each tokenizer gives a sparse
matrix of tokens by bytes, kept here as compressed rows (CSR).  The product of
one with the transposed other holds, for every two tokens, how many bytes they
share: the links.  Where tokens of both end at one byte, both texts can be cut;
the tokens between two cuts form a group, and the products of the group
matrices count the pairs inside groups.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm.frames import fresh_name, saved
from fieldgate.sources.tables import read_table

#: how the byte-level vocabulary splits text into words before merging bytes
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: linked id pairs that are broadcast at once; more of them take more passes over the stored links
PASS_PAIRS = 4_000_000
_HELD_PIECES, _UNIT_CHARS, _HELD_KEYS = 150_000, 2_000_000, 4_000_000
# both tokenizers start a token at a lone space between two visible characters
_CUT = re.compile(r" (?<=\S )(?=\S)")


@dataclass(frozen=True)
class Rows:
    """A sparse matrix by compressed rows; all values are 1."""

    ends: np.ndarray  # where each row ends in `columns`
    columns: np.ndarray

    @classmethod
    def spans(cls, lengths: np.ndarray) -> Rows:
        """Row i covers the next lengths[i] columns."""
        return cls(np.cumsum(lengths), np.arange(int(lengths.sum())))

    def transposed(self, width: int) -> Rows:
        sizes = np.diff(self.ends, prepend=0)
        order = np.argsort(self.columns, kind="stable")
        return Rows(np.cumsum(np.bincount(self.columns, minlength=width)), np.repeat(np.arange(len(sizes)), sizes)[order])

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product as (row, column, value), row by row.

        Each row is the sum of the rows of `other` that its columns name, and
        equal columns of one row are added up.
        """
        sizes = np.diff(other.ends, prepend=0)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0)), sizes)
        first = np.repeat(np.append(0, other.ends)[self.columns] - (np.cumsum(sizes) - sizes), sizes)
        columns = other.columns[first + np.arange(len(rows))]
        width = int(columns.max(initial=0)) + 1
        cells = rows * width + columns
        if (np.diff(cells) < 0).any():
            cells.sort()
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        return cells[starts] // width, cells[starts] % width, np.diff(starts, append=len(cells))


@dataclass(frozen=True)
class Alignment:
    """What two token sequences over the same bytes have to do with each other."""

    n_a: int
    n_b: int
    n_groups: int
    n_group_pairs: int
    links: bytes  # one number per link: a's id * vocabulary size of b + b's id
    groups: str  # `a1,a2|b1;a3|b2,b3`


class TokenPair:
    """Two tokenizers and the alignments of the pieces of text they met, within a bound."""

    def __init__(self, ranks: bytes, pieces: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("byte pairs", pat_str=WORD_PATTERN, mergeable_ranks=table, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.a_bytes[rank] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece reaches over a word's start, so texts cannot be cut there")
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_sizes = np.fromiter(map(len, self.a_bytes), np.int64)
        self.b_sizes = np.fromiter(map(len, self.b_bytes), np.int64)
        self.known: dict[str, Alignment | None] = {}

    def align_pieces(self, pieces: list[str]) -> list[Alignment | None]:
        """The alignment of each piece with the space before it; None where the tokens do not spell it."""
        a, b = [self.a.encode_ordinary(" " + p) for p in pieces], self.b.encode(pieces, num_threads=1)
        good = [i for i, p in enumerate(pieces) if (spelled := b"".join([self.b_bytes[t] for t in b[i]])) == b" " + p.encode() == b"".join([self.a_bytes[t] for t in a[i]]) and spelled]
        out: list[Alignment | None] = [None] * len(pieces)
        if not good:
            return out
        a, b = [a[i] for i in good], [b[i] for i in good]
        a_ids, b_ids = (np.fromiter((t for ids in x for t in ids), np.int64) for x in (a, b))
        a_rows, b_rows = Rows.spans(self.a_sizes[a_ids]), Rows.spans(self.b_sizes[b_ids])
        row, column, _ = a_rows.times(b_rows.transposed(len(b_rows.columns)))
        links = (a_ids[row] * len(self.b_sizes) + b_ids[column]).astype("<u4").tobytes()
        cuts = np.intersect1d(a_rows.ends, b_rows.ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_rows.ends), np.searchsorted(cuts, b_rows.ends)
        # summed over a group, the product of the group matrices is the product of its token counts
        in_group = np.append(0, np.cumsum(np.bincount(a_group) * np.bincount(b_group)))
        a_ends, b_ends = np.cumsum([len(x) for x in a]), np.cumsum([len(x) for x in b])
        link_ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(a_ids))))[a_ends].tolist()
        group_ends = (a_group[a_ends - 1] + 1).tolist()
        a_cuts = np.searchsorted(a_group, np.arange(len(cuts) + 1)).tolist()
        b_cuts = np.searchsorted(b_group, np.arange(len(cuts) + 1)).tolist()
        a_names, b_names = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        spelled = [",".join(a_names[a_cuts[g] : a_cuts[g + 1]]) + "|" + ",".join(b_names[b_cuts[g] : b_cuts[g + 1]]) for g in range(len(cuts))]
        link, group = 0, 0
        for i, x, y, link_end, group_end in zip(good, a, b, link_ends, group_ends, strict=True):
            pairs = int(in_group[group_end] - in_group[group])
            out[i] = Alignment(len(x), len(y), group_end - group, pairs, links[4 * link : 4 * link_end], ";".join(spelled[group:group_end]))
            link, group = link_end, group_end
        return out

    def align_texts(self, texts: list[str]) -> Iterator[list[Alignment] | None]:
        """The alignments of each text's pieces in order; None where a text has no common tokens."""
        cut = [_CUT.split(t) if t else [] for t in texts]
        new = list({p for pieces in cut for p in pieces if p not in self.known})
        found = dict(zip(new, self.align_pieces(new), strict=True)) if new else {}
        for piece in new[: max(0, _HELD_PIECES - len(self.known))]:  # common pieces come early
            if len(piece) < 100:
                self.known[piece] = found[piece]
        for pieces in cut:
            parts = [self.known[p] if p in self.known else found[p] for p in pieces]
            yield parts if parts and all(parts) else None


def read_tokenizers(folder: str | None = None, ranks: str = "byte_bpe_50k.tiktoken", pieces: str = "piece_bpe_32k.model") -> tuple[bytes, bytes]:
    """A byte-level vocabulary (as ranks) and a piece model, from `folder` or else the folder TOKENIZER_DIR names."""
    root = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(root, ranks), "rb") as a, open(os.path.join(root, pieces), "rb") as b:
        return a.read(), b.read()


def token_links(docs: DataFrame, tokenizers: tuple[bytes, bytes], text_col: str = "text") -> DataFrame:
    """Add to every row a struct of its whole text's alignment.

    It holds the token, group and link counts, the groups as text, and the
    distinct linked id pairs (`pairs`, as sorted unsigned 32-bit numbers) with
    how often each occurs (`times`).  Texts that are missing, empty or not
    spelled by both tokenizers have no tokens.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizers)  # the files, about 1 MB

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_group_pairs long, n_links long, groups string, pairs binary, times binary")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = TokenPair(*held.value)

        def rows(texts: list[str]) -> Iterator[tuple]:
            for parts in both.align_texts(texts):
                if parts is None:
                    yield 0, 0, 0, 0, 0, "", b"", b""
                    continue
                links = np.frombuffer(b"".join([p.links for p in parts]), "<u4")
                pairs, times = np.unique(links, return_counts=True)
                counts = (sum([getattr(p, c) for p in parts]) for c in ("n_a", "n_b", "n_groups", "n_group_pairs"))
                yield *counts, len(links), ";".join([p.groups for p in parts]), pairs.tobytes(), times.astype("<u4").tobytes()

        for texts in batches:
            found, unit, size = [], [], 0
            for text in texts:
                unit.append(text or "")
                size += len(unit[-1])
                if size > _UNIT_CHARS:
                    found += rows(unit)
                    unit, size = [], 0
            found += rows(unit)
            yield pd.DataFrame(found, columns=["n_a", "n_b", "n_groups", "n_group_pairs", "n_links", "groups", "pairs", "times"])

    return docs.withColumn(fresh_name(docs, "aligned") if "aligned" in docs.columns else "aligned", align(F.col(text_col)))


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n): how many rows hold each linked id pair, over all rows of `pairs`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for pairs in batch["pairs"]:
                held.append(np.frombuffer(pairs, "<u4"))
                size += len(held[-1])
                if size > _HELD_KEYS:
                    found, n = np.unique(np.concatenate(held), return_counts=True)
                    yield pd.DataFrame({"pair": found.astype(np.int64), "n": n})
                    held, size = [], 0
        if held:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            yield pd.DataFrame({"pair": found.astype(np.int64), "n": n})

    return links.select("pairs").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def link_support(links: DataFrame, b_size: int) -> DataFrame:
    """(row, n_best, count_sum) for every row of `row`, `pairs` and `times`.

    A link counts as many documents as hold its id pair; it is a best one when
    no other pair of its first id is held by more.  The pairs are looked up in
    sorted ranges of at most PASS_PAIRS.
    """
    counts = saved(pair_counts(links).withColumn("a", F.floor(F.col("pair") / b_size)), "pair-counts")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    ranked = saved(counts.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-ranks")
    total = ranked.count()
    parts = max(1, -(-total // PASS_PAIRS))
    passes = []
    for part in range(parts):
        # pairs are dealt by their remainder, which halves a range of any size evenly
        table = ranked.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toPandas().sort_values("pair")
        held = links.sparkSession.sparkContext.broadcast((table["pair"].to_numpy(np.uint32), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool)))

        def look_up(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            known, n, best = held.value
            for batch in batches:
                sizes = batch["pairs"].map(len).to_numpy() // 4
                pairs, times = (np.frombuffer(b"".join(batch[c]), "<u4") for c in ("pairs", "times"))
                owner = np.repeat(np.arange(len(batch)), sizes)
                at = np.searchsorted(known, pairs)
                hit = np.append(known, 0)[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                owner, at, times = owner[hit], at[hit], times[hit].astype(np.int64)
                sums = np.zeros((2, len(batch)), np.int64)
                np.add.at(sums[0], owner, times * best[at])
                np.add.at(sums[1], owner, times * n[at])
                yield pd.DataFrame({"row": batch["row"], "n_best": sums[0], "count_sum": sums[1]})

        passes.append(links.select("row", "pairs", "times").mapInPandas(look_up, "row long, n_best long, count_sum long"))
    return reduce(DataFrame.unionByName, passes).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(docs: DataFrame, tokenizers: tuple[bytes, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers' tokens line up in every document, one row per input row.

    Columns: the id, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`,
    `count_sum`, `groups_sha256` and `n_group_pairs`.  Repeated rows are documents
    of their own; a document without common tokens (missing or empty text, or
    one that a tokenizer cannot spell) has zeros and an empty digest; an empty
    table gives no rows.  Other columns play no part.
    """
    found = token_links(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), tokenizers).select("id", "aligned.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    links = saved(found.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups"), "token-links")
    b_size = sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1]).vocab_size()
    support = link_support(links, b_size)
    return links.join(support, "row").select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_pairs")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token alignment of every document between a byte-level and a piece vocabulary."""
    return align_documents(read_table(spark, sf_dir, "documents"), read_tokenizers())
