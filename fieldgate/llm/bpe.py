"""Exact byte-pair encoding and decoding of whole texts, by dynamic programming over prefixes.

For every prefix of a word the last token of its encoding is unique: it is the
one vocabulary token that ends there and fits the last token of what is left
before it.  A suffix automaton reads the word once and names, at every byte, the
tokens that end there, longest first.  Two neighbouring tokens fit when no merge
across their seam would have come before the merges that built them.  So one
pass stores a last token per prefix, and following the tokens back from the end
gives the encoding, without replaying merges.  Many words are worked on together.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.sources.tables import read_table

#: how the byte-level vocabulary splits text into words before encoding
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NONE = np.int64(1) << 40
#: pieces and words remembered by one task, and the longest of them
_MEMO_SIZE, _MEMO_LENGTH = 150_000, 64
_CUT = re.compile(r" (?<=\S )(?=\S)")
_LONG_WORD = 256
#: bytes of the words worked on together, each counted as long as the longest
_CHUNK = 500_000


class IntMap:
    """A fixed map of non-negative integers, looked up for whole arrays (open addressing)."""

    def __init__(self, items: dict[int, int], missing: int):
        self.bits = max(4, (4 * len(items)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, missing, np.int64)
        self.missing = missing
        keys = np.fromiter(items.keys(), np.int64, len(items))
        values = np.fromiter(items.values(), np.int64, len(items))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            _, first = np.unique(slots, return_index=True)
            take = np.zeros(len(keys), bool)
            take[first] = True
            take &= free
            self.keys[slots[take]], self.values[slots[take]] = keys[take], values[take]
            keys, values, slots = keys[~take], values[~take], (slots[~take] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.int64(0x1E3779B97F4A7C15)) >> np.int64(63 - self.bits)) & np.int64((1 << self.bits) - 1)

    def items(self) -> dict[int, int]:
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.values[used].tolist(), strict=True))

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found, out = self.keys[slots], self.values[slots]
        going = np.flatnonzero((found != keys) & (found >= 0))
        out[found < 0] = self.missing
        while len(going):
            slots[going] = (slots[going] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[going]]
            hit = held == keys[going]
            out[going[hit]] = self.values[slots[going[hit]]]
            out[going[held < 0]] = self.missing
            going = going[~hit & (held >= 0)]
        return out


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _automaton(tokens: list[bytes]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Transitions (node, byte) -> node over the tokens' beginnings, where to go on when there is none,
    the longest token that ends at each node, and the next shorter one that ends every token."""
    steps: dict[int, int] = {}
    ends, depths = [-1], [0]
    for rank, token in enumerate(tokens):
        node = 0
        for depth, byte in enumerate(token, 1):
            key = node << 8 | byte
            if key not in steps:
                steps[key] = len(ends)
                ends.append(-1)
                depths.append(depth)
            node = steps[key]
        ends[node] = rank
    back, shorter = [0] * len(ends), [-1] * len(tokens)
    for key, node in sorted(steps.items(), key=lambda step: depths[step[1]]):
        above, byte = key >> 8, key & 255
        if above:  # the longest other beginning that the text so far ends with
            at = back[above]
            while at and at << 8 | byte not in steps:
                at = back[at]
            back[node] = steps.get(at << 8 | byte, 0)
        if ends[node] >= 0:
            shorter[ends[node]] = ends[back[node]]
        else:
            ends[node] = ends[back[node]]
    return steps, back, ends, shorter


class BpeVocabulary:
    """Tokens in merge order with what the prefix pass needs: matches, merge ranks and splits.

    Inside this class a token is its rank: bytes come first, then merged
    tokens in merge order.  `ids` gives the vocabulary's own numbers.  All
    tables are arrays, about 20 MB, and are built once.
    """

    def __init__(self, spec: dict):
        model, letters = spec["model"], _byte_letters()
        if model["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        ranks = {letter: b for letter, b in letters.items()}
        left, right = list(range(256)), list(range(256))
        merged: dict[int, int] = {}
        names = [name for name, _ in sorted(letters.items(), key=lambda item: item[1])]
        for merge in model["merges"]:
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            ranks[a + b] = len(names)
            merged[ranks[a] << 20 | ranks[b]] = len(names)
            left.append(ranks[a])
            right.append(ranks[b])
            names.append(a + b)
        self.ids = np.array([model["vocab"][n] for n in names], np.uint32)
        tokens = [bytes(letters[c] for c in n) for n in names]
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.letters = b"".join(tokens)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.merged, self.lefts, self.rights = IntMap(merged, int(_NONE)), np.array(left, np.int64), np.array(right, np.int64)
        steps, back, longest, shorter = _automaton(tokens)
        self.steps, self.back = IntMap(steps, -1), np.array(back, np.int64)
        self.longest, self.shorter = np.array(longest, np.int64), np.array(shorter, np.int64)

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name not in ("plain", "text_of")}

    @cached_property
    def plain(self) -> tuple:
        """The tables as plain Python values, for one long word at a time."""
        arrays = (self.back, self.longest, self.shorter, self.sizes, self.lefts, self.rights)
        return self.steps.items(), self.merged.items(), *(a.tolist() for a in arrays)

    @cached_property
    def text_of(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        ends = np.cumsum(self.sizes).tolist()
        spelled = {int(i): self.letters[end - size : end] for i, end, size in zip(self.ids, ends, self.sizes.tolist(), strict=True)}
        return spelled | {i: s.encode() for s, i in self.special.items()}

    def advance(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The automaton's nodes after one more byte each."""
        after = self.steps.get(nodes << 8 | letters)
        going = np.flatnonzero(after < 0)
        while len(going):  # every byte is a token, so the first node has all transitions
            nodes = self.back[nodes] if len(going) == len(nodes) else self.back[nodes[going]]
            letters = letters if len(going) == len(letters) else letters[going]
            found = self.steps.get(nodes << 8 | letters)
            after[going] = found
            left = found < 0
            going, nodes, letters = going[left], nodes[left], letters[left]
        return after

    def fit(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring tokens stands in an encoding as it is.

        Undoes the merges next to the seam, latest first; a pair fails when
        the two parts that meet there merge before the merge just undone.
        Of equal merges the left one comes first.
        """
        fits = np.ones(len(first), bool)
        rows, a, b = np.arange(len(first)), first, second
        before = np.full(len(first), _NONE)
        while len(rows):
            bad = self.merged.get(a << 20 | b) < before
            fits[rows[bad]] = False
            undo_left = a > b
            done = bad | ((a < 256) & (b < 256))
            rows, a, b, undo_left = rows[~done], a[~done], b[~done], undo_left[~done]
            before = np.where(undo_left, a, b + 1)
            a, b = np.where(undo_left, self.rights[a], a), np.where(undo_left, b, self.lefts[b])
        return fits

    def encode_long(self, word: bytes) -> bytes:
        """The ids of one word of any length, in memory proportional to it."""
        steps, merged, back, longest, shorter, sizes, left, right = self.plain

        def fits(a: int, b: int) -> bool:  # `fit` for one pair
            before = int(_NONE)
            while True:
                if merged.get(a << 20 | b, before) < before:
                    return False
                if a < 256 and b < 256:
                    return True
                if a > b:
                    before, a = a, right[a]
                else:
                    before, b = b + 1, left[b]

        last = np.zeros(len(word), np.int32)
        node = 0
        for end, byte in enumerate(word):
            while (after := steps.get(node << 8 | byte, -1)) < 0:
                node = back[node]
            node, token = after, longest[after]
            while (at := end - sizes[token]) >= 0 and not fits(int(last[at]), token):
                token = shorter[token]
            last[end] = token
        out, end = [], len(word)
        while end:
            out.append(int(last[end - 1]))
            end -= sizes[out[-1]]
        return self.ids[out[::-1]].astype("<u4").tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        out: list[bytes] = [b""] * len(words)
        while order and len(words[order[0]]) > _LONG_WORD:
            out[order[0]] = self.encode_long(words[order[0]])
            order.pop(0)
        if not order:
            return out
        sizes = np.array([len(words[i]) for i in order], np.int64)
        width = int(sizes[0])
        text = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in order), np.uint8).reshape(len(order), width).T.astype(np.int64)
        last = np.full((width, len(order)), -1, np.int64)
        nodes = np.zeros(len(order), np.int64)
        for end in range(width):
            n = int(np.searchsorted(-sizes, -end, side="left"))  # words longer than `end`
            nodes[:n] = self.advance(nodes[:n], text[end, :n])
            rows, token = np.arange(n), self.longest[nodes[:n]]
            while len(rows):  # the longest match is usually the one
                at = end - self.sizes[token]
                good = at < 0
                good[~good] = self.fit(last[at[~good], rows[~good]], token[~good])
                last[end, rows[good]] = token[good]
                rows, token = rows[~good], self.shorter[token[~good]]
        rows, end, tokens, owners = np.arange(len(order)), sizes.copy(), [], []
        while len(rows):
            token = last[end[rows] - 1, rows]
            tokens.append(token)
            owners.append(rows)
            end[rows] -= self.sizes[token]
            rows = rows[end[rows] > 0]
        owner, rank = np.concatenate(owners[::-1]), np.concatenate(tokens[::-1])
        by_word = np.argsort(owner, kind="stable")
        flat = self.ids[rank[by_word]].astype("<u4").tobytes()
        stops = 4 * np.cumsum(np.bincount(owner, minlength=len(order)))
        start = 0
        for i, stop in zip(order, stops.tolist(), strict=True):
            out[i] = flat[start:stop]
            start = stop
        return out


class BpeCodec:
    """Encodes and decodes whole texts; remembers the first short pieces it met, within a bound."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORD_PATTERN)
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}  # each with a space before it
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def encode_all(self, texts: Iterable[str | None], unit: int = 2_000_000) -> Iterator[bytes]:
        """`encode_texts` over many texts, about `unit` characters at a time (None: no ids)."""
        for some in _units(texts, unit):
            yield from self.encode_texts(some)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers.

        A lone space between two visible characters always starts a word, so
        texts are cut there and each distinct piece is encoded once.  The
        first piece of a text, or after a special token, has no space before it.
        """
        parts = [self.special.split(text) if self.special is not None else [text] for text in texts]
        cut = [[_CUT.split(part) for part in found[::2]] for found in parts]
        firsts = [[pieces.pop(0) for pieces in found] for found in cut]
        alone = list({p for found in firsts for p in found})
        first = dict(zip(alone, self._encode(alone), strict=True))
        known = self.known_pieces
        new = list({p for found in cut for pieces in found for p in pieces if p not in known})
        known.update(zip(new, self._encode([" " + p for p in new]), strict=True))
        out = []
        for found, starts, plain in zip(parts, firsts, cut, strict=True):
            ids = []
            for i, (start, pieces) in enumerate(zip(starts, plain, strict=True)):
                ids.append(first[start])
                ids += map(known.__getitem__, pieces)
                if 2 * i + 1 < len(found):
                    ids.append(np.array([self.vocabulary.special[found[2 * i + 1]]], "<u4").tobytes())
            out.append(b"".join(ids))
        _forget(known, new)
        return out

    def _encode(self, pieces: list[str]) -> list[bytes]:
        split = [self.words.findall(p) for p in pieces]
        known = self.known_words
        new = sorted({w for words in split for w in words if w not in known}, key=len, reverse=True)
        at = 0
        while at < len(new):
            chunk = new[at : at + max(1, _CHUNK // min(len(new[at]), _LONG_WORD))]
            known.update(zip(chunk, self.vocabulary.encode_words([w.encode("utf-8", "replace") for w in chunk]), strict=True))
            at += len(chunk)
        get = known.__getitem__
        out = [get(words[0]) if len(words) == 1 else b"".join(map(get, words)) for words in split]
        _forget(known, new)
        return out

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _units(texts: Iterable[str | None], size: int) -> Iterator[list[str]]:
    """The texts in lists of about `size` characters (None: an empty text); one empty list if there are none."""
    held: list[str] = []
    total, given = 0, False
    for text in texts:
        held.append(text or "")
        total += len(held[-1])
        if total >= size:
            yield held
            held, total, given = [], 0, True
    if held or not given:
        yield held


def _forget(memo: dict[str, bytes], new: list[str]) -> None:
    """Drop new entries that are long or beyond the bound: what came first stays, common pieces come early."""
    room = _MEMO_SIZE - len(memo) + len(new)
    for key in new:
        if room > 0 and len(key) <= _MEMO_LENGTH:
            room -= 1
        else:
            del memo[key]


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a vocabulary file, from `folder` or else the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_tokens(docs: DataFrame, vocabulary: str, out_col: str, text_col: str = "text") -> DataFrame:
    """Add a struct of every whole text's token `ids` and of the text they decode to (`decoded`).

    Ids are binary little-endian unsigned 32-bit integers.  A missing text has
    no ids (an empty value) and decodes to an empty one; a table without rows stays so.  Both
    directions run in one function, so each task holds the vocabulary once,
    and lets go of it at its end.  Results go back to Spark a few texts at a
    time, not a whole batch at once.
    """
    held = docs.sparkSession.sparkContext.broadcast(BpeVocabulary(json.loads(vocabulary)))  # the same for every corpus

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BpeCodec(held.value)
        for texts in batches:
            for some in _units(texts, 2_000_000):
                ids = codec.encode_texts(some)
                yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]}, dtype=object)

    return docs.withColumn(out_col, encode(F.col(text_col)))


def with_decoded_text(encoded: DataFrame, vocabulary: str, out_col: str, ids_col: str) -> DataFrame:
    """Add the text that stored ids stand for; missing ids give an empty text."""
    held = encoded.sparkSession.sparkContext.broadcast(BpeVocabulary(json.loads(vocabulary)))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BpeCodec(held.value)
        for ids in batches:
            yield pd.Series([codec.decode(i or b"") for i in ids], dtype=object)

    return encoded.withColumn(out_col, decode(F.col(ids_col)))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_tokens(docs, read_vocabulary(), "tokens").select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
