"""Personal data in text: fixed patterns and a character tagger that adds what they miss.

Email addresses, IP addresses, card numbers and phone numbers are found by
pattern and check digit.  A bidirectional LSTM with CRF transitions, trained
from labelled spans, tags every character of the whole text as well: long
texts are read in overlapping windows whose tags are put together before spans
are formed.  What no pattern's span covers of a tagged span counts if it could
be what its tag says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm.frames import hashed_sample
from fieldgate.llm.tagger import Tagger, char_classes
from fieldgate.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind's number, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_NATIONAL = re.compile(r"\(?[0-9]{2,5}\)?(?:(?:\x20/\x20|[\x20./-])?[0-9]{2,5}){2,4}")
_INTERNATIONAL = re.compile(r"\+[0-9](?:[\x20()./-]{0,3}[0-9])+")
_WIDE_EMAIL = re.compile(r"[^\s@]+@[^\s@.]+(?:\.[^\s@.]+)+")

WINDOW, OVERLAP = 1024, 64
TRAINING_WINDOW = 64


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def is_card(text: str) -> bool:
    digits = _NOT_DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Spans the patterns find, each kind from left to right without overlap, in order of start and kind."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, done))
        at = text.find("@", done)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and is_card(m[0])]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def _could_be(kind: int, text: str) -> bool:
    """Whether a tagged span has the make-up of its kind, in a wider sense than the patterns."""
    if kind == 0:
        return _WIDE_EMAIL.fullmatch(text) is not None
    if kind == 1:
        return is_ip(text)
    if kind == 2:
        return is_card(text)
    if text.startswith("+"):
        return _INTERNATIONAL.fullmatch(text) is not None and 10 <= len(_NOT_DIGITS.sub("", text)) <= 15
    return _NATIONAL.fullmatch(text) is not None and 9 <= len(_NOT_DIGITS.sub("", text)) <= 12 and not text.isdigit() and not is_ip(text)


def tag_texts(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans the tagger finds in whole texts.

    Windows overlap; of the shared characters each window keeps the tags
    farther from its own edge, and spans are read from the joined tags.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.concatenate([char_classes(t) for t in texts]) if offsets[-1] else np.zeros(0, np.uint8)
    step = WINDOW - OVERLAP
    per_text = np.where(sizes > 0, np.maximum(1, -(-(sizes - OVERLAP) // step)), 0)
    owner = np.repeat(np.arange(len(texts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = offsets[owner] + number * step
    ends = np.minimum(starts + WINDOW, offsets[owner + 1])
    keep_from = np.where(number > 0, starts + OVERLAP // 2, starts)
    keep_to = np.where(ends < offsets[owner + 1], ends - OVERLAP // 2, ends)
    tags = np.zeros(len(flat), np.int8)
    order = np.argsort(starts - ends, kind="stable")
    for at in range(0, len(order), 1024):
        some = order[at : at + 1024]
        lengths = ends[some] - starts[some]
        packed = np.cumsum(lengths) - lengths
        chars = flat[np.repeat(starts[some] - packed, lengths) + np.arange(int(lengths.sum()))]
        scores = tagger.emissions(chars, packed, lengths)
        for a, b in tagger.stretches(scores, packed):
            i = int(np.searchsorted(packed, a, side="right")) - 1
            shift = starts[some[i]] - packed[i]
            low, high = max(a + shift, keep_from[some[i]]), min(b + shift, keep_to[some[i]])
            if low < high:
                tags[low:high] = tagger.best_tags(scores[:, a:b].T)[low - shift - a : high - shift - a]
    found: list[list[Span]] = [[] for _ in texts]
    changes = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    cuts = np.union1d(changes, offsets)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if a < len(tags) and tags[a]:
            text = int(np.searchsorted(offsets, a, side="right")) - 1
            found[text].append((a - int(offsets[text]), int(tags[a]) - 1, b - int(offsets[text])))
    return found


def _uncovered(start: int, end: int, base: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a span that none of the spans in order covers."""
    for a, _, b in base:
        if a < end and start < b:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def personal_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text: the patterns' spans, and all spans with the tagger's additions."""
    out = []
    for text, tagged in zip(texts, tag_texts(texts, tagger), strict=True):
        base = pattern_spans(text)
        more = []
        for whole, kind, whole_end in tagged:
            for start, end in _uncovered(whole, whole_end, base):
                while start < end and text[start] in " .,;:-":
                    start += 1
                if kind == 3 and text.startswith("+", start):  # other numbers may follow a phone number
                    while len(_NOT_DIGITS.sub("", text[start:end])) > 15 and " " in text[start:end]:
                        end = text.rindex(" ", start, end)
                while end > start and text[end - 1] in " .,;:-(":
                    end -= 1
                if _could_be(kind, text[start:end]):
                    more.append((start, kind, end))
        out.append((base, sorted(base + more)))
    return out


class _Invented:
    """Made-up personal data and look-alikes, to label training windows with."""

    def __init__(self, seed: int = 23):
        self.rng = np.random.default_rng(seed)

    def digits(self, n: int) -> str:
        return "".join(map(str, self.rng.integers(0, 10, n)))

    def word(self) -> str:
        return "".join(self.rng.choice(list("abcdeghilmnoprstu"), int(self.rng.integers(2, 9))))

    def personal(self, kind: int) -> str:
        r = self.rng
        if kind == 0:
            return self.word() + str(r.choice([".", "_", "", "-"])) + str(r.choice([self.word(), self.digits(2)])) + "@" + self.word() + str(r.choice([".", "2."])) + self.word()[:4] + str(r.choice(["", ".com", ".org"]))
        if kind == 1:
            return ".".join(map(str, r.integers(0, 256, 4)))
        if kind == 2:
            head = self.digits(int(r.choice([14, 15])))
            number = next(head + str(d) for d in range(10) if passes_luhn(head + str(d)))
            gap = str(r.choice(["", "", " ", "-"]))
            return gap.join(number[i : i + 4] for i in range(0, len(number), 4))
        form = str(r.choice(["+1 (###) ###-####", "+## ### #######", "+## ## ########", "(###) ###-####", "###-###-####", "0## ### ## ##", "0### / ######"]))
        return re.sub("#", lambda _: self.digits(1), form)

    def harmless(self) -> str:
        r = self.rng
        form = str(r.choice(["####-##-##", "#.#.#", "##,###.##", "###", "#########", "v#.##", "## - ##", "#.", "id=########", "##:##:##", "(####)", "a#b##c###d"]))
        return re.sub("#", lambda _: self.digits(1), form)


def training_windows(carriers: list[str], windows: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags of windows of running text with labelled spans put in."""
    made = _Invented()
    x, y = np.zeros((windows, TRAINING_WINDOW), np.uint8), np.zeros((windows, TRAINING_WINDOW), np.int64)
    for row in range(windows):
        carrier = carriers[row % len(carriers)] if carriers else " ".join(made.word() for _ in range(14))
        carrier = (carrier + " ") * (1 + 2 * TRAINING_WINDOW // (len(carrier) + 1))
        text, tags = "", []
        while len(text) < 2 * TRAINING_WINDOW:
            start = int(made.rng.integers(0, len(carrier) - 40))
            plain = carrier[start : start + int(made.rng.integers(10, 40))].strip() + " "
            kind = int(made.rng.integers(-3, len(KINDS)))
            told = made.personal(kind) if kind >= 0 else made.harmless() if kind < -1 else ""
            text += plain + told + str(made.rng.choice([" ", ". ", ", ", "\n"]))
            tags += [0] * len(plain) + [kind + 1 if kind >= 0 else 0] * len(told)
            tags += [0] * (len(text) - len(tags))
        cut = int(made.rng.integers(0, len(text) - TRAINING_WINDOW))
        x[row] = char_classes(text[cut : cut + TRAINING_WINDOW])
        y[row] = tags[cut : cut + TRAINING_WINDOW]
    return x, y


def train_tagger(docs: DataFrame, text_col: str = "text", carriers: int = 500) -> Tagger:
    """Train on invented spans set into pieces of at most `carriers` texts of the corpus.

    Texts that hold data found by pattern-like signs are not used as carriers,
    so nothing unlabelled is learnt as harmless.
    """
    plain = docs.select(F.substring(F.col(text_col), 1, 400).alias("piece")).filter(~F.col("piece").rlike("[0-9@+]") & (F.length("piece") > 60))
    pieces = [r[0] for r in hashed_sample(plain, "piece", carriers).collect()]
    tagger = Tagger.untrained(len(KINDS) + 1)
    tagger.train(*training_windows(pieces))
    return tagger


def _in_units(texts: pd.Series, tagger: Tagger, unit: int = 1_000_000) -> Iterator[tuple[str, list[Span], list[Span]]]:
    held: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= unit or i == len(texts) - 1:
            for whole, (base, spans) in zip(held, personal_spans(held, tagger), strict=True):
                yield whole, base, spans
            held, size = [], 0


def with_personal_spans(docs: DataFrame, tagger: Tagger, out_col: str, text_col: str = "text") -> DataFrame:
    """Add a struct of `base` and `spans`, arrays of (kind, start, end) in code points, end exclusive.

    A missing or empty text has none.
    """
    held = docs.sparkSession.sparkContext.broadcast(tagger)  # a few KB
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"base {span}, spans {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:

        def told(spans):
            return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

        for texts in batches:
            found = [(told(base), told(spans)) for _, base, spans in _in_units(texts, held.value)]
            yield pd.DataFrame({"base": [f[0] for f in found], "spans": [f[1] for f in found]})

    return docs.withColumn(out_col, find(F.col(text_col)))


def redact_personal(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets, such as `[EMAIL]`; all else, NULLs included, stays."""
    held = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (redacted(text, spans) for text, _, spans in _in_units(texts, held.value))
            yield pd.Series([None if old is None else new for old, new in zip(texts, found, strict=True)], dtype=object)

    return docs.withColumn(text_col, redact(F.col(text_col)))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with its spans replaced; of overlapping spans the first one's kind is named."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_personal_spans(docs, train_tagger(docs), "found")
    kinds = F.transform("found.base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("found.base")), 256).alias("base_sha256"), _listed(F.col("found.spans")).alias("spans"))
