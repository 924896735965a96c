"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines on hashed
character trigrams.  Related languages differ in few trigrams, so they get
machines of their own, which the differences to far languages do not drown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm.frames import saved, text_pieces
from fieldgate.sources.tables import read_table

BUCKETS = 4096
UNKNOWN = "und"
#: families by language code; a language not listed is a family of its own
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
_PIECE = 1_000_000


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang.split("-")[0].lower() in codes), lang)


def trigram_profiles(texts: list[str | None]) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed trigrams (no letters: all 0).

    Case and everything but letters are ignored; a run of other characters
    counts as one word end.  Whole texts are read, long ones piece by piece.
    """
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for unit in text_pieces([t or "" for t in texts], _PIECE, overlap=2):
        numbers = np.array([i for i, _ in unit])
        lowered = [" " + piece.lower() + " " for _, piece in unit]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(len(unit)), [len(x) for x in lowered])
        kinds, kind = np.unique(codes, return_inverse=True)
        letter = np.array([chr(c).isalpha() for c in kinds])[kind]
        keep = letter | np.append(letter[1:], False)  # of a run of others only the last stays
        keep[np.cumsum([len(x) for x in lowered]) - 1] = True  # and the blank that ends a text
        codes, owner, letter = np.where(letter, codes, 32)[keep].astype(np.uint32), owner[keep], letter[keep]
        if len(codes) < 3:
            continue
        mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20)
        whole = (owner[:-2] == owner[2:]) & letter[1:-1]
        flat = np.bincount(owner[1:-1][whole] * BUCKETS + mixed[whole], minlength=len(unit) * BUCKETS)
        np.add.at(counts, numbers, flat.reshape(len(unit), BUCKETS).astype(np.float32))
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_machine(first: np.ndarray, second: np.ndarray, decay: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights (the last one the bias) of a linear machine with squared hinge loss; positive means `first`."""
    x = np.vstack([first, second])
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.concatenate([np.ones(len(first)), -np.ones(len(second))]).astype(np.float32)
    share = np.where(y > 0, 0.5 / len(first), 0.5 / len(second)).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    speed = np.zeros_like(w)
    for _ in range(steps):  # gradient steps with momentum; rows have length sqrt(2), so the curvature is at most 4
        ahead = w + 0.9 * speed
        miss = np.maximum(0, 1 - y * (x @ ahead))
        speed = 0.9 * speed + 0.25 * (x.T @ (2 * share * miss * y) - decay * ahead)
        w = w + speed
    return w


@dataclass(frozen=True)
class Contest:
    """One-versus-one machines between some classes."""

    classes: tuple[str, ...]
    weights: np.ndarray  # one row per pair of classes, in the order of combinations()

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the winning class of each profile and a confidence from 0 to 1."""
        n = len(self.classes)
        if n == 1:
            return np.zeros(len(profiles), int), np.ones(len(profiles))
        chance = 1 / (1 + np.exp(-4 * (profiles @ self.weights[:, :-1].T + self.weights[:, -1])))
        votes = np.zeros((len(profiles), n))
        for pair, (a, b) in enumerate(combinations(range(n), 2)):
            votes[:, a] += chance[:, pair]
            votes[:, b] += 1 - chance[:, pair]
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(best)), best] / (n - 1)


def fit_contest(profiles: np.ndarray, names: np.ndarray) -> Contest:
    classes = tuple(sorted(set(names.tolist())))
    machines = [fit_machine(profiles[names == a], profiles[names == b]) for a, b in combinations(classes, 2)]
    return Contest(classes, np.array(machines, np.float32).reshape(len(machines), BUCKETS + 1))


@dataclass(frozen=True)
class LanguageModel:
    """The contest between families and, for each family, the one between its languages."""

    families: Contest
    languages: dict[str, Contest]

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence per text; no letters, or no language learnt, give UNKNOWN and 0."""
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        profiles = trigram_profiles(texts)
        family, sure = self.families.decide(profiles)
        lang = np.full(len(texts), UNKNOWN, object)
        for number, name in enumerate(self.families.classes):
            mine = np.flatnonzero(family == number)
            best, within = self.languages[name].decide(profiles[mine])
            lang[mine] = np.array(self.languages[name].classes, object)[best]
            sure[mine] *= within
        empty = ~profiles.any(axis=1)
        lang[empty], sure[empty] = UNKNOWN, 0.0
        return lang, sure


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", order: Column | None = None, per_language: int = 400) -> LanguageModel:
    """Fit both steps on about `per_language` texts of each language, chosen by hash.

    `order` is what the hash is taken of (the text by default).  Rows without
    text or language are ignored, and without any other row no language is
    learnt; the sample's profiles are all that reaches the driver.
    """
    told = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = told.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col) if order is None else order).alias("h"))
    counts = saved(rows.groupBy("lang").count(), "language-counts")  # of known size, so no text is shuffled to meet it
    chance = (F.pmod("h", F.lit(1 << 30)) + 0.5) / float(1 << 30)
    sample = rows.join(counts, "lang").filter(chance * F.col("count") <= per_language).select("lang", "text")

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.iloc[at : at + 250]
                yield pd.DataFrame({"lang": part["lang"], "profile": [p.astype("<f4").tobytes() for p in trigram_profiles(part["text"].tolist())]})

    found = sample.mapInPandas(profile, "lang string, profile binary").toPandas().sort_values(["lang", "profile"])
    if found.empty:
        return LanguageModel(Contest((), np.zeros((0, BUCKETS + 1), np.float32)), {})
    profiles = np.frombuffer(b"".join(found["profile"]), "<f4").reshape(len(found), BUCKETS)
    langs = found["lang"].to_numpy()
    families = np.array([family_of(x) for x in langs])
    return LanguageModel(fit_contest(profiles, families), {f: fit_contest(profiles[families == f], langs[families == f]) for f in set(families.tolist())})


def with_language(docs: DataFrame, model: LanguageModel, out_col: str, text_col: str = "text") -> DataFrame:
    """Add a struct of the predicted `lang` and its `score` (0 to 1), from the whole text alone."""
    held = docs.sparkSession.sparkContext.broadcast(model)  # a few KB per pair of languages

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [held.value.predict(texts.iloc[at : at + 250].tolist()) for at in range(0, len(texts), 250)]
            yield pd.DataFrame({"lang": np.concatenate([p[0] for p in parts]), "score": np.concatenate([p[1] for p in parts])})

    return docs.withColumn(out_col, predict(F.col(text_col)))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_languages(docs.filter(~held_out), order=F.col("doc_id"))
    found = with_language(docs.select("doc_id", "text"), model, "found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
