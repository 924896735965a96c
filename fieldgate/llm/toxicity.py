"""Toxic passages of documents, found as runs of words with a high score.

Each word scores the log-odds of standing in a toxic rather than a clean text,
both shares drawn towards a common Dirichlet prior.  Ordinary words score just
below zero, so a run of words adds up to more only where toxic ones gather.
One pass finds every run that cannot be extended or split to score higher.
How high a run reaches by chance in a clean text of that length follows an
extreme-value law, which says what runs are significant; together they give the
text's probability of being toxic.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm.frames import saved
from fieldgate.sources.tables import read_table

#: strength of the prior, in words
PRIOR = 1000.0
#: a run is significant when a clean text of that length holds one as high with less than this chance
CHANCE = 0.01
#: letters of a word's start, which scores for all words that share it and have no score of their own
START = 4
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Passage:
    """A run of words: code points from `start` to before `end`, and the sum of its word scores."""

    start: int
    end: int
    score: float


def best_runs(hits: list[tuple[int, int, int, float]], other: float) -> list[Passage]:
    """Every maximal run, in order, from the scored words (word number, start, end, score) of a text.

    The words between scored ones count `other` (below zero) each.  Keeps a
    stack of candidate runs with the running total before and after each;
    a new run joins the last one that starts lower, if it ends higher too.
    """
    runs: list[tuple[float, float, int, int]] = []  # total before, total after, start, end
    total, seen = 0.0, 0
    for number, start, end, score in hits:
        total += other * (number - seen)
        before, total, seen = total, total + score, number + 1
        if score <= 0:
            continue
        low, high = before, total
        while True:
            last = next((i for i in range(len(runs) - 1, -1, -1) if runs[i][0] < low), None) if runs and runs[-1][0] >= low else (len(runs) - 1 if runs else None)
            if last is None or runs[last][1] >= high:
                runs.append((low, high, start, end))
                break
            low, start = runs[last][0], runs[last][2]
            del runs[last:]
    return [Passage(start, end, high - low) for low, high, start, end in runs]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the law of chance runs and how significant runs turn into a probability."""

    scores: dict[str, float]  # of the words and word starts (`star-`) that tell toxic and clean texts apart
    other: float  # of every other word
    rate: float  # runs per word of clean text
    base: float
    slope: float

    def runs(self, text: str | None) -> tuple[list[Passage], int]:
        """All maximal runs of a whole text, and its number of words."""
        hits, number, scores = [], -1, self.scores
        for number, word in enumerate(_WORD.finditer(text or "")):
            found = word[0].lower()
            score = scores.get(found)
            if score is None:
                score = scores.get(found[:START] + "-")
            if score is not None:
                hits.append((number, word.start(), word.end(), score))
        return (best_runs(hits, self.other) if hits else []), number + 1

    def chance(self, score: float, words: int) -> float:
        """How likely a clean text of so many words holds a run of this score or a higher one."""
        return float(-np.expm1(-self.rate * words * np.exp(-score)))

    def significant(self, text: str | None) -> tuple[list[tuple[Passage, float]], float]:
        """The significant runs with their chance, and the evidence they sum up to."""
        runs, words = self.runs(text)
        found = [(run, chance) for run in runs if (chance := self.chance(run.score, words)) < CHANCE]
        return found, float(np.log1p(sum(run.score - np.log(self.rate * words) for run, _ in found)))

    def probability(self, evidence: float) -> float:
        return float(0.5 + 0.5 * np.tanh(0.5 * (self.base + self.slope * evidence)))


def word_documents(texts: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many independent texts each word and word start stands, by label.

    Every surrounding of a word (the word before and the one after) belongs to
    one text only, and a text counts where one belongs to it.  So near copies
    of a text, which share their surroundings, count once.
    """

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = _WORD.findall(text.lower())
                found = list(set(zip(words, ["", *words], [*words[1:], ""], strict=False)))
                if found:
                    yield pd.DataFrame(found, columns=["word", "before", "after"]).assign(toxic=toxic, owner=zlib.crc32(text.encode("utf-8", "replace")))

    found = texts.mapInPandas(contexts, "word string, before string, after string, toxic int, owner long")
    start = F.concat(F.left("word", F.lit(START)), F.lit("-"))
    found = found.withColumn("word", F.explode(F.array("word", start)))
    owned = found.groupBy("word", F.xxhash64("before", "after").alias("around")).agg(F.min(F.struct("owner", "toxic")).alias("text"))
    counted = owned.select("word", "text.*").distinct()
    return counted.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))


def _telling(toxic: Column, clean: Column, share: float, words: int) -> Column:
    """Whether a word leans to one label more than chance lets any of `words` words do.

    Compares its share of toxic texts with that of all words, by the
    large-deviation bound of the binomial.
    """
    n = toxic + clean
    parts = (F.when(k > 0, k * F.log(k / n / s)).otherwise(0) for k, s in ((toxic, share), (clean, 1 - share)))
    return sum(parts, F.lit(0)) > float(np.log(words) + 3)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Base and slope (0 or more) of a logistic curve, by Newton steps."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    w, keep = np.zeros(2), np.array([1e-2, 1e-2])
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(0.5 * (x @ w))
        slope = x.T @ (toxic - p) - keep * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep)
        w = w + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 6000) -> ToxicityModel:
    """Learn from at most `sample_rows` labelled documents, chosen by hash of their id.

    Labels are 0 and 1; other ones, NULLs and unknown ids are ignored, and of several labels
    of one id the highest counts.  Without labels of both kinds no word tells,
    and every text gets the share of toxic labels (0.5 without any).
    """
    told = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    known = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = told.join(known.select("id").distinct(), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = saved(known.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled-texts")  # a bounded sample
    words = saved(word_documents(texts), "word-documents")
    common = F.col("toxic") + F.col("clean") >= 5  # rarer words can never tell
    whole = ~F.col("word").endswith("-")
    toxic, clean, n = words.agg(F.coalesce(F.sum(F.when(whole, F.col("toxic"))), F.lit(0)), F.coalesce(F.sum(F.when(whole, F.col("clean"))), F.lit(0)), F.greatest(F.count_if(common), F.lit(1))).first()
    if not toxic or not clean:
        return ToxicityModel({}, -1.0, 1.0, 40.0 if toxic else -40.0 if clean else 0.0, 0.0)
    told = words.filter(common & _telling(F.col("toxic"), F.col("clean"), toxic / (toxic + clean), n)).toPandas()  # the few telling words
    starts = set(told["word"][told["word"].str.endswith("-")])
    alone = ~(told["word"].str[:START] + "-").isin(starts) | told["word"].isin(starts)  # words that no listed start covers
    prior = PRIOR * (told["toxic"] + told["clean"]) / (toxic + clean)
    in_toxic, in_clean = (told["toxic"] + prior) / (toxic + PRIOR), (told["clean"] + prior) / (clean + PRIOR)
    other = min(float(np.log((1 - in_toxic[alone].sum()) / (1 - in_clean[alone].sum()))), -1e-3)
    model = ToxicityModel(dict(zip(told["word"], np.log(in_toxic / in_clean), strict=True)), other, 1.0, 0.0, 0.0)


    def measure(model: ToxicityModel) -> pd.DataFrame:
        """Runs, words and evidence of every text of the sample."""
        held = docs.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("runs long, words long, evidence double")
        def found(batch: pd.Series) -> pd.DataFrame:
            rows = [(*held.value.runs(t), held.value.significant(t)[1]) for t in batch]
            return pd.DataFrame({"runs": [len(r[0]) for r in rows], "words": [r[1] for r in rows], "evidence": [r[2] for r in rows]})

        return texts.select("toxic", found("text").alias("found")).select("toxic", "found.*").toPandas()

    found = measure(model)
    clean_texts = found[found["toxic"] == 0]
    rate = float((clean_texts["runs"].sum() + 0.5) / max(1, clean_texts["words"].sum()))
    found = measure(replace(model, rate=rate))
    base, slope = _fit_curve(found["evidence"].to_numpy(), found["toxic"].to_numpy())
    return replace(model, rate=rate, base=base, slope=slope)


def with_toxicity(docs: DataFrame, model: ToxicityModel, out_col: str, text_col: str = "text") -> DataFrame:
    """Add a struct of the text's `score` (probability of being toxic) and its significant `passages`.

    Passages give code points (end exclusive), the summed score and the chance
    of one as high in a clean text.  Whole texts are read; a missing or empty
    one has no passages and the score of a text without evidence.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)  # the telling words only

    @F.pandas_udf("score double, passages array<struct<start:long,end:long,score:double,chance:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [held.value.significant(t) for t in texts]
            passages = [[{"start": r.start, "end": r.end, "score": r.score, "chance": c} for r, c in runs] for runs, _ in found]
            yield pd.DataFrame({"score": [held.value.probability(e) for _, e in found], "passages": passages})

    return docs.withColumn(out_col, judge(F.col(text_col)))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document and its number of toxic passages; a quarter of them is held out from learning."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    found = with_toxicity(docs, model, "found")
    predicted = (F.col("found.score") >= 0.3).cast("int")
    return found.select("doc_id", held_out.alias("held_out"), "found.score", predicted.alias("predicted"), F.size("found.passages").alias("n_passages"))
