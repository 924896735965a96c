"""Grading documents with an ordinal regression on hashed text features.

Graded ratings (0 = worst) are modelled by one linear score per document and
ordered thresholds between the grades: P(grade <= k) = sigmoid(t_k - score).
The weights are shared by all grades, so few ratings of a rare grade still
place it on the scale.  A document gets its expected grade and the tail
probability of reaching a chosen grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm.frames import fresh_name
from fieldgate.sources.tables import read_table

BUCKETS = 1 << 18
_EDGES = re.compile(r"^\W+|\W+$")
_REPEATED = zlib.crc32(b"3repeated") % BUCKETS
_MEMO_TOKENS = 200_000


class TokenBuckets(dict):
    """Token -> hash buckets of its spelling style, its word and the word's start; forgets when full."""

    def __missing__(self, token: str) -> tuple[int, int, int]:
        if len(self) >= _MEMO_TOKENS:
            self.clear()
        word = _EDGES.sub("", token).lower()
        lead = "A" if token.isupper() and len(word) > 1 else ("9" if word.isdigit() else "a" if word else "-")
        style = lead + " " + " ".join(t[:3] for t in _EDGES.findall(token))
        found = self[token] = (_bucket("0" + style), _bucket("1" + word), _bucket("2" + word[:4]))
        return found


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


def text_features(text: str | None, buckets: TokenBuckets) -> dict[int, float]:
    """Hashed features of a whole text: bucket -> value.

    A word and a word's start count by presence, since one harsh word marks a
    text of any length; spelling styles count by their share of the tokens,
    and so do tokens that repeat the one before.  A missing or blank text has
    no features.
    """
    tokens = (text or "").split()
    counts = Counter(tokens)
    total = max(20, len(tokens))
    features: dict[int, float] = {}
    styles: dict[int, int] = {}
    for token, n in counts.items():
        style, word, start = buckets[token]
        features[word] = features[start] = 1.0
        styles[style] = styles.get(style, 0) + n
    for style, n in styles.items():
        features[style] = 4 * (n / total) ** 0.5
    repeats = sum(map(eq, tokens, islice(tokens, 1, None))) / total
    if repeats > 0.02:
        features[_REPEATED] = 4 * repeats**0.5
    return features


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass(frozen=True)
class GradeModel:
    """Shared weights by hash bucket and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1 .. highest grade, one row per score."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds[None, :])

    def score(self, text: str | None, buckets: TokenBuckets) -> float:
        features = text_features(text, buckets)
        if not features:
            return float(self.thresholds[0] - 20)  # nothing to read: surely the lowest grade
        keys = np.fromiter(features.keys(), np.int64, len(features))
        return float(self.weights[keys] @ np.fromiter(features.values(), np.float64, len(features)))


def fit_grades(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, min_texts: int = 8, least_lift: float = 4.0, decay: float = 1e-4, steps: int = 300) -> GradeModel:
    """Maximum-likelihood cumulative-link regression on sparse rows of (buckets, values).

    Buckets seen in fewer than `min_texts` rows, or whose rows reach every
    grade about as often as all rows do (within `least_lift` standard errors),
    keep weight 0, so the many words without a bearing on quality add no noise to long
    texts.  Grades are 0 .. K-1.  If all ratings agree, every text gets that
    grade; without ratings the scale is 0 and 1, and every text gets 1, so none is
    turned down unjudged.
    """
    grades = np.asarray(grades, dtype=np.int64)
    if len(np.unique(grades)) < 2:
        only = int(grades[0]) if len(grades) else 1
        return GradeModel(np.zeros(BUCKETS), np.full(max(only, 1), -20.0 if only else 20.0))
    top = int(grades.max())
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(k) for k, _ in rows])
    key = np.concatenate([k for k, _ in rows]).astype(np.int32)
    value = np.concatenate([v for _, v in rows]).astype(np.float32)
    seen = np.bincount(key, minlength=BUCKETS)
    telling = np.zeros(BUCKETS, bool)
    for k in range(1, top + 1):
        reached = (grades >= k) - np.mean(grades >= k)
        lift = np.bincount(key, reached[row], minlength=BUCKETS) / np.sqrt(seen.clip(1)) / max(reached.std(), 1e-9)
        telling |= (seen >= min_texts) & (np.abs(lift) >= least_lift)
    telling = telling[key]
    row, key, value = row[telling], key[telling], value[telling]
    columns, column = np.unique(key, return_inverse=True)
    n = len(rows)
    reached = np.array([np.mean(grades >= k) for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(reached[0] / (1 - reached[0]))
    gaps = np.diff(-np.log(reached / (1 - reached))).clip(1e-2)
    params = np.concatenate([np.zeros(len(columns)), [first], np.log(gaps)])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):  # Adam over the full sample
        w, first, gap_logs = params[: len(columns)], params[len(columns)], params[len(columns) + 1 :]
        edges = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(np.exp(gap_logs))]), [np.inf]])
        score = np.bincount(row, w[column] * value, minlength=n)
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        inside = (upper - lower).clip(1e-9)
        by_score = upper + lower - 1  # d log P / d score, by the logistic identity
        by_edge = np.bincount(grades + 1, upper * (1 - upper) / inside, minlength=top + 2) - np.bincount(grades, lower * (1 - lower) / inside, minlength=top + 2)
        by_edge = by_edge[1 : top + 1]
        by_gap = np.cumsum(by_edge[::-1])[::-1][1:] * np.exp(gap_logs)
        by_weight = np.bincount(column, by_score[row] * value, minlength=len(columns))
        grad = -np.concatenate([by_weight, [by_edge.sum()], by_gap]) / n
        grad[: len(columns)] += decay * w
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad * grad
        params = params - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[columns] = params[: len(columns)]
    edges = params[len(columns)] + np.concatenate([[0], np.cumsum(np.exp(params[len(columns) + 1 :]))])
    return GradeModel(weights, edges)


def rated_sample(ratings: DataFrame, id_col: str, grade_col: str, sample_rows: int) -> DataFrame:
    """At most `sample_rows` rated ids with their lowest grade, chosen by hash, so reruns agree."""
    rated = ratings.filter(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull())
    lowest = rated.groupBy(F.col(id_col).alias("id")).agg(F.min(grade_col).cast("int").alias("grade"))
    return lowest.orderBy(F.xxhash64("id"), "id").limit(sample_rows)


def train_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", sample_rows: int = 5000) -> GradeModel:
    """Fit the regression on a bounded sample of the rated documents.

    Only the sample's features reach the driver: `sample_rows` bounds them.
    Ratings of unknown ids and NULL ratings are ignored; of several ratings
    of one id the lowest counts.
    """
    sample = rated_sample(ratings, id_col, grade_col, sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = TokenBuckets()
        for batch in batches:
            found = [text_features(t, buckets) for t in batch["text"]]
            keys = [np.fromiter(f.keys(), "<i4", len(f)).tobytes() for f in found]
            yield pd.DataFrame({"grade": batch["grade"], "keys": keys, "vals": [np.fromiter(f.values(), "<f4", len(f)).tobytes() for f in found]})

    rows = texts.mapInPandas(features, "grade int, keys binary, vals binary").toPandas()
    pairs = [(np.frombuffer(k, "<i4"), np.frombuffer(v, "<f4")) for k, v in zip(rows["keys"], rows["vals"], strict=True)]
    return fit_grades(pairs, rows["grade"].to_numpy())


def with_grades(docs: DataFrame, model: GradeModel, out_col: str, text_col: str = "text", wanted: int | None = None) -> DataFrame:
    """Add a struct column of `expected` grade and the `tail` probability P(grade >= wanted).

    `wanted` defaults to the highest grade.  Every row is graded on its whole
    text; a missing or blank text gets the lowest grade.
    """
    level = len(model.thresholds) if wanted is None else wanted
    held = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: one weight per bucket

    @F.pandas_udf("expected double, tail double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = TokenBuckets()
        for texts in batches:
            tails = held.value.tail_probabilities(np.array([held.value.score(t, buckets) for t in texts], dtype=np.float64))
            yield pd.DataFrame({"expected": tails.sum(axis=1), "tail": tails[:, level - 1]})

    return docs.withColumn(out_col, grade(F.col(text_col)))


def select_graded(docs: DataFrame, model: GradeModel, text_col: str = "text", wanted: int | None = None, least: float = 0.5) -> DataFrame:
    """The documents that reach the wanted grade with probability `least`, columns unchanged."""
    grade = fresh_name(docs, "grade")
    return with_grades(docs, model, grade, text_col, wanted).filter(F.col(grade)["tail"] >= least).drop(grade)


def corpus_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings 0 (toxic), 1 (poor text) and 2 (good text) from the `labels` table."""
    labels = read_table(spark, sf_dir, "labels")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, tail probability of the best grade and the selection of every document."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_grades(docs, corpus_ratings(spark, sf_dir))
    graded = with_grades(docs.select("doc_id", "text"), model, "grade")
    return graded.select("doc_id", F.col("grade.expected").alias("expected_grade"), F.col("grade.tail").alias("p_best"), (F.col("grade.tail") >= 0.5).alias("keep"))
