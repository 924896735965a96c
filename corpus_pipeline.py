"""From raw documents to token ids: the corpus operators as stages that feed each other.

Every stage takes (spark, docs, sf_dir), works on all documents its predecessor
kept, and returns a DataFrame.  `run` writes each result as Parquet to the
cluster's shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldgate.llm import bpe, mixing, near_text, personal, quality
from fieldgate.llm.frames import saved
from fieldgate.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that reach the best grade more likely than not."""
    return quality.select_graded(docs, quality.train_grades(docs, quality.corpus_ratings(spark, sf_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (80 % of five-word shingles in common)."""
    return near_text.drop_similar(docs, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring `n_chars` up to date."""
    redacted = personal.redact_personal(docs, personal.train_tagger(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source's documents as often as its target weight asks for; repeats are repeated rows."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text (little-endian unsigned 32-bit integers), their number, and a digest of the text they decode to."""
    encoded = bpe.with_tokens(docs.select("doc_id", "source", "text"), bpe.read_vocabulary(), "tokens")
    return encoded.select(
        "doc_id",
        "source",
        F.col("tokens.ids").alias("token_ids"),
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
