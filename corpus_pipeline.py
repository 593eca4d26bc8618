"""Turns raw documents into training tokens.

Toxic documents go first, then exact copies, then near copies, then documents with benchmark text; what
is left is tokenized. Each stage takes all rows that the one before it kept and returns the columns of
``documents``; the last one adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import decontamination, exact_dedup, sentencepiece_codec, simhash, toxicity
from quarry.llm.storage import read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model fitted on the labels rates as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of linked fingerprints: three-word shingles, three bits."""
    return simhash.drop_near_copies(docs, words=3, distance=3)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds token_ids, n_tokens and the text that the ids decode to."""
    return sentencepiece_codec.encode_corpus(docs, sentencepiece_codec.model_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
