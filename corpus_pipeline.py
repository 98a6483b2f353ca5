"""Corpus pipeline: filter by language, drop near-duplicates, remove repeated passages, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last preserve
their input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wishlake.datasets import read_table
from wishlake.llm.bpe import Vocabulary, tokenize
from wishlake.llm.decontamination import drop_contaminated
from wishlake.llm.language import filter_by_language, train_language_model
from wishlake.llm.near_duplicates import drop_near_duplicates
from wishlake.llm.repeats import remove_repeats
from wishlake.llm.rows import read_corpus
from wishlake.scratch import stash

# Below this cosine similarity, a text has too few known trigrams to classify (e.g. a single word or an unseen script).
MIN_LANGUAGE_SCORE = 0.1


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus's labelled languages, regardless of their own ``lang`` value.

    Null, letterless and unclassifiable texts are dropped. If no row has a ``lang``, unclassifiable texts are kept.
    """
    return filter_by_language(
        docs, train_language_model(docs), min_score=MIN_LANGUAGE_SCORE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at a similarity threshold of 0.8 and keep a single row, with the lowest id, per cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and recompute ``n_chars``.

    Documents left with no text are dropped, including those that were already null or empty.
    """
    deduplicated_df = remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return deduplicated_df.where("n_chars > 0")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digests of the ids and the decoded text. Null text yields no tokens."""
    return tokenize(docs, Vocabulary.from_file())


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs
