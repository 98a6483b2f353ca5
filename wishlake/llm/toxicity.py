"""Toxicity classification by comparing the compressed size of text windows under two Zstandard dictionaries.

Toxic text consists mostly of non-toxic words, so dictionaries trained independently on each class differ more by noise
than by toxicity. Two techniques strengthen the signal. First, training is contrastive: each dictionary contains the
words most common in both classes plus the discriminative words for its own. Second, every word is replaced by an
eight-byte hash before compression, so matches cover whole words and short insults save as many bytes as long ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    explode,
    least,
    log,
    sqrt,
    when,
    xxhash64,
)

from wishlake.datasets import read_table
from wishlake.llm.batches import map_texts, lazy_per_task
from wishlake.llm.hashing import normalized_word_hashes, distinct, window_hashes
from wishlake.llm.rows import assign_fold, read_corpus, with_derived_columns
from wishlake.models.logistic import fit_logistic
from wishlake.operators.joins import lookup_join
from wishlake.scratch import Workspace

WINDOW_WORDS = 64
PASSAGE_WINDOWS = 4
COMMON_WORDS = 1_000
DISCRIMINATIVE_WORDS = 8_000
# A discriminative word must exceed this frequency ratio between classes and this log-likelihood ratio against chance.
MIN_ODDS, MIN_EVIDENCE = 20, 8
# Zstandard stores a block uncompressed unless compression saves enough, which would hide small gains without padding.
_DICTIONARY_PREFIX = bytes(64)


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries and the logistic calibration that maps compression gain to a score."""

    toxic: bytes
    ordinary: bytes
    intercept: float
    slope: float

    @property
    def threshold(self) -> float:
        """The minimum compression gain, in bytes, for a passage to score at least 0.5."""
        if self.intercept >= 0:
            return 0.0
        return (self.intercept / self.slope) ** 2 if self.slope > 0 else np.inf


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train the dictionaries on up to ``max_examples`` documents per class, then calibrate on all labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and IDs are ignored, and a document with conflicting
    labels is treated as toxic. Without toxic examples, all scores are below 0.5.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", "text")
    shuffled = doc_labels.join(texts, "doc_id", "left_semi").orderBy(xxhash64("doc_id"))
    sample = (
        shuffled.where("toxic = 1")
        .limit(max_examples)
        .union(shuffled.where("toxic = 0").limit(max_examples))
    )
    toxic_dict, non_toxic_dict = _train_dictionaries(
        texts.join(broadcast(sample), "doc_id")
    )

    # Gains are integers bounded by the passage size, so grouping by gain leaves only a few rows to collect.
    gains = lookup_join(texts, doc_labels, "doc_id").select(
        "toxic", _max_compression_gain(toxic_dict, non_toxic_dict).alias("gain")
    )
    gain_counts = np.array(
        gains.groupBy("gain").agg(F.sum("toxic"), count("*")).orderBy("gain").collect()
    ).reshape(-1, 3)
    # Add one non-toxic pseudo-observation with zero gain to keep scores below 0.5 when there are no labels.
    gain, positives, totals = np.vstack([gain_counts, [0, 0, 1]]).T
    return ToxicityModel(
        toxic_dict,
        non_toxic_dict,
        *fit_logistic(np.sqrt(gain)[:, None], positives, totals).tolist(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``gain``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Each text window is compressed with both dictionaries. The gain is the maximum number of bytes the toxic dictionary
    saves over ``PASSAGE_WINDOWS`` consecutive windows, so a toxic passage is not diluted by the surrounding text.
    Null and empty texts have zero gain.
    """

    def build_score_columns(gain: Column) -> dict[str, Column]:
        score = 1 / (1 + exp(-(model.intercept + model.slope * sqrt(gain))))
        return {"gain": gain, "score": score, "predicted": (score >= 0.5).cast("int")}

    return with_derived_columns(
        docs, _max_compression_gain(model.toxic, model.ordinary), build_score_columns
    )


def _train_dictionaries(examples: DataFrame) -> tuple[bytes, bytes]:
    def extract_features(text: bytes) -> tuple[int, np.ndarray]:
        words = normalized_word_hashes(text)
        minhash = (
            window_hashes(words, min(5, len(words)))
            .view(np.int64)
            .min(initial=2**63 - 1)
        )
        return int(minhash), distinct(words).view(np.int64)

    features = examples.select(
        "toxic",
        map_texts("text", extract_features, "minhash long, words array<long>").alias(
            "d"
        ),
    )
    # Deduplicate by MinHash, which near-duplicates usually share, so a widely copied text does not bias word selection.
    occurrences = features.select(
        "toxic", "d.minhash", explode("d.words").alias("word")
    ).distinct()
    word_counts = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("ordinary")
    )
    with Workspace(examples.sparkSession, "toxicity") as workspace:
        counts = workspace.stash(word_counts, "words")
        totals = (
            counts.agg(*(F.sum(name).alias(name) for name in ("toxic", "ordinary")))
            .first()
            .asDict()
        )

        def get_top_words(words: DataFrame, score: Column, limit: int) -> list[int]:
            return [
                row.word
                for row in words.orderBy(score.desc(), "word").limit(limit).collect()
            ]

        def get_discriminative_words(label: str, other_label: str) -> list[int]:
            prior = ((totals[label] or 0) + 1) / (
                (totals[label] or 0) + (totals[other_label] or 0) + 2
            )
            class_count = col(label)
            other_count = col(other_label)
            llr = _log_likelihood_term(
                class_count, (class_count + other_count) * prior
            ) + _log_likelihood_term(
                other_count, (class_count + other_count) * (1 - prior)
            )
            is_overrepresented = class_count / prior > MIN_ODDS * (
                other_count + 0.5
            ) / (1 - prior)
            return get_top_words(
                counts.where(is_overrepresented & (llr > MIN_EVIDENCE)),
                llr,
                DISCRIMINATIVE_WORDS,
            )

        toxic_words = get_discriminative_words("toxic", "ordinary")
        non_toxic_words = get_discriminative_words("ordinary", "toxic")
        common_words = get_top_words(counts, least("toxic", "ordinary"), COMMON_WORDS)
    discriminative_words = {*toxic_words, *non_toxic_words}
    # Zstandard encodes matches near a dictionary's end most cheaply, so shared words go last, at equal distances in both.
    shared_words = [
        word for word in reversed(common_words) if word not in discriminative_words
    ]
    return tuple(
        _DICTIONARY_PREFIX + np.array(words + shared_words, np.int64).tobytes()
        for words in (toxic_words, non_toxic_words)
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _max_compression_gain(toxic_dict: bytes, non_toxic_dict: bytes) -> Column:
    get_compressors = lazy_per_task(
        lambda: (_build_compressor(toxic_dict), _build_compressor(non_toxic_dict))
    )

    def compute_max_gain(text: bytes) -> int:
        toxic_compressor, non_toxic_compressor = get_compressors()
        encoded = normalized_word_hashes(text).tobytes()
        window_bytes = 8 * WINDOW_WORDS
        windows = [
            encoded[start : start + window_bytes] + _DICTIONARY_PREFIX
            for start in range(0, len(encoded), window_bytes)
        ]
        gains = [
            len(non_toxic_compressor.compress(window))
            - len(toxic_compressor.compress(window))
            for window in windows
        ]
        return max(
            [
                0,
                *(
                    sum(gains[start : start + PASSAGE_WINDOWS])
                    for start in range(len(gains))
                ),
            ]
        )

    return map_texts("text", compute_max_gain, "int")


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=5, dict_data=dictionary)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the 20% marked ``held_out`` from training."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(assign_fold(5) != 0)
    )
    return score_toxicity(docs, model).select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )
