"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's importance
weight is the ratio of its target likelihood to its raw likelihood. Adding Gumbel noise to the log weights and taking
the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wishlake.datasets import read_table
from wishlake.llm.batches import iter_chunks, map_texts, utf8
from wishlake.llm.hashing import window_hashes, word_hashes
from wishlake.llm.rows import join_doc_results, select_keyed_texts, read_corpus
from wishlake.operators.joins import lookup_join
from wishlake.scratch import stash

BUCKETS = 2**16
# Maximum number of rows to sort in the final step of the search for the k-th key.
SORTED_ROWS = 20_000
_QUANTILE_ERROR = 0.001


def ngram_buckets(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of each word unigram and bigram."""
    unigrams = word_hashes(text)
    return (
        (np.concatenate([unigrams, window_hashes(unigrams, 2)]) >> 32)
        * np.uint64(buckets)
        >> 32
    ).view(np.int64)


def count_ngrams(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Count n-grams per bucket across all texts, pre-aggregating within each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                counts += np.bincount(
                    np.concatenate([ngram_buckets(text, buckets) for text in texts]),
                    None,
                    buckets,
                )
        yield pa.record_batch(
            {"bucket": counts.nonzero()[0], "count": counts[counts > 0]}
        )

    partial_counts = docs.select(utf8("text").alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def compute_log_ratios(
    target: np.ndarray, raw: np.ndarray, smoothing: float = 5.0
) -> np.ndarray:
    """Compute each bucket's target-to-raw log probability ratio from the n-gram counts.

    Target counts are smoothed with an average of ``smoothing`` pseudocounts per bucket, following the raw distribution.
    The ratio therefore stays near 1 where target data is sparse, and an empty target weights all buckets equally.
    """
    raw_probs = (raw + 1) / (raw.sum() + len(raw))
    smoothed_counts = target + smoothing * len(raw) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    seed: int = 0,
    buckets: int = BUCKETS,
    example_ngrams: int | None = 256,
) -> DataFrame:
    """Sample ``k`` documents from ``docs`` to approximate the text distribution of ``target``.

    Adds ``log_weight``, ``sample_key`` (log weight plus Gumbel noise) and ``selected``. The log-likelihood ratio grows
    with text length, so texts with more than ``example_ngrams`` n-grams are normalized to that length. Pass None to
    disable this.

    The noise is a hash of the seed, ID and text, so sampling is deterministic. Null and empty texts have log weight 0.
    Rows with the same ID and text are sampled together as one document. With ``k`` or fewer documents, all are selected.
    """
    log_ratios = compute_log_ratios(
        count_ngrams(target, buckets), count_ngrams(docs, buckets)
    )

    def compute_log_weight(text: bytes) -> float:
        terms = log_ratios[ngram_buckets(text, buckets)]
        return float(terms.sum() / max(1, len(terms) / (example_ngrams or np.inf)))

    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc"), 12) + 0.5) / 2**52
    weights = (
        select_keyed_texts(docs)
        .select(
            "doc", map_texts("text", compute_log_weight, "double").alias("log_weight")
        )
        .distinct()
    )
    scores = stash(
        weights.withColumn("sample_key", col("log_weight") - log(-log(uniform))),
        "importance",
    )
    results = scores.withColumn("selected", _is_in_top_k(scores, k))
    return join_doc_results(
        docs,
        results,
        lambda result: {name: result[name] for name in results.drop("doc").columns},
    )


def _is_in_top_k(scores: DataFrame, k: int) -> Column:
    """Return a predicate for the top ``k`` keys, narrowing the cutoff by approximate quantiles to avoid a full sort."""
    candidates, row_count = scores, scores.count()
    if not 0 < k < row_count:
        return lit(k > 0)
    key = col("sample_key")
    while row_count > SORTED_ROWS:
        probabilities = np.clip(
            1 - k / row_count + np.array([-2, 2]) * (_QUANTILE_ERROR + 1 / row_count),
            0,
            1,
        )
        low, high = candidates.approxQuantile(
            "sample_key", probabilities.tolist(), _QUANTILE_ERROR
        )
        above_count, in_range_count = candidates.agg(
            count_if(key > high), count_if(key.between(low, high))
        ).first()
        if in_range_count == row_count:
            break
        candidates = candidates.where(key.between(low, high))
        row_count = in_range_count
        k = k - above_count
    sort_key = struct("sample_key", "doc.id", "doc.text_hash")
    cutoff = (
        candidates.orderBy(sort_key.desc()).limit(k).agg(F.min(sort_key)).first()[0]
    )
    return sort_key >= struct(
        *(lit(value).alias(name) for name, value in cutoff.asDict().items())
    )


def quality_resample(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Compute importance weights targeting documents labelled high quality, and flag a ``share`` of the corpus."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    resampled = importance_resample(
        docs,
        lookup_join(docs, high_quality_ids, "doc_id", "left_semi"),
        round(share * docs.count()),
    )
    return resampled.select("doc_id", "log_weight", "sample_key", "selected")
