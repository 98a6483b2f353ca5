"""Tests that importance weights match their definition and samples follow the expected distribution."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import documents, read_fixture_rows, generate_text
from tests.support import data_folder, collect_sorted_rows
from wishlake.datasets import read_table
from wishlake.llm import resampling
from wishlake.llm.resampling import BUCKETS, importance_resample


def ngrams(text):
    tokens = (text or "").lower().split()
    return [*tokens, *pairwise(tokens)]


def test_log_weight_equals_log_likelihood_ratio(spark):
    raw_texts = ["a b a", "B c", "c c c d", "a b " * 200, "", None]
    target_texts = ["a b " * 50_000, "b c"]
    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (raw_texts, target_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + BUCKETS)
        return math.log(
            (target_counts[ngram] + 5 * BUCKETS * raw_prob)
            / (target_counts.total() + 5 * BUCKETS)
            / raw_prob
        )

    resampled_df = importance_resample(
        documents(spark, raw_texts),
        documents(spark, target_texts),
        2,
        example_ngrams=None,
    )
    actual = [
        weight
        for _, weight in collect_sorted_rows(
            resampled_df.select("doc_id", "log_weight")
        )
    ]
    assert actual == pytest.approx(
        [sum(map(log_ratio, ngrams(text))) for text in raw_texts]
    )


@pytest.mark.parametrize("k", [0, 1, 700, 2_999, 5_000])
def test_selects_exactly_top_k_sample_keys(spark, monkeypatch, k):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 10)
    resampled_df = importance_resample(
        documents(spark, ["same"] * 3_000), documents(spark, []), k
    )
    flags = [
        selected
        for _, selected in collect_sorted_rows(
            resampled_df.select("sample_key", "selected")
        )
    ]
    assert flags == [False] * (3_000 - k) + [True] * min(k, 3_000)


def test_sampling_is_proportional_to_weight_and_deterministic_per_seed(spark):
    docs = documents(spark, ["a", "b"] * 10_000)
    target_docs = documents(spark, ["a " * 100_000])

    def draw_sample(df, seed):
        return collect_sorted_rows(
            importance_resample(df, target_docs, 600, seed)
            .where("selected")
            .select("doc_id", "log_weight")
        )

    sample = draw_sample(docs, 1)
    (low_weight, low_count), (high_weight, high_count) = sorted(
        Counter(weight for _, weight in sample).items()
    )
    assert high_count / low_count == pytest.approx(
        math.exp(high_weight - low_weight), rel=0.25
    )
    assert high_count > 2 * low_count
    assert draw_sample(docs.repartition(3), 1) == sample != draw_sample(docs, 2)


def test_long_text_weight_is_normalized_to_fixed_example_length(spark, random):
    text = generate_text(random, 500)
    docs = documents(spark, [text, f"{text} " * 200])
    target_docs = documents(spark, [generate_text(random, 90_000)])
    resampled_df = importance_resample(docs, target_docs, 1)
    (_, short_text_weight), (_, long_text_weight) = collect_sorted_rows(
        resampled_df.select("doc_id", "log_weight")
    )
    assert long_text_weight == pytest.approx(short_text_weight, rel=0.01)


def test_held_out_high_quality_documents_get_higher_weights(spark):
    quality = {row["doc_id"]: row["quality"] for row in read_fixture_rows("labels")}
    docs = read_table(spark, data_folder("sf0.01"), "documents")
    target_docs = docs.where(
        docs.doc_id.isin(
            [doc_id for doc_id, is_good in quality.items() if is_good and doc_id % 2]
        )
    )
    weights = dict(
        collect_sorted_rows(
            importance_resample(docs, target_docs, 500).select("doc_id", "log_weight")
        )
    )
    good_weights, bad_weights = (
        np.array(
            [
                weights[doc_id]
                for doc_id in quality
                if doc_id % 2 == 0 and quality[doc_id] == label
            ]
        )
        for label in (1, 0)
    )
    assert (good_weights[:, None] > bad_weights).mean() >= 0.85


def test_quality_resample_selects_half_of_fixture_documents(spark):
    resampled_df = resampling.quality_resample(spark, data_folder("sf0.01"))
    assert collect_sorted_rows(resampled_df.groupBy("selected").count()) == [
        (False, 500),
        (True, 500),
    ]
