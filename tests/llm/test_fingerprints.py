"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, generate_text, shingles, words
from tests.support import make_df, get_executed_plan, collect_sorted_rows
from wishlake.llm import fingerprints
from wishlake.llm.fingerprints import (
    estimate_containment,
    estimate_distinct_count,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)


def compute_estimates(spark, pairs):
    df = make_df(
        spark,
        "n int, one string, other string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    sketches = df.select(
        "n", sketch("one").alias("one"), sketch("other").alias("other")
    )
    estimates = sketches.select(
        "n",
        estimate_jaccard("one", "other"),
        estimate_containment("one", "other"),
        estimate_distinct_count("one"),
    )
    return [row[1:] for row in collect_sorted_rows(estimates)]


@pytest.mark.parametrize(("size", "error"), [(100, 1e-12), (5_000, 0.13)])
def test_estimates_are_exact_for_small_sets_and_close_for_large_ones(
    spark, random, size, error
):
    pairs = []
    for offset_tenths in range(11):
        source_words = words(random, 3 * size)
        pairs.append(
            (
                " ".join(source_words[:size]),
                " ".join(source_words[size * offset_tenths // 10 :][: size * 5 // 4]),
            )
        )
    for pair, (jaccard, containment, distinct_count) in zip(
        pairs, compute_estimates(spark, pairs), strict=True
    ):
        left, right = map(shingles, pair)
        assert jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=error
        )
        assert containment == pytest.approx(len(left & right) / len(left), abs=error)
        assert distinct_count == pytest.approx(len(left), rel=2.5 * error)


def test_estimates_for_empty_short_and_size_skewed_texts(spark, random):
    pairs = [
        (None, " "),
        (None, "word"),
        ("word", ""),
        ("Two words", "two\nwords"),
        ("word", generate_text(random, 200_000)),
    ]
    assert compute_estimates(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, None, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_sketch(spark, random):
    source_words = words(random, 3_000)
    rows = [
        ("site", " ".join(source_words[start : start + 104]))
        for start in range(0, 2_996, 100)
    ] + [(None, None)]
    merged = fingerprints.merge_sketches_by(
        fingerprint_documents(make_df(spark, "site string, text string", rows * 2)),
        ["site"],
    )
    ((full_sketch,),) = collect_sorted_rows(
        documents(spark, [" ".join(source_words)]).select(sketch("text"))
    )
    assert collect_sorted_rows(merged) == [(None, []), ("site", full_sketch)]
    assert "WindowGroupLimit" in get_executed_plan(merged)
    partial_sketches = [
        sketch(lit(" ".join(chunk)))
        for chunk in (source_words[:1_504], source_words[1_500:])
    ]
    assert collect_sorted_rows(
        spark.range(1).select(fingerprints.merge(*partial_sketches))
    ) == [(full_sketch,)]


def test_fingerprint_parses_back_to_sketch(spark, random):
    actual = fingerprint_documents(
        documents(spark, [None, "word", generate_text(random, 900)])
    )
    assert (
        actual.where(
            fingerprints.parse_fingerprint("fingerprint") == col("sketch")
        ).count()
        == 3
    )
