"""Tests comparing Burrows-Wheeler transform merging and repeat detection with brute-force results."""

import hashlib
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    replace_random_words,
    read_fixture_rows,
    generate_text,
)
from tests.support import data_folder, make_df, collect_sorted_rows
from wishlake.llm import bwt, repeats


def flag_repeated_bytes(texts, length):
    """Return a boolean mask per text marking the bytes covered by a repeated substring of ``length`` bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    masks = [np.zeros(len(data), bool) for data in encoded]
    for data, mask in zip(encoded, masks, strict=True):
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = True
    return masks


def spans_of(flags):
    runs = (
        list(run)
        for flagged, run in groupby(range(len(flags)), flags.__getitem__)
        if flagged
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def assert_repeated_spans(spark, texts, length):
    spans_df = repeats.find_repeats(documents(spark, texts), length).select(
        "doc_id", "repeated_spans"
    )
    assert collect_sorted_rows(spans_df) == list(
        enumerate(map(spans_of, flag_repeated_bytes(texts, length)))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    )
)
def test_merge_returns_suffix_array_and_lcp_array(shards):
    sentinels = iter(range(12))
    terminated_shards = [
        [[value + 12 for value in string] + [next(sentinels)] for string in shard]
        for shard in shards
    ]
    texts = [sum(strings, []) for strings in terminated_shards]
    offsets = np.cumsum([0, *map(len, texts)])
    corpus = sum(texts, [])
    transforms = [
        bwt.transform(np.array(text), offset)
        for text, offset in zip(texts, offsets, strict=False)
    ]
    expected_positions = sorted(range(len(corpus)), key=lambda start: corpus[start:])
    expected_lcp = [
        0,
        *(
            len(commonprefix([corpus[left:], corpus[right:]]))
            for left, right in pairwise(expected_positions)
        ),
    ]
    positions, lcp = bwt.merge(transforms, depth=14)
    assert (positions.tolist(), lcp.tolist()) == (expected_positions, expected_lcp)
    assert bwt.merge(transforms, depth=2)[1].tolist() == [
        min(2, length) for length in expected_lcp
    ]


def test_repeated_spans_are_byte_exact(spark, random):
    passage = generate_text(random, 80)
    original = generate_text(random, 400)
    texts = [
        *(
            f"{generate_text(random, 40)}<{passage[: 198 + extra]}>{generate_text(random, 3)}"
            for extra in (0, 1)
        ),
        *(
            f"{delimiter}{passage[size:][:size]}{delimiter}"
            for size in (199, 200)
            for delimiter in "#%"
        ),
        *(original, original, replace_random_words(random, original, 6)),
        "a" * 200,
        "b" * 201,
        "xyz" * 400,
        "ç🎲" * 60,
        generate_text(random, 50) * 2,
        *(None, "", "short", "short"),
    ]
    assert_repeated_spans(spark, texts, 200)


def test_repeats_do_not_cross_document_boundaries(spark, random):
    passage = generate_text(random, 60)[:300]
    assert_repeated_spans(spark, [passage[:150], passage[150:], passage], 200)


@pytest.mark.parametrize("length", [17, 20, 50])
def test_custom_min_length_on_highly_repetitive_texts(spark, random, length):
    assert_repeated_spans(
        spark, ["".join(random.choices("ab", [9, 1], k=300)) for _ in range(12)], length
    )


def test_high_frequency_passage_is_split_across_tasks(spark, random, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD_LIMITS", (3, 3))
    monkeypatch.setattr(repeats, "PIECES_PER_MERGE", 50)
    passage = generate_text(random, 36)
    texts = [
        f"{generate_text(random, 12)}{passage[random.randrange(9) :]}{generate_text(random, 12)}"
        for _ in range(60)
    ]
    assert_repeated_spans(spark, texts, 200)


def test_finds_repeats_through_end_of_long_text(spark, random):
    text = generate_text(random, 90_000)
    assert_repeated_spans(
        spark, [text, text[2**18 - 150 : 2**18 + 400], text[-200:]], 200
    )


def test_removal_respects_character_boundaries_and_handles_duplicate_ids(spark):
    # The two accented letters share their first UTF-8 byte, so that byte is part of the repeat.
    passage = "".join(map(str, range(100, 170)))
    rows = [
        (1, f"A{passage}éB"),
        (1, f"C{passage}èD"),
        (None, f"E{passage}"),
        (None, None),
        (1, "untouched"),
    ]
    cleaned_df = repeats.remove_repeats(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    assert collect_sorted_rows(cleaned_df) == [
        (None, None),
        (None, "E"),
        (1, "AB"),
        (1, "CD"),
        (1, "untouched"),
    ]


def test_report_matches_brute_force_on_fixture_documents(spark):
    docs = read_fixture_rows("documents", "sf0.001")
    expected = []
    for doc, flags in zip(
        docs, flag_repeated_bytes([doc["text"] for doc in docs], 200), strict=True
    ):
        retained_bytes = np.frombuffer(doc["text"].encode(), np.uint8)[~flags]
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], len(flags), flags.sum(), len(spans_of(flags)), digest)
        )
    assert collect_sorted_rows(
        repeats.repeated_passage_report(spark, data_folder("sf0.001"))
    ) == sorted(expected)
