"""Tests for removing near-duplicate paragraphs and copied passages."""

from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    read_fixture_rows,
    reference_connected_components,
    generate_text,
    shingles,
)
from tests.support import data_folder, collect_sorted_rows
from wishlake.llm.paragraphs import (
    deduplicated_paragraphs,
    remove_repeated_paragraphs,
    tune_bands,
)


@pytest.mark.parametrize(
    ("threshold", "recall", "minhashes"),
    [(0.8, 0.999, 64), (0.5, 0.99, 128), (0.95, 0.9999, 32)],
)
def test_tune_bands_maximizes_rows_per_band_for_target_recall(
    threshold, recall, minhashes
):
    bands, rows = tune_bands(threshold, recall, minhashes)
    assert bands * rows <= minhashes
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold ** (rows + 1)) ** (minhashes // (rows + 1))
    )


def test_tune_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.1, 0.9999, 8)


def test_keeps_only_first_paragraph_per_cluster(spark, random):
    originals = [
        generate_text(random, random.randrange(20, 120), "bb") for _ in range(15)
    ]

    def generate_paragraph():
        variant = replace_random_words(
            random, random.choice(originals), random.randrange(4)
        )
        return random.choice([variant, generate_text(random, 30), "Heading"])

    docs = [[generate_paragraph() for _ in range(5)] for _ in range(60)]
    lines_by_position = {
        (doc_id, index): line
        for doc_id, lines in enumerate(docs)
        for index, line in enumerate(lines)
    }
    shingle_sets = {
        position: shingles(line)
        for position, line in lines_by_position.items()
        if len(line.split()) >= 25
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    duplicates = {
        position: first
        for position, first in reference_connected_components(
            shingle_sets, edges
        ).items()
        if position != first
    }
    expected = [
        (
            doc_id,
            "".join(
                f"{line}\n"
                for index, line in enumerate(lines)
                if (doc_id, index) not in duplicates
            ),
            sorted(
                {
                    first[0]
                    for position, first in duplicates.items()
                    if position[0] == doc_id
                }
            ),
        )
        for doc_id, lines in enumerate(docs)
    ]
    docs_df = documents(
        spark, ["".join(f"{line}\n" for line in lines) for lines in docs]
    )
    assert (
        collect_sorted_rows(
            remove_repeated_paragraphs(docs_df, passage_words=None).drop(
                "removed_spans"
            )
        )
        == expected
    )
    assert len(duplicates) > 20


def test_keeps_only_first_occurrence_of_embedded_passage(spark, random):
    passage = generate_text(random, 50)
    contexts = [
        (generate_text(random, 90), generate_text(random, 70)) for _ in range(8)
    ]
    clean_texts = [
        f"{generate_text(random, 80)}\nAll rights reserved by a made-up publisher."
        for _ in range(8)
    ]
    texts = [
        f"{prefix} {passage} {suffix}" for prefix, suffix in contexts
    ] + clean_texts
    actual = collect_sorted_rows(
        remove_repeated_paragraphs(documents(spark, texts)).select(
            "doc_id", "text", "source_ids"
        )
    )
    assert [(text, source_ids) for _, text, source_ids in actual[:1] + actual[8:]] == [
        (text, []) for text in texts[:1] + clean_texts
    ]
    for (prefix, suffix), (_, text, source_ids) in zip(
        contexts[1:], actual[1:8], strict=True
    ):
        assert (text[: len(prefix)], text[-len(suffix) :], source_ids) == (
            prefix,
            suffix,
            [0],
        )
        assert len(text.split()) <= 160 + 50 // 3


def test_deduplicates_long_paragraphs_in_fixture_documents(spark):
    def get_long_lines(texts):
        return [
            line
            for text in texts
            for line in text.split("\n")
            if len(line.split()) >= 25
        ]

    before = get_long_lines(
        doc["text"] for doc in read_fixture_rows("documents", "sf0.001")
    )
    after = get_long_lines(
        row.text
        for row in deduplicated_paragraphs(spark, data_folder("sf0.001")).collect()
    )
    assert (
        0.85 * len(set(before))
        < len(set(after))
        == len(after)
        < len(set(before))
        < len(before)
    )
