"""Test hyperdimensional language profiles and their accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import documents, read_fixture_rows, generate_text
from tests.support import data_folder, make_df, collect_sorted_rows
from wishlake.llm.language import (
    TrigramEncoder,
    document_languages,
    identify_languages,
    filter_by_language,
    train_language_model,
)


@pytest.fixture
def labelled(spark, random):
    rows = [
        (lang, generate_text(random, 60, lang))
        for lang in ("aa", "bb")
        for _ in range(10)
    ]
    return make_df(
        spark,
        "lang string, text string",
        [*rows, (None, generate_text(random, 60)), ("cc", None), ("cc", "123")],
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors(random):
    def make_hypervector(letter):
        return 1 - 2 * (np.random.PCG64(ord(letter)).random_raw(64) & 1).astype(int)

    text = f"{generate_text(random, 300, 'bb')} {generate_text(random, 300)}"
    padded = f" {text} "
    trigrams = {padded[start : start + 3] for start in range(len(padded) - 2)}
    expected = sum(
        np.roll(make_hypervector(a), 2)
        * np.roll(make_hypervector(b), 1)
        * make_hypervector(c)
        for a, b, c in trigrams
    )
    encoder = TrigramEncoder(64)
    actual_trigrams = encoder.trigrams(
        f"{text.replace(' ', ', 7 ').replace('ü', 'Ü')}!".encode()
    )
    assert len(actual_trigrams) == len(trigrams) > 255
    assert encoder.bundle(actual_trigrams).tolist() == expected.tolist()
    assert (
        encoder.bundle(actual_trigrams, np.full(len(actual_trigrams), 3)).tolist()
        == (3 * expected).tolist()
    )


def test_identifies_languages_and_drops_unclassifiable_texts(spark, random, labelled):
    model = train_language_model(labelled)
    texts = [
        generate_text(random, 3),
        generate_text(random, 3, "bb"),
        "日本語の文章です",
        None,
        "",
        "12 ½ ?!",
        "́",
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, texts), model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert model.languages == ("aa", "bb")
    assert [lang for _, lang, _ in predictions[:2]] == ["aa", "bb"]
    assert [row[1:] for row in predictions[3:]] == [("und", 0.0)] * 4
    assert collect_sorted_rows(
        filter_by_language(documents(spark, texts), model).select("doc_id")
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        filter_by_language(documents(spark, texts), model, ["bb"]).select("doc_id")
    ) == [(1,)]


def test_training_does_not_depend_on_partitions(labelled):
    assert np.array_equal(
        *(
            train_language_model(labelled.repartition(num_partitions)).prototypes
            for num_partitions in (1, 5)
        )
    )


def test_empty_model_predicts_null_and_drops_only_letterless_texts(spark, labelled):
    model = train_language_model(labelled.where("lang IS NULL"))
    docs = documents(spark, ["word", "1"])
    assert collect_sorted_rows(identify_languages(docs, model).drop("text")) == [
        (0, None, 0.0),
        (1, "und", 0.0),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model)) == [(0, "word")]


def test_accuracy_on_held_out_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_fixture_rows("documents")}
    predictions = collect_sorted_rows(document_languages(spark, data_folder("sf0.01")))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
