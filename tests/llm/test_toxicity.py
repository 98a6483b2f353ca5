"""Tests for compression-based toxicity scoring, using synthetic texts with invented insults and held-out labels."""

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, read_fixture_rows, generate_text, words
from tests.support import data_folder, make_df, collect_sorted_rows
from wishlake.llm.toxicity import document_toxicity, score_toxicity, train_toxicity

INSULTS = ["grok", "zzyx", "blorft", "vex"]


def generate_toxic_text(random, word_count):
    tokens = words(random, word_count) + random.choices(INSULTS, k=4)
    random.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def examples(spark):
    random = Random(2)
    duplicated_text = generate_toxic_text(random, 150)
    texts = [
        *(generate_toxic_text(random, 150) for _ in range(60)),
        *[duplicated_text] * 40,
        *(generate_text(random, 150) for _ in range(300)),
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, 0),
        (399, None),
        (9_999, 1),
    ]
    return (
        documents(spark, texts),
        make_df(spark, "doc_id bigint, toxic int", labels),
        duplicated_text,
    )


def test_flags_toxic_passages_at_any_position_but_not_benign_text(
    spark, random, examples
):
    docs, labels, duplicated_text = examples
    model = train_toxicity(docs, labels, max_examples=200)
    text_without_insults = " ".join(
        word for word in duplicated_text.split() if word not in INSULTS
    )
    toxic_texts = [
        generate_toxic_text(random, 100),
        "GROK! Vex, (zzyx) blorft.",
        f"{generate_text(random, 50_000)} {generate_toxic_text(random, 100)}",
    ]
    benign_texts = [
        generate_text(random, 100),
        generate_text(random, 50_000),
        text_without_insults,
        "",
        None,
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, toxic_texts + benign_texts), model).drop("text")
    )
    assert [predicted for *_, predicted in scored_rows] == [1] * len(toxic_texts) + [
        0
    ] * len(benign_texts)
    assert all(
        predicted == (score >= 0.5) == (gain >= model.threshold)
        for _, gain, score, predicted in scored_rows
    )


@pytest.mark.parametrize("condition", ["toxic = 0", "false"])
def test_predicts_no_toxicity_without_toxic_training_examples(examples, condition):
    docs, labels, _ = examples
    assert (
        score_toxicity(docs, train_toxicity(docs, labels.where(condition)))
        .where("predicted = 1")
        .isEmpty()
    )


def test_held_out_predictions_meet_precision_and_recall_thresholds(spark):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_fixture_rows("labels", "sf0.1")
    }
    scored_rows = collect_sorted_rows(document_toxicity(spark, data_folder("sf0.1")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored_rows
    )
    held_out_pairs = [
        (ground_truth[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in ground_truth
    ]
    labels, predictions = np.array(held_out_pairs).T
    assert labels[predictions == 1].mean() >= 0.95
    assert predictions[labels == 1].mean() >= 0.9
