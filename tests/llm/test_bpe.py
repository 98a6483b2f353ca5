"""Test the trie-based BPE encoder against the tokenizers library and a naive pairwise merge implementation."""

import hashlib
import os
import unicodedata
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, read_fixture_rows
from tests.support import data_folder, make_df, collect_sorted_rows
from wishlake.llm import bpe

EDGE_CASE_TEXTS = [
    "",
    "It's THEY'RE we'll 'tis",
    "  two  spaces \t\n\n tabs    \x1c\x85 ",
    "a<|endoftext|><|endoftext|> b <|endoftext",
    "ação 日本語 🎲🎲 é ½ 1234567890 \x00\x7f",
    "a" * 5_000 + " " * 300 + "=" * 1_001,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(
    st.one_of(
        st.text(), st.text(st.characters(max_codepoint=127)), st.text("aest '\n.=-0é")
    )
)
def test_encoding_matches_reference_tokenizer(encoder, library, text):
    assert encoder.encode([text])[0].tolist() == reference_token_ids(library, text)


def test_pretokenization_matches_reference_for_every_character(encoder, library):
    characters = [
        char for char in map(chr, range(0x110000)) if unicodedata.category(char) != "Cs"
    ]
    # An apostrophe starts a contraction only after a letter, a digit or whitespace.
    texts = [
        "".join(f"1{char}'s" for char in characters[start::300]) for start in range(300)
    ]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        reference_token_ids(library, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(use_true_random=False),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=20),
)
def test_encoding_matches_naive_bpe_for_random_merges(rng, words):
    ids = {bytes([value]): value for value in range(256)}
    merges = []
    vocab_tokens = [b"a", b"b"]
    for _ in range(12):
        pair = rng.choice(vocab_tokens), rng.choice(vocab_tokens)
        if b"".join(pair) not in vocab_tokens:
            merges.append(pair)
            vocab_tokens.append(b"".join(pair))
            ids[vocab_tokens[-1]] = len(ids)

    def naive_encode(word):
        parts = [character.encode() for character in word]
        while candidates := [
            (merges.index(pair), position)
            for position, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            position = min(candidates)[1]
            parts[position : position + 2] = [parts[position] + parts[position + 1]]
        return [ids[part] for part in parts]

    encoded = bpe.Encoder(bpe.Vocabulary(ids, merges, {})).encode(words)
    assert [tokens.tolist() for tokens in encoded] == list(map(naive_encode, words))


def test_cache_eviction_does_not_change_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 3)
    small_cache_encoder = bpe.Encoder(vocabulary)
    for text in EDGE_CASE_TEXTS * 2:
        assert small_cache_encoder.encode([text])[0].tolist() == reference_token_ids(
            library, text
        )


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    texts = [None, *EDGE_CASE_TEXTS]
    encoded = bpe.tokenize(documents(spark, texts), vocabulary)
    actual = encoded.select("doc_id", "token_ids", bpe.decode("token_ids", vocabulary))
    assert collect_sorted_rows(actual) == [
        (doc_id, reference_token_ids(library, text), text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_decoding_matches_reference_tokenizer(spark, vocabulary, library, random):
    id_sequences = [
        [random.randrange(random.choice([256, 50_300])) for _ in range(size)]
        for size in range(60)
    ]
    df = make_df(
        spark, "n int, ids array<int>", enumerate([*id_sequences, None, [None, -1, 64]])
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        None,
        "a",
    ]
    assert collect_sorted_rows(df.select("n", bpe.decode("ids", vocabulary))) == list(
        enumerate(expected)
    )


def test_rejects_unsupported_tokenizers(vocabulary):
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    ids = {bytes([value]): value for value in range(256)} | {b"ab": 256, b"abc": 257}
    with pytest.raises(ValueError, match="later merge"):
        bpe.Vocabulary(ids, [(b"ab", b"c"), (b"a", b"b")], {})


def test_token_round_trip_on_fixture_data(spark, library):
    def build_expected_row(doc):
        ids = np.array(reference_token_ids(library, doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        )

    assert collect_sorted_rows(
        bpe.token_round_trip(spark, data_folder("sf0.01"))
    ) == sorted(map(build_expected_row, read_fixture_rows("documents")))
