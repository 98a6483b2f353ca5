"""Byte-level BPE encoding and decoding that processes shared word prefixes only once.

Dropping the last token of a string's encoding leaves the encoding of the remaining prefix. Each prefix therefore only
needs to store its last token: the unique token ending there that can follow the last token of the preceding text.
Distinct words are inserted into a trie, and a depth-first traversal propagates this state from the root.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from wishlake.llm.batches import map_chunks, lazy_per_task, true_runs
from wishlake.llm.rows import read_corpus, with_derived_columns

DEFAULT_FILE = "byte_bpe_50k.json"
# A task resets its word and token-pair caches when either exceeds this many entries.
CACHE_ENTRIES = 400_000
_CHUNK_BYTES = 8 * 2**20
_TRIE_BYTES = 2**12
_WORD_END = -1
_BASIC_PLANE, _CODE_POINTS = 0x10000, 0x110000


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, with lookup tables for encoding."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added: Mapping[str, int],
    ):
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.added = dict(added)
        self.word_pattern = word_pattern()
        self.spellings = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for subword, token in [
            *ids.items(),
            *((text.encode(), token) for text, token in added.items()),
        ]:
            self.spellings[token] = subword

        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by = {ids[bytes([byte])]: (-1, -1, -1) for byte in range(256)}
        last_merge_rank = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            if all(part in self._made_by for part in pair):
                # Skip merges of tokens that are never adjacent, since they can never apply.
                if self.can_follow(*pair):
                    self._ranks[pair] = rank
                    self._made_by[ids[left + right]] = (rank, *pair)
            elif (
                max(last_merge_rank.get(left, 0), last_merge_rank.get(right, 0)) > rank
            ):
                raise ValueError(
                    f"Merge {rank} uses a token that only a later merge makes"
                )

        # Map each token prefix to its longest suffix token, and each token to its longest proper suffix token.
        reachable = {self.spellings[token]: token for token in self._made_by}
        prefixes = {
            subword[:end] for subword in reachable for end in range(1, len(subword) + 1)
        }
        self.longest_ending = {
            prefix: _longest_suffix(prefix, reachable) for prefix in prefixes
        }
        self.shorter = [
            _longest_suffix(subword[1:], reachable) for subword in self.spellings
        ]

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load a vocabulary from a ``tokenizers`` JSON file, by default from ``$TOKENIZER_DIR``.

        Unsupported settings that would change the ids are rejected. Truncation and padding are not applied.
        """
        if path is None and not os.environ.get("TOKENIZER_DIR"):
            raise ValueError(
                f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}"
            )
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model.get("type"),
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or spec.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or any(model.get(option) for option in unsupported_options)
            or any(
                token.get(option)
                for token in added
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        unicode_to_byte = _build_unicode_to_byte_map()
        token_bytes = {
            text: text.translate(unicode_to_byte).encode("latin-1")
            for text in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {token_bytes[text]: token for text, token in model["vocab"].items()},
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"]: token["id"] for token in added},
        )

    def can_follow(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those two tokens.

        Undoes their merges in reverse order, checking that no merge across the boundary takes priority at any step.
        """
        next_rank = math.inf
        while self._ranks.get((left, right), math.inf) >= next_rank:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._made_by[left],
                self._made_by[right],
            )
            if left_rank > right_rank:
                next_rank, left = left_rank, left_end
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the token boundary.
                next_rank, right = right_rank + 1, right_start
            else:
                return True
        return False


@cache
def word_pattern() -> str:
    """Build the byte-level pre-tokenization regex that splits text into words. Tokens never span words.

    Letter and digit classes vary between Unicode versions, so they are expanded into explicit ranges from the
    ``tokenizers`` library's tables. The library is used for nothing else.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, _CODE_POINTS)]))

    def build_ranges(char_class: str) -> tuple[str, str]:
        mask = np.zeros(_CODE_POINTS, bool)
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        mask[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = True
        return _format_regex_ranges(mask[:_BASIC_PLANE], 0), _format_regex_ranges(
            mask[_BASIC_PLANE:], _BASIC_PLANE
        )

    # Python matches BMP characters with a bitmap but scans astral ranges linearly, so guard those with a lookahead.
    lookahead = f"(?=[{chr(_BASIC_PLANE)}-{chr(_CODE_POINTS - 1)}])"
    char_classes = (r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
    runs = "|".join(
        f" ?(?:[{bmp}]++|{lookahead}[{astral}])++"
        for bmp, astral in map(build_ranges, char_classes)
    )
    space = "".join(build_ranges(r"\s"))
    return f"'s|'t|'re|'ve|'m|'ll|'d|{runs}|[{space}]+(?![^{space}])|[{space}]+"


def _format_regex_ranges(mask: np.ndarray, offset: int) -> str:
    runs = zip(*true_runs(mask), strict=True)
    return "".join(
        rf"\U{offset + start:08x}-\U{offset + end - 1:08x}" for start, end in runs
    )


def _longest_suffix(subword: bytes, tokens: Mapping[bytes, int]) -> int:
    return next(
        (
            tokens[subword[start:]]
            for start in range(len(subword))
            if subword[start:] in tokens
        ),
        -1,
    )


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary-file characters from U+0100 up back to bytes. Visible Latin-1 bytes are stored unchanged."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}


class Encoder:
    """Per-task BPE encoder that caches word encodings."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = [len(subword) for subword in vocabulary.spellings]
        self._packed = [
            token.to_bytes(4, "little") for token in range(len(vocabulary.spellings))
        ]
        self._find_words = re.compile(vocabulary.word_pattern).findall
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._forget()

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if max(len(self._numbers), len(self._follows)) > CACHE_ENTRIES:
            self._forget()
        word_to_id = self._numbers
        num_cached = len(self._encodings)
        word_ids_by_text = [
            np.fromiter(map(word_to_id.__getitem__, self._words(text)), np.int32)
            for text in texts
        ]
        encodings = self._encodings = np.concatenate(
            [self._encodings, np.empty(len(word_to_id) - num_cached, object)]
        )
        for trie in _build_tries(sorted(islice(word_to_id, num_cached, None))):
            for word, packed in self._walk(trie):
                encodings[word_to_id[word]] = packed
        return [
            np.frombuffer(b"".join(encodings[word_ids].tolist()), "<i4")
            for word_ids in word_ids_by_text
        ]

    def _forget(self) -> None:
        """Reset the caches. Words get sequential ids, which index their packed token ids in ``_encodings``."""
        added = self._vocabulary.added
        self._numbers = defaultdict(count(len(added)).__next__, zip(added, count()))
        self._encodings = np.array(
            [self._packed[token] for token in added.values()], object
        )
        self._follows: dict[int, bool] = {}

    def _words(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self._split_added(text)):
            words += [part] if index % 2 else self._find_words(part)
        return words

    def _walk(self, trie: dict) -> Iterator[tuple[str, bytes]]:
        """Yield each word in a trie with its packed ids. ``last_token[d]`` ends the current ``d``-byte prefix."""
        longest_suffix = self._vocabulary.longest_ending
        suffix_links = self._vocabulary.shorter
        lengths = self._lengths
        packed = self._packed
        pair_cache = self._follows
        single_bytes = [bytes([byte]) for byte in range(256)]
        last_token = [-1]
        stack = [(1, single_bytes[byte], child) for byte, child in trie.items()]
        while stack:
            depth, suffix, node = stack.pop()
            while suffix not in longest_suffix:
                suffix = suffix[1:]
            token = longest_suffix[suffix]
            while prefix_len := depth - lengths[token]:
                pair_key = last_token[prefix_len] * len(lengths) + token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = self._vocabulary.can_follow(
                        last_token[prefix_len], token
                    )
                if is_compatible:
                    break
                token = suffix_links[token]
            last_token[depth:] = (token,)
            for byte, child in node.items():
                if byte != _WORD_END:
                    stack.append((depth + 1, suffix + single_bytes[byte], child))
                    continue
                tokens, end = [], depth
                while end:
                    tokens.append(packed[last_token[end]])
                    end -= lengths[last_token[end]]
                yield child, b"".join(tokens[::-1])


def _build_tries(words: Iterable[str]) -> Iterator[dict]:
    """Yield tries over the UTF-8 bytes of sorted words. Each node maps a byte to a child node.

    Sorted words share prefixes with their neighbours, so small tries lose little sharing and fit in the CPU cache.
    """
    root, size = {}, 0
    for word in words:
        node = root
        for byte in word.encode():
            child = node.get(byte)
            if child is None:
                child = node[byte] = {}
            node = child
        node[_WORD_END] = word
        size += len(word)
        if size > _TRIE_BYTES:
            yield root
            root, size = {}, 0
    yield root


class Decoder:
    """Decodes token ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = np.array(vocabulary.spellings, object)

    def decode(self, ids: pa.Array) -> str:
        tokens = ids.drop_null().to_numpy()
        valid_tokens = tokens[(tokens >= 0) & (tokens < len(self._spellings))]
        return b"".join(self._spellings[valid_tokens].tolist()).decode(errors="replace")


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token ids, matching the ``tokenizers`` library without adding special tokens.

    Added tokens in the text, such as an end-of-text marker, map to their own ids. Null or empty text yields no ids.
    """
    get_encoder = lazy_per_task(lambda: Encoder(vocabulary))

    def encode_chunk(texts: list[bytes]) -> list[np.ndarray]:
        return get_encoder().encode(data.decode(errors="replace") for data in texts)

    return map_chunks(text, encode_chunk, "array<int>", _CHUNK_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays with ``Decoder``, including added tokens. Null arrays decode to null."""
    decoder = Decoder(vocabulary)

    @arrow_udf("string")
    def decode_batch(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                decoder.decode(array.values) if array.is_valid else None
                for array in arrays
            ],
            pa.string(),
        )

    return decode_batch(ids)


def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Encode each text and decode it as a round-trip check. Null or empty text has no tokens and decodes as empty.

    Adds ``token_ids`` (if ``keep_ids``), ``n_tokens``, ``ids_sha256`` of the ids as little-endian 32-bit integers, and
    ``decoded_sha256``, which matches the input text's SHA-256 if the round trip is lossless.
    """
    decoder = Decoder(vocabulary)
    types = {
        "token_ids": "array<int>",
        "n_tokens": "long",
        "ids_sha256": "string",
        "decoded_sha256": "string",
    }
    names = list(types)[0 if keep_ids else 1 :]

    def sha256(contents: Iterable) -> pa.Array:
        return pa.array(
            [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
        )

    @arrow_udf(", ".join(f"{name} {types[name]}" for name in names))
    def summarize_tokens(arrays: pa.Array) -> pa.Array:
        columns = {
            "token_ids": arrays,
            "n_tokens": arrays.value_lengths().cast(pa.int64()),
            "ids_sha256": sha256(
                array.values.to_numpy().astype("<u4") for array in arrays
            ),
            "decoded_sha256": sha256(
                decoder.decode(array.values).encode() for array in arrays
            ),
        }
        return pa.StructArray.from_arrays([columns[name] for name in names], names)

    # Spark runs chained UDFs in one Python worker, which avoids serializing the ids to the JVM and back.
    summary = summarize_tokens(encode("text", vocabulary))
    return with_derived_columns(
        docs, summary, lambda result: {name: result[name] for name in names}
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning token counts and digests of the ids and the decoded text."""
    docs = read_corpus(spark, data_dir)
    vocabulary = Vocabulary.from_file(tokenizer_file)
    return tokenize(docs, vocabulary, keep_ids=False).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
