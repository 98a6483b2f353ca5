"""Detect benchmark contamination in a corpus with one Aho-Corasick scan per text.

Benchmark items and documents share the same normalisation: A to Z are lower-cased, and every non-alphanumeric ASCII
character is a word separator. Matching therefore ignores case, punctuation and line breaks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    length,
    lit,
    pmod,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from wishlake.datasets import read_table
from wishlake.llm.batches import map_texts, lazy_per_task, true_runs, utf8
from wishlake.llm.hashing import (
    WORD_NORMALIZATION_TABLE,
    normalized_word_hashes,
    mix64,
    window_hashes,
)
from wishlake.llm.rows import (
    DeriveColumns,
    join_doc_results,
    unique_column_name,
    filter_by_result,
    select_keyed_texts,
    read_corpus,
    with_derived_columns,
)
from wishlake.llm.spans import (
    SPANS_TYPE,
    spans_or_empty,
    total_length,
    merge_spans_column,
    merge_spans,
)
from wishlake.scratch import Workspace, stash

# An automaton uses about 400 bytes of memory per byte of item text, in every Python worker.
AUTOMATON_ITEM_BYTES = 2**20
# Maximum Bloom filter size. A saturated filter passes more clean texts to the automata, but never misses a match.
SCREEN_BYTES = 2**25
_SCREEN_PROBES = 4
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_HITS = (
    f"n_words long, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"
)


class WindowMatcher:
    """Aho-Corasick matcher over all sliding word windows of the given ``(item_id, UTF-8 text)`` pairs."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int):
        ids_by_window = defaultdict(set)
        for item_id, text in items:
            words = text.translate(WORD_NORMALIZATION_TABLE).split()
            width = min(window_words, len(words))
            for start in range(len(words) - width + 1 if words else 0):
                ids_by_window[
                    _join_padded_words(words[start : start + width]), width
                ].add(item_id)
        self._windows = [
            (width, item_ids - {None}) for (_, width), item_ids in ids_by_window.items()
        ]
        self._automaton = (
            ahocorasick.Automaton(ahocorasick.STORE_INTS) if ids_by_window else None
        )
        for window_id, (window, _) in enumerate(ids_by_window):
            self._automaton.add_word(window, window_id)
        if ids_by_window:
            self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list, list, list[str]]:
        """Return a text's word count, matched word spans, matched character spans and matched item ids."""
        normalized = text.translate(WORD_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = (
            list(self._automaton.iter(_join_padded_words(words)))
            if self._windows
            else []
        )
        if not matches:
            return len(words), [], [], []
        # Normalisation preserves byte offsets, so the word offsets also apply to the original text.
        starts, ends = true_runs(np.frombuffer(normalized, np.uint8) != 0x20)
        match_ends, window_ids = zip(*matches, strict=True)
        end_indices = np.searchsorted(np.cumsum(ends - starts + 1), match_ends) + 1
        start_indices = end_indices - [
            self._windows[window_id][0] for window_id in window_ids
        ]
        char_offsets = np.concatenate(
            ([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
        )
        return (
            len(words),
            merge_spans(zip(start_indices.tolist(), end_indices.tolist(), strict=True)),
            merge_spans(
                zip(
                    char_offsets[starts[start_indices]].tolist(),
                    char_offsets[ends[end_indices - 1]].tolist(),
                    strict=True,
                )
            ),
            sorted(
                {
                    item_id
                    for window_id in set(window_ids)
                    for item_id in self._windows[window_id][1]
                }
            ),
        )


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Each character represents one byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = AUTOMATON_ITEM_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item. A shorter item is one window.

    ``items`` has an ``item_id`` and the text columns ``fields``, such as a question and an answer. Windows never cross
    fields. Adds ``n_words``, ``n_hit`` (matched word count), ``hit_spans`` (character offsets into the original text),
    ``item_ids`` (as sorted strings) and ``contaminated``.

    If the items total at most ``automaton_bytes``, they are broadcast to build one automaton, and the corpus is read
    once with no shuffle. Larger benchmarks are hash-partitioned into automata of about that size, with the same
    result. In that case one Bloom filter pass over the corpus selects candidates, and each automaton scans only those.

    Texts and items that are null or contain no words produce no matches. Duplicate items count once. Items with a null
    id still match, but are omitted from ``item_ids``.
    """

    def build_output_columns(hits: Column) -> dict[str, Column]:
        return {
            "n_words": hits["n_words"],
            "n_hit": total_length(hits["word_spans"]),
            "hit_spans": hits["spans"],
            "item_ids": hits["item_ids"],
            "contaminated": size(hits["spans"]) > 0,
        }

    return _with_matches(
        docs, items, fields, window_words, automaton_bytes, build_output_columns
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = AUTOMATON_ITEM_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the columns unchanged."""
    hit_col = unique_column_name(docs, "_hit")
    flagged_docs = _with_matches(
        docs,
        items,
        fields,
        window_words,
        automaton_bytes,
        lambda hits: {hit_col: size(hits["spans"])},
    )
    return flagged_docs.where(col(hit_col) == 0).drop(hit_col)


def _with_matches(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str],
    window_words: int,
    automaton_bytes: int,
    derive: DeriveColumns,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    passages = items.select(
        col("item_id").cast("string"),
        explode(array(*map(utf8, fields))).alias("passage"),
    )
    passages = passages.distinct()
    total_bytes = (
        passages.agg(F.sum(length("passage") + length(utf8("item_id")) + 1)).first()[0]
        or 0
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)

    def match_passages(shard: DataFrame) -> Column:
        pairs = [(item_id, bytes(passage)) for item_id, passage in shard.collect()]
        get_matcher = lazy_per_task(lambda: WindowMatcher(pairs, window_words))
        return map_texts("text", lambda text: get_matcher().scan(text), _HITS)

    if n_shards <= 1:
        return with_derived_columns(docs, match_passages(passages), derive)

    with Workspace(docs.sparkSession, "decontamination") as workspace:
        passages = workspace.stash(passages, "passages")
        prefilter = may_contain_window(
            passages, window_words, min(4 * total_bytes, SCREEN_BYTES)
        )
        candidates = workspace.stash(
            filter_by_result(
                select_keyed_texts(docs), prefilter, lambda is_candidate: is_candidate
            ),
            "suspects",
        )
        shard_results = []
        for shard_id in range(n_shards):
            hits = match_passages(
                passages.where(
                    pmod(xxhash64("item_id", "passage"), n_shards) == shard_id
                )
            )
            shard_results.append(
                workspace.stash(
                    candidates.select("doc", hits.alias("hits")).where(
                        "size(hits.spans) > 0"
                    ),
                    "hits",
                )
            )
        collected = {
            name: flatten(collect_set(f"hits.{name}"))
            for name in ("word_spans", "spans", "item_ids")
        }
        doc_results = (
            reduce(DataFrame.union, shard_results)
            .groupBy("doc")
            .agg(
                merge_spans_column(collected["word_spans"]).alias("word_spans"),
                merge_spans_column(collected["spans"]).alias("spans"),
                sort_array(array_distinct(collected["item_ids"])).alias("item_ids"),
            )
        )
        return join_doc_results(
            docs,
            stash(doc_results, "decontamination"),
            lambda result: derive(_fill_missing_matches(result)),
        )


def _fill_missing_matches(result: Column) -> Column:
    return struct(
        zeroifnull(regexp_count("text", lit(_WORD))).cast("long").alias("n_words"),
        spans_or_empty(result["word_spans"]).alias("word_spans"),
        spans_or_empty(result["spans"]).alias("spans"),
        coalesce(result["item_ids"], array().cast("array<string>")).alias("item_ids"),
    )


def may_contain_window(
    passages: DataFrame, window_words: int, filter_bytes: int
) -> Column:
    """Build a Bloom filter predicate for whether ``text`` contains a ``passage`` window. May give false positives."""
    bitset = np.zeros(math.ceil(filter_bytes / 8), np.int64)
    n_bits = np.uint64(64 * len(bitset))

    def get_bit_positions(hashes: np.ndarray, probe: int) -> np.ndarray:
        return ((mix64(hashes + np.uint64(probe)) >> 32) * n_bits >> 32).view(np.int64)

    def hash_passage(passage: bytes) -> tuple[int, np.ndarray]:
        words = normalized_word_hashes(passage)
        width = min(window_words, len(words))
        hashes = window_hashes(words, width)
        return width, np.concatenate(
            [get_bit_positions(hashes, probe) for probe in range(_SCREEN_PROBES)]
        )

    hashed_passages = passages.select(
        map_texts("passage", hash_passage, "width int, bits array<long>").alias("d")
    ).select("d.*")
    widths = {
        window_words,
        *hashed_passages.where("width > 0").agg(collect_set("width")).first()[0],
    }
    bits = hashed_passages.select(explode("bits").alias("bit"))
    bitmasks = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()

    def may_match(text: bytes) -> bool:
        words = normalized_word_hashes(text)
        hashes = np.concatenate([window_hashes(words, width) for width in widths])
        for probe in range(_SCREEN_PROBES):
            positions = get_bit_positions(hashes, probe)
            hashes = hashes[
                (bitset[positions >> 6] >> (positions & 63) & 1).astype(bool)
            ]
        return len(hashes) > 0

    return map_texts("text", may_match, "boolean")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched word count and matched benchmark items, using ten-word windows."""
    contamination = find_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(10, len(words)) AS width FROM benchmark WHERE width > 0),
    windows AS (
        SELECT item_id, array_to_string(words[i:i + width - 1], ' ') AS passage
        FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS i FROM items)),
    stretches AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS i,
               unnest(list_transform(
                   range(1, len(words) - width + 2), lambda j: array_to_string(words[j:j + width - 1], ' '))) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
        FROM (SELECT *, unnest(range(i, i + width)) AS place FROM stretches JOIN windows USING (passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""
