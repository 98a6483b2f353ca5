"""Exact and near-duplicate paragraph removal using MinHash LSH banding.

A paragraph is one line of text. A passage copied into otherwise different paragraphs does not make them similar, so
texts are also sampled for *excerpts* using minimizers: each sliding window of words selects the excerpt with the
smallest hash, and two copies of a long enough passage are guaranteed to select the same one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    nullif,
    size,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from wishlake.llm.batches import map_texts, run_starts, true_runs
from wishlake.llm.clusters import cluster_texts
from wishlake.llm.hashing import (
    MinHasher,
    distinct,
    hash_strings,
    minimizers,
    window_hashes,
    word_hashes,
)
from wishlake.llm.rows import (
    NULL_ID_SENTINEL,
    join_doc_results,
    inline_arrays,
    select_keyed_texts,
    read_corpus,
)
from wishlake.llm.spans import (
    spans_or_empty,
    span,
    text_outside,
    total_length,
    merge_spans_column,
)
from wishlake.scratch import Workspace, stash

_WORD_BYTE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
_PARAGRAPH_ARRAYS_SCHEMA = (
    "start array<int>, end array<int>, digest array<binary>, keys array<array<long>>"
)
_EXCERPT_ARRAYS_SCHEMA = (
    "start array<int>, end array<int>, key array<long>, digest array<long>"
)


def tune_bands(threshold: float, recall: float, minhashes: int) -> tuple[int, int]:
    """Choose ``(bands, rows)`` so that a pair at ``threshold`` collides with probability at least ``recall``.

    Picks the most rows per band that fit within the ``minhashes`` budget, which minimises false positives.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    for rows in range(minhashes, 0, -1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )
        if bands * rows <= minhashes:
            return bands, rows
    raise ValueError(
        f"{minhashes} minhashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 25,
    passage_words: int | None = 50,
    recall: float = 0.999,
    minhashes: int = 64,
) -> DataFrame:
    """Deduplicate paragraphs, keeping the first in each near-duplicate cluster by ``doc_id`` and position.

    Paragraphs of at least ``min_words`` are linked if the exact Jaccard similarity of their shingle sets reaches
    ``threshold``, and clusters are the resulting connected components. Shorter lines, such as headings, are skipped.
    Later verbatim copies of any passage of at least ``passage_words`` are also removed, wherever they begin, though
    less than a third of that many words may remain at each end. Set ``passage_words`` to None to disable this.

    Replaces ``text`` with the deduplicated text. Adds ``removed_spans`` (UTF-8 byte offsets into the original text) and
    ``source_ids`` (the documents containing the first occurrences). Null and empty texts are unchanged. Null ids sort
    last and are omitted from ``source_ids``. Rows with the same id and text count as one document and share a result.
    """
    if min_words < shingle_words:
        raise ValueError("min_words must be at least shingle_words")
    hasher = MinHasher(*tune_bands(threshold, recall, minhashes))
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession, "paragraphs") as outer_workspace:
        with Workspace(docs.sparkSession, "paragraphs") as workspace:
            signature_arrays = map_texts(
                "text",
                lambda text: _compute_paragraph_signatures(
                    text, hasher, shingle_words, min_words
                ),
                _PARAGRAPH_ARRAYS_SCHEMA,
            )
            signatures = workspace.stash(
                _with_location(inline_arrays(texts, signature_arrays, "doc")),
                "paragraphs",
            )
            occurrences = outer_workspace.stash(
                cluster_texts(
                    signatures,
                    texts,
                    _explode_band_keys,
                    threshold,
                    shingle_words,
                    workspace,
                ),
                "similar",
            )
        if passage_words is not None:
            occurrences = occurrences.unionByName(
                _find_duplicate_excerpts(texts, passage_words, outer_workspace)
            )
        removals = (
            occurrences.where("place != first")
            .groupBy("place.doc")
            .agg(
                collect_set(span(col("place.start"), col("place.end"))).alias("spans"),
                sort_array(
                    collect_set(nullif("first.doc.id", lit(NULL_ID_SENTINEL)))
                ).alias("source_ids"),
            )
        )
        doc_results = stash(
            removals.withColumn("spans", merge_spans_column(col("spans"))), "paragraphs"
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": text_outside("text", result["spans"]),
            "removed_spans": spans_or_empty(result["spans"]),
            "source_ids": coalesce(result["source_ids"], array().cast("array<long>")),
        }

    return join_doc_results(docs, doc_results, build_output_columns)


def _with_location(segments: DataFrame) -> DataFrame:
    return segments.withColumn("place", struct("doc", "start", "end")).drop(
        "doc", "start", "end"
    )


def _explode_band_keys(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", explode("keys").alias("bucket"))


def _compute_paragraph_signatures(
    text: bytes, hasher: MinHasher, shingle_words: int, min_words: int
) -> tuple:
    """Return parallel arrays of paragraph starts, ends (including the newline), shingle set digests and band keys."""
    starts = []
    ends = []
    words = []
    shingle_slices = []
    offset = 0
    for line in text.lower().split(b"\n"):
        if len(line_words := line.split()) >= min_words:
            starts.append(offset)
            ends.append(min(offset + len(line) + 1, len(text)))
            shingle_slices.append(
                slice(len(words), len(words) + len(line_words) - shingle_words + 1)
            )
            words += line_words
        offset += len(line) + 1
    shingles = window_hashes(hash_strings(words), shingle_words)
    hash_sets = [distinct(shingles[shingle_slice]) for shingle_slice in shingle_slices]
    return (
        starts,
        ends,
        [xxh3_128_digest(hash_set) for hash_set in hash_sets],
        list(hasher.keys(hash_sets)),
    )


def _find_duplicate_excerpts(
    texts: DataFrame, passage_words: int, workspace: Workspace
) -> DataFrame:
    """Return ``(place, first)`` for excerpts with colliding minimizer hashes, verifying matches by content digest."""
    excerpt_arrays = map_texts(
        "text",
        lambda text: _extract_excerpts(text, passage_words),
        _EXCERPT_ARRAYS_SCHEMA,
    )
    excerpts = workspace.stash(inline_arrays(texts, excerpt_arrays, "doc"), "excerpts")
    shared_keys = workspace.stash(
        excerpts.groupBy("key").count().where("count > 1").drop("count"), "shared"
    )
    candidates = workspace.stash(
        _with_location(excerpts.join(shared_keys, "key", "left_semi")), "colliding"
    )
    first_occurrences = workspace.stash(
        candidates.groupBy("key", "digest").agg(F.min("place").alias("first")), "firsts"
    )
    return candidates.join(first_occurrences, ["key", "digest"]).select(
        "place", "first"
    )


def _extract_excerpts(text: bytes, passage_words: int) -> tuple:
    """Select the minimizer excerpt from each window of ``passage_words`` words.

    An excerpt covers two thirds of a window. Returns parallel arrays of starts, ends, hash keys and content digests.
    """
    excerpt_words = passage_words - passage_words // 3
    words = word_hashes(text)
    hashes = window_hashes(words, excerpt_words)
    start_indices = minimizers(hashes, passage_words - excerpt_words + 1)
    start_indices = start_indices[run_starts(start_indices)]
    packed = words.tobytes()
    digests = hash_strings(
        [
            packed[8 * start : 8 * (start + excerpt_words)]
            for start in start_indices.tolist()
        ]
    )
    starts, ends = true_runs(np.frombuffer(text.translate(_WORD_BYTE_TABLE), bool))
    offsets = np.array(
        [starts[start_indices], ends[start_indices + excerpt_words - 1]], np.int32
    )
    return *offsets, hashes[start_indices].view(np.int64), digests.view(np.int64)


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate paragraphs and passages removed, plus removed byte and span counts."""
    return remove_repeated_paragraphs(read_corpus(spark, data_dir)).select(
        "doc_id",
        total_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        "source_ids",
        "text",
    )
