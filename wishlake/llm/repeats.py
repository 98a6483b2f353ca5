"""Exact substring deduplication by merging the Burrows-Wheeler transforms (BWTs) of corpus shards.

A *window* is any ``min_bytes`` consecutive bytes of a text. A global suffix index would make all tasks interdependent,
so suffixes are first partitioned by content. A window's *anchor* is its minimizer, the substring with the smallest
hash. Identical windows have identical anchors, and consecutive windows that share an anchor form a *chunk*. Spark
partitions chunks by anchor, dropping anchors that occur once and collapsing duplicate chunks into a count. Each task
then builds the BWTs of a few shards of its chunks, merges them, and detects repeats from the longest common prefixes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    struct,
    xxhash64,
)

from wishlake.llm import bwt
from wishlake.llm.batches import map_texts, run_starts, true_runs, utf8, rebatch_by_key
from wishlake.llm.hashing import hash_strings, minimizers, window_hashes
from wishlake.llm.rows import (
    join_doc_results,
    inline_arrays,
    select_keyed_texts,
    read_corpus,
)
from wishlake.llm.spans import (
    bytes_outside,
    spans_or_empty,
    span,
    text_outside,
    total_length,
    merge_spans_column,
)
from wishlake.operators.joins import lookup_join
from wishlake.operators.parallelism import get_shuffle_partitions
from wishlake.scratch import Workspace, stash

SHARDS = 4
PIECES_PER_MERGE = 1_000
# A key is skewed, and gets split, if its distinct chunk count exceeds the per-task average clamped to these limits.
CROWD_LIMITS = (1_000, 50_000)
_WINDOWS_PER_STEP = 2**18
_PIECE_ARRAYS = "key array<long>, digest array<long>, offset array<int>, size array<int>, anchor array<int>"
_PIECE = ["key", "digest"]


def find_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Find all bytes covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. Every occurrence is
    reported, including the first. Adds ``repeated_spans``, the maximal runs of these bytes as UTF-8 byte offsets.

    Null, empty and short texts have no spans. Duplicate rows count as repeats. IDs may be null or duplicated.
    """
    return join_doc_results(
        docs,
        _find_repeat_spans(docs, min_bytes),
        lambda result: {"repeated_spans": spans_or_empty(result["spans"])},
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, including partially covered characters. Preserves nulls."""
    return join_doc_results(
        docs,
        _find_repeat_spans(docs, min_bytes),
        lambda result: {"text": text_outside("text", result["spans"])},
    )


def _find_repeat_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession, "repeats") as workspace:
        chunk_arrays = map_texts(
            "text", lambda text: split_into_chunks(text, min_bytes), _PIECE_ARRAYS
        )
        all_chunks = workspace.stash(
            inline_arrays(texts, chunk_arrays, "doc"), "anchors"
        )
        duplicate_keys = workspace.stash(
            all_chunks.groupBy("key").count().where("count > 1").drop("count"), "shared"
        )
        candidates = workspace.stash(
            all_chunks.join(duplicate_keys, "key", "left_semi"), "places"
        )

        representative = F.min(struct("doc", "offset", "size", "anchor"))
        deduplicated = candidates.groupBy(*_PIECE).agg(
            count("*").alias("copies"), representative.alias("example")
        )
        data = col("text").substr(col("offset") + 1, col("size"))
        with_text = deduplicated.select(*_PIECE, "copies", "example.*").join(
            texts, "doc"
        )
        chunks = with_text.select(*_PIECE, "copies", "anchor", data.alias("data"))

        ranges = _find_repeated_ranges(chunks, min_bytes, (8, 1), workspace)
        doc_span = span(col("offset") + col("start"), col("offset") + col("end"))
        spans = (
            candidates.join(ranges, _PIECE)
            .groupBy("doc")
            .agg(collect_set(doc_span).alias("spans"))
        )
        return stash(
            spans.withColumn("spans", merge_spans_column(col("spans"))), "repeats"
        )


def split_into_chunks(text: bytes, min_bytes: int) -> tuple:
    """Chunk a text into parallel arrays of anchor hash, content hash, offset, size and anchor offset in the chunk."""
    anchor_bytes = max(8, min_bytes // 24 * 8)
    block_results = []
    for block_offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_STEP):
        block = text[block_offset : block_offset + _WINDOWS_PER_STEP + min_bytes - 1]
        byte_ngrams = np.ndarray(len(block) - 7, "<u8", block, strides=(1,)).copy()
        hashes = window_hashes(byte_ngrams, anchor_bytes, covered=8)
        window_anchors = minimizers(hashes, min_bytes - anchor_bytes + 1)
        starts = run_starts(window_anchors)
        ends = np.append(starts[1:], len(window_anchors)) + min_bytes - 1
        digests = hash_strings(
            [
                block[start:end]
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
            ]
        )
        anchors = window_anchors[starts]
        chunk_layout = np.array(
            [starts + block_offset, ends - starts, anchors - starts], np.int32
        )
        block_results.append(
            (hashes[anchors].view(np.int64), digests.view(np.int64), *chunk_layout)
        )
    return (
        tuple(map(np.concatenate, zip(*block_results, strict=True)))
        if block_results
        else ([],) * 5
    )


def _find_repeated_ranges(
    chunks: DataFrame, min_bytes: int, strides: Sequence[int], workspace: Workspace
) -> DataFrame:
    """Return ``(key, digest, start, end)`` for each repeated byte range in the deduplicated chunks.

    The boundaries of a widely duplicated passage produce skewed keys, where one anchor has very many chunks. These are
    split into subchunks of ``strides[0]`` windows, with keys that cover more of each window, recursing down to single
    windows.
    """
    if not strides:
        return _merge_by_key(chunks, min_bytes)
    chunks = workspace.stash(chunks, "pieces")
    skew_threshold = int(
        np.clip(
            chunks.count() // get_shuffle_partitions(chunks.sparkSession), *CROWD_LIMITS
        )
    )
    skewed_keys = workspace.stash(
        chunks.groupBy("key")
        .count()
        .where(col("count") > skew_threshold)
        .drop("count"),
        "crowded",
    )
    if skewed_keys.isEmpty():
        return _merge_by_key(chunks, min_bytes)

    subchunks = workspace.stash(
        _split(
            lookup_join(chunks, skewed_keys, "key", "left_semi"), min_bytes, strides[0]
        ),
        "parts",
    )
    deduplicated = subchunks.groupBy(*_PIECE, "anchor", "data").agg(
        F.sum("copies").alias("copies")
    )
    subchunk_ranges = subchunks.join(
        _find_repeated_ranges(deduplicated, min_bytes, strides[1:], workspace), _PIECE
    )
    skewed_ranges = subchunk_ranges.selectExpr(
        "whole.*", "start + shift AS start", "end + shift AS end"
    )
    return _merge_by_key(
        lookup_join(chunks, skewed_keys, "key", "left_anti"), min_bytes
    ).unionByName(skewed_ranges)


def _split(chunks: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split chunks every ``stride`` windows, aligned on the anchor.

    Each subchunk is keyed by a hash of the bytes common to all windows in its stride.
    """
    last_window = length("data") - min_bytes
    split_points = sequence(
        col("anchor") % stride, last_window + stride - 1, lit(stride)
    )
    split_point = col("cut")
    first = greatest(split_point - stride + 1, lit(0))
    last = least(split_point, last_window)
    data = col("data").substr(first + 1, last - first + min_bytes)
    return chunks.withColumn("cut", explode(split_points)).select(
        struct(*_PIECE).alias("whole"),
        first.alias("shift"),
        xxhash64(
            col("data").substr(split_point + 1, lit(min_bytes - stride + 1))
        ).alias("key"),
        xxhash64(split_point - first, data).alias("digest"),
        "copies",
        (split_point - first).alias("anchor"),
        data.alias("data"),
    )


def _merge_by_key(chunks: DataFrame, min_bytes: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "key", PIECES_PER_MERGE):
            # Distribute similar chunks round-robin across shards to reduce the sorting work in each shard.
            batch = batch.take(
                np.argsort(np.arange(len(batch)) % SHARDS, kind="stable")
            )
            chunk_indices, starts, ends = find_repeated_windows(
                batch["data"].to_pylist(),
                batch["anchor"].to_numpy(),
                batch["copies"].to_numpy(),
                min_bytes,
            )
            columns = [
                *batch.select(_PIECE).take(chunk_indices).columns,
                starts.astype(np.int32),
                ends.astype(np.int32),
            ]
            yield pa.record_batch(columns, names=[*_PIECE, "start", "end"])

    partitioned = chunks.repartition("key").sortWithinPartitions("key")
    return partitioned.mapInArrow(
        merge_partition, "key long, digest long, start int, end int"
    )


def find_repeated_windows(
    chunks: Sequence[bytes], anchors: np.ndarray, counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index, start and end of each run of repeated windows. Chunk ``i`` occurs ``counts[i]`` times.

    Identical windows have the same offset from their anchors, so chunks are encoded as anchor-aligned symbols of up to
    eight bytes. This reduces both the row count and the number of merge passes by up to a factor of eight. A window
    then consists of ``depth`` full symbols plus its leading and trailing *boundary bytes*, which total one symbol.
    """
    width = math.gcd(min_bytes, 8)
    depth = min_bytes // width - 1
    sizes = np.array([len(chunk) for chunk in chunks])
    left_pads = width - anchors % width
    symbol_counts = -((left_pads + sizes) // -width) + 1
    bounds = np.concatenate(([0], np.cumsum(symbol_counts)))
    layout = zip(
        chunks, left_pads.tolist(), (symbol_counts * width).tolist(), strict=True
    )
    padded = b"".join(
        (bytes(left_pad) + chunk).ljust(padded_size)
        for chunk, left_pad, padded_size in layout
    )
    values = np.frombuffer(padded, f"<u{width}").astype(np.uint64)
    symbols = np.unique(values, return_inverse=True)[1] + len(chunks)
    symbols[bounds[1:] - 1] = np.arange(len(chunks))

    shard_bounds = sorted(
        {bounds[len(chunks) * shard // SHARDS] for shard in range(SHARDS + 1)}
    )
    positions, lcp = bwt.merge(
        [
            bwt.transform(symbols[start:end], start)
            for start, end in pairwise(shard_bounds)
        ],
        depth,
    )

    intervals = np.cumsum(lcp < depth)
    chunk_indices = np.repeat(np.arange(len(chunks)), symbol_counts)[positions]
    chunk_offsets = bounds[:-1] * width + left_pads
    remaining_bytes = (
        chunk_offsets[chunk_indices]
        + sizes[chunk_indices]
        - min_bytes
        - positions * width
    )
    mask = (np.bincount(intervals, counts[chunk_indices])[intervals] > 1) & (
        remaining_bytes > -width
    )
    positions = positions[mask]
    intervals = intervals[mask]
    chunk_indices = chunk_indices[mask]
    remaining_bytes = remaining_bytes[mask]

    is_repeat_start = np.zeros(len(padded), bool)
    for prefix_length in range(width):
        starts = positions * width - prefix_length
        suffix_mask = np.uint64(256 ** (width - prefix_length) - 1)
        boundary_bytes = (values[positions - 1] & ~suffix_mask) | (
            values[positions + depth] & suffix_mask
        )
        in_bounds = (starts >= chunk_offsets[chunk_indices]) & (
            remaining_bytes >= -prefix_length
        )
        is_repeat_start[starts[in_bounds]] = (
            _count_occurrences(
                intervals[in_bounds],
                boundary_bytes[in_bounds],
                counts[chunk_indices[in_bounds]],
            )
            > 1
        )
    repeat_starts, repeat_stops = true_runs(is_repeat_start)
    repeat_chunks = np.searchsorted(chunk_offsets, repeat_starts, side="right") - 1
    return (
        repeat_chunks,
        repeat_starts - chunk_offsets[repeat_chunks],
        repeat_stops - 1 + min_bytes - chunk_offsets[repeat_chunks],
    )


def _count_occurrences(
    intervals: np.ndarray, boundary_bytes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """For each row, sum ``counts`` over all rows with the same interval and boundary bytes."""
    keys = intervals << 32 | np.unique(boundary_bytes, return_inverse=True)[1]
    groups = np.unique(keys, return_inverse=True)[1]
    return np.bincount(groups, counts)[groups]


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, and hash the remaining bytes."""
    spans = col("repeated_spans")
    return find_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        length(utf8("text")).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(bytes_outside("text", spans), 256).alias("kept_sha256"),
    )
