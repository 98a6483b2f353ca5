"""Utilities for text spans, each defined by a zero-based start offset and an exclusive end offset."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    lit,
    size,
    struct,
    when,
)

from wishlake.llm.batches import utf8

SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def merge_spans_column(spans: Column) -> Column:
    """Apply ``merge_spans`` to a column of span arrays."""

    @arrow_udf(SPANS_TYPE)
    def merge_spans_udf(span_arrays: pa.Array) -> pa.Array:
        return pa.array(
            [merge_spans(_spans_to_tuples(row_spans)) for row_spans in span_arrays],
            _ARROW_SPANS_TYPE,
        )

    return merge_spans_udf(spans)


def bytes_outside(text: Column | str, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a text and return the exact UTF-8 bytes that remain."""
    return coalesce(_remove_spans(text, spans, whole_characters=False), utf8(text))


def text_outside(text: Column | str, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a text, dropping any character that a span partially covers."""
    return coalesce(
        _remove_spans(text, spans, whole_characters=True).cast("string"), text
    )


def _remove_spans(text: Column | str, spans: Column, whole_characters: bool) -> Column:
    """Remove spans from a text. Texts with no spans are not serialized to Python and return null."""

    def remove_ranges(data: bytes, ranges: list[tuple[int, int]]) -> bytes:
        offsets = [0, *(offset for pair in ranges for offset in pair), len(data)]
        parts = (
            data[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_arrays: pa.Array) -> pa.Array:
        rows = zip(texts, span_arrays, strict=True)
        return pa.array(
            [
                (
                    remove_ranges(data.as_py(), _spans_to_tuples(row_spans))
                    if data.is_valid
                    else None
                )
                for data, row_spans in rows
            ],
            "binary",
        )

    return remove_spans_udf.asNondeterministic()(
        when(size(spans) > 0, utf8(text)), spans
    )


def _spans_to_tuples(spans: pa.ListScalar) -> list[tuple[int, int]]:
    starts, ends = spans.values.flatten()
    return list(zip(starts.to_numpy().tolist(), ends.to_numpy().tolist(), strict=True))
