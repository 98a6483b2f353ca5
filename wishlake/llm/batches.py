"""Helpers for applying Python functions to Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 * 2**20

Built = TypeVar("Built")


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(coalesce(text).cast("binary"), lit(b""))


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield a binary array as lists of about ``chunk_bytes`` bytes, to limit the Python objects held in memory."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end].to_pylist()


def map_chunks(
    text: Column | str,
    func: Callable[[list[bytes]], Iterable],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts. It must return structs as tuples and arrays as lists or ndarrays."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(list(func(chunk)), arrow_type)
                for chunk in iter_chunks(texts, chunk_bytes)
            ]
        )

    # The UDF is deterministic; the flag stops Catalyst from duplicating it in every filter on its result.
    return arrow_udf(map_batch, spark_type).asNondeterministic()(utf8(text))


def map_texts(
    text: Column | str, func: Callable[[bytes], Any], result_type: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text in a column."""
    return map_chunks(text, lambda texts: map(func, texts), result_type)


def lazy_per_task(factory: Callable[[], Built]) -> Callable[[], Built]:
    """Return a getter that lazily initializes a large, mutable or unpicklable object once per task."""
    cached: list[Built] = []

    def get() -> Built:
        if not cached:
            cached.append(factory())
        return cached[0]

    return get


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` without splitting a key. All but the last batch have at least ``min_rows``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        start = 0
        for end in run_starts(pending[key].to_numpy()).tolist():
            if end - start >= min_rows:
                yield pending.slice(start, end - start)
                start = end
        pending = pending.slice(start)
    if pending is not None and len(pending):
        yield pending


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    boundaries = (padded[1:] != padded[:-1]).nonzero()[0]
    return boundaries[::2], boundaries[1::2]
