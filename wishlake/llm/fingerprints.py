"""Bottom-k document sketches: the ``k`` smallest shingle hashes, stored as a sorted array.

The ``k`` smallest hashes across two sketches form the sketch of the union of their sets, and a uniform sample of it.
Partial sketches therefore merge losslessly, and all estimates are native Spark expressions. Estimates are exact for
sets of fewer than ``k`` shingles, and null for a null sketch. Only compare sketches built with the same parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    isnotnull,
    lit,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from wishlake.llm.batches import map_texts
from wishlake.llm.hashing import shingle_set
from wishlake.llm.rows import unique_column_name

SKETCH_SIZE = 128
_HASH_RANGE = float(2**63)


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of a text.

    A text shorter than ``shingle_words`` is a single shingle. A null, empty or blank text has an empty sketch.
    """
    return map_texts(
        text,
        lambda data: (shingle_set(data, shingle_words)[:k] >> 1).view(np.int64),
        "array<long>",
    )


def fingerprint(sketch_col: Column | str) -> Column:
    """Serialise a sketch to a string for storage or grouping, using 16 hex digits per hash."""
    return array_join(
        transform(sketch_col, lambda value: lpad(F.hex(value), 16, "0")), ""
    )


def parse_fingerprint(fingerprint_col: Column | str) -> Column:
    """Parse a fingerprint string back into a sketch."""
    hashes = regexp_extract_all(fingerprint_col, lit(".{16}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, 10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add ``sketch``, ``fingerprint`` and ``n_shingles`` (estimated distinct shingle count) for each text."""
    sketched = docs.withColumn("sketch", sketch("text", k, shingle_words))
    return sketched.withColumns(
        {
            "fingerprint": fingerprint("sketch"),
            "n_shingles": estimate_distinct_count("sketch", k),
        }
    )


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches_by(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return ``keys`` and the merged ``sketch`` of each group, such as the pages of a site. Null keys are retained.

    Each task keeps only the ``k`` smallest values per group before the shuffle, regardless of group size.
    """
    rank_col = unique_column_name(sketches, "_rank")
    hashes = sketches.select(*keys, explode_outer("sketch").alias("sketch")).distinct()
    rank_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("sketch"))
    bottom_k = hashes.withColumn(rank_col, row_number().over(rank_window)).where(
        col(rank_col) <= k
    )
    return bottom_k.groupBy(*keys).agg(
        sort_array(collect_list("sketch")).alias("sketch")
    )


def estimate_distinct_count(sketch_col: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the k-th smallest hash. The relative error is about 1 / sqrt(k)."""
    return when(size(sketch_col) < k, size(sketch_col)).otherwise(
        (k - 1) * _HASH_RANGE / (get(sketch_col, k - 1) + 1.0)
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sets, from 0 to 1. Two empty sets have similarity 1."""
    n_common = size(array_intersect(left, right))
    return _safe_ratio(
        n_common,
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - n_common,
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that are also in ``reference``. An empty ``query`` gives 1.

    Returns null if the reference set is so much larger that no ``query`` hash falls within its sketch's range.
    """
    estimate = try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )
    return when((size(query) == 0) & isnotnull(reference), 1.0).otherwise(estimate)


def _count_comparable_hashes(left: Column | str, right: Column | str, k: int) -> Column:
    """Count the hashes in ``left`` that fall within the range where ``right`` retains every hash of its set."""
    return size(
        F.filter(left, lambda value: (size(right) < k) | (value <= get(right, k - 1)))
    )


def _safe_ratio(count: Column, total: Column) -> Column:
    return when(count.isNotNull(), coalesce(try_divide(count, total), lit(1.0)))
