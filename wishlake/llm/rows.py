"""Helpers for reading documents, building document keys and adding result columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    struct,
    xxhash64,
)

from wishlake.datasets import read_table
from wishlake.llm.batches import utf8
from wishlake.operators.columns import require_columns
from wishlake.operators.parallelism import ensure_parallelism

# Placeholder for null IDs that sorts after all other IDs.
NULL_ID_SENTINEL = 2**63 - 1

DeriveColumns = Callable[[Column], Mapping[str, Column]]


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if a single input file would limit processing to one core."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents"), min_rows_per_task=1_000
    )


def doc_key() -> Column:
    """Build a document key that sorts by ID. The text hash distinguishes rows with null or duplicate IDs."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64(utf8("text")).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc`` key and binary ``text`` to avoid name collisions with other columns."""
    require_columns(docs, ["doc_id", "text"])
    return docs.select(doc_key().alias("doc"), utf8("text").alias("text"))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a holdout fold from 0 to ``num_folds - 1``, based only on its ID."""
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, result: Column, derive: DeriveColumns
) -> DataFrame:
    """Compute ``result`` once per row, then add or replace the columns that ``derive`` builds from it."""
    result_col = unique_column_name(docs, "_result")
    return (
        docs.withColumn(result_col, result)
        .withColumns(dict(derive(col(result_col))))
        .drop(result_col)
    )


def filter_by_result(
    docs: DataFrame, result: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows whose ``result``, computed once per row, satisfies ``predicate``. The schema is unchanged."""
    result_col = unique_column_name(docs, "_result")
    return (
        docs.withColumn(result_col, result)
        .where(predicate(col(result_col)))
        .drop(result_col)
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, derive: DeriveColumns
) -> DataFrame:
    """Left join ``results`` on the document key and add the columns returned by ``derive``.

    ``derive`` receives the matching result row as a struct, which is null for unmatched documents.
    """
    join_key = unique_column_name(docs, "_doc")
    result_col = unique_column_name(docs, "_finding")
    result_structs = results.select(
        col("doc").alias(join_key),
        struct(*results.drop("doc").columns).alias(result_col),
    )
    joined = docs.withColumn(join_key, doc_key()).join(result_structs, join_key, "left")
    return joined.withColumns(dict(derive(col(result_col)))).drop(join_key, result_col)


def inline_arrays(df: DataFrame, arrays: Column, *keep_cols: str) -> DataFrame:
    """Explode a struct of equal-length arrays into one row per index, retaining ``keep_cols``."""
    flattened = df.select(*keep_cols, arrays.alias("_arrays")).select(
        *keep_cols, "_arrays.*"
    )
    return flattened.select(
        *keep_cols, inline(arrays_zip(*flattened.columns[len(keep_cols) :]))
    )
