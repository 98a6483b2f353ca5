"""Column and schema helpers for jobs that require some columns and pass the rest through."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, xxhash64
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a table's schema does not meet a job's requirements."""


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including any dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Fail fast with a ``SchemaError`` listing all missing columns. Matching is case-insensitive, as in Spark."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise SchemaError(f"Missing required columns: {', '.join(missing_cols)}")


def drop_matching(df: DataFrame, substring: str) -> DataFrame:
    """Drop top-level columns whose name contains ``substring`` (case-sensitive)."""
    return df.select(*(quoted(name) for name in df.columns if substring not in name))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    With a plain ``withColumn``, Catalyst inlines the expression into every filter on the column. Wrapping it in a
    generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def row_hash(df: DataFrame) -> Column:
    """Return a row hash for distributing rows evenly. Skips map and variant columns, which Spark cannot hash."""
    return xxhash64(
        *(
            quoted(name)
            for name, dtype in df.dtypes
            if not re.search("map<|variant", dtype)
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. Unlike one from ``createDataFrame``, it starts no Python workers when evaluated."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def widen_schema(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns from ``incoming`` to ``existing``. Raises ``SchemaError`` if a shared column changes type."""
    types = {field.name.lower(): field.dataType.simpleString() for field in existing}
    for field in incoming:
        new_type = field.dataType.simpleString()
        if types.get(field.name.lower(), new_type) != new_type:
            raise SchemaError(
                f"Column {field.name} is stored as {types[field.name.lower()]}, not {new_type}"
            )
    return StructType(
        existing.fields
        + [field for field in incoming if field.name.lower() not in types]
    )
