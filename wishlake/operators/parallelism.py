"""Helpers for inspecting and tuning task parallelism."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    monotonically_increasing_id,
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. Avoids ``DataFrame.inputFiles``, which fetches every path from the JVM."""
    return len(df._jdf.inputFiles())


def ensure_parallelism(df: DataFrame, min_rows_per_task: int) -> DataFrame:
    """Repartition a file scan that would leave most cores idle. Use before expensive per-row operations.

    A Parquet row group cannot be split, so a single-file daily export is read by one task regardless of cluster size.
    A table with at least as many files as there are cores is returned unchanged, without triggering a job.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if count_input_files(df) >= num_cores:
        return df
    # On a file scan, these ids are stable across task retries. The low 33 bits are the row index within a partition.
    row_id = monotonically_increasing_id()
    is_first_row = col("position") % 2**33 == 0
    num_rows, nonempty_partitions = (
        df.select(row_id.alias("position"))
        .agg(count("*"), count_if(is_first_row))
        .first()
    )
    num_tasks = min(num_cores, num_rows // min_rows_per_task)
    if num_tasks <= 2 * nonempty_partitions:
        return df
    # Keep adjacent rows together to avoid small files when the output is partitioned like the input.
    return df.repartitionById(
        num_tasks,
        (floor(row_id / math.ceil(num_rows / num_tasks)) % num_tasks).cast("int"),
    )
