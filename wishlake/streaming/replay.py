"""Replay a stored table through an incremental job to backfill that job's target table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_date, zeroifnull

from wishlake.datasets import read_table
from wishlake.lake.parquet import stream_parquet_glob
from wishlake.scratch import new_scratch_path
from wishlake.sources.bronze import load_date

DELIVERIES = 3

_MIN_ROWS_PER_FILE = 10_000


def replay(
    history_df: DataFrame,
    order_col: Column,
    columns: list[str],
    job: Callable[[DataFrame], None],
    num_deliveries: int = DELIVERIES,
) -> None:
    """Split ``history_df`` into file deliveries ordered by the integer ``order_col``, and run ``job`` after each.

    Only ``columns`` are streamed. Rows with the same ``order_col`` value are in the same delivery. Each run is a new
    streaming query that resumes from the checkpoint.
    """
    spark = history_df.sparkSession
    row_count, min_value, max_value = history_df.agg(
        count("*"), zeroifnull(F.min(order_col)), zeroifnull(F.max(order_col))
    ).first()
    bounds = [
        min_value + (max_value + 1 - min_value) * i // num_deliveries
        for i in range(1, num_deliveries)
    ]
    delivery_id = sum(((order_col >= bound).cast("int") for bound in bounds), lit(0))

    # Write about one file per core for each delivery, so that every run can use all cores.
    rows_per_file = max(
        _MIN_ROWS_PER_FILE,
        row_count // (num_deliveries * spark.sparkContext.defaultParallelism),
    )
    staging_path = new_scratch_path(spark, "inbox")
    staged_df = history_df.select(*columns, delivery_id.alias("delivery"))
    staged_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        staging_path, partitionBy="delivery"
    )
    for num_delivered in range(1, num_deliveries + 1):
        partition_dirs = ",".join(f"delivery={i}" for i in range(num_delivered))
        job(
            stream_parquet_glob(
                spark,
                f"{staging_path}/{{{partition_dirs}}}",
                staged_df.drop("delivery").schema,
            )
        )


def replay_listings(
    spark: SparkSession,
    data_dir: str,
    columns: list[str],
    job: Callable[[DataFrame], None],
) -> None:
    """Replay the bronze listings in ``data_dir`` in load date order, never splitting a date across deliveries."""
    replay(
        read_table(spark, data_dir, "bronze_listings"),
        unix_date(load_date()),
        columns,
        job,
    )
