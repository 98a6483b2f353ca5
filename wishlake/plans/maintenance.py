"""Table maintenance: compaction, deduplication and inventory."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    floor,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    substring_index,
    to_date,
    xxhash64,
)

from wishlake.datasets import create_lake_from_folder
from wishlake.lake import BRONZE, Lake, Table
from wishlake.operators.columns import empty_frame
from wishlake.operators.joins import join_on
from wishlake.operators.merge import latest_per_key
from wishlake.sources.bronze import BATCH_ID, DELIVERY_ID, EMITTED_AT, load_month

TARGET_FILE_BYTES = 256 * 2**20

_COMPACTION = "compaction"
_COMPACTED_PREFIX = "compacted-"
_INVENTORY_SCHEMA = (
    "zone_name string, table_name string, column_count int, row_count bigint"
)


class RowCountError(RuntimeError):
    """Raised when a rewrite does not preserve the expected row count."""


def expect_row_count(expected: int) -> Callable[[DataFrame], None]:
    """Build a row count check for ``Table.overwrite``. The count reads only the written Parquet files' footers."""

    def check(written_df: DataFrame) -> None:
        actual = written_df.count()
        if actual != expected:
            raise RowCountError(
                f"Wrote {actual} rows in place of {expected}; nothing was published"
            )

    return check


def compact_by_month(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    timestamp_col: str = EMITTED_AT,
) -> None:
    """Incrementally compact a table into monthly partitions with files of roughly the target size.

    Only months with new rows are rewritten, or all months if the target size has changed. Readers switch to the new
    files atomically. Batch metadata is preserved, so re-ingesting an existing batch is still a no-op.
    """
    if target_file_bytes < 1:
        raise ValueError("The target file size must be positive")
    layout = f"{target_file_bytes} bytes by month of {timestamp_col}"
    is_same_layout = table.current().notes.get(_COMPACTION) == layout

    def needs_compaction(partition: str | None) -> bool:
        return not (
            is_same_layout and partition and partition.startswith(_COMPACTED_PREFIX)
        )

    if not (uncompacted_part := table.part(needs_compaction)):
        return
    day = coalesce(to_date(timestamp_col).cast("string"), lit(""))
    month_partition = concat(lit(_COMPACTED_PREFIX), substring_index(day, "-", 2))
    affected_partitions = (
        {
            row[0]
            for row in table.read_part(uncompacted_part)
            .select(month_partition)
            .distinct()
            .collect()
        }
        if is_same_layout
        else ()
    )
    part_to_rewrite = table.part(
        lambda partition: needs_compaction(partition)
        or partition in affected_partitions
    )

    df = table.read_part(part_to_rewrite).withColumn("_day", day)
    daily_counts = dict(df.groupBy("_day").count().collect())
    total_rows = sum(daily_counts.values())
    if not total_rows:
        return
    assignments, num_files = _assign_days_to_files(
        daily_counts,
        max(1, target_file_bytes * total_rows / table.size(part_to_rewrite)),
    )
    # Safe to broadcast: one row per day, regardless of table size.
    assignments_df = table.spark.createDataFrame(pa.Table.from_pylist(assignments))

    # Distribute each day's rows by hashing their position, so duplicate rows are also spread across files.
    row_offset = col("_first_place") + pmod(
        xxhash64(monotonically_increasing_id()), "_day_rows"
    )
    file_index = (col("_first_file") + floor(row_offset / col("_file_rows"))).cast(
        "int"
    )
    repartitioned_df = join_on(df, broadcast(assignments_df), ["_day"]).repartitionById(
        num_files, file_index
    )
    table.rewrite(
        part_to_rewrite,
        repartitioned_df.drop(*assignments_df.columns),
        month_partition,
        {_COMPACTION: layout},
        expect_row_count(total_rows),
    )


def _assign_days_to_files(
    daily_counts: dict[str, int], max_rows_per_file: float
) -> tuple[list[dict], int]:
    """Assign sorted days to equally sized files within each month, so load time filters can skip most files."""
    assignments, num_files = [], 0
    for _, month_days in groupby(
        sorted(daily_counts), key=lambda day: day.rpartition("-")[0]
    ):
        counts = {day: daily_counts[day] for day in month_days}
        month_rows = sum(counts.values())
        month_files = math.ceil(month_rows / max_rows_per_file)
        month_layout = {
            "_first_file": num_files,
            "_file_rows": math.ceil(month_rows / month_files),
        }
        for (day, count), end_offset in zip(
            counts.items(), accumulate(counts.values()), strict=True
        ):
            assignments.append(
                {
                    "_day": day,
                    "_day_rows": count,
                    "_first_place": end_offset - count,
                    **month_layout,
                }
            )
        num_files += month_files
    return assignments, num_files


def summarize_monthly_layout(table: Table) -> DataFrame:
    """Return a bronze table's row, delivery, batch and file counts and its load time range for each load month."""
    df = table.read().withColumn("load_month", load_month())
    delivery_counts = df.groupBy("load_month").agg(
        count_distinct(DELIVERY_ID).alias("deliveries")
    )
    # Pre-aggregate first: with multiple distinct counts, Spark expands every input row once per count.
    with_file_df = df.select(
        "load_month", BATCH_ID, EMITTED_AT, input_file_name().alias("file")
    )
    file_stats = with_file_df.groupBy("load_month", BATCH_ID, "file").agg(
        F.count("*").alias("rows"),
        F.min(EMITTED_AT).alias("first"),
        F.max(EMITTED_AT).alias("last"),
    )
    monthly_stats = file_stats.groupBy("load_month").agg(
        F.sum("rows").alias("listings"),
        count_distinct(BATCH_ID).alias("batches"),
        F.min("first").alias("first_emitted_at"),
        F.max("last").alias("last_emitted_at"),
        count_distinct("file").alias("data_files"),
    )
    return monthly_stats.join(delivery_counts, "load_month").select(
        "load_month", "listings", "deliveries", *monthly_stats.columns[2:]
    )


def get_latest_deliveries(bronze_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each document, with all columns and a count of its distinct ``deliveries``.

    Full rows are shuffled only once. The distinct count needs two shuffles, so it runs separately on just two columns.
    """
    delivery_counts = bronze_df.groupBy("_id").agg(
        count_distinct(DELIVERY_ID).alias("deliveries")
    )
    latest_df = latest_per_key(bronze_df, ["_id"], [EMITTED_AT, DELIVERY_ID])
    return join_on(latest_df, delivery_counts, ["_id"], "left")


def publish_latest_deliveries(lake: Lake, name: str = "listings") -> Table:
    latest_table = lake.table(BRONZE, f"{name}_latest")
    latest_table.overwrite(get_latest_deliveries(lake.table(BRONZE, name).read()))
    return latest_table


def build_table_inventory(lake: Lake) -> DataFrame:
    """Register every stored table for SQL queries and return each table's column and row counts."""
    table_stats = []
    for zone, name in lake.expose():
        df = lake.table(zone, name).read()
        table_stats.append(
            df.select(lit(zone), lit(name), lit(len(df.columns)), F.count("*"))
        )
    return reduce(
        DataFrame.union, table_stats, empty_frame(lake.spark, _INVENTORY_SCHEMA)
    )


def dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest delivery of each document in bronze, and return the table's main columns."""
    latest_df = publish_latest_deliveries(
        create_lake_from_folder(spark, data_dir, "bronze_listings")
    ).read()
    return latest_df.select(
        "_id",
        DELIVERY_ID,
        EMITTED_AT,
        "wishlist_id",
        "product_id",
        "price",
        "createdat",
        "availability",
        "deliveries",
    )


DEDUPE_DOCUMENTS_SQL = """
    SELECT _id, _airbyte_ab_id, _airbyte_emitted_at, wishlist_id, product_id, price, createdat, availability,
           count(DISTINCT _airbyte_ab_id) OVER (PARTITION BY _id) AS deliveries
    FROM bronze_listings
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _airbyte_emitted_at DESC, _airbyte_ab_id DESC) = 1
"""
