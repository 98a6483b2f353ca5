"""Data quality tests for bronze batches. A batch is published to silver in full if all tests pass, or not at all."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from wishlake.datasets import create_lake_from_folder
from wishlake.functions.values import usable_amount
from wishlake.lake import BRONZE, LOGS, SILVER, Lake, Table
from wishlake.operators.columns import empty_frame, union_by_name
from wishlake.plans.maintenance import expect_row_count
from wishlake.plans.silver import LISTINGS, clean_listings
from wishlake.sources.bronze import BATCH_ID

AUDIT_LOG = "audits"
AUDITED_LISTINGS = "listings_audited"

# Maps bronze rows to ``batch_id`` and ``failed_rows``. A batch may have zero or more result rows, which are summed.
DataTest = Callable[[DataFrame], DataFrame]


def make_condition_test(failure_condition: Column) -> DataTest:
    """Build a test that fails rows matching ``failure_condition``."""
    return lambda df: _count_failed_rows(df.where(failure_condition))


def make_accepted_values_test(column: str, accepted_values: DataFrame) -> DataTest:
    """Build a test that fails rows whose ``column`` is non-null and not in the single-column ``accepted_values``."""
    return lambda df: _count_failed_rows(df.where(isnotnull(column)), column).join(
        accepted_values.toDF(column), column, "left_anti"
    )


def make_uniqueness_test(column: str) -> DataTest:
    """Build a test that fails every row whose ``column`` value is duplicated within its batch."""
    return lambda df: _count_failed_rows(df, column).where("failed_rows > 1")


def default_listing_tests(lake: Lake) -> dict[str, DataTest]:
    """Return the default data quality tests for a batch of listings."""
    wishlists, categories = (
        lake.table(BRONZE, name).read() for name in ("wishlists", "categories")
    )
    return {
        "ids_present": make_condition_test(
            isnull("wishlist_id") | isnull("product_id")
        ),
        "valid_price": make_condition_test(
            isnotnull("price") & usable_amount("price").isNull()
        ),
        "known_wishlist": make_accepted_values_test(
            "wishlist_id", wishlists.select("wishlist_id")
        ),
        "known_category": make_accepted_values_test(
            "category", categories.where("parent_id IS NULL").select("category_name")
        ),
        "unique_document": make_uniqueness_test("_id"),
    }


def audit_batches(
    df: DataFrame, tests: Mapping[str, DataTest], limit_percent: float
) -> DataFrame:
    """Count total and failed rows per batch and test. A test passes if at most ``limit_percent`` of the rows fail."""
    if not tests:
        raise ValueError("An audit needs at least one test")
    batch_sizes = _count_failed_rows(df).select(
        "batch_id",
        explode(lit(list(tests))).alias("test_name"),
        col("failed_rows").alias("batch_rows"),
    )
    failures = [
        test(df).withColumn("test_name", lit(name)) for name, test in tests.items()
    ]
    results = (
        union_by_name([batch_sizes, *failures])
        .groupBy("batch_id", "test_name")
        .agg(
            F.sum("batch_rows").alias("batch_rows"),
            zeroifnull(F.sum("failed_rows")).alias("failed_rows"),
        )
    )
    return results.withColumn(
        "passed", 100 * col("failed_rows") <= limit_percent * col("batch_rows")
    )


def run_audit(
    lake: Lake,
    run_id: str,
    tests: Mapping[str, DataTest] | None = None,
    limit_percent: float = 5,
) -> DataFrame:
    """Audit the bronze listings, log the results once per ``run_id``, and sync silver to only the passing batches.

    Returns the run's results with each batch's ``published_rows``. A failed batch stays in bronze and is retested on
    the next run.
    """
    bronze_df = lake.table(BRONZE, LISTINGS).read()
    log = lake.table(LOGS, AUDIT_LOG)
    audit_df = audit_batches(
        bronze_df,
        default_listing_tests(lake) if tests is None else tests,
        limit_percent,
    )
    log.append(audit_df.withColumn("run_id", lit(run_id)), batch=run_id)
    results = log.read_batch(run_id).drop("run_id")

    silver = lake.table(SILVER, AUDITED_LISTINGS)
    # Safe to collect: one row per batch, regardless of batch size.
    batch_results = results.groupBy("batch_id", "batch_rows").agg(
        bool_and("passed").alias("passed")
    )
    expected_counts = dict(
        batch_results.where("passed").select("batch_id", "batch_rows").collect()
    )
    changed_batches = {
        batch
        for batch, _ in expected_counts.items()
        ^ dict(_count_published_rows(silver).collect()).items()
    }
    if changed_batches or not silver.exists():
        batches_to_publish = sorted(changed_batches & expected_counts.keys())
        passed_df = bronze_df.where(col(BATCH_ID).isin(batches_to_publish)).withColumn(
            "batch_id", col(BATCH_ID)
        )
        check = expect_row_count(
            sum(expected_counts[batch] for batch in batches_to_publish)
        )
        silver.replace_partitions(
            clean_listings(passed_df.hint("rebalance", "batch_id")),
            "batch_id",
            changed_batches,
            check=check,
        )
    return results.join(_count_published_rows(silver), "batch_id", "left").fillna(
        {"published_rows": 0}
    )


def _count_failed_rows(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(col(BATCH_ID).alias("batch_id"), *group_cols).agg(
        count("*").alias("failed_rows")
    )


def _count_published_rows(silver: Table) -> DataFrame:
    df = (
        silver.read()
        if silver.exists()
        else empty_frame(silver.spark, "batch_id bigint")
    )
    return df.groupBy("batch_id").agg(count("*").alias("published_rows"))


def audit_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each listings batch, publish those with a failure rate of at most 5% per test, and return all results."""
    return run_audit(
        create_lake_from_folder(
            spark, data_dir, "bronze_listings", "wishlists", "categories"
        ),
        run_id="first",
    )


AUDIT_AND_PUBLISH_SQL = """
    WITH marked AS (
        SELECT _airbyte_batch_id AS batch_id, wishlist_id IS NULL OR product_id IS NULL AS ids_present,
               (NOT (isfinite(price) AND price > 0)) IS TRUE AS valid_price,
               wishlist_id IS NOT NULL AND NOT EXISTS (FROM wishlists WHERE wishlist_id = listing.wishlist_id)
                   AS known_wishlist,
               category IS NOT NULL
                   AND NOT EXISTS (FROM categories WHERE parent_id IS NULL AND category_name = category)
                   AS known_category,
               count(*) OVER (PARTITION BY _airbyte_batch_id, _id) > 1 AS unique_document
        FROM bronze_listings AS listing),
    results AS (
        SELECT batch_id, test_name, count(*) AS batch_rows, count(*) FILTER (breaks) AS failed_rows,
               100 * failed_rows <= 5 * batch_rows AS passed
        FROM (UNPIVOT marked ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME test_name VALUE breaks)
        GROUP BY batch_id, test_name)
    SELECT *, if(bool_and(passed) OVER (PARTITION BY batch_id), batch_rows, 0) AS published_rows FROM results
"""
