"""Approximate aggregations using bounded-size sketches, for dashboards over very large tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from wishlake.datasets import create_lake_from_folder
from wishlake.lake import BRONZE, REPORTS, Lake, Table
from wishlake.reports.facts import priced, read_listings
from wishlake.sources.bronze import load_month

# A HyperLogLog sketch of 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def publish_reach_sketches(lake: Lake) -> Table:
    """Write HyperLogLog sketches of product IDs and wish-list IDs for each category and load month."""
    grouped = (
        lake.table(BRONZE, "listings")
        .read()
        .groupBy("category", load_month().alias("load_month"))
    )
    sketch_table = lake.table(REPORTS, "reach_sketches")
    sketch_table.overwrite(
        grouped.agg(
            count("*").alias("listings"),
            hll_sketch_agg("product_id", SKETCH_PRECISION).alias("products"),
            hll_sketch_agg("wishlist_id", SKETCH_PRECISION).alias("wishlists"),
        )
    )
    return sketch_table


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product and wish-list counts by category and month. All-time totals have a null month."""
    return sketches.groupingSets(
        [["category", "load_month"], ["category"]], "category", "load_month"
    ).agg(
        F.sum("listings").alias("listings"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
        hll_sketch_estimate(hll_union_agg("wishlists")).alias("approx_wishlists"),
    )


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate percentiles of valid prices by category and load month. Each estimate is an observed price."""
    grouped = priced(listings).groupBy("category", load_month().alias("load_month"))
    estimates = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return grouped.agg(
        count("*").alias("priced"),
        *(get(estimates, index).alias(name) for index, name in enumerate(QUANTILES)),
    )


def heavy_hitters(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return each ``item`` making up at least ``share`` of the non-null values, and none below ``share - tolerance``.

    The error in ``count`` is at most ``tolerance`` times the exact ``total``. Runs in a single pass, with memory usage
    determined only by ``tolerance``: a frequent-items sketch tracking m items has an error below 3.5 / m of the total.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("Expected 0 < tolerance < share <= 1")
    max_items_tracked = lit(math.ceil(10 / tolerance))
    top_k = lit(math.ceil(2 / share))
    grouped = df.where(isnotnull(column)).groupBy(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    )
    partial_sketches = grouped.agg(
        call_function("approx_top_k_accumulate", column, max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input returns no rows; a global aggregation would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("total"),
    )
    candidates = merged.select(
        inline(call_function("approx_top_k_estimate", "sketch", top_k)), "total"
    )
    return candidates.where(col("count") >= (share - tolerance / 2) * col("total"))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reach sketches and use them to estimate monthly and all-time distinct counts."""
    return reach_from_sketches(
        publish_reach_sketches(
            create_lake_from_folder(spark, data_dir, "bronze_listings")
        ).read()
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price percentiles for each category and month."""
    return price_quantiles(read_listings(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.2% of crawled listings."""
    frequent_products = heavy_hitters(
        read_listings(spark, data_dir), "product_id", share=0.002, tolerance=0.001
    )
    return frequent_products.toDF("product_id", "approx_listings", "total_listings")
