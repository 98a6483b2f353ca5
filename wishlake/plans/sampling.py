"""Build a development lake from sampled wish lists and all their related rows, preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wishlake.datasets import create_empty_lake, create_lake_from_folder
from wishlake.lake import BRONZE, Lake
from wishlake.operators.joins import lookup_join

_HASH_BUCKETS = 2**32

SAMPLE_CONTENTS = """
    SELECT wishlist_id, coalesce(listings, 0) AS listings, coalesce(watches, 0) AS watches
    FROM bronze_wishlists
    LEFT JOIN (SELECT wishlist_id, count(*) AS listings FROM bronze_listings GROUP BY ALL) USING (wishlist_id)
    LEFT JOIN (SELECT wishlist_id, count(*) AS watches FROM bronze_price_watches GROUP BY ALL) USING (wishlist_id)
"""


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return a hash-based predicate that samples about ``fraction`` of keys, regardless of row order or file layout."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be between 0 and 1, not {fraction}")
    return pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS)) < fraction * _HASH_BUCKETS


def copy_sample(source: Lake, target: Lake, fraction: float, seed: int) -> None:
    """Copy a sample of wish lists from ``source`` to ``target``, with all their listings and price watches."""
    if source.root == target.root:
        raise ValueError("The sample would replace the tables that it is taken from")
    sampled_wishlists = target.table(BRONZE, "wishlists")
    sampled_wishlists.overwrite(
        source.table(BRONZE, "wishlists")
        .read()
        .where(is_sampled("wishlist_id", fraction, seed))
    )
    for name in ("listings", "price_watches"):
        # The hash predicate filters rows at the scan, so the semi join only has to drop orphaned rows.
        sampled_df = (
            source.table(BRONZE, name)
            .read()
            .where(is_sampled("wishlist_id", fraction, seed))
        )
        matched_df = lookup_join(
            sampled_df,
            sampled_wishlists.read().select("wishlist_id"),
            "wishlist_id",
            "left_semi",
        )
        target.table(BRONZE, name).overwrite(matched_df)


def sample_dev_lake(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Populate a development lake and return the listing and price watch counts for each sampled wish list."""
    dev_lake = create_empty_lake(spark)
    prod_lake = create_lake_from_folder(
        spark, data_dir, "wishlists", "bronze_listings", "price_watches"
    )
    copy_sample(prod_lake, dev_lake, fraction, seed)
    return dev_lake.sql(SAMPLE_CONTENTS)
