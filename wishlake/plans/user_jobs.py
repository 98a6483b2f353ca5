"""User-defined jobs that apply a sequence of DataFrame transformations from a source table to a target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, zeroifnull

from wishlake import duckdb_sql
from wishlake.datasets import create_lake_from_folder
from wishlake.functions.text import slugify
from wishlake.functions.values import is_usable_amount, usable_amount
from wishlake.lake import BRONZE, SILVER, Table

Step = Callable[[DataFrame], DataFrame]


def run_steps(source: Table, steps: Sequence[Step], target: Table) -> DataFrame:
    """Apply ``steps`` to ``source`` in order, overwrite ``target`` and return the stored rows.

    The steps are chained into one Spark plan. If any fails during planning or execution, ``target`` is unchanged.
    """
    df = source.read()
    for step in steps:
        df = df.transform(step)
    target.overwrite(df)
    return target.read()


def keep_buyable(listings: DataFrame) -> DataFrame:
    return listings.where(isnull("availability") & is_usable_amount("price"))


def add_total_price(listings: DataFrame) -> DataFrame:
    return listings.withColumn(
        "total_price", col("price") + zeroifnull(usable_amount("delivery_price"))
    )


def add_slug(listings: DataFrame) -> DataFrame:
    return listings.withColumn("slug", slugify("title"))


def run_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchasable listings with their total price including delivery and a URL slug."""
    lake = create_lake_from_folder(spark, data_dir, "bronze_listings")
    steps = [keep_buyable, add_total_price, add_slug]
    buyable_df = run_steps(
        lake.table(BRONZE, "listings"), steps, lake.table(SILVER, "buyable_listings")
    )
    return buyable_df.select("_id", "product_id", "total_price", "slug")


RUN_USER_JOB_SQL = f"""
    SELECT _id, product_id, price + coalesce({duckdb_sql.usable_amount_sql("delivery_price")}, 0) AS total_price,
           trim(regexp_replace(lower(strip_accents(title)), '[^a-z0-9]+', '-', 'g'), '-') AS slug
    FROM bronze_listings
    WHERE availability IS NULL AND {duckdb_sql.usable_amount_sql("price")} IS NOT NULL
"""
