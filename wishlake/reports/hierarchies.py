"""Reports on the catalogue's two hierarchies: the category tree and product edition chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    reverse,
    struct,
    zeroifnull,
)

from wishlake.datasets import read_table
from wishlake.operators.links import RESOLVED, resolve_link_chains
from wishlake.reports.facts import read_listings


def roll_up_categories(
    categories: DataFrame, products: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each category that resolves to a root, with its path and its subtree's product and listing counts."""
    path_node = struct("category_id", coalesce("category_name", lit("")).alias("name"))
    paths_df = resolve_link_chains(
        categories.withColumn("step", path_node),
        "category_id",
        "parent_id",
        trace="step",
    )
    tree_df = paths_df.where(col("ending") == RESOLVED)

    listing_counts_df = listings.groupBy("product_id").agg(count("*").alias("listings"))
    product_listings_df = products.select("product_id", "category_id").join(
        listing_counts_df, "product_id", "left"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("products", "listings")]
    direct_counts_df = (
        product_listings_df.withColumn("products", lit(1))
        .groupBy("category_id")
        .agg(*sum_exprs)
    )
    # Propagate only each category's two pre-aggregated counts to its ancestors, not its product rows.
    exploded_df = tree_df.join(direct_counts_df, "category_id").withColumn(
        "category_id", explode("path.category_id")
    )
    totals_df = exploded_df.groupBy("category_id").agg(*sum_exprs)

    return tree_df.join(totals_df, "category_id", "left").select(
        "category_id",
        col("last").alias("root_id"),
        col("hops").cast("int").alias("depth"),
        array_join(reverse("path.name"), " > ").alias("category_path"),
        zeroifnull("products").alias("product_count"),
        zeroifnull("listings").alias("listings"),
    )


def latest_editions(products: DataFrame) -> DataFrame:
    """Resolve each product's ``replaced_by`` chain to the last existing product, flagging cycles."""
    return resolve_link_chains(products, "product_id", "replaced_by").selectExpr(
        "product_id",
        "last AS latest_product_id",
        "CAST(hops AS INT) AS hops",
        "ending AS resolution",
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product and listing counts through the category tree for drill-down and treemap charts."""
    categories, products = (
        read_table(spark, data_dir, name) for name in ("categories", "products")
    )
    return roll_up_categories(categories, products, read_listings(spark, data_dir))


def latest_edition_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to its latest edition so that reports can join history across editions."""
    return latest_editions(read_table(spark, data_dir, "products"))


CATEGORY_TREE_ROLLUP_SQL = """
    WITH RECURSIVE tree AS (
        SELECT category_id, category_id AS root_id, 0 AS depth, coalesce(category_name, '') AS category_path,
               [category_id] AS lineage
        FROM categories WHERE parent_id IS NULL
        UNION ALL
        SELECT child.category_id, root_id, depth + 1, category_path || ' > ' || coalesce(child.category_name, ''),
               list_append(lineage, child.category_id)
        FROM tree JOIN categories AS child ON child.parent_id = tree.category_id),
    members AS (SELECT unnest(lineage) AS category_id, product_id FROM tree JOIN products USING (category_id))
    SELECT category_id, root_id, depth, category_path, count(DISTINCT product_id) AS product_count,
           count(_id) AS listings
    FROM tree LEFT JOIN members USING (category_id) LEFT JOIN bronze_listings USING (product_id)
    GROUP BY ALL
"""

LATEST_EDITION_RESOLUTION_SQL = """
    WITH RECURSIVE walks AS (
        SELECT product_id, [product_id] AS visited, replaced_by FROM products
        UNION ALL
        SELECT walks.product_id, list_append(visited, next.product_id), next.replaced_by
        FROM walks JOIN products AS next ON next.product_id = walks.replaced_by
        WHERE NOT list_contains(visited, next.product_id)),
    ended AS (
        SELECT *, CASE WHEN replaced_by IS NULL THEN 'resolved' WHEN list_contains(visited, replaced_by) THEN 'loop'
                       ELSE 'dangling' END AS resolution
        FROM walks QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY len(visited) DESC) = 1)
    SELECT product_id, if(resolution = 'loop', NULL, visited[-1]) AS latest_product_id,
           if(resolution = 'loop', NULL, len(visited) - 1)::INTEGER AS hops, resolution
    FROM ended
"""
