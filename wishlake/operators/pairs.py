"""Exact co-occurrence counts for item pairs that share at least two baskets, without a full self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wishlake.operators.joins import lookup_join, salted_join
from wishlake.operators.parallelism import get_shuffle_partitions
from wishlake.scratch import stash

ITEMS_PER_BLOCK = 128


def count_cooccurring_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with their basket counts: ``shared``, ``baskets_a`` and ``baskets_b``.

    ``df`` must contain distinct, non-null (basket, item) rows and is scanned several times.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If two items share two baskets, at least one of those
    is neither item's largest, so each item's largest basket is excluded from candidate generation. The largest basket
    overall then generates no candidates, and any other basket only pairs items that also appear in a larger one. A
    candidate's count can miss at most one shared basket, which is looked up afterwards.
    """
    basket_items = df.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    sized = stash(salted_join(basket_items, basket_sizes, "basket"), "sized-baskets")
    items = sized.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    prefixes = salted_join(sized, items.where("baskets > 1"), "item").where(
        "basket <> largest.basket AND size > 1"
    )

    candidates = _count_candidates(stash(prefixes, "basket-prefixes"), items_per_block)
    verified = candidates.join(
        basket_items.withColumn("missed", lit(1)), ["basket", "item"], "left"
    )
    counts = verified.selectExpr(
        "item_a",
        "item_b",
        "count + coalesce(missed, 0) AS shared",
        "baskets_a",
        "baskets_b",
    )
    return counts.where("shared > 1")


def _count_candidates(prefixes: DataFrame, items_per_block: int) -> DataFrame:
    """Count candidate pairs within prefixes, along with the (basket, item) row that would add one to each count.

    No shared basket is larger than the smaller of the two items' largest baskets, so only that one can be missed.
    Large baskets are split into blocks to distribute the self-join across tasks.
    """
    num_partitions = get_shuffle_partitions(prefixes.sparkSession)
    required_blocks = least(ceil(count("*") / items_per_block), lit(4 * num_partitions))
    large_baskets = (
        prefixes.groupBy("basket")
        .agg(required_blocks.alias("blocks"))
        .where("blocks > 1")
    )
    df = lookup_join(prefixes, large_baskets, "basket", "left")
    num_blocks = coalesce("blocks", lit(1))
    left = df.withColumn("block", pmod(xxhash64("item"), num_blocks)).repartition(
        num_partitions, "basket", "block"
    )
    right = df.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    pairs = (
        left.alias("a")
        .join(right.alias("b"), ["basket", "block"])
        .where("a.item < b.item")
    )
    candidates = pairs.selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "least(a.largest, b.largest).basket AS basket",
        "if(a.largest <= b.largest, b.item, a.item) AS item",
    )
    return candidates.groupBy(*candidates.columns).count()
