"""Predict missing product categories from the words in product titles.

The model is a decision list (Yarowsky, 1994): each word maps to its most frequent category, and a title is assigned the
category of its highest-confidence word. The model is a table with one row per word, so it can be inspected and edited
manually, and neither the vocabulary nor the set of categories has to fit on one machine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from wishlake.functions.times import timestamp_ntz_lit
from wishlake.operators.joins import salted_join
from wishlake.reports.facts import read_listings
from wishlake.scratch import stash
from wishlake.sources.bronze import EMITTED_AT

# Pseudocount of occurrences in other categories, added to each word so that rare words get low confidence.
_CONFIDENCE_SMOOTHING = 3


def summarize_products(listings: DataFrame) -> DataFrame:
    """Return each titled product's most frequent ``title`` and ``known_category``, and its ``first_loaded`` time."""
    unpivoted = listings.where("product_id IS NOT NULL").unpivot(
        ["product_id", EMITTED_AT], ["title", "category"], "field", "text"
    )
    value_counts = unpivoted.groupBy("product_id", "field", "text").agg(
        count("*").alias("count"), F.min(EMITTED_AT).alias("first_loaded")
    )

    def most_frequent(field: str) -> Column:
        return _most_frequent("text", (col("field") == field) & (col("text") != ""))

    products = value_counts.groupBy("product_id").agg(
        most_frequent("title").alias("title"),
        most_frequent("category").alias("known_category"),
        F.min("first_loaded").alias("first_loaded"),
    )
    return products.where("title IS NOT NULL")


def learn_word_rules(examples: DataFrame) -> DataFrame:
    """Learn a ``category`` and ``confidence`` for each ``word`` from ``title`` and ``known_category``."""
    words = examples.select(explode(_words("title")).alias("word"), "known_category")
    word_counts = words.groupBy("word", "known_category").count()
    return word_counts.groupBy("word").agg(
        _most_frequent("known_category", lit(True)).alias("category"),
        (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def predict_categories(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace ``title`` with ``predicted_category``. The remaining columns must uniquely identify each product."""
    words = products.withColumn("word", explode(_words("title"))).drop("title")
    words_with_rules = salted_join(words, rules, "word", "left")
    best_category = F.max(struct("confidence", "category"))["category"]
    return words_with_rules.groupBy(*products.drop("title").columns).agg(
        best_category.alias("predicted_category")
    )


def categorise_products(listings: DataFrame, held_out_from: datetime) -> DataFrame:
    """Predict every product's category, holding out from training those first loaded at or after ``held_out_from``."""
    is_held_out = col("first_loaded") >= timestamp_ntz_lit(held_out_from)
    products = stash(
        summarize_products(listings)
        .withColumn("held_out", is_held_out)
        .drop("first_loaded"),
        "products",
    )
    return predict_categories(
        products,
        learn_word_rules(products.where("known_category IS NOT NULL AND NOT held_out")),
    )


def _words(title_col: str) -> Column:
    """Tokenize a title into distinct lowercase words, plus an empty token that provides the default rule."""
    words = regexp_extract_all(lower(upper(title_col)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_union(words, lit([""]))


def _most_frequent(value_col: str, is_eligible: Column) -> Column:
    """Return the eligible value with the highest ``count``, breaking ties by the smallest value."""
    return F.min(when(is_eligible, struct(-col("count"), value_col)))[value_col]


def category_from_title(
    spark: SparkSession, data_dir: str, held_out_from: datetime = datetime(2019, 1, 1)
) -> DataFrame:
    """Return each product's predicted and known categories, holding out the newest products for evaluation."""
    return categorise_products(read_listings(spark, data_dir), held_out_from)
