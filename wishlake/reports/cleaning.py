"""Data quality reports on text cleaning: rule set comparisons, parse failures per batch and time zone conversion."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    translate,
    when,
)

from wishlake import duckdb_sql
from wishlake.functions import cleaners
from wishlake.functions.cleaners import PORTUGUESE_MONTHS
from wishlake.functions.times import STAGING_ZONE, convert_zone, extract_zone_offset
from wishlake.functions.values import flag_absent
from wishlake.operators.columns import with_column_once
from wishlake.reports.facts import read_listings
from wishlake.sources.bronze import BATCH_ID, DELIVERY_ID, EMITTED_AT


def count_distinct_texts(listings: DataFrame, column: str) -> DataFrame:
    """Count ``listings`` per distinct value of ``column`` (returned as ``raw_text``), including null."""
    return listings.groupBy(col(column).alias("raw_text")).agg(
        count("*").alias("listings")
    )


def compare_rules(df: DataFrame, cleaner: Callable[..., Column]) -> DataFrame:
    """Parse ``raw_text`` with both the corrected (``repaired``) and legacy (``compat``) rules."""
    return df.withColumns(
        {"repaired": cleaner("raw_text"), "compat": cleaner("raw_text", compat=True)}
    )


def cleaned_fields(compat: bool = False) -> dict[str, Column]:
    """Map each raw text field to its cleaning expression, which is null for missing or unparseable values."""
    return {
        "createdat": cleaners.clean_timestamp("createdat", compat),
        "added_date": cleaners.clean_long_date("added_date", compat=compat),
        "availability": cleaners.clean_promised_date("availability", compat=compat),
        "review_stars": cleaners.clean_rating(
            "review_stars", missing=None, compat=compat
        ),
    }


def cleaning_losses(listings: DataFrame, compat: bool = False) -> DataFrame:
    """Count non-null raw values (``present``) and parse failures (``lost``) per batch and text field."""

    def build_counts(name: str, cleaned: Column) -> Column:
        non_null_count = count(name)
        failed_count = non_null_count - count(cleaned)
        return struct(
            lit(name).alias("field_name"),
            non_null_count.alias("present"),
            failed_count.alias("lost"),
        )

    field_counts = array(
        *(
            build_counts(name, cleaned)
            for name, cleaned in cleaned_fields(compat).items()
        )
    )
    batch_counts_df = listings.groupBy(col(BATCH_ID).alias("batch_id")).agg(
        field_counts.alias("fields")
    )
    return batch_counts_df.select("batch_id", inline("fields"))


def lost_wordings(listings: DataFrame, compat: bool = False) -> DataFrame:
    """Group unparseable values by field and ``shape`` (digits masked as 9), with the first and last batch of each."""
    failures = [
        when(cleaned.isNull(), col(name)).alias(name)
        for name, cleaned in cleaned_fields(compat).items()
    ]
    failures_df = with_column_once(listings, "lost", struct(*failures)).select(
        BATCH_ID, "lost.*"
    )
    unpivoted_df = failures_df.unpivot(BATCH_ID, None, "field_name", "raw_text").where(
        "raw_text IS NOT NULL"
    )
    return unpivoted_df.groupBy(
        "field_name", translate("raw_text", "012345678", "9" * 9).alias("shape")
    ).agg(
        count("*").alias("listings"),
        F.min("raw_text").alias("example"),
        F.min(BATCH_ID).alias("first_batch_id"),
        F.max(BATCH_ID).alias("last_batch_id"),
    )


def times_across_zones(listings: DataFrame, zone: str = STAGING_ZONE) -> DataFrame:
    """Convert each delivery's crawl time to UTC (from its offset, or else ``zone``) and its load time to ``zone``."""
    deliveries_df = listings.select(DELIVERY_ID, "createdat", EMITTED_AT).distinct()
    return deliveries_df.select(
        DELIVERY_ID,
        convert_zone(
            cleaners.clean_timestamp("createdat"),
            extract_zone_offset("createdat", zone),
            "UTC",
        ).alias("crawled_utc"),
        convert_zone(EMITTED_AT, "UTC", zone).alias("emitted_local"),
    )


def clean_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct crawl timestamp with both rule sets to show the impact of switching between them."""
    return compare_rules(
        count_distinct_texts(read_listings(spark, data_dir), "createdat"),
        cleaners.clean_timestamp,
    )


def clean_long_date(
    spark: SparkSession, data_dir: str, months: Sequence[str] = PORTUGUESE_MONTHS
) -> DataFrame:
    """Parse each distinct ``added_date`` string with both rule sets."""
    value_counts_df = count_distinct_texts(read_listings(spark, data_dir), "added_date")
    return compare_rules(
        value_counts_df, partial(cleaners.clean_long_date, months=months)
    )


def clean_availability(
    spark: SparkSession, data_dir: str, months: Sequence[str] = PORTUGUESE_MONTHS
) -> DataFrame:
    """Return each distinct availability message with its in-stock flag and promised date under both rule sets."""
    value_counts_df = count_distinct_texts(
        read_listings(spark, data_dir), "availability"
    )
    flagged_df = value_counts_df.withColumn("is_available", flag_absent("raw_text"))
    return compare_rules(
        flagged_df, partial(cleaners.clean_promised_date, months=months)
    )


def clean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct rating string with both rule sets."""
    return compare_rules(
        count_distinct_texts(read_listings(spark, data_dir), "review_stars"),
        cleaners.clean_rating,
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse failures per batch to detect changes in the shop's text formats."""
    return cleaning_losses(read_listings(spark, data_dir))


def unreadable_text_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable text patterns to show which formats the cleaners should support next."""
    return lost_wordings(read_listings(spark, data_dir))


def localize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert crawl times to UTC and load times to America/Sao_Paulo, accounting for daylight saving time."""
    return times_across_zones(read_listings(spark, data_dir))


def _texts_sql(column: str) -> str:
    return f"(SELECT {column} AS raw_text, count(*) AS listings FROM bronze_listings GROUP BY ALL)"


CLEAN_TIMESTAMP_SQL = f"""
    SELECT *, {duckdb_sql.crawl_time("raw_text")} AS repaired, {duckdb_sql.crawl_time("raw_text", True)} AS compat
    FROM {_texts_sql("createdat")}
"""

CLEAN_LONG_DATE_SQL = f"""
    SELECT *, {duckdb_sql.long_date_sql("raw_text")} AS repaired, {duckdb_sql.long_date_sql("raw_text", True)} AS compat
    FROM {_texts_sql("added_date")}
"""

CLEAN_AVAILABILITY_SQL = f"""
    SELECT *, raw_text IS NULL AS is_available, {duckdb_sql.promised_date("raw_text")} AS repaired,
           {duckdb_sql.promised_date("raw_text", True)} AS compat
    FROM {_texts_sql("availability")}
"""

CLEAN_RATING_SQL = f"""
    SELECT *, coalesce({duckdb_sql.rating("raw_text")}, -1.0) AS repaired,
           coalesce({duckdb_sql.rating("raw_text", True)}, -1.0) AS compat
    FROM {_texts_sql("review_stars")}
"""

_CLEANED_FIELDS_SQL = {
    "createdat": duckdb_sql.crawl_time("createdat"),
    "added_date": duckdb_sql.long_date_sql("added_date"),
    "availability": duckdb_sql.promised_date("availability"),
    "review_stars": duckdb_sql.rating("review_stars"),
}

CLEANING_LOSS_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT _airbyte_batch_id AS batch_id, '{name}' AS field_name, count({name}) AS present,
           count({name}) FILTER ({cleaned} IS NULL) AS lost
    FROM bronze_listings GROUP BY batch_id
    """ for name, cleaned in _CLEANED_FIELDS_SQL.items())

UNREADABLE_TEXT_SHAPES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, regexp_replace({name}, '[0-9]', '9', 'g') AS shape, count(*) AS listings,
           min({name}) AS example, min(_airbyte_batch_id) AS first_batch_id, max(_airbyte_batch_id) AS last_batch_id
    FROM bronze_listings WHERE {name} IS NOT NULL AND {cleaned} IS NULL GROUP BY shape
    """ for name, cleaned in _CLEANED_FIELDS_SQL.items())

# DuckDB resolves ambiguous DST times to the later offset. In America/Sao_Paulo only hour 23 repeats, so use the
# offset of an earlier time for that hour.
LOCALIZE_TIME_SQL = rf"""
    WITH zoned AS (
        SELECT *, regexp_extract(createdat, '[+-]((0\d|1[0-7]):[0-5]\d|18:00)$') AS stated,
               to_minutes(if(hour(crawl_time) = 23, 90, 0)) AS step_back
        FROM {duckdb_sql.LISTINGS})
    SELECT DISTINCT _airbyte_ab_id,
           CASE WHEN createdat LIKE '%Z' THEN crawl_time
                WHEN stated <> '' THEN crawl_time - to_minutes(
                    if(stated[1] = '-', -1, 1) * (stated[2:3]::INTEGER * 60 + stated[5:6]::INTEGER))
                ELSE timezone('UTC', timezone('America/Sao_Paulo', crawl_time - step_back)) + step_back
           END AS crawled_utc,
           timezone('America/Sao_Paulo', timezone('UTC', _airbyte_emitted_at)) AS emitted_local
    FROM zoned
"""
