"""Streaming aggregates of crawler activity: sliding-window counts per category and crawl sessions per wishlist."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from wishlake import duckdb_sql
from wishlake.datasets import create_empty_lake
from wishlake.functions.times import (
    floor_to_seconds,
    period_start,
    seconds_between,
    to_epoch_seconds,
)
from wishlake.functions.values import usable_amount
from wishlake.lake import REPORTS, Table
from wishlake.reports.facts import filter_crawled_listings
from wishlake.streaming.replay import replay_listings
from wishlake.streaming.runner import PartitionLayout, merge_batch, run_available_now

SESSION_GAP_SECONDS = 300

_WEEK_SECONDS = 7 * 86_400


def update_sliding_stats(
    bronze: DataFrame, target: Table, length: str = "24 hours", slide: str = "6 hours"
) -> None:
    """Update listing and out-of-stock counts and the minimum price per category and sliding window of crawl time."""

    def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("window_start", "category").agg(
            F.sum("listings").alias("listings"),
            F.sum("unavailable").alias("unavailable"),
            F.min("min_price").alias("min_price"),
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        windows = filter_crawled_listings(batch).groupBy(
            F.window("crawl_time", length, slide).start.alias("window_start"),
            "category",
        )
        totals = windows.agg(
            count("*").alias("listings"),
            count("availability").alias("unavailable"),
            F.min(usable_amount("price")).alias("min_price"),
        )
        layout = PartitionLayout(
            f"month of windows of {length} every {slide}",
            period_start("window_start", "month"),
        )
        merge_batch(
            target,
            totals,
            batch_id,
            merge_aggregates,
            layout,
            ["window_start", "category"],
        )

    run_available_now(bronze, target, apply_batch)


def update_crawl_sessions(
    bronze: DataFrame, target: Table, gap_seconds: int = SESSION_GAP_SECONDS
) -> None:
    """Update each wishlist's sessions: sequences of listings crawled at most ``gap_seconds`` apart.

    Sessions are partitioned by the week in which they end. A batch rewrites only the partitions of its own rows and
    those containing a session that its rows extend or merge with.
    """
    end_week = floor(to_epoch_seconds("last_crawled") / _WEEK_SECONDS)
    layout = PartitionLayout(
        f"last week of sessions with gaps of {gap_seconds} seconds", end_week
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows in one gap-sized time bucket always share a session, so pre-aggregate to reduce skew before windowing.
        listings = filter_crawled_listings(batch, "wishlist_id")
        partial_sessions = listings.groupBy(
            "wishlist_id", floor_to_seconds("crawl_time", gap_seconds).alias("span")
        ).agg(
            F.min("crawl_time").alias("session_start"),
            F.max("crawl_time").alias("last_crawled"),
            count("*").alias("listings"),
            count("availability").alias("unavailable"),
        )
        merge_sessions = partial(join_sessions, gap_seconds=gap_seconds)
        merge_batch(
            target,
            partial_sessions.drop("span"),
            batch_id,
            merge_sessions,
            layout,
            ["wishlist_id"],
            find_affected_partitions,
        )

    def find_affected_partitions(pieces: DataFrame) -> set[str]:
        time_bounds = pieces.groupBy("wishlist_id", end_week.alias("week")).agg(
            (to_epoch_seconds(F.min("session_start")) - gap_seconds).alias("since"),
            (to_epoch_seconds(F.max("last_crawled")) + gap_seconds).alias("until"),
        )
        earliest_week = time_bounds.agg(F.min("since")).first()[0] // _WEEK_SECONDS
        existing_sessions = target.read_partitions(
            week for week in target.partitions() if int(week) >= earliest_week
        )
        start = to_epoch_seconds("session_start")
        end = to_epoch_seconds("last_crawled")
        overlaps_bounds = (end >= col("since")) & (start <= col("until"))
        return layout.partitions_of(
            existing_sessions.join(time_bounds, "wishlist_id").where(overlaps_bounds)
        )

    run_available_now(bronze, target, apply_batch)


def join_sessions(
    pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap_seconds`` apart.

    Regardless of row count, a wishlist has at most one new partial session and one stored session per gap-sized bucket.
    """
    window = Window.partitionBy("wishlist_id").orderBy("session_start")
    max_previous_end = F.max("last_crawled").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pieces.withColumn(
        "after_pause", seconds_between(max_previous_end, "session_start") > gap_seconds
    )
    sessions = flagged.withColumn("session_no", count_if("after_pause").over(window))
    return (
        sessions.groupBy("wishlist_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_crawled").alias("last_crawled"),
            F.sum("listings").alias("listings"),
            F.sum("unavailable").alias("unavailable"),
        )
        .drop("session_no")
    )


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute and return per-category totals over 24-hour windows that slide every six hours."""
    stats = create_empty_lake(spark).table(REPORTS, "sliding_stats")
    columns = ["createdat", "category", "availability", "price"]
    replay_listings(
        spark, data_dir, columns, partial(update_sliding_stats, target=stats)
    )
    return stats.read()


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each wishlist's crawls over several incremental runs and return the sessions."""
    sessions = create_empty_lake(spark).table(REPORTS, "crawl_sessions")
    columns = ["wishlist_id", "createdat", "availability"]
    replay_listings(
        spark, data_dir, columns, partial(update_crawl_sessions, target=sessions)
    )
    return sessions.read()


STREAM_SLIDING_STATS_SQL = f"""
    SELECT time_bucket(INTERVAL 6 HOURS, crawl_time) - to_hours(hours_back) AS window_start, category,
           count(*) AS listings, count(availability) AS unavailable, min(usable_price) AS min_price
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM {duckdb_sql.LISTINGS} WHERE crawl_time IS NOT NULL)
    GROUP BY ALL
"""

STREAM_CRAWL_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT wishlist_id, crawl_time, availability,
               crawl_time > lag(crawl_time) OVER (PARTITION BY wishlist_id ORDER BY crawl_time) + to_seconds(300)
                   AS after_pause
        FROM {duckdb_sql.LISTINGS} WHERE wishlist_id IS NOT NULL AND crawl_time IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY wishlist_id ORDER BY crawl_time) AS session_no
        FROM marked)
    SELECT wishlist_id, min(crawl_time) AS session_start, max(crawl_time) AS last_crawled, count(*) AS listings,
           count(availability) AS unavailable
    FROM numbered
    GROUP BY wishlist_id, session_no
"""
