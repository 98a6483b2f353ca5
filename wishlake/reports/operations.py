"""Platform health reports: staging contents, ingestion latency, crawl frequency and report run statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline_outer,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    mode,
    regexp_count,
    struct,
    to_date,
    transform_values,
    when,
    zeroifnull,
)

from wishlake import duckdb_sql
from wishlake.datasets import read_table
from wishlake.functions.documents import get_members, id_creation_seconds, json_type
from wishlake.functions.times import (
    from_epoch_seconds,
    period_start,
    seconds_between,
    to_epoch_seconds,
)
from wishlake.operators.columns import with_column_once
from wishlake.operators.retention import STAGING_TTL_SECONDS
from wishlake.reports.facts import filter_crawled_listings, read_listings
from wishlake.scratch import stash
from wishlake.sources.bronze import EMITTED_AT
from wishlake.sources.documents import parse_all_members, parse_lines
from wishlake.sources.pages import WISHLIST_LAYOUT, PageLayout, failure_reason


def document_fields(lines: DataFrame) -> DataFrame:
    """Count staged documents by top-level field name and JSON type, with the first and last export time of each."""
    field_types = get_members(
        transform_values("document", lambda _, value: json_type(value))
    )
    exploded_fields = inline_outer(array_distinct(field_types)).alias(
        "field_name", "json_type"
    )
    fields = (
        parse_all_members(lines)
        .select("exported_at", exploded_fields)
        .where("field_name IS NOT NULL")
    )
    return fields.groupBy("field_name", "json_type").agg(
        count("*").alias("line_count"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )


def reconcile_staging(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count each batch's documents by first matching status: ``in_bronze``, ``exported_before`` or ``to_land``."""
    exported = stash(
        parse_lines(lines).groupBy("_id", "batch_id").agg(count("*").alias("lines")),
        "exported-ids",
    )
    # IDs are prefixed with their creation time, so this range filter lets Parquet skip all but recent bronze data.
    min_id, max_id = exported.agg(F.min("_id"), F.max("_id")).first()
    bronze_ids = (
        bronze.where(col("_id").between(min_id, max_id))
        .select("_id", lit(True).alias("is_landed"))
        .distinct()
    )
    is_repeat = col("batch_id") > F.min("batch_id").over(Window.partitionBy("_id"))
    flagged = exported.withColumn("is_repeat", is_repeat).join(
        bronze_ids, "_id", "left"
    )
    is_pending = isnotnull("_id") & isnull("is_landed")
    return flagged.groupBy("batch_id").agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(isnull("_id"), col("lines")).otherwise(0)).alias("unreadable"),
        count("_id").alias("document_count"),
        count("is_landed").alias("in_bronze"),
        count_if(is_pending & col("is_repeat")).alias("exported_before"),
        count_if(is_pending & ~col("is_repeat")).alias("to_land"),
    )


def arrival_lags(
    bronze: DataFrame, late_after_seconds: int = STAGING_TTL_SECONDS
) -> DataFrame:
    """Aggregate the latency from document creation to first arrival in bronze, by creation date."""
    first_arrivals = bronze.groupBy("_id").agg(F.min(EMITTED_AT).alias("arrived_at"))
    documents = with_column_once(
        first_arrivals, "created", id_creation_seconds("_id")
    ).where("created IS NOT NULL")
    lags = documents.select(
        to_date(from_epoch_seconds("created")).alias("created_date"),
        (to_epoch_seconds("arrived_at") - col("created")).alias("lag"),
    )
    return lags.groupBy("created_date").agg(
        count("*").alias("document_count"),
        count_if(col("lag") > late_after_seconds).alias("late"),
        avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def crawl_gaps(listings: DataFrame) -> DataFrame:
    """Find gaps between crawl dates that exceed the wish list's most frequent interval (the shortest, if tied)."""
    crawl_dates = (
        filter_crawled_listings(listings, "wishlist_id")
        .select("wishlist_id", col("crawl_date").alias("last_seen"))
        .distinct()
    )
    wishlist_window = Window.partitionBy("wishlist_id")
    return (
        crawl_dates.withColumn(
            "next_seen", lead("last_seen").over(wishlist_window.orderBy("last_seen"))
        )
        .withColumn("gap_days", datediff("next_seen", "last_seen"))
        .withColumn(
            "usual_days", mode("gap_days", deterministic=True).over(wishlist_window)
        )
        .where("gap_days > usual_days")
    )


def fetch_outcomes(pages: DataFrame, layout: PageLayout = WISHLIST_LAYOUT) -> DataFrame:
    """Count pages, wish lists and entries by fetch date and ``outcome``, with each outcome's share of daily pages."""
    entry_count = when(
        col("http_status") == 200, regexp_count("html", lit(layout.entry))
    )
    outcome = coalesce(failure_reason(layout), lit("staged"))
    daily_counts = pages.groupBy(
        to_date("fetched_at").alias("fetch_date"), outcome.alias("outcome")
    ).agg(
        count("*").alias("pages"),
        count_distinct("wishlist_id").alias("wishlist_count"),
        zeroifnull(F.sum(entry_count)).alias("entries"),
    )
    return daily_counts.withColumn(
        "day_share",
        col("pages") / F.sum("pages").over(Window.partitionBy("fetch_date")),
    )


def weekly_run_stats(logs: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate runs, errors, durations and the latest outcome by rule and week. Negative durations are ignored."""
    duration_seconds = when(
        col("ended_at") >= col("started_at"), seconds_between("started_at", "ended_at")
    ).cast("double")
    weekly_stats = logs.groupBy(
        "rule_id", period_start("scheduled_at", "week").alias("week_start")
    ).agg(
        count("*").alias("runs"),
        count_if(col("outcome") == "error").alias("errors"),
        avg(duration_seconds).alias("avg_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
        max_by("outcome", struct("scheduled_at", "log_id")).alias("last_outcome"),
    )
    enriched_stats = weekly_stats.join(
        rules.select("rule_id", "rule_name"), "rule_id", "left"
    )
    return enriched_stats.select(
        "rule_id", "week_start", "rule_name", *weekly_stats.columns[2:]
    )


def discover_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types of staged documents, for review before declaring a schema."""
    return document_fields(read_table(spark, data_dir, "staged_documents"))


def staging_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged documents against bronze before they expire."""
    return reconcile_staging(
        read_table(spark, data_dir, "staged_documents"), read_listings(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze ingestion latency and the number of documents that arrive after the three-day staging TTL."""
    return arrival_lags(read_listings(spark, data_dir))


def crawl_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps that exceed a wish list's usual crawl interval."""
    return crawl_gaps(read_listings(spark, data_dir))


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fetch outcomes to help detect crawler blocking or page layout changes."""
    return fetch_outcomes(read_table(spark, data_dir, "crawled_pages"))


def report_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly failure counts and run durations for each scheduled alert or report."""
    return weekly_run_stats(
        read_table(spark, data_dir, "report_logs"),
        read_table(spark, data_dir, "alert_rules"),
    )


DISCOVER_DOCUMENT_SCHEMA_SQL = f"""
    SELECT member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           count(*) AS line_count, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
    FROM {duckdb_sql.STAGED_LINES}, json_each(document) AS member
    GROUP BY ALL
"""

STAGING_BRONZE_RECONCILIATION_SQL = f"""
    WITH lines AS {duckdb_sql.STAGED_LINES},
    classed AS (
        SELECT *, CASE WHEN _id IN (SELECT _id FROM bronze_listings) THEN 'in_bronze'
                       WHEN EXISTS (FROM lines WHERE _id = line._id AND batch_id < line.batch_id) THEN 'exported_before'
                       ELSE 'to_land' END AS class
        FROM lines AS line)
    SELECT batch_id, count(*) AS line_count, count(*) - count(_id) AS unreadable, count(DISTINCT _id) AS document_count,
           count(DISTINCT _id) FILTER (class = 'in_bronze') AS in_bronze,
           count(DISTINCT _id) FILTER (class = 'exported_before') AS exported_before,
           count(DISTINCT _id) FILTER (class = 'to_land') AS to_land
    FROM classed
    GROUP BY batch_id
"""

LATE_ARRIVAL_REPORT_SQL = """
    SELECT make_timestamp(created * 1000000)::DATE AS created_date, count(*) AS document_count,
           count(*) FILTER (lag > 259200) AS late, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
    FROM (SELECT ('0x' || _id[1:8])::BIGINT AS created, floor(epoch(min(_airbyte_emitted_at)))::BIGINT - created AS lag
          FROM bronze_listings WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}') GROUP BY _id)
    GROUP BY created_date
"""

CRAWL_GAP_REPORT_SQL = f"""
    WITH steps AS (
        SELECT wishlist_id, crawl_date AS last_seen,
               lead(crawl_date) OVER (PARTITION BY wishlist_id ORDER BY crawl_date) AS next_seen,
               (next_seen - last_seen)::INTEGER AS gap_days
        FROM (SELECT DISTINCT wishlist_id, crawl_date FROM {duckdb_sql.LISTINGS} WHERE crawl_date IS NOT NULL)),
    usual AS (
        SELECT wishlist_id, gap_days AS usual_days FROM steps WHERE gap_days IS NOT NULL GROUP BY wishlist_id, gap_days
        QUALIFY row_number() OVER (PARTITION BY wishlist_id ORDER BY count(*) DESC, gap_days) = 1)
    SELECT * FROM steps JOIN usual USING (wishlist_id) WHERE gap_days > usual_days
"""

CRAWL_HEALTH_REPORT_SQL = """
    SELECT fetched_at::DATE AS fetch_date,
           CASE WHEN http_status IS NULL THEN 'no response' WHEN http_status <> 200 THEN 'status ' || http_status
                WHEN html IS NULL THEN 'no body' WHEN found = 0 THEN 'no entries' ELSE 'staged' END AS outcome,
           count(*) AS pages, count(DISTINCT wishlist_id) AS wishlist_count,
           coalesce(sum(found) FILTER (http_status = 200), 0)::BIGINT AS entries,
           count(*) / sum(count(*)) OVER (PARTITION BY fetch_date) AS day_share
    FROM (SELECT *, len(regexp_extract_all(html, '(?s)<li data-product="[0-9]{1,18}">.*?</li>')) AS found
          FROM crawled_pages)
    GROUP BY fetch_date, outcome
"""

REPORT_RUN_STATS_SQL = """
    SELECT rule_id, date_trunc('week', scheduled_at)::DATE AS week_start, rule_name, count(*) AS runs,
           count(*) FILTER (outcome = 'error') AS errors,
           avg(epoch(ended_at - started_at)) FILTER (ended_at >= started_at) AS avg_seconds,
           max(epoch(ended_at - started_at)) FILTER (ended_at >= started_at) AS max_seconds,
           last(outcome ORDER BY scheduled_at, log_id) AS last_outcome
    FROM report_logs LEFT JOIN alert_rules USING (rule_id)
    GROUP BY ALL
"""
