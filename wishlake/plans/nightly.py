"""Nightly staging-to-report pipeline. The scheduler passes a run id, and reuses that id to resume the run."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wishlake import duckdb_sql
from wishlake.datasets import create_lake_from_folder
from wishlake.lake import REPORTS, SILVER, Lake
from wishlake.lake.files import Folder
from wishlake.plans.maintenance import expect_row_count
from wishlake.plans.silver import LISTINGS, clean_listings, read_bronze
from wishlake.sources.documents import land_exports
from wishlake.sources.pages import CRAWL_TO_STAGING_SQL, export_staged, stage_pages

DAILY_REPORT = "daily_listings"

DAILY_REPORT_QUERY = """
    SELECT to_date(reference_date) AS crawl_date, category, count(*) AS listings, count_if(is_available) AS available,
           avg(nullif(review_stars, -1.0D)) AS avg_rating
    FROM silver_listings
    GROUP BY ALL
"""


class RunLog:
    """Log of a run's stage outcomes, stored in the lake as one small JSON file per attempt."""

    def __init__(self, lake: Lake, run_id: str):
        self._folder = Folder(
            lake.spark, f"{lake.path('_runs')}/run={quote(run_id, safe='')}"
        )

    def outcomes(self) -> list[dict[str, Any]]:
        return [self._folder.read_json(name) for name in self._folder.entries()]

    def run_once(self, stage: str, stage_fn: Callable[[], dict[str, Any]]) -> None:
        """Run a stage unless it has already succeeded in this run, and log its result or exception."""
        outcomes = self.outcomes()
        if any(
            outcome["stage"] == stage and outcome["outcome"] == "success"
            for outcome in outcomes
        ):
            return
        file_name = f"{len(outcomes):04d}-{stage}.json"
        try:
            details = stage_fn()
        except Exception as error:
            self._folder.create_json(
                file_name, {"stage": stage, "outcome": "error", "message": str(error)}
            )
            raise
        self._folder.create_json(
            file_name, {"stage": stage, "outcome": "success", **details}
        )


def run_nightly(lake: Lake, run_id: str) -> DataFrame:
    """Ingest new exports, rebuild silver, then publish and return the daily report.

    Each stage is idempotent, so a run can safely resume if it stops after a stage but before logging the outcome.
    """
    log = RunLog(lake, run_id)
    log.run_once("land", lambda: {"batches": land_exports(lake, LISTINGS)})
    log.run_once("silver", lambda: _rebuild_silver(lake))
    log.run_once("report", lambda: _publish_report(lake))
    return lake.table(REPORTS, DAILY_REPORT).read()


def _rebuild_silver(lake: Lake) -> dict[str, Any]:
    bronze_df = read_bronze(lake)
    row_count = bronze_df.count()
    version = lake.table(SILVER, LISTINGS).overwrite(
        clean_listings(bronze_df), check=expect_row_count(row_count)
    )
    return {"version": version.number, "rows": row_count}


def _publish_report(lake: Lake) -> dict[str, Any]:
    return {
        "version": lake.table(REPORTS, DAILY_REPORT)
        .overwrite(lake.sql(DAILY_REPORT_QUERY))
        .number
    }


def staging_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline on the bronze listings and staged exports, and return the report by day and category."""
    return run_nightly(
        create_lake_from_folder(spark, data_dir, "bronze_listings", "staged_documents"),
        run_id="first",
    )


def pages_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process crawled pages end to end through staging, bronze and silver, and return the daily report."""
    lake = create_lake_from_folder(spark, data_dir, "crawled_pages")
    stage_pages(lake)
    export_staged(lake, batch_id=1, exported_at=datetime(2019, 3, 1, 9))
    return run_nightly(lake, run_id="first").drop("category")


PAGES_TO_REPORT_RUN_SQL = f"""
    SELECT createdat::DATE AS crawl_date, count(*) AS listings, count(*) FILTER (availability IS NULL) AS available,
           avg({duckdb_sql.rating("review_stars")}) AS avg_rating
    FROM ({CRAWL_TO_STAGING_SQL})
    GROUP BY ALL
"""

STAGING_TO_REPORT_RUN_SQL = f"""
    SELECT {duckdb_sql.crawl_time("createdat")}::DATE AS crawl_date, category, count(*) AS listings,
           count(*) FILTER (availability IS NULL) AS available, avg({duckdb_sql.rating("review_stars")}) AS avg_rating
    FROM (SELECT category, createdat, availability, review_stars FROM bronze_listings
          UNION ALL
          SELECT {duckdb_sql.json_member_sql("document", "/category", "VARCHAR")},
                 {duckdb_sql.json_member_sql("document", "/createdAt", "VARCHAR")},
                 {duckdb_sql.json_member_sql("document", "/availability", "VARCHAR")},
                 {duckdb_sql.json_member_sql("document", "/review_stars", "VARCHAR")}
          FROM {duckdb_sql.STAGED_LINES} WHERE _id IS NOT NULL)
    GROUP BY ALL
"""
