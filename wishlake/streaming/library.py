"""Registry of incremental jobs, keyed by target table name."""

from __future__ import annotations

from wishlake.lake import BRONZE, LOGS, REPORTS, SILVER, Lake, Table
from wishlake.streaming.activity import update_crawl_sessions, update_sliding_stats
from wishlake.streaming.change_feed import follow_change_feed, initialize_catalogue
from wishlake.streaming.listings import (
    append_new_content,
    refresh_silver,
    upsert_current_listings,
)
from wishlake.streaming.restocks import log_restocks
from wishlake.streaming.runner import consume_new_rows

# Each value is (job function, bronze source table, target tables).
INCREMENTAL_JOBS = {
    "listings_incremental": (
        refresh_silver,
        "listings",
        [(SILVER, "listings_incremental")],
    ),
    "listings_distinct": (
        append_new_content,
        "listings",
        [(BRONZE, "listings_distinct")],
    ),
    "current_listings": (
        upsert_current_listings,
        "listings",
        [(SILVER, "current_listings")],
    ),
    "sliding_stats": (update_sliding_stats, "listings", [(REPORTS, "sliding_stats")]),
    "crawl_sessions": (
        update_crawl_sessions,
        "listings",
        [(REPORTS, "crawl_sessions")],
    ),
    "restocks": (
        log_restocks,
        "listings",
        [(LOGS, "restocks"), (SILVER, "stock_status")],
    ),
    "live_catalogue": (
        follow_change_feed,
        "product_changes",
        [(SILVER, "live_catalogue"), (SILVER, "live_catalogue_deletions")],
    ),
}


def refresh(lake: Lake, name: str) -> Table:
    """Incrementally update a table from the bronze files added since its last refresh."""
    job, source_name, target_identifiers = INCREMENTAL_JOBS[name]
    source = lake.table(BRONZE, source_name)
    targets = [lake.table(*identifier) for identifier in target_identifiers]
    if job is follow_change_feed:
        initialize_catalogue(lake.table(BRONZE, "products").read(), targets[0])
    consume_new_rows(source, job, *targets)
    return targets[0]
