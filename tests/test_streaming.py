"""Tests for incremental jobs with late-arriving data, varying batch boundaries, failures and batch replays."""

from datetime import date, datetime
from functools import partial
from unittest import mock

import pytest

from tests.support import (
    BRONZE_SCHEMA,
    SCHEMAS,
    assert_matches_sql,
    make_df,
    listings,
    collect_sorted_rows,
    run_sql,
    stopping_before_publish,
)
from wishlake.datasets import read_table
from wishlake.lake import BRONZE, LOGS, SILVER
from wishlake.lake.files import Folder
from wishlake.plans.maintenance import compact_by_month
from wishlake.sources.bronze import EMITTED_AT
from wishlake.streaming import activity, change_feed, restocks
from wishlake.streaming import listings as listing_jobs


@pytest.fixture
def bronze(lake):
    return lake.table(BRONZE, "listings")


@pytest.fixture
def target(lake):
    return lake.table(SILVER, "target")


def run_with_batch_replay(run_job, table):
    """Fail the job just after it publishes a batch to ``table``, then rerun it so that the batch is replayed."""
    original_create_json = Folder.create_json

    def create_json_then_fail(folder, name, content):
        original_create_json(folder, name, content)
        if folder.uri == table.path:
            raise OSError("planted stop")

    with mock.patch.object(Folder, "create_json", create_json_then_fail), pytest.raises(
        Exception, match="planted stop"
    ):
        run_job()
    run_job()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            listing_jobs.refresh_silver,
            listing_jobs.INCREMENTAL_REFRESH_SQL,
            id="silver",
        ),
        pytest.param(
            listing_jobs.append_new_content,
            listing_jobs.STREAM_DEDUPE_DOCUMENTS_SQL,
            id="distinct",
        ),
        pytest.param(
            partial(listing_jobs.upsert_current_listings, buckets=3),
            listing_jobs.STREAM_CURRENT_LISTINGS_SQL,
            id="current",
        ),
        pytest.param(
            activity.update_sliding_stats, activity.STREAM_SLIDING_STATS_SQL, id="stats"
        ),
        pytest.param(
            activity.update_crawl_sessions,
            activity.STREAM_CRAWL_SESSIONS_SQL,
            id="sessions",
        ),
    ],
)
def test_results_match_sql_despite_out_of_order_data_failures_and_replays(
    spark, awkward_dir, bronze, target, job, sql
):
    def run_job():
        job(bronze.stream(BRONZE_SCHEMA), target)

    first_batch_df, second_batch_df = read_table(
        spark, awkward_dir, "bronze_listings"
    ).randomSplit([1.0, 1.0], seed=3)
    bronze.append(first_batch_df)
    with stopping_before_publish(target):
        run_job()
    run_job()
    bronze.append(second_batch_df)
    run_with_batch_replay(run_job, target)
    run_job()
    assert target.versions() == [0, 1]
    assert_matches_sql(
        target.read().select(*run_sql(sql, awkward_dir).column_names), sql, awkward_dir
    )


def test_refresh_processes_each_committed_file_once(spark, bronze, target):
    def refresh_and_get_product_ids():
        listing_jobs.refresh_silver(
            bronze.stream(BRONZE_SCHEMA, max_files_per_batch=1), target
        )
        return [
            product_id
            for (product_id,) in collect_sorted_rows(target.read().select("product_id"))
        ]

    def make_batch(*product_ids):
        return listings(
            spark, [{"product_id": product_id} for product_id in product_ids]
        )

    make_batch(1, 2).write.parquet(f"{bronze.path}/from-another-tool")
    assert refresh_and_get_product_ids() == [1, 2]
    initial_files = set(target.read().inputFiles())
    with stopping_before_publish(bronze):
        bronze.append(make_batch(3), batch=1)
    assert refresh_and_get_product_ids() == [1, 2]
    bronze.append(make_batch(3), batch=1)
    make_batch(4).write.parquet(f"{bronze.path}/from-another-tool", mode="append")
    compact_by_month(bronze)
    assert refresh_and_get_product_ids() == [1, 2, 3, 4]
    assert initial_files < set(target.read().inputFiles())


def test_deduplication_compares_content_by_value(spark, bronze, target):
    for batch in (
        [{"price": 0.0}, {"title": "a"}],
        [{"price": -0.0}, {"category": "a"}, {"title": "a"}],
    ):
        bronze.append(
            listings(spark, [{"_id": "same", **content} for content in batch])
        )
        listing_jobs.append_new_content(bronze.stream(BRONZE_SCHEMA), target)
    deduplicated_df = target.read().select("title", "category", "price")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, None, 0.0),
        (None, "a", None),
        ("a", None, None),
    ]


def test_upsert_rewrites_only_affected_buckets(spark, bronze, target):
    def upsert_batch(product_ids, crawled_at, num_buckets=4):
        bronze.append(
            listings(
                spark,
                [
                    {"wishlist_id": 1, "product_id": n, "createdat": crawled_at}
                    for n in product_ids
                ],
            )
        )
        listing_jobs.upsert_current_listings(
            bronze.stream(BRONZE_SCHEMA), target, num_buckets
        )
        return set(target.data_paths())

    assert (
        len(
            upsert_batch(range(40), "2019-01-01 00:00:00")
            & upsert_batch([7], "2019-01-02 00:00:00")
        )
        == 3
    )
    with pytest.raises(Exception, match="is partitioned by"):
        upsert_batch([7], "2019-01-03 00:00:00", num_buckets=5)


def test_late_row_merges_sessions_across_weeks_without_rewriting_old_partitions(
    spark, bronze, target
):
    def process_batch(*timestamps):
        bronze.append(
            listings(
                spark,
                [
                    {"wishlist_id": 1, "createdat": timestamp}
                    for timestamp in timestamps
                ],
            )
        )
        activity.update_crawl_sessions(bronze.stream(BRONZE_SCHEMA), target)
        return set(target.data_paths())

    # Weeks are aligned to the Unix epoch, so a new week starts on Thursday, 3 January 2019.
    october_paths = process_batch("2018-10-05 10:00:00")
    paths_before_merge = process_batch(
        "2019-01-02 23:55:00", "2019-01-03 00:05:00", "2019-01-03 00:10:01"
    )
    assert len(paths_before_merge) == 3
    assert paths_before_merge & process_batch("2019-01-03 00:00:00") == october_paths
    assert collect_sorted_rows(target.read().select("session_start", "listings")) == [
        (datetime(2018, 10, 5, 10), 1),
        (datetime(2019, 1, 2, 23, 55), 3),
        (datetime(2019, 1, 3, 0, 10, 1), 1),
    ]
    assert set(target.data_paths()) < process_batch("2018-09-01 10:00:00")


def test_stock_status_persists_across_restarts(spark, lake, bronze):
    log = lake.table(LOGS, "restocks")
    status = lake.table(SILVER, "status")

    def append_batch(*observations):
        rows = [
            {"product_id": 1, EMITTED_AT: datetime(2019, 1, day), "availability": text}
            for day, text in observations
        ]
        bronze.append(listings(spark, rows))

    def run_job():
        restocks.log_restocks(bronze.stream(BRONZE_SCHEMA), log, status)

    append_batch((1, None), (2, ""), (3, ""))
    run_job()
    append_batch((5, ""), (6, ""), (6, None), (7, ""))
    with stopping_before_publish(status):
        run_job()
    run_job()
    append_batch((9, None))
    run_with_batch_replay(run_job, status)
    assert collect_sorted_rows(log.read().select("out_since", "load_date")) == [
        (date(2019, 1, 2), date(2019, 1, 6)),
        (date(2019, 1, 7), date(2019, 1, 9)),
    ]


def test_stale_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(spark, lake):
    feed = lake.table(BRONZE, "changes")
    schema = SCHEMAS["product_changes"]
    catalogue = lake.table(SILVER, "catalogue")
    deletions = lake.table(SILVER, "deletions")

    def append_changes(*changes):
        columns = ("product_id", "change_id", "change_type")
        feed.append(
            make_df(
                spark,
                schema,
                [dict(zip(columns, change, strict=True)) for change in changes],
            )
        )

    def run_job():
        products_df = make_df(
            spark,
            SCHEMAS["products"],
            [{"product_id": product_id} for product_id in range(4)],
        )
        change_feed.initialize_catalogue(products_df, catalogue, 2)
        change_feed.follow_change_feed(feed.stream(schema), catalogue, deletions, 2)

    append_changes((1, 10, "delete"), (2, 11, "update"), (3, 12, "delete"))
    with stopping_before_publish(catalogue):
        run_job()
    run_job()
    assert collect_sorted_rows(catalogue.read().select("product_id")) == [(0,), (2,)]
    append_changes(
        (1, 5, "update"), (2, 6, "delete"), (2, 7, "update"), (3, 13, "insert")
    )
    run_with_batch_replay(run_job, catalogue)
    assert collect_sorted_rows(
        catalogue.read().select("product_id", "last_change_id")
    ) == [(0, None), (2, 11), (3, 13)]
