"""Tests for batch job writes to the lake, including reruns, interruptions and failures."""

import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, input_file_name, to_date

from tests.support import (
    SCHEMAS,
    data_folder,
    failing,
    make_df,
    listings,
    get_executed_plan,
    collect_sorted_rows,
    stopping_before_publish,
)
from wishlake import Lake
from wishlake.datasets import TABLE_ADDRESSES, create_lake_from_folder, read_table
from wishlake.lake import BRONZE, LOGS, SILVER, Table
from wishlake.operators.columns import SchemaError
from wishlake.operators.merge import MergeConflictError
from wishlake.operators.retention import expire_rows
from wishlake.plans.alerts import log_scheduled_run, record_alerts
from wishlake.plans.catalogue import (
    catalogue_as_of,
    diff_versions,
    merge_change_batch,
    merge_change_feed,
)
from wishlake.plans.maintenance import (
    RowCountError,
    compact_by_month,
    expect_row_count,
    summarize_monthly_layout,
)
from wishlake.plans.nightly import RunLog, run_nightly
from wishlake.plans.retention import delete_closed_lists, expire_staging, prune_run_logs
from wishlake.plans.sampling import copy_sample, sample_dev_lake
from wishlake.plans.silver import (
    backfill_days,
    clean_listings,
    publish_silver,
    publish_silver_by_day,
)
from wishlake.plans.stored_results import materialize, store_result
from wishlake.plans.user_jobs import run_steps
from wishlake.sources.bronze import BATCH_ID, EMITTED_AT


def test_cleaning_preserves_order_of_unknown_columns(spark):
    raw_df = make_df(
        spark,
        "`first.one` int, x_airbyte_y int, _AIRBYTE int, createdAt string, added_date string, delivery_price string,"
        " availability string, review_stars string, sellers_price decimal(5,2), last array<int>",
        [{"delivery_price": "", "sellers_price": 0}],
    )
    silver_df = clean_listings(raw_df)
    assert silver_df.dtypes == [
        ("first.one", "int"),
        ("_AIRBYTE", "int"),
        ("added_date", "date"),
        ("delivery_tax_price", "string"),
        ("review_stars", "double"),
        ("sellers_price", "decimal(5,2)"),
        ("last", "array<int>"),
        ("reference_date", "timestamp_ntz"),
        ("is_available", "boolean"),
        ("availability_date", "date"),
        ("has_sellers", "boolean"),
        ("has_delivery_tax", "boolean"),
    ]
    assert collect_sorted_rows(silver_df.select("has_sellers", "has_delivery_tax")) == [
        (True, True)
    ]


def test_cleaning_runs_in_one_narrow_stage_and_prunes_ingestion_columns(spark):
    plan = get_executed_plan(
        clean_listings(read_table(spark, data_folder("sf0.001"), "bronze_listings"))
    )
    assert not re.search("Exchange|Python|_airbyte", plan)
    assert set(re.findall(r"\*\((\d+)\)", plan)) == {"1"}


def test_silver_fails_before_writing_if_columns_are_missing(spark, lake):
    lake.table(BRONZE, "listings").overwrite(listings(spark, [{}]))
    silver = publish_silver(lake)
    lake.table(BRONZE, "listings").overwrite(
        listings(spark, [{}, {}]).drop("availability", "sellers_price")
    )
    with pytest.raises(SchemaError, match="availability, sellers_price"):
        publish_silver(lake)
    assert (silver.read().count(), silver.unused_folders()) == (1, [])


def test_backfill_replaces_only_requested_partitions(spark, lake):
    raw_rows = [
        {EMITTED_AT: datetime(2019, 1, day, 23, 59), "review_stars": "4,5"}
        for day in (1, 2, 3)
    ]
    lake.table(BRONZE, "listings").overwrite(listings(spark, raw_rows))
    silver = publish_silver_by_day(lake, compat=True)
    original_files = set(silver.read().inputFiles())
    with stopping_before_publish(silver):
        backfill_days(lake, date(2019, 1, 2), date(2019, 1, 2))
    assert set(silver.read().inputFiles()) == original_files
    for _ in range(2):
        backfill_days(lake, date(2019, 1, 2), date(2019, 1, 2))
        assert collect_sorted_rows(
            silver.read().select(F.day("load_date"), "review_stars")
        ) == [(1, -1.0), (2, 4.5), (3, -1.0)]
    assert all(
        "2019-01-02" in path
        for path in original_files ^ set(silver.read().inputFiles())
    )


def test_nightly_run_resumes_after_interruption_in_each_stage(spark, awkward_dir):
    lake, baseline_lake = (
        create_lake_from_folder(
            spark, awkward_dir, "bronze_listings", "staged_documents"
        )
        for _ in range(2)
    )
    run_id = "scheduled__2019-03-12T00:00:00+00:00"
    for address in [
        (BRONZE, "listings"),
        (SILVER, "listings"),
        ("03_reports", "daily_listings"),
    ]:
        with stopping_before_publish(lake.table(*address)):
            run_nightly(lake, run_id)
    run_nightly(lake, run_id)
    resumed_df, expected_df = (
        run_nightly(target_lake, run_id).drop("avg_rating")
        for target_lake in (lake, baseline_lake)
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(expected_df)
    assert [
        (entry["stage"], entry["outcome"]) for entry in RunLog(lake, run_id).outcomes()
    ] == [
        (stage, outcome)
        for stage in ("land", "silver", "report")
        for outcome in ("error", "success")
    ]
    assert lake.table(SILVER, "listings").versions() == [0]


def test_merge_rejects_conflicts_and_is_idempotent(spark, lake, awkward_dir):
    catalogue = lake.table(SILVER, "catalogue")
    feed_df = read_table(spark, awkward_dir, "product_changes")
    catalogue.overwrite(read_table(spark, awkward_dir, "products"))
    with pytest.raises(MergeConflictError):
        merge_change_batch(catalogue, feed_df.where("batch_id = 1"))
    assert (catalogue.versions(), catalogue.unused_folders()) == ([0], [])
    for _ in range(2):
        merge_change_feed(catalogue, feed_df)
    assert (
        collect_sorted_rows(catalogue.read(2))
        == collect_sorted_rows(catalogue.read(1))
        != collect_sorted_rows(catalogue.read(0))
    )


def test_batch_merge_sets_updated_at_to_change_time(spark, lake):
    catalogue = lake.table(SILVER, "catalogue")
    changed_at = datetime(2019, 1, 1)
    catalogue.overwrite(
        make_df(
            spark,
            SCHEMAS["products"],
            [{"product_id": 1, "updated_at": datetime(2018, 1, 1)}],
        )
    )
    change = {
        "change_id": 1,
        "changed_at": changed_at,
        "change_type": "update",
        "product_id": 1,
    }
    merge_change_batch(catalogue, make_df(spark, SCHEMAS["product_changes"], [change]))
    assert collect_sorted_rows(catalogue.read().select("updated_at")) == [(changed_at,)]


def changes(spark, *rows):
    """Build a change feed from (product_id, change_type, list_price) tuples, one day apart in the given order."""
    columns = ("product_id", "change_type", "list_price")
    change_rows = [
        {
            "change_id": day,
            "changed_at": datetime(2019, 1, day),
            **dict(zip(columns, row, strict=True)),
        }
        for day, row in enumerate(rows, start=1)
    ]
    return make_df(spark, SCHEMAS["product_changes"], change_rows)


def test_product_reinserted_in_later_merge_retains_release_date(spark, lake):
    catalogue = lake.table(SILVER, "catalogue")
    released_on = date(2015, 5, 5)
    catalogue.overwrite(
        make_df(
            spark,
            SCHEMAS["products"],
            [{"product_id": n, "released_on": released_on} for n in (1, 2)],
        )
    )
    deletes = [(1, "delete", None), (2, "delete", None)]
    merge_change_feed(catalogue, changes(spark, *deletes))
    merge_change_feed(
        catalogue, changes(spark, *deletes, (1, "insert", None), (3, "insert", None))
    )
    assert collect_sorted_rows(
        catalogue.read().select("product_id", "released_on")
    ) == [(1, released_on), (3, None)]


def test_point_in_time_catalogue_and_version_diff(spark, lake):
    products_df = make_df(
        spark,
        SCHEMAS["products"],
        [{"product_id": n, "list_price": Decimal(n)} for n in (1, 2, 3)],
    )
    feed_df = changes(
        spark,
        (1, "update", 5),
        (1, "update", None),
        (2, "delete", None),
        (4, "insert", 4),
    )
    table = lake.table(SILVER, "catalogue")
    for as_of in (datetime(2019, 1, 2), None):
        table.overwrite(catalogue_as_of(products_df, feed_df, as_of))
    assert collect_sorted_rows(table.read(0).select("product_id", "list_price")) == [
        (1, 5),
        (2, 2),
        (3, 3),
    ]
    differences = collect_sorted_rows(diff_versions(table, 0, 1))
    assert differences == [
        (1, "changed", 5, None),
        (2, "removed", 2, None),
        (4, "added", None, 4),
    ]


def test_compaction_preserves_rows_and_batch_ids(spark, lake):
    raw_df = read_table(spark, data_folder("sf0.01"), "bronze_listings")
    bronze = lake.table(BRONZE, "listings")
    batch_col = floor(col(BATCH_ID) / 10)
    bronze.append(raw_df, batch_col)
    small_files = sorted(bronze.read().inputFiles())
    target_file_size = bronze.size() // 8
    with stopping_before_publish(bronze):
        compact_by_month(bronze)
    assert sorted(bronze.read().inputFiles()) == small_files

    compact_by_month(bronze, target_file_size)
    assert collect_sorted_rows(bronze.read()) == collect_sorted_rows(raw_df)
    monthly_layout = collect_sorted_rows(
        summarize_monthly_layout(bronze).select("listings", "data_files")
    )
    total_rows = raw_df.count()
    assert [num_files for _, num_files in monthly_layout] == [
        math.ceil(8 * num_rows / total_rows) for num_rows, _ in monthly_layout
    ]
    days_per_file_df = (
        bronze.read()
        .groupBy(input_file_name())
        .agg(count_distinct(to_date(EMITTED_AT)))
    )
    assert max(num_days for _, num_days in collect_sorted_rows(days_per_file_df)) < 20
    assert bronze.append(raw_df, batch_col) == []
    assert bronze.append(raw_df.limit(1), "later") == ["later"]
    assert bronze.read().count() == total_rows + 1


def test_overwrite_is_not_published_on_row_count_mismatch(spark, lake):
    table = lake.table(SILVER, "things")
    with pytest.raises(RowCountError):
        table.overwrite(spark.range(2), check=expect_row_count(3))
    assert not table.exists()


def test_retention_jobs_are_idempotent(spark, awkward_dir):
    lake = create_lake_from_folder(spark, awkward_dir, *TABLE_ADDRESSES)
    as_of = datetime(2019, 3, 11)
    for _ in range(2):
        tables = [
            expire_staging(lake, as_of),
            prune_run_logs(lake, as_of),
            delete_closed_lists(lake, lake.table(BRONZE, "listings"), as_of),
        ]
    for table in tables:
        assert (
            table.read(0).count() > table.read(1).count() == table.read(2).count() > 0
        )
        assert table.read().schema == table.read(0).schema


def test_retention_filter_is_pushed_down(spark, awkward_dir):
    retained_df = expire_rows(
        read_table(spark, awkward_dir, "staged_documents"),
        "stored_at",
        datetime(2019, 3, 11),
    )
    assert (
        "PushedFilters: [Or(IsNull(stored_at),GreaterThan(stored_at,2019-03-08"
        in get_executed_plan(retained_df)
    )


@pytest.mark.parametrize("bad_step", [failing, lambda df: df.select("missing")])
def test_failing_user_step_publishes_nothing(spark, lake, bad_step):
    source = lake.table(BRONZE, "numbers")
    target = lake.table(SILVER, "numbers")
    source.overwrite(spark.range(2))
    steps = [
        lambda df: df.selectExpr("id + 1 AS id"),
        lambda df: df.selectExpr("id * 10 AS id"),
    ]
    assert collect_sorted_rows(run_steps(source, steps, target)) == [(10,), (20,)]
    with pytest.raises(Exception, match="planted failure|missing"):
        run_steps(source, [*steps, bad_step], target)
    assert target.versions() == [0]


def test_alert_outcomes_are_logged_once_per_run(spark, awkward_dir):
    lake = create_lake_from_folder(spark, awkward_dir, "alert_rules", "bronze_listings")
    (num_rules,) = {
        record_alerts(lake, run_id).count()
        for run_id in ("monday", "monday", "tuesday")
    }
    log_counts_df = lake.table(LOGS, "alerts").read().groupBy("run_id").count()
    assert collect_sorted_rows(log_counts_df) == [
        ("monday", num_rules),
        ("tuesday", num_rules),
    ]


def test_alert_is_suppressed_during_grace_period(spark, lake):
    rule = (1, "any listings", "listings", None, ">", 0.0, True, 1, None)
    lake.table(BRONZE, "alert_rules").overwrite(
        make_df(spark, SCHEMAS["alert_rules"], [rule])
    )
    lake.table(BRONZE, "listings").overwrite(listings(spark, [{}]))
    for day in (1, 2, 2, 3):
        assert log_scheduled_run(lake, datetime(2019, 3, day, 9)).count() == 1
    log_rows = collect_sorted_rows(
        lake.table(LOGS, "report_runs").read().select("log_id", "outcome")
    )
    assert [outcome for _, outcome in log_rows] == ["success", "grace", "success"]


def test_grace_period_uses_elapsed_hours_not_calendar_days(spark, lake):
    rules = [
        (days, "any listings", "listings", None, ">", 0.0, True, days, None)
        for days in (0, 1)
    ]
    lake.table(BRONZE, "alert_rules").overwrite(
        make_df(spark, SCHEMAS["alert_rules"], rules)
    )
    lake.table(BRONZE, "listings").overwrite(listings(spark, [{}]))
    runs = (
        log_scheduled_run(lake, datetime(2019, 3, 1, 0, 1) + timedelta(hours=hours))
        for hours in (0, 23, 47)
    )
    outcomes = [
        [
            outcome
            for _, outcome in collect_sorted_rows(run_df.select("rule_id", "outcome"))
        ]
        for run_df in runs
    ]
    assert outcomes == [
        ["success", "success"],
        ["success", "grace"],
        ["success", "success"],
    ]


def test_stored_result_is_queryable_with_sql(spark, lake):
    lake.table(BRONZE, "numbers").overwrite(spark.range(200_000))
    store_result(
        lake, "large", "SELECT * FROM bronze_numbers WHERE id >= :least", {"least": 1}
    )
    assert (
        spark.table("scratch_large").count()
        == lake.sql("SELECT * FROM scratch_large").count()
        == 199_999
    )


def test_new_session_reuses_fresh_cached_result_without_reading_source(
    spark, lake, monkeypatch
):
    lake.table(BRONZE, "numbers").overwrite(spark.range(4))
    query = "SELECT sum(id) * :factor AS total FROM bronze_numbers"
    assert materialize(lake, "total", query, {"factor": 1}).recomputed

    tables_read, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(table.path) or original_read(table),
    )
    new_session_lake = Lake(spark.newSession(), lake.root)
    assert not materialize(new_session_lake, "total", query, {"factor": 1}).recomputed
    assert collect_sorted_rows(new_session_lake.spark.table("cache_total")) == [(6,)]
    assert not any(BRONZE in path for path in tables_read)
    assert collect_sorted_rows(
        materialize(new_session_lake, "total", query, {"factor": 2}).rows
    ) == [(12,)]


def test_externally_added_files_invalidate_cached_result(spark, lake):
    folder = lake.table(BRONZE, "numbers").path
    query = "SELECT count(*) AS n FROM bronze_numbers"
    spark.range(2).write.parquet(folder)
    assert [materialize(lake, "size", query).recomputed for _ in range(2)] == [
        True,
        False,
    ]
    spark.range(3).write.parquet(folder, mode="append")
    assert collect_sorted_rows(materialize(lake, "size", query).rows) == [(5,)]


def test_sample_contains_ten_percent_of_wishlists_with_all_related_rows(spark):
    folder = data_folder("sf0.1")
    sample = collect_sorted_rows(sample_dev_lake(spark, folder))
    num_wishlists = read_table(spark, folder, "wishlists").count()
    assert abs(len(sample) - 0.1 * num_wishlists) <= 1.2 * math.sqrt(num_wishlists)
    counts_per_table = [
        dict(
            collect_sorted_rows(
                read_table(spark, folder, name).groupBy("wishlist_id").count()
            )
        )
        for name in ("bronze_listings", "price_watches")
    ]
    assert sample == [
        (wishlist_id, *(counts.get(wishlist_id, 0) for counts in counts_per_table))
        for wishlist_id, _, _ in sample
    ]


def test_sample_depends_on_seed_not_partitioning(spark, lake, tmp_path):
    for name in ("listings", "price_watches"):
        lake.table(BRONZE, name).overwrite(
            spark.range(-1, 400).selectExpr("id AS n", "nullif(id, -1) AS wishlist_id")
        )

    def collect_sample(name, num_files, seed):
        lake.table(BRONZE, "wishlists").overwrite(
            spark.range(200).toDF("wishlist_id").repartition(num_files)
        )
        target = Lake(spark, str(tmp_path / name))
        copy_sample(lake, target, 0.3, seed)
        sampled_df = target.table(BRONZE, "listings").read()
        assert sampled_df.columns == ["n", "wishlist_id"]
        assert collect_sorted_rows(
            sampled_df.select("wishlist_id")
        ) == collect_sorted_rows(target.table(BRONZE, "wishlists").read())
        return collect_sorted_rows(sampled_df)

    assert (
        collect_sample("a", num_files=1, seed=1)
        == collect_sample("b", num_files=5, seed=1)
        != collect_sample("c", num_files=1, seed=2)
    )
    with pytest.raises(ValueError, match="would replace"):
        copy_sample(lake, lake, 0.3, 1)
