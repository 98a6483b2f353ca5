"""Tests for the physical plan properties that keep reports efficient on very large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import data_folder, get_executed_plan, collect_sorted_rows
from wishlake.datasets import read_table
from wishlake.lake import BRONZE, Lake
from wishlake.operators import links
from wishlake.operators.joins import salted_join
from wishlake.plans.maintenance import get_latest_deliveries
from wishlake.reports import (
    cleaning,
    dashboard,
    operations,
    prices,
    saved_queries,
    sketches,
    stock,
    wishlists,
)
from wishlake.scratch import stash


def get_final_plan(spark, report):
    result_df = report(spark, data_folder("sf0.001"))
    result_df.collect()
    return get_executed_plan(result_df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (saved_queries.sql_windows, 2),
        (saved_queries.sql_set_ops, 1),
        (saved_queries.sql_aggregates, 2),
        (dashboard.chart_pivot_table, 1),
        (dashboard.chart_histogram, 2),
        (dashboard.chart_period_comparison, 2),
        (dashboard.dashboard_filter_values, 3),
        (prices.price_change_events, 2),
        (stock.stockout_spells, 2),
        (stock.restock_promise_accuracy, 2),
        (wishlists.wishlist_age_cohorts, 3),
        (cleaning.cleaning_loss_report, 1),
        (operations.crawl_gap_report, 2),
        (sketches.approx_frequent_products, 2),
    ],
)
def test_report_scans_once_and_aggregates_before_shuffle(spark, report, shuffles):
    plan = get_final_plan(spark, report)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert "Aggregate" in plan.partition("FileScan")[0].rpartition("- Exchange ")[2]
    assert not re.search(
        "Cartesian|NestedLoop|Python|_airbyte_additional_properties", plan
    )


def test_silver_view_supports_column_pruning_and_predicate_pushdown(spark):
    plan = get_final_plan(spark, saved_queries.sql_windows)
    assert re.search(
        r"FileScan parquet \[product_id#\w+,price#\w+,createdat#\w+\]", plan
    )
    assert "GreaterThan(price,0.0)" in plan


@pytest.mark.parametrize(
    "report", [saved_queries.sql_top_per_group, dashboard.dashboard_filter_values]
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, report):
    assert re.search("WindowGroupLimit .* Partial", get_final_plan(spark, report))


def test_crawl_timestamp_is_parsed_once_per_row(spark):
    assert get_final_plan(spark, stock.stockout_spells).count("RLIKE") == 1


def test_salting_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr(
        "id AS payload", "if(id % 3 = 0, 0, id) AS id"
    )
    joined_df = salted_join(skewed_df, session.range(30_000), "id", rows_per_salt=100)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 30_000 / 5
    )


def test_list_price_asof_join_uses_single_shuffle(spark):
    assert (
        len(
            re.findall(
                r"- Exchange ", get_final_plan(spark, prices.price_vs_catalog_asof)
            )
        )
        == 1
    )


def test_deduplication_shuffles_full_rows_once(spark):
    plan = get_final_plan(
        spark,
        lambda session, data_dir: get_latest_deliveries(
            read_table(session, data_dir, "bronze_listings")
        ),
    )
    assert plan.count("SortAggregate") == 2


@pytest.fixture
def skewed_lake(spark, tmp_path):
    """Return a lake skewed toward product 0, with an 8 KB skew threshold and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    ids_df = session.range(20_000)
    skewed_df = ids_df.selectExpr(
        "id AS wishlist_id", "id AS watch_id", "if(id % 9 = 1, id, 0) AS product_id"
    )
    tables = {
        "listings": skewed_df.selectExpr(
            "*",
            "1.0D AS price",
            "string(NULL) AS availability",
            "localtimestamp() AS loaded",
        ),
        "price_watches": skewed_df,
        "wishlists": skewed_df.selectExpr(
            "wishlist_id", "'SP' AS state_code", "date(NULL) AS closed_at"
        ),
        "products": skewed_df.selectExpr(
            "watch_id AS product_id", "1 AS category_id", "true AS is_active"
        ),
        "categories": session.range(2).selectExpr(
            "id AS category_id", "'name' AS category_name"
        ),
    }
    lake = Lake(session, str(tmp_path))
    for name, df in tables.items():
        lake.table(BRONZE, name).overwrite(
            df.withColumnRenamed("loaded", "_airbyte_emitted_at")
        )
    return lake


def assert_skew_join_on(df, join_key):
    df.collect()
    assert re.search(rf"Join\(skew=true\) \[{join_key}#", get_executed_plan(df))


def test_aqe_applies_skew_join_to_saved_queries(skewed_lake):
    for name, args in (
        ("demand_by_state", {"active": True}),
        ("stale_watches", {"since": "2019-01-01"}),
    ):
        assert_skew_join_on(
            saved_queries.run_saved_query(skewed_lake, name, args), "product_id"
        )


def test_aqe_applies_skew_join_to_high_in_degree_node(skewed_lake, monkeypatch):
    iteration_dfs = []
    monkeypatch.setattr(
        links, "stash", lambda df, label: iteration_dfs.append(df) or stash(df, label)
    )
    links.resolve_link_chains(
        skewed_lake.table(BRONZE, "price_watches").read(), "watch_id", "product_id"
    )
    assert_skew_join_on(iteration_dfs[0], "next")
