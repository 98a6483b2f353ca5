"""Tests comparing sketches with exact results and evaluating models on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import length

from tests.awkward_tables import write_data_folder
from tests.support import (
    data_folder,
    make_listing_rows,
    listings,
    collect_sorted_rows,
    run_sql,
)
from wishlake.datasets import read_table
from wishlake.lake import BRONZE
from wishlake.models.categories import category_from_title
from wishlake.models.stockouts import stockout_risk_model, stockout_risks
from wishlake.reports import sketches
from wishlake.sources.bronze import EMITTED_AT

MONTHLY_LISTINGS_SQL = "(SELECT *, date_trunc('month', _airbyte_emitted_at)::DATE AS load_month FROM bronze_listings)"


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def folder(request):
    return (
        data_folder("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_reach_is_within_tolerance(spark, folder):
    exact_sql = f"""SELECT category, load_month, count(*), count(DISTINCT product_id), count(DISTINCT wishlist_id)
                FROM {MONTHLY_LISTINGS_SQL} GROUP BY category, ROLLUP (load_month)"""
    estimates = collect_sorted_rows(sketches.approx_distinct_reach(spark, folder))
    for estimate, expected in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_reach_sketch_size_is_bounded_at_high_cardinality(spark, lake):
    listings_df = spark.range(400_000).selectExpr(
        "'a' AS category",
        "id % 300000 AS product_id",
        "bigint(NULL) AS wishlist_id",
        f"make_timestamp_ntz(2019, 1 + id DIV 200000, 1, 0, 0, 0) AS {EMITTED_AT}",
    )
    lake.table(BRONZE, "listings").overwrite(listings_df)
    sketches_df = sketches.publish_reach_sketches(lake).read()
    assert sketches_df.where(length("products") > 17_000).isEmpty()
    assert collect_sorted_rows(sketches.reach_from_sketches(sketches_df))[0] == (
        "a",
        None,
        400_000,
        pytest.approx(300_000, rel=0.03),
        0,
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    exact_sql = f"""SELECT category, load_month, list(price ORDER BY price) FROM {MONTHLY_LISTINGS_SQL}
                WHERE price > 0 AND isfinite(price) GROUP BY ALL"""
    estimates = collect_sorted_rows(sketches.approx_price_quantiles(spark, folder))
    for estimate, (*group_key, prices) in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert estimate[:3] == (*group_key, len(prices))
        for price, quantile in zip(
            estimate[3:], sketches.QUANTILES.values(), strict=True
        ):
            assert price in prices
            assert bisect_left(prices, price) <= (quantile + 0.01) * len(prices) + 1
            assert bisect_right(prices, price) >= (quantile - 0.01) * len(prices) - 1


def assert_heavy_hitters(reported, exact_counts):
    total = sum(exact_counts.values())
    assert {item for item, _, _ in reported} >= {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    }
    for item, estimate, reported_total in reported:
        assert reported_total == total
        assert exact_counts[item] >= 0.001 * total >= abs(estimate - exact_counts[item])


def test_approx_frequent_products_are_within_tolerance(spark, folder):
    exact_counts = run_sql(
        "SELECT product_id, count(*) FROM bronze_listings WHERE product_id IS NOT NULL GROUP BY 1",
        folder,
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.approx_frequent_products(spark, folder)),
        dict(collect_sorted_rows(exact_counts)),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 5 = 0 THEN -1 - id % 500 WHEN id % 5 = 1 THEN -1000 - id % 1010 ELSE id END AS item"
    items_df = spark.range(500_000).selectExpr(item_expr)
    reported = collect_sorted_rows(
        sketches.heavy_hitters(items_df, "item", share=0.002, tolerance=0.001)
    )
    assert len(reported) == 100
    assert_heavy_hitters(
        reported, dict(collect_sorted_rows(items_df.groupBy("item").count()))
    )


def test_category_accuracy_on_held_out_products(spark):
    held_out_df = category_from_title(spark, data_folder("sf0.1")).where(
        "held_out AND known_category IS NOT NULL"
    )
    matches = [
        known == predicted
        for _, known, _, predicted in collect_sorted_rows(held_out_df)
    ]
    assert len(matches) > 100
    assert sum(matches) / len(matches) >= 0.6


def test_predictions_include_exact_known_category(spark, folder):
    exact_sql = """WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id, category) AS n FROM bronze_listings)
               SELECT product_id, first(category ORDER BY n DESC, category) FILTER (category <> ''),
                      min(_airbyte_emitted_at) >= TIMESTAMP '2019-01-01'
               FROM counted WHERE product_id IS NOT NULL GROUP BY product_id HAVING bool_or(title <> '')"""
    products = collect_sorted_rows(category_from_title(spark, folder))
    assert [product[:3] for product in products] == collect_sorted_rows(
        run_sql(exact_sql, folder)
    )
    training_labels = {
        known for _, known, held_out, _ in products if known and not held_out
    }
    assert {predicted for *_, predicted in products} <= training_labels


def test_category_model_is_fit_on_training_titles_only(spark, tmp_path, empty_dir):
    train_time = datetime(2018, 12, 31)
    held_out_time = datetime(2019, 1, 1)
    listing_rows = [
        *((product_id, "Dado Azul", "Dados", train_time) for product_id in (1, 2, 3)),
        *((product_id, "Baralho", "Cartas", train_time) for product_id in (4, 5)),
        (4, "", "Festa", held_out_time),
        (6, "BARALHO novo", "Secreta", held_out_time),
        (7, "🎲", "", held_out_time),
        (8, None, "Dados", train_time),
    ]
    columns = ("product_id", "title", "category", EMITTED_AT)
    tables = {
        "bronze_listings": make_listing_rows(
            dict(zip(columns, row, strict=True)) for row in listing_rows
        )
    }
    assert collect_sorted_rows(
        category_from_title(spark, write_data_folder(tmp_path, tables))
    )[3:] == [
        (4, "Cartas", False, "Cartas"),
        (5, "Cartas", False, "Cartas"),
        (6, "Secreta", True, "Cartas"),
        (7, None, True, "Dados"),
    ]
    untrained_df = category_from_title(spark, str(tmp_path), held_out_from=train_time)
    assert (
        collect_sorted_rows(untrained_df.select("predicted_category")) == [(None,)] * 7
    )
    assert category_from_title(spark, empty_dir).isEmpty()


def test_stockout_risk_meets_minimum_auc(spark):
    products = collect_sorted_rows(
        stockout_risk_model(spark, data_folder("sf0.1")).select("went_out", "risk")
    )
    positive_scores, negative_scores = (
        [risk for outcome, risk in products if outcome is label]
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)
            for risk in positive_scores
        )
        / 2
    )
    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.66


def test_stockout_risk_includes_exact_history_and_outcome(spark, folder):
    exact_sql = """SELECT product_id, count(*) FILTER (past), 4 * count(availability) FILTER (NOT past)
                      >= nullif(count(*) FILTER (NOT past), 0)
               FROM (SELECT *, _airbyte_emitted_at < TIMESTAMP '2019-02-01' AS past FROM bronze_listings)
               WHERE product_id IS NOT NULL GROUP BY product_id HAVING bool_or(past)"""
    products = collect_sorted_rows(stockout_risk_model(spark, folder))
    assert [product[:3] for product in products] == collect_sorted_rows(
        run_sql(exact_sql, folder)
    )
    assert all(0 <= risk <= 1 for *_, risk in products)


def test_future_data_does_not_leak_into_stockout_risk(spark):
    cutoff = datetime(2019, 2, 1)
    listings_df = read_table(spark, data_folder("sf0.1"), "bronze_listings")
    history_df = listings_df.where(f"{EMITTED_AT} < '{cutoff}'").repartition(5)
    with_future_df, without_future_df = (
        stockout_risks(df, cutoff).select("product_id", "risk")
        for df in (listings_df, history_df)
    )
    assert collect_sorted_rows(with_future_df) == collect_sorted_rows(without_future_df)


def test_stockout_risk_changes_smoothly_with_training_size(spark):
    def predict_risk(examples_per_class):
        # Out-of-stock products are restocked and the rest go out of stock, contradicting the model's prior.
        history = [
            {
                "product_id": product_id,
                EMITTED_AT: emitted_at,
                "availability": "" if product_id % 2 == period else None,
            }
            for product_id in range(2 * examples_per_class)
            for period, emitted_at in enumerate(
                (datetime(2018, 12, 20), datetime(2019, 1, 20))
            )
        ]
        target_listing = {"product_id": -1, EMITTED_AT: datetime(2019, 1, 20)}
        risks_df = stockout_risks(
            listings(spark, [*history, target_listing]), datetime(2019, 2, 1)
        )
        return risks_df.where("product_id < 0").first().risk

    risk_at_0, risk_at_19, risk_at_21, risk_at_500 = map(predict_risk, (0, 19, 21, 500))
    assert 0 < risk_at_0 < risk_at_19 < risk_at_21 < risk_at_19 + 0.03 < risk_at_500 < 1
