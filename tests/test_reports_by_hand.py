"""Tests for each report against hand-computed results, using small inputs with ties, nulls and boundary dates."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from tests.awkward_tables import write_data_folder
from tests.support import (
    assert_same_rows,
    sort_rows,
    make_listing_rows,
    collect_sorted_rows,
)
from wishlake.plans import alerts
from wishlake.reports import (
    cleaning,
    dashboard,
    hierarchies,
    operations,
    prices,
    saved_queries,
    sellers,
    stock,
    wishlists,
)
from wishlake.sources.bronze import BATCH_ID, EMITTED_AT

ONE_MICROSECOND = timedelta(microseconds=1)


def jan(day):
    """Return a date in January 2019. Mondays fall on the 7th, 14th, 21st and 28th."""
    return date(2019, 1, day)


def at(day, hour=0):
    return datetime(2019, 1, day, hour)


def make_listing(day, product_id=1, price=None, hour=10, **columns):
    """Build a listing crawled on the given day of January 2019, or with an unparseable timestamp if day is None."""
    crawled_at = f"{at(day, hour)}" if day else "ontem"
    return {
        "createdat": crawled_at,
        "product_id": product_id,
        "price": price,
        "wishlist_id": 1,
        **columns,
    }


@pytest.fixture
def expect(spark, tmp_path):
    def assert_report_rows(report, listings, expected, **tables):
        data_dir = write_data_folder(
            tmp_path, {"bronze_listings": make_listing_rows(listings), **tables}
        )
        assert_same_rows(
            collect_sorted_rows(report(spark, data_dir)), sort_rows(expected)
        )

    return assert_report_rows


def test_demand_by_state(expect):
    listings = [
        make_listing(1, 1, 10.0),
        make_listing(1, 1, 30.0, wishlist_id=2),
        make_listing(1, 1, -5.0),
        make_listing(1, 2, nan, wishlist_id=3),
    ]
    unmatched = [
        make_listing(1, 3, 9.0),
        make_listing(1, None, 9.0),
        make_listing(1, 1, 9.0, wishlist_id=9),
    ]
    products = [(1, 7, True), (2, 8, True), (3, 7, None)]
    expect(
        saved_queries.sql_star_join,
        listings + unmatched,
        [("SP", 7, "Cartas", 3, 2, 20.0), ("sp", 8, None, 1, 1, None)],
        products=[
            {
                "product_id": product_id,
                "category_id": category_id,
                "is_active": is_active,
            }
            for product_id, category_id, is_active in products
        ],
        wishlists=[
            {"wishlist_id": wishlist_id, "state_code": state}
            for wishlist_id, state in ((1, "SP"), (2, "SP"), (3, "sp"))
        ],
        categories=[(7, None, "Cartas")],
    )


def test_catalog_coverage(expect):
    expect(
        saved_queries.sql_outer_join,
        [
            {"product_id": product_id, EMITTED_AT: at(day)}
            for product_id, day in ((1, 2), (1, 5), (3, 4), (None, 9))
        ],
        [
            (1, "both", "A", Decimal("9.50"), 2, at(5)),
            (2, "catalog_only", None, None, 0, None),
            (3, "crawl_only", None, None, 1, at(4)),
        ],
        products=[
            {"product_id": 1, "publisher": "A", "list_price": Decimal("9.50")},
            {"product_id": 2},
        ],
    )


def test_stale_watches(expect):
    cutoff = datetime(2019, 2, 1)
    loads = [
        (1, cutoff, None),
        (2, cutoff - ONE_MICROSECOND, None),
        (3, cutoff, ""),
        (None, cutoff, None),
    ]
    watches = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4), (5, 2, 4), (6, 9, 4)]
    expect(
        saved_queries.sql_semi_anti_join,
        [
            {
                "product_id": product_id,
                EMITTED_AT: emitted_at,
                "availability": availability,
            }
            for product_id, emitted_at, availability in loads
        ],
        [(2, 1, 2), (3, 1, 3), (4, 1, 4)],
        price_watches=[(*watch, None, None, None) for watch in watches],
        wishlists=[{"wishlist_id": 1}, {"wishlist_id": 2, "closed_at": at(1)}],
    )


def test_watch_hits(expect):
    listings = [
        make_listing(1, 1, 5.0),
        make_listing(2, 1, 20.0),
        make_listing(2, 1, 19.0),
        make_listing(3, 1, 1.0, availability=""),
        make_listing(4, 1, 20.0),
    ]
    watch_conditions = [
        (20, jan(2), jan(4)),
        (19.5, None, None),
        (99, jan(4), jan(2)),
        (inf, None, None),
        (None, None, None),
    ]
    expect(
        saved_queries.sql_range_join,
        [*listings, make_listing(None, 1, 1.0), make_listing(3, 1, 0.0)],
        [
            (0, 2, jan(2), 19.0),
            (1, 2, jan(1), 5.0),
            (2, 0, None, None),
            (3, 0, None, None),
            (4, 0, None, None),
        ],
        price_watches=[
            (watch_id, 1, 1, *condition)
            for watch_id, condition in enumerate(watch_conditions)
        ],
    )


def test_product_statistics(expect):
    multi_wishlist_listings = [make_listing(1, 1, 10.0, review_stars="4,5")] * 2 + [
        make_listing(1, 1, 40.0, wishlist_id=2, review_stars="100 votos")
    ]
    other_listings = [
        make_listing(1, 1, inf, wishlist_id=None, review_stars=" 3"),
        make_listing(1, 2, 5.0),
        make_listing(1, 2, 5.0, wishlist_id=None),
    ]
    expect(
        saved_queries.sql_aggregates,
        multi_wishlist_listings + other_listings,
        [(1, 2, 4, 10.0, 40.0, 60.0, 20.0, 109 / 3)],
    )


def test_subtotals(expect):
    expect(
        saved_queries.sql_subtotals,
        [
            make_listing(1, 1, 10.0, category="A", delivery_price=0.0),
            make_listing(1, 1, 30.0),
        ],
        [
            *((0, "A", True, True, 1, 1, 10.0), (0, None, True, False, 1, 1, 30.0)),
            *((1, "A", True, None, 1, 1, 10.0), (1, None, True, None, 1, 1, 30.0)),
            *((2, "A", None, True, 1, 1, 10.0), (2, None, None, False, 1, 1, 30.0)),
            *((3, "A", None, None, 1, 1, 10.0), (3, None, None, None, 1, 1, 30.0)),
            *((4, None, True, True, 1, 1, 10.0), (4, None, True, False, 1, 1, 30.0)),
            (5, None, True, None, 2, 1, 20.0),
            *((6, None, None, True, 1, 1, 10.0), (6, None, None, False, 1, 1, 30.0)),
            (7, None, None, None, 2, 1, 20.0),
        ],
    )


def test_price_windows(expect):
    expect(
        saved_queries.sql_windows,
        [
            make_listing(1, 1, 30.0),
            make_listing(1, 1, 50.0),
            make_listing(7, 1, 10.0),
            make_listing(8, 1, 30.0),
            make_listing(9, 1, 0.0),
            make_listing(20, 1, 40.0),
        ],
        [
            (1, jan(1), 30.0, None, 30.0, 30.0, 2),
            (1, jan(7), 10.0, 30.0, 20.0, 10.0, 1),
            (1, jan(8), 30.0, 10.0, 20.0, 10.0, 2),
            (1, jan(20), 40.0, 30.0, 40.0, 10.0, 4),
        ],
    )


def test_top_out_of_stock_products(expect):
    entries = [(4, 1), (4, 2), (3, 1), (3, 1), (2, 1), (1, 1), (1, None), (None, 1)]
    out_of_stock = [
        make_listing(1, product_id, wishlist_id=wishlist_id, availability="")
        for product_id, wishlist_id in entries
    ]
    expected = [(1, 4, 2, 2), (2, 3, 1, 2), (3, 1, 1, 1), (4, 2, 1, 1)]
    expect(
        saved_queries.sql_top_k,
        [*out_of_stock, make_listing(1, 2, wishlist_id=5)],
        expected,
    )


def test_monthly_top_products(expect):
    listings = [
        *(make_listing(31, product_id, hour=23) for product_id in range(1, 8)),
        make_listing(1, 7, wishlist_id=2),
        make_listing(2, 6),
    ]
    expect(
        saved_queries.sql_top_per_group,
        [
            *listings,
            make_listing(1, 6, createdat="2019-02-01T00:00:00Z"),
            make_listing(1, 6, category=""),
        ],
        [
            (jan(1), None, 1, 7, 2),
            *(
                (jan(1), None, product_id + 1, product_id, 1)
                for product_id in (1, 2, 3, 4)
            ),
            (jan(1), "", 1, 6, 1),
            (date(2019, 2, 1), None, 1, 6, 1),
        ],
    )


def test_entry_turnover(expect):
    before_cutoff = [
        {"product_id": product_id, EMITTED_AT: at(1) - ONE_MICROSECOND}
        for product_id in (None, None, None, 1)
    ]
    expect(
        saved_queries.sql_set_ops,
        before_cutoff
        + [{"product_id": product_id, EMITTED_AT: at(1)} for product_id in (None, 2)],
        [
            *(("union", None, product_id, 1) for product_id in (None, 1, 2)),
            ("intersect", None, None, 1),
            ("a_except_b", None, 1, 1),
            ("b_except_a", None, 2, 1),
            ("a_except_all_b", None, None, 2),
            ("a_except_all_b", None, 1, 1),
        ],
    )


def test_daily_ohlc_prices(expect):
    hourly_prices = [
        (8, -1.0),
        (9, 30.0),
        (9, 20.0),
        (12, 5.0),
        (13, 90.0),
        (23, 50.0),
        (23, 40.0),
    ]
    listings = [make_listing(1, 1, price, hour) for hour, price in hourly_prices]
    expect(
        saved_queries.create_table_as, listings, [(1, jan(1), 20.0, 90.0, 5.0, 40.0, 6)]
    )


def test_period_comparison(expect):
    expect(
        dashboard.chart_period_comparison,
        [
            make_listing(1, 1, 10.0),
            make_listing(1, 1, 30.0),
            make_listing(8, 1, 30.0),
            make_listing(9, 1, 5.0),
            make_listing(15, 1, 0.0),
            make_listing(None, 1, 1.0),
        ],
        [
            (None, jan(1), 2, 20.0, None, None, None, 2),
            (None, jan(8), 1, 30.0, 2, 20.0, 1.5, 3),
            (None, jan(9), 1, 5.0, None, None, None, 4),
            (None, jan(15), 1, None, 1, 30.0, None, 5),
        ],
    )


def test_rating_pivot(expect):
    ratings = [None, "sem nota", "2.99", "3", "3,99", "4", "4.5", "5", "5", "5.01"]
    listings = [{"review_stars": rating} for rating in ratings] + [{"category": "A"}]
    expect(
        dashboard.chart_pivot_table,
        listings,
        [(None, 2, 1, 2, 1, 3, 1, 10), ("A", 1, 0, 0, 0, 0, 0, 1)],
    )


def test_price_histogram(expect):
    listings = [
        {"price": price} for price in (49.99, 50.0, 999.99, 1000.0, 0.0, inf)
    ] + [{"category": "A"}]
    counts = [1, 1, *[0] * 17, 1, 1]
    cumulative_shares = [0.25, *[0.5] * 18, 0.75, 1.0]
    expect(
        dashboard.chart_histogram,
        listings,
        [(None, n, 50 * n, counts[n], cumulative_shares[n]) for n in range(21)],
    )


def test_resampled_prices(expect):
    expect(
        dashboard.chart_resample_fill,
        [
            make_listing(1, 1, 9.0),
            make_listing(1, 1, 8.0),
            make_listing(2, 1, 0.0),
            make_listing(4, 1, 7.0),
            make_listing(5, 1, None),
            make_listing(1, 2, None),
        ],
        [
            (1, jan(1), 8.0, 0),
            (1, jan(2), 8.0, 1),
            (1, jan(3), 8.0, 2),
            (1, jan(4), 7.0, 0),
        ],
    )


def test_filter_values(expect):
    expect(
        dashboard.dashboard_filter_values,
        [{"title": title} for title in ("é", "é", "a", "B", "")]
        + [{"availability": ""}],
        [
            ("title", 1, "é", 2, 4),
            ("title", 2, "", 1, 4),
            ("title", 3, "B", 1, 4),
            ("title", 4, "a", 1, 4),
            ("availability", 1, "", 1, 1),
        ],
    )


def test_price_changes(expect):
    expect(
        prices.price_change_events,
        [
            make_listing(day, 1, price)
            for day, price in (
                (1, 10.0),
                (2, 10.0),
                (5, 20.0),
                (6, 10.0),
                (9, 5.0),
                (9, 50.0),
            )
        ],
        [
            (1, jan(5), 10.0, 20.0, 2.0, 4, False),
            (1, jan(6), 20.0, 10.0, 0.5, 1, False),
            (1, jan(9), 10.0, 5.0, 0.5, 3, True),
        ],
    )


def test_price_index(expect):
    first_week = [make_listing(6, 1, 10.0), make_listing(6, 2, 10.0)]
    second_week = [
        make_listing(7, 1, 80.0),
        make_listing(7, 2, 5.0),
        make_listing(13, 2, 6.0),
    ]
    expect(
        prices.category_price_index,
        [*first_week, *second_week, make_listing(7, 3, 99.0), make_listing(21, 1, 1.0)],
        [
            (None, date(2018, 12, 31), 0, 1.0, 100.0),
            (None, jan(7), 2, 2.0, 200.0),
            (None, jan(21), 0, 1.0, 200.0),
        ],
    )


def test_price_forecast(expect):
    falling_price_listings = [
        make_listing(day, 1, 24.0 - 2 * day) for day in (1, 2, 3, 4, 10)
    ]
    flat_price_listings = [make_listing(day, 2, 7.0) for day in range(1, 6)] + [
        make_listing(day, 3, 7.0) for day in (1, 1, 2, 3, 4)
    ]
    expect(
        prices.price_trend_forecast,
        falling_price_listings + flat_price_listings,
        [(1, 5, 16.0, jan(17), -10.0), (2, 5, 7.0, jan(12), 7.0)],
    )


def test_stockout_periods(expect):
    observations = [(1, ""), (4, "Esgotado"), (5, ""), (5, None), (9, "")]
    expected = [(1, jan(1), jan(4), 2, jan(5)), (1, jan(9), jan(9), 1, None)]
    expect(
        stock.stockout_spells,
        [
            make_listing(day, availability=availability)
            for day, availability in observations
        ],
        expected,
    )


def test_restock_promise_accuracy(expect):
    observations = [
        (2, "Volta em 8/Janeiro/2019."),
        (2, None),
        (3, "Só em 08/1/2019"),
        (6, None),
        (7, "Só em 9/1/2019"),
    ]
    expect(
        stock.restock_promise_accuracy,
        [
            make_listing(day, availability=availability)
            for day, availability in (*observations, (1, "Volta em 30/2/2019"))
        ],
        [(1, jan(8), jan(2), jan(6), -2), (1, jan(9), jan(7), None, None)],
    )


def test_basket_cost(expect):
    first_product_listings = [
        make_listing(1, 1, 1.0),
        make_listing(2, 1, 2.0),
        make_listing(2, 1, 10.0, delivery_price=5.0, sellers_price=16.0),
    ]
    other_listings = [
        make_listing(2, 2, 1, availability="", sellers_price=25),
        make_listing(2, 3, 0, sellers_price=0),
        make_listing(None, 4, 9),
    ]
    expect(
        wishlists.wishlist_basket_cost,
        first_product_listings + other_listings,
        [(1, 3, 2, 40.0, 0.5), (2, 0, 0, 0.0, None)],
        wishlists=[
            {"wishlist_id": 1, "budget": Decimal(80)},
            {"wishlist_id": 2, "budget": Decimal(0)},
        ],
    )


def test_age_cohorts(expect):
    entries = [
        (1, 1, "31 de dezembro de 2018"),
        (2, 1, "1 de janeiro de 2019"),
        (None, 2, "1 de 12 de 2018"),
    ]
    excluded_entries = [(1, 3, "1 de março de 2019"), (1, 4, "ontem")]
    listings = [
        make_listing(day, product_id, added_date=added_date)
        for day, product_id, added_date in entries + excluded_entries
    ]
    expect(
        wishlists.wishlist_age_cohorts, listings, [(date(2018, 12, 1), 1, 1, 2, 0.5)]
    )


def test_category_tree(expect):
    expect(
        hierarchies.category_tree_rollup,
        [{"product_id": product_id} for product_id in (1, 1, 2, 3, 9)],
        [
            (1, 1, 0, "A", 2, 3),
            (2, 1, 1, "A > ", 1, 2),
            (3, 1, 2, "A >  > C", 1, 2),
            (7, 7, 0, "G", 0, 0),
        ],
        categories=[
            (1, None, "A"),
            (2, 1, None),
            (3, 2, "C"),
            (4, 5, "D"),
            (5, 4, "E"),
            (6, 99, "F"),
            (7, None, "G"),
        ],
        products=[
            {"product_id": product_id, "category_id": category_id}
            for product_id, category_id in ((1, 3), (2, 1), (3, 4))
        ],
    )


def test_alert_backtest(expect):
    rules = [
        ("listings", None, ">=", 1.0, 2),
        ("listings", "A", "==", 0.0, None),
        ("min_price", None, "!=", 1.0, 0),
    ]
    expect(
        alerts.alert_backtest,
        [
            {EMITTED_AT: at(day), "category": None if day > 3 else "A"}
            for day in (1, 3, 4, 6)
        ],
        [
            *(
                (0, jan(day), 1.0, notified)
                for day, notified in ((1, True), (3, False), (4, True), (6, False))
            ),
            *((1, jan(day), 0.0, True) for day in (4, 6)),
        ],
        alert_rules=[
            (rule_id, "rule", *rule[:4], True, rule[4], None)
            for rule_id, rule in enumerate(rules)
        ],
    )


def test_seller_price_comparison(expect):
    offer_prices = [
        (9, jan(1)),
        (5, jan(2)),
        (80, jan(4)),
        (20, "2019-02-01"),
        (1, ""),
        (0, jan(2)),
    ]
    offers = [f"1,,{price},,{valid_from}" for price, valid_from in offer_prices]
    expect(
        sellers.seller_price_comparison,
        [make_listing(2, 1, 10.0), make_listing(5, 1, 20.0)],
        [("Loja", jan(1), 3, 2, 1, 2.0), ("Loja", date(2019, 2, 1), 1, 1, 0, 1.0)],
        uploaded_files=[(1, "a.csv", "Loja", at(1), "\n".join(["header", *offers]))],
    )


def test_cleaning_losses(expect):
    expect(
        cleaning.cleaning_loss_report,
        [
            make_listing(1, added_date="30 de fevereiro de 2018", review_stars="4"),
            make_listing(None, review_stars=""),
            {},
        ],
        [
            (1, "createdat", 2, 1),
            (1, "added_date", 1, 1),
            (1, "availability", 0, 0),
            (1, "review_stars", 2, 1),
        ],
    )


def test_unparseable_text_patterns(expect):
    raw_values = [
        (3, "Volta em 15 dias"),
        (7, "Volta em 10 dias"),
        (5, "Volta em 5 dias"),
        (9, "Volta em 1/2/2019"),
    ]
    expect(
        cleaning.unreadable_text_shapes,
        [
            {BATCH_ID: batch_id, "availability": availability}
            for batch_id, availability in raw_values
        ],
        [
            ("availability", "Volta em 99 dias", 2, "Volta em 10 dias", 3, 7),
            ("availability", "Volta em 9 dias", 1, "Volta em 5 dias", 5, 5),
        ],
    )


def test_document_schema_discovery(expect):
    bodies = [
        (1, '{"a": 1, "b": null}'),
        (3, '{"\\u0061": 2.5, "A": {"x": 1, "x": 2}}'),
        (4, '{"a": "1"}'),
        (5, "[1]"),
    ]
    expect(
        operations.discover_document_schema,
        [],
        [
            ("a", "number", 2, at(1), at(3)),
            ("a", "string", 1, at(4), at(4)),
            ("A", "object", 1, at(3), at(3)),
            ("b", "null", 1, at(1), at(1)),
        ],
        staged_documents=[(day, 1, at(day), None, body) for day, body in bodies],
    )


def test_reconciliation(expect):
    ids = [
        (1, "landed"),
        (1, "new"),
        (1, "new"),
        (1, 5),
        (2, "landed"),
        (2, "new"),
        (2, "NEW"),
    ]
    staged_rows = [
        (n, batch_id, at(1), None, json.dumps({"_id": {"$oid": document_id}}))
        for n, (batch_id, document_id) in enumerate(ids)
    ]
    expected = [(1, 4, 1, 2, 1, 0, 1), (2, 3, 0, 3, 1, 1, 1)]
    expect(
        operations.staging_bronze_reconciliation,
        [{"_id": "landed"}] * 2,
        expected,
        staged_documents=staged_rows,
    )


def test_late_arrivals(expect):
    # The ObjectId prefix 5c2aad80 is 2019-01-01 00:00:00 UTC in hexadecimal epoch seconds.
    arrivals = [
        ("a", at(4) + 999_999 * ONE_MICROSECOND),
        ("a", at(9)),
        ("b", at(4) + 10**6 * ONE_MICROSECOND),
        ("C", at(1) - ONE_MICROSECOND),
    ]
    listings = [
        {"_id": "5c2aad80" + digit * 16, EMITTED_AT: emitted_at}
        for digit, emitted_at in (*arrivals, ("g", at(9)))
    ]
    expect(
        operations.late_arrival_report, listings, [(jan(1), 3, 1, 172_800.0, 259_201)]
    )


def test_crawl_gaps(expect):
    listings = [make_listing(day) for day in (1, 1, 3, 5, 8, 11, 12)] + [
        make_listing(day, wishlist_id=2) for day in (1, 30)
    ]
    expect(
        operations.crawl_gap_report,
        listings,
        [(1, jan(5), jan(8), 3, 2), (1, jan(8), jan(11), 3, 2)],
    )


def test_crawl_health(expect):
    html_entry = '<li data-product="1"></li>'
    responses = [
        (200, html_entry * 2),
        (200, html_entry),
        (503, html_entry),
        (None, None),
        (200, "robô?"),
    ]
    expect(
        operations.crawl_health_report,
        [],
        [
            (jan(1), "staged", 2, 1, 3, 0.4),
            *(
                (jan(1), failure, 1, 1, 0, 0.2)
                for failure in ("status 503", "no response", "no entries")
            ),
        ],
        crawled_pages=[
            (page_id, 1, "url", at(1, 23), *response)
            for page_id, response in enumerate(responses)
        ],
    )


def test_report_runs(expect):
    def make_run_log(run_id, rule_id, scheduled_at, duration_seconds, status):
        return (
            run_id,
            rule_id,
            scheduled_at,
            at(1),
            duration_seconds and at(1) + timedelta(seconds=duration_seconds),
            status,
            None,
        )

    first_week_runs = [
        make_run_log(1, 1, at(7), 1.5, "error"),
        make_run_log(3, 1, at(13, 23), -1, "Error"),
        make_run_log(2, 1, at(13, 23), 4.5, "success"),
    ]
    expect(
        operations.report_run_stats,
        [],
        [
            (1, jan(7), "rule", 3, 1, 3.0, 4.5, "Error"),
            (2, jan(14), None, 1, 0, None, None, "working"),
        ],
        report_logs=[*first_week_runs, make_run_log(4, 2, at(14), None, "working")],
        alert_rules=[{"rule_id": 1, "rule_name": "rule"}],
    )
