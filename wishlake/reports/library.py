"""Registry of reports that can be run against a lake by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wishlake.lake import BRONZE, LOGS, REPORTS, STAGING, Lake, Table
from wishlake.plans import alerts
from wishlake.reports import (
    cleaning,
    dashboard,
    hierarchies,
    operations,
    prices,
    sellers,
    sketches,
    stock,
    wishlists,
)

_LISTINGS = (BRONZE, "listings")
_PRODUCTS = (BRONZE, "products")
_EXPORTS = (STAGING, "exports")

# Maps each report function to its input tables, in argument order.
_REPORT_INPUTS = {
    alerts.backtest_rules: [(BRONZE, "alert_rules"), _LISTINGS],
    cleaning.cleaning_losses: [_LISTINGS],
    cleaning.lost_wordings: [_LISTINGS],
    cleaning.times_across_zones: [_LISTINGS],
    dashboard.filter_lists: [_LISTINGS],
    dashboard.price_boxes: [_LISTINGS],
    dashboard.price_histogram: [_LISTINGS],
    dashboard.price_lines: [_LISTINGS],
    dashboard.rating_bands: [_LISTINGS],
    dashboard.week_on_week: [_LISTINGS],
    dashboard.weekly_leaders: [_LISTINGS],
    hierarchies.latest_editions: [_PRODUCTS],
    hierarchies.roll_up_categories: [(BRONZE, "categories"), _PRODUCTS, _LISTINGS],
    operations.arrival_lags: [_LISTINGS],
    operations.crawl_gaps: [_LISTINGS],
    operations.document_fields: [_EXPORTS],
    operations.fetch_outcomes: [(STAGING, "pages")],
    operations.reconcile_staging: [_EXPORTS, _LISTINGS],
    operations.weekly_run_stats: [(LOGS, "report_runs"), (BRONZE, "alert_rules")],
    prices.chained_price_index: [_LISTINGS],
    prices.compare_with_catalogue: [_LISTINGS, _PRODUCTS, (BRONZE, "product_changes")],
    prices.forecast_prices: [_LISTINGS],
    prices.price_changes: [_LISTINGS],
    sellers.sellers_against_shop: [(BRONZE, "price_sheets"), _LISTINGS],
    sketches.price_quantiles: [_LISTINGS],
    stock.out_of_stock_spells: [_LISTINGS],
    stock.promise_outcomes: [_LISTINGS],
    wishlists.basket_costs: [(BRONZE, "wishlists"), _LISTINGS],
    wishlists.entry_cohorts: [_LISTINGS],
    wishlists.wished_together: [_LISTINGS],
}
REPORTS_BY_NAME = {report.__name__: report for report in _REPORT_INPUTS}


def run_report(lake: Lake, name: str) -> DataFrame:
    report = REPORTS_BY_NAME[name]
    return report(
        *(lake.table(*table_id).read() for table_id in _REPORT_INPUTS[report])
    )


def publish_report(lake: Lake, name: str) -> Table:
    """Run a report and write it to a table that SQL queries and charts can reference as ``reports_<name>``."""
    table = lake.table(REPORTS, name)
    table.overwrite(run_report(lake, name))
    return table
