"""Threshold-based alert rules on listing metrics. Outcomes are only logged; this module sends no notifications.

Rules are stored as data. Listings are scanned once for all rules, which are then joined to the small metrics table.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    explode,
    grouping,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wishlake import duckdb_sql
from wishlake.datasets import create_lake_from_folder, read_table
from wishlake.functions.times import seconds_between, timestamp_ntz_lit
from wishlake.functions.values import usable_amount
from wishlake.lake import BRONZE, LOGS, Lake
from wishlake.operators.columns import empty_frame
from wishlake.operators.joins import join_on
from wishlake.sources.bronze import load_date

ALERT_LOG = "alerts"
RUN_LOG = "report_runs"

COMPARATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "==": operator.eq,
    "!=": operator.ne,
}

_SECONDS_PER_DAY = 86_400

_RUN_LOG_SCHEMA = (
    "log_id bigint, rule_id bigint, scheduled_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz,"
    " outcome string, error_message string"
)


def listing_metrics() -> dict[str, Column]:
    """Return the aggregate expressions that rules can reference, keyed by metric name."""
    price = usable_amount("price")
    return {
        "listings": count("*").cast("double"),
        "unavailable_share": count("availability") / count("*"),
        "min_price": F.min(price),
        "max_price": F.max(price),
    }


def evaluate_rules(
    rules: DataFrame, listings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the active rules with their ``metric_value`` and a ``triggered`` flag.

    A rule with a null category applies to all listings. A rule that cannot be evaluated is not triggered. ``by`` lists
    additional grouping and join keys, which must exist in both DataFrames.
    """
    metrics = listing_metrics()
    metrics_df = listings.groupingSets(
        [[*by, "category"], list(by)], *by, "category"
    ).agg(
        grouping("category").alias("_overall"),
        *(agg_expr.alias(name) for name, agg_expr in metrics.items()),
    )
    scoped_metrics = metrics_df.where("_overall = 1 OR category IS NOT NULL")
    joined_df = join_on(
        rules.where("is_active"),
        scoped_metrics,
        [*by, "category"],
        "left",
        null_safe=True,
    )
    metric_value = coalesce(
        *(when(col("metric") == name, col(name)) for name in metrics)
    )
    rule_metrics = joined_df.fillna({"listings": 0.0}).select(
        *rules.columns, metric_value.alias("metric_value")
    )
    return rule_metrics.withColumn(
        "triggered",
        _breaches_threshold(col("metric_value"), col("comparator"), col("threshold")),
    )


def record_alerts(lake: Lake, run_id: str) -> DataFrame:
    """Append each active rule's outcome to the alert log and return the run's rows. Idempotent per ``run_id``."""
    rules, listings = (
        lake.table(BRONZE, name).read() for name in ("alert_rules", "listings")
    )
    outcomes = evaluate_rules(rules, listings).select(
        "rule_id", "metric_value", "triggered"
    )
    log = lake.table(LOGS, ALERT_LOG)
    log.append(outcomes.withColumn("run_id", lit(run_id)), batch=run_id)
    return log.read_batch(run_id).drop("run_id")


def log_scheduled_run(lake: Lake, scheduled_at: datetime) -> DataFrame:
    """Append each active rule's outcome to the run log and return the run's rows. Idempotent per ``scheduled_at``.

    A triggered rule is logged as ``success``, or as ``grace`` if its last success is within its grace period
    (inclusive, in 24-hour days). Other rules are logged as ``not_triggered``, or ``error`` if they cannot be evaluated.
    """
    rules, listings = (
        lake.table(BRONZE, name).read() for name in ("alert_rules", "listings")
    )
    log = lake.table(LOGS, RUN_LOG)
    run_time = timestamp_ntz_lit(scheduled_at)
    history = log.read() if log.exists() else empty_frame(lake.spark, _RUN_LOG_SCHEMA)
    notifications = history.where(
        (col("outcome") == "success") & (col("scheduled_at") < run_time)
    )
    last_notifications = notifications.groupBy("rule_id").agg(
        F.max("scheduled_at").alias("last_notice")
    )

    outcome = (
        when(isnotnull("error_message"), "error")
        .when(~col("triggered"), "not_triggered")
        .when(
            seconds_between("last_notice", run_time) / _SECONDS_PER_DAY
            <= zeroifnull("grace_days"),
            "grace",
        )
        .otherwise("success")
    )
    log_id = (
        zeroifnull(history.agg(F.max("log_id")).scalar())
        + monotonically_increasing_id()
        + 1
    )
    evaluated_df = evaluate_rules(rules, listings).join(
        last_notifications, "rule_id", "left"
    )
    runs = evaluated_df.withColumn("error_message", _rule_error()).select(
        log_id.alias("log_id"),
        "rule_id",
        run_time.alias("scheduled_at"),
        outcome.alias("outcome"),
        "error_message",
    )
    batch = scheduled_at.isoformat()
    log.append(history.limit(0).unionByName(runs, allowMissingColumns=True), batch)
    return log.read_batch(batch)


def backtest_rules(rules: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the load dates on which each rule would have triggered; ``notified`` is false during a grace period.

    Each array holds at most one element per day, so array sizes do not grow with the number of listings.
    """
    dated_listings = listings.withColumn("load_date", load_date())
    load_dates = (
        dated_listings.select("load_date")
        .distinct()
        .agg(collect_list("load_date"))
        .scalar()
    )
    daily_results = evaluate_rules(
        rules.withColumn("load_date", explode(load_dates)),
        dated_listings,
        by=["load_date"],
    )
    firings = (
        daily_results.where("triggered")
        .groupBy("rule_id", "grace_days")
        .agg(
            sort_array(collect_list(struct("load_date", "metric_value"))).alias(
                "firings"
            )
        )
    )
    notification_dates = _notification_dates(
        col("firings.load_date"), zeroifnull("grace_days")
    )
    exploded_df = firings.withColumn("notices", notification_dates).select(
        "rule_id", "notices", inline("firings")
    )
    return exploded_df.withColumn(
        "notified", array_contains("notices", col("load_date"))
    ).drop("notices")


def _breaches_threshold(value: Column, comparator: Column, threshold: Column) -> Column:
    comparisons = (
        when(comparator == symbol, compare(value, threshold))
        for symbol, compare in COMPARATORS.items()
    )
    return coalesce(*comparisons, lit(False)) & ~isnan(threshold)


def _rule_error() -> Column:
    """Return a rule's validation error message, or null if the rule is valid."""
    return (
        when(
            isnull("metric") | ~col("metric").isin(*listing_metrics()), "unknown metric"
        )
        .when(
            isnull("comparator") | ~col("comparator").isin(*COMPARATORS),
            "unknown comparator",
        )
        .when(isnull("threshold") | isnan("threshold"), "no threshold")
    )


def _notification_dates(dates: Column, grace_days: Column) -> Column:
    """Throttle sorted trigger dates: keep the first, then each date more than ``grace_days`` after the last kept."""

    def append_if_due(acc: Column, day: Column) -> Column:
        is_due = datediff(day, element_at(acc, -1)) > grace_days
        return when(is_due, array_append(acc, day)).otherwise(acc)

    return aggregate(dates, F.slice(dates, 1, 1), append_if_due)


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the active rules against all listings, log the outcomes, and return them."""
    return record_alerts(
        create_lake_from_folder(spark, data_dir, "alert_rules", "bronze_listings"),
        run_id="first",
    )


def scheduled_alert_run(
    spark: SparkSession, data_dir: str, scheduled_at: datetime = datetime(2019, 3, 1)
) -> DataFrame:
    """Evaluate the active rules for a scheduled run, suppress those in their grace period, and return the outcomes."""
    lake = create_lake_from_folder(
        spark, data_dir, "alert_rules", "bronze_listings", "report_logs"
    )
    return log_scheduled_run(lake, scheduled_at).select(
        "rule_id", "scheduled_at", "outcome", "error_message"
    )


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the active rules against every historical load date."""
    return backtest_rules(
        read_table(spark, data_dir, "alert_rules"),
        read_table(spark, data_dir, "bronze_listings"),
    )


_METRIC_SQL = """
    CASE metric
        WHEN 'listings' THEN count(_id) WHEN 'unavailable_share' THEN count(availability) / nullif(count(_id), 0)
        WHEN 'min_price' THEN min(usable_price) WHEN 'max_price' THEN max(usable_price) END"""

_TRIGGERED_SQL = """
    (NOT isnan(threshold) AND CASE comparator
        WHEN '<' THEN metric_value < threshold WHEN '<=' THEN metric_value <= threshold
        WHEN '>' THEN metric_value > threshold WHEN '>=' THEN metric_value >= threshold
        WHEN '==' THEN metric_value = threshold WHEN '!=' THEN metric_value <> threshold END) IS TRUE"""

EVALUATE_ALERTS_SQL = f"""
    SELECT rule_id, {_METRIC_SQL} AS metric_value, {_TRIGGERED_SQL} AS triggered
    FROM alert_rules AS rule
    LEFT JOIN {duckdb_sql.LISTINGS} AS listing ON rule.category IS NULL OR rule.category = listing.category
    WHERE is_active
    GROUP BY rule_id, metric, comparator, threshold
"""

SCHEDULED_ALERT_RUN_SQL = f"""
    WITH checked AS (
        SELECT *, CASE WHEN metric IN ('listings', 'unavailable_share', 'min_price', 'max_price') IS NOT TRUE
                           THEN 'unknown metric'
                       WHEN comparator IN ('<', '<=', '>', '>=', '==', '!=') IS NOT TRUE THEN 'unknown comparator'
                       WHEN isnan(threshold) IS NOT FALSE THEN 'no threshold' END AS error_message,
               EXISTS (FROM report_logs
                       WHERE rule_id = rule.rule_id AND outcome = 'success' AND scheduled_at < TIMESTAMP '2019-03-01'
                         AND epoch(TIMESTAMP '2019-03-01' - scheduled_at) <= 86400.0 * coalesce(grace_days, 0))
                   AS is_silenced
        FROM alert_rules AS rule JOIN ({EVALUATE_ALERTS_SQL}) USING (rule_id))
    SELECT rule_id, TIMESTAMP '2019-03-01' AS scheduled_at,
           CASE WHEN error_message IS NOT NULL THEN 'error' WHEN NOT triggered THEN 'not_triggered'
                WHEN is_silenced THEN 'grace' ELSE 'success' END AS outcome,
           error_message
    FROM checked
"""

ALERT_BACKTEST_SQL = f"""
    WITH RECURSIVE listings AS {duckdb_sql.LISTINGS},
    rule_days AS (
        SELECT *, unnest((SELECT list(DISTINCT load_date) FROM listings)) AS day FROM alert_rules WHERE is_active),
    measured AS (
        SELECT rule_id, day, coalesce(grace_days, 0) AS grace, {_METRIC_SQL} AS metric_value,
               {_TRIGGERED_SQL} AS triggered
        FROM rule_days AS rule
        LEFT JOIN listings ON day = load_date AND (rule.category IS NULL OR rule.category = listings.category)
        GROUP BY rule_id, day, grace_days, metric, comparator, threshold),
    firings AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY day) AS firing_no FROM measured WHERE triggered),
    replay AS (
        SELECT rule_id, firing_no, day, metric_value, day AS last_notice FROM firings WHERE firing_no = 1
        UNION ALL
        SELECT f.rule_id, f.firing_no, f.day, f.metric_value, if(f.day - last_notice > grace, f.day, last_notice)
        FROM replay JOIN firings AS f ON f.rule_id = replay.rule_id AND f.firing_no = replay.firing_no + 1)
    SELECT rule_id, day AS load_date, metric_value, day = last_notice AS notified FROM replay
"""
