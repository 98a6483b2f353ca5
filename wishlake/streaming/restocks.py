"""Log products that are back in stock. Sending notifications is left to downstream consumers of the log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lag, lead, when

from wishlake import duckdb_sql
from wishlake.datasets import create_empty_lake
from wishlake.functions.values import usable_amount
from wishlake.lake import LOGS, SILVER, Table
from wishlake.scratch import stash
from wishlake.sources.bronze import EMITTED_AT, load_date
from wishlake.streaming.replay import replay_listings
from wishlake.streaming.runner import (
    build_batch_metadata,
    is_batch_applied,
    run_available_now,
)

_IS_RESTOCKED = "out_since IS NULL AND was_out_since IS NOT NULL"


def log_restocks(bronze: DataFrame, log: Table, status: Table) -> None:
    """Append an alert for each product that is in stock after being out of stock on its previous load date.

    Load dates must arrive complete and in order. ``status`` is a state table with one row per product: its latest load
    date and stockout start date. It is committed after ``log``, so a retried batch produces the same alerts.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(status, batch_id):
            return
        daily_df = _aggregate_daily_stock(batch_df)
        combined_df = (
            daily_df.unionByName(status.read(), allowMissingColumns=True)
            if status.exists()
            else daily_df
        )
        timeline_df = stash(
            _track_stockouts(combined_df).where(f"is_last OR ({_IS_RESTOCKED})"),
            "batch",
        )
        alerts_df = timeline_df.where(_IS_RESTOCKED).selectExpr(
            "product_id", "load_date", "was_out_since AS out_since", "price"
        )
        log.append(alerts_df, batch_id)
        latest_df = timeline_df.where("is_last").select(
            "product_id", "load_date", "out_since"
        )
        status.overwrite(latest_df, notes=build_batch_metadata(batch_id))

    run_available_now(bronze, status, apply_batch)


def _aggregate_daily_stock(listings_df: DataFrame) -> DataFrame:
    """Aggregate to one row per product and load date. ``out_since`` is that date if no listing was in stock."""
    in_stock = isnull("availability")
    dated_df = listings_df.where("product_id IS NOT NULL").withColumn(
        "load_date", load_date()
    )
    return dated_df.groupBy("product_id", "load_date").agg(
        when(~bool_or(in_stock), col("load_date")).alias("out_since"),
        F.min(when(in_stock, usable_amount("price"))).alias("price"),
    )


def _track_stockouts(daily_df: DataFrame) -> DataFrame:
    """Forward-fill each stockout's start date into ``out_since``, and add its lagged value as ``was_out_since``."""
    product_window = Window.partitionBy("product_id").orderBy("load_date")
    is_out_of_stock = isnotnull("out_since")
    starts_df = daily_df.withColumn(
        "run_start",
        when(isnull(lag("out_since").over(product_window)), col("out_since")),
    )
    filled_df = starts_df.withColumn(
        "out_since", when(is_out_of_stock, F.max("run_start").over(product_window))
    )
    return filled_df.withColumns(
        {
            "was_out_since": lag("out_since").over(product_window),
            "is_last": isnull(lead("load_date").over(product_window)),
        }
    )


def stream_restock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listings through the restock job over several incremental runs, and return the alert log."""
    lake = create_empty_lake(spark)
    log = lake.table(LOGS, "restocks")
    status = lake.table(SILVER, "stock_status")
    columns = ["product_id", EMITTED_AT, "availability", "price"]
    replay_listings(
        spark, data_dir, columns, partial(log_restocks, log=log, status=status)
    )
    return log.read()


STREAM_RESTOCK_ALERTS_SQL = f"""
    WITH days AS (
        SELECT product_id, load_date, bool_or(availability IS NULL) AS in_stock,
               min(usable_price) FILTER (availability IS NULL) AS price
        FROM {duckdb_sql.LISTINGS} WHERE product_id IS NOT NULL GROUP BY product_id, load_date),
    runs AS (
        SELECT *, count(*) FILTER (in_stock) OVER (PARTITION BY product_id ORDER BY load_date DESC) AS run_no FROM days)
    SELECT product_id, max(load_date) AS load_date, min(load_date) AS out_since, min(price) AS price
    FROM runs
    GROUP BY product_id, run_no
    HAVING bool_or(in_stock) AND count(*) > 1
"""
