"""Predict each product's probability of being out of stock in the next month.

A logistic regression is trained on a second temporal split within the history: features are computed as of one month
before the cutoff, and labels come from that final month. Products are then scored on the same features at the cutoff.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    isnotnull,
    lit,
    try_divide,
)

from wishlake.functions.times import timestamp_ntz_lit
from wishlake.models.logistic import fit_logistic
from wishlake.reports.facts import read_listings
from wishlake.scratch import stash
from wishlake.sources.bronze import EMITTED_AT

HORIZON = timedelta(days=28)

# A product is labeled as a stockout if at least this share of its listings are out of stock.
STOCKOUT_SHARE_THRESHOLD = 0.25

# Smooth out-of-stock shares towards a prior of 1 in 5 to avoid extreme estimates for products with few listings.
_PRIOR_OUT, _PRIOR_ROWS = 1, 5

# Add ten pseudo-observations at each of these shares, with a stockout rate equal to the share. They regularize the fit
# when the training set is small, single-class or empty, and have a negligible effect with thousands of examples.
_PRIOR_SHARES = (0.1, 0.5, 0.9)

# Bin width for training features. Binning bounds the size of the training table regardless of the product count.
_SHARE_STEP = 0.02
_FEATURES = ["overall_share", "recent_share"]


def count_listings_by_period(listings: DataFrame, cutoff: datetime) -> DataFrame:
    """Count total (``rows_<n>``) and out-of-stock (``out_<n>``) listings per product and period.

    Period 0 starts at ``cutoff``, periods 1 and 2 are the two preceding horizons, and period 3 is all earlier history.
    """
    period_starts = [
        timestamp_ntz_lit(cutoff - offset * HORIZON) for offset in range(3)
    ]
    period = sum((col(EMITTED_AT) < start).cast("int") for start in period_starts)
    count_exprs = []
    for index in range(4):
        in_period = col("period") == index
        count_exprs.append(count_if(in_period).alias(f"rows_{index}"))
        count_exprs.append(
            count_if(in_period & isnotnull("availability")).alias(f"out_{index}")
        )
    return (
        listings.where("product_id IS NOT NULL")
        .withColumn("period", period)
        .groupBy("product_id")
        .agg(*count_exprs)
    )


def stockout_risks(listings: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each product's ``risk`` from rows loaded before ``cutoff``; ``went_out`` is the outcome observed after."""
    counts = stash(count_listings_by_period(listings, cutoff), "stock-periods")
    train_df = counts.where((_rows(1) > 0) & (_rows(2, 3) > 0)).withColumns(
        {**_build_features(2), "label": _is_stockout(1)}
    )
    scoring_df = counts.where(_rows(1, 2, 3) > 0).withColumns(_build_features(1))
    return scoring_df.select(
        "product_id",
        _rows(1, 2, 3).alias("history_rows"),
        _is_stockout(0).alias("went_out"),
        _fit(train_df).alias("risk"),
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over the feature columns."""
    binned_features = [
        ((floor(col(name) / _SHARE_STEP) + 0.5) * _SHARE_STEP).alias(name)
        for name in _FEATURES
    ]
    bin_counts = train_df.groupBy(*binned_features).agg(count_if("label"), count("*"))
    # At most 2,500 bins are collected. Sorting makes the fit bitwise reproducible regardless of input partitioning.
    train_data = np.array(
        sorted(bin_counts.collect())
        + [(share, share, 10 * share, 10) for share in _PRIOR_SHARES]
    )
    intercept, *weights = fit_logistic(
        train_data[:, :-2], train_data[:, -2], train_data[:, -1]
    ).tolist()
    terms = (
        weight * col(name) for name, weight in zip(_FEATURES, weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


def _build_features(last_period: int) -> dict[str, Column]:
    """Build the smoothed overall and recent out-of-stock shares as of the end of ``last_period``."""
    periods = range(last_period, 4)
    overall = (_out_of_stock_count(*periods) + _PRIOR_OUT) / (
        _rows(*periods) + _PRIOR_ROWS
    )
    recent = (_out_of_stock_count(last_period) + overall * _PRIOR_ROWS) / (
        _rows(last_period) + _PRIOR_ROWS
    )
    return dict(zip(_FEATURES, (overall, recent), strict=True))


def _is_stockout(period: int) -> Column:
    return (
        try_divide(_out_of_stock_count(period), _rows(period))
        >= STOCKOUT_SHARE_THRESHOLD
    )


def _rows(*periods: int) -> Column:
    return expr(" + ".join(f"rows_{period}" for period in periods))


def _out_of_stock_count(*periods: int) -> Column:
    return expr(" + ".join(f"out_{period}" for period in periods))


def stockout_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2019, 2, 1)
) -> DataFrame:
    """Return each product's predicted stockout risk and actual outcome after the cutoff."""
    return stockout_risks(read_listings(spark, data_dir), cutoff)
