"""TTL-based retention. The reference time is always passed explicitly, so reruns keep the same rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from wishlake.functions.times import seconds_between, timestamp_ntz_lit
from wishlake.operators.joins import lookup_join

# TTL for documents in the staging store: three days.
STAGING_TTL_SECONDS = 259_200

_SECONDS_PER_DAY = 86_400


def expire_rows(
    df: DataFrame,
    time_col: str,
    as_of: datetime,
    ttl_seconds: int = STAGING_TTL_SECONDS,
) -> DataFrame:
    """Keep rows that are within the TTL or have a null timestamp. The filter is pushed down to the Parquet scan."""
    return df.where(
        isnull(time_col)
        | (col(time_col) > timestamp_ntz_lit(as_of - timedelta(seconds=ttl_seconds)))
    )


def expire_rows_by_policy(
    df: DataFrame,
    time_col: str,
    as_of: datetime,
    policies: DataFrame,
    key: str,
    ttl_days_col: str,
) -> DataFrame:
    """Like ``expire_rows``, but with a per-``key`` TTL read from ``ttl_days_col``. Rows without a TTL are kept."""
    ttls = policies.select(
        key, (col(ttl_days_col).cast("bigint") * _SECONDS_PER_DAY).alias("_lifetime")
    ).dropna()
    is_within_ttl = seconds_between(time_col, timestamp_ntz_lit(as_of)) < col(
        "_lifetime"
    )
    return (
        lookup_join(df, ttls, key, "left")
        .where(coalesce(is_within_ttl, lit(True)))
        .drop("_lifetime")
    )
