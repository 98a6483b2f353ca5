"""Aggregations that produce chart data. Null grouping keys are treated as a regular group throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from wishlake.functions.times import period_start
from wishlake.operators.columns import with_column_once
from wishlake.operators.joins import join_on, lookup_join
from wishlake.operators.ordered import OrderedGroups, sum_after, sum_before
from wishlake.scratch import stash


@dataclass(frozen=True)
class Chart:
    """A chart definition. Metrics and the filter accept SQL strings as well as Columns, so it can be stored as JSON.

    Attributes:
        metrics: aggregate expressions, keyed by output column name.
        by: the grouping columns that identify a series.
        time: the optional time axis column.
        grain: the granularity of the time axis, from ``second`` to ``year``.
        time_label: the output column name for the start of each period.
        where: the filter applied before aggregation.
        series_limit: keep only the top N series by total row count, breaking ties with ``by``.
    """

    metrics: Mapping[str, Column | str]
    by: Sequence[str] = ()
    time: str | None = None
    grain: str = "day"
    time_label: str = "period_start"
    where: Column | str | None = None
    series_limit: int | None = None

    def __post_init__(self) -> None:
        if not self.metrics:
            raise ValueError("A chart needs at least one metric")
        if self.series_limit is not None and not self.by:
            raise ValueError("A series limit needs columns that tell the series apart")


def chart_data(df: DataFrame, chart: Chart) -> DataFrame:
    """Aggregate the chart's metrics in a single scan, returning one row per non-empty period and series."""
    filtered = df if chart.where is None else df.where(chart.where)
    period_cols = (
        [period_start(chart.time, chart.grain).alias(chart.time_label)]
        if chart.time
        else []
    )
    metrics = [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in chart.metrics.items()
    ]
    grouped = filtered.groupBy(*period_cols, *chart.by)
    if chart.series_limit is None:
        return grouped.agg(*metrics)
    points = stash(grouped.agg(*metrics, F.count("*").alias("_rows")), "chart")
    series_counts = points.groupBy(*chart.by).agg(F.sum("_rows").alias("_total"))
    top_series = series_counts.orderBy(desc("_total"), *chart.by).limit(
        chart.series_limit
    )
    return join_on(points, top_series, chart.by, "left_semi", null_safe=True).drop(
        "_rows"
    )


def pivot_counts(
    df: DataFrame, by: str, pivot_expr: Column, pivot_values: Sequence[str], total: str
) -> DataFrame:
    """Count each group's rows per pivot value (0 if absent) and in total, using a single aggregation."""
    count_exprs = [count_if(col("_cell") == name).alias(name) for name in pivot_values]
    return (
        with_column_once(df, "_cell", pivot_expr)
        .groupBy(by)
        .agg(*count_exprs, F.count("*").alias(total))
    )


def histogram(
    df: DataFrame, by: str, value_col: str, width: int, bins: int, count: str
) -> DataFrame:
    """Compute bin counts and cumulative shares per group, including empty bins. The outer bins are open-ended."""
    last_bin_start = width * (bins - 1)
    bin_no = floor(
        greatest(least(value_col, lit(last_bin_start)), lit(0)) / width
    ).cast("int")
    binned = df.where(isnotnull(value_col)).groupBy(by, bin_no.alias("bin_no")).count()
    groups = binned.groupBy(by).agg(
        map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts")
    )
    all_bins = groups.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        by,
        "bin_no",
        (col("bin_no") * width).alias("bin_start"),
        zeroifnull(try_element_at("counts", "bin_no")).alias(count),
    )
    window = Window.partitionBy(by)
    cumulative_share = F.sum(count).over(window.orderBy("bin_no")) / F.sum(count).over(
        window
    )
    return all_bins.withColumn("cumulative_share", cumulative_share)


def box_plot_stats(df: DataFrame, by: str, value_col: str, count: str) -> DataFrame:
    """Compute exact quartiles (without interpolation), Tukey whiskers and the outlier count for each group.

    Spark's exact ``percentile`` holds a group's values in one task, so this ranks distinct values across range
    partitions instead.
    """
    value = col(value_col)
    frequency = col("_copies")
    value_counts = (
        df.where(value.isNotNull())
        .groupBy(by, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ordered = OrderedGroups.of(value_counts, [by], [value_col])
    ranked = ordered.with_running(
        _below=sum_before(frequency), _above=sum_after(frequency)
    ).rows()
    cumulative_count = col("_below") + frequency
    total = cumulative_count + col("_above")
    quartiles = ranked.groupBy(by).agg(
        *(
            F.min(when(4 * cumulative_count >= q * total, value)).alias(f"q{q}")
            for q in (1, 2, 3)
        )
    )

    fence_offset = 1.5 * (col("q3") - col("q1"))
    is_inlier = value.between(col("q1") - fence_offset, col("q3") + fence_offset)
    grouped = lookup_join(
        ordered.rows(), stash(quartiles, "quartiles"), by, null_safe=True
    ).groupBy(by, "q1", "q2", "q3")
    return grouped.agg(
        F.sum(frequency).alias(count),
        F.min(when(is_inlier, value)).alias("low_whisker"),
        F.max(when(is_inlier, value)).alias("high_whisker"),
        F.sum(when(is_inlier, 0).otherwise(frequency)).alias("outliers"),
    ).select(by, count, "q1", "q2", "q3", "low_whisker", "high_whisker", "outliers")


def with_lagged_values(
    df: DataFrame, by: str, date_col: str, lag_days: int, aliases: Mapping[str, str]
) -> DataFrame:
    """Add columns lagged by exactly ``lag_days`` days, named by ``aliases``. Expects one row per series and day."""
    lag_window = (
        Window.partitionBy(by)
        .orderBy(unix_date(date_col))
        .rangeBetween(-lag_days, -lag_days)
    )
    return df.withColumns(
        {alias: first(name).over(lag_window) for name, alias in aliases.items()}
    )


def forward_fill(df: DataFrame, by: str, date_col: str) -> DataFrame:
    """Forward-fill missing days within each series. ``age_days`` is the number of days since the last observation."""
    next_date = lead(date_col).over(Window.partitionBy(by).orderBy(date_col))
    with_gap_days = df.withColumn(
        "_last_age", zeroifnull(datediff(next_date, date_col) - 1)
    )
    exploded = with_gap_days.withColumn(
        "age_days", explode(sequence(lit(0), "_last_age"))
    )
    return exploded.withColumn(date_col, date_add(date_col, "age_days")).drop(
        "_last_age"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], limit: int, count: str
) -> DataFrame:
    """Return each column's most frequent non-null values as strings, along with its exact distinct count."""
    as_strings = df.select(*(col(name).cast("string") for name in columns))
    unpivoted = as_strings.unpivot(
        [], list(columns), "column_name", "filter_value"
    ).where("filter_value IS NOT NULL")
    value_counts = unpivoted.groupBy("column_name", "filter_value").agg(
        F.count("*").alias(count)
    )
    # Because both branches use the counts, they share one scan and one shuffle.
    cardinality = value_counts.groupBy("column_name").agg(
        count_if(col(count) > 0).alias("distinct_values")
    )
    # The rank filter is applied within each task before the shuffle, so no task receives all of a column's values.
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc(count), "filter_value")
    )
    top_n = value_counts.withColumn("place", rank).where(col("place") <= limit)
    return top_n.join(cardinality, "column_name").select(
        "column_name", "place", "filter_value", count, "distinct_values"
    )
