"""Running aggregates over groups that may be too large for one task.

A window partitioned by key sends all of a key's rows to one task. That is fine for most keys, so rows are counted per
key first and small groups use a plain window. Hot keys are range-partitioned by (key, order) into evenly sized slices.
Windows then run within each slice, and a small carry table supplies the partial aggregates from the key's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wishlake.operators.joins import join_on, lookup_join
from wishlake.operators.parallelism import count_input_files
from wishlake.scratch import stash

# Keys with more rows than this are treated as hot and range-partitioned into slices.
ROWS_PER_KEY = 200_000

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows with the same key. An empty sum is 0."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column | str, Column | str], Column]
    after: bool = False


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _add)


def sum_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _add, after=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the max over preceding rows. For a struct led by the order columns, this is the previous non-null value."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the min over following rows. For a struct led by the order columns, this is the next non-null value."""
    return RunningAggregate(value, F.min, least, after=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first). Create instances with ``of``."""

    whole: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    is_placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, range-partitioning hot keys into slices.

        Range bounds are sampled, so the slices are materialized to ensure every later step sees the same boundaries.
        """
        key = struct(*keys).alias("_key")
        key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
        hot_keys = stash(
            key_counts.where(col("_rows") > ROWS_PER_KEY).select(key), "hot"
        )
        if hot_keys.isEmpty():
            return cls(df, None, keys, order)
        keyed = df.select("*", key)
        unsliced, skewed = (
            lookup_join(keyed, hot_keys, "_key", how).drop("_key")
            for how in ("left_anti", "left_semi")
        )
        sliced = skewed.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(unsliced, stash(sliced, "slices"), keys, order)

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> OrderedGroups:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_running(self, **aggs: RunningAggregate) -> OrderedGroups:
        def build_window_exprs(keys: Sequence[str]) -> dict[str, Column]:
            windows = {
                after: _exclusive_window(keys, self.order, after)
                for after in (False, True)
            }
            return {
                name: agg.aggregate(agg.value).over(windows[agg.after])
                for name, agg in aggs.items()
            }

        no_carry_exprs = {
            name: agg.combine(name, lit(None)) for name, agg in aggs.items()
        }
        unsliced = self.whole.withColumns(build_window_exprs(self.keys)).withColumns(
            no_carry_exprs
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)
        slice_keys = [*self.keys, _SLICE]
        windowed = self._by_slice().withColumns(build_window_exprs(slice_keys))
        joined = join_on(
            windowed, broadcast(self._carry(aggs)), slice_keys, "left", null_safe=True
        )
        totals = joined.withColumns(
            {
                name: agg.combine(name, _carry_column_name(name))
                for name, agg in aggs.items()
            }
        )
        return replace(
            self,
            whole=unsliced,
            sliced=totals.drop(*map(_carry_column_name, aggs)),
            is_placed=True,
        )

    def _by_slice(self) -> DataFrame:
        """Assign each slice (one file) its own partition. Hash partitioning could colocate slices of a hot key."""
        if self.is_placed:
            return self.sliced
        num_partitions = max(
            count_input_files(self.sliced),
            self.sliced.sparkSession.sparkContext.defaultParallelism,
        )
        return self.sliced.repartitionById(num_partitions, _SLICE)

    def _carry(self, aggs: Mapping[str, RunningAggregate]) -> DataFrame:
        """For each key and slice, combine the partial aggregates of the key's preceding or following slices.

        Only the first and last key of a slice can span other slices, so the result has at most two rows per slice.
        """
        partials = self.sliced.groupBy(*self.keys, _SLICE).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        carry_cols = [
            agg.aggregate(name)
            .over(_exclusive_window(self.keys, [_SLICE], agg.after))
            .alias(_carry_column_name(name))
            for name, agg in aggs.items()
        ]
        is_split = count("*").over(Window.partitionBy(*self.keys)) > 1
        return (
            partials.select(*self.keys, _SLICE, *carry_cols, is_split.alias("_split"))
            .where("_split")
            .drop("_split")
        )


def _exclusive_window(
    keys: Sequence[str], order: Sequence[str], after: bool
) -> WindowSpec:
    # Reverse the sort order for following rows, because Spark evaluates unbounded-following frames in quadratic time.
    direction = desc if after else asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add(left: Column | str, right: Column | str) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
