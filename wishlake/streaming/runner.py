"""Apply each micro-batch of a stream to a lake table exactly once.

Listings can arrive weeks late and must still be processed, so no watermark could safely evict streaming state. Jobs
therefore store their state in lake tables, where it can be queried and each batch reads only the part it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from wishlake.lake import Table
from wishlake.lake.followers import following
from wishlake.operators.columns import empty_frame
from wishlake.operators.joins import fits_broadcast, join_on
from wishlake.scratch import Workspace

DEFAULT_BUCKETS = 64

_LAST_BATCH_KEY = "last_stream_batch"
_LAYOUT_KEY = "stream_layout"
_CHECKPOINT_DIR = "_progress"


def consume_new_rows(source: Table, job: Callable[..., None], *targets: Table) -> None:
    """Run ``job(stream_df, *targets)`` on the unprocessed rows of ``source``, even if it has been compacted."""
    is_new_consumer = not targets[0].folder.entries(f"{_CHECKPOINT_DIR}/sources")
    with following(
        source, get_consumer_name(targets[0]), source.read().schema, is_new_consumer
    ) as stream_df:
        job(stream_df, *targets)


def get_consumer_name(target: Table) -> str:
    """Return the ``<zone>/<name>`` that identifies ``target`` as a consumer of a source table."""
    return "/".join(target.path.split("/")[-2:])


def run_available_now(
    stream_df: DataFrame, target: Table, apply_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data with ``apply_batch``, which must skip batch IDs that it has already applied.

    The checkpoint is stored in the target's directory, so the two stay in sync when the table is moved or deleted.
    """
    checkpoint_path = f"{target.folder.uri}/{_CHECKPOINT_DIR}"
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        # No data has arrived yet; create an empty table so that readers still get the expected schema.
        apply_batch(empty_frame(stream_df.sparkSession, stream_df.schema), -1)


def is_batch_applied(table: Table, batch_id: int) -> bool:
    last_batch_id = table.current().notes.get(_LAST_BATCH_KEY)
    return last_batch_id is not None and batch_id <= last_batch_id


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Return the metadata that marks a batch as applied, committed atomically with the batch's rows."""
    return {_LAST_BATCH_KEY: batch_id}


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme. The description is stored in the table metadata."""

    description: str
    partition: Column

    @classmethod
    def hash_buckets(cls, keys: list[str], buckets: int) -> PartitionLayout:
        return cls(
            f"{buckets} buckets of {', '.join(keys)}",
            pmod(xxhash64(*keys), lit(buckets)),
        )

    def note_for(self, table: Table) -> dict[str, str]:
        """Return this layout's metadata. Raises if the table's layout differs, as key lookups would miss rows."""
        stored_layout = table.current().notes.get(_LAYOUT_KEY, self.description)
        if stored_layout != self.description:
            raise ValueError(
                f"{table.path} is partitioned by {stored_layout}, not by {self.description}"
            )
        return {_LAYOUT_KEY: self.description}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values. These are buckets or calendar periods, so cardinality stays low."""
        return {
            row[0]
            for row in df.select(self.partition.cast("string")).distinct().collect()
        }

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition, splitting large ones, to avoid every task writing to every directory."""
        return (
            df.withColumn("_partition", self.partition)
            .hint("rebalance", "_partition")
            .drop("_partition")
        )


def merge_batch(
    target: Table,
    updates_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
    layout: PartitionLayout,
    keys: Sequence[str],
    extra_partitions_fn: Callable[[DataFrame], set[str]] | None = None,
) -> None:
    """Merge a batch's aggregated updates into ``target``, rewriting only the affected partitions.

    ``merge_fn`` takes the union of existing rows and ``updates_df`` and returns their replacements; it must process
    each value of ``keys`` independently. If the updated keys are small enough to broadcast, existing rows with other
    keys are copied unchanged, bypassing ``merge_fn`` and any shuffle. ``extra_partitions_fn`` takes ``updates_df`` and
    returns additional partitions to rewrite.
    """
    if is_batch_applied(target, batch_id):
        return
    metadata = {**build_batch_metadata(batch_id), **layout.note_for(target)}
    with Workspace(updates_df.sparkSession, "batch") as workspace:
        updates_df = workspace.stash(updates_df, "summary")
        affected_partitions = layout.partitions_of(updates_df)
        if not target.exists():
            merged_df = layout.gather(merge_fn(updates_df))
        else:
            affected_partitions |= (
                extra_partitions_fn(updates_df)
                if affected_partitions and extra_partitions_fn
                else set()
            )
            existing_df = target.read_partitions(affected_partitions)
            updated_keys_df = updates_df.select(*keys)
            if fits_broadcast(updated_keys_df):
                matched_df = join_on(
                    existing_df,
                    broadcast(updated_keys_df),
                    keys,
                    "left_semi",
                    null_safe=True,
                )
                unmatched_df = join_on(
                    existing_df,
                    broadcast(updated_keys_df),
                    keys,
                    "left_anti",
                    null_safe=True,
                )
                merged_df = layout.gather(
                    merge_fn(matched_df.unionByName(updates_df))
                ).unionByName(unmatched_df)
            else:
                merged_df = layout.gather(merge_fn(existing_df.unionByName(updates_df)))
        target.replace_partitions(
            merged_df, layout.partition, affected_partitions, metadata
        )
