"""Nightly lake maintenance: refresh silver, compact bronze and vacuum unreferenced files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wishlake.lake import BRONZE, SILVER, Lake
from wishlake.lake.vacuum import Vacuumed, vacuum
from wishlake.plans.maintenance import TARGET_FILE_BYTES, compact_by_month
from wishlake.plans.silver import LISTINGS
from wishlake.streaming.listings import refresh_silver
from wishlake.streaming.runner import consume_new_rows


def maintain_lake(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = ("listings_incremental",),
    keep_versions: int = 2,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Vacuumed:
    """Incrementally refresh the target silver tables from the bronze listings, then compact and vacuum bronze.

    Progress is tracked per target, so a target that skips runs or is added later still receives every row exactly once.
    All steps are idempotent, so an interrupted run is safe to retry. Raises ``IncompleteStreamError`` if a target
    would be missing rows.
    """
    lake = Lake(spark, root)
    bronze_table = lake.table(BRONZE, LISTINGS)
    for name in targets:
        consume_new_rows(bronze_table, refresh_silver, lake.table(SILVER, name))
    compact_by_month(bronze_table, target_file_bytes)
    return vacuum(bronze_table, keep_versions)
