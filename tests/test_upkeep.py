"""Table maintenance tests across multiple runs: rewrites with external folders, consumers, vacuum and restore."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import BRONZE_SCHEMA, listings, collect_sorted_rows
from wishlake.lake import BRONZE, SILVER
from wishlake.plans.maintenance import compact_by_month
from wishlake.plans.upkeep import maintain_lake
from wishlake.scratch import Workspace, releasing_scratch, stash
from wishlake.sources.bronze import EMITTED_AT
from wishlake.streaming.listings import refresh_silver


@pytest.fixture
def load(spark):
    """Return a factory that builds listings from product IDs, each emitted in month ``1 + id // 100``."""
    return lambda *ids: listings(
        spark,
        [{"product_id": n, EMITTED_AT: datetime(2019, 1 + n // 100, 5)} for n in ids],
    )


@pytest.fixture
def outside(tmp_path):
    return tmp_path / "outra ferramenta ç+%20"


@pytest.fixture
def deliver(load, outside):
    return lambda *ids: load(*ids).coalesce(1).write.parquet(f"{outside}/day={ids[0]}")


@pytest.fixture
def bronze(lake, deliver, outside):
    deliver(1, 2)
    lake.table(BRONZE, "listings").register(str(outside))
    return lake.table(BRONZE, "listings")


def products(table, version=None):
    return [
        product_id
        for (product_id,) in collect_sorted_rows(
            table.read(version).select("product_id")
        )
    ]


def read_stored_products(path):
    """Return sorted product IDs from all Parquet files under ``path``, including unreferenced files."""
    files = Path(str(path).removeprefix("file:")).rglob("*.parquet")
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    return sorted(row["product_id"] for row in rows if "product_id" in row)


def test_compacted_table_reads_and_streams_new_external_files(
    lake, bronze, load, deliver
):
    bronze.append(load(3), batch=1)
    compact_by_month(bronze)
    deliver(4)
    assert bronze.unused_folders() == []
    silver = lake.table(SILVER, "plain")
    refresh_silver(bronze.stream(BRONZE_SCHEMA), silver)
    assert products(bronze) == products(silver) == [1, 2, 3, 4]
    assert collect_sorted_rows(bronze.read().select("product_id", "day")) == [
        (1, 1),
        (2, 1),
        (3, None),
        (4, 4),
    ]


def test_deletes_persist_after_new_files_arrive_and_preserve_unaffected_files(
    bronze, load, deliver
):
    bronze.append(load(3), batch=1)
    bronze.append(load(4, 5), batch=2)
    unaffected_files = set(bronze.read_batch(1).inputFiles())
    bronze.keep_rows(lambda df: df.where("product_id NOT IN (1, 5)"))
    deliver(6)
    assert products(bronze) == [2, 3, 4, 6]
    assert unaffected_files < set(bronze.read().inputFiles())


def test_compaction_rewrites_only_months_with_new_rows(bronze, load, deliver):
    bronze.append(load(101))
    compact_by_month(bronze)
    january_path, february_path = bronze.data_paths()
    versions = bronze.versions()
    compact_by_month(bronze)
    assert bronze.versions() == versions
    deliver(102)
    compact_by_month(bronze)
    assert (bronze.data_paths()[0], len(bronze.data_paths())) == (january_path, 2)
    assert february_path not in bronze.data_paths()
    assert products(bronze) == [1, 2, 101, 102]


def test_workspace_deletes_scratch_files_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in workspace.stash(spark.range(3), "numbers").inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_cleanup_deletes_only_files_created_in_context(spark):
    existing_df = stash(spark.range(3), "earlier")
    with releasing_scratch(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in stash(existing_df, "within").inputFiles()
        ]
    assert (any(file.exists() for file in files), existing_df.count()) == (False, 3)
