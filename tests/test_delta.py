"""Tests for jobs on Delta tables, replacing the Delta jar with a fake that stores each version as Parquet."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support import collect_sorted_rows
from wishlake.datasets import create_lake_from_folder
from wishlake.lake import BRONZE, SILVER
from wishlake.plans.maintenance import RowCountError, compact_by_month, expect_row_count
from wishlake.plans.nightly import run_nightly
from wishlake.plans.silver import publish_silver
from wishlake.sources.documents import land_exports
from wishlake.streaming.listings import refresh_silver


@pytest.fixture(autouse=True)
def stand_in(spark, monkeypatch):
    original_load = DataFrameReader.load

    def get_log_dir(path):
        return Path(path.removeprefix("file:"), "_delta_log")

    def load_version(reader, path=None, format=None, **options):
        if format != "delta":
            return original_load(reader, path, format, **options)
        return reader.parquet(
            f"{path}/{options.get('versionAsOf', len(list(get_log_dir(path).iterdir())) - 1)}"
        )

    def save_version(
        writer,
        path,
        format,
        mode,
        partitionBy,
        userMetadata,
        replaceWhere=None,
        overwriteSchema=False,
    ):
        assert (format, mode) == ("delta", "overwrite")
        df = writer._df
        if replaceWhere:
            df = (
                load_version(spark.read, path, format)
                .where(f"NOT ({replaceWhere})")
                .union(df)
            )
        get_log_dir(path).mkdir(parents=True, exist_ok=True)
        version = len(list(get_log_dir(path).iterdir()))
        df.write.parquet(f"{path}/{version}")
        (get_log_dir(path) / f"{version:020d}.json").write_text(
            json.dumps({"commitInfo": {"userMetadata": userMetadata}})
        )

    monkeypatch.setattr(DataFrameReader, "load", load_version)
    monkeypatch.setattr(DataFrameWriter, "save", save_version)


def test_nightly_run_rebuilds_delta_silver_table(spark, awkward_dir):
    lake = create_lake_from_folder(
        spark, awkward_dir, "bronze_listings", "staged_documents"
    )
    silver = publish_silver(lake, delta=True)
    report_df = run_nightly(lake, "night")
    assert silver.versions() == [0, 1]
    assert collect_sorted_rows(report_df.groupBy().sum("listings")) == [
        (lake.table(BRONZE, "listings").read().count(),)
    ]


def test_delta_table_supports_checks_metadata_partitions_deletes_and_restores(
    spark, lake
):
    table = lake.table(SILVER, "things", delta=True)
    daily_df = spark.range(3).selectExpr(
        "id", "date_add(DATE '2019-01-01', int(id)) AS day"
    )
    with pytest.raises(RowCountError):
        table.overwrite(daily_df, check=expect_row_count(2))
    assert not table.exists()
    table.overwrite(daily_df, "day", notes={"cursor": 1})
    table.replace_partitions(daily_df.limit(0), "day", [date(2019, 1, 1)])
    assert table.keep_rows(lambda df: df.where("id < 2")).notes == {"cursor": 1}
    assert collect_sorted_rows(table.read().select("id")) == [(1,)]
    assert (table.restore(0).restored_from, table.read().count()) == (0, 3)
