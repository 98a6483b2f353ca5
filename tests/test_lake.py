"""Tests for lake tables, versioning and SQL queries."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyspark
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.support import (
    failing,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    stopping_before_publish,
)
from wishlake import Lake, ObjectStore, lake_session
from wishlake.lake import BRONZE, SILVER, ConcurrentWriteError, MissingVersionError
from wishlake.lake.delta import DeltaTable
from wishlake.operators.columns import SchemaError
from wishlake.plans.maintenance import build_table_inventory
from wishlake.scratch import get_checkpoint_dir, stash
from wishlake.sources.downloads import export


@pytest.fixture
def table(lake):
    return lake.table(SILVER, "things")


def numbers(spark, *ids):
    return make_df(spark, "id bigint", [(row_id,) for row_id in ids])


def test_overwrite_from_same_table_replaces_rows_and_schema(spark, table):
    table.overwrite(numbers(spark, 1, 2))
    original_df = table.read()
    table.overwrite(original_df.selectExpr("string(id * 2) AS `odd.name`"))
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        ["odd.name"],
        [("2",), ("4",)],
    )
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(table.read(0))
        == [(1,), (2,)]
    )
    assert table.versions() == [0, 1]


def test_failed_writes_do_not_create_versions_or_block_later_writes(spark, table):
    table.overwrite(numbers(spark, 1))
    with pytest.raises(Exception, match="planted failure"):
        table.overwrite(failing(spark.range(5)))
    with stopping_before_publish(table):
        table.overwrite(numbers(spark, 2))
    assert collect_sorted_rows(table.read()) == [(1,)]
    with pytest.raises(MissingVersionError, match=r"no version 1; it has \[0\]"):
        table.read(1)
    table.overwrite(numbers(spark, 3))
    assert collect_sorted_rows(table.read(1)) == [(3,)]


def test_missing_table_cannot_be_read_or_registered(table):
    assert not table.exists()
    with pytest.raises(MissingVersionError):
        table.read()
    with pytest.raises(FileNotFoundError):
        table.register(f"{table.path}-missing")


def test_concurrent_write_is_rejected(spark, lake, table):
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(
            numbers(spark, 1),
            check=lambda _: lake.table(SILVER, "things").overwrite(numbers(spark, 2)),
        )
    assert collect_sorted_rows(table.read()) == [(2,)]


def test_restore_and_unused_folders(spark, table):
    table.overwrite(numbers(spark, 1))
    table.overwrite(numbers(spark, 2))
    rolled_back_paths = table.data_paths()
    table.restore(0)
    assert (table.versions(), collect_sorted_rows(table.read())) == ([0, 1, 2], [(1,)])
    assert table.unused_folders() == rolled_back_paths
    assert table.unused_folders(keep_versions=2) == []


def test_append_is_idempotent_per_batch(spark, table):
    assert table.append(numbers(spark, 1), batch=1) == ["1"]
    assert table.append(numbers(spark, 9), batch=1) == []
    assert table.append(numbers(spark, 1, 2, 3), batch=col("id")) == ["2", "3"]
    assert table.append(numbers(spark, 1, 2, 3), batch=col("id")) == []
    assert (table.versions(), collect_sorted_rows(table.read())) == (
        [0, 1],
        [(1,), (2,), (3,)],
    )
    with pytest.raises(Exception, match="batch id is null"):
        table.append(numbers(spark, None), batch=col("id"))


def test_append_supports_mixed_batch_id_types(spark, table):
    run_id = "scheduled__2019-03-01T00:00:00+00:00/50%"
    assert table.append(numbers(spark, 1), run_id) == [run_id]
    assert table.append(numbers(spark, 1), run_id) == []
    table.append(numbers(spark, 2))
    assert table.append(numbers(spark, 3), col("id")) == ["3"]
    assert collect_sorted_rows(table.read()) == [(1,), (2,), (3,)]


def test_empty_append_to_existing_table_creates_no_version(spark, table):
    table.append(numbers(spark))
    table.append(numbers(spark))
    assert (table.versions(), collect_sorted_rows(table.read())) == ([0], [])


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(numbers(spark, 1), 1)
    table.append(make_df(spark, "name string, id bigint", [("b", 2)]), 2)
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "b")]
    with pytest.raises(SchemaError, match="id is stored as bigint"):
        table.append(make_df(spark, "id string", [("3",)]), 3)


@pytest.mark.parametrize("subfolders", [("first", "second"), ("day=1", "day=2")])
def test_plain_parquet_folder_supports_read_and_append(spark, table, subfolders):
    numbers(spark, 1).write.parquet(f"{table.path}/{subfolders[0]}")
    make_df(spark, "name string, id bigint", [("b", 2)]).write.parquet(
        f"{table.path}/{subfolders[1]}"
    )
    assert collect_sorted_rows(table.read().select("id", "name")) == [
        (1, None),
        (2, "b"),
    ]
    assert ("day" in table.read().columns) == ("=" in subfolders[0])
    table.append(numbers(spark, 3), 1)
    assert collect_sorted_rows(table.read().select("id")) == [(1,), (2,), (3,)]


def test_overwriting_plain_parquet_folder_preserves_files_and_warns(
    spark, table, caplog
):
    numbers(spark, 1).write.parquet(table.path)
    table.overwrite(numbers(spark, 2))
    assert (
        collect_sorted_rows(spark.read.parquet(table.path)),
        collect_sorted_rows(table.read()),
    ) == ([(1,)], [(2,)])
    assert "will no longer see files" in caplog.text


def test_replace_partitions_preserves_other_partitions(spark, table):
    days = [date(2019, 1, day) for day in (1, 2, 3)]
    table.overwrite(
        make_df(spark, "day date, id int", [(day, 0) for day in days]),
        partition_by="day",
    )
    untouched_files = table.read_partitions(days[:1]).inputFiles()
    table.replace_partitions(
        make_df(spark, "day date, id int", [(days[1], 1)]), "day", days[1:]
    )
    assert collect_sorted_rows(table.read()) == [(days[0], 0), (days[1], 1)]
    assert set(untouched_files) < set(table.read().inputFiles())
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(
        table.read().where("day = '2019-01-01'")
    )
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(
            make_df(spark, "day date, id int", [(days[0], 1)]), "day", days[1:]
        )


@pytest.mark.parametrize("by_column", [True, False])
def test_keep_rows_preserves_partitioning(spark, table, by_column):
    names = ["2019-01-01T00:00+00:00 50%", "a", "b"]
    table.overwrite(
        make_df(spark, "id int, name string", enumerate(names)),
        "name" if by_column else col("name"),
    )
    table.keep_rows(lambda df: df.where("id < 2"))
    assert table.partitions() == names[:2]
    assert collect_sorted_rows(table.read_partitions(names[:1])) == [(0, names[0])]


def test_replace_partitions_rejects_unpartitioned_table(spark, table):
    table.overwrite(numbers(spark, 1))
    with pytest.raises(ValueError, match="not stored by partition"):
        table.replace_partitions(numbers(spark, 1), col("id"), [1])


def test_tables_are_discovered_and_registered_for_sql(spark, lake):
    lake.table(BRONZE, "raw").append(numbers(spark, 1, 1), 1)
    lake.table(SILVER, "empty").overwrite(numbers(spark))
    with stopping_before_publish(lake.table(SILVER, "draft")):
        lake.table(SILVER, "draft").overwrite(numbers(spark, 1))
    export(numbers(spark, 1), lake.path("downloads", "numbers"), "csv")
    assert collect_sorted_rows(build_table_inventory(lake_session(lake.root))) == [
        (BRONZE, "raw", 1, 2),
        (SILVER, "empty", 1, 0),
    ]
    assert spark.sql("SELECT * FROM bronze_raw").count() == 2


def test_sql_reads_current_version_and_binds_parameters(spark, lake, table):
    table.overwrite(numbers(spark, 1))
    assert collect_sorted_rows(lake.sql("SELECT * FROM Silver_Things")) == [(1,)]
    table.overwrite(numbers(spark, 1, 2, 2, 3))
    query = "SELECT id FROM silver_things EXCEPT ALL SELECT :two UNION ALL SELECT length(:text)"
    assert collect_sorted_rows(lake.sql(query, {"two": 2, "text": "' OR 1=1 --"})) == [
        (1,),
        (2,),
        (3,),
        (11,),
    ]


def test_sql_does_not_read_tables_from_another_lake(spark, lake, table, tmp_path):
    table.overwrite(numbers(spark, 1))
    lake.sql("SELECT * FROM silver_things")
    with pytest.raises(AnalysisException, match="silver_things"):
        Lake(spark, str(tmp_path / "other")).sql("SELECT * FROM silver_things")


@pytest.mark.parametrize("name", ["..", "a/b", "", "*"])
def test_table_name_validation_prevents_path_traversal(lake, name):
    with pytest.raises(ValueError, match="not usable"):
        lake.table(SILVER, name)


def test_object_store_settings_come_from_the_environment(spark, tmp_path):
    # The endpoint and credentials are dummy values for this test.
    environment = {
        "WISHLAKE_S3_ENDPOINT": "http://store.example:9000",
        "WISHLAKE_S3_ACCESS_KEY": "made-up-id",
        "WISHLAKE_S3_SECRET_KEY": "made-up-secret",
    }
    store = ObjectStore.from_environment(environment)
    hadoop_conf = (
        lake_session(str(tmp_path), store)
        .spark._jsparkSession.sessionState()
        .newHadoopConf()
    )
    config_keys = ("endpoint", "access.key", "secret.key", "path.style.access")
    assert [hadoop_conf.get(f"fs.s3a.{key}") for key in config_keys] == [
        *environment.values(),
        "true",
    ]
    assert "made-up" not in repr(store)
    assert ObjectStore.from_environment({}) is None


def test_lake_supports_non_default_hadoop_file_system(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.test.link./lakes", tmp_path.as_uri())
    lake = Lake(session, "viewfs://test/lakes/produção 1")
    lake.table(BRONZE, "things").append(numbers(session, 1, 2), col("id"))
    lake.table(SILVER, "things").overwrite(
        lake.sql("SELECT sum(id) AS total FROM bronze_things")
    )
    assert collect_sorted_rows(
        Lake(spark, str(tmp_path / "produção 1")).sql("SELECT * FROM silver_things")
    ) == [(3,)]


def test_delta_folder_is_detected_as_delta_table(lake, tmp_path):
    log_dir = tmp_path / "lake" / SILVER / "things" / "_delta_log"
    log_dir.mkdir(parents=True)
    (log_dir / f"{0:020d}.json").touch()
    discovered_table = lake.tables()[SILVER, "things"]
    assert isinstance(discovered_table, DeltaTable)
    assert discovered_table.versions() == [0]


@pytest.mark.skipif(
    not list(Path(pyspark.__file__).parent.glob("jars/delta-*")),
    reason="needs the Delta jar",
)
def test_delta_table_supports_time_travel(spark, lake):
    table = lake.table(SILVER, "things", delta=True)
    table.overwrite(numbers(spark, 1))
    table.overwrite(make_df(spark, "name string", [("a",)]))
    assert (collect_sorted_rows(table.read(0)), collect_sorted_rows(table.read())) == (
        [(1,)],
        [("a",)],
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = stash(numbers(spark, 1), "test").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
