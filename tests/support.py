"""Helpers shared by the tests."""

from __future__ import annotations

import importlib
import math
import os
import pkgutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wishlake import Table
from wishlake.lake.files import Folder

SCHEMAS = {
    "bronze_listings": (
        "_airbyte_ab_id string, _airbyte_emitted_at timestamp_ntz, _airbyte_batch_id bigint,"
        " _airbyte_additional_properties string, _id string, wishlist_id bigint, product_id bigint, title string,"
        " category string, price double, createdat string, added_date string, availability string,"
        " review_stars string, review_count bigint, sellers_price double, delivery_price double"
    ),
    "staged_documents": (
        "line_id bigint, batch_id bigint, exported_at timestamp_ntz, stored_at timestamp_ntz, body string"
    ),
    "crawled_pages": (
        "page_id bigint, wishlist_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "uploaded_files": "upload_id bigint, file_name string, seller string, uploaded_at timestamp_ntz, csv_text string",
    "inbox_files": (
        "file_id bigint, folder string, file_name string, file_format string, seller string,"
        " uploaded_at timestamp_ntz, content binary"
    ),
    "products": (
        "product_id bigint, title string, publisher string, category_id bigint, list_price decimal(10,2),"
        " updated_at timestamp_ntz, released_on date, is_active boolean, replaced_by bigint, blurb string"
    ),
    "product_changes": (
        "change_id bigint, batch_id bigint, changed_at timestamp_ntz, change_type string, product_id bigint,"
        " title string, publisher string, category_id bigint, list_price decimal(10,2)"
    ),
    "wishlists": (
        "wishlist_id bigint, list_name string, state_code string, budget decimal(10,2), opened_at timestamp_ntz,"
        " closed_at timestamp_ntz"
    ),
    "price_watches": (
        "watch_id bigint, wishlist_id bigint, product_id bigint, target_price double, valid_from date, valid_to date"
    ),
    "categories": "category_id bigint, parent_id bigint, category_name string",
    "alert_rules": (
        "rule_id bigint, rule_name string, metric string, category string, comparator string, threshold double,"
        " is_active boolean, grace_days int, log_retention_days int"
    ),
    "report_logs": (
        "log_id bigint, rule_id bigint, scheduled_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz,"
        " outcome string, error_message string"
    ),
}
BRONZE_SCHEMA = SCHEMAS["bronze_listings"]

Job = Callable[[SparkSession, str], DataFrame]


def data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def start_spark(scratch_dir: Path) -> SparkSession:
    """Start a session in a time zone with daylight saving time, to expose any dependence on the session time zone."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    spark.sparkContext.setLogLevel("OFF")
    return spark


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_listing_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build bronze listing rows with placeholder defaults for the non-nullable columns."""
    return [
        {
            "_airbyte_ab_id": f"delivery-{index:05d}",
            "_airbyte_emitted_at": datetime(2019, 1, 1, 9),
            "_airbyte_batch_id": 1,
            "_id": f"5c2aad80{index:016x}",
            **row,
        }
        for index, row in enumerate(rows)
    ]


def listings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, make_listing_rows(rows))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def failing(rows: DataFrame) -> DataFrame:
    """A frame that can be planned but whose tasks raise ``planted failure``."""
    return rows.where(assert_true(spark_partition_id() < 0, "planted failure").isNull())


@contextmanager
def stopping_before_publish(table: Table) -> Iterator[None]:
    """Inject a failure between writing data files for ``table`` and committing them, and assert that it is raised."""
    create_json = Folder.create_json

    def create_json_or_fail(folder: Folder, name: str, content) -> None:
        if folder.uri == table.path:
            raise OSError("planted stop")
        create_json(folder, name, content)

    with mock.patch.object(Folder, "create_json", create_json_or_fail), pytest.raises(
        Exception, match="planted stop"
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_is_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_job_matches_sql(
    spark: SparkSession, job: Job, sql: str, data_dirs: Sequence[str]
) -> None:
    """Assert that ``job`` matches ``sql`` on each data directory, concurrently because planning dominates small jobs."""

    def check_data_dir(data_dir: str) -> None:
        try:
            assert_matches_sql(job(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_data_dir, data_dirs))


def discover_jobs_with_sql(package: ModuleType) -> list:
    """Return pytest parameters for every function in ``package`` with a ``<NAME>_SQL`` constant in its module.

    The optional training-data subpackage is skipped because it reads different tables and has its own tests.
    """
    params = []
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        if module_info.name.endswith(".llm"):
            continue
        module = importlib.import_module(module_info.name)
        params += discover_jobs_with_sql(module) if module_info.ispkg else []
        members = vars(module)
        for name, job in members.items():
            if (
                getattr(job, "__module__", None) == module_info.name
                and f"{name.upper()}_SQL" in members
            ):
                params.append(
                    pytest.param(job, members[f"{name.upper()}_SQL"], id=name)
                )
    return params


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, repr(value) if isinstance(value, dict | list) else value)


def _is_same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
