"""Command-line interface with one subcommand per schedulable job: ``python -m wishlake <command> <lake root> ...``."""

from __future__ import annotations

import argparse
import json
import os
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wishlake.lake import (
    BRONZE,
    REPORTS,
    SILVER,
    ConcurrentWriteError,
    IncompleteStreamError,
    Lake,
    MissingVersionError,
    UnsupportedTableError,
    ViewError,
)
from wishlake.lake.followers import unregister_consumer
from wishlake.lake.vacuum import vacuum
from wishlake.models.categories import categorise_products
from wishlake.models.stockouts import stockout_risks
from wishlake.operators.charts import Chart, chart_data
from wishlake.operators.columns import SchemaError
from wishlake.operators.merge import MergeConflictError, diff_rows
from wishlake.operators.retention import STAGING_TTL_SECONDS
from wishlake.plans import (
    alerts,
    audit,
    catalogue,
    maintenance,
    nightly,
    offers,
    retention,
    sampling,
    silver,
    stored_results,
    upkeep,
)
from wishlake.plans.user_jobs import run_steps
from wishlake.reports import saved_queries, sketches
from wishlake.reports.library import REPORTS_BY_NAME, publish_report
from wishlake.scratch import releasing_scratch
from wishlake.session import ObjectStore, lake_session
from wishlake.sources import (
    bronze,
    database,
    documents,
    downloads,
    files,
    inbox,
    inference,
    pages,
    uploads,
)
from wishlake.streaming.library import INCREMENTAL_JOBS, refresh

Handler = Callable[[Lake, Namespace], Any]
Argument = tuple[str, dict[str, Any]]

# These errors have self-explanatory messages, so they are reported without a traceback.
_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    IncompleteStreamError,
    MergeConflictError,
    MissingVersionError,
    SchemaError,
    UnsupportedTableError,
    ViewError,
)

_MODELS = {"categories": categorise_products, "stockout_risks": stockout_risks}

_COMMANDS: dict[str, tuple[Handler, Sequence[Argument]]] = {}


def _command(name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. Its docstring is used as the help text and its return value is printed."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


def _arg(name: str, **options: Any) -> Argument:
    return name, options


def _parse_table_address(text: str) -> tuple[str, str]:
    zone, separator, name = text.partition("/")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"expected ZONE/NAME, such as {BRONZE}/listings"
        )
    return zone, name


def _table_arg(name: str = "table") -> Argument:
    return _arg(name, type=_parse_table_address, help="ZONE/NAME")


_NAME_ARG = _arg("name", help="the bronze table")
_BATCH_ARGS = (
    _arg("--batch-id", type=int, required=True),
    _arg(
        "--at",
        type=datetime.fromisoformat,
        required=True,
        help="the batch's time, in UTC",
    ),
)
_AS_OF_ARG = _arg(
    "--as-of",
    type=datetime.fromisoformat,
    required=True,
    help="the time to measure from, in UTC",
)
_DELIMITER_ARG = _arg(
    "--delimiter",
    help="of CSV files; by default each file's first comma, semicolon or tab",
)
_KEEP_VERSIONS_ARG = _arg("--keep-versions", type=int, default=2)
_COMPAT_ARG = _arg(
    "--compat", action="store_true", help="use the original parsing rules"
)


@_command("register", _table_arg(), _arg("path"))
def _register(lake: Lake, args: Namespace) -> None:
    """Register an existing Parquet file or folder as a lake table."""
    lake.table(*args.table).register(args.path)


@_command("stage-pages")
def _stage_pages(lake: Lake, args: Namespace) -> None:
    """Parse newly crawled pages into staging documents."""
    pages.stage_pages(lake)


@_command("export-staged", *_BATCH_ARGS)
def _export_staged(lake: Lake, args: Namespace) -> None:
    """Export new staging documents for ingestion into bronze."""
    pages.export_staged(lake, args.batch_id, args.at)


@_command("land-exports")
def _land_exports(lake: Lake, args: Namespace) -> list[str]:
    """Land the new staging exports in bronze."""
    return documents.land_exports(lake)


@_command("offers")
def _publish_offers(lake: Lake, args: Namespace) -> None:
    """Publish seller offers from the staged documents as a flat table."""
    documents.publish_offers(lake)


@_command("land-uploads")
def _land_uploads(lake: Lake, args: Namespace) -> None:
    """Land newly uploaded price sheets in bronze."""
    uploads.land_uploads(lake)


@_command(
    "replay",
    _arg(
        "--rules",
        type=Path,
        help="a JSON file with the fields of Rules; by default the local ones",
    ),
)
def _replay_quarantined(lake: Lake, args: Namespace) -> str:
    """Reprocess quarantined price sheet lines with corrected parsing rules and land the valid ones."""
    rules = (
        uploads.ParsingRules(**json.loads(args.rules.read_bytes()))
        if args.rules
        else uploads.LOCAL_RULES
    )
    return f"{uploads.replay_quarantine(lake, rules=rules)} lines recovered"


@_command(
    "current-offers",
    _arg("--folder", help="read these files in place of the lake's inbox"),
    _DELIMITER_ARG,
)
def _publish_current_offers(lake: Lake, args: Namespace) -> None:
    """Land sellers' new price files, in any format, and publish each seller's current offers."""
    offers.publish_current_offers(lake, args.folder, args.delimiter)


@_command(
    "land-files",
    _NAME_ARG,
    _arg("path"),
    _arg("--format", choices=files.FILE_FORMATS, required=True),
    _arg("--schema", required=True, help="such as 'id bigint, name string'"),
    _DELIMITER_ARG,
    *_BATCH_ARGS,
)
def _land_files(lake: Lake, args: Namespace) -> None:
    """Land CSV, JSON or Parquet files as a bronze batch."""
    schema = StructType.fromDDL(args.schema)
    files.land_files(
        lake,
        args.name,
        args.path,
        args.format,
        schema,
        args.batch_id,
        args.at,
        args.delimiter,
    )


@_command(
    "land-database",
    _NAME_ARG,
    _arg(
        "--url",
        required=True,
        help="a JDBC URL; WISHLAKE_JDBC_OPTIONS may hold further options as JSON",
    ),
    _arg("--source-table", required=True),
    _arg("--split-column", required=True, help="an integer column to read in ranges"),
    _arg(
        "--key-column", help="an integer key by which to cut ranges that are too large"
    ),
    _arg("--slices", type=int, default=8),
    _arg(
        "--cursor-column",
        help="take only the rows beyond the saved cursor on this column",
    ),
    *_BATCH_ARGS,
)
def _land_database(lake: Lake, args: Namespace) -> None:
    """Land a full or incremental extract of a database table as a bronze batch."""
    source = database.Database(
        args.url, json.loads(os.environ.get("WISHLAKE_JDBC_OPTIONS", "{}"))
    )
    source_df = database.extract_table(
        lake.spark,
        source,
        args.source_table,
        args.split_column,
        args.slices,
        args.key_column,
    )
    if args.cursor_column:
        database.sync_new_rows(
            source_df,
            lake.table(BRONZE, args.name),
            args.cursor_column,
            args.batch_id,
            args.at,
        )
    else:
        bronze.land_batch(
            source_df, lake.table(BRONZE, args.name), args.batch_id, args.at
        )


@_command("onboard", _arg("source", choices=("uploads", "documents")), _NAME_ARG)
def _onboard(lake: Lake, args: Namespace) -> DataFrame:
    """Land the uploads or the staged documents with an inferred schema."""
    onboard = (
        inference.onboard_uploads
        if args.source == "uploads"
        else inference.onboard_documents
    )
    return inference.describe_onboarded(lake, onboard(lake, args.name))


@_command("onboard-files", _NAME_ARG, _arg("path"), _DELIMITER_ARG)
def _onboard_files(lake: Lake, args: Namespace) -> DataFrame:
    """Land a folder of CSV, JSON and Parquet files with an inferred schema."""
    inbox_df = inbox.read_folder_as_inbox(lake.spark, args.path)
    return inference.describe_onboarded(
        lake, inference.onboard_files(lake, args.name, inbox_df, args.delimiter)
    )


@_command(
    "silver",
    _arg("--name", default=silver.LISTINGS),
    _COMPAT_ARG,
    _arg("--delta", action="store_true", help="write a Delta table"),
)
def _rebuild_silver(lake: Lake, args: Namespace) -> None:
    """Rebuild the silver listings from bronze."""
    silver.publish_silver(lake, args.name, args.compat, args.delta)


@_command("silver-by-day", _COMPAT_ARG)
def _rebuild_silver_by_day(lake: Lake, args: Namespace) -> None:
    """Rebuild the silver listings table partitioned by load date."""
    silver.publish_silver_by_day(lake, args.compat)


@_command(
    "backfill",
    _arg("first", type=date.fromisoformat),
    _arg("last", type=date.fromisoformat),
    _COMPAT_ARG,
)
def _backfill(lake: Lake, args: Namespace) -> None:
    """Reprocess a range of load dates and overwrite only those partitions."""
    silver.backfill_days(lake, args.first, args.last, args.compat)


@_command("nightly", _arg("run_id"))
def _run_nightly(lake: Lake, args: Namespace) -> list[dict]:
    """Land exports, rebuild silver and publish the daily report. Reuse a run ID to resume that run."""
    nightly.run_nightly(lake, args.run_id)
    return nightly.RunLog(lake, args.run_id).outcomes()


@_command("audit", _arg("run_id"), _arg("--limit-percent", type=float, default=5))
def _audit(lake: Lake, args: Namespace) -> DataFrame:
    """Run data quality checks on every bronze load, publish the loads that pass, and show the failed checks."""
    return audit.run_audit(lake, args.run_id, limit_percent=args.limit_percent).where(
        "NOT passed"
    )


@_command(
    "upkeep",
    _arg("targets", nargs="*", help="the silver tables to refresh"),
    _KEEP_VERSIONS_ARG,
)
def _run_maintenance(lake: Lake, args: Namespace) -> list[str]:
    """Refresh silver, compact and vacuum the bronze listings, and list the folders that still need deleting."""
    return upkeep.maintain_lake(
        lake.spark, lake.root, args.targets, args.keep_versions
    ).left


@_command("refresh", _arg("name", choices=INCREMENTAL_JOBS))
def _refresh(lake: Lake, args: Namespace) -> None:
    """Incrementally refresh a table from new bronze files."""
    refresh(lake, args.name)


@_command(
    "run-job",
    _table_arg("source"),
    _table_arg("target"),
    _arg("steps", nargs="+", help="MODULE:FUNCTION"),
)
def _run_job(lake: Lake, args: Namespace) -> None:
    """Apply user-defined DataFrame transformations to a source table and publish the result."""
    run_steps(
        lake.table(*args.source),
        [pkgutil.resolve_name(step) for step in args.steps],
        lake.table(*args.target),
    )


@_command("catalogue")
def _update_catalogue(lake: Lake, args: Namespace) -> None:
    """Merge the change feed into the catalogue, and publish its history."""
    target = lake.table(SILVER, catalogue.CATALOGUE)
    products_df, changes_df = (
        lake.table(BRONZE, name).read() for name in ("products", "product_changes")
    )
    if not target.exists():
        target.overwrite(products_df)
    catalogue.merge_change_feed(target, changes_df, products_df)
    catalogue.publish_history(lake)


@_command(
    "sql",
    _arg(
        "query",
        help=f"SQL text, or one of: {', '.join(saved_queries.list_saved_queries())}",
    ),
    _arg(
        "--args",
        type=json.loads,
        help="a JSON object with the values of the :name markers",
    ),
    _arg("--store", metavar="NAME", help="keep the result as scratch_NAME"),
    _arg(
        "--cache",
        metavar="NAME",
        help="serve cache_NAME, recomputing it only if it is stale",
    ),
    _arg("--export", metavar="PATH", help="write the result as files"),
    _arg("--format", choices=downloads.EXPORT_FORMATS, default="csv"),
)
def _run_sql(lake: Lake, args: Namespace) -> DataFrame | str:
    """Run a SQL query against lake tables, referenced as ZONE_NAME (e.g. silver_listings)."""
    query = (
        saved_queries.read_saved_query(args.query)
        if args.query in saved_queries.list_saved_queries()
        else args.query
    )
    if args.cache:
        result_df = stored_results.materialize(lake, args.cache, query, args.args).rows
    elif args.store:
        result_df = stored_results.store_result(
            lake,
            args.store,
            query,
            args.args,
            saved_queries.build_fallback_silver_views(lake, query),
        )
    else:
        result_df = lake.sql(
            query, args.args, saved_queries.build_fallback_silver_views(lake, query)
        )
    return (
        downloads.export(result_df, args.export, args.format)
        if args.export
        else result_df
    )


@_command(
    "save-view", _arg("name"), _arg("query"), _arg("--replace", action="store_true")
)
def _save_view(lake: Lake, args: Namespace) -> None:
    """Save a SQL query as a view that other queries can reference."""
    lake.save_view(args.name, args.query, args.replace)


@_command("drop-view", _arg("name"))
def _drop_view(lake: Lake, args: Namespace) -> None:
    """Drop a saved view."""
    lake.drop_view(args.name)


@_command("views")
def _views(lake: Lake, args: Namespace) -> list[str]:
    """List the saved views with their SQL."""
    return [f"{name}: {sql}" for name, sql in lake.views().items()]


@_command(
    "chart",
    _table_arg(),
    _arg("definition", type=Path, help="a JSON file with the fields of a Chart"),
)
def _compute_chart(lake: Lake, args: Namespace) -> DataFrame:
    """Compute the data for a chart definition."""
    return chart_data(
        lake.table(*args.table).read(),
        Chart(**json.loads(args.definition.read_bytes())),
    )


@_command("report", _arg("name", choices=REPORTS_BY_NAME))
def _report(lake: Lake, args: Namespace) -> DataFrame:
    """Publish a report as a table."""
    return publish_report(lake, args.name).read()


@_command("reach")
def _estimate_reach(lake: Lake, args: Namespace) -> DataFrame:
    """Publish sketches per category and month, and use them to estimate distinct product and wish list counts."""
    return sketches.reach_from_sketches(sketches.publish_reach_sketches(lake).read())


@_command("predict", _arg("name", choices=_MODELS), _AS_OF_ARG)
def _predict(lake: Lake, args: Namespace) -> DataFrame:
    """Train a model on listings up to the --as-of time and publish its predictions."""
    predictions = lake.table(REPORTS, args.name)
    predictions.overwrite(
        _MODELS[args.name](lake.table(BRONZE, silver.LISTINGS).read(), args.as_of)
    )
    return predictions.read()


@_command("alerts", _arg("run_id"))
def _run_alerts(lake: Lake, args: Namespace) -> DataFrame:
    """Evaluate the alert rules, log the results and show the triggered alerts."""
    return alerts.record_alerts(lake, args.run_id).where("triggered")


@_command(
    "scheduled-alerts",
    _arg("at", type=datetime.fromisoformat, help="the scheduled time, in UTC"),
)
def _run_scheduled_alerts(lake: Lake, args: Namespace) -> DataFrame:
    """Log a scheduled run of the alert rules and show those that require a notification."""
    return alerts.log_scheduled_run(lake, args.at).where("outcome = 'success'")


@_command(
    "expire",
    _AS_OF_ARG,
    _arg("--ttl-seconds", type=int, default=STAGING_TTL_SECONDS),
    _arg(
        "--name",
        choices=(documents.EXPORTS, pages.DOCUMENTS),
        default=documents.EXPORTS,
    ),
)
def _expire_staged(lake: Lake, args: Namespace) -> None:
    """Apply the retention policy to staged documents."""
    retention.expire_staging(lake, args.as_of, args.ttl_seconds, args.name)


@_command("prune-logs", _AS_OF_ARG)
def _prune_logs(lake: Lake, args: Namespace) -> None:
    """Apply each alert rule's log retention policy."""
    retention.prune_run_logs(lake, args.as_of)


@_command("delete-closed", _table_arg(), _AS_OF_ARG)
def _delete_closed(lake: Lake, args: Namespace) -> None:
    """Delete rows belonging to closed wish lists from a table."""
    retention.delete_closed_lists(lake, lake.table(*args.table), args.as_of)


@_command("dedupe", _NAME_ARG)
def _dedupe(lake: Lake, args: Namespace) -> None:
    """Deduplicate a bronze table into NAME_latest, keeping the latest delivery of each document."""
    maintenance.publish_latest_deliveries(lake, args.name)


@_command(
    "compact",
    _arg("name"),
    _arg("--zone", default=BRONZE),
    _arg(
        "--time", default=bronze.EMITTED_AT, help="the column that tells a row's month"
    ),
    _arg("--target-file-bytes", type=int, default=maintenance.TARGET_FILE_BYTES),
)
def _compact(lake: Lake, args: Namespace) -> None:
    """Compact a table's new files into monthly files of the target size."""
    maintenance.compact_by_month(
        lake.table(args.zone, args.name), args.target_file_bytes, args.time
    )


@_command(
    "sample",
    _arg("target_root"),
    _arg("--fraction", type=float, default=0.1),
    _arg("--seed", type=int, default=7),
)
def _sample(lake: Lake, args: Namespace) -> None:
    """Populate a development lake with a sample of the wish lists."""
    sampling.copy_sample(
        lake, Lake(lake.spark, args.target_root), args.fraction, args.seed
    )


@_command("tables")
def _list_tables(lake: Lake, args: Namespace) -> DataFrame:
    """List the tables and their sizes."""
    return maintenance.build_table_inventory(lake)


@_command("versions", _table_arg())
def _versions(lake: Lake, args: Namespace) -> list[int]:
    """List a table's versions."""
    return lake.table(*args.table).versions()


@_command("history", _table_arg())
def _list_history(lake: Lake, args: Namespace) -> list[str]:
    """List a table's versions and the operation that created each one."""
    return [
        " ".join(
            str(part)
            for part in (version.number, version.operation, version.restored_from)
            if part is not None
        )
        for version in lake.table(*args.table).history()
    ]


@_command(
    "diff",
    _table_arg(),
    _arg("old", type=int),
    _arg("new", type=int),
    _arg("--key", nargs="+", required=True),
)
def _diff(lake: Lake, args: Namespace) -> DataFrame:
    """Show the rows that differ between two versions of a table."""
    old_df, new_df = (
        lake.table(*args.table).read(version) for version in (args.old, args.new)
    )
    return diff_rows(
        old_df,
        new_df,
        args.key,
        [
            name
            for name in new_df.columns
            if name in old_df.columns and name not in args.key
        ],
    )


@_command("restore", _table_arg(), _arg("version", type=int))
def _restore(lake: Lake, args: Namespace) -> None:
    """Restore a table to an earlier version."""
    lake.table(*args.table).restore(args.version)


@_command("unused", _table_arg(), _arg("--keep-versions", type=int, default=1))
def _list_unused_folders(lake: Lake, args: Namespace) -> list[str]:
    """List the folders not needed by a table's latest versions, without deleting them."""
    return lake.table(*args.table).unused_folders(args.keep_versions)


@_command("vacuum", _table_arg(), _KEEP_VERSIONS_ARG)
def _vacuum(lake: Lake, args: Namespace) -> list[str]:
    """Expire a table's older versions and list the folders that still need deleting."""
    return vacuum(lake.table(*args.table), args.keep_versions).left


@_command("unfollow", _table_arg(), _arg("follower", help="ZONE/NAME"))
def _unregister_consumer(lake: Lake, args: Namespace) -> None:
    """Unregister an inactive incremental consumer so the table no longer retains old batches for it."""
    unregister_consumer(lake.table(*args.table), args.follower)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wishlake", description="Jobs on a lake of crawled shop listings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, delta=False)
        subparser.add_argument("root", help="the lake's root: a path or any Hadoop URI")
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="how many result rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    lake = lake_session(args.root, ObjectStore.from_environment(), args.delta)
    with releasing_scratch(lake.spark):
        try:
            result = args.handler(lake, args)
        except _EXPECTED_ERRORS as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
        if isinstance(result, DataFrame):
            result.show(args.show, truncate=60)
        elif result:
            print(*(result if isinstance(result, list) else [result]), sep="\n")
