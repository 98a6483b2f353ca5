"""End-to-end CLI tests, from an empty lake to reports."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import data_folder, collect_sorted_rows
from wishlake import Lake
from wishlake.cli import main
from wishlake.datasets import TABLE_ADDRESSES, table_path
from wishlake.lake import BRONZE, SILVER
from wishlake.reports.library import REPORTS_BY_NAME, run_report
from wishlake.sources.downloads import read_export
from wishlake.streaming.library import INCREMENTAL_JOBS


@pytest.fixture
def run(lake, capsys):
    """Register the smallest dataset in the lake and provide a function that runs a command and returns its stdout."""

    def run_command(command, *args):
        main([command, lake.root, *map(str, args)])
        return capsys.readouterr().out

    for name, address in TABLE_ADDRESSES.items():
        run_command(
            "register", "/".join(address), table_path(data_folder("sf0.001"), name)
        )
    return run_command


def count(lake, view):
    return lake.sql(f"SELECT * FROM {view}").count()


def test_silver_can_be_rebuilt_and_rolled_back(lake, run):
    run("silver")
    initial_rows = collect_sorted_rows(lake.table(SILVER, "listings").read())
    run("silver", "--compat")
    assert collect_sorted_rows(lake.table(SILVER, "listings").read()) != initial_rows
    run("restore", "02_silver/listings", 0)
    assert collect_sorted_rows(lake.table(SILVER, "listings").read()) == initial_rows
    assert run("versions", "02_silver/listings").split() == ["0", "1", "2"]
    assert len(run("unused", "02_silver/listings").split()) == 1
    assert "02_silver" in run("tables")


def test_invalid_input_prints_error_and_exits_nonzero(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("silver", "--name", "products")
    assert "wishlake: Missing required columns: createdat" in capsys.readouterr().err


def test_daily_schedule_runs_end_to_end(lake, run):
    initial_count = count(lake, "bronze_listings")
    run("stage-pages")
    run("export-staged", "--batch-id", 900, "--at", "2019-03-12T09:00")
    assert run("nightly", "2019-03-12").count("success") == 3
    assert run("land-exports") == ""
    ingested_count = count(lake, "staging_exports") - count(lake, "quarantine_listings")
    assert count(lake, "silver_listings") == initial_count + ingested_count

    run("compact", "listings")
    run("catalogue")
    assert "changed" in run("diff", "02_silver/catalogue", 0, 1, "--key", "product_id")
    assert "metric_value" in run("alerts", "2019-03-12")
    assert "outcome" in run("scheduled-alerts", "2019-03-12")
    row_counts = {
        view: count(lake, view)
        for view in ("staging_exports", "logs_report_runs", "silver_listings")
    }
    run("expire", "--as-of", "2019-03-12")
    run("prune-logs", "--as-of", "2019-03-12")
    run("delete-closed", "02_silver/listings", "--as-of", "2030-01-01")
    assert all(count(lake, view) < row_count for view, row_count in row_counts.items())


def test_sql_charts_and_user_jobs(spark, lake, run, tmp_path):
    run("sql", "most_missed_products", "--args", '{"places": 3}', "--store", "missed")
    run(
        "sql",
        "SELECT place FROM scratch_missed",
        "--cache",
        "places",
        "--export",
        tmp_path / "out",
    )
    assert collect_sorted_rows(read_export(spark, str(tmp_path / "out"))) == [
        (1,),
        (2,),
        (3,),
    ]

    steps = [
        f"wishlake.plans.user_jobs:{name}"
        for name in ("keep_buyable", "add_total_price")
    ]
    run("run-job", "01_bronze/listings", "02_silver/buyable", *steps)
    chart = {
        "metrics": {"dearest": "max(total_price)"},
        "time": "_airbyte_emitted_at",
        "grain": "year",
    }
    (tmp_path / "chart.json").write_text(json.dumps(chart))
    assert "2019-01-01" in run("chart", "02_silver/buyable", tmp_path / "chart.json")


def test_ingestion_backfill_and_sampling(spark, lake, run, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    batch_args = ("--batch-id", 1, "--at", "2019-03-01")
    run(
        "land-files",
        "ids",
        tmp_path / "a.csv",
        "--format",
        "csv",
        "--schema",
        "id int",
        *batch_args,
    )
    assert count(lake, "bronze_ids") == 1
    assert "valid_from" in run("onboard", "uploads", "sheets")
    run("backfill", "2018-11-01", "2018-11-07")
    assert (
        0 < count(lake, "silver_listings_by_load_date") < count(lake, "bronze_listings")
    )
    run("sample", tmp_path / "dev", "--fraction", 1)
    assert count(Lake(spark, str(tmp_path / "dev")), "bronze_wishlists") == count(
        lake, "bronze_wishlists"
    )


def test_derived_tables(lake, run):
    run("offers")
    run("dedupe", "listings")
    assert "approx_products" in run("reach")
    assert "predicted_category" in run("predict", "categories", "--as-of", "2019-03-02")
    assert all(
        count(lake, view)
        for view in ("silver_offers", "bronze_listings_latest", "reports_categories")
    )


def test_all_registered_reports_return_rows(lake, run):
    run("land-uploads")
    assert "first_out" in run("report", "out_of_stock_spells")
    assert count(lake, "reports_out_of_stock_spells") > 0
    with ThreadPoolExecutor(4) as pool:
        row_counts = list(
            pool.map(
                lambda name: (name, run_report(lake, name).count()), REPORTS_BY_NAME
            )
        )
    assert [name for name, row_count in row_counts if not row_count] == []


def test_all_incremental_jobs_write_rows(lake, run):
    for name, (_, _, targets) in INCREMENTAL_JOBS.items():
        run("refresh", name)
        assert not lake.table(*targets[0]).read().isEmpty()
    run("land-exports")
    run("refresh", "listings_incremental")
    assert (
        count(lake, "silver_listings_incremental")
        == lake.table(BRONZE, "listings").read().count()
    )


def test_maintenance_audit_replay_offers_and_views(lake, run):
    assert run("upkeep", "fresh", "--keep-versions", 1) == ""
    assert count(lake, "silver_fresh") == count(lake, "bronze_listings")
    assert run("history", "01_bronze/listings").split() == ["1", "rewrite"]
    assert (
        run("unfollow", "01_bronze/listings", "02_silver/fresh")
        == run("vacuum", "01_bronze/listings")
        == ""
    )
    assert "test_name" in run("audit", "monday")
    run("land-uploads")
    assert "lines recovered" in run("replay")
    run("current-offers")
    run("save-view", "cheap", "SELECT * FROM silver_current_offers WHERE price < 100")
    assert 0 < count(lake, "cheap") < count(lake, "silver_current_offers")
    assert run("views").startswith("cheap: SELECT")
    assert run("drop-view", "cheap") == run("views") == ""
