"""Tests for file ingestion, incremental loads, quarantine replays and audits, using valid and corrupt synthetic data."""

import csv
import io
import json
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import (
    SCHEMAS,
    data_folder,
    make_df,
    sort_rows,
    listings,
    get_executed_plan,
    collect_sorted_rows,
    stopping_before_publish,
)
from tests.test_sources import (
    NOON,
    make_crawled_pages_df,
    staged,
    make_uploaded_files_df,
)
from wishlake.datasets import table_path
from wishlake.lake import BRONZE, LOGS, QUARANTINE, SILVER, STAGING
from wishlake.plans.audit import AUDITED_LISTINGS, make_uniqueness_test, run_audit
from wishlake.plans.offers import (
    SELLER_OFFERS,
    inbox_to_current_offers,
    publish_current_offers,
)
from wishlake.sources.bronze import BATCH_ID
from wishlake.sources.documents import (
    explode_document_offers,
    classify_lines,
    land_exports,
    read_documents,
)
from wishlake.sources.downloads import export
from wishlake.sources.files import read_files
from wishlake.sources.inference import onboard_files
from wishlake.sources.pages import stage_pages
from wishlake.sources.uploads import (
    ParsingRules,
    land_uploads,
    get_line_outcomes,
    replay_quarantine,
)

HTML_ENTRY = '<li data-product="1"></li>'
DOCUMENT = '{"_id":{"$oid":"a"}}'


def parquet_bytes(columns):
    sink = io.BytesIO()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue()


def inbox(spark, files):
    rows = [
        (file_id, "prices", "name", file_format, None, NOON, content)
        for file_id, (file_format, content) in files.items()
    ]
    return make_df(spark, SCHEMAS["inbox_files"], rows)


@pytest.mark.parametrize("rows_per_key", [3, 1_000])
def test_csv_columns_are_mapped_by_per_file_header(
    spark, tmp_path, monkeypatch, rows_per_key
):
    monkeypatch.setattr("wishlake.operators.ordered.ROWS_PER_KEY", rows_per_key)
    contents = [
        "stock,product_id\n7,1001\nstock,product_id\n",
        ' Title ;extra;PRODUCT_ID\r\n"two\r\n\r\nlines; ""quoted""";x;1002\r\ntoo;few\r\n"open;x;3\r\nrest;x;4',
        "title\ntitle\n",
        "5,headerless\n",
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40")
    schema = StructType.fromDDL("product_id bigint, stock int, title string")
    records_df = read_files(session, str(tmp_path), "csv", schema)
    corrupt_records = [
        "stock,product_id",
        "too;few",
        '"open;x;3\r\nrest;x;4',
        "5,headerless",
    ]
    valid_rows = [
        (1001, 7, None, None),
        (1002, None, 'two\r\n\r\nlines; "quoted"', None),
        (None, None, "title", None),
    ]
    assert collect_sorted_rows(records_df.drop("source_file")) == sort_rows(
        valid_rows + [(None, None, None, line) for line in corrupt_records]
    )


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(False)
    return sum(
        executors.apply(index).totalShuffleWrite() for index in range(executors.size())
    )


def test_sparse_multiline_records_do_not_shuffle_entire_csv(spark, tmp_path):
    rows = [
        (row_id, f"title {row_id}" if row_id % 4_999 else f'"{row_id}"\n\nmore')
        for row_id in range(30_000)
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "title"), *rows])
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    records_df = read_files(
        spark, str(tmp_path), "csv", StructType.fromDDL("id int, title string")
    )
    assert collect_sorted_rows(records_df.select("id", "title")) == rows
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < (tmp_path / "a.csv").stat().st_size / 20
    )


def test_csv_records_span_splits_in_multi_file_partitions(spark, tmp_path):
    rows = [
        (n, "a line\n" * (n * 7 % 40) + 'the "end"', "x\ny" if n % 3 else "z")
        for n in range(24)
    ]
    for file_index in range(6):
        with (tmp_path / f"{file_index}.csv").open("w", newline="") as file:
            file.write("\n" * 50 * file_index)
            csv.writer(file).writerows([("id", "title", "note"), *rows[file_index::6]])
            file.write('"open')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    records_df = read_files(
        session,
        str(tmp_path),
        "csv",
        StructType.fromDDL("id int, title string, note string"),
    )
    expected = [(*row, None) for row in rows] + [(None, None, None, '"open')] * 6
    assert collect_sorted_rows(records_df.drop("source_file")) == sort_rows(expected)


def test_read_files_accepts_custom_delimiter(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b|a\nx,y|1\n")
    records_df = read_files(
        spark,
        str(tmp_path),
        "csv",
        StructType.fromDDL("a int, b string"),
        delimiter="|",
    )
    assert collect_sorted_rows(records_df.drop("source_file")) == [(1, "x,y", None)]


def test_export_overwrites_previous_output_without_extra_columns(spark, tmp_path):
    export(spark.range(9).selectExpr("id", "id AS other"), str(tmp_path), "json")
    export(
        make_df(spark, "id int", [(1,), (None,), (2,)]).coalesce(1),
        str(tmp_path),
        "csv",
    )
    assert [file.read_text() for file in tmp_path.rglob("part-*")] == ["id\n1\n\n2\n"]
    assert collect_sorted_rows(spark.read.csv(str(tmp_path), header=True)) == [
        ("1",),
        ("2",),
    ]
    export(spark.range(0), str(tmp_path), "csv")
    assert [file.read_text() for file in tmp_path.glob("part-*")] == ["id\n"]


def test_accepts_duplicate_json_keys_at_any_depth_and_rejects_injected_sentinels(spark):
    duplicate_keys_json = '{"_id":{"$oid":"z","$oid":"a"},"title":{"x":1,"x":2},"offers":[{"price":1,"price":2},{"seller":"s"}]}'
    injection_payloads = [
        f'{{"_id":{{"$oid":"b"}}}},{{"{key}":true}}]}}'
        for key in ("end", "end of the enclosed document")
    ]
    staged_df = staged(spark, duplicate_keys_json, *injection_payloads)
    assert collect_sorted_rows(read_documents(staged_df).select("_id", "title")) == [
        ("a", None)
    ]
    assert collect_sorted_rows(
        explode_document_offers(staged_df).select("offer_no", "seller", "price")
    ) == [(1, None, 2.0), (2, "s", None)]


def test_classify_lines_parses_each_body_once(spark, awkward_dir):
    plan = get_executed_plan(
        classify_lines(spark.read.parquet(table_path(awkward_dir, "staged_documents")))
    )
    assert (
        len(re.findall(r"from_json\(StructField\(values", plan))
        == plan.count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("source", "rows", "job", "target"),
    [
        (
            "pages",
            lambda spark, n: make_crawled_pages_df(spark, {n: (200, HTML_ENTRY)}),
            stage_pages,
            "staging_documents",
        ),
        (
            "uploads",
            lambda spark, n: make_uploaded_files_df(spark, {n: "header\n1,a,1,1,"}),
            land_uploads,
            "bronze_price_sheets",
        ),
        (
            "exports",
            lambda spark, n: staged(spark, DOCUMENT, batch_id=n),
            land_exports,
            "bronze_listings",
        ),
    ],
)
def test_incremental_load_skips_processed_files(spark, lake, source, rows, job, target):
    staging_dir = Path(lake.table(STAGING, source).path.removeprefix("file:"))
    rows(spark, 1).write.parquet(str(staging_dir))
    job(lake)
    for file in staging_dir.glob("*.parquet"):
        file.write_bytes(b"damaged on purpose, so that opening it would fail")
    rows(spark, 2).write.parquet(str(staging_dir), mode="append")
    job(lake)
    assert lake.sql(f"TABLE {target}").count() == 2


def test_missing_batches_are_reloaded_after_restore(spark, lake):
    for batch_id in (1, 2):
        lake.table(STAGING, "exports").append(
            staged(spark, DOCUMENT, batch_id=batch_id)
        )
        land_exports(lake)
    lake.table(BRONZE, "listings").restore(0)
    assert land_exports(lake) == ["2"]


def test_interrupted_or_repeated_replay_loads_lines_exactly_once(spark, lake):
    sheets = {
        1: 'h\n1,a,1,1,\n2,b,"R$ 1.234,50",1,05/01/2019\n3,c,3\n3,c,3\nbroken',
        2: "h\n4,d,4",
    }
    lake.table(STAGING, "uploads").append(make_uploaded_files_df(spark, sheets))
    land_uploads(lake)
    initial_files = set(lake.table(BRONZE, "price_sheets").read().inputFiles())
    with stopping_before_publish(lake.table(QUARANTINE, "price_sheets")):
        replay_quarantine(lake, rules=ParsingRules(short_widths=[3]))
    assert [replay_quarantine(lake), replay_quarantine(lake)] == [4, 0]
    lake.table(STAGING, "uploads").append(make_uploaded_files_df(spark, sheets))
    land_uploads(lake)
    assert collect_sorted_rows(
        get_line_outcomes(lake).select("outcome", "price", "valid_from")
    ) == [
        ("landed", 1, None),
        ("quarantined", None, None),
        *[("replayed", 3, None)] * 2,
        ("replayed", 4, None),
        ("replayed", Decimal("1234.50"), date(2019, 1, 5)),
    ]
    assert initial_files < set(lake.table(BRONZE, "price_sheets").read().inputFiles())


def test_price_files_in_all_formats_are_loaded_exactly_once(spark, lake):
    files = {
        1: (
            "csv",
            '﻿" Price ";product_id;title;TITLE\r\n1,5;1;a;"b\nc"\n\n2;2;a\n3; 3;a;b\n'.encode(),
        ),
        2: (
            "json",
            b'{"product_id":2e0,"price":1e7,"stock":""}\n[1]\n{"product_id":3,"price":1,"stock":"many"}',
        ),
        3: (
            "parquet",
            parquet_bytes(
                {
                    "PRODUCT_ID": [4] * 3,
                    "price": [9.0, 0.1, float("nan")],
                    "title": [1, 2.5, 3],
                }
            ),
        ),
        4: ("csv", b'product_id,price\n5,1\n6,a"b'),
        5: ("csv", "product_id,price,title\n5,1,é".encode("latin-1")),
        6: ("parquet", b"PAR1 cut off"),
        7: ("xlsx", b"product_id,price\n5,1"),
        8: ("csv", b""),
    }
    lake.table(STAGING, "inbox").append(inbox(spark, files))
    with stopping_before_publish(lake.table(QUARANTINE, SELLER_OFFERS)):
        publish_current_offers(lake)
    publish_current_offers(lake)
    lake.table(STAGING, "inbox").append(
        inbox(spark, {1: files[1], 9: ("csv", b"price\tproduct_id\n7\t2")})
    )
    assert collect_sorted_rows(publish_current_offers(lake).read()) == [
        (None, 1, "b\nc", Decimal("1.50"), None, 1, 1),
        (None, 2, None, Decimal("7.00"), None, 9, 2),
        (None, 4, "2.5", Decimal("0.10"), None, 3, 2),
    ]
    assert collect_sorted_rows(
        lake.table(QUARANTINE, SELLER_OFFERS)
        .read()
        .select("file_id", "record_no", "reason")
    ) == [
        *((1, 2, "wrong number of fields"), (1, 3, "no usable product_id")),
        *(
            (2, 2, "not a JSON object"),
            (2, 3, "no usable stock"),
            (3, 3, "no usable price"),
        ),
        *(
            (4, None, "misquoted file"),
            (5, None, "undecodable file"),
            (6, None, "undecodable file"),
        ),
        (7, None, "unknown format"),
    ]


def test_loads_offers_from_directory(lake, tmp_path):
    (tmp_path / "files" / "Loja A").mkdir(parents=True)
    (tmp_path / "files" / "Loja A" / "sheet.CSV").write_text(
        "product_id|price\n1|2,50\n"
    )
    (tmp_path / "files" / "loose.json").write_text('{"product_id": 1, "price": 3}')
    for _ in range(2):
        offers_df = publish_current_offers(
            lake, str(tmp_path / "files"), delimiter="|"
        ).read()
    assert collect_sorted_rows(offers_df.select("seller", "price", "offer_count")) == [
        (None, 3, 1),
        ("Loja A", Decimal("2.50"), 1),
    ]


def parse_reference_records(file_format, content):
    """Parse a file without Spark, returning each record as a list of (name, value) pairs."""
    if file_format == "parquet":
        return [
            list(row.items()) for row in pq.read_table(io.BytesIO(content)).to_pylist()
        ]
    text = content.decode("utf-8-sig")
    if file_format == "csv":
        if text.count('"') % 2:
            raise ValueError(
                "Python's reader would let a stray quote inside a field pass"
            )
        delimiter = re.search(r"[,;\t]", f"{text},")[0]
        header, *rows = filter(
            None,
            csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, strict=True),
        )
        return [
            list(zip(header, row, strict=True))
            for row in rows
            if len(row) == len(header)
        ]
    lines = [
        line
        for line in text.split("\n")
        if file_format == "json" and re.fullmatch(r"\{.*\}\r?", line)
    ]
    return [json.loads(line, object_pairs_hook=list) for line in lines]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_current_offers_match_reference_on_sample_data(spark, size):
    patterns = {
        "product_id": r"\d{1,18}",
        "price": r"\d{1,8}([.,]\d\d?)?",
        "stock": r"\d{0,9}",
    }
    offers = {}
    files = pq.read_table(
        table_path(data_folder(size), "inbox_files"),
        filters=[("folder", "=", "prices")],
    ).to_pylist()
    for file in sorted(files, key=lambda file: (file["uploaded_at"], file["file_id"])):
        try:
            records = parse_reference_records(
                file["file_format"], file["content"] or b""
            )
        except (ValueError, csv.Error):
            continue
        for record in records:
            values = {name.strip(" ").lower(): value for name, value in record}
            numeric_values = {
                name: value
                for name, value in values.items()
                if type(value) in (int, float)
            }
            values |= {
                name: repr(value).removesuffix(".0")
                for name, value in numeric_values.items()
            }
            product_id, title, price, stock = (
                values.get(key) or ""
                for key in ("product_id", "title", "price", "stock")
            )
            if all(
                re.fullmatch(pattern, values.get(name) or "", re.ASCII)
                for name, pattern in patterns.items()
            ):
                offer_count = offers.get((file["seller"], int(product_id)), [0])[-1] + 1
                amount = Decimal(price.replace(",", "."))
                offer = (
                    title or None,
                    amount,
                    int(stock) if stock else None,
                    file["file_id"],
                    offer_count,
                )
                offers[file["seller"], int(product_id)] = offer
    assert collect_sorted_rows(
        inbox_to_current_offers(spark, data_folder(size))
    ) == sort_rows(key + offers[key] for key in offers)


def test_empty_inbox_returns_no_offers(spark, empty_dir):
    assert inbox_to_current_offers(spark, empty_dir).isEmpty()


def test_onboards_mixed_format_files_as_one_table(spark, lake):
    files = {
        1: ("csv", b" ID ;note\n1;\n"),
        2: ("json", b'{"id": 2, "box": {"kg": 1.5}, "tags": ["a"]}'),
        3: (
            "parquet",
            parquet_bytes({"Id": [3], "box": [{"kg": 2}], "tags": [["b", "c"]]}),
        ),
    }
    onboard_files(lake, "things", inbox(spark, files))
    bronze_rows = collect_sorted_rows(
        lake.sql("SELECT id, note, box_kg FROM bronze_things")
    )
    assert bronze_rows == [(1, None, None), (2, None, 1.5), (3, None, 2.0)]
    assert collect_sorted_rows(
        lake.sql("SELECT file_id, value FROM bronze_things__tags")
    ) == [(2, "a"), (3, "b"), (3, "c")]


def test_audit_rerun_publishes_passing_batches_and_removes_failing_batches(spark, lake):
    ids_by_batch = {1: "abcd", 2: "aabc", 3: "aaab"}
    rows = [
        {BATCH_ID: batch_id, "_id": document_id}
        for batch_id in ids_by_batch
        for document_id in ids_by_batch[batch_id]
    ]
    lake.table(BRONZE, "listings").overwrite(listings(spark, rows))
    silver_table = lake.table(SILVER, AUDITED_LISTINGS)
    quality_tests = {"unique": make_uniqueness_test("_id")}

    def audit_and_count_published(run_id, failure_threshold):
        return [
            row[-1]
            for row in collect_sorted_rows(
                run_audit(lake, run_id, quality_tests, failure_threshold)
            )
        ]

    with stopping_before_publish(silver_table):
        audit_and_count_published("monday", 49)
    assert audit_and_count_published("monday", 49) == [4, 0, 0]
    initial_paths = silver_table.data_paths()
    assert audit_and_count_published("tuesday", 50) == [4, 4, 0]
    assert audit_and_count_published("wednesday", 0) == [4, 0, 0]
    assert (silver_table.data_paths(), lake.table(LOGS, "audits").read().count()) == (
        initial_paths,
        9,
    )
