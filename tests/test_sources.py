"""Ingestion and export tests. All documents, pages and files, including the malformed ones, are synthetic."""

import json
from csv import reader as csv_reader
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from tests.support import (
    SCHEMAS,
    data_folder,
    failing,
    make_df,
    collect_sorted_rows,
    stopping_before_publish,
)
from wishlake.datasets import create_lake_from_folder
from wishlake.lake import BRONZE, QUARANTINE, STAGING
from wishlake.plans.retention import expire_staging
from wishlake.sources.bronze import (
    BATCH_ID,
    DELIVERY_ID,
    ADDITIONAL_PROPERTIES,
    land_batch,
)
from wishlake.sources.documents import land_exports, read_documents
from wishlake.sources.downloads import export, read_export
from wishlake.sources.files import land_files
from wishlake.sources.inference import (
    ingest_unknown_schema,
    onboard_documents,
    onboard_uploads,
)
from wishlake.sources.pages import (
    Field,
    PageLayout,
    export_staged,
    extract_entries,
    stage_pages,
)
from wishlake.sources.uploads import land_uploads

NOON = datetime(2019, 3, 1, 12)


def staged(spark, *bodies, batch_id=1):
    return make_df(
        spark,
        SCHEMAS["staged_documents"],
        [(n, batch_id, NOON, NOON, body) for n, body in enumerate(bodies)],
    )


def make_uploaded_files_df(spark, contents_by_id):
    return make_df(
        spark,
        SCHEMAS["uploaded_files"],
        [(n, "a.csv", "Loja", NOON, text) for n, text in contents_by_id.items()],
    )


def make_crawled_pages_df(spark, pages):
    return make_df(
        spark,
        SCHEMAS["crawled_pages"],
        [(n, 1, "url", NOON, *page) for n, page in pages.items()],
    )


def test_every_staged_line_is_landed_or_quarantined_once(spark, awkward_dir):
    lake = create_lake_from_folder(spark, awkward_dir, "staged_documents")
    bronze = lake.table(BRONZE, "listings")
    quarantine = lake.table(QUARANTINE, "listings")
    with stopping_before_publish(bronze):
        land_exports(lake)
    assert not bronze.exists()
    assert land_exports(lake) == ["0", "1", "2"]
    assert land_exports(lake) == []

    staged_df = lake.table(STAGING, "exports").read()
    processed_ids_df = (
        bronze.read().select("line_id").union(quarantine.read().select("line_id"))
    )
    assert collect_sorted_rows(processed_ids_df) == collect_sorted_rows(
        staged_df.select("line_id")
    )
    assert quarantine.read().drop("reason").exceptAll(staged_df).isEmpty()
    reasons_df = quarantine.read().select("reason").distinct()
    assert collect_sorted_rows(reasons_df) == [
        ("no body",),
        ("no document id",),
        ("not a JSON object",),
    ]


def test_type_mismatches_become_null_and_duplicate_keys_use_last_value(spark):
    body = '{"_id": {"$oid": "a"}, "title": 5, "price": "1", "product_id": 1.5, "review_count": 1, "review_count": 2}'
    invalid_bodies = ['{"_id": {"$oid": "b"}, "price": NaN}', '{"_id": {"$oid": "c"},}']
    parsed_df = read_documents(staged(spark, body, *invalid_bodies)).select(
        "_id", "title", "price", "product_id", "review_count"
    )
    assert collect_sorted_rows(parsed_df) == [("a", None, None, None, 2)]


def test_pages_are_staged_once_and_failures_quarantined(spark, lake):
    entry = '<li data-product="1"></li>'
    pages = lake.table(STAGING, "pages")
    failed_pages = {2: (503, entry), 3: (None, None), 4: (200, "robô?"), 5: (200, None)}
    pages.append(make_crawled_pages_df(spark, {1: (200, entry * 2), **failed_pages}))
    with stopping_before_publish(lake.table(STAGING, "documents")):
        stage_pages(lake)
    stage_pages(lake)
    assert export_staged(lake, 1, NOON)
    pages.append(make_crawled_pages_df(spark, {6: (200, entry)}))
    documents = [
        json.loads(body)
        for (body,) in collect_sorted_rows(stage_pages(lake).read().select("body"))
    ]
    assert (
        len({document["_id"]["$oid"] for document in documents}) == len(documents) == 3
    )
    assert {document["createdAt"] for document in documents} == {"2019-03-01 09:00:00"}
    quarantined_df = lake.table(QUARANTINE, "pages").read().select("page_id", "reason")
    assert collect_sorted_rows(quarantined_df) == [
        (2, "status 503"),
        (3, "no response"),
        (4, "no entries"),
        (5, "no body"),
    ]

    assert export_staged(lake, 2, NOON)
    assert not export_staged(lake, 2, NOON)
    assert collect_sorted_rows(
        lake.table(STAGING, "exports").read().select("batch_id")
    ) == [(1,), (1,), (2,)]


def test_expired_documents_are_neither_staged_nor_exported_again(spark, lake):
    for page_id in (1, 2, 3):
        lake.table(STAGING, "pages").append(
            make_crawled_pages_df(spark, {page_id: (200, '<li data-product="1"></li>')})
        )
        stage_pages(lake)
        export_staged(lake, page_id, NOON)
        for name in ("documents", "exports"):
            assert collect_sorted_rows(
                lake.table(STAGING, name).read().select("page_id")
            ) == [(page_id,)]
            assert (
                expire_staging(lake, datetime(2020, 1, 1), name=name).read().isEmpty()
            )


def test_extracts_entries_with_custom_page_layout(spark):
    layout = PageLayout(
        "<tr>.*?</tr>",
        {"name": Field("<th>(.*?)</th>"), "size": Field("<td>(.*?)</td>", length)},
    )
    pages_df = make_crawled_pages_df(
        spark, {1: (200, "<tr><th> A&amp;B </th><td>abc</td></tr><tr></tr>")}
    )
    entries_df = extract_entries(pages_df, layout).select("entry_no", "name", "size")
    assert collect_sorted_rows(entries_df) == [(1, "A&B", 3), (2, None, None)]


def test_each_upload_is_loaded_once(spark, lake):
    uploads = lake.table(STAGING, "uploads")
    bronze = lake.table(BRONZE, "price_sheets")
    uploads.append(
        make_uploaded_files_df(
            spark, {1: "header\n1,a,1,1,\n1,a,1,1,\nbroken", 2: "header\nonly broken"}
        )
    )
    with stopping_before_publish(bronze):
        land_uploads(lake)
    land_uploads(lake)
    uploads.append(make_uploaded_files_df(spark, {3: "header\n1,a,1,1,"}))
    land_uploads(lake)
    assert collect_sorted_rows(bronze.read().select(DELIVERY_ID, BATCH_ID)) == [
        ("1-2", 1),
        ("1-3", 1),
        ("3-2", 3),
    ]
    quarantined_df = (
        lake.table(QUARANTINE, "price_sheets")
        .read()
        .select("upload_id", "line_no", "corrupt_line")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, 4, "broken"),
        (2, 2, "only broken"),
    ]


@pytest.mark.parametrize(
    ("file_format", "good", "bad"),
    [
        ("csv", '\ufeff"ID",price\r\n1,-2.5\r\n\r\n', '2,"12,90"'),
        ("json", '{"id": 1, "price": -2.5, "other": 1}\n\n', '{"id": "two"}'),
        ("json", '{"id": 1, "price": -2.5}\n', '{"id": 2}{"id": 3}'),
    ],
)
def test_files_are_landed_once_and_corrupt_lines_quarantined(
    lake, tmp_path, file_format, good, bad
):
    (tmp_path / "input").write_bytes((good + bad).encode())
    schema = StructType.fromDDL("id bigint, price decimal(5,2)")
    for is_new in (True, False):
        assert (
            land_files(
                lake, "sheets", str(tmp_path / "input"), file_format, schema, 7, NOON
            )
            == is_new
        )
    assert collect_sorted_rows(
        lake.table(BRONZE, "sheets").read().drop("source_file")
    ) == [(1, Decimal("-2.50"), 7, NOON)]
    assert collect_sorted_rows(
        lake.table(QUARANTINE, "sheets").read().select("corrupt_line")
    ) == [(bad,)]


def test_batch_retry_is_idempotent(spark, lake):
    table = lake.table(BRONZE, "things")
    assert [land_batch(spark.range(2), table, 1, NOON) for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_sorted_rows(table.read()) == [(0, 1, NOON), (1, 1, NOON)]


def test_csv_export_is_readable_by_standard_parser(spark, tmp_path):
    texts = ['a,"b"', "two\r\nlines", " \\ ", "ç🎲"]
    folder = export(
        make_df(spark, "n int, text string", enumerate(texts)).coalesce(1),
        str(tmp_path),
        "csv",
    )
    (path,) = Path(folder).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert list(csv_reader(file, strict=True)) == [
            ["n", "text"],
            *([str(n), t] for n, t in enumerate(texts)),
        ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_replaces_previous_export_only_on_success(spark, tmp_path, file_format):
    export(spark.range(5), str(tmp_path), file_format)
    rows = [(None,), ("",), (" ",), ("text",)]
    export(make_df(spark, "text string", rows), str(tmp_path), file_format)
    with pytest.raises(Exception, match="planted failure"):
        export(failing(spark.range(5)), str(tmp_path), file_format)
    assert collect_sorted_rows(read_export(spark, str(tmp_path))) == rows


def test_csv_schema_inference_tolerates_type_mismatches(spark, lake):
    lines = [f"{n},{n}.5,0{n},true,2019-01-{n + 1:02d}" for n in range(20)] + [
        "many,3,,,",
        "too,few",
    ]
    contents_by_id = {
        1: "\ufeffStock,Unit Price,zip,used,day\n" + "\n".join(lines),
        2: "day,note,note,\n2019-02-01,a,b,c",
    }
    lake.table(STAGING, "uploads").overwrite(
        make_uploaded_files_df(spark, contents_by_id)
    )
    inferred_types = {
        column.name: column.data_type
        for column in onboard_uploads(lake, "sheets")["sheets"]
    }
    assert inferred_types == {
        **{"stock": "bigint", "unit_price": "double", "used": "boolean", "day": "date"},
        **dict.fromkeys(["zip", "note", "note_3", "column_4"], "string"),
    }
    sheets_df = lake.table(BRONZE, "sheets").read()
    assert collect_sorted_rows(
        sheets_df.where("stock IS NULL").select(
            "unit_price", "day", ADDITIONAL_PROPERTIES
        )
    ) == [
        (None, date(2019, 2, 1), None),
        (3.0, None, '{"Stock":"many"}'),
    ]
    assert collect_sorted_rows(
        lake.table(QUARANTINE, "sheets").read().select("line")
    ) == [("too,few",)]


def test_nested_documents_become_parent_and_child_tables(spark, lake):
    document = {
        "line_id": "7",
        "size": {"cm": 1.5},
        "size/cm": True,
        "offers": [{"tags": ["a", "b"]}, None],
    }
    lake.table(STAGING, "exports").overwrite(
        staged(spark, json.dumps(document), '{"n": 1, "n": 2}', "{cut")
    )
    assert list(onboard_documents(lake, "things")) == [
        "things",
        "things__offers",
        "things__offers__tags",
    ]
    parents_df = lake.sql(
        "SELECT line_id, line_id_2, size_cm, size_1cm, n FROM bronze_things"
    )
    assert collect_sorted_rows(parents_df) == [
        (0, "7", 1.5, True, None),
        (1, None, None, None, 2),
    ]
    tags_df = lake.sql(
        "SELECT line_id, offers_no, tags_no, value FROM bronze_things__offers__tags"
    )
    assert collect_sorted_rows(tags_df) == [(0, 1, 1, "a"), (0, 1, 2, "b")]
    assert collect_sorted_rows(lake.sql("SELECT body FROM quarantine_things")) == [
        ("{cut",)
    ]


def test_schema_inference_handles_600_fields(spark, lake):
    lake.table(STAGING, "exports").overwrite(
        staged(spark, json.dumps({f"f{n}": n for n in range(600)}))
    )
    assert [column.data_type for column in onboard_documents(lake, "wide")["wide"]] == [
        "bigint"
    ] * 600
    assert collect_sorted_rows(
        lake.sql(f"SELECT f0, f599, {ADDITIONAL_PROPERTIES} FROM bronze_wide")
    ) == [(0, 599, None)]


def test_deeply_nested_objects_and_arrays_are_flattened(spark, lake):
    document = {"a": {"b": {"c": {"d": {"e": {"f": 5}}}}}, "g": [[[[{"h": "x"}]]]]}
    lake.table(STAGING, "exports").overwrite(staged(spark, json.dumps(document)))
    leaf_table_name = list(onboard_documents(lake, "deep"))[-1]
    assert collect_sorted_rows(lake.sql("SELECT a_b_c_d_e_f FROM bronze_deep")) == [
        (5,)
    ]
    assert leaf_table_name == "deep__g__value__value__value"
    assert collect_sorted_rows(
        lake.table(BRONZE, leaf_table_name).read().select("h")
    ) == [("x",)]


def test_empty_columns_default_to_string_type(spark, lake):
    lake.table(STAGING, "uploads").overwrite(
        make_uploaded_files_df(spark, {1: "a,note,b\n1,,2"})
    )
    bodies = ['{"gone": null, "hollow": {}, "size": null}', '{"size": {"cm": 1}}']
    lake.table(STAGING, "exports").overwrite(staged(spark, *bodies))
    columns = (
        onboard_uploads(lake, "sheets")["sheets"]
        + onboard_documents(lake, "things")["things"]
    )
    assert {column.name: column.data_type for column in columns} == {
        **dict.fromkeys(["a", "b", "size_cm"], "bigint"),
        **dict.fromkeys(["note", "gone", "hollow"], "string"),
    }


def test_inferred_types_match_declared_source_types(spark):
    inferred_types = {
        (row[0], row[1]): row[3]
        for row in collect_sorted_rows(
            ingest_unknown_schema(spark, data_folder("sf0.01"))
        )
    }
    assert (
        inferred_types.items()
        >= {
            ("sheets", "product_id"): "bigint",
            ("sheets", "price"): "double",
            ("sheets", "valid_from"): "date",
            ("documents", "price"): "double",
            ("documents", "review_count"): "bigint",
            ("documents", "review_stars"): "string",
            ("documents__offers", "used"): "boolean",
            ("documents__offers", "delivery_days"): "bigint",
        }.items()
    )


def test_onboarding_handles_edge_cases_and_empty_sources(spark, awkward_dir, empty_dir):
    assert (
        ingest_unknown_schema(spark, awkward_dir)
        .where("filled + stray > table_rows OR filled < stray")
        .isEmpty()
    )
    assert ingest_unknown_schema(spark, empty_dir).isEmpty()
