"""Test that WARC archives round-trip exactly and that their merged index matches a plain sort."""

import base64
import gzip
import hashlib
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import read_fixture_rows
from tests.support import data_folder, make_df, collect_sorted_rows
from wishlake.llm import capture_index
from wishlake.llm.capture_index import (
    archived_pages,
    capture_history,
    index_archives,
    merge_runs,
    url_key,
)
from wishlake.llm.warc import (
    CorruptArchiveError,
    build_record,
    parse_archive,
    read_archives,
    write_archives,
)

NOON = datetime(2020, 5, 1, 12)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(st.lists(st.lists(st.text("abc", max_size=3), max_size=8), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs([iter(sorted(run)) for run in runs])) == sorted(
        line for run in runs for line in run
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("<http://user@m.example.com:80>", "com,example,m)/"),
        ("https://example.com:8443/a b", "com,example:8443)/a%20b"),
        ("http://[broken", "http://[broken"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path):
    # This synthetic payload mimics a boundary between two WARC records.
    boundary_payload = "ç\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    large_payload = "x" * (2**24 + 5)
    rows = [
        (5, "http://a/", boundary_payload),
        (2, "http://b/\r\nPage-ID: 9", boundary_payload),
        (None, "", boundary_payload),
        (3, None, None),
    ]
    rows += [
        (4, "http://c/", ""),
        (-6, "http://d/", large_payload),
        (7, "http://e/", "twice"),
        (7, "http://e/", "twice"),
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        {name: lit(0) for name in ("payload", "capture", "content")}
    )
    write_archives(pages, str(tmp_path / "crawl"), NOON)
    records = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        records.select("page_id", "url", "record_type", "refers_to", "payload")
    ) == [
        (None, "about:blank", "revisit", 2, None),
        (-6, "http://d/", "response", None, large_payload.encode()),
        (2, "http://b/%0D%0APage-ID:%209", "response", None, boundary_payload.encode()),
        (3, "about:blank", "response", None, b""),
        (4, "http://c/", "revisit", 3, None),
        (5, "http://a/", "revisit", 2, None),
        *[(7, "http://e/", "response", None, b"twice")] * 2,
    ]
    expected = sorted(
        (len(data), digest(data))
        for data in ((html or "").encode() for *_, html in rows)
    )
    assert (
        collect_sorted_rows(
            index_archives(spark, str(tmp_path)).select(
                "payload_bytes", "payload_digest"
            )
        )
        == expected
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a/", html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
    )
    write_archives(pages, str(tmp_path / "crawl"), NOON, min_revisit_bytes=3)
    actual = read_archives(spark, str(tmp_path)).select("page_id", "refers_to")
    assert collect_sorted_rows(actual) == [(0, None), (1, None), (2, None), (3, 2)]


def test_index_sorts_all_captures_and_splits_hot_url(
    spark, tmp_path, random, monkeypatch
):
    monkeypatch.setattr(capture_index, "BLOCK_LINES", 7)
    urls = [
        random.choice(["https://www.hot.example/", f"http://s{n % 40}.example/é"])
        for n in range(900)
    ]
    rows = [
        (n, url, f"<p>{n % 300}</p>", NOON + timedelta(hours=random.randrange(99)))
        for n, url in enumerate(urls)
    ]
    write_archives(
        make_df(spark, f"{PAGES_SCHEMA}, at timestamp_ntz", rows),
        str(tmp_path / "crawl"),
        col("at"),
        0,
        70,
    )
    index = index_archives(spark, str(tmp_path), lines_per_part=90)
    entries = index.collect()
    expected = sorted(
        (url_key(url), f"{captured_at:%Y%m%d%H%M%S}") for _, url, _, captured_at in rows
    )
    assert [(entry.url_key, entry.timestamp) for entry in entries] == expected
    assert [entry[:2] for entry in entries] == sorted({entry[:2] for entry in entries})
    assert max(entry.position for entry in entries) < 180
    history = capture_history(index, "http://HOT.example").collect()
    assert [entry.timestamp for entry in history] == [
        timestamp for key, timestamp in expected if key == "example,hot)/"
    ]
    for entry in entries[::50]:
        gzip_member = Path(entry.file.removeprefix("file:")).read_bytes()[
            entry.offset :
        ][: entry.length]
        assert f"\r\nPage-ID: {entry.page_id}\r\n".encode() in gzip.decompress(
            gzip_member
        )


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "crawl"), NOON)
    assert index_archives(spark, str(tmp_path)).isEmpty()


def test_parses_uncompressed_archives_and_rejects_corrupt_ones():
    record = build_record(
        {"page_id": 1, "url": "http://a/", "date": "2020-05-01T12:00:00Z"},
        None,
        b"body",
    )
    actual = [
        (capture["offset"], capture["status"], payload)
        for capture, payload in parse_archive("plain", record * 2)
    ]
    assert actual == [(0, 200, b"body"), (len(record), 200, b"body")]
    # These inputs are intentionally corrupt.
    for content in (record[:-9], gzip.compress(record)[:-9], b"no archive"):
        with pytest.raises(CorruptArchiveError, match="cut.warc"):
            list(parse_archive("cut.warc", content))


def test_archived_pages_match_reference_on_fixture_data(spark):
    first_id_by_payload, expected = {}, []
    for page in sorted(read_fixture_rows("pages"), key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        record_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
        expected.append(
            (page["page_id"], len(payload), digest(payload), *record_fields)
        )
    assert [
        row[:5]
        for row in collect_sorted_rows(archived_pages(spark, data_folder("sf0.01")))
    ] == expected
