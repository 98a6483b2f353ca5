"""Parse fetched wishlist pages into staging documents, one per entry."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    struct,
    to_json,
    when,
)

from wishlake.datasets import create_lake_from_folder
from wishlake.functions.documents import make_document_id
from wishlake.functions.text import parse_reais, visible_text
from wishlake.functions.times import (
    STAGING_ZONE,
    convert_zone,
    to_epoch_seconds,
    timestamp_ntz_lit,
    format_timestamp_seconds,
)
from wishlake.lake import QUARANTINE, STAGING, Lake, Table
from wishlake.operators.parallelism import ensure_parallelism
from wishlake.sources.bronze import filter_new_rows, unread_rows
from wishlake.sources.documents import EXPORTS

PAGES = "pages"
DOCUMENTS = "documents"


@dataclass(frozen=True)
class Field:
    """An entry field: capture group 1 of the first ``pattern`` match, as text or converted by ``parse``."""

    pattern: str
    parse: Callable[[Column], Column] | None = None

    def read(self, entry: Column | str) -> Column:
        text = visible_text(get(regexp_extract_all(entry, lit(self.pattern), 1), 0))
        return self.parse(text) if self.parse else text


@dataclass(frozen=True)
class PageLayout:
    """Page extraction rules: the ``entry`` regex matches each entry, and ``fields`` are extracted from each match."""

    entry: str
    fields: Mapping[str, Field]


def _span_pattern(css_class: str) -> str:
    return f'<span class="{css_class}">([^<]*)</span>'


WISHLIST_LAYOUT = PageLayout(
    entry=r'(?s)<li data-product="[0-9]{1,18}">.*?</li>',
    fields={
        "product_id": Field(
            r'^<li data-product="([0-9]+)">', lambda digits: digits.cast("bigint")
        ),
        "title": Field(_span_pattern("title")),
        "price": Field(_span_pattern("price"), parse_reais),
        "added_date": Field(_span_pattern("added")),
        "availability": Field(_span_pattern("availability")),
        "review_stars": Field(_span_pattern("stars")),
        "sellers_price": Field(_span_pattern("sellers"), parse_reais),
        "delivery_price": Field(_span_pattern("delivery"), parse_reais),
    },
)

_STAGED_ENTRY_SCHEMA = (
    "page_id bigint, entry_no int, wishlist_id bigint, product_id bigint, title string, price double,"
    " createdAt string, added_date string, availability string, review_stars string, sellers_price double,"
    " delivery_price double"
)


def extract_entries(
    pages: DataFrame, layout: PageLayout = WISHLIST_LAYOUT
) -> DataFrame:
    """Return one row per entry of each successfully fetched page, numbered from 1 within the page."""
    matches = regexp_extract_all("html", lit(layout.entry), 0)
    entries = pages.where(col("http_status") == 200).select(
        "page_id",
        "wishlist_id",
        "fetched_at",
        posexplode(matches).alias("position", "entry"),
    )
    fields = [field.read("entry").alias(name) for name, field in layout.fields.items()]
    return entries.select(
        "page_id",
        (col("position") + 1).alias("entry_no"),
        "wishlist_id",
        "fetched_at",
        *fields,
    )


def failure_reason(layout: PageLayout = WISHLIST_LAYOUT) -> Column:
    """Return the reason a page yields no entries, or null if it yields any."""
    return (
        when(isnull("http_status"), "no response")
        .when(col("http_status") != 200, format_string("status %d", "http_status"))
        .when(isnull("html"), "no body")
        .when(~col("html").rlike(layout.entry), "no entries")
    )


def get_failed_pages(
    pages: DataFrame, layout: PageLayout = WISHLIST_LAYOUT
) -> DataFrame:
    return pages.withColumn("reason", failure_reason(layout)).where(isnotnull("reason"))


def to_documents(entries: DataFrame, time_zone: str = STAGING_ZONE) -> DataFrame:
    """Convert entries to the staging format: a JSON ``body`` with an ``_id`` and a local-time ``createdAt``."""
    body_columns = [name for name in entries.columns if name != "fetched_at"]
    body = struct(
        struct(col("_id").alias("$oid")).alias("_id"),
        format_timestamp_seconds(convert_zone("fetched_at", "UTC", time_zone)).alias(
            "createdAt"
        ),
        *body_columns,
    )
    with_ids = entries.withColumn(
        "_id", make_document_id(to_epoch_seconds("fetched_at"), "page_id", "entry_no")
    )
    return with_ids.select(
        "_id",
        "page_id",
        col("fetched_at").alias("stored_at"),
        to_json(body).alias("body"),
    )


def stage_pages(lake: Lake, layout: PageLayout = WISHLIST_LAYOUT) -> Table:
    """Stage the entries of unprocessed pages and quarantine failed fetches."""
    documents = lake.table(STAGING, DOCUMENTS)
    quarantine = lake.table(QUARANTINE, PAGES)
    with unread_rows(lake.table(STAGING, PAGES), documents) as new_pages:
        pages = ensure_parallelism(new_pages, min_rows_per_task=1_000)
        quarantine.append(
            get_failed_pages(filter_new_rows(quarantine, pages, "page_id"), layout)
        )
        documents.append(
            to_documents(
                extract_entries(filter_new_rows(documents, pages, "page_id"), layout)
            )
        )
    return documents


def export_staged(lake: Lake, batch_id: int, exported_at: datetime) -> bool:
    """Export previously unexported documents for ingestion. Return False if the batch ID already exists."""
    exports = lake.table(STAGING, EXPORTS)
    if exports.has_batch(batch_id):
        return False
    max_line_id = (
        exports.read().agg(F.max("line_id")).first()[0] if exports.exists() else None
    )
    with unread_rows(lake.table(STAGING, DOCUMENTS), exports) as documents:
        lines = filter_new_rows(exports, documents, "page_id").select(
            (monotonically_increasing_id() + (max_line_id or 0) + 1).alias("line_id"),
            lit(batch_id).cast("bigint").alias("batch_id"),
            timestamp_ntz_lit(exported_at).alias("exported_at"),
            "stored_at",
            "body",
            "page_id",
        )
        return bool(exports.append(lines, batch_id))


def crawl_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the entries of the crawled pages and return the stored JSON documents parsed into columns."""
    documents = stage_pages(
        create_lake_from_folder(spark, data_dir, "crawled_pages")
    ).read()
    entries = documents.select(inline(array(from_json("body", _STAGED_ENTRY_SCHEMA))))
    return entries.withColumnsRenamed({"createdAt": "createdat"})


def _text_sql(css_class: str) -> str:
    text = f"""regexp_extract_all(entry, '<span class="{css_class}">([^<]*)</span>', 1)[1]"""
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("nbsp", " "),
        ("amp", "&"),
    ):
        text = f"replace({text}, '&{entity};', '{character}')"
    return rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def _amount_sql(css_class: str) -> str:
    amount = f"regexp_extract({_text_sql(css_class)}, '[0-9][0-9.]*,[0-9]{{2}}')"
    return f"try_cast(replace(replace({amount}, '.', ''), ',', '.') AS DOUBLE)"


CRAWL_TO_STAGING_SQL = f"""
    SELECT page_id, entry_no::INTEGER AS entry_no, wishlist_id, regexp_extract(entry, '[0-9]+')::BIGINT AS product_id,
           {_text_sql("title")} AS title, {_amount_sql("price")} AS price,
           strftime(timezone('America/Sao_Paulo', timezone('UTC', fetched_at)), '%Y-%m-%d %H:%M:%S') AS createdat,
           {_text_sql("added")} AS added_date, {_text_sql("availability")} AS availability,
           {_text_sql("stars")} AS review_stars, {_amount_sql("sellers")} AS sellers_price,
           {_amount_sql("delivery")} AS delivery_price
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
          FROM (SELECT page_id, wishlist_id, fetched_at,
                       regexp_extract_all(html, '(?s)<li data-product="([0-9]{{1,18}})">(.*?)</li>') AS entries
                FROM crawled_pages WHERE http_status = 200))
"""
