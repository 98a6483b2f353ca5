"""Ingest seller price files and publish the current offer for each seller and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType

from wishlake.datasets import create_lake_from_folder
from wishlake.functions.delimited import parse_field
from wishlake.functions.records import sheet_text, get_field_value
from wishlake.lake import BRONZE, QUARANTINE, SILVER, STAGING, Lake, Table
from wishlake.operators.columns import with_column_once
from wishlake.operators.merge import latest_per_key
from wishlake.scratch import Workspace
from wishlake.sources.bronze import (
    EMITTED_AT,
    filter_new_rows,
    add_ingestion_columns,
    unread_rows,
)
from wishlake.sources.inbox import INBOX, parse_file_records, read_folder_as_inbox

SELLER_OFFERS = "seller_offers"
CURRENT_OFFERS = "current_offers"

OFFER_SCHEMA = (
    StructType()
    .add("product_id", LongType())
    .add("title", StringType())
    .add("price", DecimalType(10, 2))
    .add("stock", IntegerType())
)


def parse_offers(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Return the ``parse_file_records`` rows with ``record`` replaced by typed offer columns.

    Product id and price are required, and the price may use a decimal comma; title and stock are optional. ``raw`` is
    retained only for rejected rows.
    """
    records = parse_file_records(files, delimiter)
    values = array(*(get_field_value("record", name) for name in OFFER_SCHEMA.names))
    field_map = map_from_arrays(lit(OFFER_SCHEMA.names), transform(values, sheet_text))
    text_df = with_column_once(records, "text", field_map)
    text_cols = {name: col("text")[name] for name in OFFER_SCHEMA.names}
    text_cols["price"] = translate(text_cols["price"], ",", ".")
    offers = text_df.withColumns(
        {
            field.name: parse_field(text_cols[field.name], field.dataType)
            for field in OFFER_SCHEMA
        }
    )
    rejection_reason = (
        when(isnull("product_id"), "no usable product_id")
        .when(isnull("price"), "no usable price")
        .when(isnull("stock") & isnotnull("text.stock"), "no usable stock")
    )
    validated_df = offers.withColumn(
        "reason", coalesce("reason", rejection_reason)
    ).drop("record", "text")
    return validated_df.withColumn("raw", when(isnotnull("reason"), col("raw")))


def land_offers(lake: Lake, files: DataFrame, delimiter: str | None = None) -> None:
    """Append valid records from new files to bronze, and quarantine the rejected records.

    Bronze is written last, so any file present there is fully loaded and an interrupted run can be retried.
    """
    bronze = lake.table(BRONZE, SELLER_OFFERS)
    quarantine = lake.table(QUARANTINE, SELLER_OFFERS)
    with Workspace(lake.spark, "offers") as workspace:
        new_files = filter_new_rows(
            bronze,
            files.select("file_id", "file_format", "seller", "uploaded_at", "content"),
            "file_id",
        )
        parsed_df = workspace.stash(parse_offers(new_files, delimiter), "offers")
        valid_df = parsed_df.where(isnull("reason")).drop(
            "file_format", "raw", "reason"
        )
        bronze_df = add_ingestion_columns(
            valid_df, col("file_id"), col("uploaded_at"), identity=["record_no"]
        ).drop("uploaded_at")
        rejected_df = parsed_df.where(isnotnull("reason")).select(
            "file_id", "record_no", "seller", "reason", "raw"
        )
        quarantine.append(filter_new_rows(quarantine, rejected_df, "file_id"))
        bronze.append(bronze_df)


def current_offers(offers: DataFrame) -> DataFrame:
    """Return the latest offer (by upload time, file id and record number) and offer count per seller and product."""
    order_cols = [EMITTED_AT, "file_id", "record_no"]
    latest_df = latest_per_key(
        offers.select("seller", *OFFER_SCHEMA.names, *order_cols),
        ["seller", "product_id"],
        order_cols,
        count("*").alias("offer_count"),
    )
    return latest_df.drop(EMITTED_AT, "record_no")


def publish_current_offers(
    lake: Lake, folder: str | None = None, delimiter: str | None = None
) -> Table:
    """Ingest new price files from ``folder`` (the lake's inbox by default) and publish the current offers."""
    if folder:
        land_offers(lake, read_folder_as_inbox(lake.spark, folder), delimiter)
    else:
        with unread_rows(
            lake.table(STAGING, INBOX), lake.table(BRONZE, SELLER_OFFERS)
        ) as files:
            land_offers(lake, files.where("folder = 'prices'"), delimiter)
    silver = lake.table(SILVER, CURRENT_OFFERS)
    silver.overwrite(current_offers(lake.table(BRONZE, SELLER_OFFERS).read()))
    return silver


def inbox_to_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox's price files, regardless of format, and return every seller's current offers."""
    return publish_current_offers(
        create_lake_from_folder(spark, data_dir, "inbox_files")
    ).read()
