"""Load the staging store's daily JSON exports into bronze and flatten their nested fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, struct, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from wishlake import duckdb_sql
from wishlake.datasets import create_lake_from_folder
from wishlake.functions.documents import (
    as_array,
    as_object,
    document_id,
    unwrap_object,
    get_member,
    parse_wrapped_json,
    as_type,
)
from wishlake.lake import BRONZE, QUARANTINE, SILVER, STAGING, Lake, Table
from wishlake.operators.columns import with_column_once
from wishlake.operators.parallelism import ensure_parallelism
from wishlake.scratch import Workspace
from wishlake.sources.bronze import (
    BATCH_ID,
    DELIVERY_ID,
    EMITTED_AT,
    add_ingestion_columns,
    unread_rows,
)

EXPORTS = "exports"

# Schema of a crawled listing. Field names match the source documents.
LISTING_SCHEMA = (
    StructType()
    .add("wishlist_id", LongType())
    .add("product_id", LongType())
    .add("title", StringType())
    .add("category", StringType())
    .add("price", DoubleType())
    .add("createdAt", StringType())
    .add("added_date", StringType())
    .add("availability", StringType())
    .add("review_stars", StringType())
    .add("review_count", LongType())
    .add("sellers_price", DoubleType())
    .add("delivery_price", DoubleType())
)


def read_exports(lake: Lake) -> DataFrame:
    return ensure_parallelism(
        lake.table(STAGING, EXPORTS).read(), min_rows_per_task=1_000
    )


def parse_lines(lines: DataFrame, members: Sequence[str] = ()) -> DataFrame:
    """Add ``document``, a struct of ``members`` (null unless ``body`` is a single JSON object), and its ``_id``."""
    return _with_document(lines, ["_id", *members]).withColumn(
        "_id", document_id(col("document"))
    )


def parse_all_members(lines: DataFrame) -> DataFrame:
    """Add ``document``, a map of all top-level members (null unless ``body`` is a single JSON object)."""
    return _with_document(lines, None)


def _with_document(lines: DataFrame, members: Sequence[str] | None) -> DataFrame:
    parsed = with_column_once(lines, "document", parse_wrapped_json("body", members))
    return parsed.withColumn("document", unwrap_object("document"))


def classify_lines(lines: DataFrame, schema: StructType = LISTING_SCHEMA) -> DataFrame:
    """Parse each line once into either a bronze ``row`` or a ``rejected`` struct with the raw line and the reason.

    A line is valid if it has a document id. Bronze column names are lowercased.
    """
    parsed = with_column_once(parse_lines(lines, schema.names), "_id", col("_id"))
    with_metadata = add_ingestion_columns(
        parsed, col("batch_id"), col("exported_at"), identity=["line_id"]
    )
    values = (
        as_type(get_member("document", field.name), field.dataType).alias(
            field.name.lower()
        )
        for field in schema
    )
    reason = (
        when(isnull("body"), "no body")
        .when(isnull("document"), "not a JSON object")
        .otherwise("no document id")
    )
    return with_metadata.select(
        when(
            isnotnull("_id"),
            struct("line_id", DELIVERY_ID, BATCH_ID, EMITTED_AT, "_id", *values),
        ).alias("row"),
        when(isnull("_id"), struct(*lines.columns, reason.alias("reason"))).alias(
            "rejected"
        ),
    )


def read_documents(lines: DataFrame, schema: StructType = LISTING_SCHEMA) -> DataFrame:
    """Return one bronze row for each line that has a document id."""
    return _select_outcome(classify_lines(lines, schema), "row")


def get_rejected_lines(
    lines: DataFrame, schema: StructType = LISTING_SCHEMA
) -> DataFrame:
    """Return the raw lines that ``read_documents`` drops, with the rejection reason."""
    return _select_outcome(classify_lines(lines, schema), "rejected")


def _select_outcome(classified: DataFrame, name: str) -> DataFrame:
    return classified.where(isnotnull(name)).select(f"{name}.*")


def land_exports(
    lake: Lake, name: str = "listings", schema: StructType = LISTING_SCHEMA
) -> list[str]:
    """Append each new export to a bronze table as its own batch and return the batch ids.

    Bronze is written last, and both bronze and quarantine track their batches, so an interrupted run is safe to retry.
    """
    bronze = lake.table(BRONZE, name)
    with unread_rows(lake.table(STAGING, EXPORTS), bronze) as unread, Workspace(
        lake.spark, "exports"
    ) as workspace:
        lines = ensure_parallelism(
            bronze.not_landed(unread, col("batch_id")), min_rows_per_task=1_000
        )
        classified = workspace.stash(classify_lines(lines, schema), "lines")
        lake.table(QUARANTINE, name).append(
            _select_outcome(classified, "rejected"), col("batch_id")
        )
        return bronze.append(_select_outcome(classified, "row"), col(BATCH_ID))


def explode_document_offers(lines: DataFrame) -> DataFrame:
    """Return one row per object in each document's ``offers`` array, numbered by its 1-based position."""
    documents = parse_lines(lines, ["offers"]).where(isnotnull("_id"))
    exploded = documents.select(
        "line_id", "_id", posexplode(as_array(get_member("document", "offers")))
    )
    offers = with_column_once(
        exploded, "offer", as_object("col", ["seller", "price", "used", "delivery"])
    )
    with_delivery = with_column_once(
        offers,
        "delivery",
        as_object(get_member("offer", "delivery"), ["price", "days"]),
    )
    return with_delivery.where(isnotnull("offer")).select(
        "line_id",
        (col("pos") + 1).alias("offer_no"),
        "_id",
        as_type(get_member("offer", "seller"), StringType()).alias("seller"),
        as_type(get_member("offer", "price"), DoubleType()).alias("price"),
        as_type(get_member("offer", "used"), BooleanType()).alias("is_used"),
        as_type(get_member("delivery", "price"), DoubleType()).alias("delivery_price"),
        as_type(get_member("delivery", "days"), IntegerType()).alias("delivery_days"),
    )


def publish_offers(lake: Lake) -> Table:
    offers = lake.table(SILVER, "offers")
    offers.overwrite(explode_document_offers(read_exports(lake)))
    return offers


def staging_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged exports, quarantining invalid lines, and return the bronze table."""
    lake = create_lake_from_folder(spark, data_dir, "staged_documents")
    land_exports(lake)
    return lake.table(BRONZE, "listings").read()


def flatten_document_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sellers' offers nested in the staged documents as a flat child table, and return it."""
    return publish_offers(
        create_lake_from_folder(spark, data_dir, "staged_documents")
    ).read()


def _member_sql(name: str, sql_type: str) -> str:
    return f"{duckdb_sql.json_member_sql('document', f'/{name}', sql_type)} AS {name.lower()}"


STAGING_TO_BRONZE_SQL = f"""
    SELECT line_id, batch_id || '-' || line_id AS _airbyte_ab_id, batch_id AS _airbyte_batch_id,
           exported_at AS _airbyte_emitted_at, _id,
           {_member_sql("wishlist_id", "BIGINT")}, {_member_sql("product_id", "BIGINT")},
           {_member_sql("title", "VARCHAR")}, {_member_sql("category", "VARCHAR")}, {_member_sql("price", "DOUBLE")},
           {_member_sql("createdAt", "VARCHAR")}, {_member_sql("added_date", "VARCHAR")},
           {_member_sql("availability", "VARCHAR")}, {_member_sql("review_stars", "VARCHAR")},
           {_member_sql("review_count", "BIGINT")}, {_member_sql("sellers_price", "DOUBLE")},
           {_member_sql("delivery_price", "DOUBLE")}
    FROM {duckdb_sql.STAGED_LINES}
    WHERE _id IS NOT NULL
"""

FLATTEN_DOCUMENT_OFFERS_SQL = f"""
    SELECT line_id, offer_no::INTEGER AS offer_no, _id,
           {duckdb_sql.json_member_sql("offer", "/seller", "VARCHAR")} AS seller,
           {duckdb_sql.json_member_sql("offer", "/price", "DOUBLE")} AS price,
           {duckdb_sql.json_member_sql("offer", "/used", "BOOLEAN")} AS is_used,
           {duckdb_sql.json_member_sql("offer", "/delivery/price", "DOUBLE")} AS delivery_price,
           {duckdb_sql.json_member_sql("offer", "/delivery/days", "INTEGER")} AS delivery_days
    FROM (SELECT line_id, _id, unnest(offers) AS offer, generate_subscripts(offers, 1) AS offer_no
          FROM (SELECT *, json_extract(document, '$.offers[*]') AS offers FROM {duckdb_sql.STAGED_LINES})
          WHERE _id IS NOT NULL)
    WHERE json_type(offer) = 'OBJECT'
"""
