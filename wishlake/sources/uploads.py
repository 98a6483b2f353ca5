"""Load sellers' uploaded CSV price sheets into bronze, validating them against a declared schema.

Invalid lines are quarantined and can be replayed once the parsing rules have been corrected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from wishlake.datasets import create_lake_from_folder
from wishlake.functions.delimited import (
    is_blank,
    parse_field,
    split_fields,
    split_lines,
    unquote,
)
from wishlake.lake import BRONZE, QUARANTINE, STAGING, Lake
from wishlake.operators.columns import empty_frame, union_by_name, with_column_once
from wishlake.scratch import Workspace
from wishlake.sources.bronze import (
    filter_new_rows,
    record_seen_keys,
    add_ingestion_columns,
    unread_rows,
)

UPLOADS = "uploads"
PRICE_SHEETS = "price_sheets"

PRICE_SHEET_SCHEMA = (
    StructType()
    .add("product_id", LongType())
    .add("title", StringType())
    .add("price", DecimalType(10, 2))
    .add("stock", IntegerType())
    .add("valid_from", DateType())
)

_LINE_KEY = ["upload_id", "line_no"]


@dataclass(frozen=True)
class ParsingRules:
    """Exceptions to strict parsing, which requires one field in the standard format per column.

    Attributes:
        spellings: (pattern, replacement) pairs per column. A field that fully matches a pattern is
            rewritten before parsing.
        short_widths: accepted field counts for lines that omit trailing columns; those columns are null.
    """

    spellings: Mapping[str, Sequence[tuple[str, str]]] = field(default_factory=dict)
    short_widths: Sequence[int] = ()


STRICT_RULES = ParsingRules()

# Accept Brazilian price and date formats, and sheets that omit the columns after the price.
LOCAL_RULES = ParsingRules(
    spellings={
        "price": [(r"R\$ (\d{1,3})(?:\.(\d{3}))?,(\d{2})", "$1$2.$3")],
        "valid_from": [(r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")],
    },
    short_widths=[3],
)


def split_upload_lines(uploads: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per ``line``, skipping the header (``line_no`` 1) and blank lines.

    Upload sizes are heavily skewed, so lines are rebalanced before the more expensive parsing step.
    """
    lines = uploads.select(
        "*", posexplode(split_lines("csv_text")).alias("line_no", "line")
    ).drop("csv_text")
    numbered = lines.withColumn("line_no", col("line_no") + 1)
    return numbered.where((col("line_no") > 1) & ~is_blank("line")).hint("rebalance")


def parse_csv_lines(
    lines: DataFrame, schema: StructType, rules: ParsingRules = STRICT_RULES
) -> DataFrame:
    """Replace ``line`` with the columns of ``schema`` and ``corrupt_line``.

    A line is valid if it has one field per column and each field is empty or parses as its column's type. Invalid
    lines retain only their raw text.
    """
    text_exprs = {}
    for index, name in enumerate(schema.names):
        text_exprs[f"_text_{index}"] = unquote(get("_fields", index))
        for pattern, replacement in rules.spellings.get(name, ()):
            text_exprs[f"_text_{index}"] = regexp_replace(
                text_exprs[f"_text_{index}"], rf"^(?:{pattern})\z", replacement
            )
    columns = dict(zip(text_exprs, schema, strict=True))
    with_fields = lines.withColumn("_fields", split_fields("line")).withColumns(
        text_exprs
    )
    typed_exprs = {
        column.name: parse_field(col(text), column.dataType)
        for text, column in columns.items()
    }
    parsed = with_fields.withColumns(typed_exprs)
    type_checks = (
        isnull(text) | isnotnull(column.name) for text, column in columns.items()
    )
    is_valid = reduce(
        and_, type_checks, array_size("_fields").isin(len(schema), *rules.short_widths)
    )
    records = with_column_once(parsed, "record", when(is_valid, struct(*schema.names)))
    return flatten_record(records.select(*lines.columns, "record"))


def flatten_record(lines: DataFrame) -> DataFrame:
    """Flatten the ``record`` struct, keeping ``line`` as ``corrupt_line`` where the struct is null."""
    corrupt_line = when(isnull("record"), col("line")).alias("corrupt_line")
    return lines.select("*", "record.*", corrupt_line).drop("line", "record")


def land_uploads(
    lake: Lake,
    name: str = PRICE_SHEETS,
    schema: StructType = PRICE_SHEET_SCHEMA,
    rules: ParsingRules = STRICT_RULES,
) -> None:
    """Load new uploads into bronze and quarantine their corrupt lines.

    Both writes are idempotent per upload, so a run that fails between them is safe to retry.
    """
    bronze = lake.table(BRONZE, name)
    quarantine = lake.table(QUARANTINE, name)
    with unread_rows(lake.table(STAGING, UPLOADS), bronze) as uploads, Workspace(
        lake.spark, "uploads"
    ) as workspace:
        parsed = workspace.stash(
            parse_csv_lines(split_upload_lines(uploads), schema, rules), "lines"
        )
        corrupt = parsed.where(isnotnull("corrupt_line")).drop(*schema.names)
        bronze.append(filter_new_rows(bronze, _to_bronze_rows(parsed), "upload_id"))
        quarantine.append(filter_new_rows(quarantine, corrupt, "upload_id"))


def replay_quarantine(
    lake: Lake,
    name: str = PRICE_SHEETS,
    schema: StructType = PRICE_SHEET_SCHEMA,
    rules: ParsingRules = LOCAL_RULES,
) -> int:
    """Move quarantined lines that are valid under the corrected schema and rules to bronze, and return their count.

    They are appended as one batch marked ``replayed``, without rereading the uploads. Bronze is written first and skips
    existing lines, so an interrupted or repeated replay causes no data loss or duplicates.
    """
    bronze = lake.table(BRONZE, name)
    quarantine = lake.table(QUARANTINE, name)
    lines = quarantine.read().withColumnRenamed("corrupt_line", "line")
    with Workspace(lake.spark, "replay") as workspace:
        recovered = workspace.stash(
            _to_bronze_rows(parse_csv_lines(lines, schema, rules)), "lines"
        )
        count, min_id, max_id = recovered.agg(
            F.count("*"), F.min("upload_id"), F.max("upload_id")
        ).first()
        if count:
            existing_keys = (
                bronze.read()
                .where(col("upload_id").between(min_id, max_id))
                .select(*_LINE_KEY)
            )
            bronze.append(
                recovered.join(existing_keys, _LINE_KEY, "left_anti").withColumn(
                    "replayed", lit(True)
                )
            )
            record_seen_keys(quarantine, "upload_id")
            quarantine.keep_rows(
                lambda df: df.join(recovered, _LINE_KEY, "left_anti").select(
                    *df.columns
                )
            )
    return count


def _to_bronze_rows(parsed: DataFrame) -> DataFrame:
    valid = parsed.where(isnull("corrupt_line")).drop("corrupt_line")
    return add_ingestion_columns(
        valid, col("upload_id"), col("uploaded_at"), identity=["line_no"]
    ).drop("uploaded_at")


def get_line_outcomes(lake: Lake, name: str = PRICE_SHEETS) -> DataFrame:
    """Return every line in bronze and quarantine with its ``outcome``: landed, replayed or quarantined."""
    dfs = (lake.table(zone, name).read() for zone in (BRONZE, QUARANTINE))
    lines = union_by_name([*dfs, empty_frame(lake.spark, "replayed boolean")])
    outcome = (
        when(isnotnull("corrupt_line"), "quarantined")
        .when(col("replayed"), "replayed")
        .otherwise("landed")
    )
    return lines.withColumn("outcome", outcome).drop("replayed")


def uploads_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded price sheets and return the union of their bronze and quarantined lines."""
    lake = create_lake_from_folder(spark, data_dir, "uploaded_files")
    land_uploads(lake)
    return get_line_outcomes(lake).select(
        "upload_id", *PRICE_SHEET_SCHEMA.names, "corrupt_line"
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price sheets with strict rules, replay the quarantine twice with local rules, and return every line."""
    lake = create_lake_from_folder(spark, data_dir, "uploaded_files")
    land_uploads(lake)
    for _ in range(2):
        replay_quarantine(lake)
    return get_line_outcomes(lake).select(
        "upload_id", "outcome", *PRICE_SHEET_SCHEMA.names, "corrupt_line"
    )


UPLOADS_TO_BRONZE_SQL = r"""
    WITH lines AS (
        SELECT upload_id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line,
               '^(\d{0,18}|"\d{0,18}"),([^",]*|"(?:[^"]|"")*"),'
               || '((?:\d{1,8}(?:\.\d\d?)?)?|"(?:\d{1,8}(?:\.\d\d?)?)?"),(\d{0,9}|"\d{0,9}"),'
               || '((?:\d{4}-\d\d-\d\d)?|"(?:\d{4}-\d\d-\d\d)?")$' AS shape
        FROM uploaded_files),
    fields AS (
        SELECT *, regexp_extract(line, shape, 2) AS raw_title, trim(regexp_extract(line, shape, 5), '"') AS raw_date,
               regexp_matches(line, shape)
                   AND (raw_date = '' OR try_cast(raw_date AS DATE) >= DATE '0001-01-01') IS TRUE AS good
        FROM lines WHERE NOT regexp_full_match(line, '[ \t]*'))
    SELECT upload_id, try_cast(trim(regexp_extract(line, shape, 1), '"') AS BIGINT) AS product_id,
           nullif(if(raw_title LIKE '"%', replace(raw_title[2:-2], '""', '"'), raw_title), '') AS title,
           try_cast(trim(regexp_extract(line, shape, 3), '"') AS DECIMAL(10, 2)) AS price,
           try_cast(trim(regexp_extract(line, shape, 4), '"') AS INTEGER) AS stock,
           try_cast(raw_date AS DATE) AS valid_from, NULL::VARCHAR AS corrupt_line
    FROM fields WHERE good
    UNION ALL
    SELECT upload_id, NULL, NULL, NULL, NULL, NULL, line FROM fields WHERE NOT good
"""

QUARANTINE_REPLAY_SQL = rf"""
    WITH loaded AS ({UPLOADS_TO_BRONZE_SQL}),
    split AS (
        SELECT upload_id, corrupt_line,
               regexp_extract_all(corrupt_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted,
               list_transform(quoted, lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields,
               regexp_replace(fields[3], '^R\$ (\d{{1,3}})(?:\.(\d{{3}}))?,(\d\d)$', '\1\2.\3') AS price_text,
               regexp_replace(fields[5], '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\2-\1') AS date_text,
               array_to_string(quoted, ',') = corrupt_line AND len(fields) IN (3, 5)
                   AND regexp_full_match(coalesce(fields[1], '0'), '\d{{1,18}}')
                   AND regexp_full_match(coalesce(price_text, '0'), '\d{{1,8}}(\.\d\d?)?')
                   AND regexp_full_match(coalesce(fields[4], '0'), '\d{{1,9}}')
                   AND (date_text IS NULL OR regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d')
                        AND try_cast(date_text AS DATE) >= DATE '0001-01-01') IS TRUE AS good
        FROM loaded WHERE corrupt_line IS NOT NULL)
    SELECT upload_id, 'landed' AS outcome, * EXCLUDE (upload_id) FROM loaded WHERE corrupt_line IS NULL
    UNION ALL
    SELECT upload_id, 'replayed', try_cast(fields[1] AS BIGINT), fields[2], try_cast(price_text AS DECIMAL(10, 2)),
           try_cast(fields[4] AS INTEGER), try_cast(date_text AS DATE), NULL
    FROM split WHERE good
    UNION ALL
    SELECT upload_id, 'quarantined', NULL, NULL, NULL, NULL, NULL, corrupt_line FROM split WHERE NOT good
"""
