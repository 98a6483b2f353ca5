"""Shared SQL fragments for the jobs' DuckDB reference queries.

A constant named ``<JOB>_SQL`` defines a job's expected output in plain, single-node SQL over the tables in a data
folder. It shares no code with the job, and the tests compare the two results.
"""

from __future__ import annotations

_MONTHS = (
    "['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho',"
    " 'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro']"
)
_NON_NEWLINE_PATTERN = r"[^\n\r\x{85}\x{2028}\x{2029}]"


def usable_amount_sql(amount: str) -> str:
    return f"(CASE WHEN isfinite({amount}) AND {amount} > 0 THEN {amount} END)"


def crawl_time(text: str, compat: bool = False) -> str:
    hour_pattern = " (0[1-9]|1[0-2])" if compat else r"[ T]([01]\d|2[0-3])"
    timestamp_sql = f"try_cast({text}[1:19] AS TIMESTAMP)"
    if compat:
        timestamp_sql += (
            f" - to_hours(CASE WHEN {text}[12:13] = '12' THEN 12 ELSE 0 END)"
        )
    pattern = rf"^\d{{4}}-\d\d-\d\d{hour_pattern}:[0-5]\d:[0-5]\d"
    return f"(CASE WHEN regexp_matches({text}, '{pattern}') AND {text}[1:4] <> '0000' THEN {timestamp_sql} END)"


def long_date_sql(text: str, compat: bool = False) -> str:
    if compat:
        return _extract_date_sql(
            text,
            rf"(\d{{2}}) de ({_NON_NEWLINE_PATTERN}*?) de ({_NON_NEWLINE_PATTERN}*)",
            r"\d\d",
        )
    return _extract_date_sql(
        f"lower({text})", r"(?:^|\D)(\d{1,2}) de ([^\s\v]+) de (\d{4})", r"\d\d?"
    )


def promised_date(text: str, compat: bool = False) -> str:
    if compat:
        date_parts = rf"string_split(regexp_extract({text}, ' em ({_NON_NEWLINE_PATTERN}*)\.', 1), '/')"
        return _date_from_parts_sql(
            f"{date_parts}[1]", f"lower({date_parts}[2])", f"{date_parts}[3]", r"\d\d"
        )
    return _extract_date_sql(
        f"lower({text})", r" em (\d{1,2})/([^/]+)/(\d{4})", r"\d\d?"
    )


def rating(text: str, compat: bool = False) -> str:
    """Return SQL that parses a rating, yielding null if it is missing or invalid."""
    if compat:
        return f"try_cast(regexp_extract({text}, '^{_NON_NEWLINE_PATTERN}{{3}}') AS DOUBLE)"
    return rf"try_cast(replace(regexp_extract({text}, '^\d+([.,]\d+)?'), ',', '.') AS DOUBLE)"


def json_member_sql(document: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts the member at ``path`` if its JSON type is compatible with ``sql_type``."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }[sql_type]
    value = f"try_cast(json_extract_string({document}, '{path}') AS {sql_type})"
    return f"(CASE WHEN json_type({document}, '{path}') IN ({json_types}) THEN {value} END)"


def catalogue_before_sql(cutoff: str = "infinity") -> str:
    """Return a subquery for the product snapshot with all changes before ``cutoff`` applied."""
    return f"""(
        SELECT * EXCLUDE (change_type) FROM (
            SELECT * FROM (
                SELECT product_id, title, publisher, category_id, list_price, updated_at,
                       NULL::BIGINT AS last_change_id, 'insert' AS change_type
                FROM products
                UNION ALL
                SELECT product_id, title, publisher, category_id, list_price, changed_at, change_id, change_type
                FROM product_changes WHERE changed_at < TIMESTAMP '{cutoff}')
            QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_change_id DESC NULLS LAST) = 1)
        WHERE change_type <> 'delete')"""


def _extract_date_sql(text: str, pattern: str, digits_pattern: str) -> str:
    return _date_from_parts_sql(
        *(f"regexp_extract({text}, '{pattern}', {group})" for group in (1, 2, 3)),
        digits_pattern,
    )


def _date_from_parts_sql(day: str, month: str, year: str, digits_pattern: str) -> str:
    month_number = (
        f"CASE WHEN regexp_full_match({month}, '{digits_pattern}') THEN {month}"
    )
    month_number += f" ELSE list_position({_MONTHS}, {month})::VARCHAR END"
    format_check = rf"regexp_full_match({day}, '{digits_pattern}') AND regexp_full_match({year}, '\d{{4}}') AND {year} <> '0000'"
    return f"(CASE WHEN {format_check} THEN try_cast({year} || '-' || {month_number} || '-' || {day} AS DATE) END)"


# Bronze listings with the derived columns used by most reports.
LISTINGS = f"""(
    SELECT *, {crawl_time("createdat")} AS crawl_time, crawl_time::DATE AS crawl_date,
           _airbyte_emitted_at::DATE AS load_date, {usable_amount_sql("price")} AS usable_price,
           {rating("review_stars")} AS rating
    FROM bronze_listings)"""

DAILY_PRICES = f"""(
    SELECT product_id, crawl_date, min(usable_price) AS daily_price
    FROM {LISTINGS}
    WHERE product_id IS NOT NULL AND crawl_date IS NOT NULL AND usable_price IS NOT NULL
    GROUP BY product_id, crawl_date)"""

# Staged lines with ``document`` (null unless the body is a JSON object) and ``_id`` columns added.
STAGED_LINES = f"""(
    SELECT *, {json_member_sql("document", "/_id/$oid", "VARCHAR")} AS _id
    FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*{{') THEN body END AS document
          FROM staged_documents))"""
