"""A schema-independent record representation for CSV lines and JSON objects.

A record is an array of fields in source order, each with a ``key`` and a ``value``. Values are tagged as in
``wishlake.functions.documents``; CSV fields use a separate tag because their text may represent any type.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    lit,
    map_from_entries,
    nullif,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_char,
    transform,
    transform_values,
    translate,
    trim,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, DateType, TimestampNTZType

from wishlake.functions.delimited import parse_field, unquote
from wishlake.functions.documents import get_members, as_object, json_type, as_text

_CSV_TAG = "c"

# Numeric formats. Codes with leading zeros are not numeric, and doubles are only exact up to 15 integer digits.
_NUMERIC_TYPE_PATTERNS = {
    "bigint": r"^-?(0|[1-9]\d{0,14})\z",
    "double": r"^-?(0|[1-9]\d{0,14})(\.\d+)?([eE][+-]?\d+)?\z",
    "long bigint": r"^-?[1-9]\d{15,17}\z",
}


def field(key: Column, value: Column) -> Column:
    return struct(key.alias("key"), value.alias("value"))


def csv_record(header: Column | str, fields: Column | str) -> Column:
    """Build a record from ``header`` names and a line's quoted ``fields``, returning null if their lengths differ."""
    record = zip_with(
        header,
        fields,
        lambda name, text: field(name, concat(lit(_CSV_TAG), unquote(text))),
    )
    return when(array_size(fields) == array_size(header), record)


def make_names_unique(header: str) -> Column:
    """Make empty or duplicate header names unique by appending a newline and their 1-based position."""

    def disambiguate_name(name: Column, index: Column) -> Column:
        is_first = array_position(header, name) == index + 1
        return when(is_first, name).otherwise(
            concat_ws("\n", coalesce(name, lit("column")), index + 1)
        )

    return transform(header, disambiguate_name)


def loose_name(name: Column) -> Column:
    """Trim spaces and lowercase ASCII letters so that names in user-supplied files can be matched to a schema."""
    return translate(trim(name), ascii_uppercase, ascii_lowercase)


def get_field_value(record: Column | str, name: str) -> Column:
    """Return the value of the last field matching ``name``, ignoring ASCII case and surrounding spaces."""
    matches = F.filter(
        record, lambda entry: loose_name(entry["key"]) == loose_name(lit(name))
    )
    return try_element_at(matches, lit(-1))["value"]


def to_source_text(value: Column) -> Column:
    """Convert a tagged value back to its source text."""
    return when(value.startswith(_CSV_TAG), substr(value, lit(2))).otherwise(
        as_text(value)
    )


def sheet_text(value: Column) -> Column:
    """Format a value as CSV field text, with numbers in their shortest plain decimal form and empty strings as null."""
    decimal = value.try_cast("decimal(38, 18)")
    is_lossless_decimal = value.rlike(r"^-?\d+[.eE]") & (
        decimal.cast("double") == value.try_cast("double")
    )
    decimal_text = regexp_replace(
        to_char(decimal, lit(f"MI{'9' * 19}0.{'0' * 18}")), r" |\.?0*\z", ""
    )
    return when(is_lossless_decimal, decimal_text).otherwise(
        nullif(to_source_text(value), lit(""))
    )


def key_by_json_pointer(record: Column | str, parent: Column | None = None) -> Column:
    """Key an object's members by JSON Pointer, such as ``/delivery/price``. Duplicate keys keep their last value."""

    def deduplicate_and_rekey(members: Column) -> Column:
        reversed_members = reverse(members)
        keys = transform(reversed_members, lambda entry: entry["key"])
        last_per_key = F.filter(
            reversed_members,
            lambda entry, index: array_position(keys, entry["key"]) == index + 1,
        )
        deduplicated = when(
            size(array_distinct(keys)) == size(members), members
        ).otherwise(last_per_key)
        return transform(
            deduplicated,
            lambda entry: field(_json_pointer(parent, entry["key"]), entry["value"]),
        )

    # Bind the record to a lambda argument so it is evaluated only once, however often it is referenced.
    return transform(array(record), deduplicate_and_rekey)[0]


def has_objects(record: Column | str) -> Column:
    return exists(record, lambda entry: entry["value"].startswith("{"))


def flatten_objects(record: Column | str) -> Column:
    """Flatten one level of nested objects in a record keyed by JSON Pointer. Empty objects become null."""

    def flatten_entry(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        return (
            when(value.rlike(r"^\{\s*\}"), array(field(key, lit(None).cast("string"))))
            .when(
                value.startswith("{"),
                key_by_json_pointer(get_members(as_object(value)), key),
            )
            .otherwise(array(entry))
        )

    return flatten(transform(record, flatten_entry))


def to_typed_cells(record: Column | str) -> Column:
    """Convert a record with unique keys to a map of cells, each a struct of the tagged ``value`` and its ``kind``.

    ``kind`` is the narrowest inferred type, if any: ``boolean``, ``bigint``, ``long bigint``, ``double``, ``date``,
    ``timestamp_ntz`` or ``array``.
    """

    def build_cell(_: Column, value: Column) -> Column:
        text = substr(value, lit(2))
        value_type = json_type(value)
        is_boolean = parse_field(text, BooleanType()).isNotNull()
        csv_type = coalesce(
            _infer_numeric_type(text),
            _infer_temporal_type(text),
            when(is_boolean, "boolean"),
        )
        inferred_type = (
            when(value.isNull(), None)
            .when(value.startswith(_CSV_TAG), csv_type)
            .when(value_type == "number", _infer_numeric_type(value))
            .when(value_type == "string", _infer_temporal_type(text))
            .otherwise(value_type)
        )
        return struct(value.alias("value"), inferred_type.alias("kind"))

    return transform_values(map_from_entries(record), build_cell)


def _json_pointer(parent: Column | None, key: Column) -> Column:
    escaped = replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return concat(lit("") if parent is None else parent, lit("/"), escaped)


def _infer_numeric_type(text: Column) -> Column:
    return coalesce(
        *(
            when(text.rlike(pattern), type_name)
            for type_name, pattern in _NUMERIC_TYPE_PATTERNS.items()
        )
    )


def _infer_temporal_type(text: Column) -> Column:
    is_date, is_timestamp = (
        parse_field(text, data_type).isNotNull()
        for data_type in (DateType(), TimestampNTZType())
    )
    return when(
        substring(text, 5, 1) == "-",
        when(is_date, "date").when(is_timestamp, "timestamp_ntz"),
    )
