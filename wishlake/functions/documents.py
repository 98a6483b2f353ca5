"""Strictly typed access to JSON documents.

Parsing directly into the target schema would coerce numbers to strings and ``"NaN"`` to a number, while Spark's
``VARIANT`` rejects objects with duplicate keys. Instead, every string, including keys, is prefixed with a one-letter
tag, and all members are read as strings. A *tagged value* is either the tag followed by a string's content, or the JSON
of any other value, so its first character identifies its type. JSON null maps to null, and a duplicate key resolves to
its last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    conv,
    from_json,
    get,
    isnull,
    lit,
    lower,
    lpad,
    map_entries,
    pmod,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from wishlake.functions.values import as_column

STRING_TAG = "s"

# Matches a string after its opening quote. Unterminated strings match to the end of input, keeping the search linear.
_STRING_TAIL_PATTERN = r'((?s:[^"\\]++|\\.)*+"?)'
_TYPES_BY_FIRST_CHARACTER = {
    STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Untagged, so it cannot collide with a key in the input.
_END_SENTINEL = "end"


def parse_wrapped_json(
    text: Column | str, names: Sequence[str] | None = None
) -> Column:
    """Tag JSON text and parse it as ``{"values": [<text>, <sentinel>]}``; ``unwrap_object`` extracts the document.

    The document is a struct of only the members in ``names``, or a map of all members if ``names`` is None.
    Validation is the same in both cases.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second and last element
    only if the text contains exactly one value, so concatenated documents are not mistaken for the first document.
    """
    if names is None:
        document_schema = MapType(StringType(), StringType())
    else:
        document_schema = _struct_of(names).add(_END_SENTINEL, StringType())
    schema = (
        StructType()
        .add("values", ArrayType(document_schema))
        .add("corrupt", StringType())
    )
    tagged_json = regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{STRING_TAG}$1')
    return from_json(
        concat(lit('{"values":['), tagged_json, lit(f',{{"{_END_SENTINEL}":1}}]}}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def unwrap_object(parsed: Column | str) -> Column:
    """Return the document from a ``parse_wrapped_json`` result, or null unless the input was one valid JSON object."""
    parsed = as_column(parsed)
    values = parsed["values"]
    is_single_document = (array_size(values) == 2) & get(values, 1)[
        _END_SENTINEL
    ].isNotNull()
    return when(parsed["corrupt"].isNull() & is_single_document, get(values, 0))


def as_object(value: Column | str, names: Sequence[str] | None = None) -> Column:
    """Parse a tagged value as a struct of the members in ``names``, or a map of all members. Non-objects yield null."""
    schema = "map<string, string>" if names is None else _struct_of(names)
    return when(as_column(value).startswith("{"), from_json(value, schema))


def as_array(value: Column | str) -> Column:
    """Parse a tagged value as an array of tagged elements. Non-arrays yield null."""
    return when(as_column(value).startswith("["), from_json(value, "array<string>"))


def get_member(document: Column | str, name: str) -> Column:
    """Look up a member of a parsed object by exact name and return its tagged value."""
    return as_column(document)[f"{STRING_TAG}{name}"]


def get_members(document: Column | str) -> Column:
    """Return each ``key`` and tagged ``value`` of an object parsed as a map, preserving order and duplicate keys."""
    return transform(
        map_entries(document),
        lambda entry: struct(
            _strip_tag(entry["key"]).alias("key"), entry["value"].alias("value")
        ),
    )


def json_type(value: Column | str) -> Column:
    """Return a tagged value's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    type_expr = when(isnull(value), "null")
    for prefix, type_name in _TYPES_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(as_column(value).startswith(prefix), type_name)
    return type_expr.otherwise("number")


def as_text(value: Column | str) -> Column:
    """Return a tagged string's content, or the untagged JSON of any other value."""
    untagged_json = regexp_replace(value, f'"{STRING_TAG}{_STRING_TAIL_PATTERN}', '"$1')
    return when(as_column(value).startswith(STRING_TAG), _strip_tag(value)).otherwise(
        untagged_json
    )


def as_type(value: Column | str, data_type: DataType) -> Column:
    """Cast a tagged value to ``data_type``, returning null on a type mismatch or if it is out of range."""
    value = as_column(value)
    if isinstance(data_type, StringType):
        return when(value.startswith(STRING_TAG), _strip_tag(value))
    if isinstance(data_type, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, NumericType):
        return when(json_type(value) == "number", value.try_cast(data_type))
    raise ValueError(f"JSON has no values of type {data_type.simpleString()}")


def document_id(document: Column | str) -> Column:
    """Extract the ID that the staging store exports as ``{"_id": {"$oid": "..."}}``."""
    tagged_id = get_member(as_object(get_member(document, "_id"), ["$oid"]), "$oid")
    # Check and strip the tag in a single expression so the nested object is parsed only once.
    return get(regexp_extract_all(tagged_id, lit(f"(?s)^{STRING_TAG}(.*)"), 1), 0)


def id_creation_seconds(object_id: Column | str) -> Column:
    """Decode the Unix time from the first 8 of a document ID's 24 hex digits. Other ID formats yield null."""
    timestamp_hex = when(
        rlike(object_id, lit(r"^\p{XDigit}{24}\z")), substring(object_id, 1, 8)
    )
    return conv(timestamp_hex, 16, 10).cast("bigint")


def make_document_id(creation_seconds: Column, *key_columns: Column | str) -> Column:
    """Build a deterministic document ID from the creation time followed by a 64-bit hash of ``key_columns``."""
    timestamp_hex = lpad(F.hex(pmod(creation_seconds, lit(2**32))), 8, "0")
    return lower(concat(timestamp_hex, lpad(F.hex(xxhash64(*key_columns)), 16, "0")))


def _struct_of(names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(f"{STRING_TAG}{name}", StringType()) for name in names]
    )


def _strip_tag(text: Column | str) -> Column:
    return substr(text, lit(2))
