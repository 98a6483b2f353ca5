"""Strict RFC 4180 parsing of CSV text.

``from_csv`` tolerates stray quotes, reduces decimal precision to fit and drops thousands separators, so the price
``12,90`` would load as 1290. This module accepts a field only if it matches its column type without such coercion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    rlike,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
# DELIMITER is a placeholder for the input's delimiter.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^"DELIMITER]*+'
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_QUOTED_FIELD_PATTERN = r'(?<![^\nDELIMITER])"(?:[^"]++|"")*+"(?=[\nDELIMITER]|\r\n|\z)'
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Accepted format for each data type. Integer digit counts are capped so that values cannot overflow.
_TYPE_PATTERNS = {
    LongType: r"\d{1,18}",
    IntegerType: r"\d{1,9}",
    DoubleType: r"\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|Infinity|NaN",
    BooleanType: r"(?i:true|false)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def split_lines(text: Column | str) -> Column:
    return split(text, r"\r?\n")


def is_blank(line: Column | str) -> Column:
    return rlike(line, lit(r"^[ \t]*\z"))


def detect_delimiter(text: Column | str) -> Column:
    """Return the first comma, semicolon or tab in the text, defaulting to a comma."""
    return coalesce(regexp_substr(text, lit("[,;\t]")), lit(","))


def is_well_quoted(text: Column | str, delimiter: Column) -> Column:
    """Check whether every quote in a file opens a field, closes one or is escaped by doubling within one."""
    return rlike(
        text, _build_pattern(rf'^(?:[^"]++|{_QUOTED_FIELD_PATTERN})*+\z', delimiter)
    )


def split_records(text: Column | str) -> Column:
    """Split a correctly quoted file into records, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column | str, delimiter: Column | str = ",") -> Column:
    """Split a record on a single-character delimiter, keeping quotes. Return null if the quoting is malformed."""
    terminated_record = concat(record, lit(delimiter))
    is_well_formed = rlike(
        terminated_record,
        _build_pattern(rf"^(?:(?:{_FIELD_PATTERN})DELIMITER)++\z", delimiter),
    )
    return when(
        is_well_formed,
        regexp_extract_all(
            terminated_record,
            _build_pattern(f"({_FIELD_PATTERN})DELIMITER", delimiter),
            1,
        ),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )


def parse_field(text: Column, data_type: DataType, full_range: bool = False) -> Column:
    """Cast text to ``data_type``, returning null unless it exactly matches that type's format.

    ``full_range`` also allows negative numbers and integers up to the type's limit, which price sheets never contain.
    """
    if isinstance(data_type, StringType):
        return text
    sign = "-?" if full_range and isinstance(data_type, NumericType) else ""
    pattern = (
        r"\d+"
        if full_range and isinstance(data_type, IntegralType)
        else _get_type_pattern(data_type)
    )
    return when(text.rlike(rf"^{sign}(?:{pattern})\z"), text).try_cast(data_type)


def _build_pattern(template: str, delimiter: Column | str) -> Column:
    escaped = concat(lit(r"\x{"), F.hex(F.ascii(lit(delimiter))), lit("}"))
    return replace(lit(template), lit("DELIMITER"), escaped)


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        integer_pattern = rf"\d{{1,{integer_digits}}}" if integer_digits else "0"
        return integer_pattern + (
            rf"(?:\.\d{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if type(data_type) not in _TYPE_PATTERNS:
        raise ValueError(f"A CSV field cannot hold {data_type.simpleString()}")
    return _TYPE_PATTERNS[type(data_type)]
