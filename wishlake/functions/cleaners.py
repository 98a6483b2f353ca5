"""Parse typed values from the shop's Portuguese text.

Each cleaner has two rule sets. The default rules handle the formats the shop actually uses. ``compat=True`` applies
the legacy rules, which lose values such as afternoon times, for tables that must stay comparable with old reports.
In both modes, only the first match is parsed, digits must be ASCII, and input is not trimmed or normalised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    replace,
    rlike,
    split,
    struct,
    substring,
    when,
)

from wishlake.functions.values import fill_sentinel, flag_absent, recode_values

# Month names used by the shop, in calendar order.
PORTUGUESE_MONTHS = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)

# Sentinel stored in silver for a missing or unparseable rating.
NO_RATING = -1.0

# Patterns for the default rules.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
LONG_DATE_PATTERN = r"(?<!\d)(\d{1,2} de \S+ de \d{4})"
AVAILABILITY_DATE_PATTERN = r" em (\d{1,2}/[^/]+/\d{4})"
RATING_PATTERN = r"^\d+(?:[.,]\d+)?"

# Patterns for the legacy (compat) rules.
COMPAT_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d (?:0[1-9]|1[0-2]):\d\d:\d\d"
COMPAT_LONG_DATE_PATTERN = r"(\d{2} de .*? de .*)"
COMPAT_AVAILABILITY_DATE_PATTERN = r" em (.*)\."
COMPAT_RATING_PATTERN = r"^.{3}"

# Length of the timestamp prefix to parse, up to and including the seconds.
TIMESTAMP_LENGTH = 19

# A failed cast incurs a JVM exception, so strings are validated against these patterns before casting.
_LOOSE_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
_STRICT_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_FLOAT_LITERAL_PATTERN = (
    r"(?i)^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:e\d+)?[df]?|nan|inf)\s*\z"
)


def clean_timestamp(text: Column | str, compat: bool = False) -> Column:
    """Parse the first 19 characters as ``timestamp_ntz``, ignoring any fractional seconds or UTC offset.

    Compat mode uses a 12-hour clock without AM or PM: hour 12 becomes 00, and hours 00 and 13 to 23 yield null.
    """
    prefix = substring(text, 1, TIMESTAMP_LENGTH)
    if compat:
        prefix = replace(prefix, lit(" 12:"), lit(" 00:"))
    return when(
        rlike(text, lit(COMPAT_TIMESTAMP_PATTERN if compat else TIMESTAMP_PATTERN)),
        prefix,
    ).try_cast("timestamp_ntz")


def clean_long_date(
    text: Column | str, months: Sequence[str] = PORTUGUESE_MONTHS, compat: bool = False
) -> Column:
    """Extract a date like ``15 de março de 2021`` from anywhere in the text.

    Compat mode requires a two-digit day, a lowercase month and nothing after the year on that line.
    """
    date_text = (
        regexp_extract(text, COMPAT_LONG_DATE_PATTERN, 1)
        if compat
        else regexp_extract(lower(text), LONG_DATE_PATTERN, 1)
    )
    day, month, year = _first_three(split(date_text, " de ", 3))
    return date_from_parts(day, month, year, months, two_digits=compat)


def clean_promised_date(
    text: Column | str, months: Sequence[str] = PORTUGUESE_MONTHS, compat: bool = False
) -> Column:
    """The date in a message like ``Disponível em 20/Outubro/2021.``

    The original rule needs a two-digit day, a closing full stop and no earlier `` em ``.
    """
    if compat:
        date_text = lower(regexp_extract(text, COMPAT_AVAILABILITY_DATE_PATTERN, 1))
    else:
        date_text = regexp_extract(lower(text), AVAILABILITY_DATE_PATTERN, 1)
    day, month, year = _first_three(split(date_text, "/"))
    return date_from_parts(day, month, year, months, two_digits=compat)


def clean_availability(
    text: Column | str, months: Sequence[str] = PORTUGUESE_MONTHS, compat: bool = False
) -> Column:
    """Return a struct of ``is_available`` and ``availability_date``. Only out-of-stock items have a message."""
    return struct(
        flag_absent(text).alias("is_available"),
        clean_promised_date(text, months, compat).alias("availability_date"),
    )


def clean_rating(
    text: Column | str, missing: float | None = NO_RATING, compat: bool = False
) -> Column:
    """The number that starts a text like ``4,5 de 5 estrelas``, or ``missing``. There is no range check.

    The original rule reads exactly three characters and knows no decimal comma.
    """
    if compat:
        return fill_sentinel(
            to_double(regexp_extract(text, COMPAT_RATING_PATTERN, 0)), missing
        )
    rating_text = replace(regexp_substr(text, lit(RATING_PATTERN)), lit(","), lit("."))
    return fill_sentinel(rating_text.try_cast("double"), missing)


def month_number(
    month: Column | str, months: Sequence[str] = PORTUGUESE_MONTHS
) -> Column:
    """Map a lowercase month name to its two-digit number, leaving other values unchanged."""
    if len(months) != 12:
        raise ValueError(f"Expected twelve month names, got {len(months)}")
    return recode_values(
        month,
        {name.lower(): f"{number:02d}" for number, name in enumerate(months, start=1)},
    )


def date_from_parts(
    day: Column,
    month: Column,
    year: Column,
    months: Sequence[str] = PORTUGUESE_MONTHS,
    two_digits: bool = False,
) -> Column:
    """Build a date from string columns, returning null if invalid. ``month`` is a lowercase name or a number."""
    dash = lit("-")
    return parse_iso_date(
        concat(year, dash, month_number(month, months), dash, day), two_digits
    )


def parse_iso_date(text: Column | str, two_digits: bool = True) -> Column:
    """Parse a ``yyyy-MM-dd`` date (``yyyy-M-d`` if ``two_digits`` is false), returning null if invalid."""
    return regexp_substr(
        text, lit(_STRICT_ISO_DATE_PATTERN if two_digits else _LOOSE_ISO_DATE_PATTERN)
    ).try_cast("date")


def to_double(text: Column | str) -> Column:
    """Parse a floating-point literal with optional surrounding whitespace, returning null if invalid."""
    return regexp_substr(text, lit(_FLOAT_LITERAL_PATTERN)).try_cast("double")


def _first_three(parts: Column) -> tuple[Column, Column, Column]:
    return get(parts, 0), get(parts, 1), get(parts, 2)
