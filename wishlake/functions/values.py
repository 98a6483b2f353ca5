"""Null handling, lookups and validation for scalar values."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def flag_absent(value: Column | str) -> Column:
    """Return true only for null; empty strings count as present."""
    return isnull(value)


def flag_present(value: Column | str) -> Column:
    """Return true for any non-null value, including zero and empty strings."""
    return isnotnull(value)


def value_unless(flag: Column | str, value: Column | str) -> Column:
    """Return ``value`` where ``flag`` is false, otherwise null."""
    return when(~as_column(flag), as_column(value))


def fill_sentinel(value: Column | str, sentinel: Any) -> Column:
    return coalesce(value, lit(sentinel))


def recode_values(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Replace values by exact lookup in ``mapping``, leaving unmapped values unchanged."""
    if not mapping:
        return as_column(value)
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup, value), value)


def is_usable_amount(amount: Column | str) -> Column:
    """Check whether a monetary amount is finite and positive. NaN fails because Spark orders it above infinity."""
    amount = as_column(amount)
    return (amount > 0) & (amount < math.inf)


def usable_amount(amount: Column | str) -> Column:
    amount = as_column(amount)
    return when(is_usable_amount(amount), amount)
