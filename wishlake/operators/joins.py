"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    zeroifnull,
)

from wishlake.operators.columns import quoted, row_hash
from wishlake.operators.parallelism import get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 10_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns, preserving the column order of ``left``. With ``null_safe``, null keys match."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        equal_null(key, alias) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether ``df`` is small enough to broadcast. Only nested values are serialized to estimate the size."""
    row_bytes = lit(16 + 8 * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            row_bytes += zeroifnull(
                octet_length(to_json(quoted(name)) if "<" in dtype else quoted(name))
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    null_safe: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast ``lookup`` if it is small enough, to avoid shuffling ``df``; otherwise fall back to a salted join.

    Adaptive query execution would only switch to a broadcast join after it had started shuffling ``df``.
    """
    if not fits_broadcast(lookup, broadcast_bytes):
        return salted_join(df, lookup, key, how, null_safe)
    return join_on(df, broadcast(lookup), [key], how, null_safe)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    null_safe: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to distribute them across tasks.

    Lookup rows are replicated only for hot keys. The number of hot keys is capped, so the list is safe to broadcast.
    Keys beyond the cap hold too small a share of the data to cause skew and are joined without salting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    num_salts = least(
        ceil(col("count") / rows_per_salt),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    hot_keys = (
        df.groupBy(key)
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, num_salts.alias("_salts"))
    )
    salts_per_key = coalesce("_salts", lit(1))
    salted = join_on(df, broadcast(hot_keys), [key], "left", null_safe=True).withColumn(
        "_salt", pmod(row_hash(df), salts_per_key)
    )
    replicated = join_on(
        lookup, broadcast(hot_keys), [key], "left", null_safe=True
    ).withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1)))
    return join_on(
        salted.drop("_salts"), replicated.drop("_salts"), [key, "_salt"], how, null_safe
    ).drop("_salt")
