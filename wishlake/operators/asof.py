"""As-of (point-in-time) join: match each row to the values in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from wishlake.operators.columns import row_hash
from wishlake.operators.ordered import OrderedGroups, max_before

# Sort order for events with the same key and time: rows with a null time, then states, then all other rows.
_UNTIMED_ROW, _STATE, _ROW = range(3)


def asof_join(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time: str,
    since: str,
    sequence: str | None = None,
) -> DataFrame:
    """Add to each row of ``df`` the value columns of its key's latest state with ``since`` at or before ``time``.

    Ties on ``since`` are broken by the highest ``sequence`` (an integer), and a null ``since`` means valid from the
    beginning. Rows with no matching state, a null key or a null time get nulls.

    Both sides are unioned into one timeline, so the cost stays linear even if a key is hot on both sides.
    """
    value_cols = [name for name in states.columns if name not in (key, since, sequence)]
    state_events = states.where(isnotnull(key)).select(
        key,
        col(since).alias(time),
        lit(_STATE).alias("_turn"),
        (col(sequence) if sequence else lit(0)).alias("_tie"),
        struct(*value_cols).alias("_state"),
    )
    # The hash lets range partitioning split rows with the same key and time. Sixteen bits suffice and store compactly.
    row_events = df.withColumns(
        {
            "_turn": when(isnull(time), _UNTIMED_ROW).otherwise(_ROW),
            "_tie": row_hash(df) % 2**15,
        }
    )
    timeline = row_events.unionByName(state_events, allowMissingColumns=True)
    is_state = col("_turn") == _STATE
    latest_state = max_before(when(is_state, struct(time, "_tie", "_state")))
    matched = (
        OrderedGroups.of(timeline, [key], [time, "_turn", "_tie"])
        .with_running(_in_force=latest_state)
        .rows()
    )
    return matched.where(~is_state).select(*df.columns, "_in_force._state.*")
