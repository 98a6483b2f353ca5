"""Traverse chains of links, such as parent or successor references, to any depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from wishlake.scratch import stash

RESOLVED = "resolved"
DANGLING = "dangling"
LOOP = "loop"


def resolve_link_chains(
    nodes: DataFrame, id_col: str, link_col: str, trace: str | None = None
) -> DataFrame:
    """Follow ``link_col`` from every node to the end of its chain. Node ids must be unique.

    Returns the node id, ``last`` (the last existing node reached), ``hops`` and ``ending``: ``resolved`` for a null
    link, ``dangling`` for a link to a missing node, or ``loop`` for a cycle, in which case the other columns are null.
    If ``trace`` is set, ``path`` holds that column's values along the chain.

    Uses pointer jumping: each iteration joins every pending path to the path starting at its next node, doubling its
    length, so a chain of n nodes takes about log2(n) iterations. The acyclic path closest to its end completes in
    every iteration, so if none completes, all remaining paths lead into cycles.
    """
    paths = nodes.select(
        col(id_col).alias("start"),
        col(id_col).alias("last"),
        lit(0).cast("bigint").alias("hops"),
        col(link_col).alias("next"),
        when(isnull(link_col), RESOLVED).alias("ending"),
        *([array(trace).alias("path")] if trace else []),
    )
    completed = []
    while True:
        completed.append(paths.where("ending IS NOT NULL"))
        pending = paths.where("ending IS NULL")
        paths = stash(
            _extend_paths(pending, reduce(DataFrame.unionByName, completed, pending)),
            "walks",
        )
        num_extended, num_completed = paths.agg(count("*"), count("ending")).first()
        if num_completed in (0, num_extended):
            break

    result_cols = [name for name in ("last", "hops", "path") if name in paths.columns]
    return reduce(DataFrame.unionByName, completed, paths).select(
        col("start").alias(id_col),
        *(when(isnotnull("ending"), col(name)).alias(name) for name in result_cols),
        coalesce("ending", lit(LOOP)).alias("ending"),
    )


def _extend_paths(pending: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each pending path with the path that starts at its next node.

    Both sides are read directly from storage, so adaptive query execution can split the skewed partition when many
    paths lead to the same node.
    """
    joined = pending.alias("head").join(
        paths.alias("tail"), expr("head.next = tail.start"), "left"
    )
    path_exprs = (
        ["coalesce(concat(head.path, tail.path), head.path) AS path"]
        if "path" in paths.columns
        else []
    )
    return joined.selectExpr(
        "head.start",
        "coalesce(tail.last, head.last) AS last",
        "head.hops + coalesce(tail.hops + 1, 0) AS hops",
        "tail.next",
        f"if(tail.start IS NULL, '{DANGLING}', tail.ending) AS ending",
        *path_exprs,
    )
