"""Aggregate values along parent-child chains of arbitrary depth using pointer doubling."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.joins import lookup_join
from dayloom.sizing import fits_broadcast
from dayloom.sources.workspace import materialize

Combine = Callable[[Column, Column], Column]

_NEWLY_RESOLVED_SQL = "is_new AND parent_id IS NULL"


def aggregate_ancestors(nodes: DataFrame, combine: Combine) -> DataFrame:
    """Combine each node's `value` with the values of all its ancestors.

    `nodes` has a unique `node_id`, a `parent_id` and a `value`. A node whose parent is null or
    missing is a root. `combine(upper, lower)` must be associative. It merges the values of two
    adjacent path segments, where `upper` is the one closer to the root.

    Returns `node_id`, `root_id`, `depth` and the `value` aggregated from the root to the node,
    inclusive. The last three are null for nodes in or downstream of a cycle.

    Each iteration joins a node's path segment to those of its ancestors, at least doubling its
    length, so a chain of n nodes takes at most about log2(n) iterations. An iteration processes
    only unresolved nodes and their current parents, and is materialized to shared storage.
    """
    state = materialize(
        nodes.selectExpr(
            "node_id",
            "node_id AS root_id",
            "0 AS depth",
            "value",
            "parent_id",
            "true AS is_new",
        ),
        "chains",
    )
    resolved_batches = [state.filter(_NEWLY_RESOLVED_SQL)]
    path_length = 1
    while True:
        # Extra hops are cheap with a broadcast join and reduce the number of iterations.
        hops = 3 if fits_broadcast(state) else 1
        state = materialize(_extend_paths(state, combine, hops), "chains")
        resolved_batches.append(state.filter(_NEWLY_RESOLVED_SQL))
        path_length *= hops + 1
        # Any chain longer than path_length has just resolved a node close to that depth. If there
        # is no such node, the remaining unresolved nodes have no root.
        if resolved_batches[-1].filter(F.col("depth") >= path_length - 2).isEmpty():
            break

    resolved = reduce(DataFrame.unionByName, resolved_batches).select(
        "node_id", "root_id", "depth", "value"
    )
    unresolved = state.filter("parent_id IS NOT NULL").select("node_id")
    return resolved.unionByName(unresolved, allowMissingColumns=True)


def _extend_paths(state: DataFrame, combine: Combine, hops: int) -> DataFrame:
    """Extend each unresolved path, retaining resolved nodes that may still be needed as parents."""
    unresolved = state.filter("parent_id IS NOT NULL")
    parent_ids = unresolved.selectExpr("parent_id AS node_id").distinct()
    parents = state.join(parent_ids, "node_id", "left_semi")
    parent_paths = parents.selectExpr(
        "node_id AS parent_id", "struct(root_id, depth, value, parent_id) AS upper"
    )
    value = F.col("value")
    combined = F.when(F.isnull("upper"), value).otherwise(
        combine(F.col("upper.value"), value)
    )
    extended_path_cols = [
        "node_id",
        F.expr("coalesce(upper.root_id, root_id) AS root_id"),
        F.expr("coalesce(upper.depth + 1, 0) + depth AS depth"),
        combined.alias("value"),
        "upper.parent_id",
        "is_new",
    ]
    for _ in range(hops):
        unresolved = lookup_join(unresolved, parent_paths, ["parent_id"]).select(
            *extended_path_cols
        )
    resolved_parents = parents.filter("parent_id IS NULL").withColumn(
        "is_new", F.lit(False)
    )
    return unresolved.unionByName(resolved_parents)
