"""Connected components using distributed union-find."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize

FOREST_SCHEMA = "node long, root long"


def connected_components(links: DataFrame, shard_links: int = 500_000) -> DataFrame:
    """Map each linked `node` to its `root`, the smallest node in its component. Roots are omitted.

    `links` is a two-column edge list. Edges are hash-partitioned by their larger node into shards
    of about `shard_links` edges, and union-find maps each node to the smallest node reachable
    within its shard. Pointer jumping between iterations moves each node to its root's root, so a
    chain converges in a logarithmic number of iterations. Each iteration is materialized to shared
    storage.
    """
    node_cols = links.columns
    forest_df = links.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    forest_df = materialize(forest_df.filter("node != root"), "links")
    while True:
        num_shards = forest_df.count() // shard_links + 1
        if num_shards > 1:
            parents_df = (
                forest_df.groupBy("node").agg(F.min("root")).toDF("root", "higher")
            )
            joined_df = lookup_join(forest_df, parents_df, ["root"])
            forest_df = joined_df.selectExpr("node", "nvl(higher, root) AS root")
        sharded_df = forest_df.distinct().withColumn(
            "shard", F.pmod(F.xxhash64("node"), F.lit(num_shards))
        )
        forest_df = materialize(
            sharded_df.groupBy("shard").applyInArrow(
                _compute_local_components, FOREST_SCHEMA
            ),
            "forest",
        )
        if num_shards == 1 or _has_converged(forest_df):
            return forest_df


class UnionFind:
    """Disjoint sets of nodes, addressed by row index. Rows with the same node share a set."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._of_row = np.unique(nodes, return_inverse=True)
        self._parent = np.arange(len(self._nodes))

    def find(self, rows: np.ndarray) -> np.ndarray:
        """Return the set id of each row."""
        return self._parent[self._of_row[rows]]

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of rows."""
        while (is_disjoint := self.find(left) != self.find(right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            roots = self.find(left), self.find(right)
            np.minimum.at(self._parent, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(
                grandparents := self._parent[self._parent], self._parent
            ):
                self._parent = grandparents

    def forest(self) -> pa.RecordBatch:
        """Return each non-root node with its root, the smallest node in its set."""
        roots = self._nodes[self._parent]
        is_child = roots != self._nodes
        return pa.record_batch({"node": self._nodes[is_child], "root": roots[is_child]})


def _compute_local_components(links: pa.Table) -> pa.Table:
    union_find = UnionFind(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    )
    union_find.union(*np.arange(2 * links.num_rows).reshape(2, -1))
    return pa.Table.from_batches([union_find.forest()])


def _has_converged(forest_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    roles_df = forest_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
    )
    counts_df = roles_df.groupBy("id").agg(
        F.expr("sum(as_node) + max(as_root) AS roles")
    )
    return counts_df.filter("roles > 1").isEmpty()
