"""Cluster similar members within buckets, using tiles of bounded size.

Candidate pairs are only generated inside a task, and pairs already in the same component are never
compared. A bucket of near-duplicates therefore takes linear time, and only edges that merge
components are emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import find_runs, slice_batches
from dayloom.llm.components import FOREST_SCHEMA, UnionFind, connected_components
from dayloom.llm.shingles import PairPredicate
from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize

BLOCK_BYTES = 2**20
# Per-member overhead added to the payload size. This also caps the number of members per block.
_MEMBER_OVERHEAD_BYTES = 4096
_TILE_KEY_SQL = "xxhash64(bucket, least(own, other), greatest(own, other))"


def cluster_within_buckets(
    members: DataFrame,
    payloads: DataFrame,
    predicate_factory: Callable[[pa.Array], PairPredicate],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `connected_components` of all pairs that share a bucket and satisfy a predicate.

    `members` has `bucket` and `node`; `payloads` has one string or binary `payload` per `node`.
    `predicate_factory` takes the payloads of a batch of tiles and returns their pair predicate.

    A bucket that fits in one block is a single tile. Larger buckets are first split into blocks,
    one tile each. Members still outside the bucket's largest component are then compared with all
    other members in two-block tiles, so no connection is missed.
    """
    oversized_buckets = _find_oversized_buckets(members, payloads, block_bytes)
    blocks = lookup_join(members, oversized_buckets, ["bucket"]).selectExpr(
        "xxhash64(bucket, pmod(xxhash64(bucket, node), blocks)) AS tile",
        "node",
        "node AS root",
    )
    roots = connected_components(
        _map_tiles(blocks, payloads, predicate_factory, _cluster_tiles)
    )
    if oversized_buckets.isEmpty():
        return roots

    members_with_roots = materialize(
        lookup_join(members, oversized_buckets, ["bucket"], "inner")
        .join(_estimate_node_sizes(payloads), "node")
        .join(roots, "node", "left")
        .selectExpr("bucket", "node", "bytes", "nvl(root, node) AS root"),
        "crowded-members",
    )
    unresolved_buckets = materialize(
        members_with_roots.groupBy("bucket", "root")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("bucket")
        .agg(
            F.max_by("root", "bytes").alias("largest"),
            F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("outside"),
            F.ceil(F.max("bytes") / block_bytes).alias("inside"),
        )
        .filter("outside > 0"),
        "unsettled-buckets",
    )
    if unresolved_buckets.isEmpty():
        return roots
    block_pairs = (
        lookup_join(members_with_roots, unresolved_buckets, ["bucket"], "inner")
        .selectExpr(
            "*",
            "if(root = largest, outside + pmod(hash(node), inside), pmod(hash(node), outside)) own",
            "explode(sequence(0, outside + if(root = largest, 0, inside) - 1)) AS other",
        )
        .withColumn("tile", F.expr(_TILE_KEY_SQL))
    )
    return connected_components(
        roots.union(
            _map_tiles(block_pairs, payloads, predicate_factory, _cluster_tiles)
        )
    )


def find_pairs_within_buckets(
    members: DataFrame,
    payloads: DataFrame,
    predicate_factory: Callable[[pa.Array], PairPredicate],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the distinct (`node`, `other`) pairs that share a bucket and satisfy the predicate.

    Every pair of blocks in a bucket is compared, so the cost is quadratic in bucket size.
    """
    tiles = (
        lookup_join(
            members, _find_oversized_buckets(members, payloads, block_bytes), ["bucket"]
        )
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(hash(node), blocks) own",
            "explode(sequence(0, blocks - 1)) other",
        )
        .selectExpr(f"{_TILE_KEY_SQL} AS tile", "node", "node AS root")
    )
    return (
        _map_tiles(tiles, payloads, predicate_factory, _iter_matching_pairs)
        .toDF("node", "other")
        .distinct()
    )


def _estimate_node_sizes(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "node", (F.octet_length("payload") + _MEMBER_OVERHEAD_BYTES).alias("bytes")
    )


def _find_oversized_buckets(
    members: DataFrame, payloads: DataFrame, block_bytes: int
) -> DataFrame:
    num_blocks = F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    buckets = (
        members.join(_estimate_node_sizes(payloads), "node")
        .groupBy("bucket")
        .agg(num_blocks)
    )
    return materialize(buckets.filter("blocks > 1"), "crowded-buckets")


def _map_tiles(
    tiles: DataFrame,
    payloads: DataFrame,
    predicate_factory: Callable[[pa.Array], PairPredicate],
    find_edges: Callable[
        [np.ndarray, np.ndarray, PairPredicate], Iterator[pa.RecordBatch]
    ],
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            predicate = predicate_factory(batch["payload"])
            yield from find_edges(
                batch["tile"].to_numpy(), batch["root"].to_numpy(), predicate
            )

    return (
        tiles.join(payloads, "node")
        .select("tile", "root", "payload")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, FOREST_SCHEMA)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches without splitting any tile."""
    pending, last_tile = [], None
    for batch in slice_batches(batches, "payload", 2**18):
        tiles = batch["tile"].to_numpy()
        split_index = int(np.searchsorted(tiles, tiles[-1]))
        if split_index or (pending and tiles[0] != last_tile):
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending = []
        pending.append(batch[split_index:])
        last_tile = tiles[-1]
    if pending:
        yield pa.concat_batches(pending)


def _cluster_tiles(
    tiles: np.ndarray, nodes: np.ndarray, test: PairPredicate
) -> Iterator[pa.RecordBatch]:
    """Cluster all tiles at once with union-find and yield the resulting forest.

    Each iteration picks a pivot row from each tile's smallest component, compares it with the
    tile's rows in other components, and drops it. A tile is done when its rows form one component.
    """
    rows = np.arange(len(tiles))
    union_find = UnionFind(nodes)
    while len(rows):
        component = union_find.find(rows)
        starts, sizes = find_runs(tiles[rows])
        sort_keys = np.bincount(component)[component] * len(rows) + np.arange(len(rows))
        pivot = np.repeat(np.minimum.reduceat(sort_keys, starts) % len(rows), sizes)
        is_disconnected = component != component[pivot]
        left = rows[pivot[is_disconnected]]
        right = rows[is_disconnected]
        is_match = test(left, right)
        union_find.union(left[is_match], right[is_match])
        is_active = np.repeat(np.logical_or.reduceat(is_disconnected, starts), sizes)
        is_active[pivot] = False
        rows = rows[is_active]
    yield union_find.forest()


def _iter_matching_pairs(
    tiles: np.ndarray, nodes: np.ndarray, test: PairPredicate
) -> Iterator[pa.RecordBatch]:
    for offset in range(1, find_runs(tiles)[1].max()):
        left = np.flatnonzero(tiles[:-offset] == tiles[offset:])
        left = left[test(left, left + offset)]
        endpoints = nodes[left], nodes[left + offset]
        yield pa.record_batch(
            {"node": np.maximum(*endpoints), "root": np.minimum(*endpoints)}
        )
