"""Nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximum inner product is equivalent to
minimum distance. Each hash table's key combines several Gaussian projections, each quantised into
slots. A query probes its own bucket, then the buckets across its nearest slot boundaries, in
descending order of success probability (Lv et al., 2007).

Vectors are hash-partitioned into shards by id, so even a heavily skewed bucket fits in a task. Each
shard is indexed in memory and searched by blocks of queries, with one matrix multiplication between
a bucket and all the queries that probe it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.arrays import run_start_mask, concat_ranges, find_runs
from dayloom.operators.upserts import cached
from dayloom.sizing import get_task_count

_SLOT_WIDTH = 3.0
_MAX_PAIRS_PER_CHUNK = 2**19
# Number of projections per key, from most to least selective.
_KEY_LENGTHS = (24, 20, 16, 12, 8, 4, 2)
_VALID_VECTOR_SQL = """
    vec_id IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
    AND exists(vector, x -> x != 0)"""


class HashTables(NamedTuple):
    """LSH hash functions, indexed by table and projection, and their probe sequence.

    Each row of `probes` is a mask of the slot boundaries to cross, ordered nearest first.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: np.ndarray
    max_norm: float

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each indexed vector in each table."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return self._keys(self._positions(np.column_stack([scaled, extra_coord])))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the keys each query probes in each table, ordered by success probability."""
        normalised = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        positions = self._positions(
            np.column_stack([normalised, np.zeros(len(queries))])
        )
        slot_offsets = positions - np.floor(positions)
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        )
        steps = np.hstack([-self.multipliers, self.multipliers])[None]
        key_deltas = np.take_along_axis(steps, boundary_order, 2) @ self.probes.T
        return self._keys(positions)[:, :, None] + key_deltas

    def each_table(self) -> Iterator[HashTables]:
        """Yield each hash table as a single-table `HashTables`."""
        for table in range(len(self.shifts)):
            params = (
                self.directions[:, [table]],
                self.shifts[[table]],
                self.multipliers[[table]],
            )
            yield HashTables(*params, self.probes, self.max_norm)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) / _SLOT_WIDTH + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        slots = np.floor(positions).astype(np.int64)
        return (slots * self.multipliers).sum(axis=-1)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    tables: int = 16,
    max_probes: int = 64,
    tuning_queries: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Returns `query_id`, a
    1-based `rank`, `vec_id` and the exact `score`. Ties go to the smaller id, and a query never
    matches its own id. Rows with a null id, and vectors that are null, zero or contain a null or
    non-finite component, are dropped. Short vectors are zero-padded. Duplicate rows count once.

    Every vector is indexed, but identical vectors are capped at the first `k + 1`, since the rest
    cannot appear in any result. The key length and probe count are tuned to the most selective
    values that reach `recall` against an exhaustive search on a sample of `tuning_queries` queries.
    If none do, or `recall` is 1, all vectors are scored. The first vectors of each shard are always
    candidates, so a query returns fewer than `k` rows only if there are too few eligible vectors.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    stats = (
        "count(*)",
        "max(size(vector))",
        "max(aggregate(vector, 0D, (s, x) -> hypot(s, x)))",
    )
    n_vectors, vector_size, max_norm = vectors.selectExpr(*stats).first()
    n_queries, query_size, _ = queries.selectExpr(*stats).first()
    dimensions = max(vector_size or 1, query_size or 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = n_queries // block_rows + 1
    n_shards = max(n_vectors // shard_rows + 1, parallelism // n_blocks)

    def build_lsh(n_tables: int, key_length: int) -> HashTables:
        rng = np.random.default_rng(seed)
        shape = (n_tables, key_length)
        return HashTables(
            rng.standard_normal((dimensions + 1, *shape)),
            rng.random(shape),
            rng.integers(2**63, size=shape),
            np.array(list(islice(probe_sequence(key_length), max_probes))),
            max_norm or 1.0,
        )

    lsh = build_lsh(1, 0)
    if n_queries and n_vectors > k + 1 and recall < 1:
        with cached(
            queries.orderBy(F.xxhash64("vec_id")).limit(tuning_queries)
        ) as sample:
            exact_top_k = _search(sample, vectors, k, lsh, n_shards, 1)
            matches = exact_top_k.join(
                F.broadcast(sample.toDF("query_id", "query")), "query_id"
            )
            pairs = vectors.join(F.broadcast(matches), "vec_id")
            ground_truth = (
                pairs.dropDuplicates(["query_id", "vec_id"])
                .toArrow()
                .sort_by("query_id")
            )
        configs = (
            _tune_probes(build_lsh(tables, n), ground_truth, recall)
            for n in _KEY_LENGTHS
        )
        lsh = next((config for config in configs if config is not None), lsh)
    return _search(queries, vectors, k, lsh, n_shards, n_blocks)


def probe_sequence(key_length: int) -> Iterator[np.ndarray]:
    """Yield masks of slot boundaries to cross, by ascending expected sum of squared distances.

    A key has two boundaries per projection. Ordered nearest first, boundaries i and
    `2 * key_length - 1 - i` belong to the same projection, so no mask includes both.
    """
    n_boundaries = 2 * key_length
    ranks = np.arange(1, key_length + 1)
    near_costs = ranks * (ranks + 1) / (4 * (key_length + 1) * (key_length + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (key_length + 1) + near_costs)[::-1]]
    )
    yield np.zeros(n_boundaries, np.int64)
    heap = [(costs[0], (0,))] if n_boundaries else []
    while heap:
        _, perturbation = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            yield np.bincount(perturbation, minlength=n_boundaries)
        if (next_boundary := perturbation[-1] + 1) < n_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector").filter(
        _VALID_VECTOR_SQL
    )


def _tune_probes(
    lsh: HashTables, ground_truth: pa.Table, recall: float
) -> HashTables | None:
    """Return `lsh` with the fewest probes that reach `recall`, or None if it cannot be reached."""
    if not ground_truth.num_rows:
        return None
    dimensions = len(lsh.directions) - 1
    queries = _to_matrix(ground_truth["query"], dimensions)
    keys = lsh.bucket_keys(_to_matrix(ground_truth["vector"], dimensions))
    cumulative_hits = np.zeros(len(lsh.probes))
    for start, length in zip(
        *find_runs(ground_truth["query_id"].to_numpy()), strict=True
    ):
        hits = keys[start : start + length, :, None] == lsh.probe_keys(queries[[start]])
        cumulative_hits += np.logical_or.accumulate(hits.any(axis=1), axis=1).sum(
            axis=0
        )
    meets_recall = np.flatnonzero(cumulative_hits >= recall * ground_truth.num_rows)
    return (
        lsh._replace(probes=lsh.probes[: meets_recall[0] + 1])
        if len(meets_recall)
        else None
    )


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    lsh: HashTables,
    n_shards: int,
    n_blocks: int,
) -> DataFrame:
    def group_by_tile(
        rows: DataFrame, hash_col: str, n_parts: int, copy_col: str, n_copies: int
    ):
        tiled = rows.selectExpr(
            f"int(pmod(xxhash64(vec_id), {n_parts})) AS {hash_col}",
            f"explode(sequence(0, {n_copies - 1})) AS {copy_col}",
            "*",
        ).selectExpr(
            f"shard * {n_blocks} + block AS tile",
            "vec_id AS id",
            "vector AS components",
        )
        # Tiles are small but compute-heavy, so Spark must not coalesce partitions by size.
        n_tasks = min(n_shards * n_blocks, 4 * get_task_count(rows.sparkSession))
        return tiled.repartitionById(n_tasks, "tile").groupBy("tile")

    candidates = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(vectors, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, lsh),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, lsh: HashTables
) -> pa.Table:
    """Return each query's top `k` in a shard by scoring the buckets it probes in each table."""
    dimensions = len(lsh.directions) - 1
    query_ids, queries = _deduplicate_by_id(block, dimensions)
    ids, vectors = _limit_duplicate_vectors(
        *_deduplicate_by_id(shard, dimensions), k + 1
    )
    top_k = _TopKAccumulator(query_ids, queries, ids, vectors, k)
    if len(ids) and len(query_ids):
        top_k.offer(np.arange(len(query_ids)), np.arange(min(k + 1, len(ids))))
        for table in lsh.each_table():
            for query_rows, vector_rows in _iter_probed_buckets(
                table, queries, vectors
            ):
                top_k.offer(query_rows, vector_rows)
    return top_k.result()


def _iter_probed_buckets(
    table: HashTables, queries: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and vector row indices for each probed, non-empty bucket of one table."""
    keys, probe_keys = (
        table.bucket_keys(vectors).ravel(),
        table.probe_keys(queries).ravel(),
    )
    vector_rows = np.argsort(keys)
    order = np.argsort(probe_keys)
    keys, probe_keys, query_rows = (
        keys[vector_rows],
        probe_keys[order],
        order // len(table.probes),
    )
    starts, sizes = find_runs(keys)
    left, right = (
        np.searchsorted(probe_keys, keys[starts], side) for side in ("left", "right")
    )
    for start, size, begin, end in np.stack([starts, sizes, left, right], 1)[
        left < right
    ].tolist():
        yield query_rows[begin:end], vector_rows[start : start + size]


class _TopKAccumulator:
    """Tracks the top `k` distinct candidates for each query.

    Matrix multiplication rounds differently between buckets, so it is only used as a prefilter,
    with an error margin. Candidates that pass are rescored pairwise, which keeps ties exact.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._ids = ids
        self._vectors = rows
        score_bounds = np.abs(queries).sum(axis=1) * np.abs(rows).max(initial=0)
        self._margins = 2 * rows.shape[1] * np.finfo(float).eps * score_bounds
        self._k = k
        self._floors = np.full((len(queries), 1), -np.inf)
        self._kept = query_ids[:0], ids[:0], np.zeros(0)
        self._offered, self._waiting = [], 0

    def offer(self, query_rows: np.ndarray, vector_rows: np.ndarray) -> None:
        """Add the vectors at `vector_rows` as candidates for the queries at `query_rows`."""
        vectors = self._vectors.take(vector_rows, 0).T
        step = _MAX_PAIRS_PER_CHUNK // len(vector_rows) + 1
        for offset in range(0, len(query_rows), step):
            chunk = query_rows[offset : offset + step]
            meets_threshold = self._queries.take(
                chunk, 0
            ) @ vectors >= self._floors.take(chunk, 0)
            query_idx, vec_idx = meets_threshold.nonzero()
            if len(query_idx):
                self._offered.append((chunk[query_idx], vector_rows[vec_idx]))
                self._waiting += len(query_idx)
                if self._waiting > self._k * len(self._queries):
                    self._merge()

    def result(self) -> pa.Table:
        """Return `query_id`, `vec_id` and the exact `score` for each query's top `k` candidates."""
        if self._offered:
            self._merge()
        query_idx, vec_idx, scores = self._kept
        return pa.table(
            {
                "query_id": self._query_ids[query_idx],
                "vec_id": self._ids[vec_idx],
                "score": scores,
            }
        )

    def _merge(self) -> None:
        query_idx, vec_idx = map(np.concatenate, zip(*self._offered, strict=True))
        scored = [self._kept]
        non_self_pairs = np.flatnonzero(
            self._query_ids[query_idx] != self._ids[vec_idx]
        )
        for chunk in np.array_split(non_self_pairs, len(non_self_pairs) // 1024 + 1):
            pairs = self._queries.take(query_idx[chunk], 0), self._vectors.take(
                vec_idx[chunk], 0
            )
            scored.append(
                (query_idx[chunk], vec_idx[chunk], np.einsum("ij,ij->i", *pairs))
            )
        query_idx, vec_idx, scores = map(np.concatenate, zip(*scored, strict=True))
        order = np.lexsort((vec_idx, -scores, query_idx))
        order = order[run_start_mask(query_idx[order], vec_idx[order])]
        _, sizes = find_runs(query_idx[order])
        ranks = concat_ranges(np.ones_like(sizes), sizes)
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self._floors[query_idx[kth], 0] = scores[kth] - self._margins[query_idx[kth]]
        self._kept, self._offered, self._waiting = (
            (query_idx[top_k], vec_idx[top_k], scores[top_k]),
            [],
            0,
        )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `limit` lowest ids per distinct vector, as the rest would lose every tie-break."""
    as_bytes = vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    starts, sizes = find_runs(as_bytes[order])
    rows = np.sort(order[concat_ranges(starts, np.minimum(sizes, limit))])
    return ids[rows], vectors[rows]


def _deduplicate_by_id(
    rows: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors."""
    ids, first_indices = np.unique(rows["id"].to_numpy(), return_index=True)
    return ids, _to_matrix(rows["components"].take(first_indices), dimensions)


def _to_matrix(lists: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(sizes), dimensions))
    matrix[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix
