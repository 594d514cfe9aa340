"""Find the hash keys shared between texts when the vast majority of keys are unique."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dayloom.llm.arrays import run_start_mask, mix64, find_runs, slice_batches
from dayloom.session import unless_configured
from dayloom.sizing import get_task_count
from dayloom.sources import materialize

Entries = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_ENTRIES = 2**20
# A bucket that exceeds this size in a single task's buffer is already known to be shared.
_SMALL_BUCKET_SIZE = 16
# Let Spark detect a retried task whose output differs, so it does not mix the two attempts.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def find_shared_buckets(
    texts_df: DataFrame,
    extract_entries: Callable[[pa.Array], Entries],
    expected_entries: int,
) -> DataFrame:
    """Return `bucket` and `node` rows for every key shared by at least two distinct nodes.

    `extract_entries` maps an array of texts to unsigned 64-bit keys and their nodes. Entries are
    shuffled in packed blocks, at 12 bytes per entry, with truncated keys. Truncation makes about
    one in 4,000 buckets collide with another, but never splits a bucket. Small buckets with
    identical members are deduplicated.

    To avoid skew, a task sends only a few entries of a hot key to that key's shard. The selection
    depends on row order, which is deterministic for file sources. For other inputs, shuffle
    checksums let Spark detect task retries that produce different output.
    """
    num_shards = max(
        4 * get_task_count(texts_df.sparkSession),
        expected_entries // _MAX_BUFFERED_ENTRIES,
    )

    def build_shard_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, max_bytes=2**20):
            buffer.append(extract_entries(batch["text"]))
            if sum(len(keys) for keys, _ in buffer) >= _MAX_BUFFERED_ENTRIES:
                yield _partition_entries(buffer, num_shards)
                buffer = []
        if buffer:
            yield _partition_entries(buffer, num_shards)

    members_df = (
        texts_df.select("text")
        .mapInArrow(build_shard_blocks, "shard long, keys binary, nodes binary")
        .groupBy("shard")
        .applyInArrow(_filter_shared_entries, "bucket long, node long")
    )
    with unless_configured(texts_df.sparkSession, _SHUFFLE_CHECKSUM_CONF):
        return materialize(members_df.distinct(), "buckets")


def _partition_entries(entries: list[Entries], num_shards: int) -> pa.RecordBatch:
    """Pack entries into one block per shard, routing hot-key overflow to a negative shard id."""
    keys, nodes = map(np.concatenate, zip(*entries, strict=True))
    keys, nodes = _deduplicate_entries(
        (keys >> 32) % num_shards << 32 | keys & 0xFFFFFFFF, nodes
    )
    starts, sizes = find_runs(keys)
    is_overflow = np.arange(len(keys)) - np.repeat(starts, sizes) > _SMALL_BUCKET_SIZE
    overflow_shard = -1 - TaskContext.get().partitionId()
    rows = [(overflow_shard, keys[is_overflow].tobytes(), nodes[is_overflow].tobytes())]
    keys = keys[~is_overflow]
    nodes = nodes[~is_overflow]
    for start, size in zip(*find_runs(keys >> 32), strict=True):
        block = (
            keys[start : start + size].astype(np.uint32),
            nodes[start : start + size],
        )
        rows.append((int(keys[start] >> 32), *(column.tobytes() for column in block)))
    return pa.record_batch(list(zip(*rows, strict=True)), ["shard", "keys", "nodes"])


def _filter_shared_entries(blocks: pa.Table) -> pa.Table:
    shard = blocks["shard"][0].as_py()
    keys, nodes = (b"".join(blocks[name].to_pylist()) for name in ("keys", "nodes"))
    nodes = np.frombuffer(nodes, np.int64)
    if shard < 0:
        return pa.table({"bucket": np.frombuffer(keys, np.int64), "node": nodes})
    keys, nodes = _deduplicate_entries(
        np.frombuffer(keys, np.uint32).astype(np.int64) | shard << 32, nodes
    )
    starts, sizes = find_runs(keys)
    member_hashes = np.add.reduceat(mix64(nodes.view(np.uint64)), starts).view(np.int64)
    buckets = np.repeat(
        np.where(sizes > _SMALL_BUCKET_SIZE, keys[starts], member_hashes), sizes
    )
    is_shared = np.repeat(sizes > 1, sizes)
    return pa.table({"bucket": buckets[is_shared], "node": nodes[is_shared]})


def _deduplicate_entries(keys: np.ndarray, nodes: np.ndarray) -> Entries:
    """Return distinct entries sorted by key. Only the few duplicate keys need a secondary sort."""
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    _, sizes = find_runs(keys)
    tie_indices = np.flatnonzero(np.repeat(sizes > 1, sizes))
    nodes[tie_indices] = nodes[
        tie_indices[np.lexsort((nodes[tie_indices], keys[tie_indices]))]
    ]
    is_first = run_start_mask(keys, nodes)
    return keys[is_first], nodes[is_first]
