"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets are collapsed into one node.
2. Sets are assigned to size bands that double in width. Two sets can only meet the threshold if they
   share one of their rarest shingles (prefix filtering), so they are bucketed by band and prefix
   shingle. Large sets would share single shingles by chance, so they are bucketed by shingle pairs.
3. Within each bucket, hashed bitmaps give an upper bound on each pair's overlap. No text has been
   shuffled yet.
4. Candidates that pass the bitmap filter are regrouped by band, joined with their texts, and
   verified by exact intersection of sorted arrays.

No step introduces false negatives. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slice_batches,
)
from dayloom.llm.buckets import Entries, find_shared_buckets
from dayloom.llm.lookups import split_by_bloom_filter, with_texts, exclude_documents
from dayloom.llm.shingles import (
    Bitmaps,
    PairPredicate,
    RaggedSets,
    as_fraction,
    bit_lengths,
    make_jaccard_predicate,
    build_shingles,
)
from dayloom.llm.tables import select_texts
from dayloom.llm.tiles import (
    BLOCK_BYTES,
    cluster_within_buckets,
    find_pairs_within_buckets,
)
from dayloom.llm.words import split_words
from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize

SetBuilder = Callable[[pa.Array], RaggedSets]

# Shingle frequencies are counted in a fixed-size hash table, which is aggregated in chunks.
_SLOT_BITS = 20
_NUM_SLOTS = 2**_SLOT_BITS
_TABLE_PARTS = 1024
_LARGE_SET_SIZE = 256


class _Candidates(NamedTuple):
    """Each document's node, each node's canonical document, and the buckets to verify exactly."""

    profiles: DataFrame
    nodes: DataFrame
    members: DataFrame
    payloads: DataFrame
    test_for: Callable[[pa.Array], PairPredicate]


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its connected component's min id).

    A document's shingles are its distinct n-grams of `shingle_words` words, after ASCII lowercasing;
    a shorter text is a single shingle. Two documents are linked when their Jaccard similarity is
    greater than or equal to `threshold`. A null text or one without words has no shingles and matches
    nothing. Rows that share an id are treated as duplicates, and each produces an output row. Rows
    with a null id are dropped, and other columns are ignored.
    """
    profiles, nodes, *bucket_args = _generate_candidates(
        docs, threshold, shingle_words, block_bytes
    )
    roots = cluster_within_buckets(*bucket_args, block_bytes)
    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.nvl("root", "node")
    )
    components = (
        node_roots.groupBy("root")
        .agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    node_components = lookup_join(
        node_roots.select("node", "root"), components, ["root"], "inner"
    )
    return lookup_join(
        profiles.drop("payload"),
        node_components.select("node", "component_id"),
        ["node"],
    ).selectExpr("doc_id", "n_shingles", "nvl(component_id, doc_id) AS component_id")


def jaccard_links(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the edges behind `jaccard_components` as `doc_id`, a smaller `other_id` and `is_copy`.

    Among documents with identical shingle sets, the lowest id is canonical, and the rest appear only
    as its duplicates. All edges between distinct sets are listed, so near-duplicates yield many rows.
    """
    profiles, nodes, *bucket_args = _generate_candidates(
        docs, threshold, shingle_words, block_bytes
    )
    canonical = nodes.select("node", "doc_id")
    similar_pairs = (
        find_pairs_within_buckets(*bucket_args, block_bytes)
        .join(canonical.toDF("node", "one"), "node")
        .join(canonical.toDF("other", "two"), "other")
        .selectExpr(
            "greatest(one, two) AS doc_id",
            "least(one, two) AS other_id",
            "false is_copy",
        )
    )
    duplicates = lookup_join(
        profiles.drop("payload"), canonical.toDF("node", "first"), ["node"], "inner"
    )
    return similar_pairs.union(
        duplicates.filter("doc_id > first").selectExpr("doc_id", "first", "true")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row with the lowest id from each of the `jaccard_components`, preserving all columns.

    Rows with a null id are retained.
    """
    duplicate_ids = materialize(
        jaccard_components(docs, threshold, shingle_words)
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(component_id = doc_id) AS stays"),
            F.count("*").alias("rows"),
        )
        .filter("NOT stays OR rows > 1"),
        "near-duplicates",
    )
    retained = exclude_documents(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return retained
    duplicates = split_by_bloom_filter(docs, repeated_ids)[0].join(
        repeated_ids, "doc_id", "left_semi"
    )
    return retained.unionByName(duplicates.dropDuplicates(["doc_id"]))


def _generate_candidates(
    docs: DataFrame, threshold: float, width: int, block_bytes: int
) -> _Candidates:
    if width < 1:
        raise ValueError(f"a shingle must have at least one word, not {width}")
    ratio = as_fraction(threshold)
    sets_of = partial(_build_word_shingles, width=width)
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    schema = "doc_id long, n_shingles long, node long, payload binary"
    profiles = materialize(
        texts.mapInArrow(partial(_compute_profiles, sets_of), schema), "profiles"
    )
    nodes = materialize(
        profiles.filter("n_shingles > 0")
        .groupBy("node", "n_shingles", "payload")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
        "shingle-sets",
    )

    counts = _count_shingles(texts, sets_of)
    frequency_ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(frequency_ranks)
    buckets = find_shared_buckets(
        texts,
        lambda batch: _build_prefix_keys(sets_of(batch), broadcast_ranks.value, ratio),
        int(2 * int(counts.sum()) * (1 - ratio)) + nodes.count(),
    )
    candidates = cluster_within_buckets(
        buckets,
        nodes.select("node", "payload"),
        partial(_make_bitmap_predicate, ratio),
        block_bytes,
    )

    candidates = candidates.union(candidates.select("root", "root").distinct()).join(
        nodes, "node"
    )
    candidates = materialize(candidates.drop("payload"), "suspects")
    max_match_size = f"n_shingles * {ratio.denominator} div {ratio.numerator}"
    bands = F.expr(
        f"explode(sequence(length(bin(n_shingles)), length(bin({max_match_size}))))"
    )
    payloads = with_texts(candidates, texts).selectExpr("node", "text AS payload")
    return _Candidates(
        profiles,
        nodes,
        candidates.withColumn("band", bands).selectExpr(
            "xxhash64(root, band) AS bucket", "node"
        ),
        materialize(payloads, "suspect-texts"),
        lambda batch: make_jaccard_predicate(sets_of(batch), ratio),
    )


def _build_word_shingles(texts: pa.Array, width: int) -> RaggedSets:
    words = split_words(pc.ascii_lower(texts))
    return build_shingles(words.hashes(), words.offsets, width).sorted()


def _nodes(sets: RaggedSets) -> np.ndarray:
    """Compute a 64-bit fingerprint of each set, used as its node id."""
    prefix_sums = np.cumulative_sum(sets.values, include_initial=True)
    return np.diff(prefix_sums[sets.offsets]).view(np.int64)


def _compute_profiles(
    sets_of: SetBuilder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size, node id and payload (the set size followed by its bitmap)."""
    for batch in slice_batches(batches):
        sets = sets_of(batch["text"])
        words, starts, widths, sizes = sets.bitmaps(bits_per_value=2)
        payloads = [
            size.tobytes() + words[start : start + width].tobytes()
            for size, start, width in zip(sizes, starts, widths, strict=True)
        ]
        yield pa.record_batch(
            [batch["doc_id"], sizes, _nodes(sets), payloads],
            ["doc_id", "n_shingles", "node", "payload"],
        )


def _make_bitmap_predicate(threshold: Fraction, payloads: pa.Array) -> PairPredicate:
    words = np.frombuffer(b"".join(payloads.to_pylist()), np.uint64)
    offsets = lengths_to_offsets(pc.binary_length(payloads).to_numpy() // 8)
    starts = offsets[:-1]
    bitmaps = Bitmaps(
        words, starts + 1, np.diff(offsets) - 1, words[starts].view(np.int64)
    )
    return partial(bitmaps.may_link, threshold=threshold)


def _count_shingles(texts: DataFrame, sets_of: SetBuilder) -> np.ndarray:
    """Count the shingles that hash to each table slot, across all documents."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_NUM_SLOTS, np.uint32)
        for batch in slice_batches(batches):
            np.add.at(table, _slots(sets_of(batch["text"])), np.uint32(1))
        parts = [part.tobytes() for part in table.reshape(_TABLE_PARTS, -1)]
        if table.any():
            yield pa.record_batch({"part": range(_TABLE_PARTS), "counts": parts})

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(np.int64)
        for batch in batches:
            for part, counts in zip(*batch.to_pydict().values(), strict=True):
                totals[part] += np.frombuffer(counts, np.uint32)
        if totals:
            parts = [total.tobytes() for total in totals.values()]
            yield pa.record_batch({"part": list(totals), "counts": parts})

    schema = "part long, counts binary"
    partial_counts = (
        texts.select("text").mapInArrow(count_partition, schema).repartition("part")
    )
    table = np.zeros((_TABLE_PARTS, _NUM_SLOTS // _TABLE_PARTS), np.int64)
    for part, counts in partial_counts.mapInArrow(merge_counts, schema).collect():
        table[part] = np.frombuffer(counts, np.int64)
    return table.ravel()


def _slots(sets: RaggedSets) -> np.ndarray:
    return sets.values.view(np.int64) & (_NUM_SLOTS - 1)


def _build_prefix_keys(
    sets: RaggedSets, frequency_ranks: np.ndarray, threshold: Fraction
) -> Entries:
    """Build the prefix-filter bucket keys for each set.

    A pair is compared in the band of its larger set. If it needs an overlap of m shingles, the c + 1
    rarest shared shingles are among the n - m + c + 1 rarest of a set of size n. With shingles split
    into c classes, two of those must share a class. Small sets use single shingles (c = 0).
    """
    ranks = frequency_ranks[_slots(sets)].astype(np.uint64) << (64 - _SLOT_BITS)
    rarest_first = (
        RaggedSets(ranks | sets.values >> _SLOT_BITS, sets.offsets).sorted().values
    )
    sizes, nodes, (numer, denom) = (
        sets.sizes(),
        _nodes(sets),
        threshold.as_integer_ratio(),
    )
    bands = bit_lengths(sizes)
    min_overlap = np.maximum(-(-sizes * numer // denom), 1)
    entries = [(rarest_first[:0], nodes[:0])]
    while (prefix_lengths := np.maximum(sizes - min_overlap + 1, 0)).any():
        min_size = (1 << bands) // 2
        class_ratio = float(min(1 - threshold, threshold / 2))
        num_classes = (class_ratio * min_size * (min_size >= _LARGE_SET_SIZE)).astype(
            np.int64
        )
        prefix_lengths += num_classes * (prefix_lengths > 0)
        shingles, set_idx = rarest_first[
            concat_ranges(sets.offsets[:-1], prefix_lengths)
        ], lengths_to_run_ids(prefix_lengths)
        salted = mix64(shingles ^ mix64(bands.view(np.uint64))[set_idx])
        entries += [
            (keys, nodes[rows])
            for keys, rows in _iter_class_pair_keys(salted, set_idx, num_classes)
        ]
        bands, min_overlap = bands + 1, -(
            -(sizes + (1 << bands)) * numer // (numer + denom)
        )
    keys, node_ids = zip(*entries, strict=True)
    return np.concatenate(keys), np.concatenate(node_ids)


def _iter_class_pair_keys(
    shingles: np.ndarray, set_idx: np.ndarray, num_classes: np.ndarray
) -> Iterator[Entries]:
    """Yield a key per shingle pair in the same set and class, or per shingle if a set has no classes."""
    is_single = num_classes[set_idx] == 0
    yield shingles[is_single], set_idx[is_single]
    shingles = shingles[~is_single]
    set_idx = set_idx[~is_single]
    groups = set_idx << 32 | shingles.view(np.int64) % num_classes[set_idx]
    order = np.argsort(groups)
    shingles = shingles[order]
    groups = np.append(groups[order], -1)
    left, distance = np.arange(len(shingles)), 1
    while len(left := left[groups[left] == groups[left + distance]]):
        yield mix64(shingles[left] + shingles[left + distance]), set_idx[left]
        distance += 1
