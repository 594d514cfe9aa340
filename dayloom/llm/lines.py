"""Remove exact and near-duplicate lines across a corpus.

Identical lines form one node, identified by a 64-bit hash. Nodes whose MinHash signatures match in
an LSH band are candidates, and are linked if the exact Jaccard similarity of their character shingles
meets the threshold. Only the first line in corpus order is kept from each connected component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import (
    code_points,
    mix64,
    lengths_to_offsets,
    slice_batches,
    split_by_weight,
)
from dayloom.llm.buckets import Entries, find_shared_buckets
from dayloom.llm.lookups import with_texts, remove_text_ranges
from dayloom.llm.shingles import (
    PairPredicate,
    RaggedSets,
    as_fraction,
    make_jaccard_predicate,
    build_shingles,
)
from dayloom.llm.tables import select_texts
from dayloom.llm.tiles import BLOCK_BYTES, cluster_within_buckets
from dayloom.llm.words import hash_strings
from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize

# Signatures are computed in chunks of this many characters so that they fit in the CPU cache.
_CACHED_CHARS = 2**16


class LineSimilarity(NamedTuple):
    """The similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    A pair with similarity s is a candidate with probability 1 - (1 - s ** band_size) ** bands. With
    the defaults that is 99.8% at the threshold and over 99.9999% at 0.9. Beyond a few hundred
    million lines, use more and wider bands, such as 32 bands of 8, to keep false positives rare.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 16
    band_size: int = 5


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity | None = None,
    count: str = "lines_removed",
) -> DataFrame:
    """Remove the `repeated_lines` from `text`, and add the number removed as the column `count`.

    All rows and columns are preserved, as are the order and content of the remaining lines. A null
    text stays null, and a text with every line removed becomes empty. Rows with a null id are unchanged.
    """
    duplicates = repeated_lines(docs, similarity)
    ranges = materialize(
        duplicates.selectExpr("doc_id", "line AS start", "line + 1 AS end"), "repeats"
    )
    return remove_text_ranges(
        docs, ranges, lambda text: F.split(text, "\n"), "\n", count
    )


def repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity | None = None,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each duplicate's `doc_id` and zero-based `line`, with its `kept_doc_id` and `kept_line`.

    Texts are split on newlines, and lines are lowercased and trimmed before comparison. A line shorter
    than a shingle matches only exact duplicates, and blank lines match nothing. The canonical line
    has the lowest id, then the lowest line number. Rows that share an id are treated as duplicates of
    one document. Rows with a null id or text are skipped, and other columns are ignored.
    """
    similarity = similarity or LineSimilarity()
    as_fraction(similarity.threshold)
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    lines = texts.mapInArrow(_fingerprint_lines, "doc_id long, line int, node long")
    lines = materialize(lines, "lines")
    agg_exprs = "min(struct(doc_id, line)) AS first", "count(*) AS copies"
    nodes = materialize(
        lines.groupBy("node").agg(*map(F.expr, agg_exprs)), "distinct-lines"
    )
    num_entries = lines.count() * similarity.bands
    members = find_shared_buckets(
        texts, partial(_compute_band_keys, similarity), num_entries
    )

    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node")
        .groupBy("first.doc_id")
        .agg(F.collect_list(F.struct("node", "first.line")).alias("wanted")),
        "candidate-lines",
    )
    payload_expr = """
        inline(transform(array(split(text, '\n')),
            lines -> transform(wanted, it -> struct(it.node, nvl(get(lines, it.line), ''))))[0])
        AS (node, payload)"""
    payloads = materialize(
        with_texts(candidates, texts).selectExpr(payload_expr), "candidate-texts"
    )
    roots = cluster_within_buckets(
        members, payloads, partial(_make_similarity_predicate, similarity), block_bytes
    )

    node_roots = roots.union(roots.select("root", "root").distinct())
    duplicate_nodes = materialize(
        nodes.join(node_roots, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("node", "nvl(root, node) AS root", "first"),
        "line-components",
    )
    canonical = duplicate_nodes.groupBy("root").agg(F.min("first").alias("kept"))
    canonical = canonical.selectExpr(
        "root", "kept.doc_id AS kept_doc_id", "kept.line AS kept_line"
    )
    canonical_by_node = lookup_join(
        duplicate_nodes.drop("first"), canonical, ["root"], "inner"
    ).drop("root")
    return (
        lookup_join(lines, canonical_by_node, ["node"], "inner")
        .filter("doc_id != kept_doc_id OR line != kept_line")
        .drop("node")
        .dropDuplicates(["doc_id", "line"])
    )


def _normalize_lines(lines: Iterable[str]) -> list[str]:
    return [line.strip().lower() for line in lines]


def _fingerprint_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        records = [
            (row, line_number, line)
            for row, text in enumerate(batch["text"].to_pylist())
            for line_number, line in enumerate(_normalize_lines(text.split("\n")))
            if line
        ]
        if records:
            rows, line_numbers, lines = zip(*records, strict=True)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(rows)),
                    "line": pa.array(line_numbers, pa.int32()),
                    "node": hash_strings(lines).view(np.int64),
                }
            )


def _build_char_shingles(lines: Sequence[str], width: int) -> RaggedSets:
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    return build_shingles(
        code_points("".join(lines)) + 1, lengths_to_offsets(lengths), width
    )


def _compute_band_keys(similarity: LineSimilarity, texts: pa.Array) -> Entries:
    """Compute an LSH key per line and band. Each hash function multiplies by an odd number."""
    lines = list(
        filter(
            None,
            dict.fromkeys(_normalize_lines("\n".join(texts.to_pylist()).split("\n"))),
        )
    )
    seeds = (
        mix64(
            np.arange(1, similarity.bands * similarity.band_size + 1, dtype=np.uint64)
        )
        | 1
    )
    signatures = np.empty((len(seeds), len(lines)), np.uint32)
    for start, stop in split_by_weight(
        np.fromiter(map(len, lines), np.int64), _CACHED_CHARS
    ):
        values, offsets = _build_char_shingles(
            lines[start:stop], similarity.shingle_chars
        )
        values = values.astype(np.uint32)
        permuted = np.empty_like(values)
        for signature, factor in zip(signatures, seeds.astype(np.uint32), strict=True):
            np.multiply(values, factor, out=permuted)
            np.minimum.reduceat(permuted, offsets[:-1], out=signature[start:stop])
    weighted = (signatures * mix64(seeds)[:, None]).reshape(*similarity[2:], len(lines))
    nodes = hash_strings(lines).view(np.int64)
    return mix64(weighted.sum(axis=1)).ravel(), np.tile(nodes, similarity.bands)


def _make_similarity_predicate(
    similarity: LineSimilarity, lines: pa.Array
) -> PairPredicate:
    sets = _build_char_shingles(
        _normalize_lines(lines.to_pylist()), similarity.shingle_chars
    ).sorted()
    return make_jaccard_predicate(sets, as_fraction(similarity.threshold))
