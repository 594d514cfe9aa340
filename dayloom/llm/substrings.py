"""Exact substring deduplication: remove long word sequences that occur in earlier documents.

Each shard is a compressed FM-index. Backward search over the index gives, for every word position,
the longest sequence starting there that also occurs in an earlier document.

Querying every shard with every document would be quadratic in corpus size, so shards are
partitioned by content. A window's anchor is its minimizer (the n-gram with the smallest hash), and
each document is split into passages of consecutive windows with the same anchor. Identical windows
have identical anchors, so a passage is only indexed and searched in its anchor's shard, and is
skipped if no other document has that anchor. Passages are deduplicated by hash before indexing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.arrays import (
    run_start_mask,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    slice_batches,
    sliding_minimum,
)
from dayloom.llm.fm_index import FMIndex
from dayloom.llm.lookups import with_texts, remove_text_ranges
from dayloom.llm.tables import select_texts
from dayloom.llm.words import split_words
from dayloom.operators.joins import lookup_join
from dayloom.sizing import get_task_count
from dayloom.sources import materialize

_PASSAGE_SCHEMA = "doc_id long, start int, words int, anchor long, digest long"
_PASSAGE_KEY = ["anchor", "digest"]


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove the `repeated_spans` from `text` and add `words_removed`, keeping all rows and columns.

    Each word is removed with its trailing whitespace; the remaining text is preserved exactly. Null
    text stays null, and rows with a null id are unchanged.
    """

    def tokenize_with_whitespace(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(r"\s*+\S++\s*+"), 0)

    spans = materialize(repeated_spans(docs, window), "repeated-spans")
    return remove_text_ranges(
        docs, spans, tokenize_with_whitespace, "", "words_removed"
    )


def repeated_spans(
    docs: DataFrame, window: int = 50, *, shard_words: int = 2**18
) -> DataFrame:
    """Return the `doc_id`, `start` and `end` of each word span covered by duplicate windows.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A window is `window`
    consecutive words, and is a duplicate if it also occurs in a document with a smaller id. The
    first document to contain a window therefore keeps every occurrence of it. Rows with the same id
    are treated as copies of one document. Null ids, null texts and other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window must have at least one word, not {window}")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    passages = _find_shared_passages(
        texts.withColumn("start", F.lit(0)), window, max(window // 3, 1)
    )
    unique_passages = _deduplicate_passages(passages)

    # If an anchor's unique passages exceed the shard size, use each window as its own anchor.
    anchor_sizes = unique_passages.groupBy("anchor").agg(F.sum("words").alias("weight"))
    hot_anchors = materialize(
        anchor_sizes.filter(F.col("weight") > shard_words), "crowded-anchors"
    )
    if not hot_anchors.isEmpty():
        flagged = lookup_join(passages, hot_anchors, ["anchor"])
        windows = _find_shared_passages(
            _with_passage_text(flagged.dropna(), texts), window, window
        )
        passages = flagged.filter("weight IS NULL").drop("weight").union(windows)
        unique_passages = _deduplicate_passages(passages)

    total_words = unique_passages.agg(F.sum("words")).first()[0] or 0
    num_shards = max(total_words // shard_words + 1, get_task_count(docs.sparkSession))
    intervals = (
        _with_passage_text(unique_passages, texts)
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window),
            "anchor long, digest long, from_id long, to_id long, skipped int, matched int",
        )
    )
    matched_spans = (
        lookup_join(
            passages, materialize(intervals, "intervals"), _PASSAGE_KEY, "inner"
        )
        .filter("doc_id BETWEEN from_id AND to_id")
        .selectExpr(
            "doc_id", "start + skipped AS start", "start + skipped + matched AS end"
        )
    )
    return _merge_spans(matched_spans)


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return passages of `texts` (`doc_id`, `start`, `text`) whose anchor is in multiple documents."""
    extracted = texts.select("doc_id", "start", "text").mapInArrow(
        partial(_extract_passages, window, anchor_words), _PASSAGE_SCHEMA
    )
    passages = materialize(extracted, "passages")
    anchors = passages.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    # Materialize both join sides so that AQE can split the skewed partition of a hot anchor.
    shared_anchors = materialize(
        anchors.filter("is_shared").select("anchor"), "shared-anchors"
    )
    shared_passages = passages.join(shared_anchors, "anchor", "left_semi").select(
        *passages.columns
    )
    return materialize(shared_passages, "shared-passages")


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return each unique passage with a position in its first document and its last document's id."""
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "min_by(start, doc_id) AS start",
        "max(doc_id) AS last_id",
    )
    unique_passages = passages.groupBy(*_PASSAGE_KEY, "words").agg(
        *map(F.expr, agg_exprs)
    )
    return materialize(unique_passages, "distinct-passages")


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each passage's `text`."""
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    slice_sql = r"""
        inline(transform(array(regexp_extract_all(text, '\\S+', 0)), words -> transform(
            wanted, it -> struct(it, array_join(slice(words, it.start + 1, it.words), ' '))
        ))[0]) AS (passage, text)"""
    return (
        with_texts(passages_by_doc, texts)
        .selectExpr(slice_sql)
        .select("passage.*", "text")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )


def _extract_passages(
    window: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        counts = np.maximum(words.counts() - window + 1, 0)
        rows = lengths_to_run_ids(counts)
        positions = concat_ranges(words.offsets[:-1], counts)
        ngram_hashes = mix64(hash_ngrams(hashes, anchor_words))
        anchors = sliding_minimum(ngram_hashes, window - anchor_words + 1)[positions]
        # Repetitive text can keep the same anchor indefinitely, so split long runs as well.
        _, run_lengths = find_runs(rows, anchors)
        window_offsets = concat_ranges(np.zeros_like(run_lengths), run_lengths) % window
        passage_starts = np.flatnonzero(window_offsets == 0)
        positional_hashes = mix64(
            hash_ngrams(hashes, window)[positions] + window_offsets.view(np.uint64)
        )
        digests = np.add.reduceat(positional_hashes, passage_starts)
        row = rows[passage_starts]
        position = positions[passage_starts]
        start = batch["start"].to_numpy()[row] + position - words.offsets[row]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": start.astype(np.int32),
                "words": (
                    np.diff(passage_starts, append=len(rows)) + window - 1
                ).astype(np.int32),
                "anchor": anchors[passage_starts].view(np.int64),
                "digest": digests.view(np.int64),
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return each passage's matches of at least `window` words and the id range they apply to.

    Each passage is queried once for the first document that contains it and once for all later
    documents, which share the same result.
    """
    words = split_words(shard["text"].combine_chunks())
    first_id = shard["doc_id"].to_numpy()
    last_id = shard["last_id"].to_numpy()
    index = FMIndex(words.ids, words.offsets, first_id, len(words.vocabulary))

    duplicate_rows = np.flatnonzero(last_id > first_id)
    query_rows = np.concatenate([np.arange(shard.num_rows), duplicate_rows])
    from_id = np.concatenate([first_id, first_id[duplicate_rows] + 1])
    to_id = np.concatenate([first_id, last_id[duplicate_rows]])
    counts = words.counts()[query_rows]
    offsets = lengths_to_offsets(counts)
    query_tokens = words.ids[concat_ranges(words.offsets[query_rows], counts)]
    match_lengths = index.matching_statistics(query_tokens, offsets, from_id)

    ends = np.arange(len(match_lengths)) + match_lengths
    starts = np.flatnonzero((match_lengths >= window) & run_start_mask(ends))
    query_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            **{
                name: shard[name].take(query_rows[query_indices])
                for name in _PASSAGE_KEY
            },
            "from_id": from_id[query_indices],
            "to_id": to_id[query_indices],
            "skipped": (starts - offsets[query_indices]).astype(np.int32),
            "matched": match_lengths[starts].astype(np.int32),
        }
    )
