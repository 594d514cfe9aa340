"""Detect benchmark contamination in a corpus using approximate string matching.

By the q-gram lemma, a copy of an m-character passage with at most k edits retains at least
m + 1 - q (k + 1) of its q-grams, which lie on k + 1 adjacent diagonals. Shared q-grams are counted
in overlapping diagonal bands, using a sliding window over the benchmark item, and only passages
that reach this threshold in a band are aligned. The filter has no false negatives, regardless of
where a match starts in the item. The benchmark is broadcast in blocks, so document text is never
shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import (
    run_start_mask,
    code_points,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    slice_batches,
    split_by_weight,
)
from dayloom.llm.lookups import exclude_documents
from dayloom.llm.tables import select_texts
from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize

_SPACE = ord(" ")
_MAX_HITS_PER_CHUNK = 2**19
_MAX_BANDS_PER_CHUNK = 2**11
# Long items are split into overlapping sections of this many passages to fit in broadcast blocks.
_PASSAGES_PER_SECTION = 2**10
# Each alignment cell is encoded as edit count * _EDIT_COST + starting diagonal.
_EDIT_COST = 2**16


class MatchRule(NamedTuple):
    """Thresholds that define a benchmark match.

    A passage is any `passage_chars` consecutive characters of an item; the default is about a
    dozen words. Shorter items are treated as a single passage, and items under `min_chars` are
    skipped as too short to indicate contamination. A match allows up to `error_rate` edits per
    passage character.
    """

    passage_chars: int = 68
    error_rate: float = 0.1
    min_chars: int = 30
    q: int = 8

    def budget(self, length: int) -> int:
        """Return the maximum Levenshtein distance allowed for a passage of this length."""
        return int(self.error_rate * length + 1e-9)

    def band_step(self) -> int:
        """Return the stride between bands, in diagonals. Each band is two strides wide."""
        return max(self.budget(self.passage_chars), 8)


def benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule | None = None,
    *,
    block_passages: int = 20_000,
) -> DataFrame:
    """Return each matching `doc_id` and `item_id` pair with its minimum `edits` and match span.

    `start` and `end` are character offsets in the document that span all of the pair's matches.
    `benchmark_df` must have `item_id` and `text`. It is broadcast in blocks about the size of
    `block_passages` non-overlapping passages, with one corpus scan per block.

    Texts are lowercased and runs of non-alphanumeric characters are collapsed to one space before
    comparison. A passage shared by several items is reported for all of them. Null and empty texts
    never match, rows with the same id (including null) are treated as one document, and other
    columns are ignored.
    """
    rule = rule or MatchRule()
    if not 0 <= rule.error_rate < 0.5 or min(rule.passage_chars, rule.q) < 1:
        raise ValueError(
            f"{rule} needs positive lengths and an error rate from 0 to below 0.5"
        )
    items_df = materialize(
        benchmark_df.selectExpr("bigint(item_id) AS item_id", "nvl(text, '') AS text")
        .mapInArrow(partial(_split_sections, rule), "section string, item_id long")
        .distinct()
        .withColumn("key", F.sha2("section", 256)),
        "benchmark-sections",
    )
    # Deduplicate sections across items so that each is searched only once.
    sections_df = items_df.select("section", "key").distinct()
    total_chars = sections_df.selectExpr("nvl(sum(length(section)), 0)").first()[0]
    num_blocks = total_chars // (block_passages * rule.passage_chars) + 1
    match_dfs = []
    for block in range(num_blocks):
        by_q = defaultdict(dict)
        block_filter = f"pmod(hash(section), {num_blocks}) = {block}"
        for section, key in sections_df.filter(block_filter).collect():
            length = min(len(section), rule.passage_chars)
            max_lossless_q = length // (rule.budget(length) + 1)
            by_q[min(rule.q, max_lossless_q)][section] = key
        broadcast = docs_df.sparkSession.sparkContext.broadcast(dict(by_q))
        schema = "doc_id long, key string, start long, end long, edits long"
        matches_df = select_texts(docs_df).mapInArrow(
            partial(_find_matches, broadcast, rule), schema
        )
        match_dfs.append(materialize(matches_df, "benchmark-matches"))
        broadcast.destroy()
    return (
        lookup_join(
            reduce(DataFrame.union, match_dfs),
            items_df.select("key", "item_id"),
            ["key"],
        )
        .groupBy("doc_id", "item_id")
        .agg(
            *map(
                F.expr,
                ["min(start) AS start", "max(end) AS end", "min(edits) AS edits"],
            )
        )
    )


def contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule | None = None
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, matching `item_ids` and `min_edits` for each row.

    Clean documents have empty `item_ids` and null `min_edits`. See `benchmark_matches` for how
    nulls and duplicate ids are handled.
    """
    agg_exprs = "array_sort(collect_list(item_id)) AS ids", "min(edits) AS min_edits"
    contaminated_df = (
        benchmark_matches(docs_df, benchmark_df, rule)
        .groupBy("doc_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return lookup_join(
        docs_df.select("doc_id"), contaminated_df, ["doc_id"], null_safe=True
    ).selectExpr(
        "doc_id",
        "ids IS NOT NULL AS contaminated",
        "nvl(ids, array()) AS item_ids",
        "min_edits",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule | None = None
) -> DataFrame:
    """Drop the documents found by `benchmark_matches`, leaving all columns unchanged."""
    return exclude_documents(docs_df, benchmark_matches(docs_df, benchmark_df, rule))


class _PassageIndex:
    """Hash index of the q-grams in benchmark sections.

    A passage is identified by its section and its offset within that section. Diagonals are
    indexed by the text position that aligns with the section's end, which keeps them non-negative.
    """

    def __init__(self, sections: dict[str, str], rule: MatchRule) -> None:
        self.rule = rule
        self.keys = pa.array(sections.values(), pa.string())
        self.sizes = np.array([len(section) for section in sections])
        self.letters, self.starts = code_points("".join(sections)), lengths_to_offsets(
            self.sizes
        )
        self.lengths = np.minimum(self.sizes, rule.passage_chars)
        self.budgets = np.array([rule.budget(length) for length in self.lengths])
        self.needed = self.lengths + 1 - rule.q * (self.budgets + 1)

        counts = self.sizes - rule.q + 1
        section = lengths_to_run_ids(counts)
        offset = concat_ranges(np.zeros_like(counts), counts)
        self.shift = 64 - min(len(section).bit_length() + 4, 23)
        slots = self._slots(self.letters)[self.starts[section] + offset]
        self.slot_starts = lengths_to_offsets(
            np.bincount(slots, minlength=2 ** (64 - self.shift))
        )
        self.slot_starts = self.slot_starts.astype(np.int32)
        self.is_used = np.diff(self.slot_starts) > 0
        order = np.argsort(slots)
        self.offsets = offset[order]
        # Adding a text position to an entry gives the section index and diagonal in one integer.
        self.entries = (
            (section << 40) * rule.band_step() + self.sizes[section] - offset
        )[order]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the section, start, end and edit distance of each passage's best match per band."""
        for half_bands, offsets in self._hits(text):
            bands, first_offsets, counts = self._passages_with_enough_hits(
                half_bands, offsets
            )
            for start, stop in split_by_weight(counts, _MAX_BANDS_PER_CHUNK):
                runs = slice(start, stop)
                sections, band_ids = np.divmod(
                    np.repeat(bands[runs], counts[runs]), 1 << 40
                )
                passages = concat_ranges(first_offsets[runs], counts[runs])
                yield from self._align(
                    text, sections, passages, band_ids * self.rule.band_step()
                )

    def _slots(self, text: np.ndarray) -> np.ndarray:
        return (hash_ngrams(text, self.rule.q) >> self.shift).view(np.int64)

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the half-band and section offset of each shared q-gram, one text chunk at a time.

        Hash collisions also count as hits, which can only add candidate passages.
        """
        slots = self._slots(text)
        positions = np.flatnonzero(self.is_used[slots])
        entry_starts = self.slot_starts[slots[positions]]
        counts = self.slot_starts[slots[positions] + 1] - entry_starts
        for start, stop in split_by_weight(counts, _MAX_HITS_PER_CHUNK):
            # Extend the chunk so that any match starting inside it is counted in full.
            stop = np.searchsorted(
                positions, positions[stop - 1] + 2 * self.rule.passage_chars
            )
            entries = concat_ranges(entry_starts[start:stop], counts[start:stop])
            hits = self.entries[entries] + np.repeat(
                positions[start:stop], counts[start:stop]
            )
            yield hits // self.rule.band_step(), self.offsets[entries]

    def _passages_with_enough_hits(
        self, half_bands: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the band, first offset and size of each run of consecutive candidate passages."""
        order = np.argsort(half_bands)
        starts, half_band_hits = find_runs(half_bands[order])
        bands = half_bands[order[starts]]
        band_hits = half_band_hits + np.append(
            half_band_hits[1:] * (np.diff(bands) == 1), 0
        )
        is_candidate = band_hits >= self.needed[bands >> 40]
        bands = np.repeat(bands[is_candidate], band_hits[is_candidate])
        offsets = offsets[
            order[concat_ranges(starts[is_candidate], band_hits[is_candidate])]
        ]
        offsets = offsets[np.lexsort((offsets, bands))]
        sections = bands >> 40

        # Assign each passage to its first hit. The passage must start after the previous hit
        # and extend to the end of the hit that reaches the count threshold.
        last_hits = np.arange(len(bands)) + self.needed[sections] - 1
        is_in_band = last_hits < np.searchsorted(bands, bands, "right")
        min_offsets = (
            offsets.take(last_hits, mode="clip") + self.rule.q - self.lengths[sections]
        )
        first_offsets = np.maximum(
            np.where(run_start_mask(bands), 0, np.roll(offsets, 1) + 1), min_offsets
        )
        last_offsets = np.minimum(
            offsets, self.sizes[sections] - self.lengths[sections]
        )
        is_run = is_in_band & (first_offsets <= last_offsets)
        return (
            bands[is_run],
            first_offsets[is_run],
            (last_offsets + 1 - first_offsets)[is_run],
        )

    def _align(
        self,
        text: np.ndarray,
        sections: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Compute banded substring edit distance, padding each band by the edit budget."""
        margin = int(self.budgets.max())
        band_offsets = np.arange(2 * (self.rule.band_step() + margin), dtype=np.int32)[
            :, None
        ]
        origins = diagonals - self.sizes[sections] + offsets - margin
        passage_starts = self.starts[sections] + offsets
        costs = np.repeat(band_offsets, len(sections), axis=1)
        for row in range(self.rule.passage_chars):
            is_mismatch = (
                text.take(origins + row + band_offsets, mode="clip")
                != self.letters[passage_starts + row]
            )
            prev_costs = costs
            costs = costs + is_mismatch * np.int32(_EDIT_COST)
            np.minimum(costs[:-1], prev_costs[1:] + _EDIT_COST, out=costs[:-1])
            costs = (
                np.minimum.accumulate(costs - band_offsets * _EDIT_COST)
                + band_offsets * _EDIT_COST
            )
            edits, start_diagonals = np.divmod(costs.min(axis=0), _EDIT_COST)
            within_budget = edits <= self.budgets[sections]
            is_complete = self.lengths[sections] == row + 1
            if (is_match := within_budget & is_complete).any():
                ends = origins[is_match] + row + 1 + costs[:, is_match].argmin(axis=0)
                yield sections[is_match], origins[is_match] + start_diagonals[
                    is_match
                ], ends, edits[is_match]
            if not (is_active := within_budget & ~is_complete).all():
                sections = sections[is_active]
                passage_starts = passage_starts[is_active]
                origins = origins[is_active]
                costs = costs[:, is_active]
                if not len(sections):
                    return


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping BMP code points to lowercase, or a space if not alphanumeric."""
    table = np.arange(0x110000, dtype=np.uint32)
    bmp_chars = map(chr, range(0x10000))
    table[:0x10000] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE for char in bmp_chars
    ]
    return table


def _folded(
    texts: Sequence[str], char_map: np.ndarray, gap: int
) -> tuple[np.ndarray, ...]:
    """Normalize and concatenate the texts, prefixing each with `gap` zeros.

    Return the normalized code points, a mask of the retained characters, and each text's start
    offset before spaces are collapsed.
    """
    chars = char_map[code_points("".join(" " * gap + text for text in texts))]
    starts = lengths_to_offsets([gap + len(text) for text in texts])[:-1]
    chars[(starts[:, None] + np.arange(gap)).ravel()] = 0
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    return chars[keep_mask], keep_mask, starts + gap


def _split_sections(
    rule: MatchRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    char_map = _build_normalization_table()
    size = _PASSAGES_PER_SECTION + rule.passage_chars - 1
    for batch in slice_batches(batches):
        sections, item_ids = [], []
        for item_id, text in zip(*batch.to_pydict().values(), strict=True):
            text = (
                _folded([text], char_map, 0)[0].tobytes().decode("utf-32-le").strip(" ")
            )
            if len(text) >= max(rule.min_chars, 1):
                last_start = max(len(text) - rule.passage_chars, 0)
                for start in range(0, last_start + 1, _PASSAGES_PER_SECTION):
                    sections.append(text[start : start + size])
                    item_ids.append(item_id)
        yield pa.record_batch(
            {
                "section": pa.array(sections, pa.string()),
                "item_id": pa.array(item_ids, pa.int64()),
            }
        )


def _find_matches(
    by_q: Broadcast, rule: MatchRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexes = [
        _PassageIndex(sections, rule._replace(q=q))
        for q, sections in by_q.value.items()
    ]
    # Pad between texts so that a band cannot contain matches of the same passage in two texts.
    char_map = _build_normalization_table()
    gap = max(rule.passage_chars, 6 * rule.band_step())
    for batch in slice_batches(batches, max_bytes=2**20):
        texts = [*batch["text"].to_pylist(), ""]
        chars, keep_mask, text_starts = _folded(texts, char_map, gap)
        matches = (
            (index, *match) for index in indexes for match in index.search(chars)
        )
        original_offsets = np.flatnonzero(keep_mask)
        for index, sections, starts, ends, edits in matches:
            rows = (
                np.searchsorted(
                    text_starts - gap // 2, original_offsets[starts], "right"
                )
                - 1
            )
            # Copied text matches many consecutive passages, so merge each run into one row.
            runs = np.flatnonzero(run_start_mask(rows, sections))
            rows = rows[runs]
            starts = np.minimum.reduceat(starts, runs)
            ends = np.maximum.reduceat(ends, runs)
            edits = np.minimum.reduceat(edits, runs)
            lengths = text_starts[rows + 1] - text_starts[rows] - gap
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "key": index.keys.take(sections[runs]),
                    "start": np.maximum(
                        original_offsets[starts] - text_starts[rows], 0
                    ),
                    "end": np.minimum(
                        original_offsets[ends - 1] + 1 - text_starts[rows], lengths
                    ),
                    "edits": edits.astype(np.int64),
                }
            )
