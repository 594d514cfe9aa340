"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned from a histogram of piece lengths,
which has at most `capacity` entries regardless of corpus size. Spark then ranks the pieces within
each length, and a piece's rank determines its sequence and offset.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dayloom.llm.arrays import slice_batches
from dayloom.llm.tables import select_texts
from dayloom.llm.words import split_words
from dayloom.operators.joins import lookup_join
from dayloom.sources import materialize

_TOKEN_ID_BYTES = 4
# Word cache limit (about 40 MB). Eviction keeps the oldest half, since frequent words appear early.
_MAX_KNOWN_WORDS = 1_000_000
# Separator word that is rare in text and is a single token in most tokenizers.
_MARK = "~"
# Minimum number of salt buckets (lanes) used to rank pieces of the same length in parallel.
_MIN_LANES = 256

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_KNOWN_WORD_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def cut_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    *,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). Only a document's last piece can be shorter than `capacity`. A null or
    empty text yields one piece containing `end_id`. Every row is processed, including duplicates
    and rows with a null id. Other columns are ignored.

    `by_word` encodes each distinct word once, which is several times faster. It produces the same
    ids only for tokenizers that drop whitespace and never merge across it.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse the broadcast value across tasks, which preserves the encoder and its cache.
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _TokenEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        end_bytes = pack("<I", end_id)
        for batch in slice_batches(batches, max_bytes=2**22):
            encoded = (encoder.by_word if by_word else encoder.whole)(batch["text"])
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                ids += end_bytes
                for piece, offset in enumerate(
                    range(0, len(ids), capacity * _TOKEN_ID_BYTES)
                ):
                    chunk = ids[offset : offset + capacity * _TOKEN_ID_BYTES]
                    rows.append(
                        (
                            doc_id,
                            piece,
                            offset // _TOKEN_ID_BYTES,
                            len(chunk) // _TOKEN_ID_BYTES,
                            chunk,
                        )
                    )
            yield pa.record_batch(list(zip(*rows, strict=True)), _PIECE_SCHEMA)

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_pieces(
    pieces: DataFrame, capacity: int, *, lane_pieces: int = 2**18
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, aiming to minimize the number of sequences.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are kept,
    except that `sequence_id` and `offset` are overwritten. Sequences are numbered from 0 and have
    no gaps. The result is independent of input partitioning, and empty input returns no rows. Each
    length is salted to handle skew, so a ranking partition has at most about `lane_pieces` rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan = pa.Table.from_pylist(
        [
            dict(zip(_SLOT_COLUMNS, slot, strict=True))
            for slot in _slots(length_counts, capacity)
        ],
        pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64())),
    )

    n_salts = max(_MIN_LANES, max(length_counts.values(), default=0) // lane_pieces + 1)
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts))
    salted = pieces.select("length", salt.alias("lane"), F.struct("*").alias("row"))
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("before", cumsum - F.col("count"))
    )
    rank_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.join(offsets, ["length", "lane"]).select(
        "length",
        "row",
        (F.col("before") + F.row_number().over(rank_window) - 1).alias("rank"),
    )
    return (
        lookup_join(
            ranked, pieces.sparkSession.createDataFrame(plan), ["length"], "inner"
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `offsets` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        )
    )


def minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack all pieces, yielding each pattern of lengths and the number of bins that use it.

    Each pattern has the minimum slack for the remaining pieces, and stays optimal while enough of
    them remain. Ties go to a pattern with the longest piece, since long pieces need short ones to
    fill their bins. The minimum slack for a length can only grow as pieces are consumed, so a heap
    of the last known slacks finds the next pattern with few evaluations.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    heap = [(0, capacity - length) for length in remaining]
    while heap:
        min_slack, free_space = heap[0]
        if (first_length := capacity - free_space) not in remaining:
            heapq.heappop(heap)
            continue
        remaining[first_length] -= 1
        pattern = _solve_subset_sum(remaining, free_space) + Counter([first_length])
        remaining[first_length] += 1
        if (slack := capacity - sum(pattern.elements())) > min_slack:
            heapq.heapreplace(heap, (slack, free_space))
            continue
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= n_bins * copies
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def _solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the lengths with the largest sum within `capacity`, using short ones only as needed.

    Bit s of `sums` is set if a subset of the pieces tried so far sums to s. Copies of a length are
    added in groups of 1, 2, 4 and so on (binary splitting), which can represent any count.
    """
    if capacity == 0 or length_counts.get(capacity):
        return Counter([capacity] if capacity else [])
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, available in length_counts.items():
        if length > capacity:
            continue
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining and not sums >> capacity:
            copies = min(group_size, remaining)
            steps.append((length, copies, sums))
            sums = (sums | sums << length * copies) & capacity_mask
            remaining = remaining - copies
            group_size = 2 * group_size
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, Counter()
    for length, copies, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def _slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a plan row per pattern and length, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * copies, copies, sequence_id, offset
            next_rank[length] += n_bins * copies
            offset += length * copies
        sequence_id += n_bins


class _TokenEncoder:
    """Encodes texts as token ids serialized to bytes."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._ids(_MARK)
        self._known = pa.record_batch([[], []], _KNOWN_WORD_SCHEMA)

    def whole(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        is_full = self._known.num_rows > _MAX_KNOWN_WORDS
        cache = self._known[: _MAX_KNOWN_WORDS // 2] if is_full else self._known
        vocab_indices = np.array(
            pc.index_in(cache["word"], words.vocabulary).fill_null(-1)
        )
        cache_rows = np.full(len(words.vocabulary), -1)
        cache_rows[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached = words.vocabulary.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = cache.num_rows + np.arange(len(uncached))
        new_entries = (
            self._word_ids(uncached[i : i + 256]) for i in range(0, len(uncached), 256)
        )
        self._known = pa.concat_batches([cache, *new_entries])
        encoded = self._known["ids"].take(cache_rows[words.ids])
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[words.offsets]
        return [ids[start:stop].tobytes() for start, stop in pairwise(offsets)]

    def _word_ids(self, words: pa.Array) -> pa.RecordBatch:
        """Encode all words in one call using a separator, or one by one if it is ambiguous."""
        ids = self._ids(f" {_MARK} ".join([*words.to_numpy(zero_copy_only=False), ""]))
        sep_positions = (
            np.flatnonzero(ids == self._mark) if len(self._mark) == 1 else []
        )
        if len(sep_positions) == len(words):
            offsets = np.append(0, sep_positions - np.arange(len(sep_positions)))
            ids_per_word = pa.ListArray.from_arrays(
                offsets, np.delete(ids, sep_positions)
            )
        else:
            ids_per_word = [self._ids(word) for word in words.to_pylist()]
        return pa.record_batch([words, ids_per_word], _KNOWN_WORD_SCHEMA)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")
