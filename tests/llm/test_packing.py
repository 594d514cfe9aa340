"""Sequence packing tests: exact token ID round trips, and bin packing against brute force."""

import os
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dayloom.llm.packing import (
    assemble_sequences,
    cut_pieces,
    minimum_slack_bins,
    place_pieces,
)
from tests.llm.corpora import make_documents_df, generate_text, add_conflicting_columns
from tests.support import make_df, collect_sorted_rows


@given(st.lists(st.integers(1, 30), max_size=11))
@settings(deadline=None, database=None)
def test_each_bin_has_minimum_slack_given_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for bin_pattern, num_bins in minimum_slack_bins(Counter(lengths), 30):
        for _ in range(num_bins):
            piece_lengths = list(remaining.elements())
            subset_sums = {
                sum(subset)
                for n in range(len(piece_lengths) + 1)
                for subset in combinations(piece_lengths, n)
            }
            assert bin_pattern <= remaining
            assert sum(bin_pattern.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining -= bin_pattern
    assert not remaining


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packed_sequences_round_trip_every_document(spark, name, by_word):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))
    texts = [generate_text(seed, seed % 60) for seed in range(300)] + ["same"] * 200
    texts += [None, "", " \n", generate_text(0, 20_000)]
    texts += ["a ~ b~ it's<|endoftext|> e\u0301 \u0301x ΟΔΟΣ\x85y"]
    pieces_df = cut_pieces(
        make_documents_df(spark, texts), tokenizer_path, 64, end_id=1, by_word=by_word
    )
    packed_df = place_pieces(pieces_df, 64).cache()
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }

    restored_token_ids = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == 64 * piece == len(restored_token_ids[doc_id])
        restored_token_ids[doc_id].extend(
            sequences[sequence_id][offset : offset + length]
        )
    packed_df.unpersist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    assert restored_token_ids == [[*encoding.ids, 1] for encoding in encodings]
    total_tokens = sum(map(len, restored_token_ids))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.01 * total_tokens / 64 + 1


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    pieces_df = make_df(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, 2), (None, 0, 2)] * 2
    )
    packed_df = place_pieces(add_conflicting_columns(pieces_df), 4)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 2),
        (1, 0),
        (1, 2),
    ]
    with pytest.raises(ValueError, match="every length"):
        place_pieces(pieces_df, 1)


def test_pieces_with_skewed_length_are_numbered_contiguously_across_buckets(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "2L AS length"
    )
    packed_df = place_pieces(pieces_df, 4, lane_pieces=3)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [
        divmod(2 * n, 4) for n in range(3000)
    ]
