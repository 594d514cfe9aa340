"""Tests for substring deduplication against a brute-force sliding-window reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dayloom.llm.arrays import lengths_to_offsets
from dayloom.llm.fm_index import FMIndex, WaveletTree
from dayloom.llm.substrings import remove_repeats, repeated_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_rows

TEXTS_WITH_OWNER_IDS = st.lists(
    st.tuples(st.integers(0, 5), st.lists(st.integers(0, 3), min_size=1, max_size=40)),
    min_size=1,
    max_size=8,
)


def test_wavelet_tree_rank_matches_linear_scan():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.3, 1024), 90)
    query_symbols = np.arange(100)
    positions = np.stack([np.full(100, position) for position in (0, 64, 517, 1024)])
    expected = [np.bincount(symbols[: row[0]], minlength=100) for row in positions]
    np.testing.assert_array_equal(
        WaveletTree(symbols, 100).rank(query_symbols, positions), expected
    )


@given(indexed=TEXTS_WITH_OWNER_IDS, streamed=TEXTS_WITH_OWNER_IDS)
@settings(deadline=None, database=None, max_examples=60)
def test_matching_statistics_finds_longest_matches_with_lower_owner_ids(
    indexed, streamed
):
    def to_arrays(records):
        owner_ids, texts = zip(*records, strict=True)
        return (
            np.concatenate(texts),
            lengths_to_offsets([len(text) for text in texts]),
            np.array(owner_ids),
        )

    def get_longest_match_length(owner_id, suffix):
        earlier_texts = b"\xff".join(
            bytes(text) for other_id, text in indexed if other_id < owner_id
        )
        return max(
            n for n in range(len(suffix) + 1) if bytes(suffix[:n]) in earlier_texts
        )

    actual = FMIndex(*to_arrays(indexed), alphabet=4).matching_statistics(
        *to_arrays(streamed)
    )
    assert list(actual) == [
        get_longest_match_length(owner_id, text[i:])
        for owner_id, text in streamed
        for i in range(len(text))
    ]


def test_repeated_spans_are_exact_with_skewed_shards(spark):
    original = generate_text(0, 120)
    boilerplate = generate_text(1, 14)
    texts = [replace_random_words(original, seed, seed % 7) for seed in range(30)]
    texts += [
        f"{generate_text(n, n % 20)} {boilerplate} {generate_text(n + 999, 9)}"
        for n in range(2, 150)
    ]
    texts += [
        "la " * 700,
        "la " * 12,
        "la " * 11,
        "la di " * 90,
        "di la " * 40,
        generate_text(500, 30_000),
    ]
    texts += [f"{generate_text(501, 20)} " * 3, texts[-1][50_000:51_000]]

    seen, expected = set(), []
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [tuple(words[start : start + 12]) for start in range(len(words) - 11)]
        repeated_positions = {
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(12)
        }
        expected += [(doc_id, position) for position in sorted(repeated_positions)]
        seen.update(windows)
    spans = collect_sorted_rows(
        repeated_spans(make_documents_df(spark, texts), window=12, shard_words=400)
    )
    assert [
        (doc_id, position) for doc_id, *span in spans for position in range(*span)
    ] == expected


def test_remove_repeats_preserves_columns_and_whitespace_in_edge_cases(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, " x\n\ta\vb  c\r\ny "),
        (3, None),
        (4, ""),
    ]
    rows += [(None, "a b c"), (5, "b c d"), (5, "b c d"), (6, "A b c")]
    rows += [(7, "a\N{NO-BREAK SPACE}b c")]
    result_df = remove_repeats(make_documents_df(spark, rows), window=3)
    assert collect_sorted_rows(result_df, "doc_id", "text", "words_removed") == [
        (None, "a b c", 0),
        *[(1, "a b c d", 0)] * 2,
        (2, " x\n\ty ", 3),
        (3, None, 0),
        (4, "", 0),
        *[(5, "", 3)] * 2,
        *[(*row, 0) for row in rows[-2:]],
    ]
    assert set(collect_sorted_rows(result_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }
