"""Jaccard join, line deduplication and connected components tests, checked against brute force."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayloom.llm import jaccard
from dayloom.llm.arrays import lengths_to_offsets
from dayloom.llm.components import connected_components
from dayloom.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from dayloom.llm.lines import dedup_lines, repeated_lines
from dayloom.llm.shingles import make_jaccard_predicate, build_shingles
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    are_similar,
    find_connected_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    make_shingles,
)
from tests.support import make_df, collect_sorted_rows

SEQUENCES = st.lists(st.lists(st.integers(1, 4), max_size=90), min_size=1, max_size=6)


@given(SEQUENCES, st.integers(1, 100))
@settings(deadline=None, database=None, max_examples=60)
def test_bitmap_filter_has_no_false_negatives(sequences, percent):
    symbols = np.array(sum(sequences, []), np.uint64)
    shingle_sets = build_shingles(
        symbols, lengths_to_offsets([len(s) for s in sequences]), 3
    ).sorted()
    left, right = np.indices([len(sequences)] * 2).reshape(2, -1)
    reference_sets = [make_shingles(sequence, 3) for sequence in sequences]
    expected = [
        are_similar(reference_sets[i], reference_sets[j], percent)
        for i, j in zip(left, right, strict=True)
    ]
    assert (
        list(make_jaccard_predicate(shingle_sets, Fraction(percent, 100))(left, right))
        == expected
    )


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_prefix_key_when_all_shared_shingles_are_frequent(percent):
    for size in [*range(1, 40), *range(250, 330, 3), 512, 569, 640, 1030]:
        words = [f"{size}w{index}" for index in range(size)]
        texts = pa.array(
            [" ".join(words), " ".join(words[: -(-size * percent // 100)])]
        )
        shingle_sets, frequencies = jaccard._build_word_shingles(texts, 1), np.zeros(
            2**20, np.uint32
        )
        frequencies[jaccard._slots(shingle_sets)[size:]] = 1
        superset_keys, subset_keys = (
            jaccard._build_prefix_keys(
                jaccard._build_word_shingles(text, 1),
                frequencies,
                Fraction(percent, 100),
            )[0]
            for text in (texts[:1], texts[1:])
        )
        assert np.isin(superset_keys, subset_keys).any()


def test_connected_components_resolves_chain_and_star_across_shards(spark):
    chain = Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (2000, 2000),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), shard_links=150
    )
    expected = [(n, -100) for n in range(-99, 100)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert collect_sorted_rows(components_df) == expected


def test_jaccard_components_are_exact_when_blocks_are_split(spark):
    texts = [
        replace_random_words(generate_text(1, 70), seed, seed % 4)
        for seed in range(150)
    ]
    # Progressively longer texts form a chain of matches, across size bands and exactly at the threshold.
    texts += [
        generate_text(2, num_words)
        for num_words in (11, 12, 20, 22, 29, 32, 35, 38, 60, 66, 73, 90, 101)
    ]
    texts += [generate_text(seed, 40) for seed in range(3, 40)]
    texts += [
        generate_text(99, 30_000),
        replace_random_words(generate_text(99, 30_000), 0, 200),
    ]
    texts += ["a b", "A\tB ", "a", "É", "é", " "]
    shingle_sets = [make_shingles(text.encode().lower().split(), 3) for text in texts]
    roots = find_connected_components(
        range(len(texts)),
        lambda i, j: are_similar(shingle_sets[i], shingle_sets[j], 90),
    )
    result_df = jaccard_components(
        make_documents_df(spark, texts), 0.9, 3, block_bytes=100_000
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()
    ]


def test_jaccard_links_finds_all_similar_pairs_of_distinct_texts_at_low_threshold(
    spark,
):
    texts = [
        replace_random_words(generate_text(1, 5 + 3 * seed), seed, seed % 4)
        for seed in range(40)
    ]
    shingle_sets = [make_shingles(text.split(), 2) for text in texts]
    pairs = combinations(range(40), 2)
    expected = sorted(
        (j, i, False)
        for i, j in pairs
        if are_similar(shingle_sets[i], shingle_sets[j], 30)
    )
    edges_df = jaccard_links(
        make_documents_df(spark, [*texts, texts[7]]), 0.3, 2, block_bytes=70_000
    )
    assert collect_sorted_rows(edges_df) == [*expected, (40, 7, True)]


def test_drop_near_duplicates_keeps_one_row_per_group_with_edge_case_rows(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 0, 2)),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, text)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", *CONFLICTING_COLUMNS) == [
        (n, *CONFLICTING_COLUMNS) for n in (None, 3, 5, 6, 7)
    ]


def test_repeated_lines_map_to_first_line_in_component(spark):
    header = generate_text(0, 60)
    footer = generate_text(1, 6)
    texts = [
        f"{replace_random_words(header, n, n % 5)}\n{generate_text(n + 2, 30)}\n{footer}"
        for n in range(80)
    ]
    texts += [
        generate_text(99, 20_000),
        replace_random_words(generate_text(99, 20_000), 0, 50),
    ]
    shingle_sets = {
        (doc_id, line_number): make_shingles(line, 7)
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
    }
    roots = find_connected_components(
        shingle_sets,
        lambda left, right: are_similar(shingle_sets[left], shingle_sets[right], 80),
    )
    result_df = repeated_lines(make_documents_df(spark, texts), block_bytes=40_000)
    assert collect_sorted_rows(result_df) == [
        (*line_key, *root) for line_key, root in roots.items() if line_key != root
    ]


def test_dedup_lines_handles_edge_case_rows_and_keeps_blank_lines(spark):
    rows = [*[(1, "Home\n\nnews\nhome")] * 2, (2, " HOME\r\n\nother\n"), (3, None)]
    rows += [(4, ""), (5, "news"), (None, "news")]
    result_df = dedup_lines(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "lines_removed") == [
        (None, "news", 0),
        *[(1, "Home\n\nnews", 1)] * 2,
        (2, "\nother\n", 1),
        (3, None, 0),
        (4, "", 0),
        (5, "", 1),
    ]
    assert set(collect_sorted_rows(result_df, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }
