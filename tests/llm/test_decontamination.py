"""Decontamination tests on a synthetic benchmark, checked against brute-force edit distance."""

from random import Random

import numpy as np

from dayloom.llm.decontamination import (
    MatchRule,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows

QUESTION = "Which river flows past the old mill of the valley of the seven bells?"


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", list(enumerate(items)))


def min_edit_distance(pattern, text):
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in pattern:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_chars != char)),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def test_finds_all_matches_within_max_edit_distance(spark):
    rng = Random(0)

    def generate_string(length):
        return "".join(rng.choices("abcé", k=length))

    def apply_random_edits(text, edits):
        for _ in range(edits):
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + generate_string(rng.randint(0, 1))
                + text[offset + rng.randint(0, 1) :]
            )
        return text

    items = [generate_string(length) for length in (30, 39, 55, 68, 80, 100)]
    texts = [
        generate_string(n % 7 * 20)
        + apply_random_edits(items[n % 6], n // 6)
        + generate_string(n % 5)
        for n in range(130)
    ]
    full_passage = items[3]
    texts += [
        full_passage[:30] + "x" * 6 + full_passage[30:],
        full_passage[:30] + full_passage[36:],
        full_passage[7:],
    ]
    passages_by_item = [
        {item[offset : offset + 68] for offset in range(max(len(item) - 67, 1))}
        for item in items
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, passages in enumerate(passages_by_item)
        if (edits := min(min_edit_distance(passage, text) for passage in passages))
        <= len(min(passages)) // 10
    ]
    matches_df = benchmark_matches(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        block_passages=4,
    )
    assert 40 < len(expected) < 120
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "edits") == expected


def test_edited_excerpt_matches_agree_with_brute_force(spark):
    # The excerpts and their edits are synthetic.
    rng = Random(1)
    item = generate_text(0, 60).replace(" ", "")[:110]
    texts = []
    for offset in range(43):
        for edits in (0, 3, 6, 8):
            chars = list(item[offset : offset + 68])
            for index in rng.sample(range(68), edits):
                chars[index] = rng.choice(["", "x", chars[index] + "x"])
            texts.append("y" * (offset % 9) + "".join(chars) + "y" * (offset % 4))
    min_distances = [
        min(min_edit_distance(item[offset : offset + 68], text) for offset in range(43))
        for text in texts
    ]
    expected = [
        (doc_id, edits) for doc_id, edits in enumerate(min_distances) if edits <= 6
    ]
    matches_df = benchmark_matches(
        make_documents_df(spark, texts), make_benchmark_df(spark, [item])
    )
    assert 3 * 43 <= len(expected) < len(texts)
    assert collect_sorted_rows(matches_df, "doc_id", "edits") == expected


def test_finds_every_passage_of_long_item(spark):
    item = generate_text(0, 800).replace(" ", "")[:2116]
    docs_df = make_documents_df(
        spark, [item[offset : offset + 68] for offset in range(2050)]
    )
    matches_df = benchmark_matches(
        docs_df, make_benchmark_df(spark, [item]), MatchRule(error_rate=0)
    )
    assert collect_sorted_rows(matches_df) == [
        (doc_id, 0, 0, 68, 0) for doc_id in range(2049)
    ]


def test_finds_partial_item_in_very_long_document(spark):
    item = generate_text(0, 200)
    prefix = f"{generate_text(1, 300_000)}... {'la ' * 9000}"
    docs_df = make_documents_df(
        spark,
        [prefix + QUESTION.upper(), f"{prefix}{item[300:390]} {generate_text(2, 9)}"],
    )
    benchmark_df = make_benchmark_df(spark, [QUESTION, item, "la di " * 20 + "la " * 9])
    question_match, partial_match = collect_sorted_rows(
        benchmark_matches(docs_df, benchmark_df, MatchRule(error_rate=0))
    )
    assert question_match == (0, 0, len(prefix), len(prefix) + len(QUESTION) - 1, 0)
    assert partial_match[:2] == (1, 1)


def test_report_lists_every_item_containing_shared_passage(spark):
    shared_prefix = generate_text(0, 30)
    item_a = f"{shared_prefix} {generate_text(1, 40)}"
    item_b = f"{shared_prefix} {generate_text(2, 40)}"
    docs_df = make_documents_df(
        spark, [shared_prefix, generate_text(1, 40), generate_text(2, 40)]
    )
    assert collect_sorted_rows(
        contamination_report(
            docs_df, make_benchmark_df(spark, [item_a, item_b, item_a, QUESTION])
        )
    ) == [
        (0, True, [0, 1, 2], 0),
        (1, True, [0, 2], 0),
        (2, True, [1], 0),
    ]


def test_decontamination_handles_edge_case_rows(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "yes"),
        (None, QUESTION),
    ]
    rows += [(5, QUESTION[:35]), (6, QUESTION[35:])]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, [None, "", "yes", QUESTION, QUESTION])
    assert collect_sorted_rows(contamination_report(docs_df, benchmark_df)) == [
        *[(doc_id, True, [3, 4], 0) for doc_id in (None, 1, 1)],
        *[(doc_id, False, [], None) for doc_id in range(2, 7)],
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id", *CONFLICTING_COLUMNS) == [
        (doc_id, *CONFLICTING_COLUMNS) for doc_id in range(2, 7)
    ]
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == len(rows)
