"""Tests for the quality and toxicity classifiers, using held-out labels and synthetic sentences."""

import numpy as np
import pandas as pd
import pytest

from dayloom.llm.quality import fit_quality, score_quality
from dayloom.llm.queries import toxicity_scores
from dayloom.llm.tables import read_corpus_table
from dayloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows

# Synthetic toxic sentences and hard negatives, each mapped to (expected pattern, is toxic).
SENTENCES = {
    "You are an idiot.": ("aimed insult", True),
    "What a moron you are": ("aimed insult", True),
    "I will kill you!": ("aimed threat", True),
    "Stupid, worthless scum.": ("insult", True),
    "He said it was fine, but you're a loser.": ("aimed insult", True),
    "Not today. You idiot!": ("aimed insult", True),
    "The Idiot is a novel.": ("insult", False),
    "Take out the trash. You promised.": ("insult", False),
    "You aren’t an idiot.": ("negated", False),
    "I will never hurt you.": ("negated", False),
    "She said you are an idiot.": ("reported", False),
    'The note read "Leave. We will kill you" in red.': ("reported", False),
    "This will kill the process.": ("threat", False),
    "You can kill it with a signal.": (None, False),
}


def test_toxicity_score_uses_clause_context(spark):
    scores_df = score_toxicity(make_documents_df(spark, SENTENCES))
    predictions = collect_sorted_rows(
        scores_df.selectExpr("doc_id", "pattern", "score >= 0.3")
    )
    assert [row[1:] for row in predictions] == list(SENTENCES.values())


def test_drop_toxic_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "fine"),
        (3, f"{generate_text(0, 200_000)}. You idiot"),
    ]
    docs_df = make_documents_df(spark, [*rows, (4, "idiot " * 5000)])
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in (rows[3], *rows[:3])
    ]


def test_fit_toxicity_learns_stems_without_overfitting_to_duplicates(spark):
    # In this synthetic data, "grumbl..." stands in for an insult and "lantern" for a harmless word.
    toxic_texts = [
        f"{generate_text(n, 9)} grumbl{n % 4} {generate_text(n + 1, 9)} grumbl{n % 3}"
        for n in range(20)
    ]
    toxic_texts += ["lantern grumbl0"] * 40
    clean_texts = [generate_text(n, 20) for n in range(400)] + ["grumbling"] * 3
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ] + [(0, None), (None, 1)]
    docs_df = make_documents_df(spark, toxic_texts + clean_texts)
    model = fit_toxicity(docs_df, make_df(spark, "doc_id long, toxic int", labels))
    scores_df = score_toxicity(
        make_documents_df(spark, ["grumblx grumbly", "lantern", "grumbling"]), model
    )
    assert [
        score >= 0.3 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == [True, False, False]


def test_toxicity_recall_and_precision_on_held_out_labels(spark, samples):
    scores_pdf = (
        toxicity_scores(spark, str(samples / "sf0.1")).where("held_out").toPandas()
    )
    held_out_pdf = scores_pdf.merge(
        pd.read_parquet(samples / "sf0.1" / "labels.parquet")
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.9
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() > 0.9


def test_quality_accuracy_on_held_out_labels(spark, sample_data):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_data, t) for t in ("documents", "labels")
    )
    ratings_df = labels_df.selectExpr("doc_id", "quality * (2 - toxic) AS grade")
    model = fit_quality(docs_df, ratings_df.where("doc_id % 3 > 0"), grades=3)
    scores_df = score_quality(docs_df, model, min_grade=1)
    held_out_pdf = scores_df.join(
        ratings_df.where("doc_id % 3 = 0"), "doc_id"
    ).toPandas()
    assert (held_out_pdf.keep == (held_out_pdf.grade > 0)).mean() > 0.95
    assert held_out_pdf.groupby("grade").expected_grade.mean().is_monotonic_increasing


def test_fit_quality_learns_five_ordinal_grades(spark):
    texts = [
        generate_text(n, 20 + 20 * (n % 5)) + " $$$" * (80 - 20 * (n % 5))
        for n in range(600)
    ]
    ratings_df = make_df(
        spark, "doc_id long, grade int", [(n, n % 5) for n in range(500)]
    )
    model = fit_quality(
        make_documents_df(spark, texts), ratings_df, grades=5, max_examples=400
    )
    scores = collect_sorted_rows(
        score_quality(make_documents_df(spark, texts[500:]), model, min_grade=3)
    )
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean(
            [abs(expected_grade - doc_id % 5) for doc_id, expected_grade, *_ in scores]
        )
        < 0.4
    )
    assert np.mean([keep == (doc_id % 5 >= 3) for doc_id, *_, keep in scores]) > 0.9


def test_quality_scores_edge_case_rows_without_valid_ratings(spark):
    docs_df = make_documents_df(
        spark,
        [(1, None), (2, ""), (2, ""), (None, "a"), (3, generate_text(0, 200_000))],
    )
    ratings_df = make_df(
        spark, "doc_id long, grade int", [(1, None), (2, 7), (None, 1), (9, 1)]
    )
    scores_df = score_quality(
        docs_df, fit_quality(docs_df, ratings_df, grades=3), min_grade=1
    )
    assert [row.tail_probability for row in scores_df.collect()] == pytest.approx(
        [0.5] * 5
    )
