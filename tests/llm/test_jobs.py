"""Tests for the corpus jobs: reference SQL parity, empty inputs and the end-to-end pipeline."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dayloom.llm import queries
from dayloom.sources import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_df,
    collect_sorted_rows,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "job", [queries.repeated_passages, queries.near_duplicate_groups]
)
def test_job_matches_reference_sql(spark, sample_data, job):
    sql = queries.get_reference_sql(job.__name__)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(job(spark, sample_data), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.benchmark_leaks,
        queries.embedding_neighbours,
        queries.page_texts,
        queries.quality_grades,
        queries.repeated_passages,
        queries.toxicity_scores,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    body = generate_text(0, 300)
    footer = generate_text(1, 12)
    question = generate_text(2, 60)
    texts = {
        0: f"{body}\n{footer}",
        # Synthetic toxic example.
        1: f"{generate_text(3, 50)}. You worthless idiot.",
        2: f"{body}\n{footer}",
        3: f"{generate_text(4, 5000)}\n{footer}",
        4: replace_random_words(body, 0, 1).replace("n ", "n\n"),
        5: f"{generate_text(5, 80)} {replace_random_words(question, 0, 1)}",
        6: None,
        7: "",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, SCHEMAS["documents"], [*rows, rows[0]])
    )
    data_dir = write_corpus(tmp_path, benchmark=[(0, question)])
    doc_ids_by_stage = {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result_df = materialize(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, doc_ids_by_stage[name] = result_df, [
            doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
        ]

    assert doc_ids_by_stage == {
        "toxicity": [0, 0, 2, 3, 4, 5, 6, 7],
        "line_dedup": [0, 0, 3, 4, 5, 6, 7],
        "jaccard_join": [0, 3, 5, 6, 7],
        "decontamination": [0, 3, 6, 7],
    }
    assert collect_sorted_rows(docs_df)[1] == (
        3,
        generate_text(4, 5000),
        None,
        "web",
        len(generate_text(4, 5000)),
        *CONFLICTING_COLUMNS,
    )
    pieces = collect_sorted_rows(
        packing_stage(spark, docs_df, data_dir), "doc_id", "piece"
    )
    assert pieces == [(0, 0), (3, 0), (3, 1), (3, 2), (6, 0), (7, 0)]
