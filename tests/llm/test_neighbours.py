"""Nearest-neighbour search tests, checked against brute-force inner products."""

from itertools import islice

import numpy as np
import pandas as pd
import pytest

from dayloom.llm.neighbours import nearest_neighbours, probe_sequence
from dayloom.llm.queries import embedding_neighbours
from tests.llm.corpora import add_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def compute_recall(result_df, vectors, k):
    inner_products = vectors @ vectors.T
    np.fill_diagonal(inner_products, -np.inf)
    result_pdf = result_df.toPandas().sort_values(["query_id", "rank"])
    np.testing.assert_allclose(
        result_pdf.score,
        inner_products[result_pdf.query_id, result_pdf.vec_id],
        rtol=1e-12,
    )
    assert (result_pdf.groupby("query_id").score.diff().dropna() <= 0).all()
    assert not result_pdf.duplicated(["query_id", "vec_id"]).any()
    hits = (
        inner_products[result_pdf.query_id, result_pdf.vec_id]
        >= np.sort(inner_products)[result_pdf.query_id, -k]
    )
    return hits.sum() / (k * len(vectors[::20]))


def test_probes_start_with_nearest_boundaries_and_visit_each_bucket_once():
    probes = [tuple(np.flatnonzero(probe)) for probe in islice(probe_sequence(3), 99)]
    assert probes[:4] == [(), (0,), (1,), (0, 1)]
    assert len(probes) == len(set(probes)) == 3**3


def test_recall_on_sample_data(spark, samples):
    embeddings_pdf = pd.read_parquet(
        samples / "sf0.1" / "embeddings.parquet"
    ).sort_values("vec_id")
    result_df = embedding_neighbours(spark, str(samples / "sf0.1"))
    assert (
        compute_recall(result_df, np.stack(embeddings_pdf.embedding).astype(float), 20)
        >= 0.9
    )


def test_recall_with_skewed_norms_duplicates_and_small_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 16)) * rng.lognormal(size=(1500, 1))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        queries_df, embeddings_df, 10, shard_rows=400, block_rows=40
    )
    assert compute_recall(result_df, vectors, 10) >= 0.9


@pytest.mark.parametrize("k", [2, 9])
def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, k):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9.0, 9.0])]
    )
    result_df = nearest_neighbours(
        embeddings_df.where("vec_id NOT BETWEEN 1 AND 3"), embeddings_df, k
    )
    assert (
        collect_sorted_rows(result_df)
        == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)][:k]
    )


def test_tie_breaking_among_duplicates_matches_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((600, 24))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    inner_products = np.array(
        [[sum(query * candidate) for candidate in vectors] for query in vectors[:40]]
    )
    np.fill_diagonal(inner_products, -np.inf)
    top_k_ids = np.argsort(-inner_products, kind="stable")[:, :5].tolist()
    expected = [
        (query, *neighbour)
        for query in range(40)
        for neighbour in enumerate(top_k_ids[query], 1)
    ]
    queries_df = embeddings_df.where("vec_id < 40")
    columns = ["query_id", "rank", "vec_id"]
    assert (
        collect_sorted_rows(
            nearest_neighbours(queries_df, embeddings_df, 5, recall=1), *columns
        )
        == expected
    )
    approximate_df = nearest_neighbours(queries_df, embeddings_df, 5).where(
        "query_id % 3 = 0"
    )
    assert collect_sorted_rows(approximate_df, *columns) == [
        row for row in expected if row[0] % 3 == 0
    ]
