"""Tests for ancestor aggregation against a reference that traverses one node at a time."""

from random import Random

import pytest
from pyspark.sql import functions as F

from dayloom.operators import chains
from tests.support import make_df, collect_sorted_rows, settings


def walk_to_root(parents, node):
    path = [node]
    while parents[path[0]] in parents:
        if parents[path[0]] in path:
            return (node, None, None, None)
        path.insert(0, parents[path[0]])
    return (
        node,
        path[0],
        len(path) - 1,
        "".join(f"/{path_node}" for path_node in path),
    )


def assert_fold_matches_reference(spark, parents):
    rows = [(node, parent, f"/{node}") for node, parent in parents.items()]
    nodes_df = make_df(spark, "node_id int, parent_id int, value string", rows)
    expected = [walk_to_root(parents, node) for node in sorted(parents)]
    assert (
        collect_sorted_rows(chains.aggregate_ancestors(nodes_df, F.concat)) == expected
    )


@pytest.mark.parametrize("length", [0, 3, 4, 5, 17])
@pytest.mark.parametrize("first_parent", [None, -1])
def test_chain_lengths_at_iteration_boundaries(spark, length, first_parent):
    assert_fold_matches_reference(
        spark, {node: node - 1 if node else first_parent for node in range(length)}
    )


def test_long_chain_and_cycle_finish_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = chains.materialize
    monkeypatch.setattr(
        chains,
        "materialize",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    cycle = {1000 + node: 1000 + (node + 1) % 300 for node in range(300)}
    assert_fold_matches_reference(
        spark, {node: node - 1 for node in range(200)} | cycle
    )
    assert len(calls) == 5


def test_skewed_forest_with_auto_broadcast_disabled(spark):
    rng = Random(0)
    parents = {
        node: rng.choice([None, None, 0, 0, rng.randrange(90)]) for node in range(90)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_fold_matches_reference(spark, parents | {0: 1, 1: None, 2: 2})
