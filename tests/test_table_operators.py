"""Tests for the update, constraint, ranking, revision and batching operators."""

import pytest
from pyspark.sql import functions as F

from dayloom import (
    Constraints,
    ConstraintViolation,
    NewColumn,
    add_columns,
    top_n,
    update_from,
    update_where,
)
from dayloom.operators.batches import split_by_arrival
from dayloom.operators.ranking import select_top_n_candidates
from dayloom.operators.revisions import (
    get_latest_versions,
    get_newer_versions,
    with_previous_version,
)
from tests.support import day, make_df, get_executed_plan, collect_sorted_rows


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a tinyint, b tinyint", [(2, 1), (3, 4), (None, 5)])
    swapped_df = update_where(
        df, {"a": F.col("b") + 0, "b": F.col("a")}, F.expr("a > b")
    )
    assert collect_sorted_rows(swapped_df) == [(None, 5), (1, 2), (3, 4)]
    assert swapped_df.dtypes == df.dtypes
    assert collect_sorted_rows(update_where(df, {"a": 9}), "a") == [(9,)] * 3


def test_add_columns_preserves_existing_values(spark):
    columns = [NewColumn("Label", "string", ""), NewColumn("ends", "date")]
    extended_df = add_columns(make_df(spark, "label string", [("kept",)]), columns)
    assert collect_sorted_rows(add_columns(extended_df, columns)) == [("kept", None)]


def test_update_from_overwrites_with_null_and_does_not_insert(spark):
    target_df = make_df(
        spark, "id int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    lookup_df = make_df(
        spark, "id int, name string", [(1, None), (3, "x"), (None, "y"), (None, "z")]
    )
    updated_df = update_from(target_df, lookup_df, ["id"])
    assert collect_sorted_rows(updated_df) == [
        (None, "d"),
        (1, None),
        (1, None),
        (2, "c"),
    ]


def test_update_from_rejects_duplicate_lookup_keys(spark):
    df = make_df(spark, "id int, name string", [(1, "a"), (1, "b")])
    with pytest.raises(ConstraintViolation, match="primary_key .* {'id': 1}"):
        update_from(df, df, ["id"])


@pytest.mark.parametrize(
    ("row", "rule"),
    [
        ((20240229, None), "name_not_null"),
        ((20230229, "ab"), "day_is_date"),
        ((20240229, "ab "), "name_width"),
    ],
)
@pytest.mark.parametrize("key", [["day"], []])
def test_constraint_violation_reports_rule_name_and_count(spark, row, rule, key):
    constraints = Constraints(
        key, not_null=["name"], date_keys=["day"], widths={"name": 2}
    )
    df = make_df(
        spark, "id int, day int, name string", [(1, 20240101, "é𝒳"), (2, *row)]
    )
    with pytest.raises(ConstraintViolation, match=rule):
        constraints.enforce(df)
    assert collect_sorted_rows(
        constraints.report(df, "id").filter("violations > 0")
    ) == [(rule, 1, 2, 2)]


@pytest.mark.parametrize("n", [1, 7, 60, 1000])
def test_top_n_deduplicates_repeated_top_row(spark, n):
    distinct_rows = [(row_id, row_id * 37 % 50) for row_id in range(300)] + [(300, 99)]
    df = make_df(
        spark, "id int, score int", distinct_rows + [(300, 99)] * 200 + [(301, None)]
    )
    top_rows = sorted(distinct_rows, key=lambda row: (-row[1], row[0]))[:n]
    assert collect_sorted_rows(top_n(df, n, "score", "id")) == [
        (i, *row) for i, row in enumerate(top_rows, 1)
    ]


def test_top_n_candidate_count_is_bounded_with_tied_scores(spark):
    df = spark.range(200_000).selectExpr(
        "nullif(id, 0) AS id", "if(id > 199996, 9, 7 - id % 2) AS score"
    )
    assert select_top_n_candidates(df, 20, "score", "id").count() < 100
    expected = [199_997, 199_998, 199_999, None, *range(2, 34, 2)]
    assert collect_sorted_rows(top_n(df, 20, "score", "id"), "row_no", "id") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(("kind", "value"), [("int", 5), ("string", "five")])
def test_get_latest_versions_preserves_null_values(spark, kind, value):
    df = make_df(
        spark, f"id int, revision int, value {kind}", [(1, 2, None), (1, 1, value)] * 2
    )
    assert collect_sorted_rows(get_latest_versions(df, ["id"], ["revision"])) == [
        (1, 2, None)
    ]


def test_get_newer_versions_avoids_shuffling_large_table_for_small_batch(spark):
    stored_df = spark.range(3_000_000).selectExpr("id", "2 AS revision")
    batch_df = make_df(
        spark, "id bigint, revision int", [(-1, 1), (5, 1), (6, 2), (7, 3), (7, 4)]
    )
    newer_df = get_newer_versions(batch_df, stored_df, "id", "revision")
    assert collect_sorted_rows(newer_df, "id", "revision", "replaced.revision") == [
        (-1, 1, None),
        (7, 4, 2),
    ]
    assert "LeftSemi, BuildRight" in get_executed_plan(newer_df)


@pytest.mark.parametrize(
    "revisions", [[1, 2, 9], [-1, 3, 4095, 4096, 4097, 65_536, 900_000]]
)
def test_with_previous_version_links_each_revision_to_its_predecessor(spark, revisions):
    df = make_df(
        spark, "id int, revision int, value int", [(1, n, n) for n in revisions] * 2
    )
    linked_df = with_previous_version(df, "id", "revision")
    assert collect_sorted_rows(linked_df, "revision", "previous.value") == list(
        zip(revisions, [None, *revisions[:-1]], strict=True)
    )


def test_split_by_arrival_returns_each_row_once_in_order(spark):
    date_rows = [
        (None,),
        *((day(f"2024-01-{day_of_month:02}"),) for day_of_month in range(1, 31)),
    ]
    batches = [
        collect_sorted_rows(df)
        for df in split_by_arrival(make_df(spark, "dt date", date_rows), "dt", 3)
    ]
    assert [row for batch in batches for row in batch] == date_rows
    assert all(len(batch) >= 8 for batch in batches)
