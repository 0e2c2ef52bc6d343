"""Tests for exact top-k vector search."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.errors import PythonException

from termtide.llm import queries
from termtide.llm.search import quantize, top_k
from tests.llm.support import run_reference_sql, table, with_clashing_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbors(
    query_rows: list[tuple], rows: list[tuple], k: int, exclude_own: bool = True
) -> list:
    neighbors = []
    for query_id, query in query_rows:
        candidates = [
            (-sum(int(x) * int(y) for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if not (exclude_own and vec_id == query_id)
        ]
        ranked = enumerate(sorted(candidates)[:k], start=1)
        neighbors += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return neighbors


@pytest.mark.parametrize(("tile_components", "fan_in"), [(2**20, 64), (150, 2)])
def test_tiled_search_matches_brute_force_with_ties_and_skew(
    spark, tile_components, fan_in
):
    rng = Random(6)
    rows = [
        (n, [rng.randint(-2, 2) if n % 3 else 2 for _ in range(3)])
        for n in range(-20, 400)
    ]
    query_rows = rows[::5]
    inputs = [table(spark, input_rows, SCHEMA) for input_rows in (query_rows, rows)]
    actual = top_k(*inputs, tile_components=tile_components, fan_in=fan_in)
    assert_same_rows(actual, brute_force_neighbors(query_rows, rows, 5))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3])]
    vectors = table(spark, rows, SCHEMA)
    assert_same_rows(
        top_k(vectors, vectors, 2, exclude_own=False),
        brute_force_neighbors(rows, rows, 2, False),
    )


def test_quantize_floors_values_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None], [math.nan], [1.0, -math.inf]]
    rows = list(enumerate([[0.5, -0.001, 0.999], [], [2.0**100], *invalid_vectors]))
    actual = sorted(quantize(table(spark, rows, "embeddings")).collect())
    assert [row.embedding for row in actual] == [[128, -1, 255], [], [2.0**108]]


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, [])]
    rows = [*valid_rows, valid_rows[0], (None, [9]), (4, None)]
    vectors = with_clashing_columns(table(spark, rows, SCHEMA))
    assert_same_rows(
        top_k(vectors, vectors), brute_force_neighbors(valid_rows, valid_rows, 5)
    )
    one_row_df = table(spark, valid_rows[:1], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    for inputs in [
        (one_row_df, one_row_df),
        (empty_df, one_row_df),
        (one_row_df, empty_df),
    ]:
        assert top_k(*inputs).collect() == []


def test_rejects_non_integer_components(spark):
    vectors = table(spark, [(1, [0.5]), (2, [1.0])], SCHEMA)
    with pytest.raises(PythonException, match="whole numbers"):
        top_k(vectors, vectors).collect()


def test_query_matches_reference_sql(spark, sample_folder):
    actual = queries.nearest_vectors(spark, sample_folder).toArrow()
    expected = run_reference_sql(queries.nearest_vectors, sample_folder, "embeddings")
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
