"""Tests that each query with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from termtide.definitions import get_query_sql
from termtide.registry import all_queries
from tests.support import assert_matches_definition

QUERIES_WITH_DEFINITION = [
    query for query in all_queries().values() if get_query_sql(query)
]
QUERIES_WITHOUT_DEFINITION = [
    query for query in all_queries().values() if not get_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_DEFINITION)
def test_query_matches_sql_definition(spark, data_folder, query):
    assert_matches_definition(spark, query, data_folder)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_DEFINITION)
def test_empty_input_returns_no_estimates(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
