"""Tests that approximate aggregations match the exact results within their error bounds."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from math import sqrt

import pytest
from pyspark.sql import functions as F

from termtide.analytics import estimates, queries
from termtide.model import DEFAULT_TERMS
from termtide.sources.datasets import read_dataset
from tests.support import assert_same_rows, to_tuples, fetch_sql_rows, sunday


def test_searcher_reach(spark, data_folder):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT search_term, start_date, searcher_id
            FROM all_searches JOIN terms ON text = search_term
            WHERE searcher_id IS NOT NULL AND start_date IS NOT NULL
        )
        SELECT search_term, week.start_date,
            count(*) FILTER (seen.start_date = week.start_date), count(DISTINCT searcher_id)
        FROM (SELECT DISTINCT search_term, start_date FROM seen) AS week
        JOIN seen USING (search_term)
        WHERE seen.start_date BETWEEN week.start_date - 21 AND week.start_date
        GROUP BY ALL
    """
    estimated = sorted(to_tuples(queries.approx_searcher_reach(spark, data_folder)))
    for estimate, expected in zip(
        estimated, sorted(fetch_sql_rows(data_folder, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_searcher_reach_with_high_cardinality(spark):
    week_num = F.expr("id div 100000")
    log_df = spark.range(600_000).select(
        F.timestamp_add("week", week_num, F.lit(datetime(2023, 1, 4))).alias(
            "searched_at"
        ),
        (F.col("id") - week_num * 50_000).alias("searcher_id"),
        F.lit("vpn").alias("query_text"),
    )
    reach = (
        estimates.estimate_distinct_searchers(log_df).orderBy("start_date").collect()
    )
    assert [row.searchers for row in reach] == pytest.approx([100_000] * 6, rel=0.05)
    expected_4w = [100_000, 150_000, 200_000, 250_000, 250_000, 250_000]
    assert [row.searchers_4w for row in reach] == pytest.approx(expected_4w, rel=0.05)


def assert_quantiles(row: tuple, shares: list[int]) -> None:
    assert row[2] == len(shares)
    for quantile, value in zip((0.1, 0.5, 0.9), row[3:], strict=True):
        assert value in shares
        assert sum(share < value for share in shares) <= (quantile + 0.01) * len(shares)
        assert sum(share <= value for share in shares) >= (quantile - 0.01) * len(
            shares
        )


def test_share_quantiles(spark, data_folder):
    exact_sql = """
        SELECT start_date, search_term, list(share) FROM weekly WHERE share NOT NULL GROUP BY ALL
    """
    estimated = sorted(to_tuples(queries.approx_share_quantiles(spark, data_folder)))
    for row, expected in zip(
        estimated, sorted(fetch_sql_rows(data_folder, exact_sql)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert_quantiles(row, expected[2])


def test_share_quantiles_with_high_cardinality(spark):
    share_cols = [
        (F.col("id") * F.col("id")).alias(column) for column in DEFAULT_TERMS.columns
    ]
    series_df = spark.range(60_000).select(
        F.lit(sunday(0)).alias("start_date"), *share_cols
    )
    for row in to_tuples(estimates.estimate_share_quantiles(series_df)):
        assert_quantiles(row, [n * n for n in range(60_000)])


def test_sampled_weekly_shares(spark, data_folder):
    exact_sql = """
        SELECT start_date, text, count(*) FROM all_searches JOIN terms ON text = search_term
        WHERE start_date IS NOT NULL GROUP BY ALL
    """
    exact_counts = defaultdict(dict)
    estimated = defaultdict(dict)
    sample_sizes = defaultdict(int)
    for start_date, term, searches in fetch_sql_rows(data_folder, exact_sql):
        exact_counts[start_date][term] = searches
    for start_date, term, size, share in to_tuples(
        queries.sampled_weekly_shares(spark, data_folder)
    ):
        estimated[start_date][term], sample_sizes[start_date] = share, size

    assert estimated.keys() <= exact_counts.keys()
    for start_date, searches in exact_counts.items():
        total = sum(searches.values())
        assert sample_sizes[start_date] == pytest.approx(
            total / 10, abs=2 + 1.5 * sqrt(total)
        )
        if sample_sizes[start_date]:
            expected = {
                term: 100 * searches.get(term, 0) / total
                for term in DEFAULT_TERMS.labels
            }
            assert estimated[start_date] == pytest.approx(
                expected, abs=250 / sqrt(sample_sizes[start_date])
            )
            assert sum(estimated[start_date].values()) == pytest.approx(100)


def test_sampling_ignores_row_order_and_duplicate_events(spark, awkward_folder):
    log_df = read_dataset(spark, awkward_folder, "search_log")
    duplicated_df = log_df.union(log_df).repartition(5, "query_text")
    assert_same_rows(
        estimates.estimate_shares_from_sample(duplicated_df),
        estimates.estimate_shares_from_sample(log_df),
    )
