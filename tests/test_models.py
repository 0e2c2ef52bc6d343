"""Tests that validate the models against brute force, optimality conditions and held-out weeks."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termtide.model import DEFAULT_TERMS, STRING, build_schema
from termtide.models import forecasts, kernels, peers, profiles, queries, regression
from termtide.operators.pulls import weekly_series
from termtide.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    make_df,
    make_pull,
    to_tuples,
    fetch_sql_rows,
    sunday,
)

PROFILE_SCHEMA = build_schema(
    country=STRING, **dict.fromkeys(profiles.profile_columns(), DoubleType())
)
PROFILES_SQL = """
    SELECT geoname, avg(vpn), avg(hack), avg(cyber), avg(security), avg(wifi) FROM newest
    WHERE dayofweek(start_date) = 0 AND end_date = start_date + 7
        AND vpn + hack + cyber + security + wifi > 0
    GROUP BY geoname
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


def named(points: np.ndarray) -> list[tuple]:
    return [(f"Region {n}", *map(float, point)) for n, point in enumerate(points)]


def assert_nearest_neighbors(actual: list[tuple], regions: list[tuple]) -> None:
    index = {row[0]: n for n, row in enumerate(regions)}
    points = np.array([row[1:] for row in regions])
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    sorted_distances = np.sort(distances, axis=1)
    ranks = range(1, min(6, len(regions)))
    assert sorted(row[:2] for row in actual) == sorted(
        (name, r) for name in index for r in ranks
    )
    assert len(
        {(country, peer) for country, _, peer, _ in actual if country != peer}
    ) == len(actual)
    for country, rank, peer, distance in actual:
        assert distance == pytest.approx(
            distances[index[country], index[peer]], abs=1e-11
        )
        assert distance == pytest.approx(
            sorted_distances[index[country], rank], abs=1e-6
        )


def test_nearest_neighbors_match_brute_force(spark, folder):
    assert_nearest_neighbors(
        to_tuples(queries.similar_regions(spark, folder)),
        fetch_sql_rows(folder, PROFILES_SQL),
    )


@pytest.mark.parametrize(
    ("count", "level_depth"), [(1, 10), (3, 10), (900, 10), (900, 2)]
)
def test_nearest_neighbors_across_cells_with_duplicate_profiles(
    spark, count, level_depth
):
    points = np.random.default_rng(0).dirichlet([2] * 5, count) * 100
    points[: count // 3] = 20
    points[-1] = 1e6
    regions = named(points)
    profiles_df = make_df(spark, regions, PROFILE_SCHEMA)
    neighbors_df = peers.nearest_regions(
        profiles_df, cell_size=16, level_depth=level_depth
    )
    assert_nearest_neighbors(to_tuples(neighbors_df), regions)


def test_fit_raises_on_non_convergence(spark):
    train_df = spark.range(100).selectExpr(
        "id > 50 AS label", "id / 10 AS x", "0 AS base"
    )
    profiles_df = make_df(
        spark, named(np.random.default_rng(0).random((9, 5))), PROFILE_SCHEMA
    )
    fit_functions = [
        lambda: regression.fit_logistic(
            train_df, "label", ["x"], "base", ridge=0.1, max_steps=2
        ),
        lambda: kernels.fit_bradley_terry(np.array([[[0, 90.0], [1, 0]]]), max_steps=2),
        lambda: profiles.segment_regions(
            profiles_df.coalesce(1), segments=2, max_steps=1
        ),
    ]
    for fit in fit_functions:
        with pytest.raises(RuntimeError, match="did not converge"):
            fit()


def test_clusters_are_compact_and_regions_are_assigned_to_nearest_centroid(
    spark, sample_folder
):
    rows = to_tuples(queries.cluster_regions(spark, sample_folder))
    assert_same_rows(
        [row[:-1] for row in rows], fetch_sql_rows(sample_folder, PROFILES_SQL)
    )
    points = np.array([row[1:-1] for row in rows])
    clusters = np.array([row[-1] for row in rows])
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.35 * (
        (points - points.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 4, 6, 7])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, distinct):
    levels = [*[0] * 300, *[10.0**power for power in range(distinct - 1)]]
    profiles_df = make_df(spark, named(np.outer(levels, np.ones(5))), PROFILE_SCHEMA)
    clusters = {
        row.cluster_id for row in profiles.segment_regions(profiles_df).collect()
    }
    assert clusters == set(range(min(distinct, 6)))


def segmentation_cost(values: np.ndarray, breakpoints, penalty: float) -> float:
    return sum(
        values[start:end].var() * (end - start) + penalty
        for start, end in pairwise(breakpoints)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-1, 250), min_size=1, max_size=8), min_size=1, max_size=4
    )
)
def test_segmentation_cost_matches_brute_force_minimum(series_batch):
    lengths = np.array([len(values) for values in series_batch])
    actual = kernels.find_optimal_breakpoints(
        np.concatenate(series_batch).astype(float), lengths, 400
    )
    for values, breakpoints in zip(map(np.array, series_batch), actual, strict=True):
        n = len(values)
        candidates = [
            (0, *splits, n)
            for size in range(n)
            for splits in combinations(range(1, n), size)
        ]
        min_cost = min(
            segmentation_cost(values, candidate, 400) for candidate in candidates
        )
        assert segmentation_cost(values, breakpoints, 400) == pytest.approx(min_cost)


def test_regimes_match_optimal_segmentation_of_each_series(spark, folder):
    series_sql = """
        SELECT country, list(start_date ORDER BY start_date), list(share ORDER BY start_date)
        FROM weekly WHERE search_term = 'vpn' AND share IS NOT NULL GROUP BY country
    """
    expected = []
    for country, weeks, shares in fetch_sql_rows(folder, series_sql):
        values = np.array(shares, dtype=float)
        (breakpoints,) = kernels.find_optimal_breakpoints(
            values, np.array([len(values)]), 400
        )
        for start, end in pairwise(breakpoints):
            mean = float(values[start:end].mean())
            expected.append((country, weeks[start], weeks[end - 1], end - start, mean))
    assert_same_rows(queries.vpn_share_regimes(spark, folder), expected)


def test_bradley_terry_strengths_reproduce_observed_wins(spark, folder):
    rows = to_tuples(queries.term_strength(spark, folder))
    wins_sql = (
        "SELECT start_date, search_term, sum(5 - rank)::BIGINT FROM weekly GROUP BY ALL"
    )
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(folder, wins_sql))
    results_by_week = defaultdict(list)
    for start_date, _, wins, strength in rows:
        results_by_week[start_date].append((wins, strength))
    for wins, strength in (np.array(results).T for results in results_by_week.values()):
        win_prob_sums = (strength[:, None] / (strength[:, None] + strength)).sum(
            axis=1
        ) - 0.5
        assert strength.sum() == pytest.approx(1)
        assert win_prob_sums * (wins.sum() / 10 + 2) == pytest.approx(
            wins + 4, rel=1e-9
        )


def test_bradley_terry_converges_with_a_billion_identical_rankings():
    (strength,) = kernels.fit_bradley_terry(
        (np.triu(np.full((5, 5), 1e9), 1) + 1 - np.eye(5))[None]
    )
    # Adjacent strength ratios follow the pseudo-wins across each rank boundary: 4, 6, 6 and 4.
    assert strength[1:] / strength[:-1] * 1e9 == pytest.approx([4, 6, 6, 4], rel=1e-6)


def test_forecasts_outperform_naive_baseline(spark, folder):
    holdout_sql = """
        SELECT country, search_term, now.start_date, now.share, before.share
        FROM weekly AS now JOIN weekly AS before USING (country, search_term)
        WHERE before.start_date = now.start_date - 7 AND now.start_date >= DATE '2023-02-26'
            AND now.share IS NOT NULL AND before.share IS NOT NULL
    """
    rows = to_tuples(queries.forecast_shares(spark, folder))
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(folder, holdout_sql))
    actual, previous, predicted = np.array([row[3:] for row in rows]).T
    assert 0 <= predicted.min() and predicted.max() <= 100
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(previous - actual)


LEADER_CASES_SQL = """
    SELECT country, now.start_date, now.search_term, now.search_term <> next.search_term
    FROM weekly AS now JOIN weekly AS next USING (country, rank)
    WHERE rank = 1 AND next.start_date = now.start_date + 7
"""


def test_every_holdout_row_has_leader_change_probability(spark, folder):
    rows = to_tuples(queries.predict_leader_change(spark, folder))
    holdout_rows = [
        row
        for row in fetch_sql_rows(folder, LEADER_CASES_SQL)
        if row[1] >= queries.DEFAULT_TEST_START
    ]
    assert_same_rows([row[:4] for row in rows], holdout_rows)
    assert all(0 <= row[4] <= 1 for row in rows)


def test_leader_change_model_outperforms_base_rate(spark, sample_folder):
    labeled_rows = fetch_sql_rows(sample_folder, LEADER_CASES_SQL)
    base_rate = np.mean(
        [row[3] for row in labeled_rows if row[1] < queries.DEFAULT_TEST_START]
    )
    rows = to_tuples(queries.predict_leader_change(spark, sample_folder))
    labels, probabilities = np.array([row[3:] for row in rows]).T
    assert ((probabilities - labels) ** 2).mean() <= 0.9 * (
        (base_rate - labels) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("model", "last_safe_week"),
    [
        (forecasts.forecast_shares, sunday(10)),
        (forecasts.predict_leader_changes, sunday(9)),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, awkward_folder, model, last_safe_week
):
    series_df = weekly_series(read_dataset(spark, awkward_folder, "raw_interest"))
    is_future = F.col("start_date") >= sunday(10)
    perturbed_shares = {
        c: F.when(is_future, 100 - F.col(c)).otherwise(F.col(c))
        for c in DEFAULT_TERMS.columns
    }

    def predict(df):
        predictions_df = model(df, queries.DEFAULT_TEST_START).filter(
            F.col("start_date") <= last_safe_week
        )
        return predictions_df.drop("actual_share", "changed")

    assert_same_rows(
        predict(series_df.withColumns(perturbed_shares)), predict(series_df)
    )


@pytest.mark.parametrize("first_week", [-80, 8])
def test_predictions_handle_empty_or_constant_training_data(spark, first_week):
    constant_pulls = [
        make_pull("Alpha", (60, 10, 10, 10, 10), week_num)
        for week_num in range(first_week, 11)
    ]
    series_df = weekly_series(make_df(spark, constant_pulls, "raw_interest"))
    shares = forecasts.forecast_shares(series_df, queries.DEFAULT_TEST_START).collect()
    assert shares and all(
        row.predicted_share == pytest.approx(row.actual_share) for row in shares
    )
    changes = forecasts.predict_leader_changes(
        series_df, queries.DEFAULT_TEST_START
    ).collect()
    assert changes and all(0 < row.change_probability < 0.5 for row in changes)
