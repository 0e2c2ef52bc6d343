"""Test each report against hand-computed results on data with a gap, a null and a tie.

Two terms are compared, and vpn ranks last in ties. Alpha's third week is missing.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from termtide import Terms
from termtide.analytics import geography, standings, trends
from termtide.model import raw_schema
from termtide.operators.pulls import weekly_series
from termtide.quality import coverage
from tests.support import assert_same_rows, make_df, make_pull, sunday

TERMS = Terms(["vpn", "wifi"], demoted="vpn")
W0, W1, W2, W3, W4, W5 = map(sunday, range(6))
PULLS = [
    make_pull("Alpha", (60, 40), 0),
    make_pull("Alpha", (10, 90), 1, days_late=-2),
    make_pull("Alpha", (50, 50), 1, days_late=1),
    make_pull("Alpha", (None, 70), 3),
    make_pull("Alpha", (80, 20), 4, days_late=3),
    make_pull("Beta", (60, 40), 0, days_late=-1),
    make_pull("Beta", (70, 30), 1),
]
ALPHA_VPN_FILTER = "country = 'Alpha' AND search_term = 'vpn'"


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, PULLS, raw_schema(TERMS))


@pytest.fixture(scope="module")
def series(raw):
    return weekly_series(raw, TERMS)


@pytest.fixture(scope="module")
def log(spark):
    """Return a log where Alpha's first week has two searches per term; one for wifi is a day late."""
    first_week = datetime(2023, 1, 2)
    late_arrival = datetime(2023, 1, 9)
    fourth_week = datetime(2023, 1, 23)
    rows = [
        *[(1, first_week, first_week, "Alpha", 1, "vpn")] * 2,
        (2, first_week, first_week, "Alpha", 1, "vpn"),
        (3, first_week, first_week, "Alpha", 1, "wifi"),
        (4, first_week, late_arrival, "Alpha", 1, "wifi"),
        (5, first_week, first_week, "Beta", 1, "vpn"),
        (6, fourth_week, fourth_week, "Alpha", 1, "wifi"),
        (7, None, first_week, "Alpha", 1, "vpn"),
        (8, first_week, first_week, None, 1, "vpn"),
    ]
    return make_df(spark, rows, "search_log")


def assert_alpha_vpn_rows(report, expected) -> None:
    assert_same_rows(
        report.filter(ALPHA_VPN_FILTER).drop("country", "search_term"), expected
    )


def test_weekly_change(series):
    assert_alpha_vpn_rows(
        trends.weekly_change(series, TERMS),
        [
            (60, W0, W1, 1, None, None),
            (50, W1, W2, 2, -10, 1),
            (None, W3, W4, 2, None, None),
            (80, W4, W5, 1, None, -1),
        ],
    )


def test_rolling_means(series):
    assert_alpha_vpn_rows(
        trends.compute_rolling_means(series, TERMS),
        [
            (W0, 60, 60, 60, 1),
            (W1, 50, 55, 55, 2),
            (W3, None, 55, 55, 2),
            (W4, 80, 65.0, 190 / 3, 3),
        ],
    )


def test_detect_spikes(series):
    actual = trends.detect_spikes(series, TERMS, min_history=2, min_deviation=25)
    assert_same_rows(
        actual.drop("country"),
        [
            ("vpn", W4, 80, 55, 25, 2),
            ("wifi", W3, 70, 45, 25, 2),
            ("wifi", W4, 20, 50, -30, 3),
        ],
    )


def test_year_over_year(spark):
    historical_pulls = [
        make_pull("Alpha", (30, 70), -52),
        make_pull("Alpha", (5, 95), -156),
        make_pull("Alpha", (None, 9), -48),
    ]
    series = weekly_series(
        make_df(spark, PULLS + historical_pulls, raw_schema(TERMS)), TERMS
    )
    assert_alpha_vpn_rows(
        trends.compare_year_over_year(series, TERMS),
        [
            (date(2020, 1, 1), 1, 5, None),
            (date(2022, 1, 1), 1, 30, None),
            (W0, 3, 190 / 3, 30.0),
        ],
    )


def test_trend_slopes(series):
    # Weeks 0, 1 and 4 have shares 60, 50 and 80: Sxx = 26/3, Sxy = 160/3 and Syy = 1400/3.
    assert_alpha_vpn_rows(
        trends.compute_trend_slopes(series, TERMS),
        [(3, 190 / 3, math.sqrt(700 / 3), 80 / 13)],
    )


def test_lagged_correlations(series):
    actual = trends.compute_lagged_correlations(series, TERMS, min_pairs=2)
    assert_same_rows(
        actual.drop("other_term"),
        [
            ("Alpha", 0, 3, -1.0),
            ("Alpha", 1, 2, 1.0),
            ("Beta", 0, 2, -1.0),
        ],
    )


def test_forward_fill_gaps(series):
    expected = [(W0, 60, 0), (W1, 50, 0), (W2, 50, 1), (W3, 50, 2), (W4, 80, 0)]
    assert_alpha_vpn_rows(trends.forward_fill_gaps(series, TERMS), expected)


def test_exponential_smoothing(series):
    expected = [(W0, 60, 60), (W1, 50, 55), (W4, 80, 67.5)]
    assert_alpha_vpn_rows(
        trends.apply_exponential_smoothing(series, TERMS, alpha=0.5), expected
    )


def test_head_to_head(series):
    expected = [("Alpha", "wifi", 2, 0, 1, 1, 80 / 3), ("Beta", "wifi", 2, 0, 0, 0, 30)]
    assert_same_rows(standings.compare_head_to_head(series, TERMS), expected)


@pytest.mark.parametrize(
    ("until", "board"),
    [
        (W2, (W1, "wifi", "vpn", 2, 0)),
        (W3, (W3, "wifi", "vpn", 2, None)),
        (W4, (W4, "vpn", "wifi", 1, 60)),
    ],
)
def test_latest_leaderboard(series, until, board):
    actual = standings.get_latest_leaderboard(
        series.filter(series.start_date <= until), TERMS
    )
    assert_same_rows(actual, [("Alpha", *board), ("Beta", W1, "vpn", "wifi", 1, 40)])


def test_rank_distribution(series):
    actual = standings.compute_rank_distribution(series, TERMS).filter(
        "search_term = 'vpn' AND rank = 2"
    )
    assert_same_rows(
        actual.drop("search_term", "rank"),
        [
            (W0, 0, 0, 0),
            (W1, 1, 1, 0.5),
            (W3, 1, 0, 1),
            (W4, 0, 0, 0),
        ],
    )


def test_leader_spells(series):
    assert_same_rows(
        standings.leader_spells(series, TERMS),
        [
            ("Alpha", "vpn", W0, W1, 1, None),
            ("Alpha", "wifi", W1, W2, 1, "vpn"),
            ("Alpha", "wifi", W3, W4, 1, None),
            ("Alpha", "vpn", W4, W5, 1, "wifi"),
            ("Beta", "vpn", W0, W2, 2, None),
        ],
    )


def test_rank_transitions(series):
    actual = standings.compute_rank_transitions(series, TERMS).filter(
        "search_term = 'vpn'"
    )
    assert_same_rows(
        actual.drop("search_term"), [(1, 1, 1, 0.5), (1, 2, 1, 0.5), (2, 1, 1, 1)]
    )


def test_top_regions(series):
    actual = standings.top_regions(series, TERMS, places=1).filter(
        "search_term = 'vpn'"
    )
    expected = [(W0, 1, "Alpha", 60), (W1, 1, "Beta", 70), (W4, 1, "Alpha", 80)]
    assert_same_rows(actual.drop("search_term"), expected)


def test_biggest_movers(spark):
    tied_gain_pulls = [make_pull("Aaron", (1, None), 0), make_pull("Aaron", (11, 5), 1)]
    series = weekly_series(
        make_df(spark, PULLS + tied_gain_pulls, raw_schema(TERMS)), TERMS
    )
    assert_same_rows(
        standings.biggest_movers(series, TERMS),
        [
            (W1, "vpn", "up", 1, "Aaron", 11, 10),
            (W1, "vpn", "up", 2, "Beta", 70, 10),
            (W1, "vpn", "down", 1, "Alpha", 50, -10),
            (W1, "wifi", "up", 1, "Alpha", 50, 10),
            (W1, "wifi", "down", 1, "Beta", 30, -10),
            (W4, "wifi", "down", 1, "Alpha", 20, -50),
        ],
    )


def test_quarterly_ranking(spark):
    tied_pulls = [make_pull("Alpha", (40, 60), -1), make_pull("Alpha", (60, 40), -3)]
    series = weekly_series(make_df(spark, PULLS + tied_pulls, raw_schema(TERMS)), TERMS)
    expected = [(date(2022, 10, 1), 2, 50, 2), (W0, 3, 190 / 3, 1)]
    assert_alpha_vpn_rows(standings.rank_terms_by_quarter(series, TERMS), expected)


def test_zone_ranking(spark, series):
    areas = make_df(
        spark, [("Alpha", None, "North", 3), ("Beta", None, None, 1)], "geo_areas"
    )
    actual = geography.rank_terms_by_zone(
        series.filter(series.start_date.between(W1, W3)), areas, TERMS
    )
    assert_same_rows(
        actual.filter("search_term = 'vpn'").drop("search_term"),
        [
            ("zone", "North", W1, 1, 50, 2),
            ("zone", "unknown", W1, 1, 70, 1),
            ("world", "all", W1, 2, 55, 1),
        ],
    )


def test_hierarchy_ranking(spark, log):
    areas = make_df(
        spark, [("Alpha", "Beta", None, 1), ("Beta", None, None, 1)], "geo_areas"
    )
    actual = geography.rank_terms_by_area_hierarchy(log, areas, TERMS).filter(
        "search_term = 'vpn'"
    )
    assert_same_rows(
        actual.drop("search_term"),
        [
            ("Alpha", W0, 2, 50, 2),
            ("Beta", W0, 3, 60, 1),
            ("Alpha", W3, 0, 0, 2),
            ("Beta", W3, 0, 0, 2),
        ],
    )


def test_find_week_gaps(raw):
    assert_same_rows(
        coverage.find_week_gaps(raw), [("Alpha", W2, W3, 1), ("Beta", W2, W5, 3)]
    )


def test_week_completeness(raw):
    assert_same_rows(
        coverage.week_completeness(raw),
        [
            (W0, 2, 2, 2, 0, 1, -1),
            (W1, 3, 2, 0, 0, 0, -2),
            (W2, 0, 0, 0, 2, 0, None),
            (W3, 1, 1, 1, 0, 0, 0),
            (W4, 1, 1, 0, 0, 0, 3),
        ],
    )


def test_compare_manual_to_weekly(spark):
    # Three days of the first week and all of the second are included; the gap and null are excluded.
    window = (W1 - timedelta(days=3), W4)
    raw = make_df(spark, [*PULLS, ("Alpha", 55, 45, *window, W5)], raw_schema(TERMS))
    assert_alpha_vpn_rows(
        coverage.compare_manual_to_weekly(raw, TERMS), [(55, *window, 10, 53)]
    )


def test_lateness_impact(log):
    assert_same_rows(
        coverage.lateness_impact(log, TERMS, wait_days=[1, 2]),
        [
            (W0, 1, 5, 1, 2, 1),
            (W0, 2, 5, 0, 2, 0),
            (W3, 1, 1, 0, 1, 0),
            (W3, 2, 1, 0, 1, 0),
        ],
    )


def test_compare_pulls_to_log(raw, log):
    actual = coverage.compare_pulls_to_log(raw, log, TERMS, min_volume=1)
    assert_same_rows(actual, [("Alpha", 1, 4, 10, 0, 0), ("Beta", 1, 1, 40, 1, 1)])
